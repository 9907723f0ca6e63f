"""Test language identification accuracy on held-out data."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.language_id import (
    document_languages,
    identify_languages,
    filter_identified_documents,
    train_language_model,
)
from tests.llm.support import SYLLABLES, documents, generate_text
from tests.support import collect_sorted_rows, get_sample_folder

LANGUAGES = list(SYLLABLES)


def make_labelled_docs(seeds: range) -> list[tuple]:
    return [
        (
            seed,
            generate_text(seed, 5 + seed % 40, LANGUAGES[seed % 4]),
            LANGUAGES[seed % 4],
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [(None, None, "fi"), (1, "12 34", "fi"), (2, "unlabelled", None)]
    return train_language_model(
        documents(spark, make_labelled_docs(range(600)) + unusable_rows),
        sample_per_class=100,
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert {
        family: classifier.classes for family, classifier in model.languages.items()
    } == {
        "germanic": ["da", "sv"],
        "romance": ["es", "pt"],
    }
    held_out = make_labelled_docs(range(1000, 1400))
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, held_out), model)
    )
    assert (
        sum(
            row[1] == labelled_doc[2]
            for row, labelled_doc in zip(predictions, held_out, strict=True)
        )
        >= 396
    )
    assert all(0 <= score <= 1 for _, _, score in predictions)


def test_handles_edge_cases_and_scores_long_texts_in_full(spark, model):
    mostly_portuguese = (
        f"{generate_text(1, 2000, 'da')} {generate_text(2, 60_000, 'pt')}"
    )
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "12 + ² = \u0301😀"),
        (3, mostly_portuguese),
        (4, generate_text(3, 30, "sv").upper()),
    ]
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, [*rows, (5, "語")]), model)
    )
    assert predictions[:4] == [
        (None, "und", 0),
        (1, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert [row[1] for row in predictions[4:6]] == ["pt", "sv"]
    assert predictions[6][1] in LANGUAGES and predictions[6][2] < 0.5


def test_filters_by_min_score_and_allowed_languages(spark, model):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 30, "da")),
            (2, generate_text(2, 30, "es")),
            (3, "語"),
            (4, None),
            (5, "123"),
        ],
    )
    filtered_df = filter_identified_documents(docs_df, model, min_score=0.5)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,), (2,)]
    assert collect_sorted_rows(
        filter_identified_documents(docs_df, model, min_score=0), "doc_id"
    ) == [(1,), (2,), (3,)]
    assert collect_sorted_rows(
        filter_identified_documents(docs_df, model, 0.5, ["es"]), "doc_id"
    ) == [(2,)]


def test_handles_single_language_and_empty_training_sets(spark):
    docs_df = documents(spark, [(1, "some words", "xx"), (2, "", None)])
    assert collect_sorted_rows(
        identify_languages(docs_df, train_language_model(docs_df))
    ) == [(1, "xx", 1), (2, "und", 0)]
    empty_model = train_language_model(documents(spark, []))
    assert collect_sorted_rows(identify_languages(docs_df, empty_model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_sorted_rows(
        filter_identified_documents(docs_df, empty_model), "doc_id"
    ) == [(1,)]
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_predicts_held_out_sample_without_label_leakage(spark, tmp_path):
    docs_df = read_table(spark, get_sample_folder("sf0.01"), "documents")
    labels = dict(collect_sorted_rows(docs_df, "doc_id", "lang"))
    predictions = collect_sorted_rows(
        document_languages(spark, get_sample_folder("sf0.01"))
    )
    assert [row[1] for row in predictions] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    ]
    held_out = {
        doc_id: language
        for doc_id, is_held_out, language, _ in predictions
        if is_held_out
    }
    assert sum(
        labels[doc_id] == language for doc_id, language in held_out.items()
    ) >= 0.98 * len(held_out)

    corrupted_label = F.when(F.col("doc_id").isin(list(held_out)), "xx").otherwise(
        F.col("lang")
    )
    docs_df.withColumn("lang", corrupted_label).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rerun_predictions = collect_sorted_rows(document_languages(spark, str(tmp_path)))
    assert rerun_predictions == [
        (*row[:3], pytest.approx(row[3], abs=1e-5)) for row in predictions
    ]
