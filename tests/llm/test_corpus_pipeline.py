"""Test each corpus pipeline stage on the output of the previous stage. The credential is fake."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.storage.scratch import materialize
from tests.llm.support import SYLLABLES, documents, plain_ids, generate_text, unpack_ids

FAKE_SECRET = hashlib.sha1(b"made up").hexdigest()
LANGUAGES = list(SYLLABLES)
CLEAN_DOCS = [
    (
        n,
        generate_text(n, 300, LANGUAGES[n % 4]),
        LANGUAGES[n % 4],
        ("a", "b", None)[n % 3],
    )
    for n in range(90)
]
EDGE_CASE_DOCS = [
    (100, None, None, "a"),
    (101, "", "da", "b"),
    (102, "1 2 3", None, None),
    (103, CLEAN_DOCS[0][1].upper().replace("Æ", "æ").replace("Ø", "ø"), "da", "b"),
    (104, f"{CLEAN_DOCS[1][1]} och", "sv", "a"),
    CLEAN_DOCS[2],
    (
        105,
        f'{generate_text(105)} token = "{FAKE_SECRET}" {generate_text(106)}',
        None,
        "a",
    ),
    (None, generate_text(107, 6000), "da", "a"),
]


@pytest.fixture(scope="module")
def stages(spark) -> dict[str, list]:
    docs_df = documents(spark, CLEAN_DOCS + EDGE_CASE_DOCS).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    results, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results[name] = docs_df.collect()
    return results


def test_language_id_drops_only_unidentified_documents(stages):
    assert Counter(row[0] for row in CLEAN_DOCS + EDGE_CASE_DOCS) - Counter(
        row.doc_id for row in stages["language_id"]
    ) == {100: 1, 101: 1, 102: 1}


def test_near_dedup_keeps_one_document_per_group(stages):
    assert Counter(row.doc_id for row in stages["simhash_near_dedup"]) == Counter(
        [*range(90), 105, None]
    )


def test_secret_scan_redacts_only_the_secret(stages):
    expected = {
        row.doc_id: row.text.replace(FAKE_SECRET, "[SECRET]")
        for row in stages["simhash_near_dedup"]
    }
    assert {row.doc_id: row.text for row in stages["secret_scan"]} == expected
    assert all(
        row.n_chars == len(row.text)
        for row in stages["secret_scan"] + stages["source_mixing"]
    )


def test_source_mixing_increases_word_count_by_half(stages):
    before, after = (
        sum(len(row.text.split()) for row in stages[name])
        for name in ("secret_scan", "source_mixing")
    )
    assert 0 <= 1.5 * before - after < 3


def test_packing_preserves_all_tokens(stages):
    expected = Counter(
        (row.doc_id, token)
        for row in stages["source_mixing"]
        for token in plain_ids(row.text)
    )
    assert (
        Counter(
            (row.doc_id, token)
            for row in stages["best_fit_packing"]
            for token in unpack_ids(row.ids)
        )
        == expected
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
