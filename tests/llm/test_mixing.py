"""Test source mixing against targets computed by hand and by iterative redistribution."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import (
    DEFAULT_MIX,
    MixConfig,
    mix_documents,
    plan_mix,
    source_mix,
)
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows, get_sample_folder, settings


def words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        source
        for source in weights
        if remaining * weights[source] / sum(weights.values()) > 2 * sizes[source]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets | {
        source: remaining * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_meets_targets(plan: list) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    partial_doc_counts = Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        partial_doc_counts[row.source] += row.taken % max(row.size, 1) > 0
    targets = compute_redistributed_targets(sizes)
    assert all(
        row.target == pytest.approx(targets[row.source])
        and row.source_size == sizes[row.source]
        for row in plan
    )
    assert all(0 <= row.taken <= 2 * row.size for row in plan)
    assert dict(sampled_sizes) == {
        source: math.floor(round(target, 6)) for source, target in targets.items()
    }
    assert max(partial_doc_counts.values()) <= 1


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    sources = ["hot"] * 6 + ["", "Z", "a", "~", "\uffff", "😀", None]
    return [
        *((i, generate_text(i, 1 + i % 30), None, sources[i % 13]) for i in range(260)),
        *[
            (500, None, None, "silent"),
            (501, " \n", None, "a"),
            (None, " a\xa0b\x0bc ", None, "Z"),
        ],
        *[(502, "the same five words again", None, "copies")] * 300,
        (503, generate_text(0, 4000), None, "long"),
    ]


def test_each_source_meets_its_budget_exactly(spark, as_if_large, rows):
    plan = plan_mix(documents(spark, rows), DEFAULT_MIX).collect()
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == Counter(
        (r[0], words(r[1]), r[3]) for r in rows
    )
    assert_meets_targets(plan)


def test_word_counts_match_plan_regardless_of_partitioning(spark, rows):
    docs_df = documents(spark, rows)
    texts = {row[0]: row[1] for row in rows}
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan_mix(docs_df, DEFAULT_MIX).collect():
        planned_counts[row.doc_id] += row.taken
    mixed_df = mix_documents(docs_df.repartition(5), DEFAULT_MIX)
    assert mixed_df.dtypes == docs_df.dtypes
    for row in mixed_df.collect():
        assert texts[row.doc_id].startswith(row.text) and row["size"] == "extra"
        actual_counts[row.doc_id] += words(row.text)
    assert actual_counts == planned_counts


def test_duplicate_rows_do_not_cause_partition_skew(spark, as_if_large):
    docs_df = spark.range(0, 3001, 1, 4).selectExpr(
        "7L AS doc_id", "'one two three four' AS text", "'web' AS source"
    )
    config = MixConfig({"web": 1}, volume=0.5)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        plan_df = plan_mix(docs_df, config)
        mixed_df = mix_documents(docs_df, config)
        for result_df in (plan_df, mixed_df):
            partition_sizes = Counter(
                collect_sorted_rows(result_df.select(F.spark_partition_id()))
            )
            assert max(partition_sizes.values()) < 0.6 * partition_sizes.total()
        assert Counter(row.taken for row in plan_df.collect()) == {
            4: 1500,
            2: 1,
            0: 1500,
        }
        assert Counter(row.text for row in mixed_df.collect()) == {
            "one two three four": 1500,
            "one two": 1,
        }


def test_supports_named_weights_and_custom_size_expression(spark):
    docs_df = documents(
        spark,
        [
            (1, "x" * 10, None, "a"),
            (2, "x" * 80, None, None),
            (3, "x" * 10, None, "unlisted"),
        ],
    )
    plan_df = plan_mix(
        docs_df,
        MixConfig({"a": 1, None: 1, "absent": 5}, volume=1, max_epochs=2.5),
        F.length("text"),
    )
    assert collect_sorted_rows(plan_df, "doc_id", "target", "taken") == [
        (1, 25, 25),
        (2, 75, 75),
        (3, 0, 0),
    ]


def test_mixing_handles_empty_corpus(spark):
    assert mix_documents(documents(spark, []), DEFAULT_MIX).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig([1, -1])


def test_sample_meets_its_targets(spark):
    assert_meets_targets(source_mix(spark, get_sample_folder()).collect())
