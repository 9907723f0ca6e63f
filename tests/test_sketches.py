"""Tests that compare the approximate reports with exact counts."""

from __future__ import annotations
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyhouse.quality.profile import PROFILED_TABLES, approx_raw_profile
from tallyhouse.reports import sketches
from tests.support import collect_sorted_rows


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def assert_heavy_hitters(actual: list[tuple], exact_counts: Counter) -> None:
    totals = Counter()
    for (warehouse, _), count in exact_counts.items():
        totals[warehouse] += count
    assert {
        warehouse_item
        for warehouse_item, count in exact_counts.items()
        if count >= 0.005 * totals[warehouse_item[0]]
    } <= {row[:2] for row in actual}
    for warehouse, item, estimate, total in actual:
        assert total == totals[warehouse]
        assert exact_counts[warehouse, item] >= 0.004 * total
        assert abs(estimate - exact_counts[warehouse, item]) <= 0.001 * total


def test_profile_has_exact_null_counts_and_approximate_distinct_counts(
    spark, any_input
):
    column_stats = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_raw_profile(spark, any_input))
    }
    for table in PROFILED_TABLES:
        for column, values in (
            pq.read_table(f"{any_input}/{table}.parquet").to_pydict().items()
        ):
            n_rows, n_nulls, n_distinct = column_stats.pop((table, column))
            assert (n_rows, n_nulls) == (len(values), values.count(None))
            assert is_within_tolerance(n_distinct, len(set(values) - {None})) and (
                n_distinct == 0
            ) == (n_nulls == n_rows)
    assert not column_stats


@pytest.mark.parametrize("tasks", [1, 16])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tasks):
    at_threshold = "id % 1000 < 5"
    below_threshold = "id % 10000 BETWEEN 100 AND 138"
    item_expr = f"CASE WHEN {at_threshold} THEN -1 WHEN {below_threshold} THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    sales_df = spark.range(0, 200_000, 1, tasks).selectExpr(
        "bigint(NULL) AS warehouse_sk", f"{item_expr} AS item_sk"
    )
    assert_heavy_hitters(
        collect_sorted_rows(sketches.find_heavy_hitters(sales_df)),
        Counter(map(tuple, sales_df.collect())),
    )
