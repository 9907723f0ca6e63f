"""Data quality checks for malformed, restated and missing stock counts."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.columns import named
from tallyhouse.operators.frames import get_distinct_dates, create_literal_df
from tallyhouse.plans.inventory_lines import (
    COUNT_KEY,
    FAULTS,
    GOOD,
    good_lines,
    read_by_header,
    read_by_position,
)
from tallyhouse.plans.stock import STOCK_KEY
from tallyhouse.sources.tables import Source

_COMPARISON_SCHEMA = schemas.columns(
    file_date=schemas.DATE, newer_file=schemas.DATE, is_newer=schemas.BOOLEAN
)


def summarize_file_errors(lines: DataFrame) -> DataFrame:
    """Count each file's lines by error type and flag whether the strict full refresh would accept the file."""
    return (
        read_by_position(lines)
        .groupBy("file_date")
        .agg(
            *named(
                n_lines="count(*)",
                **{
                    error_type: f"count_if(verdict = '{error_type}')"
                    for error_type in FAULTS
                },
                null_quantities=f"count_if(verdict = '{GOOD}' AND inv_quantity_on_hand IS NULL)",
                first_bad_line_id=f"min(IF(verdict = '{GOOD}', NULL, line_id))",
                accepted=f"bool_and(verdict = '{GOOD}')",
            )
        )
    )


def diff_consecutive_files(lines: DataFrame) -> DataFrame:
    """Return the stock counts that each file adds, removes or changes relative to the previous file.

    Each count takes part in two comparisons, once as the newer and once as the older side, so all
    files are compared in one shuffle. The broadcast table that pairs them has up to two rows per daily file.
    """
    date_pairs = list(pairwise(get_distinct_dates(lines, "file_date")))
    comparison_rows = [
        (file_date, newer, file_date == newer)
        for older, newer in date_pairs
        for file_date in (older, newer)
    ]
    return (
        good_lines(read_by_header(lines))
        .join(
            F.broadcast(
                create_literal_df(
                    lines.sparkSession, comparison_rows, _COMPARISON_SCHEMA
                )
            ),
            "file_date",
        )
        .groupBy("newer_file", *COUNT_KEY)
        .agg(
            *named(
                change="CASE WHEN every(is_newer) THEN 'added' WHEN any(is_newer) THEN 'changed' ELSE 'removed' END",
                old_quantity="max(IF(is_newer, NULL, inv_quantity_on_hand))",
                new_quantity="max(IF(is_newer, inv_quantity_on_hand, NULL))",
            )
        )
        .filter("change != 'changed' OR NOT old_quantity <=> new_quantity")
        .withColumnRenamed("newer_file", "file_date")
    )


def find_count_gaps(stock_counts: DataFrame) -> DataFrame:
    """Return each range of missing weeks between consecutive stock counts, per item and warehouse."""
    previous_week_expr = (
        "lag(week_start) OVER (PARTITION BY item_sk, warehouse_sk ORDER BY week_start)"
    )
    return (
        stock_counts.select(*STOCK_KEY, "week_start")
        .distinct()
        .selectExpr("*", f"{previous_week_expr} AS previous")
        .filter("datediff(week_start, previous) > 7")
        .selectExpr(
            *STOCK_KEY,
            "date_add(previous, 7) AS first_missing_week",
            "date_sub(week_start, 7) AS last_missing_week",
            "datediff(week_start, previous) div 7 - 1 AS missing_weeks",
        )
    )


def inventory_file_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each daily inventory file before loading and report any rejection reasons."""
    return summarize_file_errors(Source(spark, source_dir).table("inventory_files"))


def inventory_file_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the counts that each daily inventory file added, removed or restated relative to the previous file."""
    return diff_consecutive_files(Source(spark, source_dir).table("inventory_files"))


def inventory_count_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report gaps in weekly stock counts per item and warehouse, which the weekly fact treats as zero stock."""
    return find_count_gaps(Source(spark, source_dir).counts())
