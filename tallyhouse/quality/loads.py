"""Completeness and arrival lag checks for the nightly sales loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import named
from tallyhouse.sources.tables import Source

_LOAD_DATE = "CAST(loaded_at AS DATE)"


def compute_load_volumes(
    sales: DataFrame, baseline_weeks: int = 4, tolerance_factor: int = 2
) -> DataFrame:
    """Compare each channel's daily row count with the median of its recent loads on the same weekday.

    Each channel has a row for every day from its first load to the latest load of any channel, so a stalled feed is
    reported. Missing loads are excluded from the baseline. The windows run on one row per channel and day.
    """
    next_load_expr = "lead(load_date) OVER (PARTITION BY channel ORDER BY load_date)"
    last_day_expr = (
        f"coalesce({next_load_expr} - 1, max(load_date) OVER (PARTITION BY n_rows > 0))"
    )
    weekday_partition = "PARTITION BY channel, dayofweek(load_date)"
    baseline_window = f"{weekday_partition}, n_rows > 0 ORDER BY load_date ROWS {baseline_weeks - 1} PRECEDING"
    preceding_window = f"{weekday_partition} ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    status_expr = f"""CASE
        WHEN n_rows = 0 THEN 'missing'
        WHEN n_rows * {tolerance_factor} < usual_rows THEN 'low'
        WHEN n_rows > usual_rows * {tolerance_factor} THEN 'high'
        ELSE 'ok' END"""
    return (
        sales.groupBy("channel", *named(load_date=_LOAD_DATE))
        .agg(*named(n_rows="count(*)"))
        .selectExpr("*", f"{last_day_expr} AS last_day")
        .selectExpr(
            "channel",
            "n_rows",
            "posexplode(sequence(load_date, last_day)) AS (days_since, load_date)",
        )
        .selectExpr("channel", "load_date", "IF(days_since = 0, n_rows, 0) AS n_rows")
        .selectExpr(
            "*",
            f"IF(n_rows > 0, percentile(n_rows, 0.5) OVER ({baseline_window}), NULL) AS median_so_far",
        )
        .selectExpr(
            "channel",
            "load_date",
            "n_rows",
            f"last(median_so_far, true) OVER ({preceding_window}) AS usual_rows",
        )
        .selectExpr("*", f"{status_expr} AS status")
    )


def compute_arrival_lags(lines: DataFrame) -> DataFrame:
    """Aggregate sales lines by channel and days from sale to load, with the cumulative share of lines loaded."""
    cumulative_lines_expr = (
        "sum(n_lines) OVER (PARTITION BY channel ORDER BY days_late)"
    )
    return (
        lines.groupBy(
            "channel", *named(days_late=f"bigint(datediff({_LOAD_DATE}, d_date))")
        )
        .agg(*named(n_lines="count(*)", sum_amt="double(sum(sales_amt))"))
        .selectExpr(
            "*",
            f"{cumulative_lines_expr} / sum(n_lines) OVER (PARTITION BY channel) AS arrived_share",
        )
    )


def load_volume_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each nightly sales load with its baseline volume to detect missing, partial or duplicated loads."""
    return compute_load_volumes(Source(spark, source_dir).sales())


def sales_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the arrival lag of sales lines in days, to help choose a grace period and backfill window."""
    return compute_arrival_lags(Source(spark, source_dir).dated_lines())
