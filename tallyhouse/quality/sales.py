"""Checks for sales that are missing from the fact tables or counted more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.columns import named
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.plans.calendar import summarize_calendar_weeks
from tallyhouse.plans.sales import (
    daily_fact_to_lines,
    build_daily_fact,
    get_rejected_rows,
)
from tallyhouse.plans.stock import STOCK_KEY
from tallyhouse.plans.weekly import SOLD_WEEK_KEY, weekly_fact
from tallyhouse.sources.tables import Source
from tallyhouse.storage.table import TableSpec
from tallyhouse.storage.warehouse import Warehouse

_QUARANTINE_COLUMNS = (
    "channel",
    "order_number",
    "item_sk",
    "sold_date_sk",
    "warehouse_sk",
    "quantity",
    "sales_price",
    "loaded_at",
)

REJECTED_SALES = TableSpec(
    "quarantine",
    "sales_lines",
    schemas.concat_schemas(
        schemas.select_fields(schemas.CHANNEL_SALES_LINE, *_QUARANTINE_COLUMNS),
        schemas.columns(reason=schemas.STRING),
    ),
)


def summarize_late_sales(lines: DataFrame) -> DataFrame:
    """Summarize, per sale date, the lines that incremental runs miss because a later date was already loaded.

    With each load ordered by sale date, the running maximum is the later of the line's own date and the latest
    date in all earlier loads. This is the high-water mark from which the next run starts.
    """
    load_totals = lines.groupBy("loaded_at", "sold_date_sk").agg(
        *named(lines="count(*)", quantity="sum(quantity)", amount="sum(sales_amt)")
    )
    return (
        with_running_totals(
            load_totals, [], ["loaded_at", "sold_date_sk"], "max", day="sold_date_sk"
        )
        .selectExpr("*", "running_day - sold_date_sk AS days_behind")
        .groupBy("sold_date_sk")
        .agg(
            *named(
                n_lines="sum(lines)",
                missed_lines="sum(lines) FILTER (WHERE days_behind > 0)",
                missed_qty="sum(quantity) FILTER (WHERE days_behind > 0)",
                missed_amt="double(sum(amount) FILTER (WHERE days_behind > 0))",
                max_days_behind="max(days_behind)",
            )
        )
        .filter("max_days_behind > 0")
    )


def reconcile_facts(
    daily: DataFrame, weekly: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compare daily and weekly fact quantities per week and break out the three known causes of differences.

    `weekly_qty` is summed from the weekly fact rather than derived. If it differs from
    `daily_qty - no_week_qty - non_positive_qty + inflated_qty`, the two facts are out of sync for that week.
    """
    stock_key_totals = (
        union_by_name(
            daily.select(*SOLD_WEEK_KEY, *STOCK_KEY, "daily_qty"),
            weekly.select(*SOLD_WEEK_KEY, *STOCK_KEY, "sum_qty_wk"),
        )
        .groupBy(*SOLD_WEEK_KEY, *STOCK_KEY)
        .agg(
            *named(
                sold="coalesce(sum(daily_qty), 0)", shown="coalesce(sum(sum_qty_wk), 0)"
            )
        )
    )
    week_totals = stock_key_totals.groupBy(*SOLD_WEEK_KEY).agg(
        *named(
            daily_qty="sum(sold)",
            non_positive="sum(least(sold, 0))",
            inflated="sum(IF(sold > 0, greatest(shown - sold, 0), 0))",
            weekly_qty="sum(shown)",
        )
    )
    sunday_counts = summarize_calendar_weeks(calendar).selectExpr(
        "yr_num AS sold_yr_num", "wk_num AS sold_wk_num", "n_sundays"
    )
    return week_totals.join(
        F.broadcast(sunday_counts), list(SOLD_WEEK_KEY), "left"
    ).selectExpr(
        *SOLD_WEEK_KEY,
        "daily_qty",
        "IF(n_sundays > 0, 0, daily_qty) AS no_week_qty",
        "IF(n_sundays > 0, non_positive, 0) AS non_positive_qty",
        "IF(n_sundays > 0, inflated, 0) AS inflated_qty",
        "weekly_qty",
    )


def rejected_sales_lines(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the sales rows that the daily fact cannot use and return them with their rejection reasons."""
    return Warehouse(spark, warehouse_dir).store(
        REJECTED_SALES, get_rejected_rows(Source(spark, source_dir).sales())
    )


def late_sales_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the late-arriving sales that the nightly incremental runs miss, by sale date."""
    return summarize_late_sales(Source(spark, source_dir).lines())


def weekly_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the daily and weekly facts by week, accounting for every difference in quantity."""
    source = Source(spark, source_dir)
    daily = build_daily_fact(source.lines(), source.calendar())
    weekly = weekly_fact(
        daily_fact_to_lines(daily), source.table("inventory"), source.calendar()
    )
    return reconcile_facts(daily, weekly, source.calendar())
