"""Daily close: each sales day is published once, after a grace period, and is immutable from then on.

A Spark watermark would silently drop late lines. Instead, each line is routed to exactly one of three tables:
closed days, open days or late lines. Time is based on the lines' `loaded_at` rather than the wall clock,
and days are closed only when no files are pending. A backlog therefore produces the same result
regardless of batch boundaries or file processing order.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.functions.columns import named
from tallyhouse.functions.dates import date_key_expr, period_key_expr
from tallyhouse.plans.sales import (
    CHANNEL_PREFIXES,
    daily_fact_to_lines,
    build_daily_fact,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import Source
from tallyhouse.storage.table import TableSpec
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    append_once,
    run_stream,
)

# Evening sales arrive with the next night's load; the second day allows for one failed load.
GRACE_DAYS = 2

CLOSED_DAYS = TableSpec(
    "analytics",
    "closed_sales_days",
    schemas.DAILY_SALES,
    period_key_expr("sold_date_sk"),
)
OPEN_DAYS = TableSpec("intermediate", "open_sales_days", schemas.EXACT_DAILY_SALES)
LATE_LINES = TableSpec("quarantine", "late_sales_lines", schemas.CHANNEL_SALES_LINE)

_LOAD_DAY = date_key_expr("CAST(loaded_at AS DATE)")


def take_lines(
    warehouse: Warehouse, calendar: DataFrame, grace_days: int, batch: MicroBatch
) -> None:
    """Add a batch's on-time lines to the open days, quarantine late lines and advance each channel's high-water mark.

    A line is late if it was loaded more than `grace_days` after its sold date, or if that day is already closed.
    """
    open_days = warehouse.table(OPEN_DAYS)
    if not batch.is_new_to(open_days):
        return
    is_late = f"sold_date_sk <= {_get_last_closed_day(warehouse)} OR sold_date_sk < {_LOAD_DAY} - {grace_days}"
    latest_load_days, staged_on_time, _ = run_concurrently(
        warehouse.spark,
        batch.rows.groupBy("channel").agg(*named(day=f"max({_LOAD_DAY})")).collect,
        partial(
            open_days.stage,
            build_daily_fact(batch.rows.filter(f"NOT ({is_late})"), calendar),
        ),
        partial(
            append_once, warehouse.table(LATE_LINES), batch.rows.filter(is_late), batch
        ),
    )
    high_water_marks = dict(open_days.notes.get("clocks", {}))
    high_water_marks.update(
        {
            channel: max(day, high_water_marks.get(channel, day))
            for channel, day in latest_load_days
        }
    )
    open_days.publish(staged_on_time, clocks=high_water_marks, **batch.notes)


def close_days(
    warehouse: Warehouse,
    calendar: DataFrame,
    grace_days: int,
    channels: Collection[str],
) -> None:
    """Publish the days whose grace period has expired for all `channels`. Call only when no files are pending."""
    open_days = warehouse.table(OPEN_DAYS)
    last_closed_day = _get_last_closed_day(warehouse)
    high_water_marks = open_days.notes.get("clocks", {})
    closed_through = max(
        last_closed_day,
        min(high_water_marks.get(channel, 0) for channel in channels) - grace_days - 1,
    )
    pending_df = daily_fact_to_lines(open_days.read()).filter(
        f"sold_date_sk > {last_closed_day}"
    )
    if closed_through > last_closed_day:
        newly_closed_df = build_daily_fact(
            pending_df.filter(f"sold_date_sk <= {closed_through}"), calendar
        )
        warehouse.table(CLOSED_DAYS).append(
            newly_closed_df, closed_through=closed_through
        )
    if closed_through > open_days.notes.get("closed_through", -1):
        still_open_df = build_daily_fact(
            pending_df.filter(f"sold_date_sk > {closed_through}"), calendar
        )
        open_days.replace(
            open_days.partitions, still_open_df, closed_through=closed_through
        )


def _get_last_closed_day(warehouse: Warehouse) -> int:
    return warehouse.table(CLOSED_DAYS).notes.get("closed_through", -1)


def stream_closed_sales_days(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    grace_days: int = GRACE_DAYS,
    channels: Collection[str] = tuple(CHANNEL_PREFIXES),
) -> DataFrame:
    """Publish each sales day once after a grace period, quarantine late lines and return the closed-days fact table.

    No day closes until all `channels` have delivered data. `pace.files_per_batch` applies only to the backlog;
    after that, each batch processes all pending files so that days can be closed when it completes.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    source = Source(spark, source_dir)
    ingest_batch = partial(take_lines, warehouse, source.calendar(), grace_days)
    close_eligible_days = partial(
        close_days, warehouse, source.calendar(), grace_days, channels
    )

    def ingest_and_close(batch: MicroBatch) -> None:
        ingest_batch(batch)
        close_eligible_days()

    backlog_df = source.streams(pace.files_per_batch).lines()
    run_stream(
        warehouse, CLOSED_DAYS.name, backlog_df, ingest_batch, replace(pace, every=None)
    )
    close_eligible_days()
    if pace.every:
        run_stream(
            warehouse,
            CLOSED_DAYS.name,
            source.streams().lines(),
            ingest_and_close,
            pace,
        )
    return warehouse.read(CLOSED_DAYS)
