"""Streaming jobs over the files of both sales channels: raw ingestion, the daily fact table and weekly top items."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.columns import named
from tallyhouse.functions.dates import date_key_filter, clamp_date_key, week, week_of
from tallyhouse.ingest.sales import SALES_LINES, upsert_lines
from tallyhouse.operators.frames import conform_to_schema, get_partition_days
from tallyhouse.operators.ordered import filter_top_ranked
from tallyhouse.plans.calendar import WEEK_KEY, WEEK_PARTITION
from tallyhouse.plans.sales import (
    DAILY_KEY,
    LINE_KEY,
    SALES_AGGREGATES,
    daily_fact_to_lines,
    build_daily_fact,
)
from tallyhouse.sources.tables import Source
from tallyhouse.storage.scratch import materialized
from tallyhouse.storage.table import TableSpec
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    merge_batch,
    run_stream,
)

LIVE_DAILY = TableSpec(
    "intermediate",
    "live_daily_sales",
    schemas.EXACT_DAILY_SALES,
    clamp_date_key("sold_date_sk"),
)

# Duplicate rows share a sold date, so deduplication only needs to check the dates present in the batch.
DISTINCT_SALES = TableSpec(
    "raw",
    "distinct_sales",
    schemas.drop_fields(schemas.CHANNEL_SALES_LINE, "loaded_at"),
    week("sold_date_sk"),
    sort_by="sold_date_sk",
)

_ITEM_WEEK_SCHEMA = schemas.columns(
    yr_num=schemas.LONG, wk_num=schemas.LONG, item_sk=schemas.LONG
)

ITEM_WEEKS = TableSpec(
    "intermediate",
    "live_item_weeks",
    schemas.concat_schemas(
        _ITEM_WEEK_SCHEMA,
        schemas.columns(sum_amt=schemas.EXACT_AMOUNT, sum_qty=schemas.LONG),
    ),
    WEEK_PARTITION,
)

TOP_ITEMS = TableSpec(
    "analytics",
    "live_top_items",
    schemas.concat_schemas(
        _ITEM_WEEK_SCHEMA,
        schemas.columns(
            item_rank=schemas.LONG, sum_amt=schemas.DOUBLE, sum_qty=schemas.LONG
        ),
    ),
    WEEK_PARTITION,
)


def add_to_daily(warehouse: Warehouse, calendar: DataFrame, batch: MicroBatch) -> None:
    """Merge a batch of sales lines into the live daily fact table, no matter how late they arrive."""

    def merge_totals(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return build_daily_fact(
            daily_fact_to_lines(existing_df).drop(*WEEK_KEY).unionByName(batch_df),
            calendar,
        )

    merge_batch(warehouse.table(LIVE_DAILY), batch, merge_totals)


def add_distinct_rows(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Deduplicate a batch of sales rows and append those not already in the table."""
    table = warehouse.table(DISTINCT_SALES)
    if not batch.is_new_to(table):
        return
    if not table.partitions:
        table.append(batch.rows.distinct(), **batch.notes)
        return
    # Materialize the batch so that its size is known. If it is small, the semi join broadcasts its keys (no shuffle).
    with materialized(batch.rows.distinct()) as batch_df:
        days = get_partition_days(batch_df, "sold_date_sk")
        date_filter = f"{date_key_filter('sold_date_sk', days)} OR sold_date_sk IS NULL"
        existing_df = table.read(set(map(week_of, days))).filter(date_filter)
        existing_df = existing_df.join(
            batch_df.select(*LINE_KEY), list(LINE_KEY), "left_semi"
        )
        join_condition = " AND ".join(
            f"arrived.{name} <=> stored.{name}" for name in batch_df.columns
        )
        table.append(
            batch_df.alias("arrived").join(
                existing_df.alias("stored"), F.expr(join_condition), "left_anti"
            ),
            **batch.notes,
        )


def update_board(warehouse: Warehouse, places: int, batch: MicroBatch) -> None:
    """Merge a batch into the weekly item totals and recompute the top items for the affected weeks."""

    def merge_totals(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        aggregates = named(sum_amt="sum(sum_amt)", sum_qty="sum(sum_qty)")
        return (
            existing_df.unionByName(batch_df)
            .groupBy(*_ITEM_WEEK_SCHEMA.names)
            .agg(*aggregates)
        )

    item_weeks = warehouse.table(ITEM_WEEKS)
    affected_partitions = merge_batch(item_weeks, batch, merge_totals)
    warehouse.table(TOP_ITEMS).replace(
        affected_partitions,
        filter_top_ranked(
            item_weeks.read(affected_partitions),
            WEEK_KEY,
            "sum_amt",
            places,
            "item_rank",
        ),
    )


def stream_daily_sales(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the live daily fact table as sales files arrive, including late lines, and return the table."""
    warehouse = Warehouse(spark, warehouse_dir)
    source = Source(spark, source_dir)
    lines_df = (
        source.streams(pace.files_per_batch)
        .lines()
        .select(*DAILY_KEY, *SALES_AGGREGATES)
    )
    run_stream(
        warehouse,
        LIVE_DAILY.name,
        lines_df,
        partial(add_to_daily, warehouse, source.calendar()),
        pace,
    )
    return conform_to_schema(warehouse.read(LIVE_DAILY), schemas.DAILY_SALES)


def stream_sales_dedup(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest the sales streams, dropping duplicates however far apart they arrive, and return the stored rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    sales_df = (
        Source(spark, source_dir)
        .streams(pace.files_per_batch)
        .sales()
        .drop("loaded_at")
    )
    run_stream(
        warehouse,
        DISTINCT_SALES.name,
        sales_df,
        partial(add_distinct_rows, warehouse),
        pace,
    )
    return warehouse.read(DISTINCT_SALES)


def stream_sales_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest state of each order line, reading only new sales files, and return the order lines."""
    warehouse = Warehouse(spark, warehouse_dir)
    sales_df = Source(spark, source_dir).streams(pace.files_per_batch).sales()
    run_stream(
        warehouse,
        SALES_LINES.name,
        sales_df,
        lambda batch: upsert_lines(warehouse, batch.rows),
        pace,
    )
    return warehouse.read(SALES_LINES)


def stream_top_items_week(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    places: int = 10,
) -> DataFrame:
    """Maintain and return a live ranking of each week's top `places` items by sales amount, including ties."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines_df = Source(spark, source_dir).streams(pace.files_per_batch).dated_lines()
    amounts_df = lines_df.selectExpr(
        *_ITEM_WEEK_SCHEMA.names, "sales_amt AS sum_amt", "quantity AS sum_qty"
    )
    run_stream(
        warehouse,
        TOP_ITEMS.name,
        amounts_df,
        partial(update_board, warehouse, places),
        pace,
    )
    return warehouse.read(TOP_ITEMS)
