"""Streaming inventory jobs: the latest stock count for each item, and low-stock alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.functions.columns import named
from tallyhouse.functions.numbers import is_low_stock
from tallyhouse.ingest.inventory import archived_files
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.calendar import WEEK_KEY, WEEK_PARTITION
from tallyhouse.plans.inventory_lines import bad_lines, good_lines, read_by_header
from tallyhouse.plans.stock import LATEST_COUNT, STOCK_KEY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.drop_folder import DropFolder, numbered
from tallyhouse.sources.tables import Source
from tallyhouse.storage.scratch import materialized
from tallyhouse.storage.table import TableSpec
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    merge_batch,
    append_once,
    run_stream,
)

LATEST_STOCK = TableSpec(
    "intermediate",
    "latest_stock",
    schemas.concat_schemas(
        schemas.select_fields(
            schemas.INVENTORY,
            "inv_item_sk",
            "inv_warehouse_sk",
            "inv_date_sk",
            "inv_quantity_on_hand",
        ),
        schemas.columns(file_date=schemas.DATE),
    ),
)

MALFORMED_LINES = TableSpec(
    "quarantine",
    "delivered_inventory_lines",
    schemas.columns(
        file_date=schemas.DATE,
        delivery=schemas.STRING,
        line_text=schemas.STRING,
        reason=schemas.STRING,
    ),
)

_STOCK_WEEK_SCHEMA = schemas.columns(
    **dict.fromkeys([*WEEK_KEY, *STOCK_KEY, "sum_qty_wk", "on_hand"], schemas.LONG)
)

# `d_date_sk` is the date of the inventory count in `on_hand`.
STOCK_WEEKS = TableSpec(
    "intermediate",
    "live_shelf_weeks",
    schemas.concat_schemas(_STOCK_WEEK_SCHEMA, schemas.columns(d_date_sk=schemas.LONG)),
    WEEK_PARTITION,
)
ALERTS = TableSpec("analytics", "low_stock_alerts", _STOCK_WEEK_SCHEMA, WEEK_PARTITION)


def take_deliveries(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Quarantine malformed lines in a batch of inventory files and upsert valid counts into the latest stock table.

    Keeps the count with the latest date regardless of arrival order. Ties go to the latest file, then largest quantity.
    """
    stock_table = warehouse.table(LATEST_STOCK)
    with materialized(
        read_by_header(numbered(batch.rows), "delivery", "position").drop("position")
    ) as parsed_df:
        counts_df = good_lines(parsed_df).filter("inv_quantity_on_hand IS NOT NULL")
        latest_df = (
            union_by_name(stock_table.read(), counts_df)
            .groupBy("inv_item_sk", "inv_warehouse_sk")
            .agg(
                *named(
                    latest="max(struct(inv_date_sk, file_date, inv_quantity_on_hand))"
                )
            )
            .select("*", "latest.*")
        )
        run_concurrently(
            warehouse.spark,
            partial(
                append_once,
                warehouse.table(MALFORMED_LINES),
                bad_lines(parsed_df),
                batch,
            ),
            partial(stock_table.overwrite, latest_df),
        )


def watch_drop_folder(
    warehouse: Warehouse, drop_folder: DropFolder, trigger_interval: str | None = None
) -> None:
    """Ingest new files from the drop folder, either once or every `trigger_interval`."""
    run_stream(
        warehouse,
        LATEST_STOCK.name,
        drop_folder.stream(),
        partial(take_deliveries, warehouse),
        TriggerConfig(trigger_interval),
    )


def update_alerts(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Merge a batch of sales and stock counts into the weekly aggregates and recompute the affected weeks' alerts."""

    def merge_aggregates(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        aggregates = named(
            sum_qty_wk="sum(sum_qty_wk)",
            on_hand=LATEST_COUNT,
            d_date_sk="max(d_date_sk)",
        )
        return (
            existing_df.unionByName(batch_df)
            .groupBy(*WEEK_KEY, *STOCK_KEY)
            .agg(*aggregates)
        )

    stock_weeks = warehouse.table(STOCK_WEEKS)
    affected_partitions = merge_batch(stock_weeks, batch, merge_aggregates)
    warehouse.table(ALERTS).replace(
        affected_partitions,
        stock_weeks.read(affected_partitions).filter(
            is_low_stock("sum_qty_wk", "on_hand")
        ),
    )


def stream_inventory_files(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the archived inventory files from a drop folder and return the latest stock per item and warehouse."""
    warehouse = Warehouse(spark, warehouse_dir)
    watch_drop_folder(warehouse, archived_files(warehouse, Source(spark, source_dir)))
    return warehouse.read(LATEST_STOCK)


def stream_low_stock_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Raise and clear low-stock alerts as sales and inventory counts arrive, and return the active alerts."""
    warehouse = Warehouse(spark, warehouse_dir)
    streams = Source(spark, source_dir).streams(pace.files_per_batch)
    stock_events_df = union_by_name(
        streams.dated_lines().selectExpr(
            *WEEK_KEY, *STOCK_KEY, "quantity AS sum_qty_wk"
        ),
        streams.counts().select(*WEEK_KEY, *STOCK_KEY, "on_hand", "d_date_sk"),
    )
    run_stream(
        warehouse, ALERTS.name, stock_events_df, partial(update_alerts, warehouse), pace
    )
    return warehouse.read(ALERTS)
