"""Incremental replication of sales, keeping only the latest version of each order line."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.functions.columns import named
from tallyhouse.functions.dates import date_key_expr, week
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.sales import LINE_KEY, get_latest_order_lines
from tallyhouse.sources.sales_files import IndexedSource
from tallyhouse.sources.tables import Source
from tallyhouse.storage.scratch import materialized
from tallyhouse.storage.table import Table, TableSpec
from tallyhouse.storage.warehouse import Warehouse

# Partitioned by the week of each line's latest load. Any redelivery comes soon, so old partitions stop changing.
SALES_LINES = TableSpec(
    "raw",
    "sales_lines",
    schemas.CHANNEL_SALES_LINE,
    week(date_key_expr("CAST(loaded_at AS DATE)")),
)

BATCH_CUTOFFS = (datetime(2022, 7, 1), datetime(2023, 1, 1), None)

# Maps (partition, channel) to its (min, max) order number.
OrderRanges = dict[tuple[int, str], tuple[int, int]]


def upsert_lines(warehouse: Warehouse, batch_df: DataFrame, **metadata: Any) -> None:
    """Upsert sales rows into the stored order lines. Batches may arrive out of order or be replayed.

    The batch is read once. Only partitions that contain an existing version of one of its lines are rewritten.
    """
    table = warehouse.table(SALES_LINES)
    with materialized(batch_df) as df:
        batch_ranges = compute_order_ranges(df)
        matched_df = read_lines_in_ranges(table, batch_ranges).join(
            df.select(*LINE_KEY).distinct(), list(LINE_KEY), "left_semi"
        )
        partitions = table.partitions_of(matched_df)
        ranges = _get_stored_ranges(table)
        for key, bounds in batch_ranges.items():
            ranges[key] = _merge_ranges([bounds, ranges.get(key, bounds)])
        order_stats = [[*key, *bounds] for key, bounds in ranges.items()]
        table.replace(
            partitions,
            get_latest_order_lines(table.read(partitions).unionByName(df)),
            orders=order_stats,
            **metadata,
        )


def compute_order_ranges(sales_df: DataFrame) -> OrderRanges:
    """Return the min and max order number per target partition and channel. Each channel numbers its own orders."""
    grouped = sales_df.groupBy(*named(partition=SALES_LINES.partition_by), "channel")
    ranges_df = grouped.agg(
        *named(lowest="min(order_number)", highest="max(order_number)")
    ).filter("lowest IS NOT NULL")
    return {
        (partition, channel): (low, high)
        for partition, channel, low, high in ranges_df.collect()
    }


def read_lines_in_ranges(table: Table, ranges: OrderRanges) -> DataFrame:
    """Read the stored lines in each channel's overall order number range, pruning non-overlapping partitions."""
    channel_ranges = {
        channel: _merge_ranges(
            [bounds for (_, ch), bounds in ranges.items() if ch == channel]
        )
        for _, channel in ranges
    }
    partitions = {
        partition
        for (partition, channel), (low, high) in _get_stored_ranges(table).items()
        if channel in channel_ranges
        and low <= channel_ranges[channel][1]
        and high >= channel_ranges[channel][0]
    }
    predicates = (
        f"channel = '{ch}' AND order_number BETWEEN {low}L AND {high}L"
        for ch, (low, high) in channel_ranges.items()
    )
    return table.read(partitions).filter(" OR ".join(predicates) or "false")


def upsert_new_lines(
    warehouse: Warehouse, source: IndexedSource, loaded_before: datetime | None = None
) -> None:
    """Upsert unprocessed source rows, optionally limited to those loaded before `loaded_before`.

    Progress is tracked per file, so late-arriving files are read regardless of how old their load timestamps are.
    """
    metadata = warehouse.table(SALES_LINES).notes
    last_arrival = metadata.get("arrivals", 0)
    watermark = datetime.fromisoformat(metadata.get("read_before", "0001-01-01"))
    new_watermark = max(loaded_before or datetime.max, watermark)
    if (source.arrivals, new_watermark) == (last_arrival, watermark):
        return
    new_files = source.files_where(f"arrival > {last_arrival}")
    deferred = source.files_where(f"arrival <= {last_arrival}").loaded_since(watermark)
    cutoff = None if new_watermark == datetime.max else new_watermark
    pending_df = union_by_name(
        new_files.loaded_before(cutoff).sales(), deferred.loaded_before(cutoff).sales()
    )
    upsert_lines(
        warehouse,
        pending_df,
        arrivals=source.arrivals,
        read_before=new_watermark.isoformat(),
    )


def _get_stored_ranges(table: Table) -> OrderRanges:
    return {
        (partition, channel): (low, high)
        for partition, channel, low, high in table.notes.get("orders", [])
    }


def _merge_ranges(ranges: list[tuple[int, int]]) -> tuple[int, int]:
    return min(low for low, _ in ranges), max(high for _, high in ranges)


def sales_lines_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_cutoffs: Sequence[datetime | None] = BATCH_CUTOFFS,
) -> DataFrame:
    """Upsert sales in one batch per load time cutoff and return the latest version of each order line."""
    warehouse = Warehouse(spark, warehouse_dir)
    source = IndexedSource(warehouse, Source(spark, source_dir))
    for cutoff in batch_cutoffs:
        upsert_new_lines(warehouse, source, cutoff)
    return warehouse.read(SALES_LINES)
