"""Stock counts joined to the calendar, and ledgers that combine them with sales."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import named
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.calendar import with_calendar

STOCK_KEY = ("item_sk", "warehouse_sk")

# SQL aggregate for the latest stock count, with same-day ties broken by the largest quantity. Date and quantity
# are packed into one decimal because comparing structs would force a sort aggregate instead of a hash aggregate.
LATEST_COUNT = (
    f"max_by(on_hand, on_hand + CAST(d_date_sk AS DECIMAL(10,0)) * {2**64}BD)"
)


def dated_inventory(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join inventory to the calendar, dropping null keys and unmatched dates. A null quantity becomes 0 `on_hand`."""
    valid_df = inventory.filter(
        "inv_item_sk IS NOT NULL AND inv_warehouse_sk IS NOT NULL"
    ).selectExpr(
        "inv_item_sk AS item_sk",
        "inv_warehouse_sk AS warehouse_sk",
        "inv_date_sk",
        "coalesce(inv_quantity_on_hand, 0) AS on_hand",
    )
    return with_calendar(valid_df, calendar, "inv_date_sk").drop("inv_date_sk")


def get_stock_counts(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join inventory to the calendar as in `dated_inventory`, but drop rows with a null quantity."""
    return dated_inventory(
        inventory.filter("inv_quantity_on_hand IS NOT NULL"), calendar
    )


def build_daily_ledger(
    lines: DataFrame, stock_counts: DataFrame, *calendar_cols: str
) -> DataFrame:
    """Aggregate sales lines and stock counts per item, warehouse, `d_date` and any additional `calendar_cols`.

    `sold` is the net quantity (null without sales) and `on_hand` is the largest count (null without counts).
    Each item has at most one row per warehouse and day regardless of sales volume, so window partitions
    over its history stay small.
    """
    combined_df = union_by_name(lines, stock_counts)
    return combined_df.groupBy(*STOCK_KEY, "d_date", *calendar_cols).agg(
        *named(sold="sum(quantity)", on_hand="max(on_hand)")
    )


def build_period_ledger(
    lines: DataFrame, stock_counts: DataFrame, *period_cols: str
) -> DataFrame:
    """Aggregate as in `build_daily_ledger`, but by week or another period. `on_hand` is the period's latest count."""
    return (
        union_by_name(lines, stock_counts)
        .groupBy(*STOCK_KEY, *period_cols)
        .agg(*named(sold="sum(quantity)", on_hand=LATEST_COUNT))
    )
