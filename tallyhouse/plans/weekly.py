"""The weekly fact: sales and stock per warehouse, item and week.

`sales` accepts either dated order lines or the output of `daily_fact_to_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import named
from tallyhouse.functions.numbers import rounded_ratio, is_low_stock
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.calendar import WEEK_KEY, with_week_key
from tallyhouse.plans.sales import SALES_AGGREGATES
from tallyhouse.plans.stock import LATEST_COUNT, STOCK_KEY, dated_inventory

SOLD_WEEK_KEY = ("sold_yr_num", "sold_wk_num")


def aggregate_weekly_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate sales per warehouse, item and week, keyed by the week's Sunday. Weeks with net returns are kept."""
    return _select_weekly_columns(
        with_week_key(
            sales.groupBy(*STOCK_KEY, *WEEK_KEY).agg(*named(**SALES_AGGREGATES)),
            calendar,
        )
    )


def weekly_fact(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build the weekly fact using the legacy dashboard logic, with unrounded amounts.

    Stock is the sum of the week's inventory rows, and sales are counted once per inventory row. In a
    week with several Sundays, both are counted once per Sunday. `weekly_reconciliation` measures this
    fan-out, and `build_week_end_fact` avoids it.
    """
    weekly_df = _combine_sales_and_stock(
        sales, inventory, calendar, stock="sum(on_hand)", n_counts="count(on_hand)"
    )
    return _with_supply_metrics(
        _select_weekly_columns(
            weekly_df,
            "coalesce(stock, 0) * n_sundays AS inv_qty_wk",
            times="greatest(n_counts, 1) * n_sundays",
        )
    )


def build_week_end_fact(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build the weekly fact using stock from the week's last inventory date and counting each sale once."""
    weekly_df = _combine_sales_and_stock(sales, inventory, calendar, stock=LATEST_COUNT)
    return _with_supply_metrics(
        _select_weekly_columns(weekly_df, "coalesce(stock, 0) AS inv_qty_wk")
    )


def _combine_sales_and_stock(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame, **stock: str
) -> DataFrame:
    combined_df = union_by_name(
        sales.select(*STOCK_KEY, *WEEK_KEY, *SALES_AGGREGATES),
        dated_inventory(inventory, calendar),
    )
    weekly_df = combined_df.groupBy(*STOCK_KEY, *WEEK_KEY).agg(
        *named(**SALES_AGGREGATES, **stock)
    )
    return with_week_key(weekly_df.filter("quantity > 0"), calendar)


def _select_weekly_columns(
    weekly_df: DataFrame, *extra_cols: str, times: str | None = None
) -> DataFrame:
    multiplier = f" * ({times})" if times else ""
    return weekly_df.selectExpr(
        "warehouse_sk",
        "item_sk",
        "sold_wk_sk",
        "wk_num AS sold_wk_num",
        "yr_num AS sold_yr_num",
        f"quantity{multiplier} AS sum_qty_wk",
        f"sales_amt{multiplier} AS sum_amt_wk",
        f"net_profit{multiplier} AS sum_profit_wk",
        *extra_cols,
    )


def _with_supply_metrics(weekly_df: DataFrame) -> DataFrame:
    return weekly_df.selectExpr(
        "* EXCEPT (inv_qty_wk)",
        f"{rounded_ratio('sum_qty_wk', '7')} AS avg_qty_dy",
        "inv_qty_wk",
        f"{rounded_ratio('inv_qty_wk', 'sum_qty_wk')} AS wks_sply",
        f"{is_low_stock('sum_qty_wk', 'inv_qty_wk')} AS low_stock_flg_wk",
    )
