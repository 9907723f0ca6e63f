"""Inventory reports: weeks of supply, idle stock, reorder points and warehouse transfers.

Sales lines and stock counts are pre-aggregated by item, warehouse and day or week before window functions
are applied. A window over an item's history thus has at most one row per calendar day, regardless of sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import named
from tallyhouse.functions.numbers import rounded_ratio, is_low_stock, safe_divide
from tallyhouse.operators.frames import collect_scalar
from tallyhouse.plans.calendar import WEEK_KEY
from tallyhouse.plans.stock import (
    LATEST_COUNT,
    STOCK_KEY,
    build_daily_ledger,
    build_period_ledger,
)
from tallyhouse.sources.tables import Source

_DAILY_STOCK_WINDOW = "PARTITION BY item_sk, warehouse_sk ORDER BY d_date"
_CUMULATIVE_SOLD = f"coalesce(sum(sold) OVER ({_DAILY_STOCK_WINDOW}), 0)"


def aggregate_weekly_inventory(inventory: DataFrame) -> DataFrame:
    """Aggregate inventory by week, item and warehouse into a row count, total quantity and latest quantity."""
    return inventory.groupBy(*WEEK_KEY, *STOCK_KEY).agg(
        *named(
            n_rows="count(*)",
            sum_on_hand="sum(on_hand)",
            last_date_sk="max(d_date_sk)",
            week_end_on_hand=LATEST_COUNT,
        )
    )


def compute_pooled_supply(sales_lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute weeks of supply per item and week, summing end-of-week stock across all warehouses."""
    return (
        build_period_ledger(sales_lines, inventory, *WEEK_KEY)
        .groupBy(*WEEK_KEY, "item_sk")
        .agg(
            *named(
                sum_qty_wk="sum(sold)",
                inv_on_hand_qty_wk="coalesce(sum(on_hand), 0)",
                n_warehouses="count(on_hand)",
            )
        )
        .filter("sum_qty_wk > 0")
        .selectExpr(
            "*",
            f"{rounded_ratio('inv_on_hand_qty_wk', 'sum_qty_wk')} AS wks_sply",
            f"{is_low_stock('sum_qty_wk', 'inv_on_hand_qty_wk')} AS low_stock_flg_wk",
        )
    )


def find_weeks_with_low_stock_days(
    sales_lines: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Find weeks in which an item's sales on any single day exceeded its warehouse's end-of-week stock."""
    group_keys = [*WEEK_KEY, "warehouse_sk", "item_sk"]
    week_window = f"PARTITION BY {', '.join([*STOCK_KEY, *WEEK_KEY])}"
    week_end_stock = (
        f"max_by(on_hand, IF(on_hand IS NULL, NULL, d_date)) OVER ({week_window})"
    )
    return (
        build_daily_ledger(sales_lines, inventory, "d_date_sk", *WEEK_KEY)
        .selectExpr("*", f"coalesce({week_end_stock}, 0) AS inv_qty_wk")
        .filter("sold > 0 AND sold > inv_qty_wk")
        .groupBy(*group_keys, "inv_qty_wk")
        .agg(
            *named(
                low_days="count(*)",
                first_low_date_sk="min(d_date_sk)",
                max_daily_qty="max(sold)",
            )
        )
    )


def compute_trailing_supply(
    sales_lines: DataFrame, stock_counts: DataFrame
) -> DataFrame:
    """Compute weeks of supply for each week with a stock count, using sales from that week and the previous three."""
    window_4wk = "PARTITION BY item_sk, warehouse_sk ORDER BY week_start RANGE BETWEEN 21 PRECEDING AND CURRENT ROW"
    return (
        build_period_ledger(sales_lines, stock_counts, "week_start")
        .selectExpr(
            *STOCK_KEY,
            "week_start",
            "on_hand",
            f"coalesce(sum(sold) OVER ({window_4wk}), 0) AS qty_4wk",
        )
        .filter("on_hand IS NOT NULL")
        .selectExpr("*", f"4 * {safe_divide('on_hand', 'qty_4wk')} AS wks_sply_4wk")
    )


def find_idle_stock(
    sales_lines: DataFrame,
    stock_counts: DataFrame,
    items: DataFrame,
    idle_days: int = 56,
) -> DataFrame:
    """Find stock with no sales in the `idle_days` days ending on its count date, valued at cost. Ignores returns."""
    last_sale = f"max(IF(sold IS NULL, NULL, d_date)) OVER ({_DAILY_STOCK_WINDOW})"
    idle_stock = (
        build_daily_ledger(sales_lines.filter("quantity > 0"), stock_counts)
        .selectExpr(
            *STOCK_KEY,
            "d_date AS count_date",
            "on_hand",
            f"{last_sale} AS last_sold_date",
        )
        .selectExpr("*", "bigint(datediff(count_date, last_sold_date)) AS idle_days")
        .filter(f"on_hand > 0 AND (idle_days IS NULL OR idle_days >= {idle_days})")
    )
    return idle_stock.join(items, "item_sk", "left").selectExpr(
        *idle_stock.columns, "double(on_hand * i_wholesale_cost) AS stock_value"
    )


def compute_stock_positions(
    sales_lines: DataFrame, stock_counts: DataFrame
) -> DataFrame:
    """Estimate stock on hand for each day with sales: the latest count as of that day minus subsequent sales."""
    count_struct = "IF(on_hand IS NULL, NULL, struct(d_date, on_hand, sold_so_far))"
    return (
        build_daily_ledger(sales_lines.filter("warehouse_sk IS NOT NULL"), stock_counts)
        .selectExpr("*", f"{_CUMULATIVE_SOLD} AS sold_so_far")
        .selectExpr(
            "*", f"last({count_struct}, true) OVER ({_DAILY_STOCK_WINDOW}) AS counted"
        )
        .filter("sold IS NOT NULL")
        .selectExpr(
            *STOCK_KEY,
            "d_date AS sold_date",
            "sold AS daily_qty",
            "counted.d_date AS count_date",
            "counted.on_hand AS counted_qty",
            "counted.on_hand - (sold_so_far - counted.sold_so_far) AS est_on_hand",
        )
    )


def infer_receipts(sales_lines: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Infer receipts from consecutive stock counts and the sales between them. Negative values indicate shrinkage."""
    return (
        build_daily_ledger(sales_lines, stock_counts)
        .selectExpr("*", f"{_CUMULATIVE_SOLD} AS sold_so_far")
        .filter("on_hand IS NOT NULL")
        .selectExpr(
            *STOCK_KEY,
            "d_date AS count_date",
            f"lag(d_date) OVER ({_DAILY_STOCK_WINDOW}) AS prev_date",
            "on_hand",
            f"lag(on_hand) OVER ({_DAILY_STOCK_WINDOW}) AS prev_on_hand",
            f"sold_so_far - lag(sold_so_far) OVER ({_DAILY_STOCK_WINDOW}) AS sold_qty",
        )
        .filter("prev_date IS NOT NULL")
        .selectExpr("*", "on_hand - prev_on_hand + sold_qty AS implied_receipts")
    )


def compute_turnover(sales_lines: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Compute turnover (units sold / average end-of-week stock) and stockout weeks per year, item and warehouse."""
    return (
        build_period_ledger(sales_lines, stock_counts, *WEEK_KEY)
        .groupBy("yr_num", *STOCK_KEY)
        .agg(
            *named(
                n_weeks="count(on_hand)",
                avg_stock="avg(on_hand)",
                stockout_weeks="count_if(on_hand <= 0)",
                sold_qty="coalesce(sum(sold), 0)",
            )
        )
        .filter("n_weeks > 0")
        .selectExpr("*", f"{safe_divide('sold_qty', 'avg_stock')} AS turns")
    )


def compute_reorder_points(
    sales_lines: DataFrame,
    stock_counts: DataFrame,
    weeks: int = 26,
    lead_weeks: float = 2,
    safety_factor: float = 1.65,
) -> DataFrame:
    """Compute reorder points as expected lead-time demand plus safety stock.

    Demand is measured over `weeks` seven-day periods ending at the latest stock count. Periods without sales
    contribute nothing to the sum or the sum of squares, so they do not need to be zero-filled.
    """
    last_day = collect_scalar(stock_counts, "coalesce(max(d_date_sk), 0)")

    def filter_to_lookback(df: DataFrame) -> DataFrame:
        recent_df = df.filter(
            f"d_date_sk > {last_day - 7 * weeks} AND d_date_sk <= {last_day}"
        )
        return recent_df.selectExpr("*", f"({last_day} - d_date_sk) div 7 AS weeks_ago")

    variance = f"double({weeks} * squares - demand * demand) / {weeks * (weeks - 1)}"
    reorder_point = f"{lead_weeks}D * mean_demand + {safety_factor}D * sqrt({lead_weeks}) * sd_demand"
    return (
        build_period_ledger(
            filter_to_lookback(sales_lines),
            filter_to_lookback(stock_counts),
            "weeks_ago",
        )
        .selectExpr("*", "CAST(coalesce(sold, 0) AS DECIMAL(19,0)) AS units")
        .groupBy(*STOCK_KEY)
        .agg(
            *named(
                on_hand="min_by(on_hand, IF(on_hand IS NULL, NULL, weeks_ago))",
                demand="sum(units)",
                squares="sum(units * units)",
            )
        )
        .filter("on_hand IS NOT NULL")
        .selectExpr(
            *STOCK_KEY,
            "on_hand",
            f"double(demand) / {weeks} AS mean_demand",
            f"sqrt({variance}) AS sd_demand",
        )
        .selectExpr("*", f"{reorder_point} AS reorder_point")
        .selectExpr("*", "on_hand < reorder_point AS reorder")
    )


def plan_transfers(
    sales_lines: DataFrame, stock_counts: DataFrame, reserve_weeks: int = 2
) -> DataFrame:
    """Plan weekly transfers from warehouses with over `reserve_weeks` weeks of supply to those with under one.

    The largest shortage is filled first, from the largest surplus. Shortages and surpluses each get a running
    total. With both sets of totals sorted together, each interval between consecutive values maps to one
    shortage and one surplus and becomes one transfer. This avoids a cross join between warehouses.
    """
    stock = "greatest(on_hand, 0)"
    demand = "greatest(sold, 0)"
    item_week_window = "PARTITION BY item_sk, week_start"
    descending_window = f"{item_week_window} ORDER BY reach DESC"
    running_totals = (
        build_period_ledger(sales_lines, stock_counts, "week_start")
        .filter("on_hand IS NOT NULL")
        .selectExpr(
            "week_start",
            *STOCK_KEY,
            f"{demand} > {stock} AS in_need",
            f"greatest({demand} - {stock}, {stock} - {reserve_weeks} * {demand}) AS units",
        )
        .filter("units > 0")
        .repartition("item_sk", "week_start")
        .selectExpr(
            "*",
            f"sum(units) OVER ({item_week_window}, in_need ORDER BY units DESC, warehouse_sk) AS reach",
        )
    )
    return running_totals.selectExpr(
        "week_start",
        "item_sk",
        f"last(IF(in_need, NULL, warehouse_sk), true) OVER ({descending_window}) AS from_warehouse_sk",
        f"last(IF(in_need, warehouse_sk, NULL), true) OVER ({descending_window}) AS to_warehouse_sk",
        f"reach - lead(reach, 1, 0) OVER ({descending_window}) AS quantity",
    ).filter(
        "quantity > 0 AND from_warehouse_sk IS NOT NULL AND to_warehouse_sk IS NOT NULL"
    )


def inventory_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report inventory by calendar week, showing end-of-week stock and weeks with multiple stock counts."""
    return aggregate_weekly_inventory(Source(spark, source_dir).dated_inventory())


def item_supply_all_warehouses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report weeks of supply and the low-stock flag per item, with stock pooled across all warehouses."""
    source = Source(spark, source_dir)
    return compute_pooled_supply(source.dated_lines(), source.dated_inventory())


def low_stock_any_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the low-stock rule at daily grain: report weeks in which any day's sales exceeded end-of-week stock."""
    source = Source(spark, source_dir)
    return find_weeks_with_low_stock_days(
        source.dated_lines(), source.dated_inventory()
    )


def trailing_weeks_of_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report weeks of supply from trailing four-week sales, including stocked items with no sales that week."""
    source = Source(spark, source_dir)
    return compute_trailing_supply(source.dated_lines(), source.counts())


def dead_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report stock with no sales for eight weeks, and its value. The sales-driven weekly fact omits this stock."""
    source = Source(spark, source_dir)
    return find_idle_stock(source.dated_lines(), source.counts(), source.items())


def daily_stock_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report estimated closing stock for each day with sales, from the latest count and subsequent sales."""
    source = Source(spark, source_dir)
    return compute_stock_positions(source.dated_lines(), source.counts())


def implied_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report receipts and shrinkage between stock counts, derived from sales and the change in stock."""
    source = Source(spark, source_dir)
    return infer_receipts(source.dated_lines(), source.counts())


def inventory_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report annual inventory turnover and stockout weeks per item and warehouse."""
    source = Source(spark, source_dir)
    return compute_turnover(source.dated_lines(), source.counts())


def reorder_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the reorder point per stocked item and warehouse from 26 weeks of demand, flagging stock below it."""
    source = Source(spark, source_dir)
    return compute_reorder_points(source.dated_lines(), source.counts())


def stock_transfer_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propose weekly transfers from warehouses with surplus stock to those with less than a week of supply."""
    source = Source(spark, source_dir)
    return plan_transfers(source.dated_lines(), source.counts())
