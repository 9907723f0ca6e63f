"""Item sales reports: channel mix, category rollups, rankings, co-purchases and year-over-year growth.

Sales are pre-aggregated to one row per item and period, so best-selling items do not skew
the downstream windows and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import named
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.ordered import with_rank, with_running_totals
from tallyhouse.operators.pairs import find_frequent_pairs
from tallyhouse.plans.calendar import WEEK_KEY
from tallyhouse.plans.sales import SALES_AGGREGATES, aggregate_item_sales
from tallyhouse.sources.tables import Source


def build_sales_rollup(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Roll up sales at five levels: grand total, year, week, category and class.

    Each item belongs to one class, so item counts are additive up to the week level. Year and total levels
    count only an item's first week in the period. This gives exact distinct counts without a distinct aggregate.
    """
    previous_year_expr = (
        "lag(yr_num) OVER (PARTITION BY item_sk ORDER BY yr_num, wk_num)"
    )
    rollup_columns = [*WEEK_KEY, "i_category", "i_class"]
    class_totals = (
        aggregate_item_sales(lines, *WEEK_KEY)
        .selectExpr("*", f"{previous_year_expr} AS previous_year")
        .join(items, "item_sk", "left")
        .groupBy(*rollup_columns)
        .agg(
            *named(
                **SALES_AGGREGATES,
                sold="count(*)",
                first_in_year="count_if(NOT previous_year <=> yr_num)",
                first_ever="count_if(previous_year IS NULL)",
            )
        )
    )
    rollup_totals = class_totals.rollup(*rollup_columns).agg(
        *named(
            rolled_up="bit_count(grouping_id())",
            sum_qty="sum(quantity)",
            sum_amt="double(sum(sales_amt))",
            sum_profit="double(sum(net_profit))",
            item_counts="array(sum(sold), sum(sold), sum(sold), sum(first_in_year), sum(first_ever))",
        )
    )
    return rollup_totals.filter("sum_qty IS NOT NULL").selectExpr(
        "array('class', 'category', 'week', 'year', 'total')[rolled_up] AS level",
        *rollup_columns,
        "sum_qty",
        "sum_amt",
        "sum_profit",
        "item_counts[rolled_up] AS n_items",
    )


def compute_channel_mix(lines: DataFrame) -> DataFrame:
    """Pivot each item's weekly sales into catalog and web columns."""
    return (
        lines.selectExpr("*", "channel = 'web' AS on_web")
        .groupBy(*WEEK_KEY, "item_sk")
        .agg(
            *named(
                catalog_qty="sum(IF(on_web, 0, quantity))",
                web_qty="sum(IF(on_web, quantity, 0))",
                by_catalog="sum(IF(on_web, 0, sales_amt))",
                by_web="sum(IF(on_web, sales_amt, 0))",
                channels="CASE WHEN every(on_web) THEN 'web' WHEN any(on_web) THEN 'both' ELSE 'catalog' END",
            )
        )
        .selectExpr(
            *WEEK_KEY,
            "item_sk",
            "catalog_qty",
            "web_qty",
            "double(by_catalog) AS catalog_amt",
            "double(by_web) AS web_amt",
            f"{safe_divide('by_web', 'by_catalog + by_web')} AS web_share",
            "channels",
        )
    )


def find_rank_movers(lines: DataFrame, places: int = 10) -> DataFrame:
    """Return the top `places` items per week and direction by week-over-week change in sales amount rank."""
    ranked = with_rank(
        aggregate_item_sales(lines, "week_start").select(
            "item_sk", "week_start", "sales_amt"
        ),
        ["week_start"],
        "sales_amt",
        "item_rank",
    )
    item_window = "PARTITION BY item_sk ORDER BY week_start"
    prev_rank_expr = f"IF(lag(week_start) OVER ({item_window}) = week_start - 7, lag(item_rank) OVER ({item_window}), NULL)"
    rank_change_window = (
        "PARTITION BY week_start, direction ORDER BY abs(rank_gain) DESC, item_sk"
    )
    return (
        ranked.selectExpr("*", f"{prev_rank_expr} AS prev_rank")
        .filter("prev_rank != item_rank")
        .selectExpr(
            "week_start",
            "item_sk",
            "IF(prev_rank > item_rank, 'up', 'down') AS direction",
            "double(sales_amt) AS sum_amt",
            "item_rank",
            "prev_rank",
            "prev_rank - item_rank AS rank_gain",
        )
        .selectExpr("*", f"row_number() OVER ({rank_change_window}) AS place")
        .filter(f"place <= {places}")
        .drop("place")
    )


def compute_year_over_year(lines: DataFrame) -> DataFrame:
    """Compare each item's weekly and year-to-date sales amounts with the prior year.

    Each week is also emitted as a prior-year row of the next year, so one window yields all four amounts.
    """
    explode_years_expr = (
        "inline(array(struct(yr_num, sales_amt AS own, NULL AS past),"
        " struct(yr_num + 1 AS yr_num, NULL AS own, sales_amt AS past)))"
    )
    ytd_window = "PARTITION BY item_sk, yr_num ORDER BY wk_num"
    return (
        aggregate_item_sales(lines, *WEEK_KEY)
        .selectExpr("item_sk", "wk_num", explode_years_expr)
        .selectExpr(
            "*",
            f"max(past) OVER ({ytd_window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW) AS same_week",
            f"sum(own) OVER ({ytd_window}) AS own_to_date",
            f"sum(past) OVER ({ytd_window}) AS past_to_date",
        )
        .filter("own IS NOT NULL")
        .selectExpr(
            "item_sk",
            *WEEK_KEY,
            "double(own) AS sum_amt",
            "double(same_week) AS prev_amt",
            f"{safe_divide('own - same_week', 'same_week')} AS growth",
            "double(own_to_date) AS ytd_amt",
            "double(coalesce(past_to_date, 0)) AS prev_ytd_amt",
        )
    )


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank items by yearly sales: A until the cumulative share reaches `a_percent`, B until `b_percent`, then C."""
    yearly_sales = (
        aggregate_item_sales(lines, "yr_num")
        .filter("sales_amt > 0")
        .selectExpr("yr_num", "item_sk", "sales_amt", "-sales_amt AS largest_first")
    )
    cumulative_sales = with_running_totals(
        yearly_sales,
        ["yr_num"],
        ["largest_first", "item_sk"],
        amount="sales_amt",
        items="1",
    )
    scaled_preceding_expr = "100 * (running_amount - sales_amt)"
    return cumulative_sales.selectExpr(
        "yr_num",
        "item_sk",
        "double(sales_amt) AS sum_amt",
        "running_items AS position",
        f"{safe_divide('running_amount', 'total_amount')} AS cum_share",
        f"""CASE WHEN {scaled_preceding_expr} < {a_percent} * total_amount THEN 'A'
                 WHEN {scaled_preceding_expr} < {b_percent} * total_amount THEN 'B' ELSE 'C' END AS abc_class""",
    )


def find_co_purchased_items(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the item pairs that appear together in at least `min_orders` orders, with their lift."""
    basket_items = sales.filter("quantity > 0").selectExpr(
        "channel", "order_number AS basket", "item_sk AS item"
    )
    return find_frequent_pairs(basket_items, min_orders).selectExpr(
        "item_a",
        "item_b",
        "shared AS n_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "lift",
    )


def weekly_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report a sales drill-down from the grand total through year, week and category to item class."""
    source = Source(spark, source_dir)
    return build_sales_rollup(source.dated_lines(), source.items())


def channel_mix_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report catalog versus web sales per item and week."""
    return compute_channel_mix(Source(spark, source_dir).dated_lines())


def item_rank_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the ten largest gains and ten largest drops in each week's item sales ranking."""
    return find_rank_movers(Source(spark, source_dir).dated_lines())


def item_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each item's weekly and year-to-date sales versus the prior year."""
    return compute_year_over_year(Source(spark, source_dir).dated_lines())


def item_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify items as A, B or C by their share of yearly sales, to prioritize stock control."""
    return assign_abc_classes(Source(spark, source_dir).dated_lines())


def items_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report item pairs that are frequently ordered together, as candidates for stocking in the same warehouse."""
    return find_co_purchased_items(Source(spark, source_dir).sales())
