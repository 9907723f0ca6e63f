"""Demand models: smoothed demand rates, anomaly detection and price elasticity.

Sales lines are aggregated by week first, so an item's series has at most one row per calendar week at any sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import named
from tallyhouse.plans.calendar import WEEK_KEY
from tallyhouse.plans.sales import aggregate_item_sales
from tallyhouse.plans.stock import STOCK_KEY
from tallyhouse.sources.tables import Source


def compute_croston_rates(lines: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Compute demand rates with Croston's method, smoothing demand size and interval at every week with demand."""
    previous = "try_element_at(done, -1)"
    decay = f"{1 - smoothing}D"
    alpha = f"{smoothing}D"
    interval = f"(datediff(week.week_start, {previous}.week_start) div 7)"
    next_state = f"""struct(
        week.week_start AS week_start,
        week.qty AS qty,
        coalesce({decay} * {previous}.smoothed_size + {alpha} * week.qty, week.qty) AS smoothed_size,
        coalesce({decay} * {previous}.smoothed_interval + {alpha} * {interval}, 1) AS smoothed_interval)"""
    result_type = "STRUCT<week_start DATE, qty BIGINT, smoothed_size DOUBLE, smoothed_interval DOUBLE>"
    empty_array = f"CAST(array() AS ARRAY<{result_type}>)"
    return (
        lines.filter("warehouse_sk IS NOT NULL")
        .groupBy(*STOCK_KEY, "week_start")
        .agg(*named(qty="sum(quantity)"))
        .filter("qty > 0")
        .groupBy(*STOCK_KEY)
        .agg(*named(weeks="sort_array(collect_list(struct(week_start, qty)))"))
        .selectExpr(
            *STOCK_KEY,
            f"inline(aggregate(weeks, {empty_array}, (done, week) -> concat(done, array({next_state}))))",
        )
        .selectExpr("*", "smoothed_size / smoothed_interval AS weekly_rate")
    )


def detect_weekly_anomalies(
    lines: DataFrame, min_weeks: int = 12, threshold: float = 5
) -> DataFrame:
    """Return the weeks whose quantity is more than `threshold` median absolute deviations from the item's median."""
    item_window = "OVER (PARTITION BY item_sk)"
    return (
        aggregate_item_sales(lines, *WEEK_KEY)
        .selectExpr(
            "item_sk",
            *WEEK_KEY,
            "quantity AS sum_qty",
            f"median(quantity) {item_window} AS median_qty",
            f"count(*) {item_window} AS n_weeks",
        )
        .filter(f"n_weeks >= {min_weeks}")
        .selectExpr(
            "* EXCEPT (n_weeks)",
            f"median(abs(sum_qty - median_qty)) {item_window} AS mad",
        )
        .selectExpr("*", "try_divide(sum_qty - median_qty, mad) AS score")
        .filter(f"abs(score) > {threshold}")
    )


def estimate_elasticities(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate elasticity per category by regressing log weekly quantity on log weekly price with item fixed effects.

    The slope is the ratio of the items' summed co-moments, so no design matrix with a column per item is needed.
    Prices are compared by cross-multiplying, because rounding in division can make equal prices differ.
    """
    item_window = "OVER (PARTITION BY item_sk ORDER BY yr_num, wk_num)"
    return (
        aggregate_item_sales(
            lines.filter("quantity > 0 AND sales_price > 0"), *WEEK_KEY
        )
        .selectExpr("*", "CAST(sales_amt * 100 AS DECIMAL(38,0)) AS cents")
        .selectExpr(
            "item_sk",
            "ln(quantity) AS y",
            f"cents * first(quantity) {item_window} AS at_own_price",
            f"first(cents) {item_window} * quantity AS at_first_price",
        )
        .selectExpr(
            "*",
            "log1p(double(at_own_price - at_first_price) / double(at_first_price)) AS x",
        )
        .groupBy("item_sk")
        .agg(
            *named(
                n_obs="count(*)",
                sxy="regr_sxy(y, x)",
                sxx="regr_sxx(y, x)",
                repriced="any(x != 0)",
            )
        )
        .filter("repriced")
        .join(items, "item_sk", "left")
        .groupBy("i_category")
        .agg(
            *named(
                n_items="count(*)", n_obs="sum(n_obs)", elasticity="sum(sxy) / sum(sxx)"
            )
        )
    )


def intermittent_demand_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the smoothed intermittent demand rate per item and warehouse for each week with demand."""
    return compute_croston_rates(Source(spark, source_dir).dated_lines())


def weekly_sales_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the weeks in which an item's sales were unusually high or low."""
    return detect_weekly_anomalies(Source(spark, source_dir).dated_lines())


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the price elasticity of weekly demand for each category, with item fixed effects."""
    source = Source(spark, source_dir)
    return estimate_elasticities(source.dated_lines(), source.items())
