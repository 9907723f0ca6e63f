"""Approximate reports. Each task shuffles a small sketch per group instead of its raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import named
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.customers import filter_customer_purchases
from tallyhouse.sources.tables import Source

# 2**13 HyperLogLog registers give a standard error of 1.2%.
BUYER_SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch of this size has a maximum error of 0.043% of the lines. A 0.45% threshold
# therefore finds every item with at least 0.5% of the lines and none with less than 0.4%.
MAX_TRACKED_ITEMS = 6000
HEAVY_HITTER_THRESHOLD = 0.0045

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def estimate_weekly_buyers(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and week. The rolling four-week count unions the weekly sketches."""
    purchases = filter_customer_purchases(lines).select(
        "item_sk", "week_start", "bill_customer_sk"
    )
    weekly_sketches = (
        join_lookup(purchases, items.select("item_sk", "i_category"), "item_sk")
        .groupBy("week_start", "i_category")
        .agg(
            *named(
                lines="count(*)",
                buyers=f"hll_sketch_agg(bill_customer_sk, {BUYER_SKETCH_BITS})",
            )
        )
    )
    return (
        weekly_sketches.selectExpr("*", "explode(array(0, 7, 14, 21)) AS days_later")
        .groupBy(*named(week_start="date_add(week_start, days_later)"), "i_category")
        .agg(
            *named(
                n_lines="max(IF(days_later = 0, lines, NULL))",
                buyers_wk="max(IF(days_later = 0, hll_sketch_estimate(buyers), NULL))",
                buyers_4wk="hll_sketch_estimate(hll_union_agg(buyers))",
            )
        )
        .filter("n_lines IS NOT NULL")
    )


def estimate_supply_quantiles(weekly: DataFrame) -> DataFrame:
    """Estimate quantiles of weeks of supply per year and warehouse."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    return (
        weekly.groupBy("sold_yr_num", "warehouse_sk")
        .agg(
            *named(
                n_rows="count(*)",
                found=f"percentile_approx(wks_sply, array({probabilities}), {QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "* EXCEPT (found)",
            *(f"found[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(lines: DataFrame) -> DataFrame:
    """Return the items that account for roughly 0.5% or more of a warehouse's lines, with approximate counts."""
    merge_aggregates = {
        "total_lines": "sum(total_lines)",
        "sketch": f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS})",
    }
    return (
        lines.selectExpr(
            "warehouse_sk",
            "item_sk",
            f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
        )
        .groupBy("warehouse_sk", "merge_group")
        .agg(
            *named(
                total_lines="count(*)",
                sketch=f"approx_top_k_accumulate(item_sk, {MAX_TRACKED_ITEMS})",
            )
        )
        .groupBy("warehouse_sk")
        .agg(*named(**merge_aggregates))
        .selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {int(2 / HEAVY_HITTER_THRESHOLD)})) AS (item_sk, approx_lines)",
        )
        .filter(f"approx_lines >= {HEAVY_HITTER_THRESHOLD} * total_lines")
        .select("warehouse_sk", "item_sk", "approx_lines", "total_lines")
    )


def approx_weekly_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report weekly and rolling four-week estimates of distinct buyers per item category."""
    source = Source(spark, source_dir)
    return estimate_weekly_buyers(source.dated_lines(), source.items())


def approx_supply_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report approximate weeks-of-supply quantiles per warehouse and year, to help set low-supply thresholds."""
    return estimate_supply_quantiles(Source(spark, source_dir).weekly_fact())


def approx_heavy_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the items that account for a large share of each warehouse's order lines."""
    return find_heavy_hitters(Source(spark, source_dir).lines())
