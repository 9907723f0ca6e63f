"""One-week-ahead low-stock prediction per item and warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import weeks_since
from tallyhouse.functions.numbers import is_low_stock
from tallyhouse.models.fitting import fit_logistic_regression
from tallyhouse.plans.stock import STOCK_KEY, build_period_ledger
from tallyhouse.sources.tables import Source
from tallyhouse.storage.scratch import materialize

_QUANTITIES = (
    "on_hand",
    "sold",
    "stock_4wk",
    "stock_13wk",
    "demand_4wk",
    "demand_13wk",
)

FEATURES = (
    *(f"log1p(greatest({name}, 0))" for name in _QUANTITIES),
    "log1p(greatest(on_hand, 0) / (greatest(demand_13wk, 0) + 0.1))",
    "int(on_hand <= 0)",
    "int(low)",
    "selling_weeks",
)


def build_weekly_stock_features(
    lines: DataFrame, stock_counts: DataFrame, cutoff: date
) -> DataFrame:
    """Build rolling features and a next-week low-stock label for each item, warehouse and week with a stock count."""
    window_spec = "PARTITION BY item_sk, warehouse_sk ORDER BY week"
    month_window, quarter_window = (
        f"OVER ({window_spec} RANGE {weeks - 1} PRECEDING)" for weeks in (4, 13)
    )
    return (
        build_period_ledger(
            lines.filter("warehouse_sk IS NOT NULL"), stock_counts, "week_start"
        )
        .selectExpr(
            *STOCK_KEY,
            "week_start",
            f"{weeks_since(cutoff)} AS week",
            "on_hand",
            "coalesce(sold, 0) AS sold",
        )
        .selectExpr(
            "*", f"IF(on_hand IS NULL, NULL, {is_low_stock('sold', 'on_hand')}) AS low"
        )
        .selectExpr(
            "*",
            f"avg(on_hand) {month_window} AS stock_4wk",
            f"avg(on_hand) {quarter_window} AS stock_13wk",
            f"sum(sold) {month_window} / 4 AS demand_4wk",
            f"sum(sold) {quarter_window} / 13 AS demand_13wk",
            f"count_if(sold > 0) {quarter_window} AS selling_weeks",
            f"IF(lead(week) OVER ({window_spec}) = week + 1, lead(low) OVER ({window_spec}), NULL) AS next_low",
        )
        .filter("on_hand IS NOT NULL")
    )


def predict_low_stock(
    lines: DataFrame, stock_counts: DataFrame, cutoff: date
) -> DataFrame:
    """Predict next-week low-stock probability for each week with a stock count, starting at `cutoff`, a Sunday.

    The last week before the cutoff is excluded from training, since its label would leak data from after the cutoff.
    """
    features = materialize(build_weekly_stock_features(lines, stock_counts, cutoff))
    risk_expr = fit_logistic_regression(
        features.filter("week < -1 AND next_low IS NOT NULL"),
        FEATURES,
        "next_low",
        shrinkage=0.001,
    )
    return features.filter("week >= 0").selectExpr(
        *STOCK_KEY, "week_start", "next_low", f"{risk_expr} AS risk"
    )


def low_stock_risk(
    spark: SparkSession, source_dir: str, cutoff: date = date(2022, 10, 2)
) -> DataFrame:
    """Train on the weeks before `cutoff` and return the next-week low-stock risk from `cutoff` onward."""
    source = Source(spark, source_dir)
    return predict_low_stock(source.dated_lines(), source.counts(), cutoff)
