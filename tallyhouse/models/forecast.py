"""Weekly demand forecasting per item.

Seasonality is estimated across all items, since a single item's sales are too noisy. An item's deseasonalized
level is a blend of its moving averages, with weights fitted across all items. Weeks are indexed relative
to the cutoff, so only negative weeks are known at forecast time.
"""

from __future__ import annotations

from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import named
from tallyhouse.functions.dates import date_literal, weeks_since
from tallyhouse.models.fitting import fit_blend
from tallyhouse.plans.sales import aggregate_item_sales
from tallyhouse.sources.tables import Source
from tallyhouse.storage.scratch import materialize

WEEKS_PER_YEAR = 52
WEEKS_PER_QUARTER = 13

# The moving averages to blend, with their lookback windows in weeks.
MOVING_AVERAGE_WINDOWS = {
    "week_mean": 1,
    "month_mean": 4,
    "quarter_mean": WEEKS_PER_QUARTER,
    "year_mean": WEEKS_PER_YEAR,
}

# Number of earlier forecast origins used to fit the blend. Their outcomes are known by the cutoff.
NUM_BACKTESTS = 6


def forecast_demand(lines: DataFrame, cutoff: date, horizon: int = 4) -> DataFrame:
    """Return each item's forecast and actual quantity for the `horizon` weeks starting at `cutoff`, a Sunday."""
    weekly_sales = materialize(
        aggregate_item_sales(lines, "week_start")
        .selectExpr("item_sk", f"{weeks_since(cutoff)} AS week", "quantity")
        .filter(f"week < {horizon}")
    )
    seasonal_index = _seasonal_index_expr(
        weekly_sales,
        range(
            -WEEKS_PER_YEAR - max(horizon * NUM_BACKTESTS, WEEKS_PER_QUARTER), horizon
        ),
    )
    features = materialize(
        _build_origin_features(weekly_sales, seasonal_index, horizon)
    )
    # Sales variance grows with the level, so bestsellers would dominate an unweighted fit.
    level_expr = fit_blend(
        features.filter("origin < 0"),
        list(MOVING_AVERAGE_WINDOWS),
        "outcome",
        weight="1 / (1 + abs(quarter_mean))",
    )
    return (
        features.filter("origin = 0")
        .selectExpr(
            "item_sk",
            f"greatest({level_expr}, 0) AS level",
            "posexplode(actuals) AS (week, actual_qty)",
        )
        .selectExpr(
            "item_sk",
            f"date_add({date_literal(cutoff)}, 7 * week) AS week_start",
            "actual_qty",
            f"level * {seasonal_index} AS forecast_qty",
        )
    )


def _seasonal_index_expr(weekly_sales: DataFrame, weeks: range) -> str:
    """Return a SQL expression for the seasonal index of any `week` in `weeks`.

    The index is total sales across items relative to the weekly mean of the quarter before the cutoff. Future weeks
    use the same ratio from a year earlier, averaged over a centered three-week window.
    The index defaults to 1 where the history is too short or too sparse.
    """
    history = weekly_sales.filter(f"week BETWEEN {weeks.start} AND -1 AND quantity > 0")
    volumes = dict(history.groupBy("week").sum("quantity").collect())

    def compute_index(week: int) -> float:
        window, origin = (
            ([week], 0)
            if week < 0
            else (
                range(week - WEEKS_PER_YEAR - 1, week - WEEKS_PER_YEAR + 2),
                -WEEKS_PER_YEAR,
            )
        )
        quarter = range(origin - WEEKS_PER_QUARTER, origin)
        if not volumes.keys() >= {*window, *quarter}:
            return 1.0
        return fmean(map(volumes.get, window)) / fmean(map(volumes.get, quarter))

    return f"get(array({', '.join(f'{compute_index(week)}D' for week in weeks)}), int(week - ({weeks.start})))"


def _build_origin_features(
    weekly_sales: DataFrame, seasonal_index: str, horizon: int
) -> DataFrame:
    """Compute deseasonalized moving averages and subsequent sales for each item and forecast origin."""

    def mean_level_expr(start: str, end: str) -> str:
        weeks_on_sale = f"greatest({end} - greatest({start}, min(week)), 1)"
        return f"sum(IF(week >= {start} AND week < {end}, level, 0)) / {weeks_on_sale}"

    actuals = ", ".join(
        f"sum(IF(week = origin + {offset}, quantity, 0))" for offset in range(horizon)
    )
    # Multiples of 1/1024 sum exactly in floating point, so the forecast does not depend on row order.
    return (
        weekly_sales.selectExpr(
            "*", f"rint(quantity / {seasonal_index} * 1024) / 1024 AS level"
        )
        .selectExpr(
            "*",
            f"explode(sequence({-horizon * NUM_BACKTESTS}, 0, {horizon})) AS origin",
        )
        .groupBy("item_sk", "origin")
        .agg(
            *named(
                **{
                    name: mean_level_expr(f"origin - {weeks}", "origin")
                    for name, weeks in MOVING_AVERAGE_WINDOWS.items()
                },
                outcome=mean_level_expr("origin", f"origin + {horizon}"),
                actuals=f"array({actuals})",
                first_week="min(week)",
            )
        )
        .filter("first_week < origin")
    )


def weekly_demand_forecast(
    spark: SparkSession, source_dir: str, cutoff: date = date(2022, 10, 2)
) -> DataFrame:
    """Forecast each item's quantity for the four weeks starting at `cutoff` from earlier sales, alongside actuals."""
    return forecast_demand(Source(spark, source_dir).dated_lines(), cutoff)
