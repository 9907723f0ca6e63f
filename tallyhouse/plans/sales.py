"""Transformations from catalog and web order lines to the daily sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.functions.columns import named
from tallyhouse.functions.numbers import exact_profit
from tallyhouse.plans.calendar import with_calendar

CHANNEL_PREFIXES = {"catalog": "cs_", "web": "ws_"}

LINE_KEY = ("order_number", "item_sk", "channel")
DAILY_KEY = ("warehouse_sk", "item_sk", "sold_date_sk")

# The first matching rule determines a sales row's rejection reason.
REJECTION_RULES = {
    "no_date": "sold_date_sk IS NULL",
    "negative_date": "sold_date_sk < 0",
    "no_quantity": "quantity IS NULL",
    "no_price": "sales_price IS NULL",
}

SALES_AGGREGATES = {
    "quantity": "sum(quantity)",
    "sales_amt": "sum(sales_amt)",
    "net_profit": "sum(net_profit)",
}


def union_sales_channels(catalog_sales: DataFrame, web_sales: DataFrame) -> DataFrame:
    """Union catalog and web sales into a common schema with a `channel` column."""
    return _strip_channel_prefix(catalog_sales, "catalog").unionByName(
        _strip_channel_prefix(web_sales, "web")
    )


def get_valid_lines(sales: DataFrame) -> DataFrame:
    """Return the sales rows that match none of the `REJECTION_RULES`, with their exact amount as `sales_amt`."""
    is_valid = " AND ".join(
        f"NOT {condition}" for condition in REJECTION_RULES.values()
    )
    return sales.filter(is_valid).selectExpr("*", "quantity * sales_price AS sales_amt")


def get_rejected_rows(sales: DataFrame) -> DataFrame:
    """Return the sales rows excluded by `get_valid_lines`, each with its rejection `reason`."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECTION_RULES.items()
    )
    return sales.filter(" OR ".join(REJECTION_RULES.values())).selectExpr(
        "*", f"CASE {when_clauses} END AS reason"
    )


def get_latest_order_lines(sales: DataFrame) -> DataFrame:
    """Deduplicate order lines by latest `loaded_at`, breaking ties deterministically by the greatest values."""
    value_cols = [
        name
        for name in schemas.SALES_LINE.names
        if name not in (*LINE_KEY, "loaded_at")
    ]
    return (
        sales.groupBy(*LINE_KEY)
        .agg(*named(latest=f"max(struct(loaded_at, {', '.join(value_cols)}))"))
        .select(*LINE_KEY, "latest.*")
    )


def aggregate_daily_sales(lines: DataFrame) -> DataFrame:
    """Sum lines per warehouse, item and day without rounding. The result can be re-aggregated like order lines."""
    return lines.groupBy(*DAILY_KEY).agg(*named(**SALES_AGGREGATES))


def aggregate_item_sales(lines: DataFrame, *period_cols: str) -> DataFrame:
    """Sum dated lines per item and period across all warehouses, without rounding."""
    return lines.groupBy("item_sk", *period_cols).agg(*named(**SALES_AGGREGATES))


def build_daily_fact(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build the daily fact with unrounded amounts. Dates not in the calendar are kept with a null week and year."""
    return with_calendar(
        aggregate_daily_sales(lines), calendar, "sold_date_sk", "left"
    ).selectExpr(
        *DAILY_KEY,
        "wk_num AS sold_wk_num",
        "yr_num AS sold_yr_num",
        "quantity AS daily_qty",
        "sales_amt AS daily_sales_amt",
        "net_profit AS daily_net_profit",
    )


def daily_fact_to_lines(daily_fact: DataFrame) -> DataFrame:
    """Convert the daily fact to order line column names and exact decimal amounts for further aggregation.

    Amounts keep four decimal places in case a source starts pricing in fractions of a cent.
    """
    return daily_fact.selectExpr(
        *DAILY_KEY,
        "sold_yr_num AS yr_num",
        "sold_wk_num AS wk_num",
        "daily_qty AS quantity",
        "CAST(daily_sales_amt AS DECIMAL(38,4)) AS sales_amt",
        f"{exact_profit('daily_net_profit')} AS net_profit",
    )


def _strip_channel_prefix(df: DataFrame, channel: str) -> DataFrame:
    columns = (
        f"{CHANNEL_PREFIXES[channel]}{name} AS {name}"
        for name in schemas.SALES_LINE.names
    )
    return df.selectExpr(f"'{channel}' AS channel", *columns)
