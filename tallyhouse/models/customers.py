"""Customer segmentation and churn prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named
from tallyhouse.functions.dates import date_key, date_literal, date_key_expr
from tallyhouse.jobs.customers import dimension_of
from tallyhouse.models.fitting import fit_k_means, fit_logistic_regression
from tallyhouse.operators import scd2
from tallyhouse.operators.frames import collect_scalar
from tallyhouse.plans.customers import (
    aggregate_customer_totals,
    build_customer_history,
    filter_customer_purchases,
)
from tallyhouse.sources.tables import Source
from tallyhouse.storage.scratch import materialize

CHURN_DAYS = 180

CHURN_FEATURES = (
    "days_since_last",
    "log1p(days_since_last)",
    "log1p(days_since_first)",
    "log1p(latest_orders)",
    "log1p(recent_orders)",
    "log1p(all_orders)",
    "log1p(greatest(recent_amount, 0))",
    "web_orders / all_orders",
    "int(c_preferred_cust_flag = 'Y')",
    "log1p(cd_purchase_estimate)",
    "log1p(ib_lower_bound)",
)


def active_customers(
    lines: DataFrame,
    customer_dim: DataFrame,
    as_of_dates: list[date],
    window_days: int = CHURN_DAYS,
) -> DataFrame:
    """Build churn features for the customers who purchased in the `window_days` days before each `as_of` date.

    Features use only data available before that date, with a lookback of two windows. The `lapsed` label
    is true if the customer made no purchase in the following window.
    """
    date_filter = f"sold_date_sk BETWEEN {date_key(min(as_of_dates)) - 2 * window_days} AND {date_key(max(as_of_dates)) + window_days}"
    is_recent = f"days_ago <= {window_days}"
    features = (
        filter_customer_purchases(lines.filter(date_filter))
        .groupBy("bill_customer_sk", "channel", "order_number", "sold_date_sk")
        .agg(*named(amount="sum(sales_amt)"))
        .selectExpr(
            "*", f"explode(array({', '.join(map(date_literal, as_of_dates))})) AS as_of"
        )
        .selectExpr("*", f"sold_date_sk - {date_key_expr('as_of')} AS day")
        .selectExpr(
            "*", f"IF(day BETWEEN {-2 * window_days} AND -1, -day, NULL) AS days_ago"
        )
        .groupBy(*named(customer_sk="bill_customer_sk"), "as_of")
        .agg(
            *named(
                days_since_last="min(days_ago)",
                days_since_first="max(days_ago)",
                latest_orders=f"count_if(days_ago <= {window_days // 3})",
                recent_orders=f"count_if({is_recent})",
                all_orders="count(days_ago)",
                web_orders="count(days_ago) FILTER (WHERE channel = 'web')",
                recent_amount=f"double(sum(amount) FILTER (WHERE {is_recent}))",
                lapsed=f"NOT any(day >= 0 AND day < {window_days})",
            )
        )
        .filter("recent_orders > 0")
    )
    join_condition = F.expr(
        f"customer_sk = c_customer_sk AND {scd2.valid_on('date_sub(as_of, 1)')}"
    )
    attributes = ("c_preferred_cust_flag", "cd_purchase_estimate", "ib_lower_bound")
    return features.join(customer_dim, join_condition, "left").select(
        *features.columns, *attributes
    )


def predict_churn(
    lines: DataFrame,
    customer_dim: DataFrame,
    cutoff: date,
    window_days: int = CHURN_DAYS,
) -> DataFrame:
    """Predict churn probability for customers active at `cutoff`, training on those active one window earlier."""
    train_date = cutoff - timedelta(window_days)
    active = materialize(
        active_customers(lines, customer_dim, [train_date, cutoff], window_days)
    )
    risk_expr = fit_logistic_regression(
        active.filter(f"as_of = {date_literal(train_date)}"),
        CHURN_FEATURES,
        "lapsed",
        shrinkage=0.02,
    )
    return active.filter(f"as_of = {date_literal(cutoff)}").selectExpr(
        "customer_sk", "lapsed", f"{risk_expr} AS risk"
    )


def segment_customers(lines: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster buyers by order count, spend, recency and web share. Segment 0 has the fewest orders per customer."""
    totals = materialize(aggregate_customer_totals(lines))
    last_date_key = collect_scalar(totals, "coalesce(max(last_date_sk), 0)")
    features = {
        "log_orders": "ln(n_orders)",
        "log_amt": "ln(1 + double(greatest(sum_amt, 0)))",
        "log_recency": f"ln(1 + {last_date_key} - last_date_sk)",
        "web_share": "web_lines / n_lines",
    }
    buyers = totals.filter("customer_sk IS NOT NULL").select(
        "customer_sk", *named(**features)
    )
    return buyers.selectExpr(
        "*", f"{fit_k_means(buyers, list(features), num_segments)} AS segment"
    )


def customer_lapse_risk(
    spark: SparkSession, source_dir: str, cutoff: date = date(2022, 7, 1)
) -> DataFrame:
    """Return the churn probability and actual outcome for each customer active at `cutoff`."""
    source = Source(spark, source_dir)
    extracts = source.table("customer_extracts").filter(
        f"extract_date < {date_literal(cutoff)}"
    )
    return predict_churn(
        source.dated_lines(),
        dimension_of(materialize(build_customer_history(extracts)), source),
        cutoff,
    )


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customers with purchases into five segments by order count, spend, recency and channel use."""
    return segment_customers(Source(spark, source_dir).dated_lines())
