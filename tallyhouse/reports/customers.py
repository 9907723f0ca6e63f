"""Customer reports: segment sales, attribute changes, RFM scores, cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named
from tallyhouse.functions.numbers import exact_amount
from tallyhouse.functions.text import ascii_lower
from tallyhouse.operators import scd2
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import collect_scalar
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordered import build_histogram
from tallyhouse.plans.calendar import WEEK_KEY
from tallyhouse.plans.customers import (
    CUSTOMER_SCD2_CONFIG,
    aggregate_customer_totals,
    build_customer_history,
    enrich_customer_versions,
    filter_customer_purchases,
)
from tallyhouse.sources.tables import Source
from tallyhouse.storage.scratch import materialize

# Score column -> the customer measure it ranks. Higher is better for every measure.
RFM_MEASURES = {"r_score": "last_date_sk", "f_score": "n_orders", "m_score": "sum_amt"}


def with_customer_version(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Join dated lines to the billing customer's SCD2 version as of the sale date; unmatched lines get nulls."""
    versions = history.withColumnRenamed(CUSTOMER_SCD2_CONFIG.key, "bill_customer_sk")
    return join_lookup(
        lines, versions, "bill_customer_sk", where=scd2.valid_on("d_date")
    )


def aggregate_sales_by_segment(lines: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Aggregate weekly sales by the customer's state and income band as of the sale date.

    Lines are pre-aggregated by customer and day to avoid join skew from hot customer keys and the null keys of
    anonymous sales.
    """
    segment_columns = [*WEEK_KEY, "ca_state", "hd_income_band_sk"]
    aggregates = {"sum_qty": "sum(sum_qty)", "sum_amt": "sum(sum_amt)"}
    return (
        lines.groupBy("bill_customer_sk", "d_date", *WEEK_KEY)
        .agg(*named(sum_qty="sum(quantity)", sum_amt="sum(sales_amt)"))
        .join(
            customer_dim,
            F.expr(f"bill_customer_sk = c_customer_sk AND {scd2.valid_on('d_date')}"),
            "left",
        )
        .groupBy(*segment_columns, "bill_customer_sk")
        .agg(*named(**aggregates))
        .groupBy(*segment_columns)
        .agg(*named(**aggregates, n_customers="count(bill_customer_sk)"))
        .withColumn("sum_amt", F.expr("double(sum_amt)"))
    )


def compute_rfm_scores(lines: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each buyer on recency, frequency and monetary value by the share of buyers ranking strictly lower.

    The exact lower bound of each score bucket is collected first. There are only about a dozen, so they are
    inlined as literals and scoring needs neither a global sort nor a join on the buyers.
    """
    customer_totals = materialize(
        aggregate_customer_totals(lines).select("customer_sk", *RFM_MEASURES.values())
    )
    max_date_sk = collect_scalar(customer_totals, "coalesce(max(last_date_sk), 0)")
    buyers = customer_totals.filter("customer_sk IS NOT NULL")

    stack_args = ", ".join(
        f"'{score_column}', {exact_amount(measure)}"
        for score_column, measure in RFM_MEASURES.items()
    )
    unpivoted = buyers.selectExpr(
        f"stack({len(RFM_MEASURES)}, {stack_args}) AS (score, value)"
    )
    thresholds = (
        build_histogram(unpivoted, ["score"], "value")
        .groupBy("score", *named(grade=f"1 + {num_buckets} * below div total"))
        .agg(*named(value="min(value)"))
        .collect()
    )

    def build_score_expr(score_column: str) -> str:
        score_thresholds = (row for row in thresholds if row.score == score_column)
        bucket_exprs = (
            f"IF({RFM_MEASURES[score_column]} >= {row.value:f}BD, {row.grade}L, 1L)"
            for row in score_thresholds
        )
        return f"array_max(array({', '.join(['1L', *bucket_exprs])})) AS {score_column}"

    scored = buyers.selectExpr("*", *map(build_score_expr, RFM_MEASURES))
    return scored.selectExpr(
        "customer_sk",
        f"{max_date_sk} - last_date_sk AS recency_days",
        "n_orders",
        "double(sum_amt) AS sum_amt",
        *RFM_MEASURES,
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales for cohorts defined by first purchase month."""
    return (
        filter_customer_purchases(lines)
        .groupBy("bill_customer_sk", *named(month="trunc(d_date, 'month')"))
        .agg(*named(amount="sum(sales_amt)"))
        .selectExpr(
            "*", "min(month) OVER (PARTITION BY bill_customer_sk) AS cohort_month"
        )
        .groupBy(
            "cohort_month",
            *named(months_since="bigint(months_between(month, cohort_month))"),
        )
        .agg(*named(active_customers="count(*)", sum_amt="double(sum(amount))"))
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "sum_amt",
        )
    )


def resolve_identities(extracts: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared email address or login.

    Each account is linked only to the lowest account key with the same identifier, so the edge count stays
    linear rather than quadratic when many accounts share a placeholder value.
    """

    def build_identifier_expr(prefix: str, column: str) -> str:
        return f"concat('{prefix}:', nullif({ascii_lower(f'trim({column})')}, ''))"

    identifiers_expr = f"array({build_identifier_expr('mail', 'c_email_address')}, {build_identifier_expr('login', 'c_login')})"
    identifiers = materialize(
        extracts.selectExpr(
            "c_customer_sk", f"explode({identifiers_expr}) AS value"
        ).distinct()
    )
    non_null_identifiers = identifiers.filter("value IS NOT NULL")
    shared_identifiers = (
        non_null_identifiers.groupBy("value")
        .agg(*named(lowest="min(c_customer_sk)", accounts="count(*)"))
        .filter("accounts > 1")
    )
    edges = join_lookup(
        non_null_identifiers, shared_identifiers, "value", "inner"
    ).selectExpr("c_customer_sk AS a", "lowest AS b")

    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        *named(group_sk="min(node)", group_size="count(*)")
    )
    linked_accounts = join_lookup(
        components, groups, "component", "inner"
    ).withColumnRenamed("node", "c_customer_sk")
    return (
        identifiers.select("c_customer_sk")
        .distinct()
        .join(linked_accounts, "c_customer_sk", "left")
        .selectExpr(
            "c_customer_sk",
            "coalesce(group_sk, c_customer_sk) AS group_sk",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def sales_with_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sales line with the customer version that was valid on the sale date."""
    source = Source(spark, source_dir)
    line_columns = (
        "channel",
        "order_number",
        "item_sk",
        "sold_date_sk",
        "bill_customer_sk",
        "quantity",
    )
    lines = source.dated_lines().select(*line_columns, "sales_amt", "d_date")
    return with_customer_version(
        lines, build_customer_history(source.table("customer_extracts"))
    ).selectExpr(
        *line_columns,
        f"{exact_amount('sales_amt')} AS sales_amt",
        "start_date AS version_start",
        "c_current_addr_sk",
        "c_current_hdemo_sk",
        "c_preferred_cust_flag",
    )


def weekly_sales_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report weekly sales by the customer's state and income band as of the sale date."""
    source = Source(spark, source_dir)
    history = build_customer_history(source.table("customer_extracts"))
    versions = materialize(
        history.select(
            "c_customer_sk",
            "start_date",
            "end_date",
            "c_current_addr_sk",
            "c_current_hdemo_sk",
        )
    )
    address_states = source.table("customer_address").select(
        "ca_address_sk", "ca_state"
    )
    return aggregate_sales_by_segment(
        source.dated_lines(),
        enrich_customer_versions(
            versions, address_states, source.table("household_demographics")
        ),
    )


def customer_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer attribute change with its date, old value and new value."""
    return scd2.get_attribute_changes(
        build_customer_history(Source(spark, source_dir).table("customer_extracts")),
        CUSTOMER_SCD2_CONFIG,
    )


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value across both channels."""
    return compute_rfm_scores(Source(spark, source_dir).dated_lines())


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly retention for each cohort of first-time buyers."""
    return compute_cohort_retention(Source(spark, source_dir).dated_lines())


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customer accounts linked directly or transitively by a shared email address or login."""
    return resolve_identities(Source(spark, source_dir).table("customer_extracts"))
