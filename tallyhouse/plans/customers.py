"""Transformations for the SCD2 customer history and the customer dimension derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.functions.columns import named
from tallyhouse.operators import scd2
from tallyhouse.operators.joins import join_lookups

# The source uses both 0 and null for "unknown" in numeric columns, except the address key, where 0 is valid.
CUSTOMER_SCD2_CONFIG = scd2.SCD2Config(
    key="c_customer_sk",
    dated_by="extract_date",
    attributes=tuple(
        name for name in schemas.CUSTOMER.names if name != "c_customer_sk"
    ),
    null_is_zero=frozenset(
        field.name for field in schemas.CUSTOMER if field.dataType == schemas.LONG
    )
    - {"c_current_addr_sk"},
)

# Maps each lookup table's primary key to the customer foreign key that references it.
FOREIGN_KEYS = {
    "ca_address_sk": "c_current_addr_sk",
    "cd_demo_sk": "c_current_cdemo_sk",
    "hd_demo_sk": "c_current_hdemo_sk",
}


def build_customer_history(extracts: DataFrame) -> DataFrame:
    """Build the SCD2 history from all extracts in one pass, for callers without a stored snapshot."""
    return scd2.build_history(
        scd2.deduplicate_extracts(extracts, CUSTOMER_SCD2_CONFIG), CUSTOMER_SCD2_CONFIG
    )


def build_customer_dimension(
    versions: DataFrame,
    addresses: DataFrame,
    demographics: DataFrame,
    households: DataFrame,
    income_bands: DataFrame,
) -> DataFrame:
    """Enrich each customer version with current address, demographic, household and income band attributes.

    Unmatched keys yield null attributes. The joins tolerate skew from shared or missing addresses.
    """
    band_lookup = {
        "hd_income_band_sk": income_bands.withColumnRenamed(
            "ib_income_band_sk", "hd_income_band_sk"
        )
    }
    households = join_lookups(households, band_lookup, salt_by="hd_demo_sk")
    return enrich_customer_versions(
        versions, addresses, demographics, households
    ).selectExpr(*schemas.CUSTOMER_DIM.names)


def enrich_customer_versions(
    versions: DataFrame, *lookup_tables: DataFrame
) -> DataFrame:
    """Join customer versions to the given lookup tables on their foreign keys."""
    lookups_by_foreign_key = {
        foreign_key: table.withColumnRenamed(primary_key, foreign_key)
        for table in lookup_tables
        for primary_key, foreign_key in FOREIGN_KEYS.items()
        if primary_key in table.columns
    }
    return join_lookups(
        versions, lookups_by_foreign_key, salt_by=CUSTOMER_SCD2_CONFIG.key
    )


def aggregate_customer_totals(lines: DataFrame) -> DataFrame:
    """Aggregate sales per billing customer. Lines without a customer are grouped under a null `customer_sk`.

    Pre-aggregating by order spreads the order count for high-volume customers across tasks to avoid skew.
    """
    orders = lines.groupBy("bill_customer_sk", "channel", "order_number").agg(
        *named(
            n_lines="count(*)",
            sum_amt="sum(sales_amt)",
            last_date_sk="max(sold_date_sk)",
        )
    )
    return (
        orders.groupBy("bill_customer_sk")
        .agg(
            *named(
                n_orders="count(*)",
                n_lines="sum(n_lines)",
                web_lines="sum(IF(channel = 'web', n_lines, 0))",
                sum_amt="sum(sum_amt)",
                last_date_sk="max(last_date_sk)",
            )
        )
        .withColumnRenamed("bill_customer_sk", "customer_sk")
    )


def filter_customer_purchases(lines: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity and a billing customer, excluding returns and anonymous sales."""
    return lines.filter("quantity > 0 AND bill_customer_sk IS NOT NULL")
