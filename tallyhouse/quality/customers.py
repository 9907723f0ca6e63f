"""Data quality checks for customer extracts and the SCD2 histories built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import scd2
from tallyhouse.plans.customers import CUSTOMER_SCD2_CONFIG
from tallyhouse.sources.tables import Source


def find_invalid_histories(history: DataFrame) -> DataFrame:
    """Return customers who do not have exactly one open version, or whose versions overlap."""
    return scd2.audit_history(history, CUSTOMER_SCD2_CONFIG.key).filter(
        "open_versions != 1 OR overlapping_pairs > 0"
    )


def customer_history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report customers whose history is corrupted by the legacy merges and needs repair during migration."""
    deduped_df = scd2.deduplicate_extracts(
        Source(spark, source_dir).table("customer_extracts"), CUSTOMER_SCD2_CONFIG
    )
    return find_invalid_histories(
        scd2.build_legacy_history(deduped_df, CUSTOMER_SCD2_CONFIG)
    )


def customer_extract_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report extract rows excluded from the history because the customer has conflicting rows on that date."""
    extracts = Source(spark, source_dir).table("customer_extracts")
    return scd2.get_conflicting_rows(
        extracts,
        scd2.find_conflicts(extracts, CUSTOMER_SCD2_CONFIG),
        CUSTOMER_SCD2_CONFIG,
    )
