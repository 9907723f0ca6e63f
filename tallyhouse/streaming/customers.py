"""Streaming updates to the SCD Type 2 customer history as extracts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.customers import catch_up_snapshot
from tallyhouse.sources.tables import Source
from tallyhouse.storage.warehouse import SNAPSHOT, Warehouse
from tallyhouse.streaming.batches import TriggerConfig, run_stream


def stream_customer_scd2(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain the SCD Type 2 customer history from a stream of extracts and return one row per version.

    Extracts must arrive complete and in date order; redelivered extracts are detected by their date. Batch size
    is unlimited, so that an extract is never split across batches.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    extracts_df = Source(spark, source_dir).streams().table("customer_extracts")
    run_stream(
        warehouse,
        SNAPSHOT.name,
        extracts_df,
        lambda batch: catch_up_snapshot(warehouse, batch.rows),
        TriggerConfig(trigger_interval),
    )
    return warehouse.read(SNAPSHOT)
