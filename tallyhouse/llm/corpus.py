"""Helpers for reading corpus tables and for batching, sampling and broadcasting their rows within size limits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Keeps the broadcast hash table under 100 MB for rows with a few fixed-width fields.
MAX_BROADCAST_ROWS = 500_000

BATCH_BYTES = 6 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNIFORM_HASH_BUCKETS = 1 << 53


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `source_dir`."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to `BATCH_BYTES`, unless the session already sets a size.

    On text data, Spark's default uses on the order of a hundred megabytes of off-heap memory per task.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def create_lookup_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a lookup DataFrame, such as rules or weights, whose size is known to the optimizer."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def cast_id_to_long(name: str) -> Column:
    """Cast an id column to a 64-bit integer, keeping its name."""
    return F.col(name).cast("long").alias(name)


def whole_text() -> Column:
    """Sanitize the `text` column for Python: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1). Deterministic, so task retries produce the same result."""
    return (
        F.pmod(F.xxhash64(*columns), F.lit(_UNIFORM_HASH_BUCKETS))
        / _UNIFORM_HASH_BUCKETS
    )


def bounded_sample(df: DataFrame, approx_distinct_count: int, limit: int) -> pa.Table:
    """Collect a deterministic sample of at most `limit` distinct rows, given an estimated distinct row count."""
    row_hash = uniform_hash(*df.columns)
    candidates_df = df.where(
        row_hash < 1.25 * limit / max(approx_distinct_count, 1)
    ).distinct()
    return candidates_df.orderBy(row_hash).limit(limit).toArrow()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is small; otherwise joins shuffle it."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
