"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import SKETCH_TASKS

# A key is hot if it holds at least 1/N of the rows, where N is the shuffle partition count clamped to these bounds.
FEWEST_HOT_KEYS, MOST_HOT_KEYS = 200, 5000
SKETCH_ITEMS_PER_HOT_KEY = 7
MAX_SALTS = 2048


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    where: str = "true",
    hot: Sequence[Any] | None = None,
    salt_by: str = "*",
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, on the shared column `key`.

    `where` is an additional join condition. A lookup table within the session's broadcast threshold is left for
    Spark to broadcast. Otherwise, hot and null keys are salted across many tasks, and the lookup rows for hot keys
    are replicated for each salt. Unless hot keys are passed as `hot`, detecting them takes an extra pass
    over `df`, which should be cheap to compute. `salt_by` lists columns that distinguish rows, hashed into the salt.
    """
    lookup_df = lookup_df.withColumnRenamed(key, "_key")
    condition = f"{key} = _key AND ({where})"
    if can_broadcast(lookup_df):
        return df.join(lookup_df, F.expr(condition), how).drop("_key")

    hot = list(find_hot_keys(df, [key])[key] if hot is None else hot)
    num_salts = min(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    # The input partition ID spreads exact duplicates and, unlike a random number, is stable across task retries.
    hashed_salt = F.expr(f"pmod(hash({salt_by}, spark_partition_id()), {num_salts})")
    salt = F.when(F.col(key).isNull() | F.col(key).isin(hot), hashed_salt).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(
            F.lit(0), F.when(F.col("_key").isin(hot), num_salts - 1).otherwise(0)
        )
    )
    return (
        df.withColumn("_salt", salt)
        .join(
            lookup_df.withColumn("_copy", lookup_salts),
            F.expr(f"{condition} AND _salt = _copy"),
            how,
        )
        .drop("_key", "_salt", "_copy")
    )


def join_lookups(
    df: DataFrame, lookups: Mapping[str, DataFrame], salt_by: str
) -> DataFrame:
    """Apply `join_lookup` for each join key and table in `lookups`, detecting all hot keys in one pass over `df`."""
    non_broadcast_keys = [
        key for key, lookup_df in lookups.items() if not can_broadcast(lookup_df)
    ]
    hot_keys = find_hot_keys(df, non_broadcast_keys) if non_broadcast_keys else {}
    for key, lookup_df in lookups.items():
        df = join_lookup(df, lookup_df, key, hot=hot_keys.get(key, []), salt_by=salt_by)
    return df


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, list[Any]]:
    """Find the values frequent enough to cause skew in each column of `keys`, using a fixed-size top-k sketch."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_hot_keys = min(max(num_partitions, FEWEST_HOT_KEYS), MOST_HOT_KEYS)
    sketches = (
        f"approx_top_k({key}, {max_hot_keys}, {SKETCH_ITEMS_PER_HOT_KEY * max_hot_keys})"
        for key in keys
    )
    total, *top_counts = (
        df.coalesce(SKETCH_TASKS).selectExpr("count(*)", *sketches).first()
    )
    return {
        key: [
            value
            for value, count in counts
            if value is not None and count * max_hot_keys >= total
        ]
        for key, counts in zip(keys, top_counts, strict=True)
    }


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate of `table` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= threshold
