"""Task sizing by row count, so that a longer history produces more tasks rather than larger ones.

Spark splits files across cores by compressed size, and an inventory row compresses to three bytes. In a sort or
an aggregation the same row takes over a hundred, so even a modest split can exhaust an executor's memory.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage import files

ROWS_PER_TASK = 500_000

# A Parquet row group cannot be split across tasks, so several must fit into one task.
ROWS_PER_GROUP = ROWS_PER_TASK // 2

# Shuffle blocks grow quadratically with the task count. Higher parallelism must be set in the session config.
MAX_TASKS = 20_000

# Inputs up to this size fit into one task anyway, so they aren't worth a count job.
SMALL_INPUT_BYTES = 8 << 20

_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_BYTE_LIMITS = {
    # Spark adds this to each file's size, so many small files would inflate the split size for the large ones.
    "spark.sql.files.openCostInBytes": 128 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}


class _SessionSizingState(NamedTuple):
    """A session's original settings (None if unset) and the task counts required by its running jobs."""

    own_settings: dict[str, str | None]
    needs: list[int]


_sessions: dict[JavaObject, _SessionSizingState] = {}
_lock = Lock()


def count_input_rows(df: DataFrame) -> int:
    """Count the rows in a DataFrame's Parquet input files without reading any column. Return 0 for small inputs."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    if (
        sum(
            int(str(leaves.apply(i).stats().sizeInBytes()))
            for i in range(leaves.size())
        )
        <= SMALL_INPUT_BYTES
    ):
        return 0
    paths = [
        files.literal_path(uri)
        for uri in df.inputFiles()
        if re.search("[.]parquet(/|$)", uri)
    ]
    # Ignore corrupt files here; the job that actually reads them will report the error.
    reader = df.sparkSession.read.schema("unread INT").option(
        "ignoreCorruptFiles", True
    )
    return reader.parquet(*paths).count() if paths else 0


@contextmanager
def tasks_sized_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Size the scans and shuffles in a `with` block for `n_rows`, with one task per `ROWS_PER_TASK` rows.

    These settings are session-wide, so concurrent jobs use the largest requested task count, and the last job to
    finish restores the original settings. Existing settings that produce smaller tasks always take precedence.
    """
    n_tasks = min(math.ceil(n_rows / ROWS_PER_TASK), MAX_TASKS)
    if n_tasks <= 1:
        yield
        return
    session = spark._jsparkSession
    with _lock:
        if session not in _sessions:
            original_settings = {
                key: spark.conf.get(key, None)
                for key in (
                    _SCAN_PARTITIONS_CONF,
                    _SHUFFLE_PARTITIONS_CONF,
                    *_BYTE_LIMITS,
                )
            }
            _sessions[session] = _SessionSizingState(original_settings, [])
        state = _sessions[session]
        _apply_settings(spark, _get_sizing_settings(spark, n_tasks))
        state.needs.append(n_tasks)
    try:
        yield
    finally:
        with _lock:
            state.needs.remove(n_tasks)
            if not state.needs:
                _apply_settings(spark, _sessions.pop(session).own_settings)


def _get_sizing_settings(spark: SparkSession, n_tasks: int) -> dict[str, int]:
    get_conf = spark.conf.get
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    parallelism = (
        get_conf("spark.sql.leafNodeDefaultParallelism", None)
        or spark.sparkContext.defaultParallelism
    )
    defaults = {
        _SCAN_PARTITIONS_CONF: parallelism,
        _SHUFFLE_PARTITIONS_CONF: get_conf("spark.sql.shuffle.partitions"),
    }
    partition_counts = {
        key: max(n_tasks, int(get_conf(key, None) or default))
        for key, default in defaults.items()
    }
    return partition_counts | {
        key: min(limit, parse_bytes(get_conf(key)))
        for key, limit in _BYTE_LIMITS.items()
    }


def _apply_settings(
    spark: SparkSession, settings: Mapping[str, str | int | None]
) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, str(value))
