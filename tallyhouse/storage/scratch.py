"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage import files


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Make a new, uniquely named folder under `spark.checkpoint.dir` that lasts as long as the application."""
    scratch_dir = f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"
    file_system, hadoop_path = files.resolve_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in a scratch directory and read the result back.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(rows, create_scratch_dir(rows.sparkSession, "stage"))


@contextmanager
def materialized(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the `with` block exits. Use this in long-running jobs."""
    scratch_dir = create_scratch_dir(rows.sparkSession, "stage")
    try:
        yield _write_and_read_back(rows, scratch_dir, *partition_by)
    finally:
        file_system, hadoop_path = files.resolve_path(rows.sparkSession, scratch_dir)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def _write_and_read_back(
    rows: DataFrame, scratch_dir: str, *partition_by: str
) -> DataFrame:
    # Dictionary encoding takes a third of the write time, which isn't worth it for files read only once or twice.
    writer = rows.write.option("parquet.enable.dictionary", False)
    writer.parquet(f"{scratch_dir}/rows", partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
