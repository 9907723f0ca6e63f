"""Tests that the number of rows per task stays bounded regardless of compression ratio and core count."""

from __future__ import annotations

from contextlib import ExitStack
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse import schemas
from tallyhouse.storage.sizing import ROWS_PER_TASK, count_input_rows, tasks_sized_for
from tallyhouse.storage.table import TableSpec
from tests.support import get_input_paths, key, settings

N_ROWS = 3 * ROWS_PER_TASK

TASKS = TableSpec(
    "raw", "tasks", schemas.columns(scan=schemas.LONG, shuffle=schemas.LONG)
)


@pytest.fixture(autouse=True)
def as_if_one_core(spark):
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


@pytest.fixture
def counts(source) -> pa.Table:
    quantities = np.random.default_rng(1).integers(2**40, size=N_ROWS)
    columns = [
        np.full(N_ROWS, key(0)),
        np.arange(N_ROWS),
        quantities,
        np.full(N_ROWS, 1),
    ]
    inventory_table = pa.table(columns, schemas.INVENTORY.names)
    pq.write_table(
        inventory_table,
        Path(source.path("inventory"), "counts [1].parquet"),
        row_group_size=50_000,
    )
    return inventory_table


def assert_task_sizes_bounded(row_counts: list[int]) -> None:
    assert sum(row_counts) == N_ROWS
    assert max(row_counts) <= 1.5 * ROWS_PER_TASK


def count_rows_per_file(df) -> list[int]:
    return [pq.read_metadata(path).num_rows for path in get_input_paths(df)]


def test_aggregation_tasks_are_sized_by_row_count_before_and_after_shuffle(
    warehouse, source, counts
):
    scanned_df = source.table("inventory").selectExpr(
        "*", "spark_partition_id() AS scan"
    )
    stored_df = warehouse.store(
        TASKS,
        scanned_df.distinct().selectExpr("scan", "spark_partition_id() AS shuffle"),
    )
    for stage_column in stored_df.columns:
        assert_task_sizes_bounded(
            [n_rows for _, n_rows in stored_df.groupBy(stage_column).count().collect()]
        )


def test_single_large_file_is_read_by_multiple_tasks(spark, warehouse):
    numbers_spec = TableSpec("raw", "numbers", schemas.columns(id=schemas.LONG))
    stored_df = warehouse.store(
        numbers_spec,
        spark.range(N_ROWS, numPartitions=1).selectExpr("xxhash64(id) AS id"),
    )
    assert count_rows_per_file(stored_df) == [N_ROWS]
    assert_task_sizes_bounded(
        count_rows_per_file(warehouse.store(numbers_spec, stored_df))
    )


def test_only_large_inputs_are_counted(source, counts):
    assert count_input_rows(source.calendar()) == 0
    assert count_input_rows(source.table("inventory").groupBy().count()) == N_ROWS


def test_overlapping_jobs_use_largest_partition_count_and_restore_config_on_last_exit(
    spark,
):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), ExitStack() as stack:
        with tasks_sized_for(spark, 9 * ROWS_PER_TASK):
            stack.enter_context(tasks_sized_for(spark, 2 * ROWS_PER_TASK))
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "9"
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_session_config_for_smaller_tasks_is_preserved(spark):
    session_conf = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, session_conf), tasks_sized_for(spark, N_ROWS):
        assert (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "50"
        )
        assert (
            spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1024"
        )
