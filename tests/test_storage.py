"""Tests that table writes are atomic and scratch files stay in the shared checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from tallyhouse import schemas
from tallyhouse.functions.dates import (
    MAX_DATE_KEY,
    MIN_DATE_KEY,
    period_key_expr,
    get_period_key,
)
from tallyhouse.jobs.housekeeping import compact, list_superseded_folders
from tallyhouse.session import map_concurrently
from tallyhouse.storage.scratch import materialized, create_scratch_dir
from tallyhouse.storage.table import TableSpec
from tests.support import key, collect_sorted_rows, fail_before_commit

NUMBERS = TableSpec("raw", "numbers", schemas.columns(id=schemas.LONG), "id div 10")


def read_stored_numbers(warehouse) -> list[int]:
    return [number for (number,) in collect_sorted_rows(warehouse.read(NUMBERS))]


def test_unwritten_table_is_empty_with_its_declared_schema(warehouse):
    assert warehouse.read(NUMBERS).schema == NUMBERS.schema
    assert read_stored_numbers(warehouse) == []


def test_replace_drops_named_partitions_even_without_new_rows(spark, warehouse):
    warehouse.table(NUMBERS).overwrite(spark.range(8, 22), first=1)
    warehouse.table(NUMBERS).replace([1, 2], spark.range(25, 26), second=2)
    assert read_stored_numbers(warehouse) == [8, 9, 25]
    assert warehouse.table(NUMBERS).partitions == [0, 2]
    assert warehouse.table(NUMBERS).notes == {"first": 1, "second": 2}


def test_table_can_be_overwritten_from_its_own_snapshot(spark, warehouse):
    original_df = warehouse.store(NUMBERS, spark.range(2))
    warehouse.store(NUMBERS, original_df.selectExpr("id + 10 AS id"))
    assert read_stored_numbers(warehouse) == [10, 11]
    assert collect_sorted_rows(original_df) == [(0,), (1,)]


def test_failed_and_uncommitted_writes_leave_table_unchanged(spark, warehouse):
    warehouse.store(NUMBERS, spark.range(2))
    with pytest.raises(Exception, match="bad row"):
        warehouse.store(
            NUMBERS,
            spark.range(50).selectExpr("IF(id = 49, raise_error('bad row'), id) AS id"),
        )
    with fail_before_commit(NUMBERS.name):
        warehouse.store(NUMBERS, spark.range(50))
    assert read_stored_numbers(warehouse) == [0, 1]


def test_conflicting_commit_of_same_version_is_rejected(spark, warehouse):
    first_writer = warehouse.table(NUMBERS)
    second_writer = warehouse.table(NUMBERS)
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5))
    assert read_stored_numbers(warehouse) == [0]


def test_resolves_latest_version_after_each_commit(warehouse):
    for version in range(1, 19):
        warehouse.table(NUMBERS).publish_whole({}, saved=version)
        assert warehouse.table(NUMBERS).notes == {"saved": version}


def test_create_keeps_existing_tables_unless_reset(spark, warehouse):
    warehouse.store(NUMBERS, spark.range(1))
    warehouse.create(NUMBERS)
    assert read_stored_numbers(warehouse) == [0]
    warehouse.create(NUMBERS, reset=True)
    assert read_stored_numbers(warehouse) == []


def test_compaction_preserves_rows_partitions_and_metadata(spark, warehouse):
    for number in (0, 10, 11, 11):
        warehouse.table(NUMBERS).append(spark.range(number, number + 1), batch=number)
    [table] = warehouse.tables()
    assert compact(table, max_folders=2) == [1]
    assert read_stored_numbers(warehouse) == [0, 10, 11, 11]
    assert (table.partitions, len(table.live_folders()), table.notes) == (
        [0, 1],
        2,
        {"batch": 11},
    )


def test_superseded_folders_contain_exactly_the_unreferenced_files(spark, warehouse):
    warehouse.store(NUMBERS, spark.range(5))
    warehouse.store(NUMBERS, spark.range(20))
    table = warehouse.table(NUMBERS)
    table.replace([1], spark.range(15, 16))
    superseded_files = {
        file
        for folder in list_superseded_folders(table)
        for file in Path(folder).rglob("*.parquet")
    }
    active_files = {Path(urlparse(file).path) for file in table.read().inputFiles()}
    assert (
        superseded_files
        == set(Path(table.path).rglob("*.parquet")) - active_files
        != set()
    )


def count_scanned_partitions(df) -> int:
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.selectedPartitions().partitionCount()


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with materialized(spark.range(3)) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(checkpoint_dir).path)
        assert df.count() == 3
    assert not file.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(mock_spark, "stage")


def test_period_keys_match_in_python_and_sql_and_start_on_sundays(spark):
    date_keys = [
        -(2**63),
        0,
        MIN_DATE_KEY,
        *range(key(0), key(30)),
        MAX_DATE_KEY,
        2**63 - 1,
    ]
    actual = collect_sorted_rows(
        spark.createDataFrame(zip(date_keys), "k long"), "k", period_key_expr("k")
    )
    assert actual == [(k, get_period_key(k)) for k in date_keys]
    assert all((start - key(0)) % 7 == 0 for _, start in actual)


def test_concurrent_jobs_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda number: results.append(1 / number), range(20))
    assert len(results) == 19
