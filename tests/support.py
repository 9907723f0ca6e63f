"""Helpers for building small source folders and comparing results with reference SQL."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any
from unittest import mock
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import schemas
from tallyhouse.functions.dates import date_key
from tallyhouse.plain_sql import load_statements
from tallyhouse.storage import files
from tallyhouse.storage.table import Table

Record = dict[str, Any]

BASE_SUNDAY = date(2023, 1, 1)

# Disable automatic broadcast joins and partition coalescing so that small inputs exercise the large-input code paths.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def get_sample_folder(scale: str = "sf0.001") -> str:
    """Return the path of the sample source folder for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample sources sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(offset: int) -> date:
    """Return the date `offset` days after `BASE_SUNDAY`."""
    return BASE_SUNDAY + timedelta(offset)


def key(offset: int) -> int:
    """Return the date key of `day(offset)`."""
    return date_key(day(offset))


def night(offset: int) -> datetime:
    """Return the timestamp of the nightly load on `day(offset)`."""
    return datetime.combine(day(offset), time(21))


def calendar(start_date: date = day(-70), end_date: date = day(69)) -> list[Record]:
    """Build date dimension rows. Each week starts on a Sunday and belongs to that Sunday's year."""
    rows = []
    for offset in range((end_date - start_date).days + 1):
        row_date = start_date + timedelta(offset)
        week_start = row_date - timedelta(row_date.isoweekday() % 7)
        week_fields = {
            "yr_num": week_start.year,
            "wk_num": (week_start.timetuple().tm_yday + 6) // 7,
        }
        rows.append(
            {
                "d_date_sk": date_key(row_date),
                "d_date": row_date,
                "day_of_wk_num": row_date.isoweekday() % 7,
                **week_fields,
            }
        )
    return rows


def make_sale(
    sold: int, quantity: int | None = 1, loaded: int | None = None, **changes: Any
) -> Record:
    """Build a sales line for item 1 and warehouse 1, sold on `day(sold)` and by default loaded that night."""
    return {
        "order_number": 1,
        "item_sk": 1,
        "warehouse_sk": 1,
        "sold_date_sk": key(sold),
        "quantity": quantity,
        "sales_price": Decimal("0.10"),
        "loaded_at": night(sold if loaded is None else loaded),
        **changes,
    }


def make_inventory_row(
    snapshot_offset: int, quantity: int | None, item: int = 1, warehouse: int = 1
) -> Record:
    """Build an inventory row for `day(snapshot_offset)`."""
    return dict(
        zip(
            schemas.INVENTORY.names,
            (key(snapshot_offset), item, quantity, warehouse),
            strict=True,
        )
    )


def customer(customer_sk: int, extract_offset: int, **changes: Any) -> Record:
    """Build a customer extract row for `day(extract_offset)`, with synthetic non-null defaults for every column."""
    defaults = {
        field.name: "x" if field.dataType == schemas.STRING else 1
        for field in schemas.CUSTOMER
    }
    return {
        **defaults,
        "c_customer_sk": customer_sk,
        "extract_date": day(extract_offset),
        **changes,
    }


class SourceFolder:
    """A source folder that tests append files to. Defaults to a standard date dimension and otherwise empty tables."""

    def __init__(self, path: Path, **tables: Iterable[Record]):
        self.path = str(path)
        self._serial = count(1)
        self.add(
            **{
                **dict.fromkeys(schemas.SOURCE_SCHEMAS, ()),
                "date_dim": calendar(),
                **tables,
            }
        )

    def add(self, **tables: Iterable[Record]) -> None:
        """Append one Parquet file to each given table. Pass sales rows without their column prefix."""
        for name, rows in tables.items():
            schema = schemas.SOURCE_SCHEMAS[name]
            input_schema = schemas.SALES_LINE if name.endswith("_sales") else schema
            table = pa.Table.from_pylist(
                list(rows), to_arrow_schema(input_schema)
            ).rename_columns(schema.names)
            file_number = next(self._serial)
            file_path = Path(
                self.path, f"{name}.parquet", f"part-{file_number:04d}.parquet"
            )
            file_path.parent.mkdir(parents=True, exist_ok=True)
            temp_path = file_path.with_name("_draft")
            pq.write_table(table, temp_path)
            os.utime(temp_path, (file_number, file_number))
            temp_path.rename(file_path)


def run_sql(sql: str, folder: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB against the tables in a source folder."""
    connection = duckdb.connect()
    for table in schemas.SOURCE_SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(sql)


def get_reference_rows(query_name: str, folder: str) -> list[Record]:
    """Run the named reference SQL query and return its rows as dicts keyed by column name."""
    result = run_sql(load_statements()[query_name], folder)
    columns = result.columns
    return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given column expressions, as sorted tuples with nulls first."""
    return sort_rows(
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error does not affect the order."""

    def sort_key(row: tuple) -> list[tuple]:
        exact_keys = [
            (0,) if value is None else (1,) if isinstance(value, float) else (1, value)
            for value in row
        ]
        return [*exact_keys, tuple(value for value in row if isinstance(value, float))]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""

    def values_match(a: Any, b: Any) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12) if both_floats else a == b
        )

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=False
    ):
        assert all(
            values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_plain_sql(df: DataFrame, query_name: str, folder: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the named reference SQL query."""
    expected = run_sql(load_statements()[query_name], folder)
    expected_types = (
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    )
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of a `with` block."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def files_behind(table: str) -> Iterator[set[str]]:
    """Record the input file paths of every DataFrame written to `table` inside a `with` block."""
    original_stage, paths = Table.stage, set()

    def record_and_stage(target_table: Table, rows: DataFrame, *layout: Any) -> Any:
        if target_table.spec.name == table:
            paths.update(get_input_paths(rows))
        return original_stage(target_table, rows, *layout)

    with mock.patch.object(Table, "stage", record_and_stage):
        yield paths


def get_input_paths(df: DataFrame) -> set[str]:
    """Return the paths of a DataFrame's input files."""
    return {unquote(urlparse(uri).path) for uri in df.inputFiles()}


def fail_before_commit(*tables: str, after: int = 0) -> AbstractContextManager[None]:
    """Allow `after` commits to `tables`, then fail the job with its files staged but not yet committed."""
    return _inject_commit_failure(tables, after, save=False)


def fail_after_commit(*tables: str) -> AbstractContextManager[None]:
    """Fail the job immediately after its first commit to one of `tables`."""
    return _inject_commit_failure(tables, after=0, save=True)


@contextmanager
def _inject_commit_failure(
    tables: Sequence[str], after: int, save: bool
) -> Iterator[None]:
    original_create_text = files.create_text
    commit_counter = count()

    def create_text_or_fail(spark: SparkSession, path: str, text: str) -> None:
        should_fail = (
            any(f"/{table}/versions/" in path for table in tables)
            and next(commit_counter) >= after
        )
        if save or not should_fail:
            original_create_text(spark, path, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(files, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
