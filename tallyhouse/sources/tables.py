"""Read raw tables by name from a source directory or a warehouse's raw layer."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.columns import named
from tallyhouse.functions.dates import (
    MAX_DATE_KEY,
    MIN_DATE_KEY,
    PERIOD_DAYS,
    date_key_expr,
    period_key_expr,
    timestamp_ntz_literal,
)
from tallyhouse.operators.frames import create_empty_df
from tallyhouse.plans.calendar import with_calendar
from tallyhouse.plans.sales import union_sales_channels, get_valid_lines
from tallyhouse.plans.stock import dated_inventory, get_stock_counts
from tallyhouse.plans.weekly import weekly_fact
from tallyhouse.storage import files
from tallyhouse.storage.table import TableSpec
from tallyhouse.storage.warehouse import RAW_SPECS, Warehouse

LOAD_TIME_COLUMNS = {"catalog_sales": "cs_loaded_at", "web_sales": "ws_loaded_at"}

# The date key expression used to prune reads of each large table.
DATE_COLUMNS = {
    "catalog_sales": "cs_sold_date_sk",
    "web_sales": "ws_sold_date_sk",
    "inventory": "inv_date_sk",
    "customer_extracts": date_key_expr("extract_date"),
}

# Source tables that receive new files incrementally; the others are fully overwritten.
INCREMENTAL_TABLES = ("catalog_sales", "web_sales", "inventory", "customer_extracts")

# Cap the task count for file listings, which Spark would otherwise size as if reading the file contents.
LISTING_TASKS = 64

_EPOCH = datetime(1970, 1, 1)


class FileState(NamedTuple):
    """The latest modification time (`newest`, in epoch ms) and a change-detection fingerprint of a table's files.

    `known_fingerprint` covers only files modified at or before the `newest` value of a previous listing.
    """

    newest: int | None = None
    fingerprint: int | None = None
    known_fingerprint: int | None = None


@dataclass(frozen=True)
class ReadRange:
    """Bounds for reading raw tables: a minimum date key (`first_day`) and a load time range for sales."""

    first_day: int = MIN_DATE_KEY
    loaded_since: datetime | None = None
    loaded_before: datetime | None = None


class RawTables:
    """A set of raw tables and the cleaned views that most jobs use as input.

    `read_table` loads a table by name. It may skip files with no rows in the read range, but is not required to.
    """

    def __init__(
        self,
        read_table: Callable[[str, ReadRange], DataFrame],
        read_range: ReadRange = ReadRange(),
    ):
        self._read = read_table
        self._span = read_range

    def table(self, name: str) -> DataFrame:
        """Read a table, applying any load time filters to sales tables."""
        df = self._read(name, self._span)
        read_range = self._span
        for comparison, cutoff in {
            ">=": read_range.loaded_since,
            "<": read_range.loaded_before,
        }.items():
            if cutoff and name in LOAD_TIME_COLUMNS:
                df = df.filter(
                    f"{LOAD_TIME_COLUMNS[name]} {comparison} {timestamp_ntz_literal(cutoff)}"
                )
        return df

    def loaded_before(self, cutoff: datetime | None) -> RawTables:
        """Return the tables with sales restricted to rows loaded before `cutoff`, or unchanged if it is None."""
        return (
            RawTables(self._read, replace(self._span, loaded_before=cutoff))
            if cutoff
            else self
        )

    def loaded_since(self, cutoff: datetime) -> RawTables:
        """Return the tables with sales restricted to rows loaded at or after `cutoff`."""
        return RawTables(self._read, replace(self._span, loaded_since=cutoff))

    def skipping_before(self, first_day: int) -> RawTables:
        """Return the tables, pruning files known to contain only dates before `first_day`. Earlier rows may remain."""
        return RawTables(
            self._read, replace(self._span, first_day=min(first_day, MAX_DATE_KEY))
        )

    def with_table(self, name: str, df: DataFrame) -> RawTables:
        """Return the tables with the named table replaced by `df`."""
        return RawTables(
            lambda table, read_range: (
                df if table == name else self._read(table, read_range)
            ),
            self._span,
        )

    def calendar(self) -> DataFrame:
        """Return the date dimension, with one row per day."""
        return self.table("date_dim")

    def sales(self) -> DataFrame:
        """Union catalog and web sales into a common schema."""
        return union_sales_channels(
            self.table("catalog_sales"), self.table("web_sales")
        )

    def lines(self) -> DataFrame:
        """Return valid sales lines with their amounts."""
        return get_valid_lines(self.sales())

    def dated_lines(self) -> DataFrame:
        """Join valid sales lines to the date dimension, dropping unmatched rows."""
        return with_calendar(self.lines(), self.calendar(), "sold_date_sk")

    def dated_inventory(self) -> DataFrame:
        """Return inventory rows that match the date dimension, with null quantities filled with 0."""
        return dated_inventory(self.table("inventory"), self.calendar())

    def counts(self) -> DataFrame:
        """Return inventory rows that match the date dimension and have a non-null quantity."""
        return get_stock_counts(self.table("inventory"), self.calendar())

    def weekly_fact(self) -> DataFrame:
        """Compute the weekly fact directly from sales lines, for reports with no materialized fact table to read."""
        return weekly_fact(self.dated_lines(), self.table("inventory"), self.calendar())

    def items(self) -> DataFrame:
        """Return the item dimension with its join key renamed to `item_sk` to match the fact tables."""
        return self.table("item_dim").withColumnRenamed("i_item_sk", "item_sk")

    def warehouses(self) -> DataFrame:
        """Return the warehouse dimension with its join key renamed to `warehouse_sk` to match the fact tables."""
        return self.table("warehouse_dim").withColumnRenamed(
            "w_warehouse_sk", "warehouse_sk"
        )


class Source(RawTables):
    """A directory with one `<table>.parquet` file or subdirectory per raw table, read with the declared schemas."""

    def __init__(self, spark: SparkSession, source_dir: str):
        super().__init__(
            lambda name, _: spark.read.schema(schemas.SOURCE_SCHEMAS[name]).parquet(
                self.path(name)
            )
        )
        self.spark = spark
        self.folder = source_dir.rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table_names(self) -> list[str]:
        """List all tables in the source, including those without a declared schema."""
        names = files.list_names(self.spark, self.folder)
        return [
            name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
        ]

    def read_files(self, name: str, uris: Collection[str]) -> DataFrame:
        """Read the given files using the table's declared schema."""
        schema = schemas.SOURCE_SCHEMAS[name]
        paths = list(map(files.literal_path, uris))
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def as_delivered(
        self, name: str, start_ms: int | None = None, end_ms: int | None = None
    ) -> DataFrame:
        """Read a table using the merged schema of its files instead of the declared schema.

        `start_ms` (exclusive) and `end_ms` (inclusive) filter files by modification time, in epoch milliseconds.
        """
        bounds = {
            "modifiedAfter": start_ms,
            "modifiedBefore": None if end_ms is None else end_ms + 1,
        }
        options = {
            option: str(_EPOCH + timedelta(milliseconds=ms))
            for option, ms in bounds.items()
            if ms is not None
        }
        return self.spark.read.options(
            mergeSchema=True, timeZone="UTC", **options
        ).parquet(self.path(name))

    def by_schema(
        self, name: str, start_ms: int | None, end_ms: int
    ) -> list[DataFrame]:
        """Read like `as_delivered`, but return one DataFrame per distinct schema, most recently modified last."""

        @F.arrow_udf("string")
        def read_schema(uris: pa.Array) -> pa.Array:
            locations = (
                FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
                for uri in uris.to_pylist()
            )
            return pa.array(
                [
                    str(pq.read_schema(path, filesystem=fs).remove_metadata())
                    for fs, path in locations
                ]
            )

        listing = self.listing([name]).filter(
            F.col("changed_at").between(
                -1 if start_ms is None else start_ms + 1, end_ms
            )
        )
        groups = listing.groupBy(read_schema("path")).agg(
            *named(newest="max(changed_at)", paths="collect_list(path)")
        )
        sorted_groups = sorted(groups.select("newest", "paths").collect())
        return [
            self.spark.read.parquet(*map(files.literal_path, paths))
            for _, paths in sorted_groups
        ]

    def listing(self, names: Collection[str]) -> DataFrame:
        """List `(name, path, changed_at, signature)` for each file of the named tables, without opening any files."""
        existing_paths = [
            path for path in map(self.path, names) if files.exists(self.spark, path)
        ]
        table_name_pattern = f".*/({'|'.join(map(re.escape, names))})[.]parquet(/|$)"
        return (
            self.spark.read.load(
                existing_paths, format="binaryFile", recursiveFileLookup=True
            )
            .select(
                F.regexp_extract("path", table_name_pattern, 1).alias("name"),
                F.col("_metadata.file_path").alias("path"),
                F.unix_millis("modificationTime").alias("changed_at"),
                F.xxhash64("path", "length", "modificationTime").alias("signature"),
            )
            .coalesce(LISTING_TASKS)
        )

    def file_states(self, watermarks: Mapping[str, int | None]) -> dict[str, FileState]:
        """Compute each named table's `FileState` from the file listing alone, given its previous `newest` value."""
        watermark_map = F.create_map(
            *(F.lit(part) for entry in watermarks.items() for part in entry)
        )
        states = (
            self.listing(watermarks)
            .withColumn(
                "known",
                F.col("changed_at")
                <= watermark_map.cast("map<string, bigint>")[F.col("name")],
            )
            .groupBy("name")
            .agg(
                *named(
                    newest="max(changed_at)",
                    fingerprint="bit_xor(signature)",
                    known_fingerprint="bit_xor(signature) FILTER (WHERE known)",
                )
            )
        )
        return {name: FileState(*state) for name, *state in states.collect()}

    def streams(self, files_per_batch: int | None = None) -> RawTables:
        """Return the tables as streams that process each file once, regardless of age. Lookup tables stay static."""

        def read_stream(name: str, _: ReadRange) -> DataFrame:
            if name not in INCREMENTAL_TABLES:
                return self.table(name)
            reader = self.spark.readStream.schema(schemas.SOURCE_SCHEMAS[name]).option(
                "maxFileAge", "36500d"
            )
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            # A literal streaming path must be a directory; a glob pattern can also match a single file.
            return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

        return RawTables(read_stream)


def build_raw_spec(spec: TableSpec, last_day: int) -> TableSpec:
    """Build the raw-layer table spec for a batch whose maximum clamped date key is `last_day`.

    Tables with a date key are partitioned by period, with each partition keyed by the latest date it can contain.
    Each nightly batch therefore gets its own directories, and readers can prune old partitions by name.
    """
    if spec.name not in DATE_COLUMNS:
        return spec
    partition_by = f"least({period_key_expr(DATE_COLUMNS[spec.name])} + {PERIOD_DAYS - 1}, {last_day})"
    return replace(spec, partition_by=partition_by, rebalance=False)


def open_raw_layer(warehouse: Warehouse) -> RawTables:
    """Open a warehouse's raw-layer tables with their declared columns, ignoring any columns added upstream."""

    def read_table(name: str, read_range: ReadRange) -> DataFrame:
        table = warehouse.table(RAW_SPECS[name])
        # Partition 0 holds rows that were not partitioned by date.
        selected = [
            partition
            for partition in table.partitions
            if partition == 0 or partition >= read_range.first_day
        ]
        return table.read(selected).selectExpr(*RAW_SPECS[name].schema.names)

    return RawTables(read_table)
