"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes before it writes, so an interrupted job corrupts the table, and a
partial write would move the high-water mark for the next incremental run. Instead, each write goes
to a new directory, and a small version file then lists the directories that make up the table:

    <table>/data/<write id>/[part=<partition>/]*.parquet
    <table>/versions/<number>.json

The version file also holds commit metadata (`notes`), such as input offsets, so that progress and
data stay consistent. A table supports one writer at a time. Files are immutable and never deleted.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import conform_to_schema, create_empty_df
from tallyhouse.storage import files
from tallyhouse.storage.sizing import ROWS_PER_GROUP, count_input_rows, tasks_sized_for

PARTITION = "part"

PartitionFolders = dict[int, list[str]]


@dataclass(frozen=True)
class TableSpec:
    """A table's location in the warehouse, declared schema and physical layout.

    `partition_by` is a SQL expression that maps each row to a non-null integer in a bounded range.
    `rebalance` compacts each partition into a few files and splits oversized partitions; it costs a shuffle,
    which can be skipped for tables whose writes touch only a few partitions. `sort_by` orders the rows within
    each file, enabling data skipping for filters on that column. `dated_by` names a date key column and guarantees
    that each row's partition value is a day in the four weeks up to that date, which lets views prune partitions.
    """

    layer: str
    name: str
    schema: StructType
    partition_by: str | None = None
    rebalance: bool = True
    sort_by: str | None = None
    dated_by: str | None = None

    def named(self, name: str) -> TableSpec:
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)


class Table:
    """A snapshot of a stored table as of when it was opened, plus any commits made through this instance."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.version = self._newest_version()
        self.schema = spec.schema
        self.dated_by = spec.dated_by
        self.notes: dict[str, Any] = {}
        self._folders: PartitionFolders = {}
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._version_file(self.version))
            )
            self.schema = StructType.fromJson(manifest["schema"])
            self.dated_by = spec.dated_by or manifest.get("dated_by")
            self.notes = manifest["notes"]
            self._folders = {
                int(partition): names
                for partition, names in manifest["folders"].items()
            }

    @property
    def partitions(self) -> list[int]:
        """The stored partitions in ascending order."""
        return sorted(self._folders)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the partitions that `df` would be written to."""
        return sorted(
            row[0] for row in df.selectExpr(self.spec.partition_by).distinct().collect()
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Later writes don't affect the result."""
        folders = (
            self._folders
            if partitions is None
            else {p: self._folders.get(p, []) for p in partitions}
        )
        return self._scan(folders, self.schema)

    def overwrite(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table, including its commit metadata."""
        self.publish_whole(self.stage(df), **notes)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append `df` to the table."""
        self.publish(self.stage(df), **notes)

    def replace(self, partitions: Iterable[int], df: DataFrame, **notes: Any) -> None:
        """Drop `partitions`, including those with no new rows, and append `df`."""
        self.publish(self.stage(df), replacing=partitions, **notes)

    def stage(self, df: DataFrame, spec: TableSpec | None = None) -> PartitionFolders:
        """Write `df` using `spec` (the table's by default). Readers don't see the rows until they are published."""
        folder = f"data/{uuid4().hex}"
        spec = spec or self.spec
        df = conform_to_schema(df, spec.schema)
        if spec.partition_by is None:
            self._write(df, folder)
            return {0: [folder]}
        df = df.selectExpr("*", f"{spec.partition_by} AS {PARTITION}")
        if spec.rebalance:
            df = df.hint("rebalance", PARTITION)
        if spec.sort_by:
            df = df.sortWithinPartitions(PARTITION, spec.sort_by)
        self._write(df, folder, PARTITION)
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return {
            int(name.removeprefix(f"{PARTITION}=")): [f"{folder}/{name}"]
            for name in names
        }

    def read_staged(self, staged: PartitionFolders) -> DataFrame:
        """Read staged rows so that they can be validated before publishing."""
        return self._scan(staged, self.spec.schema)

    def publish(
        self, staged: PartitionFolders, replacing: Iterable[int] = (), **notes: Any
    ) -> None:
        """Atomically drop the partitions in `replacing`, add the staged rows and update the commit metadata."""
        dropped = set(replacing)
        folders = {
            partition: names
            for partition, names in self._folders.items()
            if partition not in dropped
        }
        for partition, names in staged.items():
            folders[partition] = folders.get(partition, []) + names
        self._commit(folders, {**self.notes, **notes})

    def publish_whole(self, staged: PartitionFolders, **notes: Any) -> None:
        """Atomically replace the entire table with the staged rows."""
        self._commit(staged, notes)

    def live_folders(self, partition: int | None = None) -> list[str]:
        """Return the current data directories of the table or of one partition, relative to the table's path."""
        return (
            _flatten_folders(self._folders)
            if partition is None
            else self._folders[partition]
        )

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so a binary search avoids listing years of files."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _write(
        self, df: DataFrame, folder: str, partition_by: str | None = None
    ) -> None:
        writer = df.write.option("parquet.block.row.count.limit", ROWS_PER_GROUP)
        with tasks_sized_for(df.sparkSession, count_input_rows(df)):
            writer.parquet(f"{self.path}/{folder}", partitionBy=partition_by)

    def _scan(self, folders: PartitionFolders, schema: StructType) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in _flatten_folders(folders)]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _commit(self, folders: PartitionFolders, notes: dict[str, Any]) -> None:
        version = self.version + 1
        schema = self.spec.schema
        manifest = {
            "schema": schema.jsonValue(),
            "dated_by": self.dated_by,
            "notes": notes,
            "folders": folders,
        }
        files.create_text(self.spark, self._version_file(version), json.dumps(manifest))
        self.version, self.schema, self.notes, self._folders = (
            version,
            schema,
            notes,
            folders,
        )


def _flatten_folders(folders: PartitionFolders) -> list[str]:
    return [name for partition in sorted(folders) for name in folders[partition]]
