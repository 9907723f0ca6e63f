"""A data-skipping index of a source's sales files, so that jobs read only files that may contain matching rows.

Spark cannot prune Parquet files on the TIMESTAMP_NTZ column `loaded_at`. The index is a control table with one row
per file. Refreshing it requires a file listing and a two-column scan of new or modified files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.functions.columns import named
from tallyhouse.functions.dates import clamp_date_key, timestamp_ntz_literal
from tallyhouse.operators.frames import union_by_name
from tallyhouse.sources.tables import (
    DATE_COLUMNS,
    LOAD_TIME_COLUMNS,
    RawTables,
    Source,
    ReadRange,
)
from tallyhouse.storage.scratch import materialized
from tallyhouse.storage.table import TableSpec
from tallyhouse.storage.warehouse import Warehouse

# `arrival` is the index version in which a file was added or last detected as modified.
SALES_FILES = TableSpec(
    "control",
    "sales_files",
    schemas.columns(
        name=schemas.STRING,
        path=schemas.STRING,
        signature=schemas.LONG,
        arrival=schemas.LONG,
        first_loaded=schemas.TIMESTAMP,
        last_loaded=schemas.TIMESTAMP,
        last_day=schemas.LONG,
    ),
)


class IndexedSource(RawTables):
    """A source that refreshes the file index on initialization and reads the sales files indexed at that time."""

    def __init__(self, warehouse: Warehouse, source: Source):
        super().__init__(self._read_span)
        self._source = source
        self._index = warehouse.table(SALES_FILES)
        self._update()

    @property
    def arrivals(self) -> int:
        """The current index version, which is the high-water mark for `arrival`."""
        return self._index.version

    def files_where(self, condition: str) -> RawTables:
        """Return the tables with sales restricted to files whose index entry matches `condition`."""
        return RawTables(
            lambda name, read_range: self._read_span(name, read_range, condition)
        )

    def _read_span(
        self, name: str, read_range: ReadRange, condition: str = "true"
    ) -> DataFrame:
        if name not in LOAD_TIME_COLUMNS:
            return self._source.table(name)
        entries = self._index.read().filter(
            f"name = '{name}' AND last_day >= {read_range.first_day} AND ({condition})"
        )
        if read_range.loaded_since:
            entries = entries.filter(
                f"last_loaded >= {timestamp_ntz_literal(read_range.loaded_since)}"
            )
        if read_range.loaded_before:
            entries = entries.filter(
                f"first_loaded < {timestamp_ntz_literal(read_range.loaded_before)}"
            )
        return self._source.read_files(name, _collect_paths(entries))

    def _update(self) -> None:
        listing = self._source.listing(list(LOAD_TIME_COLUMNS)).select(
            "name", "path", "signature"
        )
        with materialized(
            listing.join(self._index.read(), listing.columns, "left")
        ) as entries:
            unindexed = entries.filter("arrival IS NULL").select(*listing.columns)
            paths_by_table = dict(
                unindexed.groupBy("name")
                .agg(*named(paths="collect_list(path)"))
                .collect()
            )
            if paths_by_table:
                stats = union_by_name(
                    *(
                        self._extents(name, paths)
                        for name, paths in paths_by_table.items()
                    )
                )
                new_entries = unindexed.join(stats, "path", "left").selectExpr(
                    "*", f"{self.arrivals + 1} AS arrival"
                )
                self._index.overwrite(
                    union_by_name(entries.filter("arrival IS NOT NULL"), new_entries)
                )
            elif entries.count() < self._index.read().count():
                self._index.overwrite(entries)

    def _extents(self, name: str, paths: list[str]) -> DataFrame:
        ts_col = LOAD_TIME_COLUMNS[name]
        day = clamp_date_key(DATE_COLUMNS[name])
        by_file = self._source.read_files(name, paths).groupBy(
            *named(path="_metadata.file_path")
        )
        return by_file.agg(
            *named(
                first_loaded=f"min({ts_col})",
                last_loaded=f"max({ts_col})",
                last_day=f"max({day})",
            )
        )


def _collect_paths(entries: DataFrame) -> list[str]:
    return [path for (path,) in entries.select("path").collect()]
