"""Fact tables whose latest day or week is overwritten by each nightly run.

Bulk loads and long backfills partition by four-week period to avoid small files. Other loads give each new
date its own partition, so overwriting the latest date drops one directory and leaves earlier ones untouched.
In both cases, a partition is keyed by the lowest date key it can contain.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from itertools import filterfalse, pairwise
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import (
    MAX_DATE_KEY,
    MIN_DATE_KEY,
    PERIOD_DAYS,
    date_key_filter,
    clamp_date_key,
    period_key_expr,
    get_period_key,
)
from tallyhouse.operators.frames import conform_to_schema, collect_scalar
from tallyhouse.storage.table import Table, TableSpec

# An inclusive (start, end) range of clamped date keys.
DateKeyRange = tuple[int, int]

FULL_DATE_RANGE = (MIN_DATE_KEY, MAX_DATE_KEY)


def build_fact_spec(
    layer: str, name: str, schema: StructType, date_col: str
) -> TableSpec:
    """Build the spec for a `FactTable`, partitioned by period and sorted by `date_col`."""
    return TableSpec(
        layer,
        name,
        schema,
        period_key_expr(date_col),
        sort_by=date_col,
        dated_by=date_col,
    )


@dataclass(frozen=True)
class FactTable:
    """A stored table that is partitioned by the date key in column `dated_by`."""

    table: Table
    dated_by: str

    def mark(self) -> int:
        """Return the watermark (maximum date key), or 0 if the table is empty. Reads at most the latest partition."""
        latest_partitions = self.table.partitions[-1:]
        if all(map(_is_single_date, latest_partitions)):
            return max(latest_partitions, default=0)
        return collect_scalar(
            self.table.read(latest_partitions), f"max({self.dated_by})"
        )

    def read_from(self, first_day: int) -> DataFrame:
        """Read rows dated on or after `first_day`."""
        partitions = [
            partition
            for partition in self.table.partitions
            if partition >= get_period_key(first_day)
        ]
        return self.table.read(partitions).filter(f"{self.dated_by} >= {first_day}")

    def read_days(self, days: Collection[int]) -> DataFrame:
        """Read rows whose clamped date key is in `days`."""
        return self.table.read(self._partitions_around(days)).filter(
            date_key_filter(self.dated_by, days)
        )

    def replace_tail(self, watermark: int, df: DataFrame, **metadata: Any) -> None:
        """Replace rows dated `watermark`, which must equal `mark()`, with `df`, which must have no earlier dates."""
        latest_partitions = self.table.partitions[-1:]
        metadata["changes"] = self._logged(
            [(min(max(watermark, MIN_DATE_KEY), MAX_DATE_KEY), MAX_DATE_KEY)]
        )
        if not latest_partitions:
            self.table.append(df, **metadata)
            return
        # After a bulk load, the latest partition spans a whole period. Its earlier dates are split off only once.
        retained_df = self.table.read(
            filterfalse(_is_single_date, latest_partitions)
        ).filter(f"{self.dated_by} < {watermark}")
        day = clamp_date_key(self.dated_by)
        partition_expr = f"""CASE
            WHEN {self.dated_by} < {watermark} THEN {latest_partitions[0]}
            WHEN {day} < {get_period_key(watermark) + 2 * PERIOD_DAYS} THEN {day}
            ELSE {self.table.spec.partition_by} END"""
        write_spec = replace(
            self.table.spec, partition_by=partition_expr, rebalance=False
        )
        self.table.publish(
            self.table.stage(self._beside(retained_df, df), write_spec),
            latest_partitions,
            **metadata,
        )

    def replace_days(self, days: Collection[int], df: DataFrame) -> None:
        """Replace rows whose clamped date key is in `days` with `df`. Only the affected periods are rewritten."""
        partitions = self._partitions_around(days)
        retained_df = self.table.read(partitions).filter(
            f"NOT {date_key_filter(self.dated_by, days)}"
        )
        self.table.replace(
            partitions,
            self._beside(retained_df, df),
            changes=self._logged([(day, day) for day in days]),
        )

    def changed_since(self, version: int) -> list[DateKeyRange]:
        """Return the date ranges recomputed after the given table version."""
        return [
            (start, end)
            for start, end, change_version in self._changes()
            if change_version > version
        ]

    def read_stretches(self, ranges: Collection[DateKeyRange]) -> DataFrame:
        """Read rows whose clamped date key falls within `ranges`."""
        return self.table.read(self._partitions_within(ranges)).filter(
            self._within(ranges)
        )

    def replace_stretches(
        self, ranges: Collection[DateKeyRange], df: DataFrame, **metadata: Any
    ) -> None:
        """Replace the rows within the date key `ranges` with `df`. Rewritten data gets one partition per date."""
        partitions = self._partitions_within(ranges)
        retained_df = self.table.read(partitions).filter(
            f"NOT ({self._within(ranges)})"
        )
        write_spec = replace(
            self.table.spec, partition_by=clamp_date_key(self.dated_by)
        )
        self.table.publish(
            self.table.stage(self._beside(retained_df, df), write_spec),
            partitions,
            **metadata,
        )

    def _changes(self) -> list[list[int]]:
        """Return the `[start, end, version]` change log. A full overwrite leaves none: all dates count as changed."""
        return self.table.notes.get("changes", [[*FULL_DATE_RANGE, self.table.version]])

    def _logged(self, ranges: list[DateKeyRange]) -> list[list[int]]:
        """Return the change log with `ranges` added. Fully covered entries are dropped, leaving at most two per date."""
        retained = [
            entry
            for entry in self._changes()
            if not any(lo <= entry[0] and entry[1] <= hi for lo, hi in ranges)
        ]
        return retained + [
            [*date_range, self.table.version + 1] for date_range in ranges
        ]

    def _within(self, ranges: Collection[DateKeyRange]) -> str:
        return (
            " OR ".join(
                f"{clamp_date_key(self.dated_by)} BETWEEN {lo} AND {hi}"
                for lo, hi in ranges
            )
            or "false"
        )

    def _partitions_within(self, ranges: Collection[DateKeyRange]) -> list[int]:
        """Return partitions overlapping `ranges`. Each ends within its own period and before the next partition."""
        partition_ends = {
            start: (
                start
                if _is_single_date(start)
                else min(next_start - 1, get_period_key(start) + PERIOD_DAYS - 1)
            )
            for start, next_start in pairwise(
                [*self.table.partitions, MAX_DATE_KEY + 1]
            )
        }
        return [
            start
            for start, end in partition_ends.items()
            if any(lo <= end and start <= hi for lo, hi in ranges)
        ]

    def _partitions_around(self, days: Collection[int]) -> list[int]:
        periods = {get_period_key(day) for day in days}
        return [
            partition
            for partition in self.table.partitions
            if get_period_key(partition) in periods
        ]

    def _beside(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return existing_df.unionByName(conform_to_schema(new_df, self.table.schema))


def _is_single_date(partition: int) -> bool:
    """Return whether the partition key alone guarantees that the partition contains a single date."""
    return MIN_DATE_KEY < partition < MAX_DATE_KEY and partition != get_period_key(
        partition
    )
