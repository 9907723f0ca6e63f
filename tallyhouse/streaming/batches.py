"""Helpers for running file streams with exactly-once writes to each table.

After a restart, Spark replays the last micro-batch. Each table commits the batch ID atomically
with the batch's rows, so replayed batches can be detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse


class CheckpointMismatchError(RuntimeError):
    """A table was written by a stream whose checkpoint is missing, so a new stream would double-count its input."""


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings. By default, a stream processes all available files in one batch and stops.

    If `every` is set to an interval such as '5 minutes', the stream polls for new files until it is stopped.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, with its streaming query ID and batch ID."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata to commit with this batch's writes to a table."""
        return {"stream_id": self.stream_id, "batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to `table`."""
        if table.notes.get("stream_id", self.stream_id) != self.stream_id:
            raise CheckpointMismatchError(
                f"{table.path} belongs to another stream; restore that stream's checkpoint"
            )
        return table.notes.get("batch", -1) < self.number


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], object],
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Call `process_batch` on each micro-batch of `stream_df`, resuming from the checkpoint for `name`."""

    def handle_batch(rows: DataFrame, batch_id: int) -> None:
        process_batch(
            MicroBatch(
                rows,
                warehouse.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_id,
            )
        )

    writer = stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", warehouse.checkpoint(name)
    )
    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    query = writer.trigger(**trigger_options).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_once(table: Table, rows: DataFrame, batch: MicroBatch) -> None:
    """Idempotently append rows derived from a batch, skipping the write if the batch is already committed."""
    if batch.is_new_to(table):
        table.append(rows, **batch.notes)


def merge_batch(
    target: Table,
    batch: MicroBatch,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> list[int]:
    """Rewrite the partitions affected by a batch, using `merge_fn` to combine their existing rows with the batch's.

    Returns the rewritten partitions even if the batch was already committed, so that a table derived
    from `target` can catch up after a failure between the two commits.
    """
    if batch.is_new_to(target):
        affected_partitions = (
            target.partitions_of(batch.rows) if target.partitions else []
        )
        staged = target.stage(merge_fn(target.read(affected_partitions), batch.rows))
        target.publish(
            staged, affected_partitions, rewritten=sorted(staged), **batch.notes
        )
    return target.notes["rewritten"]
