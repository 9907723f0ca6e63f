"""Helpers for splitting and regrouping Arrow batches to keep task memory bounded."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about `target_bytes` bytes of `column`."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in iter_run_bounds(
            lengths_to_offsets(lengths)[:-1] // target_bytes
        ):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup rows so that no key spans two batches. The input must be sorted by `key`."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        keys = buffer[key].to_numpy()
        if len(keys) and (last_key_start := int(np.searchsorted(keys, keys[-1]))):
            yield buffer.slice(0, last_key_start)
            buffer = buffer.slice(last_key_start)
    if buffer is not None:
        yield buffer


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) indices of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from `data` and its byte offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return `batch` with the given columns appended."""
    return pa.record_batch(
        [*batch.columns, *columns.values()], [*batch.schema.names, *columns]
    )
