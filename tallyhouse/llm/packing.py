"""Pack documents into training sequences using bounded-space online best fit (Csirik and Johnson, 2001).

Document chunks (`piece`) are hash-partitioned into bounded-size shards (`lane`), and each shard is packed in a single
pass with a fixed limit on open sequences. Results are deterministic across task retries and, for distinct rows,
independent of the input partitioning.
"""

from __future__ import annotations

import math
from collections import OrderedDict, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    release_memory,
    split_batches,
    append_columns,
)
from tallyhouse.llm.corpus import (
    cast_id_to_long,
    read_table,
    get_shuffle_partitions,
    whole_text,
)
from tallyhouse.llm.tokenization import (
    ID_BYTES,
    TEXT_BYTES_PER_CALL,
    Vocabulary,
    broadcast_encoder,
)

SEQUENCE_TOKENS = 1024
MAX_OPEN_BINS = 4096
DOCUMENTS_PER_SHARD = 16_384
MAX_TRACKED_ROWS = 131_072

IDS_CHECKSUM = "crc32(ids) AS ids_crc32"


class OpenBins:
    """Up to `limit` open bins, indexed by free space. Bit `f` of a bitset is set if some bin has `f` free."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bins: dict[int, list[int]] = defaultdict(list)
        self._free_spaces = 0
        self._begun = 0
        self.open_count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting open bin, or a new bin if none fits, and return the bin id and offset.

        If a new bin would exceed the limit, the fullest open bin is closed permanently.
        """
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._begun
            self._begun += 1
            if length < free_space and self.open_count == self._limit:
                self._take(_lowest_set_bit(self._free_spaces))
        if length < free_space:
            self._put(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        self.open_count -= 1
        if len(self._bins[free_space]) == 1:
            self._free_spaces ^= 1 << free_space
        return self._bins[free_space].pop()

    def _put(self, bin_id: int, free_space: int) -> None:
        self.open_count += 1
        self._free_spaces |= 1 << free_space
        self._bins[free_space].append(bin_id)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class LruCounter:
    """Occurrence counts for the `limit` most recently seen rows. The limit keeps task memory bounded."""

    def __init__(self, limit: int = MAX_TRACKED_ROWS):
        self._limit = limit
        self._counts: OrderedDict[int, int] = OrderedDict()

    def count(self, row_hash: int) -> int:
        """Increment and return the row's occurrence count, starting at 1."""
        occurrences = self._counts[row_hash] = self._counts.pop(row_hash, 0) + 1
        if len(self._counts) > self._limit:
            self._counts.popitem(last=False)
        return occurrences


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
    lane_documents: int = DOCUMENTS_PER_SHARD,
    payload: Sequence[str] = ("ids",),
) -> DataFrame:
    """Return `(doc_id, piece, start, length, *payload, sequence_id, offset)` for each chunk of each document.

    A document is encoded as its token ids plus the end token. It is split only if longer than `capacity`: the first
    chunk holds the remainder and the others are full. `payload` lists SQL expressions over a chunk's `ids`; their
    results are the only token data that is shuffled.

    A null or empty text yields a one-token chunk. Rows with null or duplicate ids are packed like any other, once per
    row. Duplicates that a task sees within `MAX_TRACKED_ROWS` rows are salted to spread them across shards. Empty
    input returns no rows.
    """
    if min(capacity, open_bins, lane_documents) < 1:
        raise ValueError("capacity, open_bins and lane_documents must be positive")
    num_documents = max(1, documents.count())
    num_shards = math.ceil(num_documents / lane_documents)
    num_rounds = math.ceil(num_documents / num_shards / open_bins)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, bins = None, None
        for batch in batches:
            placements = []
            for shard, length in zip(
                batch["lane"].to_pylist(), batch["length"].to_pylist(), strict=True
            ):
                if shard != current_shard:
                    current_shard = shard
                    bins = OpenBins(capacity, open_bins)
                bin_id, offset = bins.place(length)
                placements.append((bin_id * num_shards + shard, offset))
            sequence_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            yield append_columns(
                batch.drop_columns(["draw", "lane"]),
                sequence_id=sequence_ids,
                offset=offsets,
            )
        release_memory()

    chunks = _chunk_documents(documents, vocabulary, capacity).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        *payload,
        "xxhash64(row_hash, repeat, piece) AS draw",
    )
    # Pack each shard in rounds sized to the open bin limit, longest chunks first, so that short ones fill the gaps.
    round_id = F.pmod(F.xxhash64("draw"), F.lit(num_rounds))
    return (
        chunks.withColumn("lane", F.pmod("draw", F.lit(num_shards)).cast("int"))
        .repartitionById(min(num_shards, get_shuffle_partitions(documents)), "lane")
        .sortWithinPartitions("lane", round_id, F.desc("length"), "draw")
        .mapInArrow(
            pack_partition,
            f"{chunks.drop('draw').schema.toDDL()}, sequence_id long, offset long",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build `(sequence_id, ids, doc_ids, offsets)` training rows from packed chunks that include `ids`.

    `offsets` holds each chunk's start position, for attention masks. A sequence never has more chunks than tokens.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _chunk_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    encoder = broadcast_encoder(documents.sparkSession, vocabulary)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_counter = LruCounter()
        for batch in split_batches(batches, "text", TEXT_BYTES_PER_CALL):
            occurrences = np.fromiter(
                map(row_counter.count, batch["row_hash"].to_pylist()), np.int64
            )
            data, offsets = flatten_bytes(encoder().encode(batch["text"]))
            token_counts = np.diff(offsets) // ID_BYTES
            chunk_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(chunk_counts)[doc_indices]
            )
            ends = token_counts[doc_indices] - capacity * (
                chunk_counts[doc_indices] - 1 - chunk_indices
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "row_hash": batch["row_hash"].take(doc_indices),
                    "repeat": occurrences[doc_indices],
                    "piece": chunk_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        data, ID_BYTES * lengths_to_offsets(lengths)
                    ),
                }
            )
        release_memory()

    texts = documents.select(
        cast_id_to_long("doc_id"),
        whole_text(),
        F.xxhash64("doc_id", "text").alias("row_hash"),
    )
    schema = "doc_id long, row_hash long, repeat long, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_and_chunk, schema)


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document chunk's position in 1,024-token sequences, with a checksum of its token ids."""
    return pack_documents(
        read_table(spark, source_dir, "documents"),
        Vocabulary.load(),
        payload=[IDS_CHECKSUM],
    )
