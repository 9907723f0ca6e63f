"""Read and write a tokenized corpus as Simple-8b encoded binary files.

A corpus directory contains `*.s8b` files and a Parquet `manifest`. Each file is a sequence of frames, each holding
about 1 MB of complete documents. Frames are little-endian and 8-byte aligned, with this layout:

    "S8BFRAME", the escape marker, then the length and item size of each of the seven sections (64 bits each)
    document ids, their validity mask, document offsets into the frame's token ids
    words, block offsets into the words, escapes, block offsets into the escapes

The manifest has one row per frame: its file and byte offset, its first and last document ids, and `start`, its global
token offset. Each task attempt writes its own file, and only files listed in the manifest are part of the corpus, so
failed or retried attempts cannot corrupt it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import (
    to_binary_array,
    flatten_bytes,
    split_batches,
    append_columns,
)
from tallyhouse.llm.corpus import cast_id_to_long, read_table, whole_text
from tallyhouse.llm.simple8b import INLINE_BITS, EncodedBlocks, decode, encode
from tallyhouse.llm.tokenization import (
    ID_BYTES,
    ID_TYPE,
    TEXT_BYTES_PER_CALL,
    Vocabulary,
    broadcast_encoder,
)
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.storage import files
from tallyhouse.storage.scratch import materialize, create_scratch_dir

MAGIC = b"S8BFRAME"
FRAME_IDS = 1 << 19
FRAMES_PER_READ_TASK = 32

# NumPy dtype kind of each frame section: signed (i) or unsigned (u) integer.
_SECTION_KINDS = "iuiuiui"

_FRAME_METADATA_SCHEMA = pa.schema(
    [("file", pa.string())]
    + [
        (name, pa.int64())
        for name in (
            "task",
            "position",
            "n_bytes",
            "n_ids",
            "first_doc_id",
            "last_doc_id",
        )
    ]
)


class TokenFrame(NamedTuple):
    """A batch of documents and their encoded token ids. Document `d` spans positions `[offsets[d], offsets[d + 1])`."""

    doc_ids: pa.Array
    offsets: np.ndarray
    blocks: EncodedBlocks

    def to_bytes(self) -> bytes:
        """Serialize the frame to its on-disk format."""
        validity = self.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        *block_sections, escape_mark = self.blocks
        sections = [
            self.doc_ids.fill_null(0).to_numpy(),
            validity,
            self.offsets,
            *block_sections,
        ]
        header = [
            escape_mark,
            *(
                size
                for section in sections
                for size in (len(section), section.itemsize)
            ),
        ]
        parts = [MAGIC, np.array(header, "<i8").tobytes()]
        for section, kind in zip(sections, _SECTION_KINDS, strict=True):
            parts += [
                section.astype(f"<{kind}{section.itemsize}", copy=False).tobytes(),
                bytes(-section.nbytes % 8),
            ]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenFrame:
        """Deserialize the frame at the start of `data`, which may be memory-mapped. The words are not copied."""
        if data[: len(MAGIC)] != MAGIC:
            raise ValueError("not a frame of a token file")
        header = np.frombuffer(data, "<i8", 1 + 2 * len(_SECTION_KINDS), len(MAGIC))
        position = len(MAGIC) + header.nbytes
        sections = []
        for (length, item_size), kind in zip(
            header[1:].reshape(-1, 2), _SECTION_KINDS, strict=True
        ):
            sections.append(
                np.frombuffer(data, f"<{kind}{item_size}", length, position)
            )
            position += sections[-1].nbytes + -sections[-1].nbytes % 8
        doc_ids, validity, offsets, *block_sections = sections
        return cls(
            pa.array(doc_ids, mask=validity == 0),
            offsets,
            EncodedBlocks(*block_sections, int(header[0])),
        )


def write_token_files(
    documents: DataFrame,
    token_dir: str,
    vocabulary: Vocabulary,
    inline_bits: int = INLINE_BITS,
    frame_ids: int = FRAME_IDS,
) -> None:
    """Tokenize all documents and write them in ascending `doc_id` order, each terminated by the end-of-document id.

    A null or empty text produces only the end-of-document id, and a document is never split across frames. Null ids
    sort first. Rows with duplicate ids are all written, ordered by text hash. Empty input produces an empty manifest.
    `token_dir` must be accessible to executors through an Arrow file system and must not already contain a manifest.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{token_dir}/manifest"):
        raise FileExistsError(f"{token_dir} already holds token files")
    hadoop_fs, hadoop_path = files.resolve_path(spark, token_dir)
    hadoop_fs.mkdirs(hadoop_path)
    uri = _to_arrow_uri(spark, token_dir)
    get_encoder = broadcast_encoder(spark, vocabulary)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = split_batches(batches, "text", TEXT_BYTES_PER_CALL)
        tokenized = (
            append_columns(batch, ids=get_encoder().encode(batch["text"]))
            for batch in text_batches
        )
        frame_batches = split_batches(tokenized, "ids", ID_BYTES * frame_ids)
        if (first_batch := next(frame_batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        metadata = []
        filename = f"tokens-{partition_id:06d}-{uuid4().hex[:12]}.s8b"
        arrow_fs, path = FileSystem.from_uri(uri)
        with arrow_fs.open_output_stream(f"{path}/{filename}") as stream:
            for frame_batch in chain([first_batch], frame_batches):
                data, offsets = flatten_bytes(frame_batch["ids"])
                ids, doc_ids = data.view(ID_TYPE), frame_batch["doc_id"]
                payload = TokenFrame(
                    doc_ids, offsets // ID_BYTES, encode(ids, inline_bits)
                ).to_bytes()
                metadata.append(
                    (
                        filename,
                        partition_id,
                        stream.tell(),
                        len(payload),
                        len(ids),
                        doc_ids[0],
                        doc_ids[-1],
                    )
                )
                stream.write(payload)
        yield pa.record_batch(
            [list(column) for column in zip(*metadata, strict=True)],
            schema=_FRAME_METADATA_SCHEMA,
        )

    # Shuffle texts rather than token ids, because sampling the range partition bounds evaluates the input a second time.
    sorted_documents = (
        documents.select(
            cast_id_to_long("doc_id"), whole_text(), F.xxhash64("text").alias("tie")
        )
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    frame_metadata = materialize(
        sorted_documents.mapInArrow(
            write_partition, from_arrow_schema(_FRAME_METADATA_SCHEMA)
        )
    )
    running_totals = with_running_totals(
        frame_metadata, [], ["task", "position"], ids="n_ids"
    )
    manifest = running_totals.selectExpr(
        *frame_metadata.drop("task").columns, "running_ids - n_ids AS start"
    )
    manifest.write.parquet(f"{token_dir}/manifest")


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read `(doc_id, start, ids)` for each stored document, where `start` is the document's global token offset."""
    uri = _to_arrow_uri(spark, token_dir)

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, frame in _read_frames(batches, uri):
            ids = to_binary_array(
                decode(frame.blocks).astype(ID_TYPE), ID_BYTES * frame.offsets
            )
            yield pa.record_batch(
                {
                    "doc_id": frame.doc_ids,
                    "start": start + frame.offsets[:-1],
                    "ids": ids,
                }
            )

    manifest = spark.read.parquet(f"{token_dir}/manifest")
    return _repartition_manifest(manifest).mapInArrow(
        read_documents, "doc_id long, start long, ids binary"
    )


def read_token_range(
    spark: SparkSession, token_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at positions `[start, stop)` as `(start, ids)`, with one row per overlapping frame.

    Only overlapping frames are fetched, and only the blocks within the range are decoded.
    """
    uri = _to_arrow_uri(spark, token_dir)

    def read_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame_start, frame in _read_frames(batches, uri):
            slice_start = max(start, frame_start)
            ids = decode(
                frame.blocks, slice_start - frame_start, stop - frame_start
            ).astype(ID_TYPE)
            yield pa.record_batch({"start": [slice_start], "ids": [ids.tobytes()]})

    manifest = spark.read.parquet(f"{token_dir}/manifest")
    overlapping_frames = manifest.where(
        (F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start)
    )
    return _repartition_manifest(overlapping_frames).mapInArrow(
        read_range, "start long, ids binary"
    )


def _repartition_manifest(manifest: DataFrame) -> DataFrame:
    return manifest.repartitionByRange(
        max(1, math.ceil(manifest.count() / FRAMES_PER_READ_TASK)), "start"
    )


def _read_frames(
    manifest_batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[tuple[int, TokenFrame]]:
    arrow_fs, path = FileSystem.from_uri(uri)
    for batch in manifest_batches:
        for entry in batch.to_pylist():
            with arrow_fs.open_input_file(f"{path}/{entry['file']}") as file:
                yield entry["start"], TokenFrame.from_bytes(
                    file.read_at(entry["n_bytes"], entry["position"])
                )


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    hadoop_fs, hadoop_path = files.resolve_path(spark, path)
    return re.sub(
        r"^s3[an]:", "s3:", hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def stored_token_digests(
    spark: SparkSession, source_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Round-trip all documents through token files and return each document's offset, token count and checksum."""
    token_dir = token_dir or create_scratch_dir(spark, "tokens")
    write_token_files(
        read_table(spark, source_dir, "documents"), token_dir, Vocabulary.load()
    )
    return read_token_files(spark, token_dir).selectExpr(
        "doc_id",
        "start",
        f"length(ids) div {ID_BYTES} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )
