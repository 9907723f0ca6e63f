"""Near-duplicate detection with SimHash (Charikar, 2002), using a range join on a segment-popcount embedding.

Each fingerprint is split into segments whose popcounts form the coordinates of a point. Flipping one bit changes one
coordinate by 1, so the Manhattan distance between two points is a lower bound on the fingerprints' Hamming distance.

The range join buckets the points into several shifted grids. Each boundary between adjacent values of a coordinate is
assigned a colour, and each grid omits the boundaries of `max_distance` colours. Points within that distance are
separated by at most that many boundaries, so they share a cell in at least one grid and there are no false negatives.
Within a cell, candidate pairs are filtered by Manhattan distance and then verified against the fingerprints. More
colours produce more but finer grids, so the number of colours is chosen from the corpus size. Skewed cells are split
into tiles that separate tasks can process.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import iter_run_bounds, rebatch_by_key
from tallyhouse.llm.corpus import broadcast_if_small, cast_id_to_long, read_table
from tallyhouse.llm.groups import assign_duplicate_groups, union_sets
from tallyhouse.operators.joins import join_lookup
from tallyhouse.storage.scratch import materialize

BITS = 64
HASH_SEED = 42

# Approximate cost of shuffling and sorting one row, measured in pair comparisons.
_PAIRS_PER_SHUFFLED_ROW = 1000
_SHINGLE_BATCH_SIZE = 1 << 16
_STRIP_ROWS = 128
# A row's join side within a tile: left (-1), right, or both when a block is compared with itself.
_BOTH, _RIGHT = 0, 1


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate matching parameters. `segment_bits` and `tile_rows` affect performance only, not the result."""

    shingle_words: int = 4
    max_distance: int = 4
    segment_bits: int = 2
    tile_rows: int = 4096

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tile_rows) < 1
            or not 0 <= self.max_distance < BITS
        ):
            raise ValueError(
                "shingle_words and tile_rows must be positive, and max_distance below 64"
            )
        if self.segment_bits not in (2, 4, 8, 16, 32):
            raise ValueError("segment_bits must be 2, 4, 8, 16 or 32")


def group_by_simhash(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for each row.

    `component_id` is the smallest id in the row's connected component. Null, empty or blank texts have fingerprint 0
    and are matched like any other. All shingles are used regardless of text length. Duplicate rows share a component.
    Rows with a null id are also matched but never supply the component id; a component containing only such rows has
    a null `component_id`. Empty input returns an empty DataFrame.
    """
    return _assign_groups(documents, config).drop("group")


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each `group_by_simhash` group, preserving all columns.

    Exactly one row per group is kept, even with duplicate or null ids. Texts are not shuffled unless the set of ids
    to drop is too large to broadcast.
    """
    grouped = _assign_groups(documents, config).withColumn(
        "leads", F.expr("doc_id <=> component_id")
    )
    flagged_ids = materialize(
        grouped.groupBy("doc_id")
        .agg(F.count("*").alias("rows"), F.max("leads").alias("leads"))
        .filter("rows > 1 OR NOT leads")
        .selectExpr("doc_id AS listed_id", "leads AS shared")
    )
    keyed_rows = documents.select(cast_id_to_long("doc_id"), F.struct("*").alias("row"))
    join_condition = F.expr("doc_id <=> listed_id")
    canonical_rows = keyed_rows.join(
        broadcast_if_small(flagged_ids), join_condition, "anti"
    ).select("row.*")

    ambiguous_ids = flagged_ids.filter("shared")
    if ambiguous_ids.isEmpty():
        return canonical_rows
    # Multiple rows share a canonical id, so use the fingerprint as a tiebreaker.
    canonical_fingerprints = (
        grouped.filter("leads")
        .join(ambiguous_ids, join_condition, "semi")
        .groupBy("group", F.col("doc_id").alias("listed_id"))
        .agg(F.min("fingerprint").alias("leading"))
    )
    resolved_rows = (
        keyed_rows.join(ambiguous_ids, join_condition, "semi")
        .withColumn("fingerprint", fingerprint(F.col("row.text"), config.shingle_words))
        .join(
            canonical_fingerprints,
            join_condition & F.expr("fingerprint = leading"),
            "semi",
        )
        .dropDuplicates(["doc_id", "fingerprint"])
    )
    return canonical_rows.union(resolved_rows.select("row.*"))


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of a text. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with fewer than `shingle_words` words forms
    a single shingle.
    """

    def hash_text(data: bytes | None) -> bytes:
        words = (data or b"").lower().split()
        shifted = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_digest,
            map(b" ".join, zip(*shifted, strict=False)),
            repeat(HASH_SEED),
        )
        bit_counts = np.zeros(BITS, np.int64)
        num_shingles = 0
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
            bit_counts += bits.sum(axis=0, dtype=np.int32)
            num_shingles += len(bits)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(hash_text(text.as_py()) for text in texts), ">i8"
            ).astype(np.int64)
        )

    return simhash(text.cast("binary"))


def embed_fingerprint(column: str, segment_bits: int) -> Column:
    """Replace each segment of a fingerprint with its unary-encoded popcount.

    Each set bit indicates that a coordinate exceeds one boundary. The Manhattan distance between two points therefore
    equals the Hamming distance between their encodings, and applying a grid's mask to a point gives its cell.
    """
    popcounts = {
        start: f"bit_count(shiftrightunsigned({column}, {start}) & {(1 << segment_bits) - 1})"
        for start in range(0, BITS, segment_bits)
    }
    return F.expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {count}) - 1, {start})"
            for start, count in popcounts.items()
        )
    )


def build_grid_masks(num_points: int, config: SimHashConfig) -> list[int]:
    """Return each grid's boundaries as a signed 64-bit mask, using the colour count with the lowest estimated cost."""
    width = config.segment_bits
    max_distance = config.max_distance
    popcount_cdf = (
        np.cumsum([math.comb(width, count) for count in range(width)]) / 2**width
    )
    collision_probability = np.prod(popcount_cdf**2 + (1 - popcount_cdf) ** 2) ** (
        BITS // width
    )

    def estimate_cost(num_colours: int) -> float:
        expected_cell_size = num_points * collision_probability ** (
            1 - max_distance / num_colours
        )
        return math.comb(num_colours, max_distance) * (
            _PAIRS_PER_SHUFFLED_ROW + expected_cell_size / 2
        )

    num_colours = min(range(max_distance + 1, max_distance + 9), key=estimate_cost)
    boundary_colours = np.add(*np.divmod(np.arange(BITS), width)) % num_colours
    return [
        int(
            np.packbits(
                ~np.isin(boundary_colours, omitted_colours), bitorder="little"
            ).view("<i8")[0]
        )
        for omitted_colours in combinations(range(num_colours), max_distance)
    ]


def find_fingerprint_edges(nodes: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return edges `(a, b)` between the distinct fingerprints in the `node` column.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """
    masks = build_grid_masks(nodes.count(), config)
    cell_keys = [
        F.xxhash64(F.lit(grid), F.col("point").bitwiseAND(F.lit(mask)))
        for grid, mask in enumerate(masks)
    ]
    points = nodes.select(
        "node", embed_fingerprint("node", config.segment_bits).alias("point")
    )
    bucketed = points.withColumn("cell", F.explode(F.array(*cell_keys)))
    skewed_cells = materialize(
        bucketed.groupBy("cell")
        .agg(F.ceil(F.count("*") / config.tile_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    tiled = (
        join_lookup(bucketed, skewed_cells, "cell")
        .fillna({"blocks": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(cell, least(own, other), greatest(own, other)) AS tile",
            "CAST(sign(own - other) AS TINYINT) AS side",
            "node",
        )
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            tiles, sides, fingerprints, coords = (
                column.to_numpy() for column in batch.columns
            )
            roots = np.arange(len(batch))
            for start, stop in iter_run_bounds(tiles):
                if stop - start > 1:
                    tile = slice(start, stop)
                    roots[tile] = start + _find_tile_components(
                        fingerprints[tile],
                        coords[tile],
                        sides[tile],
                        config.max_distance,
                    )
            has_edge = fingerprints != fingerprints[roots]
            yield pa.record_batch(
                {"a": fingerprints[has_edge], "b": fingerprints[roots[has_edge]]}
            )

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .withColumn("point", embed_fingerprint("node", config.segment_bits))
        .mapInArrow(find_edges, "a long, b long")
    )


def _find_tile_components(
    fingerprints: np.ndarray, points: np.ndarray, sides: np.ndarray, max_distance: int
) -> np.ndarray:
    """Match the two sides of a tile and return the lowest row index in each row's connected component."""
    right_start, left_stop = np.searchsorted(sides, [_BOTH, _RIGHT])
    roots = np.arange(len(fingerprints))
    for start in range(0, left_stop, _STRIP_ROWS):
        left_points = points[start : min(start + _STRIP_ROWS, left_stop)]
        right_offset = max(right_start, start + 1)
        in_range = (
            _hamming_distance(left_points[:, None], points[right_offset:])
            <= max_distance
        )
        left_idx, right_idx = np.divmod(
            np.flatnonzero(in_range), max(1, in_range.shape[1])
        )
        left_idx = left_idx + start
        right_idx = right_idx + right_offset
        is_match = (
            _hamming_distance(fingerprints[left_idx], fingerprints[right_idx])
            <= max_distance
        )
        roots = union_sets(roots, left_idx[is_match], right_idx[is_match])
    return roots


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # View as unsigned because NumPy counts the bits of a negative number's absolute value.
    return np.bitwise_count((a ^ b).view(np.uint64))


def _assign_groups(documents: DataFrame, config: SimHashConfig) -> DataFrame:
    node = fingerprint(F.col("text"), config.shingle_words).alias("node")
    fingerprints = materialize(documents.select(cast_id_to_long("doc_id"), node))
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    groups = assign_duplicate_groups(nodes, find_fingerprint_edges(nodes, config))
    return join_lookup(
        fingerprints, groups.select("node", "group", "component_id"), "node"
    ).selectExpr(
        "doc_id",
        "node AS fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(group, node) AS group",
    )


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex fingerprint (4-word shingles) and near-duplicate group (Hamming distance <= 4)."""
    groups = group_by_simhash(read_table(spark, source_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
