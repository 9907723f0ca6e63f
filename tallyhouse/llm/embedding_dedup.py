"""Near-duplicate embedding detection using an inverted file (IVF) index with product quantisation (PQ).

Each distinct vector is stored as a member of one inverted list, with a PQ code of its residual, and probes its nearest
lists as a query. Distances from a query to each member's code come from lookup tables. A member is a candidate if that
distance is within the match radius plus the member's reconstruction error, so PQ causes no false negatives; only
unprobed lists can. Candidates are then verified by exact cosine similarity.

Queries are quantised to int8, and the radius also accounts for that error. Full-precision vectors are shuffled only
to lists where they have a candidate, so vectors without near duplicates skip that shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    append_columns,
)
from tallyhouse.llm.corpus import (
    bounded_sample,
    cast_id_to_long,
    read_table,
    get_shuffle_partitions,
)
from tallyhouse.llm.groups import assign_duplicate_groups, union_sets
from tallyhouse.llm.product_quantizer import ProductQuantizer
from tallyhouse.llm.vectors import compare_in_tiles, is_finite, to_matrix, squared_norms
from tallyhouse.operators.joins import join_lookup
from tallyhouse.storage.scratch import materialize

MIN_COSINE = 0.95
RECALL = 0.995
MAX_SAMPLE_VALUES = 1 << 24
BLOCK_ROWS = 2048

_SAMPLE_ROWS_PER_LIST = 32
_MIN_SAMPLE_ROWS = 4096
_MIN_BLOCK_ROWS = 64
# Quantised vectors are small, so each task handles several blocks, which reduces replication across tasks.
_QUANTIZED_BLOCKS_PER_TILE = 8
# Allows for float32 rounding error in squared distances.
_TOLERANCE = 1e-3
# 128-bit hash of a vector, used as its join key.
_DIGEST_EXPR = "concat_ws(':', xxhash64(1, vector), xxhash64(2, vector)) AS digest"


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    max_sample_values: int = MAX_SAMPLE_VALUES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicate embeddings, returning `(vec_id, n_links, component_id, kept)` for each row.

    `n_links` counts a row's direct matches, and `component_id` is the smallest id in its connected component. Every
    match has a cosine similarity of at least `min_cosine` in double precision. For n vectors, the index has about
    sqrt(n) lists and is fitted on a sample of at most `max_sample_values` vector elements. The probe count is tuned
    on held-out sample pairs to reach `recall`, even at the similarity threshold.

    Null, empty and zero vectors, and those with null or non-finite elements, match nothing. Shorter vectors are
    zero-padded. Duplicate rows match each other. A row with a null id can match, but never supplies the component id
    and is not kept if its component has a non-null id. Empty input produces an empty result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    is_valid = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select(
        cast_id_to_long("vec_id"), F.when(is_valid, F.col("embedding")).alias("vector")
    )
    vectors = rows.filter("vector IS NOT NULL")
    index = _fit_index(vectors.select("vector"), min_cosine, recall, max_sample_values)
    indexed = _index_distinct_vectors(vectors, index)

    candidates = _find_candidate_vectors(indexed, index, min_cosine, block_rows)
    members = candidates.filter("filed_here").select(
        "node", "copies", "vector", "cell", "probed"
    )
    queries = candidates.filter("NOT filed_here").selectExpr(
        "node", "copies", "vector", "cell", "probed[0] AS home"
    )
    search = partial(
        _find_edges_in_tile, index.centroids.shape[1], index.probes, min_cosine
    )
    tile_rows = min(block_rows, _balanced_block_rows(members))
    edges = materialize(
        compare_in_tiles(
            members, queries, search, "node long, root long, links long", tile_rows
        )
    )

    groups = assign_duplicate_groups(
        indexed.select("node", "first_id", "copies", "digest"),
        edges.selectExpr("node AS a", "root AS b"),
    )
    group_lookup = materialize(
        groups.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        ).selectExpr(
            "digest", "component_id", "copies - 1 + coalesce(links, 0) AS n_links"
        )
    )
    return (
        join_lookup(rows.selectExpr("vec_id", _DIGEST_EXPR), group_lookup, "digest")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _fit_index(
    vectors: DataFrame, min_cosine: float, recall: float, max_sample_values: int
) -> ProductQuantizer:
    stats = vectors.selectExpr(
        "approx_count_distinct(xxhash64(vector))", "coalesce(max(size(vector)), 1)"
    )
    count, width = stats.first()
    nlist = max(1, math.isqrt(count))
    limit = max(
        1,
        min(
            max(_MIN_SAMPLE_ROWS, _SAMPLE_ROWS_PER_LIST * nlist),
            max_sample_values // width,
        ),
    )
    sample = bounded_sample(vectors, count, limit)["vector"]
    points = (
        _l2_normalize(_rescale_vectors(sample, width))
        if len(sample)
        else np.eye(1, width, dtype=np.float32)
    )
    return ProductQuantizer.fit(
        points,
        min(nlist, math.ceil(len(points) / 8)),
        _cosine_to_distance(min_cosine),
        recall,
    )


def _index_distinct_vectors(vectors: DataFrame, index: ProductQuantizer) -> DataFrame:
    """Deduplicate vectors and add each one's `node` id, lists to probe, PQ code and int8 encoding.

    `error` and `blur` are the PQ and int8 reconstruction errors, measured as distances from the unit vector.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _l2_normalize(
                _rescale_vectors(batch["vector"], index.centroids.shape[1])
            )
            probed, codes, errors = index.encode(points)
            quantized = np.rint(
                np.iinfo(np.int8).max
                * points
                / np.abs(points).max(axis=1, keepdims=True)
            )
            yield append_columns(
                batch,
                probed=to_list_array(probed.ravel(), np.full(len(batch), index.probes)),
                code=_matrix_to_binary(codes),
                error=errors,
                rounded=_matrix_to_binary(quantized.astype(np.int8)),
                blur=np.sqrt(squared_norms(_l2_normalize(quantized) - points)),
            )

    distinct = vectors.groupBy("vector").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = distinct.selectExpr(
        "*", _DIGEST_EXPR, "monotonically_increasing_id() AS node"
    )
    encoding_schema = (
        "probed array<int>, code binary, error float, rounded binary, blur float"
    )
    return materialize(
        nodes.mapInArrow(
            encode, f"{nodes.schema.toNullable().toDDL()}, {encoding_schema}"
        )
    )


def _find_candidate_vectors(
    indexed: DataFrame, index: ProductQuantizer, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return each distinct vector once per list (`cell`) where it has a candidate, as member (`filed_here`) or query."""
    members = indexed.selectExpr(
        "node", "rounded", "blur", "code", "error", "probed[0] AS cell"
    )
    queries = indexed.selectExpr("node", "rounded", "blur", "explode(probed) AS cell")
    radius = _cosine_to_distance(min_cosine)

    def filter_tile(member_tile: pa.Table, query_tile: pa.Table) -> pa.Table:
        member_mask = np.zeros(len(member_tile), bool)
        query_mask = np.zeros(len(query_tile), bool)
        for i, j in product(
            range(0, len(member_tile), block_rows),
            range(0, len(query_tile), block_rows),
        ):
            rows, cols = _prune_candidates(
                index,
                radius,
                member_tile.slice(i, block_rows),
                query_tile.slice(j, block_rows),
            )
            member_mask[i + rows] = query_mask[j + cols] = True
        matches = pa.concat_tables(
            [member_tile.filter(member_mask), query_tile.filter(query_mask)]
        )
        return pa.table(
            {
                "node": matches["node"],
                "cell": matches["cell"],
                "filed_here": matches["code"].is_valid(),
            }
        )

    tile_rows = _QUANTIZED_BLOCKS_PER_TILE * block_rows
    candidates = compare_in_tiles(
        members,
        queries,
        filter_tile,
        "node long, cell int, filed_here boolean",
        tile_rows,
    )
    return materialize(
        indexed.select("node", "copies", "vector", "probed").join(
            materialize(candidates.distinct()), "node"
        )
    )


def _prune_candidates(
    index: ProductQuantizer, radius: float, members: pa.Table, visitors: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of members and queries (`visitors`) that may have a neighbour within `radius`.

    Pairs are pruned by PQ distance first, then by the distance between their int8 encodings.
    """
    queries = _dequantize_vectors(visitors)
    query_errors = visitors["blur"].to_numpy()
    max_distance = radius + members["error"].to_numpy()[:, None] + query_errors.max()
    squared_distances = index.squared_distances(
        members["cell"][0].as_py(), _binary_to_matrix(members["code"]), queries
    )
    candidates = squared_distances <= max_distance**2 + _TOLERANCE
    candidates &= members["node"].to_numpy()[:, None] != visitors["node"].to_numpy()

    rows = np.flatnonzero(candidates.any(axis=1))
    cols = np.flatnonzero(candidates.any(axis=0))
    max_distance = radius + members["blur"].to_numpy()[rows, None] + query_errors[cols]
    in_range = (
        2 - 2 * _dequantize_vectors(members)[rows] @ queries[cols].T
        <= max_distance**2 + _TOLERANCE
    )
    in_range &= candidates[np.ix_(rows, cols)]
    return rows[in_range.any(axis=1)], cols[in_range.any(axis=0)]


def _balanced_block_rows(members: DataFrame) -> int:
    """Choose a block size that gives every shuffle partition a tile, even if all `members` are near duplicates."""
    return max(
        _MIN_BLOCK_ROWS,
        math.ceil(members.count() / math.sqrt(get_shuffle_partitions(members))),
    )


def _find_edges_in_tile(
    width: int, probes: int, min_cosine: float, members: pa.Table, visitors: pa.Table
) -> pa.Table:
    """Return the union-find root and the number of matching vectors for each node with a match in this tile."""
    stored = _rescale_vectors(members["vector"], width)
    queries = _rescale_vectors(visitors["vector"], width)
    cosines = (
        stored
        @ queries.T
        / np.outer(np.sqrt(squared_norms(stored)), np.sqrt(squared_norms(queries)))
    )
    matches = (cosines >= min_cosine) & _unique_pair_mask(members, visitors, probes)

    nodes = np.concatenate([members["node"].to_numpy(), visitors["node"].to_numpy()])
    counts = np.concatenate(
        [
            matches @ visitors["copies"].to_numpy(),
            members["copies"].to_numpy() @ matches,
        ]
    )
    member_indices, query_indices = np.nonzero(matches)
    roots = union_sets(
        np.arange(len(nodes)), member_indices, len(members) + query_indices
    )
    return pa.table({"node": nodes, "root": nodes[roots], "links": counts}).filter(
        counts > 0
    )


def _unique_pair_mask(members: pa.Table, visitors: pa.Table, probes: int) -> np.ndarray:
    """Return a mask that deduplicates member-query pairs.

    Two vectors that probe each other's lists are compared twice, so only the pair whose query has the smaller node id
    is kept. This also excludes self-pairs.
    """
    query_cells = visitors["home"].to_numpy()
    is_mutual = np.zeros((len(members), len(visitors)), bool)
    for probed in to_matrix(members["probed"], probes).T:
        is_mutual |= probed[:, None] == query_cells
    return ~is_mutual | (
        visitors["node"].to_numpy() < members["node"].to_numpy()[:, None]
    )


def _cosine_to_distance(min_cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * min_cosine)


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to float64 and scale each by a power of two to avoid overflow or underflow when squaring."""
    points = to_matrix(vectors, width).astype(np.float64)
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    return (points / np.sqrt(squared_norms(points))[:, None]).astype(np.float32)


def _dequantize_vectors(rows: pa.Table) -> np.ndarray:
    return _l2_normalize(
        _binary_to_matrix(rows["rounded"]).view(np.int8).astype(np.float32)
    )


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _binary_to_matrix(values: pa.ChunkedArray) -> np.ndarray:
    return flatten_bytes(values.combine_chunks())[0].reshape(len(values), -1)


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each embedding's match count at cosine similarity >= 0.95, its duplicate group and its keep flag."""
    return group_similar_embeddings(read_table(spark, source_dir, "embeddings"))
