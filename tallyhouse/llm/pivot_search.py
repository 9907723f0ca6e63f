"""Exact top-k inner product search using a pivot-distance index (iDistance: Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. By the triangle inequality, the distance from
a query to a pivot bounds the score of every vector in an annulus around the pivot. A query first searches its own
pivot's cell to get a score threshold, and is then routed only to the other cells whose upper bound meets it. Within a
cell it scans the annuli in descending order of upper bound, and stops at the first that cannot improve its top k.
Scores are integers, so tie-breaking is deterministic.

In a large search, cells are grouped into shards, and a query is sent to a shard once however many candidate cells it
holds. This keeps the shuffle small when pruning is weak, and the cells fine-grained when pruning is effective.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named
from tallyhouse.llm.batches import to_list_array, iter_run_bounds, append_columns
from tallyhouse.llm.corpus import (
    bounded_sample,
    cast_id_to_long,
    read_table,
    get_shuffle_partitions,
)
from tallyhouse.llm.vectors import (
    compare_in_tiles,
    is_finite,
    k_means,
    to_matrix,
    find_nearest_centroids,
    squared_norms,
)
from tallyhouse.operators.frames import union_by_name
from tallyhouse.storage.scratch import materialize

BLOCK_ROWS = 4096
ANNULUS_ROWS = 128
MIN_PIVOTS = 8
MAX_PIVOTS = 4096
SAMPLE_ROWS_PER_PIVOT = 32
# Approximate limit on vector components per shard. A single-cell shard may exceed it.
MAX_SHARD_VALUES = 1 << 22

LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1

# Bounds are computed in floating point, so they are relaxed by this fraction of the squared norms involved.
_BOUND_TOLERANCE = 1e-6
_QUERY_BATCH_SIZE = 512

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


class Annuli(NamedTuple):
    """Sets of vectors whose distance to a pivot is between `inner` and `outer` and whose norm is at most `longest`."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def score_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus."""
        norms = np.sqrt(squared_norms(queries))[:, None]
        pivot_norms = np.sqrt(squared_norms(self.pivots))
        pivot_scores = queries @ self.pivots.T
        pivot_distances = np.sqrt(
            np.maximum(norms**2 + pivot_norms**2 - 2 * pivot_scores, 0)
        )
        min_distances = np.maximum(
            np.maximum(pivot_distances - self.outer, self.inner - pivot_distances), 0
        )
        distance_bounds = (norms**2 + self.longest**2 - min_distances**2) / 2
        bounds = np.minimum(
            np.minimum(distance_bounds, pivot_scores + norms * self.outer),
            norms * self.longest,
        )
        return np.maximum(
            bounds + _BOUND_TOLERANCE * (norms + pivot_norms + self.outer) ** 2,
            LOWEST_SCORE,
        )


@dataclass(frozen=True)
class _SearchContext:
    """Pivots and parameters shared by all tasks of a search."""

    pivots: np.ndarray
    scale: float
    k: int
    skip_own_id: bool
    block_rows: int
    annulus_rows: int

    def points(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return _quantize(vectors, self.pivots.shape[1], self.scale)

    def add_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = self.points(batch["vector"])
            cells = find_nearest_centroids(points, self.pivots)[:, 0]
            distances = np.sqrt(squared_norms(points - self.pivots[cells]))
            yield append_columns(
                batch,
                pivot=cells,
                distance=distances,
                length=np.sqrt(squared_norms(points)),
            )

    def best_in_tile(self, members: pa.Table, query_rows: pa.Table) -> pa.Table:
        """Return each query's top `k` members that score at least `to_beat`, skipping its `searched` cell."""
        members = members.sort_by([("pivot", "ascending"), ("distance", "ascending")])
        cells = [
            members.slice(start, stop - start)
            for start, stop in iter_run_bounds(members["pivot"].to_numpy())
        ]
        results = []
        for query_block in _iter_blocks(query_rows, self.block_rows):
            queries = self.points(query_block["vector"])
            top_k = _TopKTracker(self.k, query_block["to_beat"].to_numpy())
            for cell in cells:
                for block in _iter_blocks(cell, 2 * self.block_rows):
                    self._expand(top_k, block, query_block, queries)
            query_idx, scores, ids = top_k.settled()
            results.append(
                pa.table(
                    {
                        "query_id": query_block["id"].take(query_idx),
                        "vec_id": ids,
                        "score": scores,
                    }
                )
            )
        return pa.concat_tables(results)

    def _expand(
        self,
        top_k: _TopKTracker,
        members: pa.Table,
        query_rows: pa.Table,
        queries: np.ndarray,
    ) -> None:
        """Scan the annuli of one pivot's sorted `members` best-first, until the bound is below a query's threshold."""
        points = self.points(members["vector"])
        ids = members["id"].to_numpy()
        query_ids = query_rows["id"].to_numpy()
        starts = np.arange(0, len(members), self.annulus_rows)
        distances = members["distance"].to_numpy()
        max_norms = np.maximum.reduceat(members["length"].to_numpy(), starts)
        pivot = members["pivot"][0].as_py()
        annuli = Annuli(
            self.pivots[[pivot]],
            distances[starts],
            np.maximum.reduceat(distances, starts),
            max_norms,
        )
        bounds = annuli.score_bounds(queries)
        bounds[query_rows["searched"].to_numpy() == pivot] = -np.inf

        for next_annulus in np.argsort(-bounds, axis=1).T:
            is_active = bounds[np.arange(len(queries)), next_annulus] >= top_k.to_beat
            if not is_active.any():
                break
            entries = []
            for annulus in np.unique(next_annulus[is_active]):
                active_idx = np.flatnonzero(is_active & (next_annulus == annulus))
                rows = slice(starts[annulus], starts[annulus] + self.annulus_rows)
                scores = _inner_products(queries[active_idx], points[rows])
                is_candidate = scores >= top_k.to_beat[active_idx, None]
                if self.skip_own_id:
                    is_candidate &= query_ids[active_idx, None] != ids[rows]
                query_idx, member_idx = np.nonzero(is_candidate)
                entries.append(
                    np.stack(
                        [
                            active_idx[query_idx],
                            scores[is_candidate],
                            ids[rows][member_idx],
                        ]
                    )
                )
            top_k.add(entries)


class _TopKTracker:
    """Tracks the top `k` entries (query index, score, id) and the current score threshold for each query."""

    def __init__(self, k: int, to_beat: np.ndarray):
        self._k = k
        self.to_beat = to_beat.copy()
        self._kept = np.empty((3, 0), np.int64)
        self._waiting: list[np.ndarray] = []
        self._waiting_count = 0

    def add(self, entries: list[np.ndarray]) -> None:
        """Buffer entries until they outnumber the retained ones, to amortize the cost of sorting."""
        self._waiting += [batch for batch in entries if batch.size]
        self._waiting_count += sum(batch.shape[1] for batch in entries)
        if self._waiting_count > self._kept.shape[1]:
            self.settled()

    def settled(self) -> np.ndarray:
        """Merge the buffered entries, update the thresholds and return the current top `k` per query."""
        queries, scores, ids = merged = np.concatenate(
            [self._kept, *self._waiting], axis=1
        )
        queries, scores, ids = merged = merged[:, np.lexsort((ids, ~scores, queries))]
        ranks = 1 + np.arange(len(queries)) - np.searchsorted(queries, queries)
        self._kept, self._waiting, self._waiting_count = (
            merged[:, ranks <= self._k],
            [],
            0,
        )
        self.to_beat[queries[ranks == self._k]] = scores[ranks == self._k]
        return self._kept


def _iter_blocks(table: pa.Table, size: int) -> Iterator[pa.Table]:
    return (table.slice(start, size) for start in range(0, len(table), size))


def top_inner_products(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float,
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
    annulus_rows: int = ANNULUS_ROWS,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for each query's top `k` scores, breaking ties by smaller id.

    Both DataFrames need `vec_id` and `embedding`. Each component `x` is quantized to `floor(scale * x)`, and the score
    is the exact inner product, clamped to the int64 range. There is one pivot per `block_rows` vectors, up to
    `MAX_PIVOTS`, fitted on `SAMPLE_ROWS_PER_PIVOT` rows each. The pivots affect performance but never the result.

    Rows with a null id, a null vector, or null or non-finite components are ignored. Shorter vectors are zero-padded.
    Duplicate embeddings are separate candidates. Queries are deduplicated by id, keeping the smallest vector. A query
    with fewer than `k` candidates returns all of them; empty inputs return no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    corpus = _filter_valid_embeddings(embeddings)
    valid_queries = _filter_valid_embeddings(queries)
    ctx = _SearchContext(
        _fit_pivots(corpus, valid_queries, scale, block_rows),
        scale,
        k,
        skip_own_id,
        block_rows,
        annulus_rows,
    )
    index = _add_index_keys(corpus, ctx)
    query_df = _add_index_keys(
        valid_queries.groupBy("id").agg(F.min("vector").alias("vector")), ctx
    ).drop("distance", "length")

    def search_shards(probes: DataFrame, shard_cells: int) -> DataFrame:
        members = index.withColumn("cell", F.expr(f"int(pivot div {shard_cells})"))
        # Cell sizes vary, so only split a shard that is more than twice the expected size.
        tile_rows = 2 * shard_cells * block_rows
        schema = "query_id long, vec_id long, score long"
        return compare_in_tiles(
            members,
            probes.withColumnRenamed("shard", "cell"),
            ctx.best_in_tile,
            schema,
            tile_rows,
        )

    initial_probes = query_df.withColumns(
        {"shard": F.col("pivot"), "searched": F.lit(-1), "to_beat": F.lit(LOWEST_SCORE)}
    )
    initial_matches = materialize(
        _rank_top_k(search_shards(initial_probes, shard_cells=1), k)
    )
    thresholds = initial_matches.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS to_beat"
    )
    with_thresholds = query_df.join(thresholds, "id", "left").withColumn(
        "to_beat", F.coalesce("to_beat", F.lit(LOWEST_SCORE))
    )
    shard_cells = _cells_per_shard(index, query_df, ctx)
    routed = _with_candidate_shards(
        with_thresholds.withColumnRenamed("pivot", "searched"), index, ctx, shard_cells
    )
    other_matches = search_shards(
        routed.withColumn("shard", F.explode("shards")).drop("shards"), shard_cells
    )
    return _rank_top_k(initial_matches.drop("rank").unionByName(other_matches), k)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_finite("embedding"))
    return valid_df.select(
        cast_id_to_long("vec_id").alias("id"), F.col("embedding").alias("vector")
    )


def _fit_pivots(
    corpus: DataFrame, queries: DataFrame, scale: float, block_rows: int
) -> np.ndarray:
    all_vectors = union_by_name(corpus, queries.select("vector"))
    num_rows, dim = all_vectors.selectExpr(
        "count(id)", "greatest(max(size(vector)), 1)"
    ).first()
    num_pivots = min(max(num_rows // block_rows, MIN_PIVOTS), MAX_PIVOTS)
    sample = bounded_sample(corpus, num_rows, SAMPLE_ROWS_PER_PIVOT * num_pivots)[
        "vector"
    ]
    return (
        k_means(_quantize(sample, dim, scale), num_pivots)
        if len(sample)
        else np.zeros((1, dim))
    )


def _add_index_keys(vectors: DataFrame, ctx: _SearchContext) -> DataFrame:
    schema = f"{vectors.schema.toNullable().toDDL()}, pivot int, distance double, length double"
    return materialize(
        vectors.mapInArrow(ctx.add_keys, schema).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )


def _cells_per_shard(index: DataFrame, queries: DataFrame, ctx: _SearchContext) -> int:
    """Return the most cells a task can hold while leaving a tile of queries and vectors for each shuffle partition."""
    partition_rows = index.count() // get_shuffle_partitions(index)
    dim = ctx.pivots.shape[1]
    shard_rows = min(
        max(partition_rows, math.isqrt(partition_rows * queries.count())),
        MAX_SHARD_VALUES // dim,
    )
    return max(1, shard_rows // ctx.block_rows)


def _with_candidate_shards(
    queries: DataFrame, index: DataFrame, ctx: _SearchContext, shard_cells: int
) -> DataFrame:
    """Add `shards`, listing the shards with a cell other than `searched` whose score bound is at least `to_beat`."""
    extents = index.groupBy("pivot").agg(
        *named(inner="min(distance)", outer="max(distance)", longest="max(length)")
    )
    cells, inner, outer, max_norms = (
        column.to_numpy() for column in extents.toArrow().columns
    )
    annuli = Annuli(ctx.pivots[cells], inner, outer, max_norms)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                block = batch.slice(start, _QUERY_BATCH_SIZE)
                is_candidate = (
                    annuli.score_bounds(ctx.points(block["vector"]))
                    >= block["to_beat"].to_numpy()[:, None]
                )
                is_candidate &= block["searched"].to_numpy()[:, None] != cells
                yield append_columns(
                    block,
                    cells=to_list_array(
                        cells[np.nonzero(is_candidate)[1]], is_candidate.sum(axis=1)
                    ),
                )

    routed = queries.mapInArrow(
        route_queries, f"{queries.schema.toNullable().toDDL()}, cells array<int>"
    )
    shards = F.expr(
        f"array_distinct(transform(cells, cell -> int(cell div {shard_cells})))"
    )
    return materialize(routed.withColumn("shards", shards).drop("cells"))


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _quantize(
    vectors: pa.Array | pa.ChunkedArray, dim: int, scale: float
) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.floor(scale * to_matrix(vectors, dim).astype(np.float64)).clip(
            LOWEST_SCORE, HIGHEST_SCORE
        )


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact scores. Doubles are exact for partial sums below 2**53; beyond that, fall back to Python ints."""
    if squared_norms(queries).max() * squared_norms(points).max() < 2.0**104:
        return (queries @ points.T).astype(np.int64)
    as_integers = np.frompyfunc(int, 1, 1)
    return (
        (as_integers(queries) @ as_integers(points).T)
        .clip(LOWEST_SCORE, HIGHEST_SCORE)
        .astype(np.int64)
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by inner product for each id divisible by 20, quantizing in steps of 1/64."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return top_inner_products(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20, scale=64
    )
