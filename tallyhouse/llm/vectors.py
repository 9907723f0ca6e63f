"""Shared vector index utilities: matrix conversion, k-means on a sample, and comparison in bounded-size tiles."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_by_name

_K_MEANS_ITERATIONS = 12
_DISTANCE_BATCH_SIZE = 1 << 22


def is_finite(vector_column: str) -> Column:
    """Check whether the column holds a vector without null, infinite or NaN components."""
    return F.expr(
        f"coalesce(forall({vector_column}, x -> abs(double(x)) < double('inf')), false)"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows of the same dtype, zero-padding shorter ones to `width`."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's `k` nearest centroids, nearest first."""
    nearest = np.empty((len(points), k), np.int32)
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(centroids))
    half_squared_norms = squared_norms(centroids) / 2
    for start in range(0, len(points), batch_size):
        scores = half_squared_norms - points[start : start + batch_size] @ centroids.T
        nearest[start : start + batch_size] = (
            scores.argmin(axis=1)[:, None] if k == 1 else scores.argsort(axis=1)[:, :k]
        )
    return nearest


def k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to `k` centroids with Lloyd's algorithm, initialized from the first points. Shuffle `points` beforehand."""
    centroids = points[:k].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        labels = find_nearest_centroids(points, centroids)[:, 0]
        cluster_ids, offsets, sizes = np.unique(
            np.sort(labels), return_index=True, return_counts=True
        )
        centroids[cluster_ids] = (
            np.add.reduceat(points[np.argsort(labels, kind="stable")], offsets)
            / sizes[:, None]
        )
    return centroids


def compare_in_tiles(
    members: DataFrame,
    queries: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: str,
    block_rows: int,
) -> DataFrame:
    """Call `compare(members, queries)` on pairs of blocks, covering each member-query pair in a cell exactly once.

    Both DataFrames need `cell` and a `node` that is unique within the cell. Blocks hold at most about `block_rows`
    rows, so a skewed cell is split across many tasks. Results must match `output_schema`. Both inputs are read twice.
    One row per cell is broadcast; the number of cells is bounded by the index that defines them.
    """
    combined = union_by_name(
        members.withColumn("is_member", F.lit(True)),
        queries.withColumn("is_member", F.lit(False)),
    )
    block_counts = combined.groupBy("cell").agg(
        F.ceil(F.count_if("is_member") / block_rows).alias("member_blocks"),
        F.ceil(F.count_if(~F.col("is_member")) / block_rows).alias("visitor_blocks"),
    )
    tiled = (
        combined.join(
            F.broadcast(
                block_counts.filter("member_blocks > 0 AND visitor_blocks > 0")
            ),
            "cell",
        )
        .withColumn(
            "own",
            F.expr(
                "pmod(xxhash64(node), IF(is_member, member_blocks, visitor_blocks))"
            ),
        )
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, IF(is_member, visitor_blocks, member_blocks) - 1))"
            ),
        )
        .selectExpr(
            *combined.columns,
            "IF(is_member, own, other) AS tile_row",
            "IF(is_member, other, own) AS tile_column",
        )
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare(
            tile.filter(tile["is_member"]), tile.filter(pc.invert(tile["is_member"]))
        )

    return tiled.groupBy("cell", "tile_row", "tile_column").applyInArrow(
        compare_tile, output_schema
    )
