"""Test embedding near-duplicate detection and exact top-k search against brute force."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from tallyhouse.llm.embedding_dedup import (
    group_similar_embeddings,
    embedding_near_duplicates,
)
from tallyhouse.llm.pivot_search import (
    TOP_INNER_PRODUCTS_SQL,
    Annuli,
    nearest_embeddings,
    top_inner_products,
)
from tallyhouse.llm.product_quantizer import ProductQuantizer
from tests.llm.support import embeddings, find_component_ids
from tests.support import collect_sorted_rows, get_sample_folder

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


def rotate_vectors(
    points: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(points.shape)
    orthogonal = unit(
        orthogonal - points * (points * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * points + np.sqrt(1 - cosines**2)[:, None] * orthogonal


@pytest.mark.parametrize("crowd", [0, 1200])
def test_similarity_edges_have_no_false_positives_and_high_recall(
    spark, as_if_large, crowd
):
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.standard_normal((1200, 44)))
    neighbors = rotate_vectors(
        base_vectors, rng.uniform(0.94, 0.965, len(base_vectors)), rng
    )
    dense_cluster = rotate_vectors(
        base_vectors[[0] * crowd], rng.uniform(0.96, 0.999, crowd), rng
    )
    points = np.concatenate(
        [base_vectors, 3 * neighbors, dense_cluster, base_vectors[[1] * 50]]
    ).astype(np.float32)
    adjacency = unit(points.astype(float)) @ unit(points.astype(float)).T >= 0.95
    expected_counts = adjacency.sum(axis=1) - 1
    expected_components = np.array(find_component_ids(range(len(points)), adjacency))

    result_df = group_similar_embeddings(
        embeddings(spark, enumerate(points), "float"), block_rows=300
    )
    ids, counts, components, is_kept = np.array(collect_sorted_rows(result_df)).T
    assert (
        counts <= expected_counts
    ).all() and counts.sum() >= 0.98 * expected_counts.sum()
    assert (expected_components[components] == expected_components).all() and (
        components == expected_components
    ).mean() >= 0.99
    assert (is_kept == (ids == components)).all()


def test_shuffle_quantization_does_not_affect_pairs_near_threshold(spark):
    rng = np.random.default_rng(4)
    # One dominant component leaves only a few 8-bit quantization levels for the others.
    base_vectors = rng.standard_normal((12, 400))
    base_vectors = unit(base_vectors + 150 * np.eye(12, 400))
    is_similar = np.arange(12) % 2
    points = np.concatenate(
        [
            base_vectors,
            rotate_vectors(
                base_vectors, np.where(is_similar, 0.95 + 1e-9, 0.95 - 1e-9), rng
            ),
        ]
    )
    result_df = group_similar_embeddings(
        embeddings(spark, enumerate(points)), block_rows=2
    )
    assert collect_sorted_rows(result_df, "vec_id", "n_links") == list(
        enumerate([*is_similar, *is_similar])
    )


def test_pq_distances_are_within_quantization_error_and_prune_most_pairs():
    points = unit(np.random.default_rng(1).standard_normal((3000, 64))).astype(
        np.float32
    )
    index = ProductQuantizer.fit(points, lists=20, radius=0.3, recall=0.99)
    probed_lists, codes, errors = index.encode(points)
    in_first_list = probed_lists[:, 0] == 0
    approx_distances = np.sqrt(index.squared_distances(0, codes[in_first_list], points))
    exact_distances = np.linalg.norm(points[in_first_list, None] - points, axis=2)
    assert (
        np.abs(approx_distances - exact_distances) <= errors[in_first_list, None] + 1e-4
    ).all()
    assert (approx_distances <= 0.3 + errors[in_first_list, None]).mean() < 0.01
    assert index.probes < 10


def test_edge_case_vectors_are_grouped_as_documented(spark):
    rows = [
        *enumerate(
            [*INVALID_VECTORS, *INVALID_VECTORS, [], [], [0.0, -0.0], [0.0, -0.0]],
            start=100,
        ),
        *[
            (1, [1.0, 0.0]),
            (2, [1e300, 1e298]),
            (3, [1e-300]),
            (4, [0.0, 1.0]),
            (4, [0.0, 1.0]),
        ],
        *[(None, [-0.0, 1.0]), (5, [-1.0, 0.0])],
    ]
    assert collect_sorted_rows(group_similar_embeddings(embeddings(spark, rows))) == [
        *[
            (None, 2, 4, False),
            (1, 2, 1, True),
            (2, 2, 1, False),
            (3, 2, 1, False),
            (4, 2, 4, True),
            (4, 2, 4, True),
        ],
        *((vec_id, 0, vec_id, True) for vec_id in [5, *range(100, 112)]),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert group_similar_embeddings(empty_df).collect() == []
    assert top_inner_products(empty_df, single_row_df, 3, 64).collect() == []
    assert top_inner_products(single_row_df, empty_df, 3, 64).collect() == []


def test_sample_deduplication_returns_one_row_per_vector(spark):
    result_df = embedding_near_duplicates(spark, get_sample_folder())
    assert result_df.dtypes == [
        ("vec_id", "bigint"),
        ("n_links", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert (
        collect_sorted_rows(result_df, "vec_id")
        == duckdb.sql(
            f"SELECT vec_id FROM '{get_sample_folder()}/embeddings.parquet' ORDER BY 1"
        ).fetchall()
    )


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def quantize(vectors: list[tuple]) -> list[tuple]:
        return [
            (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in vectors
        ]

    results, candidates = [], quantize(rows)
    for query_id, query in quantize(queries):
        inner_products = (
            (sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
        )
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for score, vec_id in inner_products
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return sorted(results)


def test_search_is_exact_with_clusters_ties_and_many_duplicates(spark, as_if_large):
    rng = np.random.default_rng(2)
    centroids = rng.standard_normal((12, 5)) * rng.uniform(0.1, 3, (12, 1))
    points = centroids[rng.integers(12, size=900)] + 0.05 * rng.standard_normal(
        (900, 5)
    )
    points = np.concatenate([points, points[[0] * 450], np.zeros((20, 5))])
    rows = list(
        zip(rng.permutation(len(points)).tolist(), points.tolist(), strict=True)
    )
    queries = rows[::17]
    result_df = top_inner_products(
        embeddings(spark, rows),
        embeddings(spark, queries),
        7,
        64,
        block_rows=100,
        annulus_rows=8,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows, queries, 7)


def test_search_is_exact_with_weak_pruning_and_multiple_cells_per_shard(spark):
    rows = list(
        enumerate(unit(np.random.default_rng(5).standard_normal((600, 24))).tolist())
    )
    queries = rows[::3]
    result_df = top_inner_products(
        embeddings(spark, rows),
        embeddings(spark, queries),
        5,
        64,
        block_rows=16,
        annulus_rows=4,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows, queries, 5)


def test_annulus_score_bounds_are_valid_and_tight():
    rng = np.random.default_rng(3)
    pivot = rng.standard_normal((1, 6))
    queries = rng.standard_normal((500, 6))
    points = pivot + unit(rng.standard_normal((2000, 6))) * rng.uniform(
        0.1, 0.2, (2000, 1)
    )
    annulus = Annuli(
        pivot,
        np.array([0.1]),
        np.array([0.2]),
        np.linalg.norm(points, axis=1).max(keepdims=True),
    )
    slack = annulus.score_bounds(queries)[:, 0] - (queries @ points.T).max(axis=1)
    assert 0 <= slack.min() and slack.max() < 0.3


def test_search_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [3e7, 1.0]),
        (5, [3e7 + 1, -7.0]),
        (6, [-1e12, 2.0]),
    ]
    vectors_df = embeddings(
        spark, [*valid_rows, *enumerate(INVALID_VECTORS, start=10), (None, [1.0, 1.0])]
    )
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df, 20, 64)
    ) == brute_force_top_k(valid_rows, list(dict(valid_rows).items()), 20)


def test_sample_search_matches_reference_sql(spark):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{get_sample_folder()}/embeddings.parquet'"
    )
    assert collect_sorted_rows(
        nearest_embeddings(spark, get_sample_folder())
    ) == sorted(connection.sql(TOP_INNER_PRODUCTS_SQL).fetchall())
