"""Test the distributed operators against brute force, covering hot keys, ties and nulls."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random
from statistics import median

import pytest

from tallyhouse import schemas
from tallyhouse.functions.columns import named
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.joins import can_broadcast, join_lookup
from tallyhouse.operators.ordered import (
    build_histogram,
    histogram_median,
    filter_top_ranked,
    with_rank,
    with_running_totals,
)
from tallyhouse.operators.pairs import find_frequent_pairs
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def numbers(spark, rows, *column_names):
    return create_literal_df(
        spark, rows, schemas.columns(**dict.fromkeys(column_names, schemas.LONG))
    ).repartition(3)


@pytest.fixture
def scores():
    rng = Random(1)
    groups = [*rng.choices([1, 1, 1, 2, 3], k=300), 4]
    return [(group, rng.choice([5, rng.randrange(-20, 40)])) for group in groups]


@pytest.mark.parametrize("combine", [sum, max])
def test_running_totals_accumulate_across_partitions(spark, scores, combine):
    scores += [(None, 2), (None, 3)]
    result_df = with_running_totals(
        numbers(spark, scores, "g", "v"), ["g"], ["v"], combine.__name__, v="v"
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (
            g,
            v,
            combine(w for h, w in scores if h == g and w <= v),
            combine(w for h, w in scores if h == g),
        )
        for g, v in scores
    )


def test_rank_and_top_n_assign_equal_ranks_to_ties(spark, scores):
    scores_df = numbers(spark, scores, "g", "v")
    expected_desc = sort_rows(
        (g, v, 1 + sum(h == g and w > v for h, w in scores)) for g, v in scores
    )
    expected_asc = sort_rows(
        (g, v, 1 + sum(h == g and w < v for h, w in scores)) for g, v in scores
    )
    assert (
        collect_sorted_rows(with_rank(scores_df, ["g"], "v", "place")) == expected_desc
    )
    assert collect_sorted_rows(
        filter_top_ranked(scores_df, ["g"], "v", 25, "rank")
    ) == [row for row in expected_desc if row[2] <= 25]
    assert collect_sorted_rows(
        filter_top_ranked(scores_df, ["g"], "v", 3, "rank", lowest=True)
    ) == [row for row in expected_asc if row[2] <= 3]


def test_histogram_median_is_exact_for_odd_and_even_group_sizes(spark, scores):
    scores += [(5, 1), (5, 2), (6, 1), (6, 1), (6, 8), (6, 9)]
    result_df = (
        build_histogram(numbers(spark, scores, "g", "v"), ["g"], "v")
        .groupBy("g")
        .agg(*named(m=histogram_median("v")))
    )
    assert collect_sorted_rows(result_df) == [
        (g, median(v for h, v in scores if h == g)) for g in range(1, 7)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END AS k", "id"
    )
    lookup_df = spark.range(0, 2000, 2).selectExpr(
        "id AS k", "explode(array('a', 'b')) AS label"
    )
    assert not can_broadcast(lookup_df)
    assert collect_sorted_rows(
        join_lookup(skewed_df, lookup_df, "k", how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "k", how))


@pytest.mark.parametrize("hot", ["8", "NULL"])
def test_lookup_join_distributes_hot_key_across_partitions(spark, hot):
    skewed_df = spark.range(8000).selectExpr(f"IF(id % 4 > 0, {hot}, id) AS k", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        joined_df = join_lookup(
            skewed_df, spark.range(8000).selectExpr("id AS k", "-id AS value"), "k"
        )
        assert (
            max(
                Counter(collect_sorted_rows(joined_df, "spark_partition_id()")).values()
            )
            < 3000
        )


def test_connected_components_handles_chain_star_and_random_edges_across_chunks(spark):
    rng = Random(2)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((1000, leaf) for leaf in range(1000, 1200)),
        *((rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(150)),
        (7000, 7000),
    ]
    expected_components = {}
    for a, b in edges:
        merged = expected_components.get(a, frozenset([a])) | expected_components.get(
            b, frozenset([b])
        )
        expected_components.update(dict.fromkeys(merged, merged))
    actual_components = defaultdict(set)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        for node, component_id in collect_sorted_rows(
            connected_components(numbers(spark, edges * 2, "a", "b"), chunk_links=40)
        ):
            actual_components[component_id].add(node)
    assert set(map(frozenset, actual_components.values())) == {
        nodes for nodes in expected_components.values() if len(nodes) > 1
    }


@pytest.mark.parametrize(("min_shared", "block_size"), [(3, 100), (3, 4), (1, 4)])
def test_frequent_pairs_are_exact_with_small_and_large_baskets(
    spark, min_shared, block_size
):
    rng = Random(3)
    baskets = {
        (n % 2, n // 2): rng.sample(range(30), rng.choice([1, 2, 3, 4, 5, 12, 25]))
        for n in range(40)
    }
    basket_items = [
        (*basket, item)
        for basket, items in baskets.items()
        for item in [*items, items[0]]
    ]
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for items in baskets.values() for item in items)
    expected = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    ]
    result_df = find_frequent_pairs(
        numbers(spark, basket_items, "channel", "basket", "item"),
        min_shared,
        block_size,
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_oversized_baskets_are_counted_without_enumerating_all_pairs(spark):
    oversized_baskets_df = spark.range(200_000).selectExpr(
        "0L AS channel", "id % 2 AS basket", "id div 2 AS item"
    )
    small_basket_df = numbers(
        spark, [(0, 2, 5), (0, 2, 6)], "channel", "basket", "item"
    )
    assert collect_sorted_rows(
        find_frequent_pairs(oversized_baskets_df.union(small_basket_df), 3),
        "item_a",
        "item_b",
        "shared",
    ) == [(5, 6, 3)]
