"""Exact item co-occurrence counts that avoid a pair explosion on very large baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import named
from tallyhouse.operators.frames import collect_scalar
from tallyhouse.operators.joins import join_lookup
from tallyhouse.storage.scratch import materialize

BASKET_KEY = ("channel", "basket")
BLOCK_SIZE = 128


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs `item_a < item_b` that co-occur in at least `min_support` baskets.

    `basket_items` holds `(channel, basket, item)` rows and may contain duplicates. The result includes the
    `shared` basket count, each item's basket count and the `lift` (observed over expected co-occurrences).

    Baskets of up to `block_size` items are paired within a single row. Larger ones use prefix filtering:
    a frequent pair must share a basket that is not among the `min_support - 1` largest of either item,
    so those rows are excluded from pair generation and looked up later for the candidate pairs only.
    No frequent pair is lost, and a single outsized basket generates no pairs.
    """
    basket_items = materialize(basket_items.distinct())
    sizes = basket_items.groupBy(*BASKET_KEY).agg(*named(size="count(*)"))
    n_baskets, max_size = collect_scalar(
        sizes, "struct(count(*), coalesce(max(size), 0))"
    )
    if max_size <= block_size:
        pair_counts = _count_pairs(_generate_basket_pairs(basket_items))
    else:
        pair_counts = _count_pairs_with_large_baskets(
            basket_items, sizes.filter(f"size > {block_size}"), min_support, block_size
        )

    pairs = materialize(pair_counts.filter(f"shared >= {min_support}"))
    item_counts = basket_items.groupBy("item").agg(*named(baskets="count(*)"))
    for side in "ab":
        pairs = join_lookup(
            pairs,
            item_counts.toDF(f"item_{side}", f"baskets_{side}"),
            f"item_{side}",
            "inner",
        )
    return pairs.selectExpr(
        "*", f"double(shared) * {n_baskets} / (double(baskets_a) * baskets_b) AS lift"
    )


def _count_pairs_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    large_baskets = materialize(
        large_baskets.withColumnRenamed("channel", "large_channel")
    )
    items_with_size = materialize(
        join_lookup(
            basket_items, large_baskets, "basket", where="channel = large_channel"
        ).drop("large_channel")
    )
    large_basket_items = items_with_size.filter("size IS NOT NULL")
    size_window = "PARTITION BY item ORDER BY size DESC, channel, basket"
    deferred_items = materialize(
        large_basket_items.selectExpr(
            "*", f"row_number() OVER ({size_window}) AS place"
        )
        .filter(f"place < {min_support}")
        .select(*BASKET_KEY, "item")
    )
    prefix_items = large_basket_items.join(
        deferred_items, [*BASKET_KEY, "item"], "left_anti"
    )
    candidate_pairs = materialize(
        _count_pairs(
            _generate_basket_pairs(items_with_size.filter("size IS NULL")).unionByName(
                _generate_pairs_by_block(prefix_items, block_size)
            )
        )
    )
    partial_counts = candidate_pairs.unionByName(
        _count_deferred_cooccurrences(
            candidate_pairs, deferred_items, large_basket_items
        )
    )
    return partial_counts.groupBy("item_a", "item_b").agg(*named(shared="sum(shared)"))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(*named(shared="count(*)"))


def _generate_basket_pairs(basket_items: DataFrame) -> DataFrame:
    return (
        basket_items.groupBy(*BASKET_KEY)
        .agg(*named(items="sort_array(collect_list(item))"))
        .filter("size(items) > 1")
        .selectExpr("items", "posexplode(items) AS (position, item_a)")
        .selectExpr(
            "item_a", "explode(slice(items, position + 2, size(items))) AS item_b"
        )
    )


def _generate_pairs_by_block(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs for large baskets, parallelized over pairs of blocks of about `block_size` items."""
    blocks = (
        basket_items.selectExpr(
            *BASKET_KEY, "item", f"CAST(ceil(size / {block_size}) AS INT) AS n_blocks"
        )
        .groupBy(*BASKET_KEY, "n_blocks", *named(block="pmod(hash(item), n_blocks)"))
        .agg(*named(items="collect_list(item)"))
    )
    left_df = blocks.selectExpr(
        *BASKET_KEY,
        "block AS low",
        "explode(sequence(block, n_blocks - 1)) AS high",
        "items",
    )
    right_df = blocks.selectExpr(
        *BASKET_KEY,
        "explode(sequence(0, block)) AS low",
        "block AS high",
        "items AS others",
    )
    return (
        left_df.join(right_df.hint("merge"), [*BASKET_KEY, "low", "high"])
        .selectExpr("low", "high", "others", "explode(items) AS one")
        .selectExpr("low", "high", "one", "explode(others) AS other")
        .filter("low < high OR one < other")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
    )


def _count_deferred_cooccurrences(
    candidate_pairs: DataFrame, deferred_items: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Count each candidate pair's shared baskets that were skipped because prefix filtering deferred either item."""
    directed_pairs = candidate_pairs.selectExpr(
        "item_a",
        "item_b",
        "stack(2, item_a, item_b, item_b, item_a) AS (item, partner)",
    )
    return _count_pairs(
        join_lookup(directed_pairs, deferred_items, "item", "inner")
        .selectExpr("item_a", "item_b", *BASKET_KEY, "partner AS item")
        .join(large_basket_items, [*BASKET_KEY, "item"], "left_semi")
        .drop("item")
        .distinct()
    )
