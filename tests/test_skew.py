"""Tests that shuffles stay balanced when half of all rows share one item, warehouse, customer and order key."""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

import pytest

from tallyhouse.catalog import discover_entry_points
from tallyhouse.sources.tables import Source
from tests.support import (
    LARGE_INPUT_SETTINGS,
    SourceFolder,
    customer,
    make_sale,
    settings,
    make_inventory_row,
)

MAX_PARTITION_SHARE = 0.25

# Shuffles smaller than this contain only aggregates and may have fewer rows than partitions.
SMALL_SHUFFLE_BYTES = 50_000


@pytest.fixture(scope="module")
def skewed(tmp_path_factory) -> str:
    rng = Random(1)

    def generate_skewed_keys(n_rows: int) -> list[int]:
        return [rng.choice([0, rng.randrange(4000)]) for _ in range(n_rows)]

    def make_random_sale(key_value: int) -> dict:
        key_columns = dict.fromkeys(
            ["item_sk", "bill_customer_sk", "order_number"], key_value
        )
        sold_day = rng.randrange(-70, 70)
        quantity = rng.randrange(1, 50)
        sold_time = rng.randrange(86400)
        return make_sale(
            sold_day,
            quantity,
            warehouse_sk=key_value % 8,
            sold_time_sk=sold_time,
            **key_columns,
        )

    return SourceFolder(
        tmp_path_factory.mktemp("skewed"),
        catalog_sales=map(make_random_sale, generate_skewed_keys(40_000)),
        inventory=(
            make_inventory_row(rng.randrange(-70, 70), rng.randrange(9), item, item % 8)
            for item in generate_skewed_keys(20_000)
        ),
        customer_extracts=(
            customer(sk, -70, c_birth_year=sk or rng.randrange(9999))
            for sk in generate_skewed_keys(9000)
        ),
    ).path


def iter_shuffle_sizes(plan) -> Iterator[list[int]]:
    """Yield the partition sizes, in bytes, of each shuffle in an executed plan."""
    if plan.nodeName() == "ShuffleQueryStage" and plan.mapStats().isDefined():
        yield list(plan.mapStats().get().bytesByPartitionId())
    is_stage = plan.nodeName().endswith("QueryStage")
    for child in (
        [plan.plan()]
        if is_stage
        else map(plan.children().apply, range(plan.children().size()))
    ):
        yield from iter_shuffle_sizes(child)


def measure_max_partition_share(spark, build_df) -> float:
    with settings(
        spark, {**LARGE_INPUT_SETTINGS, "spark.sql.shuffle.partitions": "16"}
    ):
        plan = build_df()._jdf.queryExecution().executedPlan()
        plan.execute().count()
    shuffles = (
        sizes
        for sizes in iter_shuffle_sizes(plan.executedPlan())
        if sum(sizes) > SMALL_SHUFFLE_BYTES
    )
    return max(max(sizes) / sum(sizes) for sizes in shuffles)


def test_repartitioning_raw_sales_by_item_is_skewed(spark, skewed):
    assert (
        measure_max_partition_share(
            spark, lambda: Source(spark, skewed).lines().repartition("item_sk")
        )
        > MAX_PARTITION_SHARE
    )


@pytest.mark.parametrize(
    "name",
    [
        "customer_change_feed",
        "daily_stock_position",
        "duplicate_keys_check",
        "intermittent_demand_rate",
        "sales_with_customer_version",
        "weekly_reconciliation",
        "weekly_sales_by_segment",
        "weekly_sales_rollup",
    ],
)
def test_shuffles_are_balanced(spark, skewed, name):
    assert (
        measure_max_partition_share(
            spark, lambda: discover_entry_points()[name](spark, skewed)
        )
        < MAX_PARTITION_SHARE
    )
