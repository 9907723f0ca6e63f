"""Test the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from tallyhouse.catalog import discover_entry_points
from tallyhouse.operators import scd2
from tallyhouse.plans.customers import CUSTOMER_SCD2_CONFIG
from tallyhouse.plans.sales import build_daily_fact
from tallyhouse.sources.tables import Source
from tallyhouse.storage.scratch import materialize
from tests.support import key, get_sample_folder, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def sample(spark):
    return Source(spark, get_sample_folder())


def test_daily_fact_pushes_down_filters_prunes_columns_and_shuffles_once(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            build_daily_fact(
                sample.lines().filter(f"sold_date_sk >= {key(0)}"), sample.calendar()
            )
        )
    assert f"GreaterThanOrEqual(cs_sold_date_sk,{key(0)})" in plan
    assert f"GreaterThanOrEqual(ws_sold_date_sk,{key(0)})" in plan
    assert "customer" not in plan and "list_price" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_weekly_fact_combines_sales_and_inventory_in_one_pre_aggregated_shuffle(sample):
    plan = get_executed_plan(sample.weekly_fact())
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(item_sk.*\n.*HashAggregate.*partial_sum",
                plan,
            )
        )
        == 1
    )
    assert "SortMergeJoin" not in plan


def test_latest_inventory_snapshot_is_selected_without_sorting(spark):
    assert "Sort" not in get_executed_plan(
        discover_entry_points()["inventory_by_week"](spark, get_sample_folder())
    )


def test_extract_deduplication_uses_hash_aggregation(sample):
    with mock.patch.object(scd2, "materialize", lambda df: df):
        assert "SortAggregate" not in get_executed_plan(
            scd2.deduplicate_extracts(
                sample.table("customer_extracts"), CUSTOMER_SCD2_CONFIG
            )
        )
