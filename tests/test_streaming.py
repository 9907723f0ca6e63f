"""Tests that streaming results match batch results regardless of micro-batch boundaries, input order and restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from unittest import mock

import pytest
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming import closing, sales
from tallyhouse.streaming import stock as stock_streams
from tallyhouse.streaming.batches import TriggerConfig
from tests.support import (
    files_behind,
    key,
    collect_sorted_rows,
    make_sale,
    make_inventory_row,
    fail_before_commit,
)


def test_processing_time_trigger_ingests_files_until_stopped(spark, folder, warehouse):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            sales.stream_daily_sales,
            spark,
            folder.path,
            warehouse.root,
            TriggerConfig("100 milliseconds"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                folder.add(web_sales=[make_sale(0, 3)])
                # The first call may return after a directory listing that started before the file was written.
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
    assert collect_sorted_rows(future.result(), "daily_qty") == [(3,)]


def test_stream_with_lost_checkpoint_fails_instead_of_double_counting(
    spark, folder, warehouse, tmp_path
):
    folder.add(web_sales=[make_sale(0)])
    sales.stream_daily_sales(spark, folder.path, warehouse.root)
    checkpoint_patch = mock.patch.object(
        Warehouse, "checkpoint", return_value=str(tmp_path / "elsewhere")
    )
    with checkpoint_patch, pytest.raises(Exception, match="another stream"):
        sales.stream_daily_sales(spark, folder.path, warehouse.root)
    assert collect_sorted_rows(warehouse.read(sales.LIVE_DAILY), "daily_qty") == [(1,)]


def test_late_return_removes_item_from_top_items(spark, folder, warehouse):
    run_stream = partial(
        sales.stream_top_items_week, spark, folder.path, warehouse.root, places=1
    )
    folder.add(
        catalog_sales=[
            make_sale(0, 5),
            make_sale(0, 3, item_sk=2),
            make_sale(0, 3, item_sk=3),
        ]
    )
    assert collect_sorted_rows(run_stream(), "item_sk", "item_rank") == [(1, 1)]
    folder.add(web_sales=[make_sale(1, -4, loaded=60)])
    assert collect_sorted_rows(run_stream(), "item_sk", "item_rank") == [(2, 1), (3, 1)]


def test_low_stock_alert_is_raised_and_cleared_by_latest_snapshot(
    spark, folder, warehouse
):
    batches = [
        ({"web_sales": [make_sale(1, 8)]}, []),
        ({"inventory": [make_inventory_row(3, 1)]}, [(8, 1)]),
        (
            {
                "inventory": [make_inventory_row(2, 50), make_inventory_row(6, None)],
                "web_sales": [make_sale(5, 1)],
            },
            [(9, 1)],
        ),
        ({"inventory": [make_inventory_row(4, 2)]}, []),
    ]
    for tables, expected_alerts in batches:
        folder.add(**tables)
        alerts_df = stock_streams.stream_low_stock_alerts(
            spark, folder.path, warehouse.root
        )
        assert (
            collect_sorted_rows(alerts_df, "sum_qty_wk", "on_hand") == expected_alerts
        )


def test_day_is_published_exactly_once_after_both_channels_pass_grace_period(
    spark, folder, warehouse
):
    def run_and_collect_closed_days() -> list[tuple]:
        closed_days_df = closing.stream_closed_sales_days(
            spark, folder.path, warehouse.root, grace_days=2
        )
        return collect_sorted_rows(
            closed_days_df, f"sold_date_sk - {key(0)}", "daily_qty"
        )

    folder.add(
        catalog_sales=[make_sale(0, 1), make_sale(0, 2, loaded=3), make_sale(9, 4)],
        web_sales=[make_sale(0, 8, loaded=2)],
    )
    assert run_and_collect_closed_days() == []

    folder.add(
        web_sales=[
            make_sale(0, 16, loaded=2),
            make_sale(1, 32, loaded=3),
            make_sale(0, 64, loaded=3),
        ]
    )
    with fail_before_commit(closing.OPEN_DAYS.name):
        run_and_collect_closed_days()
    assert run_and_collect_closed_days() == [(0, 1 + 8 + 16)]

    folder.add(catalog_sales=[make_sale(0, 128)], web_sales=[make_sale(4, 256)])
    assert run_and_collect_closed_days() == [(0, 1 + 8 + 16), (1, 32)]
    assert collect_sorted_rows(warehouse.read(closing.LATE_LINES), "quantity") == [
        (2,),
        (64,),
        (128,),
    ]
    assert collect_sorted_rows(warehouse.read(closing.OPEN_DAYS), "daily_qty") == [
        (4,),
        (256,),
    ]


@pytest.mark.parametrize("order", ["oldest first", "newest first", "web starts later"])
def test_backlog_closes_same_days_regardless_of_arrival_order(
    spark, folder, warehouse, order
):
    run_stream = partial(
        closing.stream_closed_sales_days,
        spark,
        folder.path,
        warehouse.root,
        TriggerConfig(files_per_batch=1),
    )
    nightly_loads = [
        [make_sale(0, 1)],
        [make_sale(4, 2), make_sale(0, 4, loaded=4)],
        [make_sale(9, 8)],
    ]
    for table in ("catalog_sales", "web_sales"):
        for rows in nightly_loads[:: -1 if order == "newest first" else 1]:
            folder.add(**{table: rows})
        if order == "web starts later" and table == "catalog_sales":
            assert run_stream().isEmpty()
    assert collect_sorted_rows(run_stream(), "sold_date_sk", "daily_qty") == [
        (key(0), 2),
        (key(4), 4),
    ]
    assert collect_sorted_rows(warehouse.read(closing.LATE_LINES), "quantity") == [
        (4,),
        (4,),
    ]


@pytest.mark.parametrize(
    "stream",
    [
        sales.stream_daily_sales,
        sales.stream_sales_dedup,
        sales.stream_top_items_week,
        stock_streams.stream_low_stock_alerts,
    ],
)
def test_single_day_batch_updates_only_its_day_or_week_partition(
    spark, folder, warehouse, stream
):
    def get_partition_folders() -> dict[tuple, list[str]]:
        return {
            (table.spec.name, partition): table.live_folders(partition)
            for table in warehouse.tables()
            for partition in table.partitions
        }

    folder.add(
        web_sales=[make_sale(sold_day) for sold_day in range(21)],
        inventory=[make_inventory_row(snapshot_day, 0) for snapshot_day in (6, 13, 20)],
    )
    stream(spark, folder.path, warehouse.root)
    folders_before = get_partition_folders()
    folder.add(web_sales=[make_sale(9, 2)])
    with files_behind(sales.DISTINCT_SALES.name) as input_files:
        stream(spark, folder.path, warehouse.root)
    [updated_partition] = {
        partition
        for (name, partition), current_folders in get_partition_folders().items()
        if current_folders != folders_before[name, partition]
    }
    assert updated_partition in (key(9), key(7), 202302)
    assert all(
        f"/part={updated_partition}/" in path
        for path in input_files
        if path.startswith(warehouse.root)
    )


def test_processing_time_trigger_continues_closing_days_after_backlog(
    spark, folder, warehouse
):
    def wait_for_closed_days_version(min_version: int) -> None:
        deadline = time.time() + 120
        while (
            warehouse.table(closing.CLOSED_DAYS).version < min_version
            and not future.done()
            and time.time() < deadline
        ):
            time.sleep(0.2)

    folder.add(catalog_sales=[make_sale(0), make_sale(3)], web_sales=[make_sale(3)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            closing.stream_closed_sales_days,
            spark,
            folder.path,
            warehouse.root,
            TriggerConfig("1 second"),
        )
        wait_for_closed_days_version(1)
        folder.add(catalog_sales=[make_sale(6)], web_sales=[make_sale(6)])
        wait_for_closed_days_version(2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert collect_sorted_rows(future.result(), "sold_date_sk", "daily_qty") == [
        (key(0), 1),
        (key(3), 2),
    ]
