"""Hand-calculated test cases for the boundary conditions of each report."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.models.demand import weekly_sales_anomalies
from tallyhouse.quality.inventory import inventory_file_diff
from tallyhouse.quality.keys import calendar_check, orphan_keys_check
from tallyhouse.quality.loads import load_volume_check
from tallyhouse.quality.sales import late_sales_audit, weekly_reconciliation
from tallyhouse.reports.customers import (
    customer_cohort_retention,
    customer_identity_groups,
    customer_rfm_scores,
    sales_with_customer_version,
)
from tallyhouse.reports.items import (
    item_abc_classes,
    item_rank_movers,
    item_year_over_year,
    weekly_sales_rollup,
)
from tallyhouse.reports.stock import (
    daily_stock_position,
    dead_stock,
    implied_receipts,
    inventory_turnover,
    item_supply_all_warehouses,
    low_stock_any_day,
    reorder_points,
    stock_transfer_plan,
    trailing_weeks_of_supply,
)
from tests.support import (
    SourceFolder,
    calendar,
    customer,
    day,
    key,
    collect_sorted_rows,
    make_sale,
    make_inventory_row,
)


def test_inventory_snapshots_are_end_of_day(spark, folder):
    folder.add(
        web_sales=[make_sale(0, 1), make_sale(1, 2), make_sale(2, 4), make_sale(3, 8)],
        inventory=[make_inventory_row(1, 10), make_inventory_row(3, 20)],
    )
    positions = collect_sorted_rows(
        daily_stock_position(spark, folder.path), "sold_date", "est_on_hand"
    )
    assert positions == [(day(0), None), (day(1), 10), (day(2), 6), (day(3), 20)]
    assert collect_sorted_rows(
        implied_receipts(spark, folder.path), "sold_qty", "implied_receipts"
    ) == [(12, 22)]


def test_dead_stock_requires_56_idle_days_and_ignores_returns(spark, folder):
    folder.add(
        web_sales=[make_sale(0), make_sale(50, -1)],
        inventory=[
            make_inventory_row(55, 3),
            make_inventory_row(56, 3),
            make_inventory_row(57, 0),
        ],
    )
    assert collect_sorted_rows(
        dead_stock(spark, folder.path), "count_date", "idle_days"
    ) == [(day(56), 56)]


def test_transfer_plan_fills_largest_shortage_from_largest_surplus_first(spark, folder):
    sold_by_warehouse = {1: 7, 2: 4, 3: 1}
    on_hand_by_warehouse = {1: 0, 2: 0, 3: 7, 4: 3}
    folder.add(
        web_sales=[
            make_sale(0, quantity, warehouse_sk=warehouse)
            for warehouse, quantity in sold_by_warehouse.items()
        ],
        inventory=[
            make_inventory_row(6, quantity, warehouse=warehouse)
            for warehouse, quantity in on_hand_by_warehouse.items()
        ],
    )
    transfers = collect_sorted_rows(
        stock_transfer_plan(spark, folder.path),
        "from_warehouse_sk",
        "to_warehouse_sk",
        "quantity",
    )
    assert transfers == [(3, 1, 5), (4, 1, 2), (4, 2, 1)]


def test_abc_class_changes_when_preceding_cumulative_share_equals_threshold(
    spark, folder
):
    folder.add(
        web_sales=[
            make_sale(0, quantity, item_sk=item)
            for item, quantity in enumerate([80, 15, 5])
        ]
    )
    assert collect_sorted_rows(
        item_abc_classes(spark, folder.path), "position", "abc_class"
    ) == [(1, "A"), (2, "B"), (3, "C")]


def test_sale_on_effective_date_joins_new_customer_version(spark, folder):
    folder.add(
        web_sales=[make_sale(sold_day, bill_customer_sk=1) for sold_day in range(3)],
        customer_extracts=[
            customer(1, 1, c_current_addr_sk=10),
            customer(1, 2, c_current_addr_sk=20),
        ],
    )
    addresses = collect_sorted_rows(
        sales_with_customer_version(spark, folder.path),
        "sold_date_sk",
        "c_current_addr_sk",
    )
    assert addresses == [(key(0), None), (key(1), 10), (key(2), 20)]


def test_identity_groups_are_transitive_and_never_match_email_to_login(spark, folder):
    # The email addresses and logins are synthetic.
    accounts = [
        ("a@example.com", ""),
        (" A@example.com", "kim"),
        (None, "KIM"),
        ("kim", ""),
    ]
    folder.add(
        customer_extracts=[
            customer(sk, 0, c_email_address=email, c_login=login)
            for sk, (email, login) in enumerate(accounts)
        ]
    )
    assert collect_sorted_rows(customer_identity_groups(spark, folder.path)) == [
        (0, 0, 3),
        (1, 0, 3),
        (2, 0, 3),
        (3, 3, 1),
    ]


def test_late_sales_audit_flags_only_rows_older_than_prior_load_watermark(
    spark, folder
):
    folder.add(
        web_sales=[
            make_sale(0, 1, loaded=5),
            make_sale(5),
            make_sale(0, 2, loaded=6),
            make_sale(5, loaded=6),
        ]
    )
    assert collect_sorted_rows(late_sales_audit(spark, folder.path)) == [
        (key(0), 2, 1, 2, 0.2, 5)
    ]


def test_load_volume_flags_low_high_and_missing_loads(spark, folder):
    row_counts_by_sunday = {0: 4, 7: 4, 14: 1, 21: 9}
    folder.add(
        web_sales=[
            make_sale(sold_day)
            for sold_day, n_rows in row_counts_by_sunday.items()
            for _ in range(n_rows)
        ],
        catalog_sales=[make_sale(28)],
    )
    volumes_df = load_volume_check(spark, folder.path).filter(
        "channel = 'web' AND dayofweek(load_date) = 1"
    )
    assert [
        status for _, status in collect_sorted_rows(volumes_df, "load_date", "status")
    ] == ["ok", "ok", "low", "high", "missing"]


def test_load_volume_includes_dates_beyond_calendar_and_excludes_outages_from_baseline(
    spark, folder
):
    folder.add(
        web_sales=[make_sale(0, loaded=load_day) for load_day in (63, 63, 105, 105)]
    )
    volumes_df = load_volume_check(spark, folder.path)
    assert collect_sorted_rows(volumes_df.filter("n_rows > 0")) == [
        ("web", day(63), 2, None, "ok"),
        ("web", day(105), 2, 2, "ok"),
    ]
    assert volumes_df.filter("status = 'missing'").count() == 41


def test_pooled_supply_includes_idle_warehouses_and_flags_sales_above_seven_times_stock(
    spark, folder
):
    folder.add(
        web_sales=[
            make_sale(0, 20),
            make_sale(1, 1, warehouse_sk=None),
            make_sale(0, 22, item_sk=2),
            make_sale(0, 0, item_sk=3),
        ],
        inventory=[
            make_inventory_row(3, 90),
            make_inventory_row(6, 1),
            make_inventory_row(6, 2, warehouse=2),
            make_inventory_row(6, None, warehouse=3),
            make_inventory_row(6, 3, item=2),
        ],
    )
    assert collect_sorted_rows(item_supply_all_warehouses(spark, folder.path)) == [
        (2023, 1, 1, 21, 3, 3, Decimal("0.142857"), False),
        (2023, 1, 2, 22, 3, 1, Decimal("0.136364"), True),
    ]


def test_low_stock_flags_daily_sales_above_end_of_week_stock_despite_net_returns(
    spark, folder
):
    folder.add(
        web_sales=[
            make_sale(0, 5),
            make_sale(1, 6),
            make_sale(2, 9),
            make_sale(2, -2),
            make_sale(3, -30),
            make_sale(0, 5, item_sk=2),
        ],
        inventory=[
            make_inventory_row(2, 100),
            make_inventory_row(6, 5),
            make_inventory_row(6, 5, item=2),
        ],
    )
    assert collect_sorted_rows(low_stock_any_day(spark, folder.path)) == [
        (2023, 1, 1, 1, 5, 2, key(1), 7)
    ]


def test_reorder_point_looks_back_exactly_182_days(spark, tmp_path):
    folder = SourceFolder(
        tmp_path,
        date_dim=calendar(day(-200)),
        web_sales=[
            make_sale(sold_day, 26, item_sk=item)
            for sold_day in (-182, -181, 1)
            for item in (1, 2)
        ],
        inventory=[
            make_inventory_row(0, 13),
            make_inventory_row(-181, 14, item=2),
            make_inventory_row(-182, 1, item=3),
        ],
    )
    # Demand is 26 in one period and 0 in the other 25: mean 1, variance 26, reorder point 2 + 1.65 * sqrt(52) = 13.898.
    expected_metrics = (1, pytest.approx(26**0.5), pytest.approx(13.898319))
    assert collect_sorted_rows(reorder_points(spark, folder.path)) == [
        (1, 1, 13, *expected_metrics, True),
        (2, 1, 14, *expected_metrics, False),
    ]


def test_turnover_uses_one_snapshot_per_week_and_sales_from_all_weeks(spark, folder):
    folder.add(
        web_sales=[make_sale(30, 10)],
        inventory=[
            make_inventory_row(3, 99),
            make_inventory_row(6, 8),
            make_inventory_row(13, 0),
            make_inventory_row(6, 0, item=2),
        ],
    )
    assert collect_sorted_rows(inventory_turnover(spark, folder.path)) == [
        (2023, 1, 1, 2, 4, 1, 10, 2.5),
        (2023, 2, 1, 1, 0, 1, 0, None),
    ]


def test_trailing_supply_spans_four_calendar_weeks(spark, folder):
    folder.add(
        web_sales=[make_sale(-1, 100), make_sale(0, 3), make_sale(27, 5)],
        inventory=[make_inventory_row(22, 6), make_inventory_row(49, 6)],
    )
    assert collect_sorted_rows(trailing_weeks_of_supply(spark, folder.path)) == [
        (1, 1, day(21), 6, 8, 3),
        (1, 1, day(49), 6, 0, None),
    ]


def test_rank_movers_share_tied_ranks_and_require_consecutive_weeks(spark, folder):
    quantities_by_week = {0: [9, 5, 5, 1], 7: [2, 5, 9, 1], 21: [9, 1, 1, 5]}
    folder.add(
        web_sales=[
            make_sale(week_start, quantity, item_sk=item)
            for week_start, quantities in quantities_by_week.items()
            for item, quantity in enumerate(quantities)
        ]
    )
    assert collect_sorted_rows(item_rank_movers(spark, folder.path)) == [
        (day(7), 0, "down", 0.2, 3, 1, -2),
        (day(7), 2, "up", 0.9, 1, 2, 1),
    ]


def test_prior_year_to_date_total_carries_forward_over_weeks_without_sales(
    spark, tmp_path
):
    sales = [
        make_sale(-364, 10),
        make_sale(-350, 20),
        make_sale(7, 30),
        make_sale(14, 30),
    ]
    folder = SourceFolder(tmp_path, date_dim=calendar(day(-364)), web_sales=sales)
    assert collect_sorted_rows(item_year_over_year(spark, folder.path)) == [
        (1, 2022, 1, 1, None, None, 1, 0),
        (1, 2022, 3, 2, None, None, 3, 0),
        (1, 2023, 2, 3, None, None, 3, 1),
        (1, 2023, 3, 3, 2, 0.5, 6, 3),
    ]


def test_rollup_distinguishes_null_categories_from_subtotals(spark, folder):
    folder.add(
        web_sales=[make_sale(0, 1), make_sale(0, 2, item_sk=2), make_sale(7, 4)],
        item_dim=[{"i_item_sk": 1, "i_category": "Toys", "i_class": "kites"}],
    )
    assert collect_sorted_rows(
        weekly_sales_rollup(spark, folder.path),
        "level",
        "wk_num",
        "i_category",
        "sum_qty",
        "n_items",
    ) == [
        *[
            ("category", 1, None, 2, 1),
            ("category", 1, "Toys", 1, 1),
            ("category", 2, "Toys", 4, 1),
        ],
        *[
            ("class", 1, None, 2, 1),
            ("class", 1, "Toys", 1, 1),
            ("class", 2, "Toys", 4, 1),
        ],
        *[
            ("total", None, None, 7, 2),
            ("week", 1, None, 3, 2),
            ("week", 2, None, 4, 1),
            ("year", None, None, 7, 2),
        ],
    ]


def test_rfm_ties_get_equal_scores_and_reference_date_includes_anonymous_sales(
    spark, folder
):
    folder.add(
        web_sales=[
            make_sale(0, 10, bill_customer_sk=1),
            make_sale(0, 10, bill_customer_sk=2),
            make_sale(5, 10, bill_customer_sk=3),
            make_sale(9),
        ],
        catalog_sales=[make_sale(5, -5, bill_customer_sk=3)],
    )
    assert collect_sorted_rows(customer_rfm_scores(spark, folder.path)) == [
        (1, 9, 1, 1, 1, 1, 2),
        (2, 9, 1, 1, 1, 1, 2),
        (3, 4, 2, 0.5, 4, 4, 1),
    ]


def test_cohorts_use_calendar_months_and_exclude_returns(spark, folder):
    transactions = [
        (1, -1, 1),
        (2, -31, 1),
        (1, 0, 5),
        (2, 0, -1),
        (3, -1, -1),
        (3, 31, 1),
    ]
    folder.add(
        web_sales=[
            make_sale(sold_day, quantity, bill_customer_sk=customer_sk)
            for customer_sk, sold_day, quantity in transactions
        ]
    )
    assert collect_sorted_rows(customer_cohort_retention(spark, folder.path)) == [
        (date(2022, 12, 1), 0, 2, 2, 1, 0.2),
        (date(2022, 12, 1), 1, 2, 1, 0.5, 0.5),
        (date(2023, 2, 1), 0, 1, 1, 1, 0.1),
    ]


def test_anomaly_requires_twelve_weeks_and_score_above_five(spark, folder):
    quantities = [9, 9, 9, 9, 10, 10, 10, 10, 11, 11, 15, 16]
    weekly_quantities = list(enumerate(quantities, start=-3))
    folder.add(
        web_sales=[
            make_sale(7 * week, quantity, item_sk=item)
            for item in (0, 1)
            for week, quantity in weekly_quantities[item:]
        ]
    )
    assert collect_sorted_rows(weekly_sales_anomalies(spark, folder.path)) == [
        (0, 2023, 9, 16, 10, 1, 6)
    ]


def test_reconciliation_accounts_for_all_quantity_differences(spark, folder):
    folder.add(
        web_sales=[make_sale(0, 7), make_sale(0, -2, item_sk=2), make_sale(500, 3)],
        inventory=[make_inventory_row(3, 1), make_inventory_row(6, 1)],
    )
    assert collect_sorted_rows(weekly_reconciliation(spark, folder.path)) == [
        (None, None, 3, 3, 0, 0, 0),
        (2023, 1, 5, 0, -2, 7, 14),
    ]


def test_file_diff_distinguishes_null_from_zero_and_handles_file_without_valid_rows(
    spark, folder
):
    # The last file contains only a synthetic malformed record.
    file_lines = [
        (0, "1,1,,1"),
        (0, "1,2,,1"),
        (0, "1,3,5,1"),
        (1, "1,1,,1"),
        (1, "1,2,0,1"),
        (1, "1,4,2,1"),
        (2, "oops"),
    ]
    folder.add(
        inventory_files=[
            {"line_id": line_id, "file_date": day(offset), "line_text": text}
            for line_id, (offset, text) in enumerate(file_lines)
        ]
    )
    assert collect_sorted_rows(
        inventory_file_diff(spark, folder.path).drop("inv_date_sk", "inv_warehouse_sk")
    ) == [
        *[
            (day(1), 2, "changed", None, 0),
            (day(1), 3, "removed", 5, None),
            (day(1), 4, "added", None, 2),
        ],
        *[
            (day(2), 1, "removed", None, None),
            (day(2), 2, "removed", 0, None),
            (day(2), 4, "removed", 2, None),
        ],
    ]


def test_calendar_check_classifies_invalid_weeks(spark, tmp_path):
    offsets_by_week = {
        1: range(-3, 0),
        2: range(7),
        3: range(7, 15),
        4: range(15, 22),
        5: [*range(28, 34), 36],
    }
    calendar_rows = [
        {**calendar(day(offset), day(offset))[0], "yr_num": 2023, "wk_num": week}
        for week, offsets in offsets_by_week.items()
        for offset in offsets
    ]
    folder = SourceFolder(
        tmp_path,
        date_dim=calendar_rows,
        web_sales=[make_sale(0, None)] * 2,
        inventory=[make_inventory_row(14, None)],
    )
    assert collect_sorted_rows(
        calendar_check(spark, folder.path),
        "wk_num",
        "n_days",
        "status",
        "sales_rows",
        "inventory_rows",
    ) == [
        (1, 3, "no_sunday", 0, 0),
        (2, 7, "ok", 2, 0),
        (3, 8, "many_sundays", 0, 1),
        (4, 7, "late_sunday", 0, 0),
        (5, 7, "not_seven_days", 0, 0),
    ]


def test_orphan_count_excludes_null_keys_and_includes_unmatched_zero(spark, folder):
    folder.add(
        web_sales=[
            make_sale(0, bill_customer_sk=customer_sk)
            for customer_sk in (None, 0, 0, -1, 1)
        ],
        customer_extracts=[customer(1, 0), customer(1, 1)],
    )
    counts_by_foreign_key = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(orphan_keys_check(spark, folder.path))
    }
    assert len(counts_by_foreign_key) == 15
    assert counts_by_foreign_key["web_sales", "ws_bill_customer_sk"] == (5, 1, 3, 2)
    assert counts_by_foreign_key["inventory", "inv_item_sk"] == (0, 0, 0, 0)
