"""Test the ML models for correct labels, accuracy on a holdout period and future data leakage."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.functions.dates import date_key
from tallyhouse.models.customers import customer_lapse_risk, customer_segments
from tallyhouse.models.demand import intermittent_demand_rate, price_elasticity
from tallyhouse.models.forecast import weekly_demand_forecast
from tallyhouse.models.stock import low_stock_risk
from tests.awkward import generate_edge_case_tables
from tests.support import (
    SourceFolder,
    assert_same_rows,
    day,
    get_reference_rows,
    collect_sorted_rows,
    make_sale,
    get_sample_folder,
    make_inventory_row,
)

AUTUMN = date(2022, 10, 2)
SUMMER = date(2022, 7, 1)
WEEK = timedelta(weeks=1)


def compute_auc(labeled_scores: list[tuple]) -> float:
    """Compute ROC AUC: the probability that a positive example has a higher risk score than a negative one."""
    positive_scores, negative_scores = (
        np.array([risk for label, risk in labeled_scores if label is class_label])
        for class_label in (True, False)
    )
    return float(np.mean((np.sign(positive_scores[:, None] - negative_scores) + 1) / 2))


def sum_quantity_by(folder: str, *columns: str) -> Counter:
    totals = Counter()
    for line in get_reference_rows("dated_lines", folder):
        totals[tuple(line[column] for column in columns)] += line["quantity"]
    return totals


def test_cutoff_must_be_a_sunday(spark, folder):
    with pytest.raises(ValueError, match="not a Sunday"):
        weekly_demand_forecast(spark, folder.path, day(1))


@pytest.mark.parametrize(
    ("model", "label", "least"),
    [(low_stock_risk, "next_low", 0.83), (customer_lapse_risk, "lapsed", 0.7)],
)
def test_risk_models_meet_minimum_holdout_auc(spark, model, label, least):
    assert (
        compute_auc(
            collect_sorted_rows(
                model(spark, get_sample_folder("sf0.01")), label, "risk"
            )
        )
        >= least
    )


@pytest.mark.parametrize(
    ("model", "unseen_from", "columns"),
    [
        (weekly_demand_forecast, AUTUMN, ["item_sk", "week_start", "forecast_qty"]),
        (
            low_stock_risk,
            AUTUMN + WEEK,
            ["item_sk", "warehouse_sk", "week_start", "risk"],
        ),
        (customer_lapse_risk, SUMMER, ["customer_sk", "risk"]),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, tmp_path, model, unseen_from, columns
):
    full_tables = generate_edge_case_tables(seed=5)
    date_columns = {
        "catalog_sales": "sold_date_sk",
        "web_sales": "sold_date_sk",
        "inventory": "inv_date_sk",
    }
    cutoff_key = date_key(unseen_from)
    past_tables = {
        name: [row for row in full_tables[name] if (row[date_column] or 0) < cutoff_key]
        for name, date_column in date_columns.items()
    }
    past_tables["customer_extracts"] = [
        row
        for row in full_tables["customer_extracts"]
        if row["extract_date"] < unseen_from
    ]

    def predict(name: str, tables: dict) -> dict:
        folder = SourceFolder(tmp_path / name, **tables)
        return {
            row[:-1]: row[-1]
            for row in collect_sorted_rows(model(spark, folder.path), *columns)
        }

    past_predictions = predict("past", full_tables | past_tables)
    full_predictions = predict("whole", full_tables)
    assert len(set(past_predictions.values())) > 1
    assert past_predictions == pytest.approx(
        {row_key: full_predictions[row_key] for row_key in past_predictions}, rel=1e-6
    )


def test_models_fall_back_to_averages_with_insufficient_training_data(spark, folder):
    folder.add(
        web_sales=[make_sale(-1, 6, bill_customer_sk=1)],
        inventory=[make_inventory_row(6, 1)],
    )
    assert (
        collect_sorted_rows(
            weekly_demand_forecast(spark, folder.path, day(0)), "forecast_qty"
        )
        == [(6.0,)] * 4
    )
    assert collect_sorted_rows(
        low_stock_risk(spark, folder.path, day(0)), "next_low", "risk"
    ) == [(None, 0.5)]
    assert collect_sorted_rows(customer_lapse_risk(spark, folder.path, day(0))) == [
        (1, True, 0.5)
    ]
    assert collect_sorted_rows(customer_segments(spark, folder.path), "segment") == [
        (0,)
    ]


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, folder):
    folder.add(
        web_sales=[
            make_sale(0, quantity, bill_customer_sk=customer_sk)
            for customer_sk, quantity in enumerate([1, 1, 9])
        ]
    )
    assert collect_sorted_rows(
        customer_segments(spark, folder.path), "customer_sk", "segment"
    ) == [(0, 0), (1, 0), (2, 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segmentation_converges_to_compact_clusters(spark, scale):
    result = np.array(
        collect_sorted_rows(customer_segments(spark, get_sample_folder(scale)))
    )
    points = result[:, 1:5] / result[:, 1:5].std(axis=0)
    segments = result[:, 5].astype(int)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        )
        >= 0.95
    )
    assert ((points - centroids[segments]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_demand_rate_smooths_size_and_interval(spark, folder):
    folder.add(web_sales=[make_sale(0, 10), make_sale(7, -1), make_sale(21, 20)])
    actual = collect_sorted_rows(
        intermittent_demand_rate(spark, folder.path),
        "week_start",
        "smoothed_size",
        "smoothed_interval",
    )
    assert_same_rows(actual, [(day(0), 10.0, 1.0), (day(21), 11.0, 1.2)])


def test_elasticity_uses_item_fixed_effects_and_skips_constant_prices(spark, folder):
    weekly_sales = [
        (1, 16, "1"),
        (1, 4, "2"),
        (2, 900, "10"),
        (2, 100, "30"),
        (3, 3, "0.10"),
        (3, 7, "0.10"),
    ]
    lines = (
        make_sale(7 * week, quantity, item_sk=item, sales_price=Decimal(price))
        for week, (item, quantity, price) in enumerate(weekly_sales)
    )
    folder.add(web_sales=lines)
    assert_same_rows(
        collect_sorted_rows(price_elasticity(spark, folder.path)), [(None, 2, 4, -2.0)]
    )
