"""Tests for ingesting and reading raw tables after source schema changes. The incompatible values are synthetic."""

from __future__ import annotations
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.storage.warehouse import RAW_SPECS
from tests.support import collect_sorted_rows, make_sale

WEB_SALES = RAW_SPECS["web_sales"]


@pytest.fixture
def sales(folder, source):
    folder.add(web_sales=[make_sale(0, 7, sold_time_sk=5)])
    return source.table("web_sales")


def test_copy_handles_files_with_different_column_types(
    folder, source, warehouse, sales
):
    changed_columns = {"ws_quantity": F.lit("8"), "ws_sales_price": F.expr("0.125")}
    sales.withColumns(changed_columns).write.parquet(source.path("web_sales"), "append")
    path_args = ["--source", folder.path, "--warehouse", warehouse.root]
    main(["copy", *path_args, "--tables", "web_sales", "--allow-schema-changes"])
    assert collect_sorted_rows(warehouse.read(WEB_SALES), *changed_columns) == [
        (7, Decimal("0.1")),
        (8, Decimal("0.125")),
    ]
