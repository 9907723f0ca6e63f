"""Test ingestion of inventory files, source tables and sales lines. Malformed lines and files are synthetic."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallyhouse.ingest.sales import (
    SALES_LINES,
    read_lines_in_ranges,
    compute_order_ranges,
    sales_lines_upsert,
    upsert_lines,
)
from tallyhouse.sources.sales_files import IndexedSource
from tallyhouse.sources.tables import Source
from tallyhouse.storage.table import Table
from tests.support import (
    SourceFolder,
    day,
    files_behind,
    get_input_paths,
    key,
    night,
    collect_sorted_rows,
    make_sale,
)

SWAPPED_HEADER = "INV_DATE_SK,INV_ITEM_SK,INV_WAREHOUSE_SK,INV_QUANTITY_ON_HAND"


def make_archive_rows(offset: int, *lines: str) -> list[dict]:
    return [
        {"line_id": 100 * offset + n, "file_date": day(offset), "line_text": text}
        for n, text in enumerate(lines)
    ]


def get_latest_file(source, table: str) -> Path:
    return max(Path(source.path(table)).iterdir())


def test_incremental_reads_skip_irrelevant_files(spark, warehouse, tmp_path):
    def filter_sales_files(paths: set[str]) -> list[str]:
        return sorted(path for path in paths if "_sales.parquet/" in path)

    folder = SourceFolder(tmp_path / "odd %20 name")
    source = Source(spark, folder.path)
    for offset in range(12):
        folder.add(web_sales=[make_sale(offset)])
    IndexedSource(warehouse, source)
    folder.add(web_sales=[make_sale(10, loaded=12)])
    written_paths = sorted(map(str, Path(source.path("web_sales")).iterdir()))
    with files_behind("sales_files") as scanned_paths:
        indexed_source = IndexedSource(warehouse, source)
    assert filter_sales_files(scanned_paths) == written_paths[-1:]
    assert (
        filter_sales_files(
            get_input_paths(indexed_source.loaded_since(night(12)).lines())
        )
        == written_paths[-1:]
    )
    assert (
        filter_sales_files(
            get_input_paths(indexed_source.skipping_before(key(10)).lines())
        )
        == written_paths[-3:]
    )

    Path(written_paths[3]).unlink()
    assert IndexedSource(warehouse, source).sales().count() == 12


@pytest.fixture
def resent_sales(folder, source):
    folder.add(
        catalog_sales=[
            make_sale(-60, order_number=9),
            make_sale(0, 5),
            make_sale(0, None, loaded=40),
            make_sale(0, 2, item_sk=2),
        ],
        web_sales=[make_sale(0, 3), make_sale(0, 4), make_sale(0, None)],
    )
    return source.sales()


def test_upsert_ingests_late_arriving_files(spark, folder, warehouse):
    folder.add(catalog_sales=[make_sale(5)])
    sales_lines_upsert(spark, folder.path, warehouse.root, [None])
    folder.add(web_sales=[make_sale(4)], catalog_sales=[make_sale(3, order_number=2)])
    lines_df = sales_lines_upsert(spark, folder.path, warehouse.root, [None])
    assert collect_sorted_rows(lines_df, "channel", "order_number") == [
        ("catalog", 1),
        ("catalog", 2),
        ("web", 1),
    ]


def test_upsert_prunes_existing_rows_by_order_range_per_channel(
    folder, source, warehouse
):
    folder.add(
        catalog_sales=[
            make_sale(7 * week, order_number=10 * week) for week in range(10)
        ],
        web_sales=[make_sale(7 * week, order_number=week) for week in range(10)],
    )
    upsert_lines(warehouse, source.sales())
    candidates_df = read_lines_in_ranges(
        warehouse.table(SALES_LINES),
        compute_order_ranges(source.loaded_since(night(63)).sales()),
    )
    assert collect_sorted_rows(candidates_df, "channel", "order_number") == [
        ("catalog", 90),
        ("web", 9),
    ]
    assert {Path(path).parent.name for path in get_input_paths(candidates_df)} == {
        f"part={key(63)}"
    }
