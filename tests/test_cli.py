"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import pytest

from tallyhouse.catalog import discover_entry_points
from tallyhouse.cli import main
from tests.support import day, key, night, collect_sorted_rows, make_sale


def test_repair_and_backfill_preserve_inventory_from_earlier_files(
    spark, folder, warehouse, tmp_path
):
    def run_cli(*args: object) -> list[tuple]:
        main([*map(str, args), "--source", folder.path, "--warehouse", warehouse.root])
        return collect_sorted_rows(
            spark.table("analytics.weekly_sales_inventory"),
            "sold_wk_num",
            "sum_qty_wk",
            "inv_qty_wk",
        )

    folder.add(catalog_sales=[make_sale(1, 7), make_sale(7), make_sale(14)])
    (tmp_path / f"inventory-{day(8)}.csv").write_text(f"{key(6)},1,25,1\n" * 2)
    (tmp_path / f"inventory-{day(15)}.csv").write_text(f"{key(13)},1,40,1\n")
    for offset in (8, 15):
        run_cli("night", "--date", day(offset), "--drop-folder", tmp_path)
    folder.add(web_sales=[make_sale(2, loaded=15)])
    assert run_cli("repair", "--loaded-since", night(15)) == [
        (1, 16, 50),
        (2, 1, 40),
        (3, 1, 0),
    ]
    assert run_cli("backfill", "--first", day(0), "--last", day(7)) == [
        (1, 16, 50),
        (2, 1, 40),
        (3, 1, 0),
    ]


@pytest.mark.parametrize(
    ("words", "message"),
    [(["nothing"], "no nothing"), (["dead_stock", "size=3"], "size")],
)
def test_unknown_entry_point_or_parameter_exits_with_error_message(words, message):
    with pytest.raises(SystemExit, match=message):
        main(["run", *words, "--source", "unused"])


def test_list_prints_all_entry_points(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_entry_points())
