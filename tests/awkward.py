"""A small dataset of edge cases that are rare in real data. All names, addresses and corrupt records are synthetic."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from tallyhouse import schemas
from tallyhouse.functions.dates import date_key
from tests.support import Record, calendar

FIRST_DAY = date(2021, 10, 6)
LAST_DAY = date(2023, 1, 18)

ITEMS = (-5, 0, 1, 1, 1, 1, *range(2, 14), 2**62)
WAREHOUSES = (0, 1, 1, 1, 2, 3, 99)
PRICES = tuple(map(Decimal, ["0", "-1", "0.10", "0.10", "0.10", "0.20", "99999.99"]))

MALFORMED_LINES = (
    "",
    ",,,",
    "1,2,3",
    "1,2,3,4,5",
    "1,2,3,4,",
    "1;2;3;4",
    '"1",2,3,4',
    " 1,2,3,4",
    "1,2,3,4 ",
    "1,2,x,4",
    "1,2,-,4",
    "1,2,+3,4",
    "1,2,3.0,4",
    "1,2,1e3,4",
    "1,2,٣,4",
    "1,2,1234567890123456789,4",
    ",2,3,4",
    "1,,x,4",
    "1,2,3,",
    "1,2,,4",
    "1,2,3,4\n",
    "1,2,3,4\r5,6,7,8",
    "\N{BYTE ORDER MARK}1,2,3,4",
    ",".join(schemas.INVENTORY.names),
)


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate rows for every source table, keyed by table name."""
    rng = Random(seed)
    return {
        "date_dim": _make_irregular_calendar(),
        "catalog_sales": _sales(rng, 1500),
        "web_sales": _sales(rng, 700),
        "inventory": [
            dict(zip(schemas.INVENTORY.names, _make_inventory_row(rng), strict=True))
            for _ in range(1500)
        ],
        "inventory_files": _make_inventory_files(rng),
        "customer_extracts": _make_customer_extracts(rng),
        **{
            table_name: [
                _make_lookup_row(rng, table_name, row_id) for row_id in range(n_rows)
            ]
            for table_name, n_rows in {
                "customer_address": 3,
                "customer_demographics": 3,
                "household_demographics": 3,
                "income_band": 2,
                "item_dim": 11,
                "warehouse_dim": 3,
            }.items()
        },
    }


def _make_irregular_calendar() -> list[Record]:
    """Build a calendar in which weeks split at New Year, one week has two Sundays and two start before their Sunday."""
    rows_by_date = {
        row["d_date"]: row for row in calendar(FIRST_DAY, LAST_DAY + timedelta(10))
    }
    rows_by_date[date(2022, 1, 1)].update(yr_num=2022, wk_num=0)
    for reassigned_date, target_sunday in [
        *((date(2022, 11, day), date(2022, 11, 6)) for day in range(13, 20)),
        (date(2022, 12, 10), date(2022, 12, 11)),
        (date(2022, 12, 23), date(2022, 12, 25)),
    ]:
        rows_by_date[reassigned_date]["wk_num"] = rows_by_date[target_sunday]["wk_num"]
    return list(rows_by_date.values())


def _pick_random_date(rng: Random) -> date:
    """Pick a random date, skewed so that about half fall in the final weeks covered by incremental runs."""
    return LAST_DAY - timedelta(
        rng.randrange(rng.choice([45, (LAST_DAY - FIRST_DAY).days + 5]))
    )


def _sales(rng: Random, n_rows: int) -> list[Record]:
    rows = []
    for _ in range(n_rows):
        sold_date = _pick_random_date(rng)
        load_date = sold_date + timedelta(rng.choice([0, 0, 0, 0, 1, 1, 2, 3, 20]))
        row = {
            "order_number": rng.choice([-(2**63), 2**63 - 1, *range(n_rows // 5)]),
            "item_sk": rng.choice(ITEMS),
            "sold_date_sk": rng.choice([None, -1, 0, 7, *[date_key(sold_date)] * 60]),
            "sold_time_sk": rng.choice([None, 0, 1]),
            "bill_customer_sk": rng.choice([None, None, 1, 1, 1, *range(-1, 60)]),
            "warehouse_sk": rng.choice([None, *WAREHOUSES]),
            "quantity": rng.choice([None, -9, -1, 0, 1, 1, 1, 1, 2, 7, 14, 128]),
            "list_price": rng.choice([None, Decimal(5)]),
            "sales_price": rng.choice([None, *PRICES]),
            "net_profit": rng.choice(
                [None, None, Decimal("0.0001"), Decimal("-3.3333")]
            ),
            "loaded_at": datetime.combine(
                load_date, rng.choice([time(0), time(8), time(21), time(21)])
            ),
        }
        rows.append(row)
        if rng.random() < 0.1:
            redelivery_overrides = [
                {},
                {"quantity": None},
                {"quantity": 3},
                {"loaded_at": row["loaded_at"] + timedelta(200)},
            ]
            rows.append({**row, **rng.choice(redelivery_overrides)})
    return rows


def _make_inventory_row(rng: Random) -> tuple:
    quantity = rng.choice([None, -2, 0, 0, 1, 1, 2, 5, 30, 400])
    return (
        date_key(_pick_random_date(rng)),
        rng.choice(ITEMS[:-1]),
        quantity,
        rng.choice(WAREHOUSES),
    )


def _make_inventory_files(rng: Random) -> list[Record]:
    def make_valid_lines(n_lines: int) -> list[str]:
        return [
            ",".join(
                "" if value is None else str(value)
                for value in _make_inventory_row(rng)
            )
            for _ in range(n_lines)
        ]

    shared_lines = [
        *make_valid_lines(150),
        "0002459959,01,-0,001",
        "999999999999999999,1,1,1",
        "-999999999999999999,1,1,1",
    ]
    lines_by_date = {
        date(2023, 1, 7): [
            "Inv_Date_Sk,inv_item_sk,INV_WAREHOUSE_SK,inv_quantity_on_hand",
            *shared_lines,
            *MALFORMED_LINES,
        ],
        date(2023, 1, 8): [*shared_lines, *shared_lines[:5], *make_valid_lines(100)],
        date(2023, 1, 12): ["", "nothing to count"],
        date(2023, 1, 16): [*shared_lines, *make_valid_lines(100)],
        date(2023, 1, 17): [
            "inv_date_s\N{KELVIN SIGN},inv_item_sk,inv_warehouse_sk,inv_quantity_on_hand",
            *make_valid_lines(200),
        ],
    }
    lines = [
        (file_date, text)
        for file_date in reversed(lines_by_date)
        for text in lines_by_date[file_date]
    ]
    rows = [
        {"line_id": 3 * i - 50, "file_date": file_date, "line_text": text}
        for i, (file_date, text) in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _make_customer_extracts(rng: Random) -> list[Record]:
    def pick_value(name: str) -> object:
        if name in ("c_login", "c_email_address"):
            username = f"user{rng.randrange(150)}"
            variants = [
                username,
                username,
                username,
                f" {username.upper()} ",
                f"É{username}",
                f"é{username}",
                f"\t{username}",
            ]
            return rng.choice([None, "", " ", *variants])
        is_string = schemas.CUSTOMER[name].dataType == schemas.STRING
        return rng.choice(
            [None, "", "a", "A", "a ", "é", "é"]
            if is_string
            else [None, 0, 0, 1, 2, 3]
        )

    attributes = [name for name in schemas.CUSTOMER.names if name != "c_customer_sk"]
    extract_dates = (
        date(2021, 12, 1),
        date(2022, 6, 30),
        date(2022, 12, 20),
        date(2022, 12, 21),
        date(2023, 1, 16),
    )
    rows = []
    for customer_sk in range(50):
        baseline = {name: pick_value(name) for name in attributes}
        while customer_sk % 2 and None in baseline.values():
            baseline = {
                name: pick_value(name) if current is None else current
                for name, current in baseline.items()
            }
        versions = [
            baseline,
            baseline,
            *(
                {**baseline, name: pick_value(name)}
                for name in rng.sample(attributes, 3)
            ),
        ]
        for extract_date in extract_dates:
            for version in rng.choices(versions, k=rng.choice([0, 1, 1, 1, 1, 2])):
                rows.append(
                    {
                        **version,
                        "c_customer_sk": customer_sk,
                        "extract_date": extract_date,
                    }
                )
    return rows


def _make_lookup_row(rng: Random, table_name: str, row_id: int) -> Record:
    values_by_type = {
        schemas.STRING: [None, "", "a", "A ", 'two\nlines, "quoted"'],
        schemas.LONG: [None, 0, 1, 5],
        schemas.PRICE: [None, Decimal("0.07"), Decimal("12.50")],
        schemas.DOUBLE: [None, -5.5],
    }
    primary_key, *non_key_fields = schemas.SOURCE_SCHEMAS[table_name]
    return {
        primary_key.name: row_id,
        **{
            field.name: rng.choice(values_by_type[field.dataType])
            for field in non_key_fields
        },
    }
