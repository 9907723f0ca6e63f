"""Tests for the three strategies for maintaining the SCD Type 2 customer history."""

from __future__ import annotations

import pytest
from tallyhouse.operators import scd2
from tallyhouse.plans.customers import CUSTOMER_SCD2_CONFIG
from tests.support import customer, collect_sorted_rows

UNCHANGED, REVERTS, NULL_TEXT, NULL_OR_ZERO, ADDRESS_ZERO, COMES_BACK, CONFLICTED = (
    range(7)
)

EXTRACTS = [
    *(customer(UNCHANGED, offset) for offset in (0, 0, 1, 2)),
    *(
        customer(REVERTS, offset, c_first_name=name)
        for offset, name in enumerate(["a", "a ", "a"])
    ),
    *(customer(NULL_TEXT, offset, c_login=None) for offset in range(3)),
    *(
        customer(NULL_OR_ZERO, offset, c_birth_day=value)
        for offset, value in enumerate([None, 0, None])
    ),
    *(
        customer(ADDRESS_ZERO, offset, c_current_addr_sk=value)
        for offset, value in enumerate([None, 0, 0])
    ),
    *(customer(COMES_BACK, offset) for offset in (0, 2)),
    *(
        customer(CONFLICTED, offset, c_last_name=name)
        for offset, name in zip([0, 1, 1, 2], "abca", strict=True)
    ),
]

EXPECTED_STANDARD_HISTORY = {
    UNCHANGED: [(0, None)],
    REVERTS: [(0, 1), (1, 2), (2, None)],
    NULL_TEXT: [(0, None)],
    NULL_OR_ZERO: [(0, None)],
    ADDRESS_ZERO: [(0, 1), (1, None)],
    COMES_BACK: [(0, None)],
    CONFLICTED: [(0, None)],
}


@pytest.fixture
def extracts(folder, source):
    folder.add(customer_extracts=EXTRACTS)
    return source.table("customer_extracts")


def test_rows_differing_only_in_null_position_conflict(folder, source):
    folder.add(
        customer_extracts=[
            customer(1, 0, c_salutation=None),
            customer(1, 0, c_preferred_cust_flag=None),
        ]
    )
    assert collect_sorted_rows(
        scd2.deduplicate_extracts(
            source.table("customer_extracts"), CUSTOMER_SCD2_CONFIG
        ),
        "conflicting",
    ) == [(True,)]
