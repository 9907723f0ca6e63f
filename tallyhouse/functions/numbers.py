"""Exact arithmetic. Monetary amounts are summed as decimals and cast to double only when published."""

from __future__ import annotations


def exact_amount(column: str) -> str:
    """Cast a published amount back to exact cents, so that sums do not depend on row order."""
    return f"CAST({column} AS DECIMAL(38,2))"


def exact_profit(column: str) -> str:
    """Cast a published profit back to an exact decimal with four places."""
    return f"CAST({column} AS DECIMAL(38,4))"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for the ratio of two integers, rounded to six decimal places, half away from zero.

    At maximum precision Spark divides directly to a scale of six, which avoids double rounding.
    """
    quotient = f"try_divide(CAST({numerator} AS DECIMAL(38,0)), CAST({denominator} AS DECIMAL(38,0)))"
    return f"CAST({quotient} AS DECIMAL(38,6))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for `numerator / denominator` as a double; null unless the denominator is positive."""
    return f"CASE WHEN {denominator} > 0 THEN CAST({numerator} AS DOUBLE) / CAST({denominator} AS DOUBLE) END"


def is_low_stock(weekly_quantity: str, on_hand: str) -> str:
    """Return the low-stock predicate: the week's average daily sales are positive and exceed the quantity on hand."""
    return f"({weekly_quantity} > 0 AND {weekly_quantity} > 7 * CAST({on_hand} AS DECIMAL(20,0)))"
