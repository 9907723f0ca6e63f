"""Date keys, partition periods and date/time literals. A date key is the date's Julian day number."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

PERIOD_DAYS = 28

_JULIAN_DAY_BEFORE_YEAR_ONE = 1721425


def date_key(day: date) -> int:
    """Convert a date to its date key."""
    return day.toordinal() + _JULIAN_DAY_BEFORE_YEAR_ONE


# Keys outside this range are invalid. They are clamped to the nearest bound for partitioning, which
# limits the number of days and periods that a job must track, regardless of the input data.
MIN_DATE_KEY = date_key(date(1900, 1, 1))
MAX_DATE_KEY = date_key(date(2200, 1, 1))


def clamp_date_key(key_column: str) -> str:
    """Return SQL that clamps a date key to [`MIN_DATE_KEY`, `MAX_DATE_KEY`]. Null maps to the minimum."""
    return f"least(greatest({key_column}, {MIN_DATE_KEY}), {MAX_DATE_KEY})"


def date_key_filter(key_column: str, date_keys: Collection[int]) -> str:
    """Return a predicate for rows whose clamped date key is in `date_keys`, in a form that allows pushdown."""
    predicates = (
        [f"{key_column} IN ({', '.join(map(str, date_keys))})"]
        if date_keys
        else ["false"]
    )
    if MIN_DATE_KEY in date_keys:
        predicates.append(f"{key_column} < {MIN_DATE_KEY}")
    if MAX_DATE_KEY in date_keys:
        predicates.append(f"{key_column} > {MAX_DATE_KEY}")
    return f"({' OR '.join(predicates)})"


def period_key_expr(key_column: str) -> str:
    """Return SQL that maps a date key to the key of the Sunday that starts its four-week period."""
    return f"({clamp_date_key(key_column)} + 1) div {PERIOD_DAYS} * {PERIOD_DAYS} - 1"


def week(key_column: str) -> str:
    """Return SQL that maps a date key to the key of the Sunday that starts its week."""
    return f"({clamp_date_key(key_column)} + 1) div 7 * 7 - 1"


def week_of(key: int) -> int:
    """Return the week key for a date key. Python equivalent of `week`."""
    return (min(max(key, MIN_DATE_KEY), MAX_DATE_KEY) + 1) // 7 * 7 - 1


def get_period_key(key: int) -> int:
    """Return the period key for a date key. Python equivalent of `period_key_expr`."""
    return (
        min(max(key, MIN_DATE_KEY), MAX_DATE_KEY) + 1
    ) // PERIOD_DAYS * PERIOD_DAYS - 1


def date_key_expr(date_column: str) -> str:
    """Return SQL that converts a date to its date key."""
    return f"(unix_date({date_column}) + {date_key(date(1970, 1, 1))})"


def week_start_expr(date_column: str) -> str:
    """Return SQL for the Sunday on or before a date."""
    return f"date_sub({date_column}, dayofweek({date_column}) - 1)"


def weeks_since(sunday: date) -> str:
    """Return SQL for the number of weeks from `sunday` to the `week_start` column; negative for earlier weeks."""
    if sunday.isoweekday() != 7:
        raise ValueError(f"{sunday} is not a Sunday")
    return f"(datediff(week_start, {date_literal(sunday)}) div 7)"


def date_literal(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


def timestamp_ntz_literal(timestamp: datetime) -> str:
    """Format a naive datetime as a SQL literal that is independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"
