"""The retail calendar. It has one row per day, 36,525 in a century, so it is always safe to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named
from tallyhouse.functions.dates import week_start_expr

WEEK_KEY = ("yr_num", "wk_num")

# Storage partition expression for rows dated only by year and week.
WEEK_PARTITION = "yr_num * 100 + wk_num"


def with_calendar(
    df: DataFrame, calendar: DataFrame, date_key: str, how: str = "inner"
) -> DataFrame:
    """Add the calendar columns and `week_start`, the Sunday on or before the date.

    The default inner join drops rows whose date is not in the calendar.
    """
    days = calendar.selectExpr("*", f"{week_start_expr('d_date')} AS week_start")
    return df.join(F.broadcast(days), F.expr(f"{date_key} = d_date_sk"), how)


def summarize_calendar_weeks(calendar: DataFrame) -> DataFrame:
    """Return day and Sunday counts and the date range per week. `sold_wk_sk` is the first Sunday, or null if none."""
    return (
        calendar.coalesce(1)
        .groupBy(*WEEK_KEY)
        .agg(
            *named(
                n_days="count(*)",
                n_sundays="count_if(day_of_wk_num = 0)",
                first_date_sk="min(d_date_sk)",
                last_date_sk="max(d_date_sk)",
                sold_wk_sk="min(IF(day_of_wk_num = 0, d_date_sk, NULL))",
            )
        )
    )


def with_week_key(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `sold_wk_sk` and `n_sundays` by joining on year and week. Weeks without a Sunday are dropped."""
    week_keys = (
        summarize_calendar_weeks(calendar)
        .filter("n_sundays > 0")
        .select(*WEEK_KEY, "sold_wk_sk", "n_sundays")
    )
    return df.join(F.broadcast(week_keys), list(WEEK_KEY))
