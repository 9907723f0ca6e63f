"""Running totals, ranks and exact medians over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named
from tallyhouse.operators.frames import union_by_name
from tallyhouse.storage.scratch import materialize


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    agg_func: Literal["sum", "max"] = "sum",
    **measures: str,
) -> DataFrame:
    """Add `running_<name>` and `total_<name>` for each measure, a SQL expression aggregated with `agg_func`.

    The running value covers the group's rows up to the current row in ascending `order_by` order, including
    ties. A plain window would sort each group in a single task, so the rows are range-partitioned instead,
    and each partition starts with a carry row that aggregates all preceding partitions. Tied rows share a
    partition, so pre-aggregate heavily repeated values to avoid skew, as `build_histogram` does.
    """
    measure_exprs = [
        f"{expression} AS _{name}" for name, expression in measures.items()
    ]
    # Range boundaries are sampled, so materialize to ensure both reads see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).selectExpr(
            "*", *measure_exprs, "spark_partition_id() AS _slice", "false AS _carry"
        )
    )
    group_window = f"PARTITION BY {', '.join([*group_by, '_carry'])}"
    preceding_window = f"{group_window} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carry_df = (
        partitioned_df.groupBy(*group_by, "_slice", "_carry")
        .agg(*named(**{f"_slice_{name}": f"{agg_func}(_{name})" for name in measures}))
        .selectExpr(
            *group_by,
            "_slice",
            *(
                f"{agg_func}(_slice_{name}) OVER ({preceding_window}) AS _{name}"
                for name in measures
            ),
            *(
                f"{agg_func}(_slice_{name}) OVER ({group_window}) AS _total_{name}"
                for name in measures
            ),
        )
        .selectExpr("*", "true AS _carry")
    )
    partition_window = f"PARTITION BY {', '.join([*group_by, '_slice'])} ORDER BY _carry DESC, {', '.join(order_by)}"
    return (
        union_by_name(partitioned_df, carry_df)
        .selectExpr(
            *df.columns,
            "_carry",
            *(
                f"{agg_func}(_{name}) OVER ({partition_window}) AS running_{name}"
                for name in measures
            ),
            *(
                f"max(_total_{name}) OVER ({partition_window}) AS total_{name}"
                for name in measures
            ),
        )
        .filter("NOT _carry")
        .drop("_carry")
    )


def with_rank(
    df: DataFrame, group_by: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`, the rank by descending `value_col` within each group. Ties share a rank, as in SQL `RANK`."""
    counts_df = with_running_totals(df, group_by, [value_col], count="1")
    return counts_df.selectExpr(
        *df.columns, f"total_count - running_count + 1 AS {rank_col}"
    )


def build_histogram(
    df: DataFrame, group_by: Sequence[str], value_col: str, **aggregates: str
) -> DataFrame:
    """Return one row per group and distinct value, with any additional `aggregates`.

    `copies` counts the rows with that value, `below` those with a smaller value and `total` all rows in the group.
    """
    counts_df = df.groupBy(*group_by, value_col).agg(
        *named(copies="count(*)", **aggregates)
    )
    return with_running_totals(
        counts_df, group_by, [value_col], count="copies"
    ).selectExpr(
        *counts_df.columns, "running_count - copies AS below", "total_count AS total"
    )


def histogram_median(value_col: str) -> str:
    """Return a SQL aggregate for the exact median of a `build_histogram` group.

    For an even row count, this is the mean of the two middle values.
    """
    middle_expr = f"IF(below <= total div 2 AND below + copies >= (total + 1) div 2, {value_col}, NULL)"
    return f"CAST(min({middle_expr}) + max({middle_expr}) AS DOUBLE) / 2"


def filter_top_ranked(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    places: int,
    rank_col: str,
    lowest: bool = False,
) -> DataFrame:
    """Rank rows by `value_col` within each group as `rank_col`, and keep ranks up to `places`.

    Tied rows share a rank and are all kept. Only distinct values are ranked, so large ties cannot skew a
    task. `df` is read twice. Up to `places` values per group are broadcast, so `group_by` must have a
    known low cardinality (e.g. weeks) and no nulls.
    """
    rank_window = f"PARTITION BY {', '.join(group_by)} ORDER BY {value_col} {'ASC' if lowest else 'DESC'}"
    ranked_values = (
        df.groupBy(*group_by, value_col)
        .agg(*named(copies="count(*)"))
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS place")
        .filter(f"place <= {places}")
        .selectExpr(
            *group_by,
            value_col,
            f"sum(copies) OVER ({rank_window}) - copies + 1 AS {rank_col}",
        )
        .filter(f"{rank_col} <= {places}")
    )
    return df.join(F.broadcast(ranked_values), [*group_by, value_col])
