"""Column profiling in a single pass over a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import quote_identifier, string_literal
from tallyhouse.operators.frames import SKETCH_TASKS, union_by_name
from tallyhouse.sources.tables import Source

PROFILED_TABLES = ("catalog_sales", "web_sales", "inventory")

# 2**14 HyperLogLog registers give a standard error of 0.8%. Values are hashed first to support any column type.
APPROX_DISTINCT = "hll_sketch_estimate(hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), 14))"


def profile_columns(
    table_name: str, df: DataFrame, columns: Sequence[str] | None = None, **metrics: str
) -> DataFrame:
    """Return one row per column with its `position`, its `null_count` and the table's `row_count`.

    Each extra metric is a SQL aggregate template: `{column}` is the column and `{name}` is its name as a literal.
    """
    metrics = {
        "row_count": "count(*)",
        "null_count": "count(*) - count({column})",
        **metrics,
    }

    def build_metrics_struct(position: int, name: str) -> str:
        metric_exprs = (
            f"{template.format(column=quote_identifier(name), name=string_literal(name))} AS {metric}"
            for metric, template in metrics.items()
        )
        return f"struct({string_literal(name)} AS column_name, {position}L AS position, {', '.join(metric_exprs)})"

    column_structs = (
        build_metrics_struct(position, name)
        for position, name in enumerate(columns or df.columns, 1)
    )
    aggregated = df.coalesce(SKETCH_TASKS).selectExpr(
        f"array({', '.join(column_structs)}) AS columns"
    )
    return aggregated.selectExpr(
        f"{string_literal(table_name)} AS table_name", "inline(columns)"
    )


def approx_raw_profile(
    spark: SparkSession, source_dir: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Report row, null and approximate distinct counts for each column of the raw fact tables."""
    source = Source(spark, source_dir)
    profiles = (
        profile_columns(name, source.table(name), approx_distinct=APPROX_DISTINCT)
        for name in tables
    )
    return union_by_name(*profiles).drop("position")
