"""Helpers for building and reshaping DataFrames and collecting small control values to the driver."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.functions.columns import quote_identifier
from tallyhouse.functions.dates import clamp_date_key

# Maximum number of tasks that build a whole-table sketch, regardless of file count. One task merges their results.
SKETCH_TASKS = 8192


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in `schema` and cast them to its types. A missing column raises an error."""
    return df.selectExpr(
        *(
            f"CAST({quote_identifier(field.name)} AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
            for field in schema
        )
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Unioning two fact tables and aggregating once replaces a full outer join with a single shuffle,
    and hot keys are partially aggregated before that shuffle instead of overloading one task.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan."""
    return conform_to_schema(
        spark.range(0).selectExpr(
            *(f"NULL AS {quote_identifier(name)}" for name in schema.names)
        ),
        schema,
    ).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few rows, such as run results, without needing a Python worker."""
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def collect_scalar(df: DataFrame, agg_expr: str) -> Any:
    """Evaluate one SQL aggregate over all rows and return its value."""
    return df.selectExpr(agg_expr).first()[0]


def get_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the distinct file or extract delivery dates in `column`, in ascending order."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def get_partition_days(df: DataFrame, key_column: str) -> list[int]:
    """Return the distinct partition date keys in ascending order. Clamping bounds the result to three centuries of days."""
    return sorted(
        row[0] for row in df.selectExpr(clamp_date_key(key_column)).distinct().collect()
    )
