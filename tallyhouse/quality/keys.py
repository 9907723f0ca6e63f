"""Key constraint checks that the sources do not enforce: duplicate keys, orphan foreign keys and invalid weeks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.functions.columns import named
from tallyhouse.operators.frames import create_literal_df, union_by_name
from tallyhouse.plans.calendar import WEEK_KEY, summarize_calendar_weeks, with_calendar
from tallyhouse.sources.tables import LOAD_TIME_COLUMNS, RawTables, Source

LOGICAL_KEYS = {
    "catalog_sales": ("cs_order_number", "cs_item_sk"),
    "web_sales": ("ws_order_number", "ws_item_sk"),
    "inventory": ("inv_date_sk", "inv_item_sk", "inv_warehouse_sk"),
    "customer_extracts": ("c_customer_sk", "extract_date"),
}

# Table -> {foreign key column: referenced table}. The referenced key is always that table's first column.
FOREIGN_KEYS = {
    "catalog_sales": {
        "cs_item_sk": "item_dim",
        "cs_warehouse_sk": "warehouse_dim",
        "cs_sold_date_sk": "date_dim",
        "cs_bill_customer_sk": "customer_extracts",
    },
    "web_sales": {
        "ws_item_sk": "item_dim",
        "ws_warehouse_sk": "warehouse_dim",
        "ws_sold_date_sk": "date_dim",
        "ws_bill_customer_sk": "customer_extracts",
    },
    "inventory": {
        "inv_item_sk": "item_dim",
        "inv_warehouse_sk": "warehouse_dim",
        "inv_date_sk": "date_dim",
    },
    "customer_extracts": {
        "c_current_addr_sk": "customer_address",
        "c_current_cdemo_sk": "customer_demographics",
        "c_current_hdemo_sk": "household_demographics",
    },
    "household_demographics": {"hd_income_band_sk": "income_band"},
}


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return keys with more than one row, flagging whether the rows conflict or are exact duplicates.

    Identical rows are aggregated first, so counting the distinct rows of a hot key is spread across many tasks.
    """
    key_text_expr = (
        f"concat_ws('|', {', '.join(f'string({column})' for column in key_columns)})"
    )
    return (
        df.groupBy(*df.columns)
        .agg(*named(copies="count(*)"))
        .groupBy(*key_columns)
        .agg(*named(n_rows="sum(copies)", n_states="count(*)"))
        .filter("n_rows > 1")
        .selectExpr(
            f"{key_text_expr} AS key_text",
            "n_rows",
            "n_states",
            "n_states > 1 AS conflicting",
        )
    )


def count_orphan_keys(raw_tables: RawTables) -> DataFrame:
    """Return one row per foreign key with its null and orphan counts.

    Each table is scanned once and aggregated to a count per key value before the join to the dimensions.
    """
    foreign_keys = [
        (table, column, target)
        for table, keys in FOREIGN_KEYS.items()
        for column, target in keys.items()
    ]
    target_tables = sorted({target for _, _, target in foreign_keys})

    def unpivot_foreign_keys(name: str) -> DataFrame:
        stack_args = [
            f"{fk_id}, {target_tables.index(target)}, {column}"
            for fk_id, (table, column, target) in enumerate(foreign_keys)
            if table == name
        ]
        return raw_tables.table(name).selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (link, target, value)"
        )

    def select_dimension_keys(name: str) -> DataFrame:
        key_column = schemas.SOURCE_SCHEMAS[name].names[0]
        return raw_tables.table(name).selectExpr(
            f"{target_tables.index(name)} AS target",
            f"{key_column} AS value",
            "true AS known",
        )

    key_counts = (
        union_by_name(*map(unpivot_foreign_keys, FOREIGN_KEYS))
        .groupBy("link", "target", "value")
        .agg(*named(uses="count(*)"))
    )
    joined = key_counts.join(
        union_by_name(*map(select_dimension_keys, target_tables)).distinct(),
        ["target", "value"],
        "left",
    )
    fk_labels = create_literal_df(
        key_counts.sparkSession,
        [
            (fk_id, table, column)
            for fk_id, (table, column, _) in enumerate(foreign_keys)
        ],
        schemas.columns(
            link=schemas.LONG, table_name=schemas.STRING, column_name=schemas.STRING
        ),
    )
    orphan_condition = "value IS NOT NULL AND known IS NULL"
    aggregates = {
        "n_rows": "sum(uses)",
        "null_rows": "sum(IF(value IS NULL, uses, 0))",
        "orphan_rows": f"sum(IF({orphan_condition}, uses, 0))",
        "orphan_keys": f"count_if({orphan_condition})",
    }
    return (
        fk_labels.join(joined.groupBy("link").agg(*named(**aggregates)), "link", "left")
        .drop("link")
        .fillna(0)
    )


def validate_calendar_weeks(
    calendar: DataFrame, sales: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return each calendar week with its validation status and its sales and inventory row counts."""
    facts = union_by_name(
        sales.selectExpr("sold_date_sk AS date_sk", "true AS is_sale"),
        inventory.selectExpr("inv_date_sk AS date_sk", "false AS is_sale"),
    )
    fact_counts = (
        with_calendar(facts, calendar, "date_sk")
        .groupBy(*WEEK_KEY)
        .agg(
            *named(
                sales_rows="count_if(is_sale)", inventory_rows="count_if(NOT is_sale)"
            )
        )
    )
    status_expr = """CASE
        WHEN n_sundays = 0 THEN 'no_sunday'
        WHEN n_sundays > 1 THEN 'many_sundays'
        WHEN sold_wk_sk != first_date_sk THEN 'late_sunday'
        WHEN n_days != 7 OR last_date_sk - first_date_sk != 6 THEN 'not_seven_days'
        ELSE 'ok' END"""
    weeks = summarize_calendar_weeks(calendar).selectExpr(
        "* EXCEPT (sold_wk_sk)", f"{status_expr} AS status"
    )
    return weeks.join(fact_counts, list(WEEK_KEY), "left").fillna(
        0, ["sales_rows", "inventory_rows"]
    )


def duplicate_keys_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate logical keys in the raw tables, ignoring load timestamps when comparing rows."""
    source = Source(spark, source_dir)
    return union_by_name(
        *(
            find_duplicate_keys(
                source.table(name).drop(*LOAD_TIME_COLUMNS.values()), key_columns
            ).selectExpr(f"'{name}' AS table_name", "*")
            for name, key_columns in LOGICAL_KEYS.items()
        )
    )


def orphan_keys_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how often each foreign key in the raw tables is null or missing from its dimension."""
    return count_orphan_keys(Source(spark, source_dir))


def calendar_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that each week has seven days and starts on its only Sunday, as the weekly fact requires."""
    source = Source(spark, source_dir)
    return validate_calendar_weeks(
        source.calendar(), source.sales(), source.table("inventory")
    )
