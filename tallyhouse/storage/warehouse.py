"""The warehouse: a root directory with one subdirectory per layer, and the tables maintained by the nightly run."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.functions.dates import date_key_expr
from tallyhouse.storage import files
from tallyhouse.storage.facts import FactTable, build_fact_spec
from tallyhouse.storage.scratch import create_scratch_dir
from tallyhouse.storage.table import Table, TableSpec

LAYERS = ("raw", "intermediate", "analytics", "quarantine", "control")

OPEN_VERSIONS_PARTITION = 10**9

RAW_SPECS = {
    name: TableSpec("raw", name, schema)
    for name, schema in schemas.SOURCE_SCHEMAS.items()
}

DAILY = build_fact_spec(
    "intermediate", "daily_aggregated_sales", schemas.DAILY_SALES, "sold_date_sk"
)

# Closed SCD2 versions are partitioned by end date and never modified; a merge rewrites only the open versions.
SNAPSHOT = TableSpec(
    "intermediate",
    "customer_snapshot",
    schemas.CUSTOMER_SNAPSHOT,
    f"coalesce({date_key_expr('CAST(end_date AS DATE)')}, {OPEN_VERSIONS_PARTITION})",
    rebalance=False,
)

WEEKLY = build_fact_spec(
    "analytics", "weekly_sales_inventory", schemas.WEEKLY_SALES_INVENTORY, "sold_wk_sk"
)

CUSTOMER_DIM = TableSpec("analytics", "customer_dim", schemas.CUSTOMER_DIM)

TARGET_SPECS = (DAILY, WEEKLY, SNAPSHOT, CUSTOMER_DIM)


class Warehouse:
    """The tables under `root`. If no root is given, a temporary warehouse is created in the shared scratch directory.

    A temporary warehouse's views get a `view_prefix`, so that a trial run never replaces the views used by dashboards.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else create_scratch_dir(spark, "warehouse")
        self.view_prefix = "" if root else f"trial_{self.root[-12:]}_"

    def table(self, spec: TableSpec) -> Table:
        """Open a table. A table that has never been written is empty."""
        return Table(self.spark, f"{self.root}/{spec.layer}/{spec.name}", spec)

    def raw_table(self, name: str) -> Table:
        """Open the raw-layer copy of a source table, whether or not its schema is declared."""
        return self.table(RAW_SPECS.get(name) or TableSpec("raw", name, StructType()))

    def tables(self, layers: Collection[str] = LAYERS) -> list[Table]:
        """Open every committed table in the given layers, using its stored schema."""
        candidates = (
            self.table(TableSpec(layer, name, StructType()))
            for layer in layers
            for name in files.list_names(self.spark, f"{self.root}/{layer}")
        )
        return [
            self.table(replace(table.spec, schema=table.schema))
            for table in candidates
            if table.version
        ]

    def daily(self) -> FactTable:
        """Open the daily fact table."""
        return FactTable(self.table(DAILY), "sold_date_sk")

    def weekly(self) -> FactTable:
        """Open the weekly fact table."""
        return FactTable(self.table(WEEKLY), "sold_wk_sk")

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which is stored alongside the tables that depend on it."""
        return f"{self.root}/checkpoints/{stream_name}"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(spec).read()

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the stored rows."""
        table = self.table(spec)
        table.overwrite(df)
        return table.read()

    def create(self, *specs: TableSpec, reset: bool = False) -> None:
        """Create any missing layers and empty tables with their declared schemas. `reset` truncates existing tables."""
        for table in map(self.table, specs):
            if reset or table.version == 0:
                table.publish_whole({})
