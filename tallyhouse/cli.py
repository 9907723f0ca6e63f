"""Build, run and query a retail warehouse. Interrupted commands are safe to rerun."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.catalog import discover_entry_points
from tallyhouse.ingest.inventory import with_loaded_counts
from tallyhouse.ingest.replicate import AnySource, replicate
from tallyhouse.ingest.schema_changes import Evolution
from tallyhouse.jobs.build import build, target_summary
from tallyhouse.jobs.customers import adopt_legacy_history
from tallyhouse.jobs.housekeeping import compact, list_superseded_folders
from tallyhouse.jobs.nightly import publish_dashboard, run_night
from tallyhouse.jobs.weekly import backfill, repair_facts
from tallyhouse.operators.frames import conform_to_schema, create_empty_df
from tallyhouse.reports.dashboard import refresh_dashboard
from tallyhouse.session import build_session
from tallyhouse.sources.database import Database, DatabaseSource
from tallyhouse.sources.drop_folder import DropFolder
from tallyhouse.sources.sales_files import IndexedSource
from tallyhouse.sources.tables import (
    LOAD_TIME_COLUMNS,
    RawTables,
    Source,
    open_raw_layer,
)
from tallyhouse.storage.views import create_session_views, publish_views
from tallyhouse.storage.warehouse import SNAPSHOT, Warehouse
from tallyhouse.streaming.batches import TriggerConfig
from tallyhouse.streaming.stock import watch_drop_folder

# Database credentials are read from environment variables to keep them out of the process list.
CREDENTIAL_ENV_VARS = {
    "user": "TALLYHOUSE_DB_USER",
    "password": "TALLYHOUSE_DB_PASSWORD",
}

_OPTIONS: dict[str, dict[str, Any]] = {
    "--source": {
        "required": True,
        "help": "folder with one <table>.parquet per source table, or the JDBC URL of a database, whose login is read "
        f"from {' and '.join(CREDENTIAL_ENV_VARS.values())}",
    },
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--reset": {
        "action": "store_true",
        "help": "discard the existing target tables, customer history included",
    },
    "--date": {"required": True, "type": date.fromisoformat, "help": "the run date"},
    "--drop-folder": {
        "help": "folder into which the daily inventory files are dropped"
    },
    "--loaded-since": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "time of the last build or repair",
    },
    "--first": {
        "required": True,
        "type": date.fromisoformat,
        "help": "Sunday of the first week",
    },
    "--last": {
        "required": True,
        "type": date.fromisoformat,
        "help": "Sunday of the last week",
    },
    "--tables": {
        "nargs": "+",
        "metavar": "TABLE",
        "help": "by default all tables of the source but inventory",
    },
    "--allow-schema-changes": {
        "action": "store_true",
        "help": "carry on when columns were added, lost or retyped",
    },
    "--renamed": {
        "nargs": "+",
        "default": [],
        "metavar": "NEW=STORED",
        "help": "columns that the source has renamed",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the date of a live customer table; by default today",
    },
    "--every": {
        "help": "go on looking for new files at this interval, such as '5 minutes'"
    },
    "--output": {
        "help": "new folder for the whole result as Parquet; without it, the first rows are shown"
    },
    "history": {"help": "Parquet export of the legacy customer snapshot"},
    "drop_folder": {"help": "folder into which the daily inventory files are dropped"},
    "table": {"help": "<layer>.<name>, such as raw.distinct_sales"},
    "statement": {"help": "SQL in which each table is a view named <layer>_<name>"},
    "name": {"help": "a name from the `list` command"},
    "parameters": {
        "nargs": "*",
        "metavar": "PARAMETER=VALUE",
        "help": "such as warehouse_dir=/data/wh or places=3",
    },
}

# Parsers for parameter values, keyed by the type of the parameter's default.
_PARSERS = {
    type(None): str,
    int: int,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    TriggerConfig: TriggerConfig,
}


def _build(given: Namespace) -> None:
    """Build a warehouse from the full history of its sources."""
    warehouse = _open_warehouse(given)
    build(warehouse, _source(given), given.reset, given.as_of)
    target_summary(warehouse).show(truncate=False)


def _migrate_history(given: Namespace) -> None:
    """Migrate and repair the legacy system's customer history. Run this before the first build."""
    warehouse = _open_warehouse(given)
    legacy_df = conform_to_schema(
        warehouse.spark.read.parquet(given.history), SNAPSHOT.schema
    )
    print(
        f"versions: {adopt_legacy_history(warehouse, legacy_df, _source(given).table('customer_extracts')).count()}"
    )


def _run_nightly(given: Namespace) -> None:
    """Run the nightly pipeline for a date and publish the results for dashboards."""
    warehouse = _open_warehouse(given)
    source = _source(given)
    drop_folder = (
        DropFolder(warehouse.spark, given.drop_folder) if given.drop_folder else None
    )
    for result in run_night(
        warehouse,
        source,
        given.date,
        drop_folder,
        evolution=_parse_schema_evolution(given),
    ):
        print(f"{result.step}: {result.status} ({result.detail})")


def _repair(given: Namespace) -> None:
    """Apply late-arriving sales lines to the daily and weekly fact tables."""
    warehouse = _open_warehouse(given)
    weeks = repair_facts(
        warehouse, _load_history(warehouse, _source(given)), given.loaded_since
    )
    publish_dashboard(warehouse)
    print(f"weeks rebuilt: {len(weeks)}")


def _backfill(given: Namespace) -> None:
    """Rebuild a range of weeks in the daily and weekly fact tables."""
    warehouse = _open_warehouse(given)
    weeks = backfill(
        warehouse, _load_history(warehouse, _source(given)), given.first, given.last
    )
    publish_dashboard(warehouse)
    print(f"weeks rebuilt: {len(weeks)}")


def _refresh_dashboard(given: Namespace) -> None:
    """Rebuild and publish all dashboard tables, including the scorecard, streaks and current customers."""
    warehouse = _open_warehouse(given)
    print(*refresh_dashboard(warehouse, _source(given)), sep="\n")
    publish_views(warehouse)


def _publish(given: Namespace) -> None:
    """Point the catalog's views, such as analytics.weekly_sales_inventory, at the tables as they now stand."""
    print(*publish_views(_open_warehouse(given)), sep="\n")


def _copy(given: Namespace) -> None:
    """Copy source tables into the raw layer."""
    for name, result in replicate(
        _open_warehouse(given),
        _source(given),
        given.tables,
        _parse_schema_evolution(given),
    ).items():
        print(f"{name}: {result}")


def _watch_inventory(given: Namespace) -> None:
    """Maintain each item's latest stock level from the files in a drop folder."""
    warehouse = _open_warehouse(given)
    watch_drop_folder(
        warehouse, DropFolder(warehouse.spark, given.drop_folder), given.every
    )


def _sql(given: Namespace) -> None:
    """Query the stored tables."""
    warehouse = _open_warehouse(given)
    create_session_views(warehouse)
    _write_or_show(warehouse.spark.sql(given.statement), given.output)


def _compact(given: Namespace) -> None:
    """Compact the small files that streaming appends create in a table."""
    tables = {
        f"{table.spec.layer}.{table.spec.name}": table
        for table in _open_warehouse(given).tables()
    }
    if given.table not in tables:
        raise SystemExit(f"there is no {given.table}, only {sorted(tables)}")
    print(f"partitions rewritten: {len(compact(tables[given.table]))}")


def _list_superseded(given: Namespace) -> None:
    """List folders no longer referenced by any table. They are safe to delete while no job is running."""
    for table in _open_warehouse(given).tables():
        for folder in list_superseded_folders(table):
            print(folder)


def _list(given: Namespace) -> None:
    """List the jobs, checks, reports, models and streams that can be run by name."""
    for name, entry_point in discover_entry_points().items():
        print(f"{name}: {inspect.getdoc(entry_point).splitlines()[0]}")


def _run(given: Namespace) -> None:
    """Run a job, check, report, model or stream by name."""
    entry_point = discover_entry_points().get(given.name)
    if entry_point is None:
        raise SystemExit(
            f"there is no {given.name}; the `list` command shows what can be run"
        )
    params = inspect.signature(entry_point).parameters.values()
    parsers = {
        param.name: _PARSERS[type(param.default)]
        for param in params
        if type(param.default) in _PARSERS
    }
    raw_values = dict(pair.partition("=")[::2] for pair in given.parameters)
    if unknown := raw_values.keys() - parsers.keys():
        raise SystemExit(f"{given.name} takes {sorted(parsers)}, not {sorted(unknown)}")
    kwargs = {name: parsers[name](value) for name, value in raw_values.items()}
    _write_or_show(entry_point(build_session(), given.source, **kwargs), given.output)


def _open_warehouse(given: Namespace) -> Warehouse:
    return Warehouse(build_session(), given.warehouse)


def _source(given: Namespace) -> AnySource:
    if not given.source.startswith("jdbc:"):
        return Source(build_session(), given.source)
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return DatabaseSource(build_session(), Database(given.source, credentials))


def _load_history(warehouse: Warehouse, source: AnySource) -> RawTables:
    """Return the inputs for rebuilding past weeks: source sales and inventory, plus all loaded inventory files."""
    raw = IndexedSource(warehouse, source) if isinstance(source, Source) else source
    for name in LOAD_TIME_COLUMNS:
        # After a schema change, only the raw-layer copy has all of the table's rows in a consistent schema.
        if warehouse.raw_table(name).schema != schemas.SOURCE_SCHEMAS[name]:
            raw = raw.with_table(name, open_raw_layer(warehouse).table(name))
    if "inventory" not in source.table_names():
        raw = raw.with_table(
            "inventory", create_empty_df(warehouse.spark, schemas.INVENTORY)
        )
    return with_loaded_counts(raw, warehouse)


def _parse_schema_evolution(given: Namespace) -> Evolution | None:
    renamed = dict(pair.partition("=")[::2] for pair in given.renamed)
    return Evolution(renamed) if given.allow_schema_changes or renamed else None


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=False)


_COMMANDS: dict[str, tuple[Callable[[Namespace], None], str]] = {
    "build": (_build, "--source --warehouse --reset --as-of"),
    "adopt-history": (_migrate_history, "history --source --warehouse"),
    "night": (
        _run_nightly,
        "--source --warehouse --date --drop-folder --allow-schema-changes --renamed",
    ),
    "repair": (_repair, "--source --warehouse --loaded-since"),
    "backfill": (_backfill, "--source --warehouse --first --last"),
    "dashboard": (_refresh_dashboard, "--source --warehouse"),
    "publish": (_publish, "--warehouse"),
    "copy": (_copy, "--source --warehouse --tables --allow-schema-changes --renamed"),
    "watch-inventory": (_watch_inventory, "drop_folder --warehouse --every"),
    "sql": (_sql, "statement --warehouse --output"),
    "compact": (_compact, "table --warehouse"),
    "superseded": (_list_superseded, "--warehouse"),
    "list": (_list, ""),
    "run": (_run, "name parameters --source --output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (by default the process's arguments) and run the selected command."""
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    args.action(args)
