"""SCD Type 2 history: one row per entity version, valid from `start_date` (inclusive) to `end_date` (exclusive).

Every step works on one row per entity and extract, so window partition size is bounded by the number
of extracts, regardless of duplicate keys in the source.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import named
from tallyhouse.functions.dates import date_literal
from tallyhouse.operators.frames import get_distinct_dates, union_by_name
from tallyhouse.operators.joins import join_lookup
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.sizing import count_input_rows, tasks_sized_for

IS_OPEN = "end_date IS NULL"


@dataclass(frozen=True)
class SCD2Config:
    """Key and change detection settings for an SCD2 history.

    `dated_by` is the extract date column. A change in any of the `attributes` creates a new version.
    Null and 0 compare as equal for attributes listed in `null_is_zero`.
    """

    key: str
    dated_by: str
    attributes: tuple[str, ...]
    null_is_zero: frozenset[str] = frozenset()

    @property
    def columns(self) -> list[str]:
        """The key and attribute columns copied from an extract into a version."""
        return [self.key, *self.attributes]

    @property
    def stored_state(self) -> str:
        """A SQL struct of all attributes as stored."""
        return f"struct({', '.join(self.attributes)})"

    @property
    def compared_state(self) -> str:
        """A SQL struct of all attributes, normalized for comparison."""
        return f"struct({', '.join(f'{self.comparable(name)} AS {name}' for name in self.attributes)})"

    def comparable(self, attribute: str, struct_col: str = "") -> str:
        """Return SQL that normalizes an attribute for comparison, optionally reading it from `struct_col`."""
        column = f"{struct_col}.{attribute}" if struct_col else attribute
        return f"coalesce({column}, 0)" if attribute in self.null_is_zero else column

    def plainly_equal(self, struct_col: str) -> str:
        """Return a SQL equality predicate between the row's attributes and `struct_col`.

        Not null-safe: the result is false if any attribute differs, otherwise null if any is null.
        """
        return " AND ".join(
            f"{self.comparable(name)} = {self.comparable(name, struct_col)}"
            for name in self.attributes
        )


def find_conflicts(extracts: DataFrame, config: SCD2Config) -> DataFrame:
    """Return the keys and extract dates that have conflicting rows.

    Rows are compared by a 64-bit hash to minimize shuffle size. The result is materialized because Spark
    cannot estimate how small it is, and an accurate size avoids shuffling the extracts in later joins.
    """
    hash_expr = f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in config.attributes)})"
    with tasks_sized_for(extracts.sparkSession, count_input_rows(extracts)):
        return materialize(
            extracts.selectExpr(
                config.key,
                f"{config.dated_by} AS conflict_date",
                f"{hash_expr} AS state",
            )
            .groupBy(config.key, "conflict_date")
            .agg(*named(conflicting="min(state) != max(state)"))
            .filter("conflicting")
        )


def deduplicate_extracts(
    extracts: DataFrame, config: SCD2Config, conflicts: DataFrame | None = None
) -> DataFrame:
    """Deduplicate to one row per extract and key.

    Keys whose rows differ are flagged as `conflicting` and get null attributes. Pass `conflicts` to reuse
    a precomputed result of `find_conflicts`.
    """
    conflicts = find_conflicts(extracts, config) if conflicts is None else conflicts
    flagged_df = join_lookup(
        extracts, conflicts, config.key, where=f"{config.dated_by} = conflict_date"
    )
    attribute_exprs = (
        f"IF(conflicting, NULL, {name}) AS {name}" for name in config.attributes
    )
    return flagged_df.selectExpr(
        config.key,
        config.dated_by,
        *attribute_exprs,
        "conflicting IS TRUE AS conflicting",
    ).distinct()


def get_conflicting_rows(
    extracts: DataFrame, conflicts: DataFrame, config: SCD2Config
) -> DataFrame:
    """Return the raw extract rows for the keys and dates reported by `find_conflicts`."""
    return join_lookup(
        extracts,
        conflicts,
        config.key,
        "left_semi",
        f"{config.dated_by} = conflict_date",
    )


def build_history(deduped_df: DataFrame, config: SCD2Config) -> DataFrame:
    """Build the history from deduplicated extracts in a single pass, equivalent to merging them in order."""
    return _build_versions(_to_observations(deduped_df, config), config)


def merge(
    open_versions: DataFrame,
    deduped_df: DataFrame,
    config: SCD2Config,
    close_missing_on: date | None = None,
) -> DataFrame:
    """Merge deduplicated extracts into the open versions.

    Returns the existing versions, closed where changed, plus the new ones. Conflicting keys are left
    unchanged. Keys missing from `deduped_df` stay open unless `close_missing_on` provides an end date.
    """
    existing_df = open_versions.selectExpr(
        *config.columns, "start_date", "false AS conflicting", "false AS delivered"
    )
    observations = union_by_name(existing_df, _to_observations(deduped_df, config))
    if close_missing_on is None:
        return _build_versions(observations, config)
    is_in_extract = (
        f"coalesce(lead(delivered) OVER ({_version_window(config)}), delivered)"
    )
    deleted_at_expr = (
        f"IF({is_in_extract}, NULL, {_midnight_expr(date_literal(close_missing_on))})"
    )
    return _build_versions(
        observations.selectExpr("*", f"{deleted_at_expr} AS vanished_at"),
        config,
        "vanished_at",
    )


def merge_legacy(
    history: DataFrame, deduped_df: DataFrame, config: SCD2Config
) -> DataFrame:
    """Merge one deduplicated extract into the full history using the legacy rules, including their bugs.

    An incoming row is inserted unless it matches any version, open or closed. Every version that differs
    from it is end-dated on the extract date, even if already closed. Nulls compare as neither equal nor
    different, except in `null_is_zero` attributes.
    """
    key_window = f"PARTITION BY {config.key}"
    incoming_expr = (
        f"IF(delivered, struct(start_date, {', '.join(config.attributes)}), NULL)"
    )
    matches_incoming = config.plainly_equal("incoming")
    return (
        union_by_name(
            history.selectExpr("*", "false AS delivered"),
            _to_observations(deduped_df, config).filter("NOT conflicting"),
        )
        .selectExpr(
            "*", f"first({incoming_expr}, true) OVER ({key_window}) AS incoming"
        )
        .selectExpr(
            "*", f"IF(incoming IS NULL OR delivered, NULL, {matches_incoming}) AS equal"
        )
        .selectExpr("*", f"bool_or(equal) OVER ({key_window}) AS known")
        .filter("NOT delivered OR known IS NOT TRUE")
        .selectExpr(
            *config.columns,
            "start_date",
            "IF(equal IS FALSE, incoming.start_date, end_date) AS end_date",
        )
    )


def build_legacy_history(deduped_df: DataFrame, config: SCD2Config) -> DataFrame:
    """Build the legacy history in a single pass, equivalent to running `merge_legacy` on each extract in order.

    A set of attribute values is inserted on its first occurrence, or on every occurrence if a null prevents
    it from matching itself. It is end-dated at the last subsequent occurrence of any differing values.
    """
    state_window = f"OVER (PARTITION BY {config.key}, state)"
    last_observation_expr = "IF(start_date = last_seen, struct(last_seen, state), NULL)"
    closes_version = f"other.last_seen > start_date AND ({config.plainly_equal('other.state')}) IS FALSE"
    end_date_expr = f"array_max(filter(states, other -> {closes_version}).last_seen)"
    return (
        _to_observations(deduped_df, config)
        .filter("NOT conflicting")
        .repartition(config.key)
        .selectExpr("*", f"{config.compared_state} AS state")
        .selectExpr(
            "*",
            f"min(start_date) {state_window} AS first_seen",
            f"max(start_date) {state_window} AS last_seen",
        )
        .selectExpr(
            "*",
            f"collect_list({last_observation_expr}) OVER (PARTITION BY {config.key}) AS states",
        )
        .filter(f"start_date = first_seen OR ({config.plainly_equal('state')}) IS NULL")
        .selectExpr(*config.columns, "start_date", f"{end_date_expr} AS end_date")
    )


def restore_reverted_versions(
    legacy_history: DataFrame, config: SCD2Config
) -> DataFrame:
    """Add the versions that legacy merges omitted when a key permanently reverted to earlier values.

    A revert inserts no row, but closes the key's other versions again after its latest start date. The
    reverted-to version is the one that was not closed again; it has no nulls, or it would have been reinserted.
    The restored version starts at the first run in the history after both its own end and the key's latest start.
    """
    run_timestamps = legacy_history.selectExpr(
        "explode(array(start_date, end_date)) AS run"
    ).filter("run IS NOT NULL")
    run_literals = ", ".join(
        f"TIMESTAMP_NTZ '{run_date}'"
        for run_date in get_distinct_dates(run_timestamps, "run")
    )
    if not run_literals:
        return legacy_history
    key_window = f"OVER (PARTITION BY {config.key})"
    next_run_expr = f"array_min(filter(array({run_literals}), run -> run > greatest(end_date, last_start)))"
    restored_versions = (
        legacy_history.selectExpr(
            "*",
            f"max(start_date) {key_window} AS last_start",
            f"max(end_date) {key_window} AS last_end",
        )
        .filter(
            f"last_end > last_start AND NOT end_date <=> last_end AND {config.plainly_equal('')}"
        )
        .selectExpr(*config.columns, f"{next_run_expr} AS start_date")
    )
    return union_by_name(legacy_history, restored_versions)


def get_attribute_changes(history: DataFrame, config: SCD2Config) -> DataFrame:
    """Return one row per attribute change between consecutive versions, with old and new values as strings."""
    change_exprs = ", ".join(
        f"CASE WHEN NOT {config.comparable(name, 'earlier')} <=> {config.comparable(name)} THEN named_struct("
        f"'column_name', '{name}', 'old_value', string(earlier.{name}), 'new_value', string({name})) END"
        for name in config.attributes
    )
    return (
        history.selectExpr(
            "*",
            f"lag({config.stored_state}) OVER ({_version_window(config)}) AS earlier",
        )
        .filter("earlier IS NOT NULL")
        .selectExpr(
            config.key,
            "CAST(start_date AS DATE) AS change_date",
            f"inline(array({change_exprs}))",
        )
        .filter("column_name IS NOT NULL")
    )


def audit_history(history: DataFrame, key: str) -> DataFrame:
    """Count the versions, open versions and overlapping version pairs per key.

    Overlaps are counted with a sweep line: each version overlaps all versions that are active when it starts.
    """
    has_duration = "end_date IS NULL OR end_date > start_date"
    events = history.selectExpr(
        key,
        "end_date IS NULL AS is_open",
        f"inline(array(named_struct('moment', start_date, 'starts', true, 'step', IF({has_duration}, 1, 0)),"
        " named_struct('moment', end_date, 'starts', false, 'step', IF(end_date > start_date, -1, 0))))",
    )
    running_window = f"PARTITION BY {key} ORDER BY moment, step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    return (
        events.selectExpr("*", f"sum(step) OVER ({running_window}) AS in_force")
        .filter("starts")
        .groupBy(key)
        .agg(
            *named(
                n_versions="count(*)",
                open_versions="count_if(is_open)",
                overlapping_pairs="sum(IF(step = 1, in_force - 1, 0))",
            )
        )
    )


def valid_on(date_column: str) -> str:
    """Return a SQL predicate matching versions that are valid at the start of the day in `date_column`."""
    return f"start_date <= {_midnight_expr(date_column)} AND (end_date IS NULL OR {_midnight_expr(date_column)} < end_date)"


def _midnight_expr(day: str) -> str:
    return f"CAST({day} AS TIMESTAMP_NTZ)"


def _version_window(config: SCD2Config) -> str:
    return f"PARTITION BY {config.key} ORDER BY start_date"


def _to_observations(deduped_df: DataFrame, config: SCD2Config) -> DataFrame:
    return deduped_df.selectExpr(
        *config.columns,
        f"{_midnight_expr(config.dated_by)} AS start_date",
        "conflicting",
        "true AS delivered",
    )


def _build_versions(
    observations: DataFrame, config: SCD2Config, final_end_expr: str = "NULL"
) -> DataFrame:
    """Create a version for each changed observation, ending at the next version's start or at `final_end_expr`."""
    window = f"{_version_window(config)}, delivered DESC"
    return (
        observations.filter("NOT conflicting")
        .selectExpr("*", f"{config.compared_state} AS state")
        .selectExpr("*", f"state <=> lag(state) OVER ({window}) AS unchanged")
        .filter("NOT unchanged")
        .selectExpr(
            *config.columns,
            "start_date",
            f"coalesce(lead(start_date) OVER ({window}), {final_end_expr}) AS end_date",
        )
    )
