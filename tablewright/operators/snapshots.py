"""SCD Type 2 snapshots: change detection between a source and its history table.

Each version holds a source row and its validity period, from ``valid_from`` (inclusive) to
``valid_to`` (exclusive). A version is open until it is given an end time. Its id is a hash of its
key and start time, so writing a version is idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

from tablewright.errors import IncompatibleTargetError
from tablewright.functions.times import EPOCH
from tablewright.operators.keys import enforce_primary_key
from tablewright.operators.schemas import cast_shared_columns, comparable_sql
from tablewright.operators.skew import lookup_join
from tablewright.sqltext import (
    Names,
    literal,
    names,
    validate_choice,
    quote,
    quote_columns,
)

ALL_COLUMNS = "all"
CHANGE_TYPE = "change_type"
# SQL literals for the deleted flag, which is stored as a string.
DELETED, NOT_DELETED = "'True'", "'False'"


@dataclass(frozen=True)
class HistoryColumns:
    """Names of the SCD metadata columns that a history table adds to the source columns."""

    id: str = "scd_id"
    updated_at: str = "scd_updated_at"
    valid_from: str = "scd_valid_from"
    valid_to: str = "scd_valid_to"
    is_deleted: str = "scd_is_deleted"

    @property
    def required(self) -> tuple[str, ...]:
        return (self.id, self.updated_at, self.valid_from, self.valid_to)

    @property
    def all(self) -> tuple[str, ...]:
        return (*self.required, self.is_deleted)


@dataclass(frozen=True)
class SnapshotRule:
    """Configuration for how a snapshot detects and records changes.

    Attributes:
        key: The business key columns that identify an entity in the source.
        strategy: ``timestamp`` detects a change when ``updated_at`` is later than the start of the
            row's open version. ``check`` detects a change when any of ``check_cols`` differs.
        updated_at: The column that provides each version's start time. The ``check`` strategy falls
            back to the run timestamp if it is unset or null.
        check_cols: Column names to compare, or ``"all"``. If one is missing from the history table,
            every row counts as changed.
        hard_deletes: How to handle a key deleted from the source: leave its version open
            (``ignore``), close it (``invalidate``), or close it and add a tombstone
            (``new_record``).
        valid_to_current: A sentinel end time for open versions, used instead of null. Versions with
            either value count as open.
    """

    key: Names
    strategy: str = "check"
    updated_at: str | None = None
    check_cols: Names = ALL_COLUMNS
    hard_deletes: str = "ignore"
    valid_to_current: datetime | None = None
    columns: HistoryColumns = HistoryColumns()

    def __post_init__(self) -> None:
        object.__setattr__(self, "key", names(self.key))
        validate_choice(self.strategy, ("timestamp", "check"), "strategy")
        validate_choice(
            self.hard_deletes, ("ignore", "invalidate", "new_record"), "hard_deletes"
        )
        if not self.key or not names(self.check_cols):
            raise ValueError("neither key nor check_cols may be empty")
        if self.strategy == "timestamp" and not self.updated_at:
            raise ValueError("the timestamp strategy needs updated_at")
        if len(set(self.columns.all)) < len(self.columns.all):
            raise ValueError(
                f"the history columns need different names: {self.columns}"
            )

    @property
    def is_open_sql(self) -> str:
        """SQL predicate that matches open versions."""
        valid_to = quote(self.columns.valid_to)
        sentinel_clause = (
            f" OR {valid_to} = {literal(self.valid_to_current)}"
            if self.valid_to_current
            else ""
        )
        return f"({valid_to} IS NULL{sentinel_clause})"

    def compared_columns(self, source_schema: StructType) -> list[str]:
        """Return the non-key source columns that the ``check`` strategy compares."""
        selected_cols = (
            source_schema.names
            if self.check_cols == ALL_COLUMNS
            else names(self.check_cols)
        )
        missing_cols = [
            name for name in selected_cols if name not in source_schema.names
        ]
        if missing_cols:
            raise ValueError(
                f"check_cols names columns that the source lacks: {missing_cols}"
            )
        return [name for name in selected_cols if name not in self.key]

    def start_sql(
        self, source_schema: StructType, run_at: datetime | None, prefix: str = ""
    ) -> str:
        """Return the SQL expression for a source row's ``valid_from`` timestamp."""
        if not self.updated_at:
            return literal(run_at)
        updated_at_sql = _to_utc_sql(
            prefix + quote(self.updated_at), source_schema[self.updated_at].dataType
        )
        use_fallback = self.strategy == "check" and run_at
        return (
            f"coalesce({updated_at_sql}, {literal(run_at)})"
            if use_fallback
            else updated_at_sql
        )

    def id_sql(
        self, source_schema: StructType, valid_from: str, prefix: str = ""
    ) -> str:
        """Return the SQL expression for the id of a new version starting at ``valid_from``."""
        key_exprs = [
            _to_string_sql(prefix + quote(name), source_schema[name].dataType)
            for name in self.key
        ]
        return version_id_sql(key_exprs, valid_from)

    def version_sql(
        self, source_schema: StructType, valid_from: str, prefix: str = ""
    ) -> dict[str, str]:
        """Return a SQL expression for each column of a new version starting at ``valid_from``."""
        conflicting_cols = [
            name for name in source_schema.names if name in self.columns.all
        ]
        if conflicting_cols:
            raise ValueError(
                f"the source has columns named like history columns: {conflicting_cols}"
            )
        source_exprs = {name: prefix + quote(name) for name in source_schema.names}
        deleted_flag = (
            {self.columns.is_deleted: NOT_DELETED}
            if self.hard_deletes == "new_record"
            else {}
        )
        version_id = {self.columns.id: self.id_sql(source_schema, valid_from, prefix)}
        return version_id | source_exprs | self.period_sql(valid_from) | deleted_flag

    def period_sql(self, valid_from: str) -> dict[str, str]:
        """Return SQL for the timestamp columns of an open version starting at ``valid_from``."""
        return {
            self.columns.updated_at: valid_from,
            self.columns.valid_from: valid_from,
            self.columns.valid_to: f"CAST({literal(self.valid_to_current)} AS TIMESTAMP_NTZ)",
        }


def version_id_sql(key_exprs: list[str], valid_from: str) -> str:
    """Return SQL for the MD5 hash of the key values and ISO 8601 start time, joined by ``|``.

    Nulls are hashed as empty strings.
    """
    parts = [*key_exprs, _to_string_sql(valid_from, TimestampNTZType())]
    return (
        "md5(concat_ws('|', "
        + ", ".join(f"coalesce({part}, '')" for part in parts)
        + "))"
    )


def initial_versions(
    source_df: DataFrame, rule: SnapshotRule, run_at: datetime
) -> DataFrame:
    """Build the initial history, with one open version per source row."""
    version_exprs = rule.version_sql(
        source_df.schema, rule.start_sql(source_df.schema, run_at)
    )
    return source_df.selectExpr(*alias_expressions(version_exprs))


def changed_versions(
    history_df: DataFrame,
    source_df: DataFrame,
    rule: SnapshotRule,
    run_at: datetime,
    buckets: int | None = None,
) -> DataFrame:
    """Return the versions that a run closes or opens, to be upserted into the history by id.

    If a closed and an open row share an id, the open row must take precedence. If the history is
    stored in ``buckets`` buckets by the source key, only the source is shuffled.
    """
    comparison = _SnapshotComparison(history_df, source_df, rule, run_at, buckets)
    valid_to_col = rule.columns.valid_to
    return comparison.emit(
        ("_opens", comparison.opened),
        ("_outdated", comparison.stored | {valid_to_col: comparison.replaced_at}),
        ("_deleted", comparison.stored | {valid_to_col: literal(run_at)}),
        ("_buried", comparison.tombstone),
    )


def list_changes(
    history_df: DataFrame, source_df: DataFrame, rule: SnapshotRule, run_at: datetime
) -> DataFrame:
    """Return the changes a run would make, as history rows with a ``change_type`` column.

    An ``insert`` is a new version. An ``update`` or ``delete`` has the id of the version to close
    and the closing time in all SCD timestamp columns. An update holds the new source values.
    """
    comparison = _SnapshotComparison(history_df, source_df, rule, run_at)
    columns = rule.columns
    closed_id = {columns.id: comparison.stored[columns.id]}
    delete_exprs = {name: comparison.stored[name] for name in rule.key} | closed_id
    delete_exprs |= dict.fromkeys(rule.period_sql(literal(run_at)), literal(run_at))
    update_exprs = (
        comparison.opened | closed_id | {columns.valid_to: comparison.replaced_at}
    )
    changes_df = comparison.emit(
        ("_opens", {CHANGE_TYPE: "'insert'"} | comparison.opened),
        ("_outdated", {CHANGE_TYPE: "'update'"} | update_exprs),
        ("_deleted", {CHANGE_TYPE: "'delete'"} | delete_exprs),
        ("_buried", {CHANGE_TYPE: "'insert'"} | comparison.tombstone),
        leading=(CHANGE_TYPE,),
    )
    # Deduplicate, since multiple outdated versions of one key each produce the same insert.
    return changes_df.dropDuplicates([CHANGE_TYPE, columns.id])


def alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{expr} AS {quote(name)}" for name, expr in expressions.items()]


class _SnapshotComparison:
    """Matches open versions to source rows in a single join and classifies each pair.

    A pair is flagged ``_outdated`` or ``_deleted`` if its version must be closed, ``_opens`` if its
    source row starts a new version, and ``_buried`` if it needs a tombstone.

    Attributes:
        stored: SQL expressions over a joined pair for each column of the existing open version.
        opened: Column expressions for the new version built from the source row.
        tombstone: Column expressions for the tombstone that would follow the open version.
    """

    def __init__(
        self,
        history_df: DataFrame,
        source_df: DataFrame,
        rule: SnapshotRule,
        run_at: datetime,
        buckets: int | None = None,
    ):
        columns = rule.columns
        use_tombstones = rule.hard_deletes == "new_record"
        required_cols = (
            *rule.key,
            *(columns.all if use_tombstones else columns.required),
        )
        missing_cols = [
            name for name in required_cols if name not in history_df.columns
        ]
        if missing_cols:
            raise IncompatibleTargetError(
                f"the stored history lacks the columns {', '.join(missing_cols)}"
            )

        source_df = cast_shared_columns(source_df, history_df.schema)
        key_cols = quote_columns(rule.key)
        source_df = enforce_primary_key(
            source_df.repartition(buckets, *key_cols) if buckets else source_df,
            rule.key,
        )
        valid_from = rule.start_sql(source_df.schema, run_at, "incoming.")
        self.columns = names(history_df.columns + source_df.columns)
        self.stored = {name: f"stored.{quote(name)}" for name in history_df.columns}
        self.opened = rule.version_sql(source_df.schema, valid_from, "incoming.")
        self.opened[columns.is_deleted] = NOT_DELETED
        self.replaced_at = f"coalesce({valid_from}, {literal(run_at)})"
        self.tombstone = self.stored | rule.period_sql(literal(run_at))
        self.tombstone[columns.id] = version_id_sql(
            [self.stored[columns.id]], literal(run_at)
        )
        self.tombstone[columns.is_deleted] = DELETED

        is_tombstone = f"{self.stored.get(columns.is_deleted, 'NULL')} <=> {DELETED}"
        has_changed = self._differs_sql(source_df.schema, rule, valid_from)
        is_outdated = f"stored IS NOT NULL AND incoming IS NOT NULL AND ({has_changed} OR {is_tombstone})"
        is_deleted = f"{rule.hard_deletes != 'ignore'} AND incoming IS NULL AND NOT {is_tombstone}"
        current_df = history_df.filter(rule.is_open_sql).selectExpr(
            *key_cols, "struct(*) AS stored"
        )
        incoming_df = source_df.selectExpr(*key_cols, "struct(*) AS incoming")
        join_keys = list(rule.key)
        joined_df = (
            current_df.join(incoming_df, join_keys, "full")
            if buckets
            else lookup_join(current_df, incoming_df, join_keys, "full")
        )
        self._pairs = joined_df.selectExpr(
            "stored",
            "incoming",
            f"stored IS NULL OR ({is_outdated}) AS _opens",
            f"{is_outdated} AS _outdated",
            f"{is_deleted} AS _deleted",
            f"{is_deleted} AND {use_tombstones} AS _buried",
        )

    def _differs_sql(
        self, source_schema: StructType, rule: SnapshotRule, valid_from: str
    ) -> str:
        if rule.strategy == "timestamp":
            return f"{valid_from} > {self.stored[rule.columns.valid_from]}"
        check_fields = [
            source_schema[name] for name in rule.compared_columns(source_schema)
        ]
        if any(field.name not in self.stored for field in check_fields):
            return "true"
        equality_conditions = [
            f"{comparable_sql(self.stored[field.name], field.dataType)} <=> "
            f"{comparable_sql(self.opened[field.name], field.dataType)}"
            for field in check_fields
        ]
        return f"NOT ({' AND '.join(equality_conditions) or 'true'})"

    def emit(
        self, *cases: tuple[str, dict[str, str]], leading: tuple[str, ...] = ()
    ) -> DataFrame:
        """Emit one row per matching case for each pair, with nulls in columns the case omits."""
        columns = (*leading, *self.columns)
        row_exprs = (
            f"IF({condition}, struct("
            f"{', '.join(alias_expressions({name: exprs.get(name, 'NULL') for name in columns}))}), NULL)"
            for condition, exprs in cases
        )
        changed_df = self._pairs.filter("_opens OR _deleted")
        exploded_df = changed_df.selectExpr(
            f"explode(array({', '.join(row_exprs)})) AS emitted"
        )
        return exploded_df.filter("emitted IS NOT NULL").select("emitted.*")


def _to_utc_sql(timestamp_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, TimestampType):
        return f"({literal(EPOCH)} + INTERVAL 1 MICROSECOND * unix_micros({timestamp_expr}))"
    return f"CAST({timestamp_expr} AS TIMESTAMP_NTZ)"


def _to_string_sql(expr: str, data_type: DataType) -> str:
    if not isinstance(data_type, (TimestampType, TimestampNTZType)):
        return f"CAST({expr} AS STRING)"
    # Format as 2024-01-02T03:04:05.000000Z. Avoid date_format, which uses the session time zone.
    iso_string = f"replace(CAST({_to_utc_sql(expr, data_type)} AS STRING), ' ', 'T')"
    with_decimal_point = f"substring_index(concat({iso_string}, '.'), '.', 2)"
    return f"concat(rpad({with_decimal_point}, 26, '0'), 'Z')"
