"""Maintain an SCD Type 2 history table across snapshot runs."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import OutOfOrderRunError, IncompatibleTargetError
from tablewright.operators.keys import refusals_raised
from tablewright.operators.snapshots import (
    SnapshotRule,
    changed_versions,
    initial_versions,
)
from tablewright.operators.upsert import MergeRule
from tablewright.plans.incremental import drop_staging, staged
from tablewright.sqltext import literal, validate_choice, quote
from tablewright.tables import KeyBuckets, KeyedTable, Versions


def as_history_table(table: KeyedTable, rule: SnapshotRule) -> KeyedTable:
    """Return the table with the history layout, unless it has a custom layout or a deferral.

    The layout buckets by the business key and keeps open versions in a separate partition. Runs
    then avoid shuffling existing rows, and only rewrite the files of closed versions when one of
    those versions changes.
    """
    if table.layout != KeyBuckets() or table.deferral:
        return table
    return replace(table, layout=_history_layout(rule))


def run_snapshot(
    table: KeyedTable,
    source_df: DataFrame,
    rule: SnapshotRule,
    run_at: datetime | None = None,
    *,
    staging: str = "view",
) -> KeyedTable:
    """Snapshot ``source_df`` into a history table keyed by the version id.

    The first run opens a version for every key. Later runs read the source once, compare it with
    the open versions only, and upsert the versions that they close or open. New source columns
    are added to the history. Rerunning with the same ``run_at`` is idempotent. If the rule has no
    ``updated_at`` column, a run that is older than a recorded change is rejected.

    Args:
        run_at: The run timestamp in UTC. Defaults to the current time.
        staging: How the changes are staged, as for an incremental model.
    """
    validate_choice(staging, ("view", "table"), "staging")
    if rule.columns.id not in table.key or rule.columns.valid_to in table.key:
        raise ValueError(f"a history is keyed by {rule.columns.id}, not by {table.key}")
    table = as_history_table(table, rule)
    run_at = run_at or datetime.now(timezone.utc)
    relation = table.warehouse.recover(table.name)
    drop_staging(table)
    if relation is None:
        return table.write(
            initial_versions(source_df, rule, run_at), MergeRule(), key_from=rule.key
        )
    if relation.kind != "table":
        raise IncompatibleTargetError(
            f"{table.name} is a view, and a history must be a table"
        )

    history_df, buckets = table.read(), None
    if relation.storage and relation.storage.bucket_by == rule.key:
        buckets = relation.storage.buckets
        if relation.storage.layout == _history_layout(rule).signature:
            history_df = table.read_partitions([Versions.OPEN])
    changes_df = changed_versions(history_df, source_df, rule, run_at, buckets)
    if not rule.updated_at:
        _raise_if_out_of_order(table, rule, run_at)
    prefer_open_rule = MergeRule(
        [F.expr(rule.is_open_sql)], on_schema_change="append_new_columns"
    )
    with refusals_raised(table.name), staged(table, changes_df, staging) as delta_df:
        return table.upsert(delta_df, prefer_open_rule)


def _history_layout(rule: SnapshotRule) -> Versions:
    return Versions(rule.is_open_sql, bucket_by=rule.key)


def _raise_if_out_of_order(
    table: KeyedTable, rule: SnapshotRule, run_at: datetime
) -> None:
    valid_from = quote(rule.columns.valid_from)
    valid_to = quote(rule.columns.valid_to)
    run_at_sql = literal(run_at)
    if (
        table.read()
        .filter(
            f"{valid_from} > {run_at_sql} OR {valid_to} > {run_at_sql} AND NOT {rule.is_open_sql}"
        )
        .count()
    ):
        raise OutOfOrderRunError(f"{table.name} already records changes after {run_at}")
