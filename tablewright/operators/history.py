"""Build SCD Type 2 history from change logs, audit it, and run point-in-time queries.

No step joins all versions of a key to each other or to that key's facts, and time-ordered windows
split hot keys into slices. This keeps the operators scalable even when a single key accounts for
most of the history.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.cluster import materialize
from tablewright.functions.times import MICROS_PER_UNIT, epoch_micros, interval_micros
from tablewright.operators.keys import latest_per_key, drop_null_keys
from tablewright.operators.ordered import (
    KeyOrder,
    following,
    greatest_before,
    last_non_null_before,
    previous,
)
from tablewright.operators.schemas import comparable_sql
from tablewright.operators.skew import lookup_join, row_hash
from tablewright.operators.snapshots import SnapshotRule, alias_expressions
from tablewright.sqltext import (
    Names,
    column_list_sql,
    literal,
    names,
    quote,
    quote_columns,
)

_OPEN_END_MICROS = 2**63 - 1
_BLOCK_LEVELS = "sequence(0, 62)"


def versions_from_changes(
    changes: DataFrame, rule: SnapshotRule, order_by: Names
) -> DataFrame:
    """Build the full version history from a change log, regardless of arrival order.

    Rows with a null key or ``updated_at`` are dropped, and ``order_by`` breaks ties between rows
    with the same key and timestamp. The ``timestamp`` strategy creates a version for every
    remaining row; ``check`` only for rows that differ from the previous one. Each version ends
    when the next one starts.
    """
    if not rule.updated_at:
        raise ValueError("a change log needs updated_at to put its rows in order")
    dedup_key = (*rule.key, rule.updated_at)
    valid_changes = drop_null_keys(changes, dedup_key)
    key_order = KeyOrder(rule.key, [rule.updated_at], like=valid_changes)
    deduped = latest_per_key(
        key_order.gathered(valid_changes), dedup_key, names(order_by)
    )
    if rule.strategy == "check":
        schema = valid_changes.drop(rule.updated_at, *names(order_by)).schema
        check_exprs = (
            comparable_sql(quote(c), schema[c].dataType)
            for c in rule.compared_columns(schema)
        )
        state_sql = f"struct({', '.join(check_exprs) or 0})"
        deduped = key_order.scan(deduped, _before=previous(state_sql)).filter(
            f"NOT _before <=> {state_sql}"
        )

    start_sql = rule.start_sql(changes.schema, None)
    version_exprs = rule.version_sql(changes.schema, start_sql)
    version_exprs[rule.columns.valid_to] = (
        f"coalesce(_next_start, {version_exprs[rule.columns.valid_to]})"
    )
    return key_order.scan(deduped, _next_start=following(start_sql)).selectExpr(
        *alias_expressions(version_exprs)
    )


def splice_changes(
    history: DataFrame, changes: DataFrame, rule: SnapshotRule, order_by: Names
) -> DataFrame:
    """Return the versions inserted or updated by merging possibly late-arriving ``changes``.

    ``history`` only needs the versions of the keys in ``changes``. Upsert the result by version
    ID. The history must come from :func:`versions_from_changes` with the ``timestamp`` strategy,
    because ``check`` discards rows that a late-arriving change could make relevant.
    """
    if rule.strategy != "timestamp":
        raise ValueError(
            "late changes can be fitted only into a history that keeps every change"
        )
    change_log = changes.unionByName(history.select(*quote_columns(changes.columns)))
    versions = versions_from_changes(change_log, rule, order_by)
    match_conditions = (
        " <=> ".join(
            comparable_sql(f"{alias}.{quote(field.name)}", field.dataType)
            for alias in ("a", "b")
        )
        for field in versions.schema
    )
    return versions.alias("a").join(
        history.alias("b"), F.expr(" AND ".join(match_conditions)), "anti"
    )


def time_in_state(
    history: DataFrame, rule: SnapshotRule, state_column: str
) -> DataFrame:
    """Return open and closed version counts and durations for each non-null state.

    The mean and maximum durations are in hours and cover closed versions only.
    """
    is_open = F.expr(rule.is_open_sql)
    columns = rule.columns
    duration = F.col(quote(columns.valid_to)) - F.col(quote(columns.valid_from))
    hours = F.when(~is_open, interval_micros(duration) / MICROS_PER_UNIT["hour"])
    return (
        drop_null_keys(history, [state_column])
        .groupBy(quote(state_column))
        .agg(
            F.count_if(is_open).alias("open_stays"),
            F.count_if(~is_open).alias("closed_stays"),
            F.avg(hours).alias("mean_hours"),
            F.max(hours).alias("max_hours"),
        )
    )


def versions_as_of(
    history: DataFrame, rule: SnapshotRule, timestamps: Iterable[datetime]
) -> DataFrame:
    """Return the version of each key valid at each timestamp, with the timestamp in ``as_of``.

    Intended for a small number of timestamps. Overlapping versions are resolved by latest start
    time, then by highest version ID.
    """
    start = quote(rule.columns.valid_from)
    end = quote(rule.columns.valid_to)
    timestamps = [literal(ts) for ts in sorted(set(timestamps))]
    if not timestamps:
        raise ValueError("give at least one time to read the history at")
    valid_versions = (
        history.filter(
            f"{start} <= {timestamps[-1]} AND ({end} IS NULL OR {end} > {timestamps[0]})"
        )
        .selectExpr(f"explode(array({', '.join(timestamps)})) AS as_of", "*")
        .filter(f"{start} <= as_of AND ({end} IS NULL OR {end} > as_of)")
    )
    return latest_per_key(
        valid_versions, ["as_of", *rule.key], [rule.columns.valid_from, rule.columns.id]
    )


def audit(history: DataFrame, rule: SnapshotRule) -> DataFrame:
    """Check the history's integrity and return one row per version and ``problem`` found.

    ``no_start`` means the start time is null, and ``inverted`` that the end precedes the start.
    ``several_open`` means the version is one of multiple open versions of its key, and ``overlap``
    that its validity interval overlaps another for the same key.
    """
    key = quote_columns(rule.key)
    version_id = quote(rule.columns.id)
    start = quote(rule.columns.valid_from)
    end = quote(rule.columns.valid_to)
    invalid_intervals = history.filter(
        f"{start} IS NULL OR {end} < {start}"
    ).selectExpr(
        version_id, *key, f"IF({start} IS NULL, 'no_start', 'inverted') AS problem"
    )

    open_versions = history.filter(rule.is_open_sql).select(version_id, *key)
    duplicate_keys = (
        open_versions.groupBy(*key).agg(F.expr("count(*) AS _open")).filter("_open > 1")
    )
    multiple_open = lookup_join(
        open_versions, duplicate_keys.select(*key), rule.key, "semi"
    )

    intervals = _validity_intervals(history, rule)
    windowed = KeyOrder(rule.key, ["_from", "_id"], like=intervals).scan(
        intervals, _reach=greatest_before("_to"), _next_from=following("_from")
    )
    overlapping = windowed.filter("_reach > _from OR _next_from < _to")
    return invalid_intervals.union(
        multiple_open.selectExpr(version_id, *key, "'several_open'")
    ).union(overlapping.selectExpr("_id", *key, "'overlap'"))


def point_in_time_join(
    facts: DataFrame, history: DataFrame, rule: SnapshotRule, at: str, take: Names
) -> DataFrame:
    """Enrich each fact with the ``take`` columns of the version valid at its ``at`` timestamp.

    Each fact is returned exactly once, with nulls if its key had no valid version. Overlapping
    versions are resolved by latest start time, then by highest version ID.

    Facts and version starts are unioned into one timeline per key, and the latest version is
    forward-filled onto each fact. If that version has expired, an earlier overlapping one may
    still be valid, so the timeline also includes the timestamps at which such versions resume.
    """
    key, take = quote_columns(rule.key), names(take)
    intervals = _validity_intervals(history, rule, take)
    start_events = intervals.selectExpr(
        *key, "_from AS _at", "0 AS _kind", "_id", "_version AS _started"
    )
    fact_events = facts.select(
        *key,
        epoch_micros(quote(at)).alias("_at"),
        F.expr("1 AS _kind"),
        F.expr(f"{row_hash(facts)} AS _tie"),
        F.expr("struct(*) AS _fact"),
    )
    timeline = start_events.unionByName(fact_events, allowMissingColumns=True)
    key_order = KeyOrder(rule.key, ["_at", "_kind", "_id", "_tie"], like=timeline)
    resume_events = _find_resumed_intervals(intervals, rule.key)
    if key_order.hot:
        resume_events = materialize(resume_events)
    timeline = timeline.unionByName(resume_events, allowMissingColumns=True)

    filled = key_order.scan(
        timeline,
        _newest=last_non_null_before("_started"),
        _older=last_non_null_before("_resumed"),
    )
    valid_version_sql = (
        "CASE WHEN _newest._to > _at THEN _newest WHEN _older._to > _at THEN _older END"
    )
    return filled.filter("_kind = 1").selectExpr(
        "_fact.*",
        *(
            f"({valid_version_sql}).taken.{name} AS {name}"
            for name in quote_columns(take)
        ),
    )


def _validity_intervals(
    history: DataFrame, rule: SnapshotRule, take: tuple[str, ...] = ()
) -> DataFrame:
    """Return the versions' non-empty validity intervals, with bounds in epoch microseconds."""
    columns = rule.columns
    start = quote(columns.valid_from)
    end = quote(columns.valid_to)
    versions = drop_null_keys(history, (*rule.key, columns.valid_from))
    intervals = versions.filter(f"{end} IS NULL OR {end} > {start}").select(
        *quote_columns(rule.key),
        F.col(quote(columns.id)).alias("_id"),
        epoch_micros(start).alias("_from"),
        F.coalesce(epoch_micros(end), F.lit(_OPEN_END_MICROS)).alias("_to"),
        F.expr(f"struct({column_list_sql(take)}) AS taken"),
    )
    return intervals.withColumn("_version", F.struct("_to", "taken")).drop("taken")


def _find_resumed_intervals(intervals: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Find interval ends that fall inside earlier intervals, and the version that resumes at each.

    Only an interval that ends after its successor can resume, so a history without overlaps has
    no candidates. As in a segment tree, each candidate is split into aligned power-of-two blocks,
    at most two per level, and each block keeps its latest interval. A timestamp falls in exactly
    one block per level, so an equi-join resolves it with work linear in the number of intervals.
    """
    windowed = KeyOrder(key, ["_from", "_id"], like=intervals).scan(
        intervals, _reach=greatest_before("_to"), _next_to=following("_to")
    )
    first = "shiftright(_from - 1, _level) + 1"
    last = "shiftright(_to, _level) - 1"
    edge_blocks = f"array(IF(({first}) & 1 = 1, {first}, NULL), IF(({last}) & 1 = 0, {last}, NULL))"
    version_columns = [*quote_columns(key), "_from", "_id", "_version"]
    blocks = (
        windowed.filter("_next_to < _to")
        .selectExpr(*version_columns, "_to", f"explode({_BLOCK_LEVELS}) AS _level")
        .filter(f"{first} <= {last}")
        .selectExpr(*version_columns, "_level", f"explode({edge_blocks}) AS _block")
        .filter("_block IS NOT NULL")
    )
    block_key = [*key, "_level", "_block"]
    latest_per_block = latest_per_key(blocks, block_key, ["_from", "_id"])

    end_times = windowed.filter("_reach > _to").selectExpr(
        *quote_columns(key), "_to AS _at"
    )
    probes = end_times.selectExpr(
        "*", f"explode({_BLOCK_LEVELS}) AS _level"
    ).selectExpr("*", "shiftright(_at, _level) AS _block")
    matches = lookup_join(
        probes, latest_per_block, block_key, "inner", may_broadcast=False
    )
    resumed = latest_per_key(
        matches.select(*version_columns, "_at"), [*key, "_at"], ["_from", "_id"]
    )
    return resumed.selectExpr(
        *quote_columns(key), "_at", "0 AS _kind", "_version AS _resumed"
    )
