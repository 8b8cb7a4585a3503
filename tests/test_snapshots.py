import hashlib
import random
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest

from tablewright import (
    HistoryColumns,
    KeyedTable,
    SnapshotRule,
    Warehouse,
    run_snapshot,
)
from tablewright.errors import (
    KeyViolationError,
    LossyCastError,
    OutOfOrderRunError,
    IncompatibleTargetError,
)
from tablewright.operators.history import versions_from_changes
from tablewright.operators.snapshots import initial_versions, list_changes
from tablewright.tables import ByPeriod, Deferral, Ttl
from tests.support import (
    assert_rows_equal,
    at,
    to_multiset,
    check_cases_concurrently,
    frame,
    settings,
)

KEY_VALUE_SCHEMA = "id int, v string"
JAN = at("2024-01-01")
FEB = at("2024-02-01")
MAR = at("2024-03-01")
RULE_BY_ID = SnapshotRule("id")


def compute_scd_id(*parts):
    *key, valid_from = parts
    timestamp_str = (
        f"{valid_from.isoformat(timespec='microseconds')}Z" if valid_from else ""
    )
    return hashlib.md5("|".join([*map(str, key), timestamp_str]).encode()).hexdigest()


def apply_reference_snapshot(history, source_rows, rule, run_at):
    """Apply one snapshot run in place to ``history``, a dict of versions keyed by SCD ID.

    Source rows are (id, part, v, updated_at) tuples.
    """
    open_valid_to_values = (None, rule.valid_to_current)
    open_versions = {
        scd_id: row
        for scd_id, row in history.items()
        if row["to"] in open_valid_to_values
    }
    current_by_key = {
        row["values"][:2]: (scd_id, row) for scd_id, row in open_versions.items()
    }

    def insert_version(scd_id, values, valid_from, is_deleted):
        history[scd_id] = {
            "values": values,
            "from": valid_from,
            "to": rule.valid_to_current,
        }
        history[scd_id]["deleted"] = is_deleted

    for values in source_rows:
        _, existing = current_by_key.pop(values[:2], (None, None))
        valid_from = values[3] if rule.updated_at else run_at
        if rule.strategy == "timestamp":
            changed = (
                existing
                and valid_from
                and existing["from"]
                and valid_from > existing["from"]
            )
        else:
            changed, valid_from = (
                existing and existing["values"][2] != values[2],
                valid_from or run_at,
            )
        if existing is None or changed or existing["deleted"]:
            if existing:
                existing["to"] = valid_from or run_at
            insert_version(
                compute_scd_id(*values[:2], valid_from), values, valid_from, False
            )
    for scd_id, existing in current_by_key.values():
        if rule.hard_deletes != "ignore" and not existing["deleted"]:
            existing["to"] = run_at
            if rule.hard_deletes == "new_record":
                insert_version(
                    compute_scd_id(scd_id, run_at), existing["values"], run_at, True
                )


def test_snapshots_match_reference_implementation(spark):
    strategies = [("timestamp", "u"), ("check", "u"), ("check", None)]
    delete_configs = [
        ("ignore", None),
        ("invalidate", at("9999-12-31")),
        ("new_record", at("2199-12-31")),
    ]
    rules = [
        SnapshotRule("id, part", *strategy, "v", *config)
        for strategy in strategies
        for config in delete_configs
    ]
    cases = [(rule, False) for rule in rules]
    cases += [(rule, True) for rule, _ in cases if rule.hard_deletes != "ignore"]
    check_cases_concurrently(
        lambda case: assert_snapshot_matches_reference(spark, *case), cases
    )


def assert_snapshot_matches_reference(spark, rule, use_custom_storage):
    storage_by_delete_mode = {
        "invalidate": {"layout": ByPeriod("scd_valid_to", "year")},
        "new_record": {"deferral": Deferral(2)},
    }
    storage_options = (
        storage_by_delete_mode[rule.hard_deletes] if use_custom_storage else {}
    )
    table = KeyedTable(Warehouse.scratch(spark), "h", "scd_id", **storage_options)
    expected, rng = {}, random.Random(2)
    timestamps = [
        None,
        *(at("2023-06-01") + timedelta(microseconds=n * 250) for n in range(4)),
    ]
    for month in range(1, 5):
        source_rows = [
            (row_id, part, rng.choice([None, "a", "a", "A"]), rng.choice(timestamps))
            for row_id in range(40)
            for part in ("", "x")
            if rng.random() < 0.6
        ]
        source_df = frame(
            spark,
            "id int, part string, v string, u timestamp_ntz",
            *source_rows,
            *source_rows[:5],
        )
        apply_reference_snapshot(expected, source_rows, rule, datetime(2024, month, 1))
        run_snapshot(table, source_df, rule, datetime(2024, month, 1))
    versions = [
        (
            scd_id,
            *row["values"],
            row["from"],
            row["from"],
            row["to"],
            str(row["deleted"]),
        )
        for scd_id, row in expected.items()
    ]
    versions = [
        row if rule.hard_deletes == "new_record" else row[:-1] for row in versions
    ]
    assert_rows_equal(table.read(), *versions)
    assert_rows_equal(
        run_snapshot(table, source_df, rule, datetime(2024, month, 1)).read(), *versions
    )


def test_new_check_column_adds_one_version_per_source_row(spark, warehouse):
    table = KeyedTable(warehouse, "h", "scd_id")
    run_snapshot(
        table, frame(spark, KEY_VALUE_SCHEMA, (1, "a"), (2, "b")), RULE_BY_ID, JAN
    )
    for run_at in (FEB, MAR):
        run_snapshot(
            table,
            frame(spark, f"{KEY_VALUE_SCHEMA}, w int", (1, "a", None)),
            RULE_BY_ID,
            run_at,
        )
    versions_df = table.read().select("id", "w", "scd_valid_from", "scd_valid_to")
    assert_rows_equal(
        versions_df, (1, None, JAN, FEB), (1, None, FEB, None), (2, None, JAN, None)
    )


def test_out_of_order_run_and_lossy_cast_leave_history_unchanged(spark, warehouse):
    table = KeyedTable(warehouse, "h", "scd_id")
    rule = replace(RULE_BY_ID, hard_deletes="invalidate")
    initial_df = frame(spark, "id int, n bigint", (1, 10), (2, 10))
    run_snapshot(table, initial_df, rule, JAN)
    rows_before = to_multiset(
        run_snapshot(table, initial_df.filter("id = 1"), rule, FEB).read()
    )
    with pytest.raises(OutOfOrderRunError):
        run_snapshot(table, initial_df, rule, JAN)
    with pytest.raises(LossyCastError, match="column n is bigint and cannot hold 10.9"):
        run_snapshot(table, frame(spark, "id int, n double", (1, 10.9)), rule, MAR)
    assert to_multiset(table.read()) == rows_before


def test_ttl_keeps_unexpired_versions_closed_in_same_run(spark, warehouse):
    table = KeyedTable(
        warehouse, "h", "scd_id", ttl=Ttl("scd_valid_to", timedelta(days=1))
    )
    rule = SnapshotRule("id", "timestamp", "u")
    for timestamps in ([JAN, JAN, JAN], [MAR, JAN, JAN], [MAR, FEB, MAR]):
        table = run_snapshot(
            table, frame(spark, "id int, u timestamp_ntz", *enumerate(timestamps)), rule
        )
    closed_df = table.expire(MAR).read().filter("scd_valid_to IS NOT NULL")
    assert_rows_equal(closed_df.select("id", "scd_valid_to"), (0, MAR), (2, MAR))


def test_dropped_source_column_keeps_values_in_older_versions(spark, warehouse):
    table = KeyedTable(warehouse, "h", "scd_id")
    run_snapshot(
        table, frame(spark, f"{KEY_VALUE_SCHEMA}, w int", (1, "a", 7)), RULE_BY_ID, JAN
    )
    run_snapshot(
        table,
        frame(spark, KEY_VALUE_SCHEMA, (1, "b")),
        RULE_BY_ID,
        FEB,
        staging="table",
    )
    assert_rows_equal(
        table.read().select("v", "w", "scd_valid_to"), ("a", 7, FEB), ("b", None, None)
    )
    assert warehouse.names() == ["h"]


def test_snapshot_continues_after_compaction(spark, warehouse):
    table = KeyedTable(warehouse, "h", "scd_id")
    columns = (
        run_snapshot(table, frame(spark, KEY_VALUE_SCHEMA, (1, "a")), RULE_BY_ID, JAN)
        .read()
        .columns
    )
    table.compact()
    history_df = run_snapshot(
        table, frame(spark, KEY_VALUE_SCHEMA, (1, "b")), RULE_BY_ID, FEB
    ).read()
    assert history_df.columns == columns
    assert_rows_equal(history_df.select("v", "scd_valid_to"), ("a", FEB), ("b", None))


def test_map_columns_compare_by_entries(spark):
    ddl = "id int, m map<string,int>"
    history_df = initial_versions(
        frame(spark, ddl, (1, {"a": 1, "b": 2}), (2, {})), RULE_BY_ID, JAN
    )
    source_df = frame(spark, ddl, (1, {"b": 2, "a": 1}), (2, None))
    changes_df = list_changes(history_df, source_df, RULE_BY_ID, FEB)
    assert_rows_equal(
        changes_df.select("change_type", "id"), ("insert", 2), ("update", 2)
    )


def test_list_changes_includes_tombstones(spark):
    rule = replace(RULE_BY_ID, hard_deletes="new_record")
    history_df = initial_versions(frame(spark, KEY_VALUE_SCHEMA, (1, "a")), rule, JAN)
    assert_rows_equal(
        list_changes(history_df, frame(spark, KEY_VALUE_SCHEMA), rule, FEB),
        ("delete", compute_scd_id(1, JAN), 1, None, FEB, FEB, FEB, None),
        (
            "insert",
            compute_scd_id(compute_scd_id(1, JAN), FEB),
            1,
            "a",
            FEB,
            FEB,
            None,
            "True",
        ),
    )


def test_timezone_aware_timestamps_are_stored_in_utc(spark):
    timestamp = datetime(2024, 3, 10, 2, 30)
    source_df = frame(
        spark, "id int, u timestamp", (1, timestamp.replace(tzinfo=timezone.utc))
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        history_df = initial_versions(
            source_df, SnapshotRule("id", "timestamp", "u"), JAN
        )
        assert_rows_equal(
            history_df.select("scd_id", "scd_valid_from"),
            (compute_scd_id(1, timestamp), timestamp),
        )


def test_snapshot_continues_from_backfilled_history(spark, warehouse):
    rule = SnapshotRule("id", updated_at="u", check_cols="v")
    change_log_df = frame(
        spark,
        f"{KEY_VALUE_SCHEMA}, u timestamp_ntz, seq int",
        (1, "b", FEB, 1),
        (1, "a", JAN, 2),
    )
    table = KeyedTable(warehouse, "h", "scd_id")
    table.write(versions_from_changes(change_log_df, rule, "seq").drop("u", "seq"))
    run_snapshot(
        table,
        frame(spark, f"{KEY_VALUE_SCHEMA}, u timestamp_ntz", (1, "c", MAR)),
        rule,
        MAR,
    )
    assert_rows_equal(
        table.read().select("v", "scd_valid_to"), ("a", FEB), ("b", MAR), ("c", None)
    )


@pytest.mark.parametrize("hard_deletes", ["ignore", "invalidate"])
@pytest.mark.parametrize("source", [[(1, "a"), (1, "A")], [(None, "a")]])
def test_rejects_source_with_conflicting_rows_or_null_keys(
    spark, warehouse, source, hard_deletes
):
    table = KeyedTable(warehouse, "h", "scd_id")
    rule = replace(RULE_BY_ID, hard_deletes=hard_deletes)
    with pytest.raises(KeyViolationError):
        run_snapshot(table, frame(spark, KEY_VALUE_SCHEMA, *source), rule, JAN)
    rows_before = to_multiset(
        run_snapshot(table, frame(spark, KEY_VALUE_SCHEMA, (1, "a")), rule, JAN).read()
    )
    with pytest.raises(KeyViolationError):
        run_snapshot(table, frame(spark, KEY_VALUE_SCHEMA, *source), rule, FEB)
    assert (to_multiset(table.read()), warehouse.names()) == (rows_before, ["h"])


def test_rejects_incompatible_snapshot_target(spark, warehouse):
    table = KeyedTable(warehouse, "h", "scd_id")
    source_df = frame(spark, KEY_VALUE_SCHEMA, (1, "a"))
    run_snapshot(table, source_df, RULE_BY_ID, JAN)
    with pytest.raises(IncompatibleTargetError, match="scd_is_deleted"):
        run_snapshot(
            table, source_df, replace(RULE_BY_ID, hard_deletes="new_record"), FEB
        )
    with pytest.raises(IncompatibleTargetError, match="ends_at"):
        run_snapshot(
            table,
            source_df,
            replace(RULE_BY_ID, columns=HistoryColumns(valid_to="ends_at")),
            FEB,
        )
    warehouse.create_view("w", "SELECT * FROM {{h}}")
    with pytest.raises(IncompatibleTargetError, match="view"):
        run_snapshot(replace(table, name="w"), source_df, RULE_BY_ID, FEB)


@pytest.mark.parametrize(
    "mistake",
    [
        {"key": []},
        {"strategy": "guess"},
        {"strategy": "timestamp"},
        {"check_cols": []},
        {"hard_deletes": "purge"},
        {"columns": HistoryColumns(valid_to="scd_id")},
    ],
)
def test_rejects_invalid_snapshot_rules(mistake):
    with pytest.raises(ValueError):
        replace(RULE_BY_ID, **mistake)
