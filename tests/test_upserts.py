import random
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright import (
    KeyedTable,
    MergeRule,
    Warehouse,
    newer_wins,
    run_incremental,
    when_changed,
)
from tablewright.cluster import materialize
from tablewright.errors import (
    KeyViolationError,
    LossyCastError,
    SchemaChangeError,
    IncompatibleTargetError,
)
from tablewright.jobs.incremental import running_totals
from tablewright.operators.checks import AcceptedValues, NotNull
from tablewright.operators.upsert import upsert
from tablewright.plans.incremental import newer_than_stored, upsert_tested
from tablewright.tables import (
    ByCondition,
    ByPeriod,
    Deferral,
    Hashed,
    KeyBuckets,
    KeyRanges,
    SizedRanges,
    Sizing,
)
from tablewright.tables.catalog import StorageSpec
from tablewright.tables.publishing import STAGE
from tests import support
from tests.support import (
    assert_rows_equal,
    at,
    check_cases_concurrently,
    list_data_files,
    frame,
    work_done,
)

KEY_VALUE_SCHEMA = "id bigint, v string"
DATED_SCHEMA = "id int, day date, seq int"
STORAGE_OPTIONS = {
    "buckets": {},
    "deferred": {"deferral": Deferral()},
    "deferred_briefly": {"deferral": Deferral(2, 0)},
    "hashed": {"layout": Hashed("day", 3)},
    "hashed_deferred": {"layout": Hashed("day", 3), "deferral": Deferral()},
    "by_condition": {
        "layout": ByCondition("day IS NULL"),
        "deferral": Deferral(2, 100),
    },
    "key_ranges": {"layout": KeyRanges("id", [4, 8])},
    "months": {"layout": ByPeriod("day")},
    "unbucketed_days": {"layout": ByPeriod("day", "day", bucketed=False)},
    "sized_ranges": {"layout": SizedRanges()},
}

values = st.none() | st.integers(0, 3)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.dictionaries(st.integers(0, 5), values),
    st.lists(st.tuples(st.integers(0, 7), values)),
)
def test_upsert_matches_dict_update(spark, stored, changes):
    target_df = frame(spark, "id int, v int", *stored.items())
    updates_df = frame(
        spark,
        "id int, v int, seq int",
        *((*row, seq) for seq, row in enumerate(changes)),
    )
    merged_df = upsert(target_df, updates_df, "id", MergeRule(order_by="seq"))
    assert_rows_equal(merged_df, *(stored | dict(changes)).items())


def test_upsert_results_match_across_layouts(spark):
    check_cases_concurrently(
        lambda case: assert_upsert_matches_reference(spark, *case),
        product(STORAGE_OPTIONS, [False, True]),
    )


def assert_upsert_matches_reference(spark, storage, only_newer):
    rng, expected = random.Random(1), {}
    days = [None, date(2024, 1, 31), date(2024, 2, 1), date(1969, 7, 20)]
    sequence_numbers = rng.sample(range(100), 100)
    table = KeyedTable(Warehouse.scratch(spark), "t", "id", **STORAGE_OPTIONS[storage])
    for batch_size in (8, 5, 0, 9, 1):
        batch = [
            (rng.randrange(12), rng.choice(days), sequence_numbers.pop())
            for _ in range(batch_size)
        ]
        for row in sorted(batch, key=lambda row: row[2]):
            if not only_newer or row[2] > expected.get(row[0], (0, 0, -1))[2]:
                expected[row[0]] = row
        table.upsert(
            frame(spark, DATED_SCHEMA, *batch),
            (newer_wins if only_newer else MergeRule)("seq"),
        )
        assert_rows_equal(table.read(), *expected.values())


def test_upsert_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, warehouse
):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    table = KeyedTable(warehouse, "t", "id", ByPeriod("day", partition_column="month"))
    table.write(
        frame(spark, DATED_SCHEMA, (1, january, 0), (2, february, 0), (3, None, 0))
    )
    january_files = {path for path in list_data_files(table) if "=2024-01" in path}

    table.upsert(frame(spark, DATED_SCHEMA, (2, None, 1), (3, march, 1)))
    assert_rows_equal(table.read(), (1, january, 0), (2, None, 1), (3, march, 1))
    assert january_files and january_files < list_data_files(table)
    assert warehouse.sql("SHOW PARTITIONS {{t}}").count() == 3
    assert list_data_files(table) < list_data_files(
        table.upsert(frame(spark, DATED_SCHEMA, (4, february, 2)))
    )


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, warehouse):
    table = KeyedTable(warehouse, "t", "id", KeyRanges("id", [5]))
    table.write(frame(spark, KEY_VALUE_SCHEMA, (1, "a"), (9, "b")))
    other_partition_df = table.layout.label(frame(spark, KEY_VALUE_SCHEMA, (7, "c")))
    with pytest.raises(RuntimeError, match="changed between reads"):
        warehouse.publisher("t").replace_partitions(
            other_partition_df, warehouse.describe("t").storage, [0]
        )
    assert_rows_equal(table.read(), (1, "a"), (9, "b"))
    assert warehouse.names() == ["t"]


def test_deferred_upserts_preserve_base_files_until_rewrite(spark, warehouse):
    table = KeyedTable(warehouse, "t", "id", deferral=Deferral())
    table.write(frame(spark, KEY_VALUE_SCHEMA, (1, "a"), (2, "b")))
    base_filenames = {path.rpartition("/")[2] for path in list_data_files(table)}
    warehouse.create_view("v", "SELECT * FROM {{t}}")

    table.upsert(frame(spark, KEY_VALUE_SCHEMA, (2, None))).upsert(
        frame(spark, KEY_VALUE_SCHEMA, (3, "c"))
    )
    assert base_filenames < {path.rpartition("/")[2] for path in list_data_files(table)}
    assert_rows_equal(warehouse.read("v"), (1, "a"), (2, None), (3, "c"))

    table.rewrite()
    assert warehouse.names() == ["t", "v"]
    assert_rows_equal(warehouse.read("v"), (1, "a"), (2, None), (3, "c"))


def test_small_batches_have_bounded_write_amplification_and_file_count(
    spark, warehouse
):
    df = spark.range(20_000).selectExpr("id", "md5(string(id)) AS v")
    table = KeyedTable(warehouse, "t", "id", deferral=Deferral(max_batches=4)).write(df)
    with work_done(spark) as metrics:
        for batch_index in range(9):
            table.upsert(
                spark.range(batch_index, 1000, 100).selectExpr("id", "'new' AS v")
            )
            assert (
                len(list_data_files(table))
                <= 4 * warehouse.describe("t").storage.buckets
            )
    assert 90 <= metrics.written <= 3 * 90
    assert (table.read().count(), table.read().filter("v = 'new'").count()) == (
        20_000,
        90,
    )


def test_lookups_and_filters_use_latest_deferred_row_per_key(spark, warehouse):
    schema = "v string, id bigint, part int"
    layout = KeyBuckets(bucket_by="id")
    table = KeyedTable(warehouse, "t", ["id", "part"], layout, deferral=Deferral())
    table.write(
        frame(spark, schema, ("a", 1, 1), ("a", 1, 2), ("a", 2, 1), ("b", 3, 1))
    )
    table.upsert(frame(spark, schema, ("b", 1, 1), ("a", 3, 1), ("a", 4, 1)))
    table.upsert(frame(spark, schema, ("c", 1, 1), ("c", 3, 1)))

    by_id_df = table.lookup(frame(spark, "id bigint", (1,), (1,), (3,), (9,), (None,)))
    assert_rows_equal(
        by_id_df.select("v", "id", "part"), ("c", 1, 1), ("a", 1, 2), ("c", 3, 1)
    )
    by_value_df = table.lookup(frame(spark, "v string", ("a",)), "v")
    for df in (table.read_where("v = 'a'"), by_value_df):
        assert_rows_equal(df.select("id", "part"), (1, 2), (2, 1), (4, 1))


@pytest.mark.parametrize(
    "layout",
    [KeyBuckets(), KeyBuckets(bucket_by="ID"), Hashed("v", 3)],
    ids=["buckets", "other_case", "hashed"],
)
def test_monotonic_filter_returns_latest_row_per_key(spark, warehouse, layout):
    table = KeyedTable(warehouse, "t", "id", layout, deferral=Deferral())
    table.write(frame(spark, KEY_VALUE_SCHEMA, (1, "a"), (2, "a"), (3, "c"), (4, "c")))
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, (1, "b"), (2, "c"), (3, "d")))
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, (2, "e"), (5, "c")))
    assert_rows_equal(
        table.read_where("v >= 'c'", lasting=True),
        (2, "e"),
        (3, "d"),
        (4, "c"),
        (5, "c"),
    )


def test_deferred_rows_are_compacted_when_large_relative_to_base_table(
    spark, warehouse
):
    df = spark.range(500).selectExpr("id", "md5(string(id)) AS v")
    table = KeyedTable(warehouse, "t", "id", deferral=Deferral(max_batches=2)).write(df)
    was_deferred = [
        table.upsert(df).warehouse.describe("t").has_deferred_rows for _ in range(3)
    ]
    assert was_deferred == [True, False, True]


def test_empty_batch_leaves_data_files_unchanged(spark):
    def assert_files_unchanged(storage):
        df = frame(spark, DATED_SCHEMA, (1, None, 0), (9, date(2024, 1, 1), 0))
        table = KeyedTable(
            Warehouse.scratch(spark), "t", "id", **STORAGE_OPTIONS[storage]
        ).write(df)
        assert list_data_files(table) == list_data_files(
            table.upsert(df.filter("id < 0"))
        )
        assert table.warehouse.names() == ["t"]

    check_cases_concurrently(assert_files_unchanged, STORAGE_OPTIONS)


def test_large_source_or_new_column_does_not_rewrite_unaffected_partitions(
    spark, warehouse
):
    table = KeyedTable(warehouse, "t", "id", ByPeriod("day"), Sizing(target_mb=0.02))
    january_files = list_data_files(
        table.write(frame(spark, DATED_SCHEMA, (-1, date(2024, 1, 1), 0)))
    )
    storage = warehouse.describe("t").storage
    source_df = spark.range(50_000).selectExpr(
        "int(id)", "DATE '2024-02-01' AS day", "hash(id) AS seq"
    )
    updates_df = materialize(source_df).filter("id = 7").selectExpr("*", "'x' AS note")
    table.upsert(updates_df).upsert(
        updates_df, MergeRule(on_schema_change="append_new_columns")
    )
    assert (
        january_files < list_data_files(table)
        and warehouse.describe("t").storage == storage
    )
    assert_rows_equal(table.read().select("id", "note"), (-1, None), (7, "x"))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_upsert_rejects_lossy_casts(spark, ansi):
    cases = [
        ("10L", "10.9D", "11.0D"),
        ("10L", "'10.9'", "'+011'"),
        ("10", "5000000000L", "11L"),
        ("1.25BD", "1.255BD", "1.5BD"),
        (
            "DATE '2024-01-01'",
            "TIMESTAMP_NTZ '2024-01-02 03:00'",
            "TIMESTAMP_NTZ '2024-01-02'",
        ),
        ("array(1)", "array(1.5D)", "array(2D, NULL)"),
    ]

    def assert_requires_lossless_cast(case):
        stored_df, lossy_df, lossless_df = (
            spark.sql(f"SELECT 1 AS id, {value} AS v") for value in case
        )
        table = KeyedTable(Warehouse.scratch(spark), "t", "id").write(stored_df)
        with pytest.raises(LossyCastError, match="column v is"):
            table.upsert(lossy_df)
        assert_rows_equal(table.read(), *stored_df.collect())
        assert table.upsert(lossless_df).read().first() not in (
            stored_df.first(),
            (1, None),
        )

    with support.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check_cases_concurrently(assert_requires_lossless_cast, cases)


def test_replacing_table_drops_its_deferred_rows(spark, warehouse):
    df = frame(spark, KEY_VALUE_SCHEMA, (1, "a"))
    KeyedTable(warehouse, "t", "id", deferral=Deferral()).write(df).upsert(df)
    warehouse.create_view("t", "SELECT 1 AS one")
    assert warehouse.names() == ["t"]


@pytest.mark.parametrize("storage", ["buckets", "deferred", "key_ranges"])
@pytest.mark.parametrize("batch", [[(None, "x")], [(2, "x"), (2, None)]])
def test_batch_with_null_or_duplicate_key_leaves_table_unchanged(
    spark, warehouse, storage, batch
):
    table = KeyedTable(warehouse, "t", "id", **STORAGE_OPTIONS[storage])
    table.write(frame(spark, KEY_VALUE_SCHEMA, (1, "a")))
    with pytest.raises(KeyViolationError):
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, (1, "b"), *batch))
    assert_rows_equal(table.read(), (1, "a"))
    assert warehouse.names() == ["t"]


def test_upsert_rejects_mismatched_key_or_view_target(spark, warehouse):
    df = frame(spark, KEY_VALUE_SCHEMA, (1, "a"))
    KeyedTable(warehouse, "t", "id").write(df)
    warehouse.create_view("w", "SELECT * FROM {{t}}")
    for name, key in (("t", "v"), ("w", "id")):
        with pytest.raises(IncompatibleTargetError):
            KeyedTable(warehouse, name, key).upsert(df)


def test_merge_conditions_and_updates_can_reference_stored_and_incoming_rows(spark):
    target_df = frame(
        spark, "id int, v int, run int", (1, None, 0), (2, 5, 0), (3, 5, 0)
    )
    updates_df = frame(
        spark, "id int, v int, run int", (1, None, 1), (2, 6, 1), (4, 7, 1)
    )
    rule = when_changed("v", updates={"v": "stored.v + incoming.v"})
    assert_rows_equal(
        upsert(target_df, updates_df, "id", rule),
        (1, None, 0),
        (2, 11, 1),
        (3, 5, 0),
        (4, 7, 1),
    )


@pytest.mark.parametrize("storage", ["buckets", "deferred", "key_ranges"])
@pytest.mark.parametrize(
    "policy, columns, rows",
    [
        (
            "append_new_columns",
            "id bigint, n bigint, old string, new string",
            [(1, 1, "a", None), (2, None, "b", "x"), (9, 3, None, "y")],
        ),
        (
            "sync_all_columns",
            "id bigint, n bigint, new string",
            [(1, 1, None), (2, None, "x"), (9, 3, "y")],
        ),
    ],
)
def test_schema_evolution_preserves_existing_column_types(
    spark, warehouse, storage, policy, columns, rows
):
    table = KeyedTable(warehouse, "t", "id", **STORAGE_OPTIONS[storage])
    for row in ((1, 1, "a"), (2, 2, "b")):
        table.upsert(frame(spark, "id bigint, n bigint, old string", row))
    updates_df = frame(spark, "new string, N int, ID int", ("x", None, 2), ("y", 3, 9))
    stored_df = table.upsert(updates_df, MergeRule(on_schema_change=policy)).read()
    assert ", ".join(map(" ".join, stored_df.dtypes)) == columns
    assert_rows_equal(stored_df, *rows)


@pytest.mark.parametrize(
    "policy, offered, fault",
    [
        ("ignore", ["id"], "v is missing"),
        ("fail", ["*", "1 AS w"], "w is extra"),
        ("fail", ["int(id) AS id", "v"], "id is int, not bigint"),
        ("sync_all_columns", ["v"], "key column cannot be dropped: id"),
    ],
)
def test_disallowed_schema_changes_raise_descriptive_errors(
    spark, warehouse, policy, offered, fault
):
    table = KeyedTable(warehouse, "t", "id").write(
        frame(spark, KEY_VALUE_SCHEMA, (1, "a"))
    )
    updates_df = frame(spark, KEY_VALUE_SCHEMA, (1, "b")).selectExpr(*offered)
    with pytest.raises(SchemaChangeError, match=fault):
        run_incremental(
            table, updates_df, MergeRule(on_schema_change=policy), staging="table"
        )
    assert_rows_equal(table.read(), (1, "a"))
    assert [
        entry.name for entry in spark.catalog.listTables(warehouse.catalog.database)
    ] == ["t"]


def test_full_refresh_runs_on_first_load_on_request_or_when_target_is_view(
    spark, warehouse
):
    table = KeyedTable(warehouse, "t", "id")
    was_incremental = []

    def run_model(*ids, **options):
        def model(stored_df):
            was_incremental.append(stored_df is not None)
            return newer_than_stored(frame(spark, "id int", *zip(ids)), stored_df, "id")

        return sorted(
            row.id for row in run_incremental(table, model, **options).read().collect()
        )

    assert run_model(2) == [2]
    assert run_model(1, 3) == [2, 3]
    assert run_model(1, full_refresh=True) == [1]
    warehouse.create_view("t", "SELECT 9 AS id")
    assert run_model(4) == [4]
    assert was_incremental == [False, True, False, False]


@pytest.mark.parametrize(
    "staging, contract, frozen",
    [("view", None, False), ("table", None, True), ("view", KEY_VALUE_SCHEMA, True)],
)
def test_staging_materialization_and_stale_stage_cleanup(
    spark, warehouse, monkeypatch, staging, contract, frozen
):
    df = frame(spark, KEY_VALUE_SCHEMA, (1, "a"))
    input_files = []
    table = KeyedTable(warehouse, "t", "id", contract=contract).write(df)
    if frozen:
        warehouse.catalog.create_view(f"t{STAGE}", "SELECT 'stale' AS leftover")
    else:
        warehouse.catalog.create_table(f"t{STAGE}", df, StorageSpec())
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda _, staged_df, rule: input_files.extend(staged_df.inputFiles()),
    )
    run_incremental(table, df, staging=staging)
    assert any(STAGE in path for path in input_files) == frozen
    assert [
        entry.name for entry in spark.catalog.listTables(warehouse.catalog.database)
    ] == ["t"]


def test_timestamp_high_water_mark_is_exact_in_non_default_session_timezone(spark):
    df = spark.range(3).selectExpr(
        "id", "timestamp_micros(1700000000000000 + id) AS at"
    )
    with support.settings(spark, support.NON_DEFAULT_SESSION_CONF):
        assert_rows_equal(
            newer_than_stored(df, df.filter("id < 2"), "at").select("id"), (2,)
        )


def test_rejects_unknown_staging_mode_and_schema_change_policy(spark, warehouse):
    with pytest.raises(ValueError, match="staging"):
        run_incremental(
            KeyedTable(warehouse, "t", "id"),
            frame(spark, KEY_VALUE_SCHEMA),
            staging="cache",
        )
    with pytest.raises(ValueError, match="on_schema_change"):
        MergeRule(on_schema_change="merge")


def test_running_totals_are_idempotent(spark, warehouse):
    schema = "user_id bigint, status string, loaded_at timestamp_ntz, row_seq bigint"
    first_df = frame(spark, schema, (1, "returned", at("2024-01-01"), 1))
    second_df = frame(spark, schema, *[(1, None, at("2024-02-01"), 2)] * 2)
    table = KeyedTable(warehouse, "t", "user_id")
    for batch_df in (first_df, first_df, second_df, second_df):
        run_incremental(
            table,
            lambda stored_df, batch_df=batch_df: running_totals(batch_df, stored_df),
        )
    assert_rows_equal(table.read(), (1, 2, 1, 2, at("2024-02-01")))


def test_invalid_rows_are_quarantined_without_duplicates(spark, warehouse):
    table = KeyedTable(warehouse, "t", "id")
    quarantine = KeyedTable(warehouse, "bad", "seq")
    batch_df = frame(
        spark,
        f"{KEY_VALUE_SCHEMA}, seq int",
        (1, "a", 1),
        (1, "z", 2),
        *[(None, "z", 3)] * 2,
    )
    for _ in range(2):
        upsert_tested(
            table, quarantine, batch_df, [NotNull("id"), AcceptedValues("v", ["a"])]
        )
    assert_rows_equal(table.read(), (1, "a", 1))
    assert_rows_equal(
        quarantine.read(),
        (1, "z", 2, ["accepted_values:v"]),
        (None, "z", 3, ["not_null:id", "accepted_values:v"]),
    )
