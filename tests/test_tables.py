from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pytest

from tablewright import KeyedTable, MergeRule, Warehouse
from tablewright.cluster import materialize
from tablewright.errors import ContractViolationError, KeyViolationError
from tablewright.tables import ByPeriod, Hashed, KeyBuckets, KeyRanges, Sizing, Ttl
from tests.support import assert_rows_equal, at, to_multiset, list_data_files, frame

KEY_VALUE_SCHEMA = "id bigint, v string"


def test_special_column_names_and_complex_types_round_trip(spark, warehouse):
    ddl = "`url token` string, `a.b` array<int>, m map<string,int>, d interval day to second"
    rows = [("k", [1, None], {"x": 1}, timedelta(1, 2, 3)), ("", None, None, None)]
    table = KeyedTable(warehouse, "t", ["url token"]).write(frame(spark, ddl, *rows))
    assert_rows_equal(table.upsert(frame(spark, ddl, *rows, *rows)).read(), *rows)


def test_table_requires_primary_key_in_schema(spark, warehouse):
    with pytest.raises(ValueError, match="needs a primary key"):
        KeyedTable(warehouse, "t", "")
    with pytest.raises(ValueError, match="must name columns"):
        KeyedTable(warehouse, "t", "other").write(frame(spark, KEY_VALUE_SCHEMA))


@pytest.mark.parametrize(
    "rows, message",
    [
        ([(1, "a"), (1, "a")], '2 row.* share the key {"id":1,"v":"a"}'),
        ([(1, None)], "null"),
    ],
)
def test_key_violation_raises_and_leaves_table_unchanged(
    spark, warehouse, rows, message
):
    table = KeyedTable(warehouse, "t", "id, v").write(
        frame(spark, KEY_VALUE_SCHEMA, (7, "a"), (7, "b"))
    )
    with pytest.raises(KeyViolationError, match=message):
        table.write(frame(spark, KEY_VALUE_SCHEMA, *rows))
    assert_rows_equal(table.read(), (7, "a"), (7, "b"))
    assert warehouse.names() == ["t"]


def test_null_keys_filtered_out_by_model_are_not_violations(spark, warehouse):
    model_df = frame(spark, KEY_VALUE_SCHEMA, (None, "a"), (1, "b")).join(
        frame(spark, "v string", ("b",)), "v"
    )
    assert_rows_equal(KeyedTable(warehouse, "t", "id").write(model_df).read(), ("b", 1))


def test_relation_can_switch_between_view_and_table(spark, warehouse):
    table = KeyedTable(warehouse, "t", "id")
    warehouse.create_view("t", "SELECT 1L AS id")
    table.write(table.read().selectExpr("id + 1 AS id"))
    assert warehouse.describe("t").kind == "table"
    assert_rows_equal(
        table.write(table.read().selectExpr("id * 5 AS id")).read(), (10,)
    )
    warehouse.create_view("t", "SELECT 'x' AS other")
    assert (warehouse.describe("t").kind, warehouse.names()) == ("view", ["t"])
    assert_rows_equal(warehouse.read("t"), ("x",))


def test_auxiliary_relation_names_are_reserved(warehouse):
    with pytest.raises(ValueError, match="reserved"):
        warehouse.create_view("orders__base", "SELECT 1 AS one")


def test_view_reflects_upserts_to_underlying_table(spark, warehouse):
    table = KeyedTable(warehouse, "t", "id").write(
        frame(spark, KEY_VALUE_SCHEMA, (1, "a"))
    )
    warehouse.create_view("shouted", "SELECT upper(v) AS v FROM {{ t }}")
    assert_rows_equal(warehouse.read("shouted"), ("A",))
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, (2, "b")))
    assert_rows_equal(warehouse.read("shouted"), ("A",), ("B",))


def test_externally_created_table_is_backed_up_when_replaced(spark, warehouse):
    frame(spark, KEY_VALUE_SCHEMA, (1, "theirs")).write.saveAsTable(
        warehouse.catalog.qualified("t")
    )
    warehouse.create_view("t", "SELECT 1 AS one")
    replacement_name, backup_name = warehouse.names()
    assert_rows_equal(warehouse.read(replacement_name), (1,))
    assert_rows_equal(warehouse.read(backup_name), (1, "theirs"))


@pytest.mark.parametrize(
    "model, fault",
    [
        (["id"], "v is missing"),
        (["v"], "id is missing"),
        (["id", "v", "1 AS w"], "w is extra"),
        (["int(id) AS id", "v"], "id is int, not bigint"),
    ],
)
def test_contract_reorders_columns_and_rejects_schema_mismatches(
    spark, warehouse, model, fault
):
    df = frame(spark, "v string, id bigint", (None, 1))
    table = KeyedTable(warehouse, "t", "id", contract=KEY_VALUE_SCHEMA).write(df)
    for write_method in (table.write, table.upsert):
        with pytest.raises(ContractViolationError, match=fault):
            write_method(df.selectExpr(*model))
    assert_rows_equal(table.read(), (1, None))


def test_range_partition_lower_bound_is_inclusive(spark, warehouse):
    df = frame(
        spark, KEY_VALUE_SCHEMA, (1, "z"), (2, "a"), (2, "m"), (3, "a"), (9, "a")
    )
    layout = KeyRanges("id, v", [(2, "m"), (9, "a")], bucketed=False)
    table = KeyedTable(warehouse, "t", "id, v", layout)
    stored_df = table.write(df).read(with_partition=True)
    assert_rows_equal(
        stored_df, (1, "z", 0), (2, "a", 0), (2, "m", 1), (3, "a", 1), (9, "a", 2)
    )
    assert sorted(path.split("/")[-2] for path in list_data_files(table)) == [
        f"partition_no={partition_no}" for partition_no in range(3)
    ]


@pytest.mark.parametrize(
    "ids",
    [
        [5],
        [1, 2, 3],
        range(-20, 33),
        [-(2**63), -1, 0, 2**63 - 1],
        [2**63 - 2, 2**63 - 1],
    ],
)
def test_uniform_ranges_are_exact_for_any_ids(spark, ids):
    df = frame(spark, "id bigint", *zip(ids))
    span = max(ids) - min(ids) + 1
    labelled_df = KeyRanges.uniform_over(df, "id", 16).label(df)
    assert_rows_equal(
        labelled_df, *((value, (value - min(ids)) * 16 // span) for value in ids)
    )


def test_balanced_ranges_partition_skewed_data_evenly(spark):
    df = spark.range(1000).selectExpr(
        "date_add(DATE '1960-01-01', int(id * id)) AS day"
    )
    partition_sizes_df = (
        KeyRanges.balanced_over(df, "day", 4).label(df).groupBy("partition_no").count()
    )
    assert dict(partition_sizes_df.collect()) == pytest.approx(
        dict.fromkeys(range(4), 250), abs=2
    )
    assert KeyRanges.balanced_over(df.filter("false"), "day", 4).boundaries == ()


@pytest.mark.parametrize(
    "make",
    [
        lambda: Hashed("id", 4, method="range"),
        lambda: Hashed("id", 0),
        lambda: KeyRanges("id", [2, 1]),
        lambda: KeyRanges.uniform("id", 4, 2, 1),
        lambda: ByPeriod("at", "hour"),
        lambda: Sizing(min_partitions=5, max_partitions=4),
    ],
)
def test_rejects_invalid_layouts(make):
    with pytest.raises(ValueError):
        make()


@pytest.mark.parametrize(
    "sizing, ranges", [(Sizing(), 2), (Sizing(target_mb=0.001, max_partitions=5), 5)]
)
def test_compaction_leaves_one_sorted_file_per_range(spark, warehouse, sizing, ranges):
    df = spark.range(3000).selectExpr("id", "string(id) AS v")
    fragmented = KeyedTable(warehouse, "t", "id", Hashed("v", 12)).write(df)
    assert len(list_data_files(fragmented)) == 24
    compacted = fragmented.compact(sizing)
    partition_ids = [
        row.partition_no
        for row in sorted(compacted.read(with_partition=True).collect())
    ]
    assert to_multiset(compacted.read()) == to_multiset(df)
    assert partition_ids == sorted(partition_ids) and set(partition_ids) == set(
        range(ranges)
    )
    assert max(Counter(partition_ids).values()) <= 2 * len(partition_ids) / ranges
    assert (len(list_data_files(compacted)), warehouse.names()) == (ranges, ["t"])


def test_bucket_count_grows_on_rewrite_but_not_on_upsert(spark, warehouse):
    table = KeyedTable(warehouse, "t", "id", sizing=Sizing(target_mb=0.02))
    table.write(spark.range(10).selectExpr("id", "md5(string(id)) AS v"))
    assert warehouse.describe("t").storage.buckets == 2
    for num_rows in (20_000, 10):
        table.upsert(spark.range(num_rows).selectExpr("id", "md5(string(id)) AS v"))
    assert warehouse.describe("t").storage.buckets == 2
    assert (
        len(list_data_files(table.rewrite()))
        == warehouse.describe("t").storage.buckets
        > 16
    )
    assert table.read().count() == 20_000


def test_initial_write_derives_bucket_count_from_partition_size(spark, warehouse):
    df = materialize(spark.range(20_000).selectExpr("id", "md5(string(id)) AS v"))
    unpartitioned = KeyedTable(
        warehouse, "whole", "id", sizing=Sizing(target_mb=0.02)
    ).write(df)
    partitioned = replace(unpartitioned, name="split", layout=Hashed("v", 8)).write(df)
    assert (
        32
        < len(list_data_files(unpartitioned))
        <= len(list_data_files(partitioned))
        <= len(list_data_files(unpartitioned)) + 8
    )
    assert (
        len(list_data_files(partitioned))
        == 8 * warehouse.describe("split").storage.buckets
    )


@pytest.mark.parametrize("layout", [KeyBuckets(), ByPeriod("at"), Hashed("id", 2)])
def test_expire_removes_rows_at_or_before_cutoff_and_is_idempotent(
    spark, warehouse, layout
):
    cutoff = at("2024-03-02 02:00")
    retained_rows = [
        (3, cutoff + timedelta(microseconds=1)),
        (4, at("2030-01-01")),
        (5, None),
    ]
    df = frame(
        spark,
        "id int, at timestamp_ntz",
        (1, at("2020-01-01")),
        (2, cutoff),
        *retained_rows,
    )
    table = KeyedTable(
        warehouse, "t", "id", layout, ttl=Ttl("at", timedelta(days=30))
    ).write(df)
    future_partition_files = {
        path for path in list_data_files(table) if "=2030" in path
    }

    files_after_expiry = list_data_files(table.expire(at("2024-04-01 02:00")))
    assert_rows_equal(table.read(), *retained_rows)
    assert (
        future_partition_files
        <= files_after_expiry
        == list_data_files(table.expire(at("2024-04-01 02:00")))
    )


def test_layout_change_takes_effect_on_next_upsert(spark, warehouse):
    df = frame(spark, "id int, day date", (1, date(2024, 1, 5)), (2, date(2024, 5, 5)))
    table = KeyedTable(warehouse, "t", "id", Hashed("id", 4)).write(df)
    quarterly_table = replace(
        table, layout=ByPeriod("day", "quarter", partition_column="quarter")
    )
    stored_df = quarterly_table.upsert(df.limit(1)).read(with_partition=True)
    assert_rows_equal(
        stored_df.drop("day"), (1, date(2024, 1, 1)), (2, date(2024, 4, 1))
    )


def test_path_with_special_characters_supports_only_unpartitioned_tables(
    spark, tmp_path
):
    warehouse = Warehouse.open(spark, "awkward_place", f"{tmp_path}/it's 100% odd")
    table = KeyedTable(warehouse, "t", "id")
    table.write(
        frame(spark, KEY_VALUE_SCHEMA, (1, "a"), (1, "b"), (9, "c")),
        MergeRule(order_by="v"),
    )
    with pytest.raises(ValueError, match="plainer path"):
        replace(table, layout=KeyRanges("id", [5])).rewrite()
    assert_rows_equal(
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, (9, "d"))).read(),
        (1, "b"),
        (9, "d"),
    )
