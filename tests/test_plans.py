"""Test the physical plan properties that the library's scalability depends on."""

import re

import pytest

from tablewright import KeyedTable, SnapshotRule, newer_wins, run_snapshot
from tablewright.cluster import materialize
from tablewright.jobs import checks, history, incremental, tables
from tablewright.operators.checks import Relationship
from tablewright.plans.incremental import newer_than_stored
from tablewright.shop.live_marts import update_customers_mart, update_orders_mart
from tablewright.streaming import count_failures, keep_history
from tablewright.tables import Deferral, Hashed, KeyBuckets, KeyRanges, Sizing
from tablewright.tables.catalog import Catalog
from tests.support import at, list_data_files, get_physical_plan, settings, work_done


@pytest.fixture
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def rows(spark):
    return materialize(spark.range(1000).selectExpr("id", "id % 7 AS seq"))


@pytest.mark.parametrize(
    "storage, files",
    [
        ({}, 2),
        ({"deferral": Deferral()}, 6),
        ({"layout": KeyRanges("id", [500])}, 4),
        ({"layout": Hashed("id", 3)}, 6),
        ({"layout": Hashed("id", 3), "deferral": Deferral()}, 10),
    ],
    ids=["buckets", "deferring", "ranges", "hashed", "hashed_deferring"],
)
def test_upsert_shuffles_only_incoming_batch(
    warehouse, rows, no_broadcasts, storage, files
):
    table = KeyedTable(warehouse, "t", "id", **storage)
    table.write(rows)
    for seq_offset in (1, 2):
        with work_done(rows.sparkSession) as metrics:
            table.upsert(
                rows.filter("id % 50 = 0").selectExpr(
                    "id", f"seq + {seq_offset} AS seq"
                ),
                newer_wins("seq"),
            )
        # One shuffle deduplicates the batch by key, and another aligns it with the buckets.
        assert 2 * 20 <= metrics.shuffled < 3 * 20
    assert len(list_data_files(table)) == files


def test_rows_are_shuffled_once_when_unique_or_bucket_and_task_counts_match(
    warehouse, rows
):
    with work_done(rows.sparkSession) as metrics:
        KeyedTable(warehouse, "few_buckets", "id").write(rows)
        run_snapshot(
            KeyedTable(warehouse, "history", "scd_id"), rows, SnapshotRule("id")
        )
        KeyedTable(warehouse, "t", "id", sizing=Sizing(min_partitions=8)).write(
            rows
        ).upsert(rows)
    assert metrics.shuffled == pytest.approx(4 * 1000, abs=20)


def test_snapshot_shuffles_source_once_and_does_not_rewrite_closed_versions(
    spark, warehouse, rows, no_broadcasts
):
    history_table = KeyedTable(warehouse, "history", "scd_id")
    rule = SnapshotRule("id", hard_deletes="new_record")
    run_snapshot(
        history_table, rows.selectExpr("id", "-1L AS seq"), rule, at("2024-01-01")
    )
    run_snapshot(history_table, rows, rule, at("2024-02-01"))
    closed_version_files = {
        path for path in list_data_files(history_table) if "closed_by_write=1" in path
    }
    with work_done(spark) as metrics:
        run_snapshot(history_table, rows.filter("id >= 5"), rule, at("2024-03-01"))
    assert 995 < metrics.shuffled < 1030 and metrics.written == 1005
    assert closed_version_files and closed_version_files < list_data_files(
        history_table
    )


def test_small_micro_batch_does_not_shuffle_stored_history_or_ids(
    spark, warehouse, tmp_path, no_broadcasts
):
    loaded_at_expr = "TIMESTAMP_NTZ '2024-01-01' AS loaded_at"
    changes_df = spark.range(6005).selectExpr(
        "id % 2000 AS id", "id AS seq", loaded_at_expr
    )
    changes_df = changes_df.selectExpr(
        "*", "loaded_at + INTERVAL 1 SECOND * (seq * 7 % 6007) AS at"
    )
    stream_df = spark.readStream.schema(changes_df.schema).parquet(str(tmp_path))
    parent_df = KeyedTable(warehouse, "parents", "id").write(spark.range(5000)).read()
    history_table = KeyedTable(warehouse, "h", "scd_id")
    counts_table = KeyedTable(warehouse, "c", "loaded_at")
    sinks = [
        lambda: keep_history(
            stream_df, history_table, SnapshotRule("id", "timestamp", "at"), "seq"
        ),
        lambda: count_failures(
            stream_df,
            counts_table,
            {"orphans": Relationship("id", parent_df, "id")},
            "seq",
        ),
    ]
    for batch_filter, shuffle_limit in (("seq < 6000", 20_000), ("seq >= 6000", 200)):
        changes_df.filter(batch_filter).write.mode("append").parquet(str(tmp_path))
        for start_query in sinks:
            with work_done(spark) as metrics:
                query = start_query()
                query.awaitTermination()
                metrics.group = query.runId
            assert 0 < metrics.shuffled < shuffle_limit
    assert history_table.read().count() == counts_table.read().first().row_count == 6005


def test_live_mart_update_cost_scales_with_changed_rows(
    spark, warehouse, no_broadcasts
):
    def make_batch(row_count, day):
        """Build skewed inputs: customer 0 has a third of orders and order 0 a third of payments."""
        df = spark.range(row_count).selectExpr(
            "id", f"TIMESTAMP_NTZ '2024-01-0{day}' AS loaded_at", "id AS row_seq"
        )
        fk_expr = f"IF(id % 3 = 0, 0, id + {day})"
        return (
            df.selectExpr("*", "'a' AS first_name", "'b' AS last_name"),
            df.selectExpr(
                "*",
                f"{fk_expr} AS user_id",
                "date(loaded_at) AS order_date",
                "'placed' AS status",
            ),
            df.selectExpr(
                "*",
                f"{fk_expr} AS order_id",
                "'coupon' AS payment_method",
                f"{day}00L AS amount",
            ),
        )

    customers = KeyedTable(warehouse, "customers", "customer_id", deferral=Deferral())
    orders = KeyedTable(warehouse, "orders", "order_id", deferral=Deferral())
    for day, row_count in enumerate((9000, 3000, 5), start=1):
        with work_done(spark) as metrics:
            update_customers_mart(
                customers, *make_batch(row_count, day), at(f"2024-01-0{day}")
            )
            update_orders_mart(orders, *make_batch(row_count, day)[1:], day)
    assert metrics.shuffled < 600 and metrics.written < 100


def test_customers_mart_updates_use_small_plans_without_broadcasts(
    spark, odd_shop_dir, monkeypatch
):
    def capture_plan(catalog, name, df, storage):
        plans.append(get_physical_plan(df))
        create_table(catalog, name, df, storage)

    plans, create_table = [], Catalog.create_table
    monkeypatch.setattr(Catalog, "create_table", capture_plan)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        incremental.incremental_mart_customers(spark, odd_shop_dir)
    assert 0 < max(plan.count("FileScan") for plan in plans) <= 26
    assert not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("key", ["id", "id, part"])
def test_deferred_batches_are_merged_on_read_within_buckets(warehouse, rows, key):
    table = KeyedTable(
        warehouse, "t", key, KeyBuckets(bucket_by="id"), deferral=Deferral()
    )
    for seq_offset in range(3):
        batch_df = rows.selectExpr("id", "1 AS part", f"seq + {seq_offset} AS seq")
        with work_done(rows.sparkSession) as metrics:
            table.upsert(batch_df, newer_wins("seq"))
        assert metrics.shuffled < 2 * 1000 + 20
    plan = get_physical_plan(table.lookup(rows))
    assert plan.count("t__deferred[") == 1 and "Broadcast" not in plan
    plan = get_physical_plan(table.read_where("seq >= 8", lasting=True))
    assert "Exchange" not in plan and "Join" not in plan


def test_backfill_without_hot_keys_shuffles_and_sorts_once(spark, shop_dir):
    plan = get_physical_plan(history.history_status_durations(spark, shop_dir))
    assert (plan.count("hashpartitioning(id"), plan.count("Sort [")) == (1, 1)


def test_high_water_mark_filter_is_pushed_down(rows):
    assert "GreaterThan(id,9)" in get_physical_plan(
        newer_than_stored(rows, rows.filter("id < 10"), "id")
    )


def test_checks_and_views_use_predicate_pushdown_and_column_pruning(spark, shop_dir):
    assert "IsNull(amount)" in get_physical_plan(checks.check_not_null(spark, shop_dir))
    for job, column_count in ((checks.check_unique, 1), (tables.scan_relation, 3)):
        (read_schema,) = re.findall(
            r"ReadSchema: struct<(.*)>", get_physical_plan(job(spark, shop_dir))
        )
        assert len(read_schema.split(",")) == column_count
