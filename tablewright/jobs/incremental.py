"""Jobs that update tables incrementally with upserts. Most replay the shop's loads one per run."""

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.cluster import materialize
from tablewright.errors import SchemaChangeError
from tablewright.jobs.marts import CALENDAR_SIZING
from tablewright.jobs.tables import HASH_PARTITIONS
from tablewright.operators.checks import AcceptedValues, NotNull, Relationship
from tablewright.operators.keys import latest_per_key, drop_null_keys
from tablewright.operators.upsert import MergeRule, newer_wins
from tablewright.plans.incremental import (
    high_water_mark,
    newer_than_stored,
    run_incremental,
    upsert_tested,
)
from tablewright.plans.project import build
from tablewright.plans.replay import pending_loads, resume_steps
from tablewright.shop.data import (
    ARRIVAL_ORDER,
    PAYMENT_METHODS,
    SHARED_SHIPMENT_COLUMNS,
    ShopData,
)
from tablewright.shop.live_marts import update_customers_mart
from tablewright.shop.project import RAW_TABLES
from tablewright.shop.sql_projects import milestone_models
from tablewright.sources.loads import load_times
from tablewright.sqltext import literal
from tablewright.tables import ByLoad, ByPeriod, Deferral, Hashed, KeyedTable, Warehouse

LATEST_ARRIVAL_RULE = MergeRule(order_by=ARRIVAL_ORDER, transient="row_seq")
LOOKBACK_DAYS = 3
DAILY_BATCH_START_DATE = date(2024, 3, 1)
NUM_DAILY_BATCHES = 31
UPDATE_TIME_ARCHIVED_FROM = datetime(2024, 2, 1)

log = logging.getLogger(__name__)


def incremental_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the orders table once, then upsert rows loaded after its latest load timestamp."""
    orders = ShopData(spark, data_dir).log("raw_orders")
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "orders", "id")
    for loaded_at in pending_loads(table, orders):
        source_df = drop_null_keys(orders.until(loaded_at), table.key)
        model = partial(newer_than_stored, source_df, column="loaded_at")
        run_incremental(table, model, LATEST_ARRIVAL_RULE)
    return table.read()


def incremental_high_water_mark(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert only orders updated after the table's high-water mark, dropping late-arriving rows."""
    orders = ShopData(spark, data_dir).log("raw_orders")
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "orders", "id")
    for loaded_at in pending_loads(table, orders):
        source_df = drop_null_keys(orders.at(loaded_at), table.key)
        model = partial(newer_than_stored, source_df, column="updated_at")
        run_incremental(table, model, LATEST_ARRIVAL_RULE)
    return table.read()


def incremental_newer_wins(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each load so that late-arriving rows never overwrite a newer version of an order."""
    orders = ShopData(spark, data_dir).log("raw_orders")
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "orders", "id")
    for loaded_at in pending_loads(table, orders):
        source_df = drop_null_keys(orders.at(loaded_at), table.key)
        table.upsert(source_df, newer_wins(["updated_at", *ARRIVAL_ORDER]))
    return table.read().drop("row_seq")


def incremental_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the last load of payments into the earlier ones, recording each row's merge action."""
    columns = ("id", "created_at", "order_id", "payment_method", "amount")
    loads = ShopData(spark, data_dir).log("raw_payments", *columns)
    last_load = literal(load_times(loads)[-1])
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "payments", "id, created_at")
    payments = drop_null_keys(loads.rows, table.key)
    target = payments.filter(f"loaded_at < {last_load}").selectExpr(
        "*", "'kept' AS merge_action"
    )
    delta = payments.filter(f"loaded_at = {last_load}").selectExpr(
        "*", "'inserted' AS merge_action"
    )
    rule = MergeRule(
        ARRIVAL_ORDER, transient=ARRIVAL_ORDER, updates={"merge_action": "'replaced'"}
    )
    return table.write(target, rule).upsert(delta, rule).read()


def incremental_deferred(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each load of customers by writing only the changed rows."""
    customers = ShopData(spark, data_dir).log("raw_customers")
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "customers", "id", deferral=Deferral())
    for loaded_at in pending_loads(table, customers):
        table.upsert(
            drop_null_keys(customers.at(loaded_at), table.key), LATEST_ARRIVAL_RULE
        )
    return table.read()


def incremental_small_batches(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill older order changes, then upsert daily batches, writing only changed rows."""
    day_expr = f"datediff(date(updated_at), {literal(DAILY_BATCH_START_DATE)}) + 1"
    batch_expr = f"least(greatest({day_expr}, 0), {NUM_DAILY_BATCHES}) AS batch_no"
    changes = drop_null_keys(
        ShopData(spark, data_dir).table("raw_orders"), "id"
    ).selectExpr("*", batch_expr)
    # Sort the change log once so that each batch's scan can skip rows from other batches.
    changes = materialize(changes.sortWithinPartitions("batch_no"))
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "orders", "id", deferral=Deferral())
    for batch_no in resume_steps(
        table.warehouse, table.name, range(NUM_DAILY_BATCHES + 1)
    ):
        table.upsert(
            changes.filter(f"batch_no = {batch_no}"),
            MergeRule(ARRIVAL_ORDER, transient=ARRIVAL_ORDER),
        )
    return table.read()


def incremental_sql_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """After every load, build a project whose SQL model incrementally updates order milestones."""
    data = ShopData(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    for loaded_at in resume_steps(
        warehouse, "order_milestones", load_times(data.log("raw_orders"))
    ):
        build(warehouse, milestone_models(data.as_of(loaded_at)))
    return warehouse.read("order_timings")


def table_add_column(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Archive orders partitioned by load, adding a column without rewriting existing partitions."""
    columns = ("loaded_at", "id", "user_id", "order_date", "status")
    orders = ShopData(spark, data_dir).log("raw_orders")
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "order_archive", columns[:2], ByLoad("loaded_at"))
    rule = MergeRule(
        "row_seq", transient="row_seq", on_schema_change="append_new_columns"
    )
    for loaded_at in pending_loads(table, orders):
        new_columns = ["updated_at"] if loaded_at >= UPDATE_TIME_ARCHIVED_FROM else []
        table.upsert(
            drop_null_keys(orders.at(loaded_at), "id").select(
                *columns, *new_columns, "row_seq"
            ),
            rule,
        )
    archive = table.read()
    if "updated_at" in archive.columns:
        return archive
    return archive.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS updated_at")


def incremental_staging(
    spark: SparkSession,
    data_dir: str,
    staging: str = "view",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Maintain running totals of order changes per customer with a self-referencing model."""
    orders = ShopData(spark, data_dir).log("raw_orders", "user_id", "status")
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "customer_activity", "user_id")
    for loaded_at in pending_loads(table, orders):
        run_incremental(
            table, partial(running_totals, orders.at(loaded_at)), staging=staging
        )
    return table.read()


def running_totals(load: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Add a load's counts to the stored totals, omitting customers whose totals include it."""
    changes = drop_null_keys(load, "user_id").selectExpr(
        "user_id", "status <=> 'returned' AS is_return", *ARRIVAL_ORDER
    )
    load_totals = changes.distinct().groupBy("user_id")
    load_totals = load_totals.agg(
        F.expr("count(*) AS change_rows"),
        F.expr("count_if(is_return) AS returned_rows"),
        F.expr("1L AS loads_seen"),
        F.expr("max(loaded_at) AS last_loaded_at"),
    )
    if stored is None:
        return load_totals
    metrics = ("change_rows", "returned_rows", "loads_seen")
    return (
        load_totals.alias("added")
        .join(stored.alias("before"), "user_id", "left")
        .filter(
            "before.last_loaded_at IS NULL OR before.last_loaded_at < added.last_loaded_at"
        )
        .selectExpr(
            "user_id",
            *(
                f"added.{metric} + coalesce(before.{metric}, 0) AS {metric}"
                for metric in metrics
            ),
            "added.last_loaded_at",
        )
    )


def incremental_full_refresh(
    spark: SparkSession,
    data_dir: str,
    refresh_from: datetime = datetime(2024, 2, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert each account extract, with one full refresh that drops accounts deleted upstream."""
    columns = ("customer_id", "email", "tier", "city")
    extracts = ShopData(spark, data_dir).extracts("account_extracts", *columns)
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "accounts", "customer_id")
    extract_times = load_times(extracts)
    refresh_at = next((ts for ts in extract_times if ts >= refresh_from), None)
    for extracted_at in resume_steps(table.warehouse, table.name, extract_times):
        run_incremental(
            table, extracts.at(extracted_at), full_refresh=extracted_at == refresh_at
        )
    return table.read()


def incremental_hash_partitioned(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each stock extract into a table that is hash-partitioned by product."""
    key = ("product_id", "warehouse")
    extracts = ShopData(spark, data_dir).extracts(
        "stock_extracts", *key, "on_hand", "shelf"
    )
    layout = Hashed("product_id", HASH_PARTITIONS)
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "stock", key, layout)
    for extracted_at in pending_loads(table, extracts):
        table.upsert(extracts.at(extracted_at))
    return table.read(with_partition=True)


def incremental_partitioned(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each load into orders partitioned by month, rewriting only the affected partitions."""
    orders = ShopData(spark, data_dir).log(
        "raw_orders", "id", "user_id", "order_date", "status"
    )
    layout = ByPeriod("order_date", "month", partition_column="order_month")
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "orders", "id", layout)
    rule = MergeRule(order_by=ARRIVAL_ORDER, transient=ARRIVAL_ORDER)
    for loaded_at in pending_loads(table, orders):
        table.upsert(drop_null_keys(orders.at(loaded_at), table.key), rule)
    return table.read(with_partition=True)


def incremental_tested_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate each load of payments, upsert the valid rows and quarantine the rest."""
    data = ShopData(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    payments = data.log("raw_payments", "id", "order_id", "payment_method", "amount")
    orders = data.log("raw_orders", "id")
    table = KeyedTable(warehouse, "payments", "id")
    quarantine = KeyedTable(warehouse, "payments_quarantine", "row_seq")
    for loaded_at in pending_loads(table, payments):
        checks = [
            NotNull("id"),
            NotNull("amount"),
            AcceptedValues("payment_method", PAYMENT_METHODS),
            Relationship("order_id", to=orders.until(loaded_at), field="id"),
        ]
        upsert_tested(
            table, quarantine, payments.at(loaded_at), checks, LATEST_ARRIVAL_RULE
        )
    return table.read()


def incremental_mart_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the customers mart, recomputing only the customers affected by each load."""
    change_logs = [ShopData(spark, data_dir).log(name) for name in RAW_TABLES]
    warehouse = warehouse or Warehouse.scratch(spark)
    mart = KeyedTable(warehouse, "customers", "customer_id")
    for loaded_at in pending_loads(mart, *change_logs):
        update_customers_mart(
            mart, *(loads.at(loaded_at) for loads in change_logs), loaded_at
        )
    return mart.read()


def incremental_daily_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update daily revenue using a three-day lookback window from the latest stored date."""
    payments = ShopData(spark, data_dir).log(
        "raw_payments", "id", "amount", "created_at"
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "revenue", "payment_date", sizing=CALENDAR_SIZING)
    for loaded_at in pending_loads(table, payments):
        run_incremental(
            table, partial(recent_daily_revenue, payments.until(loaded_at), loaded_at)
        )
    return table.read()


def recent_daily_revenue(
    delivered: DataFrame, computed_at: datetime, stored: DataFrame | None
) -> DataFrame:
    """Return daily payment counts and totals for new dates and the late-arrival lookback window."""
    is_recent = "created_at IS NOT NULL"
    max_date = high_water_mark(stored, "payment_date")
    if max_date is not None:
        is_recent = f"created_at >= {literal(max_date)} - {LOOKBACK_DAYS}"
        # Skip loads before the first one with a recent payment: they cannot add or update one.
        ((first_load,),) = (
            delivered.filter(is_recent).selectExpr("min(loaded_at)").collect()
        )
        delivered = delivered.filter(f"loaded_at >= {literal(first_load)}")
    payments = latest_per_key(
        drop_null_keys(delivered, "id"), "id", ARRIVAL_ORDER
    ).filter(is_recent)
    return payments.groupBy(F.expr("date(created_at) AS payment_date")).agg(
        F.expr("count(*) AS payment_count"),
        F.expr("sum(amount) AS amount_cents"),
        F.expr(f"{literal(computed_at)} AS computed_at"),
    )


def incremental_schema_ignore(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert shipment updates, ignoring the source column that is not in the target schema."""
    return _upsert_shipment_updates(ShopData(spark, data_dir), warehouse, "ignore")


def incremental_schema_append(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert shipment updates, adding ``locker_code`` and keeping the target-only ``note``."""
    return _upsert_shipment_updates(
        ShopData(spark, data_dir), warehouse, "append_new_columns", "note"
    )


def incremental_schema_sync(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert shipment updates, adding ``locker_code`` and dropping the target-only ``note``."""
    return _upsert_shipment_updates(
        ShopData(spark, data_dir), warehouse, "sync_all_columns", "note"
    )


def incremental_schema_fail(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert shipment updates that match the target schema and reject those with a locker code."""
    data = ShopData(spark, data_dir)
    table = _write_shipments_table(data, warehouse)
    updates = drop_null_keys(data.table("shipment_updates"), table.key)
    updates = updates.withColumn("billed_cents", F.col("billed_cents").cast("bigint"))
    rule = MergeRule(order_by="row_seq", transient="row_seq", on_schema_change="fail")
    table.upsert(updates.filter("locker_code IS NULL").drop("locker_code"), rule)
    try:
        table.upsert(updates.filter("locker_code IS NOT NULL"), rule)
    except SchemaChangeError as exc:
        log.warning("updates with a locker code were not merged: %s", exc)
    return table.read()


def _write_shipments_table(
    data: ShopData, warehouse: Warehouse | None, *extra_columns: str
) -> KeyedTable:
    shipments = data.table("shipments", *SHARED_SHIPMENT_COLUMNS, *extra_columns)
    warehouse = warehouse or Warehouse.scratch(data.spark)
    return KeyedTable(warehouse, "shipments", "shipment_id").write(shipments)


def _upsert_shipment_updates(
    data: ShopData,
    warehouse: Warehouse | None,
    on_schema_change: str,
    *extra_columns: str,
) -> DataFrame:
    table = _write_shipments_table(data, warehouse, *extra_columns)
    rule = MergeRule(
        order_by="row_seq", transient="row_seq", on_schema_change=on_schema_change
    )
    return table.upsert(
        drop_null_keys(data.table("shipment_updates"), table.key), rule
    ).read()
