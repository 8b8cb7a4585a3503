"""Streaming jobs over the shop's tables. Each processes all available data and then stops."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.marts import CALENDAR_SIZING
from tablewright.jobs.seeds import PRICE_LIST, get_file_records
from tablewright.operators.checks import AcceptedValues, NotNull, Relationship
from tablewright.operators.keys import drop_null_keys
from tablewright.operators.snapshots import SnapshotRule
from tablewright.operators.upsert import MergeRule
from tablewright.shop.data import ARRIVAL_ORDER, PAYMENT_METHODS, ShopData
from tablewright.shop.live_marts import stream_orders_mart
from tablewright.streaming import count_failures, keep_history, upsert_stream
from tablewright.tables import Deferral, KeyedTable, Warehouse


def stream_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert a stream of new and corrected rows into the payments table."""
    payments = ShopData(spark, data_dir).stream("raw_payments")
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "payments", "id", deferral=Deferral())
    upsert_stream(payments, table, ARRIVAL_ORDER).awaitTermination()
    return table.read()


def stream_seed_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert price list records as they arrive, skipping invalid records."""
    records = get_file_records(
        ShopData(spark, data_dir).stream("csv_records"), "price_list"
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "price_list", PRICE_LIST.key, deferral=Deferral())
    upsert_stream(
        PRICE_LIST.accepted(records, "record_id"), table, "record_id"
    ).awaitTermination()
    return table.read()


def stream_snapshot(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain SCD Type 2 order history from a stream of changes that may arrive out of order."""
    changes = ShopData(spark, data_dir).stream("raw_orders")
    warehouse = warehouse or Warehouse.scratch(spark)
    history = KeyedTable(warehouse, "order_history", "scd_id")
    rule = SnapshotRule("id", "timestamp", "updated_at")
    keep_history(changes, history, rule, ARRIVAL_ORDER).awaitTermination()
    return history.read().drop("updated_at", *ARRIVAL_ORDER)


def stream_mart_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the orders mart from the order change and payment streams."""
    data = ShopData(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    mart = KeyedTable(warehouse, "orders", "order_id", deferral=Deferral())
    query = stream_orders_mart(
        mart, data.stream("raw_orders"), data.stream("raw_payments")
    )
    query.awaitTermination()
    return mart.read()


def stream_checks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate payments as they arrive and store failed and duplicate row counts per load."""
    data = ShopData(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    order_ids = drop_null_keys(data.table("raw_orders", "id"), "id")
    order_ids = (
        KeyedTable(warehouse, "order_ids", "id").write(order_ids, MergeRule()).read()
    )
    checks = {
        "null_ids": NotNull("id"),
        "null_amounts": NotNull("amount"),
        "unlisted_methods": AcceptedValues("payment_method", PAYMENT_METHODS),
        "unknown_orders": Relationship("order_id", to=order_ids, field="id"),
    }
    counts_table = KeyedTable(
        warehouse, "payment_checks", "loaded_at", sizing=CALENDAR_SIZING
    )
    count_failures(
        data.stream("raw_payments"), counts_table, checks, "row_seq"
    ).awaitTermination()
    return counts_table.read().drop("batch_id")
