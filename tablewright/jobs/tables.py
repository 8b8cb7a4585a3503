"""Jobs that materialize models as views and keyed tables, with optional partitioning and TTL."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.keys import drop_null_keys
from tablewright.operators.profiles import balanced_boundaries
from tablewright.operators.skew import lookup_join
from tablewright.operators.upsert import MergeRule
from tablewright.plans.project import Source, View, build
from tablewright.shop.data import ARRIVAL_ORDER, ShopData
from tablewright.shop.models import STG_CUSTOMERS
from tablewright.sources.loads import load_times
from tablewright.sqltext import literal, quote
from tablewright.tables import ByPeriod, Hashed, KeyedTable, KeyRanges, Ttl, Warehouse

HASH_PARTITIONS = 8
KEY_RANGES = 16
ORDER_DATE_BOUNDARIES = (date(2023, 12, 1), date(2024, 1, 15), date(2024, 3, 1))
SHIPMENT_TTL = Ttl("created_at", timedelta(days=30))


def scan_relation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Register the product files as a source and read prices through a view, without copying."""
    warehouse = warehouse or Warehouse.scratch(spark)
    prices_query = "SELECT product_id, category, price_cents FROM {{products}}"
    source = Source("products", ShopData(spark, data_dir).path("products"))
    build(warehouse, [source, View("prices", prices_query)])
    return warehouse.read("prices")


def table_materialize(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize dated shipments with product names and nested columns under a composite key."""
    data = ShopData(spark, data_dir)
    key = ("shipment_id", "created_at")
    shipments = data.table(
        "shipments", *key, "order_id", "tags", "destination", "product_id"
    )
    products = data.table("products", "product_id", "product_name")
    dated_shipments = drop_null_keys(shipments, "created_at")
    model_df = lookup_join(dated_shipments, products, "product_id").drop("product_id")
    warehouse = warehouse or Warehouse.scratch(spark)
    stored_df = KeyedTable(warehouse, "shipped_products", key).write(model_df).read()
    return stored_df.selectExpr(
        *key,
        "order_id",
        "product_name",
        "destination.*",
        "array_size(tags) AS tag_count",
    )


def table_replace(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create ``accounts`` as a view of the first extract, then as a table from each later one."""
    data = ShopData(spark, data_dir)
    extracts = data.extracts("account_extracts", "customer_id", "email", "tier", "city")
    warehouse = warehouse or Warehouse.scratch(spark)
    accounts = KeyedTable(warehouse, "accounts", "customer_id")
    first_load_time, *later_load_times = load_times(extracts)
    accounts.warehouse.create_view(
        accounts.name,
        f"SELECT {', '.join(extracts.rows.columns)} "
        f"FROM parquet.{quote(data.path('account_extracts'))} "
        f"WHERE extracted_at = {literal(first_load_time)}",
    )
    for extracted_at in later_load_times:
        accounts.write(extracts.at(extracted_at))
    return accounts.read()


def view_materialize(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create a view after the first customer load, then upsert later loads and read the view."""
    log = ShopData(spark, data_dir).log("raw_customers")
    first_load_time = literal(load_times(log)[0])
    customers = drop_null_keys(log.rows, "id")
    merge_rule = MergeRule(ARRIVAL_ORDER)
    warehouse = warehouse or Warehouse.scratch(spark)

    base_table = KeyedTable(warehouse, STG_CUSTOMERS.source, "id")
    base_table.write(customers.filter(f"loaded_at = {first_load_time}"), merge_rule)
    warehouse.create_view(STG_CUSTOMERS.name, STG_CUSTOMERS.view_query)
    base_table.upsert(customers.filter(f"loaded_at > {first_load_time}"), merge_rule)
    return warehouse.read(STG_CUSTOMERS.name)


def table_hash_partition(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write all account extracts, hash-partitioned to colocate each customer's rows."""
    key = ("customer_id", "extracted_at")
    extracts = ShopData(spark, data_dir).table(
        "account_extracts", *key, "email", "tier"
    )
    layout = Hashed("customer_id", HASH_PARTITIONS)
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "account_extracts", key, layout)
    return table.write(extracts).read(with_partition=True)


def table_partition_at_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write orders with non-null keys, range-partitioned at explicit ``order_date`` boundaries."""
    orders = ShopData(spark, data_dir).current(
        "raw_orders", "user_id", "order_date", "status"
    )
    layout = KeyRanges("order_date", ORDER_DATE_BOUNDARIES)
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "orders", "order_date, id", layout)
    return table.write(drop_null_keys(orders, table.key)).read(with_partition=True)


def table_uniform_partitions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write shipments in equal-width range partitions between the minimum and maximum id."""
    columns = ("shipment_id", "order_id", "carrier", "created_at")
    shipments = ShopData(spark, data_dir).table("shipments", *columns)
    layout = KeyRanges.uniform_over(shipments, "shipment_id", KEY_RANGES)
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "shipments", "shipment_id", layout)
    return table.write(shipments).read(with_partition=True)


def table_balanced_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ``user_id`` boundaries that split the order log into ranges of equal row count."""
    return balanced_boundaries(
        ShopData(spark, data_dir).table("raw_orders"), "user_id", KEY_RANGES
    )


def table_ttl_expire(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 4, 1, 2),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write shipments partitioned by month, then expire rows that are at least 30 days old."""
    shipments = ShopData(spark, data_dir).table("shipments")
    layout = ByPeriod(SHIPMENT_TTL.column, "month")
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "shipments", "shipment_id", layout, ttl=SHIPMENT_TTL)
    unexpired_df = table.write(shipments).expire(as_of).read()
    return unexpired_df.select("shipment_id", "order_id", "carrier", "created_at")
