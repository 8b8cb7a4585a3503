"""Models built from basic projections, filters, joins, aggregations and set operations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import functions as fn
from tablewright.operators.keys import drop_null_keys
from tablewright.operators.skew import lookup_join
from tablewright.shop.data import (
    RETURN_STATUSES,
    SHARED_SHIPMENT_COLUMNS,
    STATUSES,
    ShopData,
)
from tablewright.shop.models import (
    STG_CUSTOMERS,
    STG_ORDERS,
    STG_PAYMENTS,
    payments_per_order,
)


def project_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order, with the column names used by the marts."""
    return STG_ORDERS.read(ShopData(spark, data_dir))


def project_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each shipment's delivery state and fill null charges and carriers with fallbacks."""
    delivery_state = (
        F.when(F.col("delivered_at").isNull(), "in_transit")
        .when(F.col("delivered_at") < F.col("created_at"), "suspect")
        .when(F.col("is_signed"), "signed")
        .otherwise("delivered")
    )
    shipments = ShopData(spark, data_dir).table("shipments")
    return shipments.select(
        "shipment_id",
        delivery_state.alias("delivery_state"),
        F.coalesce("billed_cents", "quoted_cents", F.lit(0)).alias("charge_cents"),
        F.coalesce("carrier", F.lit("unknown")).alias("carrier_label"),
    )


def filter_predicates(
    spark: SparkSession, data_dir: str, since: date = date(2024, 1, 1)
) -> DataFrame:
    """Select changes to recent orders with a return status, an unknown status or no customer."""
    columns = ("id", "user_id", "order_date", "status", "row_seq")
    changes = drop_null_keys(
        ShopData(spark, data_dir).table("raw_orders", *columns), "id"
    )
    status = F.col("status")
    needs_follow_up = (
        status.isin(*RETURN_STATUSES)
        | ~status.isin(*STATUSES)
        | F.col("user_id").isNull()
    )
    return changes.filter((F.col("order_date") >= since) & needs_follow_up)


def filter_null_safe_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select shipments that need no freight review: billed equals quoted, or both are null."""
    columns = ("shipment_id", "quoted_cents", "billed_cents")
    shipments = ShopData(spark, data_dir).table("shipments", *columns)
    return shipments.filter(fn.equals("billed_cents", "quoted_cents"))


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments made after their order date."""
    data = ShopData(spark, data_dir)
    payments = data.current("raw_payments", "order_id", "created_at", "amount")
    orders = data.current("raw_orders", "user_id", "order_date")
    joined = lookup_join(
        payments.toDF("payment_id", "order_id", "paid_at", "amount_cents"),
        orders.toDF("order_id", "customer_id", "order_date"),
        "order_id",
        "inner",
        sample_from=data.table("raw_payments"),
    )
    return joined.filter("date(paid_at) > order_date").select(
        "payment_id", "order_id", "customer_id", "order_date", "paid_at", "amount_cents"
    )


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customer names to orders, keeping orders with no matching customer."""
    data = ShopData(spark, data_dir)
    orders = STG_ORDERS.read(data)
    customers = STG_CUSTOMERS.read(data)
    raw_join_keys = data.table("raw_orders", "user_id AS customer_id")
    joined = lookup_join(orders, customers, "customer_id", sample_from=raw_join_keys)
    return joined.select(*orders.columns, "first_name", "last_name")


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no orders."""
    data = ShopData(spark, data_dir)
    buyer_ids = (
        data.current("raw_orders", "user_id")
        .selectExpr("user_id AS customer_id")
        .distinct()
    )
    return STG_CUSTOMERS.read(data).join(buyer_ids, "customer_id", "anti")


def agg_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shipment count, first and last ship times and billed total per product."""
    shipments = drop_null_keys(
        ShopData(spark, data_dir).table("shipments"), "product_id"
    )
    return shipments.groupBy("product_id").agg(
        F.count("*").alias("shipment_count"),
        F.min("created_at").alias("first_shipped_at"),
        F.max("created_at").alias("last_shipped_at"),
        F.sum("billed_cents").alias("billed_cents"),
    )


def agg_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot dollars paid per order ID by payment method, including IDs with no matching order."""
    return payments_per_order(STG_PAYMENTS.read(ShopData(spark, data_dir)))


def agg_scalar_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's share of all orders. The total includes orders with no customer."""
    orders = ShopData(spark, data_dir).current("raw_orders", "user_id")
    counts = orders.groupBy(F.col("user_id").alias("customer_id"))
    counts = counts.agg(F.count("*").alias("order_count"))
    return (
        drop_null_keys(counts, "customer_id")
        .withColumn("all_orders", counts.agg(F.sum("order_count")).scalar())
        .withColumn("order_share", F.col("order_count") / F.col("all_orders"))
    )


def agg_bool_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag per order whether any shipment was signed for and whether any was billed as quoted."""
    shipments = drop_null_keys(ShopData(spark, data_dir).table("shipments"), "order_id")
    return shipments.groupBy("order_id").agg(
        fn.bool_or("is_signed").alias("any_signed"),
        fn.bool_or(F.col("billed_cents") == F.col("quoted_cents")).alias(
            "any_billed_as_quoted"
        ),
    )


def agg_any_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments per postcode, labelled with an arbitrary city from that postcode."""
    destinations = ShopData(spark, data_dir).table("shipments", "destination.*")
    per_postcode = drop_null_keys(destinations, "postcode").groupBy("postcode")
    return per_postcode.agg(
        fn.any_value("city").alias("city"), F.count("*").alias("shipment_count")
    )


def set_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union shipments and shipment updates by column name, filling missing columns with null."""
    data = ShopData(spark, data_dir)

    def read_feed(table: str, extra_column: str) -> DataFrame:
        return data.table(
            table, f"'{table}' AS origin", *SHARED_SHIPMENT_COLUMNS, extra_column
        )

    shipments = read_feed("shipments", "tracking_code")
    updates = read_feed("shipment_updates", "locker_code")
    return shipments.unionByName(updates, allowMissingColumns=True)


def set_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rows in ``shipment_mirror`` that are not in ``shipments``."""
    data = ShopData(spark, data_dir)
    return _deduplicate_mirror(data).subtract(
        data.table("shipments", *SHARED_SHIPMENT_COLUMNS)
    )


def set_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rows present in both ``shipments`` and ``shipment_mirror``."""
    data = ShopData(spark, data_dir)
    return data.table("shipments", *SHARED_SHIPMENT_COLUMNS).intersect(
        _deduplicate_mirror(data)
    )


def _deduplicate_mirror(data: ShopData) -> DataFrame:
    """Deduplicate ``shipment_mirror`` before a set operation to avoid skew.

    Spark joins before it deduplicates, which would shuffle all copies of a row to one task.
    """
    return data.table("shipment_mirror").distinct()
