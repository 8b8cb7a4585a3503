"""Data quality and table diff jobs for the shop dataset. A check passes if no rows fail."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.cluster import materialize
from tablewright.operators import diff
from tablewright.operators.checks import (
    AcceptedValues,
    AssertEqual,
    NotNull,
    PrimaryKey,
    Relationship,
    Singular,
    Suite,
    Unique,
    run_checks,
)
from tablewright.operators.profiles import key_estimate
from tablewright.shop.data import SHARED_SHIPMENT_COLUMNS, STATUSES, ShopData
from tablewright.shop.project import RAW_TABLES
from tablewright.sqltext import literal


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw order rows for each status outside the accepted values."""
    orders = ShopData(spark, data_dir).table("raw_orders")
    return AcceptedValues("status", STATUSES).failures(orders)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer id of each raw order row that references an unknown customer."""
    data = ShopData(spark, data_dir)
    foreign_key_check = Relationship(
        "user_id", to=data.table("raw_customers"), field="id"
    )
    return foreign_key_check.failures(data.table("raw_orders"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments for each duplicate tracking code."""
    return Unique("tracking_code").failures(
        ShopData(spark, data_dir).table("shipments")
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw payment rows with a null amount."""
    return NotNull("amount").failures(ShopData(spark, data_dir).table("raw_payments"))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate ``(id, created_at)`` keys in the raw payments."""
    return PrimaryKey("id, created_at").failures(
        ShopData(spark, data_dir).table("raw_payments")
    )


def check_assert_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments whose billed freight differs from the quote."""
    columns = ("shipment_id", "billed_cents AS actual", "quoted_cents AS expected")
    freight = ShopData(spark, data_dir).table("shipments", *columns)
    return AssertEqual("actual", "expected").failures(freight)


def check_singular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four business rules on orders and their payments, returning one result per rule.

    The rules share a single join, with payments pre-aggregated into daily counts per order.
    """
    data = ShopData(spark, data_dir)
    payments = data.current("raw_payments", "order_id", "amount", "created_at")
    daily_totals = payments.groupBy(
        F.col("order_id").alias("id"), F.expr("date(created_at) AS day")
    )
    daily_totals = daily_totals.agg(
        F.expr("count(*) AS payments"), F.expr("sum(amount) AS amount")
    )
    order_totals = daily_totals.groupBy("id").agg(
        F.expr("sum(amount) AS total"),
        F.expr("collect_list(struct(day, payments)) AS days"),
    )
    orders = data.current("raw_orders", "order_date", "status", "loaded_at").join(
        order_totals, "id", "left"
    )

    def payment_before_order(orders: DataFrame) -> DataFrame:
        early_payments = orders.selectExpr(
            "id", "inline(filter(days, paid -> paid.day < order_date))"
        )
        return early_payments.selectExpr(
            "id", "day", "explode(sequence(1, payments)) AS payment_no"
        )

    def negative_order_total(orders: DataFrame) -> DataFrame:
        return orders.filter("total < 0")

    def completed_without_payment(orders: DataFrame) -> DataFrame:
        return orders.filter("status = 'completed' AND days IS NULL")

    def order_after_load(orders: DataFrame) -> DataFrame:
        return orders.filter("order_date > date(loaded_at)")

    rules = [
        payment_before_order,
        negative_order_total,
        completed_without_payment,
        order_after_load,
    ]
    checks = [Singular(rule.__name__, rule) for rule in rules]
    results = run_checks([Suite("orders", materialize(orders), checks)])
    return results.select("test_name", "failures", "status")


def check_key_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct id count per load for each raw table."""
    data = ShopData(spark, data_dir)
    raw_dfs = (
        data.table(name, f"{literal(name)} AS table_name", "loaded_at", "id")
        for name in RAW_TABLES
    )
    return key_estimate(
        reduce(DataFrame.union, raw_dfs), "id", per="table_name, loaded_at"
    )


def relation_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff shipments and their mirror on all or selected columns, with and without null safety."""
    data = ShopData(spark, data_dir)
    shipments = data.table("shipments")
    mirror = data.table("shipment_mirror")

    def compare_columns(label: str, columns: tuple[str, ...]) -> DataFrame:
        return diff.relation_diff(shipments, mirror, columns).selectExpr(
            f"{literal(label)} AS compared_columns",
            "stack(2, true, row_count_difference, num_mismatched, "
            "false, row_count_difference, num_mismatched_strict) "
            "AS (null_safe, row_count_difference, num_mismatched)",
        )

    subset = ("shipment_id", "billed_cents")
    return compare_columns("all", SHARED_SHIPMENT_COLUMNS).union(
        compare_columns("chosen", subset)
    )


def relation_diff_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify shipments that are missing, extra, changed or duplicated in the mirror."""
    data = ShopData(spark, data_dir)
    shipments = data.table("shipments", *SHARED_SHIPMENT_COLUMNS)
    return diff.diff_by_key(shipments, data.table("shipment_mirror"), "shipment_id")
