"""Jobs that build and test the shop's staging layer and marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.project import build, check_models
from tablewright.plans.replay import pending_loads
from tablewright.plans.snapshot import run_snapshot
from tablewright.shop import models
from tablewright.shop.data import ShopData
from tablewright.shop.models import STG_CUSTOMERS, STG_ORDERS, STG_PAYMENTS
from tablewright.shop.project import ORDER_HISTORY, raw_table, shop_models, staging_view
from tablewright.shop.sql_projects import gated_totals_models
from tablewright.sqltext import literal
from tablewright.tables import KeyedTable, Sizing, Warehouse

# Marts with one row per calendar period stay small regardless of input size.
CALENDAR_SIZING = Sizing(max_partitions=2)


def mart_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the customers mart: first and latest order dates, order count and lifetime value."""
    data = ShopData(spark, data_dir)
    mart = models.customers_mart(
        STG_CUSTOMERS.read(data),
        STG_ORDERS.without("status").read(data),
        STG_PAYMENTS.without("payment_method").read(data),
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    return KeyedTable(warehouse, "customers", "customer_id").write(mart).read()


def mart_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the orders mart: dollars paid per order, by payment method and in total."""
    data = ShopData(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "orders", "order_id")
    return table.write(
        models.orders_mart(STG_ORDERS.read(data), STG_PAYMENTS.read(data))
    ).read()


def mart_monthly_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the monthly revenue mart: order count, buyer count, revenue and returned revenue."""
    data = ShopData(spark, data_dir)
    payments = STG_PAYMENTS.without("payment_method").read(data)
    monthly_revenue = models.monthly_revenue(STG_ORDERS.read(data), payments)
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(warehouse, "revenue", "month_start", sizing=CALENDAR_SIZING)
    return table.write(monthly_revenue).read()


def mart_delivery_times(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the delivery mart: volume, days to deliver and overbilling by carrier and week."""
    weekly_metrics = models.delivery_times(ShopData(spark, data_dir).table("shipments"))
    warehouse = warehouse or Warehouse.scratch(spark)
    table = KeyedTable(
        warehouse, "delivery_times", "carrier, week_start", sizing=CALENDAR_SIZING
    )
    return table.write(weekly_metrics).read()


def shop_staging(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load raw payments keyed by id and return their staging view, with amounts in dollars."""
    warehouse = warehouse or Warehouse.scratch(spark)
    payments = raw_table("raw_payments", ShopData(spark, data_dir).table)
    build(warehouse, [payments, staging_view(STG_PAYMENTS)])
    return warehouse.read(STG_PAYMENTS.name)


def shop_test_suite(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the staging views and marts, then return the results of their twenty data tests."""
    warehouse = warehouse or Warehouse.scratch(spark)
    project = shop_models(ShopData(spark, data_dir).table, with_history=False)
    build(warehouse, project, tests="skip")
    return check_models(warehouse, project)


def shop_build_gated(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the warehouse, skipping models downstream of a failed test.

    Returns the outcome, row count and failing row count of each model, excluding raw tables.
    """
    project = shop_models(ShopData(spark, data_dir).table)
    warehouse = warehouse or Warehouse.scratch(spark)
    result = build(warehouse, project, tests="gate")
    return result.summary(model.name for model in project if model.inputs)


def shop_rule_gate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """After every load, rebuild the order totals only if the order-to-payment delay test passes.

    Returns the build log: each build's failure count and outcome, and the mart's metrics after it.
    """
    data = ShopData(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    builds = KeyedTable(warehouse, "builds", "loaded_at", sizing=CALENDAR_SIZING)
    change_logs = data.log("raw_orders"), data.log("raw_payments")
    for loaded_at in pending_loads(builds, *change_logs):
        result = build(
            warehouse, gated_totals_models(data.as_of(loaded_at)), tests="gate"
        )
        (test_result,) = result.verdicts
        outcome = "skipped" if result.outcomes["order_totals"] == "skipped" else "built"
        metrics_sql = "bigint(NULL) AS row_count, bigint(NULL) AS amount_total"
        if warehouse.describe("order_totals"):
            metrics_sql = "count(*) AS row_count, sum(amount) AS amount_total FROM {{order_totals}}"
        entry_sql = (
            f"{literal(loaded_at)} AS loaded_at, {test_result.failures}L AS failures"
        )
        builds.upsert(
            warehouse.sql(
                f"SELECT {entry_sql}, {literal(outcome)} AS outcome, {metrics_sql}"
            )
        )
    built_at = "max(IF(outcome = 'built', loaded_at, NULL)) OVER (ORDER BY loaded_at) AS built_at"
    # With no loads, one build still runs to create the tables. Exclude it from the result.
    build_log = builds.read().filter(
        F.lit(not all(loads.rows.isEmpty() for loads in change_logs))
    )
    return build_log.selectExpr(
        "loaded_at", "failures", "outcome", built_at, "row_count", "amount_total"
    )


def shop_orders_snapshot(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """After every load, rebuild the orders mart and record changes in an SCD Type 2 snapshot."""
    data = ShopData(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    mart = KeyedTable(warehouse, "orders", "order_id")
    history = KeyedTable(warehouse, "orders_snapshot", "scd_id")
    for loaded_at in pending_loads(
        history, data.log("raw_orders"), data.log("raw_payments")
    ):
        data_as_of = data.as_of(loaded_at)
        mart.write(
            models.orders_mart(
                STG_ORDERS.read(data_as_of), STG_PAYMENTS.read(data_as_of)
            )
        )
        run_snapshot(history, mart.read(), ORDER_HISTORY, loaded_at)
    return history.read()
