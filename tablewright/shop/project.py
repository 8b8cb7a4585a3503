"""The shop warehouse project: raw tables, staging views, marts, data tests and snapshots."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from tablewright.operators.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
)
from tablewright.operators.keys import drop_null_keys
from tablewright.operators.snapshots import SnapshotRule
from tablewright.operators.upsert import MergeRule
from tablewright.plans.project import BuildResult, Model, Snapshot, Table, View, build
from tablewright.shop.data import ARRIVAL_ORDER, PAYMENT_METHODS, SCHEMAS, STATUSES
from tablewright.shop.models import (
    METHOD_AMOUNT_COLUMNS,
    STG_CUSTOMERS,
    STG_ORDERS,
    STG_PAYMENTS,
    StagingModel,
    customers_mart,
    orders_mart,
)
from tablewright.sources.records import read_csv
from tablewright.sqltext import literal
from tablewright.tables import Warehouse

RAW_TABLES = ("raw_customers", "raw_orders", "raw_payments")
ORDER_HISTORY = SnapshotRule(key="order_id", check_cols="all")


def raw_table(name: str, read_source: Callable[[str], DataFrame]) -> Table:
    """Define a table that keeps the latest source row per id and drops rows with a null id."""
    return Table(
        name,
        lambda: drop_null_keys(read_source(name), "id"),
        "id",
        MergeRule(ARRIVAL_ORDER),
    )


def staging_view(staging: StagingModel, *checks: Check) -> View:
    return View(staging.name, staging.view_query, checks=checks)


def shop_models(
    read_source: Callable[[str], DataFrame], with_history: bool = True
) -> list[Model]:
    """Return all shop models, using ``read_source`` to read each raw table's source by name."""
    status_check = AcceptedValues("status", STATUSES)
    payment_method_check = AcceptedValues("payment_method", PAYMENT_METHODS)
    models = [
        *(raw_table(name, read_source) for name in RAW_TABLES),
        staging_view(STG_CUSTOMERS, *_primary_key_checks("customer_id")),
        staging_view(STG_ORDERS, *_primary_key_checks("order_id"), status_check),
        staging_view(
            STG_PAYMENTS, *_primary_key_checks("payment_id"), payment_method_check
        ),
        Table(
            "customers",
            customers_mart,
            key="customer_id",
            needs=["stg_customers", "stg_orders", "stg_payments"],
            checks=_primary_key_checks("customer_id"),
        ),
        Table(
            "orders",
            orders_mart,
            key="order_id",
            needs=["stg_orders", "stg_payments"],
            checks=[
                *_primary_key_checks("order_id"),
                *map(NotNull, ("customer_id", "amount", *METHOD_AMOUNT_COLUMNS)),
                status_check,
                Relationship("customer_id", to="customers", field="customer_id"),
            ],
        ),
    ]
    snapshots = [Snapshot("orders_snapshot", "SELECT * FROM {{orders}}", ORDER_HISTORY)]
    return models + snapshots if with_history else models


def build_from_csv(
    warehouse: Warehouse,
    csv_dir: str,
    *,
    tests: str = "report",
    run_at: datetime | None = None,
) -> BuildResult:
    """Build all models from CSV files, or directories of them, named like ``raw_orders.csv``."""

    def read_source(name: str) -> DataFrame:
        return read_csv(warehouse.spark, f"{csv_dir}/{name}.csv", SCHEMAS[name])

    return build(warehouse, shop_models(read_source), tests=tests, run_at=run_at)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each relation's kind, row count and total amount, for reconciliation across layers."""

    def compute_totals(name: str) -> DataFrame:
        df = warehouse.read(name)
        amount_columns = {"amount", "customer_lifetime_value"}.intersection(df.columns)
        return df.selectExpr(
            f"{literal(name)} AS relation_name",
            f"{literal(warehouse.describe(name).kind)} AS kind",
            "count(*) AS row_count",
            f"sum({min(amount_columns, default='bigint(NULL)')}) AS amount_total",
        )

    return reduce(DataFrame.union, map(compute_totals, warehouse.names()))


def _primary_key_checks(column: str) -> list[Check]:
    return [Unique(column), NotNull(column)]
