"""Incrementally maintained marts, whose update cost scales with the amount of changed data.

Raw rows are upserted into *state tables*, where each row stores the run that wrote it and its
before image (its values before that run). Retracting the old values and adding the new ones updates
the stored totals per order, which in turn update the totals per customer and day. An order's
payments and a customer's orders therefore never need to be re-aggregated, however many there are.

Stored rows are only looked up within their buckets and are never broadcast, and these tables write
only changed rows. Every step is derived from stored state and is idempotent per run, so an
interrupted run can be retried.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.cluster import run_in_parallel, materialize
from tablewright.operators.upsert import MergeRule, newer_wins, when_changed
from tablewright.shop.data import ARRIVAL_ORDER, PAYMENT_METHODS
from tablewright.shop.models import (
    STG_CUSTOMERS,
    STG_ORDERS,
    STG_PAYMENTS,
    StagingModel,
)
from tablewright.sqltext import column_list_sql, literal
from tablewright.streaming import write_batches
from tablewright.tables import Deferral, KeyBuckets, KeyedTable

RunId = int | datetime

# SQL expressions for a payment's contribution to each of its order's totals.
_TOTAL_AMOUNT_EXPRS = {"amount": "amount"}
_METHOD_AMOUNT_EXPRS = {
    f"{method}_amount": f"IF(payment_method = {literal(method)}, amount, 0)"
    for method in PAYMENT_METHODS
}


def update_customers_mart(
    mart: KeyedTable,
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    loaded_at: datetime,
) -> KeyedTable:
    """Apply the next load of raw rows to the customers mart, or retry the latest load.

    The mart's ``changed_at`` column records the last load that changed each customer's row.
    """
    steps = [
        partial(_upsert_staged_rows, mart, STG_CUSTOMERS, customers, loaded_at),
        partial(
            _upsert_staged_rows, mart, STG_ORDERS.without("status"), orders, loaded_at
        ),
        partial(_update_payment_totals, mart, payments, _TOTAL_AMOUNT_EXPRS, loaded_at),
    ]
    customer_state, order_state, payment_totals = run_in_parallel(
        mart.warehouse.spark, steps
    )
    daily_totals = _update_daily_totals(mart, order_state, payment_totals, loaded_at)

    changed_keys = _changed_column_values(
        "customer_id", loaded_at, customer_state, daily_totals
    )
    order_stats = (
        daily_totals.lookup(changed_keys).filter("orders > 0").groupBy("customer_id")
    )
    order_stats = order_stats.agg(
        F.expr("min(try_cast(day AS date)) AS first_order"),
        F.expr("max(try_cast(day AS date)) AS most_recent_order"),
        F.expr("sum(orders) AS number_of_orders"),
        F.expr(
            "IF(sum(amount_terms) > 0, sum(amount), NULL) AS customer_lifetime_value"
        ),
    )
    updates_df = (
        customer_state.lookup(changed_keys)
        .select(*STG_CUSTOMERS.columns)
        .join(order_stats.hint("merge"), "customer_id", "left")
    )
    timestamped_df = updates_df.selectExpr("*", f"{literal(loaded_at)} AS changed_at")
    return mart.upsert(timestamped_df, when_changed(updates_df.columns))


def update_orders_mart(
    mart: KeyedTable, orders: DataFrame, payments: DataFrame, run: RunId
) -> KeyedTable:
    """Apply raw rows, which may arrive out of order, to the orders mart.

    ``run`` must increase with each call. Only a retry may reuse a run id.
    """
    sums = _METHOD_AMOUNT_EXPRS | _TOTAL_AMOUNT_EXPRS
    steps = [
        partial(_upsert_staged_rows, mart, STG_ORDERS, orders, run),
        partial(_update_payment_totals, mart, payments, sums, run),
    ]
    order_state, payment_totals = run_in_parallel(mart.warehouse.spark, steps)
    changed_keys = _changed_column_values("order_id", run, order_state, payment_totals)
    updates_df = order_state.lookup(changed_keys).join(
        payment_totals.lookup(changed_keys).hint("merge"), "order_id", "left"
    )
    amount_exprs = (f"IF({name}_terms > 0, {name}, NULL) AS {name}" for name in sums)
    return mart.upsert(updates_df.selectExpr(*STG_ORDERS.columns, *amount_exprs))


def stream_orders_mart(
    mart: KeyedTable, orders: DataFrame, payments: DataFrame, **trigger
) -> StreamingQuery:
    """Update the orders mart from streams of raw orders and payments.

    The streams are unioned so that the mart has a single writer and a single checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int, mart: KeyedTable) -> None:
        new_orders = batch_df.filter("is_order").select(*orders.columns)
        new_payments = batch_df.filter("NOT is_order").select(*payments.columns)
        update_orders_mart(mart, new_orders, new_payments, batch_id)

    combined_stream = orders.selectExpr("*", "true AS is_order").unionByName(
        payments.selectExpr("*", "false AS is_order"), allowMissingColumns=True
    )
    return write_batches(combined_stream, [mart], process_batch, **trigger)


def _state_table(mart: KeyedTable, name: str, key: Sequence[str]) -> KeyedTable:
    layout = KeyBuckets(bucket_by=key[0])
    return KeyedTable(
        mart.warehouse,
        f"{mart.name}_{name}",
        key,
        layout,
        mart.sizing,
        deferral=Deferral(),
    )


def _upsert_staged_rows(
    mart: KeyedTable, staging: StagingModel, delivered: DataFrame, run: RunId
) -> KeyedTable:
    """Stage raw rows and upsert them into a state table, keeping the latest arrival per id."""
    key, *value_columns = staging.columns
    staged_df = staging.of(delivered.filter("id IS NOT NULL"), *ARRIVAL_ORDER)
    rule = newer_wins(ARRIVAL_ORDER, updates=_before_image_exprs(value_columns))
    return _state_table(mart, staging.source, [key]).upsert(
        _with_run_metadata(staged_df, value_columns, run), rule
    )


def _update_payment_totals(
    mart: KeyedTable, delivered: DataFrame, sums: Mapping[str, str], run: RunId
) -> KeyedTable:
    """Update each order's ``sums`` and the count of non-null values in each sum.

    The counts are needed because a sum over no values must be null rather than zero.
    """
    payment_state = _upsert_staged_rows(mart, STG_PAYMENTS, delivered, run)
    changes_df = _signed_change_rows(_rows_written_in_run(payment_state, run), run)
    count_exprs = {
        f"{name}_terms": f"int({expr} IS NOT NULL)" for name, expr in sums.items()
    }
    totals = _state_table(mart, "order_totals", ["order_id"])
    return _apply_deltas(
        totals, changes_df.filter("order_id IS NOT NULL"), {**sums, **count_exprs}, run
    )


def _update_daily_totals(
    mart: KeyedTable, order_state: KeyedTable, payment_totals: KeyedTable, run: RunId
) -> KeyedTable:
    """Update the order count and amount per customer and day.

    Orders without a date use an empty string as their ``day``.
    """
    changed_keys = _changed_column_values("order_id", run, order_state, payment_totals)
    order_changes, payment_changes = (
        _signed_change_rows(table.lookup(changed_keys), run, "order_id")
        for table in (order_state, payment_totals)
    )
    # The bucket column must be the only equi-join key, or Spark will not use a bucketed join.
    join_condition = F.expr("order_id = paid_order_id AND sign * paid_sign > 0")
    payment_changes = payment_changes.withColumnsRenamed(
        {"order_id": "paid_order_id", "sign": "paid_sign"}
    )
    changes_df = order_changes.filter("customer_id IS NOT NULL").join(
        payment_changes.hint("merge"), join_condition, "left"
    )
    changes_df = changes_df.selectExpr("*", "coalesce(string(order_date), '') AS day")
    measures = {"orders": "1", "amount": "amount", "amount_terms": "amount_terms"}
    return _apply_deltas(
        _state_table(mart, "days", ["customer_id", "day"]), changes_df, measures, run
    )


def _apply_deltas(
    totals: KeyedTable, changes_df: DataFrame, measures: Mapping[str, str], run: RunId
) -> KeyedTable:
    """Add signed changes to the stored totals, skipping rows that already include this run."""
    sums = (
        F.expr(f"coalesce(sum(sign * {expr}), 0) AS {name}")
        for name, expr in measures.items()
    )
    deltas_df = (
        changes_df.groupBy(*totals.key)
        .agg(*sums)
        .filter(" OR ".join(f"{m} != 0" for m in measures))
    )
    increment_exprs = {name: f"stored.{name} + incoming.{name}" for name in measures}
    rule = MergeRule(
        replace_if="incoming.written_in > stored.written_in",
        updates=increment_exprs | _before_image_exprs(measures),
    )
    return totals.upsert(_with_run_metadata(deltas_df, measures, run), rule)


def _with_run_metadata(
    df: DataFrame, value_columns: Sequence[str], run: RunId
) -> DataFrame:
    null_struct = f"IF(false, struct({column_list_sql(value_columns)}), NULL)"
    return df.selectExpr(
        "*", f"{literal(run)} AS written_in", f"{null_struct} AS before"
    )


def _before_image_exprs(value_columns: Sequence[str]) -> dict[str, str]:
    return {"before": f"struct({column_list_sql(value_columns, 'stored')})"}


def _signed_change_rows(
    state_df: DataFrame, run: RunId, *passthrough_columns: str
) -> DataFrame:
    """Expand each row into its before image (``sign`` -1) and after image (``sign`` 1) for a run.

    The before image of a new row has null values.
    """
    after_image = f"struct({column_list_sql(state_df.schema['before'].dataType.names)})"
    before_image = f"IF(written_in = {literal(run)}, before, {after_image})"
    signed_images = f"inline(array((-1 AS sign, {before_image} AS state), (1 AS sign, {after_image} AS state)))"
    return state_df.selectExpr(*passthrough_columns, signed_images).select(
        *passthrough_columns, "sign", "state.*"
    )


def _rows_written_in_run(state_table: KeyedTable, run: RunId) -> DataFrame:
    """Return the stored rows written by ``run``.

    Run ids only increase, so no run with a lower id can have overwritten these rows.
    """
    recent_df = state_table.read_where(f"written_in >= {literal(run)}", lasting=True)
    return recent_df.filter(f"written_in = {literal(run)}")


def _changed_column_values(
    column: str, run: RunId, left: KeyedTable, right: KeyedTable
) -> DataFrame:
    """Return ``column`` from the rows of either state table whose values changed in ``run``."""

    def select_changed(state_table: KeyedTable) -> DataFrame:
        written_df = _rows_written_in_run(state_table, run)
        after_image = (
            f"struct({column_list_sql(written_df.schema['before'].dataType.names)})"
        )
        return written_df.filter(f"NOT before <=> {after_image}").select(column)

    return materialize(select_changed(left).union(select_changed(right)))
