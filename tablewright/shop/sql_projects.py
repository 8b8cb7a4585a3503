"""Two small projects of SQL models over the shop data loaded up to a cutoff time."""

from __future__ import annotations

from tablewright.operators.skew import lookup_join
from tablewright.operators.upsert import MergeRule
from tablewright.plans.project import Incremental, Model, Rule, Table, View
from tablewright.shop.data import ARRIVAL_ORDER, ShopData
from tablewright.sqltext import literal, quote

_MILESTONES_SQL = """
    SELECT id AS order_id,
           min(updated_at) FILTER (WHERE status = 'placed') AS placed_at,
           min(updated_at) FILTER (WHERE status = 'shipped') AS shipped_at,
           min(updated_at) FILTER (WHERE status = 'completed') AS completed_at,
           min(updated_at) FILTER (WHERE status = 'returned') AS returned_at,
           max(loaded_at) AS last_loaded_at
    FROM {{raw_orders}}
    WHERE id IS NOT NULL AND %s
    GROUP BY id
"""
# Spark evaluates the scalar subquery first and pushes its value down to the scan as a filter.
_NEW_LOADS_FILTER = """
    loaded_at > (
        SELECT coalesce(max(last_loaded_at), TIMESTAMP_NTZ '-9999-01-01') FROM {{order_milestones}})
"""
_INCREMENTAL_MILESTONES_SQL = """
    SELECT order_id,
           least(new.placed_at, old.placed_at) AS placed_at,
           least(new.shipped_at, old.shipped_at) AS shipped_at,
           least(new.completed_at, old.completed_at) AS completed_at,
           least(new.returned_at, old.returned_at) AS returned_at,
           new.last_loaded_at
    FROM (%s) new LEFT JOIN {{order_milestones}} old USING (order_id)
"""
_TIMINGS_SQL = """
    SELECT *, bigint(datediff(date(shipped_at), date(placed_at))) AS days_to_ship
    FROM {{order_milestones}}
"""

_STAGED_ORDERS_SQL = """
    SELECT id, updated_at, loaded_at, row_seq FROM {{raw_orders}} WHERE id IS NOT NULL
"""
_STAGED_PAYMENTS_SQL = """
    SELECT id, order_id, amount, created_at, loaded_at, row_seq
    FROM {{raw_payments}} WHERE id IS NOT NULL
"""
_ORDER_TOTALS_SQL = """
    SELECT id AS order_id, amount
    FROM {{orders}}
    LEFT JOIN (SELECT order_id AS id, sum(amount) AS amount FROM {{payments}} GROUP BY order_id)
    USING (id)
"""


def milestone_models(data: ShopData) -> list[Model]:
    """Define an incremental model of when each order first reached each status, plus a view on it.

    Incremental runs process only new loads.
    """
    incremental_sql = _INCREMENTAL_MILESTONES_SQL % (
        _MILESTONES_SQL % _NEW_LOADS_FILTER
    )
    return [
        _raw_view(data, "raw_orders"),
        Incremental(
            "order_milestones",
            _MILESTONES_SQL % "true",
            key="order_id",
            later=incremental_sql,
        ),
        View("order_timings", _TIMINGS_SQL),
    ]


def gated_totals_models(data: ShopData) -> list[Model]:
    """Define order payment totals in cents, gated by a rule across staged orders and payments."""
    merge_rule = MergeRule(ARRIVAL_ORDER, transient=ARRIVAL_ORDER)
    return [
        _raw_view(data, "raw_orders"),
        _raw_view(data, "raw_payments"),
        Table("orders", _STAGED_ORDERS_SQL, "id", merge_rule),
        Table("payments", _STAGED_PAYMENTS_SQL, "id", merge_rule),
        Rule("late_payments", late_payments, needs=["payments", "orders"]),
        Table("order_totals", _ORDER_TOTALS_SQL, "order_id", after=["late_payments"]),
    ]


def late_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return payments made more than 90 days after their order's last update.

    The join must tolerate skew, since a single order may have most of the payments.
    """
    order_updates = orders.selectExpr("id AS order_id", "updated_at")
    joined_df = lookup_join(payments, order_updates, "order_id", "inner")
    return joined_df.filter("created_at > updated_at + INTERVAL 90 DAYS")


def _raw_view(data: ShopData, name: str) -> View:
    where_clause = (
        f"WHERE loaded_at <= {literal(data.loaded_until)}" if data.loaded_until else ""
    )
    return View(name, f"SELECT * FROM parquet.{quote(data.path(name))} {where_clause}")
