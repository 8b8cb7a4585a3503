"""The shop's staging models and marts.

Marts aggregate before joining to avoid skew. A hot key, such as a customer with most of the orders
or an order with most of the payments, is then a single row on each side of every join.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright import functions as fn
from tablewright.shop.data import PAYMENT_METHODS, RETURN_STATUSES, ShopData


@dataclass(frozen=True, eq=False)
class StagingModel:
    """Column renames and unit conversions for a raw table with one row per id.

    Attributes:
        columns: Mapping from each staged column name to its raw column name.
        in_dollars: Staged columns converted from cents to whole dollars, truncating toward zero.
    """

    name: str
    source: str
    columns: Mapping[str, str]
    in_dollars: tuple[str, ...] = ()

    @property
    def view_query(self) -> str:
        return (
            "SELECT " + ", ".join(self._projection()) + " FROM {{" + self.source + "}}"
        )

    def without(self, column: str) -> StagingModel:
        """Return a copy of the model without ``column``, so it is neither read nor shuffled."""
        remaining_columns = {
            name: raw_name for name, raw_name in self.columns.items() if name != column
        }
        return replace(self, columns=remaining_columns)

    def of(self, raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Apply the staging projection to ``raw_df``, also selecting ``passthrough_columns``."""
        return raw_df.selectExpr(*self._projection(), *passthrough_columns)

    def read(self, data: ShopData) -> DataFrame:
        """Compute the model directly from the source data, without intermediate tables."""
        value_columns = (
            raw_name for raw_name in self.columns.values() if raw_name != "id"
        )
        return self.of(data.current(self.source, *value_columns))

    def _projection(self) -> list[str]:
        return [
            (
                f"{raw_name} div 100 AS {name}"
                if name in self.in_dollars
                else f"{raw_name} AS {name}"
            )
            for name, raw_name in self.columns.items()
        ]


STG_CUSTOMERS = StagingModel(
    "stg_customers",
    "raw_customers",
    {"customer_id": "id", "first_name": "first_name", "last_name": "last_name"},
)
STG_ORDERS = StagingModel(
    "stg_orders",
    "raw_orders",
    {
        "order_id": "id",
        "customer_id": "user_id",
        "order_date": "order_date",
        "status": "status",
    },
)
STG_PAYMENTS = StagingModel(
    "stg_payments",
    "raw_payments",
    {
        "payment_id": "id",
        "order_id": "order_id",
        "payment_method": "payment_method",
        "amount": "amount",
    },
    in_dollars=("amount",),
)
METHOD_AMOUNT_COLUMNS = tuple(f"{method}_amount" for method in PAYMENT_METHODS)


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Sum each order's payments, by accepted payment method and in total."""
    method_sums = fn.pivot_sums(
        "amount", "payment_method", PAYMENT_METHODS, "{}_amount"
    )
    per_order = payments.filter("order_id IS NOT NULL").groupBy("order_id")
    return per_order.agg(*method_sums, F.expr("sum(amount) AS amount"))


def orders_mart(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return every order with its payment amounts, which are null if it has no payments."""
    return orders.join(payments_per_order(payments), "order_id", "left")


def customers_mart(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return every customer with their first and last order dates, order count and lifetime value.

    These metrics are null for customers without orders.
    """
    per_customer = _with_payment_total(orders, payments).groupBy("customer_id")
    order_stats = per_customer.agg(
        F.expr("min(order_date) AS first_order"),
        F.expr("max(order_date) AS most_recent_order"),
        F.expr("count(*) AS number_of_orders"),
        F.expr("sum(amount) AS customer_lifetime_value"),
    )
    return customers.join(order_stats, "customer_id", "left")


def monthly_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute order count, buyer count, revenue and returned revenue for each month with orders."""
    returned_amount = F.when(F.col("status").isin(*RETURN_STATUSES), F.col("amount"))
    dated_orders = _with_payment_total(
        orders.filter("order_date IS NOT NULL"), payments
    )
    return dated_orders.groupBy(
        F.trunc("order_date", "month").alias("month_start"),
        fn.last_day("order_date").alias("month_end"),
    ).agg(
        F.expr("count(*) AS order_count"),
        F.expr("count(DISTINCT customer_id) AS buyer_count"),
        F.expr("coalesce(sum(amount), 0) AS revenue"),
        F.coalesce(F.sum(returned_amount), F.lit(0)).alias("returned_revenue"),
    )


def delivery_times(shipments: DataFrame) -> DataFrame:
    """Compute shipment volume, days to deliver and overbilling per carrier and week.

    A shipment whose delivery timestamp precedes its creation does not count as delivered.
    """
    is_delivered = F.expr("delivered_at >= created_at")
    delivery_days = F.when(
        is_delivered, fn.datediff("created_at", "delivered_at", "day")
    )
    week_start = fn.date_trunc("week", "created_at").cast("date").alias("week_start")
    valid_shipments = shipments.filter("carrier IS NOT NULL AND created_at IS NOT NULL")
    return valid_shipments.groupBy("carrier", week_start).agg(
        F.expr("count(*) AS shipment_count"),
        F.count(delivery_days).alias("delivered_count"),
        F.avg(delivery_days).alias("mean_days"),
        F.max(delivery_days).alias("max_days"),
        fn.bool_or(F.expr("billed_cents > quoted_cents")).alias("any_overbilled"),
    )


def _with_payment_total(orders: DataFrame, payments: DataFrame) -> DataFrame:
    totals = payments.groupBy("order_id").agg(F.expr("sum(amount) AS amount"))
    return orders.join(totals, "order_id", "left")
