"""DuckDB reference queries that compute the expected results of the ``marts`` jobs."""

from tablewright.jobs.shared_sql import (
    METHODS,
    STATUSES,
    current,
    current_at_each_run,
    version_id,
)

_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")
_METHOD_SUMS = ", ".join(
    f"sum(CASE WHEN payment_method = '{method}' THEN amount ELSE 0 END)::BIGINT AS {method}_amount"
    for method in _METHODS
)
_AMOUNTS = ", ".join([*(f"{method}_amount" for method in _METHODS), "amount"])


def build_mart_ctes() -> str:
    """Return the CTEs for the three staging models and both marts."""
    return f"""
    stg_customers AS (
        SELECT id AS customer_id, first_name, last_name FROM {current("raw_customers")}),
    stg_orders AS (
        SELECT id AS order_id, user_id AS customer_id, order_date, status
        FROM {current("raw_orders")}),
    stg_payments AS (
        SELECT id AS payment_id, order_id, payment_method, amount // 100 AS amount
        FROM {current("raw_payments")}),
    paid AS (
        SELECT order_id, {_METHOD_SUMS}, sum(amount)::BIGINT AS amount
        FROM stg_payments GROUP BY order_id),
    orders_mart AS (SELECT * FROM stg_orders LEFT JOIN paid USING (order_id)),
    customers_mart AS (
        SELECT * FROM stg_customers LEFT JOIN (
            SELECT customer_id, min(order_date) AS first_order,
                   max(order_date) AS most_recent_order, count(*) AS number_of_orders,
                   sum(amount)::BIGINT AS customer_lifetime_value
            FROM orders_mart GROUP BY customer_id) USING (customer_id))
    """


CUSTOMERS_MART = f"WITH {build_mart_ctes()} SELECT * FROM customers_mart"
ORDERS_MART = f"WITH {build_mart_ctes()} SELECT * FROM orders_mart"
STAGED_PAYMENTS = f"WITH {build_mart_ctes()} SELECT * FROM stg_payments"

MONTHLY_REVENUE = f"""
WITH {build_mart_ctes()}
SELECT date_trunc('month', order_date)::DATE AS month_start, last_day(order_date) AS month_end,
       count(*) AS order_count, count(DISTINCT customer_id) AS buyer_count,
       coalesce(sum(amount), 0)::BIGINT AS revenue,
       coalesce(sum(amount) FILTER (status IN ('return_pending', 'returned')), 0)::BIGINT
           AS returned_revenue
FROM orders_mart WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_DELIVERY_TIMES = """
SELECT carrier, date_trunc('week', created_at)::DATE AS week_start, count(*) AS shipment_count,
       count(days) AS delivered_count, avg(days) AS mean_days, max(days) AS max_days,
       bool_or(billed_cents > quoted_cents) AS any_overbilled
FROM (
    SELECT *, CASE WHEN delivered_at >= created_at THEN delivered_at::DATE - created_at::DATE END
                  AS days
    FROM shipments)
WHERE carrier IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
"""

_UNKNOWN_CUSTOMER = "customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers_mart)"
_KEYS = {
    "stg_customers": "customer_id",
    "stg_orders": "order_id",
    "stg_payments": "payment_id",
    "customers": "customer_id",
    "orders": "order_id",
}


def _build_test_sql(
    model: str, column: str, test_name: str, failure_clause: str
) -> str:
    relation = model if model.startswith("stg_") else f"{model}_mart"
    return f"""
        SELECT '{model}' AS model_name, '{column}' AS column_name, '{test_name}' AS test_name,
               count(*) AS failures
        FROM (SELECT {column} FROM {relation} {failure_clause})"""


_TESTS = [
    *(
        _build_test_sql(model, key, "unique", "GROUP BY 1 HAVING count(*) > 1")
        for model, key in _KEYS.items()
    ),
    *(
        _build_test_sql(model, key, "not_null", f"WHERE {key} IS NULL")
        for model, key in _KEYS.items()
    ),
    *(
        _build_test_sql("orders", column, "not_null", f"WHERE {column} IS NULL")
        for column in ("customer_id", *_AMOUNTS.split(", "))
    ),
    *(
        _build_test_sql(
            model,
            column,
            "accepted_values",
            f"WHERE {column} NOT IN {values} GROUP BY 1",
        )
        for model, column, values in (
            ("stg_orders", "status", STATUSES),
            ("orders", "status", STATUSES),
            ("stg_payments", "payment_method", METHODS),
        )
    ),
    _build_test_sql(
        "orders", "customer_id", "relationships", f"WHERE {_UNKNOWN_CUSTOMER}"
    ),
]

TEST_RESULTS = f"""
WITH {build_mart_ctes()}
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM ({" UNION ALL ".join(_TESTS)})
"""

GATED_BUILD_RESULTS = f"""
WITH {build_mart_ctes()},
counted AS (
    SELECT 'stg_customers' AS relation_name, 0 AS layer, count(*) AS n, 0::BIGINT AS bad
    FROM stg_customers
    UNION ALL SELECT 'stg_orders', 0, count(*), count(*) FILTER (status NOT IN {STATUSES})
    FROM stg_orders
    UNION ALL SELECT 'stg_payments', 0, count(*), count(*) FILTER (payment_method NOT IN {METHODS})
    FROM stg_payments
    UNION ALL SELECT 'customers', 1, count(*), 0 FROM customers_mart
    UNION ALL SELECT 'orders', 1, count(*),
                     count(*) FILTER (customer_id IS NULL OR {_UNKNOWN_CUSTOMER} OR amount IS NULL)
    FROM orders_mart
    UNION ALL SELECT 'orders_snapshot', 2, count(*), 0 FROM orders_mart),
gated AS (
    SELECT *, layer <= (SELECT coalesce(min(layer), 2) FROM counted WHERE bad > 0) AS built
    FROM counted)
SELECT relation_name,
       CASE WHEN NOT built THEN 'skipped' WHEN bad > 0 THEN 'failed' ELSE 'passed' END AS outcome,
       CASE WHEN built THEN n END AS row_count, CASE WHEN built THEN bad END AS bad_rows
FROM gated
"""

ORDERS_MART_HISTORY = f"""
WITH runs AS (SELECT loaded_at AS run_at FROM raw_orders UNION SELECT loaded_at FROM raw_payments),
paid AS (
    SELECT run_at, order_id, {_METHOD_SUMS}, sum(amount)::BIGINT AS amount
    FROM (SELECT * REPLACE (amount // 100 AS amount) FROM {current_at_each_run("raw_payments")})
    GROUP BY run_at, order_id),
states AS (
    SELECT *, row(customer_id, order_date, status, {_AMOUNTS}) AS state
    FROM (SELECT run_at, id AS order_id, user_id AS customer_id, order_date, status
          FROM {current_at_each_run("raw_orders")})
    LEFT JOIN paid USING (run_at, order_id)),
changed AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY run_at))
SELECT {version_id("order_id", "run_at")} AS scd_id, order_id, customer_id, order_date, status,
       {_AMOUNTS}, run_at AS scd_updated_at, run_at AS scd_valid_from,
       lead(run_at) OVER (PARTITION BY order_id ORDER BY run_at) AS scd_valid_to
FROM changed
"""

GATED_BUILD_LOG = f"""
WITH runs AS (SELECT loaded_at AS run_at FROM raw_orders UNION SELECT loaded_at FROM raw_payments),
judged AS (
    SELECT runs.run_at, count(DISTINCT o.id) AS row_count, sum(p.amount)::BIGINT AS amount_total,
           count(*) FILTER (p.created_at > o.updated_at + INTERVAL 2160 HOURS) AS failures
    FROM runs
    LEFT JOIN {current_at_each_run("raw_orders")} o ON o.run_at = runs.run_at
    LEFT JOIN {current_at_each_run("raw_payments")} p ON p.run_at = o.run_at AND p.order_id = o.id
    GROUP BY runs.run_at)
SELECT judged.run_at AS loaded_at, judged.failures,
       CASE WHEN judged.failures = 0 THEN 'built' ELSE 'skipped' END AS outcome,
       built.run_at AS built_at, built.row_count, built.amount_total
FROM judged
ASOF LEFT JOIN (FROM judged WHERE failures = 0) built ON judged.run_at >= built.run_at
"""
