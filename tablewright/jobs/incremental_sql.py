"""DuckDB reference queries that compute the expected results of the ``incremental`` jobs."""

from tablewright.jobs.shared_sql import (
    METHODS,
    SHIPMENT_COLUMNS,
    current,
    current_at_each_run,
    qualify_latest_arrival,
)

_ORDER_COLUMNS = "id, user_id, order_date, status, updated_at, loaded_at"

LAST_LOADED_ORDERS = f"SELECT {_ORDER_COLUMNS} FROM {current('raw_orders')}"

LAST_LOADED_CUSTOMERS = f"SELECT * EXCLUDE (row_seq) FROM {current('raw_customers')}"

ORDERS_AFTER_WATERMARK = f"""
WITH RECURSIVE delivered AS (
    SELECT *, dense_rank() OVER (ORDER BY loaded_at) AS run FROM raw_orders WHERE id IS NOT NULL),
marks(run, mark) AS (
    SELECT 1::BIGINT, NULL::TIMESTAMP
    UNION ALL
    SELECT run + 1, greatest(max(mark), max(taken)) FROM (
        SELECT m.run, mark, arg_max_null(updated_at, row_seq) AS taken
        FROM marks m LEFT JOIN delivered d ON d.run = m.run AND (mark IS NULL OR updated_at > mark)
        WHERE m.run < (SELECT max(run) FROM delivered)
        GROUP BY m.run, mark, id)
    GROUP BY run)
SELECT {_ORDER_COLUMNS} FROM delivered JOIN marks USING (run)
WHERE mark IS NULL OR updated_at > mark {qualify_latest_arrival("id")}
"""

LAST_UPDATED_ORDERS = f"""
SELECT {_ORDER_COLUMNS} FROM raw_orders WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, loaded_at DESC, row_seq DESC) = 1
"""

MERGED_PAYMENTS = f"""
SELECT id, created_at, order_id, payment_method, amount,
       CASE WHEN loaded_at < (SELECT max(loaded_at) FROM raw_payments) THEN 'kept'
            WHEN min(loaded_at) OVER (PARTITION BY id, created_at) < loaded_at THEN 'replaced'
            ELSE 'inserted' END AS merge_action
FROM raw_payments WHERE id IS NOT NULL AND created_at IS NOT NULL {qualify_latest_arrival("id, created_at")}
"""

CUSTOMER_ACTIVITY = """
SELECT user_id, count(*) AS change_rows, count(*) FILTER (status = 'returned') AS returned_rows,
       count(DISTINCT loaded_at) AS loads_seen, max(loaded_at) AS last_loaded_at
FROM (SELECT DISTINCT * FROM raw_orders) WHERE user_id IS NOT NULL GROUP BY user_id
"""

ACCOUNTS_SINCE_REFRESH = """
SELECT customer_id, email, tier, city, extracted_at FROM account_extracts
WHERE extracted_at >= '2024-02-01'
   OR (SELECT max(extracted_at) FROM account_extracts) < '2024-02-01'
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY customer_id)
"""

LATEST_STOCK = """
SELECT DISTINCT product_id, warehouse, on_hand, shelf, extracted_at FROM stock_extracts
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY product_id, warehouse)
"""

ORDERS_BY_MONTH = f"""
SELECT id, user_id, order_date, status, date_trunc('month', order_date)::DATE AS order_month
FROM {current("raw_orders")}
"""

VALID_PAYMENTS = f"""
SELECT id, order_id, payment_method, amount, loaded_at FROM raw_payments p
WHERE id IS NOT NULL AND amount IS NOT NULL
  AND (payment_method IS NULL OR payment_method IN {METHODS})
  AND (order_id IS NULL OR EXISTS (
      SELECT 1 FROM raw_orders o WHERE o.id = p.order_id AND o.loaded_at <= p.loaded_at))
{qualify_latest_arrival("id")}
"""

CUSTOMERS_MART_WITH_CHANGE_TIME = f"""
WITH runs AS (
    SELECT loaded_at AS run_at FROM raw_customers
    UNION SELECT loaded_at FROM raw_orders UNION SELECT loaded_at FROM raw_payments),
paid AS (
    SELECT run_at, order_id AS id, sum(amount // 100) AS dollars
    FROM {current_at_each_run("raw_payments")} GROUP BY run_at, order_id),
ordered AS (
    SELECT run_at, user_id AS customer_id, min(order_date) AS first_order,
           max(order_date) AS most_recent_order, count(*) AS number_of_orders,
           sum(dollars)::BIGINT AS customer_lifetime_value
    FROM {current_at_each_run("raw_orders")} LEFT JOIN paid USING (run_at, id)
    GROUP BY run_at, user_id),
states AS (
    SELECT *, row(first_name, last_name, first_order, most_recent_order, number_of_orders,
                  customer_lifetime_value) AS state
    FROM (SELECT run_at, id AS customer_id, first_name, last_name
          FROM {current_at_each_run("raw_customers")})
    LEFT JOIN ordered USING (run_at, customer_id)),
changed AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY run_at))
SELECT * EXCLUDE (run_at, state), run_at AS changed_at FROM changed
QUALIFY run_at = max(run_at) OVER (PARTITION BY customer_id)
"""

DAILY_REVENUE = f"""
WITH runs AS (SELECT DISTINCT loaded_at AS run_at FROM raw_payments),
days AS (
    SELECT created_at::DATE AS payment_date, count(*) AS payment_count,
           sum(amount)::BIGINT AS amount_cents, run_at AS computed_at
    FROM {current_at_each_run("raw_payments")} WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT * FROM days d
WHERE NOT EXISTS (
    SELECT 1 FROM days e
    WHERE e.computed_at < d.computed_at AND e.payment_date - 3 > d.payment_date)
QUALIFY computed_at = max(computed_at) OVER (PARTITION BY payment_date)
"""


def _build_shipment_merge_sql(columns: str, update_filter: str = "true") -> str:
    return f"""
    WITH delta AS (
        SELECT * FROM shipment_updates WHERE shipment_id IS NOT NULL AND {update_filter}
        QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY row_seq DESC) = 1)
    SELECT {columns} FROM (
        SELECT * FROM shipments ANTI JOIN delta USING (shipment_id)
        UNION ALL BY NAME
        SELECT delta.*, note FROM delta LEFT JOIN shipments USING (shipment_id))
    """


SHIPMENTS_WITH_TARGET_COLUMNS = _build_shipment_merge_sql(SHIPMENT_COLUMNS)
SHIPMENTS_WITH_ALL_COLUMNS = _build_shipment_merge_sql(
    f"{SHIPMENT_COLUMNS}, note, locker_code"
)
SHIPMENTS_WITH_SOURCE_COLUMNS = _build_shipment_merge_sql(
    f"{SHIPMENT_COLUMNS}, locker_code"
)
SHIPMENTS_WITHOUT_LOCKER_UPDATES = _build_shipment_merge_sql(
    SHIPMENT_COLUMNS, "locker_code IS NULL"
)

ORDERS_AFTER_DAILY_BATCHES = """
SELECT id, user_id, order_date, status, updated_at,
       CASE WHEN updated_at >= TIMESTAMP '2024-04-01' THEN 31
            WHEN updated_at >= TIMESTAMP '2024-03-01' THEN day(updated_at)
            ELSE 0 END::INT AS batch_no
FROM raw_orders WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, loaded_at DESC, row_seq DESC) = 1
"""

ORDER_MILESTONES = """
SELECT id AS order_id,
       min(updated_at) FILTER (status = 'placed') AS placed_at,
       min(updated_at) FILTER (status = 'shipped') AS shipped_at,
       min(updated_at) FILTER (status = 'completed') AS completed_at,
       min(updated_at) FILTER (status = 'returned') AS returned_at,
       max(loaded_at) AS last_loaded_at,
       shipped_at::DATE - placed_at::DATE AS days_to_ship
FROM raw_orders WHERE id IS NOT NULL GROUP BY id
"""

ORDER_ARCHIVE = f"""
SELECT loaded_at, id, user_id, order_date, status,
       CASE WHEN loaded_at >= TIMESTAMP '2024-02-01' THEN updated_at END AS updated_at
FROM raw_orders WHERE id IS NOT NULL {qualify_latest_arrival("loaded_at, id")}
"""
