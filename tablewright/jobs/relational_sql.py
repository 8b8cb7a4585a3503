"""DuckDB SQL queries for the expected results of the ``relational`` jobs."""

from tablewright.jobs.marts_sql import build_mart_ctes
from tablewright.jobs.shared_sql import SHIPMENT_COLUMNS, STATUSES, current

STAGED_ORDERS = f"WITH {build_mart_ctes()} SELECT * FROM stg_orders"

DELIVERY_STATES = """
SELECT shipment_id,
       CASE WHEN delivered_at IS NULL THEN 'in_transit'
            WHEN delivered_at < created_at THEN 'suspect'
            WHEN is_signed THEN 'signed' ELSE 'delivered' END AS delivery_state,
       coalesce(billed_cents, quoted_cents, 0) AS charge_cents,
       coalesce(carrier, 'unknown') AS carrier_label
FROM shipments
"""

CHANGES_TO_FOLLOW_UP = f"""
SELECT id, user_id, order_date, status, row_seq FROM raw_orders
WHERE id IS NOT NULL AND order_date >= DATE '2024-01-01'
  AND (status IN ('return_pending', 'returned') OR status NOT IN {STATUSES} OR user_id IS NULL)
"""

BILLED_AS_QUOTED = """
SELECT shipment_id, quoted_cents, billed_cents FROM shipments
WHERE billed_cents IS NOT DISTINCT FROM quoted_cents
"""

LATE_PAYMENTS = f"""
SELECT p.id AS payment_id, order_id, user_id AS customer_id, order_date, created_at AS paid_at,
       amount AS amount_cents
FROM {current("raw_payments")} p JOIN {current("raw_orders")} o ON p.order_id = o.id
WHERE created_at::DATE > order_date
"""

ORDERS_WITH_NAMES = f"""
WITH {build_mart_ctes()} SELECT * FROM stg_orders LEFT JOIN stg_customers USING (customer_id)
"""

CUSTOMERS_WITHOUT_ORDERS = f"""
WITH {build_mart_ctes()} SELECT * FROM stg_customers ANTI JOIN stg_orders USING (customer_id)
"""

SHIPMENTS_PER_PRODUCT = """
SELECT product_id, count(*) AS shipment_count, min(created_at) AS first_shipped_at,
       max(created_at) AS last_shipped_at, sum(billed_cents)::BIGINT AS billed_cents
FROM shipments WHERE product_id IS NOT NULL GROUP BY product_id
"""

PAYMENTS_PER_ORDER = (
    f"WITH {build_mart_ctes()} SELECT * FROM paid WHERE order_id IS NOT NULL"
)

ORDER_SHARES = f"""
WITH o AS {current("raw_orders")}
SELECT user_id AS customer_id, count(*) AS order_count, (SELECT count(*) FROM o) AS all_orders,
       count(*) / (SELECT count(*) FROM o) AS order_share
FROM o WHERE user_id IS NOT NULL GROUP BY user_id
"""

SHIPMENT_FLAGS_PER_ORDER = """
SELECT order_id, bool_or(is_signed) AS any_signed,
       bool_or(billed_cents = quoted_cents) AS any_billed_as_quoted
FROM shipments WHERE order_id IS NOT NULL GROUP BY order_id
"""

CITIES_PER_POSTCODE = """
SELECT destination.postcode, list_distinct(list(destination.city)) AS cities,
       count(*) AS shipment_count
FROM shipments WHERE destination.postcode IS NOT NULL GROUP BY 1
"""

BOTH_FEEDS = f"""
SELECT 'shipments' AS origin, {SHIPMENT_COLUMNS}, tracking_code, NULL AS locker_code FROM shipments
UNION ALL
SELECT 'shipment_updates', {SHIPMENT_COLUMNS}, NULL, locker_code FROM shipment_updates
"""

ONLY_IN_MIRROR = (
    f"SELECT * FROM shipment_mirror EXCEPT SELECT {SHIPMENT_COLUMNS} FROM shipments"
)

ALSO_IN_MIRROR = (
    f"SELECT {SHIPMENT_COLUMNS} FROM shipments INTERSECT SELECT * FROM shipment_mirror"
)
