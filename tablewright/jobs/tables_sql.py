"""DuckDB reference queries that produce the expected results of the jobs in ``tables``."""

from tablewright.jobs.shared_sql import current

PRODUCT_PRICES = "SELECT product_id, category, price_cents FROM products"

SHIPPED_PRODUCTS = """
SELECT shipment_id, created_at, order_id, product_name, destination.city, destination.postcode,
       len(tags)::INT AS tag_count
FROM shipments LEFT JOIN products USING (product_id) WHERE created_at IS NOT NULL
"""

LAST_ACCOUNT_EXTRACT = """
SELECT customer_id, email, tier, city, extracted_at FROM account_extracts
WHERE extracted_at = (SELECT max(extracted_at) FROM account_extracts)
"""

CUSTOMER_NAMES = (
    f"SELECT id AS customer_id, first_name, last_name FROM {current('raw_customers')}"
)

ORDERS_BY_DATE_RANGE = f"""
SELECT id, user_id, order_date, status,
       (order_date >= '2023-12-01')::INT + (order_date >= '2024-01-15')::INT
           + (order_date >= '2024-03-01')::INT AS partition_no
FROM {current("raw_orders")} WHERE order_date IS NOT NULL
"""

SHIPMENTS_BY_ID_RANGE = """
SELECT shipment_id, order_id, carrier, created_at,
       ((shipment_id - low) * 16 // (high - low + 1))::INT AS partition_no
FROM (
    SELECT *, (min(shipment_id) OVER ())::HUGEINT AS low, max(shipment_id) OVER () AS high
    FROM shipments)
"""

UNEXPIRED_SHIPMENTS = """
SELECT shipment_id, order_id, carrier, created_at FROM shipments
WHERE created_at IS NULL OR created_at > TIMESTAMP '2024-03-02 02:00:00'
"""
