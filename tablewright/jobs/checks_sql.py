"""DuckDB queries that define the expected results of the jobs in ``checks``."""

from tablewright.jobs.shared_sql import SHIPMENT_COLUMNS, STATUSES, current

INVALID_STATUSES = f"""
SELECT status AS value_field, count(*) AS n_records FROM raw_orders
WHERE status NOT IN {STATUSES} GROUP BY status
"""

UNKNOWN_CUSTOMERS = """
SELECT user_id AS from_field FROM raw_orders o
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.id = o.user_id)
"""

DUPLICATE_TRACKING_CODES = """
SELECT tracking_code AS unique_field, count(*) AS n_records FROM shipments
WHERE tracking_code IS NOT NULL GROUP BY tracking_code HAVING count(*) > 1
"""

PAYMENTS_WITHOUT_AMOUNT = "SELECT * FROM raw_payments WHERE amount IS NULL"

INVALID_PAYMENT_KEYS = """
SELECT id, created_at, count(*) AS n_records,
       CASE WHEN id IS NULL OR created_at IS NULL THEN 'null_key' ELSE 'repeated' END AS problem
FROM raw_payments GROUP BY id, created_at HAVING problem = 'null_key' OR count(*) > 1
"""

MISBILLED_SHIPMENTS = """
SELECT shipment_id, billed_cents AS actual, quoted_cents AS expected FROM shipments
WHERE billed_cents IS DISTINCT FROM quoted_cents
"""

BUSINESS_RULE_RESULTS = f"""
WITH o AS {current("raw_orders")}, p AS {current("raw_payments")}
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
    SELECT 'payment_before_order' AS test_name, count(*) AS failures
    FROM p JOIN o ON p.order_id = o.id WHERE created_at::DATE < order_date
    UNION ALL
    SELECT 'negative_order_total', count(*) FROM o
    WHERE (SELECT sum(amount) FROM p WHERE p.order_id = o.id) < 0
    UNION ALL
    SELECT 'completed_without_payment', count(*) FROM o
    WHERE status = 'completed' AND NOT EXISTS (SELECT 1 FROM p WHERE p.order_id = o.id)
    UNION ALL
    SELECT 'order_after_load', count(*) FROM o WHERE order_date > loaded_at::DATE)
"""

EXACT_KEY_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, loaded_at, count(*) AS row_count,
           count(*) - count(id) AS null_keys, count(DISTINCT id) AS distinct_keys
    FROM {table} GROUP BY loaded_at
    """ for table in ("raw_customers", "raw_orders", "raw_payments"))


def _build_diff_sql(label: str, columns: str, null_safe: bool) -> str:
    operator = "IS NOT DISTINCT FROM" if null_safe else "="
    join_condition = " AND ".join(
        f"a.{column} {operator} b.{column}" for column in columns.split(", ")
    )
    return f"""
    SELECT '{label}' AS compared_columns, {null_safe} AS null_safe,
           (SELECT count(*) FROM shipments) - (SELECT count(*) FROM shipment_mirror)
               AS row_count_difference,
           (SELECT count(*) FROM shipments a ANTI JOIN shipment_mirror b ON {join_condition})
               + (SELECT count(*) FROM shipment_mirror b ANTI JOIN shipments a ON {join_condition})
               AS num_mismatched
    """


MIRROR_DIFFERENCE = " UNION ALL ".join(
    _build_diff_sql(label, columns, null_safe)
    for label, columns in (
        ("all", SHIPMENT_COLUMNS),
        ("chosen", "shipment_id, billed_cents"),
    )
    for null_safe in (True, False)
)

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN bool_or(s.{column} IS DISTINCT FROM m.{column}) THEN '{column}' END"
    for column in ("order_id", "carrier", "delivered_at", "billed_cents")
)

MIRROR_DIFFERENCE_BY_KEY = f"""
WITH compared AS (
    SELECT coalesce(s.shipment_id, m.shipment_id) AS shipment_id, count(s.shipment_id) AS own_rows,
           count(m.shipment_id) AS mirror_rows, concat_ws(',', {_CHANGED_COLUMNS}) AS differing
    FROM shipments s FULL JOIN shipment_mirror m ON s.shipment_id = m.shipment_id GROUP BY 1)
SELECT shipment_id,
       CASE WHEN mirror_rows = 0 THEN 'missing' WHEN own_rows = 0 THEN 'extra'
            WHEN differing <> '' THEN 'changed' WHEN mirror_rows > 1 THEN 'repeated' END AS verdict,
       mirror_rows, CASE WHEN verdict = 'changed' THEN differing END AS changed_columns
FROM compared WHERE shipment_id IS NOT NULL AND verdict IS NOT NULL
"""
