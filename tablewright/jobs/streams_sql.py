"""DuckDB SQL queries for the expected results of ``streams`` jobs with no batch equivalent."""

from tablewright.jobs.shared_sql import METHODS, current

CURRENT_PAYMENTS = f"SELECT * FROM {current('raw_payments')}"

FAILURES_PER_LOAD = f"""
SELECT loaded_at, count(*) AS row_count, count(*) - count(id) AS null_ids,
       count(*) - count(amount) AS null_amounts,
       count(*) FILTER (payment_method NOT IN {METHODS}) AS unlisted_methods,
       count(order_id) - count(known_id) AS unknown_orders,
       count(*) - count(DISTINCT row_seq) AS repeated_rows
FROM raw_payments LEFT JOIN (SELECT DISTINCT id AS known_id FROM raw_orders) ON order_id = known_id
GROUP BY loaded_at
"""
