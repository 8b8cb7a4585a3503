"""Brute-force DuckDB queries that compute the expected results of the ``history`` jobs."""

from tablewright.jobs.snapshots_sql import DATED_ORDER_CHANGES

_LATEST_VERSION_ORDER = "ORDER BY scd_valid_from DESC, scd_id DESC"

CATALOGUE_AT_MONTH_STARTS = f"""
SELECT as_of, product_id, scd_id, product_name, category, price_cents
FROM generate_series(TIMESTAMP '2023-11-01', TIMESTAMP '2024-03-01', INTERVAL 1 MONTH) times(as_of)
JOIN product_history ON scd_valid_from <= as_of AND coalesce(scd_valid_to, 'infinity') > as_of
QUALIFY row_number() OVER (PARTITION BY as_of, product_id {_LATEST_VERSION_ORDER}) = 1
"""

SHIPMENTS_WITH_PRICE_AT_CREATION = f"""
SELECT shipment_id, s.product_id, created_at, scd_id, category, price_cents
FROM shipments s LEFT JOIN product_history h
  ON h.product_id = s.product_id AND scd_valid_from <= created_at
 AND coalesce(scd_valid_to, 'infinity') > created_at
QUALIFY row_number() OVER (PARTITION BY shipment_id {_LATEST_VERSION_ORDER}) = 1
"""

STATUS_DURATIONS = f"""
WITH starts AS (
    SELECT * FROM {DATED_ORDER_CHANGES}
    QUALIFY row(status) IS DISTINCT FROM
            lag(row(status)) OVER (PARTITION BY id ORDER BY updated_at)),
stays AS (
    SELECT status, date_diff('microsecond', updated_at,
                             lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at)) AS micros
    FROM starts)
SELECT status, count(*) - count(micros) AS open_stays, count(micros) AS closed_stays,
       avg(micros) / 3600000000 AS mean_hours, max(micros) / 3600000000 AS max_hours
FROM stays WHERE status IS NOT NULL GROUP BY status
"""

HISTORY_PROBLEMS = """
SELECT scd_id, product_id, 'no_start' AS problem FROM product_history WHERE scd_valid_from IS NULL
UNION ALL
SELECT scd_id, product_id, 'inverted' FROM product_history WHERE scd_valid_to < scd_valid_from
UNION ALL
SELECT scd_id, product_id, 'several_open' FROM product_history WHERE scd_valid_to IS NULL
QUALIFY count(*) OVER (PARTITION BY product_id) > 1
UNION ALL
SELECT DISTINCT a.scd_id, product_id, 'overlap'
FROM product_history a JOIN product_history b USING (product_id)
WHERE a.scd_id <> b.scd_id AND a.scd_valid_from IS NOT NULL AND b.scd_valid_from IS NOT NULL
  AND greatest(a.scd_valid_from, b.scd_valid_from)
      < least(coalesce(a.scd_valid_to, 'infinity'), coalesce(b.scd_valid_to, 'infinity'))
"""
