"""DuckDB reference queries that compute the expected results of the ``functions`` jobs."""

from tablewright.jobs.shared_sql import current

NOTE_METRICS = """
SELECT shipment_id, length(note)::INT AS note_chars, strlen(note)::INT AS note_bytes,
       coalesce(instr(note, 'fragile'), 0)::INT AS fragile_at,
       CASE WHEN shown_chars = 0 THEN '' WHEN shown_chars > 0 THEN right(tracking_code, shown_chars)
           END AS shown_code
FROM shipments
"""

REWRITTEN_TEXTS = """
SELECT shipment_id,
       CASE WHEN route_sep <> '' THEN replace(route, route_sep, '/') ELSE route END AS route_text,
       destination.postcode || ' ' || destination.city AS address,
       'ref:' || tracking_code AS prefixed_code, tracking_code || '-R' AS suffixed_code
FROM shipments
"""

ROUTE_HUBS = """
SELECT shipment_id, hubs[1] AS first_hub, hubs[2] AS second_hub, hubs[3] AS third_hub,
       hubs[-1] AS last_hub
FROM (
    SELECT *, CASE WHEN route_sep <> '' THEN string_split(route, route_sep) ELSE [route] END AS hubs
    FROM shipments)
"""

CUSTOMER_HASHES = f"""
SELECT id, md5(id::VARCHAR) AS id_hash, md5(first_name) AS first_name_hash,
       md5(last_name) AS last_name_hash
FROM {current("raw_customers")}
"""

DUE_TIMES = """
WITH promises AS (
    SELECT shipment_id, created_at, coalesce(try_cast(promised_in AS INT), 0)::BIGINT AS n,
           CASE WHEN regexp_full_match(promised_unit, '[A-Za-z]+')
                THEN regexp_replace(lower(promised_unit), 's$', '') END AS unit
    FROM shipments),
added AS (
    SELECT shipment_id, created_at + INTERVAL 1 HOUR AS cutoff_at,
           try(created_at + CASE unit
               WHEN 'year' THEN to_months((n * 12)::INT) WHEN 'quarter' THEN to_months((n * 3)::INT)
               WHEN 'month' THEN to_months(n::INT) WHEN 'week' THEN to_hours(n * 168)
               WHEN 'day' THEN to_hours(n * 24) WHEN 'hour' THEN to_hours(n)
               WHEN 'minute' THEN to_minutes(n) WHEN 'second' THEN to_microseconds(n * 1000000)
               WHEN 'millisecond' THEN to_microseconds(n * 1000)
               WHEN 'microsecond' THEN to_microseconds(n) END) AS due_at
    FROM promises)
SELECT shipment_id, CASE WHEN year(due_at) BETWEEN 1 AND 9999 THEN due_at END AS due_at,
       CASE WHEN year(cutoff_at) BETWEEN 1 AND 9999 THEN cutoff_at END AS cutoff_at
FROM added
"""

_PERIOD_STARTS = ", ".join(
    f"date_trunc('{unit}', created_at)::TIMESTAMP AS {unit}_start"
    for unit in ("year", "quarter", "month", "week", "day", "hour", "minute")
)

CALENDAR_PERIODS = f"""
SELECT shipment_id, {_PERIOD_STARTS}, last_day(created_at) AS month_end,
       (quarter_start + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end,
       make_date(year(created_at), 12, 31) AS year_end
FROM shipments
"""

_BOUNDARIES = ", ".join(
    f"date_sub('{unit}', date_trunc('{unit}', created_at), date_trunc('{unit}', delivered_at))"
    f" AS diff_{suffix}"
    for unit, suffix in {
        "year": "years",
        "quarter": "quarters",
        "month": "months",
        "week": "weeks",
        "day": "days",
        "hour": "hours",
        "minute": "minutes",
        "second": "seconds",
        "millisecond": "millis",
        "microsecond": "micros",
    }.items()
)

BOUNDARIES_CROSSED = f"SELECT shipment_id, {_BOUNDARIES} FROM shipments"

COMPARISONS_TO_NOW = """
SELECT shipment_id, created_at < make_timestamp(epoch_us(now())) AS created_in_past,
       delivered_at::DATE < make_timestamp(epoch_us(now()))::DATE AS delivered_before_today
FROM shipments
"""

SHIPMENT_ARRAYS = """
SELECT shipment_id, [quoted_cents, billed_cents] AS charges,
       CASE WHEN tags IS NOT NULL THEN list_append(tags, 'checked') END AS tags_checked,
       list_concat(coalesce(tags, []), [carrier, tracking_code]) AS all_labels
FROM shipments
"""

PARSED_CUSTOMS_VALUES = r"""
SELECT shipment_id,
       CASE WHEN text SIMILAR TO '[+-]?[0-9]+' THEN try_cast(text AS BIGINT) END AS as_bigint,
       CASE WHEN text SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?'
            THEN try_cast(try_cast(text AS DECIMAL(38, 9)) AS DECIMAL(22, 9)) END AS as_numeric,
       CASE WHEN text SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'
             AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS as_double,
       CASE lower(text) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_boolean,
       CASE WHEN text SIMILAR TO '\d{4}-\d\d-\d\d'
             AND text NOT LIKE '0000%' THEN try_cast(text AS DATE) END AS as_date,
       CASE WHEN text SIMILAR TO '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?Z?)?'
             AND text NOT LIKE '0000%' THEN try_cast(text AS TIMESTAMP) END AS as_timestamp
FROM (SELECT shipment_id, trim(customs_text, ' ') AS text FROM shipments)
"""

PORTABLE_VALUES = """
SELECT shipment_id, order_id::VARCHAR AS order_text, shown_chars::BIGINT AS shown_int,
       try_cast(trunc(weight_kg) AS BIGINT) AS weight_whole, billed_cents::DOUBLE AS billed_float,
       try_cast(billed_cents AS DECIMAL(22, 9)) AS billed_numeric, billed_cents <> 0 AS is_billed,
       created_at::DATE::TIMESTAMP AS created_midnight, is_signed::VARCHAR AS signed_text
FROM shipments
"""
