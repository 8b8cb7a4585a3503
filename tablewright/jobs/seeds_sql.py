"""DuckDB SQL queries for the expected results of the ``seeds`` jobs."""

_FIELD = r'("([^"]|"")*"|[^",\r\n]*)'
_INTEGER = "[+-]?[0-9]+"
_NUMBER = _INTEGER + r"(\.[0-9]+)?"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS_AND_MINUTES = "([01][0-9]|2[0-3]):[0-5][0-9]"
_TIME = _HOURS_AND_MINUTES + ":[0-5][0-9]"
_FRACTION = r"(\.[0-9]{1,6})?"
_ZONE = f"(Z|[+-]{_HOURS_AND_MINUTES})?"
_PRICE = r"[+-]?[0-9]{1,13}(\.[0-9]{1,9})?"


def _parse_fields_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '{_FIELD}(,{_FIELD})*') THEN [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all({expr} || ',', '{_FIELD},', 1)] END"""


def _select_records_sql(file_name: str) -> str:
    return f"(SELECT *, {_parse_fields_sql('record')} AS c FROM csv_records WHERE file_name = '{file_name}')"


def _parse_integer_sql(expr: str, suffix_pattern: str = "") -> str:
    return f"""(CASE WHEN regexp_full_match({expr}, '{_INTEGER}{suffix_pattern}')
        THEN try_cast(split_part({expr}, '.', 1) AS BIGINT) END)"""


def _parse_whole_number_sql(expr: str) -> str:
    return _parse_integer_sql(expr, r"(\.0+)?")


def _is_valid_date_sql(expr: str, suffix_pattern: str = "") -> str:
    return f"""(regexp_full_match({expr}, '{_DATE}{suffix_pattern}') AND {expr} NOT LIKE '0000%'
        AND try_cast({expr}[1:10] AS DATE) IS NOT NULL)"""


def _parse_utc_timestamp_sql(expr: str) -> str:
    offset = f"regexp_extract({expr}, '[+-]..:..$')"
    offset_minutes = f"try_cast({offset}[1:3] AS INT) * 60 + try_cast({offset}[1] || {offset}[5:6] AS INT)"
    local_timestamp = (
        f"try_cast(regexp_replace({expr}, '(Z|[+-]..:..)$', '') AS TIMESTAMP)"
    )
    return f"({local_timestamp} - to_minutes(coalesce({offset_minutes}, 0)))"


INFERRED_TYPES = f"""
WITH files AS (SELECT file_name, {_parse_fields_sql("header")} AS header FROM csv_files),
named AS (
    SELECT file_name, unnest(header) AS column_name, generate_subscripts(header, 1) AS column_no
    FROM files),
cells AS (
    SELECT file_name, unnest(c) AS cell, generate_subscripts(c, 1) AS column_no
    FROM (SELECT file_name, {_parse_fields_sql("record")} AS c FROM csv_records) JOIN files USING (file_name)
    WHERE len(c) = len(header))
SELECT file_name, column_no::INT AS column_no, column_name, count(cell) AS filled_cells,
       CASE count(cell)
           WHEN count({_parse_whole_number_sql("cell")}) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(cell, '{_NUMBER}')) THEN 'double'
           WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
           WHEN count(*) FILTER ({_is_valid_date_sql("cell")}) THEN 'date'
           WHEN count(*) FILTER ({_is_valid_date_sql("cell", f"([T ]{_TIME}{_FRACTION}{_ZONE})?")})
               THEN 'timestamp'
           ELSE 'string' END AS inferred_type
FROM named LEFT JOIN cells USING (file_name, column_no)
GROUP BY file_name, column_no, column_name
"""

LOAD_REPORT = f"""
WITH listed AS (SELECT file_name, primary_key, {_parse_fields_sql("header")} AS names FROM csv_files),
located AS (
    SELECT *, CASE WHEN primary_key IS NULL THEN [1] ELSE [
        list_position(names, part) FOR part IN string_split(replace(primary_key, ' ', ''), ',')]
        END AS places
    FROM listed),
files AS (
    SELECT * FROM located
    WHERE list_unique(names) = len(names) AND list_count(places) = len(places)),
judged AS (
    SELECT file_name, record_id, [c[place] FOR place IN places] AS key,
           CASE WHEN len(c) IS DISTINCT FROM len(names) THEN 'malformed'
                WHEN list_count(key) < len(key) THEN 'keyless' END AS fault
    FROM (SELECT *, {_parse_fields_sql("record")} AS c FROM csv_records) JOIN files USING (file_name)),
key_cells AS (
    SELECT file_name, record_id, fault, unnest(key) AS cell, generate_subscripts(key, 1) AS place
    FROM judged WHERE fault IS DISTINCT FROM 'malformed'),
key_values AS (
    SELECT *, CASE
        WHEN bool_and({_parse_whole_number_sql("cell")} IS NOT NULL) OVER part THEN {_parse_whole_number_sql("cell")}::VARCHAR
        WHEN bool_and(lower(cell) IN ('true', 'false')) OVER part THEN lower(cell)
        WHEN bool_and({_is_valid_date_sql("cell", f"([T ]{_TIME}{_FRACTION}{_ZONE})?")}) OVER part
            THEN {_parse_utc_timestamp_sql("cell")}::VARCHAR
        ELSE cell END AS value
    FROM key_cells WHERE cell IS NOT NULL WINDOW part AS (PARTITION BY file_name, place)),
keys AS (
    SELECT record_id, list(value ORDER BY place) AS stored_key
    FROM key_values WHERE fault IS NULL GROUP BY record_id)
SELECT file_name, len(names)::INT AS column_count, count(record_id) AS records,
       count(*) FILTER (fault = 'malformed') AS malformed,
       count(*) FILTER (fault = 'keyless') AS keyless, count(DISTINCT stored_key) AS stored_rows
FROM files LEFT JOIN judged USING (file_name) LEFT JOIN keys USING (record_id)
GROUP BY file_name, names
"""

VOUCHERS = f"""
SELECT {_parse_integer_sql("c[1]")} AS id, c[2]::DOUBLE AS amount, c[3]::BOOLEAN AS flag,
       c[4]::DATE AS created_on, c[5]::TIMESTAMP AS created_at, c[6] AS name
FROM {_select_records_sql("vouchers")}
WHERE len(c) = 6 AND id IS NOT NULL
  AND (c[2] IS NULL OR regexp_full_match(c[2], '{_NUMBER}'))
  AND (c[3] IS NULL OR lower(c[3]) IN ('true', 'false'))
  AND (c[4] IS NULL OR {_is_valid_date_sql("c[4]")})
  AND (c[5] IS NULL OR {_is_valid_date_sql("c[5]", "[T ]" + _TIME)})
QUALIFY record_id = max(record_id) OVER (PARTITION BY id)
"""

LOYALTY_CARDS = f"""
SELECT {_parse_integer_sql("c[1]")} AS card_id, c[2] AS card_code, c[3] AS opted_in, c[4] AS batch_label
FROM {_select_records_sql("loyalty_cards")}
WHERE len(c) = 8 AND card_id IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY card_id)
"""

SUPPORT_CALLS = f"""
SELECT {_parse_integer_sql("c[1]")} AS call_id,
       c[2][1:19]::TIMESTAMP - to_minutes(CASE WHEN length(c[2]) = 25
           THEN (c[2][20] || '1')::INT * (c[2][21:22]::INT * 60 + c[2][24:25]::INT) ELSE 0 END)
           AS started_at,
       split_part(c[3], ' ', 1)::BIGINT * 86400000000
           + epoch_us(('1970-01-01 ' || split_part(c[3], ' ', 2))::TIMESTAMP) AS duration_micros,
       c[4] AS remark
FROM {_select_records_sql("support_calls")}
WHERE len(c) = 4 AND call_id IS NOT NULL
  AND (c[2] IS NULL OR {_is_valid_date_sql("c[2]", "[T ]" + _TIME + _ZONE)} AND c[2][21:25] <= '18:00')
  AND (c[3] IS NULL OR regexp_full_match(c[3], '[0-9]{{1,5}} {_TIME}{_FRACTION}'))
QUALIFY record_id = max(record_id) OVER (PARTITION BY call_id)
"""

_VALIDATED_PRICES = f"""(
    SELECT *, CASE
        WHEN len(c) IS DISTINCT FROM 4 THEN 'malformed'
        WHEN c[1] IS NULL OR c[2] IS NULL THEN 'null_key'
        WHEN NOT regexp_full_match(c[3], '{_PRICE}')
          OR c[4] IS NOT NULL AND NOT {_is_valid_date_sql("c[4]")} THEN 'bad_value' END AS fault,
        coalesce(fault, CASE WHEN record_id < max(record_id) OVER (PARTITION BY fault, c[1], c[2])
                             THEN 'superseded' END) AS reason
    FROM {_select_records_sql("price_list")})"""

PRICES_WITH_RECORD_ID = f"""
SELECT c[1] AS region, c[2] AS sku, c[3]::DECIMAL(22, 9) AS price, c[4]::DATE AS valid_on, record_id
FROM {_VALIDATED_PRICES} WHERE reason IS NULL
"""

PRICES = f"SELECT * EXCLUDE (record_id) FROM ({PRICES_WITH_RECORD_ID})"

REJECTED_PRICES = f"SELECT record_id, record, reason FROM {_VALIDATED_PRICES} WHERE reason IS NOT NULL"
