"""DuckDB SQL queries for the expected results of the ``snapshots`` jobs.

These queries process all extracts at once, whereas the jobs merge them incrementally.
"""

from tablewright.jobs.shared_sql import (
    current,
    current_at_each_run,
    qualify_latest_arrival,
    version_id,
)

FIRST_ORDER_VERSIONS = f"""
SELECT {version_id("id", "updated_at")} AS scd_id, id, user_id, order_date, status, updated_at,
       updated_at AS scd_updated_at, updated_at AS scd_valid_from, NULL::TIMESTAMP AS scd_valid_to
FROM {current("raw_orders")}
"""

_ACCOUNT_WINDOW = "PARTITION BY customer_id ORDER BY extracted_at"


def _has_changed_sql(columns: str) -> str:
    return (
        f"row({columns}) IS DISTINCT FROM lag(row({columns})) OVER ({_ACCOUNT_WINDOW})"
    )


def _build_account_history_sql(
    columns: str, change_condition: str, valid_from: str = "extracted_at"
) -> str:
    return f"""
    SELECT * EXCLUDE (extracted_at) FROM (
        SELECT {version_id("customer_id", valid_from)} AS scd_id, customer_id, {columns},
               {valid_from} AS scd_updated_at, {valid_from} AS scd_valid_from,
               lead({valid_from}) OVER ({_ACCOUNT_WINDOW}) AS scd_valid_to, extracted_at
        FROM (SELECT * FROM account_extracts QUALIFY {change_condition}))
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY scd_id)
    """


ACCOUNTS_BY_UPDATE_TIME = _build_account_history_sql(
    "email, tier, city, credit_cents",
    f"""row_number() OVER ({_ACCOUNT_WINDOW}) = 1
        OR first_value(updated_at) OVER ({_ACCOUNT_WINDOW}) IS NOT NULL
        AND updated_at > max(updated_at) OVER (
            {_ACCOUNT_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
    "updated_at",
)

ACCOUNTS_BY_UPDATE_TIME_AND_PRESENCE = f"""
WITH runs AS (
    SELECT extracted_at, row_number() OVER in_order AS run, lead(extracted_at) OVER in_order AS next
    FROM (SELECT DISTINCT extracted_at FROM account_extracts)
    WINDOW in_order AS (ORDER BY extracted_at)),
stays AS (
    SELECT *, run - row_number() OVER ({_ACCOUNT_WINDOW}) AS stay
    FROM account_extracts JOIN runs USING (extracted_at)),
opening AS (
    SELECT *, arg_max_null(next, run) OVER (PARTITION BY customer_id, stay) AS left_at
    FROM stays WINDOW so_far AS (PARTITION BY customer_id, stay ORDER BY run)
    QUALIFY row_number() OVER so_far = 1 OR first_value(updated_at) OVER so_far IS NOT NULL
        AND updated_at > max(updated_at) OVER (
            so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT {version_id("customer_id", "updated_at")} AS scd_id, customer_id, tier, city,
       updated_at AS scd_updated_at, updated_at AS scd_valid_from,
       coalesce(lead(updated_at) OVER (PARTITION BY customer_id, stay ORDER BY run), left_at)
           AS scd_valid_to
FROM opening QUALIFY run = max(run) OVER (PARTITION BY customer_id, updated_at)
"""

ACCOUNTS_BY_TIER_AND_CITY = _build_account_history_sql(
    "email, tier, city", _has_changed_sql("tier, city")
)

_BUSINESS_COLUMNS = "email, tier, city, credit_cents, is_subscribed, locale"
ACCOUNTS_BY_ALL_COLUMNS = _build_account_history_sql(
    _BUSINESS_COLUMNS, _has_changed_sql(_BUSINESS_COLUMNS)
)

ACCOUNTS_DATED_BY_SOURCE = _build_account_history_sql(
    "tier, city", _has_changed_sql("tier, city"), "coalesce(updated_at, extracted_at)"
)

_LOCALE = "CASE WHEN extracted_at >= '2024-02-01' THEN locale END"
ACCOUNTS_WITH_LOCALE_ADDED = _build_account_history_sql(
    f"tier, city, {_LOCALE} AS locale",
    f"""{_has_changed_sql(f"tier, city, {_LOCALE}")} OR extracted_at = (
        SELECT min(extracted_at) FROM account_extracts WHERE extracted_at >= '2024-02-01')""",
)

ACCOUNTS_OPEN_UNTIL_FAR_FUTURE = f"""
SELECT * REPLACE (
    coalesce(scd_valid_to, CASE WHEN scd_valid_from > min(scd_valid_from) OVER ()
                                THEN TIMESTAMP '2199-12-31' END) AS scd_valid_to)
FROM ({_build_account_history_sql("credit_cents, is_subscribed", _has_changed_sql("credit_cents, is_subscribed"))})
"""


def _states(table: str, key: str, columns: str) -> str:
    """Build a subquery of state changes per key, treating absence from an extract as a state."""
    window_spec = f"PARTITION BY {key} ORDER BY extracted_at"
    return f"""(
        SELECT *, extracted_at AS scd_updated_at, extracted_at AS scd_valid_from,
               lead(extracted_at) OVER ({window_spec}) AS scd_valid_to
        FROM (
            SELECT *, CASE WHEN present THEN row({columns}) END AS state
            FROM (SELECT *, unnest((SELECT list(DISTINCT extracted_at) FROM {table})) extracted_at
                  FROM (SELECT DISTINCT {key} FROM {table}))
            LEFT JOIN (SELECT DISTINCT *, true AS present FROM {table}) USING ({key}, extracted_at)
            QUALIFY state IS DISTINCT FROM lag(state) OVER ({window_spec})))"""


_ACCOUNT_STATES = _states("account_extracts", "customer_id", "tier, city")
_ACCOUNT_VERSION_ID = version_id("customer_id", "extracted_at")
_VALIDITY_COLUMNS = "scd_updated_at, scd_valid_from, scd_valid_to"

ACCOUNTS_CLOSED_WHEN_ABSENT = f"""
SELECT {_ACCOUNT_VERSION_ID} AS scd_id, customer_id, tier, city, {_VALIDITY_COLUMNS}
FROM {_ACCOUNT_STATES} WHERE present
"""

_TOMBSTONE_ID = version_id(f"lag({_ACCOUNT_VERSION_ID}) OVER account", "extracted_at")
ACCOUNTS_WITH_TOMBSTONES = f"""
SELECT CASE WHEN present THEN {_ACCOUNT_VERSION_ID} ELSE {_TOMBSTONE_ID} END AS scd_id, customer_id,
       CASE WHEN present THEN tier ELSE lag(tier) OVER account END AS tier,
       CASE WHEN present THEN city ELSE lag(city) OVER account END AS city,
       {_VALIDITY_COLUMNS}, CASE WHEN present THEN 'False' ELSE 'True' END AS scd_is_deleted
FROM {_ACCOUNT_STATES} WINDOW account AS ({_ACCOUNT_WINDOW})
"""

STOCK_HISTORY = f"""
SELECT {version_id("product_id || '|' || warehouse", "extracted_at")} AS scd_id,
       product_id, warehouse, on_hand, shelf, {_VALIDITY_COLUMNS}
FROM {_states("stock_extracts", "product_id, warehouse", "on_hand, shelf")} WHERE present
"""

NAME_HISTORY = f"""
WITH runs AS (SELECT DISTINCT loaded_at AS run_at FROM raw_customers),
changed AS (
    SELECT *, row(first_name, last_name) AS state FROM {current_at_each_run("raw_customers")}
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY run_at))
SELECT {version_id("id", "run_at")} AS version_id, id, first_name, last_name, run_at AS changed_at,
       run_at AS starts_at, lead(run_at) OVER (PARTITION BY id ORDER BY run_at) AS ends_at
FROM changed
"""

RECOMPUTED_VERSION_IDS = f"""
SELECT scd_id, product_id, {version_id("product_id", "scd_updated_at")} AS computed_id,
       scd_id = computed_id AS is_reproducible
FROM product_history
"""

PRODUCT_CHANGES = f"""
WITH open_versions AS (SELECT * FROM product_history WHERE scd_valid_to IS NULL),
outdated AS (
    SELECT scd_id, p.* FROM open_versions v JOIN products p USING (product_id)
    WHERE p.updated_at > v.scd_valid_from)
SELECT 'insert' AS change_type, {version_id("product_id", "updated_at")} AS scd_id, product_id,
       product_name, category, price_cents, updated_at AS scd_valid_from,
       NULL::TIMESTAMP AS scd_valid_to
FROM products
WHERE product_id NOT IN (SELECT product_id FROM open_versions)
   OR product_id IN (SELECT product_id FROM outdated)
UNION ALL
SELECT 'update', scd_id, product_id, product_name, category, price_cents, updated_at, updated_at
FROM outdated
UNION ALL
SELECT 'delete', scd_id, product_id, NULL, NULL, NULL, TIMESTAMP '2024-04-01 02:00:00',
       TIMESTAMP '2024-04-01 02:00:00'
FROM open_versions ANTI JOIN products USING (product_id)
"""

MERGED_PRODUCT_HISTORY = f"""
WITH changes AS ({PRODUCT_CHANGES}),
inserts AS (SELECT scd_id, product_id FROM changes WHERE change_type = 'insert')
SELECT h.* REPLACE (coalesce(c.scd_valid_to, h.scd_valid_to) AS scd_valid_to)
FROM product_history h ANTI JOIN inserts USING (scd_id) LEFT JOIN changes c USING (scd_id)
UNION ALL
SELECT scd_id, p.*, updated_at, updated_at, NULL FROM inserts JOIN products p USING (product_id)
"""

DATED_ORDER_CHANGES = f"""(
    SELECT * FROM raw_orders WHERE id IS NOT NULL AND updated_at IS NOT NULL
    {qualify_latest_arrival("id, updated_at")})"""


def _build_order_history_sql(columns: str, changes_sql: str) -> str:
    return f"""
    SELECT {version_id("id", "updated_at")} AS scd_id, id, {columns},
           updated_at AS scd_updated_at, updated_at AS scd_valid_from,
           lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS scd_valid_to
    FROM {changes_sql}
    """


FULL_ORDER_HISTORY = _build_order_history_sql(
    "user_id, order_date, status", DATED_ORDER_CHANGES
)

ORDER_STATUS_HISTORY = _build_order_history_sql(
    "user_id, status",
    f"""(SELECT *, row(user_id, status) AS state FROM {DATED_ORDER_CHANGES}
         QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY updated_at))""",
)

UNEXPIRED_VERSIONS = """
SELECT scd_id, product_id, price_cents, scd_valid_from, scd_valid_to FROM product_history
WHERE scd_valid_to IS NULL OR scd_valid_to > TIMESTAMP '2024-01-31 02:00:00'
"""
