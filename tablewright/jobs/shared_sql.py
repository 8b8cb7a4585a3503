"""DuckDB SQL fragments shared by the expected-result queries."""

STATUSES = "('placed', 'shipped', 'completed', 'return_pending', 'returned')"
METHODS = "('credit_card', 'coupon', 'bank_transfer', 'gift_card')"
SHIPMENT_COLUMNS = "shipment_id, order_id, carrier, delivered_at, billed_cents"


def qualify_latest_arrival(key: str) -> str:
    """Build a QUALIFY clause that keeps the most recently loaded row per key."""
    latest_first = "ORDER BY loaded_at DESC, row_seq DESC"
    return f"QUALIFY row_number() OVER (PARTITION BY {key} {latest_first}) = 1"


def current(table: str) -> str:
    """Build a subquery that selects the most recently loaded row per non-null ID."""
    return (
        f"(SELECT * FROM {table} WHERE id IS NOT NULL {qualify_latest_arrival('id')})"
    )


def current_at_each_run(table: str) -> str:
    """Build a subquery for the latest row per ID as of each ``run_at`` in the ``runs`` relation."""
    return f"""(
        SELECT * FROM {table} JOIN runs ON loaded_at <= run_at
        WHERE id IS NOT NULL {qualify_latest_arrival("run_at, id")})"""


def version_id(key: str, valid_from: str) -> str:
    """Build an expression that hashes ``key`` and ``valid_from`` into an SCD ID."""
    return f"md5({key} || '|' || coalesce(strftime({valid_from}, '%Y-%m-%dT%H:%M:%S.%fZ'), ''))"
