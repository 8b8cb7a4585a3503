"""Helpers for rendering identifiers and literals as Spark SQL.

Operators that project every column of a table use SQL expressions, which take a single JVM call
instead of one call per ``Column`` operation.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone
from decimal import Decimal

Names = str | Iterable[str]


def names(columns: Names | None) -> tuple[str, ...]:
    """Return deduplicated column names from a list or a string such as ``"id, created_at"``."""
    if isinstance(columns, str):
        columns = [part.strip() for part in columns.split(",") if part.strip()]
    return tuple(dict.fromkeys(columns or ()))


def unused_name(candidate: str, existing: Iterable[str]) -> str:
    """Return a temporary column name that is not in ``existing``, ignoring case."""
    existing = {name.lower() for name in existing}
    while candidate.lower() in existing:
        candidate += "_"
    return candidate


def quote(name: str) -> str:
    """Quote an identifier, escaping any backticks it contains."""
    return "`" + name.replace("`", "``") + "`"


def quote_columns(columns: Iterable[str], alias: str | None = None) -> list[str]:
    """Quote column names, qualifying them with ``alias`` if given."""
    prefix = f"{alias}." if alias else ""
    return [prefix + quote(column) for column in columns]


def column_list_sql(columns: Iterable[str], alias: str | None = None) -> str:
    """Render the columns as a comma-separated list of quoted identifiers."""
    return ", ".join(quote_columns(columns, alias))


def join_condition_sql(
    columns: Iterable[str], left: str, right: str, operator: str = "="
) -> str:
    """Build a condition that joins two aliases on all the given columns."""
    predicates = [
        f"{left}.{column} {operator} {right}.{column}"
        for column in quote_columns(columns)
    ]
    return "(" + (" AND ".join(predicates) or "true") + ")"


def literal(value: object) -> str:
    """Render a value as a SQL literal. Datetimes become ``TIMESTAMP_NTZ`` in UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value).lower()
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    raise TypeError(f"no SQL constant for a value of type {type(value).__name__}")


def validate_choice(value: str, choices: Iterable[str], setting: str) -> str:
    """Return ``value`` if it is a valid choice, or raise a ``ValueError`` naming the setting."""
    choices = tuple(choices)
    if value not in choices:
        raise ValueError(
            f"{setting} must be one of {', '.join(choices)}, not {value!r}"
        )
    return value
