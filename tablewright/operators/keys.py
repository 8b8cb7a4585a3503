"""Deduplicate rows by key and enforce primary keys.

Deduplication uses grouped aggregates, so each task partially aggregates its rows before the
shuffle. Even a key that accounts for most of the table shuffles only one row per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import KeyViolationError, LossyCastError
from tablewright.operators.schemas import LOSSY_CAST, comparable_sql
from tablewright.sqltext import (
    Names,
    column_list_sql,
    literal,
    names,
    quote,
    quote_columns,
    unused_name,
)

Order = str | Iterable[str | Column]

_KEY_VIOLATION_PREFIX = "key violation: "
_ERRORS_BY_PREFIX = {
    _KEY_VIOLATION_PREFIX: KeyViolationError,
    LOSSY_CAST: LossyCastError,
}
_RAISED_ERROR_PATTERN = re.compile(
    rf"(?s)\[USER_RAISED_EXCEPTION\] ({'|'.join(_ERRORS_BY_PREFIX)})(.*?) SQLSTATE"
)


def latest_per_key(rows: DataFrame, key: Names, order_by: Order) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key. Nulls sort lowest.

    The remaining columns break ties, so the result is deterministic across task retries. Select
    only the columns you need first, because every column is shuffled.
    """
    aggregator = _MaxStructAggregator(rows, names(key), order_by)
    return aggregator.unpack(aggregator.aggregate())


def enforce_primary_key(
    rows: DataFrame, key: Names, order_by: Order = (), *, allow_copies: bool = True
) -> DataFrame:
    """Deduplicate ``rows`` and validate the primary key in a single pass.

    With ``order_by``, the highest-ranked row of each key is kept. Without it, exact duplicates are
    removed if ``allow_copies`` is set, and any other duplicate key fails the job. A null in the
    key always fails the job. Run the action inside :func:`refusals_raised` to get a
    ``KeyViolationError``.
    """
    key = names(key)
    aggregator = _MaxStructAggregator(rows, key, order_by)
    count_column, conflict_column = (
        unused_name(prefix, rows.columns) for prefix in ("_rows", "_differ")
    )
    agg_exprs = [f"count(*) AS {count_column}"]
    violations = {
        "have a null in their key": " OR ".join(
            f"{column} IS NULL" for column in quote_columns(key)
        )
    }
    if not aggregator.is_ordered and allow_copies:
        agg_exprs.append(
            f"min({aggregator.rank}) != max({aggregator.rank}) AS {conflict_column}"
        )
        violations["differ but share the key"] = conflict_column
    elif not aggregator.is_ordered:
        violations["share the key"] = f"{count_column} > 1"

    key_json = (
        f"to_json(struct({column_list_sql(key)}), map('ignoreNullFields', 'false'))"
    )
    cases = " ".join(
        f"WHEN {condition} THEN raise_error("
        f"concat({literal(_KEY_VIOLATION_PREFIX)}, {count_column}, ' row(s) {message} ', {key_json}))"
        for message, condition in violations.items()
    )
    # Referencing the count stops the optimizer from pushing this check below the model's filters.
    return aggregator.unpack(
        aggregator.aggregate(*agg_exprs).filter(f"CASE {cases} ELSE true END")
    )


@contextmanager
def refusals_raised(relation: str) -> Iterator[None]:
    """Re-raise failed key or cast checks as ``KeyViolationError`` or ``LossyCastError``."""
    try:
        yield
    except Exception as exc:
        match = _RAISED_ERROR_PATTERN.search(str(exc))
        if match is None:
            raise
        raise _ERRORS_BY_PREFIX[match[1]](f"{relation}: {match[2]}") from None


def drop_null_keys(rows: DataFrame, key: Names) -> DataFrame:
    """Drop rows with a null in any key column."""
    return rows.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in quote_columns(names(key)))
    )


class _MaxStructAggregator:
    """Packs the non-key columns into a struct, sort columns first, and takes the max per key."""

    def __init__(self, rows: DataFrame, key: tuple[str, ...], order_by: Order):
        self.key, self.columns = key, rows.columns
        self.winner = unused_name("_winner", self.columns)
        missing_columns = [column for column in key if column not in self.columns]
        if missing_columns or not key:
            raise ValueError(f"the key {key} must name columns among {self.columns}")

        sort_columns = []
        for sort_expr in names(order_by) if isinstance(order_by, str) else order_by:
            if isinstance(sort_expr, str):
                sort_columns.append(sort_expr)
            else:
                sort_columns.append(unused_name("_rank", rows.columns))
                rows = rows.withColumn(sort_columns[-1], sort_expr)
        self.rows = rows
        self.is_ordered = bool(sort_columns)

        fields = [
            rows.schema[name]
            for name in names(sort_columns + self.columns)
            if name not in key
        ]
        rank_exprs = (
            comparable_sql(quote(field.name), field.dataType) for field in fields
        )
        self.row = f"struct({column_list_sql(field.name for field in fields) or 0})"
        self.rank = f"struct({', '.join(rank_exprs) or 0})"

    def aggregate(self, *agg_exprs: str) -> DataFrame:
        max_row_sql = (
            f"max({self.row})"
            if self.row == self.rank
            else f"max_by({self.row}, {self.rank})"
        )
        aggregates = [
            F.expr(expr) for expr in (f"{max_row_sql} AS {self.winner}", *agg_exprs)
        ]
        return self.rows.groupBy(*quote_columns(self.key)).agg(*aggregates)

    def unpack(self, aggregated: DataFrame) -> DataFrame:
        return aggregated.selectExpr(
            *(
                (
                    quote(name)
                    if name in self.key
                    else f"{self.winner}.{quote(name)} AS {quote(name)}"
                )
                for name in self.columns
            )
        )
