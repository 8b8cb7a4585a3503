"""Aggregate functions that ignore nulls."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.arguments import ColumnOrName, column


def bool_or(condition: ColumnOrName) -> Column:
    """Return true if any value is true, null if all are null, and false otherwise."""
    return F.bool_or(condition)


def any_value(value: ColumnOrName) -> Column:
    """Return an arbitrary non-null value from the group, or null if there is none."""
    return F.first(value, ignorenulls=True)


def pivot_sums(
    amount: ColumnOrName,
    category: ColumnOrName,
    categories: Iterable[str],
    alias_template: str = "{}",
) -> list[Column]:
    """Return one sum per category in ``categories``, named using ``alias_template``.

    Rows in other categories contribute 0, so a category missing from a group sums to 0, whereas
    ``DataFrame.pivot`` would return null.
    """
    amount, category = column(amount), column(category)
    return [
        F.sum(F.when(category == value, amount).otherwise(0)).alias(
            alias_template.format(value)
        )
        for value in categories
    ]
