"""Helpers for converting Python arguments to ``Column`` references or literals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing existing columns through."""
    return F.col(value) if isinstance(value, str) else value


def as_literal(value: object) -> Column:
    """Convert a value to a literal ``Column``, passing existing columns through."""
    return value if isinstance(value, Column) else F.lit(value)
