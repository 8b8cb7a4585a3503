"""Array functions that preserve order, duplicates and null elements."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.arguments import ColumnOrName, column, as_literal
from tablewright.functions.casts import to_spark_type


def array_construct(elements: Iterable[ColumnOrName], element_type: str) -> Column:
    """Build an array with the given element type, preserving the type even when empty."""
    element_type = to_spark_type(element_type)
    typed_elements = [column(element).cast(element_type) for element in elements]
    return F.array(*typed_elements).cast(f"array<{element_type}>")


def array_append(array: ColumnOrName, element: object) -> Column:
    """Append an element to an array. A null array stays null."""
    return F.array_append(array, as_literal(element))


def array_concat(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Concatenate two arrays, returning null if either is null."""
    return F.concat(first, second)
