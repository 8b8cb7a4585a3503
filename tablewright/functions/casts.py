"""Type conversions that return null instead of raising on invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions import forms
from tablewright.functions.arguments import ColumnOrName, column
from tablewright.sqltext import validate_choice

# Maps the portable type names available to models to their Spark types.
PORTABLE_TYPES = {
    "string": "string",
    "int": "bigint",
    "bigint": "bigint",
    "float": "double",
    "numeric": "decimal(22,9)",
    "boolean": "boolean",
    "timestamp": "timestamp_ntz",
}

_FREE_TEXT_FORMATS = {
    text_format.data_type: text_format
    for text_format in (
        forms.TEXT,
        forms.INTEGER,
        forms.SCIENTIFIC_NUMBER,
        forms.ROUNDED_DECIMAL,
        forms.BOOLEAN,
        forms.DATE,
        forms.UTC_TIMESTAMP,
    )
}


def to_spark_type(type_name: str) -> str:
    """Map a portable type name to its Spark type, passing other names through unchanged."""
    return PORTABLE_TYPES.get(type_name.lower(), type_name)


def safe_cast(value: ColumnOrName, to_type: str) -> Column:
    """Cast to a portable or Spark type using Spark's rules, returning null on failure."""
    value = column(value)
    to_type = to_spark_type(to_type)
    converted = value.try_cast(to_type)
    if to_type != "bigint":
        return converted
    # Spark clamps the floating-point value 2**63 to the maximum bigint, 2**63 - 1.
    overflows = F.typeof(value).isin("double", "float") & (
        value.try_cast("double") >= 2.0**63
    )
    return F.when(~overflows, converted)


def parse_text(text: ColumnOrName, to_type: str) -> Column:
    """Strictly parse text as a portable type, ``double`` or ``date``; return null if invalid.

    Leading and trailing spaces are ignored. Numbers must use ASCII digits, booleans must be
    ``true`` or ``false``, and dates and timestamps must be ISO 8601 in UTC.
    """
    to_type = validate_choice(to_spark_type(to_type), _FREE_TEXT_FORMATS, "the type")
    return _FREE_TEXT_FORMATS[to_type].read(F.trim(text))


def cast_bool_to_text(flag: ColumnOrName) -> Column:
    """Cast a boolean to ``'true'`` or ``'false'``, preserving nulls."""
    return column(flag).cast("boolean").cast("string")


def equals(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Compare two columns using null-safe equality. The result is never null."""
    return column(first).eqNullSafe(column(second))
