"""Text formats for strict parsing of typed values.

Spark's casts are lenient: ``'1'`` casts to true and ``'2024'`` to a date. A format accepts only
text that fully matches its pattern, and parses anything else as null.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"[+-]?[0-9]++"
_NUMBER = _DIGITS + r"(?:\.[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FRACTION = r"(?:\.[0-9]{1,6})?"
_OFFSET = r"[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"
_OFFSET_TO_18_HOURS = r"[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"


@dataclass(frozen=True)
class TextFormat:
    """A string format for values of a Spark type.

    Attributes:
        pattern: A regex that must match the entire string, or None to accept any string.
        convert: A custom parser for matching text, used when a cast is not sufficient.
    """

    data_type: str
    pattern: str | None = None
    convert: Callable[[Column], Column] | None = None

    def read(self, text: Column) -> Column:
        """Parse ``text``, returning null if it does not match the format or is an invalid value."""
        value = self.convert(text) if self.convert else text.try_cast(self.data_type)
        return (
            F.when(text.rlike(rf"\A(?:{self.pattern})\z"), value)
            if self.pattern
            else value
        )


def _parse_integer_part(text: Column) -> Column:
    return F.substring_index(text, ".", 1).try_cast("bigint")


def _parse_finite_double(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def _parse_utc_timestamp(text: Column) -> Column:
    offset = F.regexp_extract(F.substring(text, -6, 6), r"\A[+-]..:..\z", 0)
    offset_interval = (
        F.when(offset != "", offset)
        .otherwise("00:00")
        .try_cast("interval hour to minute")
    )
    return F.replace(text, offset).try_cast("timestamp_ntz") - offset_interval


def exact_decimal(precision: int, scale: int) -> TextFormat:
    """Return a format for numbers that fit ``decimal(precision, scale)`` without rounding."""
    fraction_pattern = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
    integer_pattern = rf"[+-]?[0-9]{{1,{max(precision - scale, 1)}}}"
    return TextFormat(
        f"decimal({precision},{scale})", integer_pattern + fraction_pattern
    )


TEXT = TextFormat("string")
INTEGER = TextFormat("bigint", _DIGITS)
WHOLE_NUMBER = TextFormat("bigint", _DIGITS + r"(?:\.0++)?", _parse_integer_part)
NUMBER = TextFormat("double", _NUMBER)
SCIENTIFIC_NUMBER = TextFormat(
    "double", _NUMBER + f"(?:[eE]{_DIGITS})?", _parse_finite_double
)
ROUNDED_DECIMAL = TextFormat("decimal(22,9)", _NUMBER)
BOOLEAN = TextFormat("boolean", "(?i:true|false)")
DATE = TextFormat("date", _DATE)
DATETIME = TextFormat("timestamp_ntz", f"{_DATE}[T ]{_TIME}")
ZONED_DATETIME = TextFormat(
    "timestamp_ntz",
    f"{_DATE}[T ]{_TIME}(?:Z|{_OFFSET_TO_18_HOURS})?",
    _parse_utc_timestamp,
)
UTC_TIMESTAMP = TextFormat("timestamp_ntz", f"{_DATE}(?:[T ]{_TIME}{_FRACTION}Z?)?")
TIMESTAMP = TextFormat(
    "timestamp_ntz",
    f"{_DATE}(?:[T ]{_TIME}{_FRACTION}(?:Z|{_OFFSET})?)?",
    _parse_utc_timestamp,
)
DURATION = TextFormat("interval day to second", f"[0-9]{{1,5}} {_TIME}{_FRACTION}")
