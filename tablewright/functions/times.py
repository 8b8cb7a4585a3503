"""Date and time arithmetic on dates and UTC ``timestamp_ntz`` values.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone,
which shifts timestamps in a daylight-saving gap. These functions avoid that conversion.

Units are case-insensitive (ASCII) and may be singular or plural. Weeks start on Monday.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.arguments import ColumnOrName, column, as_literal
from tablewright.sqltext import literal, validate_choice

MONTHS_PER_UNIT = {"year": 12, "quarter": 3, "month": 1}
MICROS_PER_UNIT = {
    "week": 604_800_000_000,
    "day": 86_400_000_000,
    "hour": 3_600_000_000,
    "minute": 60_000_000,
    "second": 1_000_000,
    "millisecond": 1_000,
    "microsecond": 1,
}
UNITS = (*MONTHS_PER_UNIT, *MICROS_PER_UNIT)
PERIODS = ("year", "quarter", "month", "week", "day", "hour", "minute")

EPOCH = datetime(1970, 1, 1)
_EPOCH_WEEKDAY = EPOCH.weekday()
_MIN_EPOCH_MICROS = (datetime.min - EPOCH) // timedelta(microseconds=1)
_MAX_EPOCH_MICROS = (datetime.max - EPOCH) // timedelta(microseconds=1)


def dateadd(unit: str | Column, count: Column | int, timestamp: ColumnOrName) -> Column:
    """Add ``count`` units to ``timestamp``, returning null outside the years 1 to 9999.

    A count that is null or overflows 32 bits is treated as 0. Adding months preserves the time of
    day and clamps to the last day of the month. An unknown unit raises an error if passed as a
    string, and returns null if it comes from a column.
    """
    timestamp = _to_timestamp_ntz(timestamp)
    count = F.coalesce(as_literal(count).try_cast("int"), F.lit(0)).cast("bigint")
    if isinstance(unit, str):
        unit = _normalize_unit(unit, UNITS)
        if unit in MONTHS_PER_UNIT:
            return _add_months(timestamp, count * MONTHS_PER_UNIT[unit])
        return _add_micros(
            timestamp, F.try_multiply(count, F.lit(MICROS_PER_UNIT[unit]))
        )

    unit = F.translate(unit, ascii_uppercase, ascii_lowercase)
    return F.coalesce(
        _add_micros(
            timestamp, F.try_multiply(count, _lookup_unit_size(unit, MICROS_PER_UNIT))
        ),
        _add_months(timestamp, count * _lookup_unit_size(unit, MONTHS_PER_UNIT)),
    )


def timestamp_add(
    timestamp: ColumnOrName, count: int = 1, unit: str = "hour"
) -> Column:
    """Add a fixed duration to ``timestamp``, in any unit from days to microseconds."""
    return dateadd(_normalize_unit(unit, UNITS[UNITS.index("day") :]), count, timestamp)


def datediff(start: ColumnOrName, end: ColumnOrName, unit: str) -> Column:
    """Return the signed number of unit boundaries crossed from ``start`` to ``end``.

    This is not elapsed time: 23:00 to 01:00 the next day counts as one day.
    """
    unit = _normalize_unit(unit, UNITS)
    return _period_index(end, unit) - _period_index(start, unit)


def date_trunc(unit: str, timestamp: ColumnOrName) -> Column:
    """Truncate to the start of the year, quarter, month, week, day, hour or minute."""
    unit = _normalize_unit(unit, PERIODS)
    timestamp = _to_timestamp_ntz(timestamp)
    day = timestamp.cast("date")
    if unit in ("hour", "minute"):
        minutes = F.minute(timestamp) if unit == "minute" else F.lit(0)
        return _to_timestamp_ntz(day) + F.make_dt_interval(
            F.lit(0), F.hour(timestamp), minutes
        )
    return _to_timestamp_ntz(day if unit == "day" else F.trunc(day, unit))


def last_day(timestamp: ColumnOrName, unit: str = "month") -> Column:
    """Return the last date of the month, quarter or year."""
    unit = _normalize_unit(unit, MONTHS_PER_UNIT)
    first_day = F.trunc(column(timestamp).cast("date"), unit)
    return F.last_day(F.add_months(first_day, MONTHS_PER_UNIT[unit] - 1))


def utc_now() -> Column:
    """Return the current UTC time as ``timestamp_ntz``, constant within a query."""
    return from_epoch_micros(F.unix_micros(F.current_timestamp()))


def utc_today() -> Column:
    """Return the current UTC date."""
    return utc_now().cast("date")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch, negative for earlier timestamps."""
    return interval_micros(_to_timestamp_ntz(timestamp) - F.expr(literal(EPOCH)))


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(literal(EPOCH)) + F.expr("INTERVAL 1 MICROSECOND") * column(micros)


def interval_micros(duration: ColumnOrName) -> Column:
    """Return the exact length of a day-to-second interval in microseconds."""
    duration = column(duration)
    seconds = duration.cast("bigint")
    fraction = duration - F.expr("INTERVAL 1 SECOND") * seconds
    return seconds * MICROS_PER_UNIT["second"] + (
        fraction * MICROS_PER_UNIT["second"]
    ).cast("bigint")


def _normalize_unit(unit: str, allowed_units: Iterable[str]) -> str:
    return validate_choice(unit.lower().removesuffix("s"), allowed_units, "the unit")


def _lookup_unit_size(unit: Column, sizes: dict[str, int]) -> Column:
    entries = (
        f"'{name}{suffix}', {size}L"
        for name, size in sizes.items()
        for suffix in ("", "s")
    )
    return F.try_element_at(F.expr(f"map({', '.join(entries)})"), unit)


def _to_timestamp_ntz(value: ColumnOrName) -> Column:
    return column(value).cast("timestamp_ntz")


def _add_micros(timestamp: Column, micros: Column) -> Column:
    result = F.try_add(epoch_micros(timestamp), micros)
    return from_epoch_micros(
        F.when(result.between(_MIN_EPOCH_MICROS, _MAX_EPOCH_MICROS), result)
    )


def _add_months(timestamp: Column, months: Column) -> Column:
    year = F.floor((_period_index(timestamp, "month") + months) / 12)
    valid_months = F.when(year.between(datetime.min.year, datetime.max.year), months)
    return timestamp + F.make_ym_interval(F.lit(0), valid_months.cast("int"))


def _period_index(timestamp: ColumnOrName, unit: str) -> Column:
    """Return the sequential index of the period containing ``timestamp``, even before 1970."""
    timestamp = _to_timestamp_ntz(timestamp)
    day = timestamp.cast("date")
    if unit in MONTHS_PER_UNIT:
        return F.floor((F.year(day) * 12 + F.month(day) - 1) / MONTHS_PER_UNIT[unit])
    if unit == "week":
        return F.floor((F.unix_date(day) + _EPOCH_WEEKDAY) / 7)
    epoch_day = F.unix_date(day).cast("bigint")
    if unit == "day":
        return epoch_day
    # Casting an interval to bigint yields whole seconds, so scale by 1e6 first to get microseconds.
    micros_of_day = (
        (timestamp - _to_timestamp_ntz(day)) * MICROS_PER_UNIT["second"]
    ).cast("bigint")
    period_of_day = F.call_function("div", micros_of_day, F.lit(MICROS_PER_UNIT[unit]))
    return epoch_day * (MICROS_PER_UNIT["day"] // MICROS_PER_UNIT[unit]) + period_of_day
