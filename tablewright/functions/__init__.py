"""Column functions with well-defined edge cases.

All functions use built-in Spark expressions, and their results are independent of the session
time zone and ANSI mode. As in ``pyspark.sql.functions``, the input is a ``Column`` or a column
name; any other plain Python argument is treated as a literal.
"""

from tablewright.functions.aggregates import any_value, bool_or, pivot_sums
from tablewright.functions.arrays import array_append, array_concat, array_construct
from tablewright.functions.casts import (
    PORTABLE_TYPES,
    cast_bool_to_text,
    equals,
    parse_text,
    safe_cast,
)
from tablewright.functions.text import (
    concat,
    digest,
    length,
    position,
    replace,
    right,
    split_part,
    string_add,
)
from tablewright.functions.times import (
    date_trunc,
    dateadd,
    datediff,
    epoch_micros,
    interval_micros,
    last_day,
    timestamp_add,
    utc_now,
    utc_today,
)

__all__ = [
    "PORTABLE_TYPES",
    "any_value",
    "array_append",
    "array_concat",
    "array_construct",
    "bool_or",
    "cast_bool_to_text",
    "concat",
    "date_trunc",
    "dateadd",
    "datediff",
    "digest",
    "epoch_micros",
    "equals",
    "interval_micros",
    "last_day",
    "length",
    "parse_text",
    "pivot_sums",
    "position",
    "replace",
    "right",
    "safe_cast",
    "split_part",
    "string_add",
    "timestamp_add",
    "utc_now",
    "utc_today",
]
