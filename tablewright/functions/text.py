"""String functions. Characters are Unicode code points; input is not trimmed or normalized."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.arguments import ColumnOrName, column, as_literal
from tablewright.sqltext import validate_choice


def length(text: ColumnOrName, unit: str = "character") -> Column:
    """Return the length in characters, or in UTF-8 bytes if ``unit`` is ``byte``."""
    in_bytes = validate_choice(unit, ("character", "byte"), "unit") == "byte"
    return F.octet_length(text) if in_bytes else F.length(text)


def position(substring: Column | str, text: ColumnOrName) -> Column:
    """Return the first 1-based index of ``substring``, or 0 if absent or either input is null."""
    return F.coalesce(F.position(as_literal(substring), text), F.lit(0))


def right(text: ColumnOrName, count: Column | int) -> Column:
    """Return the last ``count`` characters, or the entire string if it is shorter.

    A count of 0 returns an empty string even for null input, and a negative count returns null.
    """
    count = as_literal(count)
    suffix = F.right(text, F.least(count, F.length(text)).cast("int"))
    return F.when(count == 0, "").when(count > 0, suffix)


def replace(text: ColumnOrName, old: Column | str, new: Column | str) -> Column:
    """Replace every occurrence of the literal ``old``. A null or empty ``old`` never matches."""
    return F.replace(text, F.coalesce(as_literal(old), F.lit("")), as_literal(new))


def split_part(text: ColumnOrName, delimiter: Column | str, part_number: int) -> Column:
    """Split ``text`` on a literal delimiter and return the part at 1-based ``part_number``.

    Negative numbers count from the end. An out-of-range part is null, to distinguish it from an
    empty part. With a null or empty delimiter, the entire string is the only part.
    """
    if part_number == 0:
        raise ValueError("pieces are numbered from 1, or from -1 at the end")
    delimiter = F.coalesce(as_literal(delimiter), F.lit(""))
    part = F.split_part(text, delimiter, F.lit(part_number))
    if abs(part_number) == 1:
        return part
    delimiter_bytes = F.octet_length(text) - F.octet_length(F.replace(text, delimiter))
    delimiter_count = F.try_divide(delimiter_bytes, F.octet_length(delimiter))
    return F.when(delimiter_count >= abs(part_number) - 1, part)


def concat(*parts: ColumnOrName) -> Column:
    """Concatenate the parts as strings, returning null if any is null."""
    return F.concat(*(column(part).cast("string") for part in parts))


def string_add(text: ColumnOrName, affix: str, location: str = "append") -> Column:
    """Add a literal suffix (``append``) or prefix (``prepend``) to ``text``."""
    is_append = validate_choice(location, ("append", "prepend"), "location") == "append"
    return concat(text, F.lit(affix)) if is_append else concat(F.lit(affix), text)


def digest(value: ColumnOrName) -> Column:
    """Return the lowercase hex MD5 hash of the value as a UTF-8 string, preserving nulls."""
    return F.md5(column(value).cast("string"))
