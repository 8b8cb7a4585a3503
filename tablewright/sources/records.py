"""Parse CSV records into cells, and read and write typed CSV exports.

A *records* DataFrame has ``record_id``, which orders the records of a file, and ``cells``, an array
of strings in which empty cells are null. ``cells`` itself is null for an unparseable record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# An RFC 4180 field. Possessive quantifiers keep matching linear in time and avoid stack overflows.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def split_cells(record: Column) -> Column:
    """Split a CSV record into untrimmed cells, or return null if its quoting is invalid."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    cells = F.when(~record.rlike('["\r\n]'), F.split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), F.transform(fields, _unquote)
    )
    return F.transform(cells, lambda cell: F.when(cell != "", cell))


def parse_records(df: DataFrame, record_column: str = "record") -> DataFrame:
    """Add a parsed ``cells`` column to a batch or streaming DataFrame of one CSV record per row."""
    # A generator is evaluated once, whereas a projection would be inlined into each later filter.
    return df.select(
        "*", F.explode(F.array(split_cells(F.col(record_column)))).alias("cells")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files that :func:`read_csv` reads back unchanged."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, multiline: bool = True
) -> DataFrame:
    """Read machine-generated CSV exports with a known schema.

    A mismatched header or malformed record fails the job. Unlike in a seed, a quoted empty cell is
    an empty string; only an unquoted one is null. For files of unknown origin, use
    :func:`~tablewright.sources.files.read_records`.

    Args:
        multiline: Whether a cell may contain a line break. If so, each file is read by a single
            task, so large exports should be split into many files, as :func:`write_csv` does.
    """
    strict_reader = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST", nullValue="\0"
    )
    return strict_reader.csv(path, schema, multiLine=multiline)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
