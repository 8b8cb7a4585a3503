"""CSV column type inference over all values, without sampling.

Each cell gets a bitmask of the formats it matches. A bitwise AND over a column leaves the formats
that match every cell, so inference is a single aggregation grouped by column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import forms
from tablewright.functions.forms import TextFormat

# Candidate formats, narrowest first, each mapped to the wider formats that its values also match.
_CANDIDATES = {
    forms.WHOLE_NUMBER: (forms.NUMBER,),
    forms.NUMBER: (),
    forms.BOOLEAN: (),
    forms.DATE: (forms.TIMESTAMP,),
    forms.TIMESTAMP: (),
}
_FORM_BITS = {fmt: 1 << index for index, fmt in enumerate(_CANDIDATES)}
ALL_FORMS_MASK = sum(_FORM_BITS.values())


def matching_forms_mask(cell: Column) -> Column:
    """Return a bitmask of the formats that a cell matches. A null cell matches all formats."""
    mask = F.when(cell.isNull(), ALL_FORMS_MASK)
    for fmt, wider_formats in _CANDIDATES.items():
        mask = mask.when(
            fmt.read(cell).isNotNull(),
            sum(_FORM_BITS[matched] for matched in (fmt, *wider_formats)),
        )
    return mask.otherwise(0)


def narrowest_form(mask: int) -> TextFormat:
    """Return the narrowest format set in ``mask``, falling back to text."""
    return next((fmt for fmt, bit in _FORM_BITS.items() if mask & bit), forms.TEXT)


def infer_types(
    headers: DataFrame, records: DataFrame, file_column: str = "file_name"
) -> DataFrame:
    """Infer the column types of any number of files in a single pass over their records.

    Both inputs must have ``cells`` and the column named by ``file_column``. Unparseable headers are
    skipped, as are records that are unparseable or whose column count differs from their header's.
    The result has ``column_no``, ``column_name``, ``filled_cells`` and ``inferred_type``.
    """
    join_keys = [file_column, "width", "place"]

    def explode_cells(df: DataFrame) -> DataFrame:
        exploded_cells = F.posexplode("cells").alias("place", "cell")
        return df.select(file_column, F.size("cells").alias("width"), "cells").select(
            "*", exploded_cells
        )

    # Including width in the grouping key defers the header join until after aggregation, when few
    # rows remain.
    column_stats = explode_cells(records).groupBy(*join_keys)
    column_stats = column_stats.agg(
        F.count("cell").alias("filled"),
        F.bit_and(matching_forms_mask(F.col("cell"))).alias("bits"),
    )
    when_clauses = (
        f"WHEN coalesce(bits, {ALL_FORMS_MASK}) & {bit} > 0 THEN '{fmt.data_type.removesuffix('_ntz')}'"
        for fmt, bit in _FORM_BITS.items()
    )
    columns_df = explode_cells(headers).join(column_stats, join_keys, "left")
    return columns_df.selectExpr(
        file_column,
        "place + 1 AS column_no",
        "cell AS column_name",
        "coalesce(filled, 0) AS filled_cells",
        f"CASE {' '.join(when_clauses)} ELSE 'string' END AS inferred_type",
    )
