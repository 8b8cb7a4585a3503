"""Seeds: CSV files loaded as typed rows with a primary key."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import InvalidSeedError
from tablewright.functions import forms
from tablewright.functions.casts import to_spark_type
from tablewright.functions.forms import TextFormat
from tablewright.operators.skew import lookup_join
from tablewright.sources.inference import (
    ALL_FORMS_MASK,
    matching_forms_mask,
    narrowest_form,
)
from tablewright.sqltext import Names, column_list_sql, names, quote

_DECLARED_FORMS = {
    form.data_type: form
    for form in (
        forms.INTEGER,
        forms.NUMBER,
        forms.BOOLEAN,
        forms.DATE,
        forms.TIMESTAMP,
        forms.DURATION,
    )
}
_DECIMAL_PATTERN = re.compile(r"decimal\(\s*(\d+)\s*,\s*(\d+)\s*\)")


@dataclass(frozen=True)
class InspectionResult:
    """The inferred types and validation counts for a seed file.

    Attributes:
        seed: The seed with a declared or inferred type for every column.
        faults: The record count for each validation error defined in :meth:`Seed.screen`.
    """

    seed: Seed
    records: int
    faults: Mapping[str, int]


@dataclass(frozen=True)
class Seed:
    """The schema and parsing rules of a CSV file. Methods take DataFrames of raw records.

    Attributes:
        key: The primary key. Defaults to the first column.
        column_types: Text formats or type names for columns that skip type inference.
    """

    columns: Sequence[str]
    key: Names | None = None
    column_types: Mapping[str, TextFormat | str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        columns = tuple(self.columns)
        if (
            not columns
            or not all(columns)
            or len({c.lower() for c in columns}) < len(columns)
        ):
            raise InvalidSeedError(
                f"a header's names may be neither empty nor repeated: {columns}"
            )
        key = columns[:1] if self.key is None else names(self.key)
        unknown = [name for name in (*key, *self.column_types) if name not in columns]
        if unknown or not key:
            raise InvalidSeedError(
                f"the key and types must name columns of the header, not {unknown}"
            )
        declared = {
            name: _form_for_type(form) for name, form in self.column_types.items()
        }
        for name, value in (
            ("columns", columns),
            ("key", key),
            ("column_types", declared),
        ):
            object.__setattr__(self, name, value)

    @classmethod
    def declared(
        cls, column_types: Mapping[str, TextFormat | str], key: Names | None = None
    ) -> Seed:
        """Create a seed from an explicit schema, preserving column order."""
        return cls(tuple(column_types), key, column_types)

    def inspect(self, records_df: DataFrame) -> InspectionResult:
        """Count validation errors and infer undeclared column types in a single job."""
        cells_df = self.screen(records_df).selectExpr(
            "fault",
            "posexplode_outer(IF(fault <=> 'malformed', NULL, cells)) AS (place, cell)",
        )
        stats_df = cells_df.groupBy("fault", "place").agg(
            F.count("*").alias("records"),
            F.bit_and(matching_forms_mask(F.col("cell"))).alias("bits"),
        )
        # There is one row per error type and column, each holding that error's full record count.
        counts = {}
        form_masks = dict.fromkeys(self.columns, ALL_FORMS_MASK)
        for row in stats_df.collect():
            counts[row.fault] = row.records
            if row.place is not None:
                form_masks[self.columns[row.place]] &= row.bits

        inferred = {name: narrowest_form(form_masks[name]) for name in self.columns}
        # Read these keys as text: distinct keys could collide when rounded to double precision.
        inferred |= {
            name: forms.TEXT for name in self.key if inferred[name] == forms.NUMBER
        }
        error_counts = {
            error: counts.get(error, 0)
            for error in ("malformed", "null_key", "bad_value")
        }
        typed_seed = replace(self, column_types=inferred | self.column_types)
        return InspectionResult(typed_seed, sum(counts.values()), error_counts)

    def with_inferred_types(self, records_df: DataFrame) -> Seed:
        """Return the seed with every column typed. No job runs if all types are declared."""
        return (
            self
            if len(self.column_types) == len(self.columns)
            else self.inspect(records_df).seed
        )

    def screen(self, records_df: DataFrame) -> DataFrame:
        """Add parsed values as a ``typed`` struct and the first error, or null, as ``fault``.

        The error is ``malformed`` if a record is unparseable or has the wrong number of fields,
        ``null_key`` if a key field is empty, or ``bad_value`` if a field cannot be parsed as its
        column's type.
        """
        cell_sql = {
            name: f"get(cells, {index})" for index, name in enumerate(self.columns)
        }
        values = [
            self.column_types.get(name, forms.TEXT)
            .read(F.expr(cell_sql[name]))
            .alias(name)
            for name in self.columns
        ]
        null_key_sql = " OR ".join(f"{cell_sql[name]} IS NULL" for name in self.key)
        cast_failures = [
            f"{cell_sql[c]} IS NOT NULL AND typed.{quote(c)} IS NULL"
            for c in self.column_types
        ]
        # Emit the struct from a generator so it is evaluated once for both validation and output.
        typed_df = records_df.select(
            "*", F.explode(F.array(F.struct(*values))).alias("typed")
        )
        return typed_df.selectExpr(
            "*",
            f"CASE WHEN cells IS NULL OR size(cells) != {len(self.columns)} THEN 'malformed' "
            f"WHEN {null_key_sql} THEN 'null_key' "
            f"WHEN {' OR '.join(cast_failures) or 'false'} THEN 'bad_value' END AS fault",
        )

    def accepted(self, records_df: DataFrame, order_column: str) -> DataFrame:
        """Return valid records as typed rows, with ``record_id`` aliased to ``order_column``."""
        valid_df = self.screen(records_df).filter("fault IS NULL")
        return valid_df.selectExpr("typed.*", f"record_id AS {quote(order_column)}")

    def outcomes(self, records_df: DataFrame) -> DataFrame:
        """Return every record with its typed ``key`` and its load ``outcome``.

        The outcome is the record's validation error if it has one, ``superseded`` if a later valid
        record has the same key, and ``stored`` otherwise.
        """
        output_columns = [quote(name) for name in records_df.columns if name != "cells"]
        key_sql = f"struct({column_list_sql(self.key, 'typed')}) AS key"
        validated_df = self.screen(records_df).selectExpr(
            *output_columns, "fault", key_sql
        )
        valid_by_key = validated_df.filter("fault IS NULL").groupBy("key")
        key_stats_df = valid_by_key.agg(
            F.expr("max(record_id) AS _last"), F.expr("count(*) AS _records")
        )
        outcome_sql = (
            "coalesce(fault, IF(record_id < _last, 'superseded', 'stored')) AS outcome"
        )
        joined_df = lookup_join(
            validated_df, key_stats_df.filter("_records > 1"), "key"
        )
        return joined_df.selectExpr(*output_columns, "key", outcome_sql)

    def rejected(self, records_df: DataFrame) -> DataFrame:
        """Return the records a load would reject, with their outcome as the ``reason``."""
        rejected_df = self.outcomes(records_df).filter("outcome != 'stored'")
        return rejected_df.drop("key").withColumnRenamed("outcome", "reason")


def _form_for_type(declared: TextFormat | str) -> TextFormat:
    if isinstance(declared, TextFormat):
        return declared
    data_type = to_spark_type(declared.strip()).lower()
    if decimal_match := _DECIMAL_PATTERN.fullmatch(data_type):
        return forms.exact_decimal(int(decimal_match[1]), int(decimal_match[2]))
    return _DECLARED_FORMS.get(data_type) or TextFormat(data_type)
