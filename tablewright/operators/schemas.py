"""Schema comparison, contract enforcement and schema evolution.

Column names are compared case-insensitively, as Spark resolves them. Nullability is ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from tablewright.errors import ContractViolationError, SchemaChangeError
from tablewright.sqltext import literal, validate_choice, quote

SCHEMA_POLICIES = ("ignore", "append_new_columns", "sync_all_columns", "fail")
LOSSY_CAST = "lossy cast: "

_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


@dataclass(frozen=True)
class SchemaDifference:
    """The differences between an expected and an actual schema. Falsy if they match."""

    missing: tuple[StructField, ...]
    extra: tuple[StructField, ...]
    retyped: tuple[tuple[StructField, StructField], ...]

    @classmethod
    def between(cls, expected: StructType, actual: StructType) -> SchemaDifference:
        expected_fields = _fields_by_name(expected)
        actual_fields = _fields_by_name(actual)
        return cls(
            missing=tuple(
                field
                for name, field in expected_fields.items()
                if name not in actual_fields
            ),
            extra=tuple(
                field
                for name, field in actual_fields.items()
                if name not in expected_fields
            ),
            retyped=tuple(
                (field, actual_fields[name])
                for name, field in expected_fields.items()
                if name in actual_fields
                and type_sql(field.dataType) != type_sql(actual_fields[name].dataType)
            ),
        )

    def __bool__(self) -> bool:
        return bool(self.missing or self.extra or self.retyped)

    def __str__(self) -> str:
        return "; ".join(
            [f"column {field.name} is missing" for field in self.missing]
            + [f"column {field.name} is extra" for field in self.extra]
            + [
                f"column {old.name} is {type_sql(new.dataType)}, not {type_sql(old.dataType)}"
                for old, new in self.retyped
            ]
        )


def enforce_schema_contract(df: DataFrame, contract: StructType | str) -> DataFrame:
    """Validate column names and types against ``contract`` and reorder the columns to match."""
    expected_schema = (
        StructType.fromDDL(contract) if isinstance(contract, str) else contract
    )
    diff = SchemaDifference.between(expected_schema, df.schema)
    if diff:
        raise ContractViolationError(f"the model breaks its contract: {diff}")
    return conform_to_schema(df, expected_schema)


def evolve_schema(
    table_schema: StructType,
    batch_schema: StructType,
    key: tuple[str, ...],
    policy: str,
) -> StructType:
    """Return the table schema that results from merging a batch under ``policy``.

    ``ignore`` keeps the existing columns and requires all of them in the batch.
    ``append_new_columns`` adds the batch's new columns, and ``sync_all_columns`` also drops columns
    missing from the batch. ``fail`` rejects any difference. Existing columns never change type,
    and values that do not fit that type are rejected.
    """
    validate_choice(policy, SCHEMA_POLICIES, "on_schema_change")
    diff = SchemaDifference.between(table_schema, batch_schema)
    missing_keys = [field.name for field in diff.missing if field.name in key]
    if missing_keys:
        raise SchemaChangeError(
            f"a key column cannot be dropped: {', '.join(missing_keys)}"
        )
    if (policy == "fail" and diff) or (policy == "ignore" and diff.missing):
        raise SchemaChangeError(f"the batch does not fit the table: {diff}")
    if policy in ("ignore", "fail"):
        return table_schema
    dropped_fields = diff.missing if policy == "sync_all_columns" else ()
    return StructType(
        [field for field in table_schema if field not in dropped_fields] + [*diff.extra]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, filling missing columns with nulls."""
    source_fields = _fields_by_name(df.schema)
    return df.selectExpr(
        *(
            _cast_to_field_sql(source_fields.get(field.name.lower()), field)
            for field in schema
        )
    )


def cast_shared_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Match shared columns to the types and name casing in ``schema``, keeping the rest as is."""
    target_fields = _fields_by_name(schema)
    return df.selectExpr(
        *(
            _cast_to_field_sql(field, target_fields.get(field.name.lower(), field))
            for field in df.schema
        )
    )


def type_sql(data_type: DataType) -> str:
    """Render a data type as SQL, treating all nested fields as nullable."""
    if isinstance(data_type, StructType):
        fields = (
            f"{quote(field.name)}:{type_sql(field.dataType)}" for field in data_type
        )
        return f"struct<{','.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{type_sql(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{type_sql(data_type.keyType)},{type_sql(data_type.valueType)}>"
    return data_type.simpleString()


def is_comparable(data_type: DataType) -> bool:
    """Return whether Spark supports equality and ordering for the type."""
    if isinstance(data_type, StructType):
        return all(is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_comparable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def comparable_sql(expr: str, data_type: DataType) -> str:
    """Convert ``expr`` to a form Spark can compare. Maps become sorted arrays of entries."""
    if is_comparable(data_type):
        return expr
    if isinstance(data_type, MapType):
        entry = (
            f"struct(entry.key, {comparable_sql('entry.value', data_type.valueType)})"
        )
        return f"array_sort(transform(map_entries({expr}), entry -> {entry}))"
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, item -> {comparable_sql('item', data_type.elementType)})"
    if isinstance(data_type, StructType):
        field_exprs = (
            comparable_sql(f"{expr}.{quote(field.name)}", field.dataType)
            for field in data_type
        )
        return f"struct({expr} IS NULL, {', '.join(field_exprs)})"
    return f"to_json({expr})"


def _fields_by_name(schema: StructType) -> dict[str, StructField]:
    return {field.name.lower(): field for field in schema}


def _cast_to_field_sql(
    source_field: StructField | None, target_field: StructField
) -> str:
    if source_field is None:
        return f"CAST(NULL AS {type_sql(target_field.dataType)}) AS {quote(target_field.name)}"
    return f"{_lossless_cast_sql(source_field, target_field.dataType)} AS {quote(target_field.name)}"


def _lossless_cast_sql(field: StructField, target_type: DataType) -> str:
    """Build SQL that casts a column to ``target_type`` and fails the job if the cast is lossy."""
    column = quote(field.name)
    source = type_sql(field.dataType)
    target = type_sql(target_type)
    if source == target:
        return column
    if source == "void" or target == "string" or target in _WIDER_TYPES.get(source, ()):
        return f"CAST({column} AS {target})"

    # Compare strings by their parsed value, since one value can have many representations.
    parse_type = {"date": "timestamp_ntz"}.get(
        target, "double" if "decimal" in target else target
    )
    comparison_type = source if source != "string" else parse_type
    before_cast, after_cast = (
        comparable_sql(f"try_cast({expr} AS {comparison_type})", field.dataType)
        for expr in (column, f"try_cast({column} AS {target})")
    )
    error_message = literal(
        f"{LOSSY_CAST}column {field.name} is {target} and cannot hold "
    )
    return (
        f"IF({column} IS NULL OR {before_cast} = {after_cast}, try_cast({column} AS {target}), "
        f"raise_error(concat({error_message}, CAST({column} AS STRING))))"
    )
