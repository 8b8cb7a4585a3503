"""Compare two tables. Rows are aggregated before matching, so duplicates cause no join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.keys import drop_null_keys
from tablewright.operators.schemas import comparable_sql
from tablewright.sqltext import Names, literal, names, quote, quote_columns


def relation_diff(
    first: DataFrame, second: DataFrame, columns: Names | None = None
) -> DataFrame:
    """Return a one-row diff summary over ``columns``, by default all columns of ``first``.

    ``row_count_difference`` is the row count of ``first`` minus that of ``second``.
    ``num_mismatched`` counts the rows on either side with no null-safe match on the other; extra
    duplicates of a matched row do not count. ``num_mismatched_strict`` also treats any row
    containing a null as unmatched.
    """
    compare_columns = names(columns or first.columns)
    aliases = [f"_value_{index}" for index in range(len(compare_columns))]

    def project_side(df: DataFrame, is_first: bool) -> DataFrame:
        values = [_comparable_column_sql(df, name) for name in compare_columns]
        return df.selectExpr(*values, literal(is_first)).toDF(*aliases, "is_first")

    counts = (
        project_side(first, True)
        .union(project_side(second, False))
        .groupBy(*aliases)
        .agg(
            F.expr("count_if(is_first) AS firsts"),
            F.expr("count_if(NOT is_first) AS seconds"),
        )
    )
    is_unmatched = "firsts = 0 OR seconds = 0"
    has_null = " OR ".join(f"{alias} IS NULL" for alias in aliases)
    return counts.selectExpr(
        "coalesce(sum(firsts - seconds), 0) AS row_count_difference",
        f"coalesce(sum(firsts + seconds) FILTER (WHERE {is_unmatched}), 0) AS num_mismatched",
        f"coalesce(sum(firsts + seconds) FILTER (WHERE {is_unmatched} OR {has_null}), 0)"
        " AS num_mismatched_strict",
    )


def diff_by_key(
    source: DataFrame, mirror: DataFrame, key: Names, columns: Names | None = None
) -> DataFrame:
    """Return the keys whose rows differ between a keyed ``source`` and its ``mirror``.

    ``verdict`` is ``missing`` (only in the source), ``extra`` (only in the mirror), ``changed``
    (at least one mirror row differs, in ``changed_columns``) or ``repeated`` (duplicate mirror
    rows). ``mirror_rows`` is the key's row count in the mirror. Mirror rows with a null key are
    ignored.
    """
    key = names(key)
    compare_columns = [
        name for name in names(columns or source.columns) if name not in key
    ]

    # A key's mirror values all equal the source value if and only if their min and max do.
    # Wrapping values in a struct makes the comparison null-safe.
    expected_exprs = []
    min_max_exprs = []
    diff_exprs = []
    for index, name in enumerate(compare_columns):
        value = f"struct({_comparable_column_sql(mirror, name)} AS value)"
        expected_exprs.append(
            f"struct({_comparable_column_sql(source, name)} AS value) AS _wanted_{index}"
        )
        min_max_exprs += [
            f"min({value}) AS _least_{index}",
            f"max({value}) AS _greatest_{index}",
        ]
        differs = (
            f"_least_{index} != _wanted_{index} OR _greatest_{index} != _wanted_{index}"
        )
        diff_exprs.append(f"IF({differs}, {literal(name)}, NULL)")

    expected = source.selectExpr(
        *quote_columns(key), "true AS _in_source", *expected_exprs
    )
    actual = drop_null_keys(mirror, key).groupBy(*quote_columns(key))
    actual = actual.agg(F.expr("count(*) AS _rows"), *map(F.expr, min_max_exprs))
    changed_sql = f"nullif(concat_ws({', '.join([literal(','), *diff_exprs])}), '')"
    verdict_sql = (
        "CASE WHEN _rows IS NULL THEN 'missing' WHEN _in_source IS NULL THEN 'extra' "
        f"WHEN {changed_sql} IS NOT NULL THEN 'changed' WHEN _rows > 1 THEN 'repeated' END"
    )
    diff_df = expected.join(actual, list(key), "full").selectExpr(
        *quote_columns(key),
        f"{verdict_sql} AS verdict",
        "coalesce(_rows, 0) AS mirror_rows",
        f"{changed_sql} AS changed_columns",
    )
    return diff_df.filter("verdict IS NOT NULL")


def _comparable_column_sql(df: DataFrame, name: str) -> str:
    return comparable_sql(quote(name), df.schema[name].dataType)
