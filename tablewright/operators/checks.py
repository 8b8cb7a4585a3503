"""Data quality checks. Each check queries for failures and passes when it finds none."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.keys import drop_null_keys
from tablewright.operators.skew import lookup_join
from tablewright.sqltext import Names, literal, names, quote, quote_columns

FAILED_TESTS = "failed_tests"


class Check(ABC):
    """A data quality check. Subclass this or :class:`RowCheck` to define a custom check."""

    name: str
    column: str | None

    @property
    def label(self) -> str:
        return f"{self.name}:{self.column}" if self.column else self.name

    @abstractmethod
    def failures(self, df: DataFrame) -> DataFrame:
        """Return one row per failure."""


class TraceableCheck(Check):
    """A check whose failures can be traced to individual rows."""

    @abstractmethod
    def flag(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Return ``df`` with a boolean ``flag_column`` that is true for failing rows."""


class RowCheck(TraceableCheck):
    """A check that evaluates each row independently and counts every failing row."""

    @abstractmethod
    def failure_sql(self) -> str:
        """Return the SQL predicate that is true for a failing row."""

    def failures(self, df: DataFrame) -> DataFrame:
        return df.filter(self.failure_sql())

    def flag(self, df: DataFrame, flag_column: str) -> DataFrame:
        return _flag_where(df, self.failure_sql(), flag_column)


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Fails each row in which the column is null."""

    column: str
    name: ClassVar[str] = "not_null"

    def failure_sql(self) -> str:
        return f"{quote(self.column)} IS NULL"


@dataclass(frozen=True)
class AssertEqual(RowCheck):
    """Fails each row in which the column differs from the ``expected`` column (null-safe)."""

    column: str
    expected: str
    name: ClassVar[str] = "assert_equal"

    def failure_sql(self) -> str:
        return f"NOT {quote(self.column)} <=> {quote(self.expected)}"


@dataclass(frozen=True)
class AcceptedValues(TraceableCheck):
    """Fails once per non-null value not in ``values``, reporting ``value_field`` and ``n_records``."""

    column: str
    values: Sequence
    name: ClassVar[str] = "accepted_values"

    def failures(self, df: DataFrame) -> DataFrame:
        invalid_df = df.filter(self._is_unlisted())
        return _count_by(invalid_df, [self.column]).toDF("value_field", "n_records")

    def flag(self, df: DataFrame, flag_column: str) -> DataFrame:
        return _flag_where(df, self._is_unlisted(), flag_column)

    def _is_unlisted(self) -> str:
        accepted = ", ".join(
            literal(value) for value in self.values if value is not None
        )
        return quote(self.column) + (
            f" NOT IN ({accepted})" if accepted else " IS NOT NULL"
        )


@dataclass(frozen=True)
class Unique(TraceableCheck):
    """Fails once per duplicated non-null value, reporting ``unique_field`` and ``n_records``."""

    column: str
    name: ClassVar[str] = "unique"

    def failures(self, df: DataFrame) -> DataFrame:
        counts = _count_by(drop_null_keys(df, [self.column]), [self.column])
        return counts.toDF("unique_field", "n_records").filter("n_records > 1")

    def flag(self, df: DataFrame, flag_column: str) -> DataFrame:
        duplicates = self.failures(df).select("unique_field")
        return _flag_by_lookup(
            df, self.column, duplicates, f"_found IS NOT NULL AS {quote(flag_column)}"
        )


@dataclass(frozen=True)
class PrimaryKey(Check):
    """Fails once per key that is duplicated or has a null, reporting ``n_records`` and ``problem``."""

    key: Names
    name: ClassVar[str] = "primary_key"

    @property
    def column(self) -> str:
        return ", ".join(names(self.key))

    def failures(self, df: DataFrame) -> DataFrame:
        has_null = " OR ".join(
            f"{key_column} IS NULL" for key_column in quote_columns(names(self.key))
        )
        problem = f"CASE WHEN {has_null} THEN 'null_key' WHEN n_records > 1 THEN 'repeated' END"
        checked_keys = _count_by(df, names(self.key)).selectExpr(
            "*", f"{problem} AS problem"
        )
        return checked_keys.filter("problem IS NOT NULL")


@dataclass(frozen=True)
class Relationship(TraceableCheck):
    """Checks referential integrity against ``field`` of the parent.

    Fails each row whose non-null value has no match, reporting the value as ``from_field``. In a
    project, ``to`` may be a model name instead of a DataFrame.
    """

    column: str
    to: DataFrame | str
    field: str
    name: ClassVar[str] = "relationships"

    def failures(self, df: DataFrame) -> DataFrame:
        foreign_keys = (
            drop_null_keys(df, [self.column])
            .select(quote(self.column))
            .toDF("from_field")
        )
        return lookup_join(
            foreign_keys, self._parents().toDF("from_field"), ["from_field"], "anti"
        )

    def flag(self, df: DataFrame, flag_column: str) -> DataFrame:
        is_orphan = f"{quote(self.column)} IS NOT NULL AND _found IS NULL AS {quote(flag_column)}"
        return _flag_by_lookup(df, self.column, self._parents(), is_orphan)

    def _parents(self) -> DataFrame:
        return self.to.select(quote(self.field)).distinct()


@dataclass(frozen=True)
class Singular(Check):
    """A custom business rule, whose ``query`` returns the rows that violate it."""

    name: str
    query: Callable[[DataFrame], DataFrame]
    column: str | None = None

    def failures(self, df: DataFrame) -> DataFrame:
        return self.query(df)


@dataclass(frozen=True)
class Suite:
    """The checks for one model."""

    model: str
    rows: DataFrame
    checks: Sequence[Check]


def run_checks(suites: Iterable[Suite]) -> DataFrame:
    """Return the result of every check, computed in one job that does not stop at a failed check.

    Columns: ``model_name``, ``column_name``, ``test_name``, ``failures`` and ``status``. A model's
    row checks share one scan, which uses Parquet statistics to skip data that cannot fail.
    """
    all_checks, failure_dfs = [], []
    for suite in suites:
        failure_dfs += _failures_by_check_index(
            suite.rows, dict(enumerate(suite.checks, start=len(all_checks)))
        )
        all_checks += [(suite, check) for check in suite.checks]
    if not all_checks:
        raise ValueError("there are no tests to run")
    # Add one placeholder row per check so that checks with no failures still form a group.
    placeholders = (
        failure_dfs[0]
        .sparkSession.range(0, len(all_checks), 1, 1)
        .selectExpr("int(id)")
    )
    grouped = reduce(DataFrame.union, [*failure_dfs, placeholders]).groupBy("test_no")
    metadata_sql = ", ".join(
        f"struct({literal(suite.model)} AS model_name, "
        f"string({literal(check.column)}) AS column_name, {literal(check.name)} AS test_name)"
        for suite, check in all_checks
    )
    return (
        grouped.agg(F.expr("count(*) - 1 AS failures"))
        .selectExpr(f"array({metadata_sql})[test_no] AS title", "failures")
        .selectExpr("title.*", "failures", "IF(failures = 0, 'pass', 'fail') AS status")
    )


def flag_rows(df: DataFrame, checks: Sequence[TraceableCheck]) -> DataFrame:
    """Add a ``failed_tests`` column listing the labels of the checks that each row fails."""
    flagged, labels = df, []
    for index, check in enumerate(checks):
        flagged = check.flag(flagged, f"_fails_{index}")
        labels.append(f"IF(_fails_{index}, array({literal(check.label)}), array())")
    failed_tests_sql = (
        f"concat({', '.join(['CAST(array() AS array<string>)', *labels])})"
    )
    return flagged.selectExpr(
        *quote_columns(df.columns), f"{failed_tests_sql} AS {FAILED_TESTS}"
    )


def _failures_by_check_index(
    df: DataFrame, checks: dict[int, Check]
) -> Iterator[DataFrame]:
    """Yield DataFrames that together contain one row per failure, holding the check's index."""
    conditions = {}
    for index, check in checks.items():
        if isinstance(check, RowCheck):
            conditions[index] = f"({check.failure_sql()})"
        else:
            yield check.failures(df).selectExpr(f"{index} AS test_no")
    if conditions:
        indices_sql = ", ".join(
            f"IF({condition}, {index}, NULL)" for index, condition in conditions.items()
        )
        failing_df = df.filter(" OR ".join(conditions.values()))
        yield failing_df.selectExpr(
            f"explode(array_compact(array({indices_sql}))) AS test_no"
        )


def _flag_where(df: DataFrame, condition: str, flag_column: str) -> DataFrame:
    return df.selectExpr("*", f"({condition}) IS TRUE AS {quote(flag_column)}")


def _count_by(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.groupBy(*quote_columns(columns)).agg(F.expr("count(*) AS n_records"))


def _flag_by_lookup(
    df: DataFrame, column: str, values: DataFrame, flag_sql: str
) -> DataFrame:
    lookup = values.toDF(column).selectExpr("*", "true AS _found")
    return lookup_join(df, lookup, [column]).selectExpr(
        *quote_columns(df.columns), flag_sql
    )
