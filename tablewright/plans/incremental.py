"""Incremental models: an initial full load followed by upserts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tablewright.operators.checks import FAILED_TESTS, TraceableCheck, flag_rows
from tablewright.operators.upsert import MergeRule
from tablewright.sqltext import literal, validate_choice, quote
from tablewright.tables import KeyedTable
from tablewright.tables.catalog import StorageSpec
from tablewright.tables.publishing import STAGE

IncrementalModel = DataFrame | Callable[[DataFrame | None], DataFrame]


def run_incremental(
    table: KeyedTable,
    model: IncrementalModel,
    rule: MergeRule = MergeRule(),
    *,
    staging: str = "view",
    full_refresh: bool = False,
) -> KeyedTable:
    """Run an incremental model once.

    ``model`` receives the existing rows and returns the rows to upsert. It receives None and must
    return the full dataset if the table does not exist, the name refers to a view, or
    ``full_refresh`` is set. A model that does not depend on existing rows can be a DataFrame.

    Args:
        staging: With ``view``, the delta is part of the merge's query plan and is written once.
            With ``table``, it is materialized first, which suits models that are expensive,
            nondeterministic, or read a changing source. A table with a contract always uses a
            staging table.
    """
    validate_choice(staging, ("view", "table"), "staging")
    relation = table.warehouse.recover(table.name)
    drop_staging(table)
    needs_rebuild = full_refresh or relation is None or relation.kind == "view"
    model_df = (
        model(None if needs_rebuild else table.read()) if callable(model) else model
    )
    if needs_rebuild:
        return table.write(model_df, rule)
    with staged(table, model_df, "table" if table.contract else staging) as delta_df:
        return table.upsert(delta_df, rule)


def high_water_mark(stored: DataFrame | None, column: str) -> object | None:
    """Return the maximum stored value of ``column``, or None if there is no table or no value."""
    return (
        None
        if stored is None
        else stored.selectExpr(f"max({quote(column)})").collect()[0][0]
    )


def newer_than_stored(
    rows: DataFrame, stored: DataFrame | None, column: str
) -> DataFrame:
    """Return the rows above the stored high-water mark, or all rows if there is no mark.

    The high-water mark is collected first and used as a literal, so the scan skips older files.
    """
    watermark = high_water_mark(stored, column)
    if watermark is None:
        return rows
    is_tz_aware = isinstance(stored.schema[column].dataType, TimestampType)
    lower_bound = (
        F.lit(watermark.astimezone()) if is_tz_aware else F.expr(literal(watermark))
    )
    return rows.filter(F.col(quote(column)) > lower_bound)


def upsert_tested(
    table: KeyedTable,
    quarantine: KeyedTable,
    delta_df: DataFrame,
    checks: Sequence[TraceableCheck],
    rule: MergeRule = MergeRule(),
) -> KeyedTable:
    """Upsert the rows that pass all checks into ``table`` and the rest into ``quarantine``.

    Quarantined rows include a ``failed_tests`` column. Key the quarantine table by a column that
    identifies each input row, so that reruns add no rows to either table.
    """
    flagged_df = flag_rows(delta_df, checks).persist()
    try:
        # Quarantine first: once the target has the batch, a restarted run may not reprocess it.
        quarantine.upsert(flagged_df.filter(f"size({FAILED_TESTS}) > 0"))
        return table.upsert(
            flagged_df.filter(f"size({FAILED_TESTS}) = 0").drop(FAILED_TESTS), rule
        )
    finally:
        flagged_df.unpersist()


@contextmanager
def staged(table: KeyedTable, rows: DataFrame, kind: str) -> Iterator[DataFrame]:
    """Yield ``rows`` read back from a staging ``view`` or ``table`` that is dropped on exit."""
    warehouse = table.warehouse
    try:
        if kind == "view":
            rows.createOrReplaceTempView(_staging_view_name(table))
            yield rows.sparkSession.table(_staging_view_name(table))
        else:
            warehouse.catalog.create_table(table.name + STAGE, rows, StorageSpec())
            yield warehouse.read(table.name + STAGE)
    finally:
        drop_staging(table)


def drop_staging(table: KeyedTable) -> None:
    """Drop the staging view and staging table, including any left by an interrupted run."""
    table.warehouse.spark.catalog.dropTempView(_staging_view_name(table))
    table.warehouse.catalog.discard(table.name + STAGE)


def _staging_view_name(table: KeyedTable) -> str:
    return f"{table.warehouse.catalog.database}__{table.name}{STAGE}"
