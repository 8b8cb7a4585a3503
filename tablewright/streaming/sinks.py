"""Streaming sinks for upserts, SCD Type 2 history and data quality metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.cluster import cached
from tablewright.operators.checks import TraceableCheck
from tablewright.operators.history import splice_changes, versions_from_changes
from tablewright.operators.keys import drop_null_keys
from tablewright.operators.snapshots import SnapshotRule
from tablewright.operators.upsert import MergeRule, newer_wins
from tablewright.plans.snapshot import as_history_table
from tablewright.sqltext import Names, literal, quote
from tablewright.streaming.batches import write_batches
from tablewright.tables import Deferral, KeyedTable


def upsert_stream(
    stream_df: DataFrame, table: KeyedTable, order_by: Names, **trigger
) -> StreamingQuery:
    """Upsert the latest row per key according to ``order_by``, dropping rows with a null key."""

    def process_batch(batch_df: DataFrame, batch_id: int, table: KeyedTable) -> None:
        table.upsert(drop_null_keys(batch_df, table.key), newer_wins(order_by))

    return write_batches(stream_df, [table], process_batch, **trigger)


def keep_history(
    changes_df: DataFrame,
    history: KeyedTable,
    rule: SnapshotRule,
    order_by: Names,
    **trigger,
) -> StreamingQuery:
    """Maintain an SCD Type 2 history with one version per key and update time.

    Late-arriving changes are inserted between existing versions. ``order_by`` breaks ties between
    changes with the same key and timestamp. Only the keys present in a batch are resequenced.
    """
    if rule.strategy != "timestamp":
        raise ValueError("a streamed history needs the timestamp strategy")

    def process_batch(batch_df: DataFrame, batch_id: int, history: KeyedTable) -> None:
        if history.warehouse.recover(history.name):
            with cached(history.lookup(batch_df, rule.key)) as affected_df:
                # Materialize the cache so its actual size determines whether to check for key skew.
                affected_df.count()
                history.upsert(splice_changes(affected_df, batch_df, rule, order_by))
        else:
            versions_df = versions_from_changes(batch_df, rule, order_by)
            history.write(versions_df, key_from=[*rule.key, rule.updated_at])

    return write_batches(
        changes_df, [as_history_table(history, rule)], process_batch, **trigger
    )


def count_failures(
    stream_df: DataFrame,
    metrics: KeyedTable,
    checks: Mapping[str, TraceableCheck],
    id_column: str,
    **trigger,
) -> StreamingQuery:
    """Run data quality checks on a stream, accumulating totals in ``metrics``, keyed by load time.

    Each load has a ``row_count``, a failure count per entry in ``checks``, and ``repeated_rows``,
    the number of rows whose ``id_column`` value already appeared in that load. Seen IDs are tracked
    in a separate state table. Each batch reads only the IDs for its loads and writes only new IDs.
    """
    (load_column,) = metrics.key
    seen_ids = KeyedTable(
        metrics.warehouse,
        f"{metrics.name}_seen",
        [load_column, id_column],
        deferral=Deferral(),
    )
    metric_columns = ["row_count", *checks, "repeated_rows"]
    idempotent_sum_rule = MergeRule(
        replace_if="incoming.batch_id > stored.batch_id",
        updates={
            name: f"stored.{quote(name)} + incoming.{quote(name)}"
            for name in metric_columns
        },
    )

    def process_batch(
        batch_df: DataFrame, batch_id: int, metrics: KeyedTable, seen_ids: KeyedTable
    ) -> None:
        batch_id_sql = f"{batch_id}L AS batch_id"
        ids_df = batch_df.selectExpr(quote(load_column), quote(id_column), batch_id_sql)
        if seen_ids.warehouse.recover(seen_ids.name):
            min_time, max_time = batch_df.selectExpr(
                f"min({quote(load_column)})", f"max({quote(load_column)})"
            ).first()
            load_filter = f"{quote(load_column)} BETWEEN {literal(min_time)} AND {literal(max_time)}"
            ids_df = ids_df.join(
                seen_ids.lookup(ids_df).filter(load_filter), list(seen_ids.key), "anti"
            )
        new_ids_df = seen_ids.upsert(ids_df).read().filter(f"batch_id = {batch_id}")
        new_id_counts_df = new_ids_df.groupBy(quote(load_column)).count()

        for name, check in checks.items():
            batch_df = check.flag(batch_df, name)
        failure_counts = (
            F.expr(f"count_if({quote(name)}) AS {quote(name)}") for name in checks
        )
        counts_df = batch_df.groupBy(quote(load_column)).agg(
            F.expr("count(*) AS row_count"), *failure_counts
        )
        duplicates_sql = "row_count - coalesce(count, 0) AS repeated_rows"
        delta_df = counts_df.join(new_id_counts_df, load_column, "left").selectExpr(
            "*", duplicates_sql, batch_id_sql
        )
        metrics.upsert(delta_df.drop("count"), idempotent_sum_rule)

    return write_batches(stream_df, [metrics, seen_ids], process_batch, **trigger)
