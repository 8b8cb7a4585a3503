"""Micro-batch processing with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewright.tables import KeyedTable


def write_batches(
    stream_df: DataFrame,
    tables: Sequence[KeyedTable],
    process_batch: Callable[..., object],
    **trigger,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id, *tables)`` per micro-batch.

    The checkpoint is stored in the warehouse directory under the first table's name, so restarting
    the same stream resumes it. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``; by
    default the query stops after processing all available data.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A streaming query has its own session, and table metadata is cached per session.
        session = batch_df.sparkSession
        session_tables = [
            replace(table, warehouse=table.warehouse.in_session(session))
            for table in tables
        ]
        try:
            process_batch(batch_df, batch_id, *session_tables)
        finally:
            for table in tables:
                table.warehouse.refresh(table.name)

    checkpoint_dir = f"{tables[0].warehouse.catalog.location}/_streams/{tables[0].name}"
    writer = stream_df.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
