"""Append-only tables in which all rows of a load share one load timestamp."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from tablewright.functions.times import EPOCH
from tablewright.sqltext import literal, quote


@dataclass(frozen=True)
class LoadLog:
    """Ingested rows and their load timestamp column. Filters are pushed down to the file scan."""

    rows: DataFrame
    loaded_at: str = "loaded_at"

    def at(self, load_time: datetime) -> DataFrame:
        """Return the rows loaded at ``load_time``."""
        return self.rows.filter(f"{quote(self.loaded_at)} = {literal(load_time)}")

    def until(self, cutoff: datetime) -> DataFrame:
        """Return the rows loaded at or before ``cutoff``."""
        return self.rows.filter(f"{quote(self.loaded_at)} <= {literal(cutoff)}")


def load_times(*logs: LoadLog) -> list[datetime]:
    """Return the distinct load timestamps across the logs in ascending order, one per run.

    If all logs are empty, return only the epoch, so that replaying them still creates the tables.
    """
    timestamps_df = reduce(
        DataFrame.union, (log.rows.select(quote(log.loaded_at)) for log in logs)
    )
    return sorted(
        row[0] for row in timestamps_df.distinct().collect() if row[0] is not None
    ) or [EPOCH]
