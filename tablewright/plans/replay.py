"""Replay a load log with checkpoints, so processing can resume across Spark applications."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import TypeVar

from tablewright.cluster import Folder
from tablewright.sources.loads import LoadLog, load_times
from tablewright.tables import KeyedTable, Warehouse

Step = TypeVar("Step", int, datetime)


def resume_steps(
    warehouse: Warehouse, name: str, steps: Iterable[Step]
) -> Iterator[Step]:
    """Yield the steps that build the relation ``name``, resuming from the last one started.

    That step may have been interrupted, so it is yielded again and must be idempotent.
    """
    checkpoint_dir = Folder(
        warehouse.spark, f"{warehouse.catalog.location}/_steps/{name}"
    )
    markers = {step: str(step).replace(":", "-").replace(" ", "T") for step in steps}
    started_steps = [
        step for step, marker in markers.items() if (checkpoint_dir / marker).exists()
    ]
    resume_from = (
        max(started_steps) if started_steps and warehouse.describe(name) else None
    )
    for step, marker in markers.items():
        if resume_from is None or step >= resume_from:
            if step not in started_steps:
                checkpoint_dir.write_text(marker, "")
            yield step


def pending_loads(table: KeyedTable, *logs: LoadLog) -> Iterator[datetime]:
    """Yield the timestamps of loads that may not be in ``table`` yet, in ascending order."""
    return resume_steps(table.warehouse, table.name, load_times(*logs))
