"""Build and maintain warehouse tables on Spark: seeds, keyed tables, upserts, history and tests."""

from tablewright.cluster import start_session
from tablewright.operators.snapshots import HistoryColumns, SnapshotRule
from tablewright.operators.upsert import MergeRule, newer_wins, when_changed
from tablewright.plans.incremental import run_incremental
from tablewright.plans.seed import load_seed_file
from tablewright.plans.snapshot import run_snapshot
from tablewright.tables import KeyedTable, Warehouse

__all__ = [
    "HistoryColumns",
    "KeyedTable",
    "MergeRule",
    "SnapshotRule",
    "Warehouse",
    "load_seed_file",
    "newer_wins",
    "run_incremental",
    "run_snapshot",
    "start_session",
    "when_changed",
]
