"""Crash-safe replacement of tables, views and partitions.

New data is always fully written to an auxiliary relation before anything visible to readers is
modified, so a failed job changes nothing. Publishing takes a few catalog calls. If the process
crashes between them, :meth:`Publisher.read` still returns all rows, and :meth:`Publisher.recover`
restores a consistent state. Each relation supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sqltext import (
    column_list_sql,
    literal,
    join_condition_sql,
    names,
    quote,
    quote_columns,
)
from tablewright.tables.catalog import (
    Catalog,
    Relation,
    StorageSpec,
    partition_locations,
)

# Name suffixes of auxiliary relations.
NEXT = "__next"  # new data that is still being written
PREVIOUS = "__previous"  # the old relation during a swap
READY = "__ready"  # committed partitions waiting to be moved into the table
STAGE = "__stage"  # a batch materialized before its merge
BASE = "__base"  # the base data of a table with deferred upserts
DEFERRED = "__deferred"  # the rows of those upserts
AUXILIARY_SUFFIXES = (NEXT, PREVIOUS, READY, STAGE, BASE, DEFERRED)

_BATCH_COLUMN = "deferred_batch_no"
_LOCATIONS_FILE = "_homes.json"


class Publisher:
    """Publishes changes to a single relation. Call :meth:`recover` before making any change."""

    def __init__(self, catalog: Catalog, name: str):
        self.catalog, self.name = catalog, name
        self.next = name + NEXT
        self.previous = name + PREVIOUS
        self.ready = name + READY
        self.base = name + BASE
        self.deferred = name + DEFERRED

    def describe(self) -> Relation | None:
        entry = self.catalog.entry(self.name) or self.catalog.entry(self.previous)
        if entry and not entry.has_deferred_rows:
            return entry
        base_entry = self.catalog.entry(self.base)
        return base_entry and replace(base_entry, has_deferred_rows=True)

    def read(self) -> DataFrame:
        """Return the rows from before or after any incomplete change, without side effects."""
        if self.catalog.exists(self.ready):
            return self._with_ready_partitions()
        if not self.catalog.exists(self.name):
            if self.catalog.exists(self.previous):
                return self.catalog.read(self.previous)
            if self.catalog.exists(self.base):
                return self.catalog.spark.sql(self._overlay_query())
        return self.catalog.read(self.name)

    def read_narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the rows kept by ``filter_fn``, which must also keep all their later versions.

        Deferred batches are filtered before being overlaid on the base table, so rows with other
        keys are scanned but never sorted or joined. The plan references each table only once,
        because every reference duplicates the full plan of whatever ``filter_fn`` reads.
        """
        if not self._is_overlaid():
            return filter_fn(self.read())
        base_df, deferred_df = (
            filter_fn(self.catalog.read(table)) for table in (self.base, self.deferred)
        )
        # Spark preserves bucketing across a union only if both inputs re-alias their columns.
        aliases = {name: f"_column_{i}" for i, name in enumerate(base_df.columns)}
        union_inputs = (base_df.selectExpr("*", "0"), deferred_df)
        old_df, new_df = (
            df.toDF(*aliases.values(), _BATCH_COLUMN) for df in union_inputs
        )
        storage = self.catalog.entry(self.base).storage
        key_sql = column_list_sql(
            aliases[name] for name in names(storage.bucket_by + storage.key)
        )
        rank_sql = f"row_number() OVER (PARTITION BY {key_sql} ORDER BY {_BATCH_COLUMN} DESC) AS age"
        latest_df = old_df.union(new_df).selectExpr("*", rank_sql).filter("age = 1")
        return latest_df.select(*aliases.values()).toDF(*aliases)

    def read_with_superseded(self) -> DataFrame:
        """Return all rows, including those superseded by deferred batches. Requires no join."""
        if not self._is_overlaid():
            return self.read()
        deferred_df = self.catalog.read(self.deferred).drop(_BATCH_COLUMN)
        return self.catalog.read(self.base).union(deferred_df)

    def recover(self) -> Relation | None:
        """Complete or roll back any interrupted write, and return the relation's metadata."""
        self.finish_swaps()
        self.catalog.discard(self.next)
        relation = self.describe()
        if relation and relation.has_deferred_rows:
            self.catalog.discard(self._batches.next)
        else:
            self._discard_overlaid_tables()
        return relation

    def finish_swaps(self) -> None:
        """Resolve interrupted swaps so any reader can use the relation. Ignores partial writes."""
        old_entry = self.catalog.entry(self.previous)
        if old_entry and not self.catalog.exists(self.name):
            self.catalog.rename(self.previous, self.name, old_entry.kind)
        elif old_entry:
            self.catalog.discard(self.previous, old_entry)
        if self.catalog.exists(self.base):
            self._batches.finish_swaps()
            self._restore_overlay()
        if self.catalog.exists(self.ready):
            self._move_partitions_in()

    def replace_by_view(self, query: str) -> None:
        existing = self.describe()
        if existing is None or existing.kind == "view":
            self.catalog.create_view(self.name, query)
        else:
            self.catalog.create_view(self.next, query)
            self._swap_in(self.next, "view")

    def replace_by_table(self, df: DataFrame, storage: StorageSpec) -> None:
        self.catalog.create_table(self.next, df, storage)
        self._swap_in(self.next)

    def replace_partitions(
        self, df: DataFrame, storage: StorageSpec, partitions: Iterable
    ) -> None:
        """Overwrite the listed partitions with ``df``, leaving all other files untouched.

        Columns that exist only in ``df`` are added to the table's schema.
        """
        target_dirs = set(map(storage.folder, partitions))
        self.catalog.create_table(self.next, df, storage)
        written_dirs = self.catalog.partition_folders(self.next)
        if not written_dirs <= target_dirs:
            self.catalog.discard(self.next)
            raise RuntimeError(
                f"the batch for {self.name} changed between reads; stage it first"
            )
        self._swap_partitions_in(self.next, written_dirs, target_dirs - written_dirs)

    def add_deferred_batch(self, df: DataFrame, storage: StorageSpec) -> int:
        """Write only ``df``, as a deferred batch that supersedes existing rows with the same keys.

        Returns the number of batches now pending, or 0 if ``df`` was empty.
        """
        is_first_batch = not self.catalog.exists(self.base)
        pending_dirs = (
            set() if is_first_batch else self.catalog.partition_folders(self.deferred)
        )
        written_dirs = self._write_batch(df, storage, after=pending_dirs)
        if not written_dirs:
            self.catalog.discard(self.next)
            return 0
        if is_first_batch:
            self.catalog.rename(self.next, self.deferred)
            self.catalog.rename(self.name, self.base)
            self._restore_overlay()
        else:
            self._batches._swap_partitions_in(self.next, written_dirs, set())
        return len(pending_dirs) + 1

    def merge_deferred_batches(self, storage: StorageSpec) -> None:
        """Compact the pending batches into a single batch with the latest row for each key."""
        pending_dirs = self.catalog.partition_folders(self.deferred)
        df = self.catalog.spark.sql(self._unsuperseded(self.deferred))
        df = df.repartitionById(
            storage.buckets, F.hash(*quote_columns(storage.bucket_by))
        )
        written_dirs = self._write_batch(df, storage, after=pending_dirs)
        self._batches._swap_partitions_in(self.next, written_dirs, pending_dirs)

    @property
    def _batches(self) -> Publisher:
        return Publisher(self.catalog, self.deferred)

    def _is_overlaid(self) -> bool:
        relation = self.describe()
        return relation is not None and relation.has_deferred_rows

    def _write_batch(
        self, df: DataFrame, storage: StorageSpec, after: set[str]
    ) -> set[str]:
        """Write the batch following ``after`` to an auxiliary table and return its directories."""
        batch_no = (
            max((int(directory.rpartition("=")[2]) for directory in after), default=0)
            + 1
        )
        batch_df = df.selectExpr("*", f"{batch_no} AS {_BATCH_COLUMN}")
        batch_storage = replace(storage, partition_column=_BATCH_COLUMN)
        self.catalog.create_table(self.next, batch_df, batch_storage)
        return self.catalog.partition_folders(self.next)

    def _restore_overlay(self) -> None:
        """Create the view that overlays deferred rows on the base table, if the name is unused."""
        if not self.catalog.exists(self.name) and self.catalog.exists(self.deferred):
            self.catalog.create_view(self.name, self._overlay_query(), is_overlay=True)

    def _overlay_query(self) -> str:
        return f"{self._unsuperseded(self.base)} UNION ALL {self._unsuperseded(self.deferred)}"

    def _unsuperseded(self, table: str) -> str:
        """Build a query for the base or deferred rows whose key appears in no later batch."""
        columns = f"* EXCEPT ({_BATCH_COLUMN})" if table == self.deferred else "*"
        old, new = map(self.catalog.qualified, (table, self.deferred))
        return f"SELECT {columns} FROM {old} old ANTI JOIN {new} new ON {self._superseded(table)}"

    def _superseded(self, table: str) -> str:
        """Build the join condition for a ``new`` deferred row superseding an ``old`` table row."""
        storage = self.catalog.entry(self.base).storage
        # Only bucket columns may be equi-join keys, or Spark would not use a bucketed join.
        other_keys = quote_columns(
            column for column in storage.key if column not in storage.bucket_by
        )
        predicates = [join_condition_sql(storage.bucket_by, "old", "new")]
        predicates += [
            f"old.{column} BETWEEN new.{column} AND new.{column}"
            for column in other_keys
        ]
        if table == self.deferred:
            predicates.append(f"old.{_BATCH_COLUMN} < new.{_BATCH_COLUMN}")
        return " AND ".join(predicates)

    def _swap_in(self, source: str, kind: str = "table") -> None:
        old_entry = self.catalog.entry(self.name)
        if old_entry:
            self.catalog.rename(self.name, self.previous, old_entry.kind)
        self.catalog.rename(source, self.name, kind)
        if old_entry:
            self.catalog.discard(self.previous, old_entry)
        if old_entry and old_entry.has_deferred_rows:
            self._discard_overlaid_tables()

    def _swap_partitions_in(
        self, source: str, written_dirs: set[str], dirs_to_drop: set[str]
    ) -> None:
        """Publish each written partition to an unused location. The rename is the commit point."""
        table_dir = self.catalog.folder(self.name)
        locations = dict.fromkeys(dirs_to_drop)
        for partition in written_dirs:
            locations[partition] = next(
                path
                for path in partition_locations(partition)
                if not (table_dir / path).exists()
            )
        self.catalog.folder(source).write_text(_LOCATIONS_FILE, json.dumps(locations))
        self.catalog.rename(source, self.ready)
        self._move_partitions_in()

    def _move_partitions_in(self) -> None:
        """Move ready partitions in idempotently. Each always points to complete old or new data."""
        ready_dir = self.catalog.folder(self.ready)
        table_dir = self.catalog.folder(self.name)
        locations = json.loads(ready_dir.read_text(_LOCATIONS_FILE) or "{}")
        new_paths = {partition: path for partition, path in locations.items() if path}
        for partition, path in new_paths.items():
            if (ready_dir / partition).exists():
                (ready_dir / partition).move_to(table_dir / path)

        existing_columns = self.catalog.read(self.name).columns
        new_schema = self.catalog.read(self.ready).schema
        self.catalog.add_columns(
            self.name,
            (field for field in new_schema if field.name not in existing_columns),
        )
        self.catalog.point_partitions(
            self.name,
            {partition: table_dir / path for partition, path in new_paths.items()},
        )
        self.catalog.drop_partitions(self.name, locations.keys() - new_paths.keys())

        # The auxiliary table takes ownership of superseded partitions, as `previous` does for a table.
        old_paths = {
            partition: table_dir / path
            for partition in new_paths
            for path in partition_locations(partition)
            if path != new_paths[partition]
        }
        if superseded := {
            partition: path for partition, path in old_paths.items() if path.exists()
        }:
            self.catalog.point_partitions(self.ready, superseded)
        self.catalog.measure(self.name)
        self.catalog.discard(self.ready)

    def _with_ready_partitions(self) -> DataFrame:
        """Union the unchanged partitions with the new ones, whether or not those have moved yet."""
        ready_dir = self.catalog.folder(self.ready)
        table_dir = self.catalog.folder(self.name)
        locations = json.loads(ready_dir.read_text(_LOCATIONS_FILE) or "{}")
        storage = self.catalog.entry(self.name).storage
        schema = self.catalog.read(self.ready).schema
        column = storage.partition_column
        prefix = literal(f"{column}=")
        null_partition = literal(storage.folder(None))
        partition_sql = f"coalesce({prefix} || {quote(column)}, {null_partition})"
        df = self.catalog.read(self.name)
        df = df.filter(
            f"{partition_sql} NOT IN ({', '.join(map(literal, ['', *locations]))})"
        )

        paths_by_base = defaultdict(list)
        for partition, path in locations.items():
            if path:
                current_dir = (
                    ready_dir / partition
                    if (ready_dir / partition).exists()
                    else table_dir / path
                )
                paths_by_base[current_dir.uri.rpartition("/")[0]].append(
                    current_dir.uri
                )
        for base_path, paths in paths_by_base.items():
            new_df = (
                self.catalog.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )
            df = new_df.unionByName(df, allowMissingColumns=True)
        return df

    def _discard_overlaid_tables(self) -> None:
        self.catalog.discard(self.base)
        self.catalog.discard(self.deferred)
