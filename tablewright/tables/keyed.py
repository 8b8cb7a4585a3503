"""Tables that enforce a primary key on every write."""

from __future__ import annotations

import logging
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.cluster import (
    MB,
    UNKNOWN_SIZE,
    cached,
    estimate_input_bytes,
    get_shuffle_partitions,
)
from tablewright.errors import IncompatibleTargetError
from tablewright.operators.keys import enforce_primary_key, refusals_raised
from tablewright.operators.schemas import enforce_schema_contract
from tablewright.operators.upsert import Batch, MergeRule
from tablewright.sqltext import Names, literal, names, quote, quote_columns
from tablewright.tables.catalog import Relation, StorageSpec
from tablewright.tables.layouts import Deferral, KeyBuckets, Layout, SizedRanges, Sizing
from tablewright.tables.publishing import Publisher
from tablewright.tables.warehouse import Warehouse

# Recommend a rewrite when buckets exceed their target size by this factor.
OVERSIZE_FACTOR = 8
# Maximum input size per bucket at which lookup keys fit in a task's hash table.
HASHED_KEY_BYTES = 8 * MB

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Ttl:
    """A time-to-live policy based on a timestamp column. Rows where it is null never expire."""

    column: str
    keep: timedelta

    def expired_sql(self, as_of: datetime) -> str:
        return f"{quote(self.column)} <= {literal(as_of - self.keep)}"

    def alive_sql(self, as_of: datetime) -> str:
        return f"{quote(self.column)} IS NULL OR NOT ({self.expired_sql(as_of)})"


@dataclass(frozen=True)
class KeyedTable:
    """A table definition with its read and write operations.

    Writes are atomic: they either commit fully or leave the data unchanged. Each write returns the
    table, so calls can be chained, as in ``table.write(df).read()``.

    Attributes:
        key: The primary key. Its values are unique and non-null.
        contract: The column names and types required of every model, as a schema or DDL string.
        deferral: Enables merge-on-read upserts. Use it for tables that receive many small batches.
    """

    warehouse: Warehouse
    name: str
    key: Names
    layout: Layout = KeyBuckets()
    sizing: Sizing = Sizing()
    contract: StructType | str | None = None
    ttl: Ttl | None = None
    deferral: Deferral | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "key", names(self.key))
        if not self.key:
            raise ValueError(f"table {self.name} needs a primary key")
        if self.deferral and not self.layout.bucketed:
            raise ValueError(f"table {self.name} needs buckets to defer its upserts")

    def read(self, with_partition: bool = False) -> DataFrame:
        """Read the table, optionally including the partition column."""
        df = self.warehouse.read(self.name)
        return (
            df
            if with_partition
            else _drop_partition_column(df, self.warehouse.describe(self.name))
        )

    def read_partitions(self, partitions: list) -> DataFrame:
        """Read the partitions with the given values."""
        name = self.warehouse.describe(self.name).storage.partition_column
        column = quote(name)
        values = [literal(value) for value in partitions if value is not None]
        predicates = [f"{column} IN ({', '.join(values)})"] if values else []
        predicates += [f"{column} IS NULL"] if None in partitions else []
        return (
            self.read(with_partition=True)
            .filter(" OR ".join(predicates) or "false")
            .drop(name)
        )

    def lookup(self, lookup_df: DataFrame, on: Names = ()) -> DataFrame:
        """Return the rows that match ``lookup_df``, using a semi join on the ``on`` columns.

        The join keys default to the bucket columns, which avoids shuffling the table.
        """
        storage = self.warehouse.describe(self.name).storage
        on = names(on) or storage.bucket_by or self.key
        keys_df = lookup_df.select(*quote_columns(on)).distinct()
        if on == storage.bucket_by:
            return self._with_keys(
                keys_df.repartition(storage.buckets, *quote_columns(on))
            )
        return self.read().join(keys_df, list(on), "semi")

    def read_where(self, condition: str, *, lasting: bool = False) -> DataFrame:
        """Read the rows that match a selective condition, such as recently written rows.

        Deferred batches are merged with the base table only for keys with a matching version.

        Args:
            lasting: Declares that a matching row is only ever replaced by another matching row,
                as with a filter for rows written since a given run. This avoids a join.
        """
        relation = self.warehouse.describe(self.name)
        if not relation.has_deferred_rows:
            return self.read().filter(condition)
        if lasting:
            matched_df = self._publisher.read_narrowed(lambda df: df.filter(condition))
            return _drop_partition_column(matched_df, relation)
        return self.lookup(
            self._publisher.read_with_superseded().filter(condition)
        ).filter(condition)

    def write(
        self, df: DataFrame, rule: MergeRule | None = None, key_from: Names = ()
    ) -> KeyedTable:
        """Write ``df``, replacing any existing table or view with this name.

        Duplicate keys raise an error unless ``rule`` specifies how to deduplicate them.

        Args:
            key_from: The source columns of a hashed surrogate key, validated instead of the key.
        """
        self._publisher.recover()
        return self._create(df, rule, names(key_from))

    def upsert(self, source_df: DataFrame, rule: MergeRule = MergeRule()) -> KeyedTable:
        """Merge ``source_df`` by primary key, creating the table if it does not exist.

        The source is read once. The write strategy depends on the table's definition, never its
        size: write only changed rows if ``deferral`` is set, otherwise overwrite the affected
        partitions if the layout supports it, otherwise rewrite the table. An empty batch modifies
        no files, and the bucket count is fixed until :meth:`rewrite`.
        """
        relation = self._publisher.recover()
        if relation is None:
            return self._create(source_df, rule)
        target_df = self._rows_of(relation)
        self._check_contract(source_df, rule)
        num_buckets = relation.storage.buckets
        bucket_by = relation.storage.bucket_by
        batch = Batch.prepare(
            source_df, target_df.schema, self.key, rule, num_buckets, bucket_by
        )
        with refusals_raised(self.name):
            self._merge(
                batch, target_df, relation, self._storage(target_df, num_buckets)
            )
        return self

    def expire(self, as_of: datetime) -> KeyedTable:
        """Delete the rows whose TTL has expired by ``as_of``.

        Partitions and tables with no expired rows are not rewritten.
        """
        if self.ttl is None:
            raise ValueError(f"table {self.name} has no time to live")
        relation = self._publisher.recover()
        df = self._rows_of(relation)
        retention_filter = self.ttl.alive_sql(as_of)
        expired_df = self.warehouse.read(self.name).filter(self.ttl.expired_sql(as_of))
        if self._is_partitioned_as(relation):
            table = self._for_next_write()
            partitions_sql = f"array({quote(self.layout.partition_column)}, {table.layout.partition_sql()})"
            if partitions := _distinct_partition_values(
                expired_df, f"explode({partitions_sql})"
            ):
                retained_df = self.read_partitions(partitions).filter(retention_filter)
                retained_df = table._arranged(retained_df, relation.storage)
                self._publisher.replace_partitions(
                    retained_df, relation.storage, partitions
                )
        elif not expired_df.isEmpty():
            self._rewrite(df.filter(retention_filter), relation.storage.buckets)
        return self

    def compact(self, sizing: Sizing | None = None) -> KeyedTable:
        """Rewrite the table as sorted key ranges close to the target size.

        Returns the table with its new layout, partitioned by range number.
        """
        compacted = replace(self, layout=SizedRanges(), sizing=sizing or self.sizing)
        return compacted.rewrite()

    def rewrite(self) -> KeyedTable:
        """Rewrite the table, applying deferred upserts and recomputing the bucket count."""
        relation = self._publisher.recover()
        self._rewrite(self._rows_of(relation))
        return self

    @property
    def _publisher(self) -> Publisher:
        return self.warehouse.publisher(self.name)

    def _with_keys(self, keys_df: DataFrame) -> DataFrame:
        relation = self.warehouse.describe(self.name)
        if estimate_input_bytes(keys_df) <= HASHED_KEY_BYTES * relation.storage.buckets:
            # The keys are already partitioned by bucket. Spark would broadcast them based on their
            # compressed size, collecting many times that amount in a single process.
            keys_df = keys_df.hint("shuffle_hash")
        matched_df = self._publisher.read_narrowed(
            lambda df: df.join(keys_df, keys_df.columns, "semi")
        )
        return _drop_partition_column(matched_df, relation)

    def _create(
        self, df: DataFrame, rule: MergeRule | None, key_from: tuple[str, ...] = ()
    ) -> KeyedTable:
        allow_duplicates = rule is not None
        rule = rule or MergeRule()
        key = key_from or self.key
        self._check_contract(df, rule)
        storage = self._storage(df)
        # Partial aggregation won't reduce rows that should be unique, so validate after bucketing.
        in_buckets = (
            (bool(key_from) or not allow_duplicates)
            and bool(storage.buckets)
            and set(storage.bucket_by) <= set(key) <= set(df.columns)
            and self._tasks(df, storage) == storage.buckets
        )
        if in_buckets:
            df = df.repartition(storage.buckets, *quote_columns(storage.bucket_by))
        unique_df = enforce_primary_key(
            df, key, rule.order_by, allow_copies=allow_duplicates
        )
        unique_df = unique_df.drop(*names(rule.transient))
        if self.contract:
            unique_df = enforce_schema_contract(unique_df, self.contract)
        with refusals_raised(self.name):
            self._publisher.replace_by_table(
                self._arranged(unique_df, storage, in_buckets), storage
            )
        return self

    def _rewrite(self, df: DataFrame, num_buckets: int | None = None) -> None:
        storage = self._storage(df, num_buckets)
        self._publisher.replace_by_table(self._arranged(df, storage), storage)

    def _check_contract(self, df: DataFrame, rule: MergeRule) -> None:
        if self.contract:
            enforce_schema_contract(df.drop(*names(rule.transient)), self.contract)

    def _rows_of(self, relation: Relation | None) -> DataFrame:
        if (
            relation is None
            or relation.storage is None
            or relation.storage.key != self.key
        ):
            raise IncompatibleTargetError(
                f"{self.name} is not a stored table keyed by {', '.join(self.key)}"
            )
        return _drop_partition_column(self.warehouse.read(self.name), relation)

    def _storage(self, df: DataFrame, num_buckets: int | None = None) -> StorageSpec:
        """Build the storage spec for ``df``, deriving the bucket count from its size if omitted."""
        storage = StorageSpec(
            self.key, self.layout.signature, self.layout.partition_column
        )
        if not self.layout.bucketed:
            return storage
        size_bytes = self._known_bytes(df)
        if num_buckets is None:
            num_buckets = self.sizing.buckets(
                self._bytes_per_folder(df, size_bytes), self.warehouse.spark
            )
        elif (
            not storage.partition_column
            and self.sizing.pieces(size_bytes) > OVERSIZE_FACTOR * num_buckets
        ):
            log.warning(
                "%s has outgrown its %d buckets; rewrite() it", self.name, num_buckets
            )
        return replace(
            storage,
            buckets=num_buckets,
            bucket_by=names(self.layout.bucket_by) or self.key,
        )

    def _known_bytes(self, df: DataFrame) -> float:
        """Estimate the input size, assuming the target size per shuffle partition if unknown."""
        size_bytes = estimate_input_bytes(df)
        fallback_bytes = (
            get_shuffle_partitions(self.warehouse.spark) * self.sizing.target_mb * MB
        )
        return size_bytes if size_bytes < UNKNOWN_SIZE else fallback_bytes

    def _bytes_per_folder(self, df: DataFrame, size_bytes: float) -> float:
        """Estimate the row-weighted mean partition size, counting rows only when necessary."""
        if not self.layout.partition_column or self.sizing.pieces(
            size_bytes
        ) == self.sizing.pieces(0):
            return size_bytes
        counts_df = (
            self.layout.label(df).groupBy(quote(self.layout.partition_column)).count()
        )
        (fraction,) = counts_df.selectExpr(
            "sum(pow(count, 2)) / pow(sum(count), 2)"
        ).first()
        return size_bytes * (fraction or 0)

    def _tasks(self, df: DataFrame, storage: StorageSpec) -> int:
        """Return the write task count: one per bucket, or more for a large partitioned table."""
        tasks_by_size = (
            self.sizing.pieces(self._known_bytes(df)) if storage.partition_column else 0
        )
        return max(tasks_by_size, storage.buckets or 0)

    def _arranged(
        self, df: DataFrame, storage: StorageSpec, in_buckets: bool = False
    ) -> DataFrame:
        """Add any partition column and repartition so each task writes a few complete files."""
        if not storage.buckets:
            return self.layout.cluster(df, self.key, self._tasks(df, storage))
        output_df = self.layout.label(df)
        shuffle_keys = quote_columns(storage.bucket_by)
        if in_buckets:
            return output_df
        if (num_tasks := self._tasks(df, storage)) > storage.buckets:
            shuffle_keys = [
                quote(storage.partition_column),
                F.pmod(F.hash(*shuffle_keys), F.lit(storage.buckets)),
            ]
        return output_df.repartition(num_tasks, *shuffle_keys)

    def _merge(
        self,
        batch: Batch,
        target_df: DataFrame,
        relation: Relation,
        storage: StorageSpec,
    ) -> None:
        can_reuse_files = storage == relation.storage and set(target_df.columns) <= set(
            batch.schema.names
        )
        definition_unchanged = (
            can_reuse_files and batch.schema.names == target_df.columns
        )
        if definition_unchanged and self.deferral:
            self._defer(batch, target_df, storage)
            return
        with cached(batch.rows):
            if (
                can_reuse_files
                and self._is_partitioned_as(relation)
                and self._decides_partitions(batch)
            ):
                self._for_next_write()._merge_partitions(
                    batch, storage, definition_unchanged
                )
            elif not (definition_unchanged and batch.rows.isEmpty()):
                in_buckets = storage.bucket_by == relation.storage.bucket_by
                merged_df = self._arranged(
                    batch.merged_into(target_df), storage, in_buckets
                )
                self._publisher.replace_by_table(merged_df, storage)

    def _is_partitioned_as(self, relation: Relation) -> bool:
        """Return whether the existing table supports partition overwrites with this layout."""
        is_current = (
            relation.storage.layout == self.layout.signature
            and not relation.has_deferred_rows
        )
        return is_current and self.layout.localizes_changes

    def _decides_partitions(self, batch: Batch) -> bool:
        """Return whether the target partitions can be derived from the batch's values alone."""
        passthrough_columns = set(batch.rows.columns) - set(batch.rule.updates)
        return (
            set(self.layout.source_columns or batch.schema.names) <= passthrough_columns
        )

    def _for_next_write(self) -> KeyedTable:
        folders = self.warehouse.catalog.partition_folders(self.name)
        return replace(self, layout=self.layout.following(folders))

    def _merge_partitions(
        self, batch: Batch, storage: StorageSpec, schema_unchanged: bool
    ) -> None:
        column = quote(storage.partition_column)
        source_df = self.layout.label(batch.rows)
        if set(self.layout.source_columns or batch.schema.names) <= set(self.key):
            partitions = _distinct_partition_values(source_df, column)
        else:
            # An update can move a row between partitions, so include each key's current partition.
            projection = [*quote_columns(names(batch.bucket_by + self.key)), column]
            target_df = self.read(with_partition=True).select(projection)
            joined_df = replace(batch, rows=source_df.select(projection)).paired_with(
                target_df, "right"
            )
            old_partition_sql = f"IF(stored.{quote(self.key[0])} IS NULL, incoming.{column}, stored.{column})"
            partitions = _distinct_partition_values(
                joined_df, f"explode(array(incoming.{column}, {old_partition_sql}))"
            )
        if partitions or not schema_unchanged:
            merged_df = batch.merged_into(self.read_partitions(partitions))
            output_df = self._arranged(merged_df, storage, in_buckets=True)
            self._publisher.replace_partitions(output_df, storage, partitions)

    def _defer(self, batch: Batch, target_df: DataFrame, storage: StorageSpec) -> None:
        """Write only the changed rows, compacting deferred batches once they reach the limit."""
        publisher = self._publisher
        with cached(batch.rows) if batch.reads_target else nullcontext():
            if batch.reads_target:
                # count() materializes the cache. Otherwise each reference to the batch below starts
                # a job to populate it, and Spark records the full plan again as each job progresses.
                if not batch.rows.count():
                    return
                target_df = self._with_keys(
                    batch.rows.select(*quote_columns(storage.bucket_by))
                )
            changes_df = self.layout.label(batch.changes_to(target_df))
            num_deferred = publisher.add_deferred_batch(changes_df, storage)
        if num_deferred < self.deferral.max_batches:
            return
        deferred_bytes, base_bytes = (
            estimate_input_bytes(self.warehouse.read(name))
            for name in (publisher.deferred, publisher.base)
        )
        if deferred_bytes >= self.deferral.max_share * base_bytes:
            self._rewrite(self.read(), storage.buckets)
        else:
            publisher.merge_deferred_batches(storage)


def _distinct_partition_values(df: DataFrame, partition_sql: str) -> list:
    """Collect the distinct values of a partition expression, only one per partition."""
    return [value for (value,) in df.selectExpr(partition_sql).distinct().collect()]


def _drop_partition_column(df: DataFrame, relation: Relation) -> DataFrame:
    partition_column = relation.storage and relation.storage.partition_column
    return df.drop(partition_column) if partition_column else df
