"""Partitioning and bucketing layouts for tables."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.cluster import MB, get_shuffle_partitions, get_min_partition_bytes
from tablewright.functions.times import EPOCH
from tablewright.operators.profiles import balanced_boundaries
from tablewright.sqltext import (
    Names,
    column_list_sql,
    literal,
    names,
    validate_choice,
    quote,
    quote_columns,
)

# Tables well below the target size still get a few buckets so that merges run in parallel.
MAX_SMALL_BUCKETS = 32


@dataclass(frozen=True)
class Sizing:
    """Settings that derive the bucket or range count from the table size on a full write."""

    target_mb: float = 256
    min_partitions: int = 2
    max_partitions: int = 100_000

    def __post_init__(self) -> None:
        if self.target_mb <= 0 or not 1 <= self.min_partitions <= self.max_partitions:
            raise ValueError(
                f"sizes must be positive, and the minimum within the maximum: {self}"
            )

    def pieces(self, size_bytes: float) -> int:
        """Return the number of target-size partitions needed, clamped to the configured limits."""
        num_partitions = math.ceil(size_bytes / (self.target_mb * MB))
        return min(max(num_partitions, self.min_partitions), self.max_partitions)

    def buckets(self, size_bytes: float, spark: SparkSession) -> int:
        """Return the bucket count for this data size, given the session's merge parallelism."""
        max_by_size = math.ceil(size_bytes / max(2 * get_min_partition_bytes(spark), 1))
        min_buckets = min(
            max_by_size,
            get_shuffle_partitions(spark),
            MAX_SMALL_BUCKETS,
            self.max_partitions,
        )
        return max(self.pieces(size_bytes), min_buckets)


@dataclass(frozen=True)
class Deferral:
    """Merge-on-read settings: every upsert writes only changed rows, regardless of table size.

    Batches are stored separately, and the table becomes a view that overlays them on a base table.

    Attributes:
        max_batches: Number of pending batches that triggers compaction into a single batch.
        max_share: If the batches have reached this fraction of the base table's size by then, they
            are merged into the base table.
    """

    max_batches: int = 16
    max_share: float = 0.5

    def __post_init__(self) -> None:
        if self.max_batches < 2 or self.max_share < 0:
            raise ValueError(
                f"at least two batches may wait, and no share is negative: {self}"
            )


@dataclass(frozen=True, kw_only=True)
class Layout:
    """Base class with the settings shared by all layouts.

    Attributes:
        partition_column: Name of the derived partition column, or None if unpartitioned.
        bucketed: Whether files are also hash-bucketed by primary key. This balances writes despite
            partition skew, and upserts never shuffle existing rows. It produces one file per
            partition and bucket, so disable it when a write spans hundreds of partitions.
        bucket_by: Columns to bucket by instead of the key, to support lookups on them. They must be
            functionally dependent on the key, as an entity is on its version ID.
        localizes_changes: Whether a batch usually touches only a subset of the partitions.
    """

    partition_column: str | None = "partition_no"
    bucketed: bool = True
    bucket_by: Names = ()
    localizes_changes: ClassVar[bool] = False

    @property
    def source_columns(self) -> tuple[str, ...]:
        """The columns that the partition value is derived from."""
        return ()

    @property
    def signature(self) -> str:
        """A short fingerprint that distinguishes layouts which distribute rows differently."""
        return f"{type(self).__name__}-{hashlib.sha256(repr(self).encode()).hexdigest()[:16]}"

    def partition_sql(self) -> str:
        """Return the SQL expression for a row's partition value."""
        raise NotImplementedError

    def following(self, partition_dirs: set[str]) -> Layout:
        """Return the layout for the next upsert, given the existing partition directories."""
        return self

    def label(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df``."""
        return df.selectExpr(
            "*", f"{self.partition_sql()} AS {quote(self.partition_column)}"
        )

    def cluster(self, df: DataFrame, key: tuple[str, ...], num_files: int) -> DataFrame:
        """Add the partition column and shuffle ``df`` for about ``num_files`` unbucketed files.

        Rebalancing splits large partitions across tasks and coalesces small ones.
        """
        partition_col = quote(self.partition_column)
        return (
            self.label(df)
            .hint("rebalance", partition_col)
            .sortWithinPartitions(partition_col, *quote_columns(key))
        )


@dataclass(frozen=True, kw_only=True)
class KeyBuckets(Layout):
    """The default layout: unpartitioned, with one sorted file per primary key hash bucket."""

    partition_column: None = None

    def label(self, df: DataFrame) -> DataFrame:
        return df


@dataclass(frozen=True)
class Hashed(Layout):
    """Hash partitioning on the given columns into a fixed number of partitions."""

    columns: Names
    partitions: int
    method: str = "hash"

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", names(self.columns))
        validate_choice(self.method.lower(), ["hash"], "the partition method")
        if self.partitions < 1 or not self.columns:
            raise ValueError(
                "hash partitioning needs a column and at least one partition"
            )

    @property
    def source_columns(self) -> tuple[str, ...]:
        return self.columns

    def partition_sql(self) -> str:
        return f"CAST(pmod(xxhash64({column_list_sql(self.columns)}), {self.partitions}) AS INT)"


@dataclass(frozen=True)
class ByCondition(Layout):
    """Two partitions: 1 for rows that match a SQL predicate, and 0 for the rest.

    If the predicate can be evaluated from Parquet statistics, a query that filters on it skips all
    data in the other partition.
    """

    condition: str

    def partition_sql(self) -> str:
        return f"IF({self.condition}, 1, 0)"


@dataclass(frozen=True)
class Versions(Layout):
    """SCD Type 2 layout: partition 0 for open versions, and a new one for those each write closes.

    Attributes:
        is_open: SQL predicate that is true for open versions.
        closing: Partition number for the versions closed by the current write.
    """

    is_open: str
    closing: int = field(default=1, repr=False)
    partition_column: str = field(default="closed_by_write", kw_only=True)
    localizes_changes: ClassVar[bool] = True
    OPEN: ClassVar[int] = 0

    def following(self, partition_dirs: set[str]) -> Versions:
        partition_ids = (
            int(directory.rpartition("=")[2]) for directory in partition_dirs
        )
        return replace(self, closing=max(partition_ids, default=0) + 1)

    def partition_sql(self) -> str:
        return f"IF({self.is_open}, {self.OPEN}, {self.closing})"


@dataclass(frozen=True)
class KeyRanges(Layout):
    """Range partitioning on the leading key columns.

    A row's partition number is the count of boundaries less than or equal to its key. With multiple
    columns, each boundary is a tuple.
    """

    columns: Names
    boundaries: Sequence
    localizes_changes: ClassVar[bool] = True

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", names(self.columns))
        object.__setattr__(self, "boundaries", tuple(self.boundaries))
        if list(self.boundaries) != sorted(self.boundaries):
            raise ValueError("boundaries must be in ascending order")

    @classmethod
    def uniform(
        cls, column: str, partitions: int, low: int, high: int, **settings
    ) -> KeyRanges:
        """Create equal-width ranges from ``low`` to ``high`` using exact integer arithmetic."""
        if partitions < 1 or low > high:
            raise ValueError("uniform ranges need at least one partition and one key")
        span = high - low + 1
        starts = (low - (-i * span // partitions) for i in range(1, partitions))
        return cls([column], [start for start in starts if start <= high], **settings)

    @classmethod
    def uniform_over(
        cls, df: DataFrame, column: str, partitions: int, **settings
    ) -> KeyRanges:
        """Create equal-width ranges between the column's minimum and maximum in ``df``."""
        low, high = df.agg(F.min(quote(column)), F.max(quote(column))).first()
        return cls.uniform(column, partitions, low or 0, high or 0, **settings)

    @classmethod
    def balanced_over(
        cls, df: DataFrame, column: str, partitions: int, **settings
    ) -> KeyRanges:
        """Create ranges with approximately equal row counts in ``df``."""
        boundary_rows = balanced_boundaries(df, column, partitions).collect()
        return cls(
            [column], sorted({row.boundary_key for row in boundary_rows}), **settings
        )

    @property
    def source_columns(self) -> tuple[str, ...]:
        return self.columns

    def partition_sql(self) -> str:
        return self._search(0, len(self.boundaries))

    def _search(self, first: int, last: int) -> str:
        """Build a SQL binary search over partitions ``first`` to ``last``."""
        if first == last:
            return str(first)
        middle = (first + last) // 2
        upper_sql = self._search(middle + 1, last)
        lower_sql = self._search(first, middle)
        return f"IF({self._reaches(self.boundaries[middle])}, {upper_sql}, {lower_sql})"

    def _reaches(self, boundary: object) -> str:
        values = boundary if isinstance(boundary, tuple) else (boundary,)
        condition = "true"
        bounds = list(
            zip(quote_columns(self.columns), map(literal, values), strict=True)
        )
        for column, value in reversed(bounds):
            condition = f"({column} > {value} OR {column} = {value} AND {condition})"
        return condition


@dataclass(frozen=True)
class ByPeriod(Layout):
    """One partition per calendar period of a date or timestamp column, plus one for nulls."""

    column: str
    unit: str = "month"
    localizes_changes: ClassVar[bool] = True

    def __post_init__(self) -> None:
        validate_choice(
            self.unit, ("year", "quarter", "month", "week", "day"), "the period"
        )

    @property
    def source_columns(self) -> tuple[str, ...]:
        return (self.column,)

    def partition_sql(self) -> str:
        date_sql = f"CAST({quote(self.column)} AS DATE)"
        return date_sql if self.unit == "day" else f"trunc({date_sql}, '{self.unit}')"


@dataclass(frozen=True)
class ByLoad(Layout):
    """One partition per load timestamp, expressed as microseconds since the Unix epoch."""

    column: str
    localizes_changes: ClassVar[bool] = True

    @property
    def source_columns(self) -> tuple[str, ...]:
        return (self.column,)

    def partition_sql(self) -> str:
        return f"timestampdiff(MICROSECOND, {literal(EPOCH)}, {quote(self.column)})"


@dataclass(frozen=True)
class SizedRanges(Layout):
    """Sorted range partitions on the full primary key, recomputed per write to balance sizes."""

    bucketed: bool = field(default=False, init=False)

    def cluster(self, df: DataFrame, key: tuple[str, ...], num_files: int) -> DataFrame:
        repartitioned_df = df.repartitionByRange(num_files, *quote_columns(key))
        labeled_df = repartitioned_df.withColumn(
            self.partition_column, F.spark_partition_id()
        )
        return labeled_df.sortWithinPartitions(
            quote(self.partition_column), *quote_columns(key)
        )
