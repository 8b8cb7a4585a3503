"""Hot key detection and skew-tolerant joins.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
Here the lookup side is an aggregate or a bucketed table, so hot keys are salted explicitly.
Sampling affects only how the work is partitioned, never the results.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.cluster import (
    MB,
    UNKNOWN_SIZE,
    get_broadcast_threshold,
    estimate_input_bytes,
    get_shuffle_partitions,
    get_min_partition_bytes,
)
from tablewright.operators.schemas import is_comparable, type_sql
from tablewright.sqltext import (
    Names,
    column_list_sql,
    names,
    validate_choice,
    quote,
    quote_columns,
)

SAMPLE_BYTES = 32 * MB
SLICES_PER_TASK = 4
MAX_SLICES = 40_000
_TRACKED_KEYS_PER_SLICE = 24


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than one *slice*, a fraction of an average shuffle partition.

    Attributes:
        key_hash: The SQL hash expression that identifies a key.
        slices: The number of slices each hot key needs, by key hash.
        slice_rows: The approximate number of rows per slice.
    """

    key_hash: str
    slices: dict[int, int]
    slice_rows: float

    @classmethod
    def find(cls, df: DataFrame, key_hash: str) -> HotKeys | None:
        """Detect hot keys using an approximate top-k over a sample of ``df``.

        Returns None if no key is hot or the input is below the minimum partition size.
        """
        spark = df.sparkSession
        input_bytes = estimate_input_bytes(df)
        if input_bytes < get_min_partition_bytes(spark):
            return None
        num_slices = min(SLICES_PER_TASK * get_shuffle_partitions(spark), MAX_SLICES)
        fraction = (
            SAMPLE_BYTES / input_bytes
            if SAMPLE_BYTES < input_bytes < UNKNOWN_SIZE
            else 1.0
        )
        sample = df.selectExpr(f"{key_hash} AS key").sample(fraction, seed=0)
        top_k_sql = (
            f"approx_top_k(key, {num_slices}, {num_slices * _TRACKED_KEYS_PER_SLICE})"
        )
        ((sample_count, top_keys),) = sample.selectExpr("count(*)", top_k_sql).collect()

        samples_per_slice = max(sample_count / num_slices, 2)
        slices = {
            key: math.ceil(count / samples_per_slice)
            for key, count in top_keys
            if count > samples_per_slice
        }
        return cls(key_hash, slices, samples_per_slice / fraction) if slices else None

    @property
    def is_hot_sql(self) -> str:
        return self._among(self.slices)

    @property
    def salts_sql(self) -> str:
        """SQL for a key's salt count: the next power of two above its slice count, or 1 if not hot."""
        keys_by_salt_count = defaultdict(list)
        for key, num_slices in self.slices.items():
            keys_by_salt_count[1 << num_slices.bit_length()].append(key)
        cases = (
            f"WHEN {self._among(keys)} THEN {salt_count}"
            for salt_count, keys in keys_by_salt_count.items()
        )
        return f"CASE {' '.join(cases)} ELSE 1 END"

    def _among(self, keys: Iterable[int]) -> str:
        return f"{self.key_hash} IN ({', '.join(f'{key}L' for key in keys)})"


def row_hash(df: DataFrame) -> str:
    """Build a SQL hash expression that distributes rows evenly and is stable across retries."""
    return f"xxhash64(0, {column_list_sql(f.name for f in df.schema if is_comparable(f.dataType))})"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated input size is within the session's broadcast threshold."""
    return estimate_input_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Names,
    how: str = "left",
    *,
    sample_from: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``df``, which may be heavily skewed, to a ``lookup`` with unique join keys.

    The lookup is broadcast if its inputs fit the session's broadcast threshold. Otherwise each
    hot key, including null, is salted across as many tasks as it needs, and only the lookup rows
    for hot keys are replicated.

    Args:
        how: ``inner``, ``left``, ``semi``, ``anti`` or ``full``.
        sample_from: A cheaper DataFrame to sample instead of ``df``, such as the log that ``df``
            was aggregated from. It needs the ``on`` columns and a similar key distribution.
        may_broadcast: Set to False if the lookup can be larger than its source files.
    """
    validate_choice(how, ("inner", "left", "semi", "anti", "full"), "how")
    on = list(names(on))
    sample_source = (
        df if sample_from is None else sample_from.selectExpr(*quote_columns(on))
    )
    if may_broadcast and how != "full" and fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)

    key_casts = (
        f"try_cast({quote(c)} AS {type_sql(df.schema[c].dataType)})" for c in on
    )
    hot_keys = HotKeys.find(sample_source, f"xxhash64({', '.join(key_casts)})")
    if hot_keys is None:
        return df.join(lookup, on, how)

    # The partition ID spreads duplicate rows and, unlike a random salt, is stable across retries.
    salt = f"pmod(xxhash64({row_hash(df)}, spark_partition_id()), {hot_keys.salts_sql})"
    salted = df.selectExpr("*", f"IF({hot_keys.is_hot_sql}, {salt}, 0) AS _salt")
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0L, {hot_keys.salts_sql} - 1)) AS _salt"
    )
    if how != "full":
        return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
    left_joined = salted.join(replicated_lookup, [*on, "_salt"], "left").drop("_salt")
    unmatched_lookup = lookup.join(
        df.selectExpr(*quote_columns(on)).distinct(), on, "anti"
    )
    return left_joined.unionByName(unmatched_lookup, allowMissingColumns=True)
