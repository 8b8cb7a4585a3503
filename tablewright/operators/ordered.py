"""Skew-tolerant window functions over the ordered rows of each key.

A standard window sorts all rows of a key in one task. This module range-partitions each hot key
into slices. The window is evaluated within each slice, then again over a one-row summary of each
slice to carry values across slice boundaries. If there are no hot keys, the plan is a standard
window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.schemas import type_sql
from tablewright.operators.skew import HotKeys
from tablewright.sqltext import (
    Names,
    column_list_sql,
    join_condition_sql,
    names,
    quote,
    quote_columns,
)

_SAMPLED_ROWS_PER_SLICE = 25
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed slice by slice.

    Attributes:
        value: The input SQL expression.
        function: The window function template, with ``{}`` for its argument.
        frame: The window frame, if the function takes one.
        summary: The aggregate expression that summarizes a slice.
        combine: The SQL function that merges the within-slice and cross-slice results.
    """

    value: str
    function: str
    frame: str
    summary: str
    combine: str = "coalesce"

    def over(self, window: str, argument: str | None = None) -> str:
        return f"{self.function.format(argument or self.value)} OVER ({window} {self.frame})"


def previous(expr: str) -> WindowScan:
    """Build a ``lag`` scan of ``expr``. Wrap nullable expressions in a struct."""
    return WindowScan(expr, "lag({})", "", f"max_by({expr}, _position)")


def following(expr: str) -> WindowScan:
    """Build a ``lead`` scan of ``expr``. Wrap nullable expressions in a struct."""
    return WindowScan(expr, "lead({})", "", f"min_by({expr}, _position)")


def last_non_null_before(expr: str) -> WindowScan:
    """Build a scan for the last non-null value of ``expr`` in the key's preceding rows."""
    summary = f"max_by({expr}, _position) FILTER (WHERE {expr} IS NOT NULL)"
    return WindowScan(expr, "last({}, true)", _PRECEDING_ROWS_FRAME, summary)


def greatest_before(expr: str) -> WindowScan:
    """Build a scan for the maximum of ``expr`` over the key's preceding rows."""
    return WindowScan(
        expr, "max({})", _PRECEDING_ROWS_FRAME, f"max({expr})", "greatest"
    )


class KeyOrder:
    """A per-key row ordering, with the boundaries that split hot keys into slices.

    Boundaries come from a bounded sample of ``like``, which can be any DataFrame with the key and
    sort columns and roughly the same key distribution as the data to scan. Prefer one that is
    cheap to read.
    """

    def __init__(self, key: Names, order_by: Names, like: DataFrame):
        self.key = names(key)
        self.order_by = names(order_by)
        key_hash = f"xxhash64({column_list_sql(self.key)})"
        self._position = (
            f"struct({key_hash} AS _key_hash, {column_list_sql(self.order_by)})"
        )
        self.hot = HotKeys.find(like, key_hash)
        self._cuts = self._find_cuts(like) if self.hot else []

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by key so that an aggregate and a scan can share one shuffle.

        If any key is hot, return ``df`` unchanged so partial aggregation runs before the shuffle.
        """
        return df if self.hot else df.repartition(*quote_columns(self.key))

    def scan(self, df: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one column to ``df`` for each named scan.

        Rows with hot keys are read twice, so ``df`` must be deterministic.
        """
        if not self._cuts:
            return self._within(df, self.key, scans)

        with_position = df.selectExpr("*", f"{self._position} AS _position")
        is_hot = F.expr(self.hot.is_hot_sql)
        slice_id = self._slice_number(
            type_sql(with_position.schema["_position"].dataType)
        )
        slice_key = (*self.key, "_slice")

        sliced = with_position.withColumn(
            "_slice", F.when(is_hot, slice_id).otherwise(0)
        )
        within_slice = self._within(sliced.drop("_position"), slice_key, scans).alias(
            "within"
        )
        cross_slice = self._beyond(
            with_position.filter(is_hot).withColumn("_slice", slice_id), scans
        )
        # Safe to broadcast: a key has one more slice than boundaries, so the sample bounds the size.
        cross_slice = F.broadcast(cross_slice.alias("beyond"))
        join_condition = F.expr(
            join_condition_sql(slice_key, "within", "beyond", "<=>")
        )
        return within_slice.join(cross_slice, join_condition, "left").selectExpr(
            *quote_columns(df.columns, "within"),
            *(
                f"{scan.combine}(within.{quote(name)}, beyond.{quote(name)}) AS {quote(name)}"
                for name, scan in scans.items()
            ),
        )

    def _within(
        self, df: DataFrame, partition_by: tuple[str, ...], scans: dict[str, WindowScan]
    ) -> DataFrame:
        window = f"PARTITION BY {column_list_sql(partition_by)} ORDER BY {column_list_sql(self.order_by)}"
        return df.selectExpr(
            "*",
            *(f"{scan.over(window)} AS {quote(name)}" for name, scan in scans.items()),
        )

    def _beyond(self, hot_rows: DataFrame, scans: dict[str, WindowScan]) -> DataFrame:
        summaries = hot_rows.groupBy(*quote_columns(self.key), "_slice").agg(
            *(
                F.expr(f"{scan.summary} AS {quote(name)}")
                for name, scan in scans.items()
            )
        )
        window = f"PARTITION BY {column_list_sql(self.key)} ORDER BY _slice"
        return summaries.selectExpr(
            *quote_columns(self.key),
            "_slice",
            *(
                f"{scan.over(window, quote(name))} AS {quote(name)}"
                for name, scan in scans.items()
            ),
        )

    def _find_cuts(self, like: DataFrame) -> list[str]:
        """Take every nth sampled position as a boundary. The slice count sets the sample size."""
        samples_per_slice = min(_SAMPLED_ROWS_PER_SLICE, int(self.hot.slice_rows))
        positions = like.filter(self.hot.is_hot_sql).selectExpr(
            f"{self._position} AS position"
        )
        row_number_sql = (
            "row_number() OVER (PARTITION BY position._key_hash ORDER BY position)"
        )
        boundaries = (
            positions.sample(samples_per_slice / self.hot.slice_rows, seed=0)
            .selectExpr("position", f"{row_number_sql} AS row_no")
            .filter(f"row_no % {samples_per_slice} = 0")
            .select(F.to_json("position", _TIMESTAMP_FORMAT_OPTIONS))
        )
        return sorted({boundary for (boundary,) in boundaries.collect()})

    def _slice_number(self, position_type: str) -> Column:
        """Count the boundaries at or before each row, using binary search on a constant array."""
        boundaries_json = "[" + ",".join(self._cuts) + "]"
        boundaries = F.sort_array(
            F.from_json(
                F.lit(boundaries_json),
                f"array<{position_type}>",
                _TIMESTAMP_FORMAT_OPTIONS,
            )
        )
        strides = [1 << bit for bit in reversed(range(len(self._cuts).bit_length()))]

        def advance_index(index: Column, stride: Column) -> Column:
            can_advance = F.try_element_at(boundaries, index + stride) <= F.col(
                "_position"
            )
            return F.when(can_advance, index + stride).otherwise(index)

        return F.aggregate(F.lit(strides), F.lit(0), advance_index)
