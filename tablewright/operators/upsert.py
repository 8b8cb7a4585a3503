"""Upsert a batch by key: update matched rows and insert unmatched rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.keys import Order, enforce_primary_key
from tablewright.operators.schemas import (
    SCHEMA_POLICIES,
    cast_shared_columns,
    conform_to_schema,
    evolve_schema,
)
from tablewright.sqltext import (
    Names,
    column_list_sql,
    join_condition_sql,
    names,
    validate_choice,
    quote,
    quote_columns,
)


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging a batch into existing rows.

    As in SQL ``MERGE``, expressions can reference both sides of a match: the target as ``stored``
    and the source as ``incoming``.

    Attributes:
        order_by: The ordering used to deduplicate the batch; the row with the greatest value per
            key is merged. If unset, rows with the same key must be identical.
        transient: Columns that are used only for that ordering and are not stored.
        on_schema_change: ``ignore``, ``append_new_columns``, ``sync_all_columns`` or ``fail``.
        replace_if: A SQL condition that a matched row must satisfy to be updated.
        updates: SQL expressions, by column, that override the incoming values on update.
    """

    order_by: Order = ()
    transient: Names = ()
    on_schema_change: str = "ignore"
    replace_if: str | None = None
    updates: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        validate_choice(self.on_schema_change, SCHEMA_POLICIES, "on_schema_change")


def newer_wins(order_by: Names, **settings) -> MergeRule:
    """Build a rule that updates a row only if the incoming ``order_by`` value is greater.

    This makes merges idempotent and independent of the order in which batches arrive.
    """
    order_cols = names(order_by)
    is_newer = f"struct({column_list_sql(order_cols, 'incoming')}) > struct({column_list_sql(order_cols, 'stored')})"
    return MergeRule(order_by=order_cols, replace_if=is_newer, **settings)


def when_changed(columns: Names, **settings) -> MergeRule:
    """Build a rule that updates a row only if at least one of ``columns`` differs."""
    is_unchanged = join_condition_sql(names(columns), "stored", "incoming", "<=>")
    return MergeRule(replace_if=f"NOT {is_unchanged}", **settings)


@dataclass(frozen=True)
class Batch:
    """A batch that is ready to merge: deduplicated by key and cast to the target column types.

    Attributes:
        schema: The target table's schema after the merge.
        bucket_by: The bucketing columns of the batch and the table, if they differ from the key.
    """

    rows: DataFrame
    key: tuple[str, ...]
    rule: MergeRule
    schema: StructType
    bucket_by: tuple[str, ...] = ()

    @classmethod
    def prepare(
        cls,
        delta_df: DataFrame,
        target_schema: StructType,
        key: Names,
        rule: MergeRule,
        buckets: int | None = None,
        bucket_by: tuple[str, ...] = (),
    ) -> Batch:
        """Cast and deduplicate ``delta_df`` for merging.

        Given the target's ``buckets``, repartition the batch to match so the target is not shuffled.
        """
        key, transient_cols = names(key), names(rule.transient)
        incoming_schema = StructType(
            [column for column in delta_df.schema if column.name not in transient_cols]
        )
        schema = evolve_schema(
            target_schema, incoming_schema, key, rule.on_schema_change
        )
        invalid_cols = [
            name for name in rule.updates if name in key or name not in schema.names
        ]
        if invalid_cols:
            raise ValueError(
                f"updates must name non-key columns of the table, not {invalid_cols}"
            )
        df = cast_shared_columns(delta_df, schema)
        bucket_cols = quote_columns(bucket_by)
        if buckets and bucket_by != key:
            df = enforce_primary_key(
                df.repartition(buckets, *bucket_cols), bucket_by + key, rule.order_by
            )
            return cls(df.drop(*transient_cols), key, rule, schema, bucket_by)
        df = enforce_primary_key(df, key, rule.order_by).drop(*transient_cols)
        return cls(
            df.repartition(buckets, *bucket_cols) if buckets else df, key, rule, schema
        )

    def merged_into(self, target_df: DataFrame) -> DataFrame:
        """Return all rows after the merge. Keys are unique on both sides, so there is no skew."""
        return self._merged(
            self.paired_with(conform_to_schema(target_df, self.schema), "full")
        )

    @property
    def reads_target(self) -> bool:
        """Whether matched rows can retain existing values, so the changes depend on the target."""
        has_all_columns = set(self.schema.names) <= set(self.rows.columns)
        return bool(not has_all_columns or self.rule.replace_if or self.rule.updates)

    def changes_to(self, target_df: DataFrame) -> DataFrame:
        """Return only the inserted and updated rows, with their post-merge values."""
        if not self.reads_target:
            return conform_to_schema(self.rows, self.schema)
        joined_df = self.paired_with(conform_to_schema(target_df, self.schema), "right")
        return self._merged(joined_df.filter(self._wins_sql), keys_are_incoming=True)

    def paired_with(self, target_df: DataFrame, how: str) -> DataFrame:
        """Join ``stored`` and ``incoming`` rows on the key with a ``full`` or ``right`` join."""
        if not self.bucket_by:
            join_condition = F.expr(join_condition_sql(self.key, "stored", "incoming"))
            # The batch is already partitioned by key, so broadcasting the target saves nothing.
            stored_df = target_df.hint("merge").alias("stored")
            return stored_df.join(self.rows.alias("incoming"), join_condition, how)
        # Use union and groupBy to avoid a shuffle. A join needs bucketing on all join keys, while
        # an aggregation only needs bucketing on a subset of the grouping keys.
        group_keys = {
            f"_{i}": name
            for i, name in enumerate(quote_columns(names(self.bucket_by + self.key)))
        }
        key_exprs = [f"{column} AS {alias}" for alias, column in group_keys.items()]
        union_df = target_df.selectExpr(*key_exprs, "struct(*) AS stored").unionByName(
            self.rows.selectExpr(*key_exprs, "struct(*) AS incoming"),
            allowMissingColumns=True,
        )
        agg_exprs = (
            F.any_value(side, True).alias(side) for side in ("stored", "incoming")
        )
        joined_df = union_df.groupBy(*group_keys).agg(*agg_exprs)
        return joined_df if how == "full" else joined_df.filter("incoming IS NOT NULL")

    @property
    def _wins_sql(self) -> str:
        """SQL predicate for incoming rows that are inserted or replace a stored row."""
        key_col = quote(self.key[0])
        upsert_condition = (
            f"stored.{key_col} IS NULL OR ({self.rule.replace_if or True})"
        )
        return f"incoming.{key_col} IS NOT NULL AND ({upsert_condition})"

    def _merged(
        self, joined_df: DataFrame, keys_are_incoming: bool = False
    ) -> DataFrame:
        is_new = f"stored.{quote(self.key[0])} IS NULL"
        incoming_cols = set(self.rows.columns)

        def build_merge_expr(name: str) -> str:
            stored = f"stored.{quote(name)}"
            incoming = f"incoming.{quote(name)}"
            if keys_are_incoming and name in self.key:
                # Select the key unchanged so Spark knows the bucket partitioning is preserved.
                return incoming
            insert_expr = incoming if name in incoming_cols else stored
            update_expr = self.rule.updates.get(name, insert_expr)
            return (
                f"CASE WHEN {is_new} THEN {insert_expr} WHEN {self._wins_sql} THEN {update_expr} "
                f"ELSE {stored} END AS {quote(name)}"
            )

        merged_df = joined_df.selectExpr(*map(build_merge_expr, self.schema.names))
        return (
            conform_to_schema(merged_df, self.schema)
            if self.rule.updates
            else merged_df
        )


def upsert(
    target_df: DataFrame, delta_df: DataFrame, key: Names, rule: MergeRule = MergeRule()
) -> DataFrame:
    """Return the result of merging ``delta_df`` into ``target_df``, whose keys must be unique.

    Matched rows take all incoming values, including nulls, and keep their existing values in
    columns missing from the delta. No rows are deleted.
    """
    return Batch.prepare(delta_df, target_df.schema, key, rule).merged_into(target_df)
