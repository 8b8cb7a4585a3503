"""Shared document helpers: text sanitization, join keys and representative selection.

A document table has an integer ``doc_id`` and a ``text`` column. Operators work on narrow tables of
ids and digests, and only shuffle the text when applying their results to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.cluster import materialize
from tablewright.operators.skew import lookup_join
from tablewright.sqltext import unused_name


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def document_key(*extra_columns: Column) -> Column:
    """Build a join key that identifies a document even if its id is null or not unique."""
    content_hash = F.xxhash64(
        F.coalesce(F.col("text").cast("string"), F.lit("")), *extra_columns
    )
    return F.struct(doc_id(), content_hash.alias("content")).alias("identity")


def materialize_with_row_ids(df: DataFrame, column: str = "row") -> DataFrame:
    """Add unique row ids and materialize the result so that they are stable across retries."""
    return materialize(df.withColumn(column, F.monotonically_increasing_id()))


def join_texts(
    texts: DataFrame, metadata: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join text rows to narrow metadata rows, using a sort-merge join regardless of input size.

    Neither side is broadcast: both grow with the corpus, and on-disk sizes are poor estimates.
    """
    return texts.join(metadata.hint("merge"), on, how)


def select_representatives(df: DataFrame, group_columns: list[str]) -> DataFrame:
    """Select one row per group, adding ``keep_id``, ``group_size`` and ``kept``.

    ``df`` must be materialized and have ``identity`` and ``row`` columns. Exactly one row per group
    is marked as kept: the one with the smallest id, nulls last. Groups are partially aggregated
    within each task, and hot keys are salted when the aggregates are joined back.
    """
    member_id = F.col("identity.doc_id")
    sort_key = F.struct(member_id.isNull().alias("last"), member_id, "row")
    groups = df.groupBy(*group_columns).agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    joined = lookup_join(df, groups.filter("group_size > 1"), group_columns)
    is_singleton = F.col("first").isNull()
    return joined.select(
        *df.columns,
        F.when(is_singleton, member_id)
        .otherwise(F.col("first.doc_id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_singleton | (F.col("first.row") == F.col("row"))).alias("kept"),
    )


def filter_kept_documents(docs: DataFrame, marked_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`select_representatives`, with all columns."""
    key = unused_name("identity", docs.columns)
    kept_keys = marked_df.filter("kept").select(F.col("identity").alias(key))
    matched_docs = join_texts(
        docs.withColumn(key, document_key()), kept_keys, key, "semi"
    )
    return matched_docs.dropDuplicates([key]).drop(key)
