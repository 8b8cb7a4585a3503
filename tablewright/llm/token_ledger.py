"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch is tokenized on its own. Existing counts for its documents are retracted with negative
entries, their new counts are added as positive entries, and the net delta is applied to the latest
totals. Earlier texts are never reread. Entries and totals are written to a staging folder that is
committed with a single rename, so commits are atomic and idempotent. A ledger supports only one
writer at a time.

To look up existing counts, the ledger reads only the id range that a batch spans, so a batch whose
ids exceed all earlier ones reads no entries. Periodically a commit also snapshots each document's
*balance*, the sum of its entries, and later commits start from that snapshot instead of the first
batch.

A batch fully replaces each ``doc_id`` it contains, so duplicate rows all count, and an id that is
both deleted and upserted keeps its upserted rows. Rows with a null id count but can never be
updated. A null text has no tokens, texts are never truncated, and null is a valid source or
language. Other columns are ignored, and an empty batch commits unchanged totals.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.cluster import Folder, materialize
from tablewright.llm.documents import doc_id, sanitized_text
from tablewright.llm.tasks import map_batches, slice_text_batches
from tablewright.llm.tokens import Vocabulary
from tablewright.operators.skew import lookup_join

GROUP_COLUMNS = ("source", "lang", "tokenizer")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"
_COMMITTED_BATCH_PREFIX = "batch-"


class TokenLedger:
    """A token ledger stored in a folder, which may be new or contain batches from earlier runs.

    A balance snapshot is written every ``balance_every`` batches.
    """

    def __init__(self, spark: SparkSession, folder: str, balance_every: int = 32):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._balance_every = balance_every

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        names = (
            name
            for name in self._folder.subfolders()
            if name.startswith(_COMMITTED_BATCH_PREFIX)
        )
        return sorted(int(name.removeprefix(_COMMITTED_BATCH_PREFIX)) for name in names)

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per ``source``, ``lang`` and ``tokenizer`` in use."""
        return self._read("totals", _TOTALS_SCHEMA, self.batches()[-1:])

    def entries(self) -> DataFrame:
        """Return all signed entries. The entries for a ``doc_id`` sum to its current counts."""
        return self._read("entries", _ENTRIES_SCHEMA, self.batches())

    def commit(
        self,
        batch_id: int,
        docs: DataFrame,
        vocabulary: Vocabulary,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Commit a batch, or return False if it is already committed. Batch ids must increase.

        Args:
            docs: Documents to upsert, with ``doc_id``, ``text``, ``source`` and ``lang``. Their
                counts under other tokenizers are unchanged until they are committed under those too.
            deleted: The ``doc_id`` of each document to remove from the totals of all tokenizers.
        """
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return False
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"batch {batch_id} is older than batch {committed_ids[-1]}, which is committed"
            )

        token_counts = materialize(count_tokens(docs, vocabulary))
        changes = token_counts.withColumn("n_docs", F.lit(1))
        snapshot_ids, ids_since_snapshot = self._since_last_balances(committed_ids)
        existing = self._read("balances", _ENTRIES_SCHEMA, snapshot_ids)
        existing = existing.union(
            self._read("entries", _ENTRIES_SCHEMA, ids_since_snapshot)
        )
        if committed_ids:
            changes = changes.unionByName(
                _build_retractions(existing, token_counts, deleted, vocabulary.version)
            )

        staging = self._folder / f"attempt-{uuid.uuid4().hex}"
        _write_sorted_by_doc_id(changes, staging / "entries")
        entries = self._spark.read.schema(_ENTRIES_SCHEMA).parquet(
            (staging / "entries").uri
        )
        totals = _aggregate_net_counts(
            self.totals().unionByName(entries.drop("doc_id")), *GROUP_COLUMNS
        )
        totals.write.parquet((staging / "totals").uri)
        if len(ids_since_snapshot) + 1 >= self._balance_every:
            _write_sorted_by_doc_id(existing.union(entries), staging / "balances")
        staging.move_to(self._batch(batch_id))
        return True

    def _since_last_balances(self, batch_ids: list[int]) -> tuple[list[int], list[int]]:
        """Return the latest batch with a balance snapshot, if any, and the batches after it."""
        for index in reversed(range(len(batch_ids))):
            if (self._batch(batch_ids[index]) / "balances").exists():
                return [batch_ids[index]], batch_ids[index + 1 :]
        return [], batch_ids

    def _batch(self, batch_id: int) -> Folder:
        return self._folder / f"{_COMMITTED_BATCH_PREFIX}{batch_id}"

    def _read(self, subfolder: str, schema: str, batch_ids: list[int]) -> DataFrame:
        paths = [(self._batch(batch_id) / subfolder).uri for batch_id in batch_ids]
        return self._spark.read.schema(schema).parquet(*paths)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``n_tokens`` and ``tokenizer`` for each document."""

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            _, offsets = vocabulary.encode(batch["text"])
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )

    group_columns = (
        F.col(name).cast("string").alias(name) for name in ("source", "lang")
    )
    schema = "doc_id long, source string, lang string, n_tokens long"
    token_counts = map_batches(
        docs.select(doc_id(), *group_columns, sanitized_text()),
        count_batch_tokens,
        schema,
    )
    return token_counts.withColumn("tokenizer", F.lit(vocabulary.version))


def _build_retractions(
    existing: DataFrame, upserts: DataFrame, deleted: DataFrame | None, tokenizer: str
) -> DataFrame:
    """Return the existing entries that a batch supersedes, with their counts negated."""
    affected_ids = upserts.select("doc_id", F.lit(False).alias("is_deleted"))
    if deleted is not None:
        affected_ids = affected_ids.union(
            materialize(deleted.select(doc_id(), F.lit(True)))
        )
    min_id, max_id = affected_ids.selectExpr("min(doc_id)", "max(doc_id)").first()
    in_range = existing.filter(F.col("doc_id").between(min_id, max_id))
    affected_ids = affected_ids.groupBy("doc_id").agg(
        F.bool_or("is_deleted").alias("is_deleted")
    )
    matched = lookup_join(in_range, affected_ids, "doc_id", "inner")
    superseded = matched.filter(F.col("is_deleted") | (F.col("tokenizer") == tokenizer))
    return superseded.selectExpr(
        "doc_id", *GROUP_COLUMNS, "-n_docs AS n_docs", "-n_tokens AS n_tokens"
    )


def _write_sorted_by_doc_id(entries: DataFrame, folder: Folder) -> None:
    """Write net entries sorted by ``doc_id``, so that id filters can skip Parquet pages."""
    _aggregate_net_counts(entries, "doc_id", *GROUP_COLUMNS).sortWithinPartitions(
        "doc_id"
    ).write.parquet(folder.uri)


def _aggregate_net_counts(entries: DataFrame, *group_columns: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_docs", "n_tokens"))
    return (
        entries.groupBy(*group_columns)
        .agg(*sums)
        .filter("n_docs != 0 OR n_tokens != 0")
    )
