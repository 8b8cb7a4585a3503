"""Pack documents into training sequences and report an optimality certificate for the packing.

Pieces are hash-partitioned into groups of bounded size and packed with best-fit decreasing. A
partition whose sequence count equals its dual-feasible lower bound is provably optimal and is not
repacked. The others keep their full sequences and reshuffle the rest for another packing round.
Packing uses only row ids and lengths; token ids are shuffled once, in the final placement join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.cluster import materialize
from tablewright.llm.bins import best_fit_decreasing, lower_bound
from tablewright.llm.documents import doc_id, materialize_with_row_ids, sanitized_text
from tablewright.llm.tasks import (
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    map_groups,
    slice_text_batches,
)
from tablewright.llm.tokens import Vocabulary
from tablewright.sqltext import unused_name

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = (
    "row long, length long, sequence_id long, offset long, movable boolean, "
    "partition long, sequences long, lower_bound long, saved long"
)


@dataclass(frozen=True)
class PackingResult:
    """The result of :func:`pack`.

    Attributes:
        pieces: The input rows with their ``sequence_id`` and their ``offset`` in that sequence.
        certificates: One row per ``exchange`` (0 for the initial packing) and ``partition``, with
            its number of ``sequences``, its ``lower_bound``, and the number of sequences ``saved``.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return one row per sequence with ``doc_ids``, ``offsets`` and concatenated ``ids``."""
        parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "parts"
        )
        ids = F.aggregate(
            "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
        )
        return (
            self.pieces.groupBy("sequence_id")
            .agg(parts)
            .select(
                "sequence_id",
                F.col("parts.doc_id").alias("doc_ids"),
                F.col("parts.offset").alias("offsets"),
                ids.alias("ids"),
            )
        )


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian
    unsigned 32-bit integers. A null or empty text yields only ``end_id``. Every row produces its
    own pieces, even if it is a duplicate or has a null id. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids, doc_offsets = vocabulary.encode(batch["text"], end_id)
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = (
                np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
            )
            piece_offsets = np.append(
                doc_offsets[doc_idx] + piece_idx * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(ids, piece_offsets),
                }
            )

    return map_batches(
        docs.select(doc_id(), sanitized_text()), tokenize_batches, _PIECES_SCHEMA
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 50_000,
    max_exchanges: int = 3,
) -> PackingResult:
    """Bin-pack rows into sequences of ``capacity`` tokens, using as few as the heuristic can find.

    Each row needs a ``length`` from 1 to ``capacity``; null or any other value raises
    ``ValueError``. Other columns are preserved, but ``sequence_id`` and ``offset`` are overwritten.
    Duplicate rows are placed separately. Empty input yields no sequences. Offsets leave no gaps.

    Args:
        partition_pieces: Approximate number of pieces that one task packs at a time.
        max_exchanges: Maximum number of reshuffle rounds. Stops early if a round saves nothing or
            fewer than two partitions exceed their lower bounds. Every row is always validly placed.
    """
    row_col = unused_name("row", pieces.columns)
    indexed_df = materialize_with_row_ids(pieces.drop("sequence_id", "offset"), row_col)
    n_pending, n_valid = indexed_df.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity})"
    ).first()
    if n_valid < n_pending:
        raise ValueError(
            f"{n_pending - n_valid} pieces have no length between 1 and {capacity}"
        )

    # Each piece starts in its own sequence. A sequence's id is the row id of its first piece.
    movable_df = indexed_df.selectExpr(
        f"{row_col} AS row",
        "CAST(length AS long) AS length",
        f"{row_col} AS sequence_id",
        "0L AS offset",
    )
    finalized_dfs, certificate_dfs = [], []
    for exchange in range(max_exchanges + 1):
        n_partitions = max(math.ceil(n_pending / partition_pieces), 1)
        partition_id = F.pmod(
            F.xxhash64("sequence_id", F.lit(exchange)), F.lit(n_partitions)
        )
        partitioned_df = movable_df.select(
            "row", "length", "sequence_id", "offset", partition_id.alias("partition")
        )
        packed_df = materialize(
            map_groups(
                partitioned_df,
                ["partition"],
                partial(_repack, capacity),
                _PLACEMENTS_SCHEMA,
            )
        )

        stats_df = packed_df.select(
            "partition", "sequences", "lower_bound", "saved"
        ).distinct()
        certificate_dfs.append(stats_df.select(F.lit(exchange).alias("exchange"), "*"))
        finalized_dfs.append(packed_df.filter("NOT movable"))
        movable_df = packed_df.filter("movable")
        n_pending, n_active_partitions, max_saved = packed_df.selectExpr(
            "count_if(movable)",
            "count(DISTINCT IF(movable, partition, NULL))",
            "max(saved)",
        ).first()
        if n_active_partitions < 2 or not max_saved:
            break

    placements_df = reduce(DataFrame.union, finalized_dfs, movable_df)
    placements_df = placements_df.selectExpr(
        f"row AS {row_col}", "sequence_id", "offset"
    )
    return PackingResult(
        indexed_df.join(placements_df, row_col).drop(row_col),
        reduce(DataFrame.union, certificate_dfs),
    )


def _repack(capacity: int, group: pa.Table) -> pa.Table:
    """Repack a group of whole sequences if that reduces their count, and report the lower bound."""
    group = group.sort_by("row")
    row_ids, lengths, sequence_ids, offsets = (
        group[name].to_numpy() for name in ("row", "length", "sequence_id", "offset")
    )
    n_initial = np.count_nonzero(offsets == 0)
    first_piece_idx, new_offsets = best_fit_decreasing(lengths, capacity)
    if np.count_nonzero(new_offsets == 0) < n_initial:
        sequence_ids = row_ids[first_piece_idx]
        offsets = new_offsets

    n_sequences = np.count_nonzero(offsets == 0)
    bound = lower_bound(lengths, capacity)
    sequence_idx = np.searchsorted(row_ids, sequence_ids)
    is_underfilled = np.bincount(sequence_idx, lengths)[sequence_idx] < capacity
    stats = {
        "sequences": n_sequences,
        "lower_bound": bound,
        "saved": n_initial - n_sequences,
    }
    return pa.table(
        {
            "row": row_ids,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "movable": is_underfilled & (n_sequences > bound),
            "partition": group["partition"],
        }
        | {
            name: np.full(len(row_ids), value, np.int64)
            for name, value in stats.items()
        }
    )
