"""Nearest-neighbour search by inner product, using random rotation and binary quantization.

The estimator and its error bound come from RaBitQ (Gao and Long, 2024). The index is a table of
bounded-size blocks. For each vector, a block stores the sign bits of its randomly rotated residual
from the block centroid, plus two correction factors. Each task keeps one large query block in
memory and streams through one index shard. It estimates all inner products from the codes, and
rescores exactly only those candidates whose upper bound could reach the query's current top k.

The index needs no sampling or training. Vectors are skipped if they are null, empty or all zero,
contain a null or non-finite component, or have no ``vec_id``. A query only matches vectors of the
same dimension with a different id. Results are deduplicated by id, keeping the best score.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields, replace
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.cluster import materialize, get_shuffle_partitions
from tablewright.llm.tasks import LARGE_ROW_WRITE_OPTIONS, map_batches, map_groups

# The maximum number of matrix elements that a task holds in one step.
_MAX_CELLS_PER_STEP = 1 << 21
# The relative error of single-precision estimates, including a safety margin.
_ROUNDING_TOLERANCE = 1e-5
_MAX_BLOCK_ROWS = 1 << 16
_OVERSAMPLING_FACTOR = 4
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_TILE_KEYS = ("length", "query_block", "shard")
# Sorts a tile's query block before all of its index blocks.
_QUERY_SORT_KEY = -1


@dataclass(frozen=True)
class Quantizer:
    """Encodes vectors as binary codes.

    Attributes:
        min_bits: The minimum code length. Shorter vectors are rotated into this many dimensions.
            Estimation error is inversely proportional to the square root of the code length.
    """

    min_bits: int = 256
    seed: int = 0

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        length = vectors.shape[1]
        return vectors @ _random_rotation_matrix(
            length, max(self.min_bits, length, 2), self.seed
        )

    def encode(self, ids: np.ndarray, vectors: np.ndarray) -> VectorBlock:
        centroid = vectors.mean(axis=0)
        rotated = self.rotate(vectors - centroid)
        bits = rotated.shape[1]
        squared_norms = np.square(rotated).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scales = np.divide(
            squared_norms, l1_norms, out=np.zeros(len(ids)), where=l1_norms > 0
        )
        std_errors = np.sqrt(
            np.maximum(bits * scales**2 - squared_norms, 0) / (bits - 1)
        )
        std_errors += _ROUNDING_TOLERANCE * (
            np.sqrt(squared_norms) + np.linalg.norm(centroid)
        )
        codes = np.packbits(rotated > 0, axis=1)
        return VectorBlock(
            ids,
            _downcast_if_lossless(vectors),
            centroid,
            codes,
            scales,
            std_errors,
            _to_copy_indices(vectors),
        )


@dataclass(frozen=True)
class VectorBlock:
    """A block of vectors of the same dimension, with their binary codes.

    Attributes:
        codes: The packed sign bits of each rotated residual from ``centre``.
        scales: Factors that turn the inner product of a rotated query and the signs into an
            unbiased estimate.
        spreads: Upper bounds on the standard deviation of that estimate for a unit-norm query.
        copy_numbers: For each row, the number of earlier rows with an identical vector. Earlier
            rows win ties.
    """

    ids: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    spreads: np.ndarray
    copy_numbers: np.ndarray

    def with_copies_up_to(self, max_copies: int) -> VectorBlock:
        """Keep the first ``max_copies`` copies of each vector; later ones cannot rank that high."""
        mask = self.copy_numbers < max_copies
        row_fields = (field.name for field in fields(self) if field.name != "centre")
        return replace(self, **{name: getattr(self, name)[mask] for name in row_fields})

    def to_bytes(self) -> bytes:
        return _to_bytes(*(getattr(self, field.name) for field in fields(self)))

    @classmethod
    def from_bytes(cls, content: bytes) -> VectorBlock:
        return cls(*_from_bytes(content))


@dataclass(frozen=True)
class QuantizedIndex:
    """An index over all valid rows of a table with ``vec_id`` and ``embedding`` columns.

    Attributes:
        blocks: One materialized row per block: ``length``, ``block``, ``blocks`` (the block count
            for that vector length) and ``content``.
        block_values: The approximate number of vector components per block.
    """

    blocks: DataFrame
    quantizer: Quantizer
    block_values: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        quantizer: Quantizer = Quantizer(),
        block_values: int = 1 << 20,
    ) -> QuantizedIndex:
        """Build the index. The block hash includes the id, so duplicate vectors spread evenly."""

        def encode(ids: np.ndarray, values: np.ndarray) -> bytes:
            return quantizer.encode(ids, values).to_bytes()

        return cls(
            _encode_blocks(vectors, block_values, encode), quantizer, block_values
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 3.0,
        query_values: int = 1 << 22,
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours of each query.

        The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact ``score``. Ties
        go to the smaller id. If a query has fewer than ``k`` candidates, all are returned.

        Args:
            queries: Rows with ``vec_id`` and ``embedding``.
            confidence: The error bound in standard deviations. At 3, about one true neighbour in
                a thousand can be missed, and only among those near the top-k cutoff.
            query_values: The approximate number of query components that a task holds as one
                block. The index is shuffled once per query block.
        """
        if k < 1:
            raise ValueError(f"k must be positive, not {k}")
        query_blocks = _encode_blocks(
            queries,
            query_values,
            lambda ids, values: _to_bytes(ids, _downcast_if_lossless(values)),
        )
        search_tiles = partial(_search_tiles, self.quantizer, k, confidence)
        candidates = map_batches(
            _build_tiles(self.blocks, query_blocks), search_tiles, _RESULT_SCHEMA
        )

        pairs = candidates.repartition("query_id").groupBy("query_id", "vec_id")
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = pairs.agg(F.max("score").alias("score")).select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        return ranked.filter(F.col("rank") <= k)


def select_candidates(
    block: VectorBlock,
    estimates: np.ndarray,
    queries: np.ndarray,
    k: int,
    confidence: float,
    thresholds: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, vector) indices whose upper bound reaches the query's top-k threshold.

    ``queries`` must have unit norm, and ``estimates`` approximates their inner products with the
    residuals from the block centroid. ``thresholds`` holds the minimum score for each query. If
    omitted, tight thresholds are derived by exactly scoring the top estimates, oversampling ``k``
    by a small factor.
    """
    if thresholds is None:
        top_k = min(k, len(block.ids))
        num_rescored = min(_OVERSAMPLING_FACTOR * k, len(block.ids))
        top_rows = np.argpartition(estimates, -num_rescored, axis=1)[:, -num_rescored:]
        query_rows = np.repeat(np.arange(len(queries)), num_rescored)
        scores = _compute_inner_products(
            queries, query_rows, block.vectors, top_rows.ravel()
        ).reshape(-1, num_rescored)
        thresholds = np.partition(scores, -top_k, axis=1)[:, -top_k]
    else:
        top_rows = np.empty((len(queries), 0), np.intp)
    is_candidate = (
        estimates + confidence * block.spreads
        >= (thresholds - queries @ block.centre)[:, None]
    )
    np.put_along_axis(is_candidate, top_rows, True, axis=1)
    return np.nonzero(is_candidate)


class _TopKAccumulator:
    """Tracks the running top ``k`` distinct ids for each query in a block, by descending score."""

    def __init__(self, quantizer: Quantizer, k: int, confidence: float, content: bytes):
        self._k, self._confidence = k, confidence
        self._query_ids, queries = _from_bytes(content)
        self._queries = queries.astype(float)
        self._norms = np.linalg.norm(self._queries, axis=1)
        self._rotated = quantizer.rotate(self._queries / self._norms[:, None]).astype(
            np.float32
        )
        self._ids = np.zeros((len(queries), k), np.int64)
        self._scores = np.full(self._ids.shape, -np.inf)
        self._is_taken = np.zeros(self._ids.shape, bool)

    def meet(self, block: VectorBlock) -> None:
        # Over-fetch so that self-matches and duplicate ids do not displace other candidates.
        fetch_k = self._k + 1 + len(block.ids) - len(np.unique(block.ids))
        block = block.with_copies_up_to(fetch_k)
        bits = np.unpackbits(block.codes, axis=1, count=self._rotated.shape[1])
        signs = bits.astype(np.float32) * 2 - 1
        batch_size = max(_MAX_CELLS_PER_STEP // len(block.ids), 1)
        for start in range(0, len(self._queries), batch_size):
            batch = slice(start, start + batch_size)
            norms = self._norms[batch]
            estimates = (self._rotated[batch] @ signs.T) * block.scales
            unit_queries = self._queries[batch] / norms[:, None]
            thresholds = (
                self._scores[batch, -1] / norms if self._is_taken[batch].all() else None
            )
            query_rows, vector_rows = select_candidates(
                block, estimates, unit_queries, fetch_k, self._confidence, thresholds
            )
            scores = _compute_inner_products(
                self._queries[batch], query_rows, block.vectors, vector_rows
            )
            self._admit(batch, query_rows, block.ids[vector_rows], scores)

    def found(self) -> pa.RecordBatch:
        occupied = np.nonzero(self._is_taken)
        columns = [
            self._query_ids[occupied[0]],
            self._ids[occupied],
            self._scores[occupied],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _admit(
        self, batch: slice, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored candidates into a query batch's top k, keeping the best score per id."""
        is_eligible = (scores >= self._scores[batch][query_rows, -1]) & (
            ids != self._query_ids[batch][query_rows]
        )
        occupied = np.nonzero(self._is_taken[batch])
        query_rows = np.concatenate([occupied[0], query_rows[is_eligible]])
        ids = np.concatenate([self._ids[batch][occupied], ids[is_eligible]])
        scores = np.concatenate([self._scores[batch][occupied], scores[is_eligible]])

        by_id = np.lexsort((-scores, ids, query_rows))
        is_duplicate = (np.diff(query_rows[by_id]) == 0) & (np.diff(ids[by_id]) == 0)
        by_id = np.delete(by_id, 1 + np.flatnonzero(is_duplicate))
        # The sort is stable, so ties remain ordered by id.
        ranked = by_id[np.lexsort((-scores[by_id], query_rows[by_id]))]
        ranks = _rank_within_runs(query_rows[ranked])
        best = ranked[ranks < self._k]
        slots = (batch.start + query_rows[best], ranks[ranks < self._k])
        self._ids[slots], self._scores[slots], self._is_taken[slots] = (
            ids[best],
            scores[best],
            True,
        )


def _build_tiles(index_blocks: DataFrame, query_blocks: DataFrame) -> DataFrame:
    """Build one tile per query block and index shard, with the query block sorted first.

    The index is split into only enough shards to keep all tasks busy, so the number of intermediate
    results per query does not grow with the index. The broadcast grid has one row per vector length.
    """
    num_partitions = get_shuffle_partitions(index_blocks.sparkSession)
    index_counts = index_blocks.selectExpr(
        "length", "blocks AS index_blocks"
    ).distinct()
    query_counts = query_blocks.selectExpr(
        "length", "blocks AS query_blocks"
    ).distinct()
    num_shards = F.expr(
        f"least(index_blocks, greatest({num_partitions} DIV query_blocks, 1))"
    )
    grid = F.broadcast(
        index_counts.join(query_counts, "length").withColumn("shards", num_shards)
    )
    index_side = index_blocks.join(grid, "length").selectExpr(
        "length",
        "explode(sequence(0, query_blocks - 1)) AS query_block",
        "block % shards AS shard",
        "shards",
        "block AS turn",
        "content",
    )
    query_side = query_blocks.join(grid, "length").selectExpr(
        "length",
        "block AS query_block",
        "explode(sequence(0, shards - 1)) AS shard",
        "shards",
        f"{_QUERY_SORT_KEY} AS turn",
        "content",
    )
    # With about one tile per task, hash partitioning would give some tasks several and others none.
    partition_id = F.expr(
        f"int((length + query_block * shards + shard) % {num_partitions})"
    )
    return (
        index_side.union(query_side)
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions(*_TILE_KEYS, "turn")
    )


def _search_tiles(
    quantizer: Quantizer, k: int, confidence: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for _, tile in groupby(rows, itemgetter(*_TILE_KEYS)):
        first_row = next(tile)
        # Queries are assigned to blocks by hash, so a tile may have no query block.
        if first_row["turn"] == _QUERY_SORT_KEY:
            accumulator = _TopKAccumulator(
                quantizer, k, confidence, first_row["content"]
            )
            for row in tile:
                accumulator.meet(VectorBlock.from_bytes(row["content"]))
            yield accumulator.found()


def _compute_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute exact inner products of row pairs, summing in a fixed order so equal vectors tie."""
    products = np.empty(len(left_rows))
    batch_size = max(_MAX_CELLS_PER_STEP // 32 // left.shape[1], 1)
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (left[left_rows[batch]] * right[right_rows[batch]]).sum(
            axis=1
        )
    return products


def _encode_blocks(
    vectors: DataFrame,
    block_values: int,
    encode: Callable[[np.ndarray, np.ndarray], bytes],
) -> DataFrame:
    """Hash-partition valid rows into blocks, ``encode`` each block and materialize the result."""
    valid_vectors = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.size("embedding").cast("long").alias("length"),
    ).filter(
        "id IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> abs(x) < double('inf'))"
    )
    rows_per_block = F.least(
        F.ceil(F.lit(block_values) / F.col("length")), F.lit(_MAX_BLOCK_ROWS)
    )
    block_counts = valid_vectors.groupBy("length").agg(
        F.ceil(F.count("*") / rows_per_block).alias("blocks")
    )
    bucketed = valid_vectors.join(F.broadcast(block_counts), "length")
    bucketed = bucketed.withColumn(
        "block", F.pmod(F.xxhash64("id", "vector"), "blocks")
    )

    def encode_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        values = (
            rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )
        content = pa.array([encode(rows["id"].to_numpy(), values)])
        return rows.select(["length", "block", "blocks"])[:1].append_column(
            "content", content
        )

    schema = "length long, block long, blocks long, content binary"
    return materialize(
        map_groups(bucketed, ["length", "block"], encode_block, schema),
        LARGE_ROW_WRITE_OPTIONS,
    )


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Cast the vectors to float32 if that preserves every component exactly."""
    with np.errstate(over="ignore"):
        downcast = vectors.astype(np.float32)
    return downcast if np.array_equal(downcast, vectors) else vectors


def _to_copy_indices(vectors: np.ndarray) -> np.ndarray:
    row_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    _, group_ids = np.unique(row_bytes, return_inverse=True)
    order = np.argsort(group_ids, kind="stable")
    copy_indices = np.empty(len(group_ids), np.int32)
    copy_indices[order] = _rank_within_runs(group_ids[order])
    return copy_indices


def _rank_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


@lru_cache(maxsize=4)
def _random_rotation_matrix(length: int, bits: int, seed: int) -> np.ndarray:
    """Return the first ``length`` rows of a uniformly random orthogonal matrix of size ``bits``."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, length)))
    return (q * np.sign(np.diag(r))).T


def _to_bytes(*arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def _from_bytes(content: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(content)) as arrays:
        return list(arrays.values())
