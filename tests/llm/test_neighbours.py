import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablewright.llm import jobs
from tablewright.llm.neighbours import QuantizedIndex, Quantizer, select_candidates
from tests.support import assert_rows_equal, frame, settings, work_done

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def recall_at_k(results, vectors, query_ids, k):
    vectors = np.asarray(vectors, np.float32).astype(float)
    hits = 0
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_top_k = [i for i in np.argsort(-scores, kind="stable") if i != query_id][
            :k
        ]
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            scores[[row.vec_id for row in rows]], rel=1e-12
        )
        hits += len({row.vec_id for row in rows} & set(exact_top_k))
    return hits / (k * len(query_ids))


def test_estimates_stay_within_error_bounds_and_prune_most_candidates():
    rng = np.random.default_rng(0)
    quantizer = Quantizer()
    vectors = rng.normal(0.5, 1, (8000, 64))
    queries = rng.normal(size=(50, 64))
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    block = quantizer.encode(np.arange(len(vectors)), vectors)
    signs = np.unpackbits(block.codes, axis=1) * 2.0 - 1
    estimates = quantizer.rotate(queries) @ signs.T * block.scales
    errors = (estimates - queries @ (vectors - block.centre).T) / block.spreads
    assert abs(errors.mean()) < 0.02 and (np.abs(errors) > 3).mean() < 0.003

    # A query's pruning threshold cannot exceed its true 20th-highest score.
    max_threshold = np.sort(queries @ (vectors - block.centre).T, axis=1)[:, [-20]]
    min_candidates = (estimates + 3 * block.spreads >= max_threshold).sum()
    num_reranked = len(select_candidates(block, estimates, queries, 20, 3.0)[0])
    assert num_reranked < 1.1 * min_candidates < estimates.size / 10


def test_recall_across_blocks_with_skewed_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(size=(3000, 1))
    vectors[::3] = vectors[0] * 50
    df = frame(spark, VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    result_df = QuantizedIndex.build(df, block_values=12_000).search(
        df.filter("vec_id < 150"), 10
    )
    assert recall_at_k(result_df.collect(), vectors, range(150), 10) > 0.99


def test_shuffle_size_does_not_grow_with_block_count(spark):
    vectors = np.random.default_rng(2).normal(size=(4000, 16))
    df = frame(spark, VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    index = QuantizedIndex.build(df, block_values=1600)
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}), work_done(
        spark
    ) as metrics:
        results = index.search(
            df.filter("vec_id < 200"), 10, query_values=1600
        ).collect()
    assert recall_at_k(results, vectors, range(200), 10) > 0.99
    # Each query gets one candidate list per shard (2), rather than one per block (40).
    assert index.blocks.count() == 40 and metrics.shuffled < 3 * len(results)


def test_search_handles_empty_blocks_and_uses_best_score_for_duplicate_ids(spark):
    rows = (
        [(1, [1, 0])] * 60
        + [(2, [i, 1]) for i in range(9)]
        + [(3, [4, 4]), (4, [0, 1])]
    )
    df = frame(spark, VECTORS_SCHEMA, *rows)
    index = QuantizedIndex.build(df, block_values=4)
    result_df = index.search(df.filter("vec_id = 1"), 2, query_values=4)
    assert_rows_equal(result_df, (1, 1, 2, 8.0), (1, 2, 3, 4.0))


def test_scoring_preserves_double_precision(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1 + 1e-12, 0.0])]
    df = frame(spark, "vec_id bigint, embedding array<double>", *rows)
    nearest = QuantizedIndex.build(df).search(df.filter("vec_id = 1"), 1).first()
    assert (nearest.vec_id, nearest.score) == (3, 1 + 1e-12)


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [1, math.inf]]
    valid_rows = [
        (1, [1, 0]),
        (2, [1, 5]),
        (3, [1, 0]),
        (3, [1, 0]),
        (4, [-2, 0]),
        (5, [1, 2, 3]),
    ]
    df = frame(
        spark,
        VECTORS_SCHEMA,
        *enumerate(invalid_vectors, start=10),
        (None, [9, 9]),
        *valid_rows,
    )
    df = df.selectExpr("*", "'x' AS id", "'y' AS length", "0 AS score", "0 AS block")
    result_df = QuantizedIndex.build(df).search(df.filter("vec_id NOT IN (2, 4)"), 20)
    assert_rows_equal(
        result_df,
        *(
            (query_id, rank, *neighbour)
            for query_id, neighbours in (
                (1, [(2, 1.0), (3, 1.0), (4, -2.0)]),
                (3, [(1, 1.0), (2, 1.0), (4, -2.0)]),
            )
            for rank, neighbour in enumerate(neighbours, start=1)
        ),
    )
    assert_rows_equal(QuantizedIndex.build(df.limit(0)).search(df, 20))


def test_nearest_neighbours_job_has_high_recall_against_brute_force(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id")
    results = jobs.nearest_neighbours(spark, corpus_dir).collect()
    assert (
        recall_at_k(
            results, table["embedding"].to_pylist(), range(0, len(table), 20), 20
        )
        > 0.99
    )
