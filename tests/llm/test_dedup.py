"""Tests for exact and near-duplicate detection against brute-force reference results."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest

from tablewright.llm import exact_dedup, jobs, jobs_sql, near_dedup
from tablewright.llm.components import EDGE_SCHEMA, connected_components
from tablewright.llm.minhash import ShingleProfiles, compute_similarity_bounds
from tablewright.llm.near_dedup import (
    NearDedupRule,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    null_last,
    edge_case_rows,
    random_prose,
    texts,
    random_words,
)
from tests.support import to_multiset, check_cases_concurrently, frame


def verdicts(groups):
    """Yield (doc ID, canonical ID, group size, is canonical) for each ID in each group."""
    for ids in groups:
        ids = sorted(ids, key=null_last)
        yield from ((doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids))


def joined(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(map(frozenset, component_by_node.values()))


def weights(text):
    words = (text or "").lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def similarity(x, y):
    pair_counts = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count
        / sum(n * max(a / x_weight, b / y_weight) for (a, b), n in pair_counts.items())
        for (x_weight, y_weight), count in pair_counts.items()
        if x_weight and y_weight
    )


def assert_classes_are_exact(spark, rows, rule=NearDedupRule()):
    profiles = [weights(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = (
        (a, b) for a, b in pairs if similarity(profiles[a], profiles[b]) > 0.8 - 1e-9
    )
    clusters = [
        [rows[i][0] for i in group] for group in joined(range(len(rows)), edges)
    ]
    assert to_multiset(
        find_near_duplicates(documents(spark, rows), rule)
    ) == to_multiset(verdicts(clusters))
    return clusters


def apply_random_edits(base_words, num_edits, seed):
    rng = random.Random(seed)
    edited_words = list(base_words)
    for i in rng.sample(range(len(base_words)), num_edits):
        edited_words[i] = f"new{seed}"
    return " ".join(edited_words)


def test_exact_dedup_handles_fingerprint_collisions(spark, as_if_large):
    regular_rows = [
        (100 + i, random_prose(i % 50, i % 50), "en", "web") for i in range(80)
    ]
    hot_key_rows = [(1000 + i, "The same. " * 200, "en", "web") for i in range(500)]

    def check(case):
        bits, is_empty = case
        rows = [] if is_empty else edge_case_rows() + regular_rows + hot_key_rows
        groups = defaultdict(list)
        for doc_id, text, *_ in rows:
            groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
        expected = [
            (*dedup_row, hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items()
            for dedup_row in verdicts([ids])
        ]
        docs_df = documents(spark, rows)
        assert to_multiset(
            exact_dedup.find_exact_duplicates(docs_df, bits)
        ) == to_multiset(expected)
        deduped_df = exact_dedup.drop_exact_duplicates(docs_df, bits)
        assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
            row[:1] for row in expected if row[3]
        )
        assert deduped_df.columns == docs_df.columns

    check_cases_concurrently(check, [(64, False), (8, False), (1, False), (64, True)])


def test_chunks_are_bounded_and_stable_after_insertion(spark):
    text = random_prose(20_000, 5)
    cases = [text, "A new start. " + text, "x" * 100_000, "Again. " * 9000, ""]
    doc_chunks = [
        row.chunks for row in exact_dedup.chunk_documents(texts(spark, cases)).collect()
    ]
    assert ["".join(chunks) for chunks in doc_chunks] == cases
    assert (
        max(len(chunk) for chunks in doc_chunks for chunk in chunks)
        <= 256 * exact_dedup.MAX_CHUNK_SENTENCES
    )
    assert len(doc_chunks[0]) > 50 and len(set(doc_chunks[0]) - set(doc_chunks[1])) <= 2


def test_exact_dedup_job_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
        expected = conn.execute(jobs_sql.EXACT_DUPLICATES).fetchall()
    assert to_multiset(jobs.exact_dedup(spark, corpus_dir)) == to_multiset(expected)


def test_minhash_signatures_approximate_exact_weighted_similarity():
    base = random_words(80, 1)
    cases = [
        *(apply_random_edits(base, n, n) for n in (0, 1, 4)),
        " ".join(base + base[:20] * 30),
        "a b",
        "",
    ]
    profiles = ShingleProfiles.of(pa.array(cases), 5)
    signatures = profiles.signatures(4096)
    bounds = compute_similarity_bounds(profiles, profiles)
    for a, b in combinations(range(len(cases)), 2):
        exact = similarity(weights(cases[a]), weights(cases[b]))
        assert (
            profiles.similarity(a, b) == pytest.approx(exact)
            and bounds[a, b] > exact - 1e-9
        )
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            exact, abs=0.025
        )


def test_connected_components_handles_long_chains_and_large_stars(spark, as_if_large):
    nodes = random.Random(0).sample(range(400), 400)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((999, node) for node in nodes[200:]),
        (5000, 5000),
    ]
    groups = joined({node for edge in edges for node in edge}, edges)
    expected = ((node, min(group)) for group in groups for node in group - {min(group)})
    assert to_multiset(
        connected_components(frame(spark, EDGE_SCHEMA, *edges).repartition(8))
    ) == to_multiset(expected)


def test_near_duplicate_clusters_match_all_pairs_comparison(spark):
    variants = [
        apply_random_edits(random_words(100, seed), i % 4, i)
        for seed in range(8)
        for i in range(9)
    ]
    sliding_windows = [
        " ".join(random_words(400, 99)[i : i + 100]) for i in range(0, 200, 8)
    ]
    templated = [
        " ".join(random_words(80, 50) + random_words(2 + i % 30, 100 + i))
        for i in range(120)
    ]
    rows = [
        (i, text, "en", "web")
        for i, text in enumerate(variants + sliding_windows + templated)
    ]
    cases = {
        "odd": (edge_case_rows(), NearDedupRule()),
        "empty": ([], NearDedupRule()),
        "roomy": (rows, NearDedupRule()),
        "crowded": (rows, NearDedupRule(block_texts=6)),
    }
    check_cases_concurrently(
        lambda case: assert_classes_are_exact(spark, *cases[case]), cases
    )


def test_near_dedup_scales_linearly_on_duplicates_near_misses_and_templates(
    spark, monkeypatch
):
    near_duplicates = [
        apply_random_edits(random_words(150, 1), 1, i) for i in range(1000)
    ]
    templated = [
        " ".join([*random_words(80, 2), *(f"own{i}x{n}" for n in range(11))])
        for i in range(1000)
    ]
    near_misses = [
        " ".join(
            f"own{i}" if n % 33 == 4 + i % 24 else word
            for n, word in enumerate(random_words(99, 3))
        )
        for i in range(1000)
    ]
    compared_counts = []
    original_map_batches = near_dedup.map_batches

    def spy_map_batches(df, func, schema):
        if df.columns == ["cell"]:
            compared_counts.append(df.selectExpr("sum(size(cell))").first()[0] or 0)
        return original_map_batches(df, func, schema)

    monkeypatch.setattr(near_dedup, "map_batches", spy_map_batches)
    docs_df = texts(spark, near_duplicates + templated + near_misses)
    deduped_df = drop_near_duplicates(docs_df, NearDedupRule(block_texts=16))
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, *range(1000, 3000)]
    assert deduped_df.columns == docs_df.columns
    assert sum(compared_counts) < 2 * len(near_duplicates + templated + near_misses)
