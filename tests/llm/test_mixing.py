import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import jobs
from tablewright.llm.mixing import CorpusStats
from tablewright.llm.quotas import (
    COST_STEPS,
    compute_capped_targets,
    solve_min_cost_flow,
)
from tests.llm.corpus import documents, edge_case_rows
from tests.support import to_multiset, frame


def test_capped_targets_redistribute_excess_from_small_sources():
    sizes = {"a": 10, "b": 50, "c": 240, None: 9}
    weights = {"a": 5, "b": 2, "c": 1}
    assert compute_capped_targets(sizes, weights, 300, 3) == {
        "a": 30,
        "b": 150,
        "c": 120,
        None: 0,
    }


@settings(max_examples=60, deadline=None, derandomize=True)
@given(st.tuples(*[st.integers(1, 3)] * 3), st.integers(0, 70), st.integers(0, 70))
def test_solver_finds_min_cost_max_flow(units, quota_a, quota_b):
    patterns = [("a", "b"), ("a",), ("b",)]
    sizes = [unit * COST_STEPS for unit in units]

    def compute_objective(totals):
        cost = sum(
            word // unit for total, unit in zip(totals, units) for word in range(total)
        )
        return sum(totals), -cost

    optimum = max(
        compute_objective(
            [
                to_a + to_b,
                min(quota_a - to_a, 2 * sizes[1]),
                min(quota_b - to_b, 2 * sizes[2]),
            ]
        )
        for to_a in range(min(quota_a, 2 * sizes[0]) + 1)
        for to_b in range(min(quota_b, 2 * sizes[0] - to_a) + 1)
    )
    quotas = {"a": quota_a, "b": quota_b}
    flows = solve_min_cost_flow(dict(zip(patterns, sizes)), quotas, max_epochs=2)
    assert (
        compute_objective([sum(flows[pattern].values()) for pattern in patterns])
        == optimum
    )
    assert sum(map(Counter, flows.values()), Counter()) <= Counter(quotas)


def test_overlapping_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    tag_lists = [["web"]] * 6 + [
        ["web", "code"],
        ["code", "web", "web"],
        ["math", "code"],
        [None],
        [],
        None,
    ]
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(tag_lists)) for i in range(3000)]
    docs_df = frame(spark, "doc_id long, text string, tags array<string>", *rows)

    def build_mix(df, seed):
        weights = {"web": 2, "code": 3, "math": 1, None: 5}
        return CorpusStats.of(df, "tags").mix(weights, seed=seed, stratum_docs=400)

    mix = build_mix(docs_df, 1)
    decisions = mix.decisions().collect()
    sampled_sizes = Counter()
    for row in decisions:
        for source in row.drawn_for:
            assert source in row.sources
            sampled_sizes[source] += row.size
    assert sampled_sizes == pytest.approx(mix.targets, rel=0.002)
    assert sampled_sizes[None] == 3 * mix.census.source_sizes[None]
    assert (
        len(decisions) == len(rows)
        and max(len(row.drawn_for) for row in decisions) == 3
    )
    assert to_multiset(build_mix(docs_df.repartition(5), 1).decisions()) == to_multiset(
        decisions
    )
    assert to_multiset(build_mix(docs_df, 2).decisions()) != to_multiset(decisions)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_mixed_corpus_row_counts_match_sampling_decisions(spark, rows):
    docs_df = documents(spark, rows)
    mix = jobs.build_standard_mix(docs_df)
    decisions = mix.decisions().collect()
    mixed_df = mix.documents()
    expected_sizes = ((row[0], len((row[1] or "").encode().split())) for row in rows)
    assert to_multiset((row.doc_id, row.size) for row in decisions) == to_multiset(
        expected_sizes
    )
    samples = ((row.doc_id, source) for row in decisions for source in row.drawn_for)
    assert to_multiset(mixed_df.select("doc_id", "source")) == to_multiset(samples)
    assert mixed_df.columns == docs_df.columns


def test_rejects_high_cardinality_source_column(spark):
    with pytest.raises(ValueError, match="more than 2 combinations"):
        CorpusStats.of(documents(spark, edge_case_rows()), max_patterns=2)


def test_source_mix_job_meets_weighted_targets(spark, corpus_dir):
    result_pdf = jobs.source_mix(spark, corpus_dir).toPandas()
    by_source = result_pdf.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert by_source["size"].tolist() == by_source["source_size"].tolist()
    assert by_source["target"].sum() == pytest.approx(result_pdf["size"].sum())
    assert (
        by_source["target"][:3] / by_source["target"].iloc[2]
    ).tolist() == pytest.approx([5, 2, 1])
    assert by_source["taken"].tolist() == pytest.approx(
        by_source["target"].tolist(), rel=0.02
    )
