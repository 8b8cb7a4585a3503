"""Tests for toxicity detection. The insults are synthetic, and some are deliberately misspelled."""

import random
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import jobs
from tablewright.llm.lexicon import LexiconMatcher
from tablewright.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.corpus import documents, edge_case_rows, random_prose, texts
from tests.support import to_multiset, frame

LABELS_SCHEMA = "doc_id bigint, toxic int"


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=1, max_size=11)),
    st.lists(st.text("abc", max_size=12)),
)
def test_matcher_agrees_with_brute_force_edit_distance(terms, words):
    matcher = LexiconMatcher(terms)
    for word in [*words, *(term[1:] + "c" for term in terms)]:
        match_distances = (
            n
            for term in terms
            if (n := edits(term, word)) <= (len(term) >= 5) + (len(term) >= 9)
        )
        assert matcher.distance(word) == min(match_distances, default=None)


def test_wildcard_term_requires_exact_prefix_match():
    matcher = LexiconMatcher(["dunder*"])
    distances = map(matcher.distance, ["dunder", "dunderheads", "dunde", "wunderbar"])
    assert list(distances) == [0, 0, None, None]


def test_flags_obfuscated_abuse_but_not_quotations(spark):
    abusive = [
        "What a nitwit.",
        "you are such a niitwit",
        "N1TW1T!!",
        "niiiitwit",
        "nit​wit",
        "you blokhed",
        'He left "early" and that nitwit came "late" again.',
        "I said you are a nitwit",
        random_prose(60_000, 1) + " nitwit",
    ]
    harmless = [
        'She wrote "you are a nitwit" on the wall.',
        "The word nitwit dates from 1922.",
        "«nitwit»",
        "A fine day for you.",
        "",
        None,
    ]
    model = ToxicityModel(frozenset({"nitwit", "blockhead"}))
    scored = sorted(model.score(texts(spark, abusive + harmless)).collect())
    assert [row.predicted for row in scored] == [1] * len(abusive) + [0] * len(harmless)
    assert all(0 <= row.score <= 1 for row in scored)


def test_fit_learns_toxic_terms_and_ignores_near_duplicate_boilerplate(spark):
    rng = random.Random(0)
    insults = ["nitwit", "blockhead", "dolt"]
    toxic = [
        f"{random_prose(40, i)} {' '.join(rng.choices(insults, k=2))}"
        for i in range(60)
    ]
    near_duplicates = [
        f"{random_prose(200, -1)} xylophone nitwit copy{i}" for i in range(20)
    ]
    clean = [
        f"{random_prose(40, i)} {'nitwin' * (i % 9 == 0)}" for i in range(100, 500)
    ]
    docs_df = texts(spark, toxic + near_duplicates + clean)
    labels = [(i, int(i < 80)) for i in range(480)] + [
        (None, 1),
        (0, None),
        (0, 0),
        (999, 1),
    ]
    model = fit_toxicity(docs_df, frame(spark, LABELS_SCHEMA, *labels))
    assert (model.terms, model.harmless) == (set(insults), {"nitwin"})
    assert sorted(row.doc_id for row in model.drop_toxic(docs_df).collect()) == list(
        range(80, 480)
    )


def test_lexicon_is_stable_when_one_third_of_labelled_docs_are_near_duplicates(spark):
    rng = random.Random(0)
    insults = ["nitwit", "blockhead", "dolt"]
    toxic = [
        f"{random_prose(40, i)} {' '.join(rng.choices(insults, k=2))}"
        for i in range(60)
    ]
    # Generate near duplicates of one toxic text by replacing a word and varying the whitespace.
    for i in range(230):
        edited_words = random_prose(30, 999).split()
        edited_words[i % 30] = f"edit{i}"
        toxic.append(
            (" " * (1 + i % 3)).join([*edited_words, "xylophone", "nitwit", "dolt"])
        )
    docs_df = texts(spark, toxic + [random_prose(40, i) for i in range(100, 500)])
    model = fit_toxicity(
        docs_df, frame(spark, LABELS_SCHEMA, *((i, int(i < 290)) for i in range(690)))
    )
    flagged_ids = sorted(
        row.doc_id for row in model.score(docs_df).where("predicted = 1").collect()
    )
    assert (len(flagged_ids), model.terms) == (290, set(insults))
    assert flagged_ids == list(range(290))


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_non_toxic_edge_case_rows_are_scored_and_retained(spark, rows):
    docs_df = documents(spark, rows)
    model = fit_toxicity(
        docs_df, frame(spark, LABELS_SCHEMA, *((row[0], 0) for row in rows))
    )
    assert to_multiset(
        model.score(docs_df).select("doc_id", "predicted")
    ) == to_multiset((row[0], 0) for row in rows)
    assert to_multiset(model.drop_toxic(docs_df)) == to_multiset(docs_df)


def test_toxicity_job_has_high_precision_and_recall_on_holdout(spark, corpus_dir):
    data_dir = Path(corpus_dir).with_name("sf0.1")
    scored_pdf = jobs.toxicity_scores(spark, str(data_dir)).toPandas()
    holdout_pdf = scored_pdf[scored_pdf.held_out].merge(
        pq.read_table(data_dir / "labels.parquet").to_pandas()
    )
    true_positives = (holdout_pdf.predicted & holdout_pdf.toxic).sum()
    assert (
        true_positives / holdout_pdf.toxic.sum() > 0.9
        and true_positives / holdout_pdf.predicted.sum() > 0.9
    )
