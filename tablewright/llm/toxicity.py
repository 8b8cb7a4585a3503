"""Score documents for toxicity using a learned lexicon and the context of each match.

:func:`fit_toxicity` learns from labelled documents which words and stems indicate abuse. Scoring
matches them with :mod:`~tablewright.llm.lexicon`, even when misspelled or obfuscated, and weights
each match by its context window: higher when it addresses someone, lower when it is quoted or
reported. A logistic model converts a document's totals to a probability. Scoring takes a single
pass with no shuffle.

A score depends only on the full text, so duplicate rows get the same score and other columns have
no effect. Null and empty texts get the score of a text with no matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.cluster import materialize
from tablewright.llm.documents import (
    doc_id,
    join_texts,
    materialize_with_row_ids,
    sanitized_text,
)
from tablewright.llm.lexicon import LexiconMatcher, get_word_variants
from tablewright.llm.near_dedup import NearDedupRule, find_near_duplicates
from tablewright.llm.tasks import (
    TokenizedWords,
    get_worker_cached,
    map_batches,
    ship_library,
    slice_bounds,
    slice_text_batches,
)
from tablewright.llm.toxic_terms import learn_terms
from tablewright.operators.skew import lookup_join

THRESHOLD = 0.5
WINDOW_WORDS = 6
ADDRESSED_WEIGHT = 2.0

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself dich dir dein deine euch bist tu toi vous tú eres usted".split()
)
# Words that report or discuss what someone else said, in the same languages.
REPORTED_SPEECH_WORDS = frozenset(
    """said says wrote called calling quoted word term slur insult sagte schrieb nannte wort
    beleidigung dit écrit traité mot insulte dijo escribió llamó palabra insulto""".split()
)
OPENING_QUOTES = "\"'“„‘«「"
CLOSING_QUOTES = "\"'”“’»」"

# Prior coefficients, in order: the bias; the presence of directly used exact matches, directly used
# misspelled matches, and quoted or reported matches; then the count and density of directly used
# matches.
PRIOR_WEIGHTS = (-4.0, 6.0, 3.5, 1.0, 1.0, 1.0)
_PRIOR_PRECISION = 0.25

# Looser than the near-deduplication rule: a short text with a few edits adds no new evidence.
_NEAR_DUPLICATE_RULE = NearDedupRule(threshold=0.5, shingle_words=3, band_rows=4)
# Sample weights are integer multiples of 1 / _WEIGHT_SCALE, so their sums are exact in any order.
_WEIGHT_SCALE = 2**32

_MAX_CACHED_TOKENS = 200_000
_EXACT, _MISSPELLED, _ADDRESSES, _REPORTS, _OPENS, _CLOSES = (
    1 << bit for bit in range(6)
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the coefficients for its match features. Only ``terms`` is required.

    Attributes:
        terms: Lowercase words, and stems that end in ``*``.
        harmless: An allowlist of ordinary words within a small edit distance of a term.
    """

    terms: frozenset[str]
    harmless: frozenset[str] = frozenset()
    weights: tuple[float, ...] = PRIOR_WEIGHTS

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (0 or 1) for each document."""
        scored = docs.select(doc_id(), self._probability(docs).alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out documents predicted to be toxic, keeping all columns."""
        return docs.filter(self._probability(docs) < THRESHOLD)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return the feature matrix, with a row per text and a column per entry in ``weights``."""
        words = TokenizedWords.of(texts)
        classifier = get_worker_cached(_TokenClassifier, self.terms, self.harmless)
        flags = classifier.flags(words.distinct)[words.codes]
        matches = np.flatnonzero(flags & (_EXACT | _MISSPELLED))
        text_indices = np.searchsorted(words.bounds, matches, "right") - 1

        window = matches[:, None] + np.arange(-WINDOW_WORDS, WINDOW_WORDS + 1)
        in_bounds = (window >= words.bounds[text_indices, None]) & (
            window < words.bounds[text_indices + 1, None]
        )
        strength = _usage_strength(flags.take(window, mode="clip") * in_bounds)
        is_exact = flags[matches] & _EXACT > 0
        match_weights = (strength * is_exact, strength * ~is_exact, strength == 0)
        totals = [
            np.bincount(text_indices, weights, len(texts)) for weights in match_weights
        ]
        weighted_count = totals[0] + totals[1] / 2
        density = 100 * weighted_count / np.maximum(np.diff(words.bounds), 1)
        return np.column_stack(
            [
                np.ones(len(texts)),
                *np.tanh(totals),
                np.log1p(weighted_count),
                np.log1p(density),
            ]
        )

    def _probability(self, docs: DataFrame) -> Column:
        ship_library(docs.sparkSession)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = np.empty(len(texts))
            for chunk in slice_bounds(texts):
                logits[chunk] = (self.features(texts[chunk]) * self.weights).sum(axis=1)
            return pa.array(_sigmoid(logits))

        return toxicity(sanitized_text())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    max_examples: int = 30_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Null labels and ids are ignored, and conflicting labels resolve to 1. Duplicate texts count
    once, as does each group of near-duplicates with the same label. With no examples, the model is
    ``known_terms`` with the prior weights.

    Args:
        max_examples: The maximum number of labelled documents to train on, sampled by a hash of
            their id. This bounds both the broadcast ids and the features collected to the driver.
        max_terms: The maximum number of terms to learn, and separately of harmless words.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy(doc_id()).agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    examples = docs.select(doc_id(), sanitized_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = _weight_examples(
        examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
    )

    terms = frozenset(map(str.lower, known_terms)) | learn_terms(examples, max_terms)
    fuzzy_matches = map_batches(
        examples.filter("NOT toxic"), partial(_find_fuzzy_matches, terms), "word string"
    )
    # A word found in only one clean text remains a match, so the fit sees the false positive rate.
    allowlist = (
        fuzzy_matches.groupBy("word")
        .count()
        .filter("count > 1")
        .orderBy(F.desc("count"), "word")
    )
    model = ToxicityModel(
        terms, frozenset(row.word for row in allowlist.limit(max_terms).collect())
    )

    schema = "x array<double>, toxic boolean, weight double"
    features_df = map_batches(examples, partial(_extract_features, model), schema)
    training_df = (
        features_df.groupBy("x", "toxic")
        .sum("weight")
        .orderBy("x", "toxic")
        .limit(max_examples)
    )
    return replace(model, weights=_fit_weights(training_df.collect()))


def _weight_examples(examples: DataFrame) -> DataFrame:
    """Add ``weight`` and materialize. Near-duplicates with the same label share a weight of 1."""
    examples = materialize_with_row_ids(examples, "doc_id")
    group_key = ["class_id", "toxic"]
    clusters = find_near_duplicates(examples, _NEAR_DUPLICATE_RULE).select(
        "doc_id", "class_id"
    )
    members = materialize(clusters.join(examples.drop("text"), "doc_id"))
    weight = F.floor(_WEIGHT_SCALE / F.count("*")) / _WEIGHT_SCALE
    group_weights = members.groupBy(*group_key).agg(weight.alias("weight"))
    weights = lookup_join(members, group_weights, group_key).select("doc_id", "weight")
    return materialize(join_texts(examples, weights, "doc_id").drop("doc_id"))


class _TokenClassifier:
    """Maps tokens to the bit flags used in scoring, with a bounded LRU cache."""

    def __init__(self, terms: frozenset[str], harmless: frozenset[str]):
        self.matcher = LexiconMatcher(terms)
        self._harmless = harmless
        self._flags_of = lru_cache(_MAX_CACHED_TOKENS)(self._read)

    def flags(self, tokens: list[str]) -> np.ndarray:
        return np.fromiter(map(self._flags_of, tokens), np.uint8, len(tokens))

    def _read(self, token: str) -> int:
        flags = 0
        for word in get_word_variants(token):
            distance = None if word in self._harmless else self.matcher.distance(word)
            if distance is not None:
                flags |= _MISSPELLED if distance else _EXACT
            flags |= _ADDRESSES * (word in SECOND_PERSON_WORDS) | _REPORTS * (
                word in REPORTED_SPEECH_WORDS
            )
        if stripped := token.strip(".,;:!?()"):
            flags |= _OPENS * (stripped[0] in OPENING_QUOTES) | _CLOSES * (
                stripped[-1] in CLOSING_QUOTES
            )
        return flags


def _usage_strength(windows: np.ndarray) -> np.ndarray:
    """Weight the match in the middle of each window of flags by how directly it is used."""

    def distance_to_flag(flag: int, word_flags: np.ndarray) -> np.ndarray:
        return np.where(word_flags & flag, np.arange(word_flags.shape[1]), np.inf).min(
            axis=1
        )

    left = windows[:, WINDOW_WORDS::-1]
    right = windows[:, WINDOW_WORDS:]
    # The nearest quotation mark must be an opening one on the left and a closing one on the right.
    is_opened = distance_to_flag(_OPENS, left) < 1 + distance_to_flag(
        _CLOSES, left[:, 1:]
    )
    is_closed = distance_to_flag(_CLOSES, right) < 1 + distance_to_flag(
        _OPENS, right[:, 1:]
    )
    is_addressed = (windows & _ADDRESSES).any(axis=1)
    is_reported = (left & _REPORTS).any(axis=1)
    is_quoted = is_opened & (is_closed | is_reported)
    return np.select(
        [is_quoted, is_addressed, is_reported], [0.0, ADDRESSED_WEIGHT, 0.0], 1.0
    )


def _find_fuzzy_matches(
    terms: frozenset[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each word that matches a term as a misspelling, once per text that contains it."""
    classifier = get_worker_cached(_TokenClassifier, terms, frozenset())
    for batch in slice_text_batches(batches):
        tokens = TokenizedWords.of(batch["text"])
        positions = np.flatnonzero(
            classifier.flags(tokens.distinct)[tokens.codes] & _MISSPELLED
        )
        matches = {
            (text_index, word)
            for text_index, code in zip(
                tokens.owners()[positions].tolist(), tokens.codes[positions].tolist()
            )
            for word in get_word_variants(tokens.distinct[code])
            if classifier.matcher.distance(word)
        }
        yield pa.record_batch(
            {"word": pa.array([word for _, word in matches], pa.string())}
        )


def _extract_features(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        features = model.features(batch["text"]).tolist()
        yield pa.record_batch(
            {"x": features, "toxic": batch["toxic"], "weight": batch["weight"]}
        )


def _fit_weights(training_rows: list) -> tuple[float, ...]:
    """Fit a logistic regression, regularized toward the prior, on (features, label, count) rows.

    A match must never lower the score, so a non-bias weight that would be negative is fixed at 0.
    """
    if not training_rows:
        return PRIOR_WEIGHTS
    features, labels, counts = (
        np.array(column, float) for column in zip(*training_rows)
    )
    prior = np.array(PRIOR_WEIGHTS)
    is_free = np.ones(len(PRIOR_WEIGHTS), bool)
    while True:
        weights = np.zeros(len(prior))
        weights[is_free] = _solve_newton(
            features[:, is_free], labels, counts, prior[is_free]
        )
        if weights[1:].min() >= 0:
            return tuple(weights.tolist())
        is_free[1 + weights[1:].argmin()] = False


def _solve_newton(
    x: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    def loss(weights: np.ndarray) -> float:
        logits = x @ weights
        penalty = _PRIOR_PRECISION / 2 * np.square(weights - prior).sum()
        return counts @ (np.logaddexp(0, logits) - labels * logits) + penalty

    weights = prior
    while True:
        probabilities = _sigmoid(x @ weights)
        gradient = x.T @ (counts * (probabilities - labels)) + _PRIOR_PRECISION * (
            weights - prior
        )
        hessian = (x.T * (counts * probabilities * (1 - probabilities))) @ x
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(prior)), gradient
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
