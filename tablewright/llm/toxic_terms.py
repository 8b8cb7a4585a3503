"""Learn a lexicon of the words and stems that are strongly overrepresented in toxic texts.

A term's *evidence* is a log-likelihood ratio comparing the observed share of its occurrences in
toxic texts with the base rate of toxic texts. Both texts and occurrences are weighted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.lexicon import SUFFIX_WILDCARD, extract_words
from tablewright.llm.tasks import TokenizedWords, map_batches, slice_text_batches

STEM_LENGTHS = (4, 5, 6, 7)

_MIN_EVIDENCE = 10.0
# The fraction of the gap between the base rate and 1 that a term's precision must close.
_MIN_PRECISION = 0.6
# Cap occurrences per text so that repetition in one text cannot qualify a term.
_MAX_COUNTED_OCCURRENCES = 3


def learn_terms(examples: DataFrame, max_terms: int) -> frozenset[str]:
    """Learn up to ``max_terms`` words and stems.

    ``examples`` must be materialized and have ``text``, ``toxic`` and ``weight`` columns.
    """
    total_weight, toxic_weight = examples.selectExpr(
        "sum(weight)", "sum(IF(toxic, weight, 0))"
    ).first()
    if not toxic_weight or toxic_weight == total_weight:
        return frozenset()
    schema = "term string, toxic double, clean double, texts double"
    counts = map_batches(examples, _count_terms, schema)
    totals = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )

    base_rate = toxic_weight / total_weight
    precision = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = F.col("toxic") * (F.log(precision) - math.log(base_rate)) + F.coalesce(
        F.col("clean") * (F.log(1 - precision) - math.log(1 - base_rate)), F.lit(0)
    )
    candidates = totals.select(
        "term", "toxic", "texts", evidence.alias("evidence"), "clean"
    ).filter(
        (F.col("texts") > 1)
        & (precision >= base_rate + _MIN_PRECISION * (1 - base_rate))
        & (F.col("evidence") >= _MIN_EVIDENCE)
    )
    top_terms = (
        candidates.orderBy(F.desc("evidence"), "term").limit(max_terms).collect()
    )
    return _prune_redundant_stems({row.term: row.evidence for row in top_terms})


def _prune_redundant_stems(evidence: dict[str, float]) -> frozenset[str]:
    """Keep a stem only if it has more evidence than every word or longer stem that it matches."""
    redundant = {
        stem
        for term in evidence
        for length in STEM_LENGTHS
        if (stem := term[:length] + SUFFIX_WILDCARD) != term
        and evidence.get(stem, 0) <= evidence[term]
    }
    return frozenset(evidence) - redundant


def _longest_word(token: str) -> str:
    return max(extract_words(token), key=len, default="")


def _word_and_stems(word: str) -> list[str]:
    return [
        word,
        *(
            word[:length] + SUFFIX_WILDCARD
            for length in STEM_LENGTHS
            if length <= len(word)
        ),
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield weighted counts per word and stem: toxic and clean occurrences, and toxic texts."""
    for batch in slice_text_batches(batches):
        tokens = TokenizedWords.of(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        words = pa.array(map(_longest_word, tokens.distinct), pa.string())
        text_indices = tokens.owners()
        lengths = pc.utf8_length(words).to_numpy()
        for stem_length in (None, *STEM_LENGTHS):
            terms = pc.utf8_slice_codeunits(words, 0, stem_length).dictionary_encode()
            is_long_enough = (lengths >= (stem_length or 1))[tokens.codes]
            pairs = (
                terms.indices.to_numpy().astype(np.int64)[tokens.codes] * len(batch)
                + text_indices
            )
            pairs, occurrences = np.unique(pairs[is_long_enough], return_counts=True)
            term_ids, in_toxic = pairs // len(batch), is_toxic[pairs % len(batch)]
            occurrences = np.minimum(occurrences, _MAX_COUNTED_OCCURRENCES)
            weights = batch["weight"].to_numpy()[pairs % len(batch)]
            counts = {
                "toxic": occurrences * in_toxic,
                "clean": occurrences * ~in_toxic,
                "texts": in_toxic,
            }
            present_ids = np.flatnonzero(np.bincount(term_ids))
            suffix = SUFFIX_WILDCARD if stem_length else ""
            yield pa.record_batch(
                {
                    "term": pc.binary_join_element_wise(
                        terms.dictionary.take(present_ids), suffix, ""
                    )
                }
                | {
                    name: np.bincount(term_ids, values * weights)[present_ids]
                    for name, values in counts.items()
                }
            )
