"""Sample from possibly overlapping sources to match target mixture weights.

:class:`CorpusStats` aggregates documents by *pattern*, the set of sources they belong to. A
minimum-cost flow allocates those totals to the source quotas while minimizing repetition. Each
pattern, however large, is then split by a seeded hash into strata of bounded size, and each stratum
samples whole documents to fill its share. The result depends on the rows and the seed, but not on
row order or partitioning.

A document's size is its word count, splitting on ASCII whitespace. Null and empty texts have size 0
and are never sampled. Null is a valid source, but a document with a null or empty source list
belongs to no source. Rows with the same id, text and sources are all counted and sampled together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablewright.cluster import materialize
from tablewright.llm.documents import document_key, join_texts
from tablewright.llm.quotas import (
    Pattern,
    Source,
    compute_capped_targets,
    solve_min_cost_flow,
)
from tablewright.llm.tasks import map_groups, create_small_df
from tablewright.sqltext import quote, unused_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHORTFALL_TOLERANCE = 0.005

_SAMPLE_SCHEMA = (
    "identity struct<doc_id: long, content: long>, sources array<string>, size long, rows long, "
    "drawn_for array<string>"
)


@dataclass(frozen=True)
class CorpusStats:
    """Corpus size statistics, computed in one pass over the texts and reusable across mixes.

    Attributes:
        sources: A column expression over ``docs`` for each document's sorted source list.
        members: One row per distinct document: ``identity``, ``sources``, ``size`` and ``rows``.
        pattern_sizes: The word count of each pattern.
        pattern_members: The distinct document count of each pattern.
    """

    docs: DataFrame
    sources: Column
    members: DataFrame
    pattern_sizes: dict[Pattern, int]
    pattern_members: dict[Pattern, int]

    @classmethod
    def of(
        cls, docs: DataFrame, column: str = "source", max_patterns: int = 200_000
    ) -> CorpusStats:
        """Compute statistics for ``docs``, where ``column`` holds a source or a list of sources.

        The flow is solved over one total per pattern. Raises ``ValueError`` if there are more than
        ``max_patterns``, since such high cardinality indicates that this is not a source column.
        """
        source_col = F.col(quote(column))
        is_array = isinstance(docs.select(source_col).schema[0].dataType, ArrayType)
        source_array = (
            F.coalesce(source_col, F.array()) if is_array else F.array(source_col)
        )
        sources = F.array_sort(F.array_distinct(source_array.cast("array<string>")))
        size = F.regexp_count(
            F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD_PATTERN)
        )
        doc_sizes = docs.select(
            _document_key_with_sources(sources),
            sources.alias("sources"),
            size.cast("long").alias("size"),
        )
        doc_stats = materialize(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
        )

        totals = doc_stats.groupBy("sources").agg(
            F.expr("sum(size * rows)"), F.count("*")
        )
        pattern_rows = totals.orderBy("sources").limit(max_patterns + 1).collect()
        if len(pattern_rows) > max_patterns:
            raise ValueError(
                f"{column} holds more than {max_patterns} combinations of sources"
            )
        word_counts = {
            tuple(pattern): num_words for pattern, num_words, _ in pattern_rows
        }
        doc_counts = {tuple(pattern): num_docs for pattern, _, num_docs in pattern_rows}
        return cls(docs, sources, doc_stats, word_counts, doc_counts)

    @property
    def source_sizes(self) -> dict[Source, int]:
        """The word count of each source, with names in code point order and null last."""
        sizes: Counter[Source] = Counter()
        for pattern, num_words in self.pattern_sizes.items():
            sizes.update(dict.fromkeys(pattern, num_words))
        return {
            name: sizes[name]
            for name in sorted(sizes, key=lambda name: (name is None, name))
        }

    def mix(
        self,
        weights: Mapping[Source, float],
        total_words: int | None = None,
        max_epochs: int = 3,
        seed: int = 0,
        stratum_docs: int = 4096,
    ) -> SourceMix:
        """Sample ``total_words`` words (default: corpus size), split across sources by ``weights``.

        No document is sampled more than ``max_epochs`` times across all of its sources. A stratum
        deviates from each quota by less than one document, and usually by only a few words.
        """
        total_words = (
            sum(self.pattern_sizes.values()) if total_words is None else total_words
        )
        targets = compute_capped_targets(
            self.source_sizes, weights, total_words, max_epochs
        )
        quotas = {source: round(target) for source, target in targets.items()}
        flows = solve_min_cost_flow(self.pattern_sizes, quotas, max_epochs)

        plan_rows = [
            (
                pattern,
                math.ceil(self.pattern_members[pattern] / stratum_docs),
                [
                    (source, num_words / size)
                    for source, num_words in flows[pattern].items()
                ],
            )
            for pattern, size in self.pattern_sizes.items()
        ]
        schema = "sources array<string>, strata long, epochs array<struct<source string, n double>>"
        plan = F.broadcast(create_small_df(self.docs.sparkSession, plan_rows, schema))
        hashed = self.members.withColumn("lot", F.xxhash64(F.lit(seed), "identity"))
        stratified = hashed.join(plan, "sources").withColumn(
            "stratum", F.pmod("lot", "strata")
        )
        samples = map_groups(
            stratified,
            ["sources", "stratum"],
            partial(_sample_stratum, max_epochs),
            _SAMPLE_SCHEMA,
        )
        return SourceMix(
            self,
            {source: float(target) for source, target in targets.items()},
            flows,
            samples,
        )


@dataclass(frozen=True)
class SourceMix:
    """A sample of documents that meets the per-source targets.

    Attributes:
        targets: The target word count of each source.
        flows: The word count allocated from each pattern to each of its sources.
        draws: ``CorpusStats.members`` plus ``drawn_for``, the source of each sampled copy.
    """

    census: CorpusStats
    targets: dict[Source, float]
    flows: dict[Pattern, dict[Source, int]]
    draws: DataFrame

    def decisions(self) -> DataFrame:
        """Return the sampling decision for each input row.

        The columns are ``doc_id``, ``sources``, ``size``, ``drawn_for`` and ``taken``, the number
        of words sampled.
        """
        exploded = self.draws.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
        sampled_words = (F.col("size") * F.size("drawn_for")).alias("taken")
        return exploded.select(
            "identity.doc_id", "sources", "size", "drawn_for", sampled_words
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with all input columns and one row per sampled copy."""
        docs = self.census.docs
        join_key, draws_col = (
            unused_name(stem, docs.columns) for stem in ("identity", "drawn_for")
        )
        sampled = self.draws.filter("size(drawn_for) > 0")
        sampled = sampled.selectExpr(
            f"identity AS {join_key}", f"drawn_for AS {draws_col}"
        )
        joined = join_texts(
            docs.withColumn(join_key, _document_key_with_sources(self.census.sources)),
            sampled,
            join_key,
        )
        return joined.withColumn(draws_col, F.explode(draws_col)).drop(
            join_key, draws_col
        )


def _document_key_with_sources(sources: Column) -> Column:
    # Hashing skips nulls, so serialize to JSON first to keep null sources in the key.
    return document_key(F.to_json(sources))


def _sample_stratum(max_epochs: int, stratum: pa.Table) -> pa.Table:
    """Fill each source's quota from the stratum's least-sampled documents, in seeded hash order."""
    stratum = stratum.sort_by("lot")
    word_counts = stratum["size"].to_numpy() * stratum["rows"].to_numpy()
    draw_counts = np.zeros(len(word_counts), np.int64)
    drawn_for: list[list[Source]] = [[] for _ in word_counts]
    for allocation in stratum["epochs"][0].as_py():
        for doc_idx in _fill_quota(
            word_counts,
            draw_counts,
            round(allocation["n"] * int(word_counts.sum())),
            max_epochs,
        ):
            drawn_for[doc_idx].append(allocation["source"])
    doc_stats = stratum.select(["identity", "sources", "size", "rows"])
    return doc_stats.append_column(
        "drawn_for", pa.array(drawn_for, pa.list_(pa.string()))
    )


def _fill_quota(
    word_counts: np.ndarray, draw_counts: np.ndarray, quota: int, max_epochs: int
) -> Iterator[int]:
    """Yield document indices that greedily fill ``quota``, updating ``draw_counts`` in place.

    One final document may overshoot the quota if that reduces the error.
    """
    remaining = quota
    for epoch in range(max_epochs):
        candidates = np.flatnonzero((draw_counts == epoch) & (word_counts > 0))
        for doc_idx in candidates.tolist():
            if word_counts[doc_idx] <= remaining:
                remaining -= word_counts[doc_idx]
                draw_counts[doc_idx] += 1
                yield doc_idx
        # If a document did not fit, repeat others only when the shortfall exceeds the tolerance.
        if (
            draw_counts[candidates] == epoch
        ).any() and remaining <= SHORTFALL_TOLERANCE * quota:
            return
    overshoot_candidates = np.flatnonzero(
        (draw_counts < max_epochs)
        & (word_counts > remaining)
        & (word_counts < 2 * remaining)
    )
    if len(overshoot_candidates):
        doc_idx = overshoot_candidates[word_counts[overshoot_candidates].argmin()]
        draw_counts[doc_idx] += 1
        yield doc_idx
