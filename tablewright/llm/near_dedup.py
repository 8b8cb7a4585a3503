"""Near-duplicate clustering with ProbMinHash signatures, LSH banding and exact verification.

Two documents share an edge when the probability Jaccard similarity of their weighted word shingles
meets a threshold, and each connected component is a duplicate class. Texts with identical shingle
profiles collapse into one *node*. Nodes whose signatures match in a band share a *bucket*. Every
edge within a bucket is accounted for, regardless of bucket size, without materializing all pairs:

1. Verify each node against one of its buckets' pivots. This resolves buckets of true duplicates.
2. In buckets with many unresolved nodes, such as those caused by templates or boilerplate, count
   the shingles and prune nodes with too much text unique to their class to match another. Verify
   the rest against new pivots, the nodes with the least such text.
3. Compare any remaining unresolved nodes exactly, in grid cells of bounded size.

Case and whitespace differences are ignored. A text shorter than one shingle only matches texts with
the same words, so null, empty and blank texts form one class. Each class keeps the row with the
smallest ``doc_id`` (nulls last), and only one copy if that row is repeated. Texts are never
truncated, other columns do not affect matching, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.cluster import materialize
from tablewright.llm.components import EDGE_SCHEMA, connected_components
from tablewright.llm.documents import (
    select_representatives,
    document_key,
    join_texts,
    materialize_with_row_ids,
    filter_kept_documents,
    sanitized_text,
)
from tablewright.llm.minhash import (
    ShingleProfiles,
    compute_band_keys,
    compute_similarity_bounds,
)
from tablewright.llm.tasks import map_batches, slice_text_batches
from tablewright.operators.skew import lookup_join

# A text adds one extra unit of load per this many bytes, so blocks are bounded in bytes too.
_BYTES_PER_LOAD = 8192
_TOLERANCE = 1e-9
_SKETCH_SCHEMA = (
    "identity struct<doc_id: long, content: long>, shape binary, buckets array<long>"
)


@dataclass(frozen=True)
class NearDedupRule:
    """The similarity threshold and LSH settings for near-duplicate detection.

    Attributes:
        bands: The number of LSH bands. With ``band_rows``, determines which pairs share a bucket.
            The default false negative rate is three in a million at similarity 0.8, and far lower
            for more similar pairs.
        block_texts: The approximate number of short texts on each side of a comparison cell. Only
            affects how work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_texts: int = 256

    def __post_init__(self) -> None:
        counts = (self.shingle_words, self.bands, self.band_rows, self.block_texts)
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                f"the threshold must be in (0, 1] and all counts positive: {self}"
            )


def find_near_duplicates(
    docs: DataFrame, rule: NearDedupRule = NearDedupRule()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the kept id), ``class_size`` and ``kept`` per document."""
    return _mark_duplicates(docs, rule).selectExpr(
        "identity.doc_id", "keep_id AS class_id", "group_size AS class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDedupRule = NearDedupRule()
) -> DataFrame:
    """Keep one document per duplicate class, with all of its columns unchanged."""
    return filter_kept_documents(docs, _mark_duplicates(docs, rule))


def _mark_duplicates(docs: DataFrame, rule: NearDedupRule) -> DataFrame:
    corpus = docs.select(document_key(), sanitized_text())
    sketches = materialize_with_row_ids(
        map_batches(corpus, partial(_compute_sketches, rule), _SKETCH_SCHEMA)
    )
    first_row = F.min(
        F.struct(F.col("row").alias("node"), "identity", "buckets")
    ).alias("first")
    nodes = materialize(
        sketches.groupBy("shape").agg(first_row).select("shape", "first.*")
    )

    all_memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = all_memberships.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    memberships = materialize(
        lookup_join(
            all_memberships, buckets.filter("n > 1").drop("n"), "bucket", "inner"
        )
    )

    candidate_nodes = nodes.select("node", "identity").join(
        memberships.select("node").distinct(), "node"
    )
    texts = join_texts(corpus, candidate_nodes, "identity").dropDuplicates(["identity"])
    load_expr = f"1 + octet_length(text) DIV {_BYTES_PER_LOAD} AS load"
    texts = materialize(texts.selectExpr("node", "text", load_expr))

    components = _CandidateVerifier(texts, rule).components(memberships)
    roots = components.selectExpr("component AS node", "component").distinct()
    labels = nodes.join(components.union(roots), "node").select("shape", "component")
    labelled_docs = lookup_join(sketches.drop("buckets"), labels, "shape").selectExpr(
        "identity",
        "row",
        "(component, IF(component IS NULL, shape, NULL) AS shape) AS class",
    )
    return select_representatives(materialize(labelled_docs), ["class"])


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidate pairs within LSH buckets. A *membership* is a (node, bucket) row.

    Attributes:
        texts: ``node``, ``text`` and ``load`` for every node that shares a bucket.
    """

    texts: DataFrame
    rule: NearDedupRule

    def components(self, memberships: DataFrame) -> DataFrame:
        components = connected_components(self._links_to_pivots(memberships))
        loads = self.texts.select("node", "load")
        memberships = _get_unresolved_memberships(
            memberships.join(loads, "node"), components
        )

        is_oversized = F.col("apart") > self.rule.block_texts
        if not memberships.filter(is_oversized).isEmpty():
            candidates = self._possible_partners(memberships.filter(is_oversized))
            components = connected_components(
                components.union(self._links_to_pivots(candidates))
            )
            memberships = _get_unresolved_memberships(
                candidates.union(
                    memberships.filter(~is_oversized).select(candidates.columns)
                ),
                components,
            )
        if memberships.isEmpty():
            return components

        # Buckets with the same pivot mostly contain the same nodes, so compare them as one group.
        pivot_groups = memberships.groupBy("pivot", "node", "component", "load").agg(
            F.bool_or(F.col("component") != F.col("majority")).alias("asks")
        )
        edges = self._links(pivot_groups.withColumn("answers", F.lit(True)))
        return connected_components(components.union(edges).repartition("node"))

    def _links_to_pivots(self, memberships: DataFrame) -> DataFrame:
        """Verify each node against the pivot with which it shares the most buckets."""
        bucket_counts = (
            memberships.filter("node != pivot").groupBy("node", "pivot").count()
        )
        best_pivots = bucket_counts.groupBy("node").agg(
            F.expr("max_by(pivot, (count, -pivot)) AS pivot")
        )
        roles_expr = (
            "stack(2, pivot, true, false, node, false, true) AS (node, asks, answers)"
        )
        pivot_groups = (
            best_pivots.selectExpr("pivot", roles_expr)
            .distinct()
            .withColumn("component", F.col("node"))
        )
        return self._links(pivot_groups.join(self.texts.select("node", "load"), "node"))

    def _links(self, pivot_groups: DataFrame) -> DataFrame:
        """Compare each query node (``asks``) with each target node (``answers``), per pivot."""
        pivot_groups = materialize(pivot_groups)
        # A small query side is cheap to replicate, so spread its targets over more, smaller cells.
        max_load = self.rule.block_texts
        query_load = "sum(IF(asks, load, 0))"
        column_load = f"least(greatest(2 * {query_load}, {max_load} / 4), {max_load})"
        grid_sizes = pivot_groups.groupBy("pivot").agg(
            F.expr(f"ceil({query_load} / {max_load}) AS rows"),
            F.expr(f"ceil(sum(IF(answers, load, 0)) / {column_load}) AS columns"),
        )
        # Replicate each query across its grid row and each target across its grid column.
        query_cell = "(pmod(xxhash64(node), rows) AS row, at AS column, true AS asking)"
        target_cell = (
            "(at AS row, pmod(xxhash64(node), columns) AS column, false AS asking)"
        )
        cells_expr = f"""inline(concat(
            IF(asks, transform(sequence(0, columns - 1), at -> {query_cell}), array()),
            IF(answers, transform(sequence(0, rows - 1), at -> {target_cell}), array())))"""
        joined = join_texts(
            self.texts.drop("load"),
            lookup_join(pivot_groups, grid_sizes, "pivot"),
            "node",
        )
        entries = joined.selectExpr("pivot", "component", "text", cells_expr)
        entry = F.struct("asking", "component", "text")
        cell_keys = ["pivot", "row", "column"]
        cells = (
            entries.repartition(*cell_keys)
            .groupBy(*cell_keys)
            .agg(F.collect_list(entry).alias("cell"))
        )
        return map_batches(
            cells.select("cell"), partial(_find_cell_edges, self.rule), EDGE_SCHEMA
        )

    def _possible_partners(self, memberships: DataFrame) -> DataFrame:
        """Prune memberships that cannot match within their bucket, and assign new pivots.

        If a fraction s of a node's mass is on shingles shared with another component, its *slack*
        is 1/s - 1. The similarity of two nodes is at most 1 / (1 + the sum of their slacks). A
        partner's mass on each of those shingles is at most that shingle's maximum over all nodes,
        which gives a lower bound on the partner's slack.
        """
        texts = join_texts(
            self.texts, memberships.select("node", "component").distinct(), "node"
        )
        schema = "node long, component long, shingle long, mass double"
        node_shingles = map_batches(
            materialize(texts), partial(_explode_shingles, self.rule), schema
        )
        shingle_stats = node_shingles.groupBy("shingle").agg(
            F.expr("min(component) < max(component) AS several"),
            F.max("mass").alias("most"),
        )
        shared_shingles = materialize(shingle_stats.filter("several").drop("several"))
        shared_by_node = lookup_join(
            node_shingles, shared_shingles, "shingle", "inner"
        ).groupBy("node")
        slacks = shared_by_node.agg(
            F.expr("1 / sum(mass) - 1 AS slack"),
            F.expr("1 / sum(most) - 1 AS partner_slack"),
        )

        max_slack = 1 / self.rule.threshold - 1 + _TOLERANCE
        slacks = slacks.filter(
            F.expr("slack + greatest(partner_slack, 0)") <= max_slack
        )
        memberships = materialize(memberships.join(slacks, "node"))
        pivots = memberships.groupBy("bucket").agg(
            F.min(F.struct("slack", "node")).alias("best")
        )
        candidates = lookup_join(memberships, pivots, "bucket").filter(
            F.expr("slack + best.slack") <= max_slack
        )
        return materialize(
            candidates.selectExpr("bucket", "node", "load", "best.node AS pivot")
        )


def _get_unresolved_memberships(
    memberships: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the memberships of buckets that span multiple components.

    Each row includes the node's ``component`` and the bucket's ``pivot``, ``majority`` (the
    component with the highest load) and ``apart`` (the total load outside that component).
    """
    memberships = memberships.select("bucket", "node", "load").join(
        components, "node", "left"
    )
    memberships = materialize(
        memberships.withColumn("component", F.coalesce("component", "node"))
    )
    component_loads = memberships.groupBy("bucket", "component").agg(
        F.sum("load").alias("load"), F.min("node").alias("node")
    )
    buckets = component_loads.groupBy("bucket").agg(
        F.min("node").alias("pivot"),
        F.expr("max_by(component, (load, component)) AS majority"),
        F.expr("sum(load) - max(load) AS apart"),
    )
    return materialize(
        lookup_join(memberships, buckets.filter("apart > 0"), "bucket", "inner")
    )


def _compute_sketches(
    rule: NearDedupRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        profiles = ShingleProfiles.of(batch["text"], rule.shingle_words)
        band_keys = compute_band_keys(
            profiles.signatures(rule.bands * rule.band_rows), rule.bands
        )
        buckets = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * rule.bands, band_keys.ravel()
        )
        yield pa.record_batch(
            {
                "identity": batch["identity"],
                "shape": profiles.digests(),
                "buckets": buckets,
            }
        )


def _explode_shingles(
    rule: NearDedupRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        profiles = ShingleProfiles.of(batch["text"], rule.shingle_words)
        node_rows = batch.select(["node", "component"]).take(profiles.owners())
        shingles = profiles.shingles.view(np.int64)
        masses = profiles.masses
        yield pa.record_batch(
            [*node_rows.columns, shingles, masses],
            [*node_rows.schema.names, "shingle", "mass"],
        )


def _find_cell_edges(
    rule: NearDedupRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            edge
            for cell in batch["cell"]
            for edge in _find_spanning_edges(rule, cell.values)
        ]
        nodes, components = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"node": nodes, "component": components})


def _find_spanning_edges(
    rule: NearDedupRule, cell: pa.StructArray
) -> Iterator[tuple[int, int]]:
    """Yield verified edges that form a spanning forest over the cell's components."""
    cell = cell.sort("descending", by="asking")
    num_queries = cell.field("asking").true_count
    profiles = ShingleProfiles.of(cell.field("text"), rule.shingle_words)
    if num_queries == 1:
        is_candidate = np.ones((1, len(cell) - 1), bool)
    else:
        upper_bounds = compute_similarity_bounds(
            profiles.between(0, num_queries), profiles.between(num_queries, len(cell))
        )
        is_candidate = upper_bounds >= rule.threshold - _TOLERANCE

    labels = cell.field("component").to_numpy().copy()
    for query in range(num_queries):
        targets = num_queries + np.flatnonzero(
            is_candidate[query] & (labels[num_queries:] != labels[query])
        )
        for target in targets.tolist():
            low, high = sorted(labels[[query, target]].tolist())
            if (
                low != high
                and profiles.similarity(query, target) >= rule.threshold - _TOLERANCE
            ):
                labels[labels == high] = low
                yield high, low
