"""Distributed connected components for graphs whose edges do not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.cluster import materialize
from tablewright.llm.tasks import map_batches
from tablewright.operators.skew import lookup_join

EDGE_SCHEMA = "node long, component long"
EDGE_BATCH_SIZE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component`` root (the smallest node), omitting the roots.

    ``edges`` has the same two columns, in either direction, and may contain duplicates. Each task
    contracts its local edges to stars, which never increases the edge count. Pointer jumping then
    redirects each edge to its target's parent, and edges are repartitioned by source node. This
    repeats until only disjoint stars remain. Edges are never grouped by target, so a large
    component does not cause skew. Every iteration is materialized.
    """
    while True:
        edges = materialize(map_batches(edges, _contract_edge_batches, EDGE_SCHEMA))
        endpoints = edges.selectExpr(
            "stack(2, node, 1, 0, component, 0, 1) AS (node, leaves, arrives)"
        )
        role_counts = endpoints.groupBy("node").agg(
            (F.sum("leaves") + F.max("arrives")).alias("roles")
        )
        if not role_counts.filter("roles > 1").count():
            return edges
        parents = edges.groupBy("node").agg(F.min("component").alias("further"))
        joined = lookup_join(
            edges, parents.withColumnRenamed("node", "component"), "component"
        )
        redirected_edges = joined.selectExpr(
            "node", "coalesce(further, component) AS component"
        )
        edges = redirected_edges.repartition("node")


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(
            np.stack([batch["node"].to_numpy(), batch["component"].to_numpy()], axis=1)
        )
        if sum(map(len, buffer)) >= EDGE_BATCH_SIZE:
            yield _contract_to_stars(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(np.concatenate(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges, return_inverse=True)
    endpoints = node_indices.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "component": nodes[roots][is_leaf]})
