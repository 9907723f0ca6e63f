"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.columns import named
from tallyhouse.operators.joins import join_lookup
from tallyhouse.storage.scratch import materialize

# Approximate maximum number of edges that a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def connected_components(
    input_edges: DataFrame, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return `(node, component)` for each node with an edge `(a, b)` to another. A component's ID is one of its nodes.

    Each iteration maps every node to the lowest-hash node reachable within any single chunk of edges, then
    relabels the edges with these representatives. The graph shrinks by at least a constant factor each time,
    so even a long chain takes only a logarithmic number of iterations. Adjacency lists are never collected.
    """
    mappings = []
    edges = _deduplicate_edges(input_edges)
    while num_chunks := math.ceil(edges.count() / chunk_links):
        representatives = _find_min_reachable_nodes(
            edges.coalesce(num_chunks), chunk_links, seed=len(mappings)
        )
        mappings.append(representatives)
        if num_chunks == 1:
            break
        relabeled = join_lookup(edges, representatives.toDF("a", "new_a"), "a", "inner")
        relabeled = join_lookup(
            relabeled, representatives.toDF("b", "new_b"), "b", "inner"
        )
        edges = _deduplicate_edges(relabeled.selectExpr("new_a AS a", "new_b AS b"))

    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    while mappings:
        merged = join_lookup(
            mappings.pop(), components.toDF("component", "merged"), "component"
        )
        components = materialize(
            merged.selectExpr("node", "coalesce(merged, component) AS component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_reachable_nodes(
    edges: DataFrame, chunk_links: int, seed: int
) -> DataFrame:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def find_chunk_roots(chunk: pa.Table) -> pa.RecordBatch:
        hashes = np.concatenate([chunk["hash_a"], chunk["hash_b"]])
        _, first_indices, endpoints = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([chunk["a"], chunk["b"]])[first_indices]
        endpoints = endpoints.reshape(2, -1)
        parents = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
            endpoints = parents[endpoints]
        return pa.record_batch({"node": nodes, "reached": nodes[parents]})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_links:
                yield find_chunk_roots(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield find_chunk_roots(pa.Table.from_batches(buffer))

    # For a fixed seed, xxhash64 is collision-free on 64-bit integers.
    hashed = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
    )
    chunk_roots = hashed.mapInArrow(process_partition, "node long, reached long")
    return materialize(
        chunk_roots.groupBy("node").agg(
            *named(component=f"min_by(reached, xxhash64({seed}, reached))")
        )
    )
