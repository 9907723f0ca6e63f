"""Group near duplicates by finding the connected components of a similarity graph.

Exact duplicates are first collapsed into a single node. Each comparison task emits only a spanning forest of the
edges it finds, so a group of `n` near duplicates produces about `n` rows rather than one per pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_lookup
from tallyhouse.storage.scratch import materialize


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the union-find `roots` after merging each `a[i]` with `b[i]`. A set's root is its smallest index."""
    roots = roots.copy()
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def assign_duplicate_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign a group to each node `(node, first_id, copies, ...)` that has exact duplicates or edges `(a, b)`.

    Adds `group`, a representative node, and `component_id`, the group's smallest `first_id`. Nodes without duplicates
    are dropped to keep the lookup table small for the final join back to the input rows.
    """
    grouped = materialize(
        nodes.join(connected_components(edges), "node", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .select(*nodes.columns, F.coalesce("component", "node").alias("group"))
    )
    component_ids = materialize(
        grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    )
    return materialize(join_lookup(grouped, component_ids, "group"))
