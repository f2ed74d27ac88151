"""Distributed union-find: each task reduces its edges to spanning forests, which are then merged."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerlens.llm.arrays import coalesce_batches
from offerlens.primitives.components import connected_components

LINKS_PER_FOREST = 1 << 18
LINK_BYTES = 16


def find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the endpoints of every edge and return each node's root, the smallest node in its set."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
    return parent


def unite(links: DataFrame, links_per_forest: int = LINKS_PER_FOREST) -> DataFrame:
    """Compute connected components from an edge list with columns ``node`` and ``other``.

    Returns each ``node`` with its ``component``, the smallest node ID connected to it. These root
    nodes have no row of their own.
    """

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, LINK_BYTES * links_per_forest):
            endpoints = np.concatenate(
                [batch["node"].to_numpy(), batch["other"].to_numpy()]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            roots = nodes[find_roots(len(nodes), *np.split(node_indices, 2))]
            yield pa.record_batch(
                {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
            )

    n_partitions = 1 + links.count() // links_per_forest
    forest_edges = links.repartition(n_partitions).mapInArrow(
        build_forests, "node long, root long"
    )
    return connected_components(forest_edges, "node", "root")
