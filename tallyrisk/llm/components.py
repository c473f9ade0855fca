"""Connected components of a graph with 64-bit node IDs, using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases the edge count,
and the number of iterations is logarithmic in component size, even for a long chain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.operators.skew import join_lookup
from tallyrisk.runtime import materialize_to_parquet

EDGE_SCHEMA = "node long, parent long"


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` table to ``root``, the smallest node in its component.

    Root nodes have no output row. Neighbours are only aggregated to their minimum, and the joins salt hot keys,
    so the edges of a high-degree node need not fit in a single task.
    """
    edges = _contract_edges(edges.toDF("node", "parent"))
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(materialize_to_parquet(_large_star(edges))))
    return edges.toDF("node", "root")


class UnionFind:
    """Disjoint sets over the nodes of one batch. Nodes are referenced by their index in ``nodes``."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._ranks = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets for each pair of node indices."""
        left = self._ranks[left]
        right = self._ranks[right]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to the smallest node in its set."""
        parents = self._nodes[self._roots]
        is_child = parents != self._nodes
        return pa.record_batch(
            {"node": self._nodes[is_child], "parent": parents[is_child]}
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each batch's edges into stars to reduce the number of iterations, and truncate the lineage."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            union_find = UnionFind(
                np.concatenate([batch["node"].to_numpy(), batch["parent"].to_numpy()])
            )
            union_find.unite(np.arange(len(batch)), np.arange(len(batch)) + len(batch))
            yield union_find.links()

    return materialize_to_parquet(edges.mapInArrow(contract, EDGE_SCHEMA).distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [("node", "parent"), ("parent", "node")]
    pairs = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in directions
    )
    return edges.select(F.inline(F.array(*pairs)))


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter("least < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return join_lookup(edges, min_parents, "parent", "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(
        edges, edges.groupBy("node").agg(F.min("parent").alias("least")), "node"
    )
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("least").alias("parent"))
