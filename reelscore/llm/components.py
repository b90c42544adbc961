"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each task first contracts the edges in its own partition, which eliminates most iterations.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.tables import settle
from reelscore.operators.lookup import lookup
from reelscore.sources.scratch import release

EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "node long, other long"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `node, component` rows for a graph of undirected `node, other` edges.

    A component is identified by its smallest node, which has no row in the output. No task holds
    much more than `edges_per_task` edges, even when node degrees are skewed.
    """
    edges = settle(_canonicalize_edges(edges))
    while True:
        n_tasks = ceil(edges.count() / edges_per_task)
        if n_tasks <= 1:
            stars = edges.coalesce(1).mapInArrow(_contract_edges, EDGE_SCHEMA)
            edges = _replace(edges, stars)
            break
        # Nodes have few smaller neighbours, so partitioning by the larger node co-locates chains.
        partitioned = edges.repartitionByRange(n_tasks, "node", "other")
        edges = _replace(edges, partitioned.mapInArrow(_contract_edges, EDGE_SCHEMA))
        edges = _small_star(_large_star(edges))
        if _is_star_forest(edges):
            break
    return edges.withColumnRenamed("other", "component")


def find_local_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of a 2 x N edge array and the smallest node reachable from each."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    return nodes, nodes[root]


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger node to its smaller, and deduplicate."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter("node != other").select(*endpoints).distinct()


def _replace(
    old_df: DataFrame, new_df: DataFrame, *intermediates: DataFrame
) -> DataFrame:
    new_df = settle(new_df)
    release(old_df, *intermediates)
    return new_df


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return settle(edges.groupBy("node").agg(F.min("other").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges)
    rewired = lookup(edges, min_neighbours.withColumnRenamed("node", "other"), "other")
    rewired = rewired.select("node", F.coalesce("lowest", "other").alias("other"))
    return _replace(edges, rewired.distinct(), min_neighbours)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    rewired = lookup(edges, min_neighbours, "node").select(
        F.col("other").alias("node"), "lowest"
    )
    star_edges = rewired.unionByName(min_neighbours).withColumnRenamed(
        "lowest", "other"
    )
    return _replace(edges, _canonicalize_edges(star_edges), min_neighbours)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is a leaf (one edge, to a smaller node) or a root (none smaller)."""
    endpoints = edges.select(
        F.posexplode(F.array("other", "node")).alias("is_upper", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_upper").alias("n_down"), F.count("*").alias("n")
    )
    return degrees.filter("n_down > 0 AND n > 1").isEmpty()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each node to the minimum of its local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.concat_batches(batches)
    nodes, roots = find_local_components(np.stack([edges["node"], edges["other"]]))
    is_leaf = nodes != roots
    yield pa.record_batch([nodes[is_leaf], roots[is_leaf]], names=["node", "other"])
