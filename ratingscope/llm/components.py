"""Distributed connected components over row keys, without collecting a component in one task."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.arrays import KEY_DTYPE, to_key_column, to_key_array
from ratingscope.llm.workspace import Workspace

EDGES_PER_TASK = 500_000


def connected_components(
    work: Workspace, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` in `edges` (node, root) to `root`, its component's smallest node.

    In each iteration, every task contracts its partition's edges into star graphs. Nodes then jump
    to their root's root and conflicting roots are linked. This converges in a polylogarithmic
    number of iterations (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019).
    """
    schema = "node binary, root binary"
    edges = edges.filter(F.col("node") != F.col("root")).select("node", "root")
    while (num_partitions := math.ceil(edges.count() / links_per_task)) > 1:
        partitioned = edges.repartitionByRange(num_partitions, "root", "node")
        stars = work.store(partitioned.mapInArrow(_to_stars, schema))
        min_roots = work.store(stars.groupBy("node").agg(F.min("root").alias("lowest")))
        hops = work.join(stars, min_roots.toDF("root", "above"), "root", "left").join(
            min_roots, "node"
        )
        hops = work.store(hops)
        has_conflict = F.col("root") != F.col("lowest")
        if hops.filter(has_conflict | F.col("above").isNotNull()).isEmpty():
            return min_roots.toDF("node", "root")
        edges = hops.select(
            F.when(has_conflict, F.col("lowest"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.coalesce("above", "root").alias("root"),
        )
    return work.store(edges.coalesce(1).mapInArrow(_to_stars, schema))


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges (`src`, `dst`)."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        unmerged = parents[src] != parents[dst]
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
    return parents


TILE_SUMMARY_SCHEMA = "node binary, root binary, links long"


def summarise_tile(
    keys: np.ndarray, copies: np.ndarray, adjacency: np.ndarray
) -> pa.RecordBatch:
    """Reduce an adjacency matrix to one row per connected node, to avoid materializing pairs.

    The rows of `adjacency` correspond to the leading `keys` and its columns to the trailing ones,
    with each edge marked once. Each node gets `root`, its component's representative within the
    tile, and `links`, its degree with each neighbour weighted by its number of `copies`.
    """
    src, dst = np.nonzero(adjacency)
    dst += len(keys) - adjacency.shape[1]
    degrees = np.bincount(np.append(src, dst), copies[np.append(dst, src)], len(keys))
    nodes = np.flatnonzero(degrees)
    roots = keys[find_component_roots(len(keys), src, dst)[nodes]]
    columns = [
        to_key_column(keys[nodes]),
        to_key_column(roots),
        degrees[nodes].astype(np.int64),
    ]
    return pa.record_batch(columns, names=["node", "root", "links"])


def _to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack((to_key_array(batch["node"]), to_key_array(batch["root"])))
        for batch in batches
    ]
    endpoints = np.concatenate([np.empty((2, 0), KEY_DTYPE), *edges], axis=1)
    keys, node_indices = np.unique(endpoints, return_inverse=True)
    roots = keys[
        find_component_roots(len(keys), *node_indices.reshape(endpoints.shape))
    ]
    non_root = roots != keys
    yield pa.record_batch(
        {"node": to_key_column(keys[non_root]), "root": to_key_column(roots[non_root])}
    )
