"""Connected components of a graph given as an edge list with 64-bit node ids."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, greatest, least, min_by, xxhash64

from starcast.functions.batches import rebatch
from starcast.operators.skew import is_broadcastable, lookup_join
from starcast.sources.scratch import materialize, materialize_with_metrics, release

# Each iteration adds a join or union to the query plan; truncate the lineage after this many.
MAX_PLAN_DEPTH = 8
LINKS_PER_TASK = 500_000


def min_by_hash(node_col: str) -> Column:
    """Aggregate to the id with the minimum hash. An ordering independent of the ids contracts long chains quickly."""
    return min_by(node_col, xxhash64(node_col))


def find_component_roots(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct node in a (2, n) edge array, and that of the minimum node in its component.

    Both are indices into the flattened array.
    """
    _, node_indices, edges = np.unique(edges, return_index=True, return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(node_indices))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return node_indices, node_indices[parent]


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch(batches, LINKS_PER_TASK):
        nodes = np.concatenate([edges["a"], edges["b"]])
        node_indices, root_indices = find_component_roots(
            np.stack([edges["hash_a"], edges["hash_b"]])
        )
        yield pa.record_batch(
            {"node": nodes[node_indices], "first": nodes[root_indices]}
        )


def spanning_links(edges: DataFrame) -> DataFrame:
    """Reduce ``a, b`` edges to ``node, first`` edges with the same connectivity, one per node in each batch."""
    hashed_edges = edges.selectExpr(
        "a", "b", "xxhash64(a) AS hash_a", "xxhash64(b) AS hash_b"
    )
    return hashed_edges.mapInArrow(_find_local_roots, "node bigint, first bigint")


def _materialize_links(
    df: DataFrame, src_col: str, dst_col: str
) -> tuple[DataFrame, int]:
    edges = df.filter(f"{src_col} != {dst_col}").select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    )
    materialized_df, metrics = materialize_with_metrics(edges.distinct(), n=count("*"))
    return materialized_df, metrics["n"]


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each row's ``node`` with the label of its connected component in ``edges``.

    In each iteration, every task finds the local components of a bounded subset of the edges. Each node is relabeled
    with the minimum-hash root that any task found for it, and nodes with the same label are merged. The graph shrinks
    geometrically, so the iteration count grows with the logarithm of its size rather than with its diameter.
    """
    edges, num_edges = _materialize_links(edges, *edges.columns)
    lineage_dfs = []
    while num_edges:
        local_roots = spanning_links(
            edges.coalesce(math.ceil(num_edges / LINKS_PER_TASK))
        )
        labels = materialize(
            local_roots.groupBy("node").agg(min_by_hash("first").alias("name"))
        )
        relabeled_edges = lookup_join(
            lookup_join(edges, labels.toDF("a", "name_a"), "a"),
            labels.toDF("b", "name_b"),
            "b",
            keys_of=edges,
        )
        previous_edges, (edges, num_edges) = edges, _materialize_links(
            relabeled_edges, "name_a", "name_b"
        )
        release(previous_edges)
        nodes = (
            lookup_join(nodes, labels, "node")
            .withColumn("node", coalesce("name", "node"))
            .drop("name")
        )
        lineage_dfs.append(labels)
        if len(lineage_dfs) >= MAX_PLAN_DEPTH or not is_broadcastable(labels):
            nodes = materialize(nodes)
            release(*lineage_dfs)
            lineage_dfs = [nodes]
    return nodes
