"""Histogram-based gradient-boosted regression trees, grown level-wise (Friedman, 2001; Chen and Guestrin, 2016).

Features are discretized into quantile bins, and rows with identical bins are pre-aggregated. For each tree level,
tasks sum the residuals by node, feature and bin. Only that histogram, whose size is independent of the row count, is
collected to the driver, which selects the splits. Tasks are stateless and therefore safe to retry. The fitted
ensemble is stored as a small table and evaluated as a plain SQL expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile_approx,
)

from starcast.functions.vectors import to_matrix
from starcast.operators.linalg import accumulate
from starcast.sources.scratch import COMPACT_CODEC, materialize, release
from starcast.sources.tables import small_table

NODE_SCHEMA = "tree int, node int, feature string, threshold double, value double"
NO_SPLIT = -1


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting.

    ``leaf_penalty`` is the L2 regularization on leaf values, equivalent to that many extra rows with zero residual.
    Leaf values are then scaled by ``learning_rate``. A split's gain must exceed ``min_gain`` times the target's mean
    square, which noise rarely does. Training stops early after a tree with no splits.
    """

    trees: int = 8
    depth: int = 4
    learning_rate: float = 0.5
    leaf_penalty: float = 50.0
    min_gain: float = 10.0
    bins: int = 32

    def __post_init__(self):
        if not (
            1 <= self.depth <= 10 and 2 <= self.bins <= 255 and self.leaf_penalty > 0
        ):
            raise ValueError(
                "depth must be from 1 to 10, bins from 2 to 255, and the leaf penalty positive"
            )


class Node(NamedTuple):
    """A leaf with a ``value``, or a split. The root is node 1, and the children of ``n`` are ``2n`` and ``2n + 1``."""

    tree: int
    node: int
    feature: str | None
    threshold: float | None
    value: float | None


@dataclass(frozen=True)
class Ensemble:
    """An additive tree ensemble. A row goes right if its feature is non-null and at least the threshold."""

    nodes: Sequence[Node]

    def predict(self) -> Column:
        """Return an expression that sums the tree outputs. Input columns must be named after the features."""
        node_index = {node[:2]: node for node in self.nodes}

        def subtree_sql(tree_id: int, node_id: int) -> str:
            node = node_index[tree_id, node_id]
            if node.feature is None:
                return f"{node.value}D"
            left = subtree_sql(tree_id, 2 * node_id)
            right = subtree_sql(tree_id, 2 * node_id + 1)
            return (
                f"if(`{node.feature}` >= double('{node.threshold}'), {right}, {left})"
            )

        return expr(
            " + ".join(subtree_sql(*key) for key in sorted(node_index) if key[1] == 1)
            or "0D"
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Serialize the ensemble to a DataFrame with one row per node."""
        return small_table(spark, self.nodes, NODE_SCHEMA)

    @classmethod
    def load(cls, nodes_df: DataFrame) -> "Ensemble":
        """Load an ensemble from its node table."""
        return cls(
            sorted(Node(*row) for row in nodes_df.select(*Node._fields).collect())
        )


class _Tree(NamedTuple):
    """A tree over binned features, as arrays indexed by node ID: split feature, right child's first bin, and value."""

    features: np.ndarray
    first_bins: np.ndarray
    values: np.ndarray

    def nodes_of(self, bins: np.ndarray, levels: int) -> np.ndarray:
        nodes = np.ones(len(bins), np.int64)
        rows = np.arange(len(bins))
        for _ in range(levels):
            features = self.features[nodes]
            nodes = np.where(
                features == NO_SPLIT,
                nodes,
                2 * nodes + (bins[rows, features] >= self.first_bins[nodes]),
            )
        return nodes


def _bin_features(
    df: DataFrame, features: Sequence[str], edges: Sequence[np.ndarray], target: str
) -> DataFrame:
    """Aggregate to ``bins, n, total``. ``bins`` has a byte per feature: 0 if null, else the count of edges <= value."""

    @arrow_udf("binary")
    def encode_bins(vectors: pa.Array) -> pa.Array:
        columns = zip(to_matrix(vectors, len(edges)).T, edges)
        bins = np.column_stack(
            [
                np.searchsorted(cuts, values, "right") * ~np.isnan(values)
                for values, cuts in columns
            ]
        )
        packed = pa.py_buffer(bins.astype(np.uint8).tobytes())
        return pa.Array.from_buffers(
            pa.binary(len(edges)), len(bins), [None, packed]
        ).cast(pa.binary())

    vector = array(
        *(coalesce(col(name).cast("double"), lit(np.nan)) for name in features)
    )
    aggs = count("*").alias("n"), F.sum(col(target).cast("double")).alias("total")
    return (
        df.select(encode_bins(vector).alias("bins"), target).groupBy("bins").agg(*aggs)
    )


def _histogram(
    binned_df: DataFrame, trees: Sequence[_Tree], level: int, shape: tuple, depth: int
) -> np.ndarray:
    """Sum row counts and the earlier trees' residuals by node, feature and bin, for one level of the last tree."""
    level_size, (n_features, n_bins), (*prior_trees, tree) = 2**level, shape, trees

    def add_batch(histogram: np.ndarray, batch: pa.RecordBatch) -> None:
        packed = batch["bins"].cast(pa.binary(n_features))
        bins = np.ndarray(
            (len(batch), n_features),
            np.uint8,
            packed.buffers()[1],
            packed.offset * n_features,
        )
        nodes = tree.nodes_of(bins, level) - level_size
        is_active = nodes >= 0
        bins, nodes, counts = (
            bins[is_active],
            nodes[is_active],
            batch["n"].to_numpy()[is_active],
        )
        fitted = sum(
            prior_tree.values[prior_tree.nodes_of(bins, depth)]
            for prior_tree in prior_trees
        )
        for stat_idx, weights in enumerate(
            [counts, batch["total"].to_numpy()[is_active] - counts * fitted]
        ):
            for feature in range(n_features):
                sums = np.bincount(
                    nodes * n_bins + bins[:, feature], weights, level_size * n_bins
                )
                histogram[stat_idx, :, feature] += sums.reshape(level_size, n_bins)

    return accumulate(binned_df, (2, level_size, n_features, n_bins), add_batch)


def _grow_tree(
    binned_df: DataFrame,
    trees: Sequence[_Tree],
    shape: tuple,
    min_gain: float,
    params: BoostingParams,
) -> _Tree:
    """Fit the next tree, with one pass over the binned data per level."""
    size = 2 ** (params.depth + 1)
    tree = _Tree(np.full(size, NO_SPLIT), np.zeros(size, np.int64), np.zeros(size))
    for level in range(params.depth):
        left = _histogram(binned_df, [*trees, tree], level, shape, params.depth).cumsum(
            axis=-1
        )
        parent = left[..., -1:]
        stats = [
            (resid, resid / (counts + params.leaf_penalty))
            for counts, resid in (left, parent - left, parent)
        ]
        left_gain, right_gain, parent_gain = (resid * value for resid, value in stats)
        # Round to float32 so that equivalent splits tie regardless of summation order. Ties go to the first split.
        gains = (left_gain + right_gain - parent_gain)[..., :-1].astype(np.float32)
        left_value, right_value, parent_value = (
            params.learning_rate * value for _, value in stats
        )
        tree.values[2**level : 2 ** (level + 1)] = parent_value[:, 0, 0]
        split_indices = np.flatnonzero(gains.max(axis=(1, 2)) > min_gain)
        for idx in split_indices:
            node, (feature, last_bin) = 2**level + idx, np.unravel_index(
                gains[idx].argmax(), gains[idx].shape
            )
            tree.features[node], tree.first_bins[node] = feature, last_bin + 1
            tree.values[[2 * node, 2 * node + 1]] = [
                side[idx, feature, last_bin] for side in (left_value, right_value)
            ]
        if not len(split_indices):
            break
    return tree


def _tree_to_nodes(
    tree_id: int, tree: _Tree, features: Sequence[str], edges: Sequence[np.ndarray]
) -> list[Node]:
    splits = np.flatnonzero(tree.features != NO_SPLIT).tolist()
    leaves = {1, *(2 * node + side for node in splits for side in (0, 1))} - set(splits)
    nodes = [
        Node(tree_id, node, None, None, float(tree.values[node])) for node in leaves
    ]
    for node, feature in zip(splits, tree.features[splits]):
        nodes.append(
            Node(
                tree_id,
                node,
                features[feature],
                float(edges[feature][tree.first_bins[node] - 1]),
                None,
            )
        )
    return sorted(nodes)


def boost(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    params: BoostingParams = BoostingParams(),
) -> Ensemble:
    """Fit a boosted ensemble to a finite ``target`` on all rows, training each tree on the earlier trees' residuals.

    Features must be finite numbers or null; nulls sort below all other values. ``df`` is scanned twice, so it should
    be materialized. Empty input gives an ensemble that predicts 0.
    """
    probabilities = [k / params.bins for k in range(1, params.bins)]
    quantile_aggs = (
        percentile_approx(col(name).cast("double"), probabilities, 1000)
        for name in features
    )
    *quantiles, mean_square = df.agg(
        *quantile_aggs, avg(col(target).cast("double") ** 2)
    ).first()
    edges = [np.unique([-np.inf, *(cuts or ())]) for cuts in quantiles]
    binned_df = materialize(
        _bin_features(df, features, edges, target), compression=COMPACT_CODEC
    )
    trees = []
    shape = (len(features), params.bins + 1)
    while (
        mean_square
        and len(trees) < params.trees
        and (not trees or trees[-1].features[1] != NO_SPLIT)
    ):
        trees.append(
            _grow_tree(binned_df, trees, shape, params.min_gain * mean_square, params)
        )
    release(binned_df)
    return Ensemble(
        [
            node
            for i, tree in enumerate(trees)
            for node in _tree_to_nodes(i, tree, features, edges)
        ]
    )
