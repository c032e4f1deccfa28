"""Dense clusters (clumps) of vectors around a centroid, whose internal links are computed once, not per LSH round.

Nearly all pairs in a cluster would collide, so collision counting prunes nothing there. Two vectors within half the
threshold angle of the centroid are guaranteed to be linked, so link counts within this core follow from its size.
The remaining pairs are verified in tiles. A poor or missing centroid loses no links: it only leaves more pairs to
the LSH search.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
    zip_with,
)

from starcast.functions.vectors import to_matrix, as_vectors, norm, unit
from starcast.operators.connectivity import find_component_roots
from starcast.operators.skew import lookup_join, default_task_count
from starcast.sources.scratch import materialize

NO_CLUMP = -1
ROUNDING_ALLOWANCE = 1e-9

# Maximum angle between a cluster member and its centroid, as a multiple of the threshold angle.
CLUMP_RADIUS = 1.5
# An oversized bucket gets a centroid only if the mean of its unit vectors has at least this norm.
# Otherwise its vectors are too dispersed to form a cluster.
LEAST_CONCENTRATION = 0.6

# Split a cluster into this many blocks for parallelism, and into more only if they would be too large for a task.
FEWEST_PARTS = 8
SMALLEST_PART, LARGEST_PART = 64, 8192
ENTRIES_PER_PART = 1 << 22
COSINES_AT_ONCE = 1 << 20

LINKS_SCHEMA = "node bigint, n_links bigint, partner bigint"


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Rows must be non-zero."""
    # Scaling by a power of two is exact, and keeps the squares of extreme values finite.
    scaled = np.ldexp(
        matrix.astype(float), -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def normalize_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and :func:`normalize_rows` result."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        yield row_indices, normalize_rows(
            to_matrix(vectors.take(row_indices), dimension)
        )


def _normalize_vector(vector: str) -> Column:
    @arrow_udf("array<double>")
    def normalize(vectors: pa.Array) -> pa.Array:
        row_indices, unit_vectors = zip(*normalize_by_dimension(vectors))
        return pa.concat_arrays(list(map(as_vectors, unit_vectors))).take(
            np.argsort(np.concatenate(row_indices))
        )

    return normalize(vector)


def replicate_to_tiles(rows: DataFrame, is_core: str) -> DataFrame:
    """Hash each row into a block (``part``) and replicate it to every ``low, high`` tile that pairs that block.

    Each group has ``parts`` blocks, plus ``core_parts`` blocks for core rows, which need no comparison with each other.
    """
    part_expr = f"int(if({is_core}, parts + pmod(xxhash64(node), core_parts), pmod(xxhash64(node), parts))) AS part"
    other_expr = (
        f"explode(sequence(0, parts + if({is_core}, 0, core_parts) - 1)) AS other"
    )
    tile_keys = {"low": least("part", "other"), "high": greatest("part", "other")}
    return (
        rows.filter("parts > 0")
        .selectExpr("*", part_expr, other_expr)
        .withColumns(tile_keys)
        .drop("parts", "core_parts", "other")
    )


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's ``low`` and ``high`` blocks, which may be the same block."""
    part_ids = tile["part"].to_numpy()
    return tuple(
        np.flatnonzero(part_ids == tile[side][0].as_py()) for side in ("low", "high")
    )


def verify_candidate_links(
    tile: pa.Table,
    queries: np.ndarray,
    targets: np.ndarray,
    get_pair_mask: Callable[[slice], np.ndarray],
    min_cosine: float,
) -> pa.Table:
    """Verify candidate pairs by cosine similarity and return ``node, n_links, partner`` for each linked vector.

    ``n_links`` counts the vector's links in this tile, and ``partner`` is a node in the same connected component.
    ``get_pair_mask`` maps a slice of the query rows to a boolean mask of the query-target pairs to verify.
    """
    unit_vectors = normalize_rows(to_matrix(tile["vector"], len(tile["vector"][0])))
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile))
    labels = np.arange(len(tile), dtype=np.int32)
    target_matrix = unit_vectors[targets].T
    batch_size = max(1, COSINES_AT_ONCE // max(len(targets), 1))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        linked = (unit_vectors[batch] @ target_matrix >= min_cosine) & get_pair_mask(
            slice(start, start + batch_size)
        )
        weights = linked.astype(float)
        n_links[batch] += weights @ copies[targets]
        n_links[targets] += copies[batch] @ weights
        # Merge one cross-component link per row and column at a time, to avoid building a dense tile's full edge list.
        while (unmerged := linked & (labels[batch, None] != labels[targets])).any():
            rows = np.flatnonzero(unmerged.any(axis=1))
            columns = np.flatnonzero(unmerged.any(axis=0))
            rows, columns = np.append(rows, unmerged.argmax(0)[columns]), np.append(
                unmerged.argmax(1)[rows], columns
            )
            edges = labels[np.stack([batch[rows], targets[columns]])]
            label_map = np.arange(len(tile), dtype=np.int32)
            old_labels, new_labels = edges.ravel()[
                np.stack(find_component_roots(edges))
            ]
            label_map[old_labels] = new_labels
            labels = label_map[labels]
    nodes = tile["node"].to_numpy()
    return pa.table(
        {"node": nodes, "n_links": n_links.astype(np.int64), "partner": nodes[labels]}
    ).filter(n_links > 0)


def compute_cluster_centroids(cluster_vectors: DataFrame) -> DataFrame:
    """Return ``clump, size, centre`` with each cluster's mean ``vector`` direction, omitting dispersed clusters."""
    entries = cluster_vectors.select(
        "clump", posexplode_outer(_normalize_vector("vector"))
    ).groupBy("clump", "pos")
    means = entries.agg(count("*").alias("size"), avg("col").alias("entry")).groupBy(
        "clump", "size"
    )
    centroids = means.agg(
        sort_array(collect_list(struct("pos", "entry")))["entry"].alias("mean")
    )
    return centroids.filter(norm("mean") >= LEAST_CONCENTRATION).select(
        "clump", "size", unit("mean").alias("centre")
    )


def assign_cluster_members(
    candidates: DataFrame, centroids: DataFrame, min_cosine: float
) -> DataFrame:
    """Return ``node, clump, is_core`` for the ``node, vector, clump`` candidates close enough to their centroid.

    Each vector is assigned to the largest qualifying cluster, so a dense region that spans several oversized buckets
    ends up as one cluster.
    """
    threshold_angle = math.acos(min_cosine)
    with_centroids = lookup_join(candidates, centroids, "clump", "inner").withColumn(
        "vector", _normalize_vector("vector")
    )
    cosine = aggregate(
        zip_with("vector", "centre", lambda a, b: a * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    is_core = (cosine >= math.cos(threshold_angle / 2) + ROUNDING_ALLOWANCE).alias(
        "is_core"
    )
    best_cluster = F.max(
        when(
            cosine >= math.cos(CLUMP_RADIUS * threshold_angle),
            struct("size", "clump", is_core),
        )
    )
    return (
        with_centroids.groupBy("node")
        .agg(best_cluster.alias("own"))
        .dropna()
        .select("node", "own.clump", "own.is_core")
    )


def clump_tiles(members: DataFrame) -> DataFrame:
    """Replicate ``node, copies, vector, clump, is_core`` rows to tiles covering all but a cluster's core-core pairs."""

    def build_part_count_expr(rows: str) -> str:
        max_part_size = (
            f"least({LARGEST_PART}, ceil({ENTRIES_PER_PART} / max(size(vector))))"
        )
        return f"int(greatest(ceil({rows} / {max_part_size}), least({FEWEST_PARTS}, ceil({rows} / {SMALLEST_PART}))))"

    count_exprs = (
        f"{build_part_count_expr('count_if(NOT is_core)')} AS parts",
        f"{build_part_count_expr('count_if(is_core)')} AS core_parts",
    )
    part_counts = materialize(members.groupBy("clump").agg(*map(expr, count_exprs)))
    return replicate_to_tiles(lookup_join(members, part_counts, "clump"), "is_core")


def find_intra_cluster_links(members: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``node, n_links, partner`` rows for the links within each cluster."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        queries, targets = split_tile(tile)
        is_off_diagonal = tile["low"][0] != tile["high"][0]
        return verify_candidate_links(
            tile,
            queries,
            targets,
            lambda batch: is_off_diagonal or queries[batch, None] < targets,
            min_cosine,
        )

    tile_keys = ["clump", "low", "high"]
    core_members = members.filter("is_core").drop("vector")
    tiles = (
        clump_tiles(members)
        .repartition(default_task_count(members.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
    )
    core_sizes = core_members.groupBy("clump").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("partner")
    )
    core_links = lookup_join(core_members, core_sizes, "clump").selectExpr(
        "node", "rows - copies AS n_links", "partner"
    )
    return tiles.applyInArrow(verify_tile, LINKS_SCHEMA).unionByName(core_links)
