"""Approximate nearest neighbour search by cosine similarity, using an inverted-file (IVF) index calibrated for recall."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    min_by,
    pmod,
    struct,
    transform,
    xxhash64,
)

from starcast.functions.ratings import score_desc_order, round_score
from starcast.functions.sparse import entries
from starcast.functions.vectors import as_vectors, unit
from starcast.operators.linalg import accumulate
from starcast.operators.ordering import top_k_per_group
from starcast.operators.search import (
    MATCH_SCHEMA,
    best_matches,
    largest,
    match_in_probed_cells,
    score_blocks,
)
from starcast.sources.scratch import materialize, materialize_with_metrics
from starcast.sources.tables import small_table

SMALLEST_CELL = 256
TRAINING_PASSES = 3
# Cell assignment hashes feature indices modulo this length, so the most frequent features should have the lowest indices.
FOLDED_LENGTH = 64
CALIBRATION_QUERIES = 256


def _hash_to_dense_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows, indices, values = entries(vectors)
    matrix = np.zeros((len(vectors), FOLDED_LENGTH))
    np.add.at(matrix, (rows, indices % FOLDED_LENGTH), values)
    return matrix


def _nearest_cells(
    points: np.ndarray, centroids: np.ndarray, num_probes: int
) -> np.ndarray:
    blocks = [
        largest(scores, num_probes) for _, scores in score_blocks(points, centroids)
    ]
    return np.concatenate(
        [np.empty((0, num_probes), np.int32), *blocks], dtype=np.int32
    )


def _fit_centroids(points_df: DataFrame, num_cells: int) -> np.ndarray:
    """Fit unit-length cell centroids with spherical k-means, initialised from randomly chosen points."""

    def normalise(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
        )

    def add_to_cell_sums(total: np.ndarray, batch: pa.RecordBatch) -> None:
        points = _hash_to_dense_matrix(batch["vector"])
        np.add.at(total, _nearest_cells(points, centroids, 1)[:, 0], points)

    seeds_df = points_df.groupBy(pmod(F.hash("id"), num_cells).alias("cell")).agg(
        min_by("vector", xxhash64("id"))
    )
    centroids = normalise(_hash_to_dense_matrix(seeds_df.toArrow().sort_by("cell")[1]))
    for _ in range(TRAINING_PASSES if num_cells > 1 else 0):
        centroids = normalise(
            centroids
            + accumulate(points_df.select("vector"), centroids.shape, add_to_cell_sums)
        )
    return centroids


def _probes_for_recall(
    points_df: DataFrame,
    targets_df: DataFrame,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate how many cells a query must probe to reach ``recall``, using an exact search on sampled queries."""
    queries = (
        points_df.orderBy(xxhash64("id", lit(1))).limit(CALIBRATION_QUERIES).toArrow()
    )

    def run_exact_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from best_matches(queries, pa.table(batch), k + 1).to_batches()

    matches_df = targets_df.mapInArrow(run_exact_search, MATCH_SCHEMA).filter(
        "id != target_id"
    )
    ground_truth_df = top_k_per_group(
        matches_df, ["id"], score_desc_order("score", "target_id"), k
    )
    true_cells_df = (
        broadcast(ground_truth_df)
        .join(targets_df.selectExpr("id AS target_id", "cell"), "target_id")
        .select("id", "cell")
    )
    cell_scores = dict(
        zip(
            queries["id"].to_pylist(),
            _hash_to_dense_matrix(queries["vector"]) @ centroids.T,
        )
    )
    required_probes = [
        np.sum(cell_scores[query_id] > cell_scores[query_id][cell]) + 1
        for query_id, cell in true_cells_df.collect()
    ]
    return int(np.quantile(required_probes or [1], recall, method="higher"))


def find_cosine_neighbours(
    rows: DataFrame, k: int = 10, recall: float = 0.93
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each non-zero sparse ``id, vector`` row, excluding itself.

    Each vector is indexed under its nearest centroid, and each query probes its closest cells. The number of probes
    is calibrated on the data to reach ``recall``. Returns ``id, rank, neighbour_id, similarity``. Similarities are exact.
    """
    normalised_df = rows.withColumn(
        "vector", col("vector").withField("values", unit("vector.values"))
    )
    points_df, metrics = materialize_with_metrics(normalised_df, n=count("*"))
    if not metrics["n"]:
        return small_table(
            rows.sparkSession,
            [],
            "id bigint, rank int, neighbour_id bigint, similarity double",
        )
    num_cells = min(
        math.ceil(metrics["n"] / SMALLEST_CELL), 4 * math.isqrt(metrics["n"])
    )
    centroids = _fit_centroids(points_df, num_cells)

    def assign_cells(vectors_df: DataFrame, num_probes: int) -> DataFrame:
        @arrow_udf("array<int>")
        def find_nearest_cells(batch: pa.Array) -> pa.Array:
            return as_vectors(
                _nearest_cells(_hash_to_dense_matrix(batch), centroids, num_probes)
            )

        return materialize(
            vectors_df.select(
                "id", "vector", find_nearest_cells("vector").alias("cells")
            )
        )

    # Ties are broken by the smaller id, so only the first k + 1 duplicates of a vector can appear as neighbours.
    rounded_values = transform("vector.values", lambda value: round_score(value))
    directions_df = points_df.withColumn(
        "direction", struct("vector.indices", rounded_values)
    )
    targets_df = assign_cells(
        top_k_per_group(directions_df, ["direction"], ["id"], k + 1), 1
    )
    targets_df = targets_df.selectExpr("cells[0] AS cell", "id", "vector")
    num_probes = (
        _probes_for_recall(points_df, targets_df, centroids, k, recall)
        if num_cells > 1
        else 1
    )
    matches_df = match_in_probed_cells(
        assign_cells(points_df, num_probes), targets_df, k + 1
    ).filter("id != target_id")
    neighbours_df = top_k_per_group(
        matches_df, ["id"], score_desc_order("score", "target_id"), k
    )
    return neighbours_df.selectExpr(
        "id", "rank", "target_id AS neighbour_id", "score AS similarity"
    )
