"""Brute-force assertions for approximate algorithms that have no unique expected output."""

import numpy as np
import pandas as pd


def assert_valid_clusters(members, vectors, k):
    """Assert that clusters are numbered sequentially, converged and compact. Both inputs must be indexed by ID."""
    members = members.sort_index()
    assert list(members.index) == list(vectors.index)
    assert list(members.cluster_id.unique()) == list(range(1, k + 1))
    centroids = vectors.groupby(members.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(vectors.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        members.distance, distances[np.arange(len(members)), members.cluster_id - 1]
    )
    assert (members.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (members.distance**2).sum() <= 0.85 * (
        (vectors - vectors.mean()) ** 2
    ).to_numpy().sum()


def assert_nearest_neighbours(actual, vectors, recall, k=10):
    """Assert that cosine similarities are exact and sorted, and that recall@k (counting ties) is at least ``recall``."""
    vectors = pd.DataFrame(vectors)
    unit_vectors = vectors.to_numpy() / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    actual = actual.sort_values(["id", "rank"])
    rows = vectors.index.get_indexer(actual.id)
    columns = vectors.index.get_indexer(actual.neighbour_id)
    assert (
        np.allclose(actual.similarity, similarities[rows, columns])
        and not actual.duplicated(["id", "neighbour_id"]).any()
    )
    assert (actual["rank"] == actual.groupby("id").cumcount() + 1).all() and actual[
        "rank"
    ].max() == k
    assert actual.groupby("id").similarity.diff().max() <= 1e-9
    assert (
        actual.similarity >= np.sort(similarities)[rows, -k] - 1e-9
    ).sum() >= recall * k * len(vectors)
