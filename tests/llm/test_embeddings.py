import math
from collections import Counter

import numpy as np
import pyarrow as pa

from starcast.llm import clumps, embeddings
from starcast.llm.clumps import NO_CLUMP
from starcast.llm.jobs import embedding_duplicates
from tests.llm.support import connected_components, stored, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def reference_groups(matrix):
    adjacency = normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.95
    return [
        (i, adjacency[i].sum() - 1, root, i == root)
        for i, root in enumerate(connected_components(adjacency))
    ]


def collect_groups(spark, matrix, **options):
    groups_df = embeddings.group_by_embedding(
        table(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA), **options
    )
    return sorted(map(tuple, groups_df.collect()))


def test_links_are_counted_once_across_hash_tables_tiles_and_duplicates(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 150)
    monkeypatch.setattr(embeddings, "TILE_ROWS", 120)
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(500, 24))
    cluster = random_vectors[0] + 0.2 * rng.normal(size=(300, 24))
    matrix = np.vstack(
        [
            random_vectors,
            cluster,
            np.repeat(cluster[:2], 100, axis=0),
            3 * random_vectors[5:9],
        ]
    )
    assert collect_groups(spark, matrix, recall=1 - 1e-7) == reference_groups(matrix)


def test_dense_cluster_is_counted_exactly_without_pairwise_comparison(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 50)
    monkeypatch.setattr(embeddings, "TILE_ROWS", 100)
    original_in_tiles = embeddings._in_tiles
    replication_factors = []

    def record_replication(sketches_df, search):
        tiles_df = original_in_tiles(sketches_df, search)
        replication_factors.append(
            tiles_df.count() / sketches_df.count() / search.deals
        )
        return tiles_df

    monkeypatch.setattr(embeddings, "_in_tiles", record_replication)
    rng = np.random.default_rng(5)
    random_vectors = normalize_rows(rng.normal(size=(500, 24)))
    cluster, border_points = (
        random_vectors[0] + noise * rng.normal(size=(n_rows, 24))
        for n_rows, noise in [(2000, 0.015), (40, 0.06)]
    )
    matrix = np.vstack([random_vectors, cluster, border_points, cluster[:30]])
    assert collect_groups(spark, matrix, recall=1 - 1e-7) == reference_groups(matrix)
    assert replication_factors[0] < 2


def test_loose_cluster_is_searched_once_with_bounded_replication(spark, monkeypatch):
    monkeypatch.setattr(clumps, "COSINES_AT_ONCE", 20_000)
    original_clump_tiles = clumps.clump_tiles
    captured_dfs = []
    monkeypatch.setattr(
        clumps,
        "clump_tiles",
        lambda members: captured_dfs.append(members) or original_clump_tiles(members),
    )
    rng = np.random.default_rng(6)
    random_vectors = normalize_rows(rng.normal(size=(500, 64)))
    matrix = np.vstack(
        [random_vectors[1:], random_vectors[0] + 0.03 * rng.normal(size=(3000, 64))]
    )
    assert collect_groups(spark, matrix) == reference_groups(matrix)
    assert captured_dfs[0].count() == 3000 and original_clump_tiles(
        captured_dfs[0]
    ).count() <= 3000 * (clumps.FEWEST_PARTS + 1)


def test_recall_at_similarity_threshold_matches_calibration(spark):
    rng = np.random.default_rng(2)
    anchors = normalize_rows(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = normalize_rows(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    cosines = np.repeat([0.950001, 0.949999], 1000)[:, None]
    groups = collect_groups(
        spark,
        np.vstack([anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]),
        recall=0.95,
    )
    n_links = np.array([row[1] for row in groups])
    assert 0.94 <= n_links[:1000].mean() < 1 and not n_links[1000:2000].any()


def test_collisions_match_brute_force():
    queries, targets = np.random.default_rng(3).integers(256, size=(2, 32, 150))
    targets[:, 0] = queries[:, 0]
    expected = (np.abs(queries[:, :, None] - targets[:, None, :]) <= 90).sum(axis=0)
    assert (
        embeddings.count_collisions(
            queries.astype(np.uint8), targets.astype(np.uint8), 90
        )
        == expected
    ).all()


def test_only_vectors_in_candidate_pairs_are_shortlisted_and_in_one_hash_table():
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(300, 768))
    matrix[290:] = matrix[:10] + 1e-6 * rng.normal(size=(10, 768))
    search = embeddings.CollisionSearch.calibrated(10**6, 0.99, 0.999, seed=1)
    sketches = search.sketches(normalize_rows(matrix))

    def get_candidates(hash_table):
        sketch_prefixes = [
            bytes(row[: embeddings.PROJECTIONS + hash_table * search.cell_bytes])
            for row in sketches
        ]
        tile_key = {
            "deal": hash_table,
            "part": 0,
            "low": 0,
            "high": 0,
            "clump": NO_CLUMP,
        }
        tile_columns = {name: [value] * 300 for name, value in tile_key.items()}
        return search.shortlist(
            pa.table({"node": range(300), "sketch": sketch_prefixes, **tile_columns})
        )["node"].to_pylist()

    assert (
        get_candidates(0) == [*range(10), *range(290, 300)] and get_candidates(1) == []
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e-300, 2e-300]),
        (23, [1e300, 2e300]),
        (24, [1.0, 2.0, 0.0]),
    ]
    rows = [
        (*row, "mine")
        for row in [
            *enumerate(invalid_vectors),
            *valid_rows,
            (20, [-1.0, 0.0]),
            (None, [5.0]),
        ]
    ]
    actual = embeddings.group_by_embedding(
        table(spark, rows, f"{VECTORS_SCHEMA}, n_links string")
    ).collect()
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in [*range(len(invalid_vectors)), 24, 20, None]
    ]
    duplicates = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (23, 3, 20, False),
    ]
    assert Counter(map(tuple, actual)) == Counter(singletons + duplicates)


def test_empty_table(spark):
    assert (
        embeddings.group_by_embedding(table(spark, [], VECTORS_SCHEMA)).collect() == []
    )


def test_job_matches_brute_force(spark, data_dir):
    rows = sorted(stored(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    ids = [row["vec_id"] for row in rows]
    expected = reference_groups(np.array([row["embedding"] for row in rows]))
    actual = sorted(map(tuple, embedding_duplicates(spark, data_dir).collect()))
    assert actual == [
        (ids[i], n_links, ids[root], is_kept) for i, n_links, root, is_kept in expected
    ]
