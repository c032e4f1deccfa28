import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from starcast.llm import hamming
from starcast.llm.jobs import simhash_duplicates
from starcast.llm.simhash import drop_near_duplicates, group_by_simhash
from starcast.operators.skew import SHARD
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    connected_components,
    lower_ascii,
    random_text,
    stored,
    table,
)
from tests.support import get_physical_plan


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_distance(fingerprints, distance=4):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance


def reference_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = connected_components(within_hamming_distance(fingerprints))
    return [
        (doc_id, fingerprint, rows[root][0])
        for (doc_id, _), fingerprint, root in zip(rows, fingerprints, roots)
    ]


def edge_case_corpus():
    original = random_text("original", 300)
    near_duplicates = [
        make_near_duplicate(original, seed, 1 + seed % 4) for seed in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *[original] * 30,
        "Few  WORDS",
        "few\twords",
        random_text("long", 20_000),
    ]
    return [
        *enumerate(texts),
        (None, original),
        (None, "no id"),
        (3, "a shared id"),
        (4, "one"),
        (4, "one"),
    ]


def test_groups_match_brute_force(spark, as_if_large):
    actual = group_by_simhash(table(spark, edge_case_corpus())).collect()
    actual_unsigned = Counter(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    )
    assert actual_unsigned == Counter(reference_groups(edge_case_corpus()))


def test_job_matches_brute_force(spark, data_dir):
    expected = reference_groups(
        [(row["doc_id"], row["text"]) for row in stored(data_dir, "documents")]
    )
    actual = sorted(map(tuple, simhash_duplicates(spark, data_dir).collect()))
    assert actual == [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]


def test_keeps_one_row_per_group_and_preserves_schema(spark, as_if_large):
    docs = table(
        spark,
        [(*row, "mine", 1) for row in edge_case_corpus()],
        f"{DOCS_SCHEMA}, rank string, fingerprint int",
    )
    deduplicated_df = drop_near_duplicates(docs)
    groups = reference_groups(edge_case_corpus())
    roots = set(
        connected_components(
            within_hamming_distance([fingerprint for _, fingerprint, _ in groups])
        )
    )
    assert (
        deduplicated_df.schema == docs.schema
        and get_physical_plan(deduplicated_df).count("Exchange") == 2
    )
    actual = Counter(
        (row.doc_id, reference_fingerprint(row.text))
        for row in deduplicated_df.collect()
    )
    assert actual == {groups[i][:2]: 1 for i in roots}


def test_deduplication_avoids_shuffling_text_when_rows_are_distinct(spark):
    rows = [
        (1, "the quick brown fox jumps"),
        (2, "The quick brown fox jumps"),
        (3, "rain fell on the hills all day"),
    ]
    deduplicated_df = drop_near_duplicates(table(spark, rows))
    assert "Exchange hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert sorted(map(tuple, deduplicated_df.collect())) == [rows[0], rows[2]]


def test_heavily_duplicated_row_is_kept_once(spark):
    rows = [
        (1, "the quick brown fox jumps"),
        (2, "The quick brown fox jumps"),
        (None, "rain fell on the hills"),
    ]
    deduplicated_df = drop_near_duplicates(table(spark, [*rows * 400, (4, None)]))
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        [rows[0], rows[2], (4, None)]
    )


def test_dropped_hot_key_is_salted_when_broadcast_is_unavailable(spark, as_if_large):
    rows = [(1, "the quick brown fox jumps"), (None, "rain fell on the hills")]
    deduplicated_df = drop_near_duplicates(
        table(spark, [*rows, *[(2, "The quick brown fox jumps")] * 400])
    )
    assert SHARD in get_physical_plan(
        deduplicated_df
    ) and "Aggregate" not in get_physical_plan(deduplicated_df)
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(rows)


def test_empty_table(spark):
    assert (
        group_by_simhash(table(spark, [])).collect()
        == drop_near_duplicates(table(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize("distance", [1, 4, 6])
def test_hamming_search_preserves_connected_components_in_dense_cells(
    spark, monkeypatch, distance
):
    for name, value in {
        "CELL_ROWS": 300,
        "TILE_ROWS": 400,
        "PAIRS_AT_ONCE": 2000,
    }.items():
        monkeypatch.setattr(hamming, name, value)
    rng = np.random.default_rng(distance)
    uniform = rng.integers(0, 2**64, 700, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, distance + k % 2, replace=False))
        for k in range(700)
    ]
    dense_cluster = uniform[0] ^ rng.integers(0, 2**24, 700, np.uint64)
    fingerprints = np.unique(
        np.concatenate(
            [uniform, uniform ^ np.array(flip_masks, np.uint64), dense_cluster]
        )
    )

    fingerprints_df = table(
        spark,
        [(value,) for value in fingerprints.view(np.int64).tolist()],
        "fingerprint bigint",
    )
    links = hamming.find_hamming_links(
        fingerprints_df, len(fingerprints), distance
    ).toArrow()
    adjacency = np.zeros((len(fingerprints),) * 2, bool)
    adjacency[
        tuple(
            np.searchsorted(fingerprints, endpoints.to_numpy().view(np.uint64))
            for endpoints in links.columns
        )
    ] = True
    assert connected_components(adjacency | adjacency.T) == connected_components(
        within_hamming_distance(fingerprints, distance)
    )


def test_thresholds_minimize_cost_subject_to_pigeonhole_principle():
    costs = np.random.default_rng(0).exponential(size=(3, 6, 50)).cumsum(axis=1)
    valid_allocations = [
        steps for steps in product(range(6), repeat=3) if sum(steps) == 5
    ]
    for query, thresholds in enumerate(hamming.allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda steps: costs[range(3), steps, query].sum()
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = (
        np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.1)
    ).astype(float)
    groups = hamming.group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(map(sorted, groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]
