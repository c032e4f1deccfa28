import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain, combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.bins import best_fit_decreasing, improve_packing
from starcast.llm.jobs import packing_plan
from starcast.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, random_text, stored, table
from tests.llm.test_tokens import TOKENIZER_DEFINITION, reference_token_ids
from tests.support import with_task_retries

LENGTHS_SCHEMA = "length bigint"


def reference_pieces(rows, capacity):
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        ids = [*ids, 0]
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, tuple(ids[start:end])


def count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the number of sequences."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=30), st.booleans())
def test_local_search_preserves_items_and_reaches_local_optimum(lengths, from_best_fit):
    initial_bins = (
        best_fit_decreasing(lengths, 40)
        if from_best_fit
        else [[length] for length in lengths]
    )
    bins = improve_packing(initial_bins, 40)
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        0 < sum(items) <= 40 for items in bins
    )
    assert len(bins) <= len(initial_bins) and sum(
        sum(items) ** 2 for items in bins
    ) >= sum(sum(items) ** 2 for items in initial_bins)
    for bin_a, bin_b in permutations(bins, 2):
        for n_removed, n_added in [(0, 1), (1, 1), (2, 1), (1, 2)]:
            gains = {
                sum(b) - sum(a)
                for a in combinations(bin_a, n_removed)
                for b in combinations(bin_b, n_added)
            }
            assert not any(
                max(sum(bin_a), sum(bin_b)) < sum(bin_a) + gain <= 40 for gain in gains
            )


def test_local_search_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([3, 3, 2, 2, 2, 2], 7)
    assert initial_bins == [[3, 3], [2, 2, 2], [2]]
    assert list(map(sorted, improve_packing(initial_bins, 7))) == [[2, 2, 3]] * 2


def test_small_pools_get_closer_to_lower_bound_than_global_best_fit(spark, as_if_large):
    rng = random.Random(1)
    lengths = [rng.randint(250, 450) for _ in range(3000)] + [333] * 1500
    packed_rows = pack_pieces(
        with_task_retries(table(spark, zip(lengths), LENGTHS_SCHEMA)),
        capacity=1000,
        pool_pieces=200,
    ).collect()
    lower_bound = math.ceil(sum(lengths) / 1000)
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert (
        count_sequences(packed_rows, 1000) - lower_bound
        < (len(best_fit_decreasing(lengths, 1000)) - lower_bound) * 0.7
    )


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        random_text("long", 5000),
        *(random_text(i, i % 30) for i in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(1, "again")] * 3]
    docs_df = table(
        spark,
        [(*row, "mine", "mine") for row in rows],
        f"{DOCS_SCHEMA}, piece string, tokens string",
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, TOKENIZER_DEFINITION, 0, capacity=64),
        capacity=64,
        pool_pieces=50,
    )
    expected = list(reference_pieces(rows, 64))
    assert Counter(
        (*row[:4], tuple(row.tokens)) for row in packed_df.collect()
    ) == Counter(expected)

    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_sequences(packed_df.collect(), 64)
    unpacked_pieces = Counter(
        (
            part.doc_id,
            part.piece,
            tuple(row.tokens[part.offset : part.offset + part.length]),
        )
        for row in sequences
        for part in row.pieces
    )
    assert unpacked_pieces == Counter(
        (doc_id, piece, ids) for doc_id, piece, _, _, ids in expected
    )


def test_preserves_extra_columns_and_overwrites_conflicting_ones(spark):
    pieces_df = table(
        spark,
        [(3, None, "mine"), (1, "b", "mine")],
        f"{LENGTHS_SCHEMA}, key string, offset string",
    )
    packed_df = pack_pieces(pieces_df, capacity=4)
    assert packed_df.columns == ["length", "key", "sequence_id", "offset"]
    assert {row.key: row.offset for row in packed_df.collect()} == {None: 0, "b": 3}


def test_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, zip([None, 0, 4, 5]), LENGTHS_SCHEMA), capacity=4)


def test_empty_table(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_into_pieces(table(spark, []), TOKENIZER_DEFINITION, 0))
        ).collect()
        == []
    )


def test_job_lists_all_pieces_and_packs_near_optimally(spark, data_dir):
    pieces = list(
        reference_pieces(
            [(row["doc_id"], row["text"]) for row in stored(data_dir, "documents")],
            2048,
        )
    )
    plan = packing_plan(spark, data_dir).collect()
    assert sorted(row[:5] for row in plan) == sorted(
        (*row[:4], zlib.crc32(np.array(row[4], "<u4"))) for row in pieces
    )
    assert (
        count_sequences(plan, 2048)
        <= math.ceil(sum(row[3] for row in pieces) / 2048) + 1
    )
