import math
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.best_position import ImpactLists
from starcast.llm.jobs import search_documents
from starcast.llm.jobs_sql import SEARCH_DOCUMENTS
from starcast.llm.lexical_search import TERM_PATTERN, Bm25, build_index, search
from starcast.sources.scratch import materialize
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    lower_ascii,
    random_text,
    table,
)
from tests.support import assert_same_rows, with_task_retries

QUERIES_SCHEMA = "item_id string, text string"


def make_impact_lists(posting_lists):
    """Build ``ImpactLists`` from one ``{document: impact}`` mapping per posting list."""
    postings = np.array(
        [posting for impacts in posting_lists for posting in sorted(impacts.items())]
    )
    return ImpactLists(
        np.array(list(map(len, posting_lists))),
        postings[:, 0].astype(np.int32),
        postings[:, 1],
    )


@settings(deadline=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 40), st.integers(0, 4), min_size=1), min_size=1
    ),
    st.integers(1, 6),
)
def test_best_position_top_k_is_exact_with_ties_and_index_reuse(posting_lists, k):
    index = make_impact_lists(posting_lists)
    for list_ids in (
        np.arange(len(posting_lists)),
        np.arange(len(posting_lists))[::-2],
    ):
        totals = sum((Counter(posting_lists[i]) for i in list_ids), Counter())
        top_k = index.top(list_ids, k)
        assert (
            list(zip(top_k.docs, top_k.scores))
            == sorted(totals.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
        )


def test_positions_seen_via_other_lists_allow_early_termination():
    # Each list ranks a different one of the first eight documents highest, followed by the other seven. Reading the
    # eight heads covers them all; a threshold from the last positions read (80) would still exceed their score of 73.
    tails = [dict.fromkeys(range(8 + 100 * i, 108 + 100 * i), 8) for i in range(8)]
    posting_lists = [dict.fromkeys(range(8), 9) | {i: 10} | tails[i] for i in range(8)]
    top_k = make_impact_lists(posting_lists).top(np.arange(8), 3)
    assert (list(top_k.docs), list(top_k.scores), top_k.n_scored) == (
        [0, 1, 2],
        [73] * 3,
        8,
    )


def test_search_continues_while_unseen_document_could_tie():
    assert list(
        make_impact_lists([{1: 2, 0: 1}, {2: 2, 0: 1}]).top(np.arange(2), 1).docs
    ) == [0]


def reference_search(rows, queries, k, k1=20, b=50):
    docs = [
        (doc_id, term_freqs)
        for doc_id, text in rows
        if (term_freqs := Counter(re.findall(TERM_PATTERN, lower_ascii(text))))
    ]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    total_length = sum(term_freqs.total() for _, term_freqs in docs)
    terms_by_query = defaultdict(set)
    for item_id, text in queries:
        terms_by_query[item_id].update(re.findall(TERM_PATTERN, lower_ascii(text)))

    def score(query_terms, term_freqs):
        norm = k1 * (100 - b + b * term_freqs.total() * len(docs) // total_length)
        idfs = {
            term: int(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            for term in query_terms & set(term_freqs)
        }
        return sum(
            idf * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + norm))
            for term, idf in idfs.items()
        )

    for item_id, query_terms in terms_by_query.items():
        hits = [(doc_id, score(query_terms, term_freqs)) for doc_id, term_freqs in docs]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from (
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1) if hit[1] > 0
        )


def test_edge_case_rows_match_brute_force_across_shards_and_blocks(spark, as_if_large):
    texts = [
        f"The {random_text(i % 40, 1 + i % 9)}, {random_text(i % 7, 3).upper()}!"
        for i in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{random_text('long', 30_000)} needle",
        *["the same copy"] * 150,
    ]
    rows = [
        *zip(range(len(texts), 0, -1), texts),
        (None, "the same copy"),
        *[(3, "One, one_ÜNÏ")] * 2,
    ]
    queries = [
        (f"q{i}", f"the {random_text(i, 4)} {random_text(i + 1, 2)} the")
        for i in range(30)
    ]
    queries += [(f"odd {i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    queries += [
        ("split", "needle"),
        ("split", "COPY"),
        *[(None, "same one")] * 2,
        ("long", random_text("long", 9000)),
    ]
    docs_df = table(
        spark,
        [(*row, "mine", 1) for row in rows],
        f"{DOCS_SCHEMA}, term string, shard int",
    )
    index_df = materialize(
        build_index(
            with_task_retries(docs_df.repartition(6, "doc_id")), shard_postings=500
        )
    )
    queries_df = table(
        spark, [(*row, "mine") for row in queries], f"{QUERIES_SCHEMA}, terms string"
    )
    hits_df = search(index_df, queries_df, k=7, queries_per_block=10)
    assert Counter(map(tuple, hits_df.collect())) == Counter(
        reference_search(rows, queries, 7)
    )


def test_stored_index_supports_custom_bm25_params_and_rolls_over_shards(spark):
    rows = [(i, f"all {random_text(i % 3, 200_000)} {'rare ' * i}") for i in range(5)]
    index_df = materialize(
        build_index(table(spark, rows, partitions=1), shard_postings=1000)
    )
    assert index_df.select("shard").distinct().count() == 5
    queries = [("everywhere", "all"), ("some", "rare")]
    actual = search(
        index_df,
        table(spark, queries, QUERIES_SCHEMA),
        k=9,
        scoring=Bm25(k1=1.2, b=0.75),
    ).collect()
    assert sorted(map(tuple, actual)) == list(
        reference_search(rows, queries, 9, k1=12, b=75)
    )


def test_zero_idf_term_returns_no_hits(spark):
    index_df = materialize(build_index(table(spark, [(i, "all") for i in range(600)])))
    assert (
        search(index_df, table(spark, [("q", "all")], QUERIES_SCHEMA), k=5).collect()
        == []
    )


def test_empty_tables(spark):
    empty_index_df, index_df = (
        materialize(build_index(table(spark, rows))) for rows in ([], [(1, "word")])
    )
    assert (
        search(
            empty_index_df, table(spark, [("q", "word")], QUERIES_SCHEMA), k=5
        ).collect()
        == []
    )
    assert search(index_df, table(spark, [], QUERIES_SCHEMA), k=5).collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            search_documents(spark, data_dir),
            connection.sql(SEARCH_DOCUMENTS).to_arrow_table(),
        )
