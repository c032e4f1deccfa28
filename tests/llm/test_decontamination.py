import re
from collections import Counter

import duckdb
import pytest

from starcast.llm.decontamination import (
    WORD_PATTERN,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from starcast.llm.jobs import contamination_report
from starcast.llm.jobs_sql import CONTAMINATION_REPORT
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    lower_ascii,
    random_text,
    records,
    table,
)
from tests.support import assert_same_rows, get_physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"

# Synthetic benchmark. A word in the last item has a hash collision with a different word in TEXTS.
QUESTION = random_text("question", 25)
BENCHMARK = [
    (2, QUESTION),
    (10, f"{random_text('intro', 5)} {QUESTION}"),
    (10, QUESTION),
    (3, "Two Words"),
    (4, "漢字"),
    (None, "nameless item here"),
    (5, None),
    (6, "..."),
    (7, "prefixes0suffixes follow"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    QUESTION,
    f"😀 {random_text(1, 30)}, {QUESTION.replace(' ', ' -- ').replace('a', 'A')}! {random_text(2, 9)} two,words",
    " ".join(QUESTION.split()[:9]),
    " ".join(QUESTION.split()[9:]),
    "ends in two",
    "words begin this",
    "a nameless item here",
    "prefixes1suffixes follow",
    f"{random_text(3, 200_000)} {QUESTION}",
]
ROWS = [*enumerate(TEXTS), (None, QUESTION), (8, QUESTION)]


def reference_hits(text):
    words = re.findall(WORD_PATTERN, lower_ascii(text))
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK:
        item_words = re.findall(WORD_PATTERN, lower_ascii(item_text))
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(len(words) if item_words else 0):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(map(str, item_ids - {None}))),
        tuple(words[i] for i in sorted(hit_positions)),
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 2000], ids=["one broadcast", "several"]
)
def test_hits_items_and_spans_match_brute_force(spark, broadcast_bytes):
    actual = records(
        find_contamination(
            table(spark, ROWS),
            table(spark, BENCHMARK, ITEMS_SCHEMA),
            10,
            broadcast_bytes,
        )
    )

    def summarize(row):
        span_text = " ".join(
            row["text"][span["start"] : span["end"]] for span in row["spans"]
        )
        words = tuple(re.findall(WORD_PATTERN, lower_ascii(span_text)))
        return row["doc_id"], row["n_words"], row["n_hit"], tuple(row["items"]), words

    assert Counter(map(summarize, actual)) == Counter(
        (doc_id, *reference_hits(text)) for doc_id, text in ROWS
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = spark.createDataFrame(
        [(1, "ends in two"), (2, "words begin this")], DOCS_SCHEMA
    ).coalesce(1)
    assert (
        drop_contaminated(docs_df, table(spark, BENCHMARK, ITEMS_SCHEMA)).count() == 2
    )


def test_removal_preserves_clean_text_and_conflicting_columns_without_shuffle(spark):
    rows = [
        (1, f"É, {QUESTION}. End", "mine", 7),
        (2, "clean", "mine", 8),
        (3, None, None, None),
        (4, QUESTION, "", 9),
    ]
    docs_df = table(spark, rows, f"{DOCS_SCHEMA}, spans string, row int")
    benchmark_df = table(spark, BENCHMARK, ITEMS_SCHEMA)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert sorted(map(tuple, clean_df.collect())) == rows[
        1:3
    ] and "Exchange" not in get_physical_plan(clean_df)
    expected = [(1, "É, . End", "mine", 7), *rows[1:3], (4, "", "", 9)]
    assert (
        sorted(map(tuple, remove_contaminated_spans(docs_df, benchmark_df).collect()))
        == expected
    )
    assert find_contamination(docs_df, benchmark_df).columns[2:] == [
        "row",
        "n_words",
        "n_hit",
        "items",
        "spans",
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, BENCHMARK, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert drop_contaminated(
        table(spark, ROWS), table(spark, [], ITEMS_SCHEMA)
    ).count() == len(ROWS)


def test_report_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(CONTAMINATION_REPORT).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(contamination_report(spark, data_dir), expected)
