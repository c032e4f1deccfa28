"""Results must not change when tasks fail after processing their rows and are retried with a different row order."""

from starcast.llm.mixing import mix_sources
from starcast.llm.repeated_passages import remove_repeated_passages
from starcast.llm.simhash import drop_near_duplicates
from starcast.llm.token_files import write_token_files
from starcast.llm.tokenizer import read_tokenizer
from tests.llm.support import DOCS_SCHEMA, random_text, table
from tests.support import with_task_retries, rows_of

ROWS = [
    (doc_id, random_text(doc_id % 70, 20), "ab"[doc_id % 2]) for doc_id in range(200)
]


def stable_and_flaky_docs(spark):
    docs = table(spark, ROWS, f"{DOCS_SCHEMA}, source string", partitions=2)
    return docs, with_task_retries(docs)


def test_deduplication(spark):
    _, flaky_df = stable_and_flaky_docs(spark)
    assert sorted(map(tuple, drop_near_duplicates(flaky_df).collect())) == ROWS[:70]


def test_repeated_passages(spark):
    _, flaky_df = stable_and_flaky_docs(spark)
    result_df = remove_repeated_passages(flaky_df, min_words=20, sentences=True).select(
        "doc_id", "text"
    )
    assert dict(result_df.collect()) == {
        doc_id: text if doc_id < 70 else "" for doc_id, text, _ in ROWS
    }


def test_mixing(spark):
    weights = table(spark, [("a", 3.0), ("b", 1.0)], "source string, weight double")
    stable_df, flaky_df = (
        mix_sources(docs, weights, shard_words=1500)[0]
        for docs in stable_and_flaky_docs(spark)
    )
    assert rows_of(flaky_df) == rows_of(stable_df)


def test_token_files(spark, tmp_path):
    stable_df, flaky_df = (
        write_token_files(docs, str(tmp_path / str(i)), read_tokenizer(), 2)
        .documents()
        .drop("shard", "offset")
        for i, docs in enumerate(stable_and_flaky_docs(spark))
    )
    assert rows_of(flaky_df) == rows_of(stable_df)
