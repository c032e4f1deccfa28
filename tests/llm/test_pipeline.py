from collections import Counter
from itertools import accumulate, chain

import pyarrow.parquet as pq

import corpus_pipeline
from starcast.sources.scratch import materialize
from tests.llm.support import DOCS_SCHEMA, random_text, table
from tests.support import session_settings

DOCUMENTS_SCHEMA = f"{DOCS_SCHEMA}, source string, score string, shard string, row int"
QUESTION = random_text("question", 20)


def write_inputs(spark, input_dir, documents, labels, benchmark):
    table(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    table(spark, benchmark, "item_id bigint, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_removes_exactly_the_expected_documents(spark, tmp_path):
    # Synthetic data: IDs 100-119 contain an invented toxic word, 200-202 are near-duplicates, and 300 quotes the benchmark.
    texts = {i: random_text(i, 150) for i in range(60)} | {
        60: None,
        61: random_text("long", 30_000),
    }
    texts |= {100 + i: f"grobnak {random_text(100 + i, 60)} grobnak" for i in range(20)}
    texts |= {
        200: texts[1],
        201: texts[61] + " more",
        202: "",
        300: f"{random_text(300, 90)} {QUESTION}",
    }
    rows = [
        (i, text, ("a", "b", None)[i % 3], "mine", "mine", i)
        for i, text in [*texts.items(), (2, texts[2])]
    ]
    labels = [(i, int(i >= 100)) for i in [*range(40), *range(100, 112)]]
    input_dir = write_inputs(spark, tmp_path, rows, labels, [(1, QUESTION)])

    docs_df, ids_by_stage = spark.read.parquet(f"{input_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert set(map(tuple, docs_df.collect())) <= set(rows)
        ids_by_stage[name] = sorted(row.doc_id for row in docs_df.collect())
    assert ids_by_stage["toxicity"] == sorted([*range(62), 2, 200, 201, 202, 300])
    assert ids_by_stage["near_duplicates"] == [*range(62), 300]
    assert ids_by_stage["decontamination"] == list(range(62))
    assert max(Counter(ids_by_stage["mixing"]).values()) == 2

    output_rows = corpus_pipeline.run(spark, input_dir).orderBy("start").collect()
    shards = [
        pq.read_table(file)["doc_id"].to_pylist()
        for file in sorted(docs_df.inputFiles())
    ]
    assert len(shards) > 1 and [row.doc_id for row in output_rows] == list(
        chain.from_iterable(shards)
    )
    assert [row.start for row in output_rows[1:]] == list(
        accumulate(row.n_tokens for row in output_rows[:-1])
    )


def capture_results(monkeypatch, name):
    """Spy on the named pipeline function and return a list that collects its return values."""
    original = getattr(corpus_pipeline, name)
    results = []

    def spy(*args, **kwargs):
        results.append(original(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, name, spy)
    return results


def test_token_files_preserve_shard_order_regardless_of_input_splits(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "MIN_SHARDS", 13)
    mix_results = capture_results(monkeypatch, "mix_sources")
    token_outputs = capture_results(monkeypatch, "write_token_files")
    rows = [
        (i or None, random_text(i, 1 + i % 40), "abc"[i % 3], "mine", "mine", i, "mine")
        for i in range(1000)
    ]
    docs_df = table(spark, rows, f"{DOCUMENTS_SCHEMA}, _metadata string")
    mixed_df = materialize(corpus_pipeline.mix_to_weights(spark, docs_df, ""))
    expected = [
        (row.shard, row.doc_id)
        for row in mix_results[0][0].orderBy("shard", "position").collect()
    ]
    assert (
        mixed_df.columns == docs_df.columns
        and expected[-1][0] == 12
        and None in dict(map(reversed, expected))
    )

    listings = []
    for split_bytes in ("128m", "8k"):
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            listings.append(
                corpus_pipeline.write_tokens(spark, mixed_df, "")
                .orderBy("start")
                .collect()
            )
        assert [
            (row.shard, row.doc_id)
            for row in token_outputs[-1].documents().orderBy("start").collect()
        ] == expected
    assert listings[0] == listings[1]


def test_deduplication_keeps_null_id_only_if_no_duplicate_has_an_id(spark):
    docs_df = table(
        spark,
        [
            (None, random_text(1, 50)),
            (7, random_text(1, 50)),
            *[(None, random_text(2, 50))] * 2,
        ],
    )
    deduplicated_df = corpus_pipeline.remove_near_duplicates(spark, docs_df, "")
    assert Counter(map(tuple, deduplicated_df.collect())) == {
        (7, random_text(1, 50)): 1,
        (None, random_text(2, 50)): 1,
    }


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [], [])).collect()
        == []
    )
