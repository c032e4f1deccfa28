import os
import zlib
from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcast.llm import tokenizer
from starcast.llm.jobs import export_token_files, token_length_histogram
from starcast.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_report,
)
from starcast.llm.token_files import TokenFileLayout, write_token_files
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    records,
    stored,
    table,
)
from tests.support import get_physical_plan

TOKENIZER_DEFINITION = tokenizer.read_tokenizer()
ENCODER = tokenizer.Encoder(TOKENIZER_DEFINITION)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"  \n\t'.1aZé\x1c\x85\xa0\u2003\u3000漢😀", "'s", "'ll", "the", "<|endoftext|>"]
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "<|endoftext|>",
    random_text("long", 30_000),
    *(random_text(seed, seed % 60) for seed in range(400)),
]


def reference_token_ids(texts, definition=TOKENIZER_DEFINITION):
    hf_tokenizer = Tokenizer.from_str(definition)
    hf_tokenizer.encode_special_tokens = True
    return [
        hf_tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=2), min_size=8).map("".join),
        min_size=15,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(texts):
    assert ENCODER.encode(
        pa.array(["skipped", *texts])[1:]
    ).to_pylist() == reference_token_ids(texts)


def test_characters_within_words_match_reference_tokenizer():
    texts = [f"a {char}s é{char}{char}{char}\n" for char in map(chr, range(0x3100))]
    assert ENCODER.encode(pa.array(texts)).to_pylist() == reference_token_ids(texts)


def test_token_ids_are_correct_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_BYTES", 50_000)
    encoder = tokenizer.Encoder(TOKENIZER_DEFINITION)
    texts = [random_text(seed % 7, 400) for seed in range(12)]
    assert [
        encoder.encode(pa.array([text]))[0].as_py() for text in texts
    ] == reference_token_ids(texts)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = tokenizer.read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    texts = ["It's  a Test.", ""]
    assert tokenizer.Encoder(definition).encode(
        pa.array(texts)
    ).to_pylist() == reference_token_ids(texts, definition)


@pytest.mark.parametrize(
    "encoding, parquet_name",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_and_support_selective_reads(
    spark, tmp_path, encoding, parquet_name
):
    rows = [(i, text, "web", "mine") for i, text in enumerate(TEXTS)]
    docs = table(spark, rows, f"{DOCS_SCHEMA}, source string, shard string")
    layout = TokenFileLayout(encoding, row_group_bytes=64 << 10, page_bytes=8 << 10)
    files = write_token_files(
        docs,
        str(tmp_path),
        TOKENIZER_DEFINITION,
        2,
        metadata=["source", "shard"],
        layout=layout,
    )

    expected = [[*ids, 2] for ids in reference_token_ids(TEXTS)]
    starts = list(accumulate(map(len, expected), initial=0))
    stream = list(chain(*expected))
    actual = sorted(
        map(
            tuple,
            files.documents().select("doc_id", "start", "tokens", "source").collect(),
        )
    )
    assert actual == [(i, starts[i], ids, "web") for i, ids in enumerate(expected)]
    for start, end in [
        (0, 1),
        (starts[40] + 3, starts[300] - 1),
        (len(stream) - 5, len(stream) + 5),
        (9, 9),
    ]:
        parts = files.token_range(start, end).orderBy("start").collect()
        assert list(chain(*(part.tokens for part in parts))) == stream[start:end]
    assert "tokens:array" not in get_physical_plan(
        files.documents().select("doc_id", "start", "n_tokens")
    )

    footers = [
        pq.read_metadata(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    chunk = footers[-1].row_group(0).column(footers[-1].num_columns - 1)
    assert footers[0].num_row_groups > 1
    assert (
        parquet_name in chunk.encodings
        and chunk.has_offset_index
        and chunk.has_column_index
    )


def test_shard_count_depends_on_shard_size_not_shuffle_partitions(spark, tmp_path):
    docs = table(spark, [(i, f"{i:099}") for i in range(880)])
    files = write_token_files(
        docs,
        str(tmp_path),
        TOKENIZER_DEFINITION,
        2,
        layout=TokenFileLayout(shard_bytes=2000),
    )
    assert files.shards().count() == 44
    assert [row.doc_id for row in files.documents().orderBy("start").collect()] == list(
        range(880)
    )


def test_null_ids_sort_last_and_duplicate_rows_are_preserved(spark, tmp_path):
    rows = [(None, "z"), *[(5, "same")] * 50, (5, "other"), (-1, None)]
    files = write_token_files(
        table(spark, rows), str(tmp_path), TOKENIZER_DEFINITION, 2
    )
    actual = files.documents().orderBy("start").collect()
    assert [row.doc_id for row in actual] == [-1, *[5] * 51, None]
    assert [row.start for row in actual] == [0, *range(1, 105, 2)]


def test_export_reports_offsets_lengths_and_checksums(spark, data_dir):
    docs = sorted(stored(data_dir, "documents"), key=lambda row: row["doc_id"])
    token_ids = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(row["text"] for row in docs)
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(docs, starts, token_ids)
    ]
    assert sorted(map(tuple, export_token_files(spark, data_dir).collect())) == expected


def test_histogram_provides_totals_quantiles_and_truncation_stats(spark):
    texts = [*TEXTS, *TEXTS[-90:]]
    docs = table(
        spark,
        [(None, text, "mine") for text in texts],
        f"{DOCS_SCHEMA}, n_tokens string",
    )
    histogram = length_histogram(docs, TOKENIZER_DEFINITION)
    lengths = np.sort([len(ids) for ids in reference_token_ids(texts)])
    for row in records(histogram):
        assert row["n_docs"] == (lengths == row["n_tokens"]).sum()
        assert row["truncated_tokens"] == np.minimum(lengths, row["n_tokens"]).sum()
        assert row["share_within"] == (lengths <= row["n_tokens"]).mean()
        assert (row["total_docs"], row["total_tokens"]) == (500, lengths.sum())
    limits = [0, 77, 2048, 10**9]
    retained_counts = [np.minimum(lengths, limit).sum() for limit in limits]
    expected = [
        (limit, (lengths > limit).sum(), n, lengths.sum() - n)
        for limit, n in zip(limits, retained_counts)
    ]
    assert (
        sorted(map(tuple, truncation_report(histogram, limits).collect())) == expected
    )
    quantile_indices = {0.0: 0, 0.07: 34, 0.5: 249, 0.999: 499, 1.0: 499}
    assert dict(length_quantiles(histogram, list(quantile_indices)).collect()) == {
        q: lengths[k] for q, k in quantile_indices.items()
    }


def test_histogram_job_counts_every_document(spark, data_dir):
    length_counts = Counter(
        map(
            len,
            reference_token_ids(row["text"] for row in stored(data_dir, "documents")),
        )
    )
    assert (
        dict(
            token_length_histogram(spark, data_dir)
            .select("n_tokens", "n_docs")
            .collect()
        )
        == length_counts
    )


def test_empty_table(spark, tmp_path):
    files = write_token_files(table(spark, []), str(tmp_path), TOKENIZER_DEFINITION, 2)
    assert files.documents().collect() == files.token_range(0, 9).collect() == []
    histogram = length_histogram(table(spark, []), TOKENIZER_DEFINITION)
    assert histogram.collect() == []
    assert (
        truncation_report(histogram, [8, 8]).collect()
        == length_quantiles(histogram, [0.5]).collect()
        == []
    )
