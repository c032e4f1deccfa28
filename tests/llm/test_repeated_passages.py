import re
import unicodedata
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from starcast.llm.anchors import ANCHOR_SPACING, extract_anchored_windows
from starcast.llm.decontamination import WORD_PATTERN
from starcast.llm.jobs import deduplicate_passages
from starcast.llm.repeated_passages import (
    MIN_PASSAGE_WORDS,
    MIN_SENTENCE_LENGTH,
    remove_repeated_passages,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    lower_ascii,
    random_text,
    records,
    stored,
    table,
)

# A synthetic three-line passage that includes one short line.
PASSAGE = f"{random_text('a', 28)}\nIn short.\n{random_text('b', 25)}\n"


def reference_sentences(line):
    marked = re.sub(
        r"""([.!?。！？]["'”’)\]]*[^\S\n]+|[。！？])(?=\S)""", "\\1\uffff", line
    )
    *terminated, last = marked.split("\uffff")
    return (
        "".join(
            part + "\uffff" * (len(part) >= MIN_SENTENCE_LENGTH) for part in terminated
        )
        + last
    ).split("\uffff")


def reference_remainders(rows, min_words, sentences=False):
    first_occurrences = {}

    def classify_unit(unit, position):
        words = tuple(
            re.findall(WORD_PATTERN, unicodedata.normalize("NFKC", unit).lower())
        )
        return (
            first_occurrences.setdefault(words, position) != position,
            len(words),
            unit,
        )

    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        units = []
        for line_number, line in enumerate(
            re.findall(r"[^\n]*\n(?:[^\S\n]*\n)*|[^\n]+", text or "")
        ):
            line_unit = classify_unit(line, (doc_id, line_number, 0))
            segments = reference_sentences(line) if sentences else [line]
            segment_units = [
                classify_unit(segment, (doc_id, line_number, k))
                for k, segment in enumerate(segments)
            ]
            units += [line_unit] if line_unit[0] else segment_units
        runs = [
            (is_duplicate, list(run))
            for is_duplicate, run in groupby(units, lambda unit: unit[0])
        ]
        retained_runs = [
            run
            for is_duplicate, run in runs
            if not is_duplicate or sum(unit[1] for unit in run) < min_words
        ]
        yield doc_id, text and "".join(unit[2] for run in retained_runs for unit in run)


@pytest.mark.parametrize("min_words", [1, MIN_PASSAGE_WORDS])
def test_output_matches_brute_force_and_offsets_refer_to_original_text(
    spark, as_if_large, min_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        f"😀 {random_text(1, 9)}\n{PASSAGE}",
        PASSAGE.upper().replace(" ", ",  "),
    ]
    texts += [(random_text(2, 40) + "\n\n") * 3]
    texts += [
        f"{random_text(seed, 20)}\n{PASSAGE if seed % 3 else ''}{random_text(-seed, 5)}\nRead more"
        for seed in range(3, 200)
    ]
    texts += ["\n".join(random_text(seed % 1500, 35) for seed in range(1000, 4000))]
    rows = [*enumerate(texts), (None, PASSAGE)]
    actual = records(remove_repeated_passages(table(spark, rows), min_words=min_words))
    assert {row["doc_id"]: row["text"] for row in actual} == dict(
        reference_remainders(rows, min_words)
    )
    for row in actual:
        original = dict(rows)[row["doc_id"]] or ""
        assert row["n_removed_chars"] == len(original) - len(row["text"] or "")
        for span in row["removed"]:
            retained_line = texts[span["kept_doc_id"]][span["kept_start"] :].partition(
                "\n"
            )[0]
            assert re.findall(
                WORD_PATTERN, original[span["start"] : span["end"]].lower()
            ) == re.findall(WORD_PATTERN, retained_line.lower())


def test_sentence_mode_removes_inline_passages_and_keeps_short_duplicates(
    spark, as_if_large
):
    passage = (
        f'{random_text("c", 20)}. "{random_text("d", 18)}!"  {random_text("e", 17)}? '
    )
    short_duplicate = "Thank you for reading this."
    contexts = [
        (
            f"😀 {random_text(seed, 7)}. {short_duplicate} {random_text(-seed, 8)}. ",
            random_text(seed + 0.5, 7),
        )
        for seed in range(1, 150)
    ]
    texts = [prefix + passage + suffix for prefix, suffix in contexts]
    texts += [
        texts[0].replace(".", ""),
        f"{random_text(0, 5)} {passage}",
        "你好。" * 40,
        "Hi. ***\nHi. ***",
        *EDGE_CASE_TEXTS,
    ]
    one_word_sentence_texts = [
        "!! ".join(random_text("f", 60).split()[::step]) for step in (1, -1)
    ]
    texts += one_word_sentence_texts
    rows = list(enumerate(texts))
    actual = records(
        remove_repeated_passages(
            table(spark, [*rows, rows[7]]), sentences=True
        ).orderBy("doc_id")
    )
    assert actual.pop(7) == actual[7]
    assert [(row["doc_id"], row["text"]) for row in actual] == list(
        reference_remainders(rows, MIN_PASSAGE_WORDS, True)
    )
    assert [row["text"] for row in actual[:150]] == [
        texts[0],
        *map("".join, contexts[1:]),
        "",
    ]
    assert [row["text"] for row in actual[-2:]] == one_word_sentence_texts
    for span in actual[1]["removed"]:
        assert span["kept_doc_id"] == 0
        assert texts[0].startswith(
            texts[1][span["start"] : span["end"]], span["kept_start"]
        )


def test_single_sentence_is_not_a_duplicate_of_its_own_line(spark):
    rows = [
        (1, f"{'.' * 25} {random_text(1, 40)}"),
        (2, f"{random_text(2, 9)}. {random_text(1, 40)}"),
    ]
    result_df = remove_repeated_passages(table(spark, rows), sentences=True).select(
        "doc_id", "text"
    )
    assert dict(result_df.collect()) == {1: rows[0][1], 2: f"{random_text(2, 9)}. "}


def test_window_mode_detects_fifty_word_passages_at_any_offset(spark, as_if_large):
    passages = [random_text(f"passage {i}", 50 + i // 40 * 35) for i in range(120)]
    passages += [random_text(f"short {i}", MIN_PASSAGE_WORDS - 1) for i in range(20)]
    contexts = [
        (f"😀 {random_text(seed, seed % 30)} ", f" {random_text(-seed - 1, seed % 7)}")
        for seed in range(280)
    ]
    texts = [
        prefix + passage + suffix
        for passage, (prefix, suffix) in zip(passages * 2, contexts)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    actual = records(
        remove_repeated_passages(
            table(spark, rows), sentences=True, windows=True
        ).orderBy("doc_id")
    )
    assert [
        row["doc_id"] for row in actual if row["text"] != rows[row["doc_id"]][1]
    ] == list(range(140, 260))
    for row, text, (prefix, suffix) in zip(
        actual[140:260], texts[140:], contexts[140:]
    ):
        assert row["text"].startswith(prefix) and row["text"].endswith(suffix[1:])
        assert len(row["text"].split()) <= len((prefix + suffix).split()) + 2 * (
            ANCHOR_SPACING - 1
        )
        assert row["n_removed_chars"] == len(text) - len(row["text"])
        for span in row["removed"]:
            assert span["kept_doc_id"] == row["doc_id"] - 140
            assert texts[span["kept_doc_id"]].startswith(
                text[span["start"] : span["end"]], span["kept_start"]
            )


def test_windows_are_sparse_even_for_a_single_repeated_word():
    windows = extract_anchored_windows(
        pa.array(["", random_text(1, 14_000), "echo " * 14_000, random_text(2, 49)]),
        MIN_PASSAGE_WORDS,
    )
    counts = Counter(windows["text"].to_pylist())
    assert counts == {
        1: pytest.approx(1000, rel=0.1),
        2: pytest.approx(14_000 / ANCHOR_SPACING, rel=0.01),
    }
    assert len(extract_anchored_windows(pa.array([""]), MIN_PASSAGE_WORDS)) == 0


def test_window_mode_normalizes_like_line_mode_and_preserves_first_occurrence(spark):
    passage = random_text("shared", 90).replace("a", "é")
    variants = [
        passage,
        passage.upper(),
        unicodedata.normalize("NFD", passage),
        passage.replace(" ", "\u00a0"),
    ]
    texts = [
        *(
            f"{random_text(n, 5 + n)} {variant} {random_text(n + 0.5, 4)}"
            for n, variant in enumerate(variants)
        ),
        "ha " * 200,
    ]
    result_df = remove_repeated_passages(table(spark, enumerate(texts)), windows=True)
    first, *duplicates, periodic = records(result_df.orderBy("doc_id"))
    assert first["text"] == texts[0]
    for row in duplicates:
        assert row["text"].startswith(random_text(row["doc_id"], 5)) and len(
            row["text"].split()
        ) <= 12 + 2 * (ANCHOR_SPACING - 1)
    assert periodic["removed"][0] == {
        "start": 90,
        "end": 179,
        "kept_doc_id": 4,
        "kept_start": 0,
    }


def test_heavily_duplicated_rows_get_identical_results(spark, as_if_large):
    rows = [(1, PASSAGE), *[(None, f"{PASSAGE}the end")] * 300]
    actual = (
        remove_repeated_passages(table(spark, rows), sentences=True, windows=True)
        .filter("doc_id IS NULL")
        .collect()
    )
    assert Counter((row.text, row.n_removed_chars) for row in actual) == {
        ("the end", len(PASSAGE)): 300
    }


def test_paragraph_mode_respects_priority(spark):
    rows = [
        (1, "a b\nc d\n\ne f", 2, "mine"),
        (2, "x\n \nA b c\nd", 1, "mine"),
        (3, "a b\n\ne f", None, "mine"),
    ]
    docs = table(spark, rows, f"{DOCS_SCHEMA}, rank int, removed string")
    result_df = remove_repeated_passages(
        docs, "paragraph", min_words=1, priority=col("rank")
    )
    assert result_df.columns == ["doc_id", "text", "rank", "n_removed_chars", "removed"]
    assert sorted(row[:3] for row in result_df.collect()) == [
        (1, "e f", 2),
        rows[1][:3],
        (3, "a b\n\n", None),
    ]


def test_documents_are_identified_by_id_and_text(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "a\nc"),
        (2, "a\nc"),
        (3, "d\ne"),
        (3, "d\nf"),
    ]
    text_counts = Counter(
        row.text
        for row in remove_repeated_passages(table(spark, rows), min_words=1).collect()
    )
    assert text_counts in (
        {"a\nb": 2, "c": 2, "d\ne": 1, "f": 1},
        {"a\nb": 2, "c": 2, "e": 1, "d\nf": 1},
    )


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


@pytest.mark.parametrize("sentences", [True, False])
def test_job_matches_brute_force(spark, data_dir, sentences):
    rows = [(row["doc_id"], row["text"]) for row in stored(data_dir, "documents")]
    deduplicated_df = deduplicate_passages(
        spark, data_dir, sentences=sentences, windows=False
    )
    actual = dict(deduplicated_df.select("doc_id", "text").collect())
    assert (
        actual
        == dict(reference_remainders(rows, MIN_PASSAGE_WORDS, sentences))
        != dict(rows)
    )


def test_job_detects_all_long_duplicates_and_windows_remove_only_duplicate_words(
    spark, data_dir
):
    texts = {
        row["doc_id"]: lower_ascii(row["text"]) for row in stored(data_dir, "documents")
    }
    result_dfs = (
        deduplicate_passages(spark, data_dir, windows=windows).orderBy("doc_id")
        for windows in (True, False)
    )
    first_occurrences = {}

    def find_duplicate_ngrams(doc_id, words, length):
        for start in range(len(words) - length + 1):
            ngram = tuple(word[0] for word in words[start : start + length])
            if (earliest := first_occurrences.setdefault(ngram, (doc_id, start))) != (
                doc_id,
                start,
            ):
                yield earliest[0], set(range(start, start + length))

    def get_removed_word_indices(row, words):
        removed_offsets = {
            offset
            for span in row["removed"]
            for offset in range(span["start"], span["end"])
        }
        return {
            index for index, word in enumerate(words) if word.start() in removed_offsets
        }

    for row, baseline_row in zip(*map(records, result_dfs)):
        doc_id, words = row["doc_id"], list(
            re.finditer(WORD_PATTERN, texts[row["doc_id"]])
        )
        removed, duplicated = get_removed_word_indices(row, words), set().union(
            *(indices for _, indices in find_duplicate_ngrams(doc_id, words, 30))
        )
        assert (
            get_removed_word_indices(baseline_row, words)
            <= removed
            <= get_removed_word_indices(baseline_row, words) | duplicated
        )
        assert all(
            indices & removed
            for source_id, indices in find_duplicate_ngrams(doc_id, words, 50)
            if source_id != doc_id
        )
