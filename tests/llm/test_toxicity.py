import math
import os
import random
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm.jobs import learn_corpus_lexicon, toxicity_scores
from starcast.llm.lexicon import LEET_SUBSTITUTIONS, Matcher, fold
from starcast.llm.toxicity import (
    Lexicon,
    drop_toxic,
    learn_lexicon,
    prune_redundant_stems,
    score_toxicity,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    records,
    stored,
    table,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# The insults in this file and their obfuscated variants are synthetic test data.
LEXICON = Lexicon(
    {"idiot*": 9.0, "loser": 6.0, "trash": 3.0, "sod": 1.0, "shut up": 2.0},
    ["trash can"],
)


@pytest.mark.parametrize(
    "text, terms",
    [
        ("You IDIOTS!", ["idiot*"]),
        ("1d!0t, 1o$er and tr@5h", ["idiot*", "loser", "trash"]),
        (
            "\u0456d\u0456\u043et \uff4c\uff4fser t\u200brash",
            ["idiot*", "loser", "trash"],
        ),
        ("shut \n up, loser$$$", ["shut up", "loser"]),
        ("closer to losers, trashy ioser", []),
        ("the Trash  can is trash, a trash canal", ["trash", "trash"]),
        ("", []),
    ],
)
def test_matcher_handles_obfuscation_and_respects_word_boundaries_and_exceptions(
    text, terms
):
    assert [
        match.term
        for match in Matcher(LEXICON.weights, LEXICON.exceptions).find(fold(text))
    ] == terms


FRAGMENTS = [
    *"  ,s1",
    "idiot",
    "1d!0t",
    "ldiot",
    "loser",
    "|o5er",
    "ioser",
    "TRASH",
    " can",
    "50d",
    "shut",
    " up",
]


def reference_matches(text):
    """Find matches by brute force, comparing every term at every offset character by character."""

    def char_matches(char, letter):
        is_equivalent = any(
            {char, letter} <= {canonical, *substitutes}
            for canonical, substitutes in LEET_SUBSTITUTIONS.items()
        )
        return char == letter or is_equivalent and not char.isalpha()

    def find_spans(entry):
        phrase = entry.removesuffix("*")
        for start, end in zip(range(len(text)), range(len(phrase), len(text) + 1)):
            at_word_boundary = not text[start - 1 : start].isalnum() and (
                entry != phrase or not text[end : end + 1].isalnum()
            )
            if (
                at_word_boundary
                and all(map(char_matches, text[start:end], phrase))
                and any(map(str.isalpha, text[start:end]))
            ):
                yield start, end

    exception_spans = [
        span for phrase in LEXICON.exceptions for span in find_spans(phrase)
    ]
    matches = [(term, *span) for term in LEXICON.weights for span in find_spans(term)]
    return sorted(
        match
        for match in matches
        if not any(a <= match[1] and match[2] <= b for a, b in exception_spans)
    )


@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10).map("".join).map(fold))
def test_automaton_matches_brute_force(text):
    assert sorted(
        Matcher(LEXICON.weights, LEXICON.exceptions).find(text)
    ) == reference_matches(text)


def test_scores_match_brute_force(spark):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=seed)) for seed in range(150)
    ]
    for row in score_toxicity(table(spark, enumerate(texts)), LEXICON).collect():
        terms = [term for term, _, _ in reference_matches(fold(row.text))]
        margin = (
            100 * sum(map(LEXICON.weights.get, terms)) / (len(row.text.split()) + 100)
            - 4
        )
        assert row.terms == sorted(set(terms)) and row.score == pytest.approx(
            1 / (1 + math.exp(-margin))
        )


def test_very_long_term_requires_full_match():
    term = "ab" * 200_000
    assert Matcher([term]).find(f"{term[:-1]}c {term[:-1]} 4{term[1:]}") == [
        (term, 800_001, 1_200_001)
    ]


def test_numbers_are_not_matched_as_leetspeak():
    assert Matcher(["toast"]).find("70457") == Matcher([]).find("toast") == []


def test_scores_are_length_normalized_and_handle_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "idiot loser",
        "idiot loser",
        f"{random_text(1, 50_000)} idiot loser",
    ]
    docs = table(
        spark,
        [(None, text, "mine", "mine") for text in texts],
        f"{DOCS_SCHEMA}, score string, found string",
    )
    scored_df = score_toxicity(docs, LEXICON)
    margins = [-4] * len(EDGE_CASE_TEXTS) + [
        1500 / 50_102 - 4,
        1500 / 102 - 4,
        1500 / 102 - 4,
    ]
    assert scored_df.columns == ["doc_id", "text", "found", "score", "terms"]
    assert sorted(row.score for row in scored_df.collect()) == pytest.approx(
        [1 / (1 + math.exp(-m)) for m in margins]
    )
    filtered_df = drop_toxic(docs, LEXICON)
    assert filtered_df.schema == docs.schema and filtered_df.count() == len(texts) - 2


def labelled_corpus():
    phrases = [
        "grobnak grobnak",
        "zarpish zarpling",
        "zarpy zarpoid",
        "snerd snerd",
        "snerd valley",
        "",
        "",
        "",
    ]
    docs = [
        (i, f"{random_text(i, 40)} {phrases[i % 8]} {random_text(-i, 5)}")
        for i in range(400)
    ]
    return docs, [(i, int(i % 8 < 4)) for i in range(400)]


def test_learns_words_stems_and_exceptions_and_generalizes_to_unseen_rows(spark):
    rows, labels = labelled_corpus()
    docs = table(spark, [*rows, rows[0], (None, "no id"), (500, None)])
    dirty_labels = [*labels[:300], labels[0], (None, 1), (7, None), (500, 0), (999, 1)]
    lexicon = learn_lexicon(
        docs, table(spark, dirty_labels, LABELS_SCHEMA), max_examples=200
    )
    assert {"grobnak", "zarp*", "snerd"} <= set(
        lexicon.weights
    ) and "snerd valley" in lexicon.exceptions
    held_out_rows = score_toxicity(
        docs.filter("doc_id BETWEEN 300 AND 399"), lexicon
    ).collect()
    assert (
        sorted((row.doc_id, int(row.score >= 0.5)) for row in held_out_rows)
        == labels[300:]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows, labels = labelled_corpus()
    flipped_labels = [
        (i, toxic if zlib.crc32(str(i).encode()) % 5 else 1 - toxic)
        for i, toxic in labels
    ]
    for name, label_rows in {"true": labels, "flipped": flipped_labels}.items():
        table(spark, label_rows, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
    baseline = learn_corpus_lexicon(table(spark, rows), f"{tmp_path}/true")
    assert baseline.weights and baseline == learn_corpus_lexicon(
        table(spark, rows, partitions=2), f"{tmp_path}/flipped"
    )


def test_stem_is_kept_only_if_it_covers_several_words(spark):
    evidence = {
        "path*": 5.1,
        "pathe*": 5.0,
        "pathetic": 5.0,
        "zarp*": 6.0,
        "zarpy": 3.0,
        "zarpish": 3.0,
    }
    pruned_df = prune_redundant_stems(
        table(spark, evidence.items(), "term string, evidence double")
    )
    assert sorted(row.term for row in pruned_df.collect()) == [
        "pathetic",
        "zarp*",
        "zarpish",
        "zarpy",
    ]


def test_learns_all_injected_words_regardless_of_length(spark):
    rng = random.Random(1)
    injected_words = [
        "".join(rng.choices("bcdfghjkmnpqrvwxz", k=60 if n == 0 else 10))
        for n in range(2000)
    ]
    examples = [
        (f"{prefix} {word} indeed", 1)
        for word in injected_words
        for prefix in ("well", "you", "so")
    ]
    examples += [(f"well you {i} so indeed", 0) for i in range(7000)]
    examples += [(f"{random_text('long', 100_000)} {injected_words[1]}", 1), (None, 1)]
    docs = table(
        spark,
        [(i, text, 1 - toxic) for i, (text, toxic) in enumerate(examples)],
        f"{DOCS_SCHEMA}, toxic int",
    )
    labels = table(
        spark,
        [(i, toxic, "mine") for i, (_, toxic) in enumerate(examples)],
        f"{LABELS_SCHEMA}, text string",
    )
    assert set(injected_words) <= set(learn_lexicon(docs, labels).weights)


def test_empty_tables(spark):
    lexicon = learn_lexicon(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert (
        not lexicon.weights
        and drop_toxic(table(spark, [(1, "idiot")]), lexicon).count() == 1
    )
    assert score_toxicity(table(spark, []), LEXICON).collect() == []


def test_job_meets_recall_and_precision_thresholds_on_held_out_labels(spark):
    dataset_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows_by_id = {
        row["doc_id"]: row for row in records(toxicity_scores(spark, dataset_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    held_out = [
        label
        for label in stored(dataset_dir, "labels")
        if rows_by_id[label["doc_id"]]["held_out"]
    ]
    outcomes = [
        (label["toxic"], rows_by_id[label["doc_id"]]["predicted"]) for label in held_out
    ]
    tp, fn, fp = (outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1)))
    assert tp / (tp + fn) > 0.8 and tp / (tp + fp) > 0.9
