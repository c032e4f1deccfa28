import hashlib
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from starcast.llm.chat import (
    PROBE_TEXT,
    Turn,
    format_conversations,
    locate_turns,
    marked_turns,
    parse_marked_turns,
    unescape,
)
from starcast.llm.digests import compute_conversation_digests
from starcast.llm.jobs import chat_format_report
from tests.llm.support import EDGE_CASE_TEXTS, stored, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# All conversations in this file are synthetic test data.
DIALOGUE = [
    Turn("user", "hi"),
    Turn("assistant", "<think>hm</think>hi"),
    Turn("user", "so"),
    Turn("assistant", "bye"),
]
DELIMITER_INJECTIONS = st.lists(
    st.sampled_from([*"\\#:a A\n", "</turn>", "### Assistant: ", PROBE_TEXT])
    | st.text(max_size=2)
)


def loss_texts(example):
    return [example["text"][start:end] for start, end in example["loss_spans"]]


@given(
    st.lists(
        st.builds(
            Turn,
            st.just("assistant") | DELIMITER_INJECTIONS.map("".join),
            DELIMITER_INJECTIONS.map("".join),
        ),
        max_size=5,
    )
)
def test_turns_round_trip_and_loss_spans_cover_only_assistant_text(turns):
    example = locate_turns(marked_turns, turns, ["assistant"])
    assert (
        parse_marked_turns(example["text"]) == turns and not example["rewrites_history"]
    )
    assert (
        example["text"].count("###") == example["text"].count("</turn>") == len(turns)
    )
    assert list(map(unescape, loss_texts(example))) == [
        turn.text for turn in turns if turn.role == "assistant"
    ]
    span_texts = [
        example["text"][span["start"] : span["end"]] for span in example["spans"]
    ]
    assert span_texts == [marked_turns([turn]) for turn in turns]


def forgetful(turns):
    stripped_history = [
        Turn(role, text.rpartition("</think>")[2]) for role, text in turns[:-1]
    ]
    return marked_turns([*stripped_history, *turns[-1:]])


def test_detects_template_that_drops_earlier_reasoning():
    example = locate_turns(forgetful, DIALOGUE, ["assistant"])
    assert example["rewrites_history"] and loss_texts(example) == ["bye"]
    assert example["spans"][1] == {"role": "assistant"}


def test_detects_template_that_moves_end_marker_and_preserves_loss_spans():
    example = locate_turns(
        lambda turns: f"<s>{'|'.join(turn.text.upper() for turn in turns)}</s>",
        DIALOGUE,
        ["user"],
    )
    assert example["rewrites_history"] and loss_texts(example) == ["HI", "SO"]


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is None, turn or 0, Turn(role or "", text or ""))
        )
    for conv_id, keyed_turns in conversations.items():
        turns = [turn for *_, turn in sorted(keyed_turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1], len(
            marked_turns(turns)
        )


def test_handles_edge_case_rows_and_long_conversation(spark, as_if_large):
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(2, 0, "user", "b"), (2, 0, "user", "a"), (2, 0, "user", "a")]
    rows += [(2, None, None, "last"), (3, None, None, None)]
    rows += [
        (None, turn, ("user", "assistant")[turn % 2], f"### {turn}")
        for turn in range(500)
    ]
    turns_df = table(
        spark, [(*row, 1, 2) for row in rows], f"{TURNS_SCHEMA}, key int, place int"
    )
    formatted_df = format_conversations(turns_df, part_turns=8)
    assert formatted_df.agg({"n_turns": "max"}).first()[0] == 8
    actual = compute_conversation_digests(formatted_df).collect()
    assert len(actual) == 4 and set(map(tuple, actual)) == set(reference_digests(rows))


def test_long_conversation_is_not_split_for_history_dependent_template(
    spark, as_if_large
):
    turns = [
        Turn(("user", "assistant")[n % 2], "<think>hm</think>" * (n == 127) + str(n))
        for n in range(300)
    ]
    turns_df = table(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA
    )
    (actual,) = format_conversations(turns_df, forgetful).collect()
    expected = locate_turns(forgetful, turns, ["assistant"])
    assert (actual.n_turns, actual.text, actual.rewrites_history) == (
        300,
        forgetful(turns),
        True,
    )
    assert (
        list(map(tuple, actual.loss_spans)) == expected["loss_spans"]
        and len(actual.loss_spans) == 149
    )


def test_splits_oversized_conversation_at_turn_boundaries_without_data_loss(spark):
    turns = [
        Turn("assistant", text)
        for text in ["short", "é" * 600_000, "#" * 1_100_000, "x" * 500_000, "end"]
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    formatted_df = format_conversations(table(spark, rows, TURNS_SCHEMA))
    parts = formatted_df.orderBy("part").collect()
    assert [(row.part, row.n_turns, row.may_continue) for row in parts] == [
        (0, 2, True),
        (1, 1, True),
        (2, 2, False),
    ]
    assert "".join(row.text for row in parts) == marked_turns(turns)
    assert list(
        map(tuple, compute_conversation_digests(formatted_df).collect())
    ) == list(reference_digests(rows))


def test_empty_table(spark):
    assert (
        compute_conversation_digests(
            format_conversations(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_job_matches_reference_digests(spark, data_dir):
    rows = [
        (row["conv_id"], row["turn"], row["role"], row["text"])
        for row in stored(data_dir, "conversations")
    ]
    assert sorted(map(tuple, chat_format_report(spark, data_dir).collect())) == sorted(
        reference_digests(rows)
    )
