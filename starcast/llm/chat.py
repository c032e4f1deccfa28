"""Format conversations for training with any chat template, and compute the spans that the loss applies to.

The template is treated as a black-box function from turns to text. Rendering the conversation incrementally gives
each turn's offsets and detects templates that rewrite earlier output, such as those that strip previous reasoning.
"""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starcast.llm.columns import nulls_last_key, text_or_empty
from starcast.operators.ordering import add_group_row_number
from starcast.operators.timeline import totals_as_of

# Maximum turns per conversation part. A long turn counts once per TURN_BYTES of text, rounded up.
TURNS_PER_PART = 128
TURN_BYTES = 8 << 10

# Placeholder rendered instead of a turn's text to locate that text in the output. Digits are unaffected by escaping.
PROBE_TEXT = "7305918264"

TURN_START, TURN_END = "### ", "</turn>\n"

FORMATTED_SCHEMA = (
    "text string, rewrites_history boolean, loss_spans array<struct<start: int, end: int>>,"
    " spans array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>"
)


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]


@dataclass(frozen=True)
class PerTurnTemplate:
    """A template that renders each turn independently, so rendered parts concatenate to the full conversation."""

    render: Callable[[Turn], str]

    def __call__(self, turns: Sequence[Turn]) -> str:
        return "".join(map(self.render, turns))


def escape(text: str) -> str:
    """Backslash-escape the control strings ``###`` and ``</turn>``, and any existing backslashes."""
    return (
        text.replace("\\", r"\\").replace("##", r"\#\#").replace("</turn>", r"<\/turn>")
    )


def unescape(text: str) -> str:
    """Remove backslash escapes. Inverse of :func:`escape`."""
    return re.sub(r"\\(.)", r"\1", text)


def _swap_initial_case(role: str) -> str:
    return role[0].swapcase() + role[1:] if role and role[0].isascii() else role


@PerTurnTemplate
def marked_turns(turn: Turn) -> str:
    """Render a turn as a ``### Role: text</turn>`` line (the default template). Escaping prevents marker injection."""
    header = escape(_swap_initial_case(turn.role)).replace(":", r"\:")
    return f"{TURN_START}{header}: {escape(turn.text)}{TURN_END}"


def parse_marked_turns(formatted: str) -> list[Turn]:
    """Parse formatted text back into turns. Inverse of :func:`marked_turns`."""
    matches = (
        re.fullmatch(rf"(?s){TURN_START}((?:[^\\:]|\\.)*): (.*)", turn)
        for turn in formatted.split(TURN_END)[:-1]
    )
    return [
        Turn(_swap_initial_case(unescape(match[1])), unescape(match[2]))
        for match in matches
    ]


def locate_turns(
    template: Template, turns: Sequence[Turn], loss_roles: Collection[str]
) -> dict:
    """Render the turns and find each turn's span by comparing the output with and without it."""
    full_text = template(turns)
    previous = ""
    rewrites_history = False
    spans = []
    loss_spans = []
    for num_turns, turn in enumerate(turns, 1):
        current = template(turns[:num_turns])
        is_append_only = current.startswith(previous)
        rewrites_history |= not is_append_only
        span = {"role": turn.role}
        if full_text.startswith(current):
            span |= {
                "start": (
                    len(previous)
                    if is_append_only
                    else len(commonprefix([previous, current]))
                ),
                "end": len(current),
            }
        prefix, probe, suffix = template(
            [*turns[: num_turns - 1], Turn(turn.role, PROBE_TEXT)]
        ).rpartition(PROBE_TEXT)
        without_suffix = current[: len(current) - len(suffix)]
        if (
            probe
            and current.endswith(suffix)
            and without_suffix.startswith(prefix)
            and full_text.startswith(without_suffix)
        ):
            span |= {"text_start": len(prefix), "text_end": len(without_suffix)}
            if turn.role in loss_roles:
                loss_spans.append((len(prefix), len(without_suffix)))
        spans.append(span)
        previous = current
    return {
        "text": full_text,
        "rewrites_history": rewrites_history,
        "loss_spans": loss_spans,
        "spans": spans,
    }


def _assign_parts(numbered_df: DataFrame, part_turns: int) -> DataFrame:
    """Add each turn's ``part`` number and a ``may_continue`` flag that is true if the turn fills its part."""
    turn_weight = expr(
        f"least(greatest(ceil(octet_length(text) / {TURN_BYTES}), 1), {part_turns})"
    )
    cumulative_df = totals_as_of(numbered_df, ["key"], "place", {"before": turn_weight})
    fills_part = col("before") % part_turns + turn_weight >= part_turns
    return cumulative_df.withColumns(
        {"part": expr(f"before div {part_turns}"), "may_continue": fills_part}
    )


def format_conversations(
    turns_df: DataFrame,
    template: Template = marked_turns,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Build one training example per ``conv_id, part`` from ``conv_id, turn, role, text`` rows.

    ``text`` holds the example's ``n_turns`` rendered turns. ``spans`` holds the code point offsets of each turn
    (``start, end``) and of its content (``text_start, text_end``); ``loss_spans`` holds the content offsets for
    ``loss_roles``. If the template modifies earlier output, ``rewrites_history`` is true, and the modified spans have
    null offsets and are excluded from the loss.

    A template may depend on all earlier turns, so by default the whole conversation is rendered from its actual
    prefixes in a single task, as part 0. Long conversations are split only with a :class:`PerTurnTemplate`, whose
    parts concatenate to the same text. Each part then has at most ``part_turns`` turns, fewer if they are long, and
    full parts are flagged ``may_continue``. Text is never truncated.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as separate turns. Rows with a null id form one conversation. Empty input produces no
    rows, and extra columns are ignored.
    """
    schema = StructType.fromDDL(FORMATTED_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def render(parts: pa.Array) -> pa.Array:
        examples = (
            [Turn(row["role"], row["text"]) for row in part.as_py()] for part in parts
        )
        return pa.array(
            (locate_turns(template, example, loss_roles) for example in examples),
            arrow_type,
        )

    turn_cols = [text_or_empty(name).alias(name) for name in Turn._fields]
    keyed_df = turns_df.select(
        nulls_last_key("conv_id").alias("key"), "turn", *turn_cols
    )
    numbered_df = add_group_row_number(
        keyed_df, ["key"], [asc_nulls_last("turn"), *Turn._fields], "place"
    )
    single_part_df = numbered_df.withColumns(
        {"part": expr("0L"), "may_continue": lit(False)}
    )
    grouped = (
        _assign_parts(numbered_df, part_turns)
        if isinstance(template, PerTurnTemplate)
        else single_part_df
    ).groupBy("key", "part")
    sorted_turns = sort_array(collect_list(struct("place", *Turn._fields))).alias(
        "turns"
    )
    return (
        grouped.agg(sorted_turns, bool_or("may_continue").alias("may_continue"))
        .withColumn("formatted", render("turns"))
        .selectExpr(
            "key.value AS conv_id",
            "part",
            "may_continue",
            "size(turns) AS n_turns",
            "formatted.*",
        )
    )
