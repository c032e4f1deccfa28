"""Deduplicate passages across a corpus by hashing its lines or paragraphs.

Text units are normalized and hashed, the digests are grouped across the corpus, and the first occurrence of each is
kept. Only digests and offsets are grouped, not the text. A passage pasted into the middle of a line does not produce
a duplicate line, so finer-grained units can be hashed as well: sentences, and anchored word windows for passages that
start or end mid-sentence.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    first,
    greatest,
    inline_outer,
    lag,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from starcast.functions.batches import to_list_array
from starcast.llm.anchors import extract_anchored_windows
from starcast.llm.columns import nulls_last_key, pack_rows, text_or_empty, unpack_rows
from starcast.llm.texts import map_text_slices, remove_spans, split_normalized_words
from starcast.operators.skew import SHARD, find_hot_keys, lookup_join
from starcast.sources.scratch import materialize, release

# A unit includes its trailing delimiter, so removing the unit leaves no blank gap.
UNIT_END_PATTERNS = {
    "line": re.compile(r"\n(?:[^\S\n]*\n)*"),
    "paragraph": re.compile(r"\n(?:[^\S\n]*\n)+"),
}
SENTENCE_END_PATTERN = re.compile(
    r"""[.!?。！？]["'”’)\]]*(?:[^\S\n]+|(?<=[。！？]))(?=\S)"""
)
# Sentences with fewer characters would match by chance, so they are hashed together with the next sentence.
MIN_SENTENCE_LENGTH = 20

# Shorter duplicates are mostly headings, greetings and other common phrases that should be kept.
MIN_PASSAGE_WORDS = 30

# At this digest size, the probability of any collision among ten trillion distinct units is below 0.001.
DIGEST_BYTES = 12

UNITS_SCHEMA = "array<struct<digest: binary, start: int, end: int, words: int>>"


def _pieces(
    text: str, start: int, end: int, delimiter: re.Pattern, min_length: int = 1
) -> list[tuple[int, int]]:
    ends = [start, *(match.end() for match in delimiter.finditer(text, start, end))]
    boundaries = [
        start,
        *(
            offset
            for prev_offset, offset in pairwise(ends)
            if offset - prev_offset >= min_length
        ),
    ]
    return list(pairwise(boundaries if boundaries[-1] == end else [*boundaries, end]))


def _unit_spans(
    text: str, unit: str, sentences: bool
) -> Iterator[tuple[int, tuple[int, int]]]:
    """Yield each unit's span with index 0, followed by its sentence spans indexed from 1."""
    for span in _pieces(text, 0, len(text), UNIT_END_PATTERNS[unit]):
        yield 0, span
        if (
            sentences
            and len(
                sentence_spans := _pieces(
                    text, *span, SENTENCE_END_PATTERN, MIN_SENTENCE_LENGTH
                )
            )
            > 1
        ):
            yield from enumerate(sentence_spans, 1)


def _hash_text_units(texts: pa.Array, unit: str, sentences: bool) -> pa.Table:
    """Split the texts into units and hash each unit's words, as given by :func:`split_normalized_words`."""
    positions, unit_texts = [], []
    for text_index, text in enumerate(texts.to_pylist()):
        for sentence_index, (start, end) in _unit_spans(text, unit, sentences):
            positions += text_index, sentence_index, start, end
            unit_texts.append(text[start:end])
    text_indices, sentence_index, starts, ends = (
        np.array(positions, np.int32).reshape(-1, 4).T
    )
    words = split_normalized_words(pa.array(unit_texts, pa.string()))
    digests = pa.array(
        map(xxhash.xxh3_128_digest, words.phrases(words.firsts[:-1], words.firsts[1:])),
        pa.binary(),
    )
    word_counts = words.counts().astype(np.int32)
    units = pa.table(
        {
            "text": text_indices,
            "digest": digests,
            "start": starts,
            "end": ends,
            "words": word_counts,
        }
    )
    # Drop any sentence that contains all the words of its unit, since it would be flagged as a duplicate of that unit.
    return units.filter(
        (sentence_index == 0)
        | (word_counts < word_counts[np.arange(len(word_counts)) - sentence_index])
    )


def extract_units(
    texts: pa.Array, unit: str, sentences: bool, window_words: int | None
) -> pa.Array:
    """Return a list of ``digest, start, end, words`` structs for each text, one per unit."""
    units = _hash_text_units(texts, unit, sentences)
    if window_words:
        windows = extract_anchored_windows(texts, window_words)
        windows = windows.append_column("words", pa.repeat(window_words, len(windows)))
        units = pa.concat_tables([units, windows.cast(units.schema)]).sort_by("text")
    text_indices, digests, *span_columns = (
        column.combine_chunks() for column in units.columns
    )
    structs = pa.StructArray.from_arrays(
        [pc.binary_slice(digests, 0, DIGEST_BYTES), *span_columns],
        units.column_names[1:],
    )
    return to_list_array(structs, text_indices.to_numpy(), len(texts))


def _rank_documents(docs: DataFrame, priority: Column | None) -> DataFrame:
    """Return packed rows with their ``rank`` and a ``content`` hash as a tiebreaker.

    Both columns are shuffled with every unit, so the hash is set to zero when there are no ties.
    """
    sort_keys = (
        {"id": "doc_id"} if priority is None else {"priority": priority, "id": "doc_id"}
    )
    rows = pack_rows(
        docs,
        rank=struct(
            *(nulls_last_key(value).alias(name) for name, value in sort_keys.items())
        ),
    )
    no_ties = rows.groupBy("rank").count().filter("count > 1").isEmpty()
    return rows.withColumn(
        "content", expr("0L") if no_ties else xxhash64(text_or_empty("row.text"))
    )


def _explode_hashed_units(
    ranked: DataFrame, unit: str, sentences: bool, window_words: int | None
) -> DataFrame:
    @arrow_udf(UNITS_SCHEMA)
    def hash_units(texts: pa.Array) -> pa.Array:
        return map_text_slices(
            lambda chunk: extract_units(chunk, unit, sentences, window_words), texts
        )

    units = ranked.select(
        "rank", "content", inline_outer(hash_units(text_or_empty("row.text")))
    )
    return units.dropna(subset="digest")


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return units that have an earlier occurrence, with their digest's ``first`` position. Shuffles the units once.

    Hot digests are salted across shards, and their first position is pre-aggregated and replicated to every shard.
    Duplicate rows of a document have the same positions, and each shard emits a position only once.
    """
    position = struct("rank", "content", "start")
    hot_keys = find_hot_keys(units, ["digest"])
    earliest = (
        units.filter(hot_keys.shard_count() > 1)
        .groupBy("digest")
        .agg(F.min(position).alias("first"))
    )
    salted = hot_keys.scatter(units).unionByName(
        hot_keys.replicate(earliest.select("digest", "first.*")), True
    )
    window = Window.partitionBy("digest", SHARD).orderBy("rank", "content", "start")
    first_position = first(position).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    annotated = salted.withColumns(
        {"first": first_position, "before": lag(position).over(window)}
    )
    return annotated.filter(position != col("before"))


def _find_spans_to_remove(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Collect, per document, the duplicate units that are part of a contiguous run of at least ``min_words`` words.

    Units contained in another unit are dropped. A unit that partly overlaps an earlier one is trimmed to start after it.
    """
    doc_keys = ["rank", "content"]
    window = Window.partitionBy(*doc_keys).orderBy("start", desc("end"))
    kept_cols = col("first.rank.id.value").alias("kept_doc_id"), col(
        "first.start"
    ).alias("kept_start")
    return (
        duplicates.select(*doc_keys, "start", "end", "words", *kept_cols)
        .withColumn(
            "covered",
            F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter(col("end") > zeroifnull("covered"))
        .withColumn("run", count_if(col("start") > col("covered")).over(window))
        .withColumn(
            "run_words", F.sum("words").over(Window.partitionBy(*doc_keys, "run"))
        )
        .filter(col("run_words") >= min_words)
        .withColumn("overlap", greatest("start", "covered") - col("start"))
        .withColumns(
            {name: col(name) + col("overlap") for name in ("start", "kept_start")}
        )
        .groupBy(*doc_keys)
        .agg(
            sort_array(
                collect_list(struct("start", "end", "kept_doc_id", "kept_start"))
            ).alias("removed")
        )
    )


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = MIN_PASSAGE_WORDS,
    priority: Column | None = None,
    sentences: bool = False,
    windows: bool = False,
) -> DataFrame:
    """Return all ``doc_id, text`` rows with duplicate lines or paragraphs removed, keeping the first occurrence.

    Occurrences are ordered by ``priority`` if given, then ``doc_id``, then position, so duplicates within a document
    count too. Duplicates are removed when consecutive ones total at least ``min_words`` words; 1 removes them all.
    ``removed`` lists each removed unit's ``start, end`` in code points of the original text, and the ``kept_doc_id``
    and ``kept_start`` of its first occurrence. ``n_removed_chars`` is the total length removed.

    With ``sentences``, the same rules remove duplicate sentences from units that are not full duplicates. This catches
    passages that start or end mid-line, except for any sentence they share with the surrounding text.
    With ``windows``, duplicate windows of ``min_words`` words (at least 30) from :func:`extract_anchored_windows` are
    also removed. This catches every duplicate at least 20 words longer than the window, leaving at most 20 words at
    either end. When two removed spans overlap, the later one's ``start`` and ``kept_start`` advance by the overlap.

    Null and empty texts are unchanged, long texts are not truncated, and a fully duplicated text becomes empty.
    Null ids and priorities sort last, and ties are broken by a hash of the text. Rows with the same rank and text are
    treated as one document and all get the same result. Empty input returns no rows. Output columns overwrite input
    columns of the same name.
    """
    if unit not in UNIT_END_PATTERNS:
        raise ValueError(f"unit must be one of {sorted(UNIT_END_PATTERNS)}")
    ranked = _rank_documents(docs, priority)
    units = materialize(
        _explode_hashed_units(
            ranked,
            unit,
            sentences,
            max(min_words, MIN_PASSAGE_WORDS) if windows else None,
        )
    )
    removals = materialize(
        _find_spans_to_remove(_find_duplicate_units(units), min_words)
    )
    release(units)

    removed = coalesce("removed", array().cast(removals.schema["removed"].dataType))
    joined = lookup_join(
        ranked, removals, ["rank", "content"], keys_of=ranked.select("rank")
    ).withColumn("removed", removed)
    cleaned = joined.withColumn(
        "row",
        col("row").withField("text", remove_spans(col("row.text"), col("removed"))),
    )
    removed_length = aggregate(
        "removed", expr("0L"), lambda acc, span: acc + span.end - span.start
    )
    return unpack_rows(cleaned, n_removed_chars=removed_length, removed=col("removed"))
