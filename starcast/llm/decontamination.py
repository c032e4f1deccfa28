"""Detect and remove benchmark text in training documents, so that memorization does not inflate test scores.

The benchmark's word windows (n-grams) are broadcast as a hash set. Each task hashes every window of its documents
and verifies hash matches by comparing the words. The documents are not shuffled.

Words are runs of ASCII letters, digits and any non-ASCII characters, with ASCII letters lowercased.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from starcast.functions.batches import to_list_array, expand_ranges
from starcast.llm.columns import pack_rows, text_or_empty, unpack_rows
from starcast.llm.texts import (
    HASH_MULTIPLIER,
    PUNCTUATION_TRANSLATION,
    Words,
    map_text_slices,
    remove_spans,
)
from starcast.operators.skew import lookup_join
from starcast.sources.scratch import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10

BROADCAST_BYTES = 128 << 20
# Memory overhead per window, excluding its text and item id: a hash, offsets and its filter slots.
BYTES_PER_WINDOW = 52
FILTER_SLOTS_PER_WINDOW = 16

SCAN_SCHEMA = (
    "n_words bigint, items array<string>,"
    " spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class WindowSet:
    """Index of benchmark windows and their item ids, sorted by hash. A bitmap prefilter rejects most lookups early."""

    hashes: np.ndarray
    windows: pa.Array
    items: pa.Array
    lengths: list[int]
    taken_slots: np.ndarray
    slot_shift: np.uint64

    @classmethod
    def of(cls, pairs: pa.Table) -> "WindowSet":
        """Build the index from distinct ``window, item_id`` pairs."""
        table = pairs.group_by("window").aggregate([("item_id", "list")])
        windows, items = (
            table[name].combine_chunks() for name in ("window", "item_id_list")
        )
        words = Words.of(windows, PUNCTUATION_TRANSLATION)
        word_hashes = words.hashes()
        word_counts = words.counts()
        hashes = np.zeros(len(windows), np.uint64)
        for position in range(word_counts.max(initial=0)):
            has_word = word_counts > position
            hashes[has_word] = (
                hashes[has_word] + word_hashes[words.firsts[:-1][has_word] + position]
            ) * HASH_MULTIPLIER
        slot_bits = (FILTER_SLOTS_PER_WINDOW * len(hashes) + 1).bit_length()
        taken_slots = np.zeros(1 << slot_bits, bool)
        slot_shift = np.uint64(64 - slot_bits)
        taken_slots[hashes >> slot_shift] = True
        order = np.argsort(hashes)
        sorted_fields = (
            hashes[order],
            windows.cast(pa.binary()).take(order),
            items.take(order),
        )
        return cls(
            *sorted_fields, np.unique(word_counts).tolist(), taken_slots, slot_shift
        )

    def occurrences(self, words: Words) -> np.ndarray:
        """Return verified matches in text order, as three rows: start word, exclusive end word and window index."""
        matches = [np.empty((3, 0), np.int64)]
        for length, hashes in words.window_hashes(self.lengths).items():
            starts = np.flatnonzero(self.taken_slots[hashes >> self.slot_shift])
            low, high = (
                np.searchsorted(self.hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            starts, window_ids = np.repeat(starts, high - low), expand_ranges(
                low, high - low
            )
            within_text = starts + length <= words.firsts[words.text_of(starts) + 1]
            phrases = pa.array(words.phrases(starts, starts + length), pa.binary())
            is_match = pc.equal(phrases, self.windows.take(window_ids)).to_numpy(
                zero_copy_only=False
            )
            matches.append(
                np.stack([starts, starts + length, window_ids])[
                    :, within_text & is_match
                ]
            )
        matches = np.hstack(matches)
        return matches[:, np.argsort(matches[0])]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, matching benchmark items and matched spans."""
        words = Words.of(texts, PUNCTUATION_TRANSLATION)
        starts, ends, window_ids = self.occurrences(words)
        matches = (
            pa.table({"text": words.text_of(starts), "number": window_ids})
            .group_by(["text", "number"])
            .aggregate([])
        )
        item_lists = self.items.take(matches["number"].to_numpy())
        text_items = pa.table(
            {
                "text": matches["text"].take(item_lists.value_parent_indices()),
                "item": item_lists.flatten(),
            }
        )
        text_items = (
            text_items.drop_null()
            .group_by(["text", "item"])
            .aggregate([])
            .sort_by("text")
        )
        items = to_list_array(
            text_items["item"].combine_chunks(),
            text_items["text"].to_numpy(),
            len(texts),
        )
        columns = [words.counts(), items, _covered_spans(texts, words, starts, ends)]
        return pa.StructArray.from_arrays(columns, ["n_words", "items", "spans"])


def _covered_spans(
    texts: pa.Array, words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge sorted word ranges into spans for each text, with both word and code point offsets."""
    text_ids = words.text_of(starts)
    running_max_end = np.maximum.accumulate(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > running_max_end[:-1]) | (
        text_ids[1:] != text_ids[:-1]
    )
    text_ids = text_ids[is_span_start]
    starts = starts[is_span_start]
    ends = running_max_end[np.roll(is_span_start, -1)]
    spans = {
        "first_word": starts - words.firsts[text_ids],
        "end_word": ends - words.firsts[text_ids],
    }
    spans["start"], spans["end"] = words.extents(texts, starts, ends)
    return to_list_array(pa.record_batch(spans).to_struct_array(), text_ids, len(texts))


def extract_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return distinct ``window, item_id`` pairs from ``item_id, text`` rows. A shorter item yields a single window."""
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    words = regexp_extract_all(
        translate(text_or_empty("text"), alphabet.upper(), alphabet),
        lit(WORD_PATTERN),
        0,
    )
    items = benchmark.select(
        col("item_id").cast("string"), words.alias("words")
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(lit(1), size("words") - window_words + 1))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window_words), " ")
    )
    return items.select(explode(windows).alias("window"), "item_id").distinct()


def _match_windows(windows: Broadcast) -> Column:
    @arrow_udf(SCAN_SCHEMA)
    def scan_windows(texts: pa.Array) -> pa.Array:
        return map_text_slices(windows.value.scan, texts)

    return scan_windows("text")


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span.first_word <= last.end_word, merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(array_sort(spans), F.slice(spans, 1, 0), merge_span)


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """Scan documents against the benchmark and return packed rows with ``n_words, items, spans``.

    A benchmark too large for one broadcast is hash-partitioned into shards that fit. Each additional shard costs one
    more scan, whose few matches are materialized and joined back on the text's digest.
    """
    window_bytes = (
        octet_length("window") + zeroifnull(octet_length("item_id")) + BYTES_PER_WINDOW
    )
    pairs, metrics = materialize_with_metrics(
        extract_benchmark_windows(benchmark, window_words), bytes=F.sum(window_bytes)
    )
    n_shards = math.ceil((metrics["bytes"] or 1) / broadcast_bytes)

    def broadcast_shard(shard: int) -> Broadcast:
        shard_pairs = pairs.filter(
            pmod(xxhash64("window", "item_id"), n_shards) == shard
        )
        return docs.sparkSession.sparkContext.broadcast(
            WindowSet.of(shard_pairs.toArrow())
        )

    def materialize_matches(shard: int) -> DataFrame:
        windows = broadcast_shard(shard)
        matches = F.filter(
            array(_match_windows(windows)), lambda result: size(result.spans) > 0
        )
        materialized = materialize(
            packed_docs.select("digest", inline(matches)).dropDuplicates(["digest"])
        )
        windows.destroy()
        return materialized

    packed_docs = pack_rows(docs, text=text_or_empty("text")).withColumn(
        "digest", sha2("text", 256)
    )
    scanned = packed_docs.withColumn(
        "found", _match_windows(broadcast_shard(0))
    ).select("row", "digest", "found.*")
    if n_shards == 1:
        return scanned
    extra_matches = reduce(
        DataFrame.unionByName, map(materialize_matches, range(1, n_shards))
    ).groupBy("digest")
    extra_matches = extra_matches.agg(
        *(
            flatten(collect_list(name)).alias(f"more_{name}")
            for name in ("items", "spans")
        )
    )
    items, spans = (
        coalesce(array_union(name, f"more_{name}"), name) for name in ("items", "spans")
    )
    return lookup_join(
        scanned, extra_matches, "digest", keys_of=packed_docs
    ).withColumns({"items": items, "spans": _merged(spans)})


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and a benchmark of ``item_id, text`` rows.

    A word is matched if it lies inside an occurrence of ``window_words`` consecutive words of an item, or of a whole
    shorter item. The added columns are ``n_words``, the matched word count ``n_hit``, the sorted ids of the matching
    ``items`` as strings, and the matched ``spans``, by word (``first_word, end_word``) and code point (``start, end``).

    Null or empty text has no words and no matches, and text of any length is scanned in full. Duplicate rows are
    each scanned. An item without words matches nothing; one with a null id matches words but is not listed. An empty
    benchmark produces no matches. Result columns replace input columns of the same name.
    """
    n_hit = aggregate(
        "spans", expr("0L"), lambda total, span: total + span.end_word - span.first_word
    )
    results = {
        "n_words": col("n_words"),
        "n_hit": n_hit,
        "items": array_sort("items"),
        "spans": col("spans"),
    }
    return unpack_rows(
        _scan_documents(docs, benchmark, window_words, broadcast_bytes), **results
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no match, with only their original columns."""
    return unpack_rows(
        _scan_documents(docs, benchmark, window_words, broadcast_bytes).filter(
            size("spans") == 0
        )
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from each row's ``text``, leaving the rest unchanged."""
    scanned = _scan_documents(docs, benchmark, window_words, broadcast_bytes)
    cleaned_text = remove_spans(col("row.text"), col("spans"))
    return unpack_rows(
        scanned.withColumn("row", col("row").withField("text", cleaned_text))
    )
