"""Detect near-duplicate documents with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in more than half of
the XXH64 hashes of the text's word shingles. Documents are grouped into connected components, linking fingerprints
within a maximum Hamming distance. Only distinct fingerprints are searched, so exact duplicates add no search cost.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    isnotnull,
    struct,
    xxhash64,
)

from starcast.functions.batches import expand_ranges
from starcast.llm.columns import nulls_last_key, pack_rows, text_or_empty, unpack_rows
from starcast.llm.hamming import find_hamming_links
from starcast.llm.texts import WHITESPACE_TRANSLATION, Words, map_text_slices
from starcast.operators.connectivity import label_components
from starcast.operators.skew import is_broadcastable, lookup_join
from starcast.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Fingerprint non-null texts. A text shorter than ``shingle_words`` is one shingle; one with no words gives 0."""
    words = Words.of(texts, WHITESPACE_TRANSLATION)
    widths = np.minimum(words.counts(), shingle_words)
    shingle_counts = np.where(widths > 0, words.counts() - widths + 1, 0)
    starts = expand_ranges(words.firsts[:-1], shingle_counts)
    shingles = words.phrases(starts, starts + np.repeat(widths, shingle_counts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )

    # Build per-text byte histograms and derive the bit counts from them, which takes 8 passes instead of 64.
    offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    histograms = (
        np.bincount(offsets + byte, minlength=len(texts) * 256)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ BYTE_TO_BITS for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a signed integer."""

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return map_text_slices(
            lambda chunk: compute_fingerprints(chunk, shingle_words), texts
        )

    return fingerprint(text_or_empty(text))


def _label_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``rank`` and its connected component label, ``node``."""
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
    distinct, metrics = materialize_with_metrics(distinct, n=count("*"))
    edges = find_hamming_links(distinct, metrics["n"], max_distance)
    return label_components(distinct.withColumn("node", col("fingerprint")), edges)


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` per row, where ``component_id`` is the component's minimum id.

    Null and empty texts have fingerprint 0 and are matched like any other; long texts are not truncated. Duplicate
    rows are preserved. Rows with null ids are included, but ``component_id`` is null only if every id in the component
    is null. Empty input returns no rows. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    labeled = _label_fingerprints(
        fingerprints.withColumnRenamed("doc_id", "rank"), max_distance
    )
    component_ids = materialize(
        labeled.groupBy("node").agg(F.min("rank").alias("component_id"))
    )
    components = lookup_join(labeled, component_ids, "node").select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`group_by_simhash` component: the one with the minimum id, with all its columns.

    Null ids sort last, ties are broken by a hash of the text, and rows with the same id and text are deduplicated. If
    the keys to drop can be broadcast, only those exact duplicates are shuffled. Otherwise every row is shuffled once.
    """
    rank = struct(
        nulls_last_key("doc_id").alias("id"),
        xxhash64(text_or_empty("text")).alias("content"),
    )
    fingerprints = materialize(
        docs.select(
            rank.alias("rank"), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    representatives = (
        _label_fingerprints(fingerprints, max_distance)
        .groupBy("node")
        .agg(F.min("rank").alias("rank"))
    )
    flagged = (
        fingerprints.groupBy("rank")
        .count()
        .join(representatives, "rank", "left")
        .withColumn("stays", isnotnull("node"))
    )
    duplicate_keys = flagged.filter("NOT stays OR count > 1").select("rank", "stays")
    duplicate_keys, metrics = materialize_with_metrics(
        duplicate_keys, repeated=count_if("stays")
    )

    # Cast the join key to its materialized type so that a shuffle join can reuse the dropDuplicates shuffle.
    rows = pack_rows(docs, rank=rank.cast(duplicate_keys.schema["rank"].dataType))
    if metrics["repeated"] and not is_broadcastable(duplicate_keys):
        return unpack_rows(
            rows.dropDuplicates(["rank"]).join(
                duplicate_keys.filter("NOT stays"), "rank", "left_anti"
            )
        )
    deduplicated = lookup_join(
        rows, duplicate_keys, "rank", "left_anti", keys_of=fingerprints
    )
    if metrics["repeated"]:
        deduplicated = deduplicated.unionByName(
            rows.join(
                duplicate_keys.filter("stays"), "rank", "left_semi"
            ).dropDuplicates(["rank"])
        )
    return unpack_rows(deduplicated)
