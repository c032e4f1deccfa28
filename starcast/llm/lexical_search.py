"""BM25 ranked search over an inverted index sharded by document.

Each task indexes the documents it reads, so no text is shuffled and even the longest posting list is bounded by the
shard size. A search aggregates statistics across all shards, sends each shard's posting lists for the query terms to
one task per query block, finds the shard's top documents with the :mod:`best position algorithm
<starcast.llm.best_position>`, and merges the per-shard results. Scores are integers, so the ranking is exact and
independent of how the index is sharded.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    asc_nulls_last,
    col,
    collect_set,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
    zeroifnull,
)

from starcast.functions.batches import to_list_array, bounded_slices
from starcast.llm.best_position import ImpactLists
from starcast.llm.columns import lower_ascii, text_or_empty
from starcast.llm.texts import PUNCTUATION_TRANSLATION, Words, iter_text_slices
from starcast.operators.ordering import top_k_per_group
from starcast.operators.skew import lookup_join, repartition_tiles
from starcast.sources.scratch import materialize, materialize_with_metrics

# Matches a run of characters other than ASCII punctuation, whitespace and control characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel term that never occurs in text. It marks a shard's header row, which holds all document ids and lengths.
ALL_DOCUMENTS_TERM = ""

POSTINGS_PER_SHARD = 3_000_000
POSTINGS_PER_BATCH = 250_000
QUERIES_PER_BLOCK = 2048

TILE_KEYS = ["shard", "block"]


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25: ``k1`` is rounded to one decimal place, ``b`` to two, and scores are scaled by 10**9."""

    k1: float = 2.0
    b: float = 0.5

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return a term's inverse document frequency, scaled by 1000."""
        return floor(1000 * ln((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def length_factors(
        self, lengths: Sequence[int], n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Return ``k1 * (1 - b + b * length / mean length)`` for each document, scaled by 1000."""
        k1, b = round(10 * self.k1), round(100 * self.b)
        return np.array(
            [k1 * (100 - b + b * length * n_docs // n_terms) for length in lengths],
            np.int64,
        )

    def saturation(
        self, term_freqs: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        """Return the term frequency saturation ``tf / (tf + length factor)``, scaled by 10**6."""
        term_freqs = term_freqs.astype(np.int64)
        return 10**9 * term_freqs // (1000 * term_freqs + length_factors)


class _Postings(NamedTuple):
    """Postings for a batch of documents: term index ``codes[i]`` occurs ``counts[i]`` times in document ``docs[i]``."""

    doc_ids: pa.Array
    lengths: np.ndarray
    terms: pa.Array
    codes: np.ndarray
    docs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, doc_ids: pa.Array, texts: pa.Array) -> "_Postings":
        words = Words.of(texts, PUNCTUATION_TRANSLATION)
        encoded = words.as_array().dictionary_encode()
        has_terms = words.counts() > 0
        lengths = words.counts()[has_terms]
        doc_indices = np.repeat(np.arange(len(lengths)), lengths)
        pairs, counts = np.unique(
            doc_indices << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        columns = (
            values.astype(np.int32)
            for values in (pairs & 0xFFFF_FFFF, pairs >> 32, counts)
        )
        return cls(
            doc_ids.filter(has_terms),
            lengths.astype(np.int32),
            encoded.dictionary,
            *columns,
        )


def _build_shard_index(
    shard: int, parts: Sequence[_Postings]
) -> Iterator[pa.RecordBatch]:
    """Build a shard's inverted index. Document ordinals follow id order, so they can be used to break ties."""
    doc_ids = pa.concat_arrays([part.doc_ids for part in parts])
    id_order = pc.sort_indices(doc_ids).to_numpy()
    ordinals = np.argsort(id_order)
    terms = pa.concat_arrays([part.terms for part in parts]).dictionary_encode()
    codes = terms.indices.to_numpy().astype(np.int64)
    postings = []
    for part in parts:
        postings.append(codes[part.codes] << 32 | ordinals[part.docs])
        codes = codes[len(part.terms) :]
        ordinals = ordinals[len(part.doc_ids) :]
    postings = np.concatenate(postings)
    counts = np.concatenate([part.counts for part in parts])[np.argsort(postings)]
    postings.sort()
    docs = to_list_array(
        pa.array(postings.astype(np.int32)), postings >> 32, len(terms.dictionary)
    )
    counts = pa.ListArray.from_arrays(docs.offsets, counts)

    def to_batch(
        term: pa.Array, docs: pa.Array, counts: pa.Array, ids: pa.Array
    ) -> pa.RecordBatch:
        columns = [
            pa.repeat(shard, len(term)),
            term,
            counts.value_lengths(),
            docs,
            counts,
            ids,
        ]
        return pa.record_batch(
            columns, ["shard", "term", "df", "docs", "counts", "doc_ids"]
        )

    lengths = np.concatenate([part.lengths for part in parts])[id_order]
    offsets = [0, len(doc_ids)]
    ids = pa.ListArray.from_arrays(offsets, doc_ids.take(id_order))
    yield to_batch(
        pa.array([ALL_DOCUMENTS_TERM]),
        pa.nulls(1, docs.type),
        pa.ListArray.from_arrays(offsets, lengths),
        ids,
    )
    for chunk in bounded_slices(docs.value_lengths().to_numpy(), POSTINGS_PER_BATCH):
        yield to_batch(
            terms.dictionary[chunk],
            docs[chunk],
            counts[chunk],
            pa.nulls(chunk.stop - chunk.start, ids.type),
        )


def build_index(docs: DataFrame, shard_postings: int = POSTINGS_PER_SHARD) -> DataFrame:
    """Build an inverted index from ``doc_id, text`` rows. Materialize it once to search it repeatedly.

    Each row has a ``shard``, a ``term``, its document frequency ``df`` within the shard, the document ordinals in
    ``docs`` and the term frequencies in ``counts``. The header row (empty term) holds the shard's ``doc_ids``, with
    their lengths in ``counts``. Text is split on ASCII punctuation and whitespace, and only A-Z is lowercased. A new
    shard starts once the current one reaches ``shard_postings`` postings.

    Texts that are null, empty or have no terms are skipped. Long texts are not truncated. Duplicate rows and rows with
    a null or duplicate id are indexed as separate documents. Empty input returns no rows. Other columns are ignored.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        parts = []
        n_postings = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_slices(batch["text"]):
                parts.append(_Postings.of(doc_ids[: len(texts)], texts))
                doc_ids = doc_ids[len(texts) :]
                n_postings = n_postings + len(parts[-1].docs)
                if n_postings >= shard_postings:
                    yield from _build_shard_index(shard, parts)
                    shard, parts, n_postings = shard + 1, [], 0
        if n_postings:
            yield from _build_shard_index(shard, parts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"shard bigint, term string, df int, docs array<int>, counts array<int>, doc_ids array<{id_type}>"
    return docs.select("doc_id", text_or_empty("text").alias("text")).mapInArrow(
        index_partition, schema
    )


def _build_query_blocks(
    queries: DataFrame, queries_per_block: int
) -> tuple[DataFrame, int]:
    """Hash queries into blocks. Return ``block, term, item_ids`` (the queries with each term) and the block count."""
    terms = array_distinct(
        regexp_extract_all(lower_ascii(text_or_empty("text")), lit(TERM_PATTERN), 0)
    )
    parsed_df, metrics = materialize_with_metrics(
        queries.select("item_id", terms.alias("terms")), n=F.count("*")
    )
    n_blocks = max(1, math.ceil(metrics["n"] / queries_per_block))
    block = pmod(xxhash64("item_id"), lit(n_blocks)).alias("block")
    terms_df = parsed_df.select(
        block,
        explode(array_append("terms", ALL_DOCUMENTS_TERM)).alias("term"),
        "item_id",
    )
    item_ids = collect_set(struct("item_id"))["item_id"].alias("item_ids")
    return materialize(terms_df.groupBy("block", "term").agg(item_ids)), n_blocks


def _search_tile(
    tile: pa.Table, k: int, scoring: Bm25, n_docs: int, n_terms: int
) -> pa.Table:
    """Return ``item_id, doc_id, score`` for one shard's top ``k`` documents for each query in a block."""
    is_header = pc.equal(tile["term"], ALL_DOCUMENTS_TERM)
    header, tile = tile.filter(is_header), tile.filter(pc.invert(is_header))
    docs, counts, item_ids = (
        tile[name].combine_chunks() for name in ("docs", "counts", "item_ids")
    )
    sizes = docs.value_lengths().to_numpy()
    docs = docs.flatten().to_numpy()
    factors = scoring.length_factors(header["counts"][0].as_py(), n_docs, n_terms)
    impacts = scoring.saturation(counts.flatten().to_numpy(), factors[docs]) * tile[
        "weight"
    ].to_numpy().repeat(sizes)
    impact_lists = ImpactLists(sizes, docs, impacts)

    query_terms = pa.table(
        {"item_id": item_ids.flatten(), "list": item_ids.value_parent_indices()}
    )
    queries = query_terms.group_by("item_id", use_threads=False).aggregate(
        [("list", "list")]
    )
    results = [
        impact_lists.top(list_ids.values.to_numpy(), k)
        for list_ids in queries["list_list"]
    ]
    return pa.table(
        {
            "item_id": queries["item_id"].take(
                np.arange(len(results)).repeat([len(hits.docs) for hits in results])
            ),
            "doc_id": header["doc_ids"][0].values.take(
                np.concatenate([docs[:0], *(hits.docs for hits in results)])
            ),
            "score": np.concatenate([impacts[:0], *(hits.scores for hits in results)]),
        }
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    scoring: Bm25 = Bm25(),
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for the top ``k`` documents of each ``item_id, text`` query.

    ``index`` should be materialized. Query terms are deduplicated. Only positive scores are returned, so a query may
    have fewer than ``k`` results. Ranks start at 1, and ties are broken by ascending ``doc_id``, nulls last.

    Queries that are null, empty or have only unknown terms return no results. Long queries are not truncated. Rows
    with the same id, including null, are merged into one query with the union of their terms. An empty index or
    query table returns no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    shard_length = aggregate("counts", expr("0L"), lambda total, count: total + count)
    headers_df = index.filter(col("term") == ALL_DOCUMENTS_TERM)
    n_shards, n_docs, n_terms = headers_df.agg(
        F.count("*"), zeroifnull(F.sum("df")), F.sum(shard_length)
    ).first()

    terms_df, n_blocks = _build_query_blocks(queries, queries_per_block)
    matched_df = lookup_join(
        index.select("term", "df"),
        terms_df.select("term"),
        "term",
        "left_semi",
        keys_of=index,
    )
    weights_df = matched_df.groupBy("term").agg(
        scoring.weight(F.sum("df"), n_docs).alias("weight")
    )
    weighted_df = materialize(terms_df.join(weights_df, "term"))

    tiles = repartition_tiles(
        lookup_join(index, weighted_df, "term", "inner"), TILE_KEYS, n_shards * n_blocks
    ).groupBy(*TILE_KEYS)
    item_type = queries.schema["item_id"].dataType
    doc_type = index.schema["doc_ids"].dataType.elementType
    schema = f"item_id {item_type.simpleString()}, doc_id {doc_type.simpleString()}, score bigint"
    candidates_df = tiles.applyInArrow(
        lambda tile: _search_tile(tile, k, scoring, n_docs, n_terms), schema
    )
    top_k_df = top_k_per_group(
        candidates_df, ["item_id"], [desc("score"), asc_nulls_last("doc_id")], k
    )
    return top_k_df.select("item_id", "rank", "doc_id", "score")
