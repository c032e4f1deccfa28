"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length.

Bin packing uses only piece lengths. Pieces are hashed into pools of bounded size, regardless of source or length.
Each task packs a pool with best-fit decreasing, then eliminates bins by :mod:`local search <starcast.llm.bins>`. Bins
that are still underfilled are redistributed into new pools and repacked for as long as that saves sequences.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from starcast.functions.batches import expand_ranges, lengths_to_offsets
from starcast.llm.bins import Bin, best_fit_decreasing, improve_packing
from starcast.llm.columns import pack_rows, text_or_empty, unpack_rows
from starcast.llm.texts import iter_text_slices
from starcast.llm.tokenizer import ENCODE_BYTES, Encoder, append_end_id
from starcast.operators.skew import default_task_count
from starcast.sources.scratch import materialize_with_metrics

SEQUENCE_TOKENS = 2048
PIECES_PER_POOL = 16_384

PIECE_SCHEMA = "piece int, start bigint, length bigint, tokens array<int>"
PLACEMENT_SCHEMA = (
    "key bigint, length bigint, sequence_id bigint, offset bigint, slack bigint"
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows, append ``end_id``, and return ``doc_id, piece, start, length, tokens``.

    A document longer than ``capacity`` tokens is split into pieces of exactly that length, except that the first may
    be shorter. ``start`` is the piece's token offset within the document.

    A null or empty text produces only the end id, and long texts are not truncated. Duplicate rows and rows with null
    ids each produce their own pieces. Empty input returns no rows, and other columns are ignored.
    """
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(PIECE_SCHEMA)])

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_slices(batch["text"], ENCODE_BYTES):
                token_ids = append_end_id(encoder.encode(texts), end_id)
                doc_lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
                piece_counts = -(-doc_lengths // capacity)
                doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
                piece_indices = expand_ranges(0, piece_counts)
                ends = (
                    doc_lengths[doc_indices]
                    - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
                )
                starts = np.maximum(ends - capacity, 0)
                tokens = pa.ListArray.from_arrays(
                    lengths_to_offsets(ends - starts), token_ids.values
                )
                columns = [
                    doc_ids.take(doc_indices),
                    piece_indices.astype(np.int32),
                    starts,
                    ends - starts,
                    tokens,
                ]
                yield pa.record_batch(columns, schema.names)
                doc_ids = doc_ids[len(texts) :]

    return docs.select("doc_id", text_or_empty("text").alias("text")).mapInArrow(
        tokenize_and_split, schema
    )


def _get_initial_bins(pool: pa.Table, capacity: int) -> list[Bin]:
    """Return the pool's existing bins, or a best-fit decreasing packing if its pieces are not yet assigned."""
    if "sequence_id" not in pool.column_names:
        return best_fit_decreasing(pool["length"].to_pylist(), capacity)
    sorted_pool = pool.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    bin_starts = np.flatnonzero(sorted_pool["offset"].to_numpy() == 0)
    return [
        lengths.tolist()
        for lengths in np.split(sorted_pool["length"].to_numpy(), bin_starts[1:])
    ]


def _assign_pieces_to_bins(
    pool: pa.Table, bins: Sequence[Bin], capacity: int
) -> pa.Table:
    """Match each length in the bins to a piece of that length. A sequence's id is the key of its first piece."""
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_sizes = np.fromiter(map(len, bins), np.int64)
    keys = np.empty_like(lengths)
    keys[np.argsort(lengths, stable=True)] = pool.sort_by(
        [("length", "ascending"), ("key", "ascending")]
    )["key"]
    bin_offsets = lengths_to_offsets(bin_sizes)
    token_offsets = lengths_to_offsets(lengths)
    starts = np.repeat(bin_offsets[:-1], bin_sizes)
    ends = np.repeat(bin_offsets[1:], bin_sizes)
    placement = {
        "offset": token_offsets[:-1] - token_offsets[starts],
        "slack": capacity - (token_offsets[ends] - token_offsets[starts]),
    }
    return pa.table(
        {"key": keys, "length": lengths, "sequence_id": keys[starts], **placement}
    )


def _pack_pools(
    pieces: DataFrame, hash_col: str, num_pools: int, capacity: int
) -> tuple[DataFrame, dict]:
    """Hash pieces into pools by ``hash_col``, pack each pool once, and return materialized placements and metrics."""

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _assign_pieces_to_bins(
            pool, improve_packing(_get_initial_bins(pool, capacity), capacity), capacity
        )

    pooled = pieces.withColumn(
        "pool", pmod(xxhash64(hash_col, lit(num_pools)), lit(num_pools)).cast("int")
    )
    grouped = pooled.repartitionById(
        min(num_pools, default_task_count(pieces.sparkSession)), "pool"
    ).groupBy("pool")
    return materialize_with_metrics(
        grouped.applyInArrow(pack_pool, PLACEMENT_SCHEMA),
        open_pieces=expr("count_if(slack > 0)"),
        slack=expr("zeroifnull(sum(if(offset = 0, slack, 0)))"),
    )


def _iter_placements(
    pieces: DataFrame, num_pieces: int, capacity: int, pool_pieces: int
) -> Iterator[DataFrame]:
    """Yield the placements finalized in each packing round. Together they cover all ``key, length`` input rows."""
    hash_col, prev_slack = "key", math.inf
    while True:
        num_pools = max(1, math.ceil(num_pieces / pool_pieces))
        placements, metrics = _pack_pools(pieces, hash_col, num_pools, capacity)
        if num_pools == 1 or not capacity <= metrics["slack"] < prev_slack:
            yield placements
            return
        yield placements.filter("slack = 0")
        pieces = placements.filter("slack > 0")
        hash_col = "sequence_id"
        num_pieces = metrics["open_pieces"]
        prev_slack = metrics["slack"]


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, heuristically minimizing the number of sequences.

    The pieces of a sequence are contiguous from offset 0 and total at most ``capacity`` tokens. Sequence ids are
    arbitrary numbers. Each task holds about ``pool_pieces`` lengths in memory at a time.

    Raises ``ValueError`` if a length is null, below 1 or above the capacity. Pieces of equal length are
    interchangeable, and duplicate rows are placed separately. Empty input returns no rows. Other columns are passed
    through, including nulls, and output columns overwrite input columns of the same name.
    """
    keyed = pack_rows(
        pieces, key=monotonically_increasing_id(), length=col("length").cast("bigint")
    )
    is_short = col("length") < capacity
    is_valid = col("length").between(1, capacity)
    keyed, metrics = materialize_with_metrics(
        keyed, short=count_if(is_short), unfit=count("*") - count_if(is_valid)
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces do not have a length from 1 to {capacity}"
        )
    placements = _iter_placements(
        keyed.filter(is_short).select("key", "length"),
        metrics["short"],
        capacity,
        pool_pieces,
    )
    joined = keyed.join(
        reduce(DataFrame.union, placements).select("key", "sequence_id", "offset"),
        "key",
        "left",
    )
    return unpack_rows(
        joined, sequence_id=coalesce("sequence_id", "key"), offset=zeroifnull("offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build ``sequence_id, tokens, pieces`` training rows from :func:`tokenize_into_pieces` and :func:`pack_pieces`.

    ``pieces`` lists the ``offset, length, doc_id, piece`` of each piece in order, for building attention masks.
    """
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "tokens"))
    ).alias("parts")
    piece_metadata = transform("parts", lambda part: part.dropFields("tokens")).alias(
        "pieces"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", flatten("parts.tokens").alias("tokens"), piece_metadata
    )
