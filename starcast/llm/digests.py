"""Checksums computed by reading training output back, for comparison with its source or with another run."""

import hashlib
import zlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, arrow_udf, col, concat, sha2, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.llm.chat import parse_marked_turns, unescape
from starcast.llm.token_files import TokenFiles

CONVERSATION_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
ROWS_PER_BATCH = 1024


def ids_crc32(token_lists: Column | str) -> Column:
    """Compute the CRC-32 of each list of token ids, encoded as little-endian 32-bit integers."""

    @arrow_udf("bigint")
    def checksum(tokens: pa.Array) -> pa.Array:
        ids = tokens.values.to_numpy().astype("<i4", copy=False)
        offsets = tokens.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    return checksum(token_lists).alias("ids_crc32")


def compute_token_digests(files: TokenFiles) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids_crc32`` for every document in a directory of token files."""
    return files.documents().select("doc_id", "start", "n_tokens", ids_crc32("tokens"))


def compute_proof_digests(audit: DataFrame) -> DataFrame:
    """Replace each proof in a manifest audit with ``proof_sha256``, the digest of its concatenated sibling hashes."""
    siblings = array_join(
        transform("proof", lambda step: concat(step.left, step.right)), ""
    )
    digest = sha2(siblings, 256).alias("proof_sha256")
    return audit.select(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified"
    )


def _digest_parts(parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns = parse_marked_turns(part["text"])
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute the count and SHA-256 of the parsed turns and loss text of each conversation in the default template.

    Hashing is sequential, so the parts of a long conversation stream through a single task in bounded memory.
    Conversations known to end in their first part are not shuffled.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(CONVERSATION_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        digests = (
            (conv_id, *_digest_parts(conv_parts))
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(digests, ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), arrow_schema)

    is_single_part = (col("part") == 0) & ~col("may_continue")
    parts = formatted.select("conv_id", "part", "may_continue", "text", "loss_spans")
    sorted_parts = (
        parts.where(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        parts.where(is_single_part)
        .unionByName(sorted_parts)
        .mapInArrow(digest_partition, schema)
    )
