"""Store token ids as Parquet list columns, laid out for selective reads of documents or token ranges.

    <folder>/tokens/    one file per shard: doc_id, metadata, shard, offset, n_tokens, tokens
    <folder>/shards/    one row per file: shard, first_token, n_docs, n_tokens

``shards`` is written last, so its presence marks the folder as complete. Row group and page sizes are fixed, and
Parquet's page indexes let a filter on ``doc_id`` or ``offset`` skip all token pages that it does not need.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    greatest,
    least,
    length,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from starcast.llm.columns import pack_rows, text_or_empty, unpack_rows
from starcast.llm.texts import iter_text_slices
from starcast.llm.tokenizer import ENCODE_BYTES, Encoder, append_end_id
from starcast.operators.ordering import add_global_row_number, add_prefix_sums
from starcast.operators.skew import lookup_join

TOKEN_SCHEMA = "offset bigint, n_tokens bigint, tokens array<int>"
RESERVED_COLUMNS = (
    "doc_id",
    "text",
    "shard",
    "offset",
    "n_tokens",
    "tokens",
    "first_token",
    "start",
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Sharding and encoding options. ``shard_bytes`` measures input text; the other sizes measure Parquet output."""

    encoding: str = "dictionary"
    shard_bytes: int = 64 << 20
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10

    def writer_options(self) -> dict[str, str]:
        """Return Parquet writer options. The v2 format uses delta encoding for integers without a dictionary."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("encoding must be 'dictionary' or 'delta'")
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#tokens.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.enable.dictionary#doc_id": "false",
            "parquet.enable.dictionary#offset": "false",
            "parquet.dictionary.page.size": str(4 << 20),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            # Document lengths vary widely, so check sizes every few rows instead of relying on estimates.
            "parquet.page.size.row.check.min": "4",
            "parquet.page.size.row.check.max": "16",
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a folder of token files. ``start`` is a document's offset in the global token stream."""

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Read the shard index, with ``shard, first_token, n_docs, n_tokens`` for each file."""
        return self.spark.read.parquet(f"{self.folder}/shards")

    def documents(self) -> DataFrame:
        """Return the stored documents with their ``start`` offset. ``tokens`` is only read if it is selected."""
        shard_offsets = self.shards().select("shard", "first_token")
        docs = self.spark.read.parquet(f"{self.folder}/tokens").join(
            shard_offsets, "shard"
        )
        return docs.withColumn("start", col("first_token") + col("offset")).drop(
            "first_token"
        )

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return ``doc_id, start, tokens`` for the document slices covering ``[start, end)`` of the token stream."""
        overlapping_shards = self.shards().filter(
            f"first_token < {end} AND first_token + n_tokens > {start}"
        )
        first, last = overlapping_shards.agg(
            *(agg_func(struct("shard", "first_token")) for agg_func in (F.min, F.max))
        ).first()
        predicate = lit(False)
        if first and start < end:
            # Look up the first offset without reading tokens, so the whole predicate can use the page indexes.
            preceding_docs = self.documents().filter(
                f"shard = {first.shard} AND offset <= {start - first.first_token}"
            )
            offset = preceding_docs.agg(F.max("offset")).first()[0] or 0
            predicate = expr(
                f"(shard > {first.shard} OR shard = {first.shard} AND offset >= {offset})"
                f" AND (shard < {last.shard} OR shard = {last.shard} AND offset < {end - last.first_token})"
            )
        slice_start = greatest("start", lit(start))
        tokens = F.slice(
            "tokens",
            slice_start - col("start") + 1,
            least("n_tokens", end - slice_start),
        )
        return (
            self.documents()
            .filter(predicate)
            .select("doc_id", slice_start.alias("start"), tokens.alias("tokens"))
        )


def _range_partition_by_id(df: DataFrame, num_shards: int) -> DataFrame:
    # The source partition id breaks ties between identical rows, so even a skewed id can be split across shards.
    sort_keys = [asc_nulls_last("doc_id"), "offset", "shard"]
    keyed = df.withColumns({"offset": xxhash64("text"), "shard": spark_partition_id()})
    return (
        keyed.repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("offset", "shard")
    )


def restore_stored_order(df: DataFrame) -> DataFrame:
    """Restore the write order of a Parquet table: one partition per file, in file order and then row order.

    A plain scan bin-packs files into partitions by size. A DataFrame not backed by files is returned unchanged.
    """
    try:
        file_metadata = df.metadataColumn("_metadata")
        packed = pack_rows(
            df, file=file_metadata["file_path"], position=file_metadata["row_index"]
        )
    except AnalysisException:
        return df
    files = add_global_row_number(
        packed.select("file").distinct(), [length("file"), "file"], "number"
    )
    with_shard = lookup_join(
        packed, files.selectExpr("file", "int(number - 1) AS shard"), "file"
    ).drop("file")
    return unpack_rows(
        with_shard.repartitionById(max(files.count(), 1), "shard").sortWithinPartitions(
            "position"
        )
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int,
    sort_by_id: bool = True,
    metadata: Sequence[str] = (),
    layout: TokenFileLayout = TokenFileLayout(),
) -> TokenFiles:
    """Tokenize ``doc_id, text`` rows, append ``end_id`` to each document, and write them to a new folder.

    Documents are sorted by ascending id. If ``sort_by_id`` is false, they keep their input order, with one shard per
    partition. The ``metadata`` columns are stored alongside the tokens.

    A null or empty text encodes to just ``end_id``, and long texts are encoded in full. Null ids sort last, ties are
    broken by a hash of the text, and duplicate rows are all written. Empty input produces a readable folder with no
    rows. Other columns are ignored, as are metadata columns with a reserved name.
    """
    spark = docs.sparkSession
    metadata_cols = [name for name in metadata if name.lower() not in RESERVED_COLUMNS]
    df = docs.select("doc_id", *metadata_cols, "text")
    if sort_by_id:
        total_bytes = (
            df.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 0
        )
        df = _range_partition_by_id(
            df,
            max(
                math.ceil(total_bytes / layout.shard_bytes),
                spark.sparkContext.defaultParallelism,
            ),
        )
    df = df.withColumns({"text": text_or_empty("text"), "shard": spark_partition_id()})

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        tokens_written = 0
        for batch in batches:
            passthrough = batch.drop_columns("text")
            for texts in iter_text_slices(batch["text"], ENCODE_BYTES):
                ids = append_end_id(encoder.encode(texts), end_id)
                offsets = ids.offsets.to_numpy().astype(np.int64)
                token_cols = [tokens_written + offsets[:-1], np.diff(offsets), ids]
                yield pa.record_batch(
                    [*passthrough[: len(texts)].columns, *token_cols], schema.names
                )
                passthrough = passthrough[len(texts) :]
                tokens_written = tokens_written + offsets[-1]

    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(TOKEN_SCHEMA)])
    df.mapInArrow(encode_shard, schema).write.options(
        **layout.writer_options()
    ).parquet(f"{folder}/tokens")

    by_shard = spark.read.parquet(f"{folder}/tokens").groupBy("shard")
    shard_sizes = by_shard.agg(
        count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    shard_index = add_prefix_sums(
        shard_sizes, ["shard"], {"first_token": col("n_tokens")}
    )
    shard_index.select("shard", "first_token", "n_docs", "n_tokens").write.parquet(
        f"{folder}/shards"
    )
    return TokenFiles(spark, folder)
