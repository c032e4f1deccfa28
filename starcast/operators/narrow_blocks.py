"""Block-wise processing of narrow rows, for jobs that shuffle every rating several times.

A few numeric columns take two to three times as much space in Spark's shuffle row format as in compressed columnar
form, and more still in a sort that spills. Each block's rows are therefore shuffled together as Parquet payloads,
and blocks are sized to fit in a single task.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.functions.batches import rebatch, find_runs, sort_with_indices
from starcast.operators.blocks import ROWS_PER_BATCH, partition_by_block
from starcast.operators.skew import HotKeys, find_hot_keys, hot_key_threshold

ROWS_PER_BLOCK = 1_000_000
ROWS_PER_PAYLOAD = 1 << 13
HOT_KEYS_PER_BLOCK = 4


def narrow_block_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of blocks for ``row_count`` rows: at least one per core, unless the input is small."""
    min_blocks = min(
        spark.sparkContext.defaultParallelism,
        row_count // max(hot_key_threshold(spark), 1) + 1,
    )
    return max(min_blocks, math.ceil(row_count / ROWS_PER_BLOCK))


def find_block_hot_keys(df: DataFrame, keys: Sequence[str], row_count: int) -> HotKeys:
    """Find the keys that would take up too large a fraction of a block, given ``row_count`` rows in total."""
    return find_hot_keys(
        df,
        keys,
        row_count
        // narrow_block_count(df.sparkSession, row_count)
        // HOT_KEYS_PER_BLOCK,
    )


def sort_block(table: pa.Table, columns: Sequence[str]) -> pa.Table:
    """Sort a block's rows in ascending order, nulls first."""
    return table.combine_chunks().sort_by(
        [(name, "ascending") for name in columns], null_placement="at_start"
    )


def is_run_start(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``columns``. Comparison is null-safe."""
    is_start = np.arange(len(table)) == 0
    for name in columns if len(table) > 1 else ():
        current = table[name][1:]
        previous = table[name][:-1]
        is_start[1:] |= pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        ).to_numpy()
    return is_start


def _serialize_compressed(table: pa.Table) -> bytes:
    numeric_cols = [
        field.name
        for field in table.schema
        if field.type in (pa.int32(), pa.int64(), pa.float64())
    ]
    string_cols = [field.name for field in table.schema if field.type == pa.string()]
    sink = pa.BufferOutputStream()
    write_options = {
        "compression": "zstd",
        "use_dictionary": string_cols,
        "use_byte_stream_split": numeric_cols,
    }
    pq.write_table(
        table, sink, write_statistics=False, store_schema=False, **write_options
    )
    return sink.getvalue().to_pybytes()


def _serialize_partitions(df: DataFrame, name: str, blocks: int) -> DataFrame:
    batch_size = min(max(ROWS_PER_BATCH, blocks * ROWS_PER_PAYLOAD), ROWS_PER_BLOCK)
    payload_schema = pa.schema(
        {"block": pa.int32(), "name": pa.string(), "parcel": pa.binary()}
    )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, batch_size):
            block_ids, order = sort_with_indices(table["block"].to_numpy())
            data = table.drop_columns("block").combine_chunks()
            for start, count in zip(*find_runs(block_ids)):
                for indices in np.array_split(
                    order[start : start + count], math.ceil(count / ROWS_PER_BATCH)
                ):
                    yield pa.record_batch(
                        [
                            [block_ids[start]],
                            [name],
                            [_serialize_compressed(data.take(indices))],
                        ],
                        payload_schema,
                    )

    return df.mapInArrow(serialize_partition, "block int, name string, parcel binary")


def map_narrow_blocks(
    func: Callable[..., pa.Table], schema: StructType, blocks: int, **tables: DataFrame
) -> DataFrame:
    """Apply ``func`` to each non-empty ``block``, passing the block's rows from each table as a keyword argument."""
    arrow_schemas = {
        name: to_arrow_schema(df.drop("block").schema) for name, df in tables.items()
    }

    def deserialize_table(payloads: pa.Table, name: str) -> pa.Table:
        readers = (
            pa.BufferReader(payload.as_buffer())
            for payload in payloads.filter(pc.field("name") == name)["parcel"]
        )
        parts = [pq.ParquetFile(reader).read(use_threads=False) for reader in readers]
        return (
            pa.concat_tables(parts).combine_chunks().cast(arrow_schemas[name])
            if parts
            else arrow_schemas[name].empty_table()
        )

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payloads = pa.Table.from_batches(list(batches))
        yield from func(
            **{name: deserialize_table(payloads, name) for name in arrow_schemas}
        ).to_batches(ROWS_PER_BATCH)

    payloads_df = reduce(
        DataFrame.unionByName,
        (_serialize_partitions(df, name, blocks) for name, df in tables.items()),
    )
    return (
        partition_by_block(payloads_df, blocks)
        .groupBy("block")
        .applyInArrow(process_block, schema)
    )
