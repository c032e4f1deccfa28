"""Block-partitioned joins for workloads where every rating needs a wide item row.

A regular join copies that row into the next shuffle once per rating. Here users are hashed into blocks of bounded
size, and the row is sent once to each block that rated the item. Rows are shuffled as compressed Arrow tables.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema

from starcast.functions.batches import rebatch

PAIRS_PER_BLOCK = 5_000_000
ROWS_PER_BATCH = 1 << 16

PAYLOAD_SCHEMA = "block int, name string, part int, parcel binary"


def block_count(spark: SparkSession, num_pairs: int) -> int:
    """Return the number of blocks needed for ``num_pairs`` pairs, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(num_pairs / PAIRS_PER_BLOCK)
    )


def block_id_for_key(key: str, num_blocks: int) -> Column:
    """Hash the ``key`` column to a block id."""
    return pmod(F.hash(key), lit(num_blocks))


def partition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Repartition into one partition per ``block``."""
    return df.repartitionById(num_blocks, "block").sortWithinPartitions("block")


def replicate_items_to_blocks(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Replicate each row of ``items`` to every ``block`` in which its ``item_id`` appears in ``pairs``."""
    return items.join(pairs.select("item_id", "block").distinct(), "item_id")


def serialize_tables(block: int, **tables: pa.Table) -> pa.Table:
    """Serialize named Arrow tables, including empty ones, into ``PAYLOAD_SCHEMA`` rows."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    rows = []
    for name, table in tables.items():
        for part, offset in enumerate(range(0, max(len(table), 1), ROWS_PER_BATCH)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                writer.write_table(table.slice(offset, ROWS_PER_BATCH))
            rows.append((block, name, part, sink.getvalue().to_pybytes()))
    types = {
        "block": pa.int32(),
        "name": pa.string(),
        "part": pa.int32(),
        "parcel": pa.binary(),
    }
    return pa.table([list(column) for column in zip(*rows)], pa.schema(types))


def unpack(payloads: pa.Table, name: str) -> pa.Table | None:
    """Deserialize the named table from a block's payloads, or return None if it is absent."""
    row_indices = np.flatnonzero(payloads["name"].to_numpy() == name)
    parts = payloads["part"].to_numpy()
    options = pa.ipc.IpcReadOptions(use_threads=False)
    buffers = (
        payloads["parcel"][i].as_buffer()
        for i in row_indices[np.argsort(parts[row_indices], stable=True)]
    )
    tables = [
        pa.ipc.open_stream(buffer, options=options).read_all() for buffer in buffers
    ]
    return pa.concat_tables(tables) if tables else None


def deserialize_columns(payloads: pa.Table, name: str) -> list[np.ndarray]:
    """Deserialize a numeric table into one NumPy array per column. The table must be present in the payloads."""
    return [column.to_numpy() for column in unpack(payloads, name).columns]


def serialize_rows(df: DataFrame, name: str) -> DataFrame:
    """Serialize all columns except ``block`` into per-block payloads."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, ROWS_PER_BATCH):
            table = table.take(np.argsort(table["block"].to_numpy(), stable=True))
            block_ranges = np.unique(
                table["block"].to_numpy(), return_index=True, return_counts=True
            )
            data = table.drop_columns("block")
            payloads = [
                serialize_tables(block, **{name: data.slice(offset, size)})
                for block, offset, size in zip(*block_ranges)
            ]
            yield from pa.concat_tables(payloads).combine_chunks().to_batches()

    return df.mapInArrow(serialize_partition, PAYLOAD_SCHEMA)


def rechunk_table(table: pa.Table) -> pa.Table:
    """Rechunk the table so that Spark receives at most ``ROWS_PER_BATCH`` rows per batch."""
    return pa.Table.from_batches(table.to_batches(ROWS_PER_BATCH), table.schema)


def map_blocks(
    func: Callable[..., Iterator[pa.Table]],
    schema: str,
    num_blocks: int,
    **tables: DataFrame,
) -> DataFrame:
    """Apply ``func`` to each non-empty block, passing the block id and, by keyword, its rows from each table."""
    arrow_schemas = {
        name: to_arrow_schema(df.drop("block").schema) for name, df in tables.items()
    }

    def process_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        payloads = pa.Table.from_batches(list(batches))
        block_tables = {
            name: unpack(payloads, name) or arrow_schema.empty_table()
            for name, arrow_schema in arrow_schemas.items()
        }
        del payloads
        for result in func(key[0].as_py(), **block_tables):
            yield from result.to_batches(ROWS_PER_BATCH)

    payloads = reduce(
        DataFrame.unionByName, (serialize_rows(df, name) for name, df in tables.items())
    )
    return (
        partition_by_block(payloads, num_blocks)
        .groupBy("block")
        .applyInArrow(process_block, schema)
    )


def prepare_blocks(
    func: Callable[[int, pa.Table], pa.Table], num_blocks: int, df: DataFrame
) -> DataFrame:
    """Build payloads by applying ``func`` to each block's id and rows, partitioned as by :func:`partition_by_block`.

    This uses an aggregate so that Spark preserves the output partitioning. :func:`map_blocks` loses that
    information, which would cause a redundant shuffle.
    """

    @arrow_udf("array<struct<name: string, part: int, parcel: binary>>")
    def process_block(
        block_ids: pa.Array, names: pa.Array, parts: pa.Array, payloads: pa.Array
    ) -> Any:
        result = func(
            block_ids[0].as_py(),
            unpack(
                pa.table({"name": names, "part": parts, "parcel": payloads}), "rows"
            ),
        )
        return result.drop_columns("block").to_pylist()

    payloads = partition_by_block(serialize_rows(df, "rows"), num_blocks)
    result_df = payloads.groupBy("block").agg(
        process_block(*payloads.columns).alias("made")
    )
    return result_df.select("block", inline("made")).sortWithinPartitions("block")
