"""Stream binary files of any size into a task, using Spark's readers so that any supported file system works.

Spark's whole-file reader loads each file into a single array, which is limited to 2 GiB and runs out of memory well
before that. The text reader has no such limit, reads splits in parallel and preserves the raw bytes. Each file is
therefore read as lines regardless of format, concatenated into chunks, and shuffled to a single task in order.
"""

import io
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from starcast.functions.batches import bounded_slices
from starcast.sources.text import source_file_name

PIECE_BYTES = 1 << 20
# Size of the file tail that is sent first and buffered for random access. Formats like zip store their index there.
TAIL_BYTES = 64 << 20

LINE_END = b"\n"
PIECE_SCHEMA = (
    "file_name string, length bigint, split bigint, place bigint, content binary"
)

# A task receives each file in this order: the sizes of the head chunks, the tail chunks, then the head chunks.
HEAD_SIZES, TAIL, HEAD = range(3)


class StreamedFile(io.RawIOBase):
    """A file-like object with random access to its tail and forward-only access to its head (all preceding bytes)."""

    def __init__(self, head_chunks: Iterator[bytes], head_length: int, tail: bytes):
        self._head = head_chunks
        self._head_length = head_length
        self._tail = tail
        self._piece = b""
        self._piece_start = 0
        self._position = 0

    @property
    def head_was_read(self) -> bool:
        """Whether any of the head has been read, in which case earlier chunks may no longer be available."""
        return bool(self._piece)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset + (0, self._position, self._head_length + len(self._tail))[whence]
        )
        if position < 0:
            raise OSError("seek before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: bytearray) -> int:
        bytes_read = 0
        while data := self._ahead()[: len(buffer) - bytes_read]:
            buffer[bytes_read : bytes_read + len(data)] = data
            bytes_read, self._position = bytes_read + len(data), self._position + len(
                data
            )
        return bytes_read

    def _ahead(self) -> memoryview:
        """Return the bytes from the current position to the end of the chunk that contains it."""
        if self._position >= self._head_length:
            return memoryview(self._tail)[self._position - self._head_length :]
        if self._position < self._piece_start:
            raise OSError("this part of the file has already streamed past")
        while self._position >= self._piece_start + len(self._piece):
            self._piece_start, self._piece = self._piece_start + len(self._piece), next(
                self._head
            )
        return memoryview(self._piece)[self._position - self._piece_start :]


def read_file_chunks(spark: SparkSession, folder: str, larger_than: int) -> DataFrame:
    """Read the files in ``folder`` that exceed ``larger_than`` bytes as chunk rows for :func:`streamed_files`."""

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_source, offset = None, 0
        for batch in batches:
            split_keys = np.stack(
                [batch["file_name"].dictionary_encode().indices, batch["split"]]
            )
            starts = np.flatnonzero(np.diff(split_keys, prepend=-1).any(axis=0))
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                source = batch[start : start + 1].drop_columns("line").to_pydict()
                lines = batch["line"][start:end]
                if source != current_source:
                    current_source = source
                    offset = source["split"][0]
                for chunk_slice in bounded_slices(
                    pc.binary_length(lines).to_numpy() + 1, PIECE_BYTES
                ):
                    content = LINE_END.join([*np.asarray(lines[chunk_slice]), b""])
                    yield pa.record_batch(
                        {**source, "place": [offset], "content": [content]}
                    )
                    offset += len(content)

    lines = spark.read.text(folder, lineSep=LINE_END.decode()).filter(
        col("_metadata.file_size") > larger_than
    )
    metadata = (
        source_file_name(),
        expr("_metadata.file_size AS length"),
        expr("_metadata.file_block_start AS split"),
    )
    chunks = lines.select(
        *metadata, col("value").cast("binary").alias("line")
    ).mapInArrow(concat_lines, PIECE_SCHEMA)
    # A split's first line starts just after the split boundary, so `place` is an order-preserving lower-bound offset.
    phases = f"explode(if(place + length(content) > length - {TAIL_BYTES}, array({TAIL}), array({HEAD_SIZES}, {HEAD})))"
    tagged_df = chunks.selectExpr("*", f"{phases} AS turn", "length(content) AS size")
    tagged_df = tagged_df.withColumn(
        "content", when(col("turn") != HEAD_SIZES, col("content"))
    )
    sorted_df = tagged_df.repartition("file_name").sortWithinPartitions(
        "file_name", "turn", "split", "place"
    )
    return sorted_df.select("file_name", "turn", "length", "size", "content")


def streamed_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, StreamedFile]]:
    """Yield ``(name, stream)`` per file in a :func:`read_file_chunks` partition. Advancing invalidates the stream."""
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for file_name, chunks in groupby(rows, itemgetter("file_name")):
        head_chunks = iter(())
        head_length = 0
        tail = bytearray()
        for chunk in chunks:
            if chunk["turn"] == HEAD_SIZES:
                head_length += chunk["size"]
            elif chunk["turn"] == TAIL:
                # Truncate to the file length: a newline was appended to the last line even if it had none.
                tail += chunk["content"][: chunk["length"] - head_length - len(tail)]
            else:
                head_chunks = map(itemgetter("content"), chain([chunk], chunks))
                break
        yield file_name, StreamedFile(head_chunks, head_length, tail)
