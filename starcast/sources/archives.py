"""Read text members from zip archives.

Compressed members are not splittable, so the unit of parallelism is the archive. Members are streamed in
bounded-size chunks and never fully decompressed in memory. All I/O goes through Spark's own readers, using the
session's file systems and credentials.
"""

import io
import lzma
import posixpath
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.sources.filesystem import list_hidden_files, list_input_files
from starcast.sources.large_files import (
    TAIL_BYTES,
    StreamedFile,
    read_file_chunks,
    streamed_files,
)
from starcast.sources.text import source_file_name

MEMBER_FOLDER = "export"

# Archives up to this size are loaded into a task whole. Larger ones are streamed to it in chunks.
LARGEST_READ_WHOLE = 64 << 20

CHUNK_BYTES = 1 << 20
# Estimated per-row overhead in a batch, excluding the row's lines.
ROW_BYTES = 128
CHUNK_SCHEMA = (
    "damaged boolean, member string, first_line_no bigint, lines array<string>"
)

# Exceptions raised by zipfile and its codecs on truncated, corrupt, encrypted or unsupported data.
DAMAGE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def member_names(member_folder: str = MEMBER_FOLDER) -> tuple[str, str]:
    """Return the paths of the ratings and movies members under ``member_folder`` in an archive."""
    return posixpath.join(member_folder, "ratings.dat"), posixpath.join(
        member_folder, "movies.dat"
    )


def open_archive(source: BinaryIO) -> zipfile.ZipFile:
    """Open an archive and read its central directory. Raises one of ``DAMAGE_ERRORS`` if it is missing or corrupt."""
    archive = zipfile.ZipFile(source)
    if isinstance(source, StreamedFile) and source.head_was_read:
        raise MemoryError(
            f"an archive's list of members takes more than {TAIL_BYTES} bytes"
        )
    return archive


def _read_chunks(source: BinaryIO, members: Sequence[str]) -> Iterator[dict]:
    """Yield chunks of lines in a single pass. If the archive is corrupt, the last chunk is flagged ``damaged``."""
    try:
        archive = open_archive(source)
        yield {"damaged": False, "lines": []}
        entries = map(archive.getinfo, set(members) & set(archive.namelist()))
        for member in sorted(entries, key=lambda entry: entry.header_offset):
            base_row, line_no = {"damaged": False, "member": member.filename}, 1
            yield {**base_row, "first_line_no": line_no, "lines": []}
            with io.TextIOWrapper(
                archive.open(member), encoding="utf-8", errors="replace"
            ) as stream:
                while lines := [
                    line.removesuffix("\n") for line in stream.readlines(CHUNK_BYTES)
                ]:
                    yield {**base_row, "first_line_no": line_no, "lines": lines}
                    line_no += len(lines)
    except DAMAGE_ERRORS:
        yield {"damaged": True, "lines": []}


def _is_valid_archive(content: bytes, members: Sequence[str]) -> bool:
    """Return whether every requested member present in the archive decompresses and passes its CRC check."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for member in set(members) & set(archive.namelist()):
            with archive.open(member) as stream:
                while stream.read(CHUNK_BYTES):
                    pass
    except DAMAGE_ERRORS:
        return False
    return True


def _iter_binary_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[object, BinaryIO]]:
    for batch in batches:
        for key_value, zip_bytes in zip(*batch.columns):
            yield key_value.as_py(), io.BytesIO(zip_bytes.as_py() or b"")


@dataclass(frozen=True)
class ArchiveReader:
    """Applies ``rows_of`` to archives stored in tables or files, producing rows that match ``schema``."""

    rows_of: Callable[[BinaryIO], Iterator[dict]]
    schema: str

    def read_stored(self, archives: DataFrame, key: str) -> DataFrame:
        """Read each archive in the ``zip_bytes`` column, prefixing its rows with ``key``. Null is an empty file."""
        return self._read(archives.select(key, "zip_bytes"), key, _iter_binary_files)

    def read_streamed(self, file_chunks: DataFrame) -> DataFrame:
        """Read each archive streamed by :func:`read_file_chunks`, prefixing its rows with ``file_name``."""
        return self._read(file_chunks, "file_name", streamed_files)

    def _read(self, df: DataFrame, key: str, iter_sources: Callable) -> DataFrame:
        schema = StructType([df.schema[key], *StructType.fromDDL(self.schema)])
        arrow_schema = to_arrow_schema(schema)
        read_rows = self.rows_of

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, batch_bytes = [], 0
            for key_value, source in iter_sources(batches):
                for row in read_rows(source):
                    rows.append({key: key_value, **row})
                    lines = row.get("lines", ())
                    batch_bytes += ROW_BYTES + len(lines) + sum(map(len, lines))
                    if batch_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        return df.mapInArrow(read_batches, schema)


def _read_validated_chunks(source: BinaryIO, members: Sequence[str]) -> Iterator[dict]:
    """Like :func:`_read_chunks`, but validate an in-memory archive before yielding any of its lines."""
    is_damaged = isinstance(source, io.BytesIO) and not _is_valid_archive(
        source.getvalue(), members
    )
    return _read_chunks(io.BytesIO() if is_damaged else source, members)


def _text_reader(members: Sequence[str]) -> ArchiveReader:
    return ArchiveReader(partial(_read_validated_chunks, members=members), CHUNK_SCHEMA)


def unpack(archives: DataFrame, key: str, members: Sequence[str]) -> DataFrame:
    """Unpack each row's ``zip_bytes`` into rows of ``key, damaged, member, first_line_no, lines``.

    Every archive, and every requested member present in a valid archive, produces at least one row, so damaged,
    missing and empty inputs can be distinguished. A damaged archive yields no lines. Lines end at LF, CRLF or CR.
    """
    return _text_reader(members).read_stored(archives, key)


@dataclass(frozen=True)
class ArchiveFolder:
    """A folder of archives. ``files`` holds ``file_name, length, modified_at, zip_bytes`` for each non-empty file."""

    folder: str
    files: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "ArchiveFolder":
        """List the archives in a folder without reading their contents."""
        files = spark.read.format("binaryFile").load(folder)
        files = files.select(
            source_file_name(), "length", "modificationTime", "content"
        )
        return cls(
            folder, files.toDF("file_name", "length", "modified_at", "zip_bytes")
        )

    def names(self) -> DataFrame:
        """Return the ``file_name`` of every archive, including zero-byte files, for which Spark produces no row."""
        return list_input_files(self.files).select(
            source_file_name(substring_index("location", "/", -1))
        )

    def skipped(self) -> DataFrame:
        """Return the hidden files that Spark skips in this folder. See :func:`list_hidden_files`."""
        return list_hidden_files(self.files.sparkSession, self.folder)

    def read(self, reader: ArchiveReader, tasks: int) -> DataFrame:
        """Read non-empty archives, keyed by ``file_name``. Small ones are coalesced into ``tasks`` partitions."""
        small_files = self.files.where(col("length") <= LARGEST_READ_WHOLE).coalesce(
            tasks
        )
        large_file_chunks = read_file_chunks(
            self.files.sparkSession, self.folder, LARGEST_READ_WHOLE
        )
        return reader.read_stored(small_files, "file_name").union(
            reader.read_streamed(large_file_chunks)
        )

    def unpack(self, members: Sequence[str], tasks: int) -> DataFrame:
        """Like :func:`unpack`, keyed by ``file_name``. Small archives are coalesced into ``tasks`` partitions.

        A large archive is streamed in a single pass, so it may yield lines before the row that flags it as damaged.
        """
        return self.read(_text_reader(members), tasks)


def explode_member_lines(chunks: DataFrame, key: str) -> DataFrame:
    """Explode :func:`unpack` output into ``key, damaged, member, line_no, line_text``, with nulls for empty chunks."""
    lines = chunks.select("*", posexplode_outer("lines").alias("offset", "line_text"))
    return lines.selectExpr(
        key, "damaged", "member", "first_line_no + offset AS line_no", "line_text"
    )
