"""List the members of zip archives, check their integrity and detect duplicate content.

Members are compared by the SHA-256 of their uncompressed bytes, so a redelivered file is detected regardless of its
name, date or compression. Members are read in chunks, and only their digests and sizes are shuffled.
"""

import hashlib
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    unhex,
    when,
)

from starcast.operators.skew import lookup_join
from starcast.sources.archives import (
    CHUNK_BYTES,
    DAMAGE_ERRORS,
    ArchiveReader,
    open_archive,
)
from starcast.sources.scratch import materialize

MEMBER_SCHEMA = "member_no int, member string, damaged boolean, packed_bytes bigint, n_bytes bigint, sha256 string"


def _measure_member(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> dict:
    digest, size = hashlib.sha256(), 0
    try:
        with archive.open(member) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                digest.update(chunk)
                size += len(chunk)
    except DAMAGE_ERRORS:
        return {"damaged": True}
    return {
        "damaged": False,
        "packed_bytes": member.compress_size,
        "n_bytes": size,
        "sha256": digest.hexdigest(),
    }


def _list_members(source: BinaryIO) -> Iterator[dict]:
    """Yield one row per file in offset order, so that a streamed archive never needs to seek backwards."""
    try:
        archive = open_archive(source)
    except DAMAGE_ERRORS:
        yield {"damaged": True}
        return
    files = sorted(
        (entry for entry in archive.infolist() if not entry.is_dir()),
        key=lambda entry: entry.header_offset,
    )
    if not files:
        yield {"damaged": False}
    for member_no, member in enumerate(files, 1):
        yield {
            "member_no": member_no,
            "member": member.filename,
            **_measure_member(archive, member),
        }


# Emits one row per file. An archive with no files or an unreadable central directory gets a single placeholder row.
MEMBER_LIST_READER = ArchiveReader(_list_members, MEMBER_SCHEMA)


def mark_duplicates(members: DataFrame, key: str) -> DataFrame:
    """Add ``n_copies``, ``first_<key>`` and ``is_repeat`` to the output of :data:`MEMBER_LIST_READER`.

    ``key`` must uniquely identify an archive. Among members with identical content, the first by ``key`` and
    ``member_no`` is the original and the rest are duplicates. Damaged or empty members are never duplicates and have
    null ``n_copies`` and ``first_<key>``.
    """
    members = materialize(
        members.withColumn("content", when(col("n_bytes") > 0, unhex("sha256")))
    )
    member_id = struct(key, "member_no")
    hashed_members = members.filter(isnotnull("content"))
    hash_stats = hashed_members.groupBy("content").agg(
        count("*").alias("n_copies"), F.min(member_id).alias("first")
    )
    joined = lookup_join(hashed_members, hash_stats, "content").unionByName(
        members.filter(isnull("content")), True
    )
    new_cols = {
        f"first_{key}": col("first")[key],
        "is_repeat": coalesce(member_id != col("first"), lit(False)),
    }
    return joined.withColumns(new_cols).drop("content", "first")
