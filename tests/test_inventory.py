"""All archives here, the corrupted ones included, are made up for the tests."""

import hashlib
import io
import random
import zipfile
from collections import Counter

import pyarrow.parquet as pq

from starcast.plans.ingest import archive_folder_inventory, archive_inventory
from starcast.sources import archives, large_files
from tests.samples import build_zip_bytes
from tests.support import write_tables

RATINGS = b"1::2::3::4\n" * 50
MOVIES = b"2::Title::Drama\n"
NOISE = random.Random(1).randbytes(150_000)
UNCOMPRESSED_ZIP = build_zip_bytes(
    {"a": RATINGS, "b": MOVIES, "noise": NOISE}, zipfile.ZIP_STORED
)
ARCHIVES = [
    UNCOMPRESSED_ZIP.replace(b"Title", b"Tytle"),
    build_zip_bytes(
        {
            "folder/": "",
            "renamed": RATINGS,
            "nothing": "",
            "b": MOVIES,
            "b again": MOVIES,
        }
    ),
    build_zip_bytes({"nothing": ""}),
    build_zip_bytes({}),
    UNCOMPRESSED_ZIP[:-30],
    None,
]
COLUMNS = ["member_no", "member", "damaged", "n_bytes", "n_copies", "is_repeat"]
# Each row holds the archive ID, the ID of the first archive with the same member content, and then COLUMNS.
EXPECTED = [
    (0, 0, 1, "a", False, 550, 2, False),
    (0, None, 2, "b", True, None, None, False),
    (0, 0, 3, "noise", False, 150_000, 1, False),
    (1, 0, 1, "renamed", False, 550, 2, True),
    (1, None, 2, "nothing", False, 0, None, False),
    (1, 1, 3, "b", False, 16, 2, False),
    (1, 1, 4, "b again", False, 16, 2, True),
    (2, None, 1, "nothing", False, 0, None, False),
    (3, None, None, None, False, None, None, False),
    (4, None, None, None, True, None, None, False),
    (5, None, None, None, True, None, None, False),
]


def test_validates_each_member_and_detects_duplicates_regardless_of_name_or_compression(
    spark, tmp_path, as_if_large
):
    rows = [
        (archive_id, f"{archive_id}.zip", content)
        for archive_id, content in enumerate(ARCHIVES)
    ]
    inventory_df = archive_inventory(
        spark, write_tables(tmp_path, rating_archives=rows)
    )
    assert Counter(
        map(
            tuple,
            inventory_df.select("archive_id", "first_archive_id", *COLUMNS).collect(),
        )
    ) == Counter(EXPECTED)


def test_folder_inventory_with_streamed_archives_matches_table_inventory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "LARGEST_READ_WHOLE", 1000)
    monkeypatch.setattr(large_files, "PIECE_BYTES", 3000)
    monkeypatch.setattr(large_files, "TAIL_BYTES", 70_000)
    for archive_id, content in enumerate(ARCHIVES):
        (tmp_path / str(archive_id)).write_bytes(content or b"")
    inventory_df = archive_folder_inventory(spark, str(tmp_path))
    actual_df = inventory_df.selectExpr(
        "int(file_name)", "int(first_file_name)", *COLUMNS
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(EXPECTED)


def compute_reference_digests(content):
    """Yield the name and SHA-256 digest of each readable archive member."""
    if zipfile.is_zipfile(io.BytesIO(content or b"")):
        archive = zipfile.ZipFile(io.BytesIO(content))
        for member in archive.infolist():
            try:
                if not member.is_dir():
                    yield member.filename, hashlib.sha256(
                        archive.read(member)
                    ).hexdigest()
            except archives.DAMAGE_ERRORS:
                continue


def test_service_archive_inventory_matches_zipfile_reference(spark, data_dir):
    archive_rows = pq.read_table(f"{data_dir}/rating_archives.parquet").to_pylist()
    expected = [
        (row["archive_id"], *member)
        for row in archive_rows
        for member in compute_reference_digests(row["zip_bytes"])
    ]
    actual = archive_inventory(spark, data_dir).collect()
    assert sorted(
        (row.archive_id, row.member, row.sha256) for row in actual if row.sha256
    ) == sorted(expected)
    assert {row.archive_id for row in actual} == {
        row["archive_id"] for row in archive_rows
    }
    deduplicated_digests = [
        row.sha256 for row in actual if row.n_bytes and not row.is_repeat
    ]
    assert sorted(deduplicated_digests) == sorted(
        {row.sha256 for row in actual if row.n_bytes}
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert archive_inventory(spark, empty_dir).collect() == []
