"""All lines and archives here, the corrupted ones included, are made up for the tests."""

import random
import zipfile
from datetime import datetime

import pytest

from starcast.plans.ingest import (
    ingest_archives,
    ingest_movie_files,
    ingest_rating_files,
    scan_archive_member,
)
from starcast.plans.shared_sql import PARSED_MOVIES_CTE, PARSED_RATINGS_CTE
from starcast.sources import archives, large_files, text
from starcast.sources.store import load_tables
from starcast.sources.tables import read_table
from starcast.streaming.ingest import stream_ingest_rating_files
from tests.samples import MOVIES_MEMBER, RATINGS_MEMBER, build_zip_bytes
from tests.support import (
    assert_same_rows,
    rows_of,
    run_sql,
    session_settings,
    write_tables,
)

EPOCH = datetime(1970, 1, 1)
ALL_NULL_ROW = (None, None, None, None)

ACCEPTED_LINES = {
    "8::315::4.5::1500000000": (8, 315, 4.5, datetime(2017, 7, 14, 2, 40)),
    " 007 :: 2 :: 9.00 :: 0 ": (7, 2, 9.0, EPOCH),
    "1::2::3::9999999999": (1, 2, 3.0, datetime(2286, 11, 20, 17, 46, 39)),
    "1::3::3::1500000000000": (1, 3, 3.0, None),
    "1::4::3::": (1, 4, 3.0, None),
    "1::5::3:::4": (1, 5, 3.0, None),
}
REJECTED_LINES = {
    "": ALL_NULL_ROW,
    "1::2::3": ALL_NULL_ROW,
    "1::2::3::0::web": ALL_NULL_ROW,
    "1::2::3::::": ALL_NULL_ROW,
    "1::2::3:: ::": ALL_NULL_ROW,
    '"1::2::3::0': (None, 2, 3.0, EPOCH),
    "1::2::3,5::0": (1, 2, None, EPOCH),
    "1::2::3.::0": (1, 2, None, EPOCH),
    "1::-2::NaN::0": (1, None, None, EPOCH),
    "\t1::٢::3\u0085::0": (None, None, None, EPOCH),
    f"{'1' * 19}::2::3::0": (None, 2, 3.0, EPOCH),
}


def test_rating_lines_are_parsed_or_rejected(spark, tmp_path):
    file_name = "week 1+2 100%.dat"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / file_name).write_text(
        "\n".join([*ACCEPTED_LINES, *REJECTED_LINES]), encoding="utf-8"
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result = rows_of(
            ingest_rating_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        )
    expected = [(file_name, *values, None) for values in ACCEPTED_LINES.values()]
    expected += [(file_name, *values, line) for line, values in REJECTED_LINES.items()]
    assert sorted(result, key=repr) == sorted(expected, key=repr)
    saved = load_tables(spark, str(tmp_path / "out"))
    assert saved["ratings"].count() == len(ACCEPTED_LINES)
    assert set(rows_of(saved["rejected_rating_lines"])) == {
        (file_name, line) for line in REJECTED_LINES
    }


def test_movie_titles_are_preserved_verbatim(spark, tmp_path):
    lines = {
        '42::Harbour, The: "Ünï" 港 (1999) ::Drama|Heist': (
            42,
            'Harbour, The: "Ünï" 港 (1999) ',
            "Drama|Heist",
        ),
        " 3 ::Short": (3, "Short", ""),
        "4::a::b::c": (4, "a", "b::c"),
        "x::a:::b": (None, "a", ":b"),
        "": (None, "", ""),
    }
    (tmp_path / "movies.dat").write_text(
        "".join(f"{line}\r\n" for line in lines), encoding="utf-8"
    )
    assert sorted(
        rows_of(ingest_movie_files(spark, str(tmp_path))), key=repr
    ) == sorted(lines.values(), key=repr)


def test_parsers_match_sql_reference_on_fuzzed_lines(spark, tmp_path):
    rng = random.Random(5)

    def generate_fuzzed_line():
        tokens = ["12", "::", "345", "::", "4", ".5", "::", "1500000000"]
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(tokens) + 1)
            tokens[position : position + rng.randrange(2)] = [
                rng.choice([*" :.0-+eé\t\u2028", "", "::", "9" * 16])
            ]
        return "".join(tokens)

    lines = [("a.dat", line_no, generate_fuzzed_line()) for line_no in range(5000)]
    input_dir = write_tables(tmp_path, rating_lines=lines, movie_lines=lines)
    lines_df = read_table(spark, input_dir, "rating_lines").select("line_text")
    reference_queries = {
        text.accepted_ratings: "SELECT user_id, item_id, rating, rated_at FROM parsed_ratings WHERE accepted",
        text.parse_rating_lines: """SELECT user_id, item_id, rating, rated_at,
                                    if(accepted, NULL, line_text) AS rejected_text FROM parsed_ratings""",
        text.accepted_movies: "SELECT item_id, title, genres FROM parsed_movies WHERE item_id IS NOT NULL",
    }
    for parse, query in reference_queries.items():
        assert_same_rows(
            parse(lines_df),
            run_sql(
                input_dir, f"WITH {PARSED_RATINGS_CTE}, {PARSED_MOVIES_CTE} {query}"
            ),
        )


def sample_archives():
    valid_zip = build_zip_bytes(
        {
            RATINGS_MEMBER: b"1::2::3::4\r\n\rbad\xff\n1::2::3::4",
            MOVIES_MEMBER: "2::Ü::Drama\nx\n",
        }
    )
    uncompressed_zip = build_zip_bytes(
        {RATINGS_MEMBER: "1::2::3::4\n", MOVIES_MEMBER: "2::Title::Drama\n"},
        zipfile.ZIP_STORED,
    )
    return {
        "sound.zip": valid_zip,
        "sent again.zip": valid_zip,
        "partial.zip": build_zip_bytes(
            {RATINGS_MEMBER: "", "export/old/movies.dat": "9::Old::Drama\n"}
        ),
        "cut.zip": valid_zip[:-30],
        "checksum.zip": uncompressed_zip.replace(b"Title", b"Tytle"),
        "text.zip": b"not an archive",
        "empty.zip": None,
    }


def test_archive_members_are_read_as_numbered_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "CHUNK_BYTES", 8)
    rows = [
        (archive_id, *archive)
        for archive_id, archive in enumerate(sample_archives().items())
    ]
    expected_lines = [(MOVIES_MEMBER, 1, "2::Ü::Drama"), (MOVIES_MEMBER, 2, "x")]
    rating_lines = ["1::2::3::4", "", "bad�", "1::2::3::4"]
    expected_lines += [
        (RATINGS_MEMBER, line_no, line) for line_no, line in enumerate(rating_lines, 1)
    ]
    lines_df = scan_archive_member(spark, write_tables(tmp_path, rating_archives=rows))
    assert rows_of(lines_df) == [
        (archive_id, *line) for archive_id in (0, 1) for line in expected_lines
    ]
    custom_folder_df = scan_archive_member(
        spark, str(tmp_path), member_folder="export/old"
    )
    assert rows_of(custom_folder_df) == [
        (2, "export/old/movies.dat", 1, "9::Old::Drama")
    ]


@pytest.mark.parametrize(
    "job",
    [
        ingest_rating_files,
        ingest_movie_files,
        ingest_archives,
        stream_ingest_rating_files,
    ],
)
def test_hidden_files_are_logged_and_recorded_as_skipped(spark, tmp_path, caplog, job):
    (input_dir := tmp_path / "in").mkdir()
    for name, content in {
        "a.dat": "1\n",
        "_b.dat": "22\n",
        ".c": "3\n",
        "_SUCCESS": "",
    }.items():
        (input_dir / name).write_text(content)
    assert job(
        spark, str(input_dir), str(tmp_path / "out")
    ).count() == 1 and caplog.messages[-1].endswith(": .c, _b.dat")
    skipped_df = load_tables(spark, str(tmp_path / "out"))["skipped_files"]
    assert rows_of(skipped_df) == [
        (str(input_dir), ".c", 2),
        (str(input_dir), "_b.dat", 3),
    ]


def test_streamed_multi_split_archives_match_whole_file_reads_on_viewfs(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    ratings = "".join(
        f"{rng.getrandbits(40)}::{item_id}::4::0\r\n" for item_id in range(20_000)
    )
    members = {
        "other": rng.randbytes(50_000),
        RATINGS_MEMBER: ratings,
        MOVIES_MEMBER: "2::Ü::Drama\n" * 900,
    }
    deflated_zip = build_zip_bytes(members)
    uncompressed_zip = build_zip_bytes(members, zipfile.ZIP_STORED)
    zip_with_comment = deflated_zip[:-2] + b"\x02\x00\n\n"
    files = {
        "deflated": deflated_zip,
        "stored": uncompressed_zip,
        "ends in a line end": zip_with_comment,
    }
    files |= {
        "late": uncompressed_zip.replace(b"Drama", b"Drame", 1),
        "cut": uncompressed_zip[:-9],
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./mount", tmp_path.as_uri()
    )

    ingest_archives(spark, "viewfs://exports/mount/in", str(tmp_path / "whole"))
    monkeypatch.setattr(archives, "LARGEST_READ_WHOLE", 1000)
    monkeypatch.setattr(large_files, "PIECE_BYTES", 3000)
    monkeypatch.setattr(large_files, "TAIL_BYTES", 70_000)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "64k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        ingest_archives(spark, "viewfs://exports/mount/in", str(tmp_path / "streamed"))
    whole_file_tables, streamed_tables = (
        load_tables(spark, str(tmp_path / name)) for name in ("whole", "streamed")
    )
    assert (
        rows_of(streamed_tables["damaged_archives"]) == [("cut",), ("late",)]
        and streamed_tables["ratings"].count() == 60_000
    )
    for name in whole_file_tables.entries:
        assert_same_rows(streamed_tables[name], whole_file_tables[name])


@pytest.mark.parametrize(
    "largest_read_whole", [1 << 20, 0], ids=["as bytes", "as streams"]
)
def test_archive_ingest_reports_every_archive_and_is_idempotent(
    spark, tmp_path, monkeypatch, largest_read_whole
):
    monkeypatch.setattr(archives, "LARGEST_READ_WHOLE", largest_read_whole)
    (tmp_path / "in").mkdir()
    for name, content in sample_archives().items():
        (tmp_path / "in" / name).write_bytes(content or b"")
    for _ in range(2):
        summary_df = ingest_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    corrupt_files = ["checksum.zip", "cut.zip", "empty.zip", "text.zip"]
    assert {name: stats for name, *stats in summary_df.collect()} == {
        "sound.zip": [False, 4, 2, 2, 1],
        "sent again.zip": [False, 4, 2, 2, 1],
        "partial.zip": [False, 0, 0, None, None],
        **{name: [True, *ALL_NULL_ROW] for name in corrupt_files},
    }
    saved = load_tables(spark, str(tmp_path / "out"))
    assert rows_of(saved["damaged_archives"]) == [(name,) for name in corrupt_files]
    expected_counts = {
        "ratings": 4,
        "movies": 2,
        "rejected_rating_lines": 4,
        "rejected_movie_lines": 2,
    }
    assert {name: saved[name].count() for name in expected_counts} == expected_counts
