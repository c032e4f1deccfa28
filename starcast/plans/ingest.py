"""Jobs that ingest text files and zip archives into typed tables. Bad input is quarantined and never fails the job.

Every ingest job writes ``skipped_files``, listing files that Spark ignores because their names start with ``_`` or ``.``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, lit, when

from starcast.functions.parsing import is_movie_line, is_rating_line
from starcast.operators.skew import lookup_join, spread, default_task_count
from starcast.sources import archives, text
from starcast.sources.filesystem import list_hidden_files
from starcast.sources.inventory import MEMBER_LIST_READER, mark_duplicates
from starcast.sources.scratch import materialize, output_folder
from starcast.sources.store import save_tables
from starcast.sources.tables import read_table

__all__ = [
    "ingest_rating_files",
    "ingest_movie_files",
    "ingest_archives",
    "scan_archive_member",
    "archive_inventory",
    "archive_folder_inventory",
]


def ingest_rating_files(
    spark: SparkSession, rating_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse a directory of rating files into the ``ratings`` and ``rejected_rating_lines`` tables.

    Returns every line with the values that could be parsed from it. ``rejected_text`` is set for rejected lines.
    """
    lines = text.read_lines(spark, rating_dir)
    tables = {
        "ratings": text.accepted_ratings(lines),
        "rejected_rating_lines": text.rejected_rating_lines(lines),
        "skipped_files": list_hidden_files(spark, rating_dir),
    }
    saved = save_tables(spark, output_folder(spark, output_dir, "rating-files"), tables)
    rejected = text.parse_rating_lines(saved["rejected_rating_lines"])
    return saved["ratings"].unionByName(rejected, allowMissingColumns=True)


def ingest_movie_files(
    spark: SparkSession, movie_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse a directory of movie files into the ``movies`` table, one row per line, leaving titles unchanged."""
    movies = text.parse_movie_lines(text.read_lines(spark, movie_dir)).select(
        "item_id", "title", "genres"
    )
    tables = {"movies": movies, "skipped_files": list_hidden_files(spark, movie_dir)}
    return save_tables(spark, output_folder(spark, output_dir, "movie-files"), tables)[
        "movies"
    ]


def _summarize_archives(
    lines: DataFrame, file_names: DataFrame, ratings_member: str, movies_member: str
) -> DataFrame:
    def count_lines(member: str, condition: Column) -> Column:
        line_count = F.sum(
            when(col("member") == member, when(condition, 1).otherwise(0))
        )
        return when(~bool_or("damaged"), line_count)

    return (
        lines.select("file_name", "damaged", "member", "usable")
        .unionByName(file_names, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            coalesce(bool_or("damaged"), lit(True)).alias("damaged"),
            count_lines(ratings_member, isnotnull("usable")).alias("n_rating_lines"),
            count_lines(ratings_member, col("usable")).alias("n_ratings"),
            count_lines(movies_member, isnotnull("usable")).alias("n_movie_lines"),
            count_lines(movies_member, col("usable")).alias("n_movies"),
        )
    )


def archive_tables(
    folder: archives.ArchiveFolder, member_folder: str
) -> dict[str, DataFrame]:
    """Build the typed tables, reject tables and per-archive summary. Each line is extracted and validated once."""
    members = archives.member_names(member_folder)
    line = col("line_text")
    # Batch small archives into shared tasks, then repartition the text so that a large archive is parsed in parallel.
    chunks = folder.unpack(members, default_task_count(folder.files.sparkSession))
    is_valid = when(col("member") == members[0], is_rating_line(line)).otherwise(
        is_movie_line(line)
    )
    lines = archives.explode_member_lines(
        spread(chunks, "file_name", "first_line_no"), "file_name"
    )
    lines = materialize(lines.withColumn("usable", when(line.isNotNull(), is_valid)))
    summary = materialize(_summarize_archives(lines, folder.names(), *members))
    corrupt = materialize(summary.filter("damaged").select("file_name"))

    def filter_lines(member: str, valid: bool) -> DataFrame:
        subset = lines.filter((col("member") == member) & (col("usable") == valid))
        return lookup_join(
            subset.select("file_name", "line_no", "line_text"),
            corrupt,
            "file_name",
            "left_anti",
            lines,
        )

    return {
        "ratings": text.parse_valid_ratings(filter_lines(members[0], True)),
        "movies": text.parse_movie_lines(filter_lines(members[1], True)).drop(
            "line_text"
        ),
        "rejected_rating_lines": filter_lines(members[0], False),
        "rejected_movie_lines": filter_lines(members[1], False),
        "damaged_archives": corrupt,
        "skipped_files": folder.skipped(),
        "archives": summary,
    }


def ingest_archives(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    member_folder: str = archives.MEMBER_FOLDER,
) -> DataFrame:
    """Extract a directory of zipped exports into ``ratings`` and ``movies``, quarantining invalid input.

    Returns one row per archive with a ``damaged`` flag and each member's total and valid line counts. The counts
    are null for a corrupt archive and for a missing member.
    """
    tables = archive_tables(
        archives.ArchiveFolder.open(spark, archive_dir), member_folder
    )
    return save_tables(spark, output_folder(spark, output_dir, "archives"), tables)[
        "archives"
    ]


def scan_archive_member(
    spark: SparkSession, data_dir: str, member_folder: str = archives.MEMBER_FOLDER
) -> DataFrame:
    """Read the rating and movie members of every intact archive in ``rating_archives`` as numbered lines."""
    archives_df = read_table(spark, data_dir, "rating_archives")
    chunks = archives.unpack(
        archives_df, "archive_id", archives.member_names(member_folder)
    )
    return (
        archives.explode_member_lines(chunks, "archive_id")
        .filter("line_text IS NOT NULL")
        .drop("damaged")
    )


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every member of every archive in ``rating_archives``, to detect corruption and duplicate deliveries.

    Ingesting a duplicate member would double-count its ratings. Members are checked independently, so intact members
    of a partly corrupt archive are reported as intact. An archive with no readable members has one row with a null
    member.
    """
    archives_df = read_table(spark, data_dir, "rating_archives")
    return mark_duplicates(
        MEMBER_LIST_READER.read_stored(archives_df, "archive_id"), "archive_id"
    )


def archive_folder_inventory(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List members like ``archive_inventory``, for a directory of archives of any size, keyed by ``file_name``."""
    folder = archives.ArchiveFolder.open(spark, archive_dir)
    empty = (
        folder.names()
        .join(folder.files, "file_name", "left_anti")
        .withColumn("damaged", lit(True))
    )
    members = folder.read(MEMBER_LIST_READER, default_task_count(spark)).unionByName(
        empty, allowMissingColumns=True
    )
    return mark_duplicates(members, "file_name")
