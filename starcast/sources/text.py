"""Read and parse headerless rating and movie files: ``user::movie::rating::seconds`` and ``movie::title::genres``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, replace, size, split, url_decode, when

from starcast.functions.parsing import (
    DELIMITER,
    parse_validated_rating_line,
    is_movie_line,
    is_rating_line,
    parse_epoch_seconds,
    parse_id,
    parse_rating,
    split_fixed,
)
from starcast.functions.ratings import RATING_COLUMNS
from starcast.sources.tables import stream_reader

LINE_SCHEMA = "line_text string"


def source_file_name(encoded_name: Column | str = "_metadata.file_name") -> Column:
    """Return the base name of each row's source file."""
    # Spark percent-encodes the name but leaves plus signs as is, which url_decode would turn into spaces.
    return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the non-hidden files in ``folder`` as ``file_name, line_text``. Large files are split."""
    return (
        spark.read.schema(LINE_SCHEMA)
        .text(folder)
        .select(source_file_name(), "line_text")
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like :func:`read_lines`, but as a stream that picks up new files as they arrive."""
    return (
        stream_reader(spark, LINE_SCHEMA, files_per_batch)
        .text(folder)
        .select(source_file_name(), "line_text")
    )


def _origin(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "line_text"]


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into four typed columns plus ``rejected_text``, which is null for valid lines.

    Lines without exactly four fields parse to nulls. An invalid timestamp alone does not reject a line.
    """
    line = col("line_text")
    fields = split(line, DELIMITER)
    return (
        lines.withColumn("fields", when(size(fields) == len(RATING_COLUMNS), fields))
        .withColumns(
            {
                "user_id": parse_id(get("fields", 0)),
                "item_id": parse_id(get("fields", 1)),
                "rating": parse_rating(get("fields", 2)),
                "rated_at": parse_epoch_seconds(get("fields", 3)),
            }
        )
        .select(
            *_origin(lines),
            *RATING_COLUMNS,
            when(~is_rating_line(line), line).alias("rejected_text")
        )
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Add ``item_id`` (null if malformed) and the raw ``title`` and ``genres`` fields."""
    item_id, title, genres = split_fixed(col("line_text"), 3)
    return lines.withColumns(
        {"item_id": parse_id(item_id), "title": title, "genres": genres}
    )


def parse_valid_ratings(lines: DataFrame) -> DataFrame:
    """Parse already validated rating lines into typed columns, keeping the source metadata."""
    return lines.withColumns(
        dict(zip(RATING_COLUMNS, parse_validated_rating_line(col("line_text"))))
    ).drop("line_text")


def accepted_ratings(lines: DataFrame) -> DataFrame:
    """Filter to valid rating lines and parse them into typed columns, keeping the source metadata."""
    return parse_valid_ratings(lines.filter(is_rating_line(col("line_text"))))


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the rating lines that fail validation, unchanged."""
    return lines.filter(~is_rating_line(col("line_text")))


def accepted_movies(lines: DataFrame) -> DataFrame:
    """Filter to movie lines with a valid ID and parse them into typed columns, keeping the source metadata."""
    return parse_movie_lines(lines.filter(is_movie_line(col("line_text")))).drop(
        "line_text"
    )


def rejected_movie_lines(lines: DataFrame) -> DataFrame:
    """Return the movie lines that fail validation, unchanged."""
    return lines.filter(~is_movie_line(col("line_text")))
