"""Readers for the rating service's input tables: ``<data_dir>/<name>.parquet``, each a file or a folder of files."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starcast.functions.ratings import is_valid_rating

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz",
    "movies": "item_id bigint, title string, genres string",
    "rating_lines": "file_name string, line_no bigint, line_text string",
    "movie_lines": "file_name string, line_no bigint, line_text string",
    "rating_archives": "archive_id bigint, file_name string, zip_bytes binary",
    "rating_feed": (
        "event_id bigint, user_id bigint, item_id bigint, rating double,"
        " rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp_ntz",
}

BYTES_PER_BATCH = 16 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table, including invalid rows."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader that limits each micro-batch by file count if given, otherwise by size."""
    rate_limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    )
    # By default, Spark ignores new files whose timestamp is more than a week older than the newest file's.
    return (
        spark.readStream.schema(schema)
        .option(*rate_limit)
        .option("maxFileAge", "36500d")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, including files that are added later."""
    # File streams require a directory or a glob; the braces form a glob that also matches a single file.
    return stream_reader(spark, SCHEMAS[name], files_per_batch).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid historical ratings. Duplicate rows are kept and count as separate observations."""
    return read_table(spark, data_dir, "ratings").where(is_valid_rating())


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rating events from the feed, deduplicated by ``event_id``."""
    return (
        read_table(spark, data_dir, "rating_feed")
        .where(is_valid_rating())
        .dropDuplicates(["event_id"])
    )


def stream_feed(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the valid rating events from the feed, without deduplicating redelivered events."""
    return stream_table(spark, data_dir, "rating_feed", files_per_batch).where(
        is_valid_rating()
    )


def small_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow keeps Python workers out of the query plan."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
