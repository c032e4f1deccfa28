"""Incremental ingestion of rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct

from starcast.sources import text
from starcast.sources.filesystem import list_hidden_files
from starcast.sources.scratch import output_folder
from starcast.streaming.batches import Changes, run_batches

__all__ = ["stream_ingest_rating_files"]


def stream_ingest_rating_files(
    spark: SparkSession,
    rating_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each line of newly arrived rating files exactly once to ``ratings`` or ``rejected_rating_lines``.

    Returns summary statistics for every file ingested so far, computed from those tables.
    """

    def ingest_batch(lines: DataFrame, changes: Changes) -> None:
        changes.append("ratings", text.accepted_ratings(lines))
        changes.append("rejected_rating_lines", text.rejected_rating_lines(lines))
        changes.overwrite(
            "skipped_files", list_hidden_files(spark, rating_dir), ["file_name"]
        )

    folder = output_folder(spark, output_dir, "rating-files")
    tables = run_batches(
        "rating files",
        text.stream_lines(spark, rating_dir, files_per_batch),
        folder,
        ingest_batch,
    )
    return (
        tables["ratings"]
        .unionByName(tables["rejected_rating_lines"], allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("rating").alias("n_accepted"),
            count("line_text").alias("n_rejected"),
            count_distinct("user_id").alias("n_users"),
            avg("rating").alias("mean_rating"),
        )
    )
