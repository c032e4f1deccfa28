"""Idempotent upserts into the current ratings table and the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starcast.functions.ratings import USER_ITEM_KEY

# Columns that order the ratings of a user-item pair by recency, most significant first. Nulls sort lowest, so an
# undated rating is the oldest and a historical rating loses a tie to one from the feed.
RECENCY_COLUMNS = ("rated_at", "event_id", "rating")


def current_ratings(history_df: DataFrame) -> DataFrame:
    """Deduplicate valid ratings to the latest per user-item pair: ``user_id, item_id, rating, rated_at, event_id``."""
    ratings_df = history_df.withColumn("event_id", lit(None).cast("bigint"))
    latest_df = ratings_df.groupBy(*USER_ITEM_KEY).agg(
        F.max(struct(*RECENCY_COLUMNS)).alias("newest")
    )
    return latest_df.select(
        *USER_ITEM_KEY, "newest.rating", "newest.rated_at", "newest.event_id"
    )


def merge_ratings(existing_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return the latest rating of each pair with valid events, and its ``outcome``: inserted, updated or kept."""
    latest_df = (
        existing_df.join(
            events_df.select(*USER_ITEM_KEY).distinct(),
            list(USER_ITEM_KEY),
            "left_semi",
        )
        .select(*USER_ITEM_KEY, *RECENCY_COLUMNS, lit(True).alias("stored"))
        .unionByName(
            events_df.select(
                *USER_ITEM_KEY, *RECENCY_COLUMNS, lit(False).alias("stored")
            )
        )
        .groupBy(*USER_ITEM_KEY)
        .agg(
            F.max(struct(*RECENCY_COLUMNS, "stored")).alias("newest"),
            bool_or("stored").alias("existed"),
        )
    )
    outcome = (
        when(col("newest.stored"), "kept")
        .when(col("existed"), "updated")
        .otherwise("inserted")
    )
    return latest_df.select(
        *USER_ITEM_KEY,
        "newest.rating",
        "newest.rated_at",
        "newest.event_id",
        outcome.alias("outcome")
    )


def is_valid_catalog_entry() -> Column:
    """Check that a parsed movie record has the id and non-empty title that the catalogue requires."""
    return isnotnull("item_id") & (col("title") != "")


def merge_catalog(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the upserted catalogue row for each incoming id, using its last record by file name and line number."""
    latest_record = F.max(
        struct("file_name", "line_no", struct("title", "genres").alias("text"))
    )
    latest_df = updates_df.groupBy("item_id").agg(latest_record["text"].alias("new"))
    outcome = (
        when(isnull("old"), "inserted")
        .when(expr("text <=> old"), "kept")
        .otherwise("updated")
    )
    return (
        existing_df.select("item_id", struct("title", "genres").alias("old"))
        .join(latest_df, "item_id", "right")
        .withColumn("text", coalesce("new", "old"))
        .withColumn("outcome", outcome)
        .select("item_id", "text.title", "text.genres", "outcome")
    )
