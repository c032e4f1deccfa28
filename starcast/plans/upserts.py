"""Upsert jobs for the stored ratings and the movie catalog.

A merge writes only the affected rows, and an interrupted merge leaves the previous version readable. A row's
``outcome`` comes from the latest merge that affected it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.functions.ratings import USER_ITEM_KEY, is_valid_rating
from starcast.operators.catalog import deduplicate_items
from starcast.operators.merge import (
    current_ratings,
    is_valid_catalog_entry,
    merge_catalog,
    merge_ratings,
)
from starcast.sources.scratch import output_folder
from starcast.sources.store import load_tables
from starcast.sources.tables import read_history, read_table
from starcast.sources.text import parse_movie_lines

__all__ = ["merge_rating_feed", "merge_movie_catalog"]


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``current_ratings``, which holds the latest rating per user and movie.

    The table is initialized from the history if it does not exist. Invalid events go to ``rejected_events``.
    """
    store = load_tables(spark, output_folder(spark, output_dir, "current-ratings"))
    if "current_ratings" not in store:
        latest_ratings = current_ratings(read_history(spark, data_dir))
        store = store.update(
            {"current_ratings": latest_ratings.withColumn("outcome", lit("kept"))}
        )
    feed = read_table(spark, data_dir, "rating_feed")
    merged = merge_ratings(store["current_ratings"], feed.filter(is_valid_rating()))
    rejected = {"rejected_events": feed.filter(~is_valid_rating())}
    return store.update(
        rejected, {"current_ratings": merged}, keys={"current_ratings": USER_ITEM_KEY}
    )["current_ratings"]


def merge_movie_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming movie lines into ``catalog``, keeping one row per movie. Rows are never deleted.

    The table is initialized from ``movies`` if it does not exist. Lines missing an ID or title go to
    ``rejected_movie_lines``.
    """
    store = load_tables(spark, output_folder(spark, output_dir, "catalog"))
    if "catalog" not in store:
        initial_catalog = deduplicate_items(read_table(spark, data_dir, "movies"))
        store = store.update(
            {"catalog": initial_catalog.withColumn("outcome", lit("kept"))}
        )
    lines = read_table(spark, data_dir, "movie_lines")
    parsed = parse_movie_lines(lines)
    merged = merge_catalog(store["catalog"], parsed.filter(is_valid_catalog_entry()))
    rejected = {
        "rejected_movie_lines": parsed.filter(~is_valid_catalog_entry()).select(
            *lines.columns
        )
    }
    return store.update(rejected, {"catalog": merged}, keys={"catalog": ["item_id"]})[
        "catalog"
    ]
