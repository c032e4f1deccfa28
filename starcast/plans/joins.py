"""Jobs that join ratings to the movie catalog, and feed events to the rating history."""

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.ratings import RATING_COLUMNS
from starcast.operators.catalog import get_rated_titles, with_titles
from starcast.operators.novelty import flag_new_ids, filter_known_ids
from starcast.operators.skew import lookup_join
from starcast.sources.scratch import materialize, output_folder
from starcast.sources.store import save_tables
from starcast.sources.tables import read_events, read_history, read_table

__all__ = [
    "join_item_metadata",
    "distinct_titles",
    "semi_join_known",
    "anti_join_removed",
]


def join_item_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join title and genres onto the raw ratings, with one row per catalog match. Unmatched ratings are kept."""
    enriched = lookup_join(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "movies"),
        "item_id",
    )
    return enriched.select(*RATING_COLUMNS, "title", "genres")


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs and titles of rated movies."""
    return get_rated_titles(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def semi_join_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed events whose user and movie both appear in the history, so a model fitted on it can score them."""
    return filter_known_ids(
        read_events(spark, data_dir), read_history(spark, data_dir)
    ).select("event_id", *RATING_COLUMNS)


def anti_join_removed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the feed events with an unseen user or movie, and save their union with the history as ``training``.

    These cold-start events cannot be used for evaluation, but the next model should be trained on them.
    """
    history = read_history(spark, data_dir)
    cold_start = materialize(
        flag_new_ids(read_events(spark, data_dir), history).filter(
            "new_user OR new_item"
        )
    )
    training = history.unionByName(cold_start.select(*RATING_COLUMNS))
    save_tables(
        spark, output_folder(spark, output_dir, "training"), {"training": training}
    )
    enriched = with_titles(cold_start, read_table(spark, data_dir, "movies"))
    return enriched.select("event_id", *RATING_COLUMNS, "title", "new_user", "new_item")
