"""Item and user statistics, updated incrementally from the rating feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, isnotnull, struct

from starcast.functions.ratings import USER_ITEM_KEY, score_desc_order
from starcast.operators.catalog import with_titles
from starcast.operators.effects import (
    DEFAULT_PENALTY,
    ItemTotals,
    add_item_sums,
    aggregate_item_totals,
)
from starcast.operators.exhibits import ACTIVE_USER_RATINGS
from starcast.operators.merge import RECENCY_COLUMNS
from starcast.operators.ordering import top_k_per_group
from starcast.operators.skew import lookup_join
from starcast.sources.scratch import materialize, output_folder
from starcast.sources.store import load_tables
from starcast.sources.tables import read_history, read_table, stream_feed
from starcast.streaming.batches import Changes, RunningTable, run_events

__all__ = [
    "stream_item_effects",
    "stream_latest_ratings",
    "stream_weekly_top_items",
    "stream_users_turning_active",
]

# An event's timestamp is trusted only if it is within this interval of the time it was received.
CLOCK_SKEW_TOLERANCE = "INTERVAL 7 DAYS"
WEEKLY_TOP_K = 10


def _aggregate_item_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("item_id").agg(
        *(F.sum(name).alias(name) for name in ("n_i", "total", "n_new"))
    )


def _latest_per_pair(rows: DataFrame) -> DataFrame:
    latest_df = rows.groupBy(*USER_ITEM_KEY).agg(
        F.max(struct(*RECENCY_COLUMNS)).alias("newest"),
        F.sum("n_events").alias("n_events"),
    )
    return latest_df.select(*USER_ITEM_KEY, "newest.*", "n_events")


def _events_until_active(rows: DataFrame) -> DataFrame:
    """Return each user's earliest events up to the active-user threshold. Later events cannot affect the result."""
    earliest_events = top_k_per_group(
        rows, ["user_id"], ["received_at", "event_id"], ACTIVE_USER_RATINGS, "place"
    )
    return earliest_events.filter(col("n_before") + col("place") <= ACTIVE_USER_RATINGS)


ITEM_TOTALS = RunningTable("item_totals", ["item_id"], _aggregate_item_totals)
CURRENT_RATINGS = RunningTable("current_ratings", USER_ITEM_KEY, _latest_per_pair)
WEEKLY_TOTALS = RunningTable(
    "weekly_totals",
    ["week_start", "item_id"],
    partial(add_item_sums, by=["week_start"]),
)
FIRST_EVENTS = RunningTable("first_events", ["user_id"], _events_until_active)


def stream_item_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each movie's regularized effect over the historical and incoming ratings.

    ``item_totals`` stores counts and sums. Effects are computed on read because every rating shifts the global mean.
    """
    tables = load_tables(spark, output_folder(spark, output_dir, "item-totals"))
    if ITEM_TOTALS.name not in tables:
        tables.update(
            {
                ITEM_TOTALS.name: aggregate_item_totals(
                    read_history(spark, data_dir)
                ).withColumn("n_new", expr("0L"))
            }
        )

    def update_item_totals(events: DataFrame, changes: Changes) -> None:
        changes.upsert(
            ITEM_TOTALS,
            events.selectExpr("item_id", "1L AS n_i", "rating AS total", "1L AS n_new"),
        )

    feed = stream_feed(spark, data_dir, files_per_batch)
    tables = run_events("item effects", feed, tables.folder, update_item_totals)
    return (
        ItemTotals.store(tables[ITEM_TOTALS.name])
        .effects()
        .select("item_id", "n_i", "n_new", "b_i")
    )


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest rating per user and movie into ``current_ratings``, and return its per-movie aggregates."""

    def upsert_latest_ratings(events: DataFrame, changes: Changes) -> None:
        changes.upsert(
            CURRENT_RATINGS,
            events.selectExpr(*USER_ITEM_KEY, *RECENCY_COLUMNS, "1L AS n_events"),
        )

    folder = output_folder(spark, output_dir, "latest-ratings")
    feed = stream_feed(spark, data_dir, files_per_batch)
    current_ratings = run_events("latest ratings", feed, folder, upsert_latest_ratings)[
        CURRENT_RATINGS.name
    ]
    return current_ratings.groupBy("item_id").agg(
        count("*").alias("n_users"),
        F.sum(col("n_events") - 1).alias("n_replaced"),
        avg("rating").alias("mean_rating"),
    )


def _top_items_per_week(totals: DataFrame) -> DataFrame:
    weekly_means = totals.groupBy("week_start").agg(
        (F.sum("total") / F.sum("n_i")).alias("mu")
    )
    effect = (col("total") - col("n_i") * col("mu")) / (col("n_i") + DEFAULT_PENALTY)
    effects = totals.join(broadcast(weekly_means), "week_start").withColumn(
        "b_i", effect
    )
    return top_k_per_group(
        effects, ["week_start"], score_desc_order("b_i"), WEEKLY_TOP_K
    )


def stream_weekly_top_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``weekly_top_items``: the top 10 movies for each week, by event time (``rated_at``).

    A late event updates its week's ranking. Events whose ``rated_at`` is null or over a week from ``received_at``
    are routed to ``untimely_events``. This check depends only on the event, so it is independent of arrival order.
    """
    movies = read_table(spark, data_dir, "movies")
    received_at = col("received_at")
    tolerance = expr(CLOCK_SKEW_TOLERANCE)
    has_valid_time = isnotnull("rated_at") & col("rated_at").between(
        received_at - tolerance, received_at + tolerance
    )

    def update_rankings(events: DataFrame, changes: Changes) -> None:
        changes.append("untimely_events", events.filter(~has_valid_time))
        valid_df = events.filter(has_valid_time).withColumn(
            "week_start", expr("date(rated_at) - weekday(rated_at)")
        )
        is_affected_week = col("week_start").isin(
            [
                row.week_start
                for row in valid_df.select("week_start").distinct().collect()
            ]
        )
        changes.upsert(WEEKLY_TOTALS, aggregate_item_totals(valid_df, ["week_start"]))
        top_items = materialize(
            _top_items_per_week(
                changes.outcome(WEEKLY_TOTALS.name).filter(is_affected_week)
            )
        )
        rankings = with_titles(top_items, movies).selectExpr(
            "week_start", "rank", "item_id", "title", "n_i AS n", "b_i"
        )
        changes.overwrite("weekly_top_items", rankings, ["week_start"])

    folder = output_folder(spark, output_dir, "weekly-top-items")
    feed = stream_feed(spark, data_dir, files_per_batch)
    return run_events("weekly top items", feed, folder, update_rankings)[
        "weekly_top_items"
    ]


def stream_users_turning_active(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``active_users``: the event, in ``received_at`` order, at which each user reaches 100 ratings.

    A late event can only move that point earlier, so at most 100 events are stored per user.
    """
    tables = load_tables(spark, output_folder(spark, output_dir, "active-users"))
    if "history_counts" not in tables:
        history_counts = (
            read_history(spark, data_dir)
            .groupBy("user_id")
            .agg(count("*").alias("n_before"))
        )
        tables.update({"history_counts": history_counts})

    def update_active_users(events: DataFrame, changes: Changes) -> None:
        enriched_df = lookup_join(
            events, changes.saved["history_counts"], "user_id"
        ).fillna(0, "n_before")
        earliest_events = changes.upsert(
            FIRST_EVENTS,
            enriched_df.select("user_id", "n_before", "event_id", "received_at"),
        )
        activation_events = earliest_events.filter(
            col("n_before") + col("place") == ACTIVE_USER_RATINGS
        )
        changes.overwrite("active_users", activation_events.drop("place"), ["user_id"])

    feed = stream_feed(spark, data_dir, files_per_batch)
    return run_events("active users", feed, tables.folder, update_active_users)[
        "active_users"
    ]
