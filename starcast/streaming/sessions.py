"""Incremental sessionization of the rating feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starcast.functions.ratings import epoch_micros
from starcast.operators.point_in_time import SESSION_GAP_MINUTES, gap_to_micros
from starcast.operators.timeline import merge_sessions, sessionize
from starcast.sources.scratch import output_folder
from starcast.sources.tables import stream_feed
from starcast.streaming.batches import Changes, RunningTable, run_events

__all__ = ["stream_rating_sessions"]


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    gap_minutes: float = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Maintain ``sessions``: each user's incoming ratings, sessionized by event time (``rated_at``).

    A late event can extend a session, merge two sessions or start an earlier one, after which the user's sessions
    are renumbered. Only session aggregates are stored, not the events. Events with a null ``rated_at`` are ignored.
    """
    gap_micros = gap_to_micros(gap_minutes)
    agg_functions = {
        "started_at": F.min,
        "ended_at": F.max,
        "n_ratings": F.sum,
        "total": F.sum,
    }
    aggregates = [agg_fn(name).alias(name) for name, agg_fn in agg_functions.items()]

    def merge_user_sessions(sessions: DataFrame) -> DataFrame:
        intervals = sessions.withColumns(
            {"start": epoch_micros("started_at"), "end": epoch_micros("ended_at")}
        )
        return merge_sessions(
            intervals, "user_id", "start", "end", gap_micros, aggregates
        )

    table = RunningTable("sessions", ["user_id"], merge_user_sessions)

    def upsert_sessions(events: DataFrame, changes: Changes) -> None:
        session_exprs = (
            "rated_at AS started_at",
            "rated_at AS ended_at",
            "1L AS n_ratings",
            "rating AS total",
        )
        single_event_sessions = events.select(
            "user_id", *map(expr, session_exprs), epoch_micros("rated_at").alias("time")
        )
        changes.upsert(
            table,
            sessionize(
                single_event_sessions, "user_id", "time", gap_micros, aggregates
            ),
        )

    folder = output_folder(spark, output_dir, "rating-sessions")
    feed = stream_feed(spark, data_dir, files_per_batch)
    # The stream name includes the gap, so an output folder cannot be resumed with a different gap.
    sessions = run_events(
        f"sessions with pauses of up to {gap_minutes:g} minutes",
        feed,
        folder,
        upsert_sessions,
    )[table.name]
    return sessions.withColumn("mean_rating", expr("total / n_ratings")).drop("total")
