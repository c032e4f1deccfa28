"""Monitor a deployed model against incoming ratings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from starcast.functions.ratings import USER_ITEM_KEY, seconds_between
from starcast.operators.effects import EffectModel, fit_effects
from starcast.operators.skew import join_skewed
from starcast.sources.scratch import output_folder
from starcast.sources.store import load_tables
from starcast.sources.tables import read_history, stream_feed, stream_table
from starcast.streaming.batches import Changes, RunningTable, run_events

__all__ = ["stream_score_ratings", "stream_daily_rmse", "stream_request_outcomes"]

OUTCOME_WINDOW = "INTERVAL 24 HOURS"


def _load_or_fit_model(
    spark: SparkSession, data_dir: str, folder: str, model_dir: str | None
) -> EffectModel:
    """Load the model from ``model_dir`` if given. Otherwise fit one on the history once and save it in ``folder``."""
    tables = load_tables(spark, model_dir or folder)
    if model_dir is None and "mean" not in tables:
        tables = tables.update(fit_effects(read_history(spark, data_dir)).tables())
    return EffectModel.load(tables)


def _with_errors(model: EffectModel, events: DataFrame) -> DataFrame:
    return model.score(events).withColumn("error", col("rating") - col("pred"))


def stream_score_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each incoming rating with a saved model and append its prediction and error to ``scored_events``."""
    folder = output_folder(spark, output_dir, "scored-events")
    model = _load_or_fit_model(spark, data_dir, folder, model_dir)

    def score_batch(events: DataFrame, changes: Changes) -> None:
        scored_df = _with_errors(model, events)
        changes.append(
            "scored_events",
            scored_df.select("event_id", *USER_ITEM_KEY, "rating", "pred", "error"),
        )

    feed = stream_feed(spark, data_dir, files_per_batch)
    return run_events("scored events", feed, folder, score_batch)["scored_events"]


def _aggregate_daily_scores(rows: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("n_scored", "n_missing", "error_sum", "square_sum")
    )
    metrics = {
        "mean_error": "try_divide(error_sum, n_scored)",
        "rmse": "sqrt(try_divide(square_sum, n_scored))",
    }
    return (
        rows.groupBy("received_on")
        .agg(*sums)
        .withColumns({name: F.expr(expr) for name, expr in metrics.items()})
    )


DAILY_SCORES = RunningTable("daily_scores", ["received_on"], _aggregate_daily_scores)


def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Maintain ``daily_scores``: a saved model's RMSE, bias and count of unscored ratings by date received."""
    folder = output_folder(spark, output_dir, "daily-scores")
    model = _load_or_fit_model(spark, data_dir, folder, model_dir)

    def update_daily_scores(events: DataFrame, changes: Changes) -> None:
        error_terms = _with_errors(model, events).selectExpr(
            "date(received_at) AS received_on",
            "bigint(error IS NOT NULL) AS n_scored",
            "bigint(error IS NULL) AS n_missing",
            "error AS error_sum",
            "error * error AS square_sum",
        )
        changes.upsert(DAILY_SCORES, error_terms)

    feed = stream_feed(spark, data_dir, files_per_batch)
    return run_events("daily scores", feed, folder, update_daily_scores)[
        DAILY_SCORES.name
    ].drop("error_sum", "square_sum")


def join_request_outcomes(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Join each request to the ratings for the same user and item that were received within the next 24 hours.

    The date received is part of the join key, and each request is exploded to both dates its window overlaps, so
    a rating is only compared with two days of requests. Hot keys on either side are spread across tasks.
    """
    window_days = F.expr(
        f"explode(sequence(date(requested_at), date(requested_at + {OUTCOME_WINDOW})))"
    )
    delay_micros = (seconds_between("requested_at", "received_at") * 1_000_000).cast(
        "bigint"
    )
    join_inputs = requests.withColumn("day", window_days), events.withColumn(
        "day", col("received_at").cast("date")
    )
    return (
        join_skewed(*join_inputs, [*USER_ITEM_KEY, "day"], "request_id", "event_id")
        .filter(
            f"received_at >= requested_at AND received_at <= requested_at + {OUTCOME_WINDOW}"
        )
        .select(
            "request_id",
            "event_id",
            *USER_ITEM_KEY,
            "rating",
            delay_micros.alias("delay_micros"),
        )
    )


def _match_micro_batch(batch: DataFrame, changes: Changes) -> None:
    """Match requests to events within the batch and in the relevant stored partitions, then append the batch by day."""
    dated_df = batch.withColumn(
        "day", coalesce("requested_at", "received_at").cast("date")
    )
    requests = dated_df.select(
        "request_id", *USER_ITEM_KEY, "requested_at", "day"
    ).dropna()
    events = dated_df.select(
        "event_id", *USER_ITEM_KEY, "rating", "received_at", "day"
    ).dropna()

    def read_partitions(
        table_name: str, incoming_df: DataFrame, day_offset: timedelta
    ) -> DataFrame:
        days = [row.day for row in incoming_df.select("day").distinct().collect()]
        return changes.saved[table_name].filter(
            col("day").isin([*days, *(day + day_offset for day in days)])
        )

    matches = join_request_outcomes(requests, events)
    if "requests" in changes.saved:
        matches = matches.unionByName(
            join_request_outcomes(
                requests, read_partitions("events", requests, timedelta(days=1))
            )
        )
        matches = matches.unionByName(
            join_request_outcomes(
                read_partitions("requests", events, timedelta(days=-1)), events
            )
        )
    changes.append("outcomes", matches)
    changes.append("requests", requests.hint("rebalance", "day"), partition_by="day")
    changes.append("events", events.hint("rebalance", "day"), partition_by="day")


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join score requests to the ratings received within the next 24 hours and append the matches to ``outcomes``.

    Past ``requests`` and ``events`` are stored partitioned by day, so either side can arrive first or arbitrarily late.
    """
    requests = stream_table(spark, data_dir, "score_requests", files_per_batch)
    combined_stream = requests.unionByName(
        stream_feed(spark, data_dir, files_per_batch), allowMissingColumns=True
    )
    folder = output_folder(spark, output_dir, "request-outcomes")
    return run_events(
        "request outcomes", combined_stream, folder, _match_micro_batch, ["request_id"]
    )["outcomes"]
