"""Jobs for point-in-time features, request replay and sessionization."""

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.ratings import USER_ITEM_KEY
from starcast.operators.effect_timelines import EffectTimelines
from starcast.operators.effects import DEFAULT_PENALTY, fit_effects
from starcast.operators.point_in_time import (
    SESSION_GAP_MINUTES,
    effects_as_of,
    build_rating_sessions,
)
from starcast.sources.scratch import COMPACT_CODEC, materialize, output_folder, release
from starcast.sources.store import load_tables, save_tables
from starcast.sources.tables import read_events, read_history, read_table

__all__ = [
    "point_in_time_effects",
    "replay_score_requests",
    "score_requests_as_of",
    "rating_sessions",
]


def point_in_time_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Save a ``training_table`` with the mean, effects and prediction as of just before each rating.

    Features never depend on the row's own rating or a later one, which prevents data leakage during training.
    """
    tables = {"training_table": effects_as_of(read_history(spark, data_dir), lam)}
    folder = output_folder(spark, output_dir, "point-in-time")
    return save_tables(spark, folder, tables, compression=COMPACT_CODEC)[
        "training_table"
    ]


def score_requests_as_of(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Return the effects and prediction for each request as of its ``requested_at``, using saved timelines."""
    requests = read_table(spark, data_dir, "score_requests")
    return EffectTimelines.load(load_tables(spark, model_dir)).score(
        requests, "requested_at"
    )


def replay_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Save the effect timelines and score each request as an online model updated after every rating would have.

    Historical ratings become available at ``rated_at`` and feed events at ``received_at``. Comparing the result with
    the predictions actually served shows the cost of model staleness between training runs.
    """
    history = read_history(spark, data_dir).selectExpr(
        *USER_ITEM_KEY, "rating", "rated_at AS known_at"
    )
    events = materialize(
        read_events(spark, data_dir).selectExpr(
            *USER_ITEM_KEY, "rating", "received_at AS known_at"
        )
    )
    folder = output_folder(spark, output_dir, "effect-timelines")
    timelines = EffectTimelines.fit(history.unionByName(events), "known_at", lam)
    save_tables(spark, folder, timelines.tables(), compression=COMPACT_CODEC)
    release(events)
    return score_requests_as_of(spark, data_dir, folder)


def rating_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: float = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize each user's ratings and compute each session's mean residual against the fitted effects.

    A large ``mean_residual`` suggests a temporary mood shift or someone else using the account.
    """
    history = read_history(spark, data_dir)
    return build_rating_sessions(fit_effects(history).stored(), history, gap_minutes)
