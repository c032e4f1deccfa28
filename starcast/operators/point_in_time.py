"""Point-in-time effects of the additive model as of just before each rating, and sessionization of user ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    lit,
    try_divide,
    zeroifnull,
)

from starcast.functions.ratings import epoch_micros, from_epoch_micros
from starcast.operators.effects import DEFAULT_PENALTY, EffectModel
from starcast.operators.splits import with_occurrence, with_rating_id
from starcast.operators.timeline import sessionize, totals_as_of
from starcast.sources.scratch import materialize

SESSION_GAP_MINUTES = 30.0
MICROS_PER_MINUTE = 60_000_000


def effects_as_of(ratings_df: DataFrame, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """Return each valid rating with its ``rating_id`` and ``mu, n_i, b_i, n_u, b_u, pred`` from strictly earlier ratings.

    The movie effect is relative to the global mean at the time of the rating. The user effect is the regularised mean
    of the user's earlier residuals, each against the mean and movie effect at its own timestamp, so later ratings never
    leak into a row. An effect with no prior ratings is 0. A rating with no timestamp, or with no earlier ratings, has
    a null mean and prediction and a residual of 0.
    """
    if lam < 0:
        raise ValueError(f"the penalty must not be negative, got {lam}")
    one = lit(1)
    time_micros = epoch_micros("rated_at")
    row_count = ratings_df.count()
    df = (
        with_occurrence(ratings_df, row_count)
        .withColumn("time", time_micros)
        .drop("rated_at")
    )
    source_df = ratings_df.withColumn("time", time_micros)

    df = totals_as_of(
        df,
        [],
        "time",
        {"n": one, "total": col("rating")},
        source=source_df,
        size=row_count,
    )
    df = df.withColumn("mu", try_divide("total", "n")).drop("n", "total")

    df = totals_as_of(
        df,
        ["item_id"],
        "time",
        {"n_i": one, "total": col("rating")},
        source=source_df,
        size=row_count,
    )
    b_i = zeroifnull(try_divide(expr("total - n_i * mu"), col("n_i") + lam))
    df = df.withColumn("b_i", b_i).drop("total")

    residual = expr("zeroifnull(rating - mu - b_i)")
    df = totals_as_of(
        df,
        ["user_id"],
        "time",
        {"n_u": one, "total": residual},
        keys_of=source_df,
        size=row_count,
    )
    b_u = zeroifnull(try_divide("total", col("n_u") + lam))
    df = df.withColumns({"b_u": b_u, "rated_at": from_epoch_micros("time")})
    return with_rating_id(
        df, "mu", "n_i", "b_i", "n_u", "b_u", expr("mu + b_i + b_u AS pred")
    )


def gap_to_micros(gap_minutes: float) -> int:
    """Convert the maximum inactivity gap within a session from minutes to microseconds."""
    if gap_minutes < 0:
        raise ValueError(f"the gap must not be negative, got {gap_minutes}")
    return round(gap_minutes * MICROS_PER_MINUTE)


def build_rating_sessions(
    model: EffectModel, ratings_df: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES
) -> DataFrame:
    """Group each user's timestamped ratings into sessions, split at gaps over ``gap_minutes`` and numbered in time order.

    Returns one row per session with its start and end times, rating and movie counts, and mean rating and residual.
    """
    gap_micros = gap_to_micros(gap_minutes)
    aggregations = [
        F.min("rated_at").alias("started_at"),
        F.max("rated_at").alias("ended_at"),
        count("*").alias("n_ratings"),
        count_distinct("item_id").alias("n_items"),
        avg("rating").alias("mean_rating"),
        avg("residual").alias("mean_residual"),
    ]
    residuals_df = materialize(
        model.residuals(ratings_df).withColumn("time", epoch_micros("rated_at"))
    )
    return sessionize(residuals_df, "user_id", "time", gap_micros, aggregations)
