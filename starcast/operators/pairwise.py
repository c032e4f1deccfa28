"""Bradley-Terry movie strengths from all pairs of ratings by the same user, without materializing the pairs.

A user with ``m`` movies compares each pair with weight ``1 / (m - 1)``. A movie of strength ``s`` beats one of
strength ``t`` with probability ``logistic(s - t)``. At the penalised optimum, each movie's wins exceed its expected
wins by ``lam * s``.

Wins are derived from a movie's rank among its user's scores. For expected wins, the logistic function is approximated
by a short sine series. Since ``sin w(s - t) = sin ws cos wt - cos ws sin wt``, each movie needs only the sums of its
opponents' sines and cosines: two products with the rating matrix. A pass is linear in the number of ratings, regardless
of user skew. The sine terms are computed and reduced within each block of users, so a pass shuffles only two values
per movie and block.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, rank, sqrt

from starcast.functions.ratings import USER_ITEM_KEY, score_desc_order, round_score
from starcast.operators.effects import DEFAULT_PENALTY
from starcast.operators.linalg import VectorCodec, ItemProducts
from starcast.operators.ordering import add_global_row_number
from starcast.operators.skew import find_hot_keys, lookup_join, task_count_for_rows
from starcast.operators.timeline import totals_as_of
from starcast.sources.scratch import materialize, materialize_with_metrics, release

# Convergence threshold on each movie's absolute gradient, relative to its number of users plus the penalty.
TOLERANCE = 1e-3
# Fraction of the tolerance reserved for the approximation error of the sine series.
SERIES_ERROR_FRACTION = 0.1
# The range of strengths is rounded up to a multiple of this for the sine series, so that passes can reuse compiled code.
SPAN_STEP = 4
MAX_STEP_SIZE = 2.0

ITEM_STAT_COLUMNS = ["item_id", "n_users", "wins", "self_weight"]


def logistic_sine_series(span: float, max_error: float) -> list[tuple[float, float]]:
    """Return the frequencies and amplitudes of a sine series approximating ``logistic(d) - 1/2``.

    The error is at most ``max_error`` for ``|d| <= span``. The series is the midpoint rule for the integral of
    ``sin(w d) / sinh(pi w)`` over all positive ``w``.
    """
    tail_cutoff = math.log(2 / max_error)
    step = 2 * math.pi / (span + tail_cutoff)
    frequencies = (
        (k + 0.5) * step for k in range(math.ceil(tail_cutoff / math.pi / step))
    )
    return [
        (frequency, step / math.sinh(math.pi * frequency)) for frequency in frequencies
    ]


@dataclass(frozen=True)
class _Waves(VectorCodec):
    """Expands a movie's strength to Fourier features, and reduces products to its expected margin and its derivative."""

    frequencies: np.ndarray
    amplitudes: np.ndarray

    @classmethod
    def of(cls, series: list[tuple[float, float]]) -> "_Waves":
        return cls(2, 2 * len(series), *np.transpose(series))

    def expand(self, encoded: np.ndarray) -> np.ndarray:
        phases = encoded[:, :1] * self.frequencies
        return np.hstack([np.sin(phases), np.cos(phases)])

    def contract(self, vectors: np.ndarray, products: np.ndarray) -> np.ndarray:
        (sin, cos), (sin_sums, cos_sums) = np.hsplit(vectors, 2), np.hsplit(products, 2)
        margin = (sin * cos_sums - cos * sin_sums) @ self.amplitudes
        return np.column_stack(
            [
                margin,
                (cos * cos_sums + sin * sin_sums)
                @ (self.amplitudes * self.frequencies),
            ]
        )


def _mean_pair_ratings(ratings_df: DataFrame) -> DataFrame:
    return ratings_df.groupBy(*USER_ITEM_KEY).agg(
        round_score(avg("rating")).alias("score")
    )


def _count_pairwise_wins(ratings_df: DataFrame) -> DataFrame:
    """Compute ``user_id, item_id, weight, wins`` for each movie of users with at least two movies, in one shuffle."""
    hot_keys = find_hot_keys(ratings_df, ["user_id"])
    num_partitions = task_count_for_rows(ratings_df.sparkSession, ratings_df.count())
    is_hot = hot_keys.shard_count() > 1
    score_window = Window.partitionBy("user_id").orderBy("score")
    count_cols = {
        "rivals": count("*").over(
            score_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        - 1,
        "beaten": rank().over(score_window) - 1,
        "matched": count("*").over(score_window) - 1,
    }
    ranked_df = (
        _mean_pair_ratings(
            ratings_df.filter(~is_hot).repartition(num_partitions, "user_id")
        )
        .withColumns(count_cols)
        .filter("rivals > 0")
    )
    wins_df = ranked_df.selectExpr(
        *USER_ITEM_KEY,
        "1 / rivals AS weight",
        "(beaten + matched) / 2 / rivals AS wins",
    )
    return materialize(
        wins_df.unionByName(_count_heavy_user_wins(ratings_df.filter(is_hot)))
        if hot_keys
        else wins_df
    )


def _count_heavy_user_wins(ratings_df: DataFrame) -> DataFrame:
    """Compute pairwise weights and wins for hot users, who have too many ratings for a single task."""
    scores_df = materialize(_mean_pair_ratings(ratings_df))
    score_counts_df = materialize(
        scores_df.groupBy("user_id", "score").agg(count("*").alias("tied"))
    )
    opponent_counts_df = (
        score_counts_df.groupBy("user_id")
        .agg((F.sum("tied") - 1).alias("rivals"))
        .filter("rivals > 0")
    )
    ranked_df = totals_as_of(
        score_counts_df, ["user_id"], "score", {"beaten": col("tied")}
    )
    wins_by_score_df = lookup_join(
        ranked_df, opponent_counts_df, "user_id", "inner", keys_of=score_counts_df
    ).selectExpr(
        "user_id",
        "score",
        "1 / rivals AS weight",
        "(beaten + (tied - 1) / 2) / rivals AS wins",
    )
    wins_df = materialize(
        lookup_join(scores_df, wins_by_score_df, ["user_id", "score"], "inner").drop(
            "score"
        )
    )
    release(scores_df, score_counts_df)
    return wins_df


@dataclass(frozen=True)
class _Estimate:
    """Materialized strengths with each movie's gradient (``surplus``) and diagonal Hessian term (``curvature``)."""

    table: DataFrame
    worst: float
    norm: float
    stride: float

    @classmethod
    def store(cls, df: DataFrame, lam: float) -> "_Estimate":
        """Materialize an estimate with its metrics. ``stride`` is the Barzilai-Borwein step size from the last update."""
        table, metrics = materialize_with_metrics(
            df.select(
                *ITEM_STAT_COLUMNS,
                "strength",
                "surplus",
                "curvature",
                "move",
                "earlier_surplus",
            ),
            worst=expr(f"zeroifnull(max(abs(surplus) / (n_users + {lam}D)))"),
            norm=F.sum(col("surplus") * _safe_step(lam)),
            stride=expr(
                "try_divide(sum(move * move * curvature), sum(move * (earlier_surplus - surplus)))"
            ),
        )
        return cls(table, **{**metrics, "stride": abs(metrics["stride"] or 1.0)})

    def bold_move(self) -> Column:
        """Return each movie's Newton step, scaled by ``stride`` and clipped. Usually fast, but not sure to improve."""
        return expr(
            f"greatest(least({self.stride}D * surplus / curvature, {MAX_STEP_SIZE}D), -{MAX_STEP_SIZE}D)"
        )


def _safe_step(lam: float) -> Column:
    """Return a small step that is guaranteed to reduce the gradient, since ``n_users / 2 + lam`` bounds the curvature."""
    return col("surplus") / (col("n_users") / 2 + lam)


def _apply_step(
    matrix: ItemProducts,
    estimate: _Estimate,
    step: Column,
    lam: float,
    series_error: float,
) -> _Estimate:
    """Add ``step`` to the strengths and recompute the gradient and curvature in one pass over the ratings."""
    updated_df = estimate.table.withColumn("move", step)
    updated_df = updated_df.selectExpr(
        *ITEM_STAT_COLUMNS,
        "strength + move AS strength",
        "move",
        "surplus AS earlier_surplus",
    )
    span = updated_df.agg(F.max("strength") - F.min("strength")).first()[0]
    series = logistic_sine_series(SPAN_STEP * math.ceil(span / SPAN_STEP), series_error)
    margins_df = matrix.times(
        updated_df.selectExpr("item_id", "array(strength, 0D) AS vector"),
        _Waves.of(series),
    )
    # The sums include each movie's comparison with itself, which adds 0 to its margin and self_weight / 4 to the derivative.
    derivative_cols = {
        "surplus": expr(f"wins - n_users / 2 - vector[0] - {lam}D * strength"),
        "curvature": expr(
            f"greatest(vector[1] - self_weight / 4, {series_error}D * n_users) + {lam}D"
        ),
    }
    return _Estimate.store(
        updated_df.join(margins_df, "item_id").withColumns(derivative_cols), lam
    )


def fit_pairwise_strengths(
    ratings_df: DataFrame, lam: float = DEFAULT_PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Fit strengths to valid ratings, returning ``item_id, rank, n_users, wins, strength`` for each compared movie.

    A user's score for a movie is their mean rating of it, and a tie counts as half a win each. Iterates until every
    movie's wins minus its expected wins are within ``tolerance * (n_users + lam)`` of ``lam * strength``.
    """
    if lam <= 0 or not 1e-12 <= tolerance < 1:
        raise ValueError(
            "the penalty must be positive, and the tolerance between 1e-12 and 1"
        )
    lam = float(lam)
    series_error = SERIES_ERROR_FRACTION * tolerance
    wins_df = _count_pairwise_wins(ratings_df)
    item_stats_df = (
        wins_df.groupBy("item_id")
        .agg(count("*"), F.sum("wins"), F.sum("weight"))
        .toDF(*ITEM_STAT_COLUMNS)
    )
    initial_cols = {
        "surplus": expr("wins - n_users / 2"),
        "curvature": col("n_users") / 4 + lam,
    }
    initial_cols |= dict.fromkeys(["strength", "move", "earlier_surplus"], lit(0.0))
    best = _Estimate.store(item_stats_df.withColumns(initial_cols), lam)

    with ItemProducts(
        wins_df.select(*USER_ITEM_KEY, sqrt("weight").alias("value"))
    ) as matrix:
        while best.worst > tolerance - series_error:
            candidate = _apply_step(matrix, best, best.bold_move(), lam, series_error)
            if candidate.norm >= best.norm:
                release(candidate.table)
                candidate = _apply_step(
                    matrix, best, _safe_step(lam), lam, series_error
                )
            release(best.table)
            best = candidate
    ranked_df = add_global_row_number(
        best.table.select("item_id", "n_users", "wins", "strength"),
        score_desc_order("strength"),
        "rank",
    )
    release(wins_df, best.table)
    return ranked_df.select("item_id", "rank", "n_users", "wins", "strength")
