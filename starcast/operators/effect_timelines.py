"""Full state history of the additive model, stored for point-in-time scoring of any user-item pair.

The values match :func:`starcast.operators.point_in_time.effects_as_of`, so a model trained on that table is
served the same features, with no training-serving skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, try_divide

from starcast.functions.ratings import USER_ITEM_KEY, epoch_micros
from starcast.operators.effects import DEFAULT_PENALTY
from starcast.operators.timeline import join_as_of, running_totals, totals_as_of
from starcast.sources.scratch import COMPACT_CODEC, materialize, release
from starcast.sources.store import SavedTables
from starcast.sources.tables import small_table

TIME = "epoch_micros"


def _filter_active_states(
    timeline: DataFrame, keys: Sequence[str], first: int | None, last: int | None
) -> DataFrame:
    """Return the states between ``first`` and ``last``, plus each key's latest state before ``first``."""
    latest_values = (
        max_by(name, TIME).alias(name) for name in timeline.columns if name not in keys
    )
    initial_states = (
        timeline.filter(col(TIME) < lit(first)).groupBy(*keys).agg(*latest_values)
    )
    return timeline.filter(col(TIME).between(lit(first), lit(last))).unionByName(
        initial_states
    )


def _with_item_effects(
    rows: DataFrame, means: DataFrame, items: DataFrame, lam: float
) -> DataFrame:
    """Add ``mu, n_i, b_i`` as of just before each row's timestamp and materialize the result."""
    with_mean = materialize(
        join_as_of(rows, means, [], TIME), compression=COMPACT_CODEC
    )
    effect_exprs = (
        "mu",
        "zeroifnull(n_i) AS n_i",
        f"zeroifnull((total - n_i * mu) / (n_i + {lam}D)) AS b_i",
    )
    joined = join_as_of(with_mean, items, ["item_id"], TIME)
    result = materialize(
        joined.select(*rows.columns, *map(expr, effect_exprs)),
        compression=COMPACT_CODEC,
    )
    release(with_mean)
    return result


@dataclass(frozen=True)
class EffectTimelines:
    """Change history, by ``epoch_micros``, of ``mu``, each item's ``n_i, total`` and each user's ``n_u, b_u``.

    Items store totals rather than effects, because every rating changes the global mean and thus every item effect.
    """

    means: DataFrame
    items: DataFrame
    users: DataFrame
    lam: float

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        known_at: str = "rated_at",
        lam: float = DEFAULT_PENALTY,
    ) -> "EffectTimelines":
        """Build the timelines from valid ratings in ``known_at`` order, dropping rows where it is null.

        The ratings are scanned several times and should be materialized. The timelines are lazy: save before scoring.
        """
        if lam < 0:
            raise ValueError(f"the penalty must not be negative, got {lam}")
        rows = ratings.select(
            *USER_ITEM_KEY, "rating", epoch_micros(known_at).alias(TIME)
        ).dropna(subset=[TIME])
        one = lit(1)
        rating = col("rating")
        lam = float(lam)
        row_count = rows.count()
        global_measures = {"n": one, "total": rating}
        item_measures = {"n_i": one, "total": rating}
        means = running_totals(
            rows, [], TIME, global_measures, size=row_count
        ).selectExpr(TIME, "total / n AS mu")
        items = running_totals(rows, ["item_id"], TIME, item_measures, size=row_count)

        with_mean = totals_as_of(rows, [], TIME, global_measures, size=row_count)
        with_mean = with_mean.select(
            *rows.columns, try_divide("total", "n").alias("mu")
        )
        with_item_totals = totals_as_of(
            with_mean, ["item_id"], TIME, item_measures, source=rows, size=row_count
        )
        residual = expr(
            f"rating - mu - zeroifnull(try_divide(total - n_i * mu, n_i + {lam}D))"
        )
        users = running_totals(
            with_item_totals,
            ["user_id"],
            TIME,
            {"n_u": one, "total": residual},
            rows,
            row_count,
        )
        return cls(
            means,
            items,
            users.selectExpr("user_id", TIME, "n_u", f"total / (n_u + {lam}D) AS b_u"),
            lam,
        )

    def score(self, pairs: DataFrame, as_of_col: str) -> DataFrame:
        """Add ``mu, n_i, b_i, n_u, b_u, pred``, computed from the ratings known strictly before ``as_of_col``.

        Null or not yet seen ids have effect 0. ``mu, pred`` are null if the timestamp is null or no rating precedes it.
        """
        rows = pairs.withColumn(TIME, epoch_micros(as_of_col))
        time_range = rows.agg(F.min(TIME), F.max(TIME)).first()
        means = _filter_active_states(self.means, [], *time_range)
        items = _filter_active_states(self.items, ["item_id"], *time_range)
        rows = _with_item_effects(rows, means, items, self.lam)
        rows = join_as_of(
            rows,
            _filter_active_states(self.users, ["user_id"], *time_range),
            ["user_id"],
            TIME,
        ).fillna(0, ["n_u", "b_u"])
        return rows.withColumn("pred", expr("mu + b_i + b_u")).drop(TIME)

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables to save, keyed by name."""
        timelines = {
            "mean_timeline": self.means,
            "item_timeline": self.items,
            "user_timeline": self.users,
        }
        return {
            **timelines,
            "penalty": small_table(
                self.means.sparkSession, [(self.lam,)], "lam double"
            ),
        }

    @classmethod
    def load(cls, saved: SavedTables) -> "EffectTimelines":
        """Load the timelines from their saved tables without reading any ratings."""
        return cls(
            saved["mean_timeline"],
            saved["item_timeline"],
            saved["user_timeline"],
            saved["penalty"].first().lam,
        )
