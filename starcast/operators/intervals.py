"""Distribution-free prediction intervals that contain the true rating with a given probability.

This is Mondrian split conformal prediction (Vovk, Gammerman and Shafer, "Algorithmic Learning in a Random World",
2005). Of ``n`` held-out errors, the ``ceil((n + 1) * coverage)``-th smallest bounds a new error with that probability.
Errors are ranked within buckets of item and user rating counts, so the coverage guarantee holds for cold-start ids
as well as on average. The ranks are exact, and large buckets use a distributed sort.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    zeroifnull,
)

from starcast.functions.ratings import round_score, power_bucket
from starcast.operators.effects import DEFAULT_PENALTY, EffectModel, fit_effects
from starcast.operators.ordering import add_group_row_number
from starcast.operators.skew import lookup_join
from starcast.sources.scratch import materialize, release
from starcast.sources.store import SavedTables

COVERAGE = 0.9
BUCKET_COLUMNS = ["item_band", "user_band"]


def conformal_radii(
    errors: DataFrame, keys: Sequence[str], coverage: float = COVERAGE
) -> DataFrame:
    """Compute ``n_held_out`` and ``radius`` per group from materialized rows with non-null keys and finite ``error``.

    The radius is null for groups with too few errors to guarantee the coverage, e.g. fewer than 9 for 0.9.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"the coverage must lie between 0 and 1, not {coverage}")
    numerator, denominator = (
        Fraction(coverage).limit_denominator(10**6).as_integer_ratio()
    )
    quantile_rank = expr(
        f"greatest(((n_held_out + 1) * {numerator} + {denominator - 1}) div {denominator}, 1)"
    )
    group_sizes = errors.groupBy(*keys).agg(count("*").alias("n_held_out"))
    group_sizes = materialize(group_sizes.withColumn("place", quantile_rank))
    ranked = add_group_row_number(
        errors.select(*keys, F.abs("error").alias("radius")), keys, ["radius"], "place"
    )
    quantiles = ranked.join(group_sizes, [*keys, "place"], "left_semi")
    return group_sizes.drop("place").join(quantiles.drop("place"), list(keys), "left")


def _with_predictions_and_buckets(effects: EffectModel, pairs: DataFrame) -> DataFrame:
    """Add ``pred`` and the power-of-ten buckets of the item and user rating counts (0 if there are no ratings)."""
    buckets = (
        zeroifnull(power_bucket(count_col, 10)).alias(bucket_col)
        for count_col, bucket_col in zip(("n_i", "n_u"), BUCKET_COLUMNS)
    )
    return effects.score(pairs).select(
        *pairs.columns, *buckets, col("fallback_pred").alias("pred")
    )


@dataclass(frozen=True)
class IntervalModel:
    """An effect model with the :func:`conformal_radii` of its predictions by ``item_band, user_band``."""

    effects: EffectModel
    radii: DataFrame

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        held_out: DataFrame,
        coverage: float = COVERAGE,
        lam: float = DEFAULT_PENALTY,
    ) -> "IntervalModel":
        """Fit effects on valid ``train`` ratings and calibrate radii on ``held_out``, which should include unseen ids."""
        effects = fit_effects(train, lam).stored()
        errors = materialize(
            _with_predictions_and_buckets(effects, held_out)
            .selectExpr(*BUCKET_COLUMNS, "rating - pred AS error")
            .dropna()
        )
        radii = materialize(conformal_radii(errors, BUCKET_COLUMNS, coverage))
        release(errors)
        return cls(effects, radii)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the bucket columns, ``pred`` and the bounds ``low, high``, which are infinite if there is no radius."""
        radius = coalesce("radius", lit(float("inf")))
        bounds = (col("pred") - radius).alias("low"), (col("pred") + radius).alias(
            "high"
        )
        # Safe to broadcast: a 64-bit count falls in one of 20 buckets, so there are at most 400 radii.
        scored = _with_predictions_and_buckets(self.effects, pairs).join(
            broadcast(self.radii), BUCKET_COLUMNS, "left"
        )
        return scored.select(*pairs.columns, *BUCKET_COLUMNS, "pred", *bounds)

    def check(self, ratings: DataFrame) -> DataFrame:
        """Apply :meth:`score` and add ``covered``, true if the rating lies within its interval (bounds inclusive)."""
        margin = least(col("rating") - col("low"), col("high") - col("rating"))
        return self.score(ratings).withColumn("covered", round_score(margin) >= 0)

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables to save, keyed by name."""
        return {**self.effects.tables(), "interval_radii": self.radii}

    @classmethod
    def load(cls, saved: SavedTables) -> "IntervalModel":
        """Load a model from its saved tables without reading any ratings."""
        return cls(EffectModel.load(saved), saved["interval_radii"])
