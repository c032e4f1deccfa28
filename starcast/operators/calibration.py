"""The additive model with isotonic calibration, which aligns predictions with ratings without reordering them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starcast.functions.ratings import round_score
from starcast.operators.effects import DEFAULT_PENALTY, EffectModel, fit_effects
from starcast.operators.isotonic import RisingCurve
from starcast.sources.store import SavedTables


def _with_predictions(effects: EffectModel, pairs: DataFrame) -> DataFrame:
    return effects.score(pairs).select(
        *pairs.columns, round_score("fallback_pred").alias("pred")
    )


@dataclass(frozen=True)
class CalibratedModel:
    """An effect model and a calibration curve that maps its predictions to the mean observed rating."""

    effects: EffectModel
    curve: RisingCurve

    @classmethod
    def fit(
        cls, train: DataFrame, holdout: DataFrame, lam: float = DEFAULT_PENALTY
    ) -> "CalibratedModel":
        """Fit the effects on valid training ratings, and the curve on a holdout set to reflect out-of-sample errors."""
        effects = fit_effects(train, lam).stored()
        return cls(
            effects,
            RisingCurve.fit(_with_predictions(effects, holdout), "pred", "rating"),
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``pred``, treating missing effects as 0, and the ``calibrated`` prediction."""
        return self.curve.evaluate(
            _with_predictions(self.effects, pairs), "pred", "calibrated"
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the model's tables to save, keyed by name."""
        return {**self.effects.tables(), "calibration_curve": self.curve.blocks}

    @classmethod
    def load(cls, saved_tables: SavedTables) -> "CalibratedModel":
        """Load a model from its saved tables without reading the ratings."""
        return cls(
            EffectModel.load(saved_tables),
            RisingCurve(saved_tables["calibration_curve"]),
        )
