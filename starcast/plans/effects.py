"""Jobs that fit item and user effects on the rating history."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.effects import DEFAULT_PENALTY, fit_effects, item_totals
from starcast.operators.joint import fit_jointly
from starcast.operators.splits import split_ratings
from starcast.operators.study import compare_predictions
from starcast.sources.tables import read_history

__all__ = [
    "item_effects",
    "regularized_item_effects",
    "user_effects",
    "regularized_user_effects",
    "joint_effects_fit",
    "predict_test_ratings",
]


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's deviation from the global mean, with the sufficient statistics to apply any penalty."""
    totals = item_totals(read_history(spark, data_dir))
    return totals.effects(0.0).select(
        "item_id", "n_i", totals.surplus().alias("s"), "b_i"
    )


def regularized_item_effects(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Estimate regularized movie effects, which shrink towards zero for movies with few ratings."""
    return (
        item_totals(read_history(spark, data_dir))
        .effects(lam)
        .select("item_id", "n_i", "b_i")
    )


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's rating bias after subtracting the movie effects."""
    return fit_effects(read_history(spark, data_dir), 0.0).users


def regularized_user_effects(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Estimate regularized user effects after subtracting movie effects regularized with the same penalty."""
    return fit_effects(read_history(spark, data_dir), lam).users


def joint_effects_fit(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit movie and user effects jointly, converging to the regularized optimum that the one-pass fit approximates."""
    parameters = fit_jointly(read_history(spark, data_dir), lam).parameters()
    return parameters.filter("kind != 'mean'").selectExpr(
        "kind", "id", "n", "value AS effect"
    )


def predict_test_ratings(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Predict each test rating with the mean, item and item-and-user models, with and without regularization."""
    splits = split_ratings(read_history(spark, data_dir))
    return compare_predictions(splits.train(), splits.drawn().drop("rated_at"), lam)
