"""Jobs that evaluate a model fitted on the rating history against later ratings from the feed."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import diagnostics, toplists
from starcast.operators.effects import fit_effects, item_totals
from starcast.sources.tables import read_events, read_history, read_table

__all__ = [
    "rmse_new_ratings",
    "error_by_support",
    "largest_errors",
    "prediction_calibration",
    "item_effect_drift",
    "extended_effects_comparison",
    "ranking_quality",
    "top_ten_hit_rate",
]


def rmse_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of three models on the feed, and count the events that each model cannot score."""
    return diagnostics.model_errors(
        fit_effects(read_history(spark, data_dir)), read_events(spark, data_dir)
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down RMSE by movie and user rating count to show where regularization helps."""
    return diagnostics.errors_by_support(
        read_history(spark, data_dir), read_events(spark, data_dir)
    )


def largest_errors(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` predictions with the largest absolute error, with titles and rating counts for inspection."""
    model = fit_effects(read_history(spark, data_dir))
    movies = read_table(spark, data_dir, "movies")
    return diagnostics.worst_predictions(model, read_events(spark, data_dir), movies, k)


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings per prediction bucket, with RMSE before and after clipping to the scale."""
    return diagnostics.calibration_report(
        fit_effects(read_history(spark, data_dir)), read_events(spark, data_dir)
    )


def item_effect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag movies whose new ratings deviate significantly from the model, e.g. from reputation shifts or brigading."""
    model = fit_effects(read_history(spark, data_dir))
    movies = read_table(spark, data_dir, "movies")
    return diagnostics.item_drift(model, read_events(spark, data_dir), movies)


def extended_effects_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure RMSE as genre, release year and rating month effects are added in turn to the movie and user effects."""
    history = read_history(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    return diagnostics.stagewise_errors(
        fit_effects(history).stored(), history, read_events(spark, data_dir), movies
    )


def ranking_quality(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute NDCG@k for three rankings of each user's rated movies, to check whether lower error improves ranking."""
    return toplists.mean_ndcg(
        item_totals(read_history(spark, data_dir)), read_events(spark, data_dir), k
    )


def top_ten_hit_rate(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute the hit rate of top-k recommendations against movies users later liked, and their catalog coverage."""
    history = read_history(spark, data_dir)
    return toplists.hit_rates(
        item_totals(history), history, read_events(spark, data_dir), k
    )
