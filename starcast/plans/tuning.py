"""Jobs that tune the regularization penalty and validate the resulting improvement."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import resampling
from starcast.operators.recency import fit_with_decay
from starcast.operators.splits import split_ratings
from starcast.operators.study import error_curves, item_penalty_curve, penalty_curve
from starcast.operators.sweeps import fit_grid, mark_best
from starcast.operators.variance import estimate_penalties
from starcast.sources.scratch import materialize, output_folder
from starcast.sources.store import save_tables
from starcast.sources.tables import read_events, read_history

__all__ = [
    "sweep_item",
    "sweep_item_user",
    "tuning_curves",
    "sweep_separate_lambdas",
    "cross_validate_lambda",
    "repeated_holdout",
    "yearly_backtest",
    "history_window_sweep",
    "recency_weighted_effects",
    "latest_rating_sweep",
    "variance_based_penalties",
    "bootstrap_rmse_interval",
]

WINDOW_YEARS = (1, 2, 4, 8, 16)
HALF_LIFE_YEARS = (0, 1, 2, 4, 8, 16)


def sweep_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item-effect model's test RMSE for each penalty in the grid and flag the best."""
    splits = split_ratings(read_history(spark, data_dir))
    return item_penalty_curve(splits.train(), splits.test())


def sweep_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item-and-user model's test RMSE for each shared penalty in the grid and flag the best."""
    splits = split_ratings(read_history(spark, data_dir))
    return penalty_curve(splits.train(), splits.drawn())


def tuning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE by penalty for the item, item-and-user and final models, flagging each curve's minimum."""
    return (
        error_curves(split_ratings(read_history(spark, data_dir)))
        .filter("curve != 'mean'")
        .drop("n_scored")
    )


def sweep_separate_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search separate item and user penalties on the feed to measure the cost of a shared penalty."""
    grid_errors = fit_grid(read_history(spark, data_dir)).errors_by_two_penalties(
        read_events(spark, data_dir)
    )
    return mark_best(grid_errors, settings=("lam_item", "lam_user"))


def cross_validate_lambda(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Select the shared penalty by k-fold cross-validation instead of a single holdout."""
    return resampling.cross_validate(read_history(spark, data_dir), folds)


def repeated_holdout(spark: SparkSession, data_dir: str, repeats: int = 5) -> DataFrame:
    """Repeat the train/test split with several seeds to check that the gain from regularization is consistent."""
    return resampling.repeat_holdout(
        read_history(spark, data_dir), range(1, repeats + 1)
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest, scoring each year with a model fitted on all earlier years."""
    return resampling.backtest_by_year(read_history(spark, data_dir))


def history_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE on the feed for each training lookback window to determine how much history to retain."""
    return resampling.sweep_history_windows(
        read_history(spark, data_dir), read_events(spark, data_dir), WINDOW_YEARS
    )


def recency_weighted_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: str = "2024-01-01",
) -> DataFrame:
    """Select the time-decay half-life with the lowest RMSE on the feed and save the corresponding model."""
    decay_models = fit_with_decay(read_history(spark, data_dir), HALF_LIFE_YEARS, as_of)
    curve = materialize(decay_models.errors(read_events(spark, data_dir)))
    best_half_life = next(
        (row.half_life_years for row in curve.collect() if row.is_best),
        HALF_LIFE_YEARS[0],
    )
    tables = {**decay_models.model(best_half_life).tables(), "half_life_curve": curve}
    return save_tables(spark, output_folder(spark, output_dir, "model"), tables)[
        "half_life_curve"
    ]


def latest_rating_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the shared penalty by holding out each user's most recently rated movie, to mirror production use."""
    ratings = materialize(
        resampling.hold_out_latest(read_history(spark, data_dir)).drop("rated_at")
    )
    return penalty_curve(ratings.filter("NOT held"), ratings.filter("held"))


def variance_based_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate item and user penalties from within- and between-group variance, as a cross-check on tuning."""
    return estimate_penalties(read_history(spark, data_dir))


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for unregularized and regularized RMSE on the feed, and their difference."""
    return resampling.bootstrap_errors(
        read_history(spark, data_dir), read_events(spark, data_dir)
    )
