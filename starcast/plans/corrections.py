"""Calibration, boosting and prediction intervals for the additive model. Each model is saved and reloaded to score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from starcast.functions.ratings import USER_ITEM_KEY, rmse
from starcast.operators.boosted import BoostedModel
from starcast.operators.calibration import CalibratedModel
from starcast.operators.intervals import BUCKET_COLUMNS, COVERAGE, IntervalModel
from starcast.operators.splits import split_ratings
from starcast.operators.trees import BoostingParams
from starcast.sources.scratch import COMPACT_CODEC, materialize, output_folder
from starcast.sources.store import load_tables, save_tables
from starcast.sources.tables import read_events, read_history, read_table

__all__ = [
    "calibrate_and_score",
    "boosted_residual_predictions",
    "score_with_boosted_model",
    "prediction_intervals",
]


def calibrate_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an isotonic calibration on the test set and apply it to the validation set.

    The model is saved with its ``calibration_curve``, and with the ``validation_error`` before and after calibration.
    """
    splits = split_ratings(read_history(spark, data_dir))
    model = CalibratedModel.fit(splits.train(), splits.test())
    saved = save_tables(
        spark, output_folder(spark, output_dir, "calibrated-model"), model.tables()
    )
    scored = CalibratedModel.load(saved).score(splits.validation)
    scored = materialize(scored.select("rating_id", "rating", "pred", "calibrated"))
    metrics = (
        count("*").alias("n_scored"),
        rmse("pred").alias("rmse_before"),
        rmse("calibrated").alias("rmse_after"),
    )
    saved.update({"validation_error": scored.agg(*metrics)})
    return scored


def score_with_boosted_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Score feed events with a saved boosted model, returning baseline and boosted predictions without refitting."""
    events = read_events(spark, data_dir).select("event_id", *USER_ITEM_KEY, "rating")
    scored = BoostedModel.load(load_tables(spark, model_dir)).score(events)
    return scored.select("event_id", "rating", "base_pred", "pred")


def boosted_residual_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = BoostingParams.trees,
    depth: int = BoostingParams.depth,
    learning_rate: float = BoostingParams.learning_rate,
) -> DataFrame:
    """Fit boosted trees to the additive model's residuals, save the model, and score the feed events."""
    model_dir = output_folder(spark, output_dir, "boosted-model")
    params = BoostingParams(trees, depth, learning_rate)
    model = BoostedModel.fit(
        read_history(spark, data_dir), read_table(spark, data_dir, "movies"), params
    )
    save_tables(spark, model_dir, model.tables(), compression=COMPACT_CODEC)
    return score_with_boosted_model(spark, data_dir, model_dir)


def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Compute a prediction interval with the target ``coverage`` for each feed event.

    Widths are calibrated on the full test sample, including cold-start users and movies, and saved as
    ``interval_radii``. The coverage guarantee only holds while the rating distribution does not drift, so
    ``feed_coverage`` records the empirical coverage per bucket.
    """
    splits = split_ratings(read_history(spark, data_dir))
    model = IntervalModel.fit(splits.train(), splits.drawn(), coverage)
    saved = save_tables(
        spark, output_folder(spark, output_dir, "interval-model"), model.tables()
    )
    intervals = IntervalModel.load(saved).check(read_events(spark, data_dir))
    intervals = materialize(
        intervals.select(
            "event_id", *BUCKET_COLUMNS, "rating", "pred", "low", "high", "covered"
        )
    )
    metrics = count("*").alias("n"), avg(col("covered").cast("int")).alias("coverage")
    saved.update({"feed_coverage": intervals.groupBy(*BUCKET_COLUMNS).agg(*metrics)})
    return intervals
