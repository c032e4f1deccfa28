"""Error analysis on new ratings for a model fitted on historical ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    month,
    posexplode,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from starcast.functions.ratings import (
    score_desc_order,
    clip_to_scale,
    round_score,
    power_bucket,
    rmse,
)
from starcast.operators.catalog import get_item_attributes, with_titles
from starcast.operators.effects import DEFAULT_PENALTY, EffectModel
from starcast.operators.ordering import top
from starcast.operators.skew import lookup_join
from starcast.operators.sweeps import fit_grid
from starcast.sources.scratch import materialize, materialize_with_metrics

EXTRA_EFFECTS = ("genres", "release_year", "month")


def model_errors(model: EffectModel, ratings: DataFrame) -> DataFrame:
    """Compute the RMSE of the global mean, item and item-plus-user predictions.

    ``rmse_scored`` covers only the rows a model can predict. ``rmse`` is null unless every row is scored, so that a
    model cannot look better by skipping rows.
    """
    predictions = {
        "mean": model.mean(),
        "item": model.mean() + col("b_i"),
        "item_user": col("pred"),
    }

    def build_metrics(name: str, prediction: Column) -> Column:
        return struct(
            lit(name).alias("model"),
            count(prediction).alias("n_scored"),
            count_if(isnull(prediction)).alias("n_missing"),
            rmse(prediction).alias("rmse_scored"),
        )

    results = model.score(ratings).agg(
        array(*(build_metrics(*entry) for entry in predictions.items())).alias(
            "results"
        )
    )
    return results.select(inline("results")).selectExpr(
        "model",
        "n_scored",
        "n_missing",
        "if(n_missing = 0, rmse_scored, NULL) AS rmse",
        "rmse_scored",
    )


def errors_by_support(
    history: DataFrame, ratings: DataFrame, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compare unregularized and regularized RMSE by power-of-ten buckets of item and user support (0 if none)."""
    grid = fit_grid(history, (0.0, lam))
    return (
        grid.attach(ratings)
        .groupBy(
            zeroifnull(power_bucket("n_i", 10)).alias("item_band"),
            zeroifnull(power_bucket("n_u", 10)).alias("user_band"),
        )
        .agg(
            count("*").alias("n"),
            rmse(grid.prediction(0.0)).alias("rmse_plain"),
            rmse(grid.prediction(lam)).alias("rmse_shrunk"),
        )
    )


def worst_predictions(
    model: EffectModel, events: DataFrame, movies: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``k`` events with the largest absolute error, with their titles and item and user rating counts."""
    scored_df = (
        model.score(events)
        .filter(isnotnull("pred"))
        .withColumn("error", expr("rating - pred"))
    )
    worst_df = with_titles(
        top(scored_df, score_desc_order(F.abs("error"), "event_id"), k), movies
    )
    return worst_df.select(
        "rank",
        "event_id",
        "user_id",
        "item_id",
        "title",
        "rating",
        "pred",
        "error",
        "n_i",
        "n_u",
    )


def calibration_report(
    model: EffectModel, ratings: DataFrame, bucket_width: float = 0.5
) -> DataFrame:
    """Compare predicted and actual ratings per prediction bucket, with the RMSE before and after clipping."""
    return (
        model.score(ratings)
        .filter(isnotnull("pred"))
        .groupBy(
            (floor(round_score("pred") / bucket_width) * float(bucket_width)).alias(
                "bucket"
            )
        )
        .agg(
            count("*").alias("n"),
            avg("pred").alias("mean_pred"),
            avg("rating").alias("mean_rating"),
            rmse("pred").alias("rmse"),
            rmse(clip_to_scale(col("pred"))).alias("rmse_clipped"),
        )
    )


def item_drift(
    model: EffectModel, ratings: DataFrame, movies: DataFrame, z_threshold: float = 3.0
) -> DataFrame:
    """Compute each item's mean error on scorable new ratings, flagging drift at ``z_threshold`` standard errors from 0.

    The standard error accounts for noise in both the new ratings and the fitted effect.
    """
    errors = (
        model.score(ratings)
        .filter(isnotnull("pred"))
        .withColumn("error", expr("rating - pred"))
    )
    agg_exprs = (
        "count(1) AS n_new",
        "avg(error) AS mean_error",
        "sum(error * error) AS squares",
    )
    item_stats, metrics = materialize_with_metrics(
        errors.groupBy("item_id", "n_i").agg(*map(expr, agg_exprs)),
        rmse=expr("sqrt(sum(squares) / sum(n_new))"),
    )
    standard_error = (metrics["rmse"] or 0.0) * sqrt(
        1 / col("n_new") + 1 / (col("n_i") + model.lam)
    )
    z_score = zeroifnull(try_divide("mean_error", standard_error))
    return with_titles(item_stats, movies).select(
        "item_id",
        "title",
        "n_i",
        "n_new",
        "mean_error",
        z_score.alias("z_score"),
        (F.abs(z_score) >= z_threshold).alias("drifting"),
    )


def stagewise_errors(
    model: EffectModel,
    history: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    extra_effects: Sequence[str] = EXTRA_EFFECTS,
) -> DataFrame:
    """Return ``stage, n_scored, rmse`` as effects are added in order: mean, item, user, then each of ``extra_effects``.

    The extra effects are fitted on residuals pre-aggregated by the combination of their keys, so the history is
    scanned once for all of them.
    """
    attributes = get_item_attributes(movies)

    def with_effect_keys(df: DataFrame, keys_of: DataFrame) -> DataFrame:
        return lookup_join(df, attributes, "item_id", keys_of=keys_of).withColumn(
            "month", month("rated_at")
        )

    residuals = with_effect_keys(model.residuals(history), history)
    residual_sums = materialize(
        residuals.groupBy(*extra_effects).agg(
            count("*").alias("n"), F.sum("residual").alias("residual")
        )
    )
    scored_df = with_effect_keys(model.score(ratings), ratings)
    rating_keys = with_effect_keys(ratings, ratings)
    predictions = [model.mean(), model.mean() + zeroifnull("b_i"), col("fallback_pred")]
    stage_residuals = residual_sums
    for key in extra_effects:
        effect_col = f"b_{key}"
        regularized_mean = F.sum("residual") / (F.sum("n") + model.lam)
        effects = materialize(
            stage_residuals.filter(isnotnull(key))
            .groupBy(key)
            .agg(regularized_mean.alias(effect_col))
        )
        stage_residuals = lookup_join(
            stage_residuals, effects, key, keys_of=residual_sums
        )
        stage_residuals = stage_residuals.withColumn(
            "residual", col("residual") - col("n") * zeroifnull(effect_col)
        )
        scored_df = lookup_join(scored_df, effects, key, keys_of=rating_keys)
        predictions.append(predictions[-1] + zeroifnull(effect_col))

    errors = scored_df.agg(
        count("*").alias("n_scored"), array(*map(rmse, predictions)).alias("errors")
    )
    stages = errors.select(
        "n_scored", posexplode("errors").alias("earlier_stages", "rmse")
    )
    return stages.selectExpr("earlier_stages + 1 AS stage", "n_scored", "rmse")
