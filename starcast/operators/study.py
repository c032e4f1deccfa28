"""Compare the additive models on a train/test/validation split."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
)

from starcast.operators.effects import DEFAULT_PENALTY, item_totals
from starcast.operators.splits import Splits
from starcast.operators.sweeps import PENALTIES, fit_grid, item_model_errors, mark_best


def error_curves(splits: Splits, penalties: Sequence[float] = PENALTIES) -> DataFrame:
    """Compute all of the study's RMSE curves in a single sweep, as ``curve, lam, rmse, n_scored, is_best``.

    The ``mean``, ``item`` and ``item_user`` curves are fitted on train and evaluated on test. ``final`` fits item
    and user effects on the full development set and is evaluated on validation.
    """
    fit = fit_grid(splits.dev, penalties, trials=[~col("held"), lit(True)])
    eval_df = splits.dev.filter("held").unionByName(
        splits.validation.withColumn("held", lit(False))
    )
    errors = fit.errors(eval_df, trials=[col("held"), ~col("held")])
    rmse_by_curve = expr(
        "if(trial = 0, map('mean', rmse_mean, 'item', rmse_item, 'item_user', rmse), map('final', rmse))"
    )
    curves = errors.select(
        explode(rmse_by_curve).alias("curve", "rmse"), "lam", "n_scored"
    )
    return mark_best(curves.select("curve", "lam", "rmse", "n_scored"), by=["curve"])


def _value_at_penalty(curve: str, lam: float | None, column: str) -> Column:
    """Build an aggregate that selects a curve's ``column`` at ``lam``, or at its best penalty if ``lam`` is None."""
    matches_penalty = col("is_best") if lam is None else col("lam") == lam
    return F.max(when((col("curve") == curve) & matches_penalty, col(column)))


def _n_scored(curve: str) -> Column:
    return F.max(when(col("curve") == curve, col("n_scored"))).alias("n_scored")


# Rows of the results table in report order, as (method, curve, penalty). A penalty of None means it is tuned.
METHODS = (
    ("mean", "mean", None),
    ("item", "item", 0.0),
    ("item_user", "item_user", 0.0),
    ("regularized_item", "item", DEFAULT_PENALTY),
    ("regularized_item_user", "item_user", None),
    ("final", "final", None),
)


def compare_models(curves: DataFrame) -> DataFrame:
    """Return ``method, eval_set, lam, rmse, n_scored`` for each of ``METHODS`` from :func:`error_curves` output."""

    def build_result(method: str, curve: str, lam: float | None) -> Column:
        penalty = (
            lit(lam)
            if lam is not None or curve == "mean"
            else _value_at_penalty(curve, None, "lam")
        )
        return struct(
            lit(method).alias("method"),
            lit("validation" if curve == "final" else "test").alias("eval_set"),
            penalty.cast("double").alias("lam"),
            _value_at_penalty(curve, lam, "rmse").alias("rmse"),
            _n_scored(curve),
        )

    return curves.agg(
        array(*(build_result(*spec) for spec in METHODS)).alias("results")
    ).select(inline("results"))


def final_scores(curves: DataFrame) -> DataFrame:
    """Return validation RMSE with the penalty tuned on validation and on test, as ``protocol, lam, rmse, n_scored``.

    Tuning on the evaluation set gives an optimistic estimate; the ``tuned_on_test`` row avoids this leakage.
    """
    validation_entry = when(col("curve") == "final", struct("lam", "rmse"))
    best_penalties = curves.agg(
        _value_at_penalty("final", None, "lam").alias("tuned_on_validation"),
        _value_at_penalty("item_user", None, "lam").alias("tuned_on_test"),
        map_from_entries(collect_list(validation_entry)).alias("rmse_at"),
        _n_scored("final"),
    )
    protocols = best_penalties.unpivot(
        ["rmse_at", "n_scored"],
        ["tuned_on_validation", "tuned_on_test"],
        "protocol",
        "lam",
    )
    return protocols.selectExpr("protocol", "lam", "rmse_at[lam] AS rmse", "n_scored")


def penalty_curve(
    train: DataFrame, test: DataFrame, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Return ``lam, rmse, is_best`` for the model with item and user effects."""
    return mark_best(fit_grid(train, penalties).errors(test).select("lam", "rmse"))


def item_penalty_curve(
    train: DataFrame, test: DataFrame, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Return ``lam, rmse, is_best`` for the model with item effects only."""
    return mark_best(item_model_errors(item_totals(train), test, penalties))


def select_best_penalty(curve: DataFrame) -> float:
    """Return the curve's best penalty, or its smallest if no rows could be scored."""
    return curve.orderBy(desc("is_best"), "lam").first().lam


def compare_predictions(
    train: DataFrame, test: DataFrame, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return the scorable test rows with mean, item and item-user predictions, with and without regularization."""
    fit = fit_grid(train, (0.0, lam))
    predictions = {"pred_mean": col("mu")}
    for prefix, penalty in (("pred", 0.0), ("pred_reg", lam)):
        predictions[f"{prefix}_item"] = col("mu") + fit.item_effect(penalty)
        predictions[f"{prefix}_item_user"] = predictions[
            f"{prefix}_item"
        ] + fit.user_effect(penalty)
    return (
        fit.scorable(test).withColumns(predictions).select(*test.columns, *predictions)
    )
