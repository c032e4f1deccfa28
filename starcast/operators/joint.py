"""Jointly fitted item and user effects that minimise the regularized squared error."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, zeroifnull

from starcast.functions.ratings import USER_ITEM_KEY
from starcast.operators.effects import DEFAULT_PENALTY, EffectModel, fit_effects
from starcast.operators.linalg import RatingMatrix
from starcast.sources.scratch import materialize, materialize_with_metrics, release


def _conjugate_gradients(
    state: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    diagonal: Column,
    tolerance: float,
) -> DataFrame:
    """Solve ``S shift = gap`` and add ``shift``, stopping once every residual is within ``tolerance * diagonal``.

    ``matvec`` applies the positive definite matrix ``S``: it adds ``response``, the product ``S direction``.
    """
    residual = col("gap")
    direction = col("direction")
    response = col("response")
    preconditioned = residual / diagonal
    metric_exprs = {
        "energy": F.sum(residual * preconditioned),
        "largest_move": zeroifnull(F.max(F.abs(preconditioned))),
    }

    state, metrics = materialize_with_metrics(
        state.withColumns({"shift": lit(0.0), "direction": preconditioned}),
        **metric_exprs
    )
    prev_state = state
    while metrics["largest_move"] > tolerance:
        state, direction_metrics = materialize_with_metrics(
            matvec(state), curvature=F.sum(direction * response)
        )
        release(prev_state)
        prev_state = state
        step_size = metrics["energy"] / direction_metrics["curvature"]
        state = state.withColumns(
            {
                "shift": col("shift") + step_size * direction,
                "gap": residual - step_size * response,
            }
        )
        prev_metrics = metrics
        metrics = state.agg(
            *(expr.alias(name) for name, expr in metric_exprs.items())
        ).first()
        state = state.withColumn(
            "direction",
            preconditioned + metrics["energy"] / prev_metrics["energy"] * direction,
        )
    return state


def fit_jointly(
    ratings: DataFrame, lam: float = DEFAULT_PENALTY, tolerance: float = 8e-4
) -> EffectModel:
    """Minimise the squared error plus an L2 penalty ``lam`` on all effects, keeping the global mean fixed.

    Given the item effects, the optimal user effects have a closed form. Eliminating them leaves a linear system for
    each item effect's offset from the one-pass fit. Conjugate gradients solve it in about half as many passes as
    alternating least squares, stopping once refitting any item would change its effect by at most ``tolerance``.
    """
    if lam <= 0:
        raise ValueError("the joint optimum is unique only for a positive penalty")
    initial_model = fit_effects(ratings, lam).stored()
    item_weight = col("n_i") + float(lam)
    user_weight = col("n_u") + float(lam)
    product = get("vector", 0)

    with RatingMatrix(
        ratings.select(*USER_ITEM_KEY, lit(1.0).alias("value"))
    ) as matrix:

        def sum_over_items(items: DataFrame, value: Column | str) -> DataFrame:
            return matrix.times(items.withColumn("vector", array(value)), 1).join(
                initial_model.users, "user_id"
            )

        def sum_over_users(
            users: DataFrame, value: Column | str, items: DataFrame
        ) -> DataFrame:
            return matrix.transposed_times(
                users.withColumn("vector", array(value)), 1
            ).join(items, "item_id")

        def apply_schur_complement(items: DataFrame) -> DataFrame:
            cross_terms = sum_over_users(
                sum_over_items(items, "direction"), product / user_weight, items
            )
            return cross_terms.withColumn(
                "response", item_weight * col("direction") - product
            ).drop("vector")

        # The one-pass item effects ignore users, so an item's initial residual is minus the sum of its users' effects.
        residuals = (
            sum_over_users(initial_model.users, "b_u", initial_model.items)
            .withColumn("gap", -product)
            .drop("vector")
        )
        solution = _conjugate_gradients(
            residuals, apply_schur_complement, item_weight, tolerance
        )
        users = sum_over_items(solution, "shift").withColumn(
            "b_u", col("b_u") - product / user_weight
        )
        users = materialize(users.select(*initial_model.users.columns))

    items = solution.withColumn("b_i", F.expr("b_i + shift")).select(
        *initial_model.items.columns
    )
    return EffectModel(
        initial_model.mu, initial_model.n, initial_model.lam, items, users
    )
