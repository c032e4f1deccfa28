"""Uncertainty estimates for model error: cross-validation, repeated holdouts, backtests and the bootstrap."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    percentile,
    sequence,
    struct,
    when,
    year,
)

from starcast.functions.ratings import USER_ITEM_KEY, hashed_uniform, rmse, shrunk_mean
from starcast.operators.effects import DEFAULT_PENALTY, aggregate_item_totals
from starcast.operators.skew import (
    repartition_salted,
    lookup_join,
    spread,
    task_count_for_rows,
)
from starcast.operators.splits import (
    TEST_DRAW,
    SampleSpec,
    held_out,
    materialize_with_sample_keys,
    pair_fold,
)
from starcast.operators.strata import find_strata
from starcast.operators.sweeps import PENALTIES, fit_grid, mark_best
from starcast.session import run_concurrently
from starcast.sources.scratch import materialize
from starcast.sources.tables import small_table

WINDOW_SCHEMA = "years int, n_train bigint, n_cold bigint, rmse double"


def _value_for_trial(values: Sequence[int]) -> Column:
    return get(lit(list(values)), "trial")


def cross_validate(
    ratings: DataFrame, folds: int = 5, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Return the pooled, minimum and maximum fold RMSE per penalty. Ratings of one user-item pair share a fold."""
    with_fold = ratings.withColumn("fold", pair_fold(folds))
    fold_filters = [col("fold") == fold for fold in range(folds)]
    pooled = (
        fit_grid(with_fold, penalties, [~in_fold for in_fold in fold_filters])
        .errors(with_fold, fold_filters)
        .groupBy("lam")
        .agg(
            F.sum("n_scored").alias("n_scored"),
            expr(
                "sqrt(try_divide(sum(n_scored * rmse * rmse), sum(n_scored))) AS rmse"
            ),
            F.min("rmse").alias("min_fold_rmse"),
            F.max("rmse").alias("max_fold_rmse"),
        )
    )
    return mark_best(pooled)


def repeat_holdout(
    ratings: DataFrame,
    seeds: Sequence[int],
    fraction: float = TEST_DRAW.fraction,
    lam: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return the train/test split sizes and the test RMSE with and without shrinkage for each seed."""
    specs = [SampleSpec(fraction, seed) for seed in seeds]
    keyed = materialize_with_sample_keys(ratings, specs)
    strata = find_strata(keyed)
    holdout_filters = run_concurrently(
        keyed.sparkSession, lambda spec: held_out(keyed, strata, spec), specs
    )
    errors = fit_grid(
        keyed, (0.0, lam), [~is_holdout for is_holdout in holdout_filters]
    ).errors(keyed, holdout_filters)
    n_holdout = sum(specs[0].quota(size) for size in strata.sizes.values())
    return errors.groupBy(
        _value_for_trial(seeds).alias("seed"),
        "n_train",
        col("n_scored").alias("n_test"),
        (n_holdout - col("n_scored")).alias("n_dropped"),
    ).agg(
        F.max(when(col("lam") == 0.0, col("rmse"))).alias("rmse_plain"),
        F.max(when(col("lam") == lam, col("rmse"))).alias("rmse_shrunk"),
    )


def backtest_by_year(ratings: DataFrame, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """Evaluate each calendar year after the first with a model fitted on all earlier years.

    Running totals by year give each item's effect at any cutoff. A user's effect is fitted only for the years in
    which they rate again, so each year processes only the histories of its active users.
    """
    dated = ratings.filter(isnotnull("rated_at")).select(
        *USER_ITEM_KEY, "rating", year("rated_at").alias("year")
    )
    item_totals = materialize(aggregate_item_totals(dated, ["year"]))
    prior_years = Window.orderBy("rated_year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    year_stats = (
        item_totals.groupBy(col("year").alias("rated_year"))
        .agg(F.sum("n_i").alias("n"), F.sum("total").alias("total"))
        .select(
            "rated_year",
            "n",
            F.sum("n").over(prior_years).alias("n_train"),
            F.sum("total").over(prior_years).alias("total"),
        )
        .selectExpr("rated_year", "n", "n_train", "total / n_train AS mu")
        .dropna()
    )
    running_totals = (
        F.sum(name).over(Window.partitionBy("item_id").orderBy("year")).alias(name)
        for name in ("n_i", "total")
    )
    snapshots = item_totals.select(
        "item_id", struct("year", *running_totals).alias("step")
    )
    items = materialize(
        snapshots.groupBy("item_id").agg(collect_list("step").alias("steps"))
    )
    tasks = task_count_for_rows(
        dated.sparkSession, item_totals.agg(F.sum("n_i")).first()[0] or 0
    )
    by_user = repartition_salted(dated, "user_id", tasks).groupBy("user_id")
    users = materialize(
        by_user.agg(collect_set("year").alias("years")).filter("size(years) > 1")
    )

    # Explode each rating into a test row for its own year and a training row for each later year its user is active.
    sum_terms = {
        "centred": "centred * centred",
        "rest": "rest",
        "squares": "rest * rest",
    }
    errors = (
        lookup_join(
            lookup_join(dated, users, "user_id", "inner", tasks=tasks),
            items,
            "item_id",
            keys_of=dated,
            tasks=tasks,
        )
        .selectExpr(
            "user_id",
            "rating",
            "year",
            "steps",
            "explode(filter(years, y -> y >= year)) AS rated_year",
        )
        .join(broadcast(year_stats), "rated_year")
        .selectExpr(
            "*",
            "rating - mu AS centred",
            "array_max(filter(steps, s -> s.year < rated_year)) AS item",
        )
        .withColumn(
            "rest",
            expr(
                f"centred - (item.total - item.n_i * mu) / (item.n_i + {float(lam)!r}D)"
            ),
        )
        .filter("rest IS NOT NULL")
        .groupBy("rated_year", "user_id")
        .agg(
            shrunk_mean(expr("if(year < rated_year, rest, NULL)"), lam).alias("b_u"),
            expr("count_if(year = rated_year) AS m"),
            *(
                expr(f"sum(if(year = rated_year, {term}, 0)) AS {name}")
                for name, term in sum_terms.items()
            ),
        )
        .filter("b_u IS NOT NULL AND m > 0")
        .groupBy("rated_year")
        .agg(
            F.sum("m").alias("n_scored"),
            expr(
                "sqrt(greatest(sum(squares - 2 * b_u * rest + m * b_u * b_u), 0) / sum(m)) AS rmse"
            ),
            expr("sqrt(sum(centred) / sum(m)) AS rmse_mean"),
        )
    )
    report = year_stats.join(errors, "rated_year", "left").fillna(0, "n_scored")
    return report.selectExpr(
        "rated_year",
        "n_train",
        "n_scored",
        "n - n_scored AS n_cold",
        "rmse",
        "rmse_mean",
    )


def sweep_history_windows(
    history: DataFrame,
    events: DataFrame,
    years: Sequence[int],
    lam: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return ``years, n_train, n_cold, rmse`` over all events, for each lookback window ending at the first event.

    Missing effects default to 0, so a short training window is penalized for the users and items it excludes.
    """
    first_event_at = events.agg(F.min("received_at").cast("string")).first()[0]
    if first_event_at is None:
        return small_table(history.sparkSession, [], WINDOW_SCHEMA)
    end = f"TIMESTAMP_NTZ '{first_event_at}'"
    fit = fit_grid(
        history,
        (lam,),
        [expr(f"rated_at BETWEEN {end} - INTERVAL {n} YEARS AND {end}") for n in years],
    )
    return (
        fit.attach(events, [lit(True)] * len(years))
        .groupBy(
            _value_for_trial(years).alias("years"),
            _value_for_trial(fit.items.sizes).cast("bigint").alias("n_train"),
        )
        .agg(
            expr("count_if(n_i IS NULL OR n_u IS NULL) AS n_cold"),
            rmse(fit.prediction(lam)).alias("rmse"),
        )
    )


def hold_out_latest(ratings: DataFrame) -> DataFrame:
    """Add a ``held`` flag for each user's ratings of their latest item, if they rated at least two distinct items.

    Null timestamps sort as oldest, and ties are broken by the larger item id.
    """
    latest = ratings.groupBy("user_id").agg(
        expr(
            "if(min(item_id) < max(item_id), max(struct(rated_at, item_id)).item_id, NULL) AS latest_item"
        )
    )
    with_latest = lookup_join(ratings, materialize(latest), "user_id")
    return with_latest.selectExpr(*ratings.columns, "item_id <=> latest_item AS held")


def _poisson_weight(uniform_col: str) -> Column:
    """Map a uniform value to a Poisson(1) count: a unit's frequency in a large sample drawn with replacement."""
    cdf = list(accumulate(math.exp(-1) / math.factorial(count) for count in range(16)))
    cases = " ".join(
        f"WHEN {uniform_col} < {probability!r}D THEN {count}"
        for count, probability in enumerate(cdf)
    )
    return expr(f"CASE {cases} ELSE {len(cdf)} END")


def bootstrap_errors(
    history: DataFrame,
    ratings: DataFrame,
    lam: float = DEFAULT_PENALTY,
    resamples: int = 500,
    level: float = 0.95,
) -> DataFrame:
    """Return ``measure, estimate, lower, upper`` for the RMSE with and without shrinkage, and for the difference.

    Resampling is by user, because one user's errors are not independent. This is a Poisson bootstrap: each weight
    comes from a hash of the user id and resample number, so tasks need no coordination.
    """
    fit = fit_grid(history, (0.0, lam))
    user_errors = (
        fit.scorable(ratings)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n"),
            F.sum((col("rating") - fit.prediction(0.0)) ** 2).alias("plain"),
            F.sum((col("rating") - fit.prediction(lam)) ** 2).alias("shrunk"),
        )
    )
    is_original = col("resample") == 0
    errors = (
        spread(user_errors, "user_id")
        .withColumn("resample", explode(sequence(lit(0), lit(resamples))))
        .withColumn("uniform", hashed_uniform("user_id", "resample"))
        .withColumn(
            "weight", when(is_original, 1).otherwise(_poisson_weight("uniform"))
        )
        .groupBy("resample")
        .agg(
            *(
                expr(f"sqrt(try_divide(sum(weight * {m}), sum(weight * n))) AS {m}")
                for m in ("plain", "shrunk")
            )
        )
        .withColumn("gain", expr("plain - shrunk"))
    )

    def confidence_interval(measure: str) -> Column:
        resampled = when(~is_original, col(measure))
        return struct(
            lit(measure).alias("measure"),
            F.max(when(is_original, col(measure))).alias("estimate"),
            percentile(resampled, (1 - level) / 2).alias("lower"),
            percentile(resampled, (1 + level) / 2).alias("upper"),
        )

    return errors.agg(
        array(*map(confidence_interval, ("plain", "shrunk", "gain"))).alias("rows")
    ).select(inline("rows"))
