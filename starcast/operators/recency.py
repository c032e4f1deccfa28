"""Additive model with exponential time decay, fitted for several half-lives in one pass over the ratings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
)

from starcast.functions.ratings import USER_ITEM_KEY, rmse, seconds_between
from starcast.operators.effects import DEFAULT_PENALTY, EffectModel
from starcast.operators.skew import (
    repartition_salted,
    lookup_join,
    join_items_and_users,
    task_count_for_rows,
)
from starcast.operators.sweeps import mark_best
from starcast.sources.scratch import materialize, materialize_with_metrics

SECONDS_PER_YEAR = 365.25 * 86_400


@dataclass(frozen=True)
class DecayedFits:
    """Time-decayed fits. ``means`` and the ``item_effects`` and ``user_effects`` arrays have one entry per half-life."""

    half_lives: Sequence[int]
    means: Sequence[float | None]
    n: int
    lam: float
    items: DataFrame
    users: DataFrame

    def errors(self, ratings: DataFrame) -> DataFrame:
        """Return ``half_life_years, n_scored, rmse, is_best`` over the rows whose user and item were both fitted."""

        def build_metrics(k: int) -> Column:
            pred = (
                lit(self.means[k]).cast("double")
                + get("item_effects", k)
                + get("user_effects", k)
            )
            half_life = lit(self.half_lives[k]).alias("half_life_years")
            return struct(
                half_life, count("*").alias("n_scored"), rmse(pred).alias("rmse")
            )

        scored = join_items_and_users(ratings, self.items, self.users, "inner")
        metrics = scored.agg(
            array(*map(build_metrics, range(len(self.half_lives)))).alias("rows")
        ).select(inline("rows"))
        return mark_best(metrics, settings=["half_life_years"])

    def model(self, half_life: int) -> EffectModel:
        """Return the model fitted for ``half_life``. Its counts and totals are unweighted."""
        k = self.half_lives.index(half_life)
        items = self.items.select(
            "item_id", "n_i", "total", get("item_effects", k).alias("b_i")
        )
        users = self.users.select("user_id", "n_u", get("user_effects", k).alias("b_u"))
        return EffectModel(self.means[k], self.n, self.lam, items, users)


def fit_with_decay(
    ratings: DataFrame,
    half_lives: Sequence[int],
    as_of: str,
    lam: float = DEFAULT_PENALTY,
) -> DecayedFits:
    """Fit on timestamped ratings, halving a rating's weight for every half-life of its age; 0 disables decay.

    The weights and their sums are much wider than the rating rows, so they are computed after each shuffle.
    """
    age = greatest(
        seconds_between("rated_at", lit(as_of).cast("timestamp_ntz"))
        / SECONDS_PER_YEAR,
        lit(0.0),
    )
    weights = {
        f"w{k}": F.pow(0.5, col("age") / years) if years else lit(1.0)
        for k, years in enumerate(half_lives)
    }
    dated = ratings.filter(isnotnull("rated_at")).select(
        *USER_ITEM_KEY, "rating", "rated_at"
    )
    tasks = task_count_for_rows(dated.sparkSession, dated.count())

    def repartition_with_weights(key: str, df: DataFrame) -> DataFrame:
        return (
            repartition_salted(df, key, tasks, dated)
            .withColumn("age", age)
            .withColumns(weights)
        )

    def per_half_life(template: str) -> Column:
        return array(*(expr(template.format(k=k)) for k in range(len(half_lives))))

    unweighted_aggs = count("*").alias("n_i"), F.sum("rating").alias("total")
    by_item = repartition_with_weights("item_id", dated).groupBy("item_id")
    sums = by_item.agg(
        *unweighted_aggs,
        per_half_life("sum(w{k})").alias("w"),
        per_half_life("sum(w{k} * rating)").alias("wr"),
    )
    sums, metrics = materialize_with_metrics(
        sums,
        n=F.sum("n_i"),
        means=per_half_life("try_divide(sum(wr[{k}]), sum(w[{k}]))"),
    )
    constants = {
        "mu": lit(metrics["means"]).cast("array<double>"),
        "lam": lit(float(lam)),
    }

    item_effects = per_half_life("(wr[{k}] - w[{k}] * mu[{k}]) / (w[{k}] + lam)").alias(
        "item_effects"
    )
    items = sums.withColumns(constants).select("item_id", "n_i", "total", item_effects)
    user_effects = per_half_life(
        "sum(w{k} * (rating - mu[{k}] - item_effects[{k}])) / (sum(w{k}) + max(lam))"
    )
    with_items = lookup_join(
        dated, items.select("item_id", "item_effects"), "item_id", tasks=tasks
    )
    by_user = (
        repartition_with_weights("user_id", with_items)
        .withColumns(constants)
        .groupBy("user_id")
    )
    users = materialize(
        by_user.agg(count("*").alias("n_u"), user_effects.alias("user_effects"))
    )
    return DecayedFits(
        half_lives, metrics["means"], metrics["n"] or 0, float(lam), items, users
    )
