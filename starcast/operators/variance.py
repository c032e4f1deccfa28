"""Estimate regularization penalties from variance components, without a holdout set or grid search.

In a random-effects model with zero-mean effects, the best estimate of an effect is the regularized mean whose
penalty is the within-group variance divided by the between-group variance.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, count, expr, var_pop

from starcast.operators.effects import item_totals
from starcast.operators.skew import lookup_join
from starcast.sources.tables import small_table

PENALTY_SCHEMA = "side string, n_keys bigint, within_variance double, between_variance double, lam double"


def variance_components(df: DataFrame, key_col: str, value_col: str) -> Row:
    """Run an unbalanced one-way ANOVA. ``lam`` is null unless the between-group variance is positive."""
    group_stats = df.groupBy(key_col).agg(
        count("*").alias("n"),
        avg(value_col).alias("mean"),
        var_pop(value_col).alias("spread"),
    )
    anova = group_stats.selectExpr(
        "count(1) AS n_keys",
        "try_divide(sum(n * spread), sum(n) - count(1)) AS within",
        "try_divide(sum(n * mean * mean) - pow(sum(n * mean), 2) / sum(n), count(1) - 1) AS among",
        "try_divide(sum(n) - sum(pow(n, 2)) / sum(n), count(1) - 1) AS typical_size",
    )
    components = anova.selectExpr(
        "n_keys", "within", "(among - within) / typical_size AS across"
    )
    return components.selectExpr(
        "*", "if(across > 0, within / across, NULL) AS lam"
    ).first()


def estimate_penalties(ratings: DataFrame) -> DataFrame:
    """Estimate the item penalty, then the user penalty after subtracting the item effects regularized with it."""
    totals = item_totals(ratings)
    resid_df = ratings.withColumn("rest", col("rating") - (totals.mu or 0.0))
    items = variance_components(resid_df, "item_id", "rest")
    if items.lam is not None:
        resid_df = lookup_join(
            resid_df, totals.effects(items.lam), "item_id"
        ).withColumn("rest", expr("rest - b_i"))
    users = variance_components(resid_df, "user_id", "rest")
    return small_table(
        ratings.sparkSession, [("item", *items), ("user", *users)], PENALTY_SCHEMA
    )
