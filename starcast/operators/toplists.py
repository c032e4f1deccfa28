"""Per-user top-k recommendations from a global ranking, and ranking quality metrics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    posexplode,
    size,
    try_divide,
    when,
    zeroifnull,
)

from starcast.functions.ratings import USER_ITEM_KEY, score_desc_order, round_score
from starcast.operators.catalog import with_titles
from starcast.operators.effects import DEFAULT_PENALTY, EffectModel, ItemTotals
from starcast.operators.ordering import top, top_k_per_group
from starcast.operators.skew import repartition_salted, lookup_join, task_count_for_rows
from starcast.sources.scratch import materialize, materialize_with_metrics
from starcast.sources.tables import small_table

# Ranking positions are processed in pages of this size to bound the arrays collected for any one user.
PAGE_SIZE = 1024

MIN_LIKED_RATING = 4.0


def top_k_unrated(
    users: DataFrame,
    rated: DataFrame,
    ranking: DataFrame,
    k: int,
    list_names: Sequence[str],
) -> DataFrame:
    """Return the top ``k`` unrated items in ``ranking`` for each user and named list, with their ``rank``.

    ``ranking`` has ``list, position, item_id`` and ``users`` has ``user_id, n_u``. A user with ``n_u`` ratings has
    at least ``k`` unrated items in the first ``n_u + k`` positions. Searching for gaps between the rated positions
    therefore avoids a cross join of users with the full catalog.
    """
    passthrough_cols = [name for name in users.columns if name != "user_id"]
    pages = users.withColumn("list", explode(lit(list(list_names))))
    pages = pages.withColumn(
        "page", explode(expr(f"sequence(0L, (n_u + {k} - 1) div {PAGE_SIZE})"))
    )
    rated_positions = lookup_join(
        rated, ranking.select("list", "position", "item_id"), "item_id", "inner"
    )
    rated_positions = rated_positions.selectExpr(
        "list",
        "user_id",
        f"(position - 1) div {PAGE_SIZE} AS page",
        "bigint(position) AS position",
    )

    candidates_sql = f"sequence(page * {PAGE_SIZE} + 1, page * {PAGE_SIZE} + least({PAGE_SIZE}, size(taken) + {k}))"
    unrated_positions = (
        pages.unionByName(rated_positions, allowMissingColumns=True)
        .groupBy("list", "user_id", "page")
        .agg(
            collect_set("position").alias("taken"),
            *(F.max(name).alias(name) for name in passthrough_cols),
        )
        .filter(isnotnull("n_u") & (size("taken") < PAGE_SIZE))
        .withColumn(
            "free", expr(f"slice(array_except({candidates_sql}, taken), 1, {k})")
        )
    )
    preceding_pages = (
        Window.partitionBy("list", "user_id")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    top_positions = (
        top_k_per_group(
            unrated_positions, ["list", "user_id"], ["page"], k, "page_number"
        )
        .withColumn("found", zeroifnull(F.sum(size("free")).over(preceding_pages)))
        .select(
            "list",
            *users.columns,
            "found",
            posexplode("free").alias("offset", "position"),
        )
        .selectExpr(
            "list", *users.columns, "position", "int(found + offset + 1) AS rank"
        )
        .filter(col("rank") <= k)
    )
    return lookup_join(top_positions, ranking, ["list", "position"], "inner")


def recommend(
    model: EffectModel, rated: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return each fitted user's top ``k`` unrated items as ``user_id, rank, item_id, title, pred``.

    The user effect adds a constant to all of a user's predictions, so all users share the same item ranking.
    """
    users, metrics = materialize_with_metrics(model.users, n_u=F.max("n_u"))
    top_items = top(
        model.items.select("item_id", "b_i"),
        score_desc_order("b_i"),
        (metrics["n_u"] or 0) + k,
        "position",
    )
    ranking = materialize(
        with_titles(top_items, movies).withColumn("list", lit("best"))
    )
    prediction = (model.mean() + col("b_i") + col("b_u")).alias("pred")
    return top_k_unrated(users, rated, ranking, k, ["best"]).select(
        "user_id", "rank", "item_id", "title", prediction
    )


def ranking_scores(
    totals: ItemTotals, lam: float = DEFAULT_PENALTY
) -> dict[str, Column]:
    """Return score expressions that rank items by unregularized effect, regularized effect and popularity."""
    return {
        "plain": totals.effect(0.0),
        "shrunk": totals.effect(lam),
        "most_rated": col("n_i").cast("double"),
    }


def _fill_missing_models(
    results: DataFrame, models: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    models_df = small_table(
        results.sparkSession, [(model,) for model in models], "model string"
    )
    return models_df.join(broadcast(results), "model", "left").fillna(0, count_cols)


def mean_ndcg(totals: ItemTotals, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each ranking's mean NDCG@k over the items that users later rated, as ``model, n_users, ndcg``."""
    scores = ranking_scores(totals)
    items = totals.table.select(
        "item_id", *(round_score(score).alias(model) for model, score in scores.items())
    )
    gains = ratings.groupBy(*USER_ITEM_KEY).agg(
        greatest(avg("rating"), lit(0.0)).alias("gain")
    )
    candidates = lookup_join(
        gains, items, "item_id", "inner", keys_of=ratings
    ).withColumn("ideal", col("gain"))
    model_scores = candidates.unpivot(
        [*USER_ITEM_KEY, "gain"], [*scores, "ideal"], "model", "score"
    )
    ideal_dcg = F.max(when(col("model") == "ideal", col("dcg"))).over(
        Window.partitionBy("user_id")
    )
    results = (
        top_k_per_group(
            model_scores, ["user_id", "model"], [desc("score"), "item_id"], max(k, 2)
        )
        .groupBy("user_id", "model")
        .agg(
            count("*").alias("listed"),
            expr(f"sum(if(rank <= {k}, gain / log2(rank + 1), 0)) AS dcg"),
        )
        .withColumn("ideal", ideal_dcg)
        .filter("model != 'ideal' AND listed >= 2 AND ideal > 0")
        .groupBy("model")
        .agg(count("*").alias("n_users"), expr("avg(dcg / ideal) AS ndcg"))
    )
    return _fill_missing_models(results, list(scores), ["n_users"])


def _likes_and_past_pairs(
    history: DataFrame, ratings: DataFrame, num_tasks: int
) -> DataFrame:
    """Return distinct user-item pairs liked in ``ratings``, plus those users' ``history`` pairs flagged as ``past``."""
    liked = materialize(
        ratings.filter(col("rating") >= MIN_LIKED_RATING).selectExpr(
            *USER_ITEM_KEY, "false AS past"
        )
    )
    past = lookup_join(
        history.select(*USER_ITEM_KEY),
        liked.select("user_id").distinct(),
        "user_id",
        "inner",
        history,
        num_tasks,
    )
    combined = liked.unionByName(past.selectExpr(*USER_ITEM_KEY, "true AS past"))
    keys_df = history.select(*USER_ITEM_KEY).union(liked.select(*USER_ITEM_KEY))
    return (
        repartition_salted(combined, "user_id", num_tasks, keys_df)
        .groupBy(*USER_ITEM_KEY)
        .agg(bool_or("past").alias("past"))
    )


def hit_rates(
    totals: ItemTotals,
    history: DataFrame,
    ratings: DataFrame,
    k: int = 10,
    personalized_lists: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return each ranking's hit rate at ``k`` and the number of distinct items it recommends.

    A hit is a newly liked item in a known user's top ``k``. ``personalized_lists`` maps model names to additional
    ``user_id, item_id`` recommendations, which are evaluated in the same way.
    """
    spark = history.sparkSession
    scores = ranking_scores(totals)
    pairs = materialize(
        _likes_and_past_pairs(history, ratings, task_count_for_rows(spark, totals.n))
    )
    users = pairs.groupBy("user_id").agg(
        expr("count_if(past) AS n_u"), expr("count_if(NOT past) AS likes")
    )
    users, metrics = materialize_with_metrics(
        users.filter("n_u > 0 AND likes > 0"),
        n_users=count("*"),
        n_likes=F.sum("likes"),
        n_u=F.max("n_u"),
    )

    def rank_items(model: str) -> DataFrame:
        top_items = top(
            totals.table,
            score_desc_order(scores[model]),
            (metrics["n_u"] or 0) + k,
            "position",
        )
        return top_items.select(lit(model).alias("list"), "position", "item_id")

    ranking = materialize(reduce(DataFrame.unionByName, map(rank_items, scores)))
    recs = top_k_unrated(
        users.drop("likes"), pairs.filter("past"), ranking, k, list(scores)
    ).select("list", *USER_ITEM_KEY)
    for name, model_recs in (personalized_lists or {}).items():
        recs = recs.union(
            model_recs.join(users, "user_id", "left_semi").select(
                lit(name), *USER_ITEM_KEY
            )
        )
    models = [*scores, *(personalized_lists or ())]
    num_tasks = task_count_for_rows(spark, metrics["n_users"] * k * len(models))
    likes = pairs.filter("NOT past").select(
        *USER_ITEM_KEY, col("user_id").alias("hit_user")
    )
    results = (
        recs.repartition(num_tasks, *USER_ITEM_KEY)
        .join(likes.repartition(num_tasks, *USER_ITEM_KEY), list(USER_ITEM_KEY), "left")
        .groupBy(col("list").alias("model"))
        .agg(
            count("hit_user").alias("n_hits"),
            count_distinct("item_id").alias("n_items_listed"),
            count_distinct("hit_user").alias("n_users_hit"),
        )
    )
    return _fill_missing_models(
        results, models, ["n_hits", "n_items_listed", "n_users_hit"]
    ).select(
        "model",
        lit(metrics["n_users"]).cast("bigint").alias("n_users"),
        lit(metrics["n_likes"] or 0).cast("bigint").alias("n_likes"),
        "n_hits",
        "n_items_listed",
        try_divide("n_users_hit", lit(metrics["n_users"])).alias("hit_rate"),
    )
