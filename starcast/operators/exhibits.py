"""Descriptive statistics for the charts and top-k lists of a report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, sqrt, stddev_pop

from starcast.functions.ratings import USER_ITEM_KEY, score_desc_order, power_bucket
from starcast.operators.catalog import item_genres, with_titles
from starcast.operators.effects import DEFAULT_PENALTY, ItemTotals
from starcast.operators.graph import degrees
from starcast.operators.histogram import histogram
from starcast.operators.ordering import add_global_row_number, top, top_k_per_group

ACTIVE_USER_RATINGS = 100


def summarize_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row with the rating matrix's size, density and mean, and the RMSE of predicting that mean."""
    moments = ratings.agg(
        *map(
            expr,
            (
                "count(1) AS n_ratings",
                "avg(rating) AS mu",
                "stddev_pop(rating) AS rmse",
            ),
        )
    )
    counts = degrees(ratings.select(*USER_ITEM_KEY).distinct(), "n").agg(
        expr("count_if(kind = 'user') AS n_users"),
        expr("count_if(kind = 'item') AS n_items"),
        expr("zeroifnull(sum(n)) div 2 AS n_pairs"),
    )
    combined = moments.unionByName(counts, allowMissingColumns=True)
    summary = combined.agg(*(F.max(name).alias(name) for name in combined.columns))
    density = expr("try_divide(n_pairs, double(n_users) * n_items) AS density")
    return summary.select(
        "n_ratings", "n_users", "n_items", "n_pairs", density, "mu", "rmse"
    )


def user_means(ratings: DataFrame, min_ratings: int = 1) -> DataFrame:
    """Return ``user_id, n_u, mean_rating`` for users with at least ``min_ratings`` ratings."""
    means = ratings.groupBy("user_id").agg(
        count("*").alias("n_u"), avg("rating").alias("mean_rating")
    )
    return means.filter(col("n_u") >= min_ratings)


def item_effect_bins(totals: ItemTotals, bins: int = 10) -> DataFrame:
    """Return a histogram of the unregularized item effects."""
    return histogram(totals.effects(0.0), "b_i", bins)


def user_mean_bins(
    ratings: DataFrame, bins: int = 30, min_ratings: int = 1, min_users: int = 100
) -> DataFrame:
    """Return a histogram of per-user mean ratings, empty unless ``min_users`` users have ``min_ratings`` each."""
    return histogram(user_means(ratings, min_ratings), "mean_rating", bins, min_users)


def shrinkage(totals: ItemTotals, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """Return each item's raw and regularized effect, with the square root of its rating count as a marker size."""
    return totals.table.select(
        "item_id",
        totals.effect(0.0).alias("original"),
        totals.effect(lam).alias("regularized"),
        col("n_i").alias("n"),
        sqrt("n_i").alias("size"),
    )


def get_top_items(
    totals: ItemTotals, movies: DataFrame, k: int = 10, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return ``rank, item_id, title, b_i, n`` for the ``k`` items with the highest regularized effect."""
    top_items = top(totals.effects(lam), score_desc_order("b_i"), k)
    return with_titles(top_items, movies).selectExpr(
        "rank", "item_id", "title", "b_i", "n_i AS n"
    )


def get_top_items_by_genre(
    totals: ItemTotals, movies: DataFrame, k: int = 10, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Like :func:`get_top_items`, but per genre. An item is ranked in every genre it is listed under."""
    top_items = top_k_per_group(
        totals.effects(lam).join(item_genres(movies), "item_id"),
        ["genre"],
        score_desc_order("b_i"),
        k,
    )
    titled = with_titles(top_items, movies, keys_of=totals.table)
    return titled.selectExpr("genre", "rank", "item_id", "title", "b_i", "n_i AS n")


def rank_all_items(totals: ItemTotals, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """Return ``item_id, n, b_i`` with each item's ``rank`` by regularized effect and ``raw_rank`` by mean rating."""
    ranked = add_global_row_number(totals.effects(lam), score_desc_order("b_i"), "rank")
    ranked = add_global_row_number(
        ranked, score_desc_order(expr("total / n_i")), "raw_rank"
    )
    return ranked.selectExpr("item_id", "n_i AS n", "b_i", "rank", "raw_rank")


def summarize_by_support(ratings: DataFrame) -> DataFrame:
    """Bucket items and users by rating count in powers of two, and summarize the mean ratings in each bucket."""
    key_stats = (
        ratings.selectExpr(
            "stack(2, 'item', item_id, 'user', user_id) AS (side, id)", "rating"
        )
        .groupBy("side", "id")
        .agg(count("*").alias("support"), avg("rating").alias("mean"))
    )
    buckets = key_stats.groupBy("side", power_bucket("support", 2).alias("band")).agg(
        count("*").alias("n_keys"),
        F.sum("support").alias("n_ratings"),
        avg("mean").alias("mean_of_means"),
        stddev_pop("mean").alias("sd_of_means"),
    )
    side_window = Window.partitionBy("side")
    share = F.sum("n_ratings").over(side_window.orderBy("band")) / F.sum(
        "n_ratings"
    ).over(side_window)
    return buckets.select(
        "side",
        "band",
        "n_keys",
        "n_ratings",
        share.alias("cumulative_share"),
        "mean_of_means",
        "sd_of_means",
    )
