"""Descriptive reports on the rating history and the movie catalogue."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import exhibits
from starcast.operators.audit import count_faults
from starcast.operators.effects import DEFAULT_PENALTY, item_totals
from starcast.sources.tables import read_history, read_table

__all__ = [
    "rating_summary",
    "rating_quality_audit",
    "support_distribution",
    "filter_active_users",
    "item_effect_histogram",
    "user_mean_histogram",
    "shrinkage_table",
    "top_items",
    "top_items_per_genre",
    "sort_by_effect",
]


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and density of the rating matrix, its global mean, and the RMSE of the global-mean baseline."""
    return exhibits.summarize_ratings(read_history(spark, data_dir))


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the ratings and catalogue that would affect splits, titles or model fitting."""
    return count_faults(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def support_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket movies and users by rating count, and report each bucket's size and the spread of its mean ratings."""
    return exhibits.summarize_by_support(read_history(spark, data_dir))


def filter_active_users(
    spark: SparkSession, data_dir: str, min_ratings: int = exhibits.ACTIVE_USER_RATINGS
) -> DataFrame:
    """Return the users with at least ``min_ratings`` ratings (100 by default) and their mean rating."""
    return exhibits.user_means(read_history(spark, data_dir), min_ratings)


def item_effect_histogram(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Return a histogram of the unregularized movie effects."""
    return exhibits.item_effect_bins(item_totals(read_history(spark, data_dir)), bins)


def user_mean_histogram(
    spark: SparkSession, data_dir: str, bins: int = 30, min_ratings: int = 1
) -> DataFrame:
    """Return a histogram of mean ratings for users with at least ``min_ratings`` ratings, if 100 or more qualify."""
    return exhibits.user_mean_bins(read_history(spark, data_dir), bins, min_ratings)


def shrinkage_table(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compare each movie's raw and regularized effect to show the shrinkage applied to movies with few ratings."""
    return exhibits.shrinkage(item_totals(read_history(spark, data_dir)), lam)


def top_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` movies by regularized effect."""
    return exhibits.get_top_items(
        item_totals(read_history(spark, data_dir)),
        read_table(spark, data_dir, "movies"),
        k,
    )


def top_items_per_genre(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` movies in each genre by regularized effect."""
    movies_df = read_table(spark, data_dir, "movies")
    return exhibits.get_top_items_by_genre(
        item_totals(read_history(spark, data_dir)), movies_df, k
    )


def sort_by_effect(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Rank all rated movies by regularized effect and by raw mean, to show how shrinkage changes each rank."""
    return exhibits.rank_all_items(item_totals(read_history(spark, data_dir)), lam)
