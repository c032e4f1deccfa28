"""Genre preference jobs: user affinity, PCA, clustering, similarity search and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, map_from_entries, struct

from starcast.functions.vectors import norm
from starcast.operators import genres
from starcast.operators.clustering import cluster
from starcast.operators.effects import EffectModel, fit_effects
from starcast.operators.nearest import find_cosine_neighbours
from starcast.operators.skew import lookup_join
from starcast.sources.scratch import materialize, output_folder
from starcast.sources.store import save_tables
from starcast.sources.tables import read_history, read_table

__all__ = [
    "user_genre_affinity",
    "taste_pca",
    "user_taste_clusters",
    "approx_similar_users",
    "approx_distinct_raters",
    "approx_error_quantiles",
]

# Cosine similarity is not meaningful for profiles with a near-zero norm.
MIN_PROFILE_NORM = 1e-9


def _load_and_fit(
    spark: SparkSession, data_dir: str
) -> tuple[EffectModel, DataFrame, DataFrame]:
    history = read_history(spark, data_dir)
    return fit_effects(history).stored(), history, read_table(spark, data_dir, "movies")


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's affinity for each genre as the regularized mean residual."""
    return genres.genre_affinity(*_load_and_fit(spark, data_dir))


def taste_pca(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    components: int = 3,
) -> DataFrame:
    """Run PCA on the genre profiles. Saves the component ``loadings`` and the users' ``coordinates``."""
    loadings, coordinates = genres.principal_axes(
        genres.taste_profiles(*_load_and_fit(spark, data_dir)), components
    )
    tables = {"loadings": loadings, "coordinates": coordinates}
    return save_tables(spark, output_folder(spark, output_dir, "taste-axes"), tables)[
        "loadings"
    ]


def user_taste_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 6
) -> DataFrame:
    """Cluster users by genre profile. Saves the ``members`` and the ``clusters`` with size and mean profile."""
    profiles = genres.taste_profiles(*_load_and_fit(spark, data_dir))
    members, clusters = cluster(
        profiles.users, "user_id", "profile", profiles.length, k
    )
    means = profiles.genres.join(
        clusters.selectExpr("cluster_id", "size", "posexplode(mean) (index, mean)"),
        "index",
    )
    mean_profile = map_from_entries(collect_list(struct("genre", "mean"))).alias(
        "mean_profile"
    )
    tables = {
        "members": members.drop("profile"),
        "clusters": means.groupBy("cluster_id", "size").agg(mean_profile),
    }
    return save_tables(
        spark, output_folder(spark, output_dir, "taste-clusters"), tables
    )["members"]


def approx_similar_users(
    spark: SparkSession, data_dir: str, k: int = 10, min_ratings: int = 20
) -> DataFrame:
    """Find approximate nearest neighbours by genre profile among users with at least ``min_ratings`` ratings."""
    model, history, movies = _load_and_fit(spark, data_dir)
    active_users = model.users.filter(col("n_u") >= min_ratings).select("user_id")
    active_user_ratings = materialize(
        lookup_join(history, active_users, "user_id", "left_semi").drop("rated_at")
    )
    profiles = genres.taste_profiles(model, active_user_ratings, movies)
    vectors = profiles.users.filter(norm("profile.values") > MIN_PROFILE_NORM).select(
        "user_id", "profile"
    )
    return find_cosine_neighbours(vectors.toDF("id", "vector"), k).withColumnRenamed(
        "id", "user_id"
    )


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each genre, per year and overall."""
    return genres.distinct_raters(
        read_history(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and tail quantiles of the model's residuals for each genre."""
    return genres.residual_quantiles(*_load_and_fit(spark, data_dir))
