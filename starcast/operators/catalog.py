"""Item attributes from a catalog that may have duplicate or missing ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, isnotnull, isnull, struct

from starcast.functions.catalog import genre_list, release_year, title_words
from starcast.operators.similar_sets import best_set_matches, cluster_similar_sets
from starcast.operators.skew import lookup_join
from starcast.sources.scratch import materialize

MIN_TITLE_SIMILARITY = 0.6
# Ids are merged transitively, so merging needs a stricter threshold than reporting a match.
SAME_MOVIE_SIMILARITY = 0.8


def _drop_null_item_ids(movies: DataFrame) -> DataFrame:
    return movies.filter(isnotnull("item_id"))


def deduplicate_items(movies: DataFrame) -> DataFrame:
    """Return one ``item_id, title, genres`` row per id: the first ordered by title, then genres, with nulls last."""
    sort_key = struct(
        isnull("title").alias("no_title"),
        "title",
        isnull("genres").alias("no_genres"),
        "genres",
    )
    deduplicated_df = (
        _drop_null_item_ids(movies).groupBy("item_id").agg(F.min(sort_key).alias("row"))
    )
    return deduplicated_df.select("item_id", "row.title", "row.genres")


def _min_title_per_item(movies: DataFrame) -> DataFrame:
    return (
        _drop_null_item_ids(movies)
        .groupBy("item_id")
        .agg(F.min("title").alias("title"))
    )


def with_titles(
    df: DataFrame, movies: DataFrame, keys_of: DataFrame | None = None
) -> DataFrame:
    """Add ``title``, the item's minimum non-null title. No rows are added or dropped."""
    return lookup_join(df, _min_title_per_item(movies), "item_id", keys_of=keys_of)


def _tokenize_titles(movies: DataFrame) -> DataFrame:
    return materialize(
        _min_title_per_item(movies)
        .toDF("id", "title")
        .withColumn("members", title_words("title"))
    )


def match_similar_titles(
    movies: DataFrame, min_similarity: float = MIN_TITLE_SIMILARITY
) -> DataFrame:
    """Return ``item_id, title, n_matches, match_id, similarity`` per item, matching on its minimum title's tokens."""
    tokenized_df = _tokenize_titles(movies)
    matches = best_set_matches(tokenized_df.select("id", "members"), min_similarity)
    return (
        tokenized_df.select("id", "title")
        .join(matches, "id")
        .withColumnRenamed("id", "item_id")
    )


def canonical_ids(
    movies: DataFrame, min_similarity: float = SAME_MOVIE_SIMILARITY
) -> DataFrame:
    """Return ``item_id, canonical_id`` per item, using the minimum id among transitively matching titles."""
    return cluster_similar_sets(_tokenize_titles(movies), min_similarity).toDF(
        "item_id", "canonical_id"
    )


def get_rated_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the distinct ``item_id, title`` pairs of rated items, with a null title for items not in the catalog."""
    rated_items = _drop_null_item_ids(ratings).select("item_id").distinct()
    return rated_items.join(
        movies.select("item_id", "title").distinct(), "item_id", "left"
    )


def item_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct ``item_id, genre`` pairs across all rows of each id."""
    return (
        _drop_null_item_ids(movies)
        .select("item_id", explode(genre_list("genres")).alias("genre"))
        .distinct()
    )


def get_item_attributes(movies: DataFrame) -> DataFrame:
    """Return ``item_id, genres, release_year`` with each id's minimum genres string and earliest release year."""
    return (
        _drop_null_item_ids(movies)
        .groupBy("item_id")
        .agg(
            F.min("genres").alias("genres"),
            F.min(release_year("title")).alias("release_year"),
        )
    )


def explode_genres(
    df: DataFrame, movies: DataFrame, keys_of: DataFrame | None = None
) -> DataFrame:
    """Explode each row into one row per genre of its item, adding a ``genre`` column."""
    return lookup_join(df, item_genres(movies), "item_id", "inner", keys_of)
