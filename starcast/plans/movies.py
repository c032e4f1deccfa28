"""Jobs for movie title deduplication, association rule mining and pairwise preference ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.operators import itemsets, pairwise
from starcast.operators.catalog import (
    MIN_TITLE_SIMILARITY,
    SAME_MOVIE_SIMILARITY,
    canonical_ids,
    match_similar_titles,
)
from starcast.operators.effects import DEFAULT_PENALTY, item_totals
from starcast.operators.rule_lists import recommend_by_rules
from starcast.operators.toplists import MIN_LIKED_RATING
from starcast.sources.scratch import output_folder
from starcast.sources.store import load_tables, save_tables
from starcast.sources.tables import read_history, read_table

__all__ = [
    "duplicate_titles",
    "pool_duplicate_movies",
    "co_liked_movie_rules",
    "rule_recommendations",
    "pairwise_movie_ranking",
]


def duplicate_titles(
    spark: SparkSession, data_dir: str, min_similarity: float = MIN_TITLE_SIMILARITY
) -> DataFrame:
    """Find movies with near-duplicate titles, whose ratings may be split across several IDs.

    Returns the match count and best match for every catalog movie. Titles are compared by the Jaccard similarity of
    their word sets, which ignores case, word order and punctuation but is sensitive to accents and years.
    """
    return match_similar_titles(read_table(spark, data_dir, "movies"), min_similarity)


def pool_duplicate_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_similarity: float = SAME_MOVIE_SIMILARITY,
    lam: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Save the ``canonical_ids`` mapping for duplicate movies, and estimate one pooled effect per duplicate group.

    Without pooling, ratings split across IDs are regularized once per ID. Returns one row per ID in the catalog or
    the history, with both its own effect and its group's pooled effect.
    """
    tables = {
        "canonical_ids": canonical_ids(
            read_table(spark, data_dir, "movies"), min_similarity
        )
    }
    saved = save_tables(
        spark, output_folder(spark, output_dir, "canonical-ids"), tables
    )
    return item_totals(read_history(spark, data_dir)).pooled(
        saved["canonical_ids"], lam
    )


def co_liked_movie_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_fans: int = itemsets.MIN_SUPPORT_COUNT,
    min_support: float = itemsets.MIN_SUPPORT,
    min_confidence: float = itemsets.MIN_CONFIDENCE,
) -> DataFrame:
    """Mine frequent itemsets and association rules from liked movies, and save them as ``frequent_sets`` and ``rules``.

    A user likes a movie if they ever gave it at least four stars. Returns the rules.
    """
    likes = read_history(spark, data_dir).filter(col("rating") >= MIN_LIKED_RATING)
    frequent_itemsets = itemsets.frequent_sets(likes, min_fans, min_support)
    tables = {
        "frequent_sets": frequent_itemsets.table,
        "rules": frequent_itemsets.rules(min_confidence),
    }
    return save_tables(spark, output_folder(spark, output_dir, "co-liked"), tables)[
        "rules"
    ]


def rule_recommendations(
    spark: SparkSession, data_dir: str, rules_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Recommend each user's top ``k`` unrated movies by rule confidence, with the rule's antecedent as the explanation.

    ``rules_dir`` is an output directory of ``co_liked_movie_rules``. If it is omitted, the rules are mined first.
    """
    rules = (
        load_tables(spark, rules_dir)["rules"]
        if rules_dir
        else co_liked_movie_rules(spark, data_dir)
    )
    history = read_history(spark, data_dir)
    return recommend_by_rules(
        rules, history.filter(col("rating") >= MIN_LIKED_RATING), history, k
    )


def pairwise_movie_ranking(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_PENALTY,
    tolerance: float = pairwise.TOLERANCE,
) -> DataFrame:
    """Rank movies by within-user pairwise comparisons, so that user rating bias does not affect the ranking."""
    return pairwise.fit_pairwise_strengths(
        read_history(spark, data_dir), lam, tolerance
    )
