"""Jobs that split the rating history into training and holdout sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starcast.functions.ratings import USER_ITEM_KEY
from starcast.operators.audit import describe_splits
from starcast.operators.splits import (
    TEST_DRAW,
    VALIDATION_DRAW,
    held_out,
    mark_holdout,
    materialize_with_sample_keys,
    is_stable_holdout,
    label_splits,
    split_ratings,
    with_rating_id,
)
from starcast.operators.strata import find_strata
from starcast.sources.scratch import output_folder
from starcast.sources.store import save_tables
from starcast.sources.tables import read_history

__all__ = [
    "quantile_strata",
    "stratified_split",
    "holdout_return_cold",
    "holdout_drop_cold",
    "nested_split",
    "split_summary",
    "approx_stable_holdout",
]


def quantile_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating value with its count and the quartile stratum it is sampled from."""
    ratings_df = read_history(spark, data_dir)
    strata = find_strata(ratings_df)
    counts_df = ratings_df.groupBy("rating").count()
    stratified_df = counts_df.select(
        "rating", strata.number(), *strata.bounds(), "count"
    )
    return stratified_df.toDF("rating", "stratum", "lower", "upper", "n")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic 10% holdout with an exact sample size for each rating stratum."""
    ratings_df = materialize_with_sample_keys(
        read_history(spark, data_dir), [VALIDATION_DRAW]
    )
    strata = find_strata(ratings_df)
    is_holdout = held_out(ratings_df, strata, VALIDATION_DRAW)
    return with_rating_id(
        ratings_df, strata.number().alias("stratum"), is_holdout.alias("is_holdout")
    )


def holdout_return_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a 10% validation set, moving cold-start rows (unseen user or movie) back to the development set."""
    flagged_df = mark_holdout(
        materialize_with_sample_keys(read_history(spark, data_dir), [VALIDATION_DRAW]),
        VALIDATION_DRAW,
    )
    labelled_df = label_splits(flagged_df, kept="dev", known="validation", cold="dev")
    return with_rating_id(labelled_df, "split", col("cold").alias("returned"))


def holdout_drop_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 80/20 into train and test, labelling cold-start rows (user or movie not in train) as dropped."""
    flagged_df = mark_holdout(
        materialize_with_sample_keys(read_history(spark, data_dir), [TEST_DRAW]),
        TEST_DRAW,
    )
    return with_rating_id(
        label_splits(flagged_df, kept="train", known="test", cold="dropped"), "split"
    )


def nested_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each rating as train, test, validation or dropped, and save the ``splits`` table partitioned by split."""
    tables = {"splits": split_ratings(read_history(spark, data_dir)).labelled()}
    return save_tables(
        spark, output_folder(spark, output_dir, "splits"), tables, {"splits": "split"}
    )["splits"]


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report balance statistics for each split and count the rows that leak through duplicate user-movie pairs."""
    return describe_splits(split_ratings(read_history(spark, data_dir)))


def approx_stable_holdout(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Hold out about ``fraction`` of the user-movie pairs, keeping assignments stable as ratings are added."""
    pairs_df = (
        read_history(spark, data_dir).groupBy(*USER_ITEM_KEY).agg(count("*").alias("n"))
    )
    return pairs_df.withColumn("is_holdout", is_stable_holdout(fraction))
