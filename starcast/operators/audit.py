"""Data quality checks for the input tables and the train/validation/test splits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from starcast.functions.ratings import (
    USER_ITEM_KEY,
    RATING_COLUMNS,
    STAR_VALUES,
    has_rating,
)
from starcast.operators.novelty import flag_new_ids
from starcast.operators.splits import Splits


def _aggregate_fault_counts(counts_df: DataFrame, **fault_exprs: Column) -> DataFrame:
    totals = counts_df.agg(
        *(
            zeroifnull(F.sum(row_count)).alias(fault)
            for fault, row_count in fault_exprs.items()
        )
    )
    return totals.unpivot([], list(fault_exprs), "fault", "n")


def _row_count_if(condition: Column) -> Column:
    return when(condition, col("count"))


def _count_rating_faults(ratings: DataFrame) -> DataFrame:
    pair_counts = (
        ratings.groupBy(*RATING_COLUMNS)
        .count()
        .groupBy(*USER_ITEM_KEY)
        .agg(
            F.sum("count").alias("count"),
            count("*").alias("distinct_rows"),
            F.sum(_row_count_if(isnull("rated_at"))).alias("null_time"),
            F.sum(_row_count_if(~has_rating())).alias("no_rating"),
            F.sum(
                _row_count_if(has_rating() & ~col("rating").isin(*STAR_VALUES))
            ).alias("off_scale"),
        )
    )
    return _aggregate_fault_counts(
        pair_counts,
        null_user=_row_count_if(isnull("user_id")),
        null_item=_row_count_if(isnull("item_id")),
        null_time=col("null_time"),
        no_rating=col("no_rating"),
        off_scale=col("off_scale"),
        repeated_row=col("count") - col("distinct_rows"),
        repeated_pair=_row_count_if(isnotnull("user_id") & isnotnull("item_id")) - 1,
    )


def _count_catalog_faults(movies: DataFrame) -> DataFrame:
    item_counts = movies.groupBy("item_id").agg(
        count("*").alias("count"),
        expr("count_if(title IS NULL OR trim(title) = '') AS untitled"),
    )
    return _aggregate_fault_counts(
        item_counts,
        movie_null_id=_row_count_if(isnull("item_id")),
        movie_repeated_id=_row_count_if(isnotnull("item_id")) - 1,
        movie_no_title=col("untitled"),
    )


def count_faults(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``fault, n`` for every check on the raw tables, including zero counts. A row can fail several checks."""
    unmatched_df = (
        ratings.groupBy("item_id")
        .count()
        .join(movies.select("item_id").distinct(), "item_id", "left_anti")
    )
    unmatched_df = _aggregate_fault_counts(
        unmatched_df, unlisted_item=_row_count_if(isnotnull("item_id"))
    )
    return (
        _count_rating_faults(ratings)
        .unionByName(unmatched_df)
        .unionByName(_count_catalog_faults(movies))
    )


def describe_splits(splits: Splits) -> DataFrame:
    """Summarize each non-empty split: size, mean rating, cold-start rows and rows whose user-item pair is in train."""
    holdout_df = splits.drawn().withColumn("split", lit("test"))
    holdout_df = holdout_df.unionByName(
        splits.validation.withColumn("split", lit("validation"))
    )
    flagged_df = flag_new_ids(holdout_df, splits.train()).withColumn(
        "cold", expr("new_user OR new_item")
    )
    pair_stats = (
        flagged_df.selectExpr(
            *USER_ITEM_KEY,
            "rating",
            "if(cold AND split = 'test', 'dropped', split) AS split",
            "cold"
        )
        .unionByName(
            splits.train().selectExpr(
                *USER_ITEM_KEY, "rating", "'train' AS split", "false AS cold"
            )
        )
        .groupBy(*USER_ITEM_KEY, "split", "cold")
        .agg(count("*").alias("count"), F.sum("rating").alias("total"))
        .withColumn(
            "pair_trained",
            bool_or(col("split") == "train").over(Window.partitionBy(*USER_ITEM_KEY)),
        )
    )
    split_stats = pair_stats.groupBy("split").agg(
        F.sum("count").alias("n"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
        (F.sum("total") / F.sum("count")).alias("mean_rating"),
        zeroifnull(F.sum(_row_count_if(col("cold")))).alias("n_cold"),
        zeroifnull(F.sum(_row_count_if(col("pair_trained")))).alias("n_pair_in_train"),
    )
    return split_stats.selectExpr(
        "split",
        "n",
        "n / sum(n) OVER () AS share",
        "n_users",
        "n_items",
        "mean_rating",
        "n_cold",
        "n_pair_in_train",
    )
