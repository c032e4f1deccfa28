"""Predict item effects from catalog attributes for movies that have no ratings yet."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, lit, stddev_pop

from starcast.operators.catalog import get_item_attributes, item_genres
from starcast.operators.effects import DEFAULT_PENALTY, ItemTotals
from starcast.sources.scratch import materialize_with_metrics

# L2 penalty, roughly equivalent to observing each feature on this many additional movies with zero effect.
FEATURE_PENALTY = 5.0
# The default vocabulary size would silently drop the rarest features of a large catalog.
ALL_FEATURES = 2**31 - 1


def predict_item_effects(
    totals: ItemTotals, movies: DataFrame, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return ``item_id, release_year, n, b_i, predicted_b_i`` for every catalog item.

    Fits a ridge regression of the rated items' effects on their genres, release decade and release year. The decade
    feature generalizes the trend to years with few movies.
    """
    genres = (
        item_genres(movies)
        .groupBy("item_id")
        .agg(expr("collect_list('genre ' || genre) AS genre_traits"))
    )
    date_features_expr = (
        "array('year ' || release_year, 'decade ' || (release_year div 10))"
    )
    features_expr = f"coalesce(genre_traits, array()) || if(release_year IS NULL, array('undated'), {date_features_expr}) AS traits"
    items = (
        get_item_attributes(movies)
        .join(genres, "item_id", "left")
        .join(totals.effects(lam), "item_id", "left")
    )
    items, label_stats = materialize_with_metrics(
        items.selectExpr(
            "item_id", "release_year", "zeroifnull(n_i) AS n", "b_i", features_expr
        ),
        n=count("b_i"),
        mean=avg("b_i"),
        deviation=stddev_pop("b_i"),
    )
    if not label_stats["deviation"]:
        return items.drop("traits").withColumn(
            "predicted_b_i", lit(label_stats["mean"] or 0.0)
        )

    # Rescale because Spark averages the squared error over rows and divides the penalty by the label's standard deviation.
    reg_param = FEATURE_PENALTY * label_stats["deviation"] / label_stats["n"]
    stages = [
        CountVectorizer(
            inputCol="traits", outputCol="features", binary=True, vocabSize=ALL_FEATURES
        ),
        LinearRegression(
            labelCol="b_i",
            predictionCol="predicted_b_i",
            regParam=reg_param,
            standardization=False,
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(items.filter("n > 0"))
        .transform(items)
        .drop("traits", "features")
    )
