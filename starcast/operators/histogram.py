"""Equal-width histograms."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, least, lit

from starcast.sources.scratch import materialize_with_metrics
from starcast.sources.tables import small_table

HISTOGRAM_SCHEMA = "bin int, lower double, upper double, n bigint"

# Values with a smaller range than this are treated as constant.
MIN_RANGE = 1e-12
# Fraction of the bin width by which a value may exceed an edge and still be treated as on the edge.
EDGE_TOLERANCE = 1e-8


def histogram(df: DataFrame, column: str, bins: int, min_values: int = 1) -> DataFrame:
    """Return ``bin, lower, upper, n`` for the non-null values of a column, including empty bins.

    Bins are right-closed and centred on multiples of their width, ``(max - min) / (bins - 1)``. Constant values
    produce one bin, and fewer than ``min_values`` values produce no rows.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, got {bins}")
    spark = df.sparkSession
    values, metrics = materialize_with_metrics(
        df.select(column), n=count(column), low=F.min(column), high=F.max(column)
    )
    n = metrics["n"]
    low = metrics["low"]
    high = metrics["high"]
    if n < max(min_values, 1):
        return small_table(spark, [], HISTOGRAM_SCHEMA)
    if bins == 1 or high - low < MIN_RANGE:
        return small_table(spark, [(1, low, high, n)], HISTOGRAM_SCHEMA)

    width = (high - low) / (bins - 1)
    origin = (math.floor(low / width - 0.5) + 0.5) * width
    bin_number = greatest(ceil((col(column) - origin) / width - EDGE_TOLERANCE), lit(1))
    binned = values.dropna().select(
        least(bin_number, lit(bins)).alias("bin"), lit(1).alias("n")
    )
    all_bins = spark.range(1, bins + 1, numPartitions=1).selectExpr(
        "id AS bin", "0 AS n"
    )
    lower = origin + (col("bin") - 1) * width
    counts = binned.unionByName(all_bins).groupBy("bin").agg(F.sum("n").alias("n"))
    return counts.select(
        col("bin").cast("int"),
        lower.alias("lower"),
        (lower + width).alias("upper"),
        "n",
    )
