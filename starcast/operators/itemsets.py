"""Frequent itemset and association rule mining over the movies that users like.

Itemsets grow by one item per pass over projected baskets, as in Eclat (Zaki, "Scalable Algorithms for Association
Mining", 2000). A projection is a frequent prefix plus the remaining items in one user's basket that could extend it.
Identical projections are merged into a weighted row, and counts are partially aggregated before the shuffle, so no
task ever holds an itemset's user list. Items are added in ascending order of support, which keeps projections short
and puts a very popular item last in its itemsets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    sort_array,
    struct,
)

from starcast.functions.ratings import USER_ITEM_KEY
from starcast.operators.skew import lookup_join
from starcast.sources.scratch import materialize, materialize_with_metrics, release

MIN_SUPPORT_COUNT = 15
MIN_SUPPORT = 0.0005
MIN_CONFIDENCE = 0.5


@dataclass(frozen=True)
class FrequentItemsets:
    """``table`` has each itemset's ascending ``item_ids`` and ``n_users``; the ``n_users`` field counts all users."""

    table: DataFrame
    n_users: int

    def rules(self, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
        """Return association rules as ``antecedent, item_id, n_users, support, confidence, lift``.

        ``confidence`` is P(item | antecedent), and ``lift`` is the confidence divided by the item's overall support.
        """
        itemsets = self.table.select("item_ids", "n_users")
        candidates = itemsets.filter("size(item_ids) > 1").withColumn(
            "item_id", explode("item_ids")
        )
        candidates = candidates.selectExpr(
            "array_remove(item_ids, item_id) AS others", "item_id", "n_users"
        )
        with_antecedent_counts = lookup_join(
            candidates, itemsets.toDF("others", "n_others"), "others", "inner"
        )
        confident_rules = with_antecedent_counts.withColumn(
            "confidence", expr("n_users / n_others")
        ).filter(col("confidence") >= min_confidence)
        item_counts = itemsets.filter("size(item_ids) = 1").selectExpr(
            "item_ids[0] AS item_id", "n_users AS n_item"
        )
        return lookup_join(
            confident_rules, item_counts, "item_id", "inner", keys_of=candidates
        ).selectExpr(
            "array_join(cast(others AS array<string>), ',') AS antecedent",
            "item_id",
            "n_users",
            f"n_users / {self.n_users} AS support",
            "confidence",
            f"confidence / (n_item / {self.n_users}) AS lift",
        )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend each ``item_ids`` prefix by each non-final item of ``rest``, keeping the later items as the new ``rest``."""
    exploded = projections.filter("size(rest) > 1").selectExpr(
        "*", "posexplode(slice(rest, 1, size(rest) - 1))"
    )
    extended = exploded.selectExpr(
        "array_append(item_ids, col) item_ids",
        "slice(rest, pos + 2, size(rest)) rest",
        "n_users",
    )
    return materialize(
        extended.groupBy("item_ids", "rest").agg(F.sum("n_users").alias("n_users"))
    )


def _mine_larger_itemsets(
    baskets: DataFrame, min_support_count: int
) -> Iterator[DataFrame]:
    """Yield ``item_ids, n_users`` for the frequent itemsets of size 2, then 3, and so on until none remain."""
    projections = _extend_prefixes(baskets)
    while True:
        candidates = projections.select(
            "item_ids", explode("rest").alias("item_id"), "n_users"
        )
        counts = candidates.groupBy("item_ids", "item_id").agg(
            F.sum("n_users").alias("n_users")
        )
        frequent, metrics = materialize_with_metrics(
            counts.filter(col("n_users") >= min_support_count), n=count("*")
        )
        yield frequent.selectExpr(
            "sort_array(array_append(item_ids, item_id)) AS item_ids", "n_users"
        )
        if metrics["n"] < 2:
            release(projections)
            return
        extensions = (
            frequent.groupBy("item_ids")
            .agg(collect_list("item_id").alias("viable"))
            .filter("size(viable) > 1")
        )
        extendable = lookup_join(projections, extensions, "item_ids", "inner")
        pruned = extendable.withColumn("rest", array_intersect("rest", "viable")).drop(
            "viable"
        )
        prev_projections = projections
        projections = _extend_prefixes(pruned)
        release(prev_projections)


def frequent_sets(
    likes: DataFrame,
    min_support_count: int = MIN_SUPPORT_COUNT,
    min_support: float = MIN_SUPPORT,
) -> FrequentItemsets:
    """Mine itemsets of any size liked by at least ``min_support_count`` users and a ``min_support`` fraction of users.

    ``likes`` has non-null ``user_id, item_id``; duplicates are ignored. Baskets contain only frequent items, so even
    for a very active user their size is bounded by the mean number of likes per user divided by ``min_support``.
    """
    if min_support_count < 1 or not 0 < min_support <= 1:
        raise ValueError(
            "min_fans must be at least 1, and min_support above 0 and at most 1"
        )
    likes = materialize(likes.select(*USER_ITEM_KEY).distinct())
    n_users = likes.select("user_id").distinct().count()
    min_support_count = max(
        min_support_count, math.ceil(Fraction(str(min_support)) * n_users)
    )
    item_counts = likes.groupBy("item_id").agg(count("*").alias("n_users"))
    frequent_items = materialize(
        item_counts.filter(col("n_users") >= min_support_count)
    )

    items_by_support = sort_array(collect_list(struct("n_users", "item_id")))["item_id"]
    baskets = (
        lookup_join(likes, frequent_items, "item_id", "inner")
        .groupBy("user_id")
        .agg(items_by_support.alias("rest"))
    )
    baskets = baskets.selectExpr(
        "cast(array() AS array<bigint>) AS item_ids", "rest", "1L AS n_users"
    )
    levels = [
        frequent_items.selectExpr("array(item_id) AS item_ids", "n_users"),
        *_mine_larger_itemsets(baskets, min_support_count),
    ]
    release(likes)
    return FrequentItemsets(reduce(DataFrame.unionByName, levels), n_users)
