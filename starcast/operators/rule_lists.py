"""Association rule recommendations, using a set-containment join between rule antecedents and user likes.

Each antecedent is checked only against users who like its rarest movie, so a popular movie that appears in many rules
does not fan out all of its users to each rule. Rows stay narrow, and a user's likes are never collected into an array.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    sort_array,
    struct,
)

from starcast.functions.ratings import USER_ITEM_KEY
from starcast.operators.ordering import top_k_per_group
from starcast.operators.skew import join_skewed, lookup_join
from starcast.sources.scratch import materialize, release


def match_antecedents(antecedents: DataFrame, likes: DataFrame) -> DataFrame:
    """Materialize distinct ``user_id, antecedent`` rows where the user likes all the comma-separated movies."""
    antecedent_items = antecedents.selectExpr(
        "antecedent",
        "explode(cast(split(antecedent, ',') AS array<bigint>)) AS item_id",
    )
    antecedent_items = materialize(antecedent_items.distinct())
    likes = materialize(
        lookup_join(
            likes, antecedent_items.select("item_id").distinct(), "item_id", "left_semi"
        ).distinct()
    )
    with_counts = lookup_join(
        antecedent_items, likes.groupBy("item_id").count(), "item_id"
    )
    rarest_first = sort_array(collect_list(struct("count", "item_id")))[
        "item_id"
    ].alias("members")
    by_rarest_item = materialize(
        with_counts.groupBy("antecedent")
        .agg(rarest_first)
        .withColumn("item_id", col("members")[0])
    )

    candidates = join_skewed(
        likes, by_rarest_item, ["item_id"], "user_id", "antecedent"
    )
    required_items = candidates.selectExpr(
        "user_id", "antecedent", "size(members) AS size", "explode(members) AS item_id"
    )
    match_counts = (
        required_items.join(likes, list(USER_ITEM_KEY), "left_semi")
        .groupBy("user_id", "antecedent", "size")
        .count()
    )
    matches = materialize(
        match_counts.filter("count = size").select("user_id", "antecedent")
    )
    release(antecedent_items, likes, by_rarest_item)
    return matches


def recommend_by_rules(
    rules: DataFrame, likes: DataFrame, rated: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``user_id, rank, item_id, confidence, lift, n_rules, because`` for each user's top ``k`` unrated movies.

    ``rules`` is a materialized result of :meth:`starcast.operators.itemsets.FrequentSets.rules`; ``likes`` and
    ``rated`` have ``user_id, item_id``. Among the ``n_rules`` that recommend a movie to a user, the best is chosen by
    highest confidence, then highest support, then smallest antecedent, and ``because`` is its antecedent. Movies are
    ranked by confidence, with ties broken by the smaller item id. Users with no matching rule have no rows.
    """
    matches = match_antecedents(
        rules.select("antecedent"), likes.select(*USER_ITEM_KEY)
    )
    by_user_item = join_skewed(
        matches, rules, ["antecedent"], "user_id", "item_id"
    ).groupBy(*USER_ITEM_KEY)
    best_rule = expr(
        "min(struct(-confidence AS doubt, -n_users AS rarity, antecedent, lift)) AS rule"
    )
    candidates = by_user_item.agg(best_rule, count("*").alias("n_rules"))
    unrated = candidates.join(
        rated.select(*USER_ITEM_KEY).distinct(), list(USER_ITEM_KEY), "left_anti"
    )
    scored = unrated.selectExpr(
        *USER_ITEM_KEY,
        "-rule.doubt confidence",
        "rule.lift",
        "n_rules",
        "rule.antecedent because"
    )
    top_k = top_k_per_group(scored, ["user_id"], [desc("confidence"), "item_id"], k)
    return top_k.select("user_id", "rank", *scored.columns[1:])
