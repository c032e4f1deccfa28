"""Exact Jaccard similarity self-join using prefix filtering. Returns a summary per row instead of all matching pairs.

Tokens are sorted by ascending frequency. Two sufficiently similar sets have their first two shared tokens in a short
prefix of both, so only these signatures are joined (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near
Duplicate Detection", 2008; Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). The second token subdivides
the join key of a frequent token, and signatures that are still hot are salted on both sides.

Two kinds of group are counted instead of joined: exact duplicates, and sets of equal size that differ only in tokens
no other set has, such as the numbered parts of a series. Each such group, called a family, is one row in the join.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    nvl2,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from starcast.operators.connectivity import label_components, spanning_links
from starcast.operators.skew import join_skewed, lookup_join
from starcast.sources.scratch import materialize

# Larger sets would generate too many two-token signatures, so they are matched on single-token signatures.
MAX_PAIR_SIGNATURE_SET_SIZE = 12


def _group_with_peer_counts(
    df: DataFrame, keys: Sequence[str], group_col: str
) -> tuple[DataFrame, DataFrame]:
    """Group by ``keys`` and return the materialized groups and the input rows annotated with peer statistics.

    Each group has its row count in ``rows`` and its minimum id in ``first``. The annotated rows replace the keys with
    the group id in ``group_col``, and add ``<group_col>_others`` and ``<group_col>_least``: the count and the minimum
    id of the other rows in the group.
    """
    groups = df.groupBy(*keys).agg(count("*").alias("rows"), F.min("id").alias("first"))
    groups = materialize(groups.withColumn(group_col, monotonically_increasing_id()))
    members = materialize(lookup_join(df, groups, keys).drop(*keys))
    second_ids = (
        members.filter("id > first").groupBy(group_col).agg(F.min("id").alias("second"))
    )
    peer_cols = {
        f"{group_col}_others": col("rows") - 1,
        f"{group_col}_least": expr("if(id = first, second, first)"),
    }
    return groups, lookup_join(members, second_ids, group_col).withColumns(
        peer_cols
    ).drop("rows", "first", "second")


def _encode_shared_tokens(sets: DataFrame) -> DataFrame:
    """Return ``set, size, tokens``, encoding members that occur in multiple sets as integer tokens, rarest first."""
    exploded = sets.select("set", explode("members").alias("member"))
    shared_counts = exploded.groupBy("member").count().filter("count > 1")
    vocabulary = materialize(
        shared_counts.withColumn("token", monotonically_increasing_id())
    )
    rarest_first = sort_array(
        collect_list(when(isnotnull("token"), struct("count", "token")))
    )
    by_set = lookup_join(exploded, vocabulary, "member").groupBy("set")
    return materialize(
        by_set.agg(count("*").alias("size"), rarest_first["token"].alias("tokens"))
    )


def _prefix_signatures(
    overlap_ratio: Fraction, emit_pairs: Column, emit_singles: Column
) -> Column:
    """Explode the one- or two-token prefix signatures for an overlap of at least ``overlap_ratio`` of the set size."""
    min_overlap = expr(
        f"(size * {overlap_ratio.numerator} + {overlap_ratio.denominator - 1}) div {overlap_ratio.denominator}"
    )
    slack = (F.size("tokens") - min_overlap).cast("int")
    prefix = F.slice("tokens", 1, greatest(slack + 1, lit(0)))

    def pairs_starting_with(first: Column, index: Column) -> Column:
        return transform(
            F.slice("tokens", index + 2, slack + 1 - index),
            lambda second: array(first, second),
        )

    pairs = when(emit_pairs, flatten(transform(prefix, pairs_starting_with)))
    singles = when(emit_singles, transform(prefix, lambda token: array(token)))
    return explode(flatten(array_compact(array(pairs, singles)))).alias("signature")


def _match_families(families: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one ``a, b, similarity`` row for each pair of matching families."""
    size = col("size")
    num = threshold.numerator
    denom = threshold.denominator
    is_large = size > MAX_PAIR_SIGNATURE_SET_SIZE
    may_match_small = size * num <= MAX_PAIR_SIGNATURE_SET_SIZE * denom
    family_struct = struct("family", "size", "tokens", "rows", "first")
    larger = families.select(
        family_struct.alias("a"),
        _prefix_signatures(threshold, may_match_small, is_large),
    )
    # The overlap covers a larger fraction of the smaller set, so that side needs a shorter prefix.
    smaller = families.select(
        family_struct.alias("b"),
        _prefix_signatures(2 * threshold / (1 + threshold), ~is_large, is_large),
    )
    return (
        join_skewed(larger, smaller, ["signature"], "a.family", "b.family")
        .filter(
            f"(b.size < a.size OR b.size = a.size AND b.family < a.family) AND b.size * {denom} >= a.size * {num}"
        )
        .withColumn("shared", array_intersect("a.tokens", "b.tokens"))
        .withColumn("either", expr("a.size + b.size - size(shared)"))
        .filter(
            f"size(shared) * {denom}L >= either * {num} AND slice(shared, 1, size(signature)) = signature"
        )
        .selectExpr("a", "b", "size(shared) / either AS similarity")
    )


def _find_similar_sets(
    df: DataFrame, min_similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty rows with their set and family peer statistics, and the pairs from :func:`_match_families`.

    ``kinship`` is the similarity between two distinct sets in the row's family, or null if it is below the threshold.
    """
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError(
            f"the similarity must be above 0.5 and at most 1, not {min_similarity}"
        )
    members = sort_array(array_distinct(array_compact("members"))).alias("members")
    sets, peers = _group_with_peer_counts(
        df.select("id", members).filter(F.size("members") > 0), ["members"], "set"
    )
    overlap = F.size("tokens").cast("bigint")
    union_size = 2 * col("size") - F.size("tokens")
    family_similarity = when(
        overlap * threshold.denominator >= union_size * threshold.numerator,
        overlap / union_size,
    )
    encoded = lookup_join(peers, _encode_shared_tokens(sets), "set").withColumn(
        "kinship", family_similarity
    )
    families, peers = _group_with_peer_counts(encoded, ["size", "tokens"], "family")
    return peers, _match_families(families, threshold)


def _match_candidate(similarity: Column, match_id: Column) -> Column:
    """Build a struct that sorts by descending similarity, then by id; null if either input is null."""
    candidate = struct((-similarity).alias("shortfall"), match_id.alias("id"))
    return when(similarity.isNotNull() & match_id.isNotNull(), candidate)


def best_set_matches(df: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``id, n_matches, match_id, similarity`` for each row, given a unique ``id`` and a ``members`` array.

    Two rows match if their Jaccard similarity is at least ``min_similarity``, compared in exact arithmetic.
    ``match_id`` is the most similar match, with ties broken by the smallest id. Order, duplicates and nulls in
    ``members`` are ignored, and a row without members matches nothing.
    """
    peers, pairs = _find_similar_sets(df, min_similarity)
    both_directions = "stack(2, a.family, b.rows, b.first, b.family, a.rows, a.first) AS (family, rows, id)"
    by_family = pairs.selectExpr(both_directions, "similarity").groupBy("family")
    cross_family = by_family.agg(
        F.sum("rows").alias("matches"),
        F.min(_match_candidate(col("similarity"), col("id"))).alias("best"),
    )

    best = least(
        _match_candidate(lit(1.0), col("set_least")),
        _match_candidate(col("kinship"), col("family_least")),
        "best",
    )
    n_matches = nvl2("kinship", "family_others", "set_others") + zeroifnull("matches")
    summary = lookup_join(peers, materialize(cross_family), "family").select(
        "id", n_matches, best.id, -best.shortfall
    )
    matched = df.select("id").join(
        summary.toDF("id", "n_matches", "match_id", "similarity"), "id", "left"
    )
    return matched.fillna(0, "n_matches")


def cluster_similar_sets(df: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``id, group_id`` for each row, where ``group_id`` is the smallest 64-bit id in its connected component.

    Edges are matches as defined by :func:`best_set_matches`. Each task reduces its pairs to a spanning forest as it
    finds them, so the pairs of a dense cluster are not materialized.
    """
    peers, pairs = _find_similar_sets(df, min_similarity)
    edges = materialize(
        spanning_links(pairs.selectExpr("a.first AS a", "b.first AS b"))
    )
    linked_nodes = edges.selectExpr("node", "true AS linked").distinct()
    with_nodes = lookup_join(
        peers.withColumn("node", least("id", "family_least")), linked_nodes, "node"
    )
    # A family is one node if its sets match each other or all match another family. Otherwise only duplicates merge.
    node = when(isnotnull("kinship") | col("linked"), col("node")).otherwise(
        least("id", "set_least")
    )
    labelled = materialize(
        label_components(
            materialize(with_nodes.select("id", node.alias("node"))), edges
        )
    )
    with_group_ids = lookup_join(
        labelled, labelled.groupBy("node").agg(F.min("id").alias("group_id")), "node"
    )
    return (
        df.select("id")
        .join(with_group_ids, "id", "left")
        .selectExpr("id", "coalesce(group_id, id) AS group_id")
    )
