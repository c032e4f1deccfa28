import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, desc, expr

from starcast.operators.ordering import (
    add_global_row_number,
    add_group_row_number,
    top,
    top_k_per_group,
)
from starcast.operators.skew import SHARD, find_hot_keys, lookup_join, sum_vectors
from tests.support import assert_same_rows, get_physical_plan, rows_of


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the rows are duplicates and a tenth of the rest have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 10 = 1 THEN NULL ELSE id % 50 END AS key"
    )
    return spark.range(1200, numPartitions=8).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS value"
    )


@pytest.fixture
def table(spark):
    return spark.range(40).selectExpr("int(id) AS key", "id * 10 AS extra")


def test_salting_spreads_duplicate_hot_key_rows_across_shards(facts, as_if_large):
    shard_counts_df = (
        find_hot_keys(facts, ["key"]).scatter(facts).groupBy("key", SHARD).count()
    )
    assert shard_counts_df.agg(F.max("count")).first()[0] <= 200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(facts, table, as_if_large, how):
    joined_df = lookup_join(facts, table, "key", how)
    assert SHARD in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, facts.join(table, "key", how))


def test_small_table_is_broadcast_without_salting(facts, table):
    plan = get_physical_plan(lookup_join(facts, table, "key"))
    assert "BroadcastHashJoin" in plan and SHARD not in plan


def test_lookup_join_rejects_join_types_unsafe_for_salting(facts, table):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, table, "key", "full")


def test_sum_vectors_with_hot_key_matches_plain_aggregation(facts, as_if_large):
    terms = [f"value + {k}" for k in range(5)]
    sums_col = array(*(F.sum(expr(term)) for term in terms))
    expected_df = facts.groupBy("key").agg(
        count("*").alias("n"), sums_col.alias("sums")
    )
    assert_same_rows(sum_vectors(facts, ["key"], {"sums": terms}), expected_df)


def test_sum_vectors_uses_a_single_shuffle(facts):
    assert (
        get_physical_plan(
            sum_vectors(facts, ["key"], {"sums": [f"value + {k}" for k in range(5)]})
        ).count("Exchange")
        == 1
    )


def test_global_row_numbers_are_ordered_and_consecutive(facts):
    expected_df = facts.selectExpr(
        "*", "bigint(row_number() OVER (ORDER BY value DESC, key)) AS place"
    )
    assert_same_rows(
        add_global_row_number(facts, [desc("value"), "key"], "place"), expected_df
    )


def test_group_row_numbers_with_hot_key_match_window_function(facts, as_if_large):
    non_null_df = facts.dropna()
    expected_df = non_null_df.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY key ORDER BY value)) AS place"
    )
    assert_same_rows(
        add_group_row_number(non_null_df, ["key"], ["value"], "place"), expected_df
    )


def test_top_handles_large_k(spark, as_if_large):
    assert rows_of(top(spark.range(500), [desc("id")], 100)) == [
        (n, 500 - n) for n in range(400, 500)
    ]


def test_top_k_per_group_applies_limit_before_shuffle(facts):
    assert (
        get_physical_plan(top_k_per_group(facts, ["key"], ["value"], 3)).count(
            "WindowGroupLimit"
        )
        == 2
    )
