"""Tests for the data that jobs shuffle, which determines their disk and memory usage on large tables.

All ratings and vectors here are synthetic.
"""

from typing import NamedTuple
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from starcast.operators import linalg, nearest, pairwise, recency, skew
from starcast.operators.effects import fit_effects
from starcast.operators.sweeps import fit_grid
from starcast.plans import evaluation, tuning
from starcast.sources.scratch import materialize
from starcast.sources.tables import read_history, read_table


class ShuffleStats(NamedTuple):
    columns: list[str]
    rows: int
    tasks: int


def collect_shuffle_stats(df):
    """Execute a DataFrame and return statistics for each shuffle in its executed plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    shuffles = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append(
                ShuffleStats(
                    list(node.schema().fieldNames()),
                    records_written,
                    node.numPartitions(),
                )
            )
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffles


@pytest.fixture(scope="module")
def history(spark, awkward_dir):
    return read_history(spark, awkward_dir)


@pytest.fixture(scope="module")
def model(history):
    return fit_effects(history).stored()


@pytest.fixture(scope="module")
def residuals(model, history):
    return materialize(model.pair_residuals(history))


def test_pairwise_strengths_converge_without_shuffling_users(history, monkeypatch):
    with mock.patch.object(
        pairwise._Estimate, "store", wraps=pairwise._Estimate.store
    ) as store_spy:
        monkeypatch.delattr(linalg.RatingMatrix, "times")
        assert pairwise.fit_pairwise_strengths(history, tolerance=0.05).count() == 80
    assert store_spy.call_count > 1


def test_query_vector_is_not_shuffled_once_per_probed_cell(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SMALLEST_CELL", 10)
    values_expr = "transform(sequence(0, 19), k -> xxhash64(id, k) / 1e19)"
    vectors_df = spark.range(600).selectExpr(
        "id", f"struct(sequence(0, 19) AS indices, {values_expr} AS values) AS vector"
    )
    shuffles = collect_shuffle_stats(nearest.find_cosine_neighbours(vectors_df))
    assert (
        max(shuffle.rows for shuffle in shuffles if "vector" in shuffle.columns)
        <= 8 * 600
    )


@pytest.fixture
def tasks(model, monkeypatch):
    """Return the task count for the rating history, with ROWS_PER_TASK lowered so the count exceeds any default."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    return skew.task_count_for_rows(model.items.sparkSession, model.n)


def test_hit_rate_join_partitions_scale_with_recommendation_count(
    spark, awkward_dir, tasks
):
    shuffles = collect_shuffle_stats(evaluation.top_ten_hit_rate(spark, awkward_dir))
    recommendation_shuffles = [
        shuffle
        for shuffle in shuffles
        if shuffle.columns == ["list", "user_id", "item_id"]
    ]
    assert recommendation_shuffles and all(
        shuffle.rows <= 100 * shuffle.tasks for shuffle in recommendation_shuffles
    )


def test_decay_weights_and_their_sums_are_not_shuffled(history):
    with mock.patch.object(recency, "materialize", lambda df: df):
        fits = recency.fit_with_decay(history, (0, 1, 2), "2024-01-01")
    shuffled_columns = {
        name
        for shuffle in collect_shuffle_stats(fits.users)
        for name in shuffle.columns
    }
    assert shuffled_columns == {*history.columns, "item_effects"}


def test_columns_used_only_in_trial_filters_are_not_shuffled(
    spark, awkward_dir, as_if_large
):
    ratings_df = materialize(
        read_history(spark, awkward_dir).withColumn(
            "ticket", xxhash64("user_id", "item_id")
        )
    )
    user_effects_df = fit_grid(
        ratings_df, (0, 3), [col("ticket") > 0, col("ticket") % 2 == 0]
    ).users
    assert not any(
        "ticket" in shuffle.columns
        for shuffle in collect_shuffle_stats(user_effects_df)
    )


def test_grid_aggregation_uses_bounded_partition_sizes(
    spark, awkward_dir, history, tasks
):
    assert [
        shuffle.tasks for shuffle in collect_shuffle_stats(fit_grid(history).users)
    ] == [tasks]
    assert not any(
        awkward_dir in path
        for path in tuning.latest_rating_sweep(spark, awkward_dir).inputFiles()
    )


def test_yearly_backtest_fan_out_uses_bounded_partition_sizes(
    spark, awkward_dir, tasks
):
    shuffles = collect_shuffle_stats(tuning.yearly_backtest(spark, awkward_dir))
    assert {shuffle.tasks for shuffle in shuffles if "rating" in shuffle.columns} == {
        tasks
    }
