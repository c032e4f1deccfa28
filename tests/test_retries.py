"""Tests that results are unchanged when tasks fail after processing their rows and are retried."""

from pyspark.sql.functions import count

from starcast.operators.effects import fit_effects
from starcast.operators.splits import split_ratings
from starcast.plans.effects_sql import REGULARIZED_USER_EFFECTS
from starcast.plans.splits_sql import NESTED_SPLIT
from starcast.sources.scratch import materialize_with_metrics
from starcast.sources.tables import read_history
from tests.support import assert_same_rows, with_task_retries, run_sql


def test_metrics_do_not_double_count_retried_tasks(spark):
    df, metrics = materialize_with_metrics(
        with_task_retries(spark.range(50_000, numPartitions=2)), n=count("*")
    )
    assert metrics["n"] == df.count() == 50_000


def test_salted_fit_is_unaffected_by_task_retries(spark, awkward_dir, as_if_large):
    user_effects_df = fit_effects(
        with_task_retries(read_history(spark, awkward_dir))
    ).users
    assert_same_rows(user_effects_df, run_sql(awkward_dir, REGULARIZED_USER_EFFECTS))


def test_split_is_unaffected_by_task_retries(spark, awkward_dir, as_if_large):
    labelled_df = split_ratings(
        with_task_retries(read_history(spark, awkward_dir))
    ).labelled()
    assert_same_rows(labelled_df, run_sql(awkward_dir, NESTED_SPLIT))
