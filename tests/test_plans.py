"""Tests for physical plan properties that determine cost at scale."""

import re

from starcast.operators.effects import fit_effects
from starcast.operators.resampling import cross_validate
from starcast.operators.splits import Splits, split_ratings
from starcast.plans.splits import nested_split
from starcast.sources.tables import read_history
from tests.support import get_physical_plan


def test_salted_fit_pushes_down_filters_and_prunes_columns(
    spark, awkward_dir, as_if_large
):
    plan = get_physical_plan(fit_effects(read_history(spark, awkward_dir)).users)
    assert (
        "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id), IsNotNull(rating)"
        in plan
    )
    assert "_shard" in plan and "rated_at" not in plan


def test_more_folds_and_penalties_add_no_shuffles_or_python_udfs(spark, data_dir):
    history_df = read_history(spark, data_dir)
    small_grid_plan = get_physical_plan(cross_validate(history_df, 2, range(8)))
    large_grid_plan = get_physical_plan(cross_validate(history_df, 10))
    assert large_grid_plan.count("Exchange") == small_grid_plan.count("Exchange")
    assert not re.search("Python|Arrow", large_grid_plan)


def test_train_set_is_a_single_filtered_scan(spark, data_dir):
    plan = get_physical_plan(split_ratings(read_history(spark, data_dir)).train())
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Join|md5", plan)


def test_reading_saved_split_uses_partition_pruning(spark, data_dir):
    validation_df = Splits.of(nested_split(spark, data_dir)).validation
    assert re.search(
        r"PartitionFilters: \[[^]]*validation", get_physical_plan(validation_df)
    )
