"""Totals through time in compressed blocks. All events here are made up for the tests."""

import random
from collections import Counter
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from starcast.operators import effect_timelines
from starcast.operators.timeline import running_totals, totals_as_of
from starcast.plans.timeline import replay_score_requests
from starcast.plans.timeline_sql import REPLAY_SCORE_REQUESTS
from starcast.sources.scratch import materialize
from starcast.sources.tables import small_table
from tests.support import assert_same_rows, with_task_retries, run_sql, write_tables


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "overall"])
def test_block_totals_match_brute_force_and_split_hot_key(
    spark, as_if_large, monkeypatch, keys
):
    monkeypatch.setattr("starcast.operators.narrow_blocks.ROWS_PER_BLOCK", 250)
    rng = random.Random(4)
    hot_rows = [
        (0, time)
        for time in [50] * 600 + [None] * 300 + [rng.randrange(100) for _ in range(800)]
    ]
    other_rows = [
        (rng.randrange(1, 20), rng.choice([None, *range(0, 100, 10)]))
        for _ in range(300)
    ]
    events = [
        (key, time, rng.choice([None, *range(9)]))
        for key, time in hot_rows + other_rows
    ]
    events_df = materialize(
        small_table(spark, events, "key bigint, time bigint, value bigint").repartition(
            8
        )
    )
    sum_exprs = {"n": lit(1), "total": col("value")}

    def get_prior_totals(key, time):
        timestamped_rows = (row for row in events if None not in (time, row[1]))
        prior_values = [
            value or 0
            for row_key, row_time, value in timestamped_rows
            if row_time < time and (row_key == key or not keys)
        ]
        return len(prior_values), sum(prior_values)

    totals_df = totals_as_of(
        with_task_retries(events_df),
        keys,
        "time",
        sum_exprs,
        source=events_df,
        size=len(events),
    )
    actual = totals_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        (*row, *get_prior_totals(*row[:2])) for row in events
    )
    assert max(Counter(row.task for row in actual).values()) < len(events) / 2

    inclusive_totals = {
        (*([key] if keys else []), time, *get_prior_totals(key, time + 1))
        for key, time, _ in events
        if time is not None
    }
    assert sorted(
        map(tuple, running_totals(events_df, keys, "time", sum_exprs).collect())
    ) == sorted(inclusive_totals)


def test_states_are_pruned_to_request_time_range_before_join(spark, tmp_path):
    days = [datetime(2020, 1, 1) + timedelta(days=n) for n in range(300)]
    ratings = [(n % 3, n % 4, n % 5 + 1.0, day) for n, day in enumerate(days)]
    requests = [
        (1, 0, 0, days[200]),
        (2, 2, 0, days[201]),
        (3, 1, 3, days[203]),
        (4, 9, None, days[202]),
    ]
    data_dir = write_tables(tmp_path, ratings=ratings, score_requests=requests)
    with mock.patch.object(
        effect_timelines, "join_as_of", wraps=effect_timelines.join_as_of
    ) as join_spy:
        assert_same_rows(
            replay_score_requests(spark, data_dir),
            run_sql(data_dir, REPLAY_SCORE_REQUESTS),
        )
    assert [call.args[1].count() for call in join_spy.call_args_list] == [
        4 + 1,
        4 + 4,
        4 + 3,
    ]
