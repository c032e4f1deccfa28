import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    year,
)

from starcast.functions.ranges import bisect_right
from starcast.functions.ratings import RATING_COLUMNS
from starcast.operators.effect_timelines import EffectTimelines
from starcast.operators.point_in_time import effects_as_of
from starcast.operators.timeline import join_as_of, sessionize, totals_as_of
from starcast.plans.timeline import (
    point_in_time_effects,
    rating_sessions,
    replay_score_requests,
    score_requests_as_of,
)
from starcast.sources.scratch import materialize
from starcast.sources.store import load_tables
from starcast.sources.tables import read_history, small_table
from tests.support import (
    NO_COALESCE_CONF,
    assert_same_rows,
    with_task_retries,
    get_physical_plan,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="module")
def events():
    """Events skewed towards key 0: a third of its rows share a timestamp, many have a null one, the rest are bursty."""
    rng = random.Random(2)
    hot_times = (
        [5000] * 1000
        + [None] * 400
        + [int(rng.gauss(1000 * (n % 12), 150)) for n in range(1600)]
    )
    other_rows = [
        (rng.randrange(1, 40), rng.choice([None, *range(0, 100, 5)]))
        for _ in range(600)
    ]
    return [
        (key, time, rng.randrange(9))
        for key, time in [*((0, time) for time in hot_times), *other_rows]
    ]


@pytest.fixture(scope="module")
def stored_events(spark, events):
    return materialize(
        small_table(spark, events, "key bigint, time bigint, value bigint").repartition(
            8
        )
    )


def test_bisect_right_counts_boundaries_at_or_below_value(spark):
    for bounds in ([], [1.0], [-2.5, 0, 1, 1, 3]):
        actual_df = spark.range(-4, 5).select("id", bisect_right(bounds, col("id")))
        assert dict(actual_df.collect()) == {
            value: sum(bound <= value for bound in bounds) for value in range(-4, 5)
        }


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "overall"])
def test_totals_as_of_matches_brute_force_and_splits_hot_key(
    spark, events, stored_events, as_if_large, keys
):
    def get_prior_values(key, time):
        timestamped_rows = (row for row in events if None not in (time, row[1]))
        return [
            value
            for row_key, row_time, value in timestamped_rows
            if row_time < time and (row_key == key or not keys)
        ]

    prior_values = {
        key_time: get_prior_values(*key_time)
        for key_time in {row[:2] for row in events}
    }
    with session_settings(spark, NO_COALESCE_CONF):
        totals_df = totals_as_of(
            stored_events, keys, "time", {"n": lit(1), "total": col("value")}
        )
        actual = totals_df.withColumn("task", spark_partition_id()).collect()
    expected = (
        (*row, len(prior_values[row[:2]]), sum(prior_values[row[:2]])) for row in events
    )
    assert Counter(row[:-1] for row in actual) == Counter(expected)
    assert max(Counter(row.task for row in actual).values()) < len(events) / 3


@pytest.mark.parametrize(
    "keys, inclusive, tolerance",
    [(["key"], False, math.inf), (["key"], True, 20), ([], True, math.inf)],
    ids=str,
)
def test_as_of_join_matches_brute_force_and_splits_hot_key(
    spark, events, stored_events, as_if_large, keys, inclusive, tolerance
):
    null_key_rows = [(None, 50, 1), (None, 60, 8)]
    right_rows = [row for row in events + null_key_rows if row[2] < 3]
    left_rows = [row for row in events + null_key_rows if row[2] >= 3]

    def get_latest_state(key, time):
        key_states = (
            row[1:]
            for row in right_rows
            if not keys or (key is not None and key == row[0])
        )
        timestamped_states = (
            state for state in key_states if None not in (time, state[0])
        )
        return max(
            (
                state
                for state in timestamped_states
                if time - tolerance <= state[0] < time + inclusive
            ),
            default=(None, None),
        )

    events_df = stored_events.union(
        small_table(spark, null_key_rows, "key bigint, time bigint, value bigint")
    )
    right_df = events_df.filter("value < 3").selectExpr(
        *keys, "time", "time AS since", "value AS state"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        joined_df = join_as_of(
            events_df.filter("value >= 3"), right_df, keys, "time", inclusive, tolerance
        )
        actual = joined_df.withColumn("task", spark_partition_id()).collect()
    expected_states = {
        key_time: get_latest_state(*key_time)
        for key_time in {row[:2] for row in left_rows}
    }
    assert Counter(row[:-1] for row in actual) == Counter(
        (*row, *expected_states[row[:2]]) for row in left_rows
    )
    assert max(Counter(row.task for row in actual).values()) < len(left_rows) / 3


def test_as_of_join_rejects_overlapping_columns(stored_events):
    with pytest.raises(ValueError, match="value"):
        join_as_of(stored_events, stored_events, ["key"], "time")


def test_sessionize_matches_sequential_scan_across_hot_key_ranges(
    events, stored_events, as_if_large
):
    expected = []
    for key, key_rows in groupby(
        sorted(row for row in events if row[1] is not None), lambda row: row[0]
    ):
        sessions = []
        for _, time, value in key_rows:
            if not sessions or time - sessions[-1][-1][0] > 10:
                sessions.append([])
            sessions[-1].append((time, value))
        expected += [
            (key, k, session[0][0], len(session), len({value for _, value in session}))
            for k, session in enumerate(sessions, 1)
        ]
    actual_df = sessionize(
        stored_events,
        "key",
        "time",
        10,
        [F.min("time"), count("*"), count_distinct("value")],
    )
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_unskewed_keys_need_one_shuffle(stored_events):
    unskewed_df = stored_events.filter("key > 0")
    totals_df = totals_as_of(unskewed_df, ["key"], "time", {"n": lit(1)})
    sessions_df = sessionize(unskewed_df, "key", "time", 10, [count_distinct("value")])
    joined_df = join_as_of(
        unskewed_df, unskewed_df.withColumnRenamed("value", "earlier"), ["key"], "time"
    )
    assert [
        get_physical_plan(df).count("Exchange")
        for df in (totals_df, sessions_df, joined_df)
    ] == [1, 1, 1]


def test_totals_are_unchanged_by_task_retries(stored_events):
    baseline_df, retried_df = (
        totals_as_of(df, [], "time", {"total": col("value")})
        for df in (stored_events, with_task_retries(stored_events.coalesce(2)))
    )
    assert_same_rows(retried_df, baseline_df)


def test_point_in_time_effects_match_hand_computed_values(spark, tmp_path):
    day1, day2, day3 = (datetime(2020, 1, day) for day in (1, 2, 3))
    ratings = [
        (1, 1, 5.0, day1),
        (2, 2, 1.0, day1),
        (1, 2, 4.5, day2),
        (1, 2, 3.0, day3),
        (1, 2, 9.0, None),
    ]
    point_in_time_effects(
        spark, write_tables(tmp_path / "data", ratings=ratings), str(tmp_path / "out")
    )
    training_df = load_tables(spark, str(tmp_path / "out"))["training_table"]
    assert {row.rating_id: row[5:] for row in training_df.collect()} == {
        **dict.fromkeys(["1:1:1", "2:2:1", "1:2:1"], (None, 0, 0.0, 0, 0.0, None)),
        # The global mean is 3 and the movie's residual is -2. The user's only prior residual is 0; this rating's is 2.
        "1:2:2": (3.0, 1, -2 / 4, 1, 0.0, 2.5),
        "1:2:3": pytest.approx((3.5, 2, -1.5 / 5, 2, 2 / 5, 3.6)),
    }


def test_future_ratings_do_not_leak_into_earlier_rows(spark, awkward_dir):
    history_df = read_history(spark, awkward_dir)
    is_early = year("rated_at") < 2021
    assert_same_rows(
        effects_as_of(history_df.filter(is_early)),
        effects_as_of(history_df).filter(is_early),
    )


def test_serving_features_match_training_features(spark, awkward_dir):
    history_df = read_history(spark, awkward_dir)
    serving_df = EffectTimelines.fit(history_df, lam=1).score(
        history_df.select(*RATING_COLUMNS), "rated_at"
    )
    assert_same_rows(serving_df, effects_as_of(history_df, lam=1).drop("rating_id"))


def test_scoring_from_saved_timelines_uses_feed_ratings_only_after_receipt(
    spark, tmp_path
):
    day1, day2, day3 = (datetime(2020, 1, day) for day in (1, 2, 3))
    ratings = [(1, 1, 5.0, day1), (2, 2, 1.0, day1)]
    feed = [(9, 1, 2, 4.5, day1, day2)] * 2
    data_dir = write_tables(tmp_path / "data", ratings=ratings, rating_feed=feed)
    model_dir = str(tmp_path / "out")
    assert replay_score_requests(spark, data_dir, model_dir).collect() == []

    requests = [(1, 1, 2, day1), (2, 1, 2, day2), (3, 1, 2, day3), (4, None, 77, day3)]
    scored_df = score_requests_as_of(
        spark, write_tables(tmp_path / "later", score_requests=requests), model_dir
    )
    assert {row.request_id: row[4:] for row in scored_df.collect()} == {
        1: (None, 0, 0.0, 0, 0.0, None),
        2: (3.0, 1, -2 / 4, 1, 0.0, 2.5),
        3: pytest.approx((3.5, 2, -1.5 / 5, 2, 2 / 5, 3.6)),
        4: (3.5, 0, 0.0, 0, 0.0, 3.5),
    }


def test_gap_equal_to_timeout_continues_session_in_any_time_zone(spark, tmp_path):
    # Daylight saving time skips 02:00 to 03:00 on this date in the Spark session time zone.
    start = datetime(2021, 3, 14, 2, 40)
    half_hour = timedelta(minutes=30)
    next_start = start + 2 * half_hour + timedelta(microseconds=1)
    ratings = [
        (1, 1, 2.0, start),
        (1, 1, 2.0, start),
        (1, 2, 2.0, start + half_hour),
        (1, 2, 4.0, next_start),
    ]
    data_dir = write_tables(tmp_path, ratings=[*ratings, (1, 1, 5.0, None)])
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = sorted(map(tuple, rating_sessions(spark, data_dir).collect()))
    assert actual == [
        (1, 1, start, start + half_hour, 3, 2, 2.0, -1.0),
        (1, 2, next_start, next_start, 1, 1, 4.0, 1.0),
    ]


@pytest.mark.parametrize(
    "job", [point_in_time_effects, replay_score_requests, rating_sessions]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
