"""How ratings travel on their way into the training table. All ratings here are made up for the test."""

from datetime import datetime

from starcast.operators.point_in_time import effects_as_of
from starcast.plans.timeline_sql import POINT_IN_TIME_EFFECTS
from starcast.sources.tables import read_history
from tests import samples
from tests.support import assert_same_rows, run_sql, session_settings, write_tables
from tests.test_shuffles import collect_shuffle_stats


def test_ratings_shuffle_in_blocks_and_preserve_timestamps_in_any_time_zone(
    spark, tmp_path, as_if_large
):
    # The second timestamp falls in a daylight saving time gap in the Spark session time zone.
    timestamps = (
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2021, 3, 14, 2, 40),
        datetime(2200, 1, 1, 0, 0, 0, 1),
    )
    extra_ratings = [
        (samples.BUSY_USER, samples.BLOCKBUSTER, 2.0, timestamp)
        for timestamp in timestamps
    ]
    data_dir = write_tables(
        tmp_path,
        ratings=[*samples.build_dirty_skewed_tables()["ratings"], *extra_ratings],
    )
    expected = run_sql(data_dir, POINT_IN_TIME_EFFECTS)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        training_df = effects_as_of(read_history(spark, data_dir))
        # Only hot user-item pairs are still shuffled row by row, because their rows are numbered by a sort.
        assert (
            sum(
                shuffle.rows
                for shuffle in collect_shuffle_stats(training_df)
                if "rating" in shuffle.columns
            )
            < len(expected) / 3
        )
        assert_same_rows(training_df, expected)
