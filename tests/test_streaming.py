import contextlib
import os
import random
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from starcast.sources.store import SavedTables, load_tables
from starcast.sources.tables import SCHEMAS, small_table
from starcast.streaming import monitoring, statistics
from starcast.streaming.ingest import stream_ingest_rating_files
from starcast.streaming.sessions import stream_rating_sessions
from tests import samples
from tests.support import (
    LARGE_DATA_CONF,
    NO_COALESCE_CONF,
    assert_same_rows,
    run_checks_concurrently,
    to_pandas,
    rows_of,
    run_sql,
    session_settings,
    get_jobs_with_sql,
    write_table,
    write_tables,
)

STREAMING_JOBS = {
    name: job_and_sql
    for name, job_and_sql in get_jobs_with_sql().items()
    if name.startswith("stream_")
}
STREAMING_TABLES = ("rating_feed", "score_requests")
NUM_BATCHES = 3


@pytest.fixture(scope="module", autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class BatchedInput:
    """Input tables whose rating events and score requests arrive in batches, out of event-time order."""

    def __init__(self, input_dir):
        self.tables = samples.build_dirty_skewed_tables()
        for name in STREAMING_TABLES:
            random.Random(name).shuffle(self.tables[name])
        self.folder = write_tables(
            input_dir,
            **{
                **self.tables,
                **{name: self.tables[name][::NUM_BATCHES] for name in STREAMING_TABLES},
            },
        )

    def send_the_rest(self):
        for part in range(1, NUM_BATCHES):
            for name in STREAMING_TABLES:
                write_table(
                    self.folder, name, self.tables[name][part::NUM_BATCHES], part
                )


@contextlib.contextmanager
def planned_stops():
    """Yield a dict for injecting micro-batch failures, keyed by output directory.

    Adding a directory fails its next micro-batch: after the commit if the value is true, otherwise before it.
    """
    pending_failures = {}
    original_update = SavedTables.update

    def failing_update(self, *args, **kwargs):
        if self.folder not in pending_failures or "notes" not in kwargs:
            return original_update(self, *args, **kwargs)
        if pending_failures.pop(self.folder):
            original_update(self, *args, **kwargs)
        raise InterruptedError

    with mock.patch.object(SavedTables, "update", failing_update):
        yield pending_failures


class TestBatchCutsArrivalOrderAndReplay:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, spark, tmp_path_factory, selected_names):
        root_dir = tmp_path_factory.mktemp("streams")

        def check_job(name):
            job, reference_sql = STREAMING_JOBS[name]
            batched_input = BatchedInput(root_dir / name / "data")
            output_dir = str(root_dir / name / "out")
            fail_after_commit[output_dir] = True
            with pytest.raises(StreamingQueryException):
                job(spark, batched_input.folder, output_dir)
            batched_input.send_the_rest()
            result_df = job(spark, batched_input.folder, output_dir, files_per_batch=1)
            assert_same_rows(result_df, run_sql(batched_input.folder, reference_sql))
            assert load_tables(spark, output_dir).notes["batch"] == NUM_BATCHES - 1

        with planned_stops() as fail_after_commit:
            return run_checks_concurrently(check_job, selected_names)

    @pytest.mark.parametrize("name", STREAMING_JOBS)
    def test_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()


def test_stores_latest_rating_per_user_item_pair_after_every_batch(spark, tmp_path):
    feed = samples.build_dirty_skewed_tables()["rating_feed"]
    output_dir = str(tmp_path / "out")
    input_dir = write_tables(tmp_path / "data")
    expected_sql = """SELECT DISTINCT ON (user_id, item_id) user_id, item_id, event_id FROM rating_feed
                  ORDER BY rated_at DESC NULLS LAST, event_id DESC"""
    for part, events in enumerate([feed[:700], feed[690:720], feed[720:735]], 1):
        write_table(input_dir, "rating_feed", events, part)
        statistics.stream_latest_ratings(spark, input_dir, output_dir)
        saved_tables = load_tables(spark, output_dir)
        assert_same_rows(
            saved_tables["current_ratings"].select("user_id", "item_id", "event_id"),
            run_sql(input_dir, expected_sql),
        )
        assert saved_tables.last_added("current_ratings").count() <= len(events)


def test_hot_key_join_spans_partitions_and_delays_ignore_dst(spark):
    requested_at = datetime(2024, 3, 10, 2, 30)
    received_at = datetime(2024, 3, 10, 3, 10, 0, 7)
    requests_df = small_table(
        spark,
        [(request_id, 1, 1, requested_at) for request_id in range(200)],
        SCHEMAS["score_requests"],
    )
    events_df = small_table(
        spark,
        [(event_id, 1, 1, 4.0, None, received_at) for event_id in range(150)],
        SCHEMAS["rating_feed"],
    )
    conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
    }
    with session_settings(spark, {**LARGE_DATA_CONF, **NO_COALESCE_CONF, **conf}):
        matches_pdf = to_pandas(
            monitoring.join_request_outcomes(requests_df, events_df).withColumn(
                "task", spark_partition_id()
            )
        )
    assert (
        len(matches_pdf)
        == len(matches_pdf.drop_duplicates(["request_id", "event_id"]))
        == 200 * 150
    )
    assert (
        set(matches_pdf.delay_micros) == {2_400_000_007}
        and matches_pdf.task.value_counts().max() < len(matches_pdf) / 3
    )


def test_events_with_null_or_out_of_range_event_time_are_quarantined(
    spark, awkward_dir, tmp_path
):
    statistics.stream_weekly_top_items(spark, awkward_dir, str(tmp_path))
    expected_sql = """SELECT DISTINCT * FROM rating_feed WHERE user_id IS NOT NULL AND rating IS NOT NULL
                  AND (rated_at IS NULL OR abs(date_diff('day', rated_at, received_at)) > 7)"""
    assert_same_rows(
        load_tables(spark, str(tmp_path))["untimely_events"],
        run_sql(awkward_dir, expected_sql),
    )


def test_landing_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "out")
    Path(landing_dir).mkdir()
    assert stream_ingest_rating_files(spark, landing_dir, output_dir).isEmpty()
    # The malformed lines are synthetic test data.
    incoming_files = [
        ("a.dat", "1::2::3::4\n1::2::3::4\n\n2::2::4.5::x\n", True),
        ("b.dat", "x\n", False),
    ]
    for file_name, text, after_commit in incoming_files:
        Path(landing_dir, file_name).write_text(text)
        if file_name == "b.dat":
            os.utime(Path(landing_dir, file_name), (0, 86_400))
        with planned_stops() as fail_after_commit, pytest.raises(
            StreamingQueryException
        ):
            fail_after_commit[output_dir] = after_commit
            stream_ingest_rating_files(spark, landing_dir, output_dir)
    file_stats_df = stream_ingest_rating_files(spark, landing_dir, output_dir)
    assert rows_of(file_stats_df) == [("a.dat", 3, 1, 2, 3.5), ("b.dat", 0, 1, 0, None)]


@pytest.mark.parametrize(
    "owner, complaint", [("daily scores", "belongs to"), ("latest ratings", "has lost")]
)
def test_rejects_output_dir_without_matching_checkpoint(
    spark, awkward_dir, tmp_path, owner, complaint
):
    load_tables(spark, str(tmp_path)).update(notes={"stream": owner, "batch": 4})
    with pytest.raises(ValueError, match=complaint):
        statistics.stream_latest_ratings(spark, awkward_dir, str(tmp_path))


def test_late_events_merge_two_sessions_and_create_an_earlier_one(spark, tmp_path):
    def at_minute(minute):
        return samples.FEED_START + timedelta(minutes=minute)

    def make_events(user_id, *minutes):
        return [
            (
                1000 * user_id + minute,
                user_id,
                1,
                minute / 50,
                at_minute(minute),
                at_minute(500),
            )
            for minute in minutes
        ]

    input_dir = write_tables(
        tmp_path / "data", rating_feed=make_events(1, 100, 160) + make_events(2, 50)
    )
    output_dir = str(tmp_path)
    assert stream_rating_sessions(spark, input_dir, output_dir).count() == 3
    write_table(input_dir, "rating_feed", make_events(1, 0, 100, 130), part=1)
    assert sorted(
        map(tuple, stream_rating_sessions(spark, input_dir, output_dir).collect())
    ) == [
        (1, 1, at_minute(0), at_minute(0), 1, 0.0),
        (1, 2, at_minute(100), at_minute(160), 3, pytest.approx(2.6)),
        (2, 1, at_minute(50), at_minute(50), 1, 1.0),
    ]
    with pytest.raises(ValueError, match="30 minutes"):
        stream_rating_sessions(spark, input_dir, output_dir, gap_minutes=5)
