"""Tests that compare the output of each job that has an exact result with its reference SQL query."""

import pytest

from tests.support import (
    assert_same_rows,
    run_checks_concurrently,
    get_physical_plan,
    run_sql,
    session_settings,
    get_jobs_with_sql,
)

JOBS = get_jobs_with_sql()

JOBS_WITH_ROWS_ON_EMPTY_INPUT = [
    "configured_study_run",
    "cross_validate_lambda",
    "final_validation",
    "rating_quality_audit",
    "rating_summary",
    "recency_weighted_effects",
    "repeated_holdout",
    "report_from_saved_results",
    "retrain_and_promote",
    "rmse_new_ratings",
    "sweep_separate_lambdas",
    "top_ten_hit_rate",
]


def compare_jobs_to_sql(spark, input_dir, job_names):
    def check_job(name):
        job, reference_sql = JOBS[name]
        result_df = job(spark, input_dir)
        assert not any(
            join in get_physical_plan(result_df)
            for join in ("CartesianProduct", "BroadcastNestedLoopJoin")
        )
        assert_same_rows(result_df, run_sql(input_dir, reference_sql))

    return run_checks_concurrently(check_job, job_names)


class TestOnTheServiceTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, spark, data_dir, selected_names):
        with session_settings(
            spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}
        ):
            return compare_jobs_to_sql(spark, data_dir, selected_names)

    @pytest.mark.parametrize("name", JOBS)
    def test_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, spark, empty_dir, selected_names):
        return compare_jobs_to_sql(spark, empty_dir, selected_names)

    @pytest.mark.parametrize("name", JOBS_WITH_ROWS_ON_EMPTY_INPUT)
    def test_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()
