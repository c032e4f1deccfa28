"""Tests that jobs which modify stored tables are idempotent."""

import pytest

from starcast.operators.effects import EffectModel
from starcast.plans import promotion, serving, upserts
from starcast.plans.joins import anti_join_removed
from starcast.plans.joins_sql import ANTI_JOIN_REMOVED
from starcast.plans.serving_sql import REFRESH_SAVED_MODEL
from starcast.plans.shared_sql import EVENTS_CTE, HISTORY_CTE, model
from starcast.sources.store import MissingTableError, load_tables
from starcast.sources.tables import read_events
from starcast.streaming.monitoring import stream_score_ratings
from tests import samples
from tests.support import assert_same_rows, run_sql, write_table, write_tables


@pytest.mark.parametrize(
    "merge, rejects, n_rejected",
    [
        (upserts.merge_rating_feed, "rejected_events", 2),
        (upserts.merge_movie_catalog, "rejected_movie_lines", 6),
    ],
)
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, merge, rejects, n_rejected):
    first_run_df, second_run_df = (
        merge(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_run_df.drop("outcome"), first_run_df.drop("outcome"))
    assert {row.outcome for row in first_run_df.collect()} == {
        "inserted",
        "updated",
        "kept",
    }
    assert {row.outcome for row in second_run_df.collect()} == {"kept"}
    assert load_tables(spark, str(tmp_path))[rejects].count() == n_rejected


def test_incremental_refresh_matches_full_refit(spark, tmp_path):
    tables = samples.build_dirty_skewed_tables()
    feed = tables.pop("rating_feed")
    input_dir = write_tables(tmp_path / "data", rating_feed=feed[:500], **tables)
    model_dir = str(tmp_path / "model")
    serving.refresh_saved_model(spark, input_dir, model_dir)
    write_table(input_dir, "rating_feed", feed[500:], part=1)
    expected = run_sql(input_dir, REFRESH_SAVED_MODEL)
    for _ in range(2):
        assert_same_rows(
            serving.refresh_saved_model(spark, input_dir, model_dir).drop("old_value"),
            expected.drop("old_value"),
        )
        assert load_tables(spark, model_dir).version == 3
    original_params_df = (
        EffectModel.load(load_tables(spark, model_dir, version=1))
        .parameters()
        .drop("n")
    )
    original_params_sql = f"SELECT kind, id, old_value AS value FROM ({REFRESH_SAVED_MODEL}) WHERE old_value IS NOT NULL"
    assert_same_rows(original_params_df, run_sql(input_dir, original_params_sql))


def test_scoring_needs_only_the_saved_model(spark, awkward_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    requests_only_dir = write_tables(
        tmp_path / "data",
        score_requests=samples.build_dirty_skewed_tables()["score_requests"],
    )
    with pytest.raises(MissingTableError):
        serving.score_requests(spark, requests_only_dir, model_dir)
    expected_df = serving.score_with_saved_model(spark, awkward_dir, model_dir)
    assert_same_rows(
        serving.score_requests(spark, requests_only_dir, model_dir, model_dir),
        expected_df,
    )


def test_tuned_model_can_be_monitored_and_refreshed(spark, awkward_dir, tmp_path):
    model_dir = str(tmp_path)
    best_lambda = (
        serving.train_and_save_model(spark, awkward_dir, model_dir).first().lam
    )
    saved_tables = load_tables(spark, model_dir)
    assert [
        row.lam for row in saved_tables["tuning_curve"].collect() if row.is_best
    ] == [best_lambda]

    batch_scores_df = (
        EffectModel.load(saved_tables)
        .score(read_events(spark, awkward_dir))
        .select("event_id", "pred")
    )
    assert_same_rows(
        stream_score_ratings(spark, awkward_dir, model_dir=model_dir).select(
            "event_id", "pred"
        ),
        batch_scores_df,
    )

    refreshed_df = serving.refresh_saved_model(spark, awkward_dir, model_dir).filter(
        "kind = 'user'"
    )
    expected_sql = f"""WITH {HISTORY_CTE}, {EVENTS_CTE}, together AS (FROM history UNION ALL BY NAME FROM feed),
                   {model("together", best_lambda)} SELECT user_id AS id, b_u AS new_value FROM user_fx"""
    assert_same_rows(
        refreshed_df.select("id", "new_value"), run_sql(awkward_dir, expected_sql)
    )


def test_better_candidate_is_promoted_once_and_only_on_success(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def get_training_row_count(version=None):
        return EffectModel.load(load_tables(spark, str(tmp_path), version)).n

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(promotion, "small_table", raise_interrupted)
        promotion.retrain_and_promote(spark, awkward_dir, str(tmp_path))
    count_after_failure = get_training_row_count()
    for _ in range(2):
        candidate, deployed = sorted(
            promotion.retrain_and_promote(spark, awkward_dir, str(tmp_path)).collect()
        )
        assert load_tables(spark, str(tmp_path)).version == 2
    assert candidate.is_live and get_training_row_count() == candidate.n_fitted
    assert count_after_failure == get_training_row_count(version=1) == deployed.n_fitted


def test_unmatched_events_are_appended_to_training_table_once(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        anti_join_removed(spark, awkward_dir, str(tmp_path))
    expected_sql = f"""WITH {HISTORY_CTE} FROM history
                   UNION ALL SELECT user_id, item_id, rating, rated_at FROM ({ANTI_JOIN_REMOVED})"""
    assert_same_rows(
        load_tables(spark, str(tmp_path))["training"],
        run_sql(awkward_dir, expected_sql),
    )
