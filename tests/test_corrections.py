import numpy as np
import pyarrow as pa
import pytest

from starcast.operators import isotonic
from starcast.operators.calibration import CalibratedModel
from starcast.operators.isotonic import RisingCurve
from starcast.operators.trees import BoostingParams, Ensemble, boost
from starcast.plans.corrections import (
    boosted_residual_predictions,
    calibrate_and_score,
    score_with_boosted_model,
)
from starcast.sources.scratch import materialize
from starcast.sources.store import load_tables
from starcast.sources.tables import small_table
from tests import samples
from tests.support import to_pandas, rms, query_model_as_pandas, write_tables


def reference_isotonic_regression(x, y):
    """Return the distinct ``x`` values and their isotonic fit, using the max-min formula over interval means."""
    points = np.unique(x)
    min_means = [
        min(y[(x >= start) & (x <= end)].mean() for end in points[k:])
        for k, start in enumerate(points)
    ]
    return points, np.maximum.accumulate(min_means)


RANDOM_X = np.random.default_rng(1).integers(0, 120, 600).astype(float)
EVENLY_SPACED_X = np.arange(24.0)
ISOTONIC_CASES = {
    "in one chunk": (
        RANDOM_X,
        RANDOM_X / 40 + np.random.default_rng(2).normal(size=600),
        1000,
    ),
    "in many chunks": (
        RANDOM_X,
        RANDOM_X / 40 + np.random.default_rng(2).normal(size=600),
        25,
    ),
    "rising but for a dip at a border": (
        EVENLY_SPACED_X,
        np.where(EVENLY_SPACED_X == 16, -10, EVENLY_SPACED_X),
        8,
    ),
}


@pytest.mark.parametrize(
    "x, y, points_per_chunk", ISOTONIC_CASES.values(), ids=ISOTONIC_CASES
)
def test_isotonic_fit_matches_reference(
    spark, monkeypatch, as_if_large, x, y, points_per_chunk
):
    monkeypatch.setattr(isotonic, "MOST_PAGES", 4)
    df = small_table(
        spark, [*zip(x, y), (None, 1.0), (1.0, None)], "x double, y double"
    )
    curve = RisingCurve.fit(df, "x", "y", points_per_chunk)
    query_points = np.arange(-2, 125, 0.25)
    actual = (
        curve.evaluate(
            small_table(spark, zip([*query_points, None]), "x double"), "x", "value"
        )
        .orderBy("x")
        .collect()
    )
    assert tuple(actual[0]) == (None, None)
    assert [row.value for row in actual[1:]] == pytest.approx(
        np.interp(query_points, *reference_isotonic_regression(x, y)), abs=1e-12
    )


def test_calibration_is_monotonic_and_reproducible_after_reload(
    spark, data_dir, tmp_path
):
    scored = to_pandas(calibrate_and_score(spark, data_dir, str(tmp_path))).sort_values(
        ["pred", "rating_id"]
    )
    saved = load_tables(spark, str(tmp_path))
    expected_metrics = (
        len(scored),
        rms(scored.rating - scored.pred),
        rms(scored.rating - scored.calibrated),
    )
    assert scored.calibrated.is_monotonic_increasing
    assert tuple(saved["validation_error"].first()) == pytest.approx(expected_metrics)
    pairs = [
        (rating_id, *map(int, rating_id.split(":")[:2]))
        for rating_id in scored.rating_id
    ]
    rescored_df = CalibratedModel.load(saved).score(
        small_table(spark, pairs, "rating_id string, user_id long, item_id long")
    )
    assert dict(rescored_df.select("rating_id", "calibrated").collect()) == dict(
        zip(scored.rating_id, scored.calibrated)
    )


def test_single_split_trees_match_hand_computed_values(spark):
    df = small_table(
        spark,
        [(None, 1.0), (1.0, 1.0), (2.0, -2.0), (3.0, -2.0), (3.0, -2.0)],
        "x double, y double",
    )
    ensemble = boost(
        df,
        ["x"],
        "y",
        BoostingParams(trees=2, depth=1, learning_rate=0.5, leaf_penalty=1, min_gain=0),
    )
    # The first tree's leaf values are half of 2/3 and -6/4, leaving residual sums of 4/3 and -15/4 for the second.
    expected = [
        (0, 1, "x", 2.0, None),
        (0, 2, None, None, 1 / 3),
        (0, 3, None, None, -3 / 4),
    ]
    expected += [
        (1, 1, "x", 2.0, None),
        (1, 2, None, None, 2 / 9),
        (1, 3, None, None, -15 / 32),
    ]
    assert list(map(tuple, ensemble.nodes)) == list(map(pytest.approx, expected))
    assert Ensemble.load(ensemble.table(spark)) == ensemble


def test_trees_learn_non_additive_interaction_regardless_of_partitioning(spark):
    rng = np.random.default_rng(3)
    a, b, noise = rng.integers(0, 10, (3, 6000))
    y_true = 2.0 * ((a >= 6) ^ (b >= 7))
    columns = {
        "a": a,
        "b": pa.array(b, mask=b == 0),
        "noise": noise,
        "y": y_true + 0.1 * rng.normal(size=6000),
    }
    train_df, test_df = (
        spark.createDataFrame(pa.table(columns)[split])
        for split in (slice(4000), slice(4000, None))
    )
    params = BoostingParams(trees=3, depth=2, learning_rate=0.8)
    single_partition_model, multi_partition_model = (
        boost(materialize(train_df.repartition(n)), ["a", "b", "noise"], "y", params)
        for n in (1, 5)
    )
    predictions = to_pandas(
        test_df.select(
            "y",
            single_partition_model.predict().alias("one"),
            multi_partition_model.predict().alias("other"),
        )
    )
    design_matrix = np.hstack([np.eye(10)[a], np.eye(10)[b]])
    additive_rmse = rms(
        y_true - design_matrix @ np.linalg.lstsq(design_matrix, y_true)[0]
    )
    assert rms(
        predictions.y - predictions.one
    ) < 0.12 < additive_rmse / 5 and np.allclose(predictions.one, predictions.other)


def test_boosting_beats_baseline_on_unseen_ratings_and_saved_model_scores_without_history(
    spark, awkward_dir, tmp_path
):
    predictions = to_pandas(
        boosted_residual_predictions(
            spark, awkward_dir, str(tmp_path / "model"), trees=4, depth=3
        )
    )
    columns = (
        "event_id, user_id, item_id, mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS base"
    )
    tables = "feed LEFT JOIN item_fx USING (item_id) LEFT JOIN user_fx USING (user_id), overall"
    merged = predictions.merge(
        query_model_as_pandas(awkward_dir, f"SELECT {columns} FROM {tables}"), "outer"
    )
    assert np.allclose(merged.base_pred, merged.base) and np.isfinite(merged.pred).all()
    assert merged.groupby(["user_id", "item_id"]).pred.nunique().max() == 1
    assert rms(predictions.rating - predictions.pred) < 0.9 * rms(
        predictions.rating - predictions.base_pred
    )

    relabeled_events = [
        (*event[:3], event[3] and 1.0, *event[4:])
        for event in samples.build_dirty_skewed_tables()["rating_feed"]
    ]
    rescored_df = score_with_boosted_model(
        spark,
        write_tables(tmp_path, rating_feed=relabeled_events),
        str(tmp_path / "model"),
    )
    assert dict(rescored_df.select("event_id", "pred").collect()) == dict(
        zip(predictions.event_id, predictions.pred)
    )


def test_boosting_reduces_rmse_by_three_percent_on_service_tables(spark, data_dir):
    predictions = to_pandas(boosted_residual_predictions(spark, data_dir))
    assert rms(predictions.rating - predictions.pred) < 0.97 * rms(
        predictions.rating - predictions.base_pred
    )


@pytest.mark.parametrize("job", [calibrate_and_score, boosted_residual_predictions])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_isotonic_fit_on_empty_input_is_identity(spark):
    curve = RisingCurve.fit(small_table(spark, [], "x double, y double"), "x", "y")
    assert tuple(
        curve.evaluate(small_table(spark, [(2.5,)], "x double"), "x", "value").first()
    ) == (2.5, 2.5)
