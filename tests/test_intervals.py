import numpy as np
import pytest

from starcast.operators.intervals import IntervalModel, conformal_radii
from starcast.plans.corrections import prediction_intervals
from starcast.sources.tables import small_table
from tests.support import to_pandas, rows_of

ERRORS_SCHEMA = "kind string, error double"


def test_conformal_radii_handle_hot_keys_ties_and_small_samples(spark, as_if_large):
    errors = (
        [("hot", (-1.0) ** magnitude * magnitude) for magnitude in range(1, 1000)]
        + [("tied", 2.0)] * 18
        + [("tied", -5.0)]
    )
    errors += [("just enough", float(magnitude)) for magnitude in range(9)] + [
        ("too few", 1.0)
    ] * 8
    actual = rows_of(
        conformal_radii(small_table(spark, errors, ERRORS_SCHEMA), ["kind"], 0.9)
    )
    assert actual == [
        ("hot", 999, 900.0),
        ("just enough", 9, 8.0),
        ("tied", 19, 2.0),
        ("too few", 8, None),
    ]


@pytest.mark.parametrize("coverage", [0, 1])
def test_rejects_out_of_range_coverage(spark, coverage):
    with pytest.raises(ValueError, match="coverage"):
        conformal_radii(small_table(spark, [], ERRORS_SCHEMA), ["kind"], coverage)


def test_cold_start_users_get_wider_intervals_with_same_test_coverage(spark):
    rng = np.random.default_rng(4)
    user_bias = rng.normal(size=5000)

    def generate_ratings(user_ids):
        ratings = 3 + user_bias[user_ids] + 0.2 * rng.standard_t(3, len(user_ids))
        rows = zip(
            user_ids.tolist(),
            rng.integers(0, 10, len(user_ids)).tolist(),
            ratings.tolist(),
        )
        return small_table(spark, rows, "user_id bigint, item_id bigint, rating double")

    calibration_df, test_df = (
        generate_ratings(
            np.r_[rng.integers(0, 100, 3000), rng.integers(100, 5000, 3000)]
        )
        for _ in range(2)
    )
    model = IntervalModel.fit(
        generate_ratings(np.arange(100).repeat(40)), calibration_df, coverage=0.8
    )
    by_user_band = (
        to_pandas(model.check(test_df)).eval("width = high - low").groupby("user_band")
    )
    assert by_user_band.covered.mean().tolist() == pytest.approx([0.8, 0.8], abs=0.03)
    assert by_user_band.width.mean()[0] > 3 * by_user_band.width.mean()[10]
    unknown_movie = model.score(
        small_table(spark, [(1, None)], "user_id bigint, item_id bigint")
    ).first()
    assert (unknown_movie.low, unknown_movie.high) == (-np.inf, np.inf)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert prediction_intervals(spark, empty_dir).collect() == []
