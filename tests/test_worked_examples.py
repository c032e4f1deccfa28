"""Small synthetic cases with expected results computed by hand, independently of both the Spark plans and their SQL."""

from datetime import datetime, timedelta
from math import log2, sqrt

import pytest

from starcast.operators.effects import EffectModel
from starcast.plans import study, tuning
from starcast.sources.store import load_tables
from tests.support import write_tables


def get_rating_timestamp(rating, year):
    """Return January 1 of the year for ratings above 3, and February 1 otherwise."""
    return datetime(year, 1 if rating > 3 else 2, 1)


# Odd users give movies 1 and 2 four stars and movies 3 and 4 two; even users do the opposite. Users 7 and 8 have rated
# only 1 and 3. So the mean is 3, all effects are 0, and all 28 residuals are 1 or -1.
RATINGS_BY_USER_ITEM = {
    (user, item): 3.0 + (-1) ** (user + (item < 3))
    for user in range(1, 9)
    for item in range(1, 5)
}
NEW_RATINGS = [(7, 2, 4.0), (7, 4, 2.0), (8, 4, 5.0), (8, 2, 1.0)]
POLARIZED_TABLES = {
    "ratings": [
        (*pair, rating, get_rating_timestamp(rating, 2021))
        for pair, rating in RATINGS_BY_USER_ITEM.items()
        if pair[0] < 7 or pair[1] % 2
    ],
    "rating_feed": [
        (k, *row, get_rating_timestamp(row[2], 2024), datetime(2024, 3, 1))
        for k, row in enumerate(NEW_RATINGS)
    ],
}
FEED_RMSE = sqrt((1 + 1 + 4 + 4) / 4)
EXPECTED_DRIFT = 0.5 / (FEED_RMSE * sqrt(1 / 2 + 1 / 9))
# With all scores tied, movie 2 ranks above 4: the best order for user 7 and the worst for user 8.
EXPECTED_NDCG = (1 + (1 + 5 / log2(3)) / (5 + 1 / log2(3))) / 2
RANKING_METHODS = ("most_rated", "plain", "shrunk")

# Fitted on 1970, the mean is 3, the movie effects are 2/4 and -2/4, and user 1's is 1.5/4. Both 2021 errors are 1/8.
EARLY = datetime(1970, 1, 1)
LATE = datetime(2021, 1, 1)
YEARS = {
    "ratings": [
        (1, 1, 5.0, EARLY),
        (2, 2, 1.0, EARLY),
        (1, 1, 4.0, LATE),
        (1, 2, 3.0, LATE),
        (3, 1, 2.0, LATE),
    ]
}

# Each pair falls into a different fold. Without regularization, fitting on any three gives an error of 1 on the fourth.
TWO_BY_TWO_TABLES = {
    "ratings": [
        (1, 3, 5.0, None),
        (1, 7, 3.0, None),
        (2, 3, 3.0, None),
        (2, 7, 1.0, None),
    ]
}


def test_recency_weighting_selects_and_saves_best_model(spark, tmp_path):
    # One star 16 years ago and five today. With the old rating at weight w, the mean is (w + 5) / (w + 1). The new
    # movie's effect is a quarter of the new rating's residual from that mean, and its user's effect is a quarter of
    # the remainder. This leaves 9/16 of the residual as the error.
    today = datetime(2024, 1, 1)
    ratings = [
        (1, 1, 1.0, today - timedelta(days=16 * 365.25)),
        (2, 2, 5.0, today),
        (3, 3, 9.0, None),
    ]
    feed = [(1, 2, 2, 4.55, today, today), (2, 3, 2, 1.0, today, today)]
    data_dir = write_tables(tmp_path / "data", ratings=ratings, rating_feed=feed)
    weight_by_half_life = {0: 1, 1: 2**-16, 2: 2**-8, 4: 1 / 16, 8: 1 / 4, 16: 1 / 2}
    expected = [
        (half_life, 1, abs(2.25 * w / (w + 1) - 0.45), half_life == 8)
        for half_life, w in weight_by_half_life.items()
    ]
    actual = sorted(
        tuning.recency_weighted_effects(
            spark, data_dir, str(tmp_path / "model")
        ).collect()
    )
    assert list(map(tuple, actual)) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]
    saved_params = (
        EffectModel.load(load_tables(spark, str(tmp_path / "model")))
        .parameters()
        .collect()
    )
    expected_params = {
        ("mean", 0): 4.2,
        ("item", 1): -16 / 65,
        ("item", 2): 0.2,
        ("user", 1): -192 / 845,
        ("user", 2): 0.15,
    }
    assert {row[:2]: row.value for row in saved_params} == pytest.approx(
        expected_params
    )


def test_configured_study_uses_exact_split_sizes_and_breaks_ties_by_smallest_lambda(
    spark, tmp_path
):
    # Of 200 identical ratings, 7% is 14, and 15% of the other 186 rounds to 28. Every lambda predicts them exactly.
    actual_df = study.configured_study_run(
        spark, write_tables(tmp_path, ratings=[(1, 1, 4.0, None)] * 200)
    )
    assert sorted(
        map(
            tuple,
            actual_df.select("section", "position", "lam", "value", "n").collect(),
        )
    ) == [
        ("active_users", 1, None, 4.0, 1),
        *(("curve", step, step / 2, 0.0, 28) for step in range(1, 31)),
        *(("final", position, 0.5, 0.0, 14) for position in (1, 2)),
        *(
            ("splits", position, None, None, n)
            for position, n in enumerate([158, 28, 0, 14], 1)
        ),
    ]
