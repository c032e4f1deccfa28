import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from starcast.operators.effects import fit_effects, item_totals
from starcast.operators.exhibits import get_top_items, user_mean_bins
from starcast.operators.histogram import histogram
from starcast.operators.sweeps import fit_grid, mark_best, penalty_grid
from starcast.plans.effects import joint_effects_fit
from starcast.plans.shared_sql import model, scored
from starcast.plans.tuning import bootstrap_rmse_interval, variance_based_penalties
from starcast.sources.tables import SCHEMAS, small_table
from tests.support import to_pandas, rows_of, query_model_as_pandas, write_tables

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"
TRAIN = [
    (1, 10, 5.0),
    (1, 20, 3.0),
    (2, 10, 4.0),
    (2, 20, 2.0),
    (2, 30, 1.0),
    (3, 10, 4.5),
    (3, 20, 3.5),
    (3, 40, 5.0),
]
TEST = [(1, 30, 2.0), (1, 40, 4.0), (2, 40, 3.5), (3, 30, 3.0)]


@pytest.fixture
def train(spark):
    return small_table(spark, TRAIN, RATINGS_SCHEMA)


@pytest.mark.parametrize(
    "lam, item_effects, user_effects, error",
    [
        (0, [1, -2 / 3, -5 / 2, 3 / 2], [1 / 3, -4 / 9, 2 / 9], 1.274452),
        (3, [1 / 2, -1 / 3, -5 / 8, 3 / 8], [1 / 6, -73 / 144, 47 / 144], 0.534970),
    ],
)
def test_effects_match_hand_computed_values(
    spark, train, lam, item_effects, user_effects, error
):
    fitted = fit_effects(train, lam)
    assert fitted.mu == 3.5
    assert [row[-1] for row in rows_of(fitted.items)] == pytest.approx(item_effects)
    assert [row[-1] for row in rows_of(fitted.users)] == pytest.approx(user_effects)
    evaluator = RegressionEvaluator(labelCol="rating", predictionCol="pred")
    assert evaluator.evaluate(
        fitted.score(small_table(spark, TEST, RATINGS_SCHEMA))
    ) == pytest.approx(error, abs=1e-6)


def test_grid_fit_matches_separate_fits(spark, train):
    errors = to_pandas(
        fit_grid(train, (0, 1, 3)).errors(small_table(spark, TEST, RATINGS_SCHEMA))
    ).sort_values("lam")
    assert list(errors.rmse_mean) == pytest.approx([0.829156] * 3, abs=1e-6)
    assert list(errors.rmse_item) == pytest.approx(
        [1.436141, 0.559017, 0.484123], abs=1e-6
    )
    assert list(errors.rmse) == pytest.approx([1.274452, 0.405046, 0.534970], abs=1e-6)


def test_predictions_are_unclipped_and_null_for_unknown_users(spark, train):
    pairs_df = small_table(
        spark, [(1, 40), (9, 40), (None, None)], "user_id bigint, item_id bigint"
    )
    actual = {
        row.user_id: (row.pred, row.fallback_pred)
        for row in fit_effects(train, 0).score(pairs_df).collect()
    }
    assert actual == {
        1: pytest.approx((16 / 3, 16 / 3)),
        9: (None, 5.0),
        None: (None, 3.5),
    }


@pytest.mark.parametrize(
    "lam, leader",
    [(0, 40), (1, 10), (3, 10)],
    ids=["thin evidence leads", "tie", "shrunk"],
)
def test_top_item_depends_on_penalty(spark, train, lam, leader):
    assert (
        get_top_items(
            item_totals(train), small_table(spark, [], SCHEMAS["movies"]), 1, lam
        )
        .first()
        .item_id
        == leader
    )


def test_best_penalty_skips_nulls_and_breaks_ties_by_smallest(spark):
    rmse_df = small_table(
        spark, [(1.0, None), (2.0, 0.5), (3.0, 0.5 - 1e-12)], "lam double, rmse double"
    )
    assert [row.lam for row in mark_best(rmse_df).collect() if row.is_best] == [2.0]


def test_penalty_grid_includes_both_endpoints():
    assert len(penalty_grid()) == 41
    assert penalty_grid(0, 0.3, 0.1) == pytest.approx([0, 0.1, 0.2, 0.3])


@pytest.mark.parametrize(
    "values, expected",
    [
        ([0, 1, 2, 3, 4, None], [(1, -1, 1, 2), (2, 1, 3, 2), (3, 3, 5, 1)]),
        ([0, 4], [(1, -1, 1, 1), (2, 1, 3, 0), (3, 3, 5, 1)]),
        ([2, 2], [(1, 2, 2, 2)]),
        ([None], []),
    ],
)
def test_histogram_bins(spark, values, expected):
    assert (
        rows_of(
            histogram(
                small_table(spark, [(value,) for value in values], "x double"), "x", 3
            )
        )
        == expected
    )


@pytest.mark.parametrize("users, bins", [(99, 0), (100, 30)])
def test_user_histogram_requires_at_least_100_users(spark, users, bins):
    assert (
        user_mean_bins(
            spark.range(users).selectExpr("id AS user_id", "double(id % 5) AS rating")
        ).count()
        == bins
    )


def test_joint_fit_converges_to_fixed_point_for_users_and_items(
    spark, awkward_dir, as_if_large
):
    fitted = to_pandas(joint_effects_fit(spark, awkward_dir)).set_index(["kind", "id"])
    ratings = query_model_as_pandas(
        awkward_dir,
        "SELECT user_id AS user, item_id AS item, rating - mu AS centred FROM scored",
    )
    for kind, other_kind in (("item", "user"), ("user", "item")):
        residuals = (
            ratings.centred - ratings[other_kind].map(fitted.effect[other_kind])
        ).groupby(ratings[kind])
        assert fitted.n[kind].to_dict() == residuals.size().to_dict()
        assert (
            residuals.sum() / (residuals.size() + 3) - fitted.effect[kind]
        ).abs().max() < 1e-3


def test_penalties_recover_simulated_variance_ratios(spark, tmp_path):
    rng = np.random.default_rng(1)
    users = rng.integers(2000, size=40_000)
    items = (rng.random(40_000) ** 2 * 1000).astype(int)
    values = (
        3
        + rng.normal(0, 0.5, 1000)[items]
        + rng.normal(0, 0.35, 2000)[users]
        + rng.normal(0, 1, 40_000)
    )
    ratings = [
        (*row, None) for row in zip(users.tolist(), items.tolist(), values.tolist())
    ] + [(None, 1, 1e6, None)]
    penalties_df = variance_based_penalties(
        spark, write_tables(tmp_path, ratings=ratings)
    )
    actual = dict(penalties_df.select("side", "lam").collect())
    assert actual == pytest.approx(
        {"item": (1 + 0.35**2) / 0.5**2, "user": 1 / 0.35**2}, rel=0.15
    )


def test_penalties_are_null_without_repeated_ids(spark, tmp_path):
    input_dir = write_tables(tmp_path, ratings=[(1, 1, 2.0, None), (2, 2, 4.0, None)])
    nulls = (None, None, None)
    assert rows_of(variance_based_penalties(spark, input_dir)) == [
        ("item", 2, *nulls),
        ("user", 2, *nulls),
    ]


def test_bootstrap_matches_direct_user_resampling(spark, data_dir):
    user_stats = query_model_as_pandas(
        data_dir,
        f""", {model(lam=0, prefix="plain_")}, {scored("feed", "plain_")},
        {model(prefix="reg_")}, {scored("feed", "reg_")}
        SELECT count(*), sum(pow(a.rating - a.pred, 2)), sum(pow(b.rating - b.pred, 2))
        FROM plain_scored a JOIN reg_scored b USING (event_id) WHERE a.pred IS NOT NULL GROUP BY a.user_id""",
    ).to_numpy()
    weights = np.random.default_rng(1).multinomial(
        len(user_stats), np.ones(len(user_stats)) / len(user_stats), 20_000
    )
    n, unregularized, regularized = (
        np.vstack([np.ones(len(user_stats)), weights]) @ user_stats
    ).T
    unregularized = np.sqrt(unregularized / n)
    regularized = np.sqrt(regularized / n)
    errors = {
        "plain": unregularized,
        "shrunk": regularized,
        "gain": unregularized - regularized,
    }
    actual = {
        row.measure: row for row in bootstrap_rmse_interval(spark, data_dir).collect()
    }
    for measure, (estimate, *resampled) in errors.items():
        lower, upper = np.quantile(resampled, [0.025, 0.975])
        assert actual[measure].estimate == pytest.approx(estimate)
        assert (actual[measure].lower, actual[measure].upper) == pytest.approx(
            (lower, upper), abs=(upper - lower) / 8
        )
