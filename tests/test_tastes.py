import numpy as np
import pytest
from starcast.plans import tastes
from starcast.plans.tastes_sql import USER_GENRE_AFFINITY
from starcast.sources.store import load_tables
from tests import samples
from tests.brute_force import assert_valid_clusters, assert_nearest_neighbours
from tests.support import to_pandas, run_sql, query_model_as_pandas, write_tables


@pytest.fixture(
    scope="module", params=[0, 5000], ids=["few genres", "thousands of genres"]
)
def tastes_dir(request, tmp_path_factory):
    """Write the dirty, skewed sample tables with ``request.param`` synthetic genres spread across twenty movies."""
    tables = samples.build_dirty_skewed_tables()
    tables["movies"] += [
        (20 + k, None, "|".join(map(str, range(k, request.param, 20))))
        for k in range(20)
    ]
    return write_tables(tmp_path_factory.mktemp("tastes"), **tables)


@pytest.fixture(scope="module")
def profiles(tastes_dir):
    affinities_pdf = run_sql(tastes_dir, USER_GENRE_AFFINITY).to_pandas()
    return affinities_pdf.pivot(
        index="user_id", columns="genre", values="affinity"
    ).fillna(0)


def test_principal_components_match_dense_svd(spark, tastes_dir, profiles, tmp_path):
    centred = (profiles - profiles.mean()).to_numpy()
    _, singular_values, components = np.linalg.svd(centred, full_matrices=False)
    components = np.array(
        [
            component * np.sign(component[np.abs(component).argmax()])
            for component in components[:3]
        ]
    )
    loadings_pdf = to_pandas(tastes.taste_pca(spark, tastes_dir, str(tmp_path)))
    assert np.allclose(
        loadings_pdf.pivot(index="component", columns="genre", values="loading"),
        components,
    )
    assert np.allclose(
        loadings_pdf.groupby("component").variance_share.first(),
        (singular_values**2 / (singular_values**2).sum())[:3],
    )
    coordinates_pdf = to_pandas(load_tables(spark, str(tmp_path))["coordinates"])
    assert np.allclose(
        coordinates_pdf.pivot(
            index="user_id", columns="component", values="coordinate"
        ),
        centred @ components.T,
    )


def test_taste_clusters_are_compact(spark, tastes_dir, profiles, tmp_path):
    assignments_pdf = to_pandas(
        tastes.user_taste_clusters(spark, tastes_dir, str(tmp_path))
    ).set_index("user_id")
    assert_valid_clusters(assignments_pdf, profiles, 6)
    for cluster in load_tables(spark, str(tmp_path))["clusters"].collect():
        member_profiles = profiles.loc[
            assignments_pdf.index[assignments_pdf.cluster_id == cluster.cluster_id]
        ]
        assert cluster.size == len(
            member_profiles
        ) and cluster.mean_profile == pytest.approx(member_profiles.mean().to_dict())


def test_similar_users_are_nearest_neighbours_among_active_users(
    spark, tastes_dir, profiles
):
    active_user_ids = query_model_as_pandas(
        tastes_dir, "SELECT user_id FROM user_fx WHERE n_u >= 20 ORDER BY 1"
    ).user_id
    neighbours_pdf = to_pandas(
        tastes.approx_similar_users(spark, tastes_dir).withColumnRenamed(
            "user_id", "id"
        )
    )
    assert_nearest_neighbours(neighbours_pdf, profiles.loc[active_user_ids], recall=1.0)


@pytest.mark.parametrize(
    "job", [tastes.taste_pca, tastes.user_taste_clusters, tastes.approx_similar_users]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_approx_distinct_raters_are_close_to_exact_counts(spark, data_dir):
    exact_counts_pdf = query_model_as_pandas(
        data_dir,
        """SELECT genre, coalesce(year(rated_at)::VARCHAR, 'all') AS period,
                  count(*) AS n, count(DISTINCT user_id) AS users
           FROM history JOIN item_genres USING (item_id) WHERE rated_at IS NOT NULL
           GROUP BY genre, ROLLUP (year(rated_at))""",
    )
    joined_pdf = to_pandas(tastes.approx_distinct_raters(spark, data_dir)).merge(
        exact_counts_pdf, how="outer"
    )
    assert (joined_pdf.n_ratings == joined_pdf.n).all() and (
        (joined_pdf.approx_users - joined_pdf.users).abs() <= 0.03 * joined_pdf.users
    ).all()


def test_approx_residual_quantiles_are_within_rank_error(spark, data_dir):
    residuals_pdf = query_model_as_pandas(
        data_dir,
        "SELECT genre, rating - pred AS residual FROM scored JOIN item_genres USING (item_id)",
    )
    quantile_rows = tastes.approx_error_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == 5 * residuals_pdf.genre.nunique()
    for genre, q, n, residual in quantile_rows:
        genre_residuals = residuals_pdf.residual[residuals_pdf.genre == genre]
        assert n == len(genre_residuals)
        assert (
            genre_residuals.quantile(q - 0.002, "lower") - 1e-9
            <= residual
            <= genre_residuals.quantile(q + 0.002, "higher") + 1e-9
        )
