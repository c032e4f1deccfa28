import hashlib
import math

import numpy as np
import pytest

from starcast.operators import splits
from starcast.operators.splits import (
    SampleSpec,
    held_out,
    materialize_with_sample_keys,
    is_stable_holdout,
    flag_cold_holdout,
    with_rating_id,
)
from starcast.operators.strata import find_strata
from starcast.plans.splits import approx_stable_holdout
from starcast.sources.tables import SCHEMAS, small_table
from tests.support import to_pandas, rows_of


def create_ratings_df(spark, values):
    return small_table(
        spark,
        [(user_id, 1, float(value), None) for user_id, value in enumerate(values)],
        SCHEMAS["ratings"],
    )


@pytest.mark.parametrize(
    "values",
    [
        [3],
        [1, 5],
        [1, 1, 1, 1, 1, 1, 2],
        [0.5, 1, 2, 4, 4.5, 5],
        np.random.default_rng(1).normal(size=202),
    ],
    ids=[
        "single",
        "empty bands",
        "repeated quartiles",
        "interpolated",
        "too many values to collect",
    ],
)
def test_strata_boundaries_match_interpolated_quartiles(spark, as_if_large, values):
    breaks = np.unique(np.quantile(values, [0, 0.25, 0.5, 0.75, 1]))
    stratum_ids = [max(1, int((breaks < value).sum())) for value in values]
    ratings_df = create_ratings_df(spark, values)
    strata = find_strata(ratings_df)
    assert strata.breaks == pytest.approx(breaks)
    assert strata.sizes == {
        stratum_id: stratum_ids.count(stratum_id) for stratum_id in stratum_ids
    }
    assert dict(ratings_df.select("user_id", strata.number()).collect()) == dict(
        enumerate(stratum_ids)
    )


@pytest.mark.parametrize(
    "ticket_digits, deviations",
    [(15, 6.0), (15, 0.01), (1, 6.0)],
    ids=["usual", "search widens", "tickets tie"],
)
def test_holdout_selects_exact_sample_size_in_hash_order(
    spark, monkeypatch, ticket_digits, deviations
):
    monkeypatch.setattr(splits, "TICKET_DIGITS", ticket_digits)
    sample_spec = SampleSpec(fraction=0.07, seed=3)
    ratings_df = materialize_with_sample_keys(
        create_ratings_df(spark, [4.0] * 100), [sample_spec]
    )
    holdout_df = with_rating_id(
        ratings_df.where(
            held_out(ratings_df, find_strata(ratings_df), sample_spec, deviations)
        )
    )
    rating_ids = [f"{user_id}:1:1" for user_id in range(100)]
    ids_in_hash_order = sorted(
        rating_ids,
        key=lambda rating_id: hashlib.md5(f"3:{rating_id}".encode()).digest(),
    )
    assert {row.rating_id for row in holdout_df.collect()} == set(ids_in_hash_order[:7])


def test_cold_start_flags_unseen_users_and_items_but_not_unseen_pairs(spark):
    rows = [
        (1, 10, False),
        (2, 20, False),
        (1, 20, True),
        (3, 10, True),
        (3, 20, True),
        (2, 30, True),
    ]
    flagged_df = flag_cold_holdout(
        small_table(spark, rows, "user_id bigint, item_id bigint, held boolean")
    ).drop("held")
    assert rows_of(flagged_df) == [
        (1, 20, False),
        (2, 30, True),
        (3, 10, True),
        (3, 20, True),
    ]


def test_sample_spec_rejects_out_of_range_fraction():
    with pytest.raises(ValueError, match="fraction"):
        SampleSpec(fraction=0, seed=1)


def test_stable_holdout_is_uniform_across_users_and_items(spark):
    pairs_df = spark.range(160_000).selectExpr(
        "id div 400 AS user_id", "id % 400 AS item_id"
    )
    pairs_pdf = to_pandas(pairs_df.withColumn("held", is_stable_holdout(0.1)))
    assert abs(pairs_pdf.held.sum() - 16_000) <= 2 * math.sqrt(160_000)
    for key in ("user_id", "item_id"):
        assert (pairs_pdf.groupby(key).held.sum() - 40).abs().max() <= 30


def test_stable_holdout_is_independent_of_other_rows(spark, awkward_dir):
    pairs_df = approx_stable_holdout(spark, awkward_dir).drop("n").where("item_id < 3")
    subset_df = small_table(
        spark, [row[:2] for row in pairs_df.collect()], "user_id bigint, item_id bigint"
    )
    assert rows_of(
        subset_df.withColumn("is_holdout", is_stable_holdout(0.1))
    ) == rows_of(pairs_df)
