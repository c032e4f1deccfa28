"""All titles and ratings here are made up for the tests."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from starcast.operators import pairwise
from starcast.operators.itemsets import frequent_sets
from starcast.operators.rule_lists import match_antecedents
from starcast.operators.similar_sets import best_set_matches, cluster_similar_sets
from starcast.plans.movies import (
    co_liked_movie_rules,
    duplicate_titles,
    pairwise_movie_ranking,
    pool_duplicate_movies,
    rule_recommendations,
)
from starcast.sources.store import load_tables, save_tables
from starcast.sources.tables import read_history, small_table
from tests.support import to_pandas, rows_of, query_model_as_pandas, write_tables


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(5, 6)], ids=str)
def test_set_similarity_matches_brute_force_with_frequent_tokens_duplicates_and_series(
    spark, as_if_large, threshold
):
    rng = random.Random(4)
    sets = [{0, *rng.sample(range(12), rng.randrange(6))} for _ in range(400)]
    sets += [set(rng.sample(range(26), rng.randrange(8, 24))) for _ in range(150)]
    sets += [{0, 1, 2, 100 + part} for part in range(120)] + [
        {1, 300 + part} for part in range(30)
    ]
    sets += [{3, 4}] * 150 + [{500, 501}, {500, 501}, {502}, set(), set()]
    rng.shuffle(sets)

    expected = []
    for left_id, left in enumerate(sets):
        jaccard_scores = (
            Fraction(len(left & right), len(left | right) or 1) for right in sets
        )
        matches = [
            (i, float(score))
            for i, score in enumerate(jaccard_scores)
            if score >= threshold and i != left_id
        ]
        expected.append(
            (
                left_id,
                len(matches),
                *max(matches, key=lambda match: match[1], default=(None, None)),
            )
        )
    rows = [
        *((i, [*members, None, *members]) for i, members in enumerate(sets)),
        (len(sets), None),
    ]
    matches_df = best_set_matches(
        small_table(spark, rows, "id bigint, members array<int>"), float(threshold)
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        *expected,
        (len(sets), 0, None, None),
    ]


def test_title_matching_ignores_case_word_order_and_unicode_form(spark, tmp_path):
    titles = [
        "Velmor, The (1999)",
        "THE VELMOR 1999",
        "Velmor II, The (1999) II",
        "Vélmor (1999)",
        "VÉLMOR: 1999",
    ]
    titles += ["Velmor (2001)", "ΟΔΟΣ", "οδος", "?!", "?!", None]
    movies = [
        (*row, "Drama")
        for row in [*enumerate(titles), (0, "Zed"), (1, None), (None, "Zed")]
    ]
    matches = [
        (2, 1, 1.0),
        (2, 0, 1.0),
        (2, 0, 0.75),
        (1, 4, 1.0),
        (1, 3, 1.0),
        None,
        (1, 7, 1.0),
        (1, 6, 1.0),
    ]
    expected = [
        (i, title, *(dict(enumerate(matches)).get(i) or (0, None, None)))
        for i, title in enumerate(titles)
    ]
    assert (
        sorted(
            map(
                tuple,
                duplicate_titles(
                    spark, write_tables(tmp_path, movies=movies)
                ).collect(),
            )
        )
        == expected
    )


def test_set_clusters_are_connected_components_of_matching_pairs(spark, as_if_large):
    rng = random.Random(6)
    sets = [{0, *rng.sample(range(30), rng.randrange(1, 5))} for _ in range(300)]
    sets += (
        [set(range(start, start + 4)) for start in range(40, 80)]
        + [{7, 8}] * 100
        + [set(), set()]
    )
    # Three series: one whose parts all match, one connected only through a hub set, and one that is disconnected.
    sets += [{90, 91, 92, 100 + part} for part in range(70)] + [
        {93, 94},
        *({93, 94, 200 + part} for part in range(9)),
    ]
    sets += [{95, 96, 300 + part // 2} for part in range(10)]
    rng.shuffle(sets)

    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (
            left
            and 5 * len(left & right) >= 3 * len(left | right)
            and labels[i] != labels[j]
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    sets_df = small_table(
        spark, enumerate(map(list, sets)), "id bigint, members array<int>"
    )
    assert sorted(map(tuple, cluster_similar_sets(sets_df, 0.6).collect())) == list(
        enumerate(labels)
    )


def test_duplicate_movie_ratings_are_pooled_under_lowest_id(spark, tmp_path):
    titles = {
        3: "Velmor, The (1999)",
        5: "THE VELMOR 1999",
        8: "the velmor (1999)",
        9: "Velmor II, The (1999)",
    }
    ratings = [
        (1, 5, 5.0, None),
        (2, 8, 5.0, None),
        (3, 9, 1.0, None),
        (4, 77, 1.0, None),
    ]
    input_dir = write_tables(
        tmp_path / "data",
        movies=[(*row, "Drama") for row in titles.items()],
        ratings=ratings,
    )
    assert sorted(
        map(
            tuple,
            pool_duplicate_movies(spark, input_dir, str(tmp_path / "out")).collect(),
        )
    ) == [
        (3, 0, 0.0, 3, 3, 2, 4 / 5),
        (5, 1, 2 / 4, 3, 3, 2, 4 / 5),
        (8, 1, 2 / 4, 3, 3, 2, 4 / 5),
        (9, 1, -2 / 4, 9, 1, 1, -2 / 4),
        (77, 1, -2 / 4, 77, 1, 1, -2 / 4),
    ]
    assert dict(
        load_tables(spark, str(tmp_path / "out"))["canonical_ids"].collect()
    ) == {3: 3, 5: 3, 8: 3, 9: 9}


def test_frequent_itemsets_and_rules_match_brute_force_with_item_and_user_skew(
    spark, as_if_large
):
    rng = random.Random(5)
    baskets = [{0, *rng.sample(range(13), rng.randrange(7))} for _ in range(380)]
    baskets += [{2, 3, 10, 11}] * 19 + [set(range(2000))]
    likes = [(user, item) for user, basket in enumerate(baskets) for item in basket]
    result = frequent_sets(
        small_table(spark, likes + likes[:99], "user_id bigint, item_id bigint"),
        3,
        min_support=0.05,
    )

    candidates = (
        itemset for size in range(1, 14) for itemset in combinations(range(13), size)
    )
    support_counts = {
        itemset: n
        for itemset in candidates
        if (n := sum(basket.issuperset(itemset) for basket in baskets)) >= 20
    }
    assert Counter((tuple(ids), n) for ids, n in result.table.collect()) == Counter(
        support_counts.items()
    )
    assert max(map(len, support_counts)) >= 4
    expected = {}
    for itemset, item in (
        (itemset, item)
        for itemset in support_counts
        if len(itemset) > 1
        for item in itemset
    ):
        antecedent, n = (
            tuple(other for other in itemset if other != item),
            support_counts[itemset],
        )
        if (confidence := n / support_counts[antecedent]) >= 0.5:
            lift = confidence * 400 / support_counts[(item,)]
            expected[",".join(map(str, antecedent)), item] = pytest.approx(
                (n, n / 400, confidence, lift)
            )
    assert {row[:2]: row[2:] for row in result.rules().collect()} == expected


def test_rules_and_saved_itemsets_match_hand_computed_values(spark, tmp_path):
    # 30 users like movie 11, half of them also movie 3, and 10 others only movie 47. Low ratings do not cancel a like.
    ratings = [(user, 11, 4.0, None) for user in range(30)] + [
        (user, 47, 5.0, None) for user in range(30, 40)
    ]
    ratings += [
        (user, 3, rating, None) for user in range(15) for rating in (4.5, 1.0, 4.5)
    ] + [(99, 3, 3.5, None)]
    rules_df = co_liked_movie_rules(
        spark, write_tables(tmp_path / "data", ratings=ratings), str(tmp_path / "out")
    )
    assert rows_of(rules_df) == [
        ("11", 3, 15, 0.375, 0.5, 4 / 3),
        ("3", 11, 15, 0.375, 1.0, 4 / 3),
    ]
    itemsets_df = load_tables(spark, str(tmp_path / "out"))["frequent_sets"]
    assert sorted(map(tuple, itemsets_df.collect())) == [
        ([3], 15),
        ([3, 11], 15),
        ([11], 30),
    ]


def test_antecedent_matching_agrees_with_brute_force_with_hot_item(spark, as_if_large):
    rng = random.Random(7)
    baskets = [
        *({0, *rng.sample(range(14), rng.randrange(8))} for _ in range(300)),
        set(range(90)),
    ]
    itemsets = [
        (0,),
        (5,),
        (3, 999),
        *((0, *pair) for pair in combinations(range(1, 14), 2)),
        (1, 2, 3, 4),
        (0,),
    ]
    antecedents = [(",".join(map(str, itemset)),) for itemset in itemsets]
    likes = [(user, item) for user, basket in enumerate(baskets) for item in basket]
    likes_df = small_table(spark, likes + likes[:50], "user_id bigint, item_id bigint")
    matches_df = match_antecedents(
        small_table(spark, antecedents, "antecedent string"), likes_df
    )
    expected = {
        (user, *antecedent)
        for user, basket in enumerate(baskets)
        for ids, antecedent in zip(itemsets, antecedents)
        if basket >= set(ids)
    }
    assert sorted(map(tuple, matches_df.collect())) == sorted(expected)


def test_saved_rules_recommend_unrated_movies_by_highest_confidence(spark, tmp_path):
    rules = [
        ("1", 3, 20, 0.6, 2.0),
        ("1,2", 3, 15, 0.9, 3.0),
        ("2", 4, 30, 0.9, 1.5),
        ("1", 4, 16, 0.9, 1.5),
    ]
    rules += [("1", 5, 40, 0.7, 1.1), ("2", 6, 40, 0.5, 1.2), ("1", 2, 40, 1.0, 1.0)]
    schema = "antecedent string, item_id bigint, n_users bigint, confidence double, lift double"
    saved = save_tables(
        spark, str(tmp_path / "rules"), {"rules": small_table(spark, rules, schema)}
    )
    ratings = [
        (7, 1, 5.0, None),
        (7, 2, 4.0, None),
        (8, 1, 4.5, None),
        (8, 2, 3.5, None),
        (8, 4, 1.0, None),
    ]
    input_dir = write_tables(tmp_path / "data", ratings=[*ratings, (9, 3, 5.0, None)])
    assert sorted(
        map(tuple, rule_recommendations(spark, input_dir, saved.folder, k=3).collect())
    ) == [
        (7, 1, 3, 0.9, 3.0, 2, "1,2"),
        (7, 2, 4, 0.9, 1.5, 2, "2"),
        (7, 3, 5, 0.7, 1.1, 1, "1"),
        (8, 1, 5, 0.7, 1.1, 1, "1"),
        (8, 2, 3, 0.6, 2.0, 1, "1"),
    ]


@pytest.mark.parametrize("span, error", [(0, 1e-2), (4, 1e-4), (40, 1e-4), (8, 1e-10)])
def test_sine_series_approximates_logistic_function(span, error):
    x = np.linspace(-span, span, 2001)
    series_sum = sum(
        amplitude * np.sin(frequency * x)
        for frequency, amplitude in pairwise.logistic_sine_series(span, error)
    )
    assert np.abs(0.5 + series_sum - 1 / (1 + np.exp(-x))).max() <= error


def solve_strengths_dense(scores, lam):
    """Return per-item user counts, wins and Bradley-Terry strengths, using Newton's method on the dense win matrix."""
    score_matrix = (
        scores.pivot(index="user_id", columns="item_id", values="score")
        .dropna(thresh=2)
        .dropna(axis=1, how="all")
    )
    win_matrix = sum(
        ((row[:, None] > row) + (row[:, None] == row) / 2)
        / (np.isfinite(row).sum() - 1)
        for row in score_matrix.to_numpy()
    )
    np.fill_diagonal(win_matrix, 0)
    strengths = np.zeros(len(win_matrix))
    for _ in range(50):
        win_probs = 1 / (1 + np.exp(strengths - strengths[:, None]))
        hessian_weights = (win_matrix + win_matrix.T) * win_probs * win_probs.T
        gradient = (win_matrix - (win_matrix + win_matrix.T) * win_probs).sum(
            axis=1
        ) - lam * strengths
        strengths += np.linalg.solve(
            np.diag(hessian_weights.sum(axis=1) + lam) - hessian_weights, gradient
        )
    return score_matrix.count(), win_matrix.sum(axis=1), strengths


def test_strengths_converge_to_dense_solution_regardless_of_user_bias(
    spark, awkward_dir, as_if_large
):
    scores = query_model_as_pandas(
        awkward_dir,
        "SELECT user_id, item_id, round(avg(rating), 9) AS score FROM history GROUP BY ALL",
    )
    n_users, wins, strengths = solve_strengths_dense(scores, 3)
    shifted_df = read_history(spark, awkward_dir).withColumn(
        "rating", expr("rating + user_id % 4")
    )
    actual = (
        to_pandas(pairwise.fit_pairwise_strengths(shifted_df, tolerance=1e-5))
        .set_index("item_id")
        .sort_index()
    )
    assert actual.n_users.to_dict() == n_users.to_dict() and np.allclose(
        actual.wins, wins
    )
    assert np.allclose(actual.strength, strengths, rtol=0, atol=1e-4)
    assert list(actual.sort_values("strength", ascending=False)["rank"]) == list(
        range(1, len(actual) + 1)
    )


def test_ranking_converges_for_undefeated_movie_and_breaks_ties_by_lowest_id(
    spark, tmp_path, monkeypatch
):
    # Make the first aggressive steps ineffective so that the conservative fallback step is also exercised.
    original_bold_move = pairwise._Estimate.bold_move
    step_multipliers = iter([-1, 0])
    monkeypatch.setattr(
        pairwise._Estimate,
        "bold_move",
        lambda estimate: original_bold_move(estimate) * next(step_multipliers, 1),
    )
    ratings = [(user, item, float(item), None) for user in range(40) for item in (1, 2)]
    ratings += [
        (50, 4, 3.0, None),
        (50, 3, 1.0, None),
        (50, 3, 5.0, None),
        *[(51, 5, 5.0, None)] * 2,
    ]
    ranking = (
        pairwise_movie_ranking(spark, write_tables(tmp_path, ratings=ratings))
        .orderBy("rank")
        .collect()
    )
    assert [row[:4] for row in ranking] == [
        (2, 1, 40, 40.0),
        (3, 2, 1, 0.5),
        (4, 3, 1, 0.5),
        (1, 4, 40, 0.0),
    ]
    winner_strength = ranking[0].strength
    loser_strength = ranking[-1].strength
    assert (
        abs(
            40
            - 40 / (1 + np.exp(loser_strength - winner_strength))
            - 3 * winner_strength
        )
        <= 0.001 * 43
    )


@pytest.mark.parametrize(
    "job",
    [
        duplicate_titles,
        pool_duplicate_movies,
        co_liked_movie_rules,
        rule_recommendations,
        pairwise_movie_ranking,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
