"""What the boosted trees are told about a pair, and how it travels. All ratings here are made up for the tests."""

from unittest import mock

from starcast.operators import boosted
from starcast.operators.trees import Ensemble, Node
from starcast.sources.tables import read_history, read_table, small_table
from tests import samples
from tests.support import LARGE_DATA_CONF, assert_same_rows, session_settings
from tests.test_shuffles import collect_shuffle_stats

GENRE_TASTE_ENSEMBLE = Ensemble(
    [
        Node(0, 1, "genre_taste", 0.01, None),
        Node(0, 2, None, None, -1.0),
        Node(0, 3, None, None, 1.0),
    ]
)


def fitted(spark, data_dir):
    """Fit a model with one stubbed tree and return it with its training examples and their shuffle stats."""
    captured = []

    def fake_boost(examples, *args):
        captured.extend(
            [
                examples.toArrow(),
                collect_shuffle_stats(materialize_spy.call_args.args[0]),
            ]
        )
        return GENRE_TASTE_ENSEMBLE

    with mock.patch.object(
        boosted, "materialize", wraps=boosted.materialize
    ) as materialize_spy:
        with mock.patch.object(boosted, "boost", fake_boost), mock.patch.object(
            boosted, "release"
        ):
            model = boosted.BoostedModel.fit(
                read_history(spark, data_dir), read_table(spark, data_dir, "movies")
            )
    return model, *captured


def test_large_data_path_builds_same_features_without_shuffling_exploded_genres(
    spark, awkward_dir
):
    edge_case_pairs = [
        (None, samples.BLOCKBUSTER, "a"),
        (samples.BUSY_USER, None, "b"),
        (-5, -5, "c"),
        (-5, -5, "c"),
    ]
    pairs_df = small_table(
        spark, edge_case_pairs, "user_id bigint, item_id bigint, genres string"
    )
    pairs_df = pairs_df.union(
        read_history(spark, awkward_dir).selectExpr(
            "user_id", "item_id", "string(NULL)"
        )
    )
    model, expected_examples, _ = fitted(spark, awkward_dir)
    scores = model.score(pairs_df).toArrow()
    with session_settings(spark, LARGE_DATA_CONF):
        model, examples, shuffles = fitted(spark, awkward_dir)
        assert max(shuffle.rows for shuffle in shuffles) <= len(examples)
        assert_same_rows(model.score(pairs_df), scores)
    assert_same_rows(examples, expected_examples, tolerance=2e-9)
    corrections = [
        (row["genres"], round(row["pred"] - row["base_pred"]))
        for row in scores.to_pylist()
        if row["genres"]
    ]
    assert sorted(corrections) == [("a", 0), ("b", 0), ("c", -1), ("c", -1)]
