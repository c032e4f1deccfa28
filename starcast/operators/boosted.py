"""The additive model with boosted trees fitted on its residuals.

The features of a user-item pair are the effects, rating counts, release year and the user's affinity for the movie's
genres. Training features are computed leave-one-out, excluding the pair's own ratings. Otherwise the target would
leak through the aggregates, and the trees would learn a signal that is not available for unseen pairs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    avg,
    col,
    collect_list,
    count,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from starcast.functions.ratings import USER_ITEM_KEY, round_score
from starcast.operators.catalog import get_item_attributes, item_genres
from starcast.operators.effects import DEFAULT_PENALTY, EffectModel, fit_effects
from starcast.operators.genre_totals import genre_totals, with_genre_totals
from starcast.operators.skew import (
    SHARD,
    find_hot_keys,
    is_broadcastable,
    lookup_join,
    task_count_for_rows,
)
from starcast.operators.trees import BoostingParams, Ensemble, boost
from starcast.sources.scratch import COMPACT_CODEC, materialize, release
from starcast.sources.store import SavedTables

# Effects and counts are binned, because the small shift caused by leaving a pair out would otherwise leak its rating.
FEATURES = {
    "item_effect": "rint(10 * b_i) / 10",
    "user_effect": "rint(10 * b_u) / 10",
    "item_support": "floor(log2(n_i + 1))",
    "user_support": "floor(log2(n_u + 1))",
    "release_year": "release_year",
    "n_genres": "n_genres",
    "genre_taste": "genre_taste",
    "genre_support": "genre_support",
}


def _build_movie_attributes(catalog: DataFrame) -> DataFrame:
    """Materialize ``item_id, release_year, genres``. Genres are merged across rows with the same id."""
    genres = (
        item_genres(catalog)
        .groupBy("item_id")
        .agg(sort_array(collect_list("genre")).alias("genres"))
    )
    return materialize(
        get_item_attributes(catalog).drop("genres").join(genres, "item_id", "left")
    )


def _build_item_features(effects: EffectModel, movies: DataFrame) -> DataFrame:
    """Materialize ``item_id, n_i, b_i, release_year, genres`` for all rated or catalog items, genres pipe-delimited."""
    item_features = effects.items.select("item_id", "n_i", "b_i").join(
        movies, "item_id", "full"
    )
    return materialize(item_features.withColumn("genres", array_join("genres", "|")))


def _aggregate_rated_pairs(
    ratings: DataFrame, item_features: DataFrame, tasks: int
) -> DataFrame:
    """Return each pair's count ``n_own``, mean ``rating`` and item features, in one shuffle unless a pair is a hot key."""
    agg_exprs = count("*").alias("n_own"), avg("rating").alias("rating")
    if is_broadcastable(ratings) or find_hot_keys(ratings, USER_ITEM_KEY):
        return lookup_join(
            ratings.groupBy(*USER_ITEM_KEY).agg(*agg_exprs),
            item_features,
            "item_id",
            keys_of=ratings,
        )
    hot_keys = find_hot_keys(ratings, ["item_id"])
    join_keys = ["item_id", SHARD]
    sharded_df = ratings.select(
        *USER_ITEM_KEY,
        "rating",
        pmod(F.hash("user_id"), hot_keys.shard_count()).alias(SHARD),
    )
    pairs = (
        sharded_df.repartition(tasks, *join_keys)
        .groupBy(*join_keys, "user_id")
        .agg(*agg_exprs)
    )
    return pairs.join(
        hot_keys.replicate(item_features).repartition(tasks, *join_keys).hint("merge"),
        join_keys,
    ).drop(SHARD)


def _leave_one_out_effects(
    effects: EffectModel, rows: DataFrame, *kept: str
) -> DataFrame:
    """Select the ``kept`` columns, leave-one-out effects and counts, and the pair's ``own`` share of the genre totals."""
    lam = effects.lam
    filled_df = rows.fillna(0, ["n_i", "b_i", "n_u", "b_u"]).withColumn(
        "mu", zeroifnull(effects.mean())
    )
    return filled_df.selectExpr(
        *kept,
        "rating - mu AS deviation",
        f"(b_i * (n_i + {lam}D) - n_own * (rating - mu)) / (n_i - n_own + {lam}D) AS b_i",
        f"(b_u * (n_u + {lam}D) - n_own * (rating - mu - b_i)) / (n_u - n_own + {lam}D) AS b_u",
        "n_i - n_own AS n_i",
        "n_u - n_own AS n_u",
        "release_year",
        "struct(least(n_own, 1) AS movies, least(n_own, 1) * (rating - mu - b_i) AS surplus) AS own",
    )


def _genre_support(totals: Column) -> Column:
    """Return the number of other movies the user has rated in a genre."""
    return zeroifnull(totals.n_movies - col("own.movies"))


def _genre_affinity(totals: Column, lam: float) -> Column:
    """Return the regularized mean residual over the other movies the user has rated in a genre."""
    residual_sum = (
        totals.genre_surplus - col("own.surplus") - _genre_support(totals) * col("b_u")
    )
    return zeroifnull(residual_sum / (_genre_support(totals) + lam))


def _to_training_examples(features_df: DataFrame, *kept: str) -> DataFrame:
    feature_exprs = (f"{expression} AS {name}" for name, expression in FEATURES.items())
    return features_df.selectExpr(
        *kept, *feature_exprs, "deviation - b_i - b_u AS residual"
    )


@dataclass(frozen=True)
class TreeInputs:
    """Feature sources: the effects, each movie's ``release_year`` and ``genres``, and per-user genre totals.

    ``tastes`` holds, per ``user_id, genre``, the number of movies rated and the sum of ``rating - mu - b_i`` over them.
    """

    effects: EffectModel
    movies: DataFrame
    tastes: DataFrame

    @classmethod
    def fit(
        cls, effects: EffectModel, pairs: DataFrame, movies: DataFrame
    ) -> "TreeInputs":
        """Compute genre totals from materialized ``user_id, item_id, rating`` pairs joined with their item features."""
        return cls(
            effects,
            movies,
            materialize(
                genre_totals(pairs, effects.mu or 0.0), compression=COMPACT_CODEC
            ),
        )

    def describe(self, pairs: DataFrame) -> DataFrame:
        """Compute ``FEATURES`` and ``residual`` for distinct pairs, leaving out their ``n_own`` ratings of mean ``rating``.

        ``pairs`` must be materialized and include the item features. A plain join is used if the genre totals are
        small enough to broadcast.
        """
        if not is_broadcastable(self.tastes):
            return self.describe_in_blocks(pairs.drop("item_id"), pairs)
        loo_df = _leave_one_out_effects(
            self.effects,
            lookup_join(pairs, self.effects.users, "user_id"),
            *USER_ITEM_KEY,
            "genres",
        )
        loo_df = loo_df.withColumn("genre", explode_outer(split("genres", r"\|"))).drop(
            "genres"
        )
        by_pair = lookup_join(
            loo_df, self.tastes, ["user_id", "genre"], keys_of=pairs
        ).groupBy(*loo_df.columns[:-2])
        totals = struct("n_movies", "genre_surplus")
        features_df = by_pair.agg(
            count("genre").alias("n_genres"),
            round_score(avg(_genre_affinity(totals, self.effects.lam))).alias(
                "genre_taste"
            ),
            avg(_genre_support(totals)).alias("genre_support"),
        )
        return _to_training_examples(features_df)

    def describe_in_blocks(
        self, pairs: DataFrame, keys_of: DataFrame, *kept: str
    ) -> DataFrame:
        """Like :meth:`describe`, but allow duplicate pairs and retain the ``kept`` columns. Each pair is shuffled once.

        ``keys_of`` is a materialized table with the ``user_id`` of every pair. ``kept`` may also include
        ``base_pred``, the additive model's prediction.
        """
        joined_df = with_genre_totals(pairs, self.effects.users, self.tastes, keys_of)
        joined_df = joined_df.withColumn(
            "base_pred", self.effects.mean() + zeroifnull("b_i") + zeroifnull("b_u")
        )
        loo_df = _leave_one_out_effects(self.effects, joined_df, *kept, "totals")
        affinity_sum = aggregate(
            "totals",
            lit(0.0),
            lambda acc, totals: acc + _genre_affinity(totals, self.effects.lam),
        )
        support_sum = aggregate(
            "totals", lit(0.0), lambda acc, totals: acc + _genre_support(totals)
        )
        num_genres = size("totals").cast("bigint")
        divisor = greatest(num_genres, lit(1))
        genre_features = {
            "n_genres": num_genres,
            "genre_taste": round_score(affinity_sum / divisor),
            "genre_support": support_sum / divisor,
        }
        return _to_training_examples(loo_df.withColumns(genre_features), *kept)


@dataclass(frozen=True)
class BoostedModel:
    """A tree ensemble and the tables needed to compute its features."""

    inputs: TreeInputs
    ensemble: Ensemble

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        catalog: DataFrame,
        settings: BoostingParams = BoostingParams(),
        lam: float = DEFAULT_PENALTY,
    ) -> "BoostedModel":
        """Fit on valid ratings. The trees train on one example per pair, so repeatedly rated pairs cannot dominate."""
        if lam <= 0:
            raise ValueError(f"the penalty must be positive, got {lam}")
        effects = fit_effects(ratings, lam).stored()
        movies = _build_movie_attributes(catalog)
        item_features = _build_item_features(effects, movies)
        rated_pairs = _aggregate_rated_pairs(
            ratings, item_features, task_count_for_rows(ratings.sparkSession, effects.n)
        )
        pairs = materialize(rated_pairs, compression=COMPACT_CODEC)
        inputs = TreeInputs.fit(effects, pairs, movies)
        examples = materialize(inputs.describe(pairs), compression=COMPACT_CODEC)
        release(item_features, pairs)
        ensemble = boost(examples, list(FEATURES), "residual", settings)
        release(examples)
        return cls(inputs, ensemble)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``base_pred``, treating missing effects as 0, and ``pred``, which adds the tree output unless an id is null."""
        effects = self.inputs.effects
        input_df = materialize(rows, compression=COMPACT_CODEC)
        # Alias the caller's non-key columns to avoid name collisions with the features.
        aliases = {
            name: name if name in USER_ITEM_KEY else f"_carried_{i}"
            for i, name in enumerate(rows.columns)
        }
        pairs = lookup_join(
            input_df.toDF(*aliases.values()),
            _build_item_features(effects, self.inputs.movies),
            "item_id",
        )
        unrated_pairs = pairs.withColumns({"n_own": lit(0), "rating": lit(0.0)})
        features_df = self.inputs.describe_in_blocks(
            unrated_pairs, input_df, *aliases.values(), "base_pred"
        )
        correction = when(
            isnotnull("user_id") & isnotnull("item_id"), self.ensemble.predict()
        ).otherwise(0.0)
        scored_df = features_df.select(
            *aliases.values(), "base_pred", col("base_pred") + correction
        )
        return scored_df.toDF(*aliases, "base_pred", "pred")

    def tables(self) -> dict[str, DataFrame]:
        """Return the model's tables to save, keyed by name."""
        effects = self.inputs.effects
        movies = self.inputs.movies
        user_genre_totals = self.inputs.tastes
        trees = self.ensemble.table(movies.sparkSession)
        return {
            **effects.tables(),
            "movie_facts": movies,
            "genre_tastes": user_genre_totals,
            "trees": trees,
        }

    @classmethod
    def load(cls, saved_tables: SavedTables) -> "BoostedModel":
        """Load a model from its saved tables without reading the ratings or the catalog."""
        inputs = TreeInputs(
            EffectModel.load(saved_tables),
            saved_tables["movie_facts"],
            saved_tables["genre_tastes"],
        )
        return cls(inputs, Ensemble.load(saved_tables["trees"]))
