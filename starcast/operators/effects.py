"""The additive model ``rating = mu + b_i + b_u``.

    mu  = mean rating
    b_i = sum(rating - mu) / (n_i + lam)          over the item's n_i ratings
    b_u = sum(rating - mu - b_i) / (n_u + lam)    over the user's n_u ratings

Item effects are fitted first, then user effects, in one pass each. The penalty ``lam`` shrinks effects with few
ratings towards zero; at 0 they are unregularized means. Predictions are not clipped to the rating scale.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when, zeroifnull

from starcast.functions.ratings import USER_ITEM_KEY, shrunk_mean
from starcast.operators.skew import lookup_join, join_items_and_users
from starcast.sources.scratch import materialize, materialize_with_metrics
from starcast.sources.store import SavedTables
from starcast.sources.tables import small_table

DEFAULT_PENALTY = 3.0


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")


@dataclass(frozen=True)
class ItemTotals:
    """Sufficient statistics for item effects at any penalty: ``item_id, n_i, total`` and the global count and mean."""

    table: DataFrame
    n: int
    mu: float | None

    @classmethod
    def store(cls, sums: DataFrame) -> "ItemTotals":
        """Materialize per-item counts and sums, computing the global count and mean in the same pass."""
        table, metrics = materialize_with_metrics(
            sums, n=F.sum("n_i"), total=F.sum("total")
        )
        n = metrics["n"] or 0
        return cls(table, n, metrics["total"] / n if n else None)

    @classmethod
    def load(cls, saved: SavedTables) -> "ItemTotals":
        """Load the item totals of a saved :class:`EffectModel`."""
        mean_row = saved["mean"].first()
        return cls(
            saved["item_effects"].select("item_id", "n_i", "total"),
            mean_row.n,
            mean_row.mu,
        )

    def mean(self) -> Column:
        """Return ``mu`` as a column, null if there are no ratings."""
        return _double_literal(self.mu)

    def surplus(self) -> Column:
        """Return an item's ``sum(rating - mu)``. Star ratings sum exactly, so the mean is subtracted after summing."""
        return col("total") - col("n_i") * self.mean()

    def effect(self, lam: float) -> Column:
        """Return an item's ``b_i`` for the penalty ``lam``."""
        return self.surplus() / (col("n_i") + float(lam))

    def effects(self, lam: float = DEFAULT_PENALTY) -> DataFrame:
        """Return the totals table with ``b_i`` added."""
        return self.table.withColumn("b_i", self.effect(lam))

    def pooled(self, aliases: DataFrame, lam: float = DEFAULT_PENALTY) -> DataFrame:
        """Return each item's ``n_i, b_i`` along with ``n_ids, pooled_n, pooled_b_i`` aggregated by canonical id.

        ``aliases`` has ``item_id, canonical_id``. Rated items with no alias map to themselves; unrated items have effect 0.
        """
        items = aliases.join(self.table, "item_id", "full").fillna(0, ["n_i", "total"])
        items = materialize(
            items.withColumn("canonical_id", coalesce("canonical_id", "item_id"))
        )
        effect = when(col("n_i") > 0, self.effect(lam)).otherwise(0.0)
        agg_exprs = (
            count("*").alias("n_ids"),
            F.sum("n_i").alias("n_i"),
            F.sum("total").alias("total"),
        )
        groups = items.groupBy("canonical_id").agg(*agg_exprs)
        groups = groups.select(
            "canonical_id",
            "n_ids",
            col("n_i").alias("pooled_n"),
            effect.alias("pooled_b_i"),
        )
        joined = lookup_join(items, groups, "canonical_id").withColumn("b_i", effect)
        return joined.select("item_id", "n_i", "b_i", *groups.columns)


def aggregate_item_totals(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_i`` and ``total`` per item. Partial aggregation keeps a hot item from overloading a task."""
    return ratings.groupBy(*by, "item_id").agg(
        count("*").alias("n_i"), F.sum("rating").alias("total")
    )


def add_item_sums(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the :func:`aggregate_item_totals` results of several sets of ratings into one row per item."""
    return sums.groupBy(*by, "item_id").agg(
        F.sum("n_i").alias("n_i"), F.sum("total").alias("total")
    )


def item_totals(ratings: DataFrame) -> ItemTotals:
    """Aggregate valid ratings by item in one pass."""
    return ItemTotals.store(aggregate_item_totals(ratings))


@dataclass(frozen=True)
class EffectModel:
    """A fitted model: ``items`` has ``item_id, n_i, total, b_i`` and ``users`` has ``user_id, n_u, b_u``."""

    mu: float | None
    n: int
    lam: float
    items: DataFrame
    users: DataFrame

    def mean(self) -> Column:
        """Return ``mu`` as a column, null if the training set was empty."""
        return _double_literal(self.mu)

    def stored(self) -> "EffectModel":
        """Return a copy of the model with its user effects materialized for repeated scoring."""
        return replace(self, users=materialize(self.users))

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the model's item and user columns and two predictions to every row.

        ``pred`` is null unless both effects were fitted. ``fallback_pred`` treats a missing effect as 0.
        """
        return join_items_and_users(pairs, self.items, self.users).withColumns(
            {
                "pred": self.mean() + col("b_i") + col("b_u"),
                "fallback_pred": self.mean() + zeroifnull("b_i") + zeroifnull("b_u"),
            }
        )

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Add ``residual``, the rating minus its prediction."""
        return self.score(ratings).select(
            *ratings.columns, (col("rating") - col("pred")).alias("residual")
        )

    def pair_residuals(self, ratings: DataFrame) -> DataFrame:
        """Return ``user_id, item_id, residual`` with the mean residual of each rated pair."""
        return (
            self.residuals(ratings)
            .groupBy(*USER_ITEM_KEY)
            .agg(avg("residual").alias("residual"))
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables to save, keyed by name."""
        spark = self.items.sparkSession
        return {
            "mean": small_table(spark, [(self.mu, self.n)], "mu double, n bigint"),
            "penalty": small_table(spark, [(self.lam,)], "lam double"),
            "item_effects": self.items,
            "user_effects": self.users,
        }

    @classmethod
    def load(cls, saved: SavedTables) -> "EffectModel":
        """Load a model from its saved tables without reading any ratings."""
        mean_row = saved["mean"].first()
        penalty_row = saved["penalty"].first()
        return cls(
            mean_row.mu,
            mean_row.n,
            penalty_row.lam,
            saved["item_effects"],
            saved["user_effects"],
        )

    def parameters(self) -> DataFrame:
        """Return all parameters as ``kind, id, value, n``: one row for the mean (id 0), each item and each user."""
        schema = "kind string, id bigint, value double, n bigint"
        return (
            small_table(self.items.sparkSession, [("mean", 0, self.mu, self.n)], schema)
            .unionByName(
                self.items.selectExpr(
                    "'item' AS kind", "item_id AS id", "b_i AS value", "n_i AS n"
                )
            )
            .unionByName(
                self.users.selectExpr(
                    "'user' AS kind", "user_id AS id", "b_u AS value", "n_u AS n"
                )
            )
        )


def fit_effects(
    ratings: DataFrame, lam: float = DEFAULT_PENALTY, totals: ItemTotals | None = None
) -> EffectModel:
    """Fit the model on valid ratings, reusing their precomputed item ``totals`` if provided.

    The user effects are lazy. Save the model or call :meth:`EffectModel.stored` before scoring with it.
    """
    if lam < 0:
        raise ValueError(f"the penalty must not be negative, got {lam}")
    totals = totals or item_totals(ratings)
    items = totals.effects(lam)
    residual = col("rating") - totals.mean() - col("b_i")
    users = (
        lookup_join(ratings, items.select("item_id", "b_i"), "item_id")
        .groupBy("user_id")
        .agg(count("*").alias("n_u"), shrunk_mean(residual, lam).alias("b_u"))
    )
    return EffectModel(totals.mu, totals.n, float(lam), items, users)
