"""Fit the additive model over a penalty grid and multiple training sets in one pass over the ratings.

An item's effect at any penalty can be derived from its rating count and sum. A user's effect depends on the item
effects at the same penalty, so each user stores one residual sum per penalty. Ratings are joined to items once,
regardless of the grid size.

A trial is one training set, such as a fold, seed or year. Each is defined by a row predicate so that all trials
share the scans and the join. Trials are numbered from 0 in predicate order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    row_number,
    var_pop,
    when,
    zeroifnull,
)

from starcast.functions.ratings import round_score
from starcast.operators.effects import ItemTotals
from starcast.operators.skew import lookup_join, sum_vectors, task_count_for_rows
from starcast.sources.scratch import materialize_with_metrics
from starcast.sources.tables import small_table

Trials = Sequence[Column] | None


def penalty_grid(
    start: float = 0.0, stop: float = 10.0, step: float = 0.25
) -> tuple[float, ...]:
    """Return evenly spaced penalties from ``start`` to ``stop``, inclusive."""
    if start < 0 or step <= 0 or stop < start:
        raise ValueError("a penalty grid needs 0 <= start <= stop and a positive step")
    return tuple(
        float(start + k * step) for k in range(int((stop - start) / step + 1e-9) + 1)
    )


PENALTIES = penalty_grid()


def _double_array_sql(values: Sequence[float]) -> str:
    return "array({})".format(", ".join(f"double('{value!r}')" for value in values))


def _sum_by_grid_point(
    terms: DataFrame, grid_points: Sequence[tuple], schema: str
) -> DataFrame:
    """Sum the non-key columns of ``terms`` for each point of a small grid. Points with no terms get nulls."""
    grid = small_table(terms.sparkSession, grid_points, schema)
    sums = [
        expr(f"sum({name}) AS {name}")
        for name in terms.columns
        if name not in grid.columns
    ]
    return (
        terms.unionByName(grid, allowMissingColumns=True)
        .groupBy(*grid.columns)
        .agg(*sums)
    )


@dataclass(frozen=True)
class TrialTotals:
    """Per-trial rating aggregates: item ``counts`` and ``totals`` in ``table``, and overall ``sizes`` and ``means``."""

    table: DataFrame
    sizes: Sequence[int]
    means: Sequence[float]

    @classmethod
    def of(cls, df: DataFrame, trials: Trials) -> "TrialTotals":
        """Aggregate each trial's ratings by item."""
        ratings = (
            [when(predicate, col("rating")) for predicate in trials]
            if trials
            else [col("rating")]
        )
        items = df.groupBy("item_id").agg(
            array(*map(count, ratings)).alias("counts"),
            array(*map(F.sum, ratings)).alias("totals"),
        )

        def sum_per_trial(name: str) -> Column:
            return expr(
                f"array({', '.join(f'sum({name}[{trial}])' for trial in range(len(ratings)))})"
            )

        table, metrics = materialize_with_metrics(
            items, counts=sum_per_trial("counts"), totals=sum_per_trial("totals")
        )
        sizes = [n or 0 for n in metrics["counts"]]
        return cls(
            table,
            sizes,
            [total / n if n else None for n, total in zip(sizes, metrics["totals"])],
        )

    def attach(self, df: DataFrame, trials: Trials) -> DataFrame:
        """Explode rows by ``trial`` and add ``mu``, plus ``n_i`` and ``s = sum(rating - mu)`` for fitted items."""
        if trials:
            # Evaluate the predicates before the join to avoid shuffling columns that only they use.
            flags = {
                f"_in_{trial}": predicate for trial, predicate in enumerate(trials)
            }
            flagged = df.withColumns(flags).filter(" OR ".join(flags))
            trial_ids = array(
                *(when(col(flag), trial) for trial, flag in enumerate(flags))
            )
            joined = lookup_join(flagged, self.table, "item_id", keys_of=df)
            joined = joined.withColumn("trial", explode(trial_ids)).filter(
                "trial IS NOT NULL"
            )
        else:
            joined = lookup_join(df, self.table, "item_id").withColumn("trial", lit(0))
        means_sql = ", ".join(
            "double(NULL)" if mean is None else f"double('{mean!r}')"
            for mean in self.means
        )
        with_stats = joined.selectExpr(
            "*", f"array({means_sql})[trial] AS mu", "nullif(counts[trial], 0) AS n_i"
        )
        return with_stats.selectExpr(
            *df.columns, "trial", "mu", "n_i", "totals[trial] - n_i * mu AS s"
        )


@dataclass(frozen=True)
class GridFit:
    """Item and user statistics fitted over a penalty grid.

    ``users`` holds the ``user_keys``, ``n_u`` and ``sums``, an array of ``sum(rating - mu - b_i)`` per penalty.
    """

    penalties: Sequence[float]
    items: TrialTotals
    users: DataFrame
    user_keys: Sequence[str]

    def attach(self, df: DataFrame, trials: Trials = None) -> DataFrame:
        """Explode rows by trial and join the item and user statistics, which are null for unseen items or users."""
        return lookup_join(
            self.items.attach(df, trials), self.users, self.user_keys, keys_of=df
        )

    def scorable(self, df: DataFrame, trials: Trials = None) -> DataFrame:
        """Like :meth:`attach`, but keep only rows whose item and user were both seen in training."""
        with_item = self.items.attach(df, trials).filter("n_i IS NOT NULL")
        return lookup_join(with_item, self.users, self.user_keys, "inner", keys_of=df)

    def item_effect(self, lam: float) -> Column:
        """Return ``b_i`` for rows from :meth:`attach`."""
        return col("s") / (col("n_i") + float(lam))

    def user_effect(self, lam: float) -> Column:
        """Return ``b_u`` for rows from :meth:`attach`. ``lam`` must be one of the fitted penalties."""
        return get("sums", self.penalties.index(lam)) / (col("n_u") + float(lam))

    def prediction(self, lam: float) -> Column:
        """Return ``mu + b_i + b_u`` for rows from :meth:`attach`, treating missing effects as 0."""
        return (
            col("mu")
            + zeroifnull(self.item_effect(lam))
            + zeroifnull(self.user_effect(lam))
        )

    def _remainders(self, test: DataFrame, trials: Trials = None) -> DataFrame:
        """Explode scorable rows by penalty, with residuals after ``mu`` (``centred``) and ``b_i`` (``remainder``)."""
        return (
            self.scorable(test, trials)
            .selectExpr(
                "trial",
                "n_i",
                "s",
                "n_u",
                "rating - mu AS centred",
                "posexplode(sums) AS (step, user_sum)",
            )
            .selectExpr("*", f"{_double_array_sql(self.penalties)}[step] AS lam")
            .selectExpr("*", "centred - s / (n_i + lam) AS remainder")
        )

    def errors(self, test: DataFrame, trials: Trials = None) -> DataFrame:
        """Return ``trial, lam, n_train, n_scored, rmse_mean, rmse_item, rmse`` for each trial's scorable test rows."""
        residuals = {
            "rmse_mean": "centred",
            "rmse_item": "remainder",
            "rmse": "(remainder - user_sum / (n_u + lam))",
        }
        sse_exprs = [
            expr(f"sum({residual} * {residual}) AS {name}_squares")
            for name, residual in residuals.items()
        ]
        terms = (
            self._remainders(test, trials)
            .groupBy("trial", "step")
            .agg(count("*").alias("m"), *sse_exprs)
        )
        grid_points = [
            (trial, step)
            for trial in range(len(self.items.sizes))
            for step in range(len(self.penalties))
        ]
        return _sum_by_grid_point(terms, grid_points, "trial int, step int").selectExpr(
            "trial",
            f"{_double_array_sql(self.penalties)}[step] AS lam",
            f"array({', '.join(f'{n}L' for n in self.items.sizes)})[trial] AS n_train",
            "zeroifnull(m) AS n_scored",
            *(f"sqrt({name}_squares / m) AS {name}" for name in residuals),
        )

    def errors_by_two_penalties(self, test: DataFrame) -> DataFrame:
        """Return ``lam_item, lam_user, rmse`` for every combination of item and user penalty.

        The squared error depends on the user penalty only through ``n_u + lam_user``. Three sums per item penalty
        and ``n_u`` value therefore determine the error surface, without scoring each row at every combination.
        """
        agg_exprs = (
            "count(1) AS m",
            "sum(remainder * remainder) AS rr",
            "sum(remainder * user_sum) AS ru",
            "sum(user_sum * user_sum) AS uu",
        )
        sse_expr = (
            "rr - 2 * ru / (n_u + lam_user) + uu / pow(n_u + lam_user, 2) AS squares"
        )
        terms = (
            self._remainders(test)
            .groupBy(col("lam").alias("lam_item"), "n_u")
            .agg(*map(expr, agg_exprs))
            .selectExpr(
                "*", f"explode({_double_array_sql(self.penalties)}) AS lam_user"
            )
            .selectExpr("lam_item", "lam_user", "m", sse_expr)
        )
        grid_points = [
            (lam_item, lam_user)
            for lam_item in self.penalties
            for lam_user in self.penalties
        ]
        surface = _sum_by_grid_point(
            terms, grid_points, "lam_item double, lam_user double"
        )
        return surface.selectExpr(
            "lam_item", "lam_user", "sqrt(greatest(squares, 0) / m) AS rmse"
        )


def fit_grid(
    df: DataFrame, penalties: Sequence[float] = PENALTIES, trials: Trials = None
) -> GridFit:
    """Fit item and user effects at every penalty, either on all rows or separately for each of ``trials``."""
    penalties = tuple(dict.fromkeys(map(float, penalties)))
    user_keys = ["trial", "user_id"] if trials else ["user_id"]
    items = TrialTotals.of(df, trials)
    train = items.attach(df, trials).selectExpr(
        *user_keys, "double(n_i) AS n_i", "s", "rating - mu AS centred"
    )
    residuals = [f"centred - s / (n_i + {lam!r}D)" for lam in penalties]
    num_tasks = task_count_for_rows(df.sparkSession, sum(items.sizes))
    users = sum_vectors(
        train, user_keys, {"sums": residuals}, df, num_tasks
    ).withColumnRenamed("n", "n_u")
    return GridFit(penalties, items, users, user_keys)


def item_model_errors(
    totals: ItemTotals, test: DataFrame, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Return ``lam, rmse`` for the ``mu + b_i`` model over test rows whose item was seen in training.

    All test rows of an item share one prediction, so their count, mean and variance are sufficient statistics.
    """
    test_stats = test.groupBy("item_id").agg(
        count("*").alias("m"),
        avg("rating").alias("mean"),
        var_pop("rating").alias("variance"),
    )
    terms = (
        test_stats.join(totals.table, "item_id")
        .withColumns({"centred": col("mean") - totals.mean(), "s": totals.surplus()})
        .selectExpr("*", f"explode({_double_array_sql(penalties)}) AS lam")
        .selectExpr(
            "lam", "m", "m * (variance + pow(centred - s / (n_i + lam), 2)) AS squares"
        )
    )
    curve = _sum_by_grid_point(terms, [(lam,) for lam in penalties], "lam double")
    return curve.selectExpr("lam", "sqrt(squares / m) AS rmse")


def mark_best(
    curves: DataFrame, by: Sequence[str] = (), settings: Sequence[str] = ("lam",)
) -> DataFrame:
    """Add ``is_best`` to flag each group's lowest-RMSE grid point, breaking ties by the smallest ``settings``."""
    window = Window.partitionBy(*by).orderBy(
        round_score("rmse").asc_nulls_last(), *settings
    )
    return curves.withColumn(
        "is_best", (row_number().over(window) == 1) & isnotnull("rmse")
    )
