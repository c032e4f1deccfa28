"""Deterministic stratified holdouts with exact quotas.

Each rating gets a stable id, and a seeded hash of that id defines the sampling order. Each stratum holds out its
first rows in that order. Only the cutoff row has to be found, so the ratings are never fully sorted: once each
stratum's cutoff is known, membership is a simple filter. Results do not depend on row order or partitioning.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat_ws,
    conv,
    expr,
    lit,
    md5,
    substring,
    when,
)

from starcast.functions.ratings import USER_ITEM_KEY, RATING_COLUMNS, hashed_uniform
from starcast.operators.ordering import add_group_row_number
from starcast.operators.skew import is_broadcastable, join_items_and_users
from starcast.operators.strata import Strata, find_strata
from starcast.sources.scratch import materialize, write_scratch

# The k-th rating of a user-item pair has the id ``user:item:k``.
RATING_ID = "concat_ws(':', user_id, item_id, occurrence)"

# A sample key (``ticket`` column) is the leading hex digits of a row's hash as an integer, stored to avoid rehashing.
TICKET_DIGITS = 15

# The initial cutoff search covers this many standard deviations around the value expected for uniform hashes.
SEARCH_DEVIATIONS = 6.0


@dataclass(frozen=True)
class SampleSpec:
    """Parameters for a seeded sample of ``fraction`` of each stratum."""

    fraction: float
    seed: int

    def __post_init__(self):
        if not 0 < self.fraction <= 1:
            raise ValueError(
                f"the fraction to hold out must be above 0 and at most 1, not {self.fraction}"
            )

    @property
    def ticket(self) -> str:
        """Name of the column in which :func:`materialize_with_sample_keys` stores this sample's keys."""
        return f"ticket_{self.seed}"

    @property
    def digest(self) -> str:
        """SQL expression for a row's seeded hash."""
        return f"md5('{self.seed}:' || {RATING_ID})"

    def quota(self, size: int) -> int:
        """Return how many of ``size`` rows to hold out. Uses exact arithmetic: with floats, 7% of 100 would give 8."""
        return math.ceil(Fraction(str(self.fraction)) * size)


VALIDATION_DRAW = SampleSpec(fraction=0.1, seed=1)
TEST_DRAW = SampleSpec(fraction=0.2, seed=2)


def with_occurrence(ratings: DataFrame, size: int | None = None) -> DataFrame:
    """Select the rating columns of valid ratings and add ``occurrence``, the row number within each user-item pair.

    Rows are ordered by timestamp, nulls first, then by rating. If the row count is passed as ``size``, the ratings
    are shuffled in compressed blocks.
    """
    return add_group_row_number(
        ratings.select(*RATING_COLUMNS),
        USER_ITEM_KEY,
        ["rated_at", "rating"],
        "occurrence",
        size,
    )


def _with_sample_keys(ratings: DataFrame, specs: Iterable[SampleSpec]) -> DataFrame:
    sample_keys = {
        spec.ticket: expr(f"bigint(conv(left({spec.digest}, {TICKET_DIGITS}), 16, 10))")
        for spec in specs
    }
    return with_occurrence(ratings).withColumns(sample_keys)


def materialize_with_sample_keys(
    ratings: DataFrame, specs: Iterable[SampleSpec]
) -> DataFrame:
    """Materialize valid ratings with their ``occurrence`` within the user-item pair and a sample key for each spec."""
    return materialize(_with_sample_keys(ratings, specs))


def with_rating_id(rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Project rows with ``occurrence`` to the output schema: ``rating_id``, the rating columns and any extras."""
    return rows.select(expr(f"{RATING_ID} AS rating_id"), *RATING_COLUMNS, *extra_cols)


def _find_cutoffs(
    rows: DataFrame, strata: Strata, spec: SampleSpec, deviations: float
) -> list[Row]:
    """Find the sample key (``ticket``) at which each ``stratum`` reaches its quota, if it is in the search range.

    Rows below the range are only counted, as one group with a null key. Only keys within the range are sorted, and
    their number grows with the square root of the stratum size. ``surplus`` is the number of rows tied at the cutoff
    that exceed the quota.
    """
    sizes = strata.sizes.items()
    key_space = 16**TICKET_DIGITS
    margin = strata.choose(
        {
            stratum: int(key_space * min(deviations / (2 * math.sqrt(n)), 1))
            for stratum, n in sizes
        }
    )
    quota = f"map({', '.join(f'{stratum}, {spec.quota(n)}' for stratum, n in sizes)})[stratum]"
    offset = f"{spec.ticket} - {int(key_space * spec.fraction)}"
    return (
        rows.filter(f"{offset} <= {margin}")
        .groupBy(
            strata.number().alias("stratum"),
            expr(f"if({offset} >= -{margin}, {spec.ticket}, NULL) AS ticket"),
        )
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER (PARTITION BY stratum ORDER BY ticket NULLS FIRST) - {quota} AS surplus",
        )
        .filter("ticket IS NOT NULL AND surplus >= 0 AND surplus < count")
        .collect()
    )


def held_out(
    rows: DataFrame,
    strata: Strata,
    spec: SampleSpec,
    deviations: float = SEARCH_DEVIATIONS,
) -> Column:
    """Build a predicate matching exactly the rows from :func:`materialize_with_sample_keys` that ``spec`` holds out."""
    if not strata.sizes:
        return lit(False)
    while len(cutoffs := _find_cutoffs(rows, strata, spec, deviations)) < len(
        strata.sizes
    ):
        if deviations > 2 * math.sqrt(max(strata.sizes.values())):
            raise ValueError(
                "the strata were not found on these rows: a quota cannot be filled"
            )
        deviations *= 4
    is_holdout = expr(
        f"{spec.ticket} <= {strata.choose({cutoff.stratum: cutoff.ticket for cutoff in cutoffs})}"
    )
    for cutoff in cutoffs:
        if cutoff.surplus:
            # Sample keys collide at the cutoff: break the tie by full hash, then by rating id.
            tied = rows.filter(
                (strata.number() == cutoff.stratum)
                & (col(spec.ticket) == cutoff.ticket)
            )
            sorted_ties = sorted(tied.selectExpr(spec.digest, RATING_ID).collect())
            is_holdout &= ~expr(RATING_ID).isin(
                [rating_id for _, rating_id in sorted_ties[-cutoff.surplus :]]
            )
    return is_holdout


def mark_holdout(rows: DataFrame, spec: SampleSpec) -> DataFrame:
    """Add a ``held`` flag to rows from :func:`materialize_with_sample_keys`, stratifying by their own quartiles."""
    return rows.withColumn("held", held_out(rows, find_strata(rows), spec))


def flag_cold_holdout(df: DataFrame) -> DataFrame:
    """Return the ``held`` rows with a ``cold`` flag, true if the user or item has no rows outside the holdout.

    The flag is computed once, not iteratively. Rows outside the holdout, the majority, are excluded from the join.
    """

    def find_cold_ids(entity: str) -> DataFrame:
        ids = (
            df.groupBy(f"{entity}_id")
            .agg(bool_and("held").alias(f"cold_{entity}"))
            .filter(f"cold_{entity}")
        )
        # The planner greatly overestimates this result; materializing lets its actual size decide the join strategy.
        return ids if is_broadcastable(ids) else materialize(ids)

    holdout = join_items_and_users(
        df.filter("held"), find_cold_ids("item"), find_cold_ids("user")
    )
    return holdout.selectExpr(
        *df.columns, "cold_item IS NOT NULL OR cold_user IS NOT NULL AS cold"
    )


def label_splits(df: DataFrame, kept: str, known: str, cold: str) -> DataFrame:
    """Add a ``cold`` flag and a ``split`` label: ``kept`` outside the holdout, and ``known`` or ``cold`` within it."""
    holdout = flag_cold_holdout(df).withColumn(
        "split", when(col("cold"), cold).otherwise(known)
    )
    return (
        df.filter("NOT held")
        .withColumns({"cold": lit(False), "split": lit(kept)})
        .unionByName(holdout)
    )


@dataclass(frozen=True)
class Splits:
    """A validation set and a development set, in which ``held`` flags the rows sampled for testing."""

    dev: DataFrame
    validation: DataFrame

    @classmethod
    def of(cls, labelled: DataFrame) -> "Splits":
        """Rebuild the splits from the output of :meth:`labelled`."""
        dev = labelled.filter("split != 'validation'").withColumn(
            "held", col("split") != "train"
        )
        return cls(
            dev.drop("split"), labelled.filter("split = 'validation'").drop("split")
        )

    def train(self) -> DataFrame:
        """Return the development rows that are not held out."""
        return self.dev.filter("NOT held").drop("held")

    def drawn(self) -> DataFrame:
        """Return the test and dropped rows. Callers that already skip unscorable rows can use this to avoid a join."""
        return self.dev.filter("held").drop("held")

    def test(self) -> DataFrame:
        """Return the holdout rows whose user and item both occur in the training set."""
        return flag_cold_holdout(self.dev).filter("NOT cold").drop("held", "cold")

    def labelled(self) -> DataFrame:
        """Return every rating once, with ``split`` set to train, test, dropped or validation."""
        dev = label_splits(self.dev, kept="train", known="test", cold="dropped").drop(
            "held", "cold"
        )
        return dev.unionByName(self.validation.withColumn("split", lit("validation")))


def split_ratings(
    ratings: DataFrame,
    validation: SampleSpec = VALIDATION_DRAW,
    test: SampleSpec = TEST_DRAW,
) -> Splits:
    """Sample a validation set, move its cold-start rows back to development, then sample test rows from development."""
    spark = ratings.sparkSession
    keyed = _with_sample_keys(ratings, [validation, test])
    all_rows_path = write_scratch(keyed)
    rows = spark.read.schema(keyed.schema).parquet(all_rows_path)
    is_holdout = held_out(rows, find_strata(rows), validation)
    holdout = flag_cold_holdout(rows.withColumn("held", is_holdout)).drop("held")
    holdout_path = write_scratch(holdout)

    # Reading both directories as one table gives the development set in a single scan, without copying it.
    reader = spark.read.schema(holdout.schema)
    dev = mark_holdout(
        reader.parquet(all_rows_path, holdout_path).filter(
            coalesce("cold", ~is_holdout)
        ),
        test,
    )
    return Splits(
        with_rating_id(dev, "held"),
        with_rating_id(reader.parquet(holdout_path).filter("NOT cold")),
    )


def pair_fold(folds: int) -> Column:
    """Return a zero-based cross-validation fold shared by all ratings of a user-item pair."""
    return (
        conv(substring(md5(concat_ws(":", *USER_ITEM_KEY)), 1, 8), 16, 10).cast(
            "bigint"
        )
        % folds
    )


def is_stable_holdout(fraction: float) -> Column:
    """Select about ``fraction`` of user-item pairs by id hash, so assignments stay stable as the table grows."""
    return hashed_uniform(*USER_ITEM_KEY) < fraction
