"""Rating quartile bins used as strata for stratified holdout sampling."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit

from starcast.operators.ordering import add_global_row_number
from starcast.operators.skew import hot_key_threshold

QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)


@dataclass(frozen=True)
class Strata:
    """Right-closed bins between the distinct quartiles, numbered from 1, with the row count of each bin."""

    breaks: Sequence[float]
    sizes: Mapping[int, int]

    def choose(self, values: Mapping[int, object]) -> str:
        """Build SQL that maps a row's stratum to its entry in ``values``. The lowest bin includes the minimum."""
        *lower, highest = sorted(values)
        cases = " ".join(
            f"WHEN rating <= {self.breaks[stratum]!r}D THEN {values[stratum]}"
            for stratum in lower
        )
        return (
            f"(CASE {cases} ELSE {values[highest]} END)"
            if lower
            else f"({values[highest]})"
        )

    def number(self) -> Column:
        """Return each row's stratum number."""
        return expr(
            self.choose(
                {stratum: stratum for stratum in range(1, max(len(self.breaks), 2))}
            )
        )

    def bounds(self) -> tuple[Column, Column]:
        """Return the lower and upper bounds of each row's stratum."""
        edges = lit([*self.breaks, *self.breaks[-1:]]).cast("array<double>")
        return get(edges, self.number() - 1), get(edges, self.number())


def find_strata(ratings: DataFrame) -> Strata:
    """Bin ratings at their exact, linearly interpolated quartiles.

    A star scale has low cardinality, so the quartiles can be computed from value counts. High-cardinality
    ratings fall back to a distributed sort.
    """
    max_distinct = hot_key_threshold(ratings.sparkSession)
    counts = ratings.groupBy("rating").count().orderBy("rating").take(max_distinct + 1)
    return (
        _strata_from_counts(counts)
        if len(counts) <= max_distinct
        else _strata_from_sort(ratings)
    )


def _quantile_positions(n: int) -> set[int]:
    """Return the zero-based positions of the sorted values needed to interpolate the quantiles."""
    return {
        round_fn(q * (n - 1)) for q in QUANTILES for round_fn in (math.floor, math.ceil)
    }


def _breaks(n: int, value_by_position: Mapping[int, float]) -> list[float]:
    def interpolate(position: float) -> float:
        lower = value_by_position[math.floor(position)]
        upper = value_by_position[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return sorted({interpolate(q * (n - 1)) for q in QUANTILES})


def _strata_from_counts(counts: Sequence[tuple[float, int]]) -> Strata:
    if not counts:
        return Strata([], {})
    cum_counts = list(accumulate(count for _, count in counts))
    breaks = _breaks(
        cum_counts[-1],
        {
            pos: counts[bisect_right(cum_counts, pos)][0]
            for pos in _quantile_positions(cum_counts[-1])
        },
    )
    sizes = Counter()
    for value, count in counts:
        sizes[max(1, bisect_left(breaks, value))] += count
    return Strata(breaks, dict(sizes))


def _strata_from_sort(ratings: DataFrame) -> Strata:
    sorted_df = add_global_row_number(
        ratings.select("rating"), ["rating"], "number"
    ).selectExpr("number - 1 AS place", "rating")
    n = sorted_df.count()
    breaks = _breaks(
        n, dict(sorted_df.filter(col("place").isin(_quantile_positions(n))).collect())
    )
    return Strata(
        breaks,
        dict(
            ratings.groupBy(Strata(breaks, {}).number().alias("stratum"))
            .count()
            .collect()
        ),
    )
