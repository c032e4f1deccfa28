"""Expressions for bucketing values by a bounded list of boundaries embedded in the query plan."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_remove, get, lit, split, when


def double_array_literal(values: Sequence[float]) -> Column:
    """Build a constant ``array<double>``. Encoding it as one string keeps it a single plan node at any length."""
    return array_remove(split(lit(" ".join(map(str, values))), " "), "").cast(
        "array<double>"
    )


def bisect_right(boundaries: Sequence[float], value: Column) -> Column:
    """Count the ascending ``boundaries`` that are at most ``value``, using binary search. Returns 0 for null."""
    boundary_array = double_array_literal(boundaries)
    strides = lit(
        [1 << bit for bit in reversed(range(max(len(boundaries), 1).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
