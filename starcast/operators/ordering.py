"""Skew-safe row numbers, prefix sums and top-k selection. No single task processes an unbounded group."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from starcast.operators.narrow_blocks import (
    map_narrow_blocks,
    narrow_block_count,
    is_run_start,
    sort_block,
)
from starcast.operators.skew import find_hot_keys, hot_key_threshold, lookup_join
from starcast.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def add_global_row_number(
    df: DataFrame, order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number over a global sort of the table.

    The sort is range-partitioned. A row's number is its position within its partition plus the sizes of all earlier
    partitions. The input partition id breaks ties, so that long runs of equal rows are also spread across partitions.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_cols))
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        partition_id: start - min_id
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return indexed_df.select(
        *df.columns, expr(f"_place + array({offsets_sql})[_range]").alias(output_col)
    )


def _add_row_number_for_normal_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    row_count: int | None,
) -> DataFrame:
    windowed_df = df.withColumn(
        output_col,
        row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint"),
    )
    if row_count is None:
        return windowed_df

    def add_block_row_number(rows: pa.Table) -> pa.Table:
        rows = sort_block(rows, [*keys, *order])
        is_start = is_run_start(rows, keys)
        return rows.append_column(
            output_col,
            pa.array(
                np.arange(len(rows))
                - np.flatnonzero(is_start)[is_start.cumsum() - 1]
                + 1
            ),
        )

    num_blocks = narrow_block_count(df.sparkSession, row_count)
    blocked_df = df.withColumn("block", pmod(F.hash(*keys), lit(num_blocks)))
    return map_narrow_blocks(
        add_block_row_number, windowed_df.schema, num_blocks, rows=blocked_df
    )


def add_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group of rows with the same non-null keys.

    Normal keys use a window function, while hot keys use a distributed sort. For narrow numeric rows, pass
    ``row_count`` to shuffle them in compressed blocks; ``order`` must then be the names of columns without NaN.
    """
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return _add_row_number_for_normal_keys(df, keys, order, output_col, row_count)
    is_hot = hot_keys.shard_count() > 1
    hot_df = add_global_row_number(df.filter(is_hot), [*keys, *order], output_col)
    group_starts_df = materialize(
        hot_df.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    )
    renumbered_df = (
        lookup_join(hot_df, group_starts_df, keys)
        .withColumn(output_col, col(output_col) - col("_first") + 1)
        .drop("_first")
    )
    return _add_row_number_for_normal_keys(
        df.filter(~is_hot), keys, order, output_col, row_count
    ).unionByName(renumbered_df)


def add_prefix_sums(
    df: DataFrame,
    order: SortOrder,
    terms: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each of ``terms`` with its sum over the preceding rows that have the same non-null keys.

    ``order`` must have no ties. Rows are range-partitioned, and a row's sum is the prefix sum within its partition
    plus the totals of earlier partitions, so no window holds more than one partition or one row per partition.
    """

    def sum_preceding(
        term: Column | str, partition_cols: Sequence[str], order_cols: SortOrder
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum(term).over(window))

    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )
    range_keys = [*keys, "_range"]
    totals_df = partitioned_df.groupBy(*range_keys).agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    offsets_df = totals_df.select(
        *range_keys,
        *(sum_preceding(name, keys, ["_range"]).alias(f"_{name}") for name in terms),
    )
    prefix_sums = [
        (col(f"_{name}") + sum_preceding(term, range_keys, order)).alias(name)
        for name, term in terms.items()
    ]
    return partitioned_df.join(offsets_df, range_keys).select(*df.columns, *prefix_sums)


def top(df: DataFrame, order: SortOrder, k: int, output_col: str = "rank") -> DataFrame:
    """Return the top ``k`` rows of the table, ranked from 1. They are merged in a single task only if ``k`` is small."""
    if k > hot_key_threshold(df.sparkSession):
        return (
            add_global_row_number(df, order, output_col)
            .filter(col(output_col) <= k)
            .withColumn(output_col, col(output_col).cast("int"))
        )
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(output_col, row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies the row number limit before the shuffle, so at most ``k`` rows per group and input partition
    are shuffled, regardless of group size.
    """
    return df.withColumn(
        output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).filter(col(output_col) <= k)
