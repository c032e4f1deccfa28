"""Joins and aggregations that stay balanced under key skew.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which is not the case
when joining to a just-computed aggregate. Hot keys are therefore detected in one cheap pass and salted explicitly.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from starcast.functions.ratings import USER_ITEM_KEY

HOT_KEY_ROWS_SETTING = "spark.starcast.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
TINY_BYTES = 1 << 20

# Keys are counted by hash bucket, so the size of the counts is bounded regardless of key cardinality.
BUCKETS = 16_384
# A bucket is hot above this multiple of the mean load, and gets this many shards per multiple of that threshold.
HOT_LOAD_FACTOR = 8
SHARDS_PER_HOT_LOAD = 4

SHARD = "_shard"

BYTES_PER_HEAVY_TASK = 1 << 20
TILE_TASKS_PER_CORE = 4
ROWS_PER_TASK = 500_000


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a key is never treated as hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, which for a materialized table is based on its file sizes."""
    return int(str(rows._jdf.queryExecution().withCachedData().stats().sizeInBytes()))


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the auto-broadcast threshold, so Spark will broadcast it without a hint."""
    return estimated_bytes(rows) <= _broadcast_threshold(rows.sparkSession)


@dataclass(frozen=True)
class HotKeys:
    """The hot hash buckets of a set of key columns, and the shard count of each.

    Shards are allocated in proportion to load and total fewer than ``BUCKETS``. Replicating a lookup table's rows
    to every shard of their bucket therefore less than doubles that table.
    """

    key_types: Mapping[str, str]
    shards: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.shards)

    def shard_count(self) -> Column:
        """Return the number of shards for each row's key; 1 if the key is not hot."""
        if not self:
            return lit(1)
        bucket_sql = _hash_bucket_sql(self.key_types)
        hot_buckets = ", ".join(map(str, self.shards))
        map_entries = ", ".join(
            f"{bucket}, {count}" for bucket, count in self.shards.items()
        )
        return expr(
            f"if({bucket_sql} IN ({hot_buckets}), map({map_entries})[{bucket_sql}], 1)"
        )

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Salt each row with one shard of its key, derived from its ids and its partition id.

        The partition id spreads out identical rows. A random salt would too, but a retried task must route
        each row to the same shard as before.
        """
        id_hash = F.hash(
            *self.key_types, *(name for name in USER_ITEM_KEY if name in facts.columns)
        ).cast("bigint")
        return facts.withColumn(
            SHARD, pmod(id_hash + spark_partition_id(), self.shard_count()).cast("int")
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row to all shards of its key."""
        return table.withColumn(
            SHARD, explode(sequence(lit(0), self.shard_count() - 1))
        )


def _hash_bucket_sql(key_types: Mapping[str, str]) -> str:
    # Equal numbers of different types hash differently, so cast both sides of a join to the same type.
    keys = ", ".join(
        f"try_cast(`{name}` AS {data_type})" for name, data_type in key_types.items()
    )
    return f"int(pmod(xxhash64({keys}), {BUCKETS}))"


def _count_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_threshold: int
) -> HotKeys:
    key_types = {name: rows.schema[name].dataType.simpleString() for name in keys}
    if estimated_bytes(rows) <= min(
        TINY_BYTES, _broadcast_threshold(rows.sparkSession)
    ):
        return HotKeys(key_types, {})
    base_threshold = max(hot_key_threshold(rows.sparkSession), min_threshold)
    loads = (
        rows.groupBy(expr(_hash_bucket_sql(key_types)))
        .count()
        .filter(col("count") > base_threshold)
        .collect()
    )
    threshold = max(
        base_threshold, HOT_LOAD_FACTOR * sum(load for _, load in loads) / BUCKETS
    )
    hottest_first = sorted(
        ((load, bucket) for bucket, load in loads if load > threshold), reverse=True
    )
    return HotKeys(
        key_types,
        {
            bucket: math.ceil(SHARDS_PER_HOT_LOAD * load / threshold)
            for load, bucket in hottest_first
        },
    )


_hot_key_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[tuple[str, ...], int], HotKeys]
] = WeakKeyDictionary()


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_threshold: int = 0
) -> HotKeys:
    """Find the keys that would overload a task. Results are cached per DataFrame and key; tiny inputs are skipped.

    ``rows`` may have only a subset of the key columns: if a composite key is hot, so is any subset of it.
    ``min_threshold`` raises the row count up to which a key is never treated as hot.
    """
    present_keys = tuple(name for name in keys if name in rows.columns)
    cache = _hot_key_cache.setdefault(rows, {})
    if (present_keys, min_threshold) not in cache:
        cache[present_keys, min_threshold] = _count_hot_keys(
            rows, present_keys, min_threshold
        )
    return cache[present_keys, min_threshold]


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_of: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be heavily skewed, to a lookup ``table`` with few rows per key.

    Spark broadcasts a small table. Otherwise this is a shuffle join with the hot keys salted. ``keys_of`` is a
    cheaper DataFrame with the same keys, such as ``facts`` before earlier lookups, used to detect hot keys.

    Spark coalesces partitions by compressed size, which can leave one task with millions of narrow rows. When a
    large aggregation follows the join, pass ``tasks`` to fix the partition count instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup keeps or filters the fact rows; it cannot be a '{how}' join"
        )
    keys = [on] if isinstance(on, str) else list(on)
    keys_of = facts if keys_of is None else keys_of
    hot_keys = (
        tasks or not (is_broadcastable(table) or is_broadcastable(keys_of))
    ) and find_hot_keys(keys_of, keys)
    if hot_keys:
        facts = hot_keys.scatter(facts)
        table = hot_keys.replicate(table)
        keys = [*keys, SHARD]
    if tasks:
        facts = facts.repartition(tasks, *keys)
        table = table.repartition(tasks, *keys)
    joined = facts.join(table, keys, how)
    return joined.drop(SHARD) if hot_keys else joined


def join_items_and_users(
    facts: DataFrame, items: DataFrame, users: DataFrame, how: str = "left"
) -> DataFrame:
    """Look up each row's item in ``items`` and its user in ``users``."""
    return lookup_join(
        lookup_join(facts, items, "item_id", how), users, "user_id", how, keys_of=facts
    )


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Perform a many-to-many inner join in which both sides may be skewed.

    Each side's hot keys are salted by its id column, ``left_id`` or ``right_id``, which distinguishes rows that share
    a key. The other side is replicated, so every pair of shards is joined.
    """
    sides, shard_cols = [left, right], []
    for side, (df, id_col) in enumerate([(left, left_id), (right, right_id)]):
        if hot_keys := find_hot_keys(df, keys):
            shard_col = f"{SHARD}_{side}"
            n_shards = hot_keys.shard_count()
            sides[side] = sides[side].withColumn(
                shard_col, pmod(F.hash(id_col), n_shards)
            )
            sides[1 - side] = sides[1 - side].withColumn(
                shard_col, explode(sequence(lit(0), n_shards - 1))
            )
            shard_cols.append(shard_col)
    # The output can be far larger than the inputs, so force a sort-merge join even if one side could be broadcast.
    return (
        sides[0]
        .join(sides[1].hint("merge") if shard_cols else sides[1], [*keys, *shard_cols])
        .drop(*shard_cols)
    )


def sum_vectors(
    rows: DataFrame,
    keys: Sequence[str],
    vectors: Mapping[str, Sequence[str]],
    keys_of: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate by key, returning the row count ``n`` and an array of sums for each named list of SQL expressions.

    When the sums are much wider than the input rows, partial aggregation of rarely repeated keys would inflate the
    shuffle. In that case the narrow rows are shuffled instead, and hot keys are salted and aggregated in two stages.
    Setting ``tasks`` stops Spark from coalescing partitions to the point where their sums no longer fit in memory.
    """

    def repartition_by(df: DataFrame, *cols: str) -> DataFrame:
        return df.repartition(tasks, *cols) if tasks else df.repartition(*cols)

    def aggregate(
        df: DataFrame,
        group_cols: Sequence[str],
        count_sql: str,
        terms: Mapping[str, Sequence[str]],
    ) -> DataFrame:
        arrays = [
            f"array({', '.join(f'sum({term})' for term in terms[name])}) AS {name}"
            for name in terms
        ]
        return df.groupBy(*group_cols).agg(
            expr(f"{count_sql} AS n"), *map(expr, arrays)
        )

    if sum(map(len, vectors.values())) <= len(rows.columns):
        return aggregate(rows, keys, "count(1)", vectors)
    hot_keys = find_hot_keys(rows if keys_of is None else keys_of, keys)
    if not hot_keys:
        return aggregate(repartition_by(rows, *keys), keys, "count(1)", vectors)
    partial_sums = aggregate(
        repartition_by(hot_keys.scatter(rows), *keys, SHARD),
        [*keys, SHARD],
        "count(1)",
        vectors,
    )
    elements = {
        name: [f"{name}[{k}]" for k in range(len(terms))]
        for name, terms in vectors.items()
    }
    return aggregate(partial_sums, keys, "sum(n)", elements)


def default_task_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def task_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the task count needed to sort or aggregate ``rows`` rows in memory, with a minimum of one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def repartition_salted(
    rows: DataFrame, key: str, tasks: int, keys_of: DataFrame | None = None
) -> DataFrame:
    """Repartition narrow rows into ``tasks`` partitions before an aggregation by ``key``, salting hot keys."""
    hot_keys = find_hot_keys(rows if keys_of is None else keys_of, [key])
    return (
        hot_keys.scatter(rows).repartition(tasks, key, SHARD).drop(SHARD)
        if hot_keys
        else rows.repartition(tasks, key)
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows into at least one partition per core, before work that is expensive for its input size."""
    spark = rows.sparkSession
    n_partitions = max(
        estimated_bytes(rows) // BYTES_PER_HEAVY_TASK,
        spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(min(n_partitions, default_task_count(spark)), *keys)


def repartition_tiles(rows: DataFrame, keys: Sequence[str], n_tiles: int) -> DataFrame:
    """Hash-partition a known number of expensive groups over several tasks per core to even out hash imbalance."""
    return rows.repartition(
        min(
            max(n_tiles, 1), TILE_TASKS_PER_CORE * default_task_count(rows.sparkSession)
        ),
        *keys,
    )
