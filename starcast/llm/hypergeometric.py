"""Random allocation of blocks to equal-sized shards, using a binary tree of multivariate hypergeometric draws.

Each block has a category (``colour``). The result has the same distribution as shuffling all blocks and splitting
them into shards, but only counts are processed. Each draw is derived from a hash of the seed and its position in
the tree, so task retries are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starcast.operators.skew import default_task_count

# Outcomes more than TAIL_DEVIATIONS standard deviations plus TAIL_STEPS from the mean have probability below 1e-17.
TAIL_DEVIATIONS, TAIL_STEPS = 9, 30

LEVELS_PER_SHUFFLE = 6


def _hash_to_uniform(*key: Column) -> Column:
    return shiftrightunsigned(xxhash64(*key), 11) / float(1 << 53)


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement from ``total`` blocks.

    All three counts must be longs. Uses single-pass weighted reservoir sampling over the outcomes, computing each
    weight from the previous one.
    """
    rate = successes / greatest(total, lit(1))
    margin = (
        TAIL_DEVIATIONS * sqrt(least(draws, total - draws) * rate * (1 - rate))
        + TAIL_STEPS
    )
    lower = greatest(lit(0), draws - (total - successes), floor(draws * rate - margin))
    upper = least(draws, successes, ceil(draws * rate + margin))

    def make_state(weight: Column, cumulative_weight: Column, choice: Column) -> Column:
        return struct(
            weight.alias("weight"),
            cumulative_weight.alias("before"),
            choice.alias("choice"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        cumulative_weight = acc.before + acc.weight
        ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (total - successes - draws + count + 1)
        )
        choice = when(
            _hash_to_uniform(key, count) * cumulative_weight < acc.weight, count
        ).otherwise(acc.choice)
        return make_state(acc.weight * ratio, cumulative_weight, choice)

    return aggregate(
        sequence(lower, upper), make_state(lit(1.0), lit(0.0), lower), update_state
    ).choice


def sample_multivariate_hypergeometric(
    counts: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample the count of each category in ``draws`` draws from ``total`` blocks, one category at a time."""

    def make_state(
        remaining_blocks: Column, remaining_draws: Column, samples: Column
    ) -> Column:
        return struct(
            remaining_blocks.alias("left"),
            remaining_draws.alias("wanted"),
            samples.alias("taken"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        def update_state(sample: Column) -> Column:
            return make_state(
                acc.left - count, acc.wanted - sample, array_append(acc.taken, sample)
            )

        sample = sample_hypergeometric(
            acc.left, count, acc.wanted, xxhash64(key, size(acc.taken))
        )
        return transform(array(sample), update_state)[0]

    return aggregate(
        counts, make_state(total, draws, array().cast("array<bigint>")), sample_category
    ).taken


def allocate_shard_quotas(
    quotas: DataFrame, total: int, n_shards: int, seed: int
) -> DataFrame:
    """Return ``shard, colour, first, n``: the range of block indices assigned to each shard for each category.

    ``quotas`` has a bounded number of ``colour, n`` rows whose counts sum to ``total``. A category's ranges are
    disjoint and cover its quota exactly, and shard sizes differ by at most one block.
    """
    low = col("low")
    high = col("high")
    node_ranges = col("held")
    middle = shiftright(low + high + 1, 1)

    def count_blocks(start: Column, end: Column) -> Column:
        end_offset, start_offset = (
            call_function("div", shard * total, lit(n_shards)) for shard in (end, start)
        )
        return end_offset - start_offset

    def make_node(start: Column, end: Column, ranges: Column) -> Column:
        return struct(
            start.alias("low"),
            end.alias("high"),
            F.filter(ranges, lambda span: span.n > 0).alias("held"),
        )

    def remaining_range(span: Column, n_left: Column) -> Column:
        return span.withField("first", span["first"] + n_left).withField(
            "n", span.n - n_left
        )

    key = xxhash64(lit(seed), low, high)
    to_left = sample_multivariate_hypergeometric(
        node_ranges.n, count_blocks(low, high), count_blocks(low, middle), key
    )
    left = make_node(
        low,
        middle,
        zip_with(
            node_ranges, "to_left", lambda span, n_left: span.withField("n", n_left)
        ),
    )
    right = make_node(middle, high, zip_with(node_ranges, "to_left", remaining_range))
    children = F.filter(array(left, right), lambda child: child.low < child.high)

    root_ranges = sort_array(collect_list(struct("colour", expr("0L AS first"), "n")))
    nodes_df = quotas.agg(
        expr("0L AS low"), expr(f"{n_shards}L AS high"), root_ranges.alias("held")
    )
    for level in range((n_shards - 1).bit_length()):
        if level and level % LEVELS_PER_SHUFFLE == 0:
            nodes_df = nodes_df.repartition(
                min(1 << level, default_task_count(quotas.sparkSession)), "low"
            )
        nodes_df = nodes_df.withColumn("to_left", to_left).select(inline(children))
    return nodes_df.select(low.cast("int").alias("shard"), inline("held"))
