"""Mix sources by target weight into shuffled shards that are each representative of the mix. Uses no Python UDFs.

1. Each source gets a target word count proportional to its weight, capped by a maximum number of epochs.
2. Each source's documents are hashed into small blocks. Blocks are sampled in permuted order, one epoch at a time,
   until the target is reached; the last block is trimmed to fit.
3. A tree of hypergeometric draws splits these exact block quotas across the shards.
4. Documents are repartitioned by shard, and each task randomizes the order within its shard.

Steps 1 to 3 use only document sizes. A large source just has more blocks, so it does not cause skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from starcast.llm.columns import nulls_last_key, pack_rows, unpack_rows
from starcast.llm.hypergeometric import allocate_shard_quotas
from starcast.operators.ordering import (
    add_global_row_number,
    add_group_row_number,
    add_prefix_sums,
)
from starcast.operators.skew import lookup_join
from starcast.sources.scratch import materialize, materialize_with_metrics

BLOCK_DOCS = 64
SHARD_WORDS = 8_000_000

# Sources below this share of the blocks are merged into one category (``colour``) to bound the width of the splitting
# tree. Merging categories does not change the distribution of a hypergeometric draw.
OWN_COLOUR_SHARE = 1 / 1024

BLOCK = ["source", "block"]


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``weights`` round-robin to the sources in sorted order, nulls last."""
    numbered = add_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = get(
        lit([float(value) for value in weights]),
        ((col("place") - 1) % len(weights)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def _with_sample_keys(docs: DataFrame, size: Column, seed: int) -> DataFrame:
    """Return packed rows with their ``source``, ``size`` and a unique pseudorandom sample key, ``lot``."""
    rows = pack_rows(
        docs,
        source=nulls_last_key("source"),
        size=size,
        lot=xxhash64(lit(seed), "doc_id"),
    )
    duplicate_keys = materialize(
        rows.groupBy("lot").count().filter("count > 1").select("lot")
    )
    if duplicate_keys.isEmpty():
        return rows
    tiebreakers = ["source", "size", xxhash64(to_json("row"))]
    collisions = add_group_row_number(
        lookup_join(rows, duplicate_keys, "lot", "left_semi"),
        ["lot"],
        tiebreakers,
        "twin",
    )
    collisions = collisions.withColumn("lot", xxhash64("lot", "twin")).drop("twin")
    return lookup_join(rows, duplicate_keys, "lot", "left_anti").unionByName(collisions)


def _with_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Return ``source, source_size, blocks, target``, allocating the budget by weighted water-filling.

    Sources are sorted by how soon they reach their cap. Assuming a prefix of them is capped gives a candidate level
    (size per unit of weight) at which the rest use up the remaining budget. The true level is the highest candidate,
    so a single sort finds it no matter how many times the excess would be redistributed.
    """
    weights = weights.groupBy(nulls_last_key("source").alias("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    aggregations = F.sum("size").alias("source_size"), ceil(
        count("*") / BLOCK_DOCS
    ).alias("blocks")
    sources = sizes.groupBy("source").agg(*aggregations).join(weights, "source", "left")
    sources = sources.withColumn(
        "weight", greatest(nanvl("weight", lit(0.0)), lit(0.0))
    )
    sources, totals = materialize_with_metrics(
        sources, size=F.sum("source_size"), weight=F.sum("weight")
    )

    cap = col("source_size") * float(max_epochs)
    order = [col("source_size") / col("weight"), "source"]
    ranked = add_prefix_sums(
        sources.filter("weight > 0"),
        order,
        {"spent": cap, "weight_before": col("weight")},
    )
    uncapped_weight = greatest(
        (totals["weight"] or 0.0) - col("weight_before"), "weight"
    )
    level = ranked.agg(
        F.max((total_share * (totals["size"] or 0) - col("spent")) / uncapped_weight)
    ).first()[0]
    return sources.withColumn(
        "target", least(cap, col("weight") * (level or 0.0))
    ).drop("weight")


def _assign_blocks(
    rows: DataFrame, sources: DataFrame, keys_of: DataFrame
) -> DataFrame:
    joined = lookup_join(
        rows, sources.select("source", "blocks"), "source", "inner", keys_of
    )
    return joined.withColumn("block", pmod("lot", "blocks")).drop("blocks")


def _select_keys_within_budget(
    members: Column, words: Column, budget: Column
) -> Column:
    """Greedily select a block's sample keys to fill ``budget``, overshooting only if skipping would be no closer."""

    def make_state(budget: Column, remaining_words: Column, keys: Column) -> Column:
        return struct(
            budget.alias("room"), remaining_words.alias("ahead"), keys.alias("lots")
        )

    def update_state(acc: Column, member: Column) -> Column:
        remaining_words = acc.ahead - member.size
        fits = member.size - acc.room <= greatest(lit(0), acc.room - remaining_words)
        with_member = make_state(
            acc.room - member.size, remaining_words, array_append(acc.lots, member.lot)
        )
        return when(fits, with_member).otherwise(
            make_state(acc.room, remaining_words, acc.lots)
        )

    return aggregate(
        sort_array(members),
        make_state(budget, words, array().cast("array<bigint>")),
        update_state,
    ).lots


def _sample_blocks(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return ``source, block, epoch`` per sampled block, with the selected keys in ``lots`` (null for a full block)."""
    members = _assign_blocks(sizes, sources, sizes)
    blocks = materialize(members.groupBy(*BLOCK).agg(F.sum("size").alias("words")))
    epochs = explode(
        sequence(lit(0), ceil(col("target") / col("source_size")).cast("int") - 1)
    )
    candidates = lookup_join(blocks, sources.filter("target > 0"), "source", "inner")
    candidates = candidates.select(*BLOCK, "words", "target", epochs.alias("epoch"))
    order = ["epoch", xxhash64(lit(seed), *BLOCK, "epoch"), "block"]
    budgeted = add_prefix_sums(candidates, order, {"before": col("words")}, ["source"])
    budgeted = materialize(
        budgeted.selectExpr(*BLOCK, "epoch", "words", "target - before AS room").filter(
            "room >= 0"
        )
    )

    partial_blocks = (
        budgeted.filter("words > room AND room > 0")
        .join(members, BLOCK)
        .groupBy(*budgeted.columns)
    )
    keys = _select_keys_within_budget(
        collect_list(struct("lot", "size")), col("words"), col("room")
    )
    sampled = budgeted.filter("words <= room").unionByName(
        partial_blocks.agg(keys.alias("lots")), allowMissingColumns=True
    )
    return sampled.drop("room")


def _assign_blocks_to_shards(
    sampled: DataFrame, shard_words: int, min_shards: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the sampled blocks with their assigned ``shard``, and the number of shards."""
    sampled, totals = materialize_with_metrics(
        sampled, blocks=count("*"), words=F.sum("words")
    )
    num_shards = max(
        1,
        min(
            totals["blocks"],
            max(min_shards, math.ceil((totals["words"] or 0) / shard_words)),
        ),
    )
    large_sources = (
        sampled.groupBy("source")
        .count()
        .filter(col("count") >= totals["blocks"] * OWN_COLOUR_SHARE)
    )
    categories = broadcast(
        large_sources.select("source", xxhash64("source").alias("colour"))
    )
    categorized = sampled.join(categories, "source", "left").fillna(0, "colour")

    random_order = [xxhash64(*BLOCK, "epoch", lit(seed)), *BLOCK, "epoch"]
    numbered = add_prefix_sums(
        categorized, random_order, {"number": lit(1)}, ["colour"]
    )
    quotas = allocate_shard_quotas(
        categorized.groupBy("colour").agg(count("*").alias("n")),
        totals["blocks"],
        num_shards,
        seed,
    )
    slots = quotas.selectExpr(
        "shard", "colour", "explode(sequence(first, first + n - 1)) AS number"
    )
    return (
        materialize(
            numbered.join(slots, ["colour", "number"]).select(
                *BLOCK, "epoch", "lots", "shard"
            )
        ),
        num_shards,
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    shard_words: int = SHARD_WORDS,
    seed: int = 1,
    min_shards: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Mix ``doc_id, source`` rows according to a ``source, weight`` table. Returns the mix and the per-source targets.

    The total budget is ``total_share`` times the corpus size, measured by :func:`word_count` by default. Each source
    is capped at ``max_epochs`` times its own size, and the excess is redistributed to the others by weight. A row
    appears in the mix once per time it is sampled, with its zero-based ``epoch``, its ``shard`` and its ``position``
    in that shard. Each shard is one sorted partition of about ``shard_words`` words, or fewer if needed to produce
    ``min_shards`` shards of at least one block each. The targets have columns ``source, source_size, target``. The
    result is deterministic for the same rows and seed.

    Null is treated as a regular source. A source with no positive weight or no words contributes nothing. Null and
    empty texts have size 0. Texts are never truncated, so a source misses its target by less than one document.
    Duplicate rows and rows with null or duplicate ids are counted and sampled separately. Empty input returns an
    empty mix. Output columns overwrite input columns of the same name.
    """
    rows = _with_sample_keys(
        docs, word_count() if size is None else zeroifnull(size).cast("bigint"), seed
    )
    sizes = materialize(rows.drop("row"))
    sources = _with_targets(sizes, weights, total_share, max_epochs)
    plan, num_shards = _assign_blocks_to_shards(
        _sample_blocks(sizes, sources, seed), shard_words, min_shards, seed
    )

    sampled = (
        _assign_blocks(rows, sources, sizes)
        .join(plan, BLOCK)
        .filter("lots IS NULL OR array_contains(lots, lot)")
    )
    sharded = sampled.selectExpr(
        "row", "epoch", "shard", "xxhash64(lot, epoch) AS turn"
    ).repartitionById(num_shards, "shard")
    position = row_number().over(Window.partitionBy("shard").orderBy("turn")) - 1
    mixed = unpack_rows(
        sharded, epoch=col("epoch"), shard=col("shard"), position=position
    )
    return mixed, sources.select(
        col("source.value").alias("source"), "source_size", "target"
    )
