"""Build a Merkle manifest for a dataset: a root hash that commits to every row, and an inclusion proof for each row.

Each group (for example, a source) has its own tree with the group's rows as leaves. The group subroots are in turn the
leaves of a top-level tree. Every ``arity`` consecutive nodes are hashed into a parent, so the base-``arity`` digits of
a node's rank encode its path to the root.

Ranks are split into blocks of bounded size. Each block is aggregated one rank digit at a time, nesting the children
in their parent's struct, until it is a single row. The block roots are then aggregated the same way. In the top-down
pass, each block row receives the proof of its root, and a single transform and explode emits the proofs of all its
nodes. Proofs are never joined, and row-level proofs are never shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    inline_outer,
    isnotnull,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from starcast.llm.columns import nulls_last_key, pack_rows, unpack_rows
from starcast.operators.ordering import add_global_row_number
from starcast.operators.skew import lookup_join, spread
from starcast.sources.scratch import materialize, materialize_with_metrics, release

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

HASH_CHARS = 64
# One step per level, from the leaf up, holding the concatenated hashes of the left and right siblings.
PROOF_SCHEMA = "array<struct<left: string, right: string>>"

BLOCK_KEYS = ["group", "block"]


def leaf_hash(fields: Sequence[Column | str]) -> Column:
    """Return the SHA-256 of the concatenated fields, each encoded as ``<UTF-8 length>:<value>``, or ``-`` if null."""
    values = (
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    encoded = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from a leaf hash and its proof. It matches the manifest root only if the leaf is unchanged."""
    return aggregate(
        proof, leaf, lambda acc, step: sha2(concat(step.left, acc, step.right), 256)
    )


@dataclass(frozen=True)
class TreeShape:
    """The number of children per node and of levels per block. Only the arity affects the hashes."""

    arity: int = 16
    block_levels: int = 2

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs an arity of at least 2 and blocks of at least one level"
            )

    @property
    def block_size(self) -> int:
        """The number of leaf nodes in a full block."""
        return self.arity**self.block_levels


def _build_block_subtrees(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Aggregate ``group, rank, node`` rows into one ``group, block, node`` row per block, with its subtree nested."""
    digit_cols = [f"digit_{level}" for level in range(shape.block_levels)]
    digit_exprs = (
        f"rank div {shape.arity**level} % {shape.arity} AS {name}"
        for level, name in enumerate(digit_cols)
    )
    df = spread(
        nodes.selectExpr(
            "group", f"rank div {shape.block_size} AS block", *digit_exprs, "node"
        ),
        *BLOCK_KEYS,
    )
    while digit_cols:
        sorted_children = sort_array(collect_list(struct(digit_cols.pop(0), "node")))[
            "node"
        ]
        df = df.groupBy(*BLOCK_KEYS, *digit_cols).agg(sorted_children.alias("children"))
        # Only the root has no siblings in the first sibling group of its level. Pass it through without rehashing.
        is_root = expr(
            " AND ".join(
                [
                    "size(children) = 1",
                    *(f"{name} = 0" for name in ["block", *digit_cols]),
                ]
            )
        )
        child_hashes = when(~is_root, array_join("children.hash", ""))
        parent_hash = coalesce(sha2("run", 256), col("children")[0].hash).alias("hash")
        df = df.withColumn("run", child_hashes).select(
            *BLOCK_KEYS,
            *digit_cols,
            struct(parent_hash, "run", "children").alias("node"),
        )
    return df


def _descendants(
    node: Column, rank: Column, steps: Sequence[Column], shape: TreeShape
) -> Column:
    """Return an array of ``rank, node, steps`` for the leaves of a nested node, given the proof steps above it."""
    is_last_level = len(steps) + 1 == shape.block_levels

    def expand_child(child: Column, index: Column) -> Column:
        left = F.left(node.run, index * HASH_CHARS)
        right = substr(node.run, (index + 1) * HASH_CHARS + 1)
        path = [struct(left.alias("left"), right.alias("right")), *steps]
        child_rank = rank * shape.arity + index
        if is_last_level:
            return struct(
                child_rank.alias("rank"),
                child.alias("node"),
                array(*path).alias("steps"),
            )
        return _descendants(child, child_rank, path, shape)

    expanded = transform(node.children, expand_child)
    return expanded if is_last_level else flatten(expanded)


def _build_tiers(
    nodes: DataFrame, max_group_size: int, shape: TreeShape
) -> tuple[list[DataFrame], DataFrame]:
    """Return the materialized block tiers, bottom first, and the root of each group of up to ``max_group_size`` nodes."""
    tiers = []
    while max_group_size > 1 or not tiers:
        tiers.append(materialize(_build_block_subtrees(nodes, shape)))
        nodes = tiers[-1].selectExpr(
            "group", "block AS rank", "struct(node.hash) AS node"
        )
        max_group_size = math.ceil(max_group_size / shape.block_size)
    return tiers, nodes


def _propagate_proofs(
    tiers: Sequence[DataFrame], proofs: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return ``group, rank, node, roots, proof`` for the leaves, given the same columns for each group's root."""
    for blocks in reversed(tiers):
        parent_proofs = proofs.selectExpr("group", "rank AS block", "roots", "proof")
        grouped = spread(
            blocks.unionByName(parent_proofs, allowMissingColumns=True), *BLOCK_KEYS
        ).groupBy(*BLOCK_KEYS)
        merged = grouped.agg(
            *(any_value(name, True).alias(name) for name in ("node", "roots", "proof"))
        )
        block_leaves = inline_outer(_descendants(col("node"), col("block"), [], shape))
        proof = concat(F.filter("steps", lambda step: step.left.isNotNull()), "proof")
        proofs = (
            merged.select("group", block_leaves, "roots", "proof")
            .withColumn("proof", proof)
            .drop("steps")
        )
    return proofs


def _rank_leaves(leaves: DataFrame) -> tuple[DataFrame, dict]:
    """Return ``group, rank, node`` using one global sort, with metrics ``groups`` (count) and ``widest`` (max size)."""
    numbered = add_global_row_number(leaves, ["group", "order", "node.hash"], "place")
    groups = numbered.groupBy("group").agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    groups, metrics = materialize_with_metrics(
        groups, groups=count("*"), widest=zeroifnull(F.max("n"))
    )
    return (
        lookup_join(numbered, groups, "group").selectExpr(
            "group", "place - first AS rank", "node"
        ),
        metrics,
    )


def build_merkle_manifest(
    df: DataFrame,
    fields: Sequence[Column | str] = DOCUMENT_FIELDS,
    group_col: str = "source",
    order_col: str = "doc_id",
    keep: Sequence[Column | str] = ("doc_id", "source"),
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return the ``keep`` columns of every row along with its ``leaf, position, subroot, root, proof``.

    A leaf is the :func:`leaf_hash` of ``fields``. Within each ``group_col`` group, leaves are sorted by ``order_col``
    and numbered from 0; groups are sorted bytewise. While a level has more than one node, each set of siblings (even a
    trailing single node) is replaced by the SHA-256 of their concatenated hex digests.
    :func:`compute_root_from_proof` recomputes the root from a leaf, via its subroot.

    Null and empty fields hash differently, and long texts are not truncated. The null group sorts first and a null
    ``order_col`` sorts last. Ties are broken by leaf hash, and duplicate rows each get a leaf. A group with a single
    leaf has that leaf as its subroot, and empty input returns no rows. Other columns are ignored; output columns
    overwrite ``keep`` columns of the same name.
    """
    group_key = struct(
        isnotnull(group_col).alias("known"), col(group_col).alias("value")
    )
    node = struct(leaf_hash(fields).alias("hash"), struct(*keep).alias("row"))
    leaves = materialize(
        df.select(
            group_key.alias("group"),
            nulls_last_key(order_col).alias("order"),
            node.alias("node"),
        )
    )
    ranked, metrics = _rank_leaves(leaves)
    release(leaves)
    group_tiers, subroots = _build_tiers(ranked, metrics["widest"], shape)

    subroots = add_global_row_number(subroots, ["group"], "place")
    upper_leaves = subroots.selectExpr(
        "0 AS group", "place - 1 AS rank", "struct(node.hash, group) AS node"
    )
    upper_tiers, root = _build_tiers(upper_leaves, metrics["groups"], shape)
    root = root.selectExpr(
        "group",
        "rank",
        "struct(node.hash AS root) AS roots",
        f"cast(array() AS {PROOF_SCHEMA}) AS proof",
    )

    roots_expr = "struct(node.hash AS subroot, roots.root) AS roots"
    subroots = _propagate_proofs(upper_tiers, root, shape).selectExpr(
        "node.group", "0L AS rank", roots_expr, "proof"
    )
    return unpack_rows(
        _propagate_proofs(group_tiers, subroots, shape).withColumn(
            "row", col("node.row")
        ),
        leaf=col("node.hash"),
        position=col("rank"),
        subroot=col("roots.subroot"),
        root=col("roots.root"),
        proof=col("proof"),
    )


def audit_rows(
    df: DataFrame,
    received: Mapping[str, Column | str],
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Build the manifest and check ``received``, which maps field names to their received values, against it.

    ``folded_root`` is the root computed from the received values and the original row's proof, and ``verified`` is
    whether it matches the manifest root. Edge cases are handled as in :func:`build_merkle_manifest`.
    """
    received_leaf = leaf_hash([received.get(field, field) for field in fields]).alias(
        "received_leaf"
    )
    manifest = build_merkle_manifest(
        df, fields, keep=["doc_id", "source", received_leaf]
    )
    recomputed = manifest.withColumn(
        "folded_root", compute_root_from_proof("received_leaf", "proof")
    )
    return recomputed.withColumn("verified", col("folded_root") == col("root"))


def verify_rows(
    df: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[Column | str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Add a ``verified`` column: whether the manifest proves the row is in the dataset with the trusted ``root``.

    The manifest itself is untrusted, so an entry counts only if its proof reproduces the root. Nulls and long texts
    are hashed as in the manifest, and duplicate rows get the same result. An empty manifest verifies nothing. An
    existing ``verified`` column is overwritten.
    """
    valid_leaves = materialize(
        manifest.filter(compute_root_from_proof("leaf", "proof") == root)
        .select("leaf")
        .distinct()
    )
    joined = lookup_join(
        pack_rows(df, leaf=leaf_hash(fields)),
        valid_leaves.withColumn("proven", lit(True)),
        "leaf",
    )
    return unpack_rows(joined, verified=isnotnull("proven"))
