"""Near-duplicate detection for embeddings, by counting collisions in sorted random projections.

Two unit vectors collide in a projection if one falls into a window centred on the other. Cosine similarity is
computed only for pairs that collide often enough (Huang, Feng, Zhang, Fang and Ng, "Query-Aware Locality-Sensitive
Hashing for Approximate Nearest Neighbor Search", 2015).

A window over the whole table would hold a fixed fraction of it, making the counting quadratic. Vectors are therefore
hashed into buckets (``cell``) over several LSH rounds (``deal``), using the signs of additional projections, and
windows are searched within buckets. The number of rounds and the collision threshold both derive from the target
recall.

Collisions are counted on sketches of a few dozen bytes. A full vector, whatever its dimension, is shuffled only to
the buckets where it has a candidate pair to verify. Pairs inside a :mod:`dense cluster <starcast.llm.clumps>` of
similar vectors are processed once and excluded from the LSH rounds.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    equal_null,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from starcast.llm.clumps import (
    LINKS_SCHEMA,
    NO_CLUMP,
    compute_cluster_centroids,
    assign_cluster_members,
    replicate_to_tiles,
    find_intra_cluster_links,
    split_tile,
    normalize_by_dimension,
    verify_candidate_links,
)
from starcast.llm.texts import get_utf8_buffers
from starcast.operators.connectivity import label_components
from starcast.operators.skew import lookup_join, default_task_count
from starcast.sources.scratch import materialize, materialize_with_metrics, release

MIN_COSINE = 0.95
RECALL = 0.999

PROJECTIONS = 32
# Half the window width, as a multiple of the distance between two vectors exactly at the similarity threshold.
WINDOW_RADIUS = 1.5
# Projections of a unit vector are standard normal. With this quantization step, one byte covers four standard
# deviations in each direction.
PROJECTION_STEP = 1 / 32

CELL_ROWS = 512
TILE_ROWS = 1024

CELL = ["length", "deal", "cell"]
TILE = [*CELL, "low", "high"]
# ``slot`` is a target's index within its tile, and ``partners`` is a query's bitmask with one bit per slot.
SHORTLIST_SCHEMA = "length int, deal int, cell binary, low int, high int, node bigint, slot int, partners binary"


def required_collisions(miss_rate: float) -> int:
    """Return the highest collision count that a pair at the threshold misses with probability at most ``miss_rate``."""
    p = math.erf(WINDOW_RADIUS / math.sqrt(2))
    binomial_pmf = [
        math.comb(PROJECTIONS, k) * p**k * (1 - p) ** (PROJECTIONS - k)
        for k in range(PROJECTIONS)
    ]
    return int(np.searchsorted(np.cumsum(binomial_pmf), miss_rate, "right"))


def _window_bitsets(
    queries: np.ndarray, targets: np.ndarray, radius: int
) -> np.ndarray:
    """Return a bitset of the targets in the query's window, for each projection and query.

    A counting sort of each projection's targets gives, for every byte value, the prefix set of targets below it. A
    window is a contiguous range of that order, so it is the difference of two prefix sets.
    """
    projection_ids = np.arange(len(targets))[:, None]
    target_ids = np.arange(targets.shape[1])
    byte_values = np.arange(256)
    n_words = math.ceil(len(target_ids) / 64)
    prefix_sets = np.zeros((len(targets), 257, n_words), "<u8")
    bits = np.tile(np.uint64(1) << (target_ids % 64).astype(np.uint64), len(targets))
    np.add.at(
        prefix_sets.reshape(-1),
        ((projection_ids * 257 + 1 + targets) * n_words + target_ids // 64).ravel(),
        bits,
    )
    prefix_sets = prefix_sets.cumsum(axis=1)
    windows = prefix_sets.take(
        byte_values + radius + 1, 1, mode="clip"
    ) - prefix_sets.take(byte_values - radius, 1, mode="clip")
    return windows.reshape(len(targets) * 256, n_words).take(
        projection_ids * 256 + queries, axis=0
    )


def count_collisions(
    queries: np.ndarray, targets: np.ndarray, radius: int
) -> np.ndarray:
    """For each query and target, count the projections in which the target lies in the query's window.

    Each projection is a row of bytes, and the number of projections must be a power of two. Their bitsets are summed
    pairwise by a bit-sliced adder, with one array per bit plane, so each machine word counts 64 pairs at once.
    """
    bit_planes = [_window_bitsets(queries, targets, radius)]
    while half := len(bit_planes[0]) // 2:
        carry, sum_planes = np.uint64(0), []
        for plane in bit_planes:
            partial_sum = plane[:half] ^ plane[half:]
            sum_planes.append(partial_sum ^ carry)
            carry = plane[:half] & plane[half:] | partial_sum & carry
        bit_planes = [*sum_planes, carry]
    counts = np.zeros((queries.shape[1], targets.shape[1]), np.uint8)
    for (plane,) in reversed(bit_planes):
        counts += counts + np.unpackbits(
            plane.view(np.uint8), axis=1, count=targets.shape[1], bitorder="little"
        )
    return counts


@dataclass(frozen=True)
class CollisionSearch:
    """LSH search with ``deals`` rounds of ``signs`` sign bits each. Candidate pairs need ``collisions`` collisions."""

    min_cosine: float
    deals: int
    signs: int
    collisions: int
    seed: int

    @classmethod
    def calibrated(
        cls, count: int, min_cosine: float, recall: float, seed: int
    ) -> "CollisionSearch":
        """Choose parameters for ``count`` vectors that find a pair at the threshold with probability ``recall``."""
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")
        miss_rate = (1 - recall) / 2
        sign_bits = (count // CELL_ROWS).bit_length()
        same_bucket_prob = (1 - math.acos(min_cosine) / math.pi) ** sign_bits
        n_rounds = (
            math.ceil(math.log(miss_rate) / math.log1p(-same_bucket_prob))
            if sign_bits
            else 1
        )
        return cls(
            min_cosine, n_rounds, sign_bits, required_collisions(miss_rate), seed
        )

    @property
    def cell_bytes(self) -> int:
        """The size in bytes of one round's bucket key in a sketch."""
        return math.ceil(self.signs / 8)

    def _projected(
        self, unit_vectors: np.ndarray, stream_id: int, count: int
    ) -> np.ndarray:
        return (
            unit_vectors
            @ np.random.default_rng([self.seed, stream_id])
            .standard_normal((count, unit_vectors.shape[1]))
            .T
        )

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bytes: its quantized projections, then its bucket key for each round."""
        quantized = np.floor(
            self._projected(unit_vectors, 1, PROJECTIONS) / PROJECTION_STEP
        )
        is_positive = (
            self._projected(unit_vectors, 0, self.deals * self.signs).reshape(
                len(unit_vectors), self.deals, self.signs
            )
            > 0
        )
        bucket_keys = np.packbits(is_positive, axis=2).reshape(
            len(unit_vectors), self.deals * self.cell_bytes
        )
        return np.hstack(
            [np.clip(quantized + 128, 0, 255).astype(np.uint8), bucket_keys]
        )

    def candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a tile's query row indices, target row indices and a mask of the candidate pairs to verify.

        To avoid counting a link twice, a pair is handled by its cluster, or else by the first round in which it shares
        a bucket. Window bounds are rounded outwards, so quantization loses no collisions.
        """
        (queries, targets), round_index = split_tile(tile), tile["deal"][0].as_py()
        sketches = get_utf8_buffers(tile["sketch"].combine_chunks())[0].reshape(
            len(tile), -1
        )
        projections = (
            np.ascontiguousarray(sketches[side, :PROJECTIONS].T)
            for side in (queries, targets)
        )
        radius = math.ceil(
            WINDOW_RADIUS * math.sqrt(2 - 2 * self.min_cosine) / PROJECTION_STEP
        )
        pair_mask = count_collisions(*projections, radius) >= self.collisions
        if tile["low"][0] == tile["high"][0]:
            pair_mask &= ~np.tri(len(queries), dtype=bool)
        rows = pair_mask.any(axis=1)
        columns = pair_mask.any(axis=0)
        queries, targets, pair_mask = (
            queries[rows],
            targets[columns],
            pair_mask[rows][:, columns],
        )
        cluster_ids = tile["clump"].to_numpy()
        pair_mask &= (cluster_ids[queries, None] != cluster_ids[targets]) | (
            cluster_ids[targets] == NO_CLUMP
        )
        previous_keys = sketches[:, PROJECTIONS:].reshape(
            len(tile), round_index, self.cell_bytes
        )
        for bucket_ids in (previous_keys @ 256 ** np.arange(self.cell_bytes)).T:
            pair_mask &= bucket_ids[queries, None] != bucket_ids[targets]
        rows = pair_mask.any(axis=1)
        columns = pair_mask.any(axis=0)
        return queries[rows], targets[columns], pair_mask[rows][:, columns]

    def shortlist(self, tile: pa.Table) -> pa.Table:
        """Keep the tile rows that are in a candidate pair, replacing their sketches with the encoded pairs."""
        queries, targets, pair_mask = self.candidates(tile)
        row_indices = np.union1d(queries, targets)
        slots = np.full(len(tile), -1, np.int32)
        partners = np.full(len(tile), None)
        slots[targets], partners[queries] = np.arange(len(targets)), list(
            map(bytes, np.packbits(pair_mask, axis=1))
        )
        rows = (
            tile.drop_columns(["sketch", "clump", "part"])
            .take(row_indices)
            .append_column("slot", [slots[row_indices]])
        )
        return rows.append_column(
            "partners", pa.array(partners[row_indices], pa.binary())
        )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Run :func:`verify_candidate_links` on a shortlist that has been joined with its vectors."""
        slots = tile["slot"].to_numpy()
        partners = tile["partners"].combine_chunks()
        queries = np.flatnonzero(partners.is_valid())
        targets = np.argsort(slots)[np.count_nonzero(slots < 0) :]
        packed_mask = get_utf8_buffers(partners.drop_null())[0].reshape(
            len(queries), -1
        )
        pair_mask = np.unpackbits(packed_mask, axis=1, count=len(targets)).view(bool)
        return verify_candidate_links(
            tile, queries, targets, pair_mask.__getitem__, self.min_cosine
        )


def _vector_digest(vector: str) -> Column:
    """Return a 128-bit hash of a vector, or null if it is null, empty, zero or has a null or non-finite entry."""
    is_finite = forall(vector, lambda entry: F.abs(entry) < math.inf)
    hashes = (
        xxhash64(lit(name), size(vector), vector).alias(name)
        for name in ("high", "low")
    )
    return when(is_finite & exists(vector, lambda entry: entry != 0), struct(*hashes))


def _compute_sketches(
    distinct_vectors: DataFrame, search: CollisionSearch
) -> DataFrame:
    @arrow_udf("binary")
    def sketch(vectors: pa.Array) -> pa.Array:
        sketches = np.empty(
            (len(vectors), PROJECTIONS + search.deals * search.cell_bytes), np.uint8
        )
        for row_indices, unit_vectors in normalize_by_dimension(vectors):
            sketches[row_indices] = search.sketches(unit_vectors)
        return pa.array(map(bytes, sketches), pa.binary())

    return distinct_vectors.select(
        "node", size("vector").alias("length"), sketch("vector").alias("sketch")
    )


def _assign_cells(
    sketched: DataFrame, search: CollisionSearch, n_rounds: int
) -> DataFrame:
    """Assign each sketch its bucket in each of the first ``n_rounds`` rounds, truncating it after the earlier keys."""
    prefix_length = PROJECTIONS + col("deal") * search.cell_bytes
    return sketched.withColumn(
        "deal", explode(sequence(lit(0), lit(n_rounds - 1)))
    ).withColumns(
        {
            "cell": substring("sketch", prefix_length + 1, search.cell_bytes),
            "sketch": substring("sketch", 1, prefix_length),
        }
    )


def _find_dense_clusters(
    distinct_vectors: DataFrame, sketched: DataFrame, search: CollisionSearch
) -> DataFrame | None:
    """Materialize the vectors near the centroid of an oversized first-round bucket, with their ``clump`` id.

    Centroids are hashed like vectors, and each is a candidate for the vectors that share its bucket in any round.
    Returns ``None`` if there are no centroids.
    """
    first_round = _assign_cells(sketched, search, 1)
    oversized = first_round.groupBy(*CELL).count().filter(col("count") > TILE_ROWS)
    oversized, metrics = materialize_with_metrics(
        oversized.withColumn("clump", monotonically_increasing_id()), n=F.count("*")
    )
    if metrics["n"]:
        cluster_vectors = lookup_join(first_round, oversized, CELL, "inner").join(
            distinct_vectors, "node"
        )
        centroids, metrics = materialize_with_metrics(
            compute_cluster_centroids(cluster_vectors), n=F.count("*")
        )
    if not metrics["n"]:
        return None
    centroid_buckets = _assign_cells(
        _compute_sketches(
            centroids.selectExpr("clump AS node", "centre AS vector"), search
        ),
        search,
        search.deals,
    )
    centroid_buckets = materialize(
        centroid_buckets.select(*CELL, col("node").alias("clump"))
    )
    candidates = (
        lookup_join(
            _assign_cells(sketched, search, search.deals),
            centroid_buckets,
            CELL,
            "inner",
        )
        .select("node", "clump")
        .distinct()
    )
    members = assign_cluster_members(
        candidates.join(distinct_vectors, "node"), centroids, search.min_cosine
    )
    return materialize(
        members.join(distinct_vectors.select("node", "copies", "vector"), "node")
    )


def _in_tiles(sketched: DataFrame, search: CollisionSearch) -> DataFrame:
    """Replicate each sketch to its tiles in every round.

    An oversized bucket is split into blocks, with its largest cluster as the core.
    """
    bucketed = _assign_cells(sketched, search, search.deals)
    cluster_sizes = bucketed.groupBy(*CELL, "clump").count().groupBy(*CELL)
    largest_cluster = F.max(
        when(col("clump") != NO_CLUMP, struct("count", "clump"))
    ).alias("largest")
    oversized = cluster_sizes.agg(F.sum("count").alias("rows"), largest_cluster).filter(
        col("rows") > TILE_ROWS
    )
    part_counts = oversized.selectExpr(
        *CELL,
        "largest.clump AS core",
        f"int(ceil(largest.count / {TILE_ROWS})) AS core_parts",
        f"int(ceil((rows - zeroifnull(largest.count)) / {TILE_ROWS})) AS parts",
    )
    with_part_counts = lookup_join(bucketed, materialize(part_counts), CELL).fillna(
        {"parts": 1, "core_parts": 0}
    )
    return replicate_to_tiles(with_part_counts, "clump <=> core").drop("core")


def _find_similarity_links(
    distinct_vectors: DataFrame, search: CollisionSearch
) -> DataFrame:
    """Materialize the verified links from all tiles together with the intra-cluster links."""

    def group_by_tile(df: DataFrame) -> GroupedData:
        return df.repartition(default_task_count(df.sparkSession), *TILE).groupBy(*TILE)

    sketched = materialize(_compute_sketches(distinct_vectors, search))
    members = _find_dense_clusters(distinct_vectors, sketched, search)
    with_clusters = sketched.withColumn("clump", lit(NO_CLUMP))
    if members is not None:
        with_clusters = sketched.join(
            members.select("node", "clump"), "node", "left"
        ).fillna(NO_CLUMP, "clump")
    candidates = group_by_tile(_in_tiles(with_clusters, search)).applyInArrow(
        lambda tile: search.shortlist(tile), SHORTLIST_SCHEMA
    )
    candidates = materialize(candidates)
    candidate_tiles = group_by_tile(
        candidates.join(distinct_vectors.select("node", "copies", "vector"), "node")
    )
    links = candidate_tiles.applyInArrow(lambda tile: search.verify(tile), LINKS_SCHEMA)
    links = materialize(
        links
        if members is None
        else links.unionByName(find_intra_cluster_links(members, search.min_cosine))
    )
    release(sketched, candidates)
    return links


def group_by_embedding(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    seed: int = 1,
) -> DataFrame:
    """Group near-duplicates and return ``vec_id, n_links, component_id, kept`` for every ``vec_id, embedding`` row.

    Rows are linked if their cosine similarity, in double precision, is at least ``min_cosine``. There are no false
    positives, and each qualifying pair is found with probability at least ``recall``. ``component_id`` is the
    smallest id in the connected component, and the row with that id is marked ``kept``.

    A vector that is null, empty or zero, or has a null or non-finite entry, is never linked. Neither are vectors of
    different dimensions. Duplicate rows each produce an output row and are linked to each other. Rows with a null id
    are included, but ``component_id`` is null only if all ids in the component are null. Empty input returns no
    rows, and other columns are ignored.
    """
    rows = vectors.select(
        "vec_id",
        col("embedding").alias("vector"),
        _vector_digest("embedding").alias("digest"),
    )
    dedup_aggs = (
        first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("id"),
    )
    distinct_vectors = (
        rows.filter(isnotnull("digest")).groupBy("digest").agg(*dedup_aggs)
    )
    with_node_ids = distinct_vectors.withColumn("node", monotonically_increasing_id())
    distinct_vectors, metrics = materialize_with_metrics(with_node_ids, n=F.count("*"))

    links = _find_similarity_links(
        distinct_vectors,
        CollisionSearch.calibrated(metrics["n"], min_cosine, recall, seed),
    )
    link_counts = distinct_vectors.join(
        links.groupBy("node").agg(F.sum("n_links").alias("others")), "node", "left"
    )
    link_counts = link_counts.select(
        "node",
        "digest",
        "id",
        (zeroifnull("others") + col("copies") - 1).alias("n_links"),
    )
    labelled = label_components(
        materialize(link_counts), links.select("node", "partner")
    )
    component_ids = materialize(
        labelled.groupBy("node").agg(F.min("id").alias("component_id"))
    )
    return (
        lookup_join(
            materialize(rows.drop("vector")),
            lookup_join(labelled, component_ids, "node"),
            "digest",
        )
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", equal_null("vec_id", "component_id"))
    )
