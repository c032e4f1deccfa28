"""Hamming similarity search over 64-bit fingerprints, based on the generalised pigeonhole principle.

The bits are split into ``m`` partitions, each with a threshold (-1 skips the partition). If the thresholds sum to
``distance - m + 1``, any fingerprint within ``distance`` of a query is within the threshold in at least one
partition. Each query uses the thresholds that minimise its estimated candidate count (Qin, Wang, Xiao, Wang, Lin and
Ishikawa, "GPH: Similarity Search in Hamming Space", 2018). The estimates affect only performance, never recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starcast.functions.batches import bounded_slices, expand_ranges
from starcast.operators.connectivity import find_component_roots
from starcast.operators.linalg import gram_matrix
from starcast.operators.skew import lookup_join, default_task_count
from starcast.sources.scratch import materialize

BITS = 64
# Candidate counts are estimated from exact histograms of sub-partitions (pieces) of at most this many bits.
HISTOGRAM_BITS = 11

# A cell is a bucket of fingerprints that share the leading bits of a partition. Skewed cells are split into tiles.
CELL_ROWS = 8192
TILE_ROWS = 32_768
PAIRS_AT_ONCE = 1 << 19

# Costs of one key lookup and of shuffling a query to one cell, relative to verifying one candidate.
LOOKUP_COST = 4
SHUFFLE_COST = 100

INDEXED = -1


def _bit_flip_masks(width: int, count: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``count`` bits set."""
    return np.array(
        [
            sum(1 << bit for bit in set_bits)
            for set_bits in combinations(range(width), count)
        ],
        np.int64,
    )


def _hamming_ball_sizes(width: int, radius: int) -> np.ndarray:
    return np.cumsum(
        [math.comb(width, count) for count in range(radius + 1)], dtype=float
    )


def _extract_bits(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer."""
    return sum(
        ((fingerprints >> bit & 1) << pos for pos, bit in enumerate(bits)),
        np.zeros_like(fingerprints),
    )


def _pieces(bits: list[int]) -> list[list[int]]:
    return [
        piece.tolist()
        for piece in np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS))
    ]


def group_correlated_bits(
    gram: np.ndarray, count: int, partitions: int
) -> list[list[int]]:
    """Group bits into partitions of near-equal width, given the bit co-occurrence matrix of ``count`` fingerprints.

    Grouping correlated bits confines a hot key to one partition, which the affected queries can then skip. Within a
    partition the least correlated bits come first, and they determine the cell.
    """
    means = np.diag(gram) / count
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    abs_corr = np.abs(gram / count - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    unassigned, groups = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, partitions)):
        group = []
        for _ in range(width):
            group.append(
                unassigned.pop(
                    np.argmax(
                        abs_corr[np.ix_(unassigned, group or unassigned)].sum(axis=1)
                    )
                )
            )
        groups.append(group[::-1])
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds that satisfy the pigeonhole principle, per partition and query.

    ``costs[partition, threshold + 1, query]`` covers thresholds from -1 to the search distance. Dynamic programming
    distributes a budget of ``distance + 1`` increments above -1 across the partitions.
    """
    partitions, n_steps, n_queries = costs.shape
    min_costs, choices = costs[0], [
        np.broadcast_to(np.arange(n_steps)[:, None], (n_steps, n_queries))
    ]
    for cost in costs[1:]:
        options = [
            min_costs[budget::-1] + cost[: budget + 1] for budget in range(n_steps)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(n_queries, n_steps - 1)
    allocated = np.empty((partitions, n_queries), np.int64)
    for partition in reversed(range(partitions)):
        allocated[partition] = choices[partition][remaining, np.arange(n_queries)]
        remaining -= allocated[partition]
    return allocated - 1


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitions and, for each piece, the fraction of fingerprints at each distance from each value."""

    distance: int
    count: int
    cell_bits: int
    partitions: list[list[int]]
    shares: list[list[np.ndarray]]

    @classmethod
    def of(cls, fingerprints: DataFrame, count: int, distance: int) -> "SearchPlan":
        """Build a plan from all ``count`` fingerprints, collecting only a 64x64 matrix and fixed-size histograms."""
        bits = expr(
            f"array({', '.join(f'double(getbit(fingerprint, {bit}))' for bit in range(BITS))})"
        )
        # A partition should be just wide enough to distinguish the fingerprints.
        n_parts = max(2, min(math.ceil(BITS / math.log2(count + 1)), distance))
        partitions = group_correlated_bits(
            gram_matrix(fingerprints, bits, BITS), count, n_parts
        )
        pieces = [piece for partition in partitions for piece in _pieces(partition)]
        exprs = (
            " + ".join(
                f"getbit(fingerprint, {bit}) * {1 << k}" for k, bit in enumerate(p)
            )
            for p in pieces
        )
        exploded_df = fingerprints.selectExpr(
            f"posexplode(array({', '.join(exprs)})) AS (piece, value)"
        )
        piece_ids, values, counts = map(
            np.asarray, exploded_df.groupBy("piece", "value").count().toArrow().columns
        )

        histograms = [np.zeros((distance + 1, 1 << len(piece))) for piece in pieces]
        for piece_id, (piece, histogram) in enumerate(zip(pieces, histograms)):
            histogram[0, values[piece_ids == piece_id]] = (
                counts[piece_ids == piece_id] / count
            )
            for pos in range(len(piece)):
                histogram[1:] += histogram[
                    :-1, np.arange(histogram.shape[1]) ^ (1 << pos)
                ]
        shares = [
            [histograms.pop(0) for _ in _pieces(partition)] for partition in partitions
        ]
        return cls(
            distance,
            count,
            min((count // CELL_ROWS).bit_length(), BITS // n_parts),
            partitions,
            shares,
        )

    def costs(self, fingerprints: np.ndarray, partition: int) -> np.ndarray:
        """Estimate the cost of each threshold from -1 up, assuming the partition's pieces are independent."""
        bits = self.partitions[partition]
        n_distances = self.distance + 1
        candidates = np.eye(n_distances, 1) * self.count
        for piece, histogram in zip(_pieces(bits), self.shares[partition]):
            shares = histogram[:, _extract_bits(fingerprints, piece)]
            candidates = np.array(
                [
                    (candidates[: d + 1] * shares[d::-1]).sum(axis=0)
                    for d in range(n_distances)
                ]
            )
        lookups = _hamming_ball_sizes(len(bits), self.distance)
        cells = _hamming_ball_sizes(self.cell_bits, self.distance)
        total_costs = (
            candidates.cumsum(axis=0)
            + (LOOKUP_COST * lookups + SHUFFLE_COST * cells)[:, None]
        )
        return np.vstack([np.zeros(len(fingerprints)), total_costs])

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``cell, fingerprint, radius`` rows: one index entry per fingerprint and partition, plus its probes.

        A probe's radius is its threshold minus the number of bits flipped to reach the cell.
        """

        def to_batch(
            cells: np.ndarray, fingerprints: np.ndarray, radius: np.ndarray
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "cell": cells,
                    "fingerprint": fingerprints,
                    "radius": radius.astype(np.int8),
                }
            )

        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            costs = np.array(
                [
                    self.costs(fingerprints, partition)
                    for partition in range(len(self.partitions))
                ]
            )
            for partition, (bits, thresholds) in enumerate(
                zip(self.partitions, allocate_thresholds(costs))
            ):
                cells = partition << self.cell_bits | _extract_bits(
                    fingerprints, bits[: self.cell_bits]
                )
                yield to_batch(cells, fingerprints, np.full(len(cells), INDEXED))
                for n_flips in range(thresholds.max(initial=-1) + 1):
                    is_probe = thresholds >= n_flips
                    for mask in _bit_flip_masks(self.cell_bits, n_flips):
                        yield to_batch(
                            cells[is_probe] ^ mask,
                            fingerprints[is_probe],
                            thresholds[is_probe] - n_flips,
                        )

    def verified_pairs(self, tile: pa.Table) -> Iterator[np.ndarray]:
        """Yield a tile's (probe, indexed fingerprint) pairs that are within the distance, in bounded batches."""
        fingerprints = tile["fingerprint"].to_numpy()
        radius = tile["radius"].to_numpy()
        bits = self.partitions[tile["cell"][0].as_py() >> self.cell_bits][
            self.cell_bits :
        ]
        keys = _extract_bits(fingerprints, bits)
        indexed = np.flatnonzero(radius == INDEXED)
        indexed = indexed[np.argsort(keys[indexed])]
        sorted_keys = keys[indexed]
        targets = fingerprints[indexed]
        for n_flips in range(radius.max() + 1):
            queries, query_keys = (
                fingerprints[radius >= n_flips],
                keys[radius >= n_flips],
            )
            for mask in _bit_flip_masks(len(bits), n_flips):
                low, high = (
                    np.searchsorted(sorted_keys, query_keys ^ mask, side)
                    for side in ("left", "right")
                )
                for chunk in bounded_slices(high - low, PAIRS_AT_ONCE):
                    sizes = high[chunk] - low[chunk]
                    left = np.repeat(queries[chunk], sizes)
                    right = targets[expand_ranges(low[chunk], sizes)]
                    # Each pair is found from both endpoints, so keep only one direction.
                    is_match = (left < right) & (
                        np.bitwise_count((left ^ right).view(np.uint64))
                        <= self.distance
                    )
                    yield np.stack([left[is_match], right[is_match]])

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest of the tile's verified pairs: the same components, with fewer links than nodes."""

        def to_spanning_forest(links: np.ndarray) -> np.ndarray:
            root_links = links.ravel()[np.stack(find_component_roots(links))]
            return root_links[:, root_links[0] != root_links[1]]

        links = np.empty((2, 0), np.int64)
        for pairs in self.verified_pairs(tile):
            links = np.hstack(
                [
                    (
                        to_spanning_forest(links)
                        if links.shape[1] > PAIRS_AT_ONCE
                        else links
                    ),
                    pairs,
                ]
            )
        return pa.table(list(to_spanning_forest(links)), ["a", "b"])


def _in_tiles(entries: DataFrame) -> DataFrame:
    """Add ``tile``, salting both sides of skewed cells so each (probe, indexed row) pair lands in exactly one tile."""
    is_indexed = col("radius") == INDEXED
    counts = {"index_parts": count_if(is_indexed), "probe_parts": count_if(~is_indexed)}
    splits_df = entries.groupBy("cell").agg(
        *(ceil(rows / TILE_ROWS).alias(name) for name, rows in counts.items())
    )
    skewed_df = materialize(splits_df.filter("index_parts * probe_parts > 1"))
    index_parts, probe_parts = (coalesce(name, lit(1)) for name in counts)
    row, column = (
        pmod(xxhash64("fingerprint"), count) for count in (index_parts, probe_parts)
    )
    row_tiles = sequence(row * probe_parts, (row + 1) * probe_parts - 1)
    column_tiles = sequence(column, index_parts * probe_parts - 1, probe_parts)
    tiles = explode(when(is_indexed, row_tiles).otherwise(column_tiles))
    return lookup_join(entries, skewed_df, "cell").select(
        *entries.columns, tiles.alias("tile")
    )


def find_hamming_links(fingerprints: DataFrame, count: int, distance: int) -> DataFrame:
    """Return links ``a, b`` with the same connected components as all pairs within Hamming distance ``distance``.

    ``fingerprints`` must be a materialized table of ``count`` distinct ``fingerprint`` values.
    """
    if count < 2:
        return fingerprints.selectExpr("fingerprint AS a", "fingerprint AS b")
    plan = SearchPlan.of(fingerprints, count, distance)
    schema = "cell bigint, fingerprint bigint, radius tinyint"
    tiles_df = _in_tiles(
        fingerprints.select("fingerprint").mapInArrow(plan.entries, schema)
    )
    groups = tiles_df.repartition(
        default_task_count(tiles_df.sparkSession), "cell", "tile"
    ).groupBy("cell", "tile")
    return groups.applyInArrow(
        lambda tile: plan.spanning_links(tile), "a bigint, b bigint"
    )
