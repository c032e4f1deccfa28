"""Bin packing of lengths within one task: best-fit decreasing, followed by exchange-based local search.

An exchange between two underfull bins moves one item, swaps one for one, or swaps two for one. It increases the sum of
squared bin loads if and only if it leaves one bin with less slack than either had before. Slack therefore concentrates
in fewer and fewer bins, until some become empty and are dropped.
"""

import heapq
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations, count

import numpy as np

Bin = list[int]

# Settled bins are indexed by the largest size they can accept in exchange for a subset (TAKES), and by the size of
# that subset (GIVES).
TAKES, GIVES = 0, 1


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, longest first, to the bin where it leaves the least slack."""
    bins, bins_by_slack = [], []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(bins_by_slack, (length, 0))
        if index == len(bins_by_slack):
            bins_by_slack.append((capacity, len(bins)))
            bins.append([])
        slack, bin_id = bins_by_slack.pop(index)
        bins[bin_id].append(length)
        if slack > length:
            insort(bins_by_slack, (slack - length, bin_id))
    return bins


def small_subsets_by_sum(lengths: Bin) -> dict[int, tuple[int, ...]]:
    """Map each sum of up to two of a bin's lengths to the smallest subset with that sum."""
    counts = Counter(lengths)
    pairs = [
        *combinations(counts, 2),
        *((length, length) for length, n in counts.items() if n > 1),
    ]
    return {sum(subset): subset for subset in [*pairs, *zip(counts), ()]}


def _swap_lengths(
    lengths: Bin, outgoing: tuple[int, ...], incoming: tuple[int, ...]
) -> Bin:
    updated = [*lengths, *incoming]
    for length in outgoing:
        updated.remove(length)
    return updated


class _SettledBinIndex:
    """Index of settled bins (underfull, with no improving exchange among them) for partner lookup without a scan."""

    def __init__(self, capacity: int):
        self.bins: dict[int, Bin] = {}
        self._capacity, self._numbers = capacity, count()
        # Both are keyed by (role, receives a pair, size): a heap of the matching bins, and their maximum slack.
        self._heaps = defaultdict(list)
        self._slacks = np.zeros((2, 2, capacity + 1), np.int64)

    def _keys(self, lengths: Bin) -> Iterator[tuple[int, int, int]]:
        slack = self._capacity - sum(lengths)
        for size, subset in small_subsets_by_sum(lengths).items():
            for receives_pair in range(1 if len(subset) == 2 else 2):
                yield TAKES, receives_pair, size + slack
                yield GIVES, receives_pair, size

    def add(self, lengths: Bin) -> None:
        entry = sum(lengths) - self._capacity, next(self._numbers)
        self.bins[entry[1]] = lengths
        for key in self._keys(lengths):
            heapq.heappush(self._heaps[key], entry)
            self._slacks[key] = -self._heaps[key][0][0]

    def _remove_emptiest(self, lookup_key: tuple[int, int, int]) -> Bin:
        lengths = self.bins.pop(self._heaps[lookup_key][0][1])
        for key in self._keys(lengths):
            heap = self._heaps[key]
            while heap and heap[0][1] not in self.bins:
                heapq.heappop(heap)
            self._slacks[key] = -heap[0][0] if heap else 0
        return lengths

    def exchange(self, lengths: Bin) -> tuple[Bin, Bin] | None:
        """Apply the best improving exchange with a settled bin, if any. Neither returned bin is in the index."""
        slack = self._capacity - sum(lengths)
        subsets = small_subsets_by_sum(lengths)
        sizes, is_pair = np.array(
            [(size, len(subset) == 2) for size, subset in subsets.items()]
        ).T[:, :, None]
        # If slacks a and b become s (``new_slack``) and a + b - s, the sum of squared loads grows by 2 (a - s) (b - s).
        new_slack = np.arange(slack)
        lookup_sizes = np.stack([sizes + new_slack, sizes + slack - new_slack])
        gains = (
            self._slacks[[[[TAKES]], [[GIVES]]], is_pair, lookup_sizes] - new_slack
        ) * (slack - new_slack)
        role, subset_index, _ = best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] <= 0:
            return None
        partner = self._remove_emptiest(
            (role, is_pair[subset_index, 0], lookup_sizes[best])
        )
        size = lookup_sizes[best] - (
            self._capacity - sum(partner) if role == TAKES else 0
        )
        outgoing = subsets[sizes[subset_index, 0]]
        incoming = small_subsets_by_sum(partner)[size]
        return _swap_lengths(lengths, outgoing, incoming), _swap_lengths(
            partner, incoming, outgoing
        )


def improve_packing(bins: Iterable[Bin], capacity: int) -> list[Bin]:
    """Apply exchanges between underfull bins until none increases the sum of squared loads. Drops empty bins."""
    full_bins = []
    settled = _SettledBinIndex(capacity)
    pending = sorted(bins, key=sum)
    while pending:
        lengths = pending.pop()
        if sum(lengths) == capacity:
            full_bins.append(lengths)
        elif lengths and (updated_bins := settled.exchange(lengths)):
            pending += updated_bins
        elif lengths:
            settled.add(lengths)
    return [*full_bins, *settled.bins.values()]
