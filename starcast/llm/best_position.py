"""Top-k retrieval over the posting lists of one index shard, with early termination.

Implements the Best Position Algorithm with direct accesses (Akbarinia, Pacitti and Valduriez, "Best Position
Algorithms for Top-k Queries", 2007). Scoring a document marks its position in every list as seen. A list's best
position is the end of its contiguous prefix of seen positions, which is at or beyond the last position read. The
impacts just after the best positions sum to an upper bound on any unseen document's score. No position is read twice.
"""

from typing import NamedTuple

import numpy as np

from starcast.functions.batches import expand_ranges, lengths_to_offsets

# Direct accesses are batched into strides for vectorization. The stride grows by this factor on each iteration.
STRIDE_GROWTH = 1.5


class Ranking(NamedTuple):
    docs: np.ndarray
    scores: np.ndarray
    n_scored: int


class ImpactLists:
    """Posting lists sorted by descending impact, with random access to a document's position.

    Built from concatenated lists of the given ``sizes``, each holding ascending document ids and their impacts.
    """

    def __init__(self, sizes: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        list_ids = np.repeat(np.arange(len(sizes)), sizes)
        impact_order = np.lexsort((-impacts, list_ids))
        self._bounds = lengths_to_offsets(sizes)
        self._docs = docs[impact_order]
        self._impacts = impacts[impact_order]
        self._entries = list_ids << 32 | docs
        self._positions = np.empty(len(docs), np.int64)
        self._positions[impact_order] = np.arange(len(docs))
        self._seen = np.zeros(len(docs) + 1, bool)

    def _score(self, list_ids: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Sum each document's impacts over the given posting lists and mark its positions as seen."""
        lookup_keys = list_ids[:, None] << 32 | docs
        indices = np.searchsorted(self._entries[:-1], lookup_keys)
        is_present = self._entries[indices] == lookup_keys
        positions = self._positions[indices]
        self._seen[positions[is_present]] = True
        return (self._impacts[positions] * is_present).sum(axis=0)

    def top(self, list_ids: np.ndarray, k: int) -> Ranking:
        """Return the top ``k`` documents by positive total impact over the given lists, which must be distinct.

        Ties go to the lower document id. The search terminates early only when the threshold is strictly below the
        k-th score, since an unseen document could win a tie.
        """
        cursors, ends = self._bounds[list_ids], self._bounds[list_ids + 1]
        for start, end in zip(cursors, ends):
            self._seen[start:end] = False
        docs = self._docs[:0]
        scores = self._impacts[:0]
        n_scored = 0
        stride = 1.0
        while (is_active := cursors < ends).any():
            list_ids, cursors, ends = (
                list_ids[is_active],
                cursors[is_active],
                ends[is_active],
            )
            if self._impacts[cursors].sum() < max(
                scores[-1] if len(scores) == k else 0, 1
            ):
                break
            steps = np.minimum(ends - cursors, round(stride))
            positions = expand_ranges(cursors, steps)
            new_docs = np.unique(self._docs[positions[~self._seen[positions]]])
            docs = np.concatenate([docs, new_docs])
            scores = np.concatenate([scores, self._score(list_ids, new_docs)])
            top_indices = np.lexsort((docs, -scores))[:k]
            docs = docs[top_indices]
            scores = scores[top_indices]
            cursors = np.array(
                [
                    self._next_unseen(start, end)
                    for start, end in zip(cursors + steps, ends)
                ]
            )
            n_scored = n_scored + len(new_docs)
            stride = stride * STRIDE_GROWTH
        return Ranking(docs[scores > 0], scores[scores > 0], n_scored)

    def _next_unseen(self, start: int, end: int) -> int:
        """Return a list's first unseen position, or ``end`` if none. Assumes all before ``start`` are seen."""
        position = start + self._seen[start : end + 1].argmin()
        return end if self._seen[position] else position
