"""Content-defined sampling of word windows, so that every copy of a passage yields the same windows.

One of every ``ANCHOR_SPACING`` consecutive windows is selected, based on the position of the minimum hash among the
short n-grams they cover. Selection depends on nothing else, so it is unaffected by line breaks, punctuation or
surrounding text. The sampling density is about one window in fourteen (Groot Koerkamp and Pibiri, "The
mod-minimizer", 2024).
"""

import unicodedata
from dataclasses import replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starcast.functions.batches import expand_ranges
from starcast.llm.texts import PUNCTUATION_TRANSLATION, Words, split_normalized_words

ANCHOR_SPACING = 21
# Window digests use a separate seed so that a window is never treated as a duplicate of a line with the same words.
DIGEST_SEED = 1

POSITION_MASK = np.uint64(0xFFFF_FFFF)

# Characters that normalize to ASCII whitespace or punctuation, such as the no-break space and the full-width comma.
NON_ASCII_SEPARATORS = "".join(
    char
    for char in map(chr, range(0x80, 0x10000))
    if (normal := unicodedata.normalize("NFKC", char)).isascii()
    and not any(map(str.isalnum, normal))
)


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``width`` hashes, by upper 32 bits."""
    minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, width - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & POSITION_MASK).view(np.int64)


def _select_window_starts(words: Words, window_size: int) -> np.ndarray:
    ngram_size = window_size - ANCHOR_SPACING
    context_size = window_size + ANCHOR_SPACING - 1
    context_starts = expand_ranges(
        words.firsts[:-1], np.maximum(words.counts() - context_size + 1, 0)
    )
    minimizers = _minimizer_positions(
        words.window_hashes([ngram_size])[ngram_size], 2 * ANCHOR_SPACING
    )[context_starts]
    return np.flatnonzero(
        np.bincount(context_starts + (minimizers - context_starts) % ANCHOR_SPACING)
    )


def _thin_periodic_windows(
    text_ids: np.ndarray,
    starts: np.ndarray,
    block_ids: np.ndarray,
    digests: pa.Array,
    window_size: int,
) -> np.ndarray:
    """Return the indices of the windows to keep after downsampling periodic text, where nearly all are selected.

    The first occurrence of a window repeated within a text must not be overlapped by repeats, so repeats are kept
    only if they start after it ends. Consecutive identical windows in a block of ``ANCHOR_SPACING`` words are
    deduplicated, keeping the first.
    """
    keys = text_ids << 32 | digests.dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    protected_ends = np.zeros_like(starts)
    protected_ends[first_indices[counts > 1]] = (
        starts[first_indices[counts > 1]] + window_size
    )
    candidates = np.union1d(
        first_indices, np.flatnonzero(starts >= np.maximum.accumulate(protected_ends))
    )
    return candidates[
        np.diff(np.stack([keys[candidates], block_ids[candidates]]), prepend=-1).any(
            axis=0
        )
    ]


def extract_anchored_windows(texts: pa.Array, window_size: int) -> pa.Table:
    """Return ``text, digest, start, end`` for sampled windows of ``window_size`` words.

    ``window_size`` must exceed ``ANCHOR_SPACING``. Two texts that share ``window_size + ANCHOR_SPACING - 1``
    consecutive words, as tokenized by :func:`split_normalized_words`, both yield a window with the same digest.
    ``text`` is the index of the source text. Offsets are in code points and cover whole words of the original text.
    """
    texts = pc.replace_substring_regex(texts, f"[{NON_ASCII_SEPARATORS}]", " ")
    raw_words = Words.of(texts, PUNCTUATION_TRANSLATION)
    normalized = split_normalized_words(raw_words.as_array())
    words = replace(normalized, firsts=normalized.firsts[raw_words.firsts])

    window_starts = _select_window_starts(words, window_size)
    phrases = words.phrases(window_starts, window_starts + window_size)
    digests = pa.array(
        map(xxhash.xxh3_128_digest, phrases, repeat(DIGEST_SEED)), pa.binary()
    )
    starts, ends = raw_words.extents(
        texts,
        normalized.text_of(window_starts),
        normalized.text_of(window_starts + window_size - 1) + 1,
    )
    text_ids = words.text_of(window_starts)
    keep_indices = _thin_periodic_windows(
        text_ids,
        window_starts,
        (window_starts - words.firsts[text_ids]) // ANCHOR_SPACING,
        digests,
        window_size,
    )
    return pa.table(
        {"text": text_ids, "digest": digests, "start": starts, "end": ends}
    ).take(keep_indices)
