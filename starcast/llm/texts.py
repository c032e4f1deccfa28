"""Vectorized text processing on Arrow batches within a Spark task."""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, make_valid_utf8, size, when

from starcast.functions.batches import bounded_slices

# Intermediate arrays are about 20x the size of the input text, so batches are processed in slices of this size.
BYTES_PER_SLICE = 1 << 20

# Spark's default limit suits short rows. With documents, each task would hold several copies of a 64 MB batch.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20

SPACE = ord(" ")
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already configures it."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def make_word_translation(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps word separators to spaces."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_TRANSLATION = make_word_translation(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = make_word_translation(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = BYTES_PER_SLICE
) -> Iterator[pa.Array]:
    """Yield non-null texts in slices of bounded size. An oversized text gets its own slice and is never split."""
    return (
        texts[row_slice]
        for row_slice in bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)
    )


def map_text_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func``, which returns one value per text, to bounded slices of a batch and concatenate the results."""
    return pa.concat_arrays(
        [func(text_slice) for text_slice in iter_text_slices(texts)]
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    ``joined`` holds the lowercased words, each followed by one space, so the words in the range ``[i, j)`` are
    ``joined[starts[i] : starts[j] - 1]``. Text ``t`` contains the words in ``[firsts[t], firsts[t + 1])``.
    ``origins`` holds the byte offset of each word within its source text.
    """

    joined: bytes
    starts: np.ndarray
    firsts: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes) -> "Words":
        """Split non-null texts into words using a table from :func:`make_word_translation`."""
        raw, offsets = get_utf8_buffers(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        data = np.frombuffer(raw.tobytes().translate(translation), np.uint8)
        in_word = data != SPACE
        prev_in_word = np.roll(in_word, 1)
        joined = data[in_word | prev_in_word]
        word_offsets = np.flatnonzero(in_word & ~prev_in_word)
        first_words = np.searchsorted(word_offsets, offsets)
        starts = np.concatenate([[0], np.flatnonzero(joined == SPACE) + 1])
        return cls(
            joined.tobytes(),
            starts,
            first_words,
            word_offsets - np.repeat(offsets[:-1], np.diff(first_words)),
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.firsts)

    def as_array(self) -> pa.Array:
        """Return all words as a flat Arrow string array."""
        offsets = (self.starts - np.arange(len(self.starts))).astype(np.int32)
        data = pa.py_buffer(self.joined.translate(None, b" "))
        return pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), data
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.firsts, word_indices, "right") - 1

    def phrases(
        self, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the space-joined words of each half-open word range."""
        byte_starts = self.starts[word_starts]
        byte_ends = np.maximum(self.starts[word_ends] - 1, byte_starts)
        return map(
            self.joined.__getitem__,
            map(slice, memoryview(byte_starts), memoryview(byte_ends)),
        )

    def extents(
        self, texts: pa.Array, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> np.ndarray:
        """Return two rows: the start and end code point offsets of each non-empty word range in its source text."""
        data, offsets = get_utf8_buffers(texts)
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        text_starts = offsets[self.text_of(word_starts)]
        last_word_lengths = self.starts[word_ends] - self.starts[word_ends - 1] - 1
        byte_spans = np.stack(
            [self.origins[word_starts], self.origins[word_ends - 1] + last_word_lengths]
        )
        return byte_spans - (
            np.searchsorted(continuations, text_starts + byte_spans)
            - np.searchsorted(continuations, text_starts)
        )

    def hashes(self) -> np.ndarray:
        """Compute a fast hash of each word's length and its first and last eight bytes. Collisions are possible."""
        uint64_view = np.ndarray(
            len(self.joined), "<u8", self.joined + bytes(8), strides=1
        )
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        unused_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
        head = uint64_view[starts] << unused_bits >> unused_bits
        tail = uint64_view[starts + np.maximum(lengths - 8, 0)] << unused_bits
        mixed = (
            head * HASH_MULTIPLIER + tail + lengths.astype(np.uint64)
        ) * HASH_MULTIPLIER
        return mixed ^ (mixed >> np.uint64(29))

    def window_hashes(self, lengths: Collection[int]) -> dict[int, np.ndarray]:
        """For each n-gram length, combine :meth:`hashes` into a rolling hash of the n-gram starting at each word."""
        word_hashes = self.hashes()
        rolling = np.zeros(len(word_hashes) + 1, np.uint64)
        hashes_by_length = {}
        for length in range(1, max(lengths, default=0) + 1):
            rolling = (rolling[:-1] + word_hashes[length - 1 :]) * HASH_MULTIPLIER
            if length in lengths:
                hashes_by_length[length] = rolling
        return hashes_by_length


def split_normalized_words(texts: pa.Array) -> Words:
    """Split non-null texts on whitespace and ASCII punctuation after NFKC normalization and lowercasing."""
    return Words.of(
        pc.utf8_lower(pc.utf8_normalize(texts, "NFKC")), PUNCTUATION_TRANSLATION
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``start, end`` spans from a text. Spans must be code point offsets, sorted and non-overlapping."""

    def remove_row_spans(
        row_text: str | None, row_spans: list[dict] | None
    ) -> str | None:
        if not row_spans:
            return row_text
        retained_ranges = zip(
            [0, *(span["end"] for span in row_spans)],
            [*(span["start"] for span in row_spans), len(row_text)],
        )
        return "".join(row_text[start:end] for start, end in retained_ranges)

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                remove_row_spans(row_text.as_py(), row_spans.as_py())
                for row_text, row_spans in zip(texts, span_lists)
            ),
            pa.string(),
        )

    has_spans = size(spans) > 0
    return coalesce(
        remove_spans_udf(when(has_spans, make_valid_utf8(text)), spans), text
    )
