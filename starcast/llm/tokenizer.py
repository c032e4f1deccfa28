"""Encoding texts with a tokenizer file of the ``tokenizers`` library.

Texts are encoded whole, with nothing added. The names of special tokens are ordinary text, so a document cannot
smuggle in a control token.
"""

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starcast.functions.batches import lengths_to_offsets
from starcast.llm.texts import get_utf8_buffers, iter_text_slices

DEFAULT_FILE = "byte_bpe_50k.json"

ENCODE_BYTES = 4 << 20
LIBRARY_CALL_BYTES = 64 << 10
REMEMBERED_BYTES = 32 << 20

TOKEN_LISTS = pa.list_(pa.int32())

# The bytes with which a white space character can begin in UTF-8.
_MAY_BE_BLANK = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])

# Byte-level BPE writes a visible Latin-1 byte as that character, and the others in turn as those from U+0100 on.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_SIGNS = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")

# Latin, Greek or Cyrillic letters after at most one space: a piece that the tokenizer's splitter would leave whole.
ONE_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file, by default one in ``$TOKENIZER_DIR``. It travels with the job."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text("utf-8")


def append_end_id(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    """The lists that :meth:`Encoder.encode` returns, each with one more id at its end."""
    bounds = ids.offsets.to_numpy()
    ended = np.insert(ids.values.to_numpy(), bounds[1:], end_id)
    return pa.ListArray.from_arrays(bounds + np.arange(len(bounds)), ended)


def _is_plain_byte_bpe(definition: dict) -> bool:
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and splitter.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(sign in model["vocab"] for sign in ByteLevel.alphabet())
        and all(token["special"] for token in definition["added_tokens"])
    )


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut where byte-level BPE is sure to start a new token, and the number of each text's first piece.

    That is after an ASCII letter that another ASCII character follows, and at the last space before a word.
    """
    data, offsets = get_utf8_buffers(texts)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    cuts[spaces[~_MAY_BE_BLANK[data[spaces + 1]]]] = cuts[offsets] = True
    bounds = np.flatnonzero(cuts).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(bounds, offsets)


class Encoder:
    """A tokenizer for the length of one task.

    Most words of a corpus are repeats. With a byte-level BPE tokenizer, the library is therefore given each distinct
    piece only once, and a bounded number of results are remembered. The ids are exactly those of the whole text.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._by_pieces = _is_plain_byte_bpe(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        # What is remembered: pieces with their ids, and their sorted hashes with the slot of each.
        self._pieces = pa.array([""])
        self._ids = pa.array([[]], TOKEN_LISTS)
        self._hashes = np.zeros(1, np.uint64)
        self._slots = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of non-null texts, which should be a slice of about ``ENCODE_BYTES``."""
        if not self._by_pieces:
            each = (
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            )
            return pa.array(each, TOKEN_LISTS)
        # The remembered arrays grow with every call, and Arrow would keep each size that it has ever allocated.
        pa.default_memory_pool().release_unused()
        pieces, firsts = pretokenize(texts)
        coded = pieces.dictionary_encode()
        ids = self._ids_of(coded.dictionary).take(coded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(firsts), ids.values)

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, np.asarray(pieces.cast(pa.binary()))),
            np.uint64,
        )
        order = np.argsort(hashes)
        slots = np.empty(len(pieces), np.int32)
        slots[order] = self._slots[
            np.searchsorted(self._hashes, hashes[order], "right") - 1
        ]
        missing = order[
            np.asarray(pc.not_equal(pieces, self._pieces.take(slots)))[order]
        ]

        is_word = np.asarray(pc.match_substring_regex(pieces.take(missing), ONE_WORD))
        words = pieces.take(missing[is_word])
        others = pieces.take(missing[~is_word])
        slots[np.concatenate([missing[is_word], missing[~is_word]])] = len(
            self._pieces
        ) + np.arange(len(missing))
        of_words = map(self._encode_words, iter_text_slices(words, LIBRARY_CALL_BYTES))
        of_others = map(
            self._encode_pieces, iter_text_slices(others, LIBRARY_CALL_BYTES)
        )
        ids = pa.concat_arrays([self._ids, *of_words, *of_others])
        # Frequent pieces come early, so once the memory is full it simply stays as it is.
        if self._pieces.nbytes + ids.nbytes <= REMEMBERED_BYTES:
            self._pieces, self._ids = (
                pa.concat_arrays([self._pieces, words, others]),
                ids,
            )
            places = np.searchsorted(self._hashes, hashes[missing])
            self._hashes = np.insert(self._hashes, places, hashes[missing])
            self._slots = np.insert(self._slots, places, slots[missing])
        return ids.take(slots)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Single words go straight to the tokenizer's model, without the cost of its splitter."""
        data, offsets = get_utf8_buffers(words)
        signs = _BYTE_SIGNS[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        return self._by_piece(
            [t.id for a, b in pairwise(offsets.tolist()) for t in tokenize(signs[a:b])],
            words,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        texts = [pieces.to_pylist()]
        (encoded,) = self._tokenizer.encode_batch_fast(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return self._by_piece(encoded.ids, pieces)

    def _by_piece(self, ids: list[int], pieces: pa.Array) -> pa.ListArray:
        """Tell the ids of consecutive pieces apart by the bytes that each token stands for."""
        ids = np.array(ids, np.int32)
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(pc.binary_length(pieces).to_numpy()),
        )
        return pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
