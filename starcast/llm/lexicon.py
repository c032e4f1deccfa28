"""Lexicon matching in a single Aho-Corasick scan, robust to homoglyphs, invisible characters and leetspeak.

A term is a word, a phrase or a stem such as ``idiot*``. A match must start at a word boundary and, unless the term
is a stem, end at one. Matches contained in an exception phrase are ignored.
"""

import re
import unicodedata
from collections.abc import Iterable
from typing import NamedTuple

import ahocorasick

STEM_WILDCARD = "*"
# Keys are truncated to this length because the library recurses on trie depth. The rest is compared after a hit.
KEY_LENGTH = 256

# Cyrillic, Greek and phonetic homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВвΒ",
    "c": "сСς",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНнΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Soft hyphen, zero-width space, non-joiner and joiner, word joiner and byte order mark.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Leetspeak substitutions for each letter. Since 1 can mean i or l, the scan treats those two letters as equivalent.
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!|l",
    "o": "0",
    "s": "5$",
    "t": "7+",
}

_HOMOGLYPH_TO_LATIN = {
    char: letter
    for letter, chars in {**HOMOGLYPHS, "": INVISIBLE_CHARS}.items()
    for char in chars
}
_OBFUSCATION_PATTERN = re.compile(f"[{''.join(_HOMOGLYPH_TO_LATIN)}]")
_LEET_TO_LETTER = {
    char: letter for letter, chars in LEET_SUBSTITUTIONS.items() for char in chars
}
_LEET_TRANSLATION_TABLE = bytes.maketrans(
    "".join(_LEET_TO_LETTER).encode(), "".join(_LEET_TO_LETTER.values()).encode()
)


def fold(text: str) -> str:
    """Normalize text: apply NFKC, map homoglyphs to Latin, drop invisible characters, lowercase and collapse spaces."""
    latin = _OBFUSCATION_PATTERN.sub(
        lambda match: _HOMOGLYPH_TO_LATIN[match[0]], unicodedata.normalize("NFKC", text)
    )
    return " ".join(latin.lower().split())


def word_count(normalized: str) -> int:
    """Count the words in text normalized by :func:`fold`."""
    return normalized.count(" ") + bool(normalized)


def _skeleton(normalized: str) -> str:
    return normalized.encode().translate(_LEET_TRANSLATION_TABLE).decode()


def _matches_phrase(candidate: str, phrase: str) -> bool:
    """Return whether ``candidate`` equals ``phrase`` or is a leetspeak variant of it.

    A variant has the same skeleton and at least one letter, and each of its letters matches the phrase exactly.
    """
    if candidate == phrase:
        return True
    letter_matches = [
        char == expected for char, expected in zip(candidate, phrase) if char.isalpha()
    ]
    return (
        bool(letter_matches)
        and all(letter_matches)
        and _skeleton(candidate) == _skeleton(phrase)
    )


class Match(NamedTuple):
    term: str
    start: int
    end: int


class Matcher:
    """Aho-Corasick matcher for lexicon terms and exception phrases."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()):
        self._automaton = ahocorasick.Automaton()
        for entries, is_exception in ((terms, False), (exceptions, True)):
            for entry in entries:
                phrase = fold(entry.removesuffix(STEM_WILDCARD))
                key = _skeleton(phrase[:KEY_LENGTH])
                self._automaton.add_word(
                    key, [*self._automaton.get(key, []), (entry, phrase, is_exception)]
                )
        self._automaton.make_automaton()

    def find(self, text: str) -> list[Match]:
        """Return all matches, including overlapping ones, in text already normalized by :func:`fold`."""
        matches, exception_ends = [], {}
        for last_index, entries in (
            self._automaton.iter(_skeleton(text)) if len(self._automaton) else ()
        ):
            for entry, phrase, is_exception in entries:
                start = last_index + 1 - min(len(phrase), KEY_LENGTH)
                end = start + len(phrase)
                ends_mid_word = text[end : end + 1].isalnum() and not entry.endswith(
                    STEM_WILDCARD
                )
                if (
                    ends_mid_word
                    or text[start - 1 : start].isalnum()
                    or not _matches_phrase(text[start:end], phrase)
                ):
                    continue
                if is_exception:
                    exception_ends.update(dict.fromkeys(range(start, end), end))
                else:
                    matches.append(Match(entry, start, end))
        return [
            match for match in matches if match.end > exception_ends.get(match.start, 0)
        ]
