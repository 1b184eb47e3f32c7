"""Normalize obfuscated text for lexicon matching: homoglyphs, leetspeak and invisible characters."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import numpy as np

from riskloom.llm.batches import lengths_to_offsets, mark_run_starts

# Latin letters mapped to their Cyrillic, Greek, Armenian and phonetic homoglyphs (in either lower or upper case).
HOMOGLYPHS_BY_LETTER = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "с",
    "d": "ԁð",
    "e": "еєεɛ",
    "f": "ϝ",
    "g": "ԍց",
    "h": "нһհ",
    "i": "іӏιɩ",
    "j": "јϳ",
    "k": "кκĸ",
    "m": "мμ",
    "n": "пηո",
    "o": "оοσօ",
    "p": "рρ",
    "q": "ԛզ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υս",
    "v": "ѵν",
    "w": "ԝѡω",
    "x": "хχ",
    "y": "уүγ",
    "z": "ζ",
}
HOMOGLYPHS = {
    homoglyph: latin
    for latin, homoglyphs in HOMOGLYPHS_BY_LETTER.items()
    for homoglyph in homoglyphs
}
# Leetspeak digits and symbols mapped to the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "$": "s",
    "@": "a",
}
# Symbols that, before a letter, can be either a letter substitute or a word separator.
AMBIGUOUS_SYMBOLS = {
    "!": "i",
    "¡": "i",
    "|": "l",
    "+": "t",
    "€": "e",
    "£": "l",
    "¢": "c",
}

_TABLE_SIZE = 0x20000
_COMBINING_MARKS = range(0x300, 0x370)
_VARIATION_SELECTORS = range(0xFE00, 0xFE10)
_SPACE = ord(" ")
_TEXT_END = ord("\n")
_INVISIBLE = 0
# Matches the Unicode names of Latin letter variants: stroked, hooked, dotless, small capital or boxed.
_LATIN_VARIANT_PATTERN = re.compile(
    r"(?:LATIN|INDICATOR) (?:\w+ )*?LETTER (?:SMALL CAPITAL |DOTLESS |SCRIPT )?(\w)(?: WITH|$)"
)
_AMBIGUOUS_SYMBOL_PATTERN = re.compile(rf"[{''.join(AMBIGUOUS_SYMBOLS)}](?=\w)")


def _normalize_character(character: str) -> tuple[int, int]:
    """Return a character's normalized code point with and without accents."""
    code_point = ord(character)
    if (
        unicodedata.category(character) == "Cf"
        or code_point in _COMBINING_MARKS
        or code_point in _VARIATION_SELECTORS
    ):
        return _INVISIBLE, _INVISIBLE
    lowercase = character.lower()[0]
    base, *marks = unicodedata.normalize("NFD", lowercase)
    is_accented = bool(marks) and ord(marks[0]) in _COMBINING_MARKS
    unaccented = base if is_accented else lowercase
    if variant := _LATIN_VARIANT_PATTERN.search(unicodedata.name(unaccented, "")):
        unaccented = variant[1].lower()
    if not (
        unaccented.isalnum()
        or unaccented in LEET_SUBSTITUTIONS
        or unicodedata.category(unaccented).startswith("M")
    ):
        return _SPACE, _SPACE
    # Treat "l" and "i" as the same letter, since "1" or a capital "I" can substitute for "l".
    normalized = ord(HOMOGLYPHS.get(unaccented, unaccented).replace("l", "i"))
    return ord(lowercase) if is_accented else normalized, normalized


class TextNormalizer:
    """Converts texts to normalized words separated by single spaces.

    An accent can either distinguish two words or obfuscate one, as can a symbol like the one in ``id!ot``.
    Texts that contain either therefore have an alternate normalization.
    """

    def __init__(self) -> None:
        lookup_tables = np.array(
            [
                _normalize_character(chr(code_point))
                for code_point in range(_TABLE_SIZE)
            ],
            np.uint32,
        )
        self._with_accents, self._without_accents = lookup_tables.T.copy()
        chars_below_a = "".join(map(chr, range(ord("a"))))
        self._letter_for = np.array(
            [ord(LEET_SUBSTITUTIONS.get(char, char)) for char in chars_below_a],
            np.uint32,
        )

    def fold(self, texts: Sequence[str]) -> list[str]:
        """Normalize each text to `` word word ``, space-padded at both ends, or to one space if it has no words."""
        return self._fold(texts, self._with_accents)

    def second_readings(self, texts: Sequence[str]) -> dict[int, str]:
        """Return potentially ambiguous texts by index, normalized without accents and with symbols read as letters."""
        substituted = (
            _AMBIGUOUS_SYMBOL_PATTERN.subn(
                lambda match: AMBIGUOUS_SYMBOLS[match[0]], text
            )
            for text in texts
        )
        ambiguous = {
            index: text
            for index, (text, num_subs) in enumerate(substituted)
            if num_subs or not text.isascii()
        }
        return dict(
            zip(ambiguous, self._fold(list(ambiguous.values()), self._without_accents))
        )

    def _fold(self, texts: Sequence[str], lookup_table: np.ndarray) -> list[str]:
        texts = [unicodedata.normalize("NFKC", text) for text in texts]
        code_points = np.frombuffer(
            "".join(f" {text} \n" for text in texts).encode("utf-32-le"), np.uint32
        )
        normalized = np.where(
            code_points < _TABLE_SIZE,
            lookup_table.take(code_points, mode="clip"),
            code_points,
        )
        normalized[lengths_to_offsets([len(text) + 3 for text in texts])[1:] - 1] = (
            _TEXT_END
        )
        normalized = normalized[normalized != _INVISIBLE]
        self._read_stand_ins(normalized)
        normalized = normalized[(normalized != _SPACE) | mark_run_starts(normalized)]
        return normalized.tobytes().decode("utf-32-le").split("\n")[:-1]

    def _read_stand_ins(self, code_points: np.ndarray) -> None:
        """Decode leetspeak next to letters in place. Numbers are kept; three consecutive symbols become a separator."""
        symbol_indices = np.flatnonzero(
            (code_points == ord("$")) | (code_points == ord("@"))
        )
        code_points[
            symbol_indices[:-2][symbol_indices[2:] - symbol_indices[:-2] == 2][:, None]
            + np.arange(3)
        ] = _SPACE

        positions = np.flatnonzero((code_points > _SPACE) & (code_points < ord("a")))
        is_run_start = mark_run_starts(positions - np.arange(len(positions)))
        before = code_points[positions[is_run_start] - 1]
        after = code_points[positions[np.roll(is_run_start, -1)] + 1]
        in_word = ((before != _SPACE) | (after != _SPACE))[np.cumsum(is_run_start) - 1]
        code_points[positions[in_word]] = self._letter_for[
            code_points[positions[in_word]]
        ]
        code_points[symbol_indices[code_points[symbol_indices] < ord("a")]] = _SPACE
