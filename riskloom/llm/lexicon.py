"""A weighted lexicon of abusive terms and an Aho-Corasick matcher for it."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick

from riskloom.llm.fitting import sigmoid
from riskloom.llm.folding import TextNormalizer

# Common English insults, and harmless phrases that contain one.
INSULTS = """asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser losers moron morons
    pathetic scum scumbag stupid trash worthless""".split()
HARMLESS_PHRASES = (
    "bastard file",
    "circus clown",
    "clown fish",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "loser pays",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

# Matches are down-weighted in longer texts: weights are divided by sqrt(1 + word_count / LENGTH_SCALE).
LENGTH_SCALE = 100


@dataclass(frozen=True)
class Lexicon:
    """Log-odds weights for words and phrases. A term ending in ``*`` is matched as a prefix.

    Matches inside one of the ``exceptions`` are ignored. ``bias`` is the log-odds of a text with no matches.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


SEED_LEXICON = Lexicon(dict.fromkeys(INSULTS, 5.0), HARMLESS_PHRASES)


def length_factor(word_count: int) -> float:
    return 1 / math.sqrt(1 + word_count / LENGTH_SCALE)


class LexiconMatcher:
    """Finds all terms and exceptions of a lexicon in one pass over a normalized text."""

    def __init__(self, lexicon: Lexicon, normalizer: TextNormalizer):
        self._lexicon, self._folder = lexicon, normalizer
        self._automaton = ahocorasick.Automaton()
        phrases = [*lexicon.weights, *lexicon.exceptions]
        terms = [*lexicon.weights, *[None] * len(lexicon.exceptions)]
        for phrase, normalized, term in zip(phrases, normalizer.fold(phrases), terms):
            if normalized.strip():
                pattern = normalized.rstrip() if phrase.endswith("*") else normalized
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def hits(self, texts: Sequence[str]) -> list[tuple[Counter, int]]:
        """Return each text's term counts (excluding matches inside exceptions) and word count.

        If a text has two possible normalizations, each term gets the higher of its two counts.
        """
        alternates = self._folder.second_readings(texts)
        return [
            (
                self._terms_in(normalized) | self._terms_in(alternates.get(i, "")),
                normalized.count(" ") - 1,
            )
            for i, normalized in enumerate(self._folder.fold(texts))
        ]

    def score(self, term_counts: Counter, word_count: int) -> float:
        total_weight = sum(
            self._lexicon.weights[term] * count for term, count in term_counts.items()
        )
        return float(
            sigmoid(self._lexicon.bias + total_weight * length_factor(word_count))
        )

    def _terms_in(self, normalized: str) -> Counter:
        matches = self._automaton.iter(normalized) if len(self._automaton) else ()
        spans = [(end - length, end, term) for end, (length, term) in matches]
        exception_spans = sorted(
            (start, end) for start, end, term in spans if term is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = list(
            accumulate((end for _, end in exception_spans), max, initial=-1)
        )
        return Counter(
            term
            for start, end, term in spans
            if max_ends[bisect_right(starts, start)] < end
        )
