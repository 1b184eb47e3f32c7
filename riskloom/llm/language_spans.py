"""Segment texts into spans by language.

The network's byte-level predictions are pooled by sentence. Sentences are then assigned the languages that maximize the
byte-weighted score minus a penalty per language switch, so a name or loanword does not start a new span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.batches import lengths_to_offsets, mark_run_starts
from riskloom.llm.frames import map_texts, with_struct_fields
from riskloom.llm.language_id import LETTER_PATTERN, LanguageIdentifier

_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?]\s)|(?<=[\n。！？])")
_SPAN_FIELDS = (
    "lang_spans array<struct<start: int, length: int, lang: string, score: double>>"
)


def mark_language_spans(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    change_cost: float = 16,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_spans``: sentence-aligned spans that cover the text, each with a ``lang`` and ``score``.

    ``start`` (zero-based) and ``length`` are in code points. A language switch must improve the byte-weighted score by
    ``change_cost``. Sentences without letters are merged into the previous span, and ties go to the first language.
    The array is empty if the text is null or has no letters, or if the identifier has no languages.

    Each row is processed independently on its full text, so duplicate rows get the same result and nulls in other
    columns have no effect. An existing ``lang_spans`` column is overwritten, and empty input gives an empty result.
    No shuffle is required.
    """
    if change_cost <= 0:
        raise ValueError("change_cost must be positive")

    def iter_spans(
        sentences: list[str], scores: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple]:
        labels = viterbi_decode(scores, change_cost)
        offsets = lengths_to_offsets(list(map(len, sentences))).tolist()
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(labels)), len(labels)]
        ):
            score = min(
                scores[start:end, labels[start]].sum() / weights[start:end].sum(), 1.0
            )
            yield offsets[start], offsets[end] - offsets[start], identifier.languages[
                labels[start]
            ], score

    def segment_batch(texts: pa.Array) -> list[tuple]:
        if not identifier.languages:
            return [([],)] * len(texts)
        sentences_by_doc = [
            _SENTENCE_END_PATTERN.split(text or "") for text in texts.to_pylist()
        ]
        sentences = pa.array(chain.from_iterable(sentences_by_doc), pa.string())
        weights = pc.if_else(
            pc.match_substring_regex(sentences, LETTER_PATTERN),
            pc.binary_length(sentences),
            0,
        ).to_numpy()
        # Round off float32 noise, which depends on a window's position in its batch.
        scores = identifier.probabilities(sentences).round(5) * weights[:, None]
        boundaries = lengths_to_offsets(list(map(len, sentences_by_doc)))[1:-1]
        return [
            (
                (
                    list(iter_spans(doc_sentences, doc_scores, doc_weights))
                    if doc_weights.any()
                    else []
                ),
            )
            for doc_sentences, doc_scores, doc_weights in zip(
                sentences_by_doc,
                np.split(scores, boundaries),
                np.split(weights, boundaries),
            )
        ]

    return with_struct_fields(docs, map_texts(segment_batch, text_col, _SPAN_FIELDS))


def viterbi_decode(scores: np.ndarray, change_cost: float) -> np.ndarray:
    """Return the Viterbi path: one column index per row, maximizing total score minus ``change_cost`` per switch."""
    path_scores = scores.copy()
    for previous, current in pairwise(path_scores):
        current += np.maximum(previous, previous.max() - change_cost)
    labels = path_scores.argmax(axis=1)
    switch_scores = path_scores.max(axis=1) - change_cost
    for row in reversed(range(len(path_scores) - 1)):
        if path_scores[row, labels[row + 1]] > switch_scores[row]:
            labels[row] = labels[row + 1]
    return labels
