"""Tokenize batches of text into 64-bit hashes of words and word n-grams."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import (
    lengths_to_offsets,
    get_column_bytes,
    concat_ranges,
    mark_run_starts,
)

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` elements."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    return mix64(combined)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Hash each string without tokenizing it."""
    data, offsets = get_column_bytes(strings)
    return _hash_spans(data.tobytes() + bytes(8), offsets[:-1], np.diff(offsets))


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, the inverse indices, and the index of one occurrence of each hash."""
    # Sorting with the indices packed into the low bits is three times faster than argsort and rarely needs the fallback.
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
    is_run_start = mark_run_starts(sorted_hashes)
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = np.cumsum(is_run_start) - 1
    unique_indices = order[np.flatnonzero(is_run_start)]
    return hashes[unique_indices], inverse, unique_indices


@dataclass(frozen=True)
class TokenizedTexts:
    """Word tokens for a batch of texts. ``starts`` and ``ends`` are byte offsets into the concatenated texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ) -> TokenizedTexts:
        """Lowercase ASCII letters and split on runs of ASCII ``separators``. A space is always a separator."""
        data, text_offsets = get_column_bytes(texts)
        translation_table = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        normalized = data.tobytes().translate(translation_table) + b" " * 8
        in_token = np.frombuffer(normalized, np.uint8, len(data) + 1) != ord(" ")
        continues_token = np.concatenate([[False], in_token[1:] & in_token[:-1]])
        continues_token[text_offsets] = False
        starts = np.flatnonzero(in_token & ~continues_token)
        ends = np.flatnonzero(in_token[:-1] & ~continues_token[1:]) + 1
        return cls(
            _hash_spans(normalized, starts, ends - starts),
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of ``width`` words, and the n-gram count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return (
            window_hashes(self.hashes, width)[concat_ranges(self.bounds[:-1], counts)],
            counts,
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``ngrams``, but a non-empty text with fewer than ``width`` words is padded to one shingle."""
        padded_counts = np.where(self.counts > 0, np.maximum(self.counts, width), 0)
        offsets = lengths_to_offsets(padded_counts)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], self.counts)] = self.hashes
        counts = np.maximum(padded_counts - width + 1, 0)
        return window_hashes(padded, width)[concat_ranges(offsets[:-1], counts)], counts


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges eight bytes at a time. ``data`` must end with eight bytes of padding."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = (
        uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64) * GOLDEN_RATIO_64
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_chunk_counts = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, extra_chunk_counts)
        chunk_idx = concat_ranges(1, extra_chunk_counts)
        chunks = uint64_view[starts[span_idx] + 8 * chunk_idx] & _LOW_BYTE_MASKS.take(
            lengths[span_idx] - 8 * chunk_idx, mode="clip"
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(chunks + chunk_idx.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(extra_chunk_counts)[:-1],
        )
    return mix64(hashes)
