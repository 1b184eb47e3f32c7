"""Executor-side steps for finding repeated passages with a sparse suffix array.

For each window of ``min_words`` words, only the suffix at its minimizer is sampled: the position where the
seed, an n-gram half as long as the window, has the smallest hash. Sampling depends only on content, so all
occurrences of a passage yield the same suffixes. See Grabowski and Raniszewski, "Sampling the Suffix Array with
Minimizers" (2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.batches import (
    build_binary_column,
    get_column_bytes,
    get_parent_indices,
    concat_ranges,
    mark_run_starts,
    split_batches_by_text_size,
    rebatch_by_group,
)
from riskloom.llm.words import GOLDEN_RATIO_64, TokenizedTexts, mix64, window_hashes

RETAINED_SCHEMA = "seed long, doc_id long, position long"
SUFFIX_SCHEMA = "seed long, part long, is_split boolean, doc_id long, position long, before binary, after binary"
# Word ranges. ``unsettled`` is the hash of a window that is the first occurrence within one part of a split seed,
# but not necessarily across all parts.
MATCH_SCHEMA = "doc_id long, start long, end long, is_later boolean, unsettled long"

# Keep slices small: if a text repeats one word, every suffix is sampled and its context inflates the data about 100x.
_SIDES_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class SparseSuffixes:
    min_words: int

    @property
    def seed_words(self) -> int:
        return self.min_words // 2

    @property
    def side_words(self) -> int:
        """Maximum number of words a window can extend beyond its seed."""
        return self.min_words - self.seed_words

    def retain(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the minimizer of each window of ``min_words`` words, taking the leftmost on ties."""
        for batch in split_batches_by_text_size(batches):
            words = TokenizedTexts.of(batch["text"])
            seed_hashes = window_hashes(words.hashes, self.seed_words)
            window_starts = concat_ranges(
                words.bounds[:-1], np.maximum(words.counts - self.min_words + 1, 0)
            )
            positions = _sliding_argmin(seed_hashes, self.side_words + 1)[window_starts]
            positions = positions[mark_run_starts(positions)]
            text_idx = np.searchsorted(words.bounds, positions, "right") - 1
            columns = [
                seed_hashes[positions].view(np.int64),
                batch["doc_id"].take(text_idx),
                positions - words.bounds[text_idx],
            ]
            yield pa.record_batch(columns, names=["seed", "doc_id", "position"])

    def fetch_sides(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the left and right context of each ``wanted`` seed.

        Context words are 32-bit hashes, ordered nearest first and zero-padded beyond the text boundaries.
        """
        context_offsets = np.arange(self.side_words)
        for batch in split_batches_by_text_size(batches, _SIDES_SLICE_BYTES):
            words = TokenizedTexts.of(batch["text"])
            text_starts = words.bounds[:-1] + self.side_words * np.arange(
                1, len(batch) + 1
            )
            padded_hashes = np.zeros(
                len(words.hashes) + self.side_words * (len(batch) + 1), np.uint32
            )
            padded_hashes[concat_ranges(text_starts, words.counts)] = np.maximum(
                words.hashes >> np.uint64(32), 1
            )

            seed, part, num_parts, position = batch["wanted"].flatten().flatten()
            text_idx = get_parent_indices(
                pc.list_value_length(batch["wanted"]).to_numpy()
            )
            seed_starts = (text_starts[text_idx] + position.to_numpy())[:, None]
            row_offsets = np.arange(len(text_idx) + 1)
            yield pa.record_batch(
                {
                    "seed": seed,
                    "part": part,
                    "is_split": pc.greater(num_parts, 1),
                    "doc_id": batch["doc_id"].take(text_idx),
                    "position": position,
                    "before": build_binary_column(
                        padded_hashes[seed_starts - 1 - context_offsets], row_offsets
                    ),
                    "after": build_binary_column(
                        padded_hashes[seed_starts + self.seed_words + context_offsets],
                        row_offsets,
                    ),
                }
            )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield repeated word ranges. The input suffixes must be sorted by ``seed``, ``part`` and ``after``."""
        for rows, is_group_start in rebatch_by_group(batches, ["seed", "part"]):
            suffixes = _SortedSuffixes(rows, self.min_words)
            is_first, is_later = suffixes.repeated_runs(is_group_start)
            yield suffixes.covered_ranges(is_first, is_later=False)
            yield suffixes.covered_ranges(is_later, is_later=True)
            yield suffixes.unsettled_runs(
                ~is_later & rows["is_split"].to_numpy()[:, None]
            )


class _SortedSuffixes:
    """A batch of sorted suffixes.

    Window masks have one row per suffix; column ``c`` is the window that starts ``c`` words before the seed.
    """

    def __init__(self, rows: pa.Table, min_words: int):
        self._min_words = min_words
        self._seed, self._doc_id, self._position = (
            rows[name].to_numpy() for name in ("seed", "doc_id", "position")
        )
        self._before, self._after = (
            get_column_bytes(rows[name])[0].view(np.uint32).reshape(len(rows), -1)
            for name in ("before", "after")
        )
        self._side = self._after.shape[1]

    def repeated_runs(
        self, is_group_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for the first and for the later occurrences of repeated windows.

        Two suffixes share a window if the longest common prefix (LCP) of every adjacent pair between them
        covers it: on the right in suffix order, and on the left in left-context order.
        """
        left_order = np.lexsort(
            (self._before.view(f"S{4 * self._side}").ravel(), np.cumsum(is_group_start))
        )
        left_lcp = _common_prefix_lengths(self._before[left_order], is_group_start)
        right_lcp = _common_prefix_lengths(self._after, is_group_start)
        corpus_order = np.lexsort((self._position, self._doc_id))
        left_rank = np.argsort(left_order)[corpus_order]

        is_first, is_later = np.zeros((2, len(corpus_order), self._side + 1), bool)
        for left_len in range(self._side + 1):
            window_ids = (
                np.cumsum(left_lcp < left_len)[left_rank] << 32
                | np.cumsum(right_lcp < self._side - left_len)[corpus_order]
            )
            order = np.argsort(window_ids, kind="stable")
            is_duplicate = ~mark_run_starts(window_ids[order])
            (
                is_first[corpus_order[order], left_len],
                is_later[corpus_order[order], left_len],
            ) = (~is_duplicate & np.roll(is_duplicate, -1), is_duplicate)
        return is_first, is_later

    def covered_ranges(self, window_mask: np.ndarray, is_later: bool) -> pa.RecordBatch:
        """Merge each suffix's selected windows into one range. They always overlap, as all contain the seed."""
        row_idx = np.flatnonzero(window_mask.any(axis=1))
        start = (
            self._position[row_idx]
            - self._side
            + window_mask[row_idx, ::-1].argmax(axis=1)
        )
        end = (
            self._position[row_idx]
            - window_mask[row_idx].argmax(axis=1)
            + self._min_words
        )
        return _build_match_batch(
            self._doc_id[row_idx],
            start,
            end,
            is_later,
            pa.nulls(len(row_idx), pa.int64()),
        )

    def unsettled_runs(self, window_mask: np.ndarray) -> pa.RecordBatch:
        """Return the selected windows that lie entirely within their text, each with a content hash."""
        row_idx, left_len = np.nonzero(window_mask)
        context = np.hstack([self._before[:, ::-1], self._after])
        words = context[
            row_idx[:, None], (self._side - left_len)[:, None] + np.arange(self._side)
        ]
        hashes = self._seed.view(np.uint64)[row_idx] + left_len.astype(np.uint64)
        for word in words.T:
            hashes = mix64(hashes) * GOLDEN_RATIO_64 + word
        start = self._position[row_idx] - left_len
        matches = _build_match_batch(
            self._doc_id[row_idx],
            start,
            start + self._min_words,
            False,
            hashes.view(np.int64),
        )
        return matches.filter(words.all(axis=1))


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _common_prefix_lengths(
    contexts: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Return the number of leading words each row shares with the previous row, or -1 at the start of a group."""
    is_equal = (contexts == np.roll(contexts, 1, axis=0)) & (contexts != 0)
    return np.where(
        is_group_start, -1, np.logical_and.accumulate(is_equal, axis=1).sum(axis=1)
    )


def _build_match_batch(
    doc_id: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    is_later: bool,
    unresolved_hashes: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    columns = [doc_id, start, end, np.full(len(doc_id), is_later), unresolved_hashes]
    return pa.record_batch(
        columns, names=["doc_id", "start", "end", "is_later", "unsettled"]
    )
