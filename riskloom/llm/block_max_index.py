"""An inverted index that uses block-max WAND to find all entries meeting a score threshold.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np

from riskloom.llm.batches import lengths_to_offsets, concat_ranges

BLOCK_POSTINGS = 16


class BlockMaxIndex:
    """Postings sorted by term and entry, with the maximum weight of each posting list and each of its blocks.

    Term IDs must be consecutive and start at 0.
    """

    def __init__(self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray):
        order = np.lexsort((entries, terms))
        self._entries = entries[order]
        self._weights = weights[order]
        lengths = np.bincount(terms)
        self._lists = lengths_to_offsets(lengths)
        self.term_max = np.maximum.reduceat(self._weights, self._lists[:-1])

        block_starts = np.flatnonzero(concat_ranges(0, lengths) % BLOCK_POSTINGS == 0)
        self._list_blocks = np.searchsorted(block_starts, self._lists)
        self._block_max = np.maximum.reduceat(self._weights, block_starts)
        self._block_last = np.maximum.reduceat(self._entries, block_starts)

    def search(
        self, terms: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(entry, score)`` for entries whose weights for ``terms`` sum to at least ``threshold``.

        The terms must be distinct.
        """
        # Indexing a memoryview returns plain Python numbers and is several times faster than indexing an array.
        entries, weights, offsets, term_max = map(
            memoryview, (self._entries, self._weights, self._lists, self.term_max)
        )
        block_offsets, block_max, block_last = map(
            memoryview, (self._list_blocks, self._block_max, self._block_last)
        )

        def find_blocks(entry: int, cursors: list[tuple]) -> Iterator[int]:
            for _, _, term in cursors:
                block = bisect_left(
                    block_last, entry, block_offsets[term], block_offsets[term + 1]
                )
                if block < block_offsets[term + 1]:
                    yield block

        cursors = [(entries[offsets[term]], offsets[term], term) for term in terms]
        while True:
            # Entries before the pivot appear in too few posting lists to reach the threshold.
            cursors.sort()
            pivot_index = bisect_left(
                list(accumulate(term_max[term] for _, _, term in cursors)), threshold
            )
            if pivot_index == len(cursors):
                return
            pivot = cursors[pivot_index][0]
            split_index = bisect_left(cursors, (pivot + 1,))
            leading_cursors, cursors = cursors[:split_index], cursors[split_index:]

            blocks = list(find_blocks(pivot, leading_cursors))
            if sum(block_max[block] for block in blocks) < threshold:
                target = min(
                    [
                        cursors[0][0] if cursors else math.inf,
                        *(block_last[block] + 1 for block in blocks),
                    ]
                )
            elif leading_cursors[0][0] < pivot:
                target = pivot
            else:
                target = pivot + 1
                score = sum(weights[position] for _, position, _ in leading_cursors)
                if score >= threshold:
                    yield pivot, score

            for _, position, term in leading_cursors:
                position = bisect_left(entries, target, position, offsets[term + 1])
                if position < offsets[term + 1]:
                    cursors.append((entries[position], position, term))
