"""Build shingle sets for a block of texts and derive per-set features from corpus-wide shingle frequencies."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import (
    build_binary_column,
    lengths_to_offsets,
    build_list_column,
    get_parent_indices,
    mark_run_starts,
)
from riskloom.llm.corpus_counts import read_totals
from riskloom.llm.words import TokenizedTexts, distinct_hashes, mix64

SETS_SCHEMA = "doc_id long, size long, fingerprint binary, kin long, typicality long, shared array<long>"


def tally_shingles(
    texts: pa.Table, _: None, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct shingle hashes and their document frequencies within the block."""
    unique_hashes, _, shingle_idx = _extract_shingles(texts, width)
    return unique_hashes, np.bincount(shingle_idx)[:, None]


def describe_sets(
    texts: pa.Table, totals: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    """Compute the size, fingerprint and near-duplicate matching features of each shingle set.

    Only sets that can reach the similarity ``threshold`` get a ``kin`` key and ``shared`` shingles (rarest first).

    A shingle is typical of a set if its frequency is within a factor of two of the median over the set's shared
    shingles. Near-duplicates mostly have the same typical shingles, since their edits are rarer and boilerplate is
    more common, so the minimum typical hash serves as their grouping key, ``kin``. ``typicality`` is the number of
    typical shingles minus the number of other shingles.
    """
    unique_hashes, text_idx, shingle_idx = _extract_shingles(texts, width)
    doc_freq = read_totals(totals, len(unique_hashes))[0][shingle_idx, 0]
    sizes = np.bincount(text_idx, minlength=len(texts))
    fingerprints = np.zeros((len(texts), 2), np.uint64)
    for half, hashes in enumerate([unique_hashes, mix64(unique_hashes)]):
        fingerprints[sizes > 0, half] = np.add.reduceat(
            hashes[shingle_idx], np.flatnonzero(mark_run_starts(text_idx))
        )

    shared_counts = np.bincount(text_idx[doc_freq > 1], minlength=len(texts))
    shared_counts[
        shared_counts * threshold.denominator < sizes * threshold.numerator
    ] = 0
    shared_idx = np.flatnonzero((doc_freq > 1) & (shared_counts > 0)[text_idx])
    shared_idx = shared_idx[np.lexsort((doc_freq[shared_idx], text_idx[shared_idx]))]
    text_idx = text_idx[shared_idx]
    shared_hashes = unique_hashes[shingle_idx[shared_idx]].view(np.int64)
    doc_freq = doc_freq[shared_idx]
    offsets = lengths_to_offsets(shared_counts)

    median_freq = doc_freq[(offsets[:-1] + shared_counts // 2)[text_idx]]
    is_typical = (2 * doc_freq >= median_freq) & (doc_freq <= 2 * median_freq)
    group_keys = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(group_keys, text_idx[is_typical], shared_hashes[is_typical])
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "size": sizes,
            "fingerprint": build_binary_column(fingerprints, np.arange(len(texts) + 1)),
            "kin": pa.array(group_keys, mask=shared_counts == 0),
            "typicality": 2 * np.bincount(text_idx[is_typical], minlength=len(texts))
            - sizes,
            "shared": build_list_column(shared_hashes, offsets),
        }
    )


def _extract_shingles(
    texts: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingle hashes, plus the text index and shingle index of each set element."""
    hashes, counts = TokenizedTexts.of(texts["text"]).shingles(width)
    unique_hashes, shingle_idx, _ = distinct_hashes(hashes)
    packed_pairs = np.sort(get_parent_indices(counts) << 32 | shingle_idx)
    packed_pairs = packed_pairs[mark_run_starts(packed_pairs)]
    return unique_hashes, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF
