"""Families of highly similar sets, with index-level and answer-level skipping for set similarity joins.

See Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from fractions import Fraction

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import (
    lengths_to_offsets,
    build_list_column,
    get_parent_indices,
    concat_ranges,
    mark_run_starts,
)

FAMILY_TYPE = """struct<
    set_ids: array<long>, sizes: array<long>, copies: array<long>, leader: array<long>,
    changed: array<long>, changed_in: array<int>, change: array<tinyint>>"""

# Maximum symmetric difference between a set and its group's pivot, as a fraction of the set's shared shingles.
MAX_DIFFERENCE = 0.6

_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Family:
    """Similar sets, delta-encoded against one representative member, the leader.

    Relative to the leader, member ``changed_in[i]`` adds (``change[i]`` is 1) or removes (-1) the shingle
    ``changed[i]``. Shingles unique to one document are omitted, but are counted in ``sizes``.
    """

    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    leader: np.ndarray
    changed: np.ndarray
    changed_in: np.ndarray
    change: np.ndarray

    @classmethod
    def of(cls, members: pa.Table, shingles: np.ndarray, lengths: np.ndarray) -> Family:
        """Build a family whose leader is the medoid, the member with the smallest total difference from the rest."""
        member_idx = get_parent_indices(lengths)
        _, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        leader = np.sort(
            shingles[
                member_idx
                == np.bincount(member_idx, len(lengths) - 2 * counts[inverse]).argmin()
            ]
        )

        positions, in_leader = _search_sorted(shingles, leader)
        is_missing = np.ones((len(lengths), len(leader)), bool)
        is_missing[member_idx[in_leader], positions[in_leader]] = False
        missing_member_idx, missing_positions = np.nonzero(is_missing)
        changed = np.concatenate([shingles[~in_leader], leader[missing_positions]])
        changed_in = np.concatenate(
            [member_idx[~in_leader], missing_member_idx]
        ).astype(np.int32)
        change = np.repeat(
            np.int8([1, -1]), [np.count_nonzero(~in_leader), len(missing_member_idx)]
        )
        order = np.argsort(changed, kind="stable")
        member_columns = (
            members[name].to_numpy() for name in ("set_id", "size", "copies")
        )
        return cls(
            *member_columns, leader, changed[order], changed_in[order], change[order]
        )

    @classmethod
    def from_arrow(cls, value: pa.StructScalar) -> Family:
        return cls(*(value[field.name].values.to_numpy() for field in fields(cls)))

    def to_arrow(self) -> pa.Array:
        list_columns = [
            build_list_column(values, [0, len(values)])
            for values in vars(self).values()
        ]
        return pa.StructArray.from_arrays(list_columns, list(vars(self)))

    def signature(self) -> np.ndarray:
        """Return the leader's XOR bitmap as a power-of-two number of 64-bit words, with two to four bits per shingle.

        See Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins" (2020).
        """
        num_bits = max(2 << len(self.leader).bit_length(), 64)
        return np.packbits(
            np.bincount(self.leader & (num_bits - 1), minlength=num_bits) % 2
        ).view(np.int64)

    def slack(self, threshold: Fraction) -> int:
        """Return this family's contribution to the pruning bound.

        Two families cannot match if their leaders differ in more shingles than the sum of their slacks.
        """
        added, removed = (
            np.bincount(self.changed_in, self.change == sign, len(self.sizes))
            for sign in (1, -1)
        )
        unshared = self.sizes - (len(self.leader) + added - removed)
        return (
            int(
                (
                    self.sizes * float((1 - threshold) / (1 + threshold))
                    + added
                    + removed
                    - unshared
                ).max()
            )
            + 1
        )

    def links(self, other: Family, threshold: Fraction) -> np.ndarray:
        """Return a column for each member of either family that meets the Jaccard threshold with one of the other.

        Each column holds the member's ID, the minimum ID in its connected component and its matching document count.
        """
        overlaps = self.overlaps(other)
        union_sizes = self.sizes[:, None] + other.sizes - overlaps
        adjacency = (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        roots, other_roots = _propagate_min_ids(adjacency, self.set_ids, other.set_ids)

        adjacency &= self.set_ids[:, None] != other.set_ids
        matches = np.stack([self.set_ids, roots, adjacency @ other.copies])
        if self.set_ids[0] != other.set_ids[0]:
            matches = np.hstack(
                [
                    matches,
                    np.stack([other.set_ids, other_roots, self.copies @ adjacency]),
                ]
            )
        return matches[:, matches[2] > 0]

    def overlaps(self, other: Family) -> np.ndarray:
        """Return the pairwise intersection sizes between this family's members and those of ``other``.

        Only the leaders are intersected in full. The leader's overlaps, and then every other member's,
        are derived incrementally from the few shingles in which each member differs from its leader.
        """
        leader_overlaps = np.count_nonzero(
            _search_sorted(self.leader, other.leader)[1]
        ) + other._gains(self.leader)
        overlaps = leader_overlaps + self._gains(other.leader)[:, None]
        both_changed = np.intersect1d(self.changed, other.changed)
        for start in range(0, len(both_changed), _SHINGLES_PER_PRODUCT):
            shingles = both_changed[start : start + _SHINGLES_PER_PRODUCT]
            overlaps += (self._changes(shingles) @ other._changes(shingles).T).astype(
                np.int64
            )
        return overlaps

    def _gains(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted ``shingles``, minus the leader's overlap."""
        deltas = np.bincount(
            self.changed_in,
            self.change * _search_sorted(self.changed, shingles)[1],
            len(self.sizes),
        )
        return deltas.astype(np.int64)

    def _changes(self, shingles: np.ndarray) -> np.ndarray:
        window = slice(
            np.searchsorted(self.changed, shingles[0]),
            np.searchsorted(self.changed, shingles[-1], "right"),
        )
        positions, is_found = _search_sorted(self.changed[window], shingles)
        delta_matrix = np.zeros((len(self.sizes), len(shingles)), np.float32)
        delta_matrix[self.changed_in[window][is_found], positions[is_found]] = (
            self.change[window][is_found]
        )
        return delta_matrix


def group_similar_sets(
    shingles: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Greedily cluster similar sets, using the most central unassigned set as the pivot of each new group."""
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    offsets = lengths_to_offsets(lengths)
    is_unassigned = np.ones(len(lengths), bool)
    for pivot in np.argsort(
        np.add.reduceat(len(lengths) - 2 * counts[inverse], offsets[:-1]), kind="stable"
    ):
        if is_unassigned[pivot]:
            in_pivot = np.zeros(len(counts), np.int32)
            in_pivot[inverse[offsets[pivot] : offsets[pivot + 1]]] = 1
            differences = (
                lengths
                + lengths[pivot]
                - 2 * np.add.reduceat(in_pivot[inverse], offsets[:-1])
            )
            group = np.flatnonzero(
                is_unassigned & (differences <= MAX_DIFFERENCE * lengths)
            )
            is_unassigned[group] = False
            yield group


def difference_lower_bounds(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return a lower bound on the size of the leaders' symmetric difference for each pair of signatures.

    Each side is given as ``(words, lengths)``. The longer signature is XOR-folded to the length of the shorter,
    so shared shingles cancel out.
    """
    widths = np.minimum(left[1], right[1])
    offsets = lengths_to_offsets(widths)
    xor_words = np.zeros(offsets[-1], np.int64)
    for words, lengths in (left, right):
        pair_idx = get_parent_indices(lengths)
        np.bitwise_xor.at(
            xor_words,
            offsets[pair_idx] + concat_ranges(0, lengths) % widths[pair_idx],
            words,
        )
    return np.add.reduceat(
        np.bitwise_count(xor_words.view(np.uint64)), offsets[:-1], dtype=np.int64
    )


def build_prefix_entries(
    sizes: np.ndarray, shingles: np.ndarray, lengths: np.ndarray, threshold: Fraction
) -> pa.Array:
    """Build a family's inverted index entries from its members' shared shingles, ordered rarest first.

    The overlap of two sets is bounded by the shingles remaining in each from their first common shingle onward.
    An entry's ``reach`` is the largest candidate size that can still meet the threshold; it decreases with position.
    Each shingle's entry stores the minimum size and maximum reach across the family's members.
    """
    set_sizes = np.repeat(sizes, lengths)
    remaining = np.repeat(lengths, lengths) - concat_ranges(0, lengths)
    reaches = (
        remaining * (threshold.numerator + threshold.denominator) // threshold.numerator
        - set_sizes
    )
    prefix = np.flatnonzero(
        remaining * threshold.denominator >= set_sizes * threshold.numerator
    )
    prefix = prefix[np.argsort(shingles[prefix])]
    run_starts = np.flatnonzero(mark_run_starts(shingles[prefix]))
    min_sizes = np.minimum.reduceat(set_sizes[prefix], run_starts)
    max_reaches = np.maximum.reduceat(reaches[prefix], run_starts)
    return pa.StructArray.from_arrays(
        [shingles[prefix[run_starts]], min_sizes, max_reaches],
        ["shingle", "size", "reach"],
    )


def probe_inverted_lists(
    list_starts: np.ndarray, sizes: np.ndarray, reaches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs in each inverted list where neither entry's size exceeds the other's reach.

    Each list is sorted into blocks by set size, and each block by position. An entry probes blocks whose size is
    within its reach. It stops scanning a block at the first entry whose reach is below its own size.
    """
    is_block_start = list_starts | mark_run_starts(sizes)
    block_starts = np.flatnonzero(is_block_start)
    block_ids = np.cumsum(is_block_start) - 1
    stride = int(max(sizes.max(), reaches.max())) + 1
    list_base = np.cumsum(list_starts) * stride
    block_keys = (list_base + sizes)[block_starts]

    first_block = np.searchsorted(block_keys, list_base)
    block_counts = (
        np.searchsorted(block_keys, list_base + np.minimum(sizes, reaches), "right")
        - first_block
    )
    probe_idx = get_parent_indices(block_counts)
    block_idx = concat_ranges(first_block, block_counts)
    match_counts = (
        np.searchsorted(
            block_ids * stride - reaches, block_idx * stride - sizes[probe_idx], "right"
        )
        - block_starts[block_idx]
    )
    return np.repeat(probe_idx, match_counts), concat_ranges(
        block_starts[block_idx], match_counts
    )


def _propagate_min_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite adjacency matrix with the minimum ID in its connected component."""
    while True:
        col_ids = np.minimum(
            col_ids, np.where(adjacency, row_ids[:, None], col_ids).min(axis=0)
        )
        new_row_ids = np.minimum(
            row_ids, np.where(adjacency, col_ids, row_ids[:, None]).min(axis=1)
        )
        if np.array_equal(row_ids, new_row_ids):
            return row_ids, col_ids
        row_ids = new_row_ids


def _search_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.minimum(
        np.searchsorted(sorted_values, values), len(sorted_values) - 1
    )
    return positions, sorted_values[positions] == values
