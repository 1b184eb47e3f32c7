"""Compute corpus-wide n-gram counts and route them back to the texts that contain the n-grams.

A corpus has about as many distinct n-grams as words, so the counts are too large to broadcast and
expensive to join row by row. Instead, texts are hash-partitioned once into materialized blocks. Each block
pre-aggregates its n-grams and emits one row per hash range. The rows of each range are summed, and the
totals are returned to each block without keys, in the order in which it sent the n-grams.

Each block's fan-out is bounded. For larger corpora, a receiver aggregates only a bounded number of
blocks, then requests the totals for its partial sums just as a block would. Regardless of corpus size or
n-gram skew, a group therefore has about as many entries as a block and no more rows than the fan-out limit.
Every hop reshuffles the hashes, so they are split into as many slices as there are hops. Slices are
processed sequentially, so the shuffle files on disk at any time hold about one copy of each entry.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    build_binary_column,
    get_column_bytes,
    build_list_column,
    flatten_list_column,
    mark_run_starts,
)
from riskloom.llm.frames import ScratchStorage
from riskloom.llm.relay import MultiHopRouter

BLOCK_BYTES = 3 * 2**20

# On the last hop, an n-gram is keyed by its hash range and this many bytes of its hash. Ranges hold about half
# a million entries at any scale, so truncation adds about 2e-9 to each n-gram's collision probability.
_KEY_BYTES = 6
# Nearly all counts fit in a byte. This sentinel means the count is the next entry in the overflow list.
_OVERFLOW_MARKER = 255

_COUNT_FIELDS = "sender long, receiver long, small binary, large array<long>"
_PARTIAL_COUNTS_SCHEMA = f"{_COUNT_FIELDS}, keys binary"
_TOTALS_SCHEMA = (
    f"{_COUNT_FIELDS}, seen long, seen_once long, seen_twice long, total long"
)

BlockCountFn = Callable[[pa.Table, pa.Table | None], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class BlockedCorpus:
    """Rows with ``doc_id`` and ``text``, hash-bucketed into evenly sized blocks and never reshuffled."""

    rows: DataFrame
    relay: MultiHopRouter
    scratch: ScratchStorage

    @classmethod
    def of(
        cls, texts: DataFrame, scratch: ScratchStorage, block_bytes: int = BLOCK_BYTES
    ) -> BlockedCorpus:
        size_bytes = (
            texts.agg(F.sum(F.octet_length("text").cast("long") + 16)).first()[0] or 1
        )
        router = MultiHopRouter.among(math.ceil(size_bytes / block_bytes))
        rows = texts.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(router.nodes))
        )
        return cls(
            scratch.store_bucketed(
                "blocks", rows, "block", router.tasks(texts.sparkSession)
            ),
            router,
            scratch,
        )

    @property
    def blocks(self) -> int:
        return self.relay.nodes

    def apply(
        self, func: Callable[..., pa.Table], totals: DataFrame | None, schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's texts and its rows of the materialized ``totals``."""
        blocks = self.rows.groupBy("block")
        if totals is None:
            return blocks.applyInArrow(lambda texts: func(texts, None), schema)
        return blocks.cogroup(self._grouped(totals, "sender")).applyInArrow(
            lambda texts, block_totals: func(texts, block_totals), schema
        )

    def totals(
        self, count_fn: BlockCountFn, prev_totals: DataFrame | None = None
    ) -> DataFrame:
        """Sum the counts from ``count_fn`` over all blocks and materialize the result.

        ``count_fn`` receives a block's texts and its rows of ``prev_totals``. It returns sorted distinct hashes and
        a matrix with one row of counts per hash. Use ``read_totals`` to decode a block's rows of the result.
        Summed over the result, ``total`` is the grand total of the first count column, and ``seen``, ``seen_once``
        and ``seen_twice`` are the numbers of hashes for which that count is positive, one and two.
        """
        return reduce(
            DataFrame.unionByName,
            (
                self._slice(count_fn, prev_totals, slice_id)
                for slice_id in range(self.relay.hops)
            ),
        )

    def _slice(
        self, count_fn: BlockCountFn, prev_totals: DataFrame | None, slice_id: int
    ) -> DataFrame:
        """Compute the totals for one hash slice. Materializing them releases the shuffle files of all its hops."""
        router = self.relay

        def emit_counts(texts: pa.Table, block_totals: pa.Table | None) -> pa.Table:
            rows = _route_counts(
                router, 0, texts["block"][0].as_py(), *count_fn(texts, block_totals)
            )
            return rows.filter(
                router.digit(rows["receiver"].to_numpy(), 0) % router.hops == slice_id
            )

        totals = self._answered(
            self.apply(emit_counts, prev_totals, _PARTIAL_COUNTS_SCHEMA), hop=0
        )
        return self.scratch.store(f"totals-{uuid.uuid4().hex}", totals)

    def _answered(self, partial_counts: DataFrame, hop: int) -> DataFrame:
        """Return one row of totals for each row of partial counts sent on this hop."""
        router = self.relay

        def forward_counts(rows: pa.Table) -> pa.Table:
            return _ReceivedCounts(rows, router, hop).pass_on()

        def resolve_totals(rows: pa.Table, totals: pa.Table | None) -> pa.Table:
            return _ReceivedCounts(rows, router, hop).answer(totals)

        if router.is_last(hop):
            return self._grouped(partial_counts, "receiver").applyInArrow(
                lambda rows: resolve_totals(rows, None), _TOTALS_SCHEMA
            )
        # The forward and return passes reuse the same shuffle.
        by_receiver = self._grouped(partial_counts, "receiver")
        totals = self._answered(
            by_receiver.applyInArrow(forward_counts, _PARTIAL_COUNTS_SCHEMA), hop + 1
        )
        return by_receiver.cogroup(self._grouped(totals, "sender")).applyInArrow(
            resolve_totals, _TOTALS_SCHEMA
        )

    def _grouped(self, rows: DataFrame, key: str) -> GroupedData:
        return rows.repartition(self.relay.tasks(rows.sparkSession), key).groupBy(key)


def read_totals(rows: pa.Table, num_hashes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the totals for a block's hashes and a mask of the hashes that the block owns.

    Among the blocks whose first count for a hash is positive, exactly one is its owner.
    """
    if not num_hashes:
        return np.zeros((0, 1), np.int64), np.zeros(0, bool)
    counts = _unpack_counts(rows.sort_by("receiver")).reshape(num_hashes, -1)
    return counts[:, :-1], counts[:, -1] > 0


def _route_counts(
    router: MultiHopRouter,
    hop: int,
    sender: int,
    hashes: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    range_ids = (
        (hashes >> np.uint64(32)) * np.uint64(router.nodes) >> np.uint64(32)
    ).astype(np.int64)
    receivers = router.next_stop(sender, range_ids, hop)
    starts = np.flatnonzero(mark_run_starts(receivers))
    offsets = np.append(starts, len(hashes))
    keys = build_binary_column(
        _low_bytes(hashes.astype("<u8", copy=False), _key_bytes(router, hop)).copy(),
        offsets,
    )
    return pa.table(
        {
            "sender": np.full(len(starts), sender),
            "receiver": receivers[starts],
            **_pack(counts, offsets),
            "keys": keys,
        }
    )


class _ReceivedCounts:
    """The partial counts sent to one receiver, along with their sums by key."""

    def __init__(self, rows: pa.Table, router: MultiHopRouter, hop: int):
        self._rows = rows.sort_by("sender")
        self._relay = router
        self._hop = hop
        width = _key_bytes(router, hop)
        key_bytes, byte_offsets = get_column_bytes(self._rows["keys"])
        self._bounds = byte_offsets // width
        keys = np.zeros(self._bounds[-1], "<u8")
        _low_bytes(keys, width)[:] = key_bytes.view(f"V{width}")
        self._group, self._distinct = pd.factorize(keys, sort=not router.is_last(hop))
        self._counts = _unpack_counts(self._rows).reshape(len(keys), -1)
        self._sums = [
            np.bincount(self._group, column).astype(np.int64)
            for column in self._counts.T
        ]

    def pass_on(self) -> pa.Table:
        receiver = self._rows["receiver"][0].as_py()
        return _route_counts(
            self._relay,
            self._hop + 1,
            receiver,
            self._distinct,
            np.column_stack(self._sums),
        )

    def answer(self, next_hop_totals: pa.Table | None) -> pa.Table:
        """Return each sender's totals, using the local sums or, if those were forwarded, ``next_hop_totals``."""
        group_ids, sums = self._group, self._sums
        nonzero_idx = np.flatnonzero(self._counts[:, 0])
        owner_idx = np.full(len(self._distinct), -1)
        np.maximum.at(owner_idx, group_ids[nonzero_idx], nonzero_idx)
        if next_hop_totals is not None:
            global_sums, receiver_is_owner = read_totals(
                next_hop_totals, len(owner_idx)
            )
            sums, owner_idx[~receiver_is_owner] = global_sums.T, -1

        totals = [column[group_ids] for column in sums]
        is_owner = owner_idx[group_ids] == np.arange(len(group_ids))
        owned_totals = totals[0] * is_owner
        summary = {
            "seen": is_owner,
            "seen_once": owned_totals == 1,
            "seen_twice": owned_totals == 2,
            "total": owned_totals,
        }
        starts = self._bounds[:-1]
        return pa.table(
            {
                "sender": self._rows["sender"],
                "receiver": self._rows["receiver"],
                **_pack(np.column_stack([*totals, is_owner]), self._bounds),
                **{
                    name: np.add.reduceat(values, starts, dtype=np.int64)
                    for name, values in summary.items()
                },
            }
        )


def _key_bytes(router: MultiHopRouter, hop: int) -> int:
    return _KEY_BYTES if router.is_last(hop) else 8


def _low_bytes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a view of the lowest ``width`` bytes of each little-endian hash."""
    return np.ndarray(len(hashes), f"V{width}", hashes, strides=(8,))


def _pack(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    clipped = np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8)
    overflow_idx = np.flatnonzero(clipped == _OVERFLOW_MARKER)
    return {
        "small": build_binary_column(clipped, offsets),
        "large": build_list_column(
            counts.ravel()[overflow_idx].astype(np.int64),
            np.searchsorted(overflow_idx, offsets * counts.shape[1]),
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    clipped, _ = get_column_bytes(rows["small"])
    counts = clipped.astype(np.int64)
    counts[clipped == _OVERFLOW_MARKER] = flatten_list_column(rows["large"])[0]
    return counts
