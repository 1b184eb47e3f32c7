"""Binned training data for tree models: each feature is a one-byte index of a bin between candidate split thresholds."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from riskloom.functions.draws import random_fraction, random_key
from riskloom.functions.sql import any_of, literal, named, quote
from riskloom.schema import LABEL, ROW_ID

# Spark ML defaults for the number of bins and the approximate sample size used to compute their thresholds.
MAX_BINS = 32
THRESHOLD_ROWS = 10_000
# Sized so that a block's working arrays fit in one core's CPU cache.
BLOCK_ROWS = 32_768
# Each task returns its own histograms, which favours large tasks, but must also hold all of its rows in memory.
MIN_TASK_ROWS = 200_000
MAX_TASK_ROWS = 1_000_000
# Limit on (possible distinct rows * bootstrap samples) for merging duplicates, and possible distinct rows per task.
MAX_MERGED_COUNTS = 2**27
MERGED_TASK_ROWS = 2**18

# Inverse CDF lookup table for Poisson(1), indexed by 16 random bits.
_POISSON_TABLE = np.searchsorted(
    np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])),
    (np.arange(2**16) + 0.5) / 2**16,
)
_POISSON_TABLE = _POISSON_TABLE.astype(np.uint8)


class Block(NamedTuple):
    """A batch of rows from one fold. Each row has a random key, a label, and a margin per active boosting fit.

    ``bins`` has shape (features, rows).
    For merged duplicate rows, ``counts`` holds their summed sample weights, keyed by bootstrap salt.
    """

    fold: int
    keys: np.ndarray
    labels: np.ndarray
    bins: np.ndarray
    margins: Mapping[int, np.ndarray] | None = None
    counts: Mapping[np.uint64 | None, np.ndarray] | None = None

    def draws(self, salt: np.uint64 | None) -> np.ndarray | None:
        """Return each row's bootstrap sample weight for this salt, or None if the rows are unweighted."""
        if self.counts:
            return self.counts[salt]
        return (
            None
            if salt is None
            else _POISSON_TABLE.take((self.keys * salt >> np.uint64(48)).view(np.int64))
        )


class FoldView(NamedTuple):
    """A view of the blocks with one fold held out. ``tables`` maps each feature's stored bins to this view's bins."""

    held_out: int | None
    tables: Mapping[int, np.ndarray]

    def rebinned(self, block: Block) -> Block:
        bins = block.bins.astype(np.uint8, copy=bool(self.tables))
        for feature, lookup in self.tables.items():
            bins[feature] = lookup.take(block.bins[feature])
        return block._replace(bins=bins)

    def trained_on(self, blocks: Iterable[Block]) -> list[Block]:
        return [self.rebinned(block) for block in blocks if block.fold != self.held_out]


@dataclass(frozen=True)
class BinnedRows:
    """Cached blocks of all rows. In ``view``, a value at or below threshold ``i`` has a bin index of at most ``i``.

    A held-out fold never affects the thresholds of fits that exclude it. Blocks are binned on the union of all
    fits' thresholds, so each per-fold entry in ``without`` is just another view of the same blocks.
    ``boosted`` caches the longest sequence of boosted trees trained on these rows per hyperparameter combination,
    and ``known`` caches the splits found by other trees, per seed.
    """

    blocks: RDD[Block]
    thresholds: list[np.ndarray]
    view: FoldView
    row_count: int
    without: dict[int, BinnedRows] = field(default_factory=dict)
    boosted: dict[str, list] = field(default_factory=dict)
    known: dict[int, object] = field(default_factory=dict)
    _merged: dict[tuple, BinnedRows] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        row_count: int,
        fold: str = "0",
        fold_sizes: Iterable[tuple] = (),
    ) -> BinnedRows:
        """Bin a DataFrame once. ``fold_sizes`` pairs each ``fold`` value that may be held out with its row count."""
        train_counts = {None: row_count} | {
            fold_id: row_count - size
            for fold_id, size in fold_sizes
            if size < row_count
        }
        feature_exprs = {
            f"x{i}": f"double({quote(name)})" for i, name in enumerate(features)
        }
        features_df = df.select(
            ROW_ID, LABEL, *named(fold=f"bigint({fold})", **feature_exprs)
        )
        thresholds = _compute_thresholds_by_fold(
            features_df, list(feature_exprs), train_counts
        )
        all_thresholds = [
            np.unique(np.concatenate(edges)) for edges in zip(*thresholds.values())
        ]
        bin_type = np.min_scalar_type(max(map(len, all_thresholds)))

        def bin_batch(batch: pa.RecordBatch) -> Iterator[Block]:
            folds, keys, labels, *columns = (
                column.to_numpy() for column in batch.columns
            )
            bins = np.zeros((len(columns), len(batch)), bin_type)
            for feature_bins, column, edges in zip(bins, columns, all_thresholds):
                for threshold in edges:
                    feature_bins += (column > threshold).view(np.uint8)
            for fold_id in np.unique(folds).tolist():
                indices = np.flatnonzero(folds == fold_id)
                yield Block(
                    fold_id,
                    keys.take(indices),
                    labels.take(indices),
                    bins.take(indices, axis=1),
                )

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(
                _packed,
                _group_blocks_by_fold(
                    block for batch in batches for block in bin_batch(batch)
                ),
            )

        def unpack_block(row: Row) -> Block:
            keys, labels, bins = map(
                np.frombuffer, row[1:], (np.uint64, np.uint8, bin_type)
            )
            return Block(row.fold, keys, labels, bins.reshape(-1, len(keys)))

        keyed_df = features_df.select(
            "fold",
            *named(key=random_key(ROW_ID, "bootstrap"), label=f"tinyint({LABEL})"),
            *feature_exprs,
        )
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            num_cores * math.ceil(row_count / MAX_TASK_ROWS / num_cores),
            math.ceil(row_count / MIN_TASK_ROWS),
        )
        packed_df = keyed_df.mapInArrow(
            pack_blocks, "fold bigint, keys binary, labels binary, bins binary"
        ).repartition(num_partitions)
        blocks = packed_df.rdd.map(unpack_block).persist(StorageLevel.MEMORY_AND_DISK)
        blocks.count()
        views = {
            held_out: cls(
                blocks,
                edges,
                _build_fold_view(held_out, edges, all_thresholds),
                train_counts[held_out],
            )
            for held_out, edges in thresholds.items()
        }
        return replace(views.pop(None), without=views)

    @property
    def bin_counts(self) -> np.ndarray:
        return np.array([len(edges) + 1 for edges in self.thresholds])

    def merged(self, salts: Iterable[np.uint64 | None]) -> BinnedRows:
        """Merge rows with the same label and bins into weighted rows, preserving the histograms for these bootstraps.

        With few features, the number of distinct rows is bounded regardless of table size. If there are too many
        possible combinations, the rows are returned unchanged.
        """
        salts, view, bin_counts = (
            tuple(dict.fromkeys(salts)),
            self.view,
            self.bin_counts,
        )
        max_distinct_rows = 2 * math.prod(bin_counts.tolist())
        if (
            max_distinct_rows > self.row_count
            or not 0 < max_distinct_rows * len(salts) <= MAX_MERGED_COUNTS
        ):
            return self
        strides = 2 * bin_counts.cumprod() // bin_counts
        num_partitions = math.ceil(max_distinct_rows / MERGED_TASK_ROWS)

        def aggregate_partition(
            stored_blocks: Iterator[Block],
        ) -> Iterator[tuple[int, tuple]]:
            if blocks := view.trained_on(stored_blocks):
                codes = np.hstack(
                    [block.labels + strides @ block.bins for block in blocks]
                )
                weights = (
                    (
                        None
                        if salt is None
                        else np.hstack([block.draws(salt) for block in blocks])
                    )
                    for salt in salts
                )
                codes, counts = _sum_by_code(codes, weights)
                partition_ids = (codes * 2654435761 >> 16) % num_partitions
                for partition_id in np.unique(partition_ids).tolist():
                    yield partition_id, (
                        codes[partition_ids == partition_id],
                        counts.compress(partition_ids == partition_id, axis=1),
                    )

        def to_block(aggregated: tuple[np.ndarray, np.ndarray]) -> Block:
            codes, counts = aggregated
            bins = (codes // strides[:, None] % bin_counts[:, None]).astype(np.uint8)
            return Block(
                0,
                codes,
                (codes % 2).astype(np.uint8),
                bins,
                counts=dict(zip(salts, counts)),
            )

        if salts not in self._merged:
            partial_counts = self.blocks.mapPartitions(aggregate_partition)
            total_counts = partial_counts.reduceByKey(
                lambda *pair: _sum_by_code(*map(np.hstack, zip(*pair))), num_partitions
            )
            blocks = (
                total_counts.values()
                .map(to_block)
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            self._merged[salts] = BinnedRows(
                blocks, self.thresholds, FoldView(None, {}), self.row_count
            )
        return self._merged[salts]

    def release(self) -> None:
        for rows in (self, *self.without.values()):
            for merged in rows._merged.values():
                merged.release()
        self.blocks.unpersist()


def _sum_by_code(
    codes: np.ndarray, weight_arrays: Iterable[np.ndarray | None]
) -> tuple[np.ndarray, np.ndarray]:
    distinct, inverse = np.unique(codes, return_inverse=True)
    sums = (np.bincount(inverse, weights) for weights in weight_arrays)
    return distinct, np.stack(
        [totals.astype(np.min_scalar_type(int(totals.max()))) for totals in sums]
    )


def _build_fold_view(
    held_out: int | None,
    thresholds: Sequence[np.ndarray],
    all_thresholds: Sequence[np.ndarray],
) -> FoldView:
    lookups = {
        feature: np.append(
            0, np.searchsorted(fold_edges, stored_edges, "right")
        ).astype(np.uint8)
        for feature, (fold_edges, stored_edges) in enumerate(
            zip(thresholds, all_thresholds)
        )
        if not np.array_equal(fold_edges, stored_edges)
    }
    return FoldView(held_out, lookups)


def _compute_thresholds_by_fold(
    df: DataFrame, columns: Sequence[str], train_counts: Mapping[int | None, int]
) -> dict[int | None, list[np.ndarray]]:
    """Compute column thresholds per held-out fold in one scan. ``train_counts`` gives the remaining row counts."""
    random_expr = random_fraction(ROW_ID, "thresholds")
    fractions = {
        held_out: THRESHOLD_ROWS / count for held_out, count in train_counts.items()
    }
    predicate = any_of(
        f"NOT fold <=> {literal(held_out)} AND {random_expr} < {literal(fraction)}"
        for held_out, fraction in fractions.items()
    )
    sample_df = df.filter(f"{random_expr} < {literal(max(fractions.values()))}").filter(
        predicate
    )
    random_values, folds, *sampled_columns = (
        column.to_numpy()
        for column in sample_df.selectExpr(random_expr, "fold", *columns)
        .toArrow()
        .columns
    )
    masks = {
        held_out: (folds != held_out) & (random_values < fraction)
        for held_out, fraction in fractions.items()
    }
    return {
        held_out: [_compute_thresholds(values[mask]) for values in sampled_columns]
        for held_out, mask in masks.items()
    }


def _compute_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values; if too many, a subset giving roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= MAX_BINS:
        return midpoints
    selected = []
    cumulative_counts = np.cumsum(counts).tolist()
    for i in range(len(midpoints)):
        target = (len(selected) + 1) * len(values) / MAX_BINS
        if abs(cumulative_counts[i] - target) < abs(cumulative_counts[i + 1] - target):
            selected.append(i)
    return midpoints[selected]


def _group_blocks_by_fold(pieces: Iterable[Block]) -> Iterator[list[Block]]:
    """Buffer partial blocks by fold, yielding groups of about ``BLOCK_ROWS`` rows and then any remainders."""
    buffers = {}
    for block in pieces:
        buffer = buffers.setdefault(block.fold, [])
        buffer.append(block)
        if (
            sum(len(buffered.keys) for buffered in buffer) + len(block.keys)
            > BLOCK_ROWS
        ):
            yield buffers.pop(block.fold)
    yield from buffers.values()


def _packed(pieces: Sequence[Block]) -> pa.RecordBatch:
    arrays = {
        name: np.hstack([getattr(block, name) for block in pieces])
        for name in ("keys", "labels", "bins")
    }
    return pa.record_batch(
        {
            "fold": [pieces[0].fold],
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }
    )
