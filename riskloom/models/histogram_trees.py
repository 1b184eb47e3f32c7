"""Grow trees level by level on large tables, using histograms aggregated by Spark (Panda et al., 2009).

Spark ML uses the same algorithm, but stores an object per row with a bootstrap count for every tree, which quickly
exhausts executor memory. Here each row takes one byte per feature, and its counts are regenerated from its key on every
pass. All sums used to choose splits are exact, so the trees do not depend on row order or partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from threading import Lock
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from riskloom.models.binned_rows import MAX_BINS, BinnedRows, Block, FoldView
from riskloom.models.bundles import MAX_BUNDLE_CELLS, FeatureBundle, bundle_features

# Above this many histogram cells across all tasks, aggregation and split selection run on the executors.
MAX_FETCHED_CELLS = 2**19
# Boosting caches row margins at this interval, so each pass only evaluates the trees added since.
TREES_PER_CACHE = 6
# Maximum number of nodes whose splits are cached for later fits on the same rows with the same seed.
MAX_CACHED_NODES = 2**18

# For this many levels from the root, evaluating every split on all rows is faster than a per-row split lookup.
_TOP_LEVELS = 5
# Number of levels from the root with few enough nodes to use joint histograms of feature bundles.
_BUNDLED_LEVELS = 5
# Residuals are rounded to multiples of this step, which keeps their sums exact for up to half a billion rows.
_QUANTIZATION_STEP = 2.0**-22

TargetFn = Callable[[Block], np.ndarray]


@dataclass(frozen=True)
class Growth:
    """Tree hyperparameters. Each node samples ``tried`` of the ``features``, which index axis 0 of ``Block.bins``."""

    features: Sequence[int]
    tried: int
    depth: int
    min_leaf_rows: int
    criterion: str
    bootstrap: bool
    seed: int


class Routes(NamedTuple):
    """Per-node splits. A row goes to ``left + 1`` if its ``feature`` bin exceeds ``cut``, otherwise to ``left``.

    Leaves point to themselves.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    depth: int

    def reached(self, bins: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the node each row reaches, optionally restricted to the row indices in ``rows``."""
        nodes = self._below(0, _TOP_LEVELS, bins) + np.zeros(bins.shape[1], np.uint8)
        if self.depth <= _TOP_LEVELS:
            return nodes if rows is None else _take_unchecked(nodes, rows)
        rows = np.arange(len(nodes)) if rows is None else rows
        nodes = _take_unchecked(nodes, rows).astype(np.intp)
        offsets = self.feature * bins.shape[1]
        for _ in range(_TOP_LEVELS, self.depth):
            nodes = _take_unchecked(self.left, nodes) + (
                _take_unchecked(bins, _take_unchecked(offsets, nodes) + rows)
                > _take_unchecked(self.cut, nodes)
            )
        return nodes

    def _below(self, node: int, levels: int, bins: np.ndarray) -> np.ndarray | int:
        """Return each row's node after descending ``levels`` levels from ``node``. uint8 wraparound cancels out."""
        left = int(self.left[node])
        if left == node or not levels:
            return node
        nodes = (bins[self.feature[node]] > self.cut[node]).view(np.uint8)
        left_nodes = self._below(left, levels - 1, bins)
        if levels > 1:
            nodes *= self._below(left + 1, levels - 1, bins) - left_nodes
        nodes += left_nodes
        return nodes


class Tree:
    """A tree with nodes in creation order. ``sums`` holds each node's row count, target sum and sum of squares."""

    def __init__(self, params: Growth, number: int) -> None:
        self.growth = params
        self.random = np.random.default_rng([params.seed % 2**64, number])
        self.salt = (
            self.random.integers(2**64, dtype=np.uint64) | np.uint64(1)
            if params.bootstrap
            else None
        )
        self.routes = Routes(
            np.zeros(1, np.intp),
            np.full(1, MAX_BINS, np.uint8),
            np.zeros(1, np.intp),
            0,
        )
        self.sums = np.zeros((3, 1))
        self.gains = np.zeros(1)
        self.open = np.zeros(1, np.intp)

    @property
    def values(self) -> np.ndarray:
        return self.sums[1] / np.maximum(self.sums[0], 1)

    def next_level(self, candidate_features: Sequence[int]) -> _LevelSpec:
        features = np.tile(np.array(candidate_features, np.intp), (len(self.open), 1))
        if self.growth.tried < features.shape[1]:
            features = self.random.permuted(features, axis=1)[:, : self.growth.tried]
        return _LevelSpec(self.routes, self.salt, self.open, features)

    def split(self, best: _Splits) -> None:
        self.sums[:, self.open] = best.sides.sum(axis=2)
        split_mask = (best.gain > 0) & (self.routes.depth < self.growth.depth)
        parents = self.open[split_mask]
        children = len(self.gains) + np.arange(2 * split_mask.sum())
        feature = np.append(self.routes.feature, 0 * children)
        left = np.append(self.routes.left, children)
        cut = np.append(self.routes.cut, np.full(len(children), MAX_BINS, np.uint8))
        feature[parents], cut[parents], left[parents] = (
            best.feature[split_mask],
            best.cut[split_mask],
            children[::2],
        )
        self.routes = Routes(feature, cut, left, self.routes.depth + 1)
        self.gains[parents] = best.gain[split_mask]
        child_sums = best.sides[:, split_mask].reshape(3, -1)
        self.sums, self.gains = np.hstack([self.sums, child_sums]), np.append(
            self.gains, 0 * children
        )
        is_splittable = (child_sums[0] >= 2 * self.growth.min_leaf_rows) & (
            impurity(child_sums, "variance") > 1e-12
        )
        self.open = children[is_splittable & (self.routes.depth < self.growth.depth)]


class _LevelSpec(NamedTuple):
    """One tree's inputs to a pass: its bootstrap ``salt``, open nodes and each node's candidate ``features``."""

    routes: Routes
    salt: np.uint64 | None
    nodes: np.ndarray
    features: np.ndarray

    def used_cells(self, bin_counts: np.ndarray) -> np.ndarray:
        return np.arange(MAX_BINS) < bin_counts[self.features, None]

    @property
    def rows_key(self) -> tuple:
        """Cache key shared by levels with the same bootstrap sample, splits and open nodes."""
        return repr(self.salt).encode(), *(
            array.tobytes() for array in (*self.routes[:3], self.nodes)
        )

    def digest(self, criterion: str) -> bytes:
        """Return a hash shared by levels that evaluate the same splits on the same rows with this criterion."""
        header = repr((criterion, self.features.shape)).encode()
        return hashlib.sha256(
            b"".join([header, *self.rows_key, self.features.tobytes()])
        ).digest()


class _FitSpec(NamedTuple):
    """One fit's inputs to a pass: its fold view and one level per tree. Labels are used if ``targets`` is None."""

    view: FoldView
    bin_counts: np.ndarray
    growth: Growth
    levels: Sequence[_LevelSpec]
    targets: TargetFn | None = None


class _Splits(NamedTuple):
    """The best split for each open node, with the left and right child sums in ``sides``.

    The splits are optimal for every ``min_leaf_rows`` in ``leaf_limits``.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    sides: np.ndarray
    leaf_limits: range


class _SplitCache:
    """Cache of splits shared by fits with the same seed.

    Trees that differ only in depth or minimum leaf size start with the same levels, as do the first trees of a larger
    forest. These fits are serialized by a lock, and each computes histograms only for uncached levels.
    """

    def __init__(self) -> None:
        self.turn = Lock()
        self._splits: dict[bytes, list[_Splits]] = {}
        self._nodes = 0

    def find(
        self, rows: BinnedRows, params: Growth, levels: Sequence[_LevelSpec]
    ) -> list[_Splits]:
        keys = [level.digest(params.criterion) for level in levels]
        min_leaf_rows = params.min_leaf_rows
        splits = {
            key: entry
            for key in keys
            for entry in self._splits.get(key, ())
            if min_leaf_rows in entry.leaf_limits
        }
        if uncached := {
            key: level for key, level in zip(keys, levels) if key not in splits
        }:
            fit = _FitSpec(rows.view, rows.bin_counts, params, list(uncached.values()))
            splits.update(zip(uncached, _find_splits(rows.blocks, [fit])))
        for key, level in uncached.items():
            if self._nodes + len(level.nodes) <= MAX_CACHED_NODES:
                self._splits.setdefault(key, []).append(splits[key])
                self._nodes += len(level.nodes)
        return [splits[key] for key in keys]


def grow_trees(rows: BinnedRows, params: Growth, numbers: Iterable[int]) -> list[Tree]:
    """Fit one tree to the labels for each index in ``numbers``, using at most one pass per level."""
    trees = [Tree(params, number) for number in numbers]
    candidate_features = _get_candidate_features(rows, params)
    split_cache = rows.known.setdefault(params.seed, _SplitCache())
    with split_cache.turn:
        merged_rows = rows.merged(tree.salt for tree in trees)
        while active_trees := [tree for tree in trees if len(tree.open)]:
            levels = [tree.next_level(candidate_features) for tree in active_trees]
            for tree, best in zip(
                active_trees, split_cache.find(merged_rows, params, levels)
            ):
                tree.split(best)
    return trees


def _get_candidate_features(rows: BinnedRows, params: Growth) -> Sequence[int]:
    """Exclude constant features, unless all are constant. They cannot split, so sampling them ends branches early."""
    return [
        feature for feature in params.features if len(rows.thresholds[feature])
    ] or params.features


def fit_boosted_trees(
    rows: BinnedRows, params: Growth, weights: Sequence[float]
) -> list[Tree]:
    """Fit one tree per weight: the first to the labels encoded as -1 and 1, the rest to the log loss gradient.

    All weights after the first must be equal. Training resumes from an earlier fit with the same settings, if any.
    """
    return fit_boosted_ensembles([(rows, params, weights)])[0]


def fit_boosted_ensembles(
    fits: Sequence[tuple[BinnedRows, Growth, Sequence[float]]],
) -> list[list[Tree]]:
    """Batch version of ``fit_boosted_trees`` for fits on views of the same blocks.

    Each pass grows one level of the next tree in every ensemble.
    """
    boosters = [_Booster(fit_idx, *fit) for fit_idx, fit in enumerate(fits)]
    source_blocks = blocks = boosters[0].rows.blocks
    try:
        while active := [
            booster for booster in boosters if len(booster.trees) < len(booster.weights)
        ]:
            if any(
                len(booster.trees) - booster.cached >= TREES_PER_CACHE
                for booster in active
            ):
                steps = [(booster.rows.view, booster.recent()) for booster in active]
                previous_blocks, blocks = blocks, blocks.map(
                    partial(_update_margins, steps=steps)
                )
                try:
                    blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
                finally:
                    if previous_blocks is not source_blocks:
                        previous_blocks.unpersist()
                for booster in active:
                    booster.cached = len(booster.trees)
            _add_trees(blocks, active)
    finally:
        if blocks is not source_blocks:
            blocks.unpersist()
    for booster in boosters:
        tree_cache = booster.rows.boosted
        tree_cache[booster.settings] = max(
            tree_cache.get(booster.settings, []), booster.trees, key=len
        )
    return [booster.trees for booster in boosters]


class _PendingTrees(NamedTuple):
    """Trees of fit ``number`` not yet included in the blocks' cached margins, with their weighted node values."""

    number: int
    trees: Sequence[tuple[Routes, np.ndarray]]

    def margins(self, block: Block) -> np.ndarray:
        base_margins = block.margins[self.number] if block.margins else 0.0
        return sum(
            (
                _take_unchecked(values, routes.reached(block.bins))
                for routes, values in self.trees
            ),
            base_margins,
        )

    def residuals(self, block: Block) -> np.ndarray:
        signs = _to_signed_labels(block)
        margins = self.margins(block)
        return (
            np.rint(
                4
                / _QUANTIZATION_STEP
                * signs
                / (1 + np.exp(np.minimum(2 * signs * margins, 700)))
            )
            * _QUANTIZATION_STEP
        )


class _Booster:
    """Training state of one boosted ensemble. The blocks' margins include its first ``cached`` trees."""

    def __init__(
        self, number: int, rows: BinnedRows, params: Growth, weights: Sequence[float]
    ) -> None:
        self.number = number
        self.rows = rows
        self.growth = params
        self.weights = weights
        self.settings = repr((params, weights[:2]))
        self.trees = rows.boosted.get(self.settings, [])[: len(weights)]
        self.cached = 0

    def recent(self) -> _PendingTrees:
        pending = zip(self.trees[self.cached :], self.weights[self.cached :])
        return _PendingTrees(
            self.number,
            [(tree.routes, weight * tree.values) for tree, weight in pending],
        )

    def next_pass(self, tree: Tree) -> _FitSpec:
        level = tree.next_level(_get_candidate_features(self.rows, self.growth))
        target_fn = self.recent().residuals if self.trees else _to_signed_labels
        return _FitSpec(
            self.rows.view, self.rows.bin_counts, self.growth, [level], target_fn
        )


def _add_trees(blocks: RDD[Block], boosters: Sequence[_Booster]) -> None:
    trees = {booster: Tree(booster.growth, len(booster.trees)) for booster in boosters}
    while active_trees := {
        booster: tree for booster, tree in trees.items() if len(tree.open)
    }:
        splits = _find_splits(
            blocks, [booster.next_pass(tree) for booster, tree in active_trees.items()]
        )
        for tree, best in zip(active_trees.values(), splits):
            tree.split(best)
    for booster, tree in trees.items():
        booster.trees.append(tree)


def impurity(sums: np.ndarray, criterion: str) -> np.ndarray:
    mean, mean_square = sums[1:] / np.maximum(sums[0], 1)
    if criterion == "entropy":
        return -sum(
            prob * np.log2(np.where(prob > 0, prob, 1)) for prob in (1 - mean, mean)
        )
    return (2 if criterion == "gini" else 1) * (mean_square - mean**2)


def _update_margins(
    block: Block, steps: Sequence[tuple[FoldView, _PendingTrees]]
) -> Block:
    margins = {
        pending.number: pending.margins(train_block)
        for view, pending in steps
        for train_block in view.trained_on([block])
    }
    return block._replace(margins=margins)


def _to_signed_labels(block: Block) -> np.ndarray:
    return 2.0 * block.labels - 1


def _find_splits(blocks: RDD[Block], fits: Sequence[_FitSpec]) -> list[_Splits]:
    """Find the best splits for all levels of all fits in one pass, keying histograms by fit and tree index."""
    keys = [
        (fit_idx, tree_idx)
        for fit_idx, fit in enumerate(fits)
        for tree_idx in range(len(fit.levels))
    ]

    def build_histograms(
        partition: Iterator[Block],
    ) -> Iterator[tuple[tuple, np.ndarray]]:
        partition = list(partition)
        for held_out, view in {fit.view.held_out: fit.view for fit in fits}.items():
            train_blocks = view.trained_on(partition)
            for fit_idx, fit in enumerate(fits):
                if fit.view.held_out == held_out:
                    builder = _HistogramBuilder(
                        train_blocks, fit.growth.features, fit.bin_counts, fit.targets
                    )
                    yield from (
                        ((fit_idx, tree_idx), builder.histogram(level))
                        for tree_idx, level in enumerate(fit.levels)
                    )

    def select_splits(
        keyed_histogram: tuple[tuple, np.ndarray],
    ) -> tuple[tuple, _Splits]:
        (fit_idx, tree_idx), cells = keyed_histogram
        fit = fits[fit_idx]
        return (fit_idx, tree_idx), _find_best_splits(
            cells.astype(float), fit.levels[tree_idx], fit.bin_counts, fit.growth
        )

    histograms = blocks.mapPartitions(build_histograms)
    num_partitions = blocks.getNumPartitions()
    num_cells = num_partitions * sum(
        int(fit.bin_counts[level.features].sum())
        for fit in fits
        for level in fit.levels
    )
    if num_cells <= MAX_FETCHED_CELLS:
        totals = {}
        for key, cells in histograms.collect():
            totals[key] = np.add(totals.get(key, 0), cells, dtype=float)
        splits = dict(map(select_splits, totals.items()))
    else:
        num_reducers = min(
            num_partitions, len(keys), num_cells // (4 * MAX_FETCHED_CELLS) + 1
        )
        splits = (
            histograms.reduceByKey(partial(np.add, dtype=float), num_reducers)
            .map(select_splits)
            .collectAsMap()
        )
    return [splits[key] for key in keys]


class _HistogramBuilder:
    """Builds histograms for one partition, reusing state shared by all trees of a fit."""

    def __init__(
        self,
        blocks: Sequence[Block],
        features: Sequence[int],
        bin_counts: np.ndarray,
        target_fn: TargetFn | None,
    ) -> None:
        self.blocks = blocks
        self.bin_counts = bin_counts
        self.bundles = bundle_features(features, bin_counts)
        self.targets = [target_fn(block) if target_fn else None for block in blocks]
        self.sum_type = float if target_fn else np.int64
        self.sum_count = 3 if target_fn else 2
        self._counted: dict[tuple, dict[FeatureBundle, np.ndarray]] = {}

    def histogram(self, level: _LevelSpec) -> np.ndarray:
        """Compute statistics per node, candidate feature and bin.

        These are class counts or, when fitting targets, the row count, target sum and sum of squares.
        """
        candidate_features = set(level.features.ravel().tolist())
        bundles = [
            bundle
            for bundle in self.bundles
            if not candidate_features.isdisjoint(bundle.features)
        ]
        # Aggregating a bundle takes about half as long as aggregating a feature that needs a per-row lookup.
        if (
            level.routes.depth < _BUNDLED_LEVELS
            and len(bundles) < 2 * level.features.shape[1]
        ):
            cells = self._by_bundle(level, bundles)
        else:
            cells = self._by_feature(level)
        return (
            cells
            if self.sum_count == 3
            else cells.astype(np.min_scalar_type(int(cells.max())))
        )

    @cached_property
    def _joint_cells(self) -> list[dict[FeatureBundle, np.ndarray]]:
        return [
            {bundle: bundle.cells(block.bins) for bundle in self.bundles}
            for block in self.blocks
        ]

    def _by_feature(self, level: _LevelSpec) -> np.ndarray:
        histogram = np.zeros(
            (level.features.shape[1], self.sum_count, len(level.nodes), MAX_BINS),
            self.sum_type,
        )
        for block, targets in zip(self.blocks, self.targets):
            _update_histogram(histogram, level, block, targets)
        return histogram.transpose(1, 2, 0, 3)[:, level.used_cells(self.bin_counts)]

    def _by_bundle(
        self, level: _LevelSpec, bundles: Sequence[FeatureBundle]
    ) -> np.ndarray:
        # Without bootstrapping, many trees start with the same splits, so their open nodes contain the same rows.
        cache = self._counted.setdefault(level.rows_key, {})
        if uncached := [bundle for bundle in bundles if bundle not in cache]:
            cache.update(zip(uncached, self._count_bundles(level, uncached)))
        features = [feature for bundle in bundles for feature in bundle.features]
        offsets = 0 * self.bin_counts
        offsets[features] = (
            self.bin_counts[features].cumsum() - self.bin_counts[features]
        )
        node_idx, candidate_idx, bin_idx = np.nonzero(level.used_cells(self.bin_counts))
        cells = np.concatenate([cache[bundle] for bundle in bundles], axis=2)
        return cells[
            :, node_idx, offsets[level.features[node_idx, candidate_idx]] + bin_idx
        ]

    def _count_bundles(
        self, level: _LevelSpec, bundles: Sequence[FeatureBundle]
    ) -> list[np.ndarray]:
        # Slot 0 collects the rows of all earlier leaves. Each node from the first open node onward has its own slot.
        first_open_node = int(level.nodes[0])
        num_slots = len(level.routes.left) - first_open_node + 1
        histograms = np.zeros(
            (len(bundles), self.sum_count, num_slots, MAX_BUNDLE_CELLS), self.sum_type
        )
        for block, targets, joint_cells in zip(
            self.blocks, self.targets, self._joint_cells
        ):
            nodes = level.routes.reached(block.bins)
            bootstrap_counts = block.draws(level.salt)
            slots = (nodes + 1 - first_open_node) * (nodes >= first_open_node).view(
                np.uint8
            )
            if targets is None:
                slots += block.labels * num_slots
            offsets = slots.astype(np.uint16) * MAX_BUNDLE_CELLS
            row_stats = _compute_row_stats(bootstrap_counts, targets)
            for bundle, totals in zip(bundles, histograms):
                _add_cells(
                    totals, (offsets + joint_cells[bundle]).astype(np.intp), row_stats
                )
        return [
            totals[:, level.nodes + 1 - first_open_node] @ bundle.spread
            for bundle, totals in zip(bundles, histograms)
        ]


def _compute_row_stats(
    bootstrap_counts: np.ndarray | None, targets: np.ndarray | None
) -> list[np.ndarray | None]:
    """Return each row's contribution to the row count and, given targets, to the target sum and sum of squares."""
    counts = (
        None
        if bootstrap_counts is None
        else bootstrap_counts.astype(np.int64 if targets is None else float)
    )
    if targets is None:
        return [counts]
    weighted_targets = targets if bootstrap_counts is None else targets * counts
    return [counts, weighted_targets, weighted_targets * targets]


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return the values at the given indices, which must be valid. Skipping the bounds check halves the runtime."""
    return values.take(places, mode="wrap")


def _add_cells(
    totals: np.ndarray, cell_indices: np.ndarray, row_stats: Sequence[np.ndarray | None]
) -> None:
    for total, stat in zip(totals.reshape(len(row_stats), -1), row_stats):
        if total.dtype == np.int64:
            np.add.at(total, cell_indices, 1 if stat is None else stat)
        else:
            total += np.bincount(cell_indices, stat, len(total))


def _update_histogram(
    histogram: np.ndarray, level: _LevelSpec, block: Block, targets: np.ndarray | None
) -> None:
    """Add the sampled rows in open nodes to each candidate feature's histogram."""
    num_rows = len(block.labels)
    label_stride = len(level.nodes) * MAX_BINS
    bootstrap_counts = block.draws(level.salt)
    rows = (
        np.arange(num_rows)
        if bootstrap_counts is None
        else np.flatnonzero(bootstrap_counts > 0)
    )
    node_to_slot = np.full(len(level.routes.left), -1)
    node_to_slot[level.nodes] = np.arange(len(level.nodes))
    slots = _take_unchecked(node_to_slot, level.routes.reached(block.bins, rows))
    if 2 * len(level.nodes) <= len(node_to_slot):
        active_indices = np.flatnonzero(slots >= 0)
        rows, slots = _take_unchecked(rows, active_indices), _take_unchecked(
            slots, active_indices
        )

    offsets = slots * MAX_BINS
    row_stats = _compute_row_stats(
        *(
            None if values is None else _take_unchecked(values, rows)
            for values in (bootstrap_counts, targets)
        )
    )
    if targets is None:
        offsets += np.multiply(
            _take_unchecked(block.labels, rows), label_stride, dtype=np.intp
        )
    for features, totals in zip(level.features.T, histogram):
        if (features != features[0]).any():
            bins = _take_unchecked(
                block.bins, _take_unchecked(features * num_rows, slots) + rows
            )
        else:
            bins = (
                block.bins[features[0]]
                if len(rows) == num_rows
                else _take_unchecked(block.bins[features[0]], rows)
            )
        _add_cells(totals, offsets + bins, row_stats)


def _find_best_splits(
    cells: np.ndarray, level: _LevelSpec, bin_counts: np.ndarray, params: Growth
) -> _Splits:
    histogram = np.zeros((3, *level.features.shape, MAX_BINS))
    # For 0/1 labels, the sum of squares equals the sum.
    histogram[:, level.used_cells(bin_counts)] = (
        cells if len(cells) == 3 else [cells.sum(axis=0), cells[1], cells[1]]
    )
    left = histogram.cumsum(axis=3).reshape(3, len(level.nodes), -1)
    right = left[:, :, -1:] - left
    min_child_rows = np.minimum(left[0], right[0])
    is_valid = min_child_rows > 0
    valid_left = left[:, is_valid]
    valid_right = right[:, is_valid]
    gains = np.zeros(is_valid.shape)
    left_weight, right_weight = (
        child[0] / (valid_left[0] + valid_right[0])
        for child in (valid_left, valid_right)
    )
    mean_diff = valid_left[1] / valid_left[0] - valid_right[1] / valid_right[0]
    if params.criterion == "entropy":
        child_impurity = left_weight * impurity(
            valid_left, "entropy"
        ) + right_weight * impurity(valid_right, "entropy")
        gains[is_valid] = np.where(
            mean_diff != 0,
            impurity(valid_left + valid_right, "entropy") - child_impurity,
            0,
        )
    else:
        gains[is_valid] = (
            (2 if params.criterion == "gini" else 1)
            * left_weight
            * right_weight
            * mean_diff**2
        )
    too_small = min_child_rows < params.min_leaf_rows
    eligible_gains = np.where(too_small, 0, gains)
    nodes = np.arange(len(gains))
    best = eligible_gains.argmax(axis=1)
    gain = eligible_gains[nodes, best]
    child_sums = np.stack([left[:, nodes, best], right[:, nodes, best]], axis=2)
    # A lower min_leaf_rows could allow a rejected split with equal or higher gain; a higher one could exclude the best.
    rejected_sizes = min_child_rows[too_small & (gains >= gain[:, None])]
    best_sizes = min_child_rows[nodes, best][gain > 0]
    leaf_limits = range(
        int(rejected_sizes.max(initial=0)) + 1, int(best_sizes.min(initial=2**62)) + 1
    )
    return _Splits(
        level.features[nodes, best // MAX_BINS],
        best % MAX_BINS,
        gain,
        child_sums,
        leaf_limits,
    )
