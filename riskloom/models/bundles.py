"""Bundle low-cardinality features into one joint histogram, whose marginals are the per-feature histograms."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Sized so that the joint histograms of a tree's top levels fit in one core's CPU cache.
MAX_BUNDLE_CELLS = 1024


class FeatureBundle:
    """Features that share a joint histogram. ``spread`` has a row per joint cell, concatenating its one-hot bins."""

    def __init__(self, features: Sequence[int], bin_counts: np.ndarray) -> None:
        self.features = features
        self.bin_counts = bin_counts[features].tolist()
        one_hot_bins = []
        quotient = np.arange(MAX_BUNDLE_CELLS)
        for count in reversed(self.bin_counts):
            quotient, bin_indices = np.divmod(quotient, count)
            one_hot_bins.insert(0, np.eye(count)[bin_indices])
        self.spread = np.hstack(one_hot_bins)

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's cell index in the joint histogram."""
        cells = np.zeros(bins.shape[1], np.uint16)
        for feature, count in zip(self.features, self.bin_counts):
            cells *= count
            cells += bins[feature]
        return cells


def bundle_features(
    features: Sequence[int], bin_counts: np.ndarray
) -> list[FeatureBundle]:
    """Pack features into bundles using first-fit decreasing on their bin counts."""
    groups = []
    for feature in sorted(set(features), key=lambda feature: -bin_counts[feature]):
        candidate_groups = [
            group
            for group in groups
            if bin_counts[[*group, feature]].prod() <= MAX_BUNDLE_CELLS
        ]
        if candidate_groups:
            candidate_groups[0].append(feature)
        else:
            groups.append([feature])
    return [FeatureBundle(group, bin_counts) for group in groups]
