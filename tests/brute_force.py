"""Brute-force reference implementations of the statistics and models, following their textbook definitions."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd


def _zero_if_underflow(p_value: float) -> float:
    return 0.0 if p_value < 1e-300 else p_value


def normal_p_value(z: float) -> float:
    return _zero_if_underflow(math.erfc(abs(z) / math.sqrt(2)))


def chi_square_p_value(statistic: float, dof: int) -> float:
    half = statistic / 2
    if half == 0:
        return 1.0
    powers = np.arange(dof % 2 / 2, dof / 2)
    series_sum = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return _zero_if_underflow(series_sum + dof % 2 * math.erfc(math.sqrt(half)))


def _incomplete_beta(x: float, a: float, b: float) -> float:
    if x <= 0:
        return 0.0
    if x > (a + 1) / (a + b + 2):
        return 1 - _incomplete_beta(1 - x, b, a)
    total, term, step = 0.0, 1.0, 0
    while term > 1e-18 * total:
        total += term
        term *= (a + b + step) / (a + 1 + step) * x
        step += 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) * total / a


def f_p_value(statistic: float, dfn: float, dfd: float) -> float:
    return _zero_if_underflow(
        _incomplete_beta(dfd / (dfd + dfn * statistic), dfd / 2, dfn / 2)
    )


def verdict(statistic: float | None, p_value: float | None) -> tuple:
    return statistic, p_value, p_value is not None and bool(p_value < 0.05)


def correlation_test(x: pd.Series, y: pd.Series, use_ranks: bool = False) -> tuple:
    """Return the sample size, correlation coefficient, p-value and significance flag."""
    not_null = x.notna() & y.notna()
    x = x[not_null]
    y = y[not_null]
    n = int(not_null.sum())
    if n < 3 or x.nunique() < 2 or y.nunique() < 2:
        return n, *verdict(None, None)
    r = float(
        np.corrcoef(x.rank(), y.rank())[0, 1] if use_ranks else np.corrcoef(x, y)[0, 1]
    )
    return n, *verdict(r, f_p_value(r**2 * (n - 2) / (1 - r**2), 1, n - 2))


def kendall(x: pd.Series, y: pd.Series) -> tuple:
    """Return the sample size, concordant and discordant pair counts, and Kendall's tau-b."""
    not_null = x.notna() & y.notna()
    dx, dy = (
        np.sign(np.subtract.outer(arr, arr))
        for arr in (x[not_null].to_numpy(), y[not_null].to_numpy())
    )
    concordant = int((dx * dy > 0).sum()) // 2
    discordant = int((dx * dy < 0).sum()) // 2
    denominator = math.sqrt(np.count_nonzero(dx) * np.count_nonzero(dy)) / 2
    return (
        len(dx),
        concordant,
        discordant,
        (concordant - discordant) / denominator if denominator else None,
    )


def _tie_term(values: pd.Series) -> float:
    ties = values.value_counts().astype(float)
    return float((ties**3 - ties).sum())


def mann_whitney(values: pd.Series, in_first_group: pd.Series) -> tuple:
    """Return the Mann-Whitney U statistic, p-value and significance flag."""
    n, n1 = len(values), int(in_first_group.sum())
    if values.nunique() < 2 or n1 in (0, n):
        return verdict(None, None)
    u = float(values.rank()[in_first_group].sum() - n1 * (n1 + 1) / 2)
    stddev = math.sqrt(n1 * (n - n1) / 12 * (n + 1 - _tie_term(values) / (n * (n - 1))))
    return verdict(u, normal_p_value(max(abs(u - n1 * (n - n1) / 2) - 0.5, 0) / stddev))


def kruskal_wallis(values: pd.Series, groups: pd.Series) -> tuple:
    """Return the Kruskal-Wallis H statistic, p-value and significance flag."""
    n = len(values)
    if values.nunique() < 2 or groups.nunique() < 2:
        return verdict(None, None)
    ranks = values.rank().groupby(groups)
    h = 12 / (n * (n + 1)) * (ranks.sum() ** 2 / ranks.size()).sum() - 3 * (n + 1)
    h = float(h / (1 - _tie_term(values) / (n**3 - n)))
    return verdict(h, chi_square_p_value(h, groups.nunique() - 1))


def chi_square(x: pd.Series, y: pd.Series) -> tuple:
    """Return the sample size, degrees of freedom, chi-square statistic and p-value."""
    observed = pd.crosstab(x, y).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    deviations = np.maximum(np.abs(observed - expected) - 0.5 * (dof == 1), 0)
    statistic = float((deviations**2 / expected).sum())
    return (
        int(observed.sum()),
        dof,
        statistic,
        chi_square_p_value(statistic, dof) if dof else 1.0,
    )


def chi_merge(values: pd.Series, labels: pd.Series, max_intervals: int) -> list[tuple]:
    """Return ChiMerge intervals as (min, max, rows, defaults), rescanning all adjacent pairs before each merge."""
    counts = labels.groupby(values).agg(["count", "sum"])
    intervals = [
        (value, value, int(n), int(defaults))
        for value, n, defaults in counts.itertuples()
        if n
    ]

    @cache
    def compute_chi2(*table: tuple[int, int]) -> float:
        total, total_defaults = map(sum, zip(*table))
        cells = [
            (observed, Fraction(n * column_total, total))
            for n, defaults in table
            for observed, column_total in (
                (defaults, total_defaults),
                (n - defaults, total - total_defaults),
            )
        ]
        return float(
            sum(
                (observed - expected) ** 2 / expected
                for observed, expected in cells
                if expected
            )
        )

    while len(intervals) > max_intervals:
        idx = min(
            range(len(intervals) - 1),
            key=lambda i: compute_chi2(intervals[i][2:], intervals[i + 1][2:]),
        )
        left, right = intervals[idx : idx + 2]
        intervals[idx : idx + 2] = [
            (left[0], right[1], left[2] + right[2], left[3] + right[3])
        ]
    return intervals


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix with the diagonal set to infinity."""
    matrix = np.sqrt(sum(np.subtract.outer(axis, axis) ** 2 for axis in points.T))
    np.fill_diagonal(matrix, np.inf)
    return matrix


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean()
            + 1
        )
        / 2
    )


def confusion_counts(labels, scores) -> tuple[int, int, int, int]:
    """Return (tp, fp, fn, tn), predicting default for scores above 0.5."""
    actual = np.asarray(labels) == 1
    pred = np.asarray(scores) > 0.5
    return tuple(
        int(cell.sum())
        for cell in (actual & pred, ~actual & pred, actual & ~pred, ~actual & ~pred)
    )


def f1(labels, scores) -> float:
    tp, fp, fn, _ = confusion_counts(labels, scores)
    return 2 * tp / (2 * tp + fp + fn) if tp else 0.0


def assign_stratified_folds(labels: pd.Series, num_folds: int = 5) -> pd.Series:
    classes = labels.groupby(labels)
    return num_folds * classes.cumcount() // classes.transform("size")


class Logit:
    """Logistic regression fitted with undamped Newton iterations on a dense matrix."""

    def __init__(
        self,
        rows: pd.DataFrame,
        features,
        c: float = 1.0,
        default_weight: float = 1.0,
        scaled=(),
    ):
        self.features = list(features)
        is_scaled = np.isin(self.features, list(scaled))
        self.offset = np.where(is_scaled, rows[self.features].min(), 0)
        self.unit = np.where(
            is_scaled, (rows[self.features].max() - self.offset).replace(0, 1), 1
        )
        x, y = self._design(rows), rows.label.to_numpy()
        weights = np.where(y == 1, default_weight, 1.0)
        penalty = np.diag([0.0] + [1 / c] * len(self.features))
        self.coefficients = np.zeros(x.shape[1])
        for _ in range(15):
            p = 1 / (1 + np.exp(-x @ self.coefficients))
            self.covariance = np.linalg.pinv(
                (x.T * weights * p * (1 - p)) @ x + penalty, hermitian=True
            )
            self.coefficients -= self.covariance @ (
                x.T @ (weights * (p - y)) + penalty @ self.coefficients
            )

    def _design(self, rows: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [
                np.ones(len(rows)),
                (rows[self.features].to_numpy(float) - self.offset) / self.unit,
            ]
        )

    def scores(self, rows: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-self._design(rows) @ self.coefficients))


def cross_validated_f1(rows: pd.DataFrame, features, **params) -> float:
    folds = assign_stratified_folds(rows.label)
    splits = [(rows[folds != fold], rows[folds == fold]) for fold in range(5)]
    return float(
        np.mean(
            [
                f1(test.label, Logit(train, features, **params).scores(test))
                for train, test in splits
            ]
        )
    )


def one_hot_encode(
    train: pd.DataFrame, test: pd.DataFrame, attributes
) -> tuple[pd.DataFrame, pd.DataFrame, list]:
    """Return both tables one-hot encoded on the training levels (dropping the first), plus the new column names."""
    levels = {
        f"{name}_{level}": (name, level)
        for name in attributes
        for level in sorted(set(train[name]))[1:]
    }
    train, test = (
        rows.join(
            pd.DataFrame(
                {
                    column: rows[name] == level
                    for column, (name, level) in levels.items()
                },
                dtype=int,
            )
        )
        for rows in (train, test)
    )
    return train, test, list(levels)


def shapley_values(trees, row: dict) -> dict[str, float]:
    """Compute each feature's exact Shapley value by enumerating all coalitions in each tree."""

    def compute_expected_value(tree, node, coalition) -> float:
        if node.attribute_name is None:
            return node.leaf_value
        yes, no = tree[node.yes_node], tree[node.no_node]
        if node.attribute_name not in coalition:
            return (
                sum(
                    child.cover * compute_expected_value(tree, child, coalition)
                    for child in (yes, no)
                )
                / node.cover
            )
        value = row[node.attribute_name]
        passes_split = value is not None and (
            value <= node.threshold if node.code is None else value == node.code
        )
        return compute_expected_value(tree, yes if passes_split else no, coalition)

    values = {}
    for tree in trees:
        features = {node.attribute_name for node in tree} - {None}
        for feature in features:
            for size in range(len(features)):
                for subset in combinations(features - {feature}, size):
                    gain = compute_expected_value(
                        tree, tree[0], {feature, *subset}
                    ) - compute_expected_value(tree, tree[0], subset)
                    values[feature] = values.get(feature, 0) + gain / len(
                        features
                    ) / math.comb(len(features) - 1, size)
    return values
