"""Model-based feature selection. All fits within a step run together on Spark."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from statistics import fmean, median
from typing import Literal, NamedTuple

import numpy as np
from pyspark.ml.stat import Correlation

from riskloom.functions.draws import DEFAULT_SEED, random_fraction
from riskloom.models.classifiers import WORKING_COLUMNS, LogitModel, feature_vector
from riskloom.models.learners import Learner, Logit, random_forest, randomised_trees
from riskloom.models.scoring import Metric, argmax_score
from riskloom.models.training import TrialResult, TrainingSet, Trial
from riskloom.operators.redundancy import STRONG_CORRELATION
from riskloom.schema import ROW_ID

NOISE_FEATURE = "noise"


class SelectionStep(NamedTuple):
    """A feature added to the model, and the criterion value after adding it."""

    feature: str
    score: float


def intercept_bic(training: TrainingSet) -> float:
    """Return the BIC of the intercept-only model, which predicts the default rate for every row."""
    class_counts = training.default_count, training.row_count - training.default_count
    return -2 * sum(
        count * math.log(count / training.row_count) for count in class_counts if count
    )


def forward_selection(
    training: TrainingSet,
    learner: Learner = Logit(),
    criterion: Metric = "accuracy",
    stop_early: bool = False,
) -> list[SelectionStep]:
    """Greedily add the feature that gives the best training score, one feature per step.

    ``criterion`` is a metric, or ``"bic"`` to minimise ``k * ln(n) - 2 * log-likelihood`` for a
    model with ``k`` features. Ties go to the earlier feature. All features are ranked, unless
    ``stop_early`` ends the search when no addition improves the criterion; with BIC, the first
    feature must then improve on ``intercept_bic``.
    """
    use_bic = criterion == "bic"
    selected, steps, warm_starts = [], [], {}
    model, current_score = None, -intercept_bic(training) if use_bic else -math.inf
    while remaining := [name for name in training.features if name not in selected]:
        trials = [
            Trial(learner, [*selected, name], start=warm_starts.get(name, model))
            for name in remaining
        ]
        results = training.run(trials, "log_likelihood" if use_bic else criterion)
        best_index = argmax_score([result.score for result in results])
        previous, (model, score, _) = model, results[best_index]
        if use_bic and isinstance(previous, LogitModel):
            warm_starts = {
                name: _with_both(previous, model, result.model)
                for name, result in zip(remaining, results)
            }
        if use_bic:
            score = 2 * score - (len(selected) + 1) * math.log(training.row_count)
        if stop_early and score <= current_score:
            break
        current_score = score
        selected.append(remaining[best_index])
        steps.append(SelectionStep(remaining[best_index], -score if use_bic else score))
    return steps


def _with_both(before: LogitModel, first: LogitModel, second: LogitModel) -> LogitModel:
    """Build a warm start with both models' last features by adding their coefficient deltas to ``before``."""
    shared_coefficients = (
        np.add(first.coefficients[:-1], second.coefficients[:-1]) - before.coefficients
    )
    return LogitModel(
        [*first.features, second.features[-1]],
        {**first.scaling, **second.scaling},
        first.intercept + second.intercept - before.intercept,
        [
            *shared_coefficients.tolist(),
            first.coefficients[-1],
            second.coefficients[-1],
        ],
    )


@dataclass(frozen=True)
class Selection:
    """The ``selected`` features and the importance of every candidate feature."""

    selected: list[str]
    importances: dict[str, float]


@dataclass(frozen=True)
class EliminationResult(Selection):
    """A selection with the cross-validated score and the full-data feature subset for each subset size."""

    scores: dict[int, float]
    survivors: dict[int, list[str]]


def _eliminate_features(
    training: TrainingSet,
    learner: Learner,
    folds: Sequence[int | None],
    step: int,
    metric: Metric | None,
) -> Iterator[list[TrialResult]]:
    """Yield the results for all ``folds`` at each subset size, from all features down to one."""
    trials = [Trial(learner, training.features, fold) for fold in folds]
    while True:
        results = training.run(trials, metric, keep_trees=False)
        yield results
        size = len(trials[0].features)
        if size == 1:
            return
        trials = []
        for fold, (model, *_) in zip(folds, results):
            importances = model.importances()
            to_drop = sorted(importances, key=importances.get)[: min(step, size - 1)]
            trials.append(
                Trial(
                    learner,
                    [name for name in importances if name not in to_drop],
                    fold,
                    model,
                )
            )


def recursive_elimination(
    training: TrainingSet,
    learner: Learner = Logit(),
    step: int = 1,
    metric: Metric = "f1",
) -> EliminationResult:
    """Run recursive feature elimination with cross-validation.

    Each round refits and drops the ``step`` least important features, earlier ones first on ties.
    For each fold, elimination runs on the other folds and every subset size is scored on the
    held-out fold. The size with the best mean score (the smallest on ties) determines which
    subset is selected from the same elimination run on the full training set.
    """
    if step < 1:
        raise ValueError("Each step has to drop at least one feature")
    scores, subsets, importances = {}, {}, {}
    for full_result, *fold_results in _eliminate_features(
        training, learner, [None, *training.folds], step, metric
    ):
        size = len(full_result.model.features)
        scores[size] = fmean(result.score for result in fold_results)
        subsets[size] = list(full_result.model.features)
        importances[size] = full_result.model.importances()
    sizes = sorted(scores)
    best_size = sizes[argmax_score([scores[size] for size in sizes])]
    # Report each feature's importance from the last model that included it, down to the selected size.
    latest = {
        name: value
        for size in reversed(sizes)
        if size >= best_size
        for name, value in importances[size].items()
    }
    return EliminationResult(subsets[best_size], latest, scores, subsets)


@dataclass(frozen=True)
class ThresholdSelection(Selection):
    """A selection with the importance threshold that was applied."""

    threshold: float


def select_important(
    training: TrainingSet,
    learner: Learner = randomised_trees(),
    threshold: Literal["mean", "median"] | float = "mean",
) -> ThresholdSelection:
    """Select features whose importance is at least ``threshold``: the mean, the median or a fixed value."""
    aggregators = {"mean": fmean, "median": median}
    if isinstance(threshold, str) and threshold not in aggregators:
        raise ValueError(
            f"Unknown threshold {threshold!r}; use mean, median or a number"
        )
    importances = training.fit(learner).importances()
    if threshold in aggregators:
        threshold = min(
            aggregators[threshold](importances.values()), max(importances.values())
        )
    selected = [
        name for name, importance in importances.items() if importance >= threshold
    ]
    return ThresholdSelection(selected, importances, threshold)


def select_beating_noise(
    training: TrainingSet, learner: Learner = random_forest(), seed: int = DEFAULT_SEED
) -> ThresholdSelection:
    """Select features that are strictly more important than an added random ``noise`` column."""
    if NOISE_FEATURE in training.features:
        raise ValueError(
            f"The feature name {NOISE_FEATURE!r} is reserved for the random column"
        )
    with training.extended(
        **{NOISE_FEATURE: random_fraction(ROW_ID, NOISE_FEATURE, seed)}
    ) as training_with_noise:
        importances = training_with_noise.fit(learner).importances()
    selected = [
        name
        for name, importance in importances.items()
        if importance > importances[NOISE_FEATURE]
    ]
    return ThresholdSelection(selected, importances, importances[NOISE_FEATURE])


@dataclass(frozen=True)
class PruningResult(Selection):
    """A selection with each feature's pruning status and maximum absolute correlation with any other feature."""

    status: dict[str, Literal["kept", "weak", "correlated"]]
    max_abs_r: dict[str, float | None]


def prune_correlated(
    training: TrainingSet,
    learner: Learner = random_forest(),
    min_importance: float = 0.01,
    max_correlation: float = STRONG_CORRELATION,
) -> PruningResult:
    """Drop features with importance at most ``min_importance``, then the less important of each correlated pair.

    On ties, the earlier feature is dropped. A feature dropped from one pair is still compared in the others.
    """
    features = training.features
    importances = training.fit(learner).importances()
    vectors_df = training.unordered_rows.select(feature_vector(features, {}))
    abs_corr = np.abs(
        Correlation.corr(vectors_df, WORKING_COLUMNS["featuresCol"])
        .first()[0]
        .toArray()
    )
    np.fill_diagonal(abs_corr, np.nan)

    status = {
        name: "kept" if importances[name] > min_importance else "weak"
        for name in features
    }
    candidates = [
        (index, name) for index, name in enumerate(features) if status[name] == "kept"
    ]
    for (row, earlier), (column, later) in combinations(candidates, 2):
        if abs_corr[row, column] > max_correlation:
            status[min(earlier, later, key=importances.get)] = "correlated"
    row_maxima = np.minimum(np.fmax.reduce(abs_corr, axis=1), 1.0).tolist()
    max_abs_r = {
        name: None if math.isnan(value) else value
        for name, value in zip(features, row_maxima)
    }
    return PruningResult(
        [name for name in features if status[name] == "kept"],
        importances,
        status,
        max_abs_r,
    )
