"""A cached training dataset for fitting and evaluating many models."""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from math import ceil, isfinite
from threading import Lock
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.execution import collect_bounded, truncate_lineage, map_concurrently
from riskloom.functions.sql import (
    array,
    literal,
    literal_array,
    named,
    quote,
    quote_all,
    with_columns,
)
from riskloom.models import hinge, large_trees, newton
from riskloom.models.binned_rows import BinnedRows
from riskloom.models.classifiers import (
    WORKING_COLUMNS,
    Classifier,
    LogitModel,
    SparkModel,
    feature_vector,
)
from riskloom.models.learners import Learner, Logit
from riskloom.models.scoring import (
    METRICS_FROM_TOTALS,
    Metric,
    MetricTotals,
    compute_aucs,
    check_metric,
    compute_metric_totals,
)
from riskloom.operators.scaling import Scaling
from riskloom.operators.splitting import with_folds
from riskloom.schema import LABEL, ROW_ID

FOLD = "fold"
MAX_FOLDS = 100
# Target rows per Spark ML task, about one second of work per random forest pass. Each task also returns
# its own histograms, so the task count is capped at MAX_TASKS (500 million rows) and partitions grow instead.
ROWS_PER_TASK = 25_000
MAX_TASKS = 20_000
# At or above this row count, trees are fitted on ``BinnedRows`` with Spark ML's algorithm and settings but different
# random sampling. Smaller datasets fit in memory in Spark ML's format, so a seed still gives Spark ML's own forest.
LARGE_ROWS = 500_000


class NotConverged(RuntimeError):
    """A logistic regression failed to converge."""


class MaxIterationsReached(UserWarning):
    """A fit reached its iteration limit before converging."""


class NoTrainingRows(ValueError):
    """The training dataset is empty."""


class RecodedFeature(NamedTuple):
    """A feature derived on the fly by using the stored feature ``source`` as an index into ``values``."""

    source: str
    values: Sequence[float]


@dataclass(frozen=True)
class Trial:
    """A single fit, evaluated on the ``held_out`` fold and trained on the rest. Without one, both use all rows.

    ``start`` is a similar model used to warm-start a logistic regression; it only reduces the number of passes.
    ``recoded`` defines the trial's features that are not stored in the training set.
    """

    learner: Learner
    features: Sequence[str]
    held_out: int | None = None
    start: Classifier | None = None
    recoded: Mapping[str, RecodedFeature] = field(default_factory=dict)


class TreeSummary(NamedTuple):
    """Feature importances that replace a tree model needed only for comparison, not for prediction."""

    features: Sequence[str]
    shares: Sequence[float]

    def importances(self) -> dict[str, float]:
        return dict(zip(self.features, self.shares))


class TrialResult(NamedTuple):
    """A fitted model, its score if a metric was given, and the totals if the metric is derived from them."""

    model: Classifier | TreeSummary
    score: float | None = None
    tally: MetricTotals | None = None


class _FoldSummary(NamedTuple):
    fold: int
    rows: int
    defaults: int
    lows: dict[str, float]
    highs: dict[str, float]
    sums: dict[str, float]


class TrainingSet:
    """The training data shared by a study's models. Use it as a context manager to release its caches.

    For cross-validation, request stratified ``folds`` or pass a DataFrame with a ``fold`` column.
    ``df`` is computed once and cached. The folds, summary statistics and lazily built learner-specific inputs
    are all derived from that cache. Set ``stored`` to skip caching when ``df`` is already materialised.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        folds: int | None = None,
        shuffle: bool = False,
        stored: bool = False,
    ) -> None:
        if not features:
            raise ValueError("At least one feature is needed")
        self.spark = df.sparkSession
        self.features = tuple(features)
        source_df = df.selectExpr(
            ROW_ID,
            LABEL,
            FOLD if FOLD in df.columns else f"0 AS {FOLD}",
            *quote_all(features),
        )
        self._cache = None if stored else source_df.persist()
        self._laid_out: DataFrame | None = None
        self._packed: DataFrame | None = None
        self._binned: BinnedRows | None = None
        self._lock = Lock()
        with ExitStack() as on_failure:
            on_failure.push(self)
            self._source = with_folds(source_df, folds, shuffle) if folds else source_df
            self._summaries = self._summarise_folds()
            on_failure.pop_all()
        self.row_count = sum(summary.rows for summary in self._summaries)
        self.default_count = sum(summary.defaults for summary in self._summaries)

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._packed is not None:
            self._packed.unpersist()
        if self._binned is not None:
            self._binned.release()
        if self._cache is not None:
            self._cache.unpersist()

    def extended(self, **features: str) -> TrainingSet:
        """Return a training set with extra features, given as SQL expressions, that reuses this one's stored rows."""
        df = with_columns(self.unordered_rows, **features)
        extended_set = TrainingSet(
            df, [*self.features, *features], stored=self._is_large
        )
        if not self._is_large:
            extended_set._laid_out = extended_set._source
        return extended_set

    def _summarise_folds(self) -> list[_FoldSummary]:
        # Nulls and invalid labels become NaN, which propagates to the column sum and is detected there.
        columns = [*quote_all(self.features), f"IF({LABEL} IN (0, 1), {LABEL}, NULL)"]
        vector = array_to_vector(
            F.expr(
                array(
                    f"coalesce(double({column}), double('NaN'))" for column in columns
                )
            )
        )
        counts = named(rows="count(1)", defaults=f"count_if({LABEL} = 1)")
        stats_df = self._source.groupBy(FOLD).agg(
            *counts, Summarizer.metrics("min", "max", "sum").summary(vector)
        )
        summaries = []
        for fold, row_count, default_count, stats in sorted(
            collect_bounded(stats_df, MAX_FOLDS, "folds")
        ):
            mins, maxes, sums = (
                dict(zip([*self.features, LABEL], stat.toArray().tolist()))
                for stat in stats
            )
            if invalid_columns := [
                name for name, total in sums.items() if not isfinite(total)
            ]:
                raise ValueError(
                    f"Training needs finite features and a 0/1 label; check {', '.join(invalid_columns)}"
                )
            summaries.append(
                _FoldSummary(fold, row_count, default_count, mins, maxes, sums)
            )
        if not summaries:
            raise NoTrainingRows("There are no rows to train on")
        return summaries

    @property
    def folds(self) -> list[int]:
        if len(self._summaries) < 2:
            raise ValueError("Cross-validation needs at least two folds")
        return [summary.fold for summary in self._summaries]

    @property
    def rows(self) -> DataFrame:
        """The id, label, fold and features, repartitioned, sorted and checkpointed for Spark ML.

        Bootstrap sampling depends on row position, so only the ids and the row count determine partitioning and order.
        The same seed then gives the same forest on any cluster, even after executor loss.
        """
        with self._lock:
            if self._laid_out is None:
                num_partitions = min(ceil(self.row_count / ROWS_PER_TASK), MAX_TASKS)
                self._laid_out = truncate_lineage(
                    self._source.repartition(
                        num_partitions, ROW_ID
                    ).sortWithinPartitions(ROW_ID)
                )
            return self._laid_out

    @property
    def unordered_rows(self) -> DataFrame:
        """The same data as ``rows`` with no guaranteed partitioning or order, avoiding a shuffle on large datasets."""
        return self._source if self._is_large else self.rows

    @property
    def _is_large(self) -> bool:
        return self.row_count >= LARGE_ROWS

    def _binned_without(self, held_out: int | None) -> BinnedRows:
        """Return the cached binned rows for all trees that hold out this fold. Bin thresholds exclude the fold."""
        with self._lock:
            if self._binned is None:
                fold_sizes = [
                    (summary.fold, summary.rows) for summary in self._summaries
                ]
                self._binned = BinnedRows.of(
                    self._source, self.features, self.row_count, FOLD, fold_sizes
                )
            return self._binned.without.get(held_out, self._binned)

    @property
    def _blocks(self) -> DataFrame:
        """The cached matrix blocks for logistic regression. Sums are order-independent, so no shuffle is needed."""
        with self._lock:
            if self._packed is None:
                self._packed = newton.pack_blocks(
                    self._source, self.features, FOLD
                ).persist()
            return self._packed

    def fit(
        self, learner: Learner, features: Sequence[str] | None = None
    ) -> Classifier:
        """Fit one model on all rows, by default with all features."""
        return self.run([Trial(learner, features or self.features)])[0].model

    def run(
        self,
        trials: Sequence[Trial],
        metric: Metric | None = None,
        keep_trees: bool = True,
    ) -> list[TrialResult]:
        """Fit all trials, and score them if a metric is given.

        Logistic regression trials share their passes over the data, as do boosted trees and SVMs on large
        datasets. All other trials run as concurrent Spark jobs.
        If ``keep_trees`` is false, trees fitted on binned rows and scored by a named metric become a ``TreeSummary``.
        """
        if metric is not None:
            check_metric(metric)
        logit_indices = [
            index
            for index, trial in enumerate(trials)
            if isinstance(trial.learner, Logit)
        ]
        solutions = dict(
            zip(
                logit_indices,
                self.solve_logits([trials[index] for index in logit_indices]),
            )
        )
        fitted_models = {
            index: self._logit_model(trials[index], solution)
            for index, solution in solutions.items()
        }
        svm_indices = [
            index
            for index, trial in enumerate(trials)
            if self._is_large and hinge.can_fit(trial.learner)
        ]
        fitted_models.update(
            zip(
                svm_indices,
                self._fit_machines([trials[index] for index in svm_indices]),
            )
        )
        large_trees.prefit_boosted_trees(
            map(self._tree_inputs, filter(self._reads_bins, trials))
        )

        def fit_trial(index: int) -> tuple[Classifier | TreeSummary, DataFrame | None]:
            trial = trials[index]
            if self._reads_bins(trial) and isinstance(metric, str):
                fitted_trees = large_trees.fit_trees(*self._tree_inputs(trial))
                summary = TreeSummary(list(trial.features), fitted_trees.importances())
                return (
                    self._tree_model(trial, fitted_trees) if keep_trees else summary
                ), fitted_trees.scored(self.spark)
            model = (
                fitted_models[index]
                if index in fitted_models
                else self._fit_spark_model(trial)
            )
            skip_scoring = metric is None or (
                index in solutions and metric in METRICS_FROM_TOTALS
            )
            return model, None if skip_scoring else self._scored(trial, model)

        def run_trial(index: int) -> tuple[TrialResult, DataFrame | None]:
            model, scored_df = fit_trial(index)
            if metric in METRICS_FROM_TOTALS:
                totals = solutions.get(index) or compute_metric_totals(scored_df)
                return (
                    TrialResult(model, METRICS_FROM_TOTALS[metric](totals), totals),
                    None,
                )
            return (
                TrialResult(model, metric(scored_df) if callable(metric) else None),
                scored_df,
            )

        trial_outputs = map_concurrently(self.spark, run_trial, range(len(trials)))
        results = [result for result, _ in trial_outputs]
        if metric == "auc":
            models = [result.model for result in results]
            return list(
                map(
                    TrialResult,
                    models,
                    compute_aucs([scored_df for _, scored_df in trial_outputs]),
                )
            )
        return results

    def rows_to_score(self, trial: Trial) -> DataFrame:
        """Return the trial's evaluation rows: the held-out fold, or all rows if there is none."""
        df = self._recoded(self.unordered_rows, trial)
        return df.filter(
            "TRUE" if trial.held_out is None else f"{FOLD} = {trial.held_out}"
        )

    @staticmethod
    def _recoded(df: DataFrame, trial: Trial) -> DataFrame:
        expressions = {
            name: f"{literal_array(values)}[int({quote(source)})]"
            for name, (source, values) in trial.recoded.items()
        }
        return with_columns(df, **expressions)

    def _scored(self, trial: Trial, model: Classifier) -> DataFrame:
        return model.transform(self.rows_to_score(trial))

    def _bounds(self, held_out: int | None) -> dict[str, tuple[float, float]]:
        summaries = [summary for summary in self._summaries if summary.fold != held_out]
        return {
            name: (
                min(summary.lows[name] for summary in summaries),
                max(summary.highs[name] for summary in summaries),
            )
            for name in self.features
        }

    def _scaling(self, trial: Trial) -> Scaling:
        """Compute min-max scaling from the trial's training folds only, to avoid data leakage."""
        return {
            name: (low, high - low or 1.0)
            for name, (low, high) in self._bounds(trial.held_out).items()
            if name in trial.learner.scaled and name in trial.features
        }

    def _estimator(self, trial: Trial) -> Estimator:
        learner = trial.learner
        train_folds = [
            summary for summary in self._summaries if summary.fold != trial.held_out
        ]
        total_weight = sum(
            summary.rows + (learner.default_weight - 1) * summary.defaults
            for summary in train_folds
        )
        estimator = learner.estimator(len(trial.features), total_weight)
        for parameter, column in WORKING_COLUMNS.items():
            if estimator.hasParam(parameter):
                estimator.set(estimator.getParam(parameter), column)
        return estimator

    def _reads_bins(self, trial: Trial) -> bool:
        learner = trial.learner
        return (
            self._is_large
            and not isinstance(learner, Logit)
            and large_trees.can_fit(learner)
            and not trial.recoded
        )

    def _tree_inputs(self, trial: Trial) -> tuple[Estimator, BinnedRows, list[int]]:
        feature_indices = list(map(self.features.index, trial.features))
        return (
            self._estimator(trial),
            self._binned_without(trial.held_out),
            feature_indices,
        )

    def _tree_model(
        self, trial: Trial, fitted_trees: large_trees.GrownTrees
    ) -> SparkModel:
        return SparkModel(list(trial.features), {}, fitted_trees.as_model(self.spark))

    def _fit_spark_model(self, trial: Trial) -> SparkModel:
        if self._reads_bins(trial):
            return self._tree_model(
                trial, large_trees.fit_trees(*self._tree_inputs(trial))
            )

        learner = trial.learner
        scaling = self._scaling(trial)
        estimator = self._estimator(trial)
        train_df = self._recoded(self.rows, trial).filter(
            f"NOT {FOLD} <=> {literal(trial.held_out)}"
        )
        if learner.default_weight != 1:
            train_df = with_columns(
                train_df,
                _weight=f"IF({LABEL} = 1, {literal(float(learner.default_weight))}, 1D)",
            )
            estimator.setWeightCol("_weight")
        model = estimator.fit(
            train_df.select("*", feature_vector(trial.features, scaling))
        )
        if learner.reached_cap(model):
            name = type(estimator).__name__
            max_iter = estimator.getMaxIter()
            warnings.warn(
                MaxIterationsReached(
                    f"{name} stopped after {max_iter} iterations without converging"
                ),
                stacklevel=2,
            )
        return SparkModel(list(trial.features), scaling, model)

    def _fit_machines(self, trials: Sequence[Trial]) -> list[SparkModel]:
        """Fit SVMs with the same sample weighting and regularisation as logistic regression."""
        if not trials:
            return []
        logits = [
            Logit(
                trial.learner.settings["c"],
                trial.learner.default_weight,
                trial.learner.scaled,
            )
            for trial in trials
        ]
        problems = [
            self._logit_problem(replace(trial, learner=logit))
            for trial, logit in zip(trials, logits)
        ]
        models = []
        for trial, solution in zip(trials, hinge.solve(self._blocks, problems)):
            if not solution.converged:
                message = f"A support vector machine stopped after {newton.MAX_PASSES} passes without converging"
                warnings.warn(MaxIterationsReached(message), stacklevel=2)
            scaling = self._scaling(trial)
            scaled = solution.rescaled(
                *_get_offsets_and_scales(trial.features, scaling)
            )
            models.append(
                SparkModel(
                    list(trial.features),
                    scaling,
                    hinge.as_model(self._estimator(trial), scaled),
                )
            )
        return models

    def solve_logits(self, trials: Sequence[Trial]) -> list[newton.Solution]:
        """Solve each logistic regression trial for its intercept, followed by one coefficient per scaled feature."""
        if not trials:
            return []
        problems = [self._logit_problem(trial) for trial in trials]
        solutions = newton.solve(
            self._blocks, newton.warm_start(self._blocks, self.row_count, problems)
        )
        return [
            solution.rescaled(
                *_get_offsets_and_scales(trial.features, self._scaling(trial))
            )
            for trial, solution in zip(trials, solutions)
        ]

    def _logit_problem(self, trial: Trial) -> newton.Problem:
        # Dividing a feature by a scale factor multiplies its coefficient by that factor. Scaling therefore
        # only affects the penalty, and all trials can share the same unscaled blocks.
        _, scales = _get_offsets_and_scales(trial.features, self._scaling(trial))
        value_ranges = self._bounds(None) | {
            name: feature.values for name, feature in trial.recoded.items()
        }
        source_columns = [
            trial.recoded[name].source if name in trial.recoded else name
            for name in trial.features
        ]
        return newton.Problem(
            features=list(map(self.features.index, source_columns)),
            penalty=np.append(0.0, scales**2 / trial.learner.c),
            start=self._starting_point(trial),
            largest_values=np.array(
                [1.0, *(max(map(abs, value_ranges[name])) for name in trial.features)]
            ),
            default_weight=trial.learner.default_weight,
            held_out=trial.held_out,
            tables={
                1 + trial.features.index(name): np.array(feature.values)
                for name, feature in trial.recoded.items()
            },
        )

    def _starting_point(self, trial: Trial) -> np.ndarray:
        """Return warm-start coefficients for unscaled features, fixing features the trial omits at their mean."""
        initial_model = trial.start
        if not isinstance(initial_model, LogitModel):
            return np.zeros(len(trial.features) + 1)
        offsets, scales = _get_offsets_and_scales(
            initial_model.features, initial_model.scaling
        )
        coefficients = dict(
            zip(initial_model.features, initial_model.coefficients / scales)
        )
        dropped_sum = sum(
            coefficients[name] * summary.sums[name]
            for name in initial_model.features
            for summary in self._summaries
            if name not in trial.features
        )
        intercept = (
            initial_model.intercept
            - initial_model.coefficients / scales @ offsets
            + dropped_sum / self.row_count
        )
        return np.array(
            [intercept, *(coefficients.get(name, 0.0) for name in trial.features)]
        )

    def _logit_model(self, trial: Trial, solution: newton.Solution) -> LogitModel:
        if not solution.converged:
            raise NotConverged(
                f"A logistic fit on {', '.join(trial.features)} has not converged after {newton.MAX_PASSES} passes; "
                "check that both classes occur and, without a penalty, that no feature separates them"
            )
        intercept, *coefficients = solution.coefficients.tolist()
        return LogitModel(
            list(trial.features), self._scaling(trial), intercept, coefficients
        )


def _get_offsets_and_scales(features: Sequence[str], scaling: Scaling) -> np.ndarray:
    return np.array([scaling.get(name, (0.0, 1.0)) for name in features]).T
