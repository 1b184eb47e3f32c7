"""Compare encodings, models, feature selections and sampling methods on the same test set.

Each comparison returns the scored rows of all its variants in one DataFrame, tagged by variant. Write
that DataFrame once, then evaluate all variants together with ``holdout_metrics`` or ``operators.metrics``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame

from riskloom.execution import truncate_lineage, map_concurrently
from riskloom.functions.sql import named, over, quote_all, with_columns
from riskloom.models.classifiers import Classifier
from riskloom.models.learners import Learner
from riskloom.models.scoring import Metric
from riskloom.models.training import FOLD, TrainingSet, Trial
from riskloom.models.tuning import Search, grid_search
from riskloom.operators.metrics import CONFUSION_COUNTS, METRICS, binary_metrics
from riskloom.operators.reshape import stack_tables, tagged, union_all
from riskloom.operators.splitting import DEFAULT_FOLDS
from riskloom.schema import LABEL, ROW_ID


@dataclass(frozen=True)
class Dataset:
    """Train and test splits, their feature names, and the fitted preprocessing ``stages`` applied to both."""

    train: DataFrame
    test: DataFrame | None = None
    features: Sequence[str] = ()
    stages: tuple[Transformer, ...] = ()

    def then(self, *steps: Estimator | Transformer) -> Dataset:
        """Apply additional steps to both splits, fitting estimators on the training split only."""
        dataset = self
        for step in steps:
            stage = step.fit(dataset.train) if isinstance(step, Estimator) else step
            test_df = None if dataset.test is None else stage.transform(dataset.test)
            dataset = Dataset(
                stage.transform(dataset.train),
                test_df,
                dataset.features,
                (*dataset.stages, stage),
            )
        return dataset

    def using(self, features: Sequence[str]) -> Dataset:
        return replace(self, features=tuple(features))

    def training_set(
        self, folds: int | None = None, shuffle: bool = False
    ) -> TrainingSet:
        """Prepare the training split for fitting, optionally divided into stratified ``folds``."""
        return TrainingSet(self.train, self.features, folds, shuffle)

    def fit(self, learner: Learner) -> Classifier:
        """Fit a single model on the training split."""
        with self.training_set() as training_set:
            return training_set.fit(learner)


def score_rows(model: Transformer, df: DataFrame) -> DataFrame:
    return model.transform(df).select(ROW_ID, LABEL, "score", "prediction")


def score_train_and_test(model: Transformer, dataset: Dataset) -> DataFrame:
    """Score both splits, tagged by a ``dataset`` column. Much better ``'train'`` results indicate overfitting."""
    return stack_tables(
        {
            "train": score_rows(model, dataset.train),
            "test": score_rows(model, dataset.test),
        }
    )


def holdout_metrics(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute row counts, confusion counts and the five main metrics from each variant's test scores."""
    return binary_metrics(scores_df, group_cols).withColumnsRenamed(
        {"n": "test_rows", "defaults": "test_defaults"}
    )


def with_rank(
    leaderboard_df: DataFrame, name_col: str, metric: str = "auc"
) -> DataFrame:
    """Rank a table with one row per model by descending metric, breaking ties by name."""
    return with_columns(
        leaderboard_df,
        place=f"row_number() {over([], f'{metric} DESC NULLS LAST, {name_col}')}",
    )


def compare_models(dataset: Dataset, learners: Mapping[str, Learner]) -> DataFrame:
    """Fit each learner and return its test scores, tagged by ``model``."""
    with dataset.training_set() as training_set:
        results = training_set.run(
            [Trial(learner, dataset.features) for learner in learners.values()]
        )
    scores = {
        name: score_rows(result.model, dataset.test)
        for name, result in zip(learners, results)
    }
    return stack_tables(scores, "model")


def compare_datasets(
    datasets: Mapping[str, Dataset], learners: Mapping[str, Learner], tag_col: str
) -> DataFrame:
    """Return test scores for every learner on every dataset variant, tagged by ``tag_col`` and ``model``."""
    spark = next(iter(datasets.values())).train.sparkSession
    scores = map_concurrently(
        spark, lambda dataset: compare_models(dataset, learners), datasets.values()
    )
    return stack_tables(dict(zip(datasets, scores)), tag_col)


def compare_samplers(
    dataset: Dataset,
    samplers: Mapping[str, Callable[[DataFrame], DataFrame]],
    learner: Learner,
) -> DataFrame:
    """Return test scores for each sampling method, resampling only the training split.

    Scores are tagged by ``method`` and by the ``train_rows`` and ``train_defaults`` counts after resampling.
    """
    train_df = truncate_lineage(
        dataset.train.select(ROW_ID, LABEL, *quote_all(dataset.features))
    )

    def resample_and_score(method: str) -> DataFrame:
        with TrainingSet(
            truncate_lineage(samplers[method](train_df)), dataset.features
        ) as resampled:
            scores_df = score_rows(resampled.fit(learner), dataset.test)
        return tagged(
            scores_df,
            method=method,
            train_rows=resampled.row_count,
            train_defaults=resampled.default_count,
        )

    scores_df = union_all(
        map_concurrently(train_df.sparkSession, resample_and_score, samplers)
    )
    return with_columns(
        scores_df,
        train_rows="bigint(train_rows)",
        train_defaults="bigint(train_defaults)",
    )


def compare_selections(
    training_set: TrainingSet,
    test_df: DataFrame,
    selections: Mapping[str, Sequence[str]],
    learner: Learner,
) -> DataFrame:
    """Fit the learner on each non-empty feature selection and return test scores, tagged by ``method``."""
    subsets = {
        method: tuple(name for name in training_set.features if name in selected)
        for method, selected in selections.items()
        if selected
    }
    unique_subsets = list(dict.fromkeys(subsets.values()))
    results = dict(
        zip(
            unique_subsets,
            training_set.run([Trial(learner, features) for features in unique_subsets]),
        )
    )
    scores = {
        method: score_rows(results[features].model, test_df)
        for method, features in subsets.items()
    }
    return stack_tables(scores, "method")


@dataclass(frozen=True)
class TuningCandidate:
    """A learner to tune, with its dataset, hyperparameter grid and target metric."""

    data: Dataset
    learner: Learner
    grid: Mapping[str, Sequence[object]]
    metric: Metric = "f1"

    def tune(
        self, folds: int = DEFAULT_FOLDS, shared_set: TrainingSet | None = None
    ) -> Search:
        """Run a grid search over stratified folds in id order, then refit the best model on all training rows.

        If given, ``shared_set`` must have the same data and folds. It is reused as is and left open.
        """
        with (
            nullcontext(shared_set) if shared_set else self.data.training_set(folds)
        ) as training_set:
            return grid_search(training_set, self.learner, self.grid, self.metric)


def tune_all(
    candidates: Mapping[str, TuningCandidate], folds: int = DEFAULT_FOLDS
) -> dict[str, Search]:
    """Tune candidates concurrently. Candidates with the same ``data`` object share its folds and cached rows."""
    groups = {}
    for name, candidate in candidates.items():
        groups.setdefault(id(candidate.data), []).append(name)
    spark = next(iter(candidates.values())).data.train.sparkSession

    def tune_group(names: Sequence[str]) -> list[tuple[str, Search]]:
        with candidates[names[0]].data.training_set(folds) as training_set:
            return map_concurrently(
                spark,
                lambda name: (name, candidates[name].tune(folds, training_set)),
                names,
            )

    searches = dict(
        pair
        for pairs in map_concurrently(spark, tune_group, groups.values())
        for pair in pairs
    )
    return {name: searches[name] for name in candidates}


def out_of_fold_scores(
    training_set: TrainingSet, learners: Mapping[str, Learner]
) -> DataFrame:
    """Return each learner's out-of-fold score for every row, tagged by ``model`` and ``fold``."""
    trials = {
        (name, fold): Trial(learner, training_set.features, fold)
        for fold in training_set.folds
        for name, learner in learners.items()
    }
    return union_all(
        tagged(
            score_rows(
                result.model, training_set.unordered_rows.filter(f"{FOLD} = {fold}")
            ),
            model=name,
            fold=fold,
        )
        for (name, fold), result in zip(trials, training_set.run(list(trials.values())))
    )


def fold_metrics(scores_df: DataFrame) -> DataFrame:
    """Compute per-fold metrics from ``out_of_fold_scores``, plus a ``'mean'`` fold with their unweighted means."""
    sum_exprs = {name: f"sum({name})" for name in ("n", "defaults", *CONFUSION_COUNTS)}
    mean_exprs = {name: f"avg({name})" for name in METRICS}
    summary_df = (
        binary_metrics(scores_df, ["model", FOLD])
        .rollup("model", FOLD)
        .agg(*named(**sum_exprs, **mean_exprs))
    )
    return with_columns(
        summary_df.filter("model IS NOT NULL"), fold=f"coalesce(string({FOLD}), 'mean')"
    )
