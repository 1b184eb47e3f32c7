"""Feature selection jobs."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from riskloom.execution import create_literal_df
from riskloom.functions.scalars import finite_or_null
from riskloom.models import selection
from riskloom.models.experiments import Dataset
from riskloom.models.training import NoTrainingRows
from riskloom.operators.scaling import StandardScaler
from riskloom.plans.datasets import ORDERED_ATTRIBUTES, Loans
from riskloom.schema import ATTRIBUTES


def _load_standardised_candidates(spark: SparkSession, data_dir: str) -> Dataset:
    """Load and standardise the candidate features so that coefficients are comparable and penalised equally."""
    return (
        Loans.for_training(spark, data_dir)
        .ordinal(ORDERED_ATTRIBUTES)
        .then(StandardScaler(ORDERED_ATTRIBUTES))
    )


def forward_select_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ordered attributes by forward selection on logistic regression accuracy."""
    with _load_standardised_candidates(spark, data_dir).training_set() as training_set:
        additions = selection.forward_selection(training_set, criterion="accuracy")
    rows = [
        (step, feature, training_set.row_count, score)
        for step, (feature, score) in enumerate(additions, 1)
    ]
    return create_literal_df(
        spark, rows, "step int, feature string, n bigint, accuracy double"
    )


def forward_select_bic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ordered attributes by forward selection on BIC; ``lowest`` marks the best stopping point."""
    with _load_standardised_candidates(spark, data_dir).training_set() as training_set:
        additions = selection.forward_selection(training_set, criterion="bic")
    best_addition = min(additions, key=lambda addition: addition.score)
    rows = [
        (
            step,
            addition.feature,
            training_set.row_count,
            addition.score,
            addition is best_addition,
        )
        for step, addition in enumerate(additions, 1)
    ]
    return create_literal_df(
        spark, rows, "step int, feature string, n bigint, bic double, lowest boolean"
    )


def forward_select_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward selection for logistic regression until the Bayesian information criterion stops decreasing.

    Step 0 is the intercept-only model. The result is empty unless both classes are present.
    """
    dataset = (
        Loans.for_training(spark, data_dir).ordinal().then(StandardScaler(ATTRIBUTES))
    )
    rows = []
    with suppress(NoTrainingRows), dataset.training_set() as training_set:
        if 0 < training_set.default_count < training_set.row_count:
            additions = selection.forward_selection(
                training_set, criterion="bic", stop_early=True
            )
            steps = [(None, selection.intercept_bic(training_set)), *additions]
            rows = [
                (step, feature, training_set.row_count, bic)
                for step, (feature, bic) in enumerate(steps)
            ]
    return create_literal_df(
        spark, rows, "step int, feature string, n bigint, bic double"
    )


def recursive_elimination_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated logistic regression F1 and the next ``feature`` eliminated for each subset size."""
    with _load_standardised_candidates(spark, data_dir).training_set(
        folds=5
    ) as training_set:
        result = selection.recursive_elimination(training_set)
    rows = []
    for size, features in sorted(result.survivors.items()):
        (eliminated,) = set(features) - set(result.survivors.get(size - 1, ()))
        rows.append(
            (
                size,
                training_set.row_count,
                result.scores[size],
                eliminated,
                eliminated in result.selected,
            )
        )
    return create_literal_df(
        spark,
        rows,
        "size int, n bigint, mean_f1 double, feature string, selected boolean",
    )


def select_by_importance(
    spark: SparkSession, data_dir: str, threshold: str | float = "mean"
) -> DataFrame:
    """Select features whose importance in randomised trees is at least ``threshold`` (mean, median or a number)."""
    with Loans.for_training(spark, data_dir).ordinal().training_set() as training_set:
        result = selection.select_important(training_set, threshold=threshold)
    rows = [
        (name, importance, result.threshold, name in result.selected)
        for name, importance in result.importances.items()
    ]
    return create_literal_df(
        spark,
        rows,
        "feature string, importance double, threshold double, selected boolean",
    )


def select_above_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features whose random forest importance exceeds that of a random noise feature."""
    with Loans.for_training(spark, data_dir).ordinal().training_set() as training_set:
        result = selection.select_beating_noise(training_set)
    rows = [
        (name, name == selection.NOISE_FEATURE, importance, name in result.selected)
        for name, importance in result.importances.items()
    ]
    return create_literal_df(
        spark,
        rows,
        "feature string, is_noise boolean, importance double, selected boolean",
    )


def prune_correlated_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop features with low random forest importance, then the less important of each highly correlated pair."""
    loans = Loans.for_training(
        spark, data_dir, condition=f"{finite_or_null('purchase_price')} IS NOT NULL"
    )
    with loans.one_hot(["purchase_price", *ATTRIBUTES]).training_set() as training_set:
        result = selection.prune_correlated(training_set)
    rows = [
        (name, importance, result.status[name], result.max_abs_r[name])
        for name, importance in result.importances.items()
    ]
    return create_literal_df(
        spark,
        rows,
        "feature string, importance double, status string, max_abs_r double",
    )
