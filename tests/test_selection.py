"""Tests for feature selection against brute-force searches and synthetic data with known signals."""

import math

import numpy as np
import pytest

from riskloom.models import selection
from riskloom.models.learners import random_forest
from riskloom.models.training import TrainingSet
from riskloom.plans import selection as jobs
from riskloom.plans.datasets import ORDERED_ATTRIBUTES
from riskloom.schema import ATTRIBUTES, CATEGORICAL_COLUMNS, MEASURE_COLUMNS
from tests import brute_force
from tests.support import assert_rows, read_complete_loans

SMALL_FOREST = random_forest(trees=20, depth=4)


@pytest.fixture(scope="module")
def standardised(small_tables):
    loans = read_complete_loans(small_tables, meaning="ordinal")
    features_pdf = loans[list(ORDERED_ATTRIBUTES)]
    return ((features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)).assign(
        label=loans.label
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Yield a training set where ``signal`` predicts the label, ``echo`` is a noisy copy and the rest are uninformative."""
    df = spark.range(1500).selectExpr(
        "id AS row_id",
        "int(id % 2) AS fold",
        "pmod(hash(id), 2) AS coin",
        "id + pmod(hash(id, 2), 700) AS echo",
        "id AS signal",
        "0 AS flat",
        "int(pmod(hash(id, 1), 300) + 600 < id) AS label",
    )
    with TrainingSet(df, ["coin", "echo", "signal", "flat"]) as training:
        yield training


def greedy_order(pdf, loss_fn) -> list[tuple[str, float]]:
    steps = []
    while remaining := [name for name in ORDERED_ATTRIBUTES if name not in dict(steps)]:
        losses = {
            name: loss_fn(brute_force.Logit(pdf, [*dict(steps), name]))
            for name in remaining
        }
        steps.append(min(losses.items(), key=lambda item: item[1]))
    return steps


def test_forward_selection_by_accuracy(spark, small_tables, standardised):
    steps = greedy_order(
        standardised,
        lambda model: -(
            (model.scores(standardised) > 0.5) == standardised.label
        ).mean(),
    )
    expected = [
        (step, name, len(standardised), -loss)
        for step, (name, loss) in enumerate(steps, 1)
    ]
    assert_rows(jobs.forward_select_accuracy(spark, small_tables), expected)


def test_forward_selection_by_bic(spark, small_tables, standardised):
    def compute_bic(model) -> float:
        likelihoods = np.abs(1 - standardised.label - model.scores(standardised))
        return (
            len(model.features) * math.log(len(standardised))
            - 2 * np.log(likelihoods).sum()
        )

    steps = greedy_order(standardised, compute_bic)
    min_bic = min(dict(steps).values())
    expected = [
        (step, name, len(standardised), bic, bic == min_bic)
        for step, (name, bic) in enumerate(steps, 1)
    ]
    assert_rows(jobs.forward_select_bic(spark, small_tables), expected)


def test_forward_selection_stops_when_no_feature_lowers_bic(spark, small_tables):
    loans = read_complete_loans(small_tables, meaning="ordinal")
    features_pdf = loans[list(ATTRIBUTES)]
    pdf = ((features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)).assign(
        label=loans.label
    )

    def compute_bic(features: list[str]) -> float:
        scores = (
            brute_force.Logit(pdf, features).scores(pdf)
            if features
            else pdf.label.mean()
        )
        return (
            len(features) * math.log(len(pdf))
            - 2 * np.log(np.abs(1 - pdf.label - scores)).sum()
        )

    selected = []
    while remaining := [name for name in ATTRIBUTES if name not in selected]:
        best = min(remaining, key=lambda name: compute_bic([*selected, name]))
        if compute_bic([*selected, best]) >= compute_bic(selected):
            break
        selected.append(best)
    expected = [
        (step, name, len(pdf), compute_bic(selected[:step]))
        for step, name in enumerate([None, *selected])
    ]
    assert_rows(jobs.forward_select_early_stop(spark, small_tables), expected)


def test_recursive_elimination(spark, small_tables, standardised):
    def eliminate_features(pdf):
        features = list(ORDERED_ATTRIBUTES)
        while features:
            model = brute_force.Logit(pdf, features)
            yield model, features.pop(np.abs(model.coefficients[1:]).argmin())

    folds = brute_force.assign_stratified_folds(standardised.label)
    splits = [
        (standardised[folds != fold], standardised[folds == fold]) for fold in range(5)
    ]
    scores = [
        [
            brute_force.f1(test.label, model.scores(test))
            for model, _ in eliminate_features(train)
        ]
        for train, test in splits
    ]
    f1_by_size = np.mean(scores, axis=0)[::-1]
    ranking = [name for _, name in eliminate_features(standardised)][::-1]
    expected = [
        (i + 1, len(standardised), f1_by_size[i], ranking[i], i <= f1_by_size.argmax())
        for i in range(10)
    ]
    assert_rows(jobs.recursive_elimination_cv(spark, small_tables), expected)


def test_forward_selection_can_stop_early(planted):
    steps = selection.forward_selection(planted, criterion="bic", stop_early=True)
    assert [step.feature for step in steps] == ["signal"]
    with TrainingSet(planted.rows, ["coin", "flat"]) as uninformative:
        assert (
            selection.forward_selection(uninformative, criterion="bic", stop_early=True)
            == []
        )


def test_recursive_elimination_with_forest_and_larger_step(planted):
    result = selection.recursive_elimination(planted, SMALL_FOREST, step=2)
    assert sorted(result.scores) == [1, 2, 4]
    assert result.survivors[2] == ["echo", "signal"] and "signal" in result.selected


@pytest.mark.parametrize(
    ("threshold", "kept"), [("median", ["echo", "signal"]), (0.5, ["signal"])]
)
def test_importance_thresholds(planted, threshold, kept):
    assert selection.select_important(planted, SMALL_FOREST, threshold).selected == kept


def test_noise_and_correlation_pruning_keep_informative_features(planted):
    assert selection.select_beating_noise(planted, SMALL_FOREST).selected == [
        "echo",
        "signal",
    ]
    pruned = selection.prune_correlated(planted, SMALL_FOREST)
    assert pruned.status == {
        "coin": "weak",
        "echo": "correlated",
        "signal": "kept",
        "flat": "weak",
    }
    assert pruned.max_abs_r["flat"] is None


def test_forest_selectors_on_loan_data(spark, small_tables):
    by_mean = (
        jobs.select_by_importance(spark, small_tables).toPandas().set_index("feature")
    )
    by_noise = (
        jobs.select_above_noise(spark, small_tables).toPandas().set_index("feature")
    )
    assert (by_mean.selected == (by_mean.importance >= 0.05)).all()
    assert (
        by_noise.selected == (by_noise.importance > by_noise.importance["noise"])
    ).all()
    for result in (by_mean, by_noise):
        assert result.importance.sum() == pytest.approx(1)
        assert (
            result.selected["checking_status"] and not result.selected["foreign_worker"]
        )


def test_correlation_pruning_on_loan_data(spark, small_tables):
    loans = read_complete_loans(small_tables).dropna(subset=["purchase_price"])
    loans, _, indicators = brute_force.one_hot_encode(loans, loans, CATEGORICAL_COLUMNS)
    abs_corr = loans[[*MEASURE_COLUMNS, *indicators]].corr().abs()
    result = (
        jobs.prune_correlated_by_importance(spark, small_tables)
        .toPandas()
        .set_index("feature")
    )
    assert result.max_abs_r.to_dict() == pytest.approx(
        (abs_corr - np.eye(len(abs_corr))).max().to_dict()
    )
    assert ((result.status == "weak") == (result.importance <= 0.01)).all()
    assert sorted(result.status[["purchase_price", "credit_amount"]]) == [
        "correlated",
        "kept",
    ]
