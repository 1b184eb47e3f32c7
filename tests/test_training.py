"""Tests for fitting, tuning and saving models."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression

from riskloom.execution import partition_count
from riskloom.models import learners, newton
from riskloom.models.inference import coefficient_table
from riskloom.models.learners import Logit, SparkLearner
from riskloom.models.training import NotConverged, TrainingSet, Trial
from riskloom.schema import NUMERIC_COLUMNS
from riskloom.sources.tables import read_table
from tests import brute_force
from tests.support import assert_rows, read_complete_loans

FEATURES = ["signal", "x.noise"]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(600).selectExpr(
        "id AS row_id",
        "int(id % 3) AS fold",
        "id AS signal",
        "pmod(hash(id), 100) / 100 AS `x.noise`",
        "int(pmod(hash(id, 1), 700) < id) AS label",
    )


@pytest.fixture(scope="module")
def training_set(rows):
    with TrainingSet(rows, FEATURES) as dataset:
        yield dataset


def test_logit_matches_spark_ml(training_set):
    params = {"regParam": 1 / (0.5 * 600), "standardization": False, "tol": 1e-12}
    expected = training_set.fit(
        SparkLearner(LogisticRegression, params, scaled=FEATURES)
    ).importances()
    assert training_set.fit(
        Logit(c=0.5, scaled=FEATURES)
    ).importances() == pytest.approx(expected, abs=1e-5)


def test_partial_sums_over_collect_limit_are_aggregated_in_spark(
    rows, training_set, monkeypatch
):
    monkeypatch.setattr(newton, "MAX_FETCHED_SUMS", 1)
    model = training_set.fit(Logit())
    expected = brute_force.Logit(rows.toPandas(), FEATURES).coefficients
    np.testing.assert_allclose(
        [model.intercept, *model.coefficients], expected, rtol=1e-6
    )


def test_logit_reaches_the_optimum_despite_extreme_values(spark, hostile_tables):
    loans = read_complete_loans(hostile_tables)[["row_id", "label", *NUMERIC_COLUMNS]]
    with TrainingSet(spark.createDataFrame(loans), NUMERIC_COLUMNS) as dataset:
        model = dataset.fit(Logit(scaled=NUMERIC_COLUMNS))
    expected = brute_force.Logit(
        loans, NUMERIC_COLUMNS, scaled=NUMERIC_COLUMNS
    ).coefficients
    np.testing.assert_allclose(
        [model.intercept, *model.coefficients], expected, atol=1e-6
    )


@pytest.mark.parametrize(
    "flaw", ["1", "2 * signal", "label", "int(label = 1 AND row_id > 500)"]
)
def test_coefficient_statistics_are_null_without_a_unique_finite_mle(rows, flaw):
    coefficients_df = coefficient_table(
        rows.selectExpr("*", f"{flaw} AS flawed"), ["signal", "flawed"]
    )
    assert_rows(
        coefficients_df,
        [(term, *[None] * 6) for term in ("intercept", "signal", "flawed")],
    )


def test_single_extreme_outlier_does_not_prevent_inference(rows):
    outlier_df = rows.selectExpr(
        "row_id", "label", "IF(row_id = 0, -1e13, signal) AS signal"
    )
    reference = brute_force.Logit(
        rows.where("row_id > 0").toPandas(), ["signal"], c=math.inf
    )
    z = (
        coefficient_table(outlier_df, ["signal"], scaled=["signal"])
        .where("term = 'signal'")
        .first()
        .z
    )
    assert z == pytest.approx(
        reference.coefficients[1] / math.sqrt(reference.covariance[1, 1])
    )


def test_scaling_is_fitted_per_fold(training_set):
    trials = [
        Trial(Logit(scaled=["signal"]), FEATURES, validation_fold)
        for validation_fold in (0, 2)
    ]
    assert [model.scaling for model, *_ in training_set.run(trials)] == [
        {"signal": (1, 598)},
        {"signal": (0, 598)},
    ]


def test_learners_support_builtin_and_custom_metrics(rows, training_set):
    trials = [
        Trial(Logit(), FEATURES, 1),
        Trial(learners.decision_tree(2), FEATURES, 1),
    ]
    reference_fns = {
        "auc": brute_force.auc,
        "f1": brute_force.f1,
        lambda df: df.count(): lambda labels, _: len(labels),
    }
    for metric, reference_fn in reference_fns.items():
        for model, score, _ in training_set.run(trials, metric):
            validation_pdf = model.transform(rows.where("fold = 1")).toPandas()
            assert score == pytest.approx(
                reference_fn(validation_pdf.label, validation_pdf.score)
            )
    with pytest.raises(ValueError, match="Unknown metric"):
        training_set.run(trials, "luck")


def test_variance_trees_split_like_gini_trees(rows, training_set):
    gini = training_set.fit(SparkLearner(DecisionTreeClassifier, {"maxDepth": 1}))
    assert_rows(
        training_set.fit(learners.decision_tree(depth=1)).transform(rows),
        gini.transform(rows).collect(),
    )


def test_random_forest_is_independent_of_row_order_and_partitioning(rows, training_set):
    forest = learners.random_forest(trees=5, depth=3)
    with TrainingSet(rows.orderBy("`x.noise`").repartition(5), FEATURES) as reordered:
        assert (
            reordered.fit(forest).importances()
            == training_set.fit(forest).importances()
        )


def test_cleared_caches_are_rebuilt_without_changing_the_models(spark, rows):
    trials = [
        Trial(learners.random_forest(trees=5, depth=3), FEATURES),
        Trial(Logit(), FEATURES),
    ]
    with TrainingSet(rows, FEATURES) as dataset:
        before = dataset.run(trials)
        spark.catalog.clearCache()
        after = dataset.run(trials)
    for expected, actual in zip(before, after):
        assert actual.model.importances() == pytest.approx(
            expected.model.importances(), rel=1e-9
        )


def test_partition_count_scales_with_row_count(rows, monkeypatch):
    monkeypatch.setattr("riskloom.models.training.ROWS_PER_TASK", 25)
    with TrainingSet(rows, FEATURES) as dataset, dataset.extended(
        double="2 * signal"
    ) as extended_dataset:
        assert (
            partition_count(dataset.rows)
            == partition_count(extended_dataset.rows)
            == 24
        )
        assert (
            "Exchange"
            not in extended_dataset.rows._jdf.queryExecution().executedPlan().toString()
        )


def test_logit_raises_when_not_converged(training_set, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 2)
    with pytest.raises(NotConverged, match="after 2 passes"):
        training_set.fit(Logit())


def test_svm_minimises_weighted_objective(rows, training_set):
    model = training_set.fit(
        learners.linear_svm(FEATURES).with_settings(c=0.1, default_weight=2)
    ).model
    pdf = rows.toPandas()
    x = (pdf[FEATURES] / pdf[FEATURES].max()).to_numpy()
    signed_labels = 2 * pdf.label - 1

    def objective(weights: np.ndarray) -> float:
        hinge_losses = np.maximum(1 - signed_labels * (weights[0] + x @ weights[1:]), 0)
        return 0.1 * (1 + pdf.label) @ hinge_losses + weights[1:] @ weights[1:] / 2

    fitted_weights = np.array([model.intercept, *model.coefficients])
    perturbed_weights = fitted_weights + np.random.default_rng(0).normal(
        0, 0.1, (300, 3)
    )
    assert objective(fitted_weights) <= 1.001 * min(map(objective, perturbed_weights))


def test_models_without_probabilities_or_importances(rows, training_set):
    predictions = (
        training_set.fit(learners.linear_svm(FEATURES).with_settings(maxIter=10))
        .transform(rows)
        .toPandas()
    )
    assert (
        predictions.score.isna().all()
        and (predictions.prediction == predictions.label).mean() > 0.65
    )
    with pytest.raises(TypeError, match="neither feature importances nor coefficients"):
        training_set.fit(learners.neural_net(iterations=2)).importances()


def test_null_features_and_empty_input(rows, training_set):
    null_feature_df = rows.selectExpr(
        "row_id", "label", "nullif(signal, 7) AS signal", "`x.noise`"
    )
    with pytest.raises(ValueError, match="check signal"):
        TrainingSet(null_feature_df, FEATURES)
    with pytest.raises(ValueError, match="no rows"):
        TrainingSet(rows.limit(0), FEATURES)
    for learner in (Logit(), learners.decision_tree(2)):
        unscored_df = (
            training_set.fit(learner)
            .transform(null_feature_df)
            .where("score IS NULL AND prediction IS NULL")
        )
        assert_rows(unscored_df.select("row_id"), [(7,)])
