"""Tests that the metrics reported by experiment jobs match metrics recomputed from model scores."""

import math

import numpy as np
import pandas as pd
import pytest
from riskloom.models.trees import read_saved_trees
from riskloom.plans.evaluation import evaluate_saved_model
from riskloom.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from riskloom.sources.tables import labelled, read_train_and_test
from tests import brute_force
from tests.support import read_complete_loans


@pytest.fixture(scope="module")
def ordinals(small_tables):
    return [
        read_complete_loans(small_tables, name, "ordinal")
        for name in ("applications", "holdout_applications")
    ]


@pytest.fixture(scope="module")
def one_hot(small_tables):
    tables = [
        read_complete_loans(small_tables, name)
        for name in ("applications", "holdout_applications")
    ]
    train, test, indicator_columns = brute_force.one_hot_encode(
        *tables, CATEGORICAL_COLUMNS
    )
    return train, test, [*NUMERIC_COLUMNS, *indicator_columns]


def check_metrics(row, labels, scores) -> None:
    tp, fp, fn, tn = brute_force.confusion_counts(labels, scores)
    assert (row.tp, row.fp, row.fn, row.tn) == (tp, fp, fn, tn)
    expected = (
        (tp + tn) / len(labels),
        tp / max(tp + fp, 1),
        tp / (tp + fn),
        brute_force.f1(labels, scores),
    )
    assert (row.accuracy, row.precision, row.recall, row.f1) == pytest.approx(expected)
    assert row.auc == pytest.approx(brute_force.auc(labels, scores))


def check_against_scores(
    results: pd.DataFrame, scores: pd.DataFrame, min_auc: float
) -> None:
    variants = scores.groupby(results.index.names)
    assert len(variants) == len(results) and results.auc.min() > min_auc
    for key, group in variants:
        check_metrics(results.loc[key], group.label, group.score)


def test_evaluate_saved_model(spark, hostile_tables):
    results = (
        evaluate_saved_model(spark, hostile_tables).toPandas().set_index("dataset")
    )
    model = read_saved_trees(spark, hostile_tables)
    for dataset, loans_df in read_train_and_test(spark, hostile_tables).items():
        scored = model.transform(labelled(loans_df)).select("label", "score").toPandas()
        check_metrics(results.loc[dataset], scored.label, scored.score)
