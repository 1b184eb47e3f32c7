"""Tests for hyperparameter searches that reuse fits, select encodings and resume after interruption."""

import math
import uuid

import numpy as np
import pandas as pd
import pytest

from riskloom.models import learners
from riskloom.models.encoding_search import EncodingSearch
from riskloom.models.training import MaxIterationsReached
from riskloom.plans.datasets import Loans
from riskloom.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tests import brute_force


def run_and_count_jobs(spark, action) -> tuple:
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, job_group)
    try:
        return action(), len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def encoded_scores(
    train: pd.DataFrame, test: pd.DataFrame, ordinals: pd.DataFrame, trial
) -> np.ndarray:
    features = list(CATEGORICAL_COLUMNS)
    if trial.encoding == "one_hot":
        train, test, features = brute_force.one_hot_encode(
            train, test, CATEGORICAL_COLUMNS
        )
    elif trial.encoding == "ordinal":
        train, test = ordinals.loc[train.index], ordinals.loc[test.index]
    else:
        agg_func, fallback = (
            ("mean", train.label.mean()) if trial.encoding == "target" else ("size", 0)
        )
        mappings = {
            name: train.groupby(name).label.agg(agg_func)
            for name in CATEGORICAL_COLUMNS
        }
        train, test = (
            pdf.assign(
                **{
                    name: pdf[name].map(mappings[name]).fillna(fallback)
                    for name in CATEGORICAL_COLUMNS
                }
            )
            for pdf in (train, test)
        )
    features += NUMERIC_COLUMNS
    return brute_force.Logit(
        train, features, trial.c, trial.default_weight, scaled=features
    ).scores(test)


def test_encoding_search_supports_tree_learners(spark):
    df = spark.range(200).selectExpr(
        "id AS row_id", "chr(97 + id % 4) AS letter", "int(id % 2) AS label"
    )
    ordinals = {"letter": {"a": 0, "b": 1, "c": 2, "d": 3}}
    with EncodingSearch.over(
        df, learners.decision_tree(depth=1), [], ordinals, folds=2
    ) as search:
        results = search.cross_validate(
            [{"encoding": "target"}, {"encoding": "ordinal"}], "accuracy"
        )
    assert [result.score for result in results] == [1, 0.75]


def test_neural_net_warns_when_max_iterations_reached(spark, small_tables):
    with pytest.warns(MaxIterationsReached, match="after 3 iterations"):
        Loans.for_training(spark, small_tables).ordinal().fit(
            learners.neural_net(iterations=3, scaled=NUMERIC_COLUMNS)
        )
