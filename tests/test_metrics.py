"""Tests for classifier metric behaviour not covered by the corresponding SQL statements."""

import numpy as np
import pandas as pd
import pytest

from riskloom.execution import create_literal_df
from riskloom.operators import metrics
from riskloom.plans.evaluation import approx_auc_and_threshold
from tests import brute_force
from tests.support import assert_rows, read_pandas_loans


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(0, score) for score in (0.1, 0.1, 0.2, 0.2, 0.3, 0.4, 0.5, 0.6)] + [
        (1, s) for s in (0.4, 0.5, 0.7, 0.9)
    ]
    return create_literal_df(spark, rows, "label int, score double")


def test_score_at_threshold_predicts_default(scored):
    metrics_df = metrics.binary_metrics(metrics.Threshold(0.5).transform(scored))
    assert_rows(metrics_df, [(12, 4, 3, 2, 1, 6, 0.75, 0.6, 0.75, 2 / 3, 0.875)])


def test_auc_is_null_for_predictions_without_scores(scored):
    predictions_df = scored.selectExpr(
        "label", "double(NULL) AS score", "0 AS prediction"
    )
    assert_rows(
        metrics.binary_metrics(predictions_df),
        [(12, 4, 0, 0, 4, 8, 2 / 3, 0.0, 0.0, 0.0, None)],
    )


def test_youden_threshold(scored):
    assert_rows(metrics.youden_thresholds(scored), [(0.4, 1.0, 0.375, 0.625, 0.875)])
    assert metrics.fit_threshold(scored).threshold == 0.4
    assert metrics.youden_thresholds(scored.where("label = 1")).isEmpty()


def test_roc_corners_are_found_across_blocks(scored, monkeypatch):
    monkeypatch.setattr(metrics, "_CURVE_BLOCK_POINTS", 2)
    tp_fp_counts = [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, 2),
        (4, 3),
        (4, 4),
        (4, 6),
        (4, 8),
    ]
    expected = [
        (point, *counts, point not in (4, 7))
        for point, counts in enumerate(tp_fp_counts)
    ]
    assert_rows(
        metrics.roc_points(scored).select("point", "tp", "fp", "corner"), expected
    )


def check_approximation(summary, labels: np.ndarray, scores: np.ndarray) -> None:
    thresholds = np.append(scores, summary.threshold)
    scores_by_class = [np.sort(scores[labels == label]) for label in (0, 1)]
    tnr, fnr = (
        np.searchsorted(class_scores, thresholds) / len(class_scores)
        for class_scores in scores_by_class
    )
    assert (summary.n, summary.defaults) == (len(labels), labels.sum())
    assert summary.auc == pytest.approx(brute_force.auc(labels, scores), abs=0.002)
    assert (tnr - fnr)[-1] >= (tnr - fnr).max() - 0.003


def test_approximate_auc_on_score_log(spark, medium_tables):
    score_log = (
        pd.read_parquet(f"{medium_tables}/model_scores.parquet")
        .drop_duplicates()
        .query("0 <= score <= 1")
    )
    loans = read_pandas_loans(medium_tables, "holdout_applications").dropna(
        subset=["label"]
    )
    summaries = {
        row.model_name: row
        for row in approx_auc_and_threshold(spark, medium_tables).collect()
    }
    assert summaries.keys() == set(score_log.model_name)
    for name, scored_pdf in score_log.merge(loans, on="row_id").groupby("model_name"):
        check_approximation(
            summaries[name], scored_pdf.label.to_numpy(), scored_pdf.score.to_numpy()
        )


def test_approximate_auc_handles_tied_and_concentrated_scores(spark):
    rng = np.random.default_rng(3)
    labels = (rng.random(12_000) < 0.1).astype(int)
    risk = rng.normal(labels)
    model_scores = {
        "smooth": risk,
        "narrow": 0.5 + risk * 1e-9,
        "tied": np.sign(risk),
        "constant": 0 * risk,
        "wrong": -risk,
    }
    pdf = pd.concat(
        pd.DataFrame({"model": name, "label": labels, "score": score})
        for name, score in model_scores.items()
    )

    summaries = metrics.approximate_roc_summary(
        spark.createDataFrame(pdf), ["model"]
    ).collect()

    assert len(summaries) == len(model_scores)
    for row in summaries:
        check_approximation(row, labels, model_scores[row.model])
