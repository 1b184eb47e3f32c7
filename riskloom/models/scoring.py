"""Scoring metrics used to compare fits during tuning and feature selection; higher is better."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from riskloom.execution import truncate_lineage, map_concurrently
from riskloom.functions.sql import named
from riskloom.operators.metrics import CONFUSION_COUNTS, roc_auc
from riskloom.operators.reshape import stack_tables

# A key of ``METRICS_FROM_TOTALS``, ``"auc"``, or a function of a DataFrame with label, score and prediction.
Metric = str | Callable[[DataFrame], float]

_LOG_LOSS = "-ln(greatest(IF(label = 1, score, 1 - score), 1e-15D))"


class MetricTotals(Protocol):
    """Confusion matrix counts and total log loss, from which most metrics are derived."""

    tp: int
    fp: int
    fn: int
    tn: int
    log_loss: float


def _safe_divide(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0


METRICS_FROM_TOTALS: dict[str, Callable[[MetricTotals], float]] = {
    "accuracy": lambda totals: _safe_divide(
        totals.tp + totals.tn, totals.tp + totals.fp + totals.fn + totals.tn
    ),
    "precision": lambda totals: _safe_divide(totals.tp, totals.tp + totals.fp),
    "recall": lambda totals: _safe_divide(totals.tp, totals.tp + totals.fn),
    "f1": lambda totals: _safe_divide(
        2 * totals.tp, 2 * totals.tp + totals.fp + totals.fn
    ),
    "log_likelihood": lambda totals: -totals.log_loss,
}


def mean_log_loss(totals: MetricTotals) -> float:
    return totals.log_loss / (totals.tp + totals.fp + totals.fn + totals.tn)


def check_metric(metric: Metric) -> None:
    if not (callable(metric) or metric == "auc" or metric in METRICS_FROM_TOTALS):
        raise ValueError(
            f"Unknown metric {metric!r}; use auc, {', '.join(METRICS_FROM_TOTALS)} or a function"
        )


def compute_metric_totals(scored_df: DataFrame) -> MetricTotals:
    return scored_df.agg(
        *named(**CONFUSION_COUNTS, log_loss=f"sum({_LOG_LOSS})")
    ).first()


def compute_aucs(dfs: Sequence[DataFrame]) -> list[float]:
    """Compute the AUC of each scored DataFrame in one grouped job, returning NaN where it is undefined."""
    # Materialise the scores separately; otherwise every task of the union would have to load every model.
    score_dfs = map_concurrently(
        dfs[0].sparkSession,
        lambda df: truncate_lineage(df.select("label", "score")),
        dfs,
    )
    auc_df = roc_auc(
        stack_tables(dict(enumerate(score_dfs)), "frame"), ["frame"]
    ).filter("auc IS NOT NULL")
    auc_by_frame = {row.frame: row.auc for row in auc_df.collect()}
    return [auc_by_frame.get(index, math.nan) for index in range(len(dfs))]


def argmax_score(scores: list[float]) -> int:
    """Return the index of the first maximum score, treating NaN as negative infinity."""
    return max(
        range(len(scores)),
        key=lambda index: -math.inf if math.isnan(scores[index]) else scores[index],
    )
