"""Streaming metrics for the loan portfolio and the models that score it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions.sql import all_not_null, named, quote, with_columns
from riskloom.operators.metrics import (
    CONFUSION_COUNTS,
    Threshold,
    with_classification_metrics,
)
from riskloom.schema import LABEL, ROW_ID
from riskloom.sources.bucketed import read_bucketed, write_bucketed
from riskloom.sources.score_log import filter_successful_calls
from riskloom.sources.tables import labelled
from riskloom.sources.workspace import Workspace
from riskloom.streaming.job import StreamJob, build_aggregate_upsert_job


def build_default_rate_job(
    loans_df: DataFrame, column: str, workspace: Workspace
) -> StreamJob:
    """Build a job that updates the count and default-rate encodings of ``column`` as loans are booked."""
    counts_df = (
        loans_df.filter(all_not_null([column]))
        .groupBy(quote(column))
        .agg(
            *named(
                n="count(1)",
                labelled=f"count({LABEL})",
                defaults=f"count_if({LABEL} = 1)",
            )
        )
    )
    rates_df = with_columns(counts_df, default_rate="try_divide(defaults, labelled)")
    return build_aggregate_upsert_job(rates_df, [column], workspace, "encodings")


def build_daily_metrics_job(
    score_log_df: DataFrame,
    loans_df: DataFrame,
    workspace: Workspace,
    threshold: float = 0.5,
) -> StreamJob:
    """Build a job that maintains daily confusion counts and classification metrics for each model.

    Scores are grouped by event date, so late arrivals count towards the day they were scored. Labels from ``loans_df``
    are snapshotted on the first run into a sorted, bucketed table, so each micro-batch shuffles only its own scores and
    the stream-static join is stateless. Deduplication state holds only the score keys.
    """
    labels_df = labelled(loans_df).select(ROW_ID, LABEL)
    labels_df = read_bucketed(
        workspace.once(
            "labels",
            lambda step_workspace: write_bucketed(labels_df, ROW_ID, step_workspace),
        )
    )

    scores_df = filter_successful_calls(score_log_df).dropDuplicates(
        ["model_name", ROW_ID]
    )
    predictions_df = with_columns(
        Threshold(threshold).transform(scores_df), score_date="date(scored_at)"
    )
    group_keys = ["model_name", "score_date"]
    counts_df = (
        predictions_df.select(*group_keys, ROW_ID, "prediction")
        .join(labels_df, ROW_ID)
        .groupBy(*group_keys)
        .agg(*named(**CONFUSION_COUNTS))
    )
    return build_aggregate_upsert_job(
        with_classification_metrics(counts_df), group_keys, workspace, "daily_metrics"
    )
