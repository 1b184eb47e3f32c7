"""Streaming jobs that process all available data and then stop.

All jobs are incremental: a rerun with the same ``output_dir`` reads only the files added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.trees import read_saved_trees
from riskloom.operators.outliers import quartile_fences
from riskloom.schema import CONTINUOUS_COLUMNS
from riskloom.sources.tables import read_holdout, read_table, stream_table, with_label
from riskloom.sources.workspace import Workspace
from riskloom.streaming.decisions import build_scoring_job, build_outlier_alert_job
from riskloom.streaming.ingest import build_line_ingest_job
from riskloom.streaming.monitoring import (
    build_daily_metrics_job,
    build_default_rate_job,
)


def stream_load_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and load application lines as they arrive, and return line counts per file."""
    workspace = Workspace.for_job(spark, "stream_load_lines", output_dir)
    return build_line_ingest_job(
        stream_table(spark, data_dir, "application_lines"), workspace
    ).catch_up()


def stream_score_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming applications with the saved model and return the latest decision for each."""
    workspace = Workspace.for_job(spark, "stream_score_applications", output_dir)
    messages = stream_table(spark, data_dir, "incoming_applications")
    return (
        build_scoring_job(messages, read_saved_trees(spark, data_dir), workspace)
        .catch_up()
        .drop("sent_at")
    )


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming duration, amount or age outside the IQR fences of the booked loans.

    The fences are saved on the first run and reused for all alerts in the same ``output_dir``.
    """

    def save_fences(stage: Workspace) -> None:
        stage.save_model(
            "model",
            quartile_fences(
                read_table(spark, data_dir, "applications"), CONTINUOUS_COLUMNS
            ),
        )

    workspace = Workspace.for_job(spark, "stream_outlier_alerts", output_dir)
    (fences,) = workspace.once("fences", save_fences).load_model("model").stages
    alerts = build_outlier_alert_job(
        stream_table(spark, data_dir, "incoming_applications"), fences, workspace
    ).catch_up()
    return alerts.select(
        "message_id", "attribute", "application_id", "observed", "side", "fence"
    )


def stream_default_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running loan count and default rate per broker as loans are booked."""
    workspace = Workspace.for_job(spark, "stream_default_rates", output_dir)
    loans = with_label(stream_table(spark, data_dir, "applications"))
    return build_default_rate_job(loans, "broker_id", workspace).catch_up()


def stream_threshold_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each model's daily confusion counts, precision, recall and F1 as scores are logged."""
    workspace = Workspace.for_job(spark, "stream_threshold_metrics", output_dir)
    score_log = stream_table(spark, data_dir, "model_scores")
    return (
        build_daily_metrics_job(score_log, read_holdout(spark, data_dir), workspace)
        .catch_up()
        .drop("accuracy")
    )
