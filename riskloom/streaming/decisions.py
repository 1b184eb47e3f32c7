"""Streaming scoring and outlier alerts for incoming loan applications."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from riskloom.operators.outliers import Fences
from riskloom.sources.batch_tables import BatchLog, UpsertTable
from riskloom.sources.workspace import Workspace
from riskloom.streaming.job import StreamJob


def build_scoring_job(
    messages_df: DataFrame, model: Transformer, workspace: Workspace
) -> StreamJob:
    """Build a job that scores messages and upserts the latest decision for each application.

    Ties on ``sent_at`` are broken by the highest ``message_id``. The table resolves the latest
    version, so late and duplicate messages require no streaming state.
    """
    decisions_df = model.transform(messages_df).select(
        "application_id", "message_id", "sent_at", "score", "prediction"
    )
    batch_log = BatchLog(workspace.folder("decisions"))
    table = UpsertTable(
        batch_log,
        decisions_df.schema,
        keys=["application_id"],
        version=["sent_at", "message_id"],
    )
    return StreamJob(
        workspace, decisions_df.writeStream.foreachBatch(table.upsert), table.read
    )


def build_outlier_alert_job(
    messages_df: DataFrame, fences: Fences, workspace: Workspace
) -> StreamJob:
    """Build a job that appends an alert for each message value outside the outlier fences.

    Deduplication runs after the outlier check, so state is kept only for messages that raised an alert.
    """
    alerts_df = fences.breaches(
        messages_df, ["message_id", "application_id"]
    ).dropDuplicates(["message_id", "attribute"])
    path = workspace.path("alerts")
    writer = alerts_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        workspace,
        writer,
        lambda: workspace.spark.read.schema(alerts_df.schema).parquet(path),
    )
