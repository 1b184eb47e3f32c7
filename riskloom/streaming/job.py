"""Streaming jobs that run continuously or on demand to process the available data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.functions.sql import with_columns
from riskloom.sources.batch_tables import BatchLog, UpsertTable
from riskloom.sources.workspace import Workspace


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its sink. ``result`` reads the output written so far.

    Progress is checkpointed in the workspace and every sink is idempotent, so a job rebuilt on the
    same workspace resumes without losing or duplicating rows.
    """

    workspace: Workspace
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the stream with a Spark trigger, such as ``processingTime="1 minute"``."""
        writer = self.writer.option(
            "checkpointLocation", self.workspace.path("progress")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


def build_aggregate_upsert_job(
    aggregate_df: DataFrame, keys: Sequence[str], workspace: Workspace, table_name: str
) -> StreamJob:
    """Build a job that upserts the aggregate rows updated in each micro-batch into ``table_name``."""
    table = UpsertTable(
        BatchLog(workspace.folder(table_name)),
        _with_batch_number(aggregate_df, 0).schema,
        keys,
        ["batch_number"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(_with_batch_number(batch_df, batch_id), batch_id):
            drain_batch(batch_df)

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(workspace, writer, lambda: table.read().drop("batch_number"))


def _with_batch_number(df: DataFrame, batch_id: int) -> DataFrame:
    return with_columns(df, batch_number=f"{batch_id}L")


def drain_batch(batch_df: DataFrame) -> None:
    """Send an already written micro-batch to the noop sink; Spark commits a batch's state only if it is executed."""
    batch_df.write.format("noop").mode("append").save()
