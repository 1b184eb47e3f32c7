"""Streaming ingestion of application file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.execution import cached
from riskloom.functions.sql import named
from riskloom.sources.batch_tables import BatchLog
from riskloom.sources.lines import get_accepted_lines, parse_lines, get_rejected_lines
from riskloom.sources.workspace import Workspace
from riskloom.streaming.job import StreamJob, drain_batch

_INGEST_AGGREGATES = {
    "skipped": "count_if(status = 'skipped')",
    "rejected": "count_if(status = 'rejected')",
    "accepted": "count_if(status = 'accepted')",
    "defaults": "count_if(status = 'accepted' AND target = 2)",
}


def _summarise_deliveries(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.groupBy("file_id", "delivered_at").agg(
        *named(**_INGEST_AGGREGATES)
    )


def build_line_ingest_job(
    lines_df: DataFrame, workspace: Workspace, separator: str = " "
) -> StreamJob:
    """Build a job that appends valid lines to a typed table, quarantines invalid ones and reports counts per file.

    Retransmitted lines are deduplicated however late they arrive. Each micro-batch writes its own
    counts, so the summary never has to scan the ingested rows.
    """
    batch_log = BatchLog(workspace.folder("loaded"))
    parsed_df = parse_lines(
        lines_df.dropDuplicates(["file_id", "delivered_at", "line_no"]), separator
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_batch(batch_workspace: Workspace) -> None:
            with cached(batch_df):
                batch_workspace.write("tally", _summarise_deliveries(batch_df))
                batch_workspace.write_all(
                    rows=get_accepted_lines(batch_df),
                    quarantine=get_rejected_lines(batch_df),
                )

        if not batch_log.commit(batch_id, write_batch):
            drain_batch(batch_df)

    def read_counts_per_file() -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in _INGEST_AGGREGATES}
        counts_df = batch_log.read("tally", _summarise_deliveries(parsed_df).schema)
        return counts_df.groupBy("file_id").agg(
            *named(deliveries="count(DISTINCT delivered_at)", **sum_exprs)
        )

    return StreamJob(
        workspace,
        parsed_df.writeStream.foreachBatch(process_batch),
        read_counts_per_file,
    )
