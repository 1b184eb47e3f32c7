"""Jobs that ingest raw files into typed, decoded tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.execution import create_literal_df
from riskloom.functions.sql import literal
from riskloom.operators.reshape import tagged, union_all
from riskloom.schema import ATTRIBUTES, LABEL, RECORD_TYPES, ROW_ID, SOURCE_COLUMNS
from riskloom.sources.batch_tables import BatchLog
from riskloom.sources.deliveries import DeliveryTable
from riskloom.sources.lines import (
    get_accepted_lines,
    number_lines,
    parse_lines,
    read_lines,
)
from riskloom.sources.records import Dialect, read_records
from riskloom.sources.tables import (
    read_code_book,
    read_decoded_applications,
    read_table,
    with_label,
)
from riskloom.sources.workspace import Workspace

log = logging.getLogger(__name__)


def load_application_files(
    spark: SparkSession,
    data_dir: str,
    files: str,
    output_dir: str | None = None,
    separator: str = " ",
    encoding: str = "utf-8",
    line_end: str | None = None,
) -> DataFrame:
    """Load the headerless text files under ``files`` into a decoded ``applications`` table.

    The row ID is the line number across all files. Also writes skipped and rejected lines (with the rejection
    reason) to ``set_aside``, and a ``report`` whose accepted, rejected and skipped counts reconcile with the input.
    """
    parsed_df = number_lines(
        parse_lines(read_lines(spark, files, encoding, line_end), separator)
    )
    decoded_df = read_code_book(spark, data_dir).transform(
        with_label(get_accepted_lines(parsed_df))
    )
    workspace = Workspace.for_job(spark, "load_application_files", output_dir)
    output_tables = workspace.write_all(
        applications=decoded_df.select(ROW_ID, *ATTRIBUTES, LABEL),
        set_aside=parsed_df.filter("status != 'accepted'").drop(*SOURCE_COLUMNS),
    )

    applications = output_tables["applications"]
    status_counts = dict(output_tables["set_aside"].groupBy("status").count().collect())
    report = (
        applications.count(),
        len(applications.columns),
        status_counts.get("rejected", 0),
        status_counts.get("skipped", 0),
    )
    log.info("Loaded %d rows and %d columns; rejected %d lines and skipped %d", *report)
    workspace.write(
        "report",
        create_literal_df(
            spark, [report], "rows bigint, columns int, rejected bigint, skipped bigint"
        ),
    )
    return applications


def load_quoted_files(
    spark: SparkSession,
    files: str,
    output_dir: str | None = None,
    separator: str = " ",
    encoding: str = "utf-8",
    line_end: str = "\n",
    senders: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Load a directory of delimited files with record IDs and optionally quoted fields into ``applications``.

    If formats differ by sender, ``senders`` maps each subdirectory to read to its separator, encoding or line ending
    overrides. Also writes invalid records and their rejection reasons to ``quarantine``, and the counts to ``report``.
    """
    default_dialect = Dialect(separator, encoding, line_end)
    dialects = {
        f"{files}/{name}": replace(default_dialect, **overrides)
        for name, overrides in (senders or {}).items()
    } or {files: default_dialect}
    records = union_all(
        tagged(
            read_records(spark, str(path), RECORD_TYPES, dialect),
            encoding=dialect.encoding,
        )
        for path, dialect in dialects.items()
    )
    workspace = Workspace.for_job(spark, "load_quoted_files", output_dir)
    output_tables = workspace.write_all(
        applications=records.filter("reason IS NULL").select(
            ROW_ID, "encoding", *SOURCE_COLUMNS
        ),
        quarantine=records.filter("reason IS NOT NULL").drop(*SOURCE_COLUMNS),
    )

    applications = output_tables["applications"]
    report = (
        applications.count(),
        len(applications.columns),
        output_tables["quarantine"].count(),
    )
    log.info("Loaded %d rows and %d columns; rejected %d records", *report)
    workspace.write(
        "report",
        create_literal_df(spark, [report], "rows bigint, columns int, rejected bigint"),
    )
    return applications


def merge_resent_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge deliveries in chronological batches, keeping only the latest delivery of each file.

    The load is incremental: a rerun with the same ``output_dir`` loads only deliveries not yet in the table.
    """
    lines = read_table(spark, data_dir, "application_lines")
    table = DeliveryTable(
        BatchLog(Workspace.for_job(spark, "merge_resent_files", output_dir))
    )
    min_ts, max_ts = lines.selectExpr("min(delivered_at)", "max(delivered_at)").first()
    if min_ts is not None:
        batch_starts = [
            literal(str(min_ts + (max_ts - min_ts) * index / batches))
            for index in range(batches)
        ]
        for start, end in zip(batch_starts, [*batch_starts[1:], None]):
            batch_df = lines.filter(f"delivered_at >= {start}")
            table.merge(batch_df.filter(f"delivered_at < {end}") if end else batch_df)
    return table.read().select("file_id", "line_no", *SOURCE_COLUMNS)


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booked loans with category codes decoded and the target converted to a 0/1 label."""
    return read_decoded_applications(spark, data_dir).select(ROW_ID, *ATTRIBUTES, LABEL)
