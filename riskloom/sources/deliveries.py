"""Incremental loading of application files, where a newer delivery of a file supersedes earlier ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.execution import cached, truncate_lineage
from riskloom.functions.sql import named
from riskloom.operators.lookup import join_lookup
from riskloom.schema import SOURCE_TYPES
from riskloom.sources.batch_tables import BatchLog
from riskloom.sources.lines import get_accepted_lines, parse_lines, get_rejected_lines
from riskloom.sources.workspace import Workspace

_DELIVERY_SCHEMA = "file_id bigint, delivered_at timestamp_ntz"
LOADED_LINE_SCHEMA = f"{_DELIVERY_SCHEMA}, line_no bigint, " + ", ".join(
    f"{name} {data_type}" for name, data_type in SOURCE_TYPES.items()
)


def get_latest_deliveries(lines_df: DataFrame) -> DataFrame:
    """Return the latest delivery timestamp for each file."""
    return lines_df.groupBy("file_id").agg(*named(delivered_at="max(delivered_at)"))


def filter_by_deliveries(lines_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Return the lines matching ``deliveries_df``, which must be materialised and have at most one row per file."""
    lookup_df = deliveries_df.select("file_id", *named(_wanted="delivered_at"))
    return (
        join_lookup(lines_df, lookup_df, ["file_id"])
        .filter("delivered_at <=> _wanted")
        .drop("_wanted")
    )


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Drop duplicate lines caused by retransmission."""
    return lines_df.select("file_id", "delivered_at", "line_no", "raw_line").distinct()


def get_latest_lines(lines_df: DataFrame) -> DataFrame:
    """Return the deduplicated lines of each file's latest delivery."""
    return deduplicate_lines(
        filter_by_deliveries(
            lines_df, truncate_lineage(get_latest_deliveries(lines_df))
        )
    )


@dataclass(frozen=True)
class DeliveryTable:
    """Table of the accepted lines from the latest delivery of each file.

    A merge writes only the deliveries that are newer than the stored ones, along with a manifest
    listing them; no other file is read or rewritten. Deliveries can therefore arrive out of order,
    and merges are idempotent, so they are safe to retry after an interruption.
    """

    log: BatchLog

    def merge(self, lines_df: DataFrame) -> None:
        """Merge a batch of complete deliveries (``file_id``, ``delivered_at``, ``line_no``, ``raw_line``)."""
        existing_df = self.deliveries().select(
            "file_id", *named(stored_at="delivered_at")
        )
        incoming_df = get_latest_deliveries(lines_df).join(
            existing_df, "file_id", "left"
        )
        new_deliveries_df = incoming_df.filter(
            "stored_at IS NULL OR delivered_at > stored_at"
        ).drop("stored_at")

        def write_batch(batch_workspace: Workspace) -> None:
            new_lines_df = filter_by_deliveries(
                lines_df, batch_workspace.write("deliveries", new_deliveries_df)
            )
            with cached(parse_lines(deduplicate_lines(new_lines_df))) as parsed_df:
                batch_workspace.write_all(
                    rows=get_accepted_lines(parsed_df),
                    quarantine=get_rejected_lines(parsed_df),
                )

        self.log.commit(max(self.log.batches(), default=-1) + 1, write_batch)

    def deliveries(self) -> DataFrame:
        """Return the latest stored delivery for each file."""
        return get_latest_deliveries(self.log.read("deliveries", _DELIVERY_SCHEMA))

    def read(self) -> DataFrame:
        """Return the current rows, typed but not decoded."""
        return filter_by_deliveries(
            self.log.read("rows", LOADED_LINE_SCHEMA),
            truncate_lineage(self.deliveries()),
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines from all loaded deliveries, with their rejection reasons."""
        return self.log.read(
            "quarantine",
            f"{_DELIVERY_SCHEMA}, line_no bigint, raw_line string, reason string",
        )
