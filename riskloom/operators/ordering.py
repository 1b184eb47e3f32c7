"""Running totals, row numbers and order statistics over groups too large for one task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.execution import (
    collect_bounded,
    truncate_lineage,
    partition_count,
    create_literal_df,
)
from riskloom.functions.sql import (
    all_of,
    literal,
    literal_array,
    named,
    over,
    quote,
    quote_all,
    with_columns,
)

MAX_STRATA = 100
# Each pass of ``find_keys_at_ranks`` splits a key range into at most 2**HISTOGRAM_BITS + 1 buckets.
HISTOGRAM_BITS = 11
# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_COUNTER_BITS = 33


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    weights: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``w_before`` (sum over the group's preceding rows) and ``w_total`` for each weight column ``w``.

    Rows must be unique by ``keys`` and ``order_by``. A plain window would process each group in one
    task. Instead, rows are evenly range-partitioned and summed within each partition. Groups that
    span multiple partitions are then offset by their subtotals from the other partitions.
    """
    direction = F.desc if descending else F.asc
    partitioned = df.repartitionByRange(*quote_all(keys), direction(quote(order_by)))
    # Range boundaries are sampled, so materialise the partitioning before two plan branches depend on it.
    partitioned = truncate_lineage(
        partitioned.withColumn("_range", F.spark_partition_id())
    )
    num_partitions = partition_count(partitioned)

    window_keys = ["_range", *keys]
    running_window = over(
        window_keys, f"{quote(order_by)} {'DESC' if descending else 'ASC'}"
    )
    # Using the same ordering lets Spark compute both frames in one pass over each window partition.
    full_window = running_window.replace(
        "UNBOUNDED PRECEDING", "BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    local_exprs = {}
    for weight in weights:
        local_exprs[f"{weight}_before"] = f"sum({weight}) {running_window} - {weight}"
        local_exprs[f"{weight}_total"] = f"sum({weight}) {full_window}"
    if num_partitions <= 1:
        return with_columns(partitioned.coalesce(1), **local_exprs).drop("_range")

    offset_exprs = {}
    for weight in weights:
        offset_exprs[f"_{weight}_before"] = (
            f"sum({weight}) {over(keys, '_range')} - {weight}"
        )
        offset_exprs[f"_{weight}_total"] = f"sum({weight}) {over(keys)} - {weight}"
    key_aliases = {
        f"_piece{position}": quote(name) for position, name in enumerate(window_keys)
    }
    # Only a partition's first and last groups can cross its boundaries, so this has at most two rows per partition.
    offsets = (
        partitioned.groupBy(*quote_all(window_keys))
        .agg(*named(**{weight: f"sum({weight})" for weight in weights}))
        .select(*named(**key_aliases, **offset_exprs, _pieces=f"count(1) {over(keys)}"))
        .filter("_pieces > 1")
    )
    join_condition = F.expr(
        all_of(f"{name} <=> {alias}" for alias, name in key_aliases.items())
    )
    total_exprs = {name: f"{name} + coalesce(_{name}, 0)" for name in local_exprs}
    return (
        with_columns(
            partitioned.repartitionById(num_partitions, "_range"), **local_exprs
        )
        .join(F.broadcast(offsets), join_condition, "left")
        .select(*quote_all(df.columns), *named(**total_exprs))
    )


def with_row_number(
    df: DataFrame, order_by: str | Sequence[str], name: str
) -> DataFrame:
    """Add a global zero-based row number using one range shuffle. The sort key ``order_by`` must be unique."""
    order_by = quote_all([order_by] if isinstance(order_by, str) else order_by)
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = truncate_lineage(
        with_columns(
            partitioned,
            _range="spark_partition_id()",
            _within=f"monotonically_increasing_id() & {2**_ROW_COUNTER_BITS - 1}",
        )
    )
    partition_sizes = dict(
        sorted(partitioned.groupBy("_range").count().collect())
    )  # One row per partition.
    partition_starts = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=0)
    )
    offsets = create_literal_df(
        df.sparkSession, partition_starts, "_range int, _start bigint"
    )
    joined = partitioned.join(F.broadcast(offsets), "_range")
    return joined.select(*quote_all(df.columns), *named(**{name: "_start + _within"}))


class KeyRange(NamedTuple):
    """An inclusive key range from ``low`` to ``high`` within a stratum, with its row count in ``rows``."""

    stratum: Hashable
    low: int
    high: int
    rows: int


def get_key_ranges(df: DataFrame) -> list[KeyRange]:
    """Return the full key range of each stratum in a (``stratum``, ``key``) DataFrame, sorted by stratum."""
    key_ranges = df.groupBy("stratum").agg(
        *named(low="min(key)", high="max(key)", rows="count(1)")
    )
    rows = collect_bounded(key_ranges, MAX_STRATA, "classes")
    return sorted(
        (KeyRange(*row) for row in rows), key=lambda r: (r.stratum is None, r.stratum)
    )


def find_keys_at_ranks(
    df: DataFrame, targets: Iterable[tuple[KeyRange, int]]
) -> dict[tuple[KeyRange, int], int]:
    """Find the exact integer key for each (key range, zero-based rank) target without sorting rows.

    Each pass builds a histogram of the unresolved ranges and narrows each search to the bucket that
    contains its rank. Only bucket counts are shuffled, and 64-bit keys need at most seven passes.
    """
    searches = {target: target for target in targets}
    while unresolved_ranges := list(
        {r: None for r, _ in searches.values() if r.low < r.high}
    ):
        buckets = _split_key_ranges(df, unresolved_ranges)
        for target, (key_range, rank) in searches.items():
            for bucket in buckets[key_range]:
                if rank < bucket.rows:
                    searches[target] = (bucket, rank)
                    break
                rank -= bucket.rows
            else:
                if key_range.low < key_range.high:
                    raise RuntimeError("The rows changed while they were being ranked")
    return {target: key_range.low for target, (key_range, _) in searches.items()}


def _split_key_ranges(
    df: DataFrame, key_ranges: Sequence[KeyRange]
) -> dict[KeyRange, list[KeyRange]]:
    when_clauses = " ".join(
        f"WHEN stratum <=> {literal(r.stratum)} AND key BETWEEN {r.low} AND {r.high} THEN {index}"
        for index, r in enumerate(key_ranges)
    )
    shifts = [
        max((r.high - r.low).bit_length() - HISTOGRAM_BITS, 0) for r in key_ranges
    ]
    histogram = (
        df.select("key", *named(span=f"CASE {when_clauses} END"))
        .filter("span IS NOT NULL")
        .groupBy(
            "span", *named(bucket=f"shiftright(key, {literal_array(shifts)}[span])")
        )
        .agg(*named(low="min(key)", high="max(key)", rows="count(1)"))
    )
    buckets = defaultdict(list)
    for index, _, low, high, row_count in sorted(histogram.collect()):
        buckets[key_ranges[index]].append(
            KeyRange(key_ranges[index].stratum, low, high, row_count)
        )
    return buckets
