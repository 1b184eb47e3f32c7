"""Supervised binning by ChiMerge (Kerber, 1992), exact for any number of distinct values.

Starting from one interval per distinct value, the adjacent pair with the lowest chi-square is
merged, leftmost on ties, until at most ``max_intervals`` remain. Spark aggregates the rows into
counts per value. A column with too many distinct values for one task is first reduced in parallel,
using exactly the merges that the sequential algorithm would make.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from riskloom.execution import truncate_lineage, create_literal_df
from riskloom.functions.scalars import exact_product, finite_or_null
from riskloom.functions.sql import is_in, literal, named, over, quote, with_columns
from riskloom.operators.ordering import with_row_number
from riskloom.operators.reshape import (
    aggregate_values,
    numeric_exprs,
    tagged,
    union_all,
)
from riskloom.schema import LABEL
from riskloom.stage import Stage


class Interval(NamedTuple):
    min_value: float
    max_value: float
    n: int
    defaults: int


# Chi-squares are compared as fixed-point integers with this many fractional bits, enough for exact comparison.
_EXACT_BITS = 512
_MERGE_AGGREGATES = {
    "min_value": "min(min_value)",
    "max_value": "max(max_value)",
    "n": "sum(n)",
    "defaults": "sum(defaults)",
}


@dataclass(eq=False)
class BinningModel(Stage, Model):
    """Adds ``<column><suffix>``: the zero-based index of the last interval that starts at or below the value."""

    intervals: dict[str, list[Interval]]
    suffix: str = "_chimerge"

    @property
    def outputs(self) -> list[str]:
        return [name + self.suffix for name in self.intervals]

    def _transform(self, df: DataFrame) -> DataFrame:
        bin_exprs = {}
        for name, intervals in self.intervals.items():
            threshold_terms = "".join(
                f" + int({quote(name)} >= {literal(start)})"
                for start, *_ in intervals[1:]
            )
            bin_exprs[name + self.suffix] = (
                f"IF({finite_or_null(quote(name))} IS NULL, NULL, 0{threshold_terms})"
            )
        return with_columns(df, **bin_exprs)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``attribute`` and ``bin``, with its value range and training counts."""
        rows = [
            (name, bin_index, *interval)
            for name, intervals in self.intervals.items()
            for bin_index, interval in enumerate(intervals)
        ]
        value_type = (
            "double" if any(isinstance(row[2], float) for row in rows) else "bigint"
        )
        schema = f"attribute string, bin int, min_value {value_type}, max_value {value_type}, n bigint, defaults bigint"
        return create_literal_df(spark, rows, schema)


@dataclass(eq=False)
class ChiMerge(Stage, Estimator):
    """Learns at most ``max_intervals`` intervals per column from the labelled rows.

    ``task_intervals`` is the number of intervals per task; it has no effect on the result. Labels that are
    strictly periodic over the sorted values need wider windows, and fitting raises an error if the required
    width exceeds ``max_task_intervals``.
    """

    columns: Sequence[str]
    max_intervals: int = 4
    label: str = LABEL
    task_intervals: int = 200_000
    max_task_intervals: int = 1_600_000

    def _fit(self, df: DataFrame) -> BinningModel:
        if self.max_intervals < 1:
            raise ValueError("At least one interval is needed")
        label = quote(self.label)
        labelled = df.filter(f"{label} IN (0, 1)")
        counts = aggregate_values(
            labelled,
            numeric_exprs(df, self.columns),
            n="count(1)",
            defaults=f"sum(int({label}))",
        )
        counts = truncate_lineage(
            counts.select(
                "attribute",
                *named(min_value="value", max_value="value"),
                "n",
                "defaults",
            )
        )

        cardinalities = dict(counts.groupBy("attribute").count().collect())
        oversized_columns = [
            name
            for name, cardinality in cardinalities.items()
            if cardinality > self.task_intervals
        ]
        task_sized_dfs = [counts.filter(f"NOT {is_in('attribute', oversized_columns)}")]
        for name in oversized_columns:
            column_counts = counts.filter(f"attribute = {literal(name)}").drop(
                "attribute"
            )
            task_sized_dfs.append(
                tagged(self._shrink(column_counts, cardinalities[name]), attribute=name)
            )

        limit = self.max_intervals
        per_column = union_all(task_sized_dfs).groupBy("attribute")
        merged = per_column.applyInArrow(
            lambda table: _merge_to_max_intervals(table, limit), counts.schema
        )
        intervals = {name: [] for name in self.columns}
        for name, *interval in sorted(merged.collect()):
            intervals[name].append(Interval(*interval))
        return BinningModel(intervals)

    def _shrink(self, intervals: DataFrame, count: int) -> DataFrame:
        """Merge one column's intervals in parallel until they fit in a single task."""
        width = max(self.task_intervals, 16 * self.max_intervals)
        while count > width:
            previous_count = count
            for merge_step in (_merge_equal_rates, _merge_by_window_consensus):
                if count > width:
                    numbered = with_row_number(intervals, "min_value", "position")
                    intervals = truncate_lineage(
                        merge_step(numbered, count, width, self.max_intervals)
                    )
                    count = intervals.count()
            # Strictly periodic labels make merges cascade across windows, so widen the windows if progress stalls.
            if count > max(0.9 * previous_count, width):
                if width >= self.max_task_intervals:
                    raise ValueError(
                        f"The merges of {count:,} intervals depend on each other over more than {width:,} of them; "
                        "raise max_task_intervals if one task can hold more"
                    )
                width = min(2 * width, self.max_task_intervals)
        return intervals


def _merge_runs(intervals: DataFrame, run_start_condition: str) -> DataFrame:
    """Merge each interval into the previous one in its ``window``, unless ``run_start_condition`` is true."""
    flagged = with_columns(intervals, starts=f"int({run_start_condition})")
    runs = with_columns(flagged, run=f"sum(starts) {over(['window'], 'position')}")
    return (
        runs.groupBy("window", "run")
        .agg(*named(**_MERGE_AGGREGATES))
        .drop("window", "run")
    )


def _merge_equal_rates(
    numbered: DataFrame, count: int, width: int, max_intervals: int
) -> DataFrame:
    """Merge adjacent intervals with equal default rates.

    Their chi-square is 0, so they are merged first, from left to right, and independently of each other.
    Stopping at ``max_intervals`` can only skip the last few merges, so each window defers that many.
    """
    windows = with_columns(numbered, window=f"position DIV {width}")
    over_clause = "OVER (PARTITION BY window ORDER BY position)"
    lag_exprs = {
        "previous_n": f"lag(n) {over_clause}",
        "previous_defaults": f"lag(defaults) {over_clause}",
    }
    rates_equal = f"coalesce({exact_product('defaults', 'previous_n')} = {exact_product('previous_defaults', 'n')}, FALSE)"
    flagged = with_columns(with_columns(windows, **lag_exprs), equal=rates_equal)
    flagged = with_columns(
        flagged, from_right=f"count_if(equal) {over(['window'], 'position DESC')}"
    )
    return _merge_runs(flagged, f"NOT equal OR from_right < {max_intervals}")


def _merge_by_window_consensus(
    numbered: DataFrame, count: int, width: int, max_intervals: int
) -> DataFrame:
    """Apply every merge below the highest chi-square up to which overlapping windows provably agree.

    Each window merges independently and records the ``level`` at which each boundary is removed: the
    running maximum of the merged chi-squares. While a boundary remains, its two sides are independent.
    So as long as two boundaries in an overlap remain in both windows, they also remain in the whole
    column. The left window is then correct up to either boundary, and the right window from there on.
    """
    overlap = width // 4
    stride = width - overlap
    last_window = (count - overlap - 1) // stride
    window_ids = f"array(greatest(position - {overlap}, 0) DIV {stride}, least(position DIV {stride}, {last_window}))"
    windows = with_columns(
        numbered, window=f"explode(array_distinct({window_ids}))", level="double(NULL)"
    )
    windows = truncate_lineage(
        windows.groupBy("window").applyInArrow(_with_merge_levels, windows.schema)
    )

    boundaries = windows.groupBy("position").agg(
        *named(window="max(window)", level="min(level)", seen="count(level)")
    )
    ranked = with_columns(
        boundaries.filter("seen = 2"),
        place=f"row_number() {over(['window'], 'level DESC, position')}",
    )
    split_points = truncate_lineage(
        ranked.filter(f"place <= {max(max_intervals, 2)}")
        .groupBy("window")
        .agg(*named(seam="min_by(position, place)", agreed="min(level)"))
    )
    merge_threshold = split_points.selectExpr("min(agreed)").first()[0]
    trimmed_windows = (
        windows.join(
            split_points.select("window", *named(first="seam")), "window", "left"
        )
        .join(
            split_points.select(*named(window="window - 1", beyond="seam")),
            "window",
            "left",
        )
        .filter(
            f"position >= coalesce(first, 0) AND position < coalesce(beyond, {count})"
        )
    )
    return _merge_runs(
        trimmed_windows, f"coalesce(level >= {literal(merge_threshold)}, TRUE)"
    )


def _with_merge_levels(window: pa.Table) -> pa.Table:
    """Set the merge ``level`` of each interval's left boundary, or null for the first interval."""
    window = window.sort_by("min_value")
    levels = [None] * window.num_rows
    running_max = 0.0
    for boundary, chi_square in _iter_merges(window):
        levels[boundary] = running_max = max(running_max, chi_square)
    return window.drop_columns("level").append_column(
        "level", pa.array(levels, pa.float64())
    )


def _merge_to_max_intervals(intervals: pa.Table, max_intervals: int) -> pa.Table:
    intervals = intervals.sort_by("min_value")
    is_boundary = np.ones(intervals.num_rows, dtype=bool)
    for boundary, _ in islice(
        _iter_merges(intervals), max(intervals.num_rows - max_intervals, 0)
    ):
        is_boundary[boundary] = False
    starts = np.flatnonzero(is_boundary)
    ends = np.append(starts[1:], intervals.num_rows) - 1
    merged = intervals.select(["attribute", "min_value"]).take(starts)
    merged = merged.append_column("max_value", intervals["max_value"].take(ends))
    for name in ("n", "defaults"):
        merged = merged.append_column(
            name, pa.array(np.add.reduceat(intervals[name].to_numpy(), starts))
        )
    return merged


def _iter_merges(intervals: pa.Table) -> Iterator[tuple[int, float]]:
    """Yield the right-hand interval's index and the chi-square for each merge, in order. Input must be sorted."""
    row_counts = intervals["n"].to_pylist()
    defaults = intervals["defaults"].to_pylist()
    count = len(row_counts)
    prev_index = list(range(-1, count))
    next_index = list(range(1, count + 1))

    def scaled_chi_square(right: int) -> int:
        left = prev_index[right]
        total = row_counts[left] + row_counts[right]
        total_defaults = defaults[left] + defaults[right]
        det = defaults[left] * row_counts[right] - defaults[right] * row_counts[left]
        return (
            (total * det**2 << _EXACT_BITS)
            // (
                row_counts[left]
                * row_counts[right]
                * total_defaults
                * (total - total_defaults)
            )
            if det
            else 0
        )

    chi_squares = {right: scaled_chi_square(right) for right in range(1, count)}
    heap = sorted((value, right) for right, value in chi_squares.items())
    while chi_squares:
        value, right = heapq.heappop(heap)
        if chi_squares.get(right) != value:
            continue
        yield right, math.ldexp(chi_squares.pop(right), -_EXACT_BITS)
        left, successor = prev_index[right], next_index[right]
        row_counts[left] += row_counts[right]
        defaults[left] += defaults[right]
        next_index[left], prev_index[successor] = successor, left
        for boundary in (left, successor):
            if boundary in chi_squares:
                chi_squares[boundary] = scaled_chi_square(boundary)
                heapq.heappush(heap, (chi_squares[boundary], boundary))
