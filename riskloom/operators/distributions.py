"""Aggregations for pie charts, histograms, density curves, box plots and scatter matrices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.execution import truncate_lineage
from riskloom.functions.sql import (
    literal,
    literal_array,
    named,
    over,
    quote,
    quote_all,
    with_columns,
)
from riskloom.operators.lookup import join_lookup
from riskloom.operators.ordering import running_totals
from riskloom.operators.quantiles import (
    HIGH_FENCE,
    LOW_FENCE,
    rank_values,
    summarize,
    value_counts,
)
from riskloom.operators.reshape import (
    aggregate_values,
    are_integers,
    categorical_exprs,
    numeric_exprs,
    existing_columns,
    explode_exprs,
    explode_pairs,
    with_pair_names,
    collect_distinct_levels,
    text_columns,
)
from riskloom.schema import LABEL

MIN_DENSITY = 1e-30

# Wide enough for the difference of any two 64-bit integers.
_WIDE_INTEGER = "DECIMAL(20, 0)"
_VALUE_RANGE = "(double(max_value) - min_value)"
# ceil(log2(n)) + 1, computed from the bit length so that it is exact for powers of two.
_STURGES_BINS = "length(bin(n - 1)) + 1"
_FREEDMAN_DIACONIS_BINS = f"ceil(try_divide({_VALUE_RANGE} * cbrt(n), 2 * (q3 - q1)))"
# The larger of the two bin counts, evaluated on the output of ``summarize``.
_AUTO_BINS = f"IF(min_value = max_value, 1L, greatest({_STURGES_BINS}, {_FREEDMAN_DIACONIS_BINS}))"


def level_shares(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    overall: str | None = None,
) -> DataFrame:
    """Return the count and share of each non-null level within its group, for any cardinality.

    Defaults to all string columns. If ``overall`` is set, adds a grand total group with that label
    in every ``by`` column.
    """
    columns = columns or [name for name in text_columns(df) if name not in by]
    counts = aggregate_values(df, categorical_exprs(df, columns), by, n="count(1)")
    if by and overall is not None:
        duplicated = with_columns(counts, _is_overall="explode(array(false, true))")
        group_keys = named(
            **{
                name: f"IF(_is_overall, {literal(overall)}, string({quote(name)}))"
                for name in by
            }
        )
        counts = duplicated.groupBy(*group_keys, "attribute", "value").agg(
            *named(n="sum(n)")
        )
    totals = running_totals(counts, [*by, "attribute"], "value", ["n"])
    return totals.select(
        *quote_all(by),
        "attribute",
        *named(level="value"),
        "n",
        *named(share="n / n_total"),
    )


def compare_level_shares(
    df: DataFrame, columns: Sequence[str], segments: Mapping[str, str]
) -> DataFrame:
    """Compare level counts and shares across several segments of rows.

    ``segments`` maps each name to a SQL filter condition, producing the columns ``<name>_n`` and
    ``<name>_share``. Segments may overlap, and a level missing from a segment has a count of 0.
    A single task sums each column's levels, so use ``level_shares`` for IDs and free text.
    """
    count_exprs = {
        f"{segment}_n": f"count_if({condition})"
        for segment, condition in segments.items()
    }
    share_exprs = {
        f"{segment}_share": f"try_divide({quote(count_column)}, sum({quote(count_column)}) {over(['attribute'])})"
        for segment, count_column in zip(segments, count_exprs)
    }
    levels = aggregate_values(
        df, categorical_exprs(df, columns), **count_exprs
    ).withColumnRenamed("value", "level")
    return with_columns(levels, **share_exprs)


def _bin_index_expr(
    value: str, low: str, high: str, bins: str, exact_type: str | None
) -> str:
    """Return a SQL expression for a value's equal-width bin index, with the maximum in the last bin.

    Integers are binned using ``exact_type`` arithmetic to avoid floating-point error.
    """
    if exact_type:
        low = f"CAST({low} AS {exact_type})"
        bin_index = f"(({value} - {low}) * {bins}) DIV ({high} - {low})"
    else:
        bin_index = f"floor(({value} - {low}) * {bins} / ({high} - {low}))"
    return f"CASE WHEN {value} = {low} THEN 0 WHEN {value} > {low} THEN least({bin_index}, {bins} - 1) END"


def _with_group_stats(
    counts: DataFrame, keys: Sequence[str], **stat_exprs: str
) -> DataFrame:
    """Evaluate ``stat_exprs`` on each group's summary and join the results to its distinct values."""
    ranked = rank_values(counts, keys)
    summary = summarize(ranked, keys).select(*quote_all(keys), *named(**stat_exprs))
    return join_lookup(
        ranked.select(*quote_all(counts.columns)), truncate_lineage(summary), keys
    )


def _with_auto_bins(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = _with_group_stats(
        counts,
        keys,
        low="min_value",
        high="max_value",
        span=_VALUE_RANGE,
        bins=_AUTO_BINS,
    )
    exact_type = _WIDE_INTEGER if are_integers(counts, ["value"]) else None
    return with_columns(
        values, bin=_bin_index_expr("value", "low", "high", "bins", exact_type)
    )


def histograms(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-empty bins of an equal-width histogram per group and column.

    The number of bins is chosen per histogram, as the larger of the Sturges and
    Freedman-Diaconis estimates.
    """
    keys = [*by, "attribute"]
    binned = _with_auto_bins(value_counts(df, columns, by), keys)
    counts = binned.groupBy(*quote_all(keys), "bin", "bins", "low", "high").agg(
        *named(row_count="sum(n)")
    )
    sql_type = _WIDE_INTEGER if are_integers(df, columns) else "DOUBLE"

    def edge_expr(index: str) -> str:
        return f"double(CAST(low AS {sql_type}) * (bins - {index}) + CAST(high AS {sql_type}) * {index}) / bins"

    edges = named(lower_edge=edge_expr("bin"), upper_edge=edge_expr("(bin + 1)"))
    return counts.select(*quote_all(keys), "bin", "bins", *edges, "row_count")


def score_histograms(
    scored: DataFrame,
    by: Sequence[str] = (),
    score: str = "score",
    label: str = LABEL,
    empty_bins: bool = False,
) -> DataFrame:
    """Return a score histogram for each observed class, with shared bins, each normalized to unit area."""
    counts = aggregate_values(
        scored.filter(f"{quote(label)} IN (0, 1)"),
        numeric_exprs(scored, [score]),
        by,
        n="count(1)",
        positives=f"count_if({quote(label)} = 1)",
    )
    bins = (
        _with_auto_bins(counts, [*by, "attribute"])
        .groupBy(
            *quote_all(by),
            "bin",
            "bins",
            "low",
            *named(width="IF(span = 0, 1D, span / bins)"),
        )
        .agg(*named(by_label="array(sum(n - positives), sum(positives))"))
        .selectExpr("*", f"posexplode(by_label) AS ({quote(label)}, row_count)")
        .filter("row_count > 0")
    )
    keys = [*by, label]
    bins = with_columns(bins, label_rows=f"sum(row_count) {over(keys)}")
    if empty_bins:
        # Fill gaps: each bin generates the empty bins after it, and the first also generates those before it.
        over_clause = f"OVER (PARTITION BY {', '.join(quote_all(keys))} ORDER BY bin)"
        start = f"nvl2(lag(bin) {over_clause}, bin, 0)"
        stop = f"coalesce(lead(bin) {over_clause}, bins)"
        bins = with_columns(
            bins, _filled="bin", _numbers=f"sequence({start}, {stop} - 1)"
        )
        bins = with_columns(
            with_columns(bins, bin="explode(_numbers)"),
            row_count="IF(bin = _filled, row_count, 0)",
        )
    return bins.selectExpr(
        *quote_all(keys),
        "bin",
        "bins",
        "low + bin * width AS lower_edge",
        "width",
        "row_count",
        "label_rows",
        "row_count / (width * label_rows) AS density",
    )


def density_curves(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), points: int = 200
) -> DataFrame:
    """Compute Gaussian kernel densities with Scott's bandwidth, on a uniform grid from minimum to maximum.

    ``height`` is the density scaled to the matching ``histograms`` counts. Groups with a single
    distinct value have no curve. Each distinct value is evaluated once, weighted by its count.
    """
    keys = [*by, "attribute"]
    values = _with_group_stats(
        value_counts(df, columns, by),
        keys,
        total="n",
        low="min_value",
        span=_VALUE_RANGE,
        bins=_AUTO_BINS,
        bandwidth="std * pow(n, -0.2D)",
    )
    # The explode multiplies the rows, so base the partition count on the cores rather than the small input.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    grid = with_columns(
        values.filter("span > 0").repartition(
            num_partitions, *quote_all(keys), "value"
        ),
        point=f"explode(sequence(0, {points - 1}))",
    )
    kernel = (
        "exp(-0.5D * pow((x - value) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))"
    )
    curves = (
        with_columns(grid, x=f"low + point * span / {points - 1}")
        .groupBy(*quote_all(keys), "point")
        .agg(
            *named(
                x="min(x)",
                density=f"sum(n * {kernel} / total)",
                area="min(total * span / bins)",
            )
        )
    )
    curves = with_columns(
        curves, density=f"IF(density < {literal(MIN_DENSITY)}, 0D, density)"
    )
    return with_columns(curves, height="density * area").drop("area")


class BoxPlots(NamedTuple):
    """``boxes`` has one row per box; ``points`` has each outlier ``value`` and its count ``n``."""

    boxes: DataFrame
    points: DataFrame


def _compute_box_plots(counts: DataFrame, keys: Sequence[str]) -> BoxPlots:
    values = _with_group_stats(counts, keys, q1="q1", median="median", q3="q3")
    is_low_outlier = f"value < {LOW_FENCE}"
    is_high_outlier = f"value > {HIGH_FENCE}"
    boxes = values.groupBy(*quote_all(keys)).agg(
        *named(
            n="sum(n)",
            q1="min(q1)",
            median="min(median)",
            q3="min(q3)",
            whisker_low=f"min(IF({is_low_outlier}, q1, least(value, q1)))",
            whisker_high=f"max(IF({is_high_outlier}, q3, greatest(value, q3)))",
            n_below=f"sum(IF({is_low_outlier}, n, 0))",
            n_above=f"sum(IF({is_high_outlier}, n, 0))",
        )
    )
    outliers = values.filter(f"{is_low_outlier} OR {is_high_outlier}").select(
        *quote_all(keys),
        "value",
        *named(side=f"IF({is_low_outlier}, 'low', 'high')"),
        "n",
    )
    return BoxPlots(boxes, outliers)


def box_plots(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> BoxPlots:
    """Compute exact quartiles, whiskers and outliers of numeric columns within each group.

    Whiskers end at the furthest values inside Tukey's fences, but never inside the box.
    """
    return _compute_box_plots(value_counts(df, columns, by), [*by, "attribute"])


def box_plot_grid(
    df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> BoxPlots:
    """Compute ``box_plots`` of every numeric column for each level of every categorical column.

    Columns missing from ``df`` are skipped. Each distinct value is counted for all levels in wide
    format, which costs one hash lookup per numeric column instead of one per pair of columns.
    """
    levels = collect_distinct_levels(df, existing_columns(df, categorical))
    box_keys = [
        (name, level)
        for name, column_levels in levels.items()
        for level in column_levels or [None]
    ]
    flags = {
        f"_in{i}": f"int(string({quote(name)}) <=> {literal(level)})"
        for i, (name, level) in enumerate(box_keys)
    }
    wide_counts = aggregate_values(
        with_columns(df, **flags),
        numeric_exprs(df, existing_columns(df, numeric)),
        **{flag: f"sum({flag})" for flag in flags},
    )
    names, labels = map(literal_array, zip(*box_keys))
    counts = explode_exprs(wide_counts, "_box", n=flags).select(
        *named(
            coded_attribute=f"{names}[_box]",
            level=f"string({labels}[_box])",
            numeric_attribute="attribute",
        ),
        "value",
        "n",
    )
    return _compute_box_plots(
        counts.filter("n > 0 AND level IS NOT NULL"),
        ["coded_attribute", "level", "numeric_attribute"],
    )


def pair_densities(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Return a binned scatter matrix: row counts on a ``bins`` by ``bins`` grid for every pair of columns.

    A column uses the same bins in all pairs and groups. Pairing a column with itself gives its histogram.
    """
    value_exprs = numeric_exprs(df, sorted(columns))
    min_max_exprs = {
        name: f"array(min({expr}), max({expr}))" for name, expr in value_exprs.items()
    }
    bin_exprs = {}
    for name, (low, high) in df.agg(*named(**min_max_exprs)).first().asDict().items():
        exact_type = None
        if isinstance(low, int):
            exact_type = "BIGINT" if (high - low) * bins < 2**63 else _WIDE_INTEGER
        bin_index = _bin_index_expr(
            value_exprs[name], literal(low), literal(high), literal(bins), exact_type
        )
        bin_exprs[name] = f"int({bin_index})"

    pairs = list(combinations_with_replacement(value_exprs, 2))
    binned = df.select(*quote_all(by), *named(**bin_exprs))
    cells = (
        explode_pairs(binned, [(quote(a), quote(b)) for a, b in pairs], by)
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy(*quote_all(by), "pair", *named(bin_a="a", bin_b="b"))
        .agg(*named(n="count(1)"))
    )
    return with_pair_names(cells, pairs, by)
