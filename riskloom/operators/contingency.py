"""Contingency tables and chi-square tests of independence for categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.execution import collect_bounded
from riskloom.functions.scalars import exact_product
from riskloom.functions.sql import (
    all_not_null,
    array,
    literal,
    literal_array,
    named,
    over,
    quote,
    with_columns,
)
from riskloom.functions.tails import DEFAULT_ALPHA, chi_square_upper, with_p_value
from riskloom.operators.reshape import Pair, explode_pairs, with_pair_names

MAX_TABLE_COLUMNS = 1000


def build_contingency_table(df: DataFrame, rows: str, columns: str) -> DataFrame:
    """Return ``observed`` and ``expected`` counts for every contingency table cell, including empty ones.

    ``rows`` may have any cardinality; ``columns`` is limited to ``MAX_TABLE_COLUMNS`` levels. Rows
    of ``df`` with a null in either are excluded.
    """
    df = df.filter(all_not_null([rows, columns]))
    level_counts = df.groupBy(quote(columns)).count()
    column_totals = dict(
        sorted(collect_bounded(level_counts, MAX_TABLE_COLUMNS, f"levels of {columns}"))
    )
    column_totals = column_totals or {
        None: 0
    }  # An empty table still needs typed columns.
    observed = array(
        f"count_if({quote(columns)} = {literal(level)})" for level in column_totals
    )
    level_expr = f"CAST({literal_array(column_totals)}[_column] AS {df.schema[columns].dataType.simpleString()})"
    expected = f"double(_row_total) * {literal_array(column_totals.values())}[_column] / {sum(column_totals.values())}"
    return (
        df.groupBy(quote(rows))
        .agg(*named(_row_total="count(1)", _cells=observed))
        .selectExpr(
            quote(rows), "_row_total", "posexplode(_cells) AS (_column, observed)"
        )
        .select(
            quote(rows),
            *named(**{columns: level_expr}),
            "observed",
            *named(expected=expected),
        )
    )


def chi_square_tests(
    df: DataFrame, pairs: Sequence[Pair], alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Run Pearson's chi-square test on each pair of categorical columns, using rows where both are non-null.

    Tables with one degree of freedom get Yates's correction; those with none have a p-value of 1.
    """
    # The test is symmetric, so deduplicate pairs that are requested in both orders.
    indices_by_pair: dict[Pair, list[int]] = {}
    for index, pair in enumerate(pairs):
        indices_by_pair.setdefault(tuple(sorted(pair)), []).append(index)
    # Levels are only grouping keys, and grouping by 64-bit hashes is several times faster than by strings.
    cells = (
        explode_pairs(
            df,
            [
                (f"xxhash64({quote(a)})", f"xxhash64({quote(b)})")
                for a, b in indices_by_pair
            ],
        )
        .filter("a != xxhash64(NULL) AND b != xxhash64(NULL)")
        .groupBy("pair", "a", "b")
        .agg(*named(observed="count(1)"))
    )
    # Only one row per pair of levels remains here, regardless of the input size.
    cells = with_columns(cells, n=f"sum(observed) {over(['pair'])}")
    cells = with_columns(
        cells,
        a_total=f"sum(observed) {over(['pair', 'a'])}",
        b_total=f"sum(observed) {over(['pair', 'b'])}",
        a_number=f"dense_rank() {over(['pair'], 'a')}",
        b_number=f"dense_rank() {over(['pair'], 'b')}",
    )
    # Each empty cell contributes its expected count; these sum to n minus the non-empty cells' expected counts.
    empty_cells_chi2 = f"double({exact_product('max(n)', 'max(n)')} - sum({exact_product('a_total', 'b_total')})) / max(n)"
    stats = (
        with_columns(cells, expected="double(a_total) * b_total / n")
        .groupBy("pair")
        .agg(
            *named(
                n="max(n)",
                dof="(max(a_number) - 1) * (max(b_number) - 1)",
                chi2=f"sum(pow(observed - expected, 2) / expected) + {empty_cells_chi2}",
                gap="max(abs(observed - expected))",
            )
        )
    )
    # In a 2x2 table, |observed - expected| is the same for all four cells.
    yates_chi2 = "IF(gap > 0.5D, chi2 * pow(1 - 0.5D / gap, 2), 0D)"
    stats = with_columns(
        stats, chi2=f"CASE dof WHEN 0 THEN 0D WHEN 1 THEN {yates_chi2} ELSE chi2 END"
    ).drop("gap")
    stats = with_columns(
        stats,
        pair=f"explode({array(map(literal_array, indices_by_pair.values()))}[pair])",
    )
    p_value_expr = f"IF(dof = 0, 1D, {chi_square_upper('chi2', 'dof')})"
    return with_p_value(
        with_pair_names(stats, pairs, n=0, dof=0, chi2=0), p_value_expr, alpha
    )
