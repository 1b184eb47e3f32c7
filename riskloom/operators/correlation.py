"""Pearson, Spearman and Kendall correlations for many column pairs at once.

Every pair uses the rows where both of its columns are finite. A coefficient is null if either column
is constant on those rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from riskloom.execution import truncate_lineage, create_literal_df
from riskloom.functions.scalars import exact_product
from riskloom.functions.sql import literal_array, named, quote_all, with_columns
from riskloom.functions.tails import DEFAULT_ALPHA, correlation_two_sided, with_p_value
from riskloom.operators.lookup import join_lookup
from riskloom.operators.ordering import running_totals
from riskloom.operators.ranks import rank_rows
from riskloom.operators.reshape import (
    PAIR_KEYS,
    Pair,
    aggregate_values,
    numeric_exprs,
    get_pair_columns,
    explode_pairs,
    with_pair_names,
)
from riskloom.operators.wide_correlation import correlation_triangle

# Up to this many pairs, Pearson explodes each row once per pair; above it, matrix products are used.
MAX_EXPANDED_PAIRS = 256

# A coefficient whose magnitude is this close to 1 differs from it only by floating-point error.
_PERFECT_CORRELATION_THRESHOLD = "1D - 4e-16D"


def _correlation_expr(cross_products: str, squares_a: str, squares_b: str) -> str:
    return _round_perfect_correlation(
        f"try_divide({cross_products}, sqrt(double({squares_a}) * double({squares_b})))"
    )


def _round_perfect_correlation(r: str) -> str:
    return f"IF(abs({r}) > {_PERFECT_CORRELATION_THRESHOLD}, sign({r}), {r})"


def _mask_incomplete_pairs(pairs: DataFrame) -> DataFrame:
    """Set both values to null where either is null. Unlike a filter, this preserves every group."""
    return with_columns(pairs, a="IF(b IS NULL, NULL, a)", b="IF(a IS NULL, NULL, b)")


def pearson(df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()) -> DataFrame:
    """Return Pearson's ``r`` and the row count ``n`` per pair and group, for any number of pairs."""
    if len(pairs) > MAX_EXPANDED_PAIRS:
        return _pearson_by_products(df, pairs, by)
    value_exprs = numeric_exprs(df, get_pair_columns(pairs))
    r = _correlation_expr("covar_pop(a, b)", "var_pop(a)", "var_pop(b)")
    result = (
        _mask_incomplete_pairs(
            explode_pairs(df, [(value_exprs[a], value_exprs[b]) for a, b in pairs], by)
        )
        .groupBy(*quote_all(by), "pair")
        .agg(
            *named(
                n="count(a)", r=f"IF(min(a) < max(a) AND min(b) < max(b), {r}, NULL)"
            )
        )
    )
    return with_pair_names(result, pairs, by, n=0)


def _pearson_by_products(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str]
) -> DataFrame:
    join_keys = ["feature_a", "feature_b"]
    schema = ", ".join(f"{name} string" for name in [*PAIR_KEYS, *join_keys])
    pairs_df = create_literal_df(
        df.sparkSession, [(*pair, *sorted(pair)) for pair in pairs], schema
    )
    joined = pairs_df.join(
        correlation_triangle(df, get_pair_columns(pairs), by),
        join_keys,
        "inner" if by else "left",
    )
    r = f"IF(feature_a = feature_b, sign(r), {_round_perfect_correlation('r')})"
    return joined.select(*quote_all(by), *PAIR_KEYS, *named(n="coalesce(n, 0)", r=r))


def spearman(df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()) -> DataFrame:
    """Return each pair's rank correlation ``r`` over its ``n`` complete rows, using average ranks for ties."""
    columns = get_pair_columns(pairs)
    not_null_conditions = [
        f"{expr} IS NOT NULL" for expr in numeric_exprs(df, columns).values()
    ]
    ranked = rank_rows(
        df.select(*quote_all([*by, *columns])), columns, not_null_conditions, by
    )
    pair_ranks = explode_pairs(
        ranked.rows, [(ranked.ranks[a], ranked.ranks[b]) for a, b in pairs], by
    )
    # Each column of a pair is ranked among the rows where the other column is non-null.
    index_a, index_b = (
        f"{literal_array(map(columns.index, side))}[pair]" for side in zip(*pairs)
    )
    result = (
        _mask_incomplete_pairs(
            with_columns(pair_ranks, a=f"a[{index_b}]", b=f"b[{index_a}]")
        )
        .groupBy(*quote_all(by), "pair")
        .agg(
            *named(
                n="count(a)",
                r=_correlation_expr("sum(a * b)", "sum(a * a)", "sum(b * b)"),
            )
        )
    )
    return with_pair_names(result, pairs, by, n=0)


def kendall(df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()) -> DataFrame:
    """Return exact tau-b (``r``), with the ``concordant`` and ``discordant`` row pair counts as decimals.

    Avoids a self-join by indexing the distinct values of the lower-cardinality column in sorted order.
    Any two indices share a binary prefix and then differ at one bit, where the lower has 0 and the
    higher 1. So for each bit and prefix, a running total ordered by the other column counts the
    lower-index rows that lie below and above each higher-index row.
    """
    value_exprs = numeric_exprs(df, get_pair_columns(pairs))
    distinct_values = aggregate_values(df, value_exprs, one="min(1)")
    value_indices = truncate_lineage(
        running_totals(distinct_values, ["attribute"], "value", ["one"]).select(
            "attribute", *named(a="value", number="one_before")
        )
    )
    cardinalities = dict.fromkeys(value_exprs, 1) | dict(
        value_indices.groupBy("attribute").count().collect()
    )
    ordered_pairs = [sorted(pair, key=cardinalities.get) for pair in pairs]
    indexed_columns = [first for first, _ in ordered_pairs]
    bit_widths = literal_array(
        (cardinalities[name] - 1).bit_length() for name in indexed_columns
    )

    cells = (
        _mask_incomplete_pairs(
            explode_pairs(
                df, [(value_exprs[a], value_exprs[b]) for a, b in ordered_pairs], by
            )
        )
        .groupBy(*quote_all(by), "pair", "a", "b")
        .agg(*named(n="count(a)"))
    )
    cells = join_lookup(
        with_columns(cells, attribute=f"{literal_array(indexed_columns)}[pair]"),
        value_indices,
        ["attribute", "a"],
    )
    # Sentinel bit -1 treats every row as both lower and higher, to count pairs untied in the higher-cardinality column.
    bit_counts = (
        with_columns(cells, bit=f"explode(sequence(-1, {bit_widths}[pair] - 1))")
        .groupBy(
            *quote_all(by),
            "pair",
            "bit",
            *named(leading="IF(bit < 0, 0, shiftright(number, bit + 1))"),
            "b",
        )
        .agg(
            *named(
                lower="sum(IF(bit < 0 OR shiftright(number, bit) & 1 = 0, n, 0))",
                higher="sum(IF(bit < 0 OR shiftright(number, bit) & 1 = 1, n, 0))",
            )
        )
    )

    def pair_count_expr(bit_condition: str, lower_count: str) -> str:
        return f"sum({exact_product(f'IF({bit_condition}, higher, 0)', lower_count)})"

    counts = (
        running_totals(bit_counts, [*by, "pair", "bit", "leading"], "b", ["lower"])
        .groupBy(*quote_all(by), "pair")
        .agg(
            *named(
                n="sum(IF(bit < 0, higher, 0))",
                concordant=pair_count_expr("bit >= 0", "lower_before"),
                discordant=pair_count_expr(
                    "bit >= 0", "lower_total - lower_before - lower"
                ),
                differ_a=pair_count_expr("bit >= 0", "lower_total"),
                differ_b=pair_count_expr("bit < 0", "lower_before"),
            )
        )
    )
    result = with_columns(
        counts,
        r=_correlation_expr("double(concordant - discordant)", "differ_a", "differ_b"),
    )
    return with_pair_names(
        result.drop("differ_a", "differ_b"), pairs, by, n=0, concordant=0, discordant=0
    )


_METHODS = {"pearson": pearson, "spearman": spearman, "kendall": kendall}


def _resolve_method(name: str, allowed: Sequence[str]) -> Callable[..., DataFrame]:
    if name not in allowed:
        raise ValueError(
            f"Unknown correlation method {name!r}; use one of {', '.join(allowed)}"
        )
    return _METHODS[name]


def correlation_matrix(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    method: str = "spearman",
) -> DataFrame:
    """Return the full symmetric correlation matrix per group, one row per cell. Each pair is computed once."""
    triangle = _resolve_method(method, list(_METHODS))(
        df, list(combinations_with_replacement(columns, 2)), by
    )
    mirror_expr = "explode(array_distinct(array(array(attribute_a, attribute_b), array(attribute_b, attribute_a))))"
    cells = with_columns(triangle, _cell=mirror_expr)
    return cells.select(
        *quote_all(by), *named(attribute_a="_cell[0]", attribute_b="_cell[1]"), "n", "r"
    )


def correlation_tests(
    df: DataFrame,
    pairs: Sequence[Pair],
    method: str = "pearson",
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Return each pair's Pearson or Spearman ``r`` with a two-sided t-test, which needs at least three rows."""
    coefficients = _resolve_method(method, ["pearson", "spearman"])(df, pairs)
    testable = with_columns(coefficients, r="IF(n >= 3, r, NULL)")
    return with_p_value(testable, correlation_two_sided("r", "n"), alpha)
