"""Rank-based and mean-based tests for differences in a numeric column across categorical levels.

For two-sample statistics, the first level is the one with the smallest row id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame

from riskloom.execution import create_literal_df
from riskloom.functions.sql import (
    array,
    literal,
    named,
    over,
    quote,
    quote_all,
    with_columns,
)
from riskloom.functions.tails import (
    DEFAULT_ALPHA,
    chi_square_upper,
    f_upper,
    normal_two_sided,
    t_two_sided,
    with_p_value,
)
from riskloom.operators.ordering import running_totals
from riskloom.operators.ranks import centred_rank, rank_rows
from riskloom.operators.reshape import (
    aggregate_values,
    categorical_exprs,
    numeric_exprs,
    fill_missing_attributes,
)
from riskloom.schema import ROW_ID

_PAIR_KEYS = ("coded_attribute", "numeric_attribute")

# Mann-Whitney statistics, derived from the first level's centred rank sum and the sum of all squared centred ranks.
_U = "IF(rank_squares > 0 AND least(n_first, n_second) > 0, first_ranks + n_first / 2D * n_second, NULL)"
_U_STDDEV = "sqrt(rank_squares * n_first / (n_first + n_second) * n_second / (n_first + n_second - 1))"
_U_P_VALUE = normal_two_sided(
    f"IF({_U} IS NULL, NULL, greatest(abs(first_ranks) - 0.5D, 0D) / {_U_STDDEV})"
)


def mann_whitney(
    df: DataFrame,
    columns: Sequence[str],
    group: str,
    alpha: float = DEFAULT_ALPHA,
    id_column: str = ROW_ID,
) -> DataFrame:
    """Compute the Mann-Whitney ``u`` for each column, comparing the first level of ``group`` with the rest.

    The two-sided p-value uses the normal approximation with tie and continuity corrections. Both
    groups' counts are aggregated per distinct value, which avoids ranking individual rows.
    """
    group_column = quote(group)
    df = df.filter(f"{group_column} IS NOT NULL")
    first_level = literal(
        df.selectExpr(f"min_by({group_column}, {quote(id_column)})").first()[0]
    )
    counts = aggregate_values(
        df,
        numeric_exprs(df, columns),
        n="count(1)",
        in_first=f"count_if({group_column} = {first_level})",
    )
    rank_sums = (
        running_totals(counts, ["attribute"], "value", ["n"])
        .groupBy("attribute")
        .agg(
            *named(
                n_first="sum(in_first)",
                n_second="sum(n - in_first)",
                first_ranks=f"sum(in_first * {centred_rank('n')})",
                rank_squares=f"sum(n * pow({centred_rank('n')}, 2))",
            )
        )
    )
    rank_sums = fill_missing_attributes(rank_sums, columns, n_first=0, n_second=0)
    first_level_expr = (
        f"CAST({first_level} AS {df.schema[group].dataType.simpleString()})"
    )
    return with_p_value(
        with_columns(rank_sums, first_level=first_level_expr, u=_U), _U_P_VALUE, alpha
    ).select(
        "attribute", "first_level", "n_first", "n_second", "u", "p_value", "significant"
    )


def _aggregate_by_level(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    id_column: str,
    build_agg_exprs: Callable[[str], str],
) -> DataFrame:
    """Return ``first_row`` and the aggregates from ``build_agg_exprs`` for each column pair and level."""
    entries = array(
        f"struct({literal(name)} AS numeric_attribute, {build_agg_exprs(name)})"
        for name in numeric
    )
    level_stats = aggregate_values(
        df,
        categorical_exprs(df, categorical),
        first_row=f"min({quote(id_column)})",
        entries=entries,
    )
    return level_stats.selectExpr(
        "attribute AS coded_attribute", "first_row", "inline(entries)"
    )


def _compute_rank_sums(
    df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], id_column: str
) -> DataFrame:
    """Compute the tie-corrected Kruskal-Wallis ``h`` and the inputs to ``_U`` for each column pair."""
    not_null_conditions = [f"{quote(name)} IS NOT NULL" for name in categorical]
    ranked = rank_rows(
        df.select(*quote_all(sorted({id_column, *categorical, *numeric}))),
        numeric,
        not_null_conditions,
    )

    def build_rank_exprs(name: str) -> str:
        rank = f"{ranked.ranks[name]}[_position]"
        return (
            f"count({rank}) AS n, sum({rank}) AS ranks, sum({rank} * {rank}) AS squares"
        )

    level_stats = _aggregate_by_level(
        ranked.rows, categorical, numeric, id_column, build_rank_exprs
    ).filter("n > 0")
    return level_stats.groupBy(*_PAIR_KEYS).agg(
        *named(
            n="sum(n)",
            levels="count(1)",
            h="IF(count(1) > 1, (sum(n) - 1) * try_divide(sum(ranks * ranks / n), sum(squares)), NULL)",
            n_first="min_by(n, first_row)",
            n_second="max_by(n, first_row)",
            first_ranks="min_by(ranks, first_row)",
            rank_squares="sum(squares)",
        )
    )


def kruskal_wallis(
    df: DataFrame,
    columns: Sequence[str],
    group: str,
    alpha: float = DEFAULT_ALPHA,
    id_column: str = ROW_ID,
) -> DataFrame:
    """Compute the Kruskal-Wallis ``h`` for each column across any number of ``group`` levels."""
    rank_sums = _compute_rank_sums(df, [group], columns, id_column)
    results = rank_sums.select(
        *named(attribute="numeric_attribute"), "n", "levels", "h"
    )
    results = fill_missing_attributes(results, columns, n=0, levels=0)
    return with_p_value(results, chi_square_upper("h", "levels - 1"), alpha)


def rank_tests(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    alpha: float = DEFAULT_ALPHA,
    id_column: str = ROW_ID,
) -> DataFrame:
    """Run a nonparametric test on every pair of categorical and numeric columns.

    Uses Mann-Whitney for two levels and Kruskal-Wallis for more. Pairs with fewer than two are omitted.
    """
    results = with_columns(
        _compute_rank_sums(df, categorical, numeric, id_column).filter("levels > 1"),
        test="IF(levels = 2, 'mann_whitney', 'kruskal_wallis')",
        statistic=f"IF(levels = 2, {_U}, h)",
    )
    p_value_expr = (
        f"IF(levels = 2, {_U_P_VALUE}, {chi_square_upper('h', 'levels - 1')})"
    )
    return with_p_value(results, p_value_expr, alpha).select(
        *_PAIR_KEYS,
        "n",
        *named(levels="int(levels)"),
        "test",
        "statistic",
        "p_value",
        "significant",
    )


def mean_tests(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    alpha: float = DEFAULT_ALPHA,
    id_column: str = ROW_ID,
) -> DataFrame:
    """Test every pair of categorical and numeric columns for a difference in group means.

    Uses Welch's t-test for two levels and one-way ANOVA otherwise. Only levels with nonzero
    variance are included; if fewer than two remain, ``test`` is ``'none'``.
    """
    value_exprs = numeric_exprs(df, numeric)

    def build_moment_exprs(name: str) -> str:
        value = value_exprs[name]
        moments = f"struct(count({value}) AS n, avg({value}) AS mean, var_samp({value}) AS variance)"
        return f"IF(min({value}) < max({value}), {moments}, NULL) AS moments"

    level_stats = with_columns(
        _aggregate_by_level(
            df, categorical, numeric, id_column, build_moment_exprs
        ).select(*_PAIR_KEYS, "first_row", "moments.*"),
        grand_mean=f"sum(n * mean) {over(_PAIR_KEYS)} / sum(n) {over(_PAIR_KEYS)}",
    )
    mean_square_between = "try_divide(sum(n * pow(mean - grand_mean, 2)), count(n) - 1)"
    mean_square_within = "sum((n - 1) * variance) / sum(n - 1)"
    statistics = level_stats.groupBy(*_PAIR_KEYS).agg(
        *named(
            levels="int(count(1))",
            valid_groups="int(count(n))",
            t="try_divide(min_by(mean, first_row) - max_by(mean, first_row), sqrt(sum(variance / n)))",
            t_dof="try_divide(pow(sum(variance / n), 2), sum(pow(variance / n, 2) / (n - 1)))",
            f=f"try_divide({mean_square_between}, {mean_square_within})",
            f_dof="sum(n - 1)",
        )
    )
    pairs = create_literal_df(
        df.sparkSession,
        product(categorical, numeric),
        "coded_attribute string, numeric_attribute string",
    )
    results = with_columns(
        pairs.join(statistics, list(_PAIR_KEYS), "left").fillna(
            {"levels": 0, "valid_groups": 0}
        ),
        test="CASE WHEN valid_groups < 2 THEN 'none' WHEN levels = 2 THEN 'welch_t' ELSE 'anova' END",
        statistic="IF(levels = 2, t, f)",
    )
    p_value_expr = f"IF(levels = 2, {t_two_sided('t', 't_dof')}, {f_upper('f', 'valid_groups - 1', 'f_dof')})"
    return with_p_value(results, p_value_expr, alpha).drop("t", "t_dof", "f", "f_dof")
