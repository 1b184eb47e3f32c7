"""Detect redundant features before model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import literal, named, over, with_columns
from riskloom.functions.tails import DEFAULT_ALPHA, correlation_two_sided, with_p_value
from riskloom.operators.contingency import chi_square_tests
from riskloom.operators.correlation import pearson
from riskloom.operators.group_tests import rank_tests
from riskloom.operators.reshape import PAIR_KEYS, sorted_pairs, stack_tables
from riskloom.operators.wide_correlation import STRONG_CORRELATION
from riskloom.schema import LABEL, ROW_ID


def find_redundant_pairs(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    threshold: float = STRONG_CORRELATION,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Return numeric pairs correlated above ``threshold`` and significantly dependent categorical pairs.

    ``statistic`` is the absolute Pearson correlation when ``kind`` is ``'numeric'`` and the chi-square
    statistic when it is ``'coded'``. Categorical columns missing from ``df`` are skipped.
    """
    results_by_kind = {}
    if numeric_pairs := sorted_pairs(numeric):
        correlated_df = pearson(df, numeric_pairs).filter(
            f"abs(r) > {literal(threshold)}"
        )
        results_by_kind["numeric"] = correlated_df.select(
            *PAIR_KEYS, "n", *named(statistic="abs(r)")
        )
    if categorical_pairs := sorted_pairs(
        name for name in categorical if name in df.columns
    ):
        dependent_df = chi_square_tests(df, categorical_pairs, alpha).filter(
            "significant"
        )
        results_by_kind["coded"] = dependent_df.select(
            *PAIR_KEYS, "n", *named(statistic="chi2")
        )
    if not results_by_kind:
        raise ValueError("At least two numeric or two categorical columns are needed")
    return stack_tables(results_by_kind, "kind")


def rank_dependent_numerics(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    label: str = LABEL,
    alpha: float = DEFAULT_ALPHA,
    id_column: str = ROW_ID,
) -> DataFrame:
    """Rank numeric columns that depend on another feature by their absolute correlation with the label.

    ``numeric_links`` counts a column's significant Pearson tests and ``coded_links`` its
    significant rank tests. Of two dependent columns, prefer the one with the lower ``place``.
    """
    correlations_df = with_p_value(
        pearson(df, [*sorted_pairs(numeric), *((name, label) for name in numeric)]),
        correlation_two_sided("IF(n >= 3, r, NULL)", "n"),
        alpha,
    )
    is_label_pair = f"attribute_b = {literal(label)}"
    numeric_links_df = correlations_df.select(
        *named(
            attribute=f"explode(IF({is_label_pair}, array(attribute_a), array(attribute_a, attribute_b)))",
            numeric_link=f"significant AND NOT {is_label_pair}",
            abs_r=f"IF({is_label_pair}, abs(r), NULL)",
        )
    )
    categorical_links_df = rank_tests(
        df, categorical, numeric, alpha, id_column
    ).select(*named(attribute="numeric_attribute", coded_link="significant"))
    dependent_df = (
        numeric_links_df.unionByName(categorical_links_df, allowMissingColumns=True)
        .groupBy("attribute")
        .agg(
            *named(
                numeric_links="int(count_if(numeric_link))",
                coded_links="int(count_if(coded_link))",
                abs_r="max(abs_r)",
            )
        )
        .filter("numeric_links + coded_links > 0")
    )
    # An unpartitioned window is safe here: at most one row per numeric column remains.
    return with_columns(
        dependent_df,
        place=f"row_number() {over([], 'abs_r DESC NULLS LAST, attribute')}",
    )
