"""Exact quartiles and moments for groups of any size, computed from value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import literal, named, quote_all, with_columns
from riskloom.operators.ordering import running_totals
from riskloom.operators.reshape import aggregate_values, numeric_exprs

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5
LOW_FENCE = f"(q1 - {literal(IQR_MULTIPLIER)} * (q3 - q1))"
HIGH_FENCE = f"(q3 + {literal(IQR_MULTIPLIER)} * (q3 - q1))"


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n``) per group, ``attribute`` and finite ``value``."""
    return aggregate_values(df, numeric_exprs(df, columns), by, n="count(1)")


def rank_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the running totals that ``summarize`` needs, ordered by ``value`` within each group."""
    return running_totals(
        with_columns(counts, mass="double(value) * n"), keys, "value", ["n", "mass"]
    )


def quantile(probability: float) -> str:
    """Return a SQL aggregate over ranked values for the quantile interpolated at position ``p * (n - 1)``."""
    position = f"({literal(probability)} * (n_total - 1))"
    lower = f"double(max(IF(n_before <= floor({position}), value, NULL)))"
    upper = f"double(max(IF(n_before <= ceil({position}), value, NULL)))"
    return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"


def summarize(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles per group from ``rank_values`` output."""
    sum_of_squares = (
        "IF(count(1) = 1, 0D, sum(n * pow(value - mass_total / n_total, 2)))"
    )
    return ranked.groupBy(*quote_all(keys)).agg(
        *named(
            n="sum(n)",
            mean="sum(mass) / sum(n)",
            std=f"sqrt(try_divide({sum_of_squares}, sum(n) - 1))",
            min_value="min(value)",
            **{name: quantile(probability) for name, probability in QUARTILES.items()},
            max_value="max(value)",
        )
    )
