"""Outlier detection rules that are fitted on one table and can be applied to any batch or streaming DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import DataFrame

from riskloom.functions.sql import (
    all_of,
    any_of,
    array,
    literal,
    named,
    quote,
    quote_all,
    with_columns,
)
from riskloom.operators.quantiles import (
    HIGH_FENCE,
    LOW_FENCE,
    rank_values,
    summarize,
    value_counts,
)
from riskloom.operators.reshape import numeric_exprs, stack_tables
from riskloom.schema import LABEL, ROW_ID
from riskloom.stage import Stage

_NO_FENCES = (None, None)


@dataclass(eq=False)
class Fences(Stage, Model):
    """Lower and upper bounds (fences) per column. A row is an outlier if any value is strictly outside them.

    Missing values and columns without bounds are ignored. ``transform`` adds an ``outlier`` column.
    """

    limits: dict[str, tuple[float | None, float | None]]

    def only(self, columns: Sequence[str]) -> Fences:
        """Return a copy of this rule restricted to ``columns``."""
        return Fences({name: self.limits[name] for name in columns})

    def _operands(self) -> list[tuple[str, str, str, str]]:
        """Return each column's name and the SQL expressions for its value, lower bound and upper bound."""
        return [
            (
                name,
                f"nanvl({quote(name)}, NULL)",
                f"double({literal(low)})",
                f"double({literal(high)})",
            )
            for name, (low, high) in self.limits.items()
        ]

    @property
    def condition(self) -> str:
        """SQL predicate that matches outlier rows. Never evaluates to null."""
        out_of_bounds = any_of(
            f"{value} < {low} OR {value} > {high}"
            for _, value, low, high in self._operands()
        )
        return f"coalesce({out_of_bounds}, FALSE)"

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_columns(df, outlier=self.condition)

    def outliers(self, df: DataFrame) -> DataFrame:
        return df.filter(self.condition)

    def cleaned(self, df: DataFrame) -> DataFrame:
        return df.filter(f"NOT {self.condition}")

    def breaches(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return one row per out-of-bounds value, with ``attribute``, ``observed``, ``side`` and ``fence``."""
        checks = array(
            f"struct({literal(name)} AS attribute, {quote(name)} AS observed, "
            f"CASE WHEN {value} < {low} THEN 'low' WHEN {value} > {high} THEN 'high' END AS side, "
            f"IF({value} < {low}, {low}, {high}) AS fence)"
            for name, value, low, high in self._operands()
        )
        return (
            self.outliers(df)
            .selectExpr(*quote_all(keep_columns), f"inline({checks})")
            .filter("side IS NOT NULL")
        )


def zscore_fences(
    df: DataFrame, columns: Sequence[str], threshold: float = 3.0
) -> Fences:
    """Fit fences at ``threshold`` sample standard deviations from each mean. Constant columns have no fences."""
    bound_exprs = {}
    for name, value in numeric_exprs(df, columns).items():
        margin = f"{literal(threshold)} * stddev_samp({value})"
        bound_exprs[name] = (
            f"IF(min({value}) < max({value}), array(avg({value}) - {margin}, avg({value}) + {margin}), NULL)"
        )
    bounds = df.agg(*named(**bound_exprs)).first()
    return Fences({name: tuple(bounds[name] or _NO_FENCES) for name in columns})


def quartile_fences(df: DataFrame, columns: Sequence[str]) -> Fences:
    """Fit Tukey's fences at 1.5 * IQR beyond each column's exact first and third quartiles."""
    summary = summarize(
        rank_values(value_counts(df, columns), ["attribute"]), ["attribute"]
    )
    bounds = {
        name: (low, high)
        for name, low, high in summary.selectExpr(
            "attribute", LOW_FENCE, HIGH_FENCE
        ).collect()
    }
    return Fences({name: bounds.get(name, _NO_FENCES) for name in columns})


def _count_members(
    df: DataFrame, memberships: Mapping[str, str], labels: Mapping[str, str]
) -> DataFrame:
    row_sets = [
        (name, condition, labels[name]) for name, condition in memberships.items()
    ]
    row_sets.append(("common", all_of(memberships.values()), row_sets[0][2]))
    counts = array(
        f"struct({literal(name)} AS row_set, count_if({condition}) AS n, count_if({condition} AND {label} = 1) AS defaults)"
        for name, condition, label in row_sets
    )
    return df.agg(*named(counts=counts)).selectExpr("inline(counts)")


def table_overlap(
    tables: Mapping[str, DataFrame], label: str = LABEL, id_column: str = ROW_ID
) -> DataFrame:
    """Count rows and defaults per table and for the ids ``'common'`` to all, which use the first table's labels."""
    memberships = {name: f"in{index}" for index, name in enumerate(tables)}
    labels = {name: f"label{index}" for index, name in enumerate(tables)}
    unioned = stack_tables(
        {
            name: df.select(*quote_all([id_column, label]))
            for name, df in tables.items()
        },
        "_table",
    )
    per_id = unioned.groupBy(quote(id_column)).agg(
        *named(
            **{
                memberships[name]: f"bool_or(_table = {literal(name)})"
                for name in tables
            }
        ),
        *named(
            **{
                labels[name]: f"max(IF(_table = {literal(name)}, {quote(label)}, NULL))"
                for name in tables
            }
        ),
    )
    return _count_members(per_id, memberships, labels)


def rule_overlap(
    df: DataFrame, rules: Mapping[str, Fences], label: str = LABEL
) -> DataFrame:
    """Compute ``table_overlap`` for the outliers that each rule flags in one table, without shuffling rows."""
    conditions = {name: rule.condition for name, rule in rules.items()}
    return _count_members(df, conditions, dict.fromkeys(rules, quote(label)))
