"""Numeric encoders for categorical columns. Encoders are fitted on training rows only."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame

from riskloom.execution import truncate_lineage, add_codegen_barrier
from riskloom.functions.scalars import lookup_value
from riskloom.functions.sql import any_of, is_in, literal, named, quote, with_columns
from riskloom.operators.lookup import join_lookup, estimate_size_bytes, row_size_expr
from riskloom.operators.reshape import collect_distinct_levels, text_columns
from riskloom.schema import LABEL
from riskloom.stage import Stage

NULL_LEVEL_NAME = "nan"


@dataclass(eq=False)
class LookupModel(Stage, Model):
    """Adds the encoded value of ``column`` by joining a lookup table of any size.

    Null and unseen values get ``fallback``.
    """

    column: str
    output: str
    table: DataFrame
    table_bytes: int
    fallback: float | None

    def without_fallback(self) -> LookupModel:
        """Return a copy with no fallback, for encoding the training data, where nulls stay null."""
        return replace(self, fallback=None)

    def _transform(self, df: DataFrame) -> DataFrame:
        lookup = self.table.select(
            *named(**{self.column: "level", "_encoded": "encoded"})
        )
        joined = join_lookup(df, lookup, [self.column], self.table_bytes)
        return with_columns(
            joined, **{self.output: f"coalesce(_encoded, {literal(self.fallback)})"}
        ).drop("_encoded")


@dataclass(eq=False)
class TargetEncoder(Stage, Estimator):
    """Encodes each value as its unsmoothed training default rate, and unseen values as the overall rate."""

    column: str
    output: str | None = None
    label: str = LABEL

    def _fit(self, df: DataFrame) -> LookupModel:
        label = quote(self.label)
        counts = df.groupBy(*named(level=quote(self.column))).agg(
            *named(labelled=f"count({label})", defaults=f"sum({label})")
        )
        counts = truncate_lineage(counts.filter("labelled > 0"))
        overall_rate, size_bytes = counts.selectExpr(
            "sum(defaults) / sum(labelled)", f"sum({row_size_expr(counts)})"
        ).first()
        rates = counts.filter("level IS NOT NULL").select(
            "level", *named(encoded="defaults / labelled")
        )
        return LookupModel(
            self.column,
            self.output or f"{self.column}_encoded",
            rates,
            size_bytes or 0,
            overall_rate,
        )


@dataclass(eq=False)
class CountEncoder(Stage, Estimator):
    """Encodes each value as its count in the training data, and unseen values as 0."""

    column: str
    output: str | None = None

    def _fit(self, df: DataFrame) -> LookupModel:
        counts = df.groupBy(*named(level=quote(self.column))).agg(
            *named(encoded="count(1)")
        )
        counts = truncate_lineage(counts.filter("level IS NOT NULL"))
        return LookupModel(
            self.column,
            self.output or f"{self.column}_encoded",
            counts,
            estimate_size_bytes(counts),
            0,
        )


@dataclass(eq=False)
class ManualEncoder(Stage, Transformer):
    """Encodes columns with user-defined mappings, matching values as strings.

    Null and unmapped values get ``fallback``, which is usually ``None`` for training data. Columns are
    overwritten unless a ``suffix`` is given.
    """

    maps: Mapping[str, Mapping[str, float]]
    fallback: float | None = -1
    suffix: str = ""

    def _transform(self, df: DataFrame) -> DataFrame:
        encoded_exprs = {}
        for name, mapping in self.maps.items():
            lookup_expr = lookup_value(
                f"string({quote(name)})",
                {str(level): value for level, value in mapping.items()},
            )
            encoded_exprs[name + self.suffix] = (
                f"coalesce({lookup_expr}, {literal(self.fallback)}, int(NULL))"
            )
        return with_columns(df, **encoded_exprs)


@dataclass(eq=False)
class BinaryEncoder(Stage, Transformer):
    """Adds a flag that is 0 for the ``usual`` value and 1 for anything else, including null."""

    column: str
    output: str
    usual: object = "yes"

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_columns(
            df,
            **{
                self.output: f"IF({quote(self.column)} <=> {literal(self.usual)}, 0, 1)"
            },
        )


@dataclass(eq=False)
class OneHotEncoder(Stage, Estimator):
    """Learns an indicator for every training level of each column, dropping the first in sorted order.

    Defaults to all string columns. With ``null_is_level``, null is the last level; otherwise it is
    encoded as all zeros. ``unseen`` controls whether unseen levels give all zeros or fail the job.
    """

    columns: Sequence[str] | None = None
    suffix: str = ""
    null_is_level: bool = False
    unseen: Literal["zeros", "error"] = "zeros"

    def _fit(self, df: DataFrame) -> OneHotModel:
        columns = text_columns(df) if self.columns is None else list(self.columns)
        levels = {
            name: [
                level
                for level in column_levels
                if level is not None or self.null_is_level
            ]
            for name, column_levels in collect_distinct_levels(df, columns).items()
        }
        return OneHotModel(levels, self.suffix, self.null_is_level, self.unseen)


@dataclass(eq=False)
class OneHotModel(Stage, Model):
    """Replaces each column with its 0/1 indicators, named ``<column>_<level><suffix>``."""

    levels: dict[str, list[str | None]]
    suffix: str
    null_is_level: bool
    unseen: Literal["zeros", "error"]

    def indicators(self, column: str | None = None) -> list[str]:
        """Return the indicator column names for one column, or for all columns in order."""
        return [
            f"{name}_{NULL_LEVEL_NAME if level is None else level}{self.suffix}"
            for name, levels in self.levels.items()
            if column in (None, name)
            for level in levels[1:]
        ]

    def has_unseen_level(self) -> str:
        """Return a SQL condition matching unencoded rows that have a level not seen in training."""
        return any_of(map(self._is_unseen, self.levels))

    def _is_unseen(self, column: str) -> str:
        levels = self.levels[column]
        is_known = is_in(
            f"string({quote(column)})", (level for level in levels if level is not None)
        )
        null_is_unseen = self.null_is_level and None not in levels
        return f"IF({quote(column)} IS NULL, {literal(null_is_unseen)}, NOT {is_known})"

    def _transform(self, df: DataFrame) -> DataFrame:
        name_counts = Counter(
            name.lower() for name in [*df.columns, *self.indicators()]
        )
        if duplicates := [name for name, count in name_counts.items() if count > 1]:
            raise ValueError(
                f"Indicator names would not be unique: {', '.join(duplicates)}"
            )
        df, indicator_exprs = add_codegen_barrier(df), {}
        for column, levels in self.levels.items():
            string_expr = f"string({quote(column)})"
            for name, level in zip(self.indicators(column), levels[1:]):
                indicator_exprs[name] = f"int({string_expr} <=> {literal(level)})"
            if self.unseen == "error":
                message = f"concat({literal(f'Unseen level of {column}: ')}, coalesce({string_expr}, 'null'))"
                df = df.filter(
                    f"assert_true(NOT {self._is_unseen(column)}, {message}) IS NULL"
                )
        return with_columns(df, **indicator_exprs).drop(*self.levels)
