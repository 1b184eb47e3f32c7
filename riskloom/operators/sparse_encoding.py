"""Sparse one-hot encoding for columns of any cardinality.

The vocabulary is a DataFrame that is indexed, stored and joined in Spark. An encoded row holds only the indices of its
active indicators, so its size does not depend on the number of levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import Literal

from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.execution import add_codegen_barrier
from riskloom.functions.scalars import lookup_value
from riskloom.functions.sql import (
    all_not_null,
    array,
    is_in,
    literal,
    literal_array,
    named,
    quote,
    with_columns,
)
from riskloom.operators.encoding import NULL_LEVEL_NAME
from riskloom.operators.lookup import join_lookup, row_size_expr
from riskloom.operators.ordering import with_row_number
from riskloom.operators.reshape import explode_exprs, numeric_columns
from riskloom.stage import Stage

ACTIVE = "active"
# A column's vocabulary is inlined into the query plan up to this size (a few dozen levels).
INLINE_BYTES = 4096
# Sentinel feature index for a column's first (reference) level, which has no indicator.
_NO_FEATURE = -1


@dataclass(eq=False)
class SparseOneHotEncoder(Stage, Estimator):
    """Fits one indicator per training level, dropping each column's first level. Rare levels are not pooled.

    Indicators are indexed from ``first_feature``, column by column. Strings sort by code point and numbers by
    value, with null last. Depending on ``unseen``, an unseen level gives a null encoding or zeros for that column.
    """

    columns: Sequence[str]
    first_feature: int = 0
    unseen: Literal["null", "zeros"] = "null"

    def _fit(self, df: DataFrame) -> SparseOneHotModel:
        long_df = explode_exprs(
            df, "_position", _level=[f"string({quote(name)})" for name in self.columns]
        )
        levels_df = long_df.select(
            *named(position="_position", level="_level")
        ).distinct()
        numeric = numeric_columns(df, exclude=())
        is_numeric = is_in(
            "position",
            (position for position, name in enumerate(self.columns) if name in numeric),
        )
        # Doubles lose precision on very large integers, so the exact bigint value breaks ties.
        sort_keys = {
            dtype: f"IF({is_numeric}, try_cast(level AS {dtype}), NULL)"
            for dtype in ("double", "bigint")
        }
        levels_df = with_columns(levels_df, is_null="level IS NULL", **sort_keys)
        indexed_df = with_row_number(
            levels_df, ["position", "is_null", *sort_keys, "level"], "number"
        ).drop("is_null", *sort_keys)

        stats_df = indexed_df.groupBy("position").agg(
            *named(levels="count(1)", size=f"sum({row_size_expr(indexed_df)})")
        )
        stats = sorted(stats_df.collect()) or [(None, 1, 0)] * len(self.columns)
        starts = list(
            accumulate(
                (num_levels - 1 for _, num_levels, _ in stats),
                initial=self.first_feature,
            )
        )
        feature_expr = f"{self.first_feature} + number - position - 1"
        feature_expr = f"IF({feature_expr} < {literal_array(starts)}[position], {_NO_FEATURE}, {feature_expr})"
        vocabulary = indexed_df.select(
            "position", "level", *named(feature=feature_expr)
        )
        return SparseOneHotModel(
            list(self.columns),
            starts,
            vocabulary,
            [size for _, _, size in stats],
            self.unseen,
        )


@dataclass(eq=False)
class SparseOneHotModel(Stage, Model):
    """Adds ``active``, the indices of a row's non-zero indicators in ascending order.

    The indicators of column ``i`` occupy ``[starts[i], starts[i + 1])``. Depending on its measured size, a column's
    vocabulary is inlined into the query plan, broadcast, or joined with skew handling for the most frequent levels.
    """

    columns: Sequence[str]
    starts: Sequence[int]
    vocabulary: DataFrame
    vocabulary_bytes: Sequence[int]
    unseen: Literal["null", "zeros"]

    @property
    def width(self) -> int:
        """The total number of features, including those before the first indicator."""
        return self.starts[-1]

    def indicators(self) -> DataFrame:
        """Return each indicator's ``feature`` index and its ``name``, formatted as ``<column>_<level>``."""
        name_expr = f"{literal_array(self.columns)}[position] || '_' || coalesce(level, {literal(NULL_LEVEL_NAME)})"
        return self.vocabulary.filter(f"feature != {_NO_FEATURE}").select(
            "feature", *named(name=name_expr)
        )

    def vector(self, leading: Sequence[str] = ()) -> Column:
        """Build a sparse Spark ML vector from the ``leading`` columns followed by the encoded indicators."""
        if len(leading) != self.starts[0]:
            raise ValueError(
                f"The indicators follow {self.starts[0]} other features, not {len(leading)}"
            )
        indices = f"concat({literal_array(range(len(leading)))}, {ACTIVE})"
        values = f"concat({array(f'double({quote(name)})' for name in leading)}, array_repeat(1D, size({ACTIVE})))"
        struct_expr = f"named_struct('type', 0, 'size', {self.width}, 'indices', {indices}, 'values', {values})"
        # Parsing JSON is the only way to build a sparse vector without leaving the JVM.
        vector_json = F.expr(
            f"to_json(named_struct('vector', nvl2({ACTIVE}, {struct_expr}, NULL)))"
        )
        return F.from_json(vector_json, StructType().add("vector", VectorUDT()))[
            "vector"
        ]

    @cached_property
    def _inlined(self) -> dict[int, dict[str | None, int]]:
        """Level-to-feature-index mappings for vocabularies small enough to inline, keyed by column position."""
        mappings = {
            position: {}
            for position, size in enumerate(self.vocabulary_bytes)
            if size <= INLINE_BYTES
        }
        for position, level, feature in self.vocabulary.filter(
            is_in("position", mappings)
        ).collect():
            mappings[position][level] = feature
        return mappings

    def _with_feature(self, df: DataFrame, position: int, output: str) -> DataFrame:
        level_expr = f"string({quote(self.columns[position])})"
        if position in self._inlined:
            feature_by_level = dict(self._inlined[position])
            null_feature = literal(feature_by_level.pop(None, None))
            return with_columns(
                df,
                **{
                    output: f"bigint(nvl2({level_expr}, {lookup_value(level_expr, feature_by_level)}, {null_feature}))"
                },
            )
        lookup_df = self.vocabulary.filter(f"position = {position}").selectExpr(
            "level AS _level", f"feature AS {output}"
        )
        joined_df = join_lookup(
            with_columns(df, _level=level_expr),
            lookup_df,
            ["_level"],
            self.vocabulary_bytes[position],
        )
        return joined_df.drop("_level")

    def _transform(self, df: DataFrame) -> DataFrame:
        df = add_codegen_barrier(df)
        feature_columns = [
            f"_feature{position}" for position in range(len(self.columns))
        ]
        for position, feature_column in enumerate(feature_columns):
            df = self._with_feature(df, position, feature_column)
        active_expr = f"array_remove({array(f'coalesce({name}, {_NO_FEATURE})' for name in feature_columns)}, {_NO_FEATURE}L)"
        if self.unseen == "null":
            active_expr = f"IF({all_not_null(feature_columns)}, {active_expr}, NULL)"
        return with_columns(df, **{ACTIVE: active_expr}).drop(
            "_level", *feature_columns
        )
