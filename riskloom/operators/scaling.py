"""Scalers that are fitted on training data and operate on individual columns rather than vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from riskloom.functions.scalars import finite_or_null
from riskloom.functions.sql import literal, named, quote, quote_all, with_columns
from riskloom.schema import LABEL, ROW_ID
from riskloom.stage import Stage

# Maps each column to the offset to subtract and the unit to divide by.
Scaling = Mapping[str, tuple[float | None, float]]


def scaled_column_expr(name: str, scaling: Scaling) -> str:
    """Return an expression that casts a column to double and scales it if it is in ``scaling``."""
    value_expr = f"double({quote(name)})"
    if name not in scaling:
        return value_expr
    offset, unit = scaling[name]
    return f"(({value_expr} - {literal(offset)}) / {literal(unit)})"


@dataclass(eq=False)
class ScalingModel(Stage, Model):
    """Replaces each column with ``(value - offset) / unit``. Values are not clipped and nulls are preserved."""

    scaling: Scaling

    def rounded(self, digits: int = 11) -> ScalingModel:
        """Return a copy with rounded offsets and units, since their trailing digits depend on summation order."""

        def round_significant(value: float | None) -> float | None:
            return value and float(f"{value:.{digits}g}")

        return ScalingModel(
            {
                name: (round_significant(offset), round_significant(unit))
                for name, (offset, unit) in self.scaling.items()
            }
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_columns(
            df,
            **{name: scaled_column_expr(name, self.scaling) for name in self.scaling},
        )


def _fit_scaling(
    df: DataFrame, columns: Sequence[str], offset: str, unit: str
) -> ScalingModel:
    """Compute the ``offset`` and ``unit`` aggregates for each column ``{x}``. Constant columns get a unit of 1."""
    if not columns:
        return ScalingModel({})
    template = f"array({offset}, IF(min({{x}}) < max({{x}}), {unit}, 1D))"
    stats = df.agg(
        *named(
            **{name: template.format(x=finite_or_null(quote(name))) for name in columns}
        )
    ).first()
    return ScalingModel({name: tuple(stats[name]) for name in columns})


@dataclass(eq=False)
class MinMaxScaler(Stage, Estimator):
    """Maps each column's training minimum to 0 and its training maximum to 1."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> ScalingModel:
        return _fit_scaling(
            df, self.columns, offset="min({x})", unit="max({x}) - min({x})"
        )


@dataclass(eq=False)
class StandardScaler(Stage, Estimator):
    """Standardises each column to a mean of 0 and a population standard deviation of 1 on the training data."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> ScalingModel:
        return _fit_scaling(df, self.columns, offset="avg({x})", unit="stddev_pop({x})")


@dataclass(eq=False)
class FeatureProjector(Stage, Estimator):
    """Selects a model's feature columns, casting the encoded ``categorical`` columns to integers.

    With ``scale``, the ``numeric`` columns are min-max scaled unless ``for_trees`` is set, since tree
    splits are scale-invariant. Any ``keep`` columns present in the input are retained before the features.
    """

    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    scale: bool = False
    for_trees: bool = False
    keep: Sequence[str] = (ROW_ID, LABEL)

    def _fit(self, df: DataFrame) -> FeatureProjectorModel:
        scaler = MinMaxScaler(
            self.numeric if self.scale and not self.for_trees else ()
        ).fit(df)
        return FeatureProjectorModel(
            self.numeric, self.categorical, self.keep, scaler.scaling
        )


@dataclass(eq=False)
class FeatureProjectorModel(Stage, Model):
    """Applies the projection fitted by ``FeatureProjector``."""

    numeric: Sequence[str]
    categorical: Sequence[str]
    keep: Sequence[str]
    scaling: Scaling

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *quote_all(name for name in self.keep if name in df.columns),
            *named(
                **{
                    name: scaled_column_expr(name, self.scaling)
                    for name in self.numeric
                }
            ),
            *named(**{name: f"int({quote(name)})" for name in self.categorical}),
        )
