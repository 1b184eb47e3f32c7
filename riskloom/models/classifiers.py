"""Fitted classifiers that add ``score`` and ``prediction`` (1 when the score exceeds 0.5).

Both columns are null for rows with a missing feature. Models apply scaling internally, so they take
the same input columns they were trained on and leave them unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.execution import add_codegen_barrier, create_literal_df
from riskloom.functions.scalars import sigmoid
from riskloom.functions.sql import array, literal, balanced_sum, with_columns
from riskloom.operators.scaling import Scaling, scaled_column_expr
from riskloom.stage import Stage

# Temporary input and output columns for Spark ML estimators, named to avoid collisions with the caller's columns.
WORKING_COLUMNS = {
    "featuresCol": "_features",
    "predictionCol": "_prediction",
    "rawPredictionCol": "_raw_prediction",
    "probabilityCol": "_probability",
}


def feature_vector(features: Sequence[str], scaling: Scaling) -> Column:
    """Assemble the scaled features into a Spark ML vector, filling nulls with 0."""
    values = array(
        f"coalesce({scaled_column_expr(name, scaling)}, 0D)" for name in features
    )
    return array_to_vector(F.expr(values)).alias(WORKING_COLUMNS["featuresCol"])


@dataclass(eq=False)
class LogitModel(Stage, Model):
    """A logistic regression model whose coefficients apply to the features after ``scaling``."""

    features: Sequence[str]
    scaling: Scaling
    intercept: float
    coefficients: Sequence[float]

    def importances(self) -> dict[str, float]:
        return dict(zip(self.features, map(abs, self.coefficients)))

    def _transform(self, df: DataFrame) -> DataFrame:
        terms = [
            f"{literal(coefficient)} * {scaled_column_expr(name, self.scaling)}"
            for name, coefficient in zip(self.features, self.coefficients)
        ]
        scored_df = with_columns(
            df,
            score=f"nanvl({sigmoid(balanced_sum([literal(self.intercept), *terms]))}, NULL)",
        )
        return with_columns(scored_df, prediction="int(score > 0.5D)")


@dataclass(eq=False)
class SparkModel(Stage, Model):
    """A fitted Spark ML model, together with the names and scaling of its features."""

    features: Sequence[str]
    scaling: Scaling
    model: Model

    def importances(self) -> dict[str, float]:
        """Return normalized impurity-based importances for trees, or absolute coefficients for linear models."""
        for attr in ("featureImportances", "coefficients"):
            if hasattr(type(self.model), attr):
                return dict(
                    zip(
                        self.features, abs(getattr(self.model, attr).toArray()).tolist()
                    )
                )
        raise TypeError(
            f"A {type(self.model).__name__} has neither feature importances nor coefficients"
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.model.transform(
            add_codegen_barrier(df).select(
                "*", feature_vector(self.features, self.scaling)
            )
        )
        prediction = "int(score > 0.5D)"
        if self.model.hasParam("probabilityCol"):
            score = vector_to_array("_probability")[1]
        elif isinstance(self.model, RegressionModel):
            score = F.expr("least(greatest(_prediction, 0D), 1D)")
        else:
            score = F.expr("double(NULL)")
            prediction = "int(_prediction)"
        has_all_features = f"nanvl({balanced_sum([scaled_column_expr(name, {}) for name in self.features])}, NULL) IS NOT NULL"
        return with_columns(
            scored_df.withColumn("score", score),
            score=f"IF({has_all_features}, score, NULL)",
            prediction=f"IF({has_all_features}, {prediction}, NULL)",
        ).drop(*WORKING_COLUMNS.values())


Classifier = LogitModel | SparkModel


def rank_features(spark: SparkSession, model: Classifier) -> DataFrame:
    """Return a model's features with their ``importance`` and rank (``place``), most important first."""
    ranking = sorted(model.importances().items(), key=lambda item: (-item[1], item[0]))
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranking, 1)
    ]
    return create_literal_df(
        spark, rows, "feature string, importance double, place int"
    )
