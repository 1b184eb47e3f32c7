"""Fit multiple linear support vector machines in shared passes over a large table.

Spark ML caches a copy of the data for each fit and scans it on the order of a hundred times. The hinge loss is the
limit of a log loss whose margin and coefficients are scaled up together (Zhang et al., 2003). ``newton`` can therefore
reach the same optimum from blocks shared by all fits, by progressively reducing the smoothing of the hinge loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from riskloom.models import newton
from riskloom.models.learners import Learner, SupportVectorMachine, linear_svm

# Smoothing schedule: each stage smooths the hinge over a width of about 1 / margin.
MARGINS = (1, 4, 16, 64, 256, 1024, 4096)

# A fit advances to the next margin when its step would change no row's decision value by more than this fraction of
# the smoothing width.
_TOLERANCE = 0.5


def can_fit(learner: Learner) -> bool:
    """Return whether the learner is a linear SVM with default settings apart from ``c``, so any solver may be used."""
    return (
        isinstance(learner, SupportVectorMachine)
        and {**learner.settings, "c": 1} == linear_svm(c=1).settings
    )


def solve(
    blocks_df: DataFrame, problems: Sequence[newton.Problem]
) -> list[newton.Solution]:
    """Solve each problem using the hinge loss instead of the log loss."""
    coefs = [problem.start for problem in problems]
    for margin in MARGINS:
        smoothed_problems = [
            replace(
                problem,
                penalty=problem.penalty / margin,
                start=coef * margin,
                margin=margin,
                tolerance=_TOLERANCE,
            )
            for problem, coef in zip(problems, coefs)
        ]
        solutions = newton.solve(blocks_df, smoothed_problems)
        coefs = [solution.coefficients / margin for solution in solutions]
    return [
        solution._replace(coefficients=coef, covariance=None)
        for solution, coef in zip(solutions, coefs)
    ]


def as_model(estimator: LinearSVC, solution: newton.Solution) -> LinearSVCModel:
    """Convert a solution to a standard Spark ML model with the estimator's column params."""
    intercept, *coefficients = solution.coefficients.tolist()
    java_class = "org.apache.spark.ml.classification.LinearSVCModel"
    java_model = estimator._new_java_obj(
        java_class, estimator.uid, Vectors.dense(coefficients), intercept
    )
    return estimator._copyValues(LinearSVCModel(java_model))
