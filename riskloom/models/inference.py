"""Compute the coefficient table of an unpenalised logistic regression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import suppress

import numpy as np
from pyspark.sql import DataFrame

from riskloom.execution import create_literal_df
from riskloom.functions.sql import literal, with_columns
from riskloom.functions.tails import normal_two_sided, with_p_value
from riskloom.models.learners import Logit
from riskloom.models.training import NoTrainingRows, TrainingSet, Trial

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.959964


def coefficient_table(
    df: DataFrame, features: Sequence[str], scaled: Sequence[str] = ()
) -> DataFrame:
    """Return each term's maximum-likelihood coefficient, Wald test and 95% confidence interval.

    ``scaled`` features are min-max scaled first. All statistics are null when the likelihood has no
    unique finite maximum, for example with a constant feature or perfect separation.
    """
    terms = ["intercept", *features]
    rows = [(term, None, None) for term in terms]
    with suppress(NoTrainingRows), TrainingSet(df, features) as training_set:
        (solution,) = training_set.solve_logits(
            [Trial(Logit(c=math.inf, scaled=scaled), features)]
        )
        if solution.covariance is not None:
            rows = zip(
                terms,
                solution.coefficients.tolist(),
                np.sqrt(np.diag(solution.covariance)).tolist(),
            )
    coefficients_df = create_literal_df(
        df.sparkSession, rows, "term string, coefficient double, std_error double"
    )
    wald_df = with_p_value(
        with_columns(coefficients_df, z="coefficient / std_error"),
        normal_two_sided("z"),
    )
    return with_columns(
        wald_df.drop("significant"),
        ci_low=f"coefficient - {literal(Z_95)} * std_error",
        ci_high=f"coefficient + {literal(Z_95)} * std_error",
    )
