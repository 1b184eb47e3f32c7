"""SQL expressions for p-values, using special functions from the Commons Math library bundled with Spark.

Every function returns null for a null argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions.sql import all_of, literal, with_columns

DEFAULT_ALPHA = 0.05
MIN_P_VALUE = 1e-300
# At or above this many denominator degrees of freedom, the chi-square limit of the F distribution
# is more accurate than the beta function.
_ASYMPTOTIC_DOF = 10**10


def _call_special_function(function: str, *arguments: str) -> str:
    class_name, method = function.split(".")
    double_args = ", ".join(f"double({argument})" for argument in arguments)
    args_not_null = all_of(f"({argument}) IS NOT NULL" for argument in arguments)
    call = f"reflect('org.apache.commons.math3.special.{class_name}', '{method}', {double_args})"
    return f"IF({args_not_null}, double({call}), NULL)"


def normal_two_sided(z: str) -> str:
    return _call_special_function("Erf.erfc", f"abs({z}) / sqrt(2D)")


def chi_square_upper(statistic: str, dof: str) -> str:
    return _call_special_function(
        "Gamma.regularizedGammaQ", f"({dof}) / 2D", f"({statistic}) / 2D"
    )


def f_upper(statistic: str, numerator_dof: str, denominator_dof: str) -> str:
    dfn = f"({numerator_dof})"
    dfd = f"({denominator_dof})"
    beta_x = f"try_divide({dfd}, {dfd} + {dfn} * ({statistic}))"
    exact = _call_special_function(
        "Beta.regularizedBeta", beta_x, f"{dfd} / 2D", f"{dfn} / 2D"
    )
    return f"IF({dfd} < {_ASYMPTOTIC_DOF}, {exact}, {chi_square_upper(f'{dfn} * ({statistic})', dfn)})"


def t_two_sided(t: str, dof: str) -> str:
    return f_upper(f"pow({t}, 2)", "1", dof)


def correlation_two_sided(r: str, n: str) -> str:
    """Return the two-sided t-test p-value for correlation ``r`` over ``n`` rows; 0 for a perfect correlation."""
    squared_t = f"try_divide(pow({r}, 2) * ({n} - 2), (1D - {r}) * (1D + {r}))"
    return f"IF(abs({r}) = 1, 0D, {f_upper(squared_t, '1', f'{n} - 2')})"


def with_p_value(
    df: DataFrame, p_value_expr: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Add ``p_value``, which is 0 on underflow, and ``significant``, which is never null."""
    return with_columns(
        with_columns(df, p_value=p_value_expr),
        p_value=f"IF(p_value < {literal(MIN_P_VALUE)}, 0D, p_value)",
        significant=f"coalesce(p_value < {literal(alpha)}, FALSE)",
    )
