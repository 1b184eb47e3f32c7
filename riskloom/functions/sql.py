"""Helpers for building Spark SQL safely: quoted identifiers, literals and aliased expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from numbers import Integral, Real

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dollar sign is escaped because Spark substitutes ${...} even inside string literals.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name so that it parses as one identifier, even with dots, spaces or accents."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def literal(value: object) -> str:
    """Convert ``None``, a boolean, a number or a string to the equivalent SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, Integral):
        return str(int(value))
    if isinstance(value, Real):
        return (
            f"{float(value)!r}D"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    raise TypeError(f"Cannot write a {type(value).__name__} as a SQL literal")


def array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def literal_array(values: Iterable[object]) -> str:
    return array(map(literal, values))


def is_in(expression: str, values: Iterable[object]) -> str:
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "FALSE"


def any_of(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions) or 'FALSE'})"


def all_of(conditions: Iterable[str]) -> str:
    return f"({' AND '.join(conditions) or 'TRUE'})"


def balanced_sum(terms: Sequence[str]) -> str:
    """Build a sum as a balanced expression tree; a chain of hundreds of terms would overflow Spark's stack."""
    middle = len(terms) // 2
    return (
        f"({balanced_sum(terms[:middle])} + {balanced_sum(terms[middle:])})"
        if middle
        else "".join(terms) or "0"
    )


def all_not_null(columns: Iterable[str]) -> str:
    return all_of(f"{quote(name)} IS NOT NULL" for name in columns)


def over(partition_columns: Iterable[str], order: str = "") -> str:
    """Build a window clause. With ``order``, the frame runs from the partition's first row to the current row."""
    keys = ", ".join(quote_all(partition_columns))
    partition_by = f"PARTITION BY {keys}" if keys else ""
    order_by = f" ORDER BY {order} ROWS UNBOUNDED PRECEDING" if order else ""
    return f"OVER ({partition_by}{order_by})"


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL expression"`` arguments."""
    return [
        F.expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection, from ``name="SQL expression"`` arguments."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )
