"""Scalar expressions that return null for undefined results instead of failing on invalid input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from riskloom.functions.sql import literal


def is_finite(expression: str) -> str:
    """Check that a value is finite, using a third of the generated code of a null check on ``finite_or_null``."""
    return f"abs(double({expression})) < double('inf')"


def finite_or_null(expression: str) -> str:
    """Cast the value to double, replacing NaN and infinite values with null."""
    return f"IF({is_finite(expression)}, double({expression}), NULL)"


def parse_strict_integer(text: str) -> str:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer; return null for anything else."""
    return rf"IF({text} RLIKE r'\A[+-]?[0-9]+\z', try_cast({text} AS BIGINT), NULL)"


def lookup_value(expression: str, mapping: Mapping[object, object]) -> str:
    """Look up the expression in ``mapping``, returning null for a null or missing key."""
    if not mapping:
        return "NULL"
    entries = ", ".join(
        f"{literal(key)}, {literal(value)}" for key, value in mapping.items()
    )
    return f"try_element_at(map({entries}), {expression})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def exact_product(left: str, right: str) -> str:
    """Multiply two counts as decimals, since the product overflows BIGINT at about 3 billion rows."""
    return f"(CAST({left} AS DECIMAL(18, 0)) * CAST({right} AS DECIMAL(18, 0)))"


def sigmoid(log_odds: str) -> str:
    return f"(1D / (1D + exp(-({log_odds}))))"


def fingerprint(expressions: Sequence[str]) -> tuple[str, str]:
    """Return two 64-bit hashes that together identify a combination of values, including nulls.

    Shuffling these 16 bytes instead of whole rows keeps duplicate detection cheap. Among a
    trillion distinct rows, the probability that any two collide on both hashes is about 1e-15.
    """
    # xxhash64 skips nulls, so encode their positions as bit masks.
    null_bits = [
        f"IF({expression} IS NULL, {2 ** (index % 63)}L, 0L)"
        for index, expression in enumerate(expressions)
    ]
    null_masks = [
        " | ".join(null_bits[start : start + 63])
        for start in range(0, len(null_bits), 63)
    ]
    hash_inputs = ", ".join([*null_masks, *expressions])
    return f"xxhash64(1, {hash_inputs})", f"xxhash64(2, {hash_inputs})"
