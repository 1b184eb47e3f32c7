"""Tests for SQL expression helpers, p-values and random number generation."""

import math

import pytest

from riskloom.execution import create_literal_df
from riskloom.functions import draws, tails
from riskloom.functions.scalars import fingerprint, finite_or_null
from riskloom.functions.sql import literal, named, quote
from tests import brute_force


def test_literals_round_trip(spark):
    values = [
        None,
        True,
        -(2**63),
        2**63 - 1,
        0.1,
        -1e-320,
        math.inf,
        "",
        "it's",
        "a\\n\nb",
        "${env:HOME}",
        "é確%_",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quote_escapes_special_characters_in_column_names(spark):
    name = "durée.du `prêt` / mois"
    assert (
        spark.range(1)
        .select(*named(**{name: "7"}))
        .selectExpr(f"{quote(name)} + 1")
        .first()[0]
        == 8
    )


def test_finite_or_null_replaces_nan_and_infinity_with_null(spark):
    values = [math.nan, math.inf, -math.inf, None, -1.5]
    assert list(
        spark.range(1)
        .selectExpr(*(finite_or_null(literal(value)) for value in values))
        .first()
    ) == [None] * 4 + [-1.5]


def test_fingerprint_distinguishes_null_positions_and_empty_strings(spark):
    df = create_literal_df(
        spark,
        [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", None)],
        "x string, y string",
    )
    assert df.selectExpr(*fingerprint(["x", "y"])).distinct().count() == 4


def test_tail_probabilities_match_series_expansions(spark):
    expected = {
        tails.normal_two_sided("-1.959964D"): 0.05,
        tails.normal_two_sided("30"): brute_force.normal_p_value(30),
        tails.chi_square_upper("0", "3"): 1.0,
        tails.chi_square_upper("900", "7"): brute_force.chi_square_p_value(900, 7),
        tails.chi_square_upper("101000", "100000"): brute_force.chi_square_p_value(
            101_000, 100_000
        ),
        tails.t_two_sided("1", "1"): 0.5,
        tails.t_two_sided("2", "1e12"): brute_force.normal_p_value(2),
        tails.f_upper("40", "4", "2000"): brute_force.f_p_value(40, 4, 2000),
        tails.correlation_two_sided("1D", "5"): 0.0,
        tails.correlation_two_sided("2e-6D", "1e12"): brute_force.normal_p_value(2),
    }
    assert list(spark.range(1).selectExpr(*expected).first()) == pytest.approx(
        list(expected.values()), 1e-6, abs=0
    )


def test_null_and_underflowing_p_values(spark):
    result_df = tails.with_p_value(
        create_literal_df(spark, [(None,), (37.3,)], "z double"),
        tails.normal_two_sided("z"),
    )
    assert [row[1:] for row in result_df.collect()] == [(None, False), (0.0, True)]


def test_random_fractions_are_uniform_and_independent(spark):
    samples_df = spark.range(50_000).select(
        "id",
        *named(
            a=draws.random_fraction("id", "one"),
            b=draws.random_fraction("id", "other"),
            c=draws.random_fraction("id", "one", seed=43),
        ),
    )
    min_value, max_value, mean, *correlations = samples_df.selectExpr(
        "min(a)", "max(a)", "avg(a)", "corr(a, id)", "corr(a, b)", "corr(a, c)"
    ).first()
    assert 0 <= min_value and max_value < 1 and mean == pytest.approx(0.5, abs=0.01)
    assert correlations == pytest.approx([0, 0, 0], abs=0.02)
