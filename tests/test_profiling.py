"""Tests for profiling, distribution and outlier behaviour not covered by the corresponding SQL statements."""

import math

import numpy as np
import pytest

from riskloom.execution import create_literal_df
from riskloom.operators import distributions, outliers, profile
from riskloom.plans.outliers import outlier_cleanup
from riskloom.plans.profiling import approx_numeric_profile
from tests.support import assert_rows, read_pandas_loans


@pytest.fixture(scope="module")
def table(spark):
    values = [1, 2, 2, 3, 3, 4, 5, 5, 6, 7, 8, 40, math.nan, None]
    rows = [
        (i, value, 0.1, None, "ab"[i % 2], i // 6 % 2) for i, value in enumerate(values)
    ]
    return create_literal_df(
        spark,
        rows,
        "row_id bigint, `x y.z` double, flat double, void double, g string, label int",
    )


def test_describe_skips_missing_columns_and_keeps_all_null_columns(table):
    expected = [
        ("x y.z", 12, 86 / 12, 10.555768, 1.0, 2.75, 4.5, 6.25, 40.0),
        ("flat", 14, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1),
        ("void", 0, *[None] * 7),
    ]
    assert_rows(
        profile.describe(table, ["x y.z", "flat", "void", "absent"]), expected, 1e-6
    )


def test_constant_and_empty_columns(table):
    constant_columns = {
        row.column_name
        for row in profile.profile_table(table).collect()
        if row.is_constant
    }
    assert constant_columns == {"flat", "void"}
    empty_profile_df = profile.profile_table(table.select("row_id", "g").limit(0))
    assert_rows(empty_profile_df, [("g", "text", 0, None, 1, True, 0, 1, 0)])
    assert_rows(
        profile.describe_approximately(table, ["void"]), [("void", 0, *[None] * 7, 0)]
    )


def test_approximate_profile_is_within_error_bounds(spark, medium_tables):
    loans = read_pandas_loans(medium_tables)
    for row in approx_numeric_profile(spark, medium_tables).collect():
        values = np.sort(loans[row.attribute].dropna())
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quartile, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert (
                np.abs(np.flatnonzero(values == quartile) - probability * row.n).min()
                <= 0.001 * row.n + 1
            )
        assert row.high_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        assert row.distinct_values == pytest.approx(len(set(values)), rel=0.05)


def test_level_shares_default_to_string_columns(table):
    expected = [
        (label, "g", level, n, 0.5) for label, n in ((0, 4), (1, 3)) for level in "ab"
    ]
    assert_rows(distributions.level_shares(table, by=["label"]), expected)


def test_box_plots_list_outliers_beyond_iqr_fences(table):
    plots = distributions.box_plots(table, ["x y.z"])
    assert_rows(plots.boxes, [("x y.z", 12, 2.75, 4.5, 6.25, 1.0, 8.0, 0, 1)])
    assert_rows(plots.points, [("x y.z", 40.0, "high", 1)])


def test_integer_binning_is_exact_over_full_bigint_range(spark):
    df = create_literal_df(spark, [(-(2**63),), (-1,), (0,), (2**63 - 1,)], "x bigint")
    assert_rows(
        distributions.pair_densities(df, ["x"], bins=2).select("bin_a", "n"),
        [(0, 2), (1, 2)],
    )
    assert_rows(
        distributions.histograms(df, ["x"]).select("bin", "bins"),
        [(i, 4) for i in range(4)],
    )


def test_missing_values_and_constant_columns_are_not_flagged_as_outliers(table):
    columns = ["x y.z", "flat", "void"]
    iqr_rule = outliers.quartile_fences(table, columns)
    assert iqr_rule.limits["x y.z"] == (-2.5, 11.5)
    for rule in (iqr_rule, outliers.zscore_fences(table, columns)):
        assert_rows(rule.outliers(table).select("row_id"), [(11,)])
        assert rule.cleaned(table).count() == 13


def test_table_overlap_matches_on_row_id(table):
    tables = {
        "early": table.where("row_id < 9"),
        "late": table.where("row_id > 4").selectExpr("row_id", "0 AS label"),
    }
    assert_rows(
        outliers.table_overlap(tables),
        [("early", 9, 3), ("late", 9, 0), ("common", 4, 3)],
    )
    no_overlap_df = outliers.table_overlap(
        {**tables, "last": table.where("row_id = 13")}
    )
    assert_rows(no_overlap_df.where("row_set = 'common'"), [("common", 0, 0)])


def test_union_of_outliers_and_cleaned_rows_equals_input(
    spark, hostile_tables, tmp_path
):
    flags = outlier_cleanup(spark, hostile_tables, tmp_path).toPandas()
    for rule in ("zscore", "iqr"):
        for suffix, is_outlier in (("outliers", True), ("cleaned", False)):
            output_pdf = spark.read.parquet(
                str(tmp_path / f"{rule}_{suffix}")
            ).toPandas()
            assert sorted(output_pdf.row_id) == sorted(
                flags.row_id[flags[f"{rule}_outlier"] == is_outlier]
            )
