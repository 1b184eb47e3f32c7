"""Validate hypothesis tests and correlations against their textbook formulas."""

import math
from itertools import combinations, product

import pytest

from riskloom.execution import create_literal_df
from riskloom.operators import contingency, correlation, group_tests
from riskloom.plans import associations
from riskloom.schema import CATEGORICAL_COLUMNS, MEASURE_COLUMNS, NUMERIC_COLUMNS
from tests import brute_force
from tests.support import assert_rows, read_pandas_loans

TOLERANCE = 1e-6


@pytest.fixture(scope="module")
def loans(hostile_tables):
    return read_pandas_loans(hostile_tables)


def rank_test_rows(loans) -> list[tuple]:
    rows = []
    for categorical, numeric in product(CATEGORICAL_COLUMNS, NUMERIC_COLUMNS):
        valid = loans.dropna(subset=[categorical, numeric])
        row_prefix = (categorical, numeric, len(valid), valid[categorical].nunique())
        if row_prefix[-1] == 2:
            first_level = loans[categorical].dropna().iloc[0]
            rows.append(
                (
                    *row_prefix,
                    "mann_whitney",
                    *brute_force.mann_whitney(
                        valid[numeric], valid[categorical] == first_level
                    ),
                )
            )
        elif row_prefix[-1] > 2:
            rows.append(
                (
                    *row_prefix,
                    "kruskal_wallis",
                    *brute_force.kruskal_wallis(valid[numeric], valid[categorical]),
                )
            )
    return rows


def test_association_report(spark, hostile_tables, loans, tmp_path):
    expected = rank_test_rows(loans)
    assert_rows(
        associations.association_report(spark, hostile_tables, tmp_path),
        expected,
        TOLERANCE,
    )
    significant_df = spark.read.parquet(str(tmp_path / "significant_pairs"))
    assert_rows(significant_df, [row for row in expected if row[-1]], TOLERANCE)


def test_mann_whitney_by_label(spark, hostile_tables, loans, as_if_large):
    first_label = int(loans.label.dropna().iloc[0])
    expected = []
    for column in MEASURE_COLUMNS:
        valid = loans.dropna(subset=["label", column])
        sizes = int((valid.label == first_label).sum()), int(
            (valid.label != first_label).sum()
        )
        expected.append(
            (
                column,
                first_label,
                *sizes,
                *brute_force.mann_whitney(valid[column], valid.label == first_label),
            )
        )
    assert_rows(
        associations.mann_whitney_by_label(spark, hostile_tables), expected, TOLERANCE
    )


def test_kruskal_wallis_by_broker(spark, hostile_tables, loans):
    expected = []
    for column in MEASURE_COLUMNS:
        valid = loans.dropna(subset=["broker_id", column])
        result = brute_force.kruskal_wallis(valid[column], valid.broker_id)
        expected.append((column, len(valid), valid.broker_id.nunique(), *result))
    assert_rows(
        associations.kruskal_wallis_by_broker(spark, hostile_tables),
        expected,
        TOLERANCE,
    )


def test_mean_test_screen(spark, hostile_tables, loans):
    expected = []
    for categorical, numeric in product(CATEGORICAL_COLUMNS, NUMERIC_COLUMNS):
        groups = loans.groupby(categorical, sort=False)[numeric].agg(
            n="count", m="mean", v="var", distinct="nunique"
        )
        valid = groups[groups.distinct > 1]
        n, m, v, k = valid.n, valid.m, valid.v, len(valid)
        if k < 2:
            test, statistic, p_value = "none", None, None
        elif len(groups) == 2:
            test = "welch_t"
            statistic = (m.iloc[0] - m.iloc[1]) / math.sqrt((v / n).sum())
            p_value = brute_force.f_p_value(
                statistic**2, 1, (v / n).sum() ** 2 / ((v / n) ** 2 / (n - 1)).sum()
            )
        else:
            ms_between = (n * (m - (n * m).sum() / n.sum()) ** 2).sum() / (k - 1)
            test = "anova"
            statistic = ms_between / (((n - 1) * v).sum() / (n.sum() - k))
            p_value = brute_force.f_p_value(statistic, k - 1, n.sum() - k)
        expected.append(
            (
                categorical,
                numeric,
                len(groups),
                k,
                test,
                *brute_force.verdict(statistic, p_value),
            )
        )
    assert_rows(
        associations.mean_test_screen(spark, hostile_tables), expected, TOLERANCE
    )


@pytest.mark.parametrize(
    ("job", "ranks"),
    [(associations.pearson_tests, False), (associations.spearman_tests, True)],
)
def test_correlation_tests(spark, hostile_tables, loans, job, ranks):
    pairs = combinations(sorted(MEASURE_COLUMNS), 2)
    expected = [
        (a, b, *brute_force.correlation_test(loans[a], loans[b], ranks))
        for a, b in pairs
    ]
    assert_rows(job(spark, hostile_tables), expected, TOLERANCE)


def test_kendall_correlations(spark, hostile_tables, loans, as_if_large):
    expected = [
        (a, b, *brute_force.kendall(loans[a], loans[b]))
        for a, b in combinations(sorted(NUMERIC_COLUMNS), 2)
    ]
    assert_rows(associations.kendall_correlations(spark, hostile_tables), expected)


def test_kendall_counts_beyond_64_bits_stay_exact(
    spark, small_tables, monkeypatch, caplog
):
    # Stub the result, since real counts this large require billions of rows.
    large_counts_df = spark.sql(
        f"SELECT {2**70 + 1}BD AS concordant, 5BD AS discordant, 1D AS r"
    )
    monkeypatch.setattr(correlation, "kendall", lambda *_: large_counts_df)
    assert_rows(
        associations.kendall_correlations(spark, small_tables), [(2**70 + 1, 5, 1.0)]
    )
    assert "pass 64 bits" in caplog.text


def test_kendall_matrix_by_label(spark, hostile_tables, loans):
    expected = []
    for (label, group), a, b in product(
        loans.groupby("label"), NUMERIC_COLUMNS, NUMERIC_COLUMNS
    ):
        n, *_, tau = brute_force.kendall(group[a], group[b])
        expected.append((int(label), a, b, n, 1.0 if a == b else tau))
    assert_rows(associations.kendall_matrix_by_label(spark, hostile_tables), expected)


def test_chi2_vs_label(spark, hostile_tables, loans):
    results = [
        (column, *brute_force.chi_square(loans[column], loans.label))
        for column in CATEGORICAL_COLUMNS
    ]
    assert_rows(
        associations.chi2_vs_label(spark, hostile_tables),
        [row for row in results if row[-1] < 0.05],
        TOLERANCE,
    )


def test_chi2_pairs(spark, hostile_tables, loans):
    pairs = [
        (a, b)
        for a, b in product(associations.WEALTH_ATTRIBUTES, CATEGORICAL_COLUMNS)
        if a != b
    ]
    results = [(a, b, *brute_force.chi_square(loans[a], loans[b])) for a, b in pairs]
    assert_rows(
        associations.chi2_pairs(spark, hostile_tables),
        [row for row in results if row[-1] < 0.05],
        TOLERANCE,
    )


def test_collinear_pairs(spark, small_tables):
    loans = read_pandas_loans(small_tables)
    expected = []
    for a, b in combinations(sorted(MEASURE_COLUMNS), 2):
        n, r, *_ = brute_force.correlation_test(loans[a], loans[b])
        if abs(r) > 0.8:
            expected.append(("numeric", a, b, n, abs(r)))
    for a, b in combinations(sorted(CATEGORICAL_COLUMNS), 2):
        n, _, statistic, p_value = brute_force.chi_square(loans[a], loans[b])
        if p_value < 0.05:
            expected.append(("coded", a, b, n, statistic))
    assert {row[0] for row in expected} == {"numeric", "coded"}
    assert_rows(associations.collinear_pairs(spark, small_tables), expected)


def test_rank_dependent_features(spark, hostile_tables, loans):
    valid = loans.dropna(subset=["label"])
    rank_tests = rank_test_rows(valid)
    dependent_features = []
    for column in NUMERIC_COLUMNS:
        n_numeric = sum(
            brute_force.correlation_test(valid[column], valid[other])[-1]
            for other in NUMERIC_COLUMNS
            if other != column
        )
        n_categorical = sum(row[-1] for row in rank_tests if row[1] == column)
        if n_numeric + n_categorical:
            dependent_features.append(
                (column, n_numeric, n_categorical, abs(valid[column].corr(valid.label)))
            )
    expected = [
        (*row, rank)
        for rank, row in enumerate(
            sorted(dependent_features, key=lambda row: -row[-1]), 1
        )
    ]
    assert_rows(
        associations.rank_dependent_features(spark, hostile_tables), expected, TOLERANCE
    )


@pytest.fixture(scope="module")
def degenerate(spark):
    """Return a DataFrame with perfectly correlated, constant, all-null and single-level columns and a one-row group."""
    rows = [
        (i, 0.1 * i, -0.3 * i, 0.1, None, "only", "a" if i else "b") for i in range(3)
    ]
    schema = "row_id bigint, `x.1` double, y double, flat double, void double, single string, `g é` string"
    return create_literal_df(spark, rows, schema).repartition(3)


@pytest.mark.parametrize("method", ["pearson", "spearman"])
def test_perfect_and_undefined_correlations(degenerate, method):
    result_df = correlation.correlation_tests(
        degenerate, [("x.1", "y"), ("x.1", "flat"), ("void", "y")], method
    )
    undefined = (None, None, False)
    expected = [
        ("x.1", "y", 3, -1.0, 0.0, True),
        ("x.1", "flat", 3, *undefined),
        ("void", "y", 0, *undefined),
    ]
    assert_rows(result_df, expected, tolerance=0)


def test_kendall_matrix_per_group(degenerate):
    cells = {
        ("x.1", "x.1"): 1.0,
        ("x.1", "y"): -1.0,
        ("y", "x.1"): -1.0,
        ("y", "y"): 1.0,
    }
    expected = [("a", *pair, 2, tau) for pair, tau in cells.items()] + [
        ("b", *pair, 1, None) for pair in cells
    ]
    assert_rows(
        correlation.correlation_matrix(degenerate, ["x.1", "y"], ["g é"], "kendall"),
        expected,
    )


def test_unknown_correlation_method(degenerate):
    with pytest.raises(ValueError, match="Unknown correlation method"):
        correlation.correlation_tests(degenerate, [("x.1", "y")], "kendall")


def test_degenerate_groups(degenerate):
    rank_tests_df = group_tests.rank_tests(
        degenerate, ["single", "g é"], ["flat", "void"]
    )
    assert_rows(
        rank_tests_df, [("g é", "flat", 3, 2, "mann_whitney", None, None, False)]
    )
    mean_tests_df = group_tests.mean_tests(degenerate, ["single", "g é"], ["x.1"])
    skipped_result = (1, "none", None, None, False)
    assert_rows(
        mean_tests_df,
        [("single", "x.1", 1, *skipped_result), ("g é", "x.1", 2, *skipped_result)],
    )
    assert_rows(
        group_tests.mann_whitney(degenerate, ["y"], "single"),
        [("y", "only", 3, 0, None, None, False)],
    )
    chi_square_df = contingency.chi_square_tests(
        degenerate, [("single", "g é"), ("void", "g é")]
    )
    assert_rows(
        chi_square_df,
        [
            ("single", "g é", 3, 0, 0.0, 1.0, False),
            ("void", "g é", 0, 0, 0.0, 1.0, False),
        ],
    )


def test_empty_table(degenerate):
    empty_df = degenerate.where("row_id < 0")
    assert_rows(
        group_tests.mann_whitney(empty_df, ["y"], "single"),
        [("y", None, 0, 0, None, None, False)],
    )
    assert_rows(
        group_tests.kruskal_wallis(empty_df, ["y"], "single"),
        [("y", 0, 0, None, None, False)],
    )
    assert_rows(
        correlation.kendall(empty_df, [("flat", "y")]), [("flat", "y", 0, 0, 0, None)]
    )
    assert_rows(contingency.build_contingency_table(empty_df, "single", "g é"), [])


def test_yates_correction_is_clamped_at_zero(spark):
    cells = {("a", "x"): 10, ("a", "y"): 10, ("b", "x"): 10, ("b", "y"): 11}
    df = create_literal_df(
        spark,
        [cell for cell, count in cells.items() for _ in range(count)],
        "p string, q string",
    )
    assert_rows(
        contingency.chi_square_tests(df, [("p", "q")]),
        [("p", "q", 41, 1, 0.0, 1.0, False)],
    )
