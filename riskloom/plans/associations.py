"""Jobs that measure associations among attributes and between attributes and loan default."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import with_columns
from riskloom.operators import contingency, correlation, group_tests, redundancy
from riskloom.operators.features import IndicatorProducts
from riskloom.operators.reshape import PAIR_KEYS, sorted_pairs, stack_tables
from riskloom.operators.wide_correlation import find_correlated_pairs
from riskloom.schema import CATEGORICAL_COLUMNS, LABEL, MEASURE_COLUMNS, NUMERIC_COLUMNS
from riskloom.sources.tables import (
    labelled,
    read_applications,
    read_code_book,
    read_decoded_applications,
    read_train_and_test,
)
from riskloom.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Categorical attributes that describe an applicant's assets.
WEALTH_ATTRIBUTES = ("checking_status", "savings", "property", "housing", "telephone")
# Numeric attributes whose effect may vary across the levels of a categorical attribute.
INTERACTION_ATTRIBUTES = (
    "duration_months",
    "credit_amount",
    "installment_rate",
    "age",
    "purchase_price",
)


def association_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run rank tests of every categorical attribute against every numeric attribute.

    Writes the full ``report`` and the ``significant_pairs``, sorted by ascending p-value within each partition.
    """
    workspace = Workspace.for_job(spark, "association_report", output_dir)
    tests_df = group_tests.rank_tests(
        read_decoded_applications(spark, data_dir), CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
    )
    report_df = workspace.write("report", tests_df)
    workspace.write(
        "significant_pairs",
        report_df.filter("significant").sortWithinPartitions("p_value"),
    )
    return report_df


def mann_whitney_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure between good and defaulted loans with the nonparametric Mann-Whitney U test."""
    tests_df = group_tests.mann_whitney(
        read_applications(spark, data_dir), MEASURE_COLUMNS, LABEL
    )
    return tests_df.withColumnRenamed("first_level", "first_label")


def kruskal_wallis_by_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure across all brokers with the Kruskal-Wallis test."""
    tests_df = group_tests.kruskal_wallis(
        read_applications(spark, data_dir), MEASURE_COLUMNS, "broker_id"
    )
    return tests_df.withColumnRenamed("levels", "brokers")


def mean_test_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test or ANOVA for every numeric attribute across the levels of every categorical attribute."""
    return group_tests.mean_tests(
        read_decoded_applications(spark, data_dir), CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
    )


def pearson_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation and its significance for every pair of measures."""
    return correlation.correlation_tests(
        read_applications(spark, data_dir), sorted_pairs(MEASURE_COLUMNS), "pearson"
    )


def spearman_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation and its significance for every pair of measures."""
    tests_df = correlation.correlation_tests(
        read_applications(spark, data_dir), sorted_pairs(MEASURE_COLUMNS), "spearman"
    )
    return tests_df.withColumnRenamed("r", "rho")


def kendall_correlations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact Kendall's tau-b for every numeric pair and write ``correlations`` with decimal counts.

    The returned counts are cast to bigint. From about 4.3 billion rows they can overflow 64 bits,
    in which case a warning is logged and they are returned as decimals.
    """
    tau_df = correlation.kendall(
        read_applications(spark, data_dir), sorted_pairs(NUMERIC_COLUMNS)
    )
    workspace = Workspace.for_job(spark, "kendall_correlations", output_dir)
    stored_df = workspace.write("correlations", tau_df.withColumnRenamed("r", "tau_b"))
    if stored_df.filter(f"greatest(concordant, discordant) >= {2**63}").isEmpty():
        return with_columns(
            stored_df, concordant="bigint(concordant)", discordant="bigint(discordant)"
        )
    log.warning(
        "The counts of concordant and discordant pairs pass 64 bits and are returned as decimals"
    )
    return stored_df


def kendall_matrix_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Kendall's tau-b matrices of the numeric attributes, separately for good and defaulted loans.

    The diagonal is 1 even for a constant column.
    """
    matrix_df = correlation.correlation_matrix(
        labelled(read_applications(spark, data_dir)),
        NUMERIC_COLUMNS,
        [LABEL],
        "kendall",
    )
    return with_columns(
        matrix_df, tau_b="IF(attribute_a = attribute_b AND n > 0, 1D, r)"
    ).drop("r")


def correlation_matrix_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman and Pearson matrices of the numeric attributes, separately for good and defaulted loans."""
    loans_df = labelled(read_applications(spark, data_dir))
    spearman_df, pearson_df = (
        correlation.correlation_matrix(
            loans_df, NUMERIC_COLUMNS, [LABEL], method
        ).withColumnRenamed("r", method)
        for method in ("spearman", "pearson")
    )
    return spearman_df.join(pearson_df.drop("n"), [LABEL, *PAIR_KEYS])


def correlation_matrix_by_table(
    spark: SparkSession, data_dir: str, method: str = "spearman"
) -> DataFrame:
    """Compute the numeric attributes' correlation matrices for the training and holdout loans to check for drift."""
    loans_df = stack_tables(read_train_and_test(spark, data_dir))
    return correlation.correlation_matrix(
        loans_df, NUMERIC_COLUMNS, ["dataset"], method
    )


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected loan counts for every broker and purpose, including empty cells."""
    return contingency.build_contingency_table(
        read_decoded_applications(spark, data_dir), "broker_id", "purpose"
    )


def chi2_vs_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical attributes with a significant chi-square test against the label."""
    tests_df = contingency.chi_square_tests(
        read_decoded_applications(spark, data_dir),
        [(name, LABEL) for name in CATEGORICAL_COLUMNS],
    )
    return tests_df.filter("significant").selectExpr(
        "attribute_a AS attribute", "n", "dof", "chi2", "p_value"
    )


def chi2_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the significant chi-square tests between each wealth attribute and every other categorical attribute."""
    pairs = [
        (first, second)
        for first in WEALTH_ATTRIBUTES
        for second in CATEGORICAL_COLUMNS
        if first != second
    ]
    tests_df = contingency.chi_square_tests(
        read_decoded_applications(spark, data_dir), pairs
    )
    return tests_df.filter("significant").drop("significant")


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant features: strongly correlated measures and significantly dependent categorical attributes."""
    return redundancy.find_redundant_pairs(
        read_decoded_applications(spark, data_dir), MEASURE_COLUMNS, CATEGORICAL_COLUMNS
    )


def screen_wide_features(
    spark: SparkSession, data_dir: str, threshold: float = redundancy.STRONG_CORRELATION
) -> DataFrame:
    """Find strongly correlated pairs among hundreds of candidate features: measures, indicators and interactions."""
    code_book = read_code_book(spark, data_dir)
    interactions = IndicatorProducts(
        {name: list(code_book.levels[name].values()) for name in CATEGORICAL_COLUMNS},
        INTERACTION_ATTRIBUTES,
    )
    wide_df = interactions.transform(
        code_book.transform(read_applications(spark, data_dir))
    )
    return find_correlated_pairs(
        wide_df, [*MEASURE_COLUMNS, *interactions.outputs()], threshold
    )


def rank_dependent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric attributes that depend on other attributes by their absolute correlation with default."""
    return redundancy.rank_dependent_numerics(
        labelled(read_decoded_applications(spark, data_dir)),
        NUMERIC_COLUMNS,
        CATEGORICAL_COLUMNS,
    )
