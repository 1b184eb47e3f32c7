"""Jobs that detect outliers and measure the impact of removing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import named
from riskloom.operators.distributions import box_plots, compare_level_shares
from riskloom.operators.outliers import (
    Fences,
    quartile_fences,
    rule_overlap,
    table_overlap,
    zscore_fences,
)
from riskloom.operators.profile import find_duplicate_rows
from riskloom.operators.reshape import stack_tables
from riskloom.schema import (
    CATEGORICAL_COLUMNS,
    CONTINUOUS_COLUMNS,
    NUMERIC_COLUMNS,
    ROW_ID,
    SOURCE_COLUMNS,
)
from riskloom.sources.tables import read_applications, read_decoded_applications
from riskloom.sources.workspace import Workspace


def _compute_outlier_fences(loans: DataFrame) -> dict[str, Fences]:
    return {
        "zscore": zscore_fences(loans, CONTINUOUS_COLUMNS),
        "iqr": quartile_fences(loans, CONTINUOUS_COLUMNS),
    }


def outlier_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag outliers in duration, amount or age using the z-score and IQR rules.

    Writes ``<rule>_outliers`` and ``<rule>_cleaned`` tables for each rule, and a ``report`` of counts.
    """
    loans = read_applications(spark, data_dir)
    rules = _compute_outlier_fences(loans)
    Workspace.for_job(spark, "outlier_cleanup", output_dir).write_all(
        **{f"{name}_cleaned": rule.cleaned(loans) for name, rule in rules.items()},
        **{f"{name}_outliers": rule.outliers(loans) for name, rule in rules.items()},
        report=rule_overlap(loans, rules),
    )
    return loans.select(
        ROW_ID,
        *named(**{f"{name}_outlier": rule.condition for name, rule in rules.items()}),
    )


def outlier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans and defaults flagged by each of three outlier rules, and by all three."""
    loans = read_applications(spark, data_dir)
    iqr_fences = quartile_fences(loans, NUMERIC_COLUMNS)
    rules = {
        "zscore": zscore_fences(loans, NUMERIC_COLUMNS),
        "iqr": iqr_fences,
        "iqr_loan": iqr_fences.only(["duration_months", "credit_amount"]),
    }
    return rule_overlap(loans, rules)


def outlier_duplicate_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers, duplicates and their overlap to check whether outliers are just duplicate records."""
    loans = read_applications(spark, data_dir)
    duplicates = loans.join(
        find_duplicate_rows(loans, SOURCE_COLUMNS), ROW_ID, "left_semi"
    )
    return table_overlap(
        {
            "outliers": quartile_fences(loans, CONTINUOUS_COLUMNS).outliers(loans),
            "repeats": duplicates,
        }
    )


def box_stats_after_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of duration, amount and age before and after applying each outlier rule."""
    loans = read_applications(spark, data_dir)
    cleaned_by_rule = {
        name: rule.cleaned(loans)
        for name, rule in _compute_outlier_fences(loans).items()
    }
    return box_plots(
        stack_tables({"none": loans, **cleaned_by_rule}, "rule"),
        CONTINUOUS_COLUMNS,
        ["rule"],
    ).boxes


def outlier_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category level shares of outliers and inliers to show which groups outlier removal affects."""
    loans = read_decoded_applications(spark, data_dir)
    flagged_df = quartile_fences(loans, CONTINUOUS_COLUMNS).transform(loans)
    return compare_level_shares(
        flagged_df, CATEGORICAL_COLUMNS, {"outlier": "outlier", "kept": "NOT outlier"}
    )
