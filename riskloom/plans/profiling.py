"""Data profiling jobs for the loan applications table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import profile
from riskloom.schema import (
    ATTRIBUTES,
    CATEGORICAL_COLUMNS,
    LABEL,
    MEASURE_COLUMNS,
    OUTCOME_FILTERS,
    SOURCE_COLUMNS,
)
from riskloom.sources.tables import read_decoded_applications, read_table


def profile_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types, missing values, constant columns and duplicate rows of ``applications``."""
    return profile.profile_table(read_table(spark, data_dir, "applications"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure column."""
    return profile.describe(
        read_table(spark, data_dir, "applications"), MEASURE_COLUMNS
    )


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles, outlier fences and distinct counts in a single scan."""
    return profile.describe_approximately(
        read_table(spark, data_dir, "applications"), MEASURE_COLUMNS
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans that duplicate an earlier loan's attributes and outcome, and identify the original of each."""
    return profile.find_duplicate_rows(
        read_table(spark, data_dir, "applications"), SOURCE_COLUMNS
    )


def missing_rows_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans with a missing value or unknown code, by outcome."""
    loans = read_decoded_applications(spark, data_dir)
    return profile.count_incomplete_rows(
        loans, [*ATTRIBUTES, LABEL], OUTCOME_FILTERS
    ).withColumnRenamed("subset", "outcome")


def default_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which applicants default most often: the default rate of every level of every coded attribute."""
    return profile.default_rates(
        read_decoded_applications(spark, data_dir), CATEGORICAL_COLUMNS
    )
