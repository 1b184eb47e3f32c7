"""Distribution statistics for exploratory data analysis charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.scalars import lookup_value
from riskloom.functions.sql import all_not_null, with_columns
from riskloom.operators import distributions
from riskloom.operators.features import MonthlyAmount
from riskloom.operators.gauss_transform import approx_density_curves
from riskloom.operators.reshape import PAIR_KEYS, stack_tables
from riskloom.schema import (
    CATEGORICAL_COLUMNS,
    CONTINUOUS_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
)
from riskloom.sources.tables import (
    labelled,
    read_applications,
    read_code_book,
    read_decoded_applications,
    read_train_and_test,
)
from riskloom.sources.workspace import Workspace

# DuckDB reference query for the exact curves that ``approx_continuous_density`` approximates.
EXACT_CONTINUOUS_DENSITY_SQL = """
WITH loans AS (
    SELECT 'train' AS dataset, * FROM applications UNION ALL SELECT 'test', * FROM holdout_applications
), observed AS (
    SELECT dataset, target - 1 AS label, unnest(['purchase_price', 'monthly_amount']) AS attribute,
           unnest([purchase_price, credit_amount / nullif(duration_months, 0)]) AS value
    FROM loans WHERE target IN (1, 2)
), grid AS (
    SELECT *, low + point * (high - low) / 199 AS x
    FROM (
        SELECT dataset, label, attribute, count(*) AS n, min(value) AS low, max(value) AS high,
               stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
        FROM observed WHERE isfinite(value) GROUP BY ALL HAVING low < high
    ), range(200) AS points(point)
)
SELECT dataset, label, attribute, point::INTEGER AS point, n, x, bandwidth,
       avg(exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
FROM grid JOIN observed USING (dataset, label, attribute) WHERE isfinite(value) GROUP BY ALL
"""


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each category level for good, defaulted and all loans."""
    outcome = lookup_value(LABEL, {0: "good", 1: "default"})
    loans = with_columns(read_decoded_applications(spark, data_dir), outcome=outcome)
    return distributions.level_shares(
        loans, CATEGORICAL_COLUMNS, ["outcome"], overall="all"
    ).filter("outcome IS NOT NULL")


def compare_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category level shares between the training and test sets to show population drift."""
    loans = read_code_book(spark, data_dir).transform(
        stack_tables(read_train_and_test(spark, data_dir))
    )
    return distributions.compare_level_shares(
        loans,
        CATEGORICAL_COLUMNS,
        {"train": "dataset = 'train'", "test": "dataset = 'test'"},
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each numeric column by dataset (train or test) and label."""
    loans = labelled(stack_tables(read_train_and_test(spark, data_dir)))
    return distributions.histograms(loans, NUMERIC_COLUMNS, ["dataset", LABEL])


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate kernel densities of duration, amount and age by label, scaled to overlay their histograms."""
    return distributions.density_curves(
        labelled(read_applications(spark, data_dir)), CONTINUOUS_COLUMNS, [LABEL]
    )


def approx_continuous_density(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-6
) -> DataFrame:
    """Approximate the kernel densities of purchase price and monthly amount by dataset and label.

    Each density is within ``tolerance / bandwidth`` of the exact value.
    """
    loans = MonthlyAmount().transform(
        labelled(stack_tables(read_train_and_test(spark, data_dir)))
    )
    return approx_density_curves(
        loans,
        ["purchase_price", "monthly_amount"],
        ["dataset", LABEL],
        tolerance=tolerance,
    )


def box_stats_by_broker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics of credit amount by broker and label, and write the outliers to ``points``."""
    group_keys = ["broker_id", LABEL]
    loans = read_applications(spark, data_dir).filter(all_not_null(group_keys))
    plots = distributions.box_plots(loans, ["credit_amount"], group_keys)
    Workspace.for_job(spark, "box_stats_by_broker", output_dir).write(
        "points", plots.points
    )
    return plots.boxes.drop("attribute")


def box_stats_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of each numeric column for every level of every categorical column."""
    return distributions.box_plot_grid(
        read_decoded_applications(spark, data_dir), CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
    ).boxes


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise 2D histograms of duration, amount and age by label for a binned scatter matrix."""
    bin_counts = distributions.pair_densities(
        labelled(read_applications(spark, data_dir)), CONTINUOUS_COLUMNS, [LABEL]
    )
    return bin_counts.select(*PAIR_KEYS, LABEL, "bin_a", "bin_b", "n")
