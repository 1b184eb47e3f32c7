"""Feature engineering, binning and scaling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.binning import ChiMerge
from riskloom.operators.features import (
    FINANCIAL_FEATURES,
    FinancialFeatures,
    periods_to_integers,
    residence_cross,
    with_sex_and_marital_status,
)
from riskloom.operators.reshape import stack_tables
from riskloom.operators.scaling import FeatureProjector, StandardScaler
from riskloom.schema import CONTINUOUS_COLUMNS, LABEL, NUMERIC_COLUMNS, ROW_ID
from riskloom.sources.tables import (
    read_applications,
    read_code_book,
    read_decoded_applications,
    read_train_and_test,
)
from riskloom.sources.workspace import Workspace


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the financial features and the residence feature cross for each loan.

    Writes them with the decoded columns to ``features`` and saves the fitted pipeline as ``model``.
    """
    loans = read_applications(spark, data_dir)
    code_book = read_code_book(spark, data_dir)
    feature_cross = residence_cross()
    financial_model = FinancialFeatures().fit(loans)
    workspace = Workspace.for_job(spark, "build_feature_table", output_dir)
    features_df = workspace.write(
        "features",
        workspace.save_model(
            "model", financial_model, code_book, feature_cross
        ).transform(loans),
    )
    return features_df.select(ROW_ID, *FINANCIAL_FEATURES, feature_cross.output)


def split_sex_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``personal_status_sex`` into separate sex and marital status columns."""
    loans = with_sex_and_marital_status(read_decoded_applications(spark, data_dir))
    return loans.select(ROW_ID, "personal_status_sex", "sex", "marital_status")


def cast_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the booking period to an integer in the training and test sets, and flag whether it is valid."""
    loans = periods_to_integers(
        stack_tables(read_train_and_test(spark, data_dir)), ["booking_period"]
    )
    return loans.selectExpr(
        "dataset",
        ROW_ID,
        "booking_period AS period_number",
        "booking_period IS NOT NULL AS valid",
    )


def chimerge_bins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discretise duration, amount and age into at most four ChiMerge bins each, and write the ``binned`` loans."""
    loans = read_applications(spark, data_dir)
    bins = ChiMerge(CONTINUOUS_COLUMNS).fit(loans)
    Workspace.for_job(spark, "chimerge_bins", output_dir).write(
        "binned", bins.transform(loans)
    )
    return bins.to_frame(spark)


def chimerge_price_bins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discretise purchase price into at most four ChiMerge bins, regardless of its cardinality.

    Writes the ``binned`` loans.
    """
    loans = read_applications(spark, data_dir)
    bins = ChiMerge(["purchase_price"]).fit(loans)
    Workspace.for_job(spark, "chimerge_price_bins", output_dir).write(
        "binned", bins.transform(loans)
    )
    bound_exprs = (f"double({name}) AS {name}" for name in ("min_value", "max_value"))
    return bins.to_frame(spark).selectExpr("bin", *bound_exprs, "n", "defaults")


def prepare_model_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scale: bool = True,
    for_trees: bool = False,
) -> DataFrame:
    """Preprocess five features of the training and test sets, and save the pipeline as ``model``.

    If ``scale`` is set, duration, amount and age are min-max scaled with training bounds, unless ``for_trees`` is set.
    """
    categorical_columns = ["checking_status", "savings"]
    tables = read_train_and_test(spark, data_dir)
    ordinal_encoder = read_code_book(spark, data_dir).ordinal_encoder()
    projector = FeatureProjector(
        CONTINUOUS_COLUMNS,
        categorical_columns,
        scale,
        for_trees,
        keep=["dataset", ROW_ID, LABEL],
    ).fit(tables["train"])
    pipeline = Workspace.for_job(spark, "prepare_model_inputs", output_dir).save_model(
        "model", ordinal_encoder, projector
    )
    return pipeline.transform(stack_tables(tables)).selectExpr(
        "dataset",
        ROW_ID,
        "duration_months AS duration_scaled",
        "credit_amount AS amount_scaled",
        "age AS age_scaled",
        *categorical_columns,
        LABEL,
    )


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise numeric columns in the training and test sets using the training mean and standard deviation.

    Saves the fitted scaler as ``model``.
    """
    tables = read_train_and_test(spark, data_dir)
    scaler = StandardScaler(NUMERIC_COLUMNS).fit(tables["train"])
    Workspace.for_job(spark, "standard_scale", output_dir).save_model("model", scaler)
    return scaler.transform(stack_tables(tables)).select(
        "dataset", ROW_ID, *NUMERIC_COLUMNS
    )
