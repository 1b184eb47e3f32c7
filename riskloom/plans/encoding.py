"""Jobs that fit categorical encoders on the training set and apply them to the test set."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import literal, named, quote
from riskloom.operators.encoding import (
    BinaryEncoder,
    CountEncoder,
    OneHotEncoder,
    TargetEncoder,
)
from riskloom.operators.reshape import stack_tables
from riskloom.schema import ATTRIBUTES, ORDINAL_COLUMNS, LABEL, NUMERIC_COLUMNS, ROW_ID
from riskloom.sources.tables import (
    read_code_book,
    read_decoded_applications,
    read_train_and_test,
)
from riskloom.sources.workspace import Workspace


def target_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode broker and purpose as their training set default rates, and save the pipeline as ``model``."""
    return _build_broker_and_purpose_encodings(
        TargetEncoder, data_dir, Workspace.for_job(spark, "target_encode", output_dir)
    )


def count_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode broker and purpose as their training set counts, and save the pipeline as ``model``."""
    return _build_broker_and_purpose_encodings(
        CountEncoder, data_dir, Workspace.for_job(spark, "count_encode", output_dir)
    )


def _build_broker_and_purpose_encodings(
    encoder_cls: type[TargetEncoder | CountEncoder], data_dir: str, workspace: Workspace
) -> DataFrame:
    output_columns = {"broker_id": "broker_encoded", "purpose": "purpose_encoded"}
    tables = read_train_and_test(workspace.spark, data_dir)
    code_book = read_code_book(workspace.spark, data_dir)
    train_df = code_book.transform(tables["train"])
    encoders = [
        encoder_cls(column, output).fit(train_df)
        for column, output in output_columns.items()
    ]
    encoded_tables = {
        "train": PipelineModel(
            [encoder.without_fallback() for encoder in encoders]
        ).transform(train_df),
        "test": workspace.save_model("model", code_book, *encoders).transform(
            tables["test"]
        ),
    }
    return stack_tables(
        {
            name: df.select(ROW_ID, *output_columns.values())
            for name, df in encoded_tables.items()
        }
    )


def manual_and_binary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the analyst-defined ordinal encodings and flag workers not known to be foreign.

    Unknown codes are encoded as null in the training set and as -1 in the test set.
    """
    tables = read_train_and_test(spark, data_dir)
    code_book = read_code_book(spark, data_dir)
    encoders = {
        "train": code_book.ordinal_encoder(ORDINAL_COLUMNS),
        "test": code_book.ordinal_encoder(ORDINAL_COLUMNS, fallback=-1),
    }
    encoded_df = stack_tables(
        {name: encoders[name].transform(df) for name, df in tables.items()}
    )
    projected_df = encoded_df.selectExpr(
        "dataset",
        ROW_ID,
        "checking_status AS checking_encoded",
        "savings AS savings_encoded",
        "employment_since AS employment_encoded",
        "foreign_worker",
    )
    return (
        BinaryEncoder("foreign_worker", "foreign_encoded")
        .transform(code_book.transform(projected_df))
        .drop("foreign_worker")
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode three attributes and return the ``active`` indicators of each loan.

    Writes the encoded ``train`` and ``test`` tables and saves the fitted pipeline as ``model``. Loans
    with a level unseen in training are marked ``rejected`` and written to ``quarantine`` instead.
    """
    tables = read_train_and_test(spark, data_dir)
    code_book = read_code_book(spark, data_dir)
    train_df, test_df = (code_book.transform(df) for df in tables.values())
    encoder = OneHotEncoder(
        ["checking_status", "purpose", "other_debtors"], "_encoded", null_is_level=True
    ).fit(train_df)
    workspace = Workspace.for_job(spark, "one_hot_encode", output_dir)
    workspace.save_model("model", code_book, encoder)
    output_tables = workspace.write_all(
        train=encoder.transform(train_df),
        test=encoder.transform(test_df.filter(f"NOT {encoder.has_unseen_level()}")),
        quarantine=test_df.filter(encoder.has_unseen_level()),
    )

    def build_summary(
        tables: dict[str, DataFrame], active: str, rejected: bool
    ) -> DataFrame:
        summary_columns = named(
            width=literal(len(encoder.indicators())),
            active=active,
            rejected=literal(rejected),
        )
        return stack_tables(tables).select("dataset", ROW_ID, *summary_columns)

    active_names_sql = "".join(
        f", IF({quote(name)} = 1, {literal(name)}, NULL)"
        for name in encoder.indicators()
    )
    rejected_df = build_summary(
        {"test": output_tables.pop("quarantine")}, active="string(NULL)", rejected=True
    )
    return build_summary(
        output_tables, active=f"concat_ws(','{active_names_sql})", rejected=False
    ).unionByName(rejected_df)


def auto_dummies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a one-hot encoded ``wide`` table and return it with each loan's indicators concatenated into a string."""
    loans = read_decoded_applications(spark, data_dir).select(
        ROW_ID, *ATTRIBUTES, LABEL
    )
    encoder = OneHotEncoder().fit(loans)
    wide_df = Workspace.for_job(spark, "auto_dummies", output_dir).write(
        "wide", encoder.transform(loans)
    )
    digits_sql = ", ".join(
        f"IF({quote(name)} = 1, '1', '0')" for name in encoder.indicators()
    )
    return wide_df.select(
        ROW_ID, *NUMERIC_COLUMNS, *named(dummies=f"concat({digits_sql})")
    )
