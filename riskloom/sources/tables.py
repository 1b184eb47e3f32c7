"""Readers for the lender's tables, each stored as ``<data_dir>/<name>.parquet`` (a file or a directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import all_not_null, with_columns
from riskloom.schema import (
    CATEGORICAL_COLUMNS,
    LABEL,
    LABEL_FROM_TARGET,
    NUMERIC_COLUMNS,
    STREAM_SCHEMAS,
)
from riskloom.sources.code_book import CodeBook
from riskloom.sources.workspace import escape_glob

_CODE_BOOK_SCHEMA = "attribute_name string, code string, level_name string, ordinal int"


def _table_pattern(data_dir: str, name: str) -> str:
    return escape_glob(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without applying any transformations."""
    return spark.read.parquet(_table_pattern(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a table as a stream with its declared schema; new files are picked up in later micro-batches."""
    # The file stream source accepts a directory or a glob, but not the plain path of a single file.
    path = _table_pattern(data_dir, name)
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        f"{path[:-1]}[{path[-1]}]"
    )


def with_label(df: DataFrame) -> DataFrame:
    """Add the 0/1 default label, which is null when the outcome is unknown."""
    return with_columns(df, **{LABEL: LABEL_FROM_TARGET})


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the booked loans used for training and add the label column."""
    return with_label(read_table(spark, data_dir, "applications"))


def read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the out-of-time holdout loans used for testing and add the label column."""
    return with_label(read_table(spark, data_dir, "holdout_applications"))


def read_train_and_test(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "train": read_applications(spark, data_dir),
        "test": read_holdout(spark, data_dir),
    }


def read_code_book(spark: SparkSession, data_dir: str) -> CodeBook:
    entries_df = spark.read.schema(_CODE_BOOK_SCHEMA).parquet(
        _table_pattern(data_dir, "code_book")
    )
    return CodeBook.from_frame(entries_df)


def read_decoded_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the booked loans with categorical codes decoded to level names."""
    return read_code_book(spark, data_dir).transform(read_applications(spark, data_dir))


def labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null label."""
    return df.filter(all_not_null([LABEL]))


def filter_complete_rows(df: DataFrame, code_book: CodeBook) -> DataFrame:
    """Return the rows with a label, no null numeric attributes and only known codes. Expects undecoded input."""
    return df.filter(all_not_null([LABEL, *NUMERIC_COLUMNS])).filter(
        code_book.all_listed(CATEGORICAL_COLUMNS)
    )
