"""Helpers for comparing Spark results with DuckDB and pandas."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import lookup
from riskloom.schema import ATTRIBUTES, CATEGORICAL_COLUMNS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Send small tables down the paths of large ones: many ranges, and no lookup fits a broadcast."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with spark_settings(spark, settings), patch.multiple(
        lookup, BROADCAST_BYTES=0, HOT_KEYS=3, HOT_KEY_SAMPLE=0.5
    ):
        yield


@contextmanager
def cluster_layout(spark: SparkSession, cores: int, partitions: int) -> Iterator[None]:
    """Plan as a cluster with this many cores and shuffle partitions would."""
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.leafNodeDefaultParallelism": str(cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, settings), patch.object(
        type(spark.sparkContext), "defaultParallelism", cores
    ):
        yield


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with a view for every table of a folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _sort_key(row: Sequence) -> tuple:
    exact = [str(value) for value in row if not isinstance(value, float)]
    return exact, [value for value in row if isinstance(value, float)]


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """The same rows in any order; floats agree to a relative ``tolerance``."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        for left, right in zip(got, wanted, strict=True):
            if isinstance(left, float) and right is not None:
                assert math.isclose(
                    left, right, rel_tol=tolerance, abs_tol=tolerance / 1000
                ), (got, wanted)
            else:
                assert left == right, (got, wanted)


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """The same column names, types and rows as a DuckDB statement."""
    with connect(data_dir) as connection:
        expected = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(kind), str(kind).lower()) for kind in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_rows(result, expected.fetchall())


def read_pandas_loans(
    data_dir: str, table: str = "applications", meaning: str | None = "level_name"
) -> pd.DataFrame:
    """A loan table in id order, with its label, and its codes replaced by their ``meaning``."""
    loans = pd.read_parquet(f"{data_dir}/{table}.parquet").sort_values(
        "row_id", ignore_index=True
    )
    loans["label"] = loans.target.map({1: 0, 2: 1})
    loans["purchase_price"] = loans.purchase_price.where(
        np.isfinite(loans.purchase_price)
    )
    book = pd.read_parquet(f"{data_dir}/code_book.parquet")
    for name in CATEGORICAL_COLUMNS if meaning else ():
        loans[name] = loans[name].map(
            book[book.attribute_name == name].set_index("code")[meaning]
        )
    return loans


def read_complete_loans(
    data_dir: str, table: str = "applications", meaning: str = "level_name"
) -> pd.DataFrame:
    loans = read_pandas_loans(data_dir, table, meaning).dropna(
        subset=[*ATTRIBUTES, "label"]
    )
    return loans.astype({"label": int}).reset_index(drop=True)
