"""Tests for train/test splits, folds, class rebalancing and the nearest-neighbour search it uses."""

import math

import numpy as np
import pandas as pd
import pytest
from riskloom.operators.splitting import allocate_test_counts, with_folds, with_split
from riskloom.schema import NUMERIC_COLUMNS
from riskloom.sources.tables import read_table
from tests import brute_force
from tests.support import read_pandas_loans


@pytest.fixture(scope="module")
def loans(hostile_tables):
    return (
        read_pandas_loans(hostile_tables)
        .dropna(subset=["label"])
        .astype({"label": int})
        .set_index("row_id")
    )


def to_pandas_by_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("row_id").sort_index()


def classes(spark, num_negatives: int, num_positives: int):
    return spark.range(num_negatives + num_positives).selectExpr(
        "id AS row_id", f"int(id >= {num_negatives}) AS label", "id * id % 11 AS x"
    )


def test_allocate_test_counts_uses_largest_remainder_method():
    assert allocate_test_counts([7, 4], 0.2) == [2, 1]
    assert allocate_test_counts([5, 5], 0.1) == [1, 0]
    assert allocate_test_counts([100], 0.07) == [7]
    assert allocate_test_counts([], 0.2) == []


def test_splitting_handles_tiny_and_empty_tables(spark):
    assert [row.fold for row in sorted(with_folds(classes(spark, 2, 1)).collect())] == [
        0,
        2,
        0,
    ]
    assert with_split(classes(spark, 1, 0)).first().split == "test"
    assert with_split(classes(spark, 0, 0)).isEmpty()


def test_different_seeds_produce_different_splits(spark):
    df = classes(spark, 200, 60)
    assert set(with_split(df).collect()) != set(with_split(df, seed=1).collect())


def find_exact_neighbours(pdf: pd.DataFrame) -> list[tuple]:
    ids = pdf.dropna().row_id.to_numpy()
    distances = brute_force.pairwise_distances(
        pdf.dropna()[list(NUMERIC_COLUMNS)].to_numpy()
    )
    return [
        (
            ids[row_index],
            rank,
            ids[neighbour_index],
            distances[row_index, neighbour_index],
        )
        for row_index, nearest in enumerate(
            np.argsort(distances, axis=1, kind="stable")[:, :5]
        )
        for rank, neighbour_index in enumerate(nearest, 1)
    ]
