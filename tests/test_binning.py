"""Tests comparing single-task and distributed ChiMerge with a sequential reference implementation."""

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import binning
from riskloom.operators.binning import ChiMerge
from riskloom.operators.ordering import with_row_number
from riskloom.plans.features import chimerge_bins, chimerge_price_bins
from riskloom.schema import CONTINUOUS_COLUMNS
from tests import brute_force
from tests.support import assert_rows, read_pandas_loans


def test_chimerge_bins_match_reference(spark, hostile_tables, tmp_path):
    loans = read_pandas_loans(hostile_tables).dropna(subset=["label"])
    expected = [
        (column, bin_index, *map(int, interval))
        for column in CONTINUOUS_COLUMNS
        for bin_index, interval in enumerate(
            brute_force.chi_merge(loans[column], loans.label, 4)
        )
    ]
    assert_rows(chimerge_bins(spark, hostile_tables, tmp_path), expected)
    binned = pd.read_parquet(tmp_path / "binned")
    for column, bin_index, _, _, n_rows, _ in expected:
        assert binned.label[binned[f"{column}_chimerge"] == bin_index].count() == n_rows
        assert binned[f"{column}_chimerge"].isna().equals(binned[column].isna())


def test_chimerge_price_bins_match_reference(spark, hostile_tables, tmp_path):
    loans = read_pandas_loans(hostile_tables).dropna(subset=["label"])
    expected = brute_force.chi_merge(loans.purchase_price, loans.label, 4)
    assert_rows(
        chimerge_price_bins(spark, hostile_tables, tmp_path),
        [(i, *row) for i, row in enumerate(expected)],
    )
    binned = pd.read_parquet(tmp_path / "binned")
    assert list(binned.groupby("purchase_price_chimerge").label.count()) == [
        n_rows for _, _, n_rows, _ in expected
    ]


def make_noisy_rows(seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 1200, 2500) / 7
    return pd.DataFrame(
        {
            "x": x,
            "label": (rng.random(len(x)) < 0.35 + 0.2 * np.sin(x / 20)).astype(int),
        }
    )


SHAPES = {
    "noisy": make_noisy_rows(1),
    "one step": pd.DataFrame({"x": range(400), "label": [0] * 150 + [1] * 250}),
    "periodic": pd.DataFrame({"x": range(150), "label": [0, 1] * 75}),
}


@pytest.mark.parametrize("shape", SHAPES)
def test_parallel_merge_matches_sequential_merge(spark, shape):
    pdf = SHAPES[shape]
    bins = ChiMerge(["x"], task_intervals=100).fit(spark.createDataFrame(pdf))
    assert bins.intervals["x"] == brute_force.chi_merge(pdf.x, pdf.label, 4)


def test_raises_when_periodic_labels_exceed_task_interval_limit(spark):
    df = spark.range(1000).selectExpr("id AS x", "int(id % 2) AS label")
    with pytest.raises(ValueError, match="over more than 200 of them"):
        ChiMerge(["x"], task_intervals=100, max_task_intervals=200).fit(df)


@pytest.mark.parametrize("seed", [2, 3])
def test_parallel_pass_matches_intermediate_state_of_sequential_merge(spark, seed):
    pdf = make_noisy_rows(seed)
    initial_bins = brute_force.chi_merge(pdf.x, pdf.label, len(pdf))
    numbered_df = with_row_number(
        spark.createDataFrame(initial_bins, binning.Interval._fields),
        "min_value",
        "position",
    )
    merged_bins = sorted(
        map(
            tuple,
            binning._merge_by_window_consensus(
                numbered_df, len(initial_bins), 200, 2
            ).collect(),
        )
    )
    assert len(merged_bins) < len(initial_bins) / 2
    assert merged_bins == brute_force.chi_merge(pdf.x, pdf.label, len(merged_bins))


def test_few_or_no_values(spark):
    df = spark.createDataFrame(
        [(1, None, 0), (2, None, 0), (3, 5, None)], "few int, none int, label int"
    )
    assert ChiMerge(["few", "none"]).fit(df).intervals == {
        "few": [(1, 1, 1, 0), (2, 2, 1, 0)],
        "none": [],
    }
