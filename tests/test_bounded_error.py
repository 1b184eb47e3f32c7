"""Tests that approximate kernel density estimates stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest
from riskloom.operators.gauss_transform import approx_density_curves
from riskloom.plans.distributions import (
    EXACT_CONTINUOUS_DENSITY_SQL,
    approx_continuous_density,
)
from tests.support import connect


@pytest.mark.parametrize("tables", ["medium_tables", "hostile_tables"])
def test_continuous_densities_are_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sort_keys = ["dataset", "label", "attribute", "point"]
    actual = (
        approx_continuous_density(spark, data_dir)
        .toPandas()
        .sort_values(sort_keys, ignore_index=True)
    )
    exact = (
        connect(data_dir)
        .sql(EXACT_CONTINUOUS_DENSITY_SQL)
        .df()
        .sort_values(sort_keys, ignore_index=True)
    )
    pd.testing.assert_frame_equal(
        actual.drop(columns="density"), exact.drop(columns="density"), rtol=1e-10
    )
    assert len(actual) == 1600 and actual.density.min() >= 0
    assert ((actual.density - exact.density).abs() * exact.bandwidth).max() <= 1e-6


@pytest.mark.parametrize("tolerance", [1e-2, 1e-11])
def test_error_bound_holds_for_point_masses_across_tolerances(spark, tolerance):
    groups = {
        "spikes": [0.0] * 90 + [1.0] * 9 + [0.377],
        None: [1e6, 1e6 + 3, 1e6 + 40],
        "flat": [2.0, 2.0, np.inf],
    }
    df = spark.createDataFrame(
        [(name, value) for name, values in groups.items() for value in values],
        ["kind", "x"],
    )
    actual = approx_density_curves(
        df, ["x"], ["kind"], points=50, tolerance=tolerance
    ).collect()
    assert len(actual) == 100
    for row in actual:
        exact = np.exp(
            -(((row.x - np.array(groups[row.kind])) / row.bandwidth) ** 2) / 2
        ).mean() / np.sqrt(2 * np.pi)
        assert abs(row.density * row.bandwidth - exact) <= tolerance
