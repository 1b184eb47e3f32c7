"""Checks for Shapley values against brute-force coalition enumeration, and for missing model features."""

import numpy as np
import pytest
from riskloom.models.trees import read_saved_trees
from riskloom.sources.tables import read_table
from tests import brute_force


def wide(contributions):
    return contributions.pivot(
        index="row_id", columns="attribute", values="contribution"
    )


def check_explanations(
    explanations, df, ensemble, attributes, n_exact_rows: int
) -> None:
    explanations = explanations.toPandas()
    shap_values, (base_value,) = wide(explanations), set(explanations.base_value)
    margins = (
        ensemble.transform(df)
        .select("row_id", "margin")
        .toPandas()
        .set_index("row_id")
        .margin.sort_index()
    )
    np.testing.assert_allclose(base_value + shap_values.sum(axis=1), margins, atol=1e-9)
    for row in df.orderBy("row_id").take(n_exact_rows):
        expected = dict.fromkeys(attributes, 0) | brute_force.shapley_values(
            ensemble.trees, row
        )
        assert shap_values.loc[row.row_id].to_dict() == pytest.approx(
            expected, abs=1e-11
        )


def test_missing_attribute_error_includes_column_name(spark, small_tables):
    with pytest.raises(ValueError, match="lacks attributes that the model uses: age"):
        read_saved_trees(spark, small_tables).transform(
            read_table(spark, small_tables, "applications").drop("age")
        )
