"""Tests for sparse one-hot encoding, sparse logistic regression, and correlations across hundreds of columns."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array

from riskloom.execution import create_literal_df
from riskloom.models.training import NoTrainingRows
from riskloom.models.wide_logit import WideLogit
from riskloom.operators import correlation, sparse_encoding, wide_correlation
from riskloom.operators.encoding import OneHotEncoder
from riskloom.operators.sparse_encoding import SparseOneHotEncoder
from riskloom.operators.wide_correlation import all_correlations, find_correlated_pairs
from tests.support import assert_rows, spark_settings


@pytest.mark.parametrize("inline_bytes", [0, 4096])
def test_sparse_encoder_matches_dense_at_low_cardinality(
    spark, as_if_large, monkeypatch, inline_bytes
):
    monkeypatch.setattr(sparse_encoding, "INLINE_BYTES", inline_bytes)
    schema = "id int, word string, number bigint"
    rows = [
        (0, "é", 10),
        (1, "Z", 9),
        (2, None, -(2**62)),
        (3, "", 1 - 2**62),
        (4, "🙂", None),
        (5, "\uffff", 10),
    ]
    train = create_literal_df(spark, rows, schema)
    test = create_literal_df(spark, [*rows, (6, "new", 9)], schema)
    sparse = SparseOneHotEncoder(["word", "number"], unseen="zeros").fit(train)
    dense = OneHotEncoder(["word"], null_is_level=True).fit(train)
    dense.levels["number"] = [str(-(2**62)), str(1 - 2**62), "9", "10", None]

    assert [
        name for _, name in sorted(sparse.indicators().collect())
    ] == dense.indicators()
    expected = [
        (row.id, list(np.flatnonzero(row[1:])))
        for row in dense.transform(test).collect()
    ]
    assert_rows(sparse.transform(test).select("id", "active"), expected)


def test_high_cardinality_logit_converges_without_collecting_levels(spark, monkeypatch):
    train_df = spark.range(300_000).selectExpr(
        "id row_id",
        "IF(id % 3 = 0, 7, id DIV 3) broker",
        "id % 11 / 11 x",
        "int(hash(id) % 9 < 4 * x) label",
    )
    df_class, collected = type(train_df), []
    with monkeypatch.context() as patch:
        for name, action in (
            ("collect", df_class.collect),
            ("toArrow", df_class.toArrow),
        ):
            patch.setattr(
                df_class,
                name,
                lambda df, action=action: collected.append(action(df)) or collected[-1],
            )
        encoder = SparseOneHotEncoder(["broker"], first_feature=1).fit(train_df)
        model = WideLogit(["x"], shared_width=1, c=2).fit(encoder.transform(train_df))
    assert encoder.width == 100_000 and max(map(len, collected)) < 50

    scored = (
        model.transform(encoder.transform(train_df))
        .selectExpr("broker", "x", "2 * (label - score) pull")
        .toPandas()
    )
    expected = [scored.pull @ scored.x, *scored.groupby("broker").pull.sum()[1:]]
    assert (
        np.abs(
            model.coefficients().toPandas().sort_values("feature").coefficient
            - expected
        ).max()
        < 1e-6
    )
    assert abs(scored.pull.sum()) < 1e-6


def test_wide_logit_matches_spark_ml_on_sparse_vectors(spark):
    columns = (
        "id row_id",
        "id % 3 a",
        "id % 17 b",
        "id % 5 x",
        "int(hash(id) > 0) label",
    )
    df = spark.range(400, numPartitions=1).selectExpr(*columns)
    encoder = SparseOneHotEncoder(["a", "b"], first_feature=1).fit(df)
    encoded = encoder.transform(df).withColumn("features", encoder.vector(["x"]))
    spark_ml_df = (
        LogisticRegression(regParam=1 / 400, standardization=False, tol=1e-9)
        .fit(encoded)
        .transform(encoded)
    )
    comparison_df = (
        WideLogit(["x"], encoder.starts[-2]).fit(encoded).transform(spark_ml_df)
    )
    scores = comparison_df.select(
        "score", vector_to_array("probability")[1].alias("theirs")
    ).toPandas()
    assert list(scores.score) == pytest.approx(list(scores.theirs), abs=1e-4)

    with pytest.raises(ValueError, match="at most one wide indicator"):
        WideLogit(["x"], shared_width=1).fit(encoded)
    with pytest.raises(NoTrainingRows):
        WideLogit(["x"], shared_width=3).fit(encoded.limit(0))


def test_wide_correlations_with_nulls_match_pandas_in_one_scan(spark, tmp_path, capsys):
    rng = np.random.default_rng(0)
    values = (
        rng.normal(size=(700, 12)) @ rng.normal(size=(12, 300))
        + rng.normal(size=(700, 300))
        + 1e5
    )
    pdf = pd.DataFrame(
        np.where(rng.random(values.shape) < rng.random(300) * 0.6, np.nan, values)
    ).add_prefix("x.")
    for part in range(3):
        pdf[part::3].to_parquet(tmp_path / f"{part}.parquet", index=False)

    actual_df = all_correlations(spark.read.parquet(str(tmp_path)), pdf.columns)
    actual_df.explain("formatted")
    assert capsys.readouterr().out.count("ReadSchema") == 1
    non_null = pdf.notna().astype(int)
    counts = (non_null.T @ non_null).to_dict()
    correlations = pdf.corr().to_dict()
    assert_rows(
        actual_df,
        [
            (a, b, counts[a][b], correlations[a][b])
            for a, b in combinations(sorted(pdf), 2)
        ],
        1e-6,
    )


def test_tiled_correlations_handle_constant_values_and_outliers(spark, monkeypatch):
    monkeypatch.setattr(wide_correlation, "TILE_COLUMNS", 4)
    monkeypatch.setattr(wide_correlation, "BLOCK_VALUES", 100)
    row_ids = np.arange(90.0)
    pdf = pd.DataFrame(
        {
            "a_outlier_where_b_is_missing": np.where(
                row_ids % 3 == 0, 1e12, row_ids % 7
            ),
            "b": np.where(row_ids % 3 == 0, np.nan, row_ids % 7 + row_ids % 2),
            "constant_where_b_is_present": np.where(row_ids % 3 == 0, row_ids, 0.1),
            "empty": np.nan,
            "falling": np.where(row_ids == 5, np.inf, -row_ids),
            "once": np.where(row_ids == 8, 1, np.nan),
        }
    )
    expected = []
    for a, b in combinations(pdf, 2):
        pair_pdf = pdf[[a, b]].replace(np.inf, np.nan).dropna()
        expected.append(
            (
                a,
                b,
                len(pair_pdf),
                np.corrcoef(pair_pdf.T)[0, 1] if pair_pdf.nunique().min() > 1 else None,
            )
        )
    df = spark.createDataFrame(pdf).coalesce(2)
    assert_rows(all_correlations(df, df.columns), expected)
    assert_rows(
        find_correlated_pairs(df, df.columns[:4], 0.6),
        [pair for pair in expected[:2] if abs(pair[3]) > 0.6],
    )
    assert (
        all_correlations(df.limit(0), ["b", "once"])
        .where("r IS NOT NULL OR n > 0")
        .collect()
        == []
    )


def test_grouped_wide_correlations_match_pandas_without_row_expansion(spark, capsys):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(600, 4)) @ rng.normal(size=(4, 40)) + rng.normal(
        size=(600, 40)
    )
    pdf = pd.DataFrame(
        np.where(rng.random(values.shape) < 0.2, np.nan, values)
    ).add_prefix("x.")
    groups = [(0, "web"), (1, "web"), (None, "web"), (1, None)]
    group_indices = rng.choice(len(groups), len(pdf), p=[0.6, 0.2, 0.1, 0.1])
    schema = ", ".join(
        ["label int", "`sales.channel` string", *(f"`{name}` double" for name in pdf)]
    )
    df = create_literal_df(
        spark,
        [(*groups[idx], *row) for idx, row in zip(group_indices, pdf.values.tolist())],
        schema,
    )

    expected = []
    for idx, group_pdf in pdf.groupby(group_indices):
        non_null = group_pdf.notna().astype(int)
        counts, correlations = (
            non_null.T @ non_null
        ).to_dict(), group_pdf.corr().to_dict()
        expected += [
            (*groups[idx], a, b, counts[a][b], correlations[a][b])
            for a in pdf
            for b in pdf
        ]
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual_df = correlation.correlation_matrix(
            df.coalesce(2), list(pdf), ["label", "sales.channel"], "pearson"
        )
        assert_rows(actual_df, expected)
    actual_df.explain()
    assert "Expand" not in capsys.readouterr().out


@pytest.mark.parametrize("rows", [0, 60])
def test_matrix_product_correlation_tests_match_row_expansion(spark, monkeypatch, rows):
    columns = (
        "id z",
        "IF(id % 4 = 0, NULL, hash(id) % 50 + id) a",
        "7 flat",
        "IF(id < 2, id, double('NaN')) rare",
    )
    df = spark.range(rows, numPartitions=2).selectExpr(*columns)
    pairs = [
        ("z", "a"),
        ("a", "z"),
        ("a", "z"),
        ("a", "a"),
        ("flat", "flat"),
        ("flat", "z"),
        ("rare", "z"),
    ]
    row_expansion_df = correlation.correlation_tests(df, pairs)
    monkeypatch.setattr(correlation, "MAX_EXPANDED_PAIRS", 0)
    matrix_product_df = correlation.correlation_tests(df, pairs)
    assert matrix_product_df.dtypes == row_expansion_df.dtypes
    assert_rows(matrix_product_df, row_expansion_df.collect())
