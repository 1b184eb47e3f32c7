"""Tests for encoders, scalers and derived features as pipeline stages."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, PipelineModel

from riskloom.execution import create_literal_df
from riskloom.operators.encoding import (
    BinaryEncoder,
    CountEncoder,
    ManualEncoder,
    OneHotEncoder,
    TargetEncoder,
)
from riskloom.operators.outliers import quartile_fences
from riskloom.operators.scaling import MinMaxScaler, FeatureProjector, StandardScaler
from tests.support import assert_rows

SCHEMA = "row_id bigint, `g.é` string, x double, flat bigint, void double, label int"


@pytest.fixture(scope="module")
def train(spark):
    rows = [
        ("a/b", 0.0, 1),
        ("a/b", 2.0, 0),
        ("it's", 4.0, 0),
        (None, 10.0, 0),
        ("Z", None, None),
    ]
    return create_literal_df(
        spark,
        [(i, level, x, 7, None, label) for i, (level, x, label) in enumerate(rows)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def later(spark):
    rows = [
        (0, "a/b", 20.0, 9, 1.0, 1),
        (1, "new", -10.0, 7, 1.0, 1),
        (2, None, None, 7, 1.0, 1),
    ]
    return create_literal_df(spark, rows, SCHEMA)


def test_lookup_encoders_fall_back_for_unseen_and_missing_values(train, later):
    encoders = Pipeline(
        stages=[TargetEncoder("g.é", "rate"), CountEncoder("g.é", "count")]
    ).fit(train)
    assert_rows(
        encoders.transform(later).select("row_id", "rate", "count"),
        [(0, 0.5, 2), (1, 0.25, 0), (2, 0.25, 0)],
    )


def test_manual_and_binary_encoders(later):
    manual_encoder = ManualEncoder({"g.é": {"a/b": 5}, "flat": {7: 0.5}}, suffix="_n")
    pipeline = PipelineModel([manual_encoder, BinaryEncoder("g.é", "other", "a/b")])
    assert_rows(
        pipeline.transform(later).select("`g.é_n`", "flat_n", "other"),
        [(5, -1.0, 0), (-1, 0.5, 1), (-1, 0.5, 1)],
    )


def test_one_hot_orders_levels_and_drops_the_first(train, later):
    assert OneHotEncoder().fit(train).indicators() == ["g.é_a/b", "g.é_it's"]
    assert OneHotEncoder(["x"], null_is_level=True).fit(train).indicators() == [
        "x_2.0",
        "x_4.0",
        "x_10.0",
        "x_nan",
    ]
    encoded_df = OneHotEncoder().fit(train).transform(later)
    assert_rows(
        encoded_df.select("row_id", "`g.é_a/b`", "`g.é_it's`"),
        [(0, 1, 0), (1, 0, 0), (2, 0, 0)],
    )


def test_one_hot_raises_on_unseen_levels_in_error_mode(train, later):
    strict_encoder = OneHotEncoder(unseen="error").fit(train)
    assert strict_encoder.transform(train).count() == 5
    with pytest.raises(SparkRuntimeException, match="Unseen level of g.é: new"):
        strict_encoder.transform(later).collect()


def test_one_hot_raises_on_column_name_collision(train):
    with pytest.raises(ValueError, match="not be unique"):
        OneHotEncoder().fit(train).transform(train.selectExpr("*", "1 AS `g.é_a/b`"))


@pytest.mark.parametrize(
    ("scaler", "offset", "unit"), [(MinMaxScaler, 0, 10), (StandardScaler, 4, 14**0.5)]
)
def test_scalers_use_training_statistics_without_clipping(
    train, later, scaler, offset, unit
):
    scaled_df = (
        scaler(["x", "flat", "void"])
        .fit(train)
        .transform(later)
        .select("row_id", "x", "flat", "void")
    )
    high = (20 - offset) / unit
    low = (-10 - offset) / unit
    assert_rows(
        scaled_df, [(0, high, 2.0, None), (1, low, 0.0, None), (2, None, 0.0, None)]
    )


@pytest.mark.parametrize(
    ("scale", "for_trees", "expected"),
    [(True, False, 2), (True, True, 20), (False, False, 20)],
)
def test_feature_projector_scales_only_when_enabled_for_non_tree_models(
    train, later, scale, for_trees, expected
):
    features_df = (
        FeatureProjector(["x"], ["void"], scale, for_trees).fit(train).transform(later)
    )
    assert features_df.first().asDict() == {
        "row_id": 0,
        "label": 1,
        "x": expected,
        "void": 1,
    }
