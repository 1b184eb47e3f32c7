"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from riskloom.jobs import get_all_jobs
from riskloom.models.experiments import score_rows
from riskloom.models.learners import Logit, random_forest
from riskloom.operators.scaling import MinMaxScaler
from riskloom.operators.sparse_encoding import ACTIVE, SparseOneHotEncoder
from riskloom.operators.splitting import with_folds, with_split
from riskloom.plans.datasets import Loans
from riskloom.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from riskloom.sources.tables import read_applications
from tests.support import spark_settings


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["decode_codes", "cast_periods", "manual_and_binary_encode"]
)
def test_row_wise_jobs_do_not_shuffle(spark, small_tables, capsys, name):
    assert "Exchange" not in capture_plan(
        get_all_jobs()[name](spark, small_tables), capsys
    )


def test_splits_and_folds_do_not_shuffle_the_table(spark, small_tables, capsys):
    assert "Exchange" not in capture_plan(
        with_folds(with_split(read_applications(spark, small_tables))), capsys
    )


@pytest.mark.parametrize(
    "name", ["default_rate_by_level", "pearson_tests", "chi2_pairs", "mean_test_screen"]
)
def test_all_columns_and_pairs_share_one_scan(spark, small_tables, capsys, name):
    plan = capture_plan(get_all_jobs()[name](spark, small_tables), capsys)
    assert plan.count("ReadSchema") == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables, capsys):
    plan = capture_plan(
        get_all_jobs()["classification_report"](spark, small_tables), capsys
    )
    assert "GreaterThanOrEqual(score,0.0)" in plan
    assert "ReadSchema: struct<row_id:bigint,target:int>" in plan


def assert_compiled(df, capsys) -> None:
    """Assert that generated methods fit within the JVM's 8,000-byte limit for JIT compilation."""
    with spark_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.select("*").explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_forest_scoring_codegen_fits_jit_limit(spark, small_tables, capsys):
    dataset = Loans.with_holdout(spark, small_tables).ordinal()
    assert_compiled(score_rows(dataset.fit(random_forest(2, 1)), dataset.test), capsys)


def test_one_hot_logistic_scoring_codegen_fits_jit_limit(spark, small_tables, capsys):
    dataset = Loans.with_holdout(spark, small_tables).one_hot()
    assert_compiled(
        score_rows(dataset.fit(Logit(scaled=NUMERIC_COLUMNS)), dataset.test), capsys
    )


def test_sparse_broker_encoding_codegen_fits_jit_limit(spark, small_tables, capsys):
    loans = Loans.for_training(spark, small_tables)
    dataset = loans.data.then(
        loans.book,
        MinMaxScaler(NUMERIC_COLUMNS),
        SparseOneHotEncoder([*CATEGORICAL_COLUMNS, "broker_id"]),
    )
    assert_compiled(
        dataset.train.select("row_id", "label", *NUMERIC_COLUMNS, ACTIVE), capsys
    )
