"""End-to-end tests of the credit study, run from text files (with a restart) and from the raw lines table."""

import shutil

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from riskloom.models.selection import Selection
from riskloom.plans import study
from riskloom.sources.tables import read_holdout
from tests import brute_force
from tests.support import assert_rows, cluster_layout


def stop(*_):
    raise InterruptedError


def test_study_resumes_and_its_model_ranks_holdout_loans(
    spark, small_tables, tmp_path, monkeypatch
):
    input_path = tmp_path / "loans.txt"
    output_dir = tmp_path / "study"
    input_path.write_text(
        "\n".join(
            pd.read_parquet(
                f"{small_tables}/application_lines.parquet"
            ).raw_line.dropna()
        )
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "oversample", stop)
        study.full_credit_study(spark, small_tables, output_dir, str(input_path))
    monkeypatch.setattr(study, "parse_lines", stop)
    metrics = study.full_credit_study(
        spark, small_tables, output_dir, str(input_path)
    ).toPandas()

    values = metrics.set_index(["stage", "figure"]).value
    assert (
        values["split"].sum()
        == values["clean", "applications_rows"]
        < values["load", "applications_rows"]
    )
    assert set(values["select"].index) == set(values["explain"].index)

    (model_dir,) = output_dir.glob("tune/attempt-*/model")
    scored = PipelineModel.load(str(model_dir)).transform(
        read_holdout(spark, small_tables)
    )
    scored = scored.select("label", "score").dropna().toPandas()
    assert brute_force.auc(scored.label, scored.score) > 0.68


def read_stage_table(output_dir, stage: str, table: str) -> pd.DataFrame:
    (table_dir,) = output_dir.glob(f"{stage}/attempt-*/{table}")
    return pd.read_parquet(table_dir).set_index("row_id").sort_index()


@pytest.fixture(scope="module")
def two_layouts(spark, small_tables, tmp_path_factory):
    """Run the same study on two cluster layouts and return each run's output directory and metrics."""
    runs = []
    for cores, partitions in ((4, 4), (16, 7)):
        output_dir = tmp_path_factory.mktemp("study")
        with cluster_layout(spark, cores, partitions):
            runs.append(
                (
                    output_dir,
                    study.full_credit_study(spark, small_tables, output_dir).collect(),
                )
            )
    return runs


def test_study_is_independent_of_cluster_layout(two_layouts):
    (dir_a, metrics_a), (dir_b, metrics_b) = two_layouts
    pd.testing.assert_frame_equal(
        read_stage_table(dir_a, "split", "test"),
        read_stage_table(dir_b, "split", "test"),
    )
    assert_rows(metrics_a, metrics_b)


def test_target_encoding_does_not_leak_validation_fold_labels(two_layouts):
    run_dir, _ = two_layouts[0]
    encoded = read_stage_table(run_dir, "encode", "train")
    purpose = read_stage_table(run_dir, "split", "train").purpose
    for fold, column in study.OUT_OF_FOLD_PURPOSE_COLUMNS.items():
        out_of_fold_labels = encoded.label[encoded.fold != fold]
        expected = purpose.map(out_of_fold_labels.groupby(purpose).mean()).fillna(
            out_of_fold_labels.mean()
        )
        assert list(encoded[column]) == pytest.approx(list(expected))


def test_study_fails_when_no_feature_beats_noise(
    spark, small_tables, two_layouts, tmp_path, monkeypatch
):
    shutil.copytree(
        two_layouts[0][0], tmp_path / "study", ignore=shutil.ignore_patterns("select")
    )
    monkeypatch.setattr(
        study, "select_beating_noise", lambda *_: Selection([], {"noise": 1.0})
    )
    with pytest.raises(
        ValueError, match="No feature is more important than random noise"
    ):
        study.full_credit_study(spark, small_tables, tmp_path / "study")
