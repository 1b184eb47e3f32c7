"""Streaming jobs match the batch result regardless of how their input arrives, including after a restart."""

import shutil
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.plans import streams
from riskloom.plans.sql import load_statements
from riskloom.sources.tables import read_table
from tests.support import assert_matches_sql

STREAMED_TABLES = {
    "stream_load_lines": "application_lines",
    "stream_score_applications": "incoming_applications",
    "stream_outlier_alerts": "incoming_applications",
    "stream_default_rates": "applications",
    "stream_threshold_metrics": "model_scores",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_resumes_without_losing_or_duplicating_rows(
    spark, hostile_tables, tmp_path, name
):
    job = getattr(streams, name)
    table = f"{STREAMED_TABLES[name]}.parquet"
    data_dir = tmp_path / "tables"
    output_dir = tmp_path / "output"
    late_file = Path(table) / "part-2.parquet"
    shutil.copytree(
        hostile_tables,
        data_dir,
        ignore=lambda folder, _: [late_file.name] * folder.endswith(f"/{table}"),
    )
    job(spark, str(data_dir), output_dir)

    # Simulate a failure after the first batch is written but before Spark commits it to the checkpoint.
    for commit_file in (output_dir / "progress" / "commits").iterdir():
        commit_file.unlink()
    shutil.copy(hostile_tables / late_file, data_dir / late_file)

    assert_matches_sql(
        job(spark, str(data_dir), output_dir), load_statements()[name], hostile_tables
    )


@pytest.mark.parametrize(
    ("name", "fixed"),
    [
        ("stream_outlier_alerts", "applications"),
        ("stream_threshold_metrics", "holdout_applications"),
    ],
)
def test_restart_reuses_initial_outlier_bounds_and_labels(
    spark, hostile_tables, tmp_path, name, fixed
):
    job = getattr(streams, name)
    table = f"{STREAMED_TABLES[name]}.parquet"
    data_dir = tmp_path / "tables"
    output_dir = tmp_path / "output"
    late_file = Path(table) / "part-2.parquet"
    shutil.copytree(
        hostile_tables,
        data_dir,
        ignore=lambda folder, _: [late_file.name] * folder.endswith(f"/{table}"),
    )
    job(spark, str(data_dir), output_dir)

    modified_df = read_table(spark, hostile_tables, fixed).withColumns(
        {"age": F.col("age") + 50, "target": F.lit(2)}
    )
    modified_df.write.parquet(str(data_dir / f"{fixed}.parquet"), mode="append")
    shutil.copy(hostile_tables / late_file, data_dir / late_file)

    assert_matches_sql(
        job(spark, str(data_dir), output_dir), load_statements()[name], hostile_tables
    )


def test_loaded_and_quarantined_lines_match_reported_counts(
    spark, hostile_tables, tmp_path
):
    counts = streams.stream_load_lines(spark, hostile_tables, tmp_path).toPandas()
    (batch_dir,) = tmp_path.glob("loaded/batch-*/attempt-*")
    assert len(pd.read_parquet(batch_dir / "rows")) == counts.accepted.sum()
    assert (
        pd.read_parquet(batch_dir / "quarantine").reason.count()
        == counts.rejected.sum()
    )
