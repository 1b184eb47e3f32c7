"""Tests for running jobs from the command line."""

import pandas as pd
import pytest

from riskloom.__main__ import main


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert (
        "default_rate_by_level           Which applicants default most often"
        in capsys.readouterr().out
    )


def test_options_are_passed_to_job(spark, small_tables, tmp_path):
    main(
        [
            "confusion_matrix",
            "--data",
            small_tables,
            "--threshold",
            "0",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    confusion_matrix = pd.read_parquet(tmp_path / "result")
    assert (
        confusion_matrix.n[confusion_matrix.prediction == 0].sum()
        == 0
        < confusion_matrix.n.sum()
    )


def test_missing_required_option_exits_with_error(capsys):
    with pytest.raises(SystemExit):
        main(["load_application_files", "--data", "tables"])
    assert "--files" in capsys.readouterr().err
