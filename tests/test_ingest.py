"""Tests for application file ingestion. All input lines are synthetic."""

import pytest

from riskloom.execution import create_literal_df
from riskloom.plans.ingest import load_application_files
from riskloom.sources.lines import number_lines, parse_lines, read_lines
from riskloom.sources.tables import read_code_book
from riskloom.sources.workspace import Workspace
from tests.hostile_tables import VALID_LINE
from tests.support import assert_rows, spark_settings


def test_every_line_is_accepted_rejected_or_skipped(spark, small_tables, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "a.txt").write_bytes(
        "\r\n".join([VALID_LINE, "", VALID_LINE, "a11 NA"]).encode()
    )
    (input_dir / "b.txt").write_text(
        "\n".join([VALID_LINE + " extra", "A11 six", "   "])
    )

    applications_df = load_application_files(
        spark, small_tables, str(input_dir), tmp_path / "out"
    )

    decoded_df = applications_df.select("checking_status", "duration_months", "label")
    assert_rows(
        decoded_df, [("negative", 18, 1), ("negative", 18, 1), (None, None, None)]
    )
    assert applications_df.select("row_id").distinct().count() == 3
    workspace = Workspace(spark, str(tmp_path / "out"))
    assert_rows(workspace.read("report"), [(3, 22, 2, 2)])
    assert_rows(
        workspace.read("set_aside")
        .filter("status = 'rejected'")
        .select("raw_line", "reason"),
        [
            (VALID_LINE + " extra", "more than 21 fields"),
            ("A11 six", "duration_months is not an integer"),
        ],
    )


@pytest.mark.parametrize(
    ("encoding", "separator", "remark"),
    [("utf-8", "|", "確 é"), ("latin-1", ";", "réparé"), ("cp1252", "\t", "5 €")],
)
def test_parses_custom_encodings_and_separators(
    spark, tmp_path, encoding, separator, remark
):
    (tmp_path / "file").write_bytes(
        separator.join(["A11", "-6", "N/A", remark]).encode(encoding)
    )
    row = parse_lines(
        read_lines(spark, str(tmp_path / "file"), encoding), separator
    ).first()
    assert (row.duration_months, row.credit_history, row.purpose, row.status) == (
        -6,
        None,
        remark,
        "accepted",
    )


def test_invalid_utf8_bytes_do_not_corrupt_other_fields(spark, tmp_path):
    (tmp_path / "file").write_bytes(b"A11 6 A3\xe9 A43\nA11 \xff6")
    parsed_df = parse_lines(read_lines(spark, str(tmp_path / "file")))
    assert_rows(
        parsed_df.select("status", "purpose"), [("accepted", "A43"), ("rejected", None)]
    )


def test_lines_are_numbered_in_file_order_across_partitions(
    spark, tmp_path, as_if_large
):
    for filename, numbers in (
        ("a", range(300)),
        ("b", range(300, 310)),
        ("c", range(310, 900)),
    ):
        (tmp_path / filename).write_text("\n".join(map(str, numbers)))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered_df = number_lines(read_lines(spark, str(tmp_path)))
    assert_rows(
        numbered_df.select("row_id", "raw_line"),
        [(number, str(number)) for number in range(900)],
    )


def test_read_lines_raises_on_missing_path_or_unsupported_encoding(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No application files"):
        read_lines(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="utf-16"):
        read_lines(spark, str(tmp_path), "utf-16")


def test_decoding_skips_missing_columns(spark, small_tables):
    df = create_literal_df(
        spark, [("A151", "A151"), ("A11", "x")], "housing string, note string"
    )
    assert_rows(
        read_code_book(spark, small_tables).transform(df),
        [("rent", "A151"), (None, "x")],
    )
