"""Synthetic variants of the sample tables with skewed keys and deliberately corrupted values."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

VALID_LINE = (
    "A11 18 A32 A43 2750 A61 A73 3 A92 A101 2 A123 41 A143 A151 1 A173 1 A191 A202 2"
)

EDGE_CASE_LINES = [
    None,
    "",
    " " * 30,
    "\t",
    "A11",
    " " + VALID_LINE,
    VALID_LINE + " ",
    VALID_LINE + "\r",
    VALID_LINE[:-1] + "+02",
    VALID_LINE[:-1] + "4294967298",
    VALID_LINE.replace(" ", ";"),
    VALID_LINE.replace("2750", "9223372036854775807"),
    VALID_LINE.replace("2750", "9223372036854775808"),
    VALID_LINE.replace("2750", "-9223372036854775808"),
    VALID_LINE.replace("2750", "２７５０"),
    VALID_LINE.replace("2750", "2750.0"),
    VALID_LINE.replace("2750", "1e3"),
    VALID_LINE.replace("2750", "n/a"),
    VALID_LINE.replace("A43", '"A43'),
]

EDGE_CASE_VALUES = {
    "credit_amount": [0, -5, 10**12, -(10**11)],
    "duration_months": [0, -1, 10**6],
    "purchase_price": [float("nan"), float("inf"), float("-inf"), -0.0, 0.0],
    "booking_period": [
        "+7",
        "-0",
        "\t2022",
        "2022\n",
        "２０２２",
        "99999999999999999999",
        "+",
    ],
    "purpose": ["A11", "it's", "${env:HOME}", "nan"],
    "target": [0, -1, 3],
}


def write_adversarial_tables(source_dir: Path, target_dir: Path) -> None:
    """Write each table as a directory of three Parquet files with its rows in random order."""
    rng = random.Random(7)
    corruptors = {
        "applications": _corrupt_loans,
        "holdout_applications": _corrupt_loans,
        "incoming_applications": _corrupt_messages,
        "application_lines": _corrupt_lines,
        "model_scores": _corrupt_scores,
        "code_book": None,
        "model_trees": None,
    }
    for name, corrupt in corruptors.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if corrupt:
            corrupt(rows, rng)
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"part-{part}.parquet",
            )


def _corrupt_loans(rows: list[dict], chance: random.Random) -> None:
    for row in rows:
        row["dependents"] = 1
        if chance.random() < 0.4:
            row["broker_id"] = 1001
        if chance.random() < 0.3:
            row[chance.choice(list(row)[1:])] = None
    template_row = next(
        row for row in rows if None not in row.values() and row["target"] == 2
    )
    for row in chance.sample(rows, len(rows) // 5):
        row.update(template_row, row_id=row["row_id"])
    for column, values in EDGE_CASE_VALUES.items():
        for value in values:
            chance.choice(rows)[column] = value
    rows.append({"row_id": -(2**62)})


def _corrupt_messages(rows: list[dict], chance: random.Random) -> None:
    for row in rows:
        if row["message_id"] % 3 == 0:
            row["application_id"] = 1
    rows += [chance.choice(rows)] * 100


def _corrupt_lines(rows: list[dict], chance: random.Random) -> None:
    first = rows[0]
    rows += [
        {**first, "file_id": -1, "line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(EDGE_CASE_LINES, 1)
    ]
    null_redelivery = {
        **first,
        "delivered_at": first["delivered_at"].replace(year=2025),
        "line_no": 1,
        "raw_line": None,
    }
    rows += [null_redelivery, *[chance.choice(rows)] * 200]


def _corrupt_scores(rows: list[dict], chance: random.Random) -> None:
    deduped = {
        row["row_id"]: row
        for row in rows
        if row["model_name"] == "challenger" and row["score"] is not None
    }
    rows += [
        {**row, "model_name": "inverted", "score": 1 - row["score"]}
        for row in deduped.values()
    ]
    rows += [
        {**row, "model_name": "extremes", "score": chance.choice([-0.0, 0.0, 1.0])}
        for row in deduped.values()
    ]
    rows += [{**rows[0], "model_name": "single", "score": 0.5}] * 500
