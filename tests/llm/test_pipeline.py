"""End-to-end tests for the corpus pipeline, with cases targeting each stage. The toxic text is synthetic."""

import os
import struct
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.execution import create_literal_df
from riskloom.llm.packing import DEFAULT_TOKENIZER
from riskloom.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)


def write_tables(
    spark, data_dir: Path, rows: list[tuple], benchmark_items: list[str]
) -> str:
    docs = documents(spark, rows).selectExpr(
        "*", "'en' AS lang", "string(NULL) AS source", "length(text) AS n_chars"
    )
    tables = {
        "documents": with_conflicting_columns(
            docs, "score predicted matches removed_words length"
        ),
        "labels": create_literal_df(spark, [], "doc_id long, toxic int"),
        "benchmark": create_literal_df(
            spark, enumerate(benchmark_items), "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_filters_expected_rows_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    generator = TextGenerator(20)
    original = generator.text(200)
    passage = generator.text(70)
    benchmark_item = f"{generator.text(20)}? {generator.text(9)}."
    prefix = generator.text(90)
    suffix = generator.text(90)
    long_text = generator.text(20_000)
    retained_texts = {
        2: original,
        5: f"{generator.text(90)} {passage}",
        9: None,
        10: "",
        11: long_text,
    }
    rows = [
        *retained_texts.items(),
        (1, f"{original} you stupid worthless idiot"),
        (3, original),
        (4, generator.edited(original, 2)),
        (6, f"{prefix} {passage} {suffix}"),
        (7, passage),
        (8, f"{generator.text(50)} {benchmark_item} {generator.text(50)}"),
        (11, long_text),
        (None, "no id"),
    ]
    data_dir = write_tables(spark, tmp_path, rows, [benchmark_item])
    output_dir = tmp_path / "output"
    sequences = (
        corpus_pipeline.run(spark, data_dir, output_dir).toPandas().sort_values("start")
    )

    stages = [
        pd.read_parquet(*output_dir.glob(f"{name}/attempt-*/rows"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        list(stage.columns) == corpus_pipeline.DOCUMENT_COLUMNS for stage in stages
    )
    assert [sorted(stage.doc_id.dropna()) for stage in stages] == [
        [2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 11],
        [2, 5, 6, 7, 8, 9, 10, 11],
        [2, 5, 6, 8, 9, 10, 11],
        [2, 5, 6, 9, 10, 11],
    ]
    assert stages[-1].n_chars.equals(stages[-1].text.str.len())

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    for doc_id, text in {**retained_texts, 6: f"{prefix} {suffix}"}.items():
        packed = b"".join(sequences.token_ids[sequences.doc_id == doc_id])
        assert tokenizer.decode(
            struct.unpack(f"<{len(packed) // 4}I", packed)[:-1]
        ) == (text or "")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, data_dir, output_dir).count() == len(sequences)


@pytest.mark.parametrize(
    ("name", "lost_ids"),
    [
        ("toxicity", []),
        ("near_duplicates", [None, 4, 20]),
        ("repeated_passages", [None, 20]),
        ("decontamination", []),
        ("packing", []),
    ],
)
def test_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, lost_ids):
    generator = TextGenerator(24)
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        *[(20, generator.text(20_000))] * 2,
        (None, "no id"),
    ]
    data_dir = write_tables(spark, tmp_path, rows, [generator.text(20), None, ""])
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, read_table(spark, data_dir, "documents"), data_dir
    )

    expected = Counter(rows) - Counter(
        (doc_id, dict(rows)[doc_id]) for doc_id in lost_ids
    )
    if name == "packing":
        assert Counter(
            row.doc_id for row in result_df.where("start = 0").collect()
        ) == Counter(row[0] for row in rows)
    else:
        assert result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        assert Counter(row[:2] for row in result_df.collect()) == expected


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
