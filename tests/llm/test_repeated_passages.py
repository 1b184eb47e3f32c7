"""Tests for passage deduplication with a sparse suffix array against a brute-force n-gram reference."""

import pytest

from riskloom.llm import repeated_passages as module
from riskloom.llm.repeated_passages import remove_repeated_passages
from tests.llm.brute_force import assert_matches_ngram_reference
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    with_conflicting_columns,
)


def test_keeps_only_first_occurrence_of_repeated_passages(spark):
    generator = TextGenerator(10)
    passages = {length: generator.text(length) for length in (49, 50, 51, 130)}
    long_text = generator.text(20_000)
    corpus = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generator.text(prefix_len)}\n{passage}\t{generator.text(suffix_len)}"
            for passage in passages.values()
            for prefix_len, suffix_len in [(9, 0), (0, 70), (40, 40)]
        ),
        passages[130].upper(),
        "é " * 400,
        long_text,
        generator.edited(long_text, 150),
    ]
    texts = dict(enumerate(corpus))
    docs = with_conflicting_columns(
        documents(spark, texts.items()), "spans cut seed removed_words"
    )
    rows_by_id = collect_by_id(remove_repeated_passages(docs))
    assert_matches_ngram_reference(rows_by_id, texts, 50)
    assert {(row.spans, row.cut, row.seed) for row in rows_by_id.values()} == {
        ("clash",) * 3
    }


@pytest.mark.parametrize(("width", "part_suffixes"), [(9, 1024), (8, 4)])
def test_handles_overlapping_repeats_and_skewed_seeds(
    spark, monkeypatch, as_if_large, width, part_suffixes
):
    monkeypatch.setattr(module, "PART_SUFFIXES", part_suffixes)
    generator = TextGenerator(11, vocabulary=3)
    texts = {
        doc_id: generator.text(generator.draw.randint(0, 60))
        for doc_id in generator.draw.sample(range(-99, 99), 60)
    }
    assert_matches_ngram_reference(
        collect_by_id(remove_repeated_passages(documents(spark, texts.items()), width)),
        texts,
        width,
    )


def test_duplicate_rows_do_not_remove_first_occurrence(spark):
    text = TextGenerator(12).text(80)
    rows_by_id = collect_by_id(
        remove_repeated_passages(
            documents(spark, [(1, text), (1, text), (None, text), (2, text)])
        )
    )
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == {1: text, 2: ""}


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
