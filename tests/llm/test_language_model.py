"""Tests for the backoff automaton against a recursive reference implementation of Kneser-Ney smoothing."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm import relay
from riskloom.llm.language_model import score_texts
from tests.llm.brute_force import BEGIN, END, KneserNey
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
    words_of,
)


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(1, vocabulary=25)
    texts = [
        *(generator.text(length) for length in range(60)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "spam " * 900,
        generator.text(5_000),
    ]
    return [
        *enumerate(texts),
        (7, texts[7]),
        (None, "no id"),
        (303, "never seen before " + texts[40]),
    ]


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(2, 10**6), (3, 4_000), (4, 20_000)]
)
def test_scores_match_reference_model(spark, rows, monkeypatch, order, block_bytes):
    monkeypatch.setattr(relay, "MAX_FAN_OUT", 6)
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 3]
    model = KneserNey(train_texts, order)
    token_counts = Counter(
        token for text in train_texts for token in [*words_of(text), END]
    )

    docs = with_conflicting_columns(
        documents(spark, rows), "block score held_out length"
    )
    scores = score_texts(
        docs, F.col("doc_id") % 3 == 0, order, block_bytes=block_bytes
    ).collect()

    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        text = dict(rows)[row.doc_id]
        tokens = [*words_of(text), END]
        assert row.held_out == (row.doc_id is not None and row.doc_id % 3 == 0)
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in token_counts for token in tokens),
        )
        assert row.train_tokens == token_counts.total()
        unigram_probs = [
            (token_counts[token] + 1) / (row.train_tokens + len(token_counts) + 1)
            for token in tokens
        ]
        assert row.base_score == pytest.approx(sum(map(math.log10, unigram_probs)))
        assert row.score == pytest.approx(
            sum(math.log10(model.probability(ngram)) for ngram in model.grams(text))
        )


def test_reference_probabilities_sum_to_one(rows):
    model = KneserNey([text for _, text in rows], 3)
    vocabulary = [*(word for (word,) in model.counts[1]), "unknown"]
    for context in [
        (BEGIN, BEGIN),
        ("spam", "spam"),
        ("unknown", "one"),
        ("unknown", "unknown"),
    ]:
        assert sum(
            model.probability((*context, token)) for token in vocabulary
        ) == pytest.approx(1)


def test_empty_training_set(spark):
    (row,) = score_texts(documents(spark, [(1, "two words")]), F.lit(True)).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0)


def test_empty_table(spark):
    assert score_texts(documents(spark, [])).collect() == []
