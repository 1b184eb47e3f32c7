"""Tests for language span detection in mixed-language texts, using three synthetic languages."""

from itertools import accumulate, product

import numpy as np
import pytest

from riskloom.execution import create_literal_df
from riskloom.llm.language_id import LanguageIdentifier, train_identifier
from riskloom.llm.language_spans import viterbi_decode, mark_language_spans
from tests.llm.corpus import with_conflicting_columns

SYLLABLES = {
    "aa": ["ka", "ti", "mo", "ru"],
    "bb": ["ser", "ent", "ol", "ti"],
    "cc": ["жа", "ни", "ko", "лэ"],
}
SCHEMA = "doc_id long, text string"


def prose(rng: np.random.Generator, lang: str, num_sentences: int) -> str:
    syllables = rng.choice(SYLLABLES[lang], (num_sentences, 9, 3))
    return "".join(" ".join(map("".join, sentence)) + ". " for sentence in syllables)


def collect_spans(spans_df) -> dict:
    return {
        row.doc_id: [span[:3] for span in row.lang_spans] for row in spans_df.collect()
    }


@pytest.fixture(scope="module")
def identifier(spark):
    rng = np.random.default_rng(0)
    rows = [(lang, prose(rng, lang, 300)) for lang in SYLLABLES]
    return train_identifier(
        create_literal_df(spark, rows, "lang string, text string"), steps=40
    )


def test_viterbi_matches_exhaustive_search():
    def score_path(emissions, labels):
        return emissions[range(len(labels)), labels].sum() - 3 * np.count_nonzero(
            np.diff(labels)
        )

    for trial, emissions in enumerate(
        np.random.default_rng(0).integers(8, size=(30, 5, 3)).astype(float)
    ):
        emissions = emissions[: trial % 5 + 1]
        best_score = max(
            score_path(emissions, labels)
            for labels in product(range(3), repeat=len(emissions))
        )
        assert score_path(emissions, viterbi_decode(emissions, 3)) == best_score


def test_unseen_texts_are_split_exactly_at_language_boundaries(spark, identifier):
    rng = np.random.default_rng(1)
    rows = []
    expected = {}
    for doc_id, langs in enumerate(
        [["aa"], ["cc", "aa"], ["aa", "bb", "aa"], ["bb", "cc", "aa"] * 300]
    ):
        segments = [prose(rng, lang, rng.integers(1, 5)) for lang in langs]
        lengths = list(map(len, segments))
        rows.append((doc_id, "".join(segments)))
        expected[doc_id] = list(zip(accumulate(lengths, initial=0), lengths, langs))
    spans_df = mark_language_spans(
        create_literal_df(spark, rows, SCHEMA).coalesce(1), identifier
    )
    assert collect_spans(spans_df) == expected
    assert spans_df.filter(
        "exists(lang_spans, span -> span.score NOT BETWEEN 0.8 AND 1)"
    ).isEmpty()


def test_handles_loanwords_edge_cases_and_empty_tables(spark, identifier):
    rng = np.random.default_rng(2)
    aa_text = prose(rng, "aa", 2)
    cc_text = prose(rng, "cc", 2)
    loanword_text = f"{aa_text}serent. {aa_text}"
    numbered_text = f"12. {aa_text}3 + 4\n"
    rows = [
        (1, None),
        (2, ""),
        (3, "1. 2.\n"),
        (4, loanword_text),
        (4, loanword_text),
        (None, numbered_text + cc_text),
    ]
    docs = with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA), "lang_spans start score"
    ).coalesce(1)
    spans_df = mark_language_spans(docs, identifier)
    mixed_spans = [
        (0, len(numbered_text), "aa"),
        (len(numbered_text), len(cc_text), "cc"),
    ]
    assert collect_spans(spans_df) == {
        1: [],
        2: [],
        3: [],
        4: [(0, len(loanword_text), "aa")],
        None: mixed_spans,
    }
    assert spans_df.count() == len(rows)
    assert mark_language_spans(docs.limit(0), identifier).collect() == []
    assert not any(
        collect_spans(
            mark_language_spans(docs, LanguageIdentifier([], identifier.network))
        ).values()
    )
