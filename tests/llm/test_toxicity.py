"""Tests for text normalization, lexicon matching and lexicon learning. All insults and obfuscations are synthetic."""

import math
import random
from collections import Counter

import pytest

from riskloom.execution import create_literal_df
from riskloom.llm.folding import TextNormalizer
from riskloom.llm.lexicon import SEED_LEXICON, Lexicon, LexiconMatcher
from riskloom.llm.toxicity import (
    learn_lexicon,
    score_toxicity,
    downweight_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    physical_plan,
    with_conflicting_columns,
)

LEXICON = Lexicon(
    {
        "idiot": 5.0,
        "loser": 3.0,
        "trash": 4.0,
        "ass": 4.0,
        "moron*": 2.0,
        "shut up": 1.0,
    },
    ["trash can"],
)


@pytest.fixture(scope="module")
def matcher():
    return LexiconMatcher(LEXICON, TextNormalizer())


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("IDIOT, idiot idiot!", {"idiot": 3}),
        ("1d10t 1053r tr@$h", {"idiot": 1, "loser": 1, "trash": 1}),
        (
            "idi\N{CYRILLIC SMALL LETTER O}t \N{GREEK CAPITAL LETTER TAU}RASH",
            {"idiot": 1, "trash": 1},
        ),
        (
            "\N{FULLWIDTH LATIN SMALL LETTER I}di\N{ZERO WIDTH SPACE}\N{MATHEMATICAL BOLD SMALL O}t",
            {"idiot": 1},
        ),
        ("idiot$$$ morons moronic oxymoron", {"idiot": 1, "moron*": 2}),
        ("class 455 $5 assist", {}),
        ("the Trash-can, trash cannot", {"trash": 1}),
        ("shut \n up", {"shut up": 1}),
        (
            "ídiot i\N{COMBINING ACUTE ACCENT}diot ıdiot iԁiot İDIØT ɪᴅɪᴏᴛ 🅸🅳🅸🅾\N{VARIATION SELECTOR-16}🆃",
            {"idiot": 7},
        ),
        ("id!ot !diot |oser", {"idiot": 2, "loser": 1}),
        ("idiot!loser", {"idiot": 1, "loser": 1}),
    ],
)
def test_matches_obfuscated_terms_and_respects_exceptions(matcher, text, hits):
    assert [
        term_counts for term_counts, _ in matcher.hits(["shut", text, "can", ""])
    ] == [{}, hits, {}, {}]


def test_accented_term_requires_precomposed_or_combining_accent():
    accented_matcher = LexiconMatcher(Lexicon({"raté": 1.0}), TextNormalizer())
    texts = ["RATÉ", "rate\N{COMBINING ACUTE ACCENT}", "rate"]
    assert [hits.total() for hits, _ in accented_matcher.hits(texts)] == [1, 1, 0]


def test_automaton_matches_brute_force_scan(matcher):
    rng = random.Random(0)
    vocabulary = "idiot idiots loser trash can cannot ass class moron morons oxymoron shut up the".split()
    char_variants = {
        "a": "aAаá4",
        "e": "eEе3",
        "i": "iIіï1",
        "o": "oOοö0",
        "s": "sSѕ5",
        "t": "tTт",
    }

    def find_spans(words: list[str], phrase: str) -> list[range]:
        *leading, last = phrase.split()
        ends = (
            i
            for i, word in enumerate(words)
            if word == last or last[-1] == "*" and word.startswith(last[:-1])
        )
        return [
            range(i - len(leading), i + 1)
            for i in ends
            if words[max(i - len(leading), 0) : i] == leading
        ]

    def count_hits(words: list[str]) -> Counter:
        exception_spans = [
            set(span)
            for phrase in LEXICON.exceptions
            for span in find_spans(words, phrase)
        ]
        spans = (
            (term, span) for term in LEXICON.weights for span in find_spans(words, term)
        )
        return Counter(
            term
            for term, span in spans
            if not any(excluded.issuperset(span) for excluded in exception_spans)
        )

    accent_preserving_map = {
        ord(variant): char
        for char, variants in char_variants.items()
        for variant in variants
        if variant not in "áïö"
    }
    for _ in range(300):
        words = rng.choices(vocabulary, k=rng.randrange(40))
        obfuscated = [
            word[0]
            + "".join(rng.choice(char_variants.get(char, char)) for char in word[1:])
            for word in words
        ]
        text = "".join(word + rng.choice([" ", ", ", "\n", "-"]) for word in obfuscated)
        expected = count_hits(words) | count_hits(
            [word.translate(accent_preserving_map) for word in obfuscated]
        )
        assert matcher.hits([text]) == [(expected, len(words))]


def test_downweights_only_near_duplicates(spark):
    generator = TextGenerator(22)
    phrase = generator.text(12)
    original = generator.text(200)
    texts = [
        *(f"{generator.text(60)} {phrase}" for _ in range(50)),
        *(generator.edited(original, 1) for _ in range(50)),
    ]
    votes = collect_by_id(
        downweight_near_duplicates(
            documents(spark, enumerate(texts)).selectExpr("*", "1 AS toxic")
        )
    )
    assert [votes[doc_id].vote for doc_id in range(50)] == [1] * 50
    assert sum(votes[doc_id].vote for doc_id in range(50, 100)) == pytest.approx(
        1, abs=0.1
    )


def test_learns_all_terms_with_sufficient_support(spark):
    generator = TextGenerator(23)
    insults = [f"q{chr(0x4E00 + offset)}" for offset in range(2_500)]
    toxic_texts = [" ".join(generator.draw.sample(insults, 125)) for _ in range(600)]
    docs_df = documents(
        spark, enumerate([*toxic_texts, *(generator.text(300) for _ in range(1_500))])
    )
    lexicon = learn_lexicon(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id < 600) AS toxic")
    )
    assert lexicon.weights.keys() >= set(insults)


def test_scores_depend_on_term_weights_and_text_length(spark):
    long_text = TextGenerator(5).text(59_998) + " idiot loser"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "you idiot, you loser"),
        (None, long_text),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score fields"), LEXICON
    )
    rows_by_id = collect_by_id(scored_df)

    assert scored_df.columns == [
        "doc_id",
        "text",
        "score",
        "fields",
        "predicted",
        "n_hits",
        "terms",
    ]
    assert "Exchange" not in physical_plan(scored_df)
    for doc_id, word_count, predicted in [(20, 4, 1), (None, 60_000, 0)]:
        row = rows_by_id.pop(doc_id)
        assert row.score == pytest.approx(
            1 / (1 + math.exp(4 - 8 / math.sqrt(1 + word_count / 100)))
        )
        assert (row.predicted, row.n_hits, row.terms) == (
            predicted,
            2,
            ["idiot", "loser"],
        )
    assert all(
        row.score == pytest.approx(1 / (1 + math.exp(4))) for row in rows_by_id.values()
    )


def test_learned_words_and_stems_classify_held_out_texts(spark):
    generator = TextGenerator(6)

    def generate_insult() -> str:
        return generator.draw.choice(
            [
                "qoxa",
                "qexo"
                + generator.draw.choice("bdfghkmn")
                + generator.draw.choice("aeou"),
            ]
        )

    toxic = {doc_id: int(doc_id % 7 == 0) for doc_id in range(900)}
    texts = {
        doc_id: generator.text(80)
        + "".join(f" {generate_insult()}" for _ in range(3 * toxic[doc_id]))
        for doc_id in toxic
    }
    for duplicate_id in range(1000, 1030):
        toxic[duplicate_id], texts[duplicate_id] = 1, f"{texts[0]} bystander"
    labels = [(doc_id, label) for doc_id, label in toxic.items() if doc_id % 3]
    labels += [(None, 1), (3, None), (6, 9), (5000, 1)]

    docs_df = with_conflicting_columns(
        documents(spark, [*texts.items(), (1, None), (None, "x")]), "toxic vote"
    )
    lexicon = learn_lexicon(
        docs_df, create_literal_df(spark, labels, "doc_id long, toxic int")
    )
    assert lexicon.weights.keys() - SEED_LEXICON.weights.keys() == {"qoxa", "qexo*"}
    held_out = collect_by_id(score_toxicity(docs_df.filter("doc_id % 3 = 0"), lexicon))
    assert all(row.predicted == toxic[doc_id] for doc_id, row in held_out.items())


def test_handles_empty_tables_and_duplicate_rows(spark):
    empty_df = documents(spark, [])
    assert (
        learn_lexicon(empty_df, create_literal_df(spark, [], "doc_id long, toxic int"))
        == SEED_LEXICON
    )
    assert score_toxicity(empty_df).collect() == []
    first, second = score_toxicity(
        documents(spark, [(1, "idiot")] * 2), Lexicon({})
    ).collect()
    assert first == second and first.n_hits == 0
