"""Tests for the byte-level GRU: agreement with a reference implementation and accuracy on synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.execution import create_literal_df
from riskloom.llm.byte_gru import PADDING_ID, VOCAB_SIZE, ByteGru
from riskloom.llm.language_id import (
    WINDOW_BYTES,
    LanguageIdentifier,
    identify_languages,
    train_identifier,
)
from riskloom.sources.workspace import Workspace
from tests.llm.corpus import (
    collect_by_id,
    documents,
    physical_plan,
    with_conflicting_columns,
)

# The first two languages have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "forth": ["ka", "lo", "mi"],
    "back": ["ak", "ol", "im"],
    "greek": ["κα", "λο", "mi"],
}
EXAMPLE_SCHEMA = "lang string, text string"


def generate_text(lang: str, num_words: int, rng: random.Random) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    rows = [
        (lang, generate_text(lang, 80, rng))
        for lang in rng.choices(list(SYLLABLES), [10, 2, 1], k=200)
    ]
    return [
        *rows,
        *[rows[0]] * 100,
        (None, "kalo"),
        ("digits", "123"),
        ("nothing", None),
    ]


@pytest.fixture(scope="module")
def identifier(spark, examples):
    return train_identifier(
        with_conflicting_columns(
            create_literal_df(spark, examples, EXAMPLE_SCHEMA), "window draw"
        ),
        300,
        steps=60,
    )


def predict_byte_probabilities(network: ByteGru, window: bytes) -> np.ndarray:
    logits = np.tile(network.bias.T, (len(window), 1)).astype(float)
    for direction, positions in enumerate(
        [range(len(window)), reversed(range(len(window)))]
    ):
        state = np.zeros(network.inputs.shape[2])
        for pos in positions:
            input_proj = network.inputs[:, direction * VOCAB_SIZE + window[pos]]
            hidden_proj = state @ network.recurrent[:, direction]
            reset, update = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[pos] += network.readout[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weights.astype(float) for weights in ByteGru.untrained(3, 4, rng))
    )
    windows = [b"abcabca", b"cab", b"\xff\x00ba"]
    labels = np.array([0, 2, 1])
    input_ids = np.array(
        [[*window, *[PADDING_ID] * (7 - len(window))] for window in windows]
    ).T

    def compute_loss(model: ByteGru) -> float:
        label_probs = [
            predict_byte_probabilities(model, window)[:, label]
            for window, label in zip(windows, labels)
        ]
        return -np.log(np.concatenate(label_probs)).mean()

    for name, gradient in network.gradient(input_ids, labels)._asdict().items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * delta})
            )
            for sign in (1, -1)
        )
        assert (gradient * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_text_probabilities_are_mean_pooled_over_bytes(identifier):
    rng = random.Random(1)
    texts = [
        "k",
        "x" * WINDOW_BYTES,
        generate_text("greek", 40, rng),
        generate_text("forth", 30, rng) + generate_text("back", 30, rng),
    ]
    for text, pooled in zip(texts, identifier.probabilities(pa.array(texts))):
        data = text.encode()
        windows = [
            data[start : start + WINDOW_BYTES]
            for start in range(0, len(data), WINDOW_BYTES)
        ]
        expected = np.concatenate(
            [
                predict_byte_probabilities(identifier.network, window)
                for window in windows
            ]
        )
        assert pooled == pytest.approx(expected.mean(axis=0), abs=1e-5)


def test_classifies_held_out_texts_and_edge_cases(spark, identifier):
    rng = random.Random(2)
    lang_by_text = {
        generate_text(lang, rng.randint(4, 60), rng): lang
        for lang in list(SYLLABLES) * 40
    }
    lang_by_text[
        generate_text("forth", 8_000, rng) + " " + generate_text("back", 12_000, rng)
    ] = "back"
    lang_by_text |= dict.fromkeys([None, "", " \n", "12 + 3 = 15 🙂"], "und")
    docs = with_conflicting_columns(
        documents(spark, enumerate([*lang_by_text] * 2)), "score fields"
    )
    result_df = identify_languages(docs, identifier)
    rows_by_id = collect_by_id(result_df)

    assert list(identifier.languages) == sorted(SYLLABLES)
    assert "Exchange" not in physical_plan(result_df)
    for doc_id, (text, lang) in enumerate(lang_by_text.items()):
        row = rows_by_id[doc_id]
        duplicate = rows_by_id[doc_id + len(lang_by_text)]
        assert (row.text, row.lang_pred, row.score) == (
            text,
            lang,
            max(row.lang_scores),
        )
        assert sum(row.lang_scores) == pytest.approx(int(lang != "und"), abs=1e-4)
        assert duplicate.lang_scores == pytest.approx(row.lang_scores, abs=2e-5)
    assert rows_by_id[len(lang_by_text) - 5].lang_scores == pytest.approx(
        [0.6, 0.4, 0], abs=0.03
    )


def test_model_is_independent_of_row_order_and_partitioning_and_round_trips(
    spark, examples, identifier, tmp_path
):
    shuffled_df = create_literal_df(spark, examples[::-1], EXAMPLE_SCHEMA).repartition(
        5
    )
    workspace = Workspace(spark, str(tmp_path))
    train_identifier(shuffled_df, 300, steps=60).save(workspace, "identifier")
    loaded = LanguageIdentifier.load(workspace, "identifier")
    assert loaded.languages == identifier.languages
    assert all(map(np.array_equal, loaded.network, identifier.network))


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, [])), ([("en", "only")], ("en", 1.0, [1.0]))],
)
def test_tables_with_fewer_than_two_languages(spark, rows, expected):
    identifier = train_identifier(create_literal_df(spark, rows, EXAMPLE_SCHEMA))
    assert (
        identify_languages(documents(spark, [(None, "word")]), identifier).first()[2:]
        == expected
    )
    assert identify_languages(documents(spark, []), identifier).collect() == []
