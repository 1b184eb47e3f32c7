"""Train and apply a byte-level recurrent network for language identification.

Each text is split into windows, the network classifies every byte, and the per-byte probabilities are averaged
over the text. Windows are independent, so even a single very long text can be processed in large batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.execution import collect_bounded, create_literal_df
from riskloom.functions.draws import DEFAULT_SEED
from riskloom.functions.scalars import lookup_value
from riskloom.functions.sql import named, quote
from riskloom.llm.batches import get_column_bytes, get_parent_indices, concat_ranges
from riskloom.llm.byte_gru import PADDING_ID, VOCAB_SIZE, ByteGru, train
from riskloom.llm.frames import map_texts, text_of, with_struct_fields
from riskloom.sources.workspace import Workspace

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"
WINDOW_BYTES = 96
MAX_LANGUAGES = 1000

# Windows per inference batch: large enough to amortize NumPy overhead, small enough to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 512
_RESULT_FIELDS = "lang_pred string, score double, lang_scores array<double>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language for each of its output labels."""

    languages: Sequence[str]
    network: ByteGru

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return mean per-byte probabilities with shape (texts, languages). Empty texts get zeros."""
        data, offsets = get_column_bytes(texts)
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = get_parent_indices(window_counts)
        starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(0, window_counts)

        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            byte_probs = self.network.probabilities(
                _encode_windows(data, starts[batch], offsets[text_indices[batch] + 1])
            )
            np.add.at(sums, text_indices[batch], byte_probs.sum(axis=0).T)
        return sums / np.maximum(np.diff(offsets), 1)[:, None]

    def save(self, workspace: Workspace, name: str) -> None:
        schema = ", ".join(
            [
                "languages array<string>",
                *(f"{field} array<float>" for field in ByteGru._fields),
            ]
        )
        row = [list(self.languages), *(weights.ravel() for weights in self.network)]
        workspace.write(name, create_literal_df(workspace.spark, [row], schema))

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> LanguageIdentifier:
        languages, *flat_weights = workspace.read(name).first()
        hidden_units = len(flat_weights[0]) // (3 * 2 * VOCAB_SIZE)
        template = ByteGru.untrained(
            len(languages), hidden_units, np.random.default_rng(0)
        )
        return cls(
            languages,
            ByteGru(
                *(
                    np.float32(weights).reshape(ref.shape)
                    for weights, ref in zip(flat_weights, template)
                )
            ),
        )


def train_identifier(
    docs: DataFrame,
    max_windows: int = 16_384,
    hidden_units: int = 16,
    steps: int = 200,
    batch_size: int = 64,
    learning_rate: float = 0.03,
    seed: int = DEFAULT_SEED,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageIdentifier:
    """Train on at most ``max_windows`` windows, sampled from throughout the texts with an equal quota per language.

    Windows are sampled by content hash, so the network is independent of ids and row order, and duplicate texts
    count only once. Rows with a null language or no letters are ignored. If no rows remain, the identifier has
    no languages. The defaults suit about a dozen languages; increase them all for a hundred.
    """
    examples = docs.select(
        F.col(quote(lang_col)).cast("string").alias("lang"),
        text_of(text_col).alias("text"),
    )
    examples = examples.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    sample = _sample_windows(examples, max_windows, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(len(languages), hidden_units, rng)
    if len(languages) < 2:
        return LanguageIdentifier(languages.tolist(), network)

    data, offsets = get_column_bytes(sample["window"])
    sampling_probs = 1 / (len(languages) * np.bincount(labels)[labels])

    def iter_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for indices in rng.choice(len(labels), (steps, batch_size), p=sampling_probs):
            yield _encode_windows(data, offsets[indices], offsets[indices + 1]), labels[
                indices
            ]

    return LanguageIdentifier(
        languages.tolist(), train(network, iter_batches(), steps, learning_rate)
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score`` and all probabilities ``lang_scores``.

    ``lang_scores`` follows the order of ``identifier.languages``; for mixed-language text it approximates each
    language's share of the bytes. Ties go to the first language. A text that is null or has no letters is labelled
    ``und`` with scores of 0, as is every text if the identifier has no languages.

    Each row is classified using only its full text, however long, so duplicate rows get the same result and nulls
    in other columns have no effect. Existing columns with the same names are replaced, and empty input yields
    empty output. No shuffle is required.
    """
    languages = identifier.languages
    undetermined = (UNDETERMINED_LANGUAGE, 0.0, [0.0] * len(languages))

    def identify(texts: pa.Array) -> list[tuple]:
        if not languages:
            return [undetermined] * len(texts)
        # Round off float32 noise, which depends on a window's position in its batch.
        scores = identifier.probabilities(texts).round(5).clip(0, 1)
        letter_mask = pc.match_substring_regex(texts, LETTER_PATTERN).to_pylist()
        return [
            (
                (languages[best_index], row_scores[best_index], row_scores)
                if has_letter
                else undetermined
            )
            for row_scores, best_index, has_letter in zip(
                scores.tolist(), scores.argmax(axis=1).tolist(), letter_mask
            )
        ]

    return with_struct_fields(docs, map_texts(identify, text_col, _RESULT_FIELDS))


def _encode_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return fixed-size byte windows beginning at ``starts``, with positions at or past ``ends`` padded."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING_ID)
    )


def _sample_windows(examples: DataFrame, max_windows: int, seed: int) -> pa.Table:
    """Sample an equal quota of distinct windows per ``lang``, or all of them if a language has fewer."""
    texts = examples.selectExpr("lang", "binary(text) AS bytes")
    counts = texts.groupBy("lang").agg(
        *named(windows=f"sum(ceil(length(bytes) / {WINDOW_BYTES}))")
    )
    window_counts = dict(collect_bounded(counts, MAX_LANGUAGES, "languages"))
    quota = max_windows // max(len(window_counts), 1)
    if not quota:
        raise ValueError(
            f"max_windows must be at least the number of languages, {len(window_counts)}"
        )

    # Oversample to twice the quota to allow for duplicates, and filter out the rest before the shuffle.
    sample_fractions = {
        lang: 2 * quota / num_windows for lang, num_windows in window_counts.items()
    }
    candidates = (
        texts.selectExpr(
            "*", f"explode(sequence(1, length(bytes), {WINDOW_BYTES})) AS start"
        )
        .selectExpr("lang", f"substr(bytes, start, {WINDOW_BYTES}) AS window")
        .selectExpr(
            "*",
            f"shiftrightunsigned(xxhash64({seed:d}, window), 11) / {2.0**53}D AS draw",
        )
        .filter(f"draw < {lookup_value('lang', sample_fractions)}")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "window"))
    sample = (
        candidates.distinct().withColumn("place", rank).filter(F.col("place") <= quota)
    )
    return sample.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])
