"""Score texts with an unpruned Kneser-Ney n-gram model trained on the corpus itself.

The model grows with the corpus, so it stays distributed. Counts are aggregated from the highest order
down, because an n-gram's continuation count is the number of distinct longer n-grams that end in it. Each
block of texts then builds only the reachable part of the backoff automaton and traverses it in one pass.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.backoff_automaton import BackoffAutomaton
from riskloom.llm.batches import lengths_to_offsets, concat_ranges
from riskloom.llm.corpus_counts import BLOCK_BYTES, BlockedCorpus, read_totals
from riskloom.llm.frames import ScratchStorage, select_texts
from riskloom.llm.words import GOLDEN_RATIO_64, TokenizedTexts, distinct_hashes, mix64

# Fallback for when the corpus is too small to estimate a discount.
DEFAULT_DISCOUNT = 0.75

_BEGIN, _END = np.array([1, 2], np.uint64) * GOLDEN_RATIO_64
_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, then score all rows.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended.
    To score a crawl against a trusted corpus, pass their union and mark the crawl as held out.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under an add-one smoothed unigram model) and
    ``score`` (log10 probability under the n-gram model). Both treat all out-of-vocabulary words as one symbol.

    Texts are never truncated; a null text is treated as empty and has only the end token. Rows with a null
    or duplicate id are trained on and scored normally. Without training data, both scores are 0. Other
    columns are ignored, empty input gives an empty result, and ``block_bytes`` does not affect the output.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = select_texts(docs, id_col, text_col, is_held_out.alias("held_out"))

    with ScratchStorage(docs.sparkSession, "language-model") as scratch:
        corpus = BlockedCorpus.of(texts, scratch, block_bytes)
        totals = {}
        summaries = {}
        for length in range(order, 0, -1):
            counts_df = corpus.totals(
                partial(_count_ngrams, length=length), totals.get(length + 1)
            )
            totals[length] = counts_df.withColumn("length", F.lit(length))
            summaries[length] = _NgramStats.of(totals[length])
        all_totals_df = reduce(DataFrame.unionByName, totals.values())
        return scratch.keep(
            "scores",
            corpus.apply(
                partial(_score_block, summaries=summaries), all_totals_df, _SCHEMA
            ),
        )


@dataclass(frozen=True)
class _NgramStats:
    """Distinct count, total count and discount for the training n-grams of one length."""

    distinct: int
    total: int
    discount: float

    @classmethod
    def of(cls, totals: DataFrame) -> _NgramStats:
        sums = totals.agg(
            *map(F.sum, ["seen", "total", "seen_once", "seen_twice"])
        ).first()
        distinct, total, n1, n2 = (value or 0 for value in sums)
        return cls(
            distinct, total, n1 / (n1 + 2 * n2) if n1 and n2 else DEFAULT_DISCOUNT
        )


@dataclass(frozen=True)
class _Ngrams:
    """A block's distinct n-grams of one length.

    ``at`` maps each stream position to the index of the n-gram that ends there, and ``place`` maps each
    n-gram to the end position of one of its occurrences.
    """

    hashes: np.ndarray
    at: np.ndarray
    place: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    def count(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(self.at[positions], weights, len(self)).astype(np.int64)


class _TokenStream:
    """The concatenated tokens of a block, with each text wrapped in a begin marker and an end token."""

    def __init__(self, texts: pa.Table):
        words = TokenizedTexts.of(texts["text"])
        self.token_counts = words.counts + 1
        offsets = lengths_to_offsets(words.counts + 2)
        self.symbols = np.full(offsets[-1], _END)
        self.symbols[offsets[:-1]] = _BEGIN
        self.symbols[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes
        self.is_token = self.symbols != _BEGIN
        self.is_training = self.is_token & ~np.repeat(
            texts["held_out"].to_numpy(), words.counts + 2
        )
        # A begin marker is its own predecessor, so n-grams never cross document boundaries.
        self.previous = np.arange(offsets[-1]) - self.is_token
        self._hashes = [self.symbols]

    def grams(self, length: int) -> _Ngrams:
        while len(self._hashes) < length:
            self._hashes.append(
                mix64(self._hashes[-1][self.previous] * GOLDEN_RATIO_64 + self.symbols)
            )
        return _Ngrams(*distinct_hashes(self._hashes[length - 1]))


def _count_ngrams(
    texts: pa.Table, longer_totals: pa.Table | None, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a block's partial counts for the n-grams of one length.

    Highest-order n-grams have only an occurrence count. Lower orders have three counts: distinct preceding
    words, distinct following words, and the summed counts of those continuations. Unigrams have their
    occurrence count as a fourth.
    """
    stream = _TokenStream(texts)
    ngrams = stream.grams(length)
    columns = []
    if longer_totals is not None:
        longer_ngrams = stream.grams(length + 1)
        counts, is_representative = read_totals(longer_totals, len(longer_ngrams))
        indices = np.flatnonzero(is_representative)
        ends = longer_ngrams.place[indices]
        contexts = stream.previous[ends]
        columns += [
            ngrams.count(ends),
            ngrams.count(contexts),
            ngrams.count(contexts, counts[:, 0][indices]),
        ]
    if longer_totals is None or length == 1:
        columns.append(ngrams.count(stream.is_training))
    return ngrams.hashes, np.column_stack(columns)


def _automaton(
    stream: _TokenStream,
    ngrams: Mapping[int, _Ngrams],
    counts: Mapping[int, np.ndarray],
    summaries: Mapping[int, _NgramStats],
) -> BackoffAutomaton:
    """Build the backoff automaton for a block's n-grams. States are numbered by n-gram length, then by hash."""
    order, unigrams = len(summaries), ngrams[1]
    start_state = (
        1
        + sum(len(ngrams[length]) for length in range(1, order - 1))
        + int(ngrams[order - 1].at[0])
    )
    arc_keys = []
    arc_targets = []
    arc_weights = []
    failure_targets = [[0]]
    failure_weights = []

    # The level below unigrams is the empty context, which backs off to a uniform distribution.
    lower_order_ids = np.zeros(len(stream.symbols), np.int64)
    first_state = 0
    n_successors = np.array([summaries[1].distinct])
    context_totals = np.array([summaries[1].total])
    probability = 1 / (n_successors + 1)

    for length in range(1, order + 1):
        positions = ngrams[length].place
        count = counts[length][:, 0]
        discount = summaries[length].discount
        context = lower_order_ids[stream.previous[positions]]
        suffix = lower_order_ids[positions]
        normalizer = 1 / np.maximum(context_totals, 1)
        backoff = np.where(context_totals > 0, discount * n_successors * normalizer, 1)
        probability = (
            np.maximum(count - discount, 0) * normalizer[context]
            + backoff[context] * probability[suffix]
        )

        # Out-of-vocabulary words also get an arc: a self-loop on the empty context.
        arcs = np.flatnonzero((count > 0) | (length == 1))
        next_state = first_state + len(context_totals)
        labels = unigrams.at[positions[arcs]]
        targets = first_state + suffix[arcs]
        if length < order:
            targets = np.where(count[arcs] > 0, next_state + arcs, targets)
        targets[labels == unigrams.at[-1]] = start_state
        arc_keys.append((first_state + context[arcs]) * len(unigrams) + labels)
        arc_targets.append(targets)
        arc_weights.append(np.log10(probability[arcs]))
        failure_weights.append(np.log10(backoff))
        if length < order:
            failure_targets.append(first_state + suffix)
            lower_order_ids, first_state, (n_successors, context_totals) = (
                ngrams[length].at,
                next_state,
                counts[length].T[1:3],
            )

    return BackoffAutomaton(
        alphabet=len(unigrams),
        memory=order - 1,
        start=start_state,
        arcs=pd.Index(np.concatenate(arc_keys)),
        arc_target=np.concatenate(arc_targets),
        arc_weight=np.concatenate(arc_weights),
        failure_target=np.concatenate(failure_targets),
        failure_weight=np.concatenate(failure_weights),
    )


def _score_block(
    texts: pa.Table, totals: pa.Table, summaries: Mapping[int, _NgramStats]
) -> pa.Table:
    stream = _TokenStream(texts)
    ngrams = {length: stream.grams(length) for length in summaries}
    counts = {
        length: read_totals(
            totals.filter(pc.equal(totals["length"], length)), len(distinct_ngrams)
        )[0]
        for length, distinct_ngrams in ngrams.items()
    }
    labels = ngrams[1].at[stream.is_token]
    log_probs = _automaton(stream, ngrams, counts, summaries).traverse(labels)

    occurrences = counts[1][:, -1]
    train_tokens = summaries[len(summaries)].total
    base_log_probs = np.log10(
        (occurrences + 1) / (train_tokens + summaries[1].distinct + 1)
    )
    doc_starts = lengths_to_offsets(stream.token_counts)[:-1]
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "held_out": texts["held_out"],
            "n_tokens": stream.token_counts,
            "n_known": np.add.reduceat(
                (occurrences > 0)[labels], doc_starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(texts), train_tokens),
            "base_score": np.add.reduceat(base_log_probs[labels], doc_starts),
            "score": np.add.reduceat(log_probs, doc_starts),
        }
    )
