"""Score texts for toxicity with a weighted lexicon, and learn such a lexicon from labeled texts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql import literal, named, quote
from riskloom.llm.batches import (
    flatten_list_column,
    get_parent_indices,
    split_batches_by_text_size,
)
from riskloom.llm.fitting import minimize_rprop, sigmoid
from riskloom.llm.folding import TextNormalizer
from riskloom.llm.frames import (
    ScratchStorage,
    map_texts,
    select_texts,
    with_struct_fields,
)
from riskloom.llm.lexicon import SEED_LEXICON, Lexicon, LexiconMatcher, length_factor
from riskloom.llm.words import TokenizedTexts

# A term is selected if at least this fraction of its occurrences is in toxic texts and the association is significant.
MIN_TOXIC_SHARE = 0.8
# Minimum and maximum stem length, and the minimum number of distinct letters that must follow a stem.
STEM_LETTERS = (3, 12)
MIN_STEM_BRANCHES = 3
# Prior weight of a new term, and the strength of the L2 regularization toward each weight's prior.
NEW_TERM_WEIGHT = 5.0
PRIOR_STRENGTH = 0.05
# Duplicates are detected with a bottom-k sketch: the number of shingle hashes kept per text, and words per shingle.
SKETCH_SHINGLES = 16
SHINGLE_WORDS = 5

_SCORE_FIELDS = "score double, predicted int, n_hits long, terms array<string>"


def score_toxicity(
    docs_df: DataFrame,
    lexicon: Lexicon = SEED_LEXICON,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``), ``n_hits`` and the matched ``terms``.

    The score is the sigmoid of the lexicon's bias plus the length-scaled weights of all hits in the full
    normalized text. It depends only on the text, so duplicate rows get the same score and nulls in other columns
    have no effect. A null or empty text is scored on the bias alone. The new columns overwrite existing
    columns of the same name, and empty input gives empty output. No shuffle is required.
    """
    matcher = LexiconMatcher(lexicon, TextNormalizer())

    def score_batch(texts: pa.Array) -> list[tuple]:
        scored = (
            (matcher.score(hits, num_words), hits)
            for hits, num_words in matcher.hits(texts.to_pylist())
        )
        return [
            (score, int(score >= threshold), hits.total(), sorted(hits))
            for score, hits in scored
        ]

    return with_struct_fields(docs_df, map_texts(score_batch, text_col, _SCORE_FIELDS))


def learn_lexicon(
    docs_df: DataFrame,
    labels_df: DataFrame,
    base_lexicon: Lexicon = SEED_LEXICON,
    max_examples: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Extend ``base_lexicon`` with words and stems that indicate toxicity in any language, and fit all weights.

    Trains on at most ``max_examples`` labeled documents, sampled by id hash, and adds every term with enough evidence.
    All examples are used, but duplicates and near-duplicates share one unit of sample weight; otherwise every word of
    a heavily duplicated text would look toxic. Labels other than 0 and 1, null ids and labels without a matching
    document are ignored. Returns ``base_lexicon`` unchanged unless both classes are present.
    """
    labels_df = labels_df.select(
        F.col(quote(id_col)).alias("doc_id"),
        F.col(quote(label_col)).cast("int").alias("toxic"),
    )
    valid_labels_df = labels_df.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    sample_df = valid_labels_df.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        max_examples
    )
    examples_df = select_texts(docs_df, id_col, text_col).join(
        F.broadcast(sample_df), "doc_id"
    )

    normalizer = TextNormalizer()
    with ScratchStorage(docs_df.sparkSession, "lexicon") as scratch:
        examples_df = scratch.store("examples", examples_df)
        examples_df = examples_df.join(
            F.broadcast(
                scratch.store("votes", downweight_near_duplicates(examples_df))
            ),
            ["doc_id", "toxic"],
        )
        word_counts_df = scratch.store(
            "uses", _sum_votes_by_word(examples_df, normalizer)
        )
        vocab_size, toxic_total, clean_total = word_counts_df.agg(
            F.count("*"), F.sum("toxic"), F.sum("clean")
        ).first()
        if not (toxic_total and clean_total):
            return base_lexicon
        term_rows = _select_discriminative_terms(
            word_counts_df, vocab_size, toxic_total / (toxic_total + clean_total)
        ).collect()
        weights = _merge_terms(
            base_lexicon, sorted(row.term for row in term_rows), normalizer
        )
        return _fit_weights(
            examples_df, replace(base_lexicon, weights=weights), normalizer
        )


def downweight_near_duplicates(examples_df: DataFrame) -> DataFrame:
    """Compute a sample weight, ``vote``, for each ``doc_id`` and label.

    The weight is ``1 / n`` if most of the text's shingles occur in ``n`` examples with that label.
    A text that shares only a few phrases or a short passage with others keeps its full weight.
    """

    def compute_sketches(texts: pa.Array) -> list[np.ndarray]:
        hashes, counts = TokenizedTexts.of(texts).shingles(SHINGLE_WORDS)
        hashes_by_text = np.split(hashes.view(np.int64), np.cumsum(counts)[:-1])
        return [
            pd.unique(np.sort(text_hashes))[:SKETCH_SHINGLES]
            for text_hashes in hashes_by_text
        ]

    sketches_df = examples_df.select(
        "doc_id",
        "toxic",
        map_texts(compute_sketches, "text", "array<long>").alias("sketch"),
    )
    shingles_df = sketches_df.select(
        "doc_id", "toxic", F.explode_outer("sketch").alias("shingle")
    )
    doc_freq_df = shingles_df.withColumn(
        "holders", F.count("*").over(Window.partitionBy("toxic", "shingle"))
    )
    weight_expr = "1 / percentile_disc(0.5) WITHIN GROUP (ORDER BY holders)"
    return doc_freq_df.groupBy("doc_id", "toxic").agg(*named(vote=weight_expr))


def _sum_votes_by_word(examples_df: DataFrame, normalizer: TextNormalizer) -> DataFrame:
    """Return each normalized word's weighted document frequency in the toxic and in the clean examples."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            doc_freqs = defaultdict(Counter)
            columns = batch.to_pydict()
            for normalized, label, weight in zip(
                normalizer.fold(columns["text"]), columns["toxic"], columns["vote"]
            ):
                doc_freqs[label, weight].update(set(normalized.split()))
            for (label, weight), counts in doc_freqs.items():
                words = pa.array(list(counts), pa.string())
                weighted_counts = weight * np.fromiter(counts.values(), np.int64)
                yield pa.record_batch(
                    {
                        "word": words,
                        "toxic": weighted_counts * label,
                        "clean": weighted_counts * (1 - label),
                    }
                )

    # Round the sums so that floating-point addition order cannot move a borderline term across a threshold.
    partial_counts_df = examples_df.mapInArrow(
        count_words, "word string, toxic double, clean double"
    )
    sum_exprs = {
        label: f"rint(sum({label}) * 1e6) / 1e6" for label in ("toxic", "clean")
    }
    return partial_counts_df.groupBy("word").agg(*named(**sum_exprs))


def _select_discriminative_terms(
    word_counts_df: DataFrame, vocab_size: int, base_rate: float
) -> DataFrame:
    """Select words and stems whose likelihood ratio is significant after correcting for the vocabulary size."""
    stems_df = (
        word_counts_df.selectExpr("*", f"explode(sequence{STEM_LETTERS}) AS letters")
        .where("letters <= length(word)")
        .groupBy(F.expr("left(word, letters) || '*' AS term"))
        .agg(
            *named(
                toxic="sum(toxic)",
                clean="sum(clean)",
                commonest="max(toxic)",
                branches="bit_count(bit_or(IF(toxic > 0, shiftleft(1L, ascii(substr(word, letters + 1))), 0L)))",
            )
        )
        .where(f"branches >= {MIN_STEM_BRANCHES} AND commonest BETWEEN 2 AND toxic / 2")
    )
    terms_df = word_counts_df.withColumnRenamed("word", "term").unionByName(
        stems_df.select("term", "toxic", "clean")
    )
    base_rate_sql = literal(base_rate)
    log_ratio_expr = f"toxic * ln(share / {base_rate_sql}) + IF(clean = 0, 0, clean * ln((1 - share) / (1 - {base_rate_sql})))"
    return terms_df.selectExpr(
        "term", "toxic / (toxic + clean) AS share", f"{log_ratio_expr} AS evidence"
    ).where(
        (F.col("share") >= max(MIN_TOXIC_SHARE, base_rate))
        & (F.col("evidence") > math.log(vocab_size))
    )


def _merge_terms(
    base_lexicon: Lexicon, learned_terms: Sequence[str], normalizer: TextNormalizer
) -> dict[str, float]:
    """Return the base weights plus the learned terms not already matched by an existing term or by any stem."""
    term_pairs = zip(base_lexicon.weights, normalizer.fold(list(base_lexicon.weights)))
    existing_terms = {
        normalized.strip() + "*" * term.endswith("*") for term, normalized in term_pairs
    }
    all_terms = existing_terms.union(learned_terms)
    new_terms = (
        term
        for term in learned_terms
        if term not in existing_terms
        and all_terms.isdisjoint(
            {f"{term[:prefix_len]}*" for prefix_len in range(len(term) + 1)} - {term}
        )
    )
    return {**base_lexicon.weights, **dict.fromkeys(new_terms, NEW_TERM_WEIGHT)}


def _fit_weights(
    examples_df: DataFrame, lexicon: Lexicon, normalizer: TextNormalizer
) -> Lexicon:
    """Fit non-negative term weights by logistic regression on the hits, and drop terms with zero weight."""
    matcher = LexiconMatcher(lexicon, normalizer)
    term_to_idx = {term: idx for idx, term in enumerate(lexicon.weights, 1)}

    def extract_features(texts: pa.Array) -> list[tuple]:
        return [
            (
                [0, *map(term_to_idx.get, hits)],
                [1, *(count * length_factor(num_words) for count in hits.values())],
            )
            for hits, num_words in matcher.hits(texts.to_pylist())
        ]

    features_df = with_struct_fields(
        examples_df,
        map_texts(extract_features, "text", "terms array<int>, values array<double>"),
    )
    table = features_df.drop("text").toArrow().sort_by("doc_id")
    (term_idx, lengths), (values, _) = flatten_list_column(
        table["terms"]
    ), flatten_list_column(table["values"])
    example_idx = get_parent_indices(lengths)
    labels = table["toxic"].to_numpy()
    sample_weights = table["vote"].to_numpy()
    prior_weights = np.array([lexicon.bias, *lexicon.weights.values()])

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = sample_weights * (
            sigmoid(np.bincount(example_idx, weights[term_idx] * values)) - labels
        )
        return np.bincount(
            term_idx, errors[example_idx] * values, len(weights)
        ) + PRIOR_STRENGTH * (weights - prior_weights)

    bias, *weights = minimize_rprop(
        compute_gradient,
        prior_weights,
        200,
        lowest=np.array([-np.inf, *[0] * len(term_to_idx)]),
    ).tolist()
    return replace(
        lexicon,
        weights={term: weight for term, weight in zip(term_to_idx, weights) if weight},
        bias=bias,
    )
