"""Detect training documents that contain benchmark test items.

Test items are split into sections and indexed by word bigrams with BM25 weights. Every passage of
every document is used as a query. All sections scoring above a threshold are retrieved, and their items
are verified by the overlap of the question and answer with the passages.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.execution import truncate_lineage
from riskloom.functions.sql import named, quote
from riskloom.llm.batches import (
    get_parent_indices,
    concat_ranges,
    mark_run_starts,
    to_single_chunk,
)
from riskloom.llm.block_max_index import BlockMaxIndex
from riskloom.llm.frames import map_texts, text_of, get_unique_column_name
from riskloom.llm.words import PUNCTUATION, WHITE_SPACE, TokenizedTexts, window_hashes
from riskloom.operators.lookup import join_lookup

# Approximate size of the test item text in one index. Larger benchmarks take one pass per index.
INDEX_BYTES = 8 * 2**20
# Passages are twice as long as sections and overlap by half, so a quoted section always fits within one passage.
SECTION_TERMS = 64
BM25_K1, BM25_B = 1.2, 0.75

# Patterns for scripts written without spaces, and for non-ASCII punctuation and whitespace.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}\p{Tibetan}]"
)
_OTHER_SEPARATORS = r"[^\P{P}\x00-\x7F]|[^\P{Z}\x00-\x7F]"
_MATCHES_TYPE = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding that a document contains an item.

    A passage must reach the fraction ``min_score`` of an item section's BM25 score against itself. A word of the
    item matches if it is part of an n-gram of ``run_words`` words that also appears in those passages. At least
    ``min_words`` words must match (or all words of a shorter item), covering at least ``min_overlap`` of either the
    question or the whole item.
    """

    min_score: float = 0.25
    run_words: int = 4
    min_words: int = 8
    min_overlap: float = 0.5


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    text_col: str = "text",
    item_id_col: str = "item_id",
    question_col: str = "question",
    answer_col: str | None = "answer",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array of matched items, scores and overlaps, sorted by item id.

    Matching ignores case, whitespace and punctuation. In scripts without spaces, each character is a word. Every
    item with at least one word is indexed, so an item that is a single common word flags most texts. Items with no
    words never match; ``find_empty_items`` lists them. Items are deduplicated, and those without an id are reported
    with a null id. The overlap of a missing question or answer is null.

    The result for a row depends only on its full text, so duplicate rows get the same result and nulls in other
    columns have no effect. Null and empty texts are never flagged, and nothing is flagged if there are no items.
    Existing columns with the same names are overwritten, empty input yields empty output, and ``index_bytes`` does
    not affect the result.

    Documents are not shuffled if the benchmark fits in one index. Each additional index rescans the texts and
    materializes only its matches, which are joined back at the end.
    """
    items = truncate_lineage(
        _select_items(items, item_id_col, question_col, answer_col).distinct()
    )
    size_bytes = (
        items.selectExpr(
            "sum(32L + octet_length(question) + octet_length(answer))"
        ).first()[0]
        or 1
    )
    num_indexes = math.ceil(size_bytes / index_bytes)
    items = items.withColumn(
        "index", F.pmod(F.xxhash64(*items.columns), F.lit(num_indexes))
    )

    term_stats = truncate_lineage(_compute_term_statistics(items, criteria))
    num_sections, total_length = (
        value or 1
        for value in term_stats.agg(F.sum("openings"), F.sum("occurrences")).first()
    )

    def build_matches_column(index_id: int) -> Column:
        index_items = items.where(F.col("index") == index_id).toArrow()
        index_terms = (
            term_stats.where(F.array_contains("indexes", index_id))
            .select("term", "sections")
            .toArrow()
        )
        index = _ItemIndex(
            index_items,
            index_terms,
            num_sections,
            total_length / num_sections,
            criteria,
        )
        return map_texts(index.matches, text_col, _MATCHES_TYPE)

    marked = docs.withColumn("matches", build_matches_column(0))
    if num_indexes > 1:
        digest = F.unhex(F.sha2(text_of(text_col), 256))
        match_dfs = (
            truncate_lineage(
                docs.select(digest, F.explode(build_matches_column(index_id)))
            )
            for index_id in range(1, num_indexes)
        )
        join_key, extra_col = (
            get_unique_column_name(marked, name) for name in ("digest", "further")
        )
        extra_matches = (
            reduce(DataFrame.union, match_dfs)
            .toDF(join_key, extra_col)
            .groupBy(join_key)
            .agg(F.collect_set(extra_col))
        )
        marked = join_lookup(
            marked.withColumn(join_key, digest),
            truncate_lineage(extra_matches.toDF(join_key, extra_col)),
            [join_key],
        )
        marked = marked.withColumn(
            "matches", F.concat("matches", F.coalesce(extra_col, F.array()))
        ).drop(join_key, extra_col)
    return marked.withColumns(
        {"contaminated": F.size("matches") > 0, "matches": F.sort_array("matches")}
    )


def find_empty_items(
    items: DataFrame,
    item_id_col: str = "item_id",
    question_col: str = "question",
    answer_col: str | None = "answer",
) -> DataFrame:
    """Return the ``item_id``, ``question`` and ``answer`` of items that have no words and so can never match."""
    items = _select_items(items, item_id_col, question_col, answer_col)
    question_len, answer_len = (
        map_texts(lambda texts: _tokenize(texts).counts, name, "long")
        for name in items.columns[1:]
    )
    return items.where(question_len + answer_len == 0)


def _select_items(
    items: DataFrame, item_id_col: str, question_col: str, answer_col: str | None
) -> DataFrame:
    answer = text_of(answer_col) if answer_col else F.lit("")
    columns = F.col(quote(item_id_col)).cast("long"), text_of(question_col), answer
    return items.select(*columns).toDF("item_id", "question", "answer")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " ")
    return TokenizedTexts.of(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 "),
        WHITE_SPACE + PUNCTUATION,
    )


class _Sections:
    """A batch of items split into sections, with one posting per distinct term in each section.

    A single-word item uses that unigram as its only term.
    """

    def __init__(self, items: pa.Table | pa.RecordBatch, criteria: MatchCriteria):
        texts = pa.concat_arrays(
            [to_single_chunk(items["question"]), to_single_chunk(items["answer"])]
        )
        self.words = _tokenize(
            texts.take(np.arange(len(texts)).reshape(2, -1).T.ravel())
        )

        # Index the question and answer separately, unless either is too short to match on its own.
        offsets = self.words.bounds.copy()
        should_merge = (self.words.counts.reshape(-1, 2) < criteria.min_words).any(
            axis=1
        )
        offsets[1::2][should_merge] = offsets[2::2][should_merge]
        self.is_single = np.diff(offsets) == 1
        term_counts = np.maximum(np.diff(offsets) - 1, self.is_single)
        field_ids = get_parent_indices(term_counts)
        section_counts = -(-term_counts // SECTION_TERMS)
        is_section_start = mark_run_starts(
            field_ids,
            concat_ranges(0, term_counts)
            * section_counts[field_ids]
            // term_counts[field_ids],
        )
        section_ids = np.cumsum(is_section_start) - 1
        self.item = field_ids[is_section_start] // 2
        self.lengths = np.bincount(section_ids)

        padded = np.append(self.words.hashes, np.uint64(0))
        positions = concat_ranges(offsets[:-1], term_counts)
        unigrams, bigrams = (
            window_hashes(padded, width)[positions].view(np.int64) for width in (1, 2)
        )
        terms = np.where(self.is_single[field_ids], unigrams, bigrams)
        order = np.lexsort((terms, section_ids))
        run_starts = np.flatnonzero(mark_run_starts(section_ids, terms[order]))
        self.section = section_ids[run_starts]
        self.term = terms[order][run_starts]
        self.occurrences = np.diff(run_starts, append=len(terms))


def _compute_term_statistics(items: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Compute benchmark-wide statistics for each term.

    Returns the number of ``sections`` containing the term, the number where it is the first posting (``openings``),
    its total ``occurrences`` and the ``indexes`` it appears in.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_sections = _Sections(batch, criteria)
            columns = [
                item_sections.term,
                item_sections.occurrences,
                mark_run_starts(item_sections.section),
                batch["index"].take(item_sections.item[item_sections.section]),
            ]
            yield pa.record_batch(
                columns, names=["term", "occurrences", "opens", "index"]
            )

    postings = items.mapInArrow(
        emit_postings, "term long, occurrences long, opens boolean, index long"
    )
    agg_exprs = named(
        sections="count(1)", openings="count_if(opens)", occurrences="sum(occurrences)"
    )
    return postings.groupBy("term").agg(
        *agg_exprs, F.collect_set("index").alias("indexes")
    )


class _ItemIndex:
    """BM25 index over a set of items. Each section's weights sum to 1, so one threshold applies to all sections."""

    def __init__(
        self,
        items: pa.Table,
        term_stats: pa.Table,
        sections: int,
        mean_length: float,
        criteria: MatchCriteria,
    ):
        item_sections = _Sections(items, criteria)
        self._evidence = criteria
        self._item_ids = items["item_id"].to_pylist()
        self._item_of = item_sections.item
        self._hashes = item_sections.words.hashes
        self._bounds = item_sections.words.bounds
        self._terms = pd.Index(term_stats["term"].to_numpy())
        self._term_widths = (1, 2) if item_sections.is_single.any() else (2,)

        term_ids = self._terms.get_indexer(item_sections.term)
        doc_freq = term_stats["sections"].to_numpy()[term_ids]
        length_norm = BM25_K1 * (
            1
            - BM25_B
            + BM25_B * item_sections.lengths[item_sections.section] / mean_length
        )
        weights = (
            np.log1p((sections - doc_freq + 0.5) / (doc_freq + 0.5))
            * item_sections.occurrences
            / (item_sections.occurrences + length_norm)
        )
        self._index = BlockMaxIndex(
            term_ids,
            item_sections.section,
            weights
            / np.bincount(item_sections.section, weights)[item_sections.section],
        )

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        tokens = _tokenize(texts)
        candidates = defaultdict(list)
        for start, term_ids in self._passages(tokens):
            for section_id, score in self._index.search(
                term_ids, self._evidence.min_score
            ):
                text_idx = np.searchsorted(tokens.bounds, start, "right") - 1
                candidates[text_idx, self._item_of[section_id]].append((start, score))

        results = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), hits in candidates.items():
            starts, scores = zip(*hits)
            context_idx = np.unique(
                np.array(starts)[:, None] + np.arange(-SECTION_TERMS, 3 * SECTION_TERMS)
            )
            context_idx = context_idx[
                (context_idx >= tokens.bounds[text_idx])
                & (context_idx < tokens.bounds[text_idx + 1])
            ]
            if overlaps := self._verify(item_idx, tokens.hashes[context_idx]):
                results[text_idx].append(
                    (self._item_ids[item_idx], round(max(scores), 6), *overlaps)
                )
        return results

    def _passages(self, tokens: TokenizedTexts) -> Iterator[tuple[int, list[int]]]:
        """Yield the start offset and indexed term ids of each passage that could reach ``min_score``.

        The search's initial pivot check is vectorized over all passages, since most have no pivot.
        """
        postings = np.sort(
            np.concatenate(
                [self._postings(tokens, width) for width in self._term_widths]
            )
        )
        starts, term_ids = np.divmod(postings[mark_run_starts(postings)], 2**32)

        offsets = np.append(np.flatnonzero(mark_run_starts(starts)), len(starts))
        score_upper_bounds = np.add.reduceat(
            self._index.term_max[term_ids], offsets[:-1]
        )
        for passage_idx in np.flatnonzero(
            score_upper_bounds >= self._evidence.min_score
        ):
            yield starts[offsets[passage_idx]], term_ids[
                offsets[passage_idx] : offsets[passage_idx + 1]
            ].tolist()

    def _postings(self, tokens: TokenizedTexts, width: int) -> np.ndarray:
        """Encode each indexed ``width``-word term as ``passage_start << 32 | term_id`` for both of its passages."""
        hashes, counts = tokens.ngrams(width)
        term_ids = self._terms.get_indexer(hashes.view(np.int64))
        matched_idx = np.flatnonzero(term_ids >= 0)
        text_starts = tokens.bounds[get_parent_indices(counts)[matched_idx]]
        stride_idx = concat_ranges(0, counts)[matched_idx] // SECTION_TERMS
        starts = (
            text_starts
            + np.stack([stride_idx, np.maximum(stride_idx - 1, 0)]) * SECTION_TERMS
        )
        return (starts << 32 | term_ids[matched_idx]).ravel()

    def _verify(
        self, item_idx: int, passage_hashes: np.ndarray
    ) -> list[float | None] | None:
        """Return the question and answer overlaps, or None if they do not meet the match criteria."""
        start, answer_start, end = self._bounds[2 * item_idx : 2 * item_idx + 3]
        fields = self._hashes[start:answer_start], self._hashes[answer_start:end]
        match_counts = [
            _count_matched_words(field, passage_hashes, self._evidence.run_words)
            for field in fields
        ]
        overlap = max(
            match_counts[0] / max(answer_start - start, 1),
            sum(match_counts) / (end - start),
        )
        if (
            sum(match_counts) < min(self._evidence.min_words, end - start)
            or overlap < self._evidence.min_overlap
        ):
            return None
        return [
            count / len(field) if len(field) else None
            for count, field in zip(match_counts, fields)
        ]


def _count_matched_words(
    field_hashes: np.ndarray, passage_hashes: np.ndarray, ngram_size: int
) -> int:
    width = min(ngram_size, len(field_hashes))
    if not width:
        return 0
    passage_ngrams = set(window_hashes(passage_hashes, width).tolist())
    return np.count_nonzero(
        np.convolve(
            [
                ngram in passage_ngrams
                for ngram in window_hashes(field_hashes, width).tolist()
            ],
            np.ones(width),
        )
    )
