"""Deduplicate passages across a corpus using a sparse suffix array, keeping the first occurrence.

About one in thirteen suffixes is sampled. Suffixes with the same leading words are joined with their context on both
sides and sorted. Adjacent suffixes are then compared to extend each match left and right.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskloom.functions.sql import named, quote
from riskloom.llm.frames import (
    ScratchStorage,
    deduplicate_by_id,
    salt_skewed_groups,
    text_of,
    select_texts,
    get_unique_column_name,
)
from riskloom.llm.sparse_suffixes import (
    MATCH_SCHEMA,
    RETAINED_SCHEMA,
    SUFFIX_SCHEMA,
    SparseSuffixes,
)

# Seeds with more suffixes than this are salted and sorted in parts. First occurrences are then compared across parts.
PART_SUFFIXES = 1024
# Number of sampled suffixes whose derived data fills one scratch file.
SUFFIXES_PER_FILE = 2_000_000

_WORD_PATTERN = re.compile(r"[^ \t-\r]+")
_DEDUPLICATED_SCHEMA = "text string, repeated_words long, removed_words long, removed_spans array<struct<start long, end long>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also starts earlier in the corpus.

    Occurrences are ordered by document ID, then by position. Words are split on ASCII whitespace and
    compared by hash after lowercasing A to Z. Texts may have any length.

    Returns the rows with their cleaned text, plus ``repeated_words`` (words in repeated sequences, including
    first occurrences), ``removed_words`` and ``removed_spans`` (character ranges in the original text).
    These overwrite existing columns with the same names; all other columns pass through.

    Null, empty and short texts are unchanged, and a fully duplicated text becomes empty. Rows with a null ID are
    dropped. For duplicate IDs, the row whose text sorts last is kept. Empty input produces empty output.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    docs = deduplicate_by_id(docs, id_col, text_col)
    matches_df = _find_repeated_ranges(
        select_texts(docs, id_col, text_col), SparseSuffixes(min_words)
    )

    result_type = StructType.fromDDL(_DEDUPLICATED_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            (
                _remove_duplicate_spans(text.as_py(), doc_spans.values)
                if doc_spans.is_valid
                else None
            )
            for text, doc_spans in zip(texts, spans)
        ]
        return pa.array(results, arrow_type)

    matched_id_col, spans_col, result_col = (
        get_unique_column_name(docs, name) for name in ("matched_id", "spans", "cut")
    )
    joined_df = docs.join(
        matches_df.toDF(matched_id_col, spans_col),
        F.col(quote(id_col)) == F.col(matched_id_col),
        "left",
    )
    joined_df = joined_df.withColumn(
        result_col,
        remove_spans(
            F.when(F.col(spans_col).isNotNull(), text_of(text_col)), spans_col
        ),
    )
    defaults = {
        "repeated_words": F.lit(0),
        "removed_words": F.lit(0),
        "removed_spans": F.array(),
    }
    output_cols = {
        name: F.coalesce(F.col(result_col)[name], default)
        for name, default in defaults.items()
    }
    output_cols[text_col] = F.coalesce(
        F.col(result_col)["text"], F.col(quote(text_col))
    )
    return joined_df.withColumns(output_cols).drop(
        matched_id_col, spans_col, result_col
    )


def _find_repeated_ranges(texts_df: DataFrame, steps: SparseSuffixes) -> DataFrame:
    """Return the repeated word ranges of each document that has any, flagging those with an earlier occurrence."""
    partition_cols = ["seed", "part"]
    with ScratchStorage(texts_df.sparkSession, "repeated-passages") as scratch:
        sampled_df = scratch.store(
            "retained", texts_df.mapInArrow(steps.retain, RETAINED_SCHEMA)
        )
        compact_scratch = scratch.in_files(sampled_df.count() // SUFFIXES_PER_FILE + 1)
        sampled_df = salt_skewed_groups(
            sampled_df,
            "seed",
            F.lit(1),
            PART_SUFFIXES,
            ["doc_id", "position"],
            compact_scratch,
        )
        candidates_df = sampled_df.withColumn(
            "ties", F.count("*").over(Window.partitionBy(partition_cols))
        ).where("ties > 1 OR parts > 1")
        positions_df = candidates_df.groupBy("doc_id").agg(
            *named(wanted="collect_list(struct(seed, part, parts, position))")
        )

        suffixes_df = texts_df.join(
            compact_scratch.store("wanted", positions_df), "doc_id"
        ).mapInArrow(steps.fetch_sides, SUFFIX_SCHEMA)
        suffix_array_df = suffixes_df.repartition(*partition_cols).sortWithinPartitions(
            *partition_cols, "after"
        )
        matches_df = compact_scratch.store(
            "found", suffix_array_df.mapInArrow(steps.compare, MATCH_SCHEMA)
        )

        passage_window = Window.partitionBy("unsettled").orderBy("doc_id", "start")
        cross_part_df = (
            matches_df.where("unsettled IS NOT NULL")
            .withColumns(
                {
                    "is_later": F.row_number().over(passage_window) > 1,
                    "next": F.lead("doc_id").over(passage_window),
                }
            )
            .where("is_later OR next IS NOT NULL")
        )
        resolved_df = matches_df.where("unsettled IS NULL").unionByName(
            cross_part_df.drop("next")
        )
        spans_df = resolved_df.groupBy("doc_id").agg(
            *named(spans="collect_list(struct(start, end, is_later))")
        )
        return compact_scratch.keep("spans", spans_df)


def _remove_duplicate_spans(text: str, spans: pa.StructArray) -> dict:
    """Remove each later occurrence with its trailing whitespace, or its leading whitespace if it ends the text."""
    start, end, is_later = (
        field.to_numpy(zero_copy_only=False) for field in spans.flatten()
    )
    removed_ranges = _merge_ranges(start[is_later], end[is_later])
    words = list(_WORD_PATTERN.finditer(text)) if removed_ranges else []
    removed_spans = [
        (words[lo].start(), words[hi].start())
        for lo, hi in removed_ranges
        if hi < len(words)
    ]
    removed_spans += [
        (words[lo - 1].end() if lo else 0, len(text))
        for lo, hi in removed_ranges
        if hi == len(words)
    ]
    retained_spans = zip(
        [0, *(hi for _, hi in removed_spans)],
        [*(lo for lo, _ in removed_spans), len(text)],
    )
    return {
        "text": "".join(text[lo:hi] for lo, hi in retained_spans),
        "repeated_words": sum(hi - lo for lo, hi in _merge_ranges(start, end)),
        "removed_words": sum(hi - lo for lo, hi in removed_ranges),
        "removed_spans": removed_spans,
    }


def _merge_ranges(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges into sorted, disjoint ranges."""
    start, end = np.sort(start), np.sort(end)
    is_range_start = start > np.roll(end, 1)
    is_range_start[:1] = True
    return list(
        zip(start[is_range_start].tolist(), end[np.roll(is_range_start, -1)].tolist())
    )
