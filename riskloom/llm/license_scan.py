"""Detect license notices in Spark SQL using MinHash LSH over sliding windows, followed by an exact containment check.

Texts are split into six-shingle windows that overlap by two, and templates into windows at every offset. A notice that
meets the containment threshold has too few changed shingles to put two in every window, so at least one text window has
at most one change. Bands have four rows, and the band count is chosen so that this window collides with high
probability, while a window that only shares a common phrase rarely does.

Notices too short for this guarantee are retrieved with narrower windows, at least one of which must be unchanged.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.execution import truncate_lineage
from riskloom.functions.sql import array, literal, named, with_columns
from riskloom.llm.frames import deduplicate_by_id, text_of, select_texts
from riskloom.llm.license_notices import NOTICES, PROPRIETARY_CATEGORY
from riskloom.operators.lookup import fits_broadcast, join_lookup, estimate_size_bytes

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 6
WINDOW_STRIDE = 4
BAND_ROWS = 4
NARROW_WINDOWS = (2, 1)
# Notices are verified against text spans that start at a multiple of this many words.
SPAN_STRIDE = 8

_WORDS_EXPR = r"regexp_extract_all(lower(text), r'[\p{L}\p{N}]+', 0) AS words"
_LAST_SHINGLE_EXPR = f"greatest(size(words) - {SHINGLE_WORDS}, 0)"
_SHINGLES_EXPR = f"transform(sequence(0, {_LAST_SHINGLE_EXPR}), at -> array_join(slice(words, at + 1, {SHINGLE_WORDS}), ' '))"


class _MinHashBand(NamedTuple):
    """An LSH band over ``width`` shingles starting at window offset ``first``, with one permutation per factor."""

    width: int
    first: int
    factors: Sequence[int]


def get_default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in notices with columns ``license``, ``category`` and ``text``."""
    rows = (
        f"({literal(name)}, {literal(category)}, {literal(text)})"
        for name, category, texts in NOTICES
        for text in texts
    )
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(rows)} AS templates(license, category, text)"
    )


def get_required_band_count(miss_probability: float) -> int:
    """Return the band count at which a window with one changed shingle is missed with at most ``miss_probability``."""
    similarity = (WINDOW_SHINGLES - 1) / (WINDOW_SHINGLES + 1)
    return math.ceil(math.log(miss_probability) / math.log(1 - similarity**BAND_ROWS))


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect licenses by finding document spans that contain at least ``min_containment`` of a template's shingles.

    A shingle is three lowercased alphanumeric words. A span can occur anywhere in a text of any length and is 25% plus
    16 words longer than the template, so a license name mentioned elsewhere does not contribute to the match.
    ``templates`` defaults to the built-in notices. A verbatim notice is always found, and one with substituted words is
    missed with probability at most ``miss_probability``.

    Returns one row per document: ``doc_id``, the best match's ``license``, ``category`` and ``containment`` (null if
    there is no match), and all ``matches``, best first, one per license. Grants rank above reservations of rights;
    matches are then ordered by matched minus missing shingles, then by name. Related licenses share most of their
    wording, so a partial match is dropped if a higher-ranked one covers ``min_containment`` of its matched shingles.

    Null or empty texts and templates shorter than three words never match. Rows with a null id are dropped, and rows
    are deduplicated by id, keeping the maximum text value. Other columns are ignored, and empty input gives an
    empty result.
    """
    texts = select_texts(deduplicate_by_id(docs, id_col, text_col), id_col, text_col)
    templates = (
        get_default_templates(docs.sparkSession) if templates is None else templates
    )
    retrieved_df = truncate_lineage(
        retrieve_templates(texts, templates, min_containment, miss_probability)
    )
    candidates_df = (
        join_lookup(texts, retrieved_df, ["doc_id"])
        .filter("stretches IS NOT NULL")
        .selectExpr("doc_id", "stretches", _WORDS_EXPR)
        .selectExpr("doc_id", "words", "inline(stretches)")
        .selectExpr("doc_id", "template", "slice(words, start + 1, length) AS words")
    )
    shingles_df = _prepare_templates(templates).selectExpr(
        "template", "license", "category", f"array_distinct({_SHINGLES_EXPR}) wanted"
    )
    # Wrap the intersection in a generator so that Spark does not recompute it for the filter.
    overlap_df = _join_templates(
        candidates_df, truncate_lineage(shingles_df.distinct()), "template"
    )
    overlap_df = with_columns(
        overlap_df, held=f"explode(array(array_intersect(wanted, {_SHINGLES_EXPR})))"
    )
    verified_df = (
        overlap_df.filter(F.expr("size(held) / size(wanted)") >= min_containment)
        .groupBy(
            "doc_id",
            "template",
            "license",
            "category",
            F.size("wanted").alias("wanted"),
        )
        .agg(*named(held="max(struct(size(held), held)).held"))
    )

    matches_df = texts.select("doc_id").join(
        _ranked(verified_df, min_containment), "doc_id", "left"
    )
    best_match_exprs = (
        f"get(matches, 0).{field} AS {field}"
        for field in ("license", "category", "containment")
    )
    return matches_df.selectExpr(
        "doc_id", *best_match_exprs, "coalesce(matches, array()) AS matches"
    )


def retrieve_templates(
    texts: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return candidate word spans (``stretches``) for each ``doc_id`` whose ``text`` collides with a template."""
    rng = random.Random(0)

    def sample_factors() -> list[int]:
        return [rng.getrandbits(32) | 1 for _ in range(BAND_ROWS)]

    bands = [
        _MinHashBand(WINDOW_SHINGLES, 0, sample_factors())
        for _ in range(get_required_band_count(miss_probability))
    ]
    narrow_bands = [
        _MinHashBand(width, 0, sample_factors()) for width in NARROW_WINDOWS
    ]
    shifted_bands = [
        band._replace(first=offset)
        for band in narrow_bands
        for offset in range(WINDOW_STRIDE)
    ]

    prepared_df = with_columns(
        _prepare_templates(templates), own_width=_max_safe_window_width(min_containment)
    )
    index_df = _compute_band_keys(
        prepared_df, ["template", "own_width"], 1, [*bands, *narrow_bands]
    )
    index_df = index_df.filter("width = own_width AND start + width <= last + 1")
    index_df = truncate_lineage(
        index_df.groupBy("key").agg(
            *named(windows="collect_set(struct(template, start, last))")
        )
    )

    keys_df = _compute_band_keys(
        texts.selectExpr("doc_id", _WORDS_EXPR),
        ["doc_id"],
        WINDOW_STRIDE,
        [*bands, *shifted_bands],
    )
    collisions_df = _join_templates(
        keys_df.selectExpr("doc_id", "key", "start + first AS place"), index_df, "key"
    )
    n_words = f"(last + {SHINGLE_WORDS})"
    start_expr = f"greatest(place - start - {n_words} DIV 8 - {SPAN_STRIDE // 2}, 0) DIV {SPAN_STRIDE} * {SPAN_STRIDE}"
    span_expr = f"struct(template, int({start_expr}) AS start, int({n_words} * 5 DIV 4 + {2 * SPAN_STRIDE}) AS length)"
    aligned_df = collisions_df.selectExpr("doc_id", "place", "inline(windows)")
    return aligned_df.groupBy("doc_id").agg(
        *named(stretches=f"collect_set({span_expr})")
    )


def _prepare_templates(templates: DataFrame) -> DataFrame:
    templates = templates.select("license", "category", text_of("text").alias("text"))
    templates = templates.selectExpr(
        "*", "xxhash64(license, category, text) AS template", _WORDS_EXPR
    )
    return templates.filter(f"size(words) >= {SHINGLE_WORDS}")


def _join_templates(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Inner join a template lookup table, broadcasting it if it fits and splitting hot keys otherwise."""
    size_bytes = estimate_size_bytes(lookup_df)
    if fits_broadcast(size_bytes):
        return df.join(F.broadcast(lookup_df), join_key)
    return join_lookup(df, lookup_df, [join_key], size_bytes).dropna(
        subset=lookup_df.columns[-1:]
    )


def _max_safe_window_width(min_containment: float) -> str:
    """Build SQL for the largest width at which a notice has more disjoint windows than its edits can invalidate."""
    n_shingles = f"({_LAST_SHINGLE_EXPR} + 1)"
    max_changes = f"floor({n_shingles} * {literal(1 - min_containment)} + 1e-9)"
    cases = [
        f"WHEN {max_changes} < 2 * (({n_shingles} - {WINDOW_STRIDE - 1}) DIV {WINDOW_SHINGLES}) THEN {WINDOW_SHINGLES}"
    ]
    cases += [
        f"WHEN {max_changes} < {n_shingles} DIV {width} THEN {width}"
        for width in NARROW_WINDOWS
    ]
    return f"CASE {' '.join(cases)} ELSE 1 END"


def _compute_band_keys(
    df: DataFrame, keep_cols: Sequence[str], stride: int, bands: Sequence[_MinHashBand]
) -> DataFrame:
    """Compute one ``key`` per window and band by hashing the MinHash values of the band's permutations.

    Windows use scalar columns rather than an array, which keeps the whole loop in generated code.
    """
    hashes = {}
    for offset in range(WINDOW_SHINGLES):
        word_exprs = (
            f"get(words, least(start + {offset}, last) + {i})"
            for i in range(SHINGLE_WORDS)
        )
        hashes[f"hash{offset}"] = (
            f"shiftrightunsigned(xxhash64({', '.join(word_exprs)}), 33)"
        )
    windows_df = df.selectExpr(*keep_cols, "words", f"{_LAST_SHINGLE_EXPR} AS last")
    windows_df = windows_df.selectExpr(
        "*", f"explode(sequence(0, last, {stride})) AS start"
    )
    windows_df = windows_df.select(*keep_cols, "start", "last", *named(**hashes))

    factor_cols = [f"factor{row}" for row in range(BAND_ROWS)]
    bands_expr = array(
        f"({band.width}, {band.first}, {', '.join(f'{factor}L' for factor in band.factors)})"
        for band in bands
    )
    banded_df = windows_df.selectExpr(
        "*", f"inline({bands_expr}) AS (width, first, {', '.join(factor_cols)})"
    )
    masked_hashes = {
        name: f"IF({i} BETWEEN first AND first + width - 1, {name}, NULL)"
        for i, name in enumerate(hashes)
    }
    min_hashes = (
        f"least({', '.join(f'{name} * {factor} & {2**32 - 1}' for name in hashes)})"
        for factor in factor_cols
    )
    key_expr = f"xxhash64({', '.join(min_hashes)}) AS key"
    return with_columns(banded_df, **masked_hashes).selectExpr(
        *keep_cols, "start", "last", "width", "first", key_expr
    )


def _ranked(verified_df: DataFrame, min_containment: float) -> DataFrame:
    """Rank each document's ``matches`` and drop redundant ones. A document has at most one input row per template."""
    sort_keys = f"category <=> {literal(PROPRIETARY_CATEGORY)}, wanted - 2 * size(held), license, -containment"
    hits_expr = f"sort_array(collect_list(struct({sort_keys}, struct(license, category, containment) AS match, held)))"
    is_covered = f"size(array_intersect(hit.held, better.held)) / size(hit.held) >= {literal(min_containment)}"
    is_redundant = (
        f"better.license <=> hit.license OR hit.match.containment < 1 AND {is_covered}"
    )
    matches_expr = f"filter(hits, (hit, place) -> NOT exists(slice(hits, 1, place), better -> {is_redundant})).match AS matches"
    grouped_by_doc = with_columns(
        verified_df, containment="size(held) / wanted"
    ).groupBy("doc_id")
    return grouped_by_doc.agg(*named(hits=hits_expr)).selectExpr("doc_id", matches_expr)
