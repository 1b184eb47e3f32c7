"""Mine collocations: phrases whose words occur together far more often than separately.

All statistics come from the co-occurrence stripes in ``stripes.py``. Stripe entries are the candidates, stripe
totals give the subphrase frequencies, and the maximum entries identify phrases subsumed by longer ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.execution import truncate_lineage
from riskloom.functions.sql import named, quote
from riskloom.llm.frames import ScratchStorage, text_of
from riskloom.llm.stripes import BLOCK_BYTES, compute_frequent_stripes
from riskloom.operators.lookup import fits_broadcast, join_lookup, estimate_size_bytes

UNKNOWN_LANGUAGE = "und"

# DuckDB SQL equivalent of ``mine_collocations`` with default settings on the ``documents`` table.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
), runs AS (
    SELECT lang, unnest([words[first:first + size - 1] FOR first IN range(1, len(words) - size + 2)]) AS words
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3]) AS size FROM pieces)
), counts AS (
    SELECT lang, words, count(*) AS f FROM runs GROUP BY ALL
), subsumed AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM counts WHERE len(words) = 3 AND f >= 10
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS cut
    FROM counts c
    WHERE f >= 10
      AND NOT EXISTS (FROM subsumed s WHERE s.lang = c.lang AND s.words = c.words AND 100 * s.f >= 50 * c.f)
), weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
           (1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:cut]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def mine_collocations(
    docs: DataFrame,
    top: int = 2000,
    max_words: int = 3,
    min_count: int = 10,
    subsumed_percent: int = 50,
    text_col: str = "text",
    lang_col: str = "lang",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each language's ``top`` phrases of two to ``max_words`` words that occur at least ``min_count`` times.

    ASCII letters are lowercased. Words are split on spaces and tabs, and no phrase spans a line break or any of
    ``.,;:!?``. A phrase with count ``a`` splits into left and right parts with counts ``l`` and ``r``. Its ``score``
    is the minimum of ``floor(1,000,000 * a * a / (l * r))`` over all split points, using the first split on ties.
    A phrase is dropped if a longer candidate contains it and has at least ``subsumed_percent`` percent of its count.
    All counts are exact.

    Returns ``lang``, ``rank`` (1-based, by descending score and count, then by phrase in byte order), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (the language's total word count) and ``score``.

    Texts are never truncated and rows are not deduplicated. A null text is treated as empty and a null language as
    ``und``. Other columns are ignored, empty input yields empty output, and ``block_bytes`` does not affect the result.
    """
    if top < 1 or max_words < 2 or min_count < 1:
        raise ValueError("top and min_count must be positive, and max_words at least 2")
    lang = F.make_valid_utf8(
        F.coalesce(F.col(quote(lang_col)).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    )
    texts = docs.select(lang.alias("lang"), text_of(text_col).alias("text"))

    with ScratchStorage(docs.sparkSession, "collocations") as scratch:
        stripes = scratch.store(
            "stripes",
            compute_frequent_stripes(texts, max_words, min_count, block_bytes),
        )
        phrases = scratch.store("phrases", _extract_phrases(stripes))
        candidates = phrases.filter(
            f"contains(phrase, ' ') AND (100 * longer >= {subsumed_percent:d} * f) IS NOT TRUE"
        )
        top_phrases = _top_k_per_language(
            score_phrases(candidates, phrases), top, phrases.count()
        )
        with_totals = join_lookup(
            top_phrases,
            phrases.filter("phrase = ''").selectExpr("lang", "f AS n"),
            ["lang"],
        )
        return scratch.keep(
            "best",
            with_totals.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"),
        )


def _extract_phrases(stripes: DataFrame) -> DataFrame:
    """Return each frequent phrase with its count ``f`` and the maximum count of its one-word extensions, ``longer``.

    One-word extensions suffice: a longer candidate cannot be more frequent than the extension it contains.
    """
    prefixes = stripes.selectExpr(
        "lang", "prefix AS phrase", "total", "array_max(map_values(next)) AS longer"
    )
    entries = stripes.selectExpr("lang", "prefix", "explode(next) AS (word, count)")
    extensions = entries.selectExpr("lang", "prefix || ' ' || word AS phrase", "count")
    suffixes = extensions.selectExpr(
        "lang", "substr(phrase, instr(phrase, ' ') + 1) AS phrase", "count AS longer"
    )
    stats = prefixes.unionByName(extensions, allowMissingColumns=True).unionByName(
        suffixes, allowMissingColumns=True
    )
    return stats.groupBy("lang", "phrase").agg(
        *named(f="coalesce(max(count), sum(total))", longer="max(longer)")
    )


def score_phrases(candidates: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Score each candidate at its lowest-scoring split point.

    Both inputs need ``lang``, ``phrase`` and ``f`` columns, and ``frequencies`` must be materialized.
    """
    splits = candidates.selectExpr(
        "lang", "phrase", "f AS a", "size(split(phrase, ' ')) AS words"
    )
    splits = splits.selectExpr("*", "explode(sequence(1, words - 1)) AS cut").select(
        "*",
        *named(
            head="substring_index(phrase, ' ', cut)",
            rest="substring_index(phrase, ' ', cut - words)",
        ),
    )
    frequencies = frequencies.select("lang", "phrase", "f")
    size_bytes = estimate_size_bytes(frequencies)
    for part_col, freq_col in (("head", "l"), ("rest", "r")):
        # A non-broadcast lookup reads its input twice, so truncate the lineage to avoid recomputing the previous join.
        splits = splits if fits_broadcast(size_bytes) else truncate_lineage(splits)
        splits = join_lookup(
            splits,
            frequencies.toDF("lang", part_col, freq_col),
            ["lang", part_col],
            size_bytes,
        )

    # 16 digits fit the word count of any corpus and keep the numerator within the 38-digit decimal precision limit.
    phrase_freq, left_freq, right_freq = (
        f"CAST({name} AS DECIMAL(16, 0))" for name in "alr"
    )
    scored = splits.selectExpr(
        "*",
        f"(1000000 * {phrase_freq} * {phrase_freq}) DIV ({left_freq} * {right_freq}) AS score",
    )
    split_rank = F.row_number().over(
        Window.partitionBy("lang", "phrase").orderBy("score", "cut")
    )
    return (
        scored.withColumn("weakness", split_rank)
        .filter("weakness = 1")
        .select("lang", "phrase", *"alr", "score")
    )


def _top_k_per_language(scored: DataFrame, k: int, max_phrases: int) -> DataFrame:
    """Select the top ``k`` phrases per language from at most ``max_phrases`` rows.

    Ranks within salted buckets first, so that no single task sorts all phrases of a skewed language.
    """
    salted = scored.withColumn(
        "heat", F.pmod(F.xxhash64("phrase"), F.lit(math.isqrt(max_phrases // k) + 1))
    )
    for partition_cols in (["lang", "heat"], ["lang"]):
        rank = F.row_number().over(
            Window.partitionBy(partition_cols).orderBy(
                F.desc("score"), F.desc("a"), "phrase"
            )
        )
        salted = salted.withColumn("rank", rank).filter(F.col("rank") <= k)
    return salted.withColumn("rank", F.col("rank").cast("long")).drop("heat")
