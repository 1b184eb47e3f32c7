"""Classify URLs using a small set of host and path rules and a blocklist of any size, entirely in Spark SQL."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import quote
from riskloom.llm.bloom_filter import BITS_PER_KEY, flag_matching_keys

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Stripped to canonicalize a host: user info, a leading "www.", trailing dots and a default port.
_HOST_STRIP_PATTERN = r"(?s)\A(?:.*@)?(?:www\.)?|(?<!\.)\.*+(?::80|:443)?\z"
# Stripped to canonicalize a path: empty and "." segments, an index page and a trailing slash.
_PATH_STRIP_PATTERN = r"/\.?(?=/|\z)|/index\.html?\z"
# Matches empty query parameters and tracking parameters.
_TRACKING_PARAM_PATTERN = r"\A(?:\z|utm_|(?:fbclid|gclid|msclkid|ref)(?:=|\z))"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs on ``host`` (lowercase) or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL: drop the scheme, fragment and tracking parameters, and sort the remaining parameters.

    Returns null for a URL without a host.
    """
    host = F.nullif(
        F.regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, ""), F.lit("")
    )
    query_params = F.sort_array(
        F.filter(
            F.split(_extract_url_part(url, 3), "&"),
            lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    query = F.nullif(F.array_join(query_params, "&"), F.lit(""))
    return F.concat(
        host,
        F.concat_ws(
            "?",
            F.regexp_replace(_extract_url_part(url, 2), _PATH_STRIP_PATTERN, ""),
            query,
        ),
    )


def classify_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Sequence[Rule] = (),
    id_col: str = "page_id",
    url_col: str = "url",
    bits_per_url: float = BITS_PER_KEY,
) -> DataFrame:
    """Allow or block each URL by the longest matching rule, falling back to the blocklist if no rule matches.

    ``blocklist_df`` can be any size and needs a ``url`` column, which does not have to be canonical. Among rules of
    equal length, block takes precedence. Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none matches),
    ``verdict``, ``canonical_url`` and ``listed`` for each input row.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. In the blocklist, such URLs and
    duplicates are ignored. Rows with a null or duplicate id are classified normally. Other columns are ignored, empty
    input gives empty output, an empty blocklist blocks nothing, and ``bits_per_url`` does not affect the result.
    """
    url = F.col(quote(url_col))
    parsed_df = pages_df.select(
        F.col(quote(id_col)),
        extract_host(url),
        _extract_url_part(url, 2),
        canonical_url(url),
    )
    blocked_urls_df = blocklist_df.select(
        canonical_url(F.col("url")).alias("canonical_url")
    )
    flagged_df = flag_matching_keys(
        parsed_df.toDF("page_id", "host", "path", "canonical_url"),
        blocked_urls_df,
        "canonical_url",
        bits_per_url,
    )

    verdict = F.coalesce(
        "fitting.verdict", F.when(F.col("listed"), "block").otherwise("allow")
    )
    return flagged_df.withColumn("fitting", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        verdict.alias("verdict"),
        "canonical_url",
        "listed",
    )


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_idx)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    host, path = F.col("host"), F.col("path")
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.name), rule.verdict, len(rule.host)),
            reverse=True,
        )
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
