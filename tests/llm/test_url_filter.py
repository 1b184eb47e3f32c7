"""Tests for URL rules, URL canonicalization and the Bloom filter. All URLs are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from riskloom.execution import create_literal_df
from riskloom.llm.bloom_filter import (
    BITS_PER_KEY,
    BlockedBloomFilter,
    flag_matching_keys,
)
from riskloom.llm.url_filter import Rule, classify_urls
from tests.llm.corpus import collect_by_id, physical_plan, with_conflicting_columns

RULES = [
    Rule("allow", "test"),
    Rule("block", "shop.test", "/cart"),
    Rule("allow", "b.test", "/"),
    Rule("block", "test", "/ab"),
]
BLOCKLIST = [
    "HTTP://Bad.Example/a/b?y=2&x=1",
    "http://bad.example/a/b?x=1&y=2",
    "http://shop.test/sale",
    "junk",
    None,
]

# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    "https://user@www.bad.example.:443//a/./b/index.html?utm_id=3&x=1&y=2#top": (
        "user@www.bad.example.:443",
        "//a/./b/index.html",
        None,
        "block",
    ),
    "https://bad.example/a/b/?y=2&x=1&": ("bad.example", "/a/b/", None, "block"),
    "https://bad.example/a/B?x=1&y=2": ("bad.example", "/a/B", None, "allow"),
    "https://bad.example/a/b": ("bad.example", "/a/b", None, "allow"),
    "http://M.SHOP.test/carts": ("m.shop.test", "/carts", "shop.test/cart", "block"),
    "http://workshop.test/cart": ("workshop.test", "/cart", "test/", "allow"),
    "http://shop.test/sale": ("shop.test", "/sale", "test/", "allow"),
    "http://b.test/ab": ("b.test", "/ab", "test/ab", "block"),
    "http://shop.test?next=http://shop.test/cart": ("shop.test", "", None, "allow"),
    "://É.test#/cart": ("É.test", "", None, "allow"),
    "x://a\nb/" + "c" * 100_000: ("a\nb", "/" + "c" * 100_000, None, "allow"),
    "junk": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_urls_df(spark, rows):
    return create_literal_df(spark, rows, "page_id long, url string")


def test_rules_take_precedence_over_blocklist(spark):
    pages_df = with_conflicting_columns(
        make_urls_df(spark, enumerate(CASES)), "host rule listed bloom_block"
    )
    classified_df = classify_urls(
        pages_df, make_urls_df(spark, enumerate(BLOCKLIST)), RULES
    )
    rows_by_id = collect_by_id(classified_df, "page_id")
    assert [tuple(rows_by_id[page_id])[1:5] for page_id in range(len(CASES))] == list(
        CASES.values()
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(classified_df))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000)
    probed_df = BlockedBloomFilter.of(
        keys_df.where("id < 20000"), "id", 20_000 * BITS_PER_KEY
    ).probe(keys_df, "id")
    hit_rates = dict(
        probed_df.groupBy(F.col("id") < 20_000)
        .agg(F.avg(F.col("maybe_listed").cast("int")))
        .collect()
    )
    assert hit_rates[True] == 1 and 0 < hit_rates[False] < 0.01


def test_hash_join_removes_false_positives_with_skewed_keys(spark, as_if_large):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 14, nullif(id, 1)) AS key"
    )
    flagged_df = flag_matching_keys(
        skewed_df, spark.range(0, 30_000, 7).toDF("key"), "key", bits_per_key=2
    )
    assert "ShuffledHashJoin" in physical_plan(flagged_df)
    assert (
        flagged_df.where("listed <=> (key % 7 <=> 0)").count()
        == flagged_df.count()
        == 30_000
    )


def test_handles_empty_tables_duplicate_rows_and_invalid_rules(spark):
    pages_df = make_urls_df(
        spark, [(1, "http://a.test/"), (1, "http://a.test/"), (None, "http://a.test")]
    )
    assert [row.verdict for row in classify_urls(pages_df, pages_df).collect()] == [
        "block"
    ] * 3
    assert [
        row.verdict for row in classify_urls(pages_df, pages_df.limit(0)).collect()
    ] == ["allow"] * 3
    assert classify_urls(pages_df.limit(0), pages_df).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        Rule("deny", "test")
