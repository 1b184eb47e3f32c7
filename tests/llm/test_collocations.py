"""Test stripe-based collocation mining against brute-force phrase counts."""

import pyarrow as pa
import pytest

from riskloom.execution import create_literal_df
from riskloom.llm import relay, stripes
from riskloom.llm.collocations import mine_collocations, score_phrases
from tests.llm.brute_force import collocations
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, with_conflicting_columns

SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def rows():
    gen = TextGenerator(12, vocabulary=25)
    gen.vocabulary += [
        "New York",
        "new york city",
        "ad hoc,",
        "É b",
        "é\tb",
        "a.b",
        "\r\n",
        "🙂 ￿",
        "\0",
    ]
    gen.vocabulary += ["the"] * 12
    docs = [
        (gen.draw.choice(["en", "en", "und", None, "", "a\t b"]), gen.text(60))
        for _ in range(300)
    ]
    return [
        *docs,
        *[docs[0]] * 100,
        ("en", gen.text(20_000)),
        ("la", "la " * 40),
        *((None, t) for t in EDGE_CASE_TEXTS),
    ]


def as_dicts(batch: pa.RecordBatch) -> dict:
    return {row["key"]: dict(row["next"]) for row in batch.to_pylist()}


def test_stripes_count_next_words_and_merge_elementwise():
    blocks = (
        pa.record_batch({"lang": ["x"], "text": [text]})
        for text in ("a b. A c", "a b a")
    )
    left, right = (stripes.count_stripes(block, 3) for block in blocks)
    assert as_dicts(left)["x\t a"] == {"b": 1, "c": 1}
    assert as_dicts(stripes.merge_stripes(pa.Table.from_batches([left, right]))) == {
        "x\t": {"\n": 7},
        "x\t a": {"b": 2, "c": 1, "\n": 1},
        "x\t b": {"a": 1, "\n": 1},
        "x\t c": {"\n": 1},
        "x\t a b": {"a": 1, "\n": 1},
        "x\t a c": {"\n": 1},
        "x\t b a": {"\n": 1},
    }


def test_collocations_match_brute_force(spark, rows):
    docs_df = with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA), "phrase rank partition score"
    )
    assert sorted(map(tuple, mine_collocations(docs_df).collect())) == collocations(
        rows, 2000, 3, 10
    )


@pytest.mark.parametrize("max_words", [2, 4])
def test_sharded_multi_stage_execution_matches_brute_force(
    spark, rows, monkeypatch, as_if_large, max_words
):
    monkeypatch.setattr(relay, "MAX_FAN_OUT", 4)
    docs_df = create_literal_df(spark, rows, SCHEMA).repartition(5)
    result_df = mine_collocations(
        docs_df, 25, max_words, min_count=3, subsumed_percent=70, block_bytes=6_000
    )
    assert sorted(map(tuple, result_df.collect())) == collocations(
        rows, 25, max_words, 3, 70
    )


def test_hot_key_stripe_is_sharded_across_reducers(spark):
    rows = [
        ("en", " ".join(f"the w{doc}x{word}" for word in range(50)))
        for doc in range(200)
    ]
    stripes_df = stripes.compute_frequent_stripes(
        create_literal_df(spark, rows, SCHEMA), 2, 1, block_bytes=8_000
    )
    shards = stripes_df.filter("prefix = 'the'").collect()
    assert (
        sum(shard.total for shard in shards)
        == len({word for shard in shards for word in shard.next})
        == 10_000
    )
    assert max(len(shard.next) for shard in shards) < 1_500


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 9 * 10**15 + 7
    prefix_count = 9 * 10**15 + 8
    suffix_count = 9 * 10**15 + 7
    counts = [
        ("en", "x y", phrase_count),
        ("en", "x", prefix_count),
        ("en", "y", suffix_count),
    ]
    counts_df = create_literal_df(spark, counts, "lang string, phrase string, f long")
    assert (
        score_phrases(counts_df.filter("phrase = 'x y'"), counts_df).first().score
        == 999_999
    )


@pytest.mark.parametrize(
    "given", [[], [(None, None), ("en", "..."), ("en", "rare words")]]
)
def test_returns_empty_result_without_candidates(spark, given):
    assert mine_collocations(create_literal_df(spark, given, SCHEMA)).collect() == []


def test_non_broadcast_lookups_compute_each_split_once(spark, as_if_large):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    counts = [
        ("en", "the", 500),
        *(
            ("en", f"{prefix}w{word}", 10)
            for word in range(50)
            for prefix in ("", "the ")
        ),
    ]
    counts_df = create_literal_df(spark, counts, "lang string, phrase string, f long")
    candidates_df = counts_df.filter("contains(phrase, ' ')").mapInArrow(
        count_rows, counts_df.schema
    )
    assert [row.score for row in score_phrases(candidates_df, counts_df).collect()] == [
        20_000
    ] * 50
    assert rows_computed.value == 50
