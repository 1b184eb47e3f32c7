"""Tests for the corpus jobs, run with production settings on the sample tables."""

import hashlib
import os
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from riskloom.llm import jobs
from riskloom.llm.collocations import COLLOCATIONS_SQL
from riskloom.llm.packing import DEFAULT_TOKENIZER
from tests.llm.brute_force import (
    find_near_duplicates,
    article_text,
    assert_matches_ngram_reference,
    find_license_matches,
    lloyd_kmeans,
    find_exact_neighbours,
    classify_url,
)
from tests.llm.corpus import collect_by_id, word_ngrams, words_of
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture(scope="module")
def texts(medium_tables):
    return (
        pd.read_parquet(f"{medium_tables}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )


def remainders(ids: pd.Series, num_buckets: int) -> pd.Series:
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_buckets)


def test_language_model_beats_unigram_baseline_on_held_out_texts(
    spark, medium_tables, texts
):
    scores = jobs.language_model_scores(spark, medium_tables).toPandas()
    assert sorted(scores.doc_id) == sorted(texts) and scores.held_out.equals(
        remainders(scores.doc_id, 7) == 2
    )
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.9


def test_packing_manifest_checksums_match_token_ids(spark, medium_tables, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    chunks = jobs.packing_manifest(spark, medium_tables).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    for chunk in chunks:
        chunk_tokens = np.array(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(chunk_tokens),
            len(token_ids[chunk.doc_id]),
        )


def test_near_duplicate_components(spark, medium_tables, texts):
    actual = jobs.near_duplicate_components(spark, medium_tables).collect()
    assert sorted(map(tuple, actual)) == [
        row[:3] for row in find_near_duplicates(texts)
    ]


def test_toxicity_on_held_out_labels(spark, medium_tables):
    scores = jobs.toxicity_scores(spark, medium_tables).toPandas()
    assert scores.held_out.equals(remainders(scores.doc_id, 3) == 1)
    assert (scores.predicted == (scores.score >= 0.7)).all()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{medium_tables}/labels.parquet")
    )
    assert (
        held_out.predicted[held_out.toxic == 1].mean() > 0.8
        and held_out.predicted[held_out.toxic == 0].mean() < 0.02
    )


def test_benchmark_contamination(spark, medium_tables, texts):
    items = (
        pd.read_parquet(f"{medium_tables}/benchmark.parquet")
        .set_index("item_id")
        .text.sort_index()
    )
    item_ngrams = {
        item_id: set(word_ngrams(words_of(text), 4)) for item_id, text in items.items()
    }
    rows_by_id = collect_by_id(jobs.benchmark_contamination(spark, medium_tables))
    assert rows_by_id.keys() == texts.keys() and any(
        row.contaminated for row in rows_by_id.values()
    )
    for doc_id, row in rows_by_id.items():
        doc_ngrams = set(word_ngrams(words_of(texts[doc_id]), 4))
        expected = [
            item_id
            for item_id, ngrams in item_ngrams.items()
            if 2 * len(ngrams & doc_ngrams) >= len(ngrams)
        ]
        assert [match.item_id for match in row.matches] == expected


def test_embedding_neighbours(spark, medium_tables):
    vectors = (
        pd.read_parquet(f"{medium_tables}/embeddings.parquet")
        .set_index("vec_id")
        .embedding.to_dict()
    )
    expected = find_exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.embedding_neighbours(spark, medium_tables).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected.keys()) >= 0.95 * len(
        expected
    )


def test_document_licenses(spark, medium_tables, texts):
    rows_by_id = collect_by_id(jobs.document_licenses(spark, medium_tables))
    assert any(row.license for row in rows_by_id.values())
    assert all(
        list(map(tuple, rows_by_id[doc_id].matches)) == find_license_matches(text)
        for doc_id, text in texts.items()
    )


def test_deduplicated_passages(spark, medium_tables, texts):
    assert_matches_ngram_reference(
        collect_by_id(jobs.deduplicated_passages(spark, medium_tables)), texts, 50
    )


def test_page_jobs_accept_custom_tables(spark, medium_tables, tmp_path):
    pages = pd.read_parquet(f"{medium_tables}/pages.parquet")
    pages["text"] = pages.html.map(article_text)
    subset_path = str(tmp_path / "some.parquet")
    pages[:40].to_parquet(subset_path)

    extracted = collect_by_id(
        jobs.main_text(spark, medium_tables, subset_path), "page_id"
    )
    assert [extracted[page_id].text for page_id in pages.page_id] == list(pages.text)
    verdicts = collect_by_id(
        jobs.url_verdicts(spark, medium_tables, subset_path, [["allow", "org", "/"]]),
        "page_id",
    )
    assert all(
        (row.verdict == "block") != (row.rule == "org/")
        for row in map(verdicts.get, pages.page_id[:40])
    )


def test_url_verdicts(spark, medium_tables):
    pages = pd.read_parquet(f"{medium_tables}/pages.parquet")
    blocklist = spark.createDataFrame(pages[["url"]][::4])
    verdicts = collect_by_id(
        jobs.url_verdicts(spark, medium_tables, blocklist), "page_id"
    )
    blocklisted_urls = {
        verdicts[page_id].canonical_url for page_id in pages.page_id[::4]
    }
    for page_id, url in zip(pages.page_id, pages.url):
        assert verdicts[page_id][1:5] == classify_url(
            url, jobs.SITE_RULES, verdicts[page_id].canonical_url in blocklisted_urls
        )
    assert (
        len({(row.rule, row.verdict) for row in verdicts.values()})
        == len(jobs.SITE_RULES) + 2
    )


def test_embedding_clusters(spark, medium_tables):
    vectors = pd.read_parquet(f"{medium_tables}/embeddings.parquet")
    members, centroids = lloyd_kmeans(
        list(zip(vectors.vec_id, vectors.embedding)), k=40, rounds=5, seed=2
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    inertias = [
        sum(distance for _, label, distance in members if label == cluster)
        for cluster in range(40)
    ]
    result_df = jobs.embedding_clusters(spark, medium_tables)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert_rows(
        result_df,
        [
            (*member, inertias[member[1]], sum(inertias), digests[member[1]])
            for member in members
        ],
    )


def test_phrase_collocations(spark, medium_tables):
    assert_matches_sql(
        jobs.phrase_collocations(spark, medium_tables), COLLOCATIONS_SQL, medium_tables
    )


def test_language_id_accuracy_on_held_out_documents(spark, medium_tables, texts):
    predictions = jobs.document_languages(spark, medium_tables).toPandas()
    assert sorted(predictions.doc_id) == sorted(texts) and predictions.held_out.equals(
        remainders(predictions.doc_id, 5) == 0
    )
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{medium_tables}/documents.parquet")
    )
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.98 and predictions.score.between(0, 1).all()
