"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.clustering import cluster_vectors
from riskloom.llm.collocations import mine_collocations
from riskloom.llm.decontamination import mark_contamination
from riskloom.llm.html_extraction import (
    extract_main_text,
    starter_extractor,
    train_extractor,
)
from riskloom.llm.inputs import (
    IDENTIFIER_TEST_FOLD,
    LANGUAGE_TEST_FOLD,
    TOXICITY_TEST_FOLD,
    in_fold,
    read_benchmark,
    spread,
    train_lexicon,
)
from riskloom.llm.jaccard_join import jaccard_join
from riskloom.llm.language_id import identify_languages, train_identifier
from riskloom.llm.language_model import score_texts
from riskloom.llm.license_scan import scan_licenses
from riskloom.llm.packing import bucket_by_length, tokenize_and_chunk
from riskloom.llm.repeated_passages import remove_repeated_passages
from riskloom.llm.toxicity import score_toxicity
from riskloom.llm.tree_model import TreeModel
from riskloom.llm.url_filter import Rule, classify_urls
from riskloom.llm.vector_search import OneBitIndex
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import Workspace

# Default URL filter rules for crawled pages, as (verdict, host, path).
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    return score_texts(
        read_table(spark, data_dir, "documents"), held_out=in_fold(*LANGUAGE_TEST_FOLD)
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Build a manifest of training sequences of at most 1,024 tokens, with checksums in place of token ids."""
    chunks = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )
    digests = chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return bucket_by_length(digests).select(
        *digests.columns, "sequence_id", "offset", "bucket"
    )


def main_text(
    spark: SparkSession,
    data_dir: str,
    labelled_pages: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Extract the main content of every page.

    The model is trained on the Parquet table ``labelled_pages`` (``html``, ``text``), or on synthetic pages by default.
    It is saved in ``model_dir`` and reused by later runs with the same directory.
    """

    def train_and_save(workspace: Workspace) -> None:
        model = (
            train_extractor(spark.read.parquet(labelled_pages))
            if labelled_pages
            else starter_extractor(spark)
        )
        model.save(workspace, "weights")

    model = TreeModel.load(
        Workspace.for_job(spark, "main_text", model_dir).once(
            "extractor", train_and_save
        ),
        "weights",
    )
    extracted = extract_main_text(read_table(spark, data_dir, "pages"), model)
    return extracted.select("page_id", "url", "text", "n_chars", "confidence")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 75% Jaccard similarity over five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity lexicon trained on the labels, and flag the held-out documents."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), train_lexicon(spark, data_dir)
    )
    held_out = in_fold(*TOXICITY_TEST_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "n_hits", "terms")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document."""
    marked = mark_contamination(
        read_table(spark, data_dir, "documents"), read_benchmark(spark, data_dir)
    )
    return marked.select(
        "doc_id", "contaminated", F.size("matches").alias("n_items"), "matches"
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    blocklist: str | DataFrame,
    rules: Sequence[Sequence[str]] = SITE_RULES,
) -> DataFrame:
    """Allow or block each page using ``rules`` (verdict, host, path) and a ``blocklist`` table (``url``) or its path."""
    blocklist_df = (
        blocklist if isinstance(blocklist, DataFrame) else spark.read.parquet(blocklist)
    )
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        blocklist_df,
        [Rule(*rule) for rule in rules],
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return OneBitIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license notices found in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any passage of 50 or more words that occurs earlier in the corpus."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", "repeated_words", "removed_words", "removed_spans"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, and include the cluster's inertia and centroid digest."""
    clustering = cluster_vectors(
        read_table(spark, data_dir, "embeddings"), k=40, dimensions=64, rounds=5, seed=2
    )
    clusters = clustering.clusters.selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        "sha2(array_join(centroid, ','), 256) AS centroid_sha256",
    )
    assignments = clustering.members.join(F.broadcast(clusters), "cluster")
    inertia = F.lit(clustering.inertia).cast("long").alias("inertia")
    return assignments.select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia, "centroid_sha256"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 strongest bigram and trigram collocations for each language."""
    return mine_collocations(spread(read_table(spark, data_dir, "documents")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a network trained on four fifths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*IDENTIFIER_TEST_FOLD)
    predictions = identify_languages(
        spread(docs), train_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
