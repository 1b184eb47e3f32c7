"""Auxiliary inputs for the corpus jobs: train/test folds, benchmark items and a trained lexicon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.lexicon import Lexicon
from riskloom.llm.toxicity import learn_lexicon
from riskloom.sources.tables import read_table

# Held-out fold for each model, as (fold index, number of folds).
LANGUAGE_TEST_FOLD = 2, 7
TOXICITY_TEST_FOLD = 1, 3
IDENTIFIER_TEST_FOLD = 0, 5

# Approximate size at which Parquet writers close a row group.
_ROW_GROUP_BYTES = 128 * 2**20
# Group 1 captures everything before the last sentence; group 2 captures the last sentence.
_LAST_SENTENCE_PATTERN = r"(?s)\A(.*[.?!])\s+(\S.*)"


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, based on a checksum of its id. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def spread(docs: DataFrame) -> DataFrame:
    """Repartition a small single-file table across all cores. It is likely one row group, read by a single task."""
    size_bytes = docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    is_small = size_bytes <= _ROW_GROUP_BYTES and len(docs.inputFiles()) == 1
    return (
        docs.repartition(docs.sparkSession.sparkContext.defaultParallelism, "doc_id")
        if is_small
        else docs
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read benchmark items as question/answer pairs. If a text has multiple sentences, the last is the answer."""
    question, answer = (
        F.regexp_extract("text", _LAST_SENTENCE_PATTERN, group) for group in (1, 2)
    )
    return read_table(spark, data_dir, "benchmark").select(
        "item_id",
        F.when(answer != "", question).otherwise(F.col("text")).alias("question"),
        answer.alias("answer"),
    )


def train_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on two thirds of the labels, holding out the rest for testing."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_TEST_FOLD))
    return learn_lexicon(read_table(spark, data_dir, "documents"), labels)
