"""Turn raw documents into training sequences in five stages, each reading the previous stage's full output.

Every stage processes whole texts of any length, ignores extra columns, preserves nulls in ``lang``, ``source`` and
``n_chars``, and returns empty output for empty input. Null and empty texts pass all filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import mark_contamination
from riskloom.llm.inputs import read_benchmark, train_lexicon
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.packing import bucket_by_length, tokenize_and_chunk
from riskloom.llm.repeated_passages import remove_repeated_passages
from riskloom.llm.toxicity import score_toxicity
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import Workspace

# Output columns of every stage except the last.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the trained lexicon classifies as toxic. Duplicate rows are kept or dropped together."""
    scored_df = score_toxicity(
        docs.select(DOCUMENT_COLUMNS), train_lexicon(spark, sf_dir)
    )
    return scored_df.filter("predicted = 0").select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first of each group of exact and near duplicates.

    IDs are unique after this stage: rows with a null ID are dropped, and only one row is kept per ID.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of long passages and recompute ``n_chars``.

    Documents left empty by the removal are dropped. Null and duplicate IDs are handled as in the previous stage.
    """
    cleaned_df = remove_repeated_passages(docs.select(DOCUMENT_COLUMNS))
    n_chars = F.when(F.col("removed_words") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    # With a plain filter, Spark would push this predicate below the passage removal and process every text twice.
    retained_row = F.when(
        F.expr("removed_words = 0 OR text != ''"), F.array(F.struct(DOCUMENT_COLUMNS))
    )
    return cleaned_df.withColumn("n_chars", n_chars).select(F.inline(retained_row))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark test item. Duplicate rows are kept or dropped together."""
    flagged_df = mark_contamination(
        docs.select(DOCUMENT_COLUMNS), read_benchmark(spark, sf_dir)
    )
    return flagged_df.filter("NOT contaminated").select(DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk documents into token ID sequences, bucketed by length. Every row yields at least one sequence."""
    return bucket_by_length(tokenize_and_chunk(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to the ``documents`` table in ``sf_dir`` and return the sequences.

    Each stage is written as Parquet under ``output_dir``, by default a new subdirectory of the checkpoint directory.
    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    workspace = Workspace.for_job(spark, "corpus-pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.once(
            name, lambda stage_dir: stage_dir.write("rows", stage(spark, docs, sf_dir))
        ).read("rows")
    return docs
