"""Read the scores logged by production models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.schema import LABEL, ROW_ID
from riskloom.sources.tables import labelled, read_holdout, read_table


def filter_successful_calls(score_log_df: DataFrame) -> DataFrame:
    """Drop failed scoring calls, identified by a score that is not a valid probability."""
    return score_log_df.filter("score BETWEEN 0 AND 1")


def read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated scores, joined to the ``broker_id`` and ``label`` of their holdout loans.

    Scores for unmatched or unlabelled loans are dropped.
    """
    scores_df = filter_successful_calls(
        read_table(spark, data_dir, "model_scores")
    ).select("model_name", ROW_ID, "score")
    return scores_df.distinct().join(
        labelled(read_holdout(spark, data_dir)).select(ROW_ID, "broker_id", LABEL),
        ROW_ID,
    )
