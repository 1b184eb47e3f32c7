"""Jobs that evaluate production models on loans with known outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.trees import read_saved_trees
from riskloom.operators import metrics
from riskloom.operators.distributions import score_histograms
from riskloom.operators.reshape import stack_tables
from riskloom.sources.score_log import read_labelled_scores
from riskloom.sources.tables import labelled, read_train_and_test
from riskloom.sources.workspace import Workspace

_MODEL_KEYS = ("model_name",)


def evaluate_at_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.3,
) -> DataFrame:
    """Compute each model's confusion counts and metrics at 0.5 and at ``threshold``, and write ``predictions``."""
    thresholded_df = metrics.apply_thresholds(
        read_labelled_scores(spark, data_dir), sorted({threshold, 0.5})
    )
    predictions = Workspace.for_job(spark, "evaluate_at_threshold", output_dir).write(
        "predictions", thresholded_df
    )
    metrics_df = metrics.with_classification_metrics(
        metrics.confusion_counts(predictions, [*_MODEL_KEYS, "threshold"])
    )
    auc_df = metrics.roc_auc(predictions.filter("threshold = 0.5"), _MODEL_KEYS)
    return metrics_df.join(auc_df.select(*_MODEL_KEYS, "auc"), list(_MODEL_KEYS))


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved tree model's confusion counts and metrics on the training and test sets."""
    loans = labelled(stack_tables(read_train_and_test(spark, data_dir)))
    return metrics.binary_metrics(
        read_saved_trees(spark, data_dir).transform(loans), ["dataset"]
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute the four cells of each model's confusion matrix for plotting as a heat map."""
    predictions = metrics.Threshold(threshold).transform(
        read_labelled_scores(spark, data_dir)
    )
    return metrics.confusion_matrix(predictions, _MODEL_KEYS)


def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, and their averages."""
    predictions = metrics.Threshold(threshold).transform(
        read_labelled_scores(spark, data_dir)
    )
    return metrics.class_report(predictions, _MODEL_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve at every distinct score."""
    return metrics.roc_points(read_labelled_scores(spark, data_dir), _MODEL_KEYS)


def auc_by_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC per broker to show where it ranks risk poorly."""
    scores = read_labelled_scores(spark, data_dir).filter("broker_id IS NOT NULL")
    return metrics.roc_auc(scores, [*_MODEL_KEYS, "broker_id"])


def optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises Youden's J statistic (TPR - FPR) for each model."""
    return metrics.youden_thresholds(read_labelled_scores(spark, data_dir), _MODEL_KEYS)


def approx_auc_and_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC (within 0.002) and optimal threshold without sorting the score log."""
    return metrics.approximate_roc_summary(
        read_labelled_scores(spark, data_dir), _MODEL_KEYS
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of each model's scores by label to show class separation."""
    return score_histograms(read_labelled_scores(spark, data_dir), _MODEL_KEYS).drop(
        "lower_edge", "label_rows"
    )
