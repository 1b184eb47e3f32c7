"""Evaluation metrics for binary classifiers.

Functions take a DataFrame with a 0/1 ``label``, a ``score`` that increases with default risk and,
for confusion-matrix metrics, a 0/1 ``prediction``. Defaults are the positive class. ``by`` lists
grouping columns, so any number of models or segments can be evaluated in one job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from riskloom.functions.scalars import exact_product, ratio_or_zero
from riskloom.functions.sql import (
    array,
    literal,
    literal_array,
    named,
    over,
    quote_all,
    with_columns,
)
from riskloom.operators.ordering import running_totals
from riskloom.stage import Stage

CONFUSION_CONDITIONS = {
    "tp": "label = 1 AND prediction = 1",
    "fp": "label = 0 AND prediction = 1",
    "fn": "label = 1 AND prediction = 0",
    "tn": "label = 0 AND prediction = 0",
}
CONFUSION_COUNTS = {
    name: f"count_if({condition})" for name, condition in CONFUSION_CONDITIONS.items()
}
METRICS = ("accuracy", "precision", "recall", "f1", "auc")

_ACCURACY = ratio_or_zero("tp + tn", "tp + fp + fn + tn")
# Fraction of (default, good) pairs where the default scores higher; ties count half. Assumes descending scores.
_AUC = "try_divide(sum(goods * (defaults_before + defaults / 2D)), double(sum(defaults)) * sum(goods))"
_TP_SO_FAR = "(defaults_before + defaults)"
_FP_SO_FAR = "(goods_before + goods)"
# Youden's J multiplied by both class sizes. The result is an integer, so ties compare exactly.
_YOUDEN_NUMERATOR = f"{exact_product(_TP_SO_FAR, 'goods_total')} - {exact_product(_FP_SO_FAR, 'defaults_total')}"
_CURVE_BLOCK_POINTS = 100_000


@dataclass(eq=False)
class Threshold(Stage, Transformer):
    """Transformer that sets ``prediction`` to 1 if ``score`` is at least ``threshold``, and 0 otherwise."""

    threshold: float = 0.5

    def _transform(self, df: DataFrame) -> DataFrame:
        df = with_columns(df, threshold=f"double({literal(self.threshold)})")
        return with_columns(df, prediction="int(score >= threshold)")


def apply_thresholds(scored: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Return one copy of each row per ``threshold``, with the corresponding ``prediction``."""
    exploded = with_columns(
        scored, threshold=f"explode({literal_array(map(float, thresholds))})"
    )
    return with_columns(exploded, prediction="int(score >= threshold)")


def _class_metric_exprs(
    hits: str, false_positives: str, false_negatives: str
) -> dict[str, str]:
    return {
        "precision": ratio_or_zero(hits, f"{hits} + {false_positives}"),
        "recall": ratio_or_zero(hits, f"{hits} + {false_negatives}"),
        "f1": ratio_or_zero(
            f"2 * {hits}", f"2 * {hits} + {false_positives} + {false_negatives}"
        ),
    }


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group. Also supports streaming DataFrames."""
    return predictions.groupBy(*quote_all(by)).agg(*named(**CONFUSION_COUNTS))


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy and positive-class precision, recall and F1. A zero denominator gives 0."""
    return with_columns(
        counts, accuracy=_ACCURACY, **_class_metric_exprs("tp", "fp", "fn")
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all four cells (``label``, ``prediction``, ``n``) per group, including zero counts."""
    cells = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (label, prediction, n)"
    return confusion_counts(predictions, by).selectExpr(*quote_all(by), cells)


def class_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with macro and support-weighted averages."""
    good = _class_metric_exprs("tn", "fn", "fp")
    default = _class_metric_exprs("tp", "fp", "fn")
    n_good = "(tn + fp)"
    n_default = "(tp + fn)"
    total = "(tn + fp + tp + fn)"
    macro = {name: f"({good[name]} + {default[name]}) / 2" for name in good}
    weighted = {
        name: ratio_or_zero(
            f"{good[name]} * {n_good} + {default[name]} * {n_default}", total
        )
        for name in good
    }

    def build_entry(name: str, metric_exprs: dict[str, str], support: str) -> str:
        fields = ", ".join(
            f"{expr} AS {metric}" for metric, expr in metric_exprs.items()
        )
        return f"struct('{name}' AS entry, {fields}, {support} AS support)"

    entries = [
        build_entry("good", good, n_good),
        build_entry("default", default, n_default),
        build_entry("macro", macro, total),
        build_entry("weighted", weighted, total),
    ]
    counts = confusion_counts(predictions, by)
    return counts.selectExpr(
        *quote_all(by), f"inline({array(entries)})", f"{_ACCURACY} AS accuracy"
    )


def _rank_scores(scored: DataFrame, by: Sequence[str], **counts: str) -> DataFrame:
    """Return one row per group and distinct score, with running class totals in descending score order.

    Rows with a missing label or score contribute only to the additional ``counts`` aggregates.
    """
    has_score = "nanvl(score, NULL) IS NOT NULL"
    counts |= {
        "defaults": f"count_if(label = 1 AND {has_score})",
        "goods": f"count_if(label = 0 AND {has_score})",
    }
    score_counts = scored.groupBy(*quote_all(by), "score").agg(
        *named(points="min(1)", **counts)
    )
    # Filter after aggregating so Spark does not recompute lazily evaluated model scores for the predicate.
    score_counts = score_counts.filter(f"{' + '.join(counts)} > 0")
    return running_totals(
        score_counts, by, "score", ["defaults", "goods", "points"], descending=True
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``defaults`` and exact ``auc`` per group. Ties count half; single-class AUC is null."""
    ranked = _rank_scores(scored, by)
    return ranked.groupBy(*quote_all(by)).agg(
        *named(n="sum(defaults + goods)", defaults="sum(defaults)", auc=_AUC)
    )


def binary_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``defaults``, ``CONFUSION_COUNTS`` and ``METRICS`` per group. ``auc`` is null without scores."""
    totals = (
        _rank_scores(predictions, by, **CONFUSION_COUNTS)
        .groupBy(*quote_all(by))
        .agg(*named(**{name: f"sum({name})" for name in CONFUSION_COUNTS}, auc=_AUC))
    )
    return with_classification_metrics(totals).select(
        *quote_all(by),
        *named(n="tp + fp + fn + tn", defaults="tp + fn"),
        *CONFUSION_COUNTS,
        *METRICS,
    )


def roc_points(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ROC point per distinct score, numbered by descending score, plus the origin as ``point`` 0.

    ``corner`` is false where the steps before and after a point are identical, so plots can omit it.
    """
    # Copy each block's first point into the previous block for lead(). The curve's first point also yields the origin.
    block_size = _CURVE_BLOCK_POINTS
    points = with_columns(
        _rank_scores(scored, by),
        block=f"explode(array_distinct(array(points_before DIV {block_size}, (points_before + 1) DIV {block_size})))",
    )
    partition_keys = ", ".join(quote_all([*by, "block"]))
    next_step = f"lead(struct(defaults, goods)) OVER (PARTITION BY {partition_keys} ORDER BY points_before)"
    points = (
        with_columns(
            points,
            corner=f"points_before = 0 OR NOT struct(defaults, goods) <=> {next_step}",
        )
        .filter(f"block = (points_before + 1) DIV {block_size}")
        .selectExpr(
            "*",
            "explode(IF(points_before = 0, array(0L, 1L), array(points_before + 1))) AS point",
        )
    )
    point_counts = with_columns(
        points,
        tp=f"IF(point = 0, 0, {_TP_SO_FAR})",
        fp=f"IF(point = 0, 0, {_FP_SO_FAR})",
    )
    return point_counts.select(
        *quote_all(by),
        "point",
        *named(threshold="IF(point = 0, NULL, score)"),
        "tp",
        "fp",
        *named(tpr="try_divide(tp, defaults_total)", fpr="try_divide(fp, goods_total)"),
        "corner",
    )


def _find_best_thresholds(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    candidate = (
        f"struct({_YOUDEN_NUMERATOR} AS gap, score AS threshold, "
        f"try_divide({_TP_SO_FAR}, defaults_total) AS tpr, try_divide({_FP_SO_FAR}, goods_total) AS fpr)"
    )
    return (
        ranked.groupBy(*quote_all(by))
        .agg(*named(best=f"max({candidate})", auc=_AUC))
        .select(*quote_all(by), "best.*", "auc")
    )


def youden_thresholds(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the highest score that maximises ``youden_j = tpr - fpr`` in each group with both classes.

    ``threshold`` is null if no score outperforms predicting every row as negative.
    """
    best = _find_best_thresholds(_rank_scores(scored, by), by).filter("auc IS NOT NULL")
    metric_columns = named(
        threshold="IF(gap > 0, threshold, NULL)",
        tpr="IF(gap > 0, tpr, 0D)",
        fpr="IF(gap > 0, fpr, 0D)",
        youden_j="IF(gap > 0, tpr - fpr, 0D)",
    )
    return best.select(*quote_all(by), *metric_columns, "auc")


def fit_threshold(scored: DataFrame) -> Threshold:
    """Fit a ``Threshold`` stage that maximises ``tpr - fpr`` and can be saved with a model."""
    best_threshold = (
        _find_best_thresholds(_rank_scores(scored, ()), ()).first().threshold
    )
    return Threshold() if best_threshold is None else Threshold(best_threshold)


def approximate_roc_summary(
    scored: DataFrame, by: Sequence[str] = (), resolution: int = 1000
) -> DataFrame:
    """Estimate AUC and the Youden threshold for each group with both classes, using per-class quantile sketches.

    Input rows are never sorted. Each class is represented by ``resolution`` evenly spaced quantiles,
    which approximate its CDF to within ``0.7 / resolution``, even for tied or concentrated scores.
    The error is therefore at most twice that bound for AUC, and four times for the threshold's J.
    """
    probabilities = literal_array(
        (step + 0.5) / resolution for step in range(resolution)
    )
    sketches = (
        scored.filter("label IN (0, 1) AND nanvl(score, NULL) IS NOT NULL")
        .groupBy(*quote_all(by), "label")
        .agg(
            *named(
                size="count(1)",
                quantiles=f"approx_percentile(score, {probabilities}, {10 * resolution})",
            )
        )
    )
    # From here on, each group has at most 2 * resolution rows.
    keys = [*by, "n", "n_defaults"]
    score_counts = (
        with_columns(
            sketches,
            n=f"sum(size) {over(by)}",
            n_defaults=f"sum(size * label) {over(by)}",
        )
        .selectExpr(*quote_all(keys), "label", "explode(quantiles) AS score")
        .groupBy(*quote_all(keys), "score")
        .agg(*named(defaults="count_if(label = 1)", goods="count_if(label = 0)"))
    )
    total_exprs = {}
    for name in ("defaults", "goods"):
        total_exprs[f"{name}_before"] = f"sum({name}) {over(by, 'score DESC')} - {name}"
        total_exprs[f"{name}_total"] = f"sum({name}) {over(by)}"
    best = _find_best_thresholds(
        with_columns(score_counts, **total_exprs), keys
    ).filter("auc IS NOT NULL")
    return best.select(
        *quote_all(by), "n", *named(defaults="n_defaults"), "auc", "threshold"
    )
