"""Optimisations that reduce the size and number of data passes in logistic fits on large tables."""

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC

from riskloom.models import newton, selection
from riskloom.models.classifiers import SparkModel
from riskloom.models.learners import Logit, linear_svm
from riskloom.models.training import TrainingSet, Trial


def test_blocks_are_lossless_and_store_indicators_in_one_byte(spark):
    exprs = {f"flag{i}": f"int(id % 40 = {i})" for i in range(40)}
    exprs |= {
        "short": "id - 129",
        "half": "id / 2",
        "third": "id / 3",
        "huge": "id * 1e300D",
        "odd": "16777217",
    }
    df = spark.range(0, 1000, numPartitions=1).selectExpr(
        "0 AS fold",
        "id % 2 AS label",
        "1 AS one",
        *(f"{expr} AS {name}" for name, expr in exprs.items()),
    )
    (block,) = newton.pack_blocks(df, list(exprs), "fold").collect()
    assert len(block.matrix) == 1000 * (42 + 2 + 4 + 3 * 8)
    assert np.array_equal(
        newton._decode_matrix(block.types, block.matrix).T, df.drop("fold").toPandas()
    )


def test_warm_start_reaches_same_optimum_in_fewer_passes(spark, monkeypatch):
    df = spark.range(0, 100_000, numPartitions=2).selectExpr(
        "id AS row_id",
        "int(id % 2) AS fold",
        "pmod(hash(id), 100) AS x",
        "int(pmod(hash(id, 1), 1000) / 1000 < 1 / (1 + exp(8 - x / 10))) AS label",
    )
    trials = [Trial(Logit(), ["x"], fold) for fold in (0, 1)]
    full_pass_flags = []
    sum_over_blocks = newton._sum_over_blocks

    def record_pass(blocks, *args):
        full_pass_flags.append(blocks is training._blocks)
        return sum_over_blocks(blocks, *args)

    monkeypatch.setattr(newton, "_sum_over_blocks", record_pass)
    with TrainingSet(df, ["x"]) as training:
        cold_fits = training.solve_logits(trials)
        cold_passes = sum(full_pass_flags)
        monkeypatch.setattr(newton, "WARM_UP_ROWS", 10_000)
        warm_fits = training.solve_logits(trials)
        warm_passes = sum(full_pass_flags) - cold_passes
    assert warm_passes <= cold_passes - 3
    for actual, expected in zip(warm_fits, cold_fits):
        assert (
            actual.coefficients == pytest.approx(expected.coefficients, rel=1e-7)
            and actual[4:] == expected[4:]
        )


def test_linear_svms_share_passes_and_match_spark_ml_optimum(
    spark, monkeypatch, tmp_path
):
    df = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "id AS row_id",
        "int(id % 2) AS fold",
        "100 + pmod(hash(id), 1000) AS x",
        "pmod(hash(id, 2), 4) AS level",
        "int(pmod(hash(id, 1), 1000) / 1000 < 1 / (1 + exp(4 - x / 250 - level / 2))) AS label",
    )
    trials = [
        Trial(
            linear_svm(["x"], c).with_settings(default_weight=weight),
            ["x", "level"],
            fold,
        )
        for c, weight in ((0.01, 2), (1, 1))
        for fold in (0, 1)
    ]
    train_pdf = df.where("fold = 1").toPandas()

    def compute_margins(fitted):
        (offset, scale), coefficients = fitted.scaling["x"], fitted.model.coefficients
        return (
            fitted.model.intercept
            + coefficients[0] * (train_pdf.x - offset) / scale
            + coefficients[1] * train_pdf.level
        )

    def compute_objective(fitted):
        losses = (1 + train_pdf.label) * np.maximum(
            1 - (2 * train_pdf.label - 1) * compute_margins(fitted), 0
        )
        return 0.01 * losses.sum() + fitted.model.coefficients.norm(2) ** 2 / 2

    passes = []
    sum_over_blocks = newton._sum_over_blocks
    with TrainingSet(df, ["x", "level"]) as training:
        reference = training.run(trials[:1])[0].model
        monkeypatch.setattr("riskloom.models.training.LARGE_ROWS", 0)
        monkeypatch.setattr(
            LinearSVC, "_fit", lambda *_: pytest.fail("Spark ML was asked to fit")
        )
        monkeypatch.setattr(
            newton,
            "_sum_over_blocks",
            lambda *args: passes.append(1) or sum_over_blocks(*args),
        )
        training.run(trials, "f1")[0].model.save(str(tmp_path / "model"))
    reloaded = SparkModel.load(str(tmp_path / "model"))
    assert len(passes) < 50 and compute_objective(reloaded) <= compute_objective(
        reference
    ) * (1 + 1e-6)
    assert np.allclose(compute_margins(reloaded), compute_margins(reference), atol=0.01)
    assert list(reloaded.transform(df.where("fold = 1")).toPandas().prediction) == list(
        compute_margins(reloaded) > 0
    )


def test_forward_selection_warm_starts_each_candidate_from_its_previous_fit(
    spark, monkeypatch
):
    features = [f"x{i}" for i in range(6)]
    df = spark.range(0, 100_000, numPartitions=1).selectExpr(
        "id AS row_id",
        *(f"pmod(xxhash64(id, '{name}'), 100) / 100 AS {name}" for name in features),
        f"int(pmod(hash(id), 1000) / 1000 < 1 / (1 + exp(4 - ({' + '.join(features)})))) AS label",
    )
    sums = []
    sum_over_blocks = newton._sum_over_blocks
    monkeypatch.setattr(
        newton,
        "_sum_over_blocks",
        lambda *args: sums.extend(args[2]) or sum_over_blocks(*args),
    )
    with TrainingSet(df, features) as training:
        warm = selection.forward_selection(training, criterion="bic", stop_early=True)
        warm_sum_count = len(sums)
        monkeypatch.setattr(selection, "_with_both", lambda base, first, second: first)
        baseline = selection.forward_selection(
            training, criterion="bic", stop_early=True
        )
    assert warm_sum_count < len(sums) - warm_sum_count
    assert list(dict(warm)) == list(dict(baseline)) and dict(warm) == pytest.approx(
        dict(baseline), rel=1e-10
    )
