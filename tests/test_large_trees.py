"""Tests for the histogram-based trees used on large tables, with Spark ML as the reference."""

import numpy as np
import pytest
from pyspark.ml.wrapper import JavaEstimator

from riskloom.models import (
    experiments,
    histogram_trees,
    large_trees,
    learners,
    selection,
)
from riskloom.models.binned_rows import BinnedRows
from riskloom.models.classifiers import SparkModel
from riskloom.models.training import TrainingSet, Trial
from riskloom.models.trees import TreeEnsemble
from tests import brute_force

FEATURES = ["signal", "x.noise", "level", "constant"]
DETERMINISTIC_PARAMS = {
    "bootstrap": False,
    "featureSubsetStrategy": "all",
    "min_leaf_rows": 40,
}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 3000, numPartitions=2).selectExpr(
        "id AS row_id",
        "int(id % 3) AS fold",
        "id - 1000 AS signal",
        "pmod(hash(id), 100) / 100 AS `x.noise`",
        "pmod(hash(id, 2), 4) AS level",
        "7 AS constant",
        "int(pmod(hash(id, 1), 5000) < id + 500 * level) AS label",
    )


def treat_as_large(monkeypatch) -> None:
    """Force the large-table path and fail the test on any Spark ML fit or shuffle of training rows for one."""
    monkeypatch.setattr("riskloom.models.training.LARGE_ROWS", 0)
    monkeypatch.setattr(
        JavaEstimator, "_fit", lambda *_: pytest.fail("Spark ML was asked to fit")
    )
    monkeypatch.setattr(
        TrainingSet,
        "rows",
        property(lambda _: pytest.fail("The rows were laid out for Spark ML")),
    )


def collect_scores(model, df) -> list[float]:
    return [
        score
        for _, score in sorted(model.transform(df).select("row_id", "score").collect())
    ]


def assert_matches_spark_ml(df, monkeypatch, learner) -> None:
    trials = [Trial(learner, FEATURES[::-1], held_out=1)]
    with TrainingSet(df, FEATURES) as training:
        expected = training.run(trials)[0].model
        treat_as_large(monkeypatch)
        actual = training.run(trials)[0].model
    assert type(actual.model) is type(expected.model)
    assert collect_scores(actual, df) == pytest.approx(
        collect_scores(expected, df), abs=1e-6
    )
    assert actual.importances() == pytest.approx(expected.importances(), abs=1e-6)


def test_forest_without_sampling_matches_spark_ml(rows, monkeypatch):
    assert_matches_spark_ml(
        rows,
        monkeypatch,
        learners.random_forest(2, 5).with_settings(**DETERMINISTIC_PARAMS),
    )


def test_forest_is_deterministic_per_seed_and_releases_caches(spark, rows, monkeypatch):
    forest = learners.random_forest(10, 4)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    treat_as_large(monkeypatch)
    with TrainingSet(rows, FEATURES) as training:
        baseline = training.fit(forest)
        reseeded = training.fit(forest.with_settings(seed=1))
    monkeypatch.setattr("riskloom.models.binned_rows.MIN_TASK_ROWS", 1000)
    monkeypatch.setattr(histogram_trees, "MAX_FETCHED_CELLS", 1)
    with TrainingSet(rows.repartition(5, "level"), FEATURES) as training:
        assert (
            training.fit(forest).importances()
            == baseline.importances()
            != reseeded.importances()
        )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_each_tree_samples_rows_and_features_independently(rows):
    binned = BinnedRows.of(rows, FEATURES, 3000)
    trees = histogram_trees.grow_trees(
        binned,
        histogram_trees.Growth([0, 1, 2], 1, 1, 1, "variance", True, 42),
        range(600),
    )
    binned.blocks.unpersist()
    sample_sizes = np.array([tree.sums[0, 0] for tree in trees])
    assert sample_sizes.mean() == pytest.approx(
        3000, abs=10
    ) and sample_sizes.var() == pytest.approx(3000, rel=0.2)
    assert np.bincount([tree.routes.feature[0] for tree in trees]) == pytest.approx(
        [200] * 3, abs=40
    )


def test_unsupported_learners_and_settings_fall_back_to_spark_ml():
    forest = learners.random_forest()
    overrides = [
        {"maxBins": 64},
        {"default_weight": 2},
        {"featureSubsetStrategy": "log2"},
    ]
    assert large_trees.can_fit(forest) and not large_trees.can_fit(
        learners.neural_net()
    )
    assert not any(
        large_trees.can_fit(forest.with_settings(**override)) for override in overrides
    )


def test_forest_scores_are_preserved_after_save_and_export(
    spark, rows, monkeypatch, tmp_path
):
    treat_as_large(monkeypatch)
    with TrainingSet(rows, FEATURES) as training:
        model = training.fit(learners.random_forest(5, 3))
    model.save(str(tmp_path / "model"))
    reloaded = SparkModel.load(str(tmp_path / "model"))
    assert collect_scores(reloaded, rows) == collect_scores(model, rows)
    assert collect_scores(
        TreeEnsemble.from_classifier(spark, reloaded), rows
    ) == pytest.approx(collect_scores(model, rows))


def test_boosted_trees_match_spark_ml(rows, monkeypatch):
    monkeypatch.setattr(histogram_trees, "TREES_PER_CACHE", 2)
    assert_matches_spark_ml(
        rows, monkeypatch, learners.boosted_trees(6, 2).with_settings(min_leaf_rows=40)
    )


@pytest.mark.parametrize("depth", [0, 8])
def test_decision_tree_matches_spark_ml(rows, monkeypatch, depth):
    assert_matches_spark_ml(
        rows, monkeypatch, learners.decision_tree(depth).with_settings(min_leaf_rows=40)
    )


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_forest_classifier_matches_spark_ml(rows, monkeypatch, criterion):
    forest = learners.random_forest_classifier(2, 5).with_settings(
        criterion=criterion, **DETERMINISTIC_PARAMS
    )
    assert_matches_spark_ml(rows, monkeypatch, forest)


def test_random_forest_holdout_auc_matches_spark_ml(rows, monkeypatch):
    trials = [Trial(learners.random_forest(40, 4), FEATURES, held_out=1)]
    holdout_df = rows.where("fold = 1")
    labels = holdout_df.toPandas().label
    with TrainingSet(rows, FEATURES) as training:
        spark_ml_scores = (
            training.run(trials)[0].model.transform(holdout_df).toPandas().score
        )
        treat_as_large(monkeypatch)
        assert training.run(trials, "auc")[0].score == pytest.approx(
            brute_force.auc(labels, spark_ml_scores), abs=0.01
        )


def test_longer_boosted_fit_resumes_from_shorter_fit(rows):
    binned = BinnedRows.of(rows, FEATURES, 3000)
    weights = [1.0, 0.5, 0.5, 0.5]
    params = histogram_trees.Growth([0, 1, 2], 3, 2, 1, "variance", False, 42)
    shorter, longer = (
        histogram_trees.fit_boosted_trees(binned, params, tree_weights)
        for tree_weights in (weights[:2], weights)
    )
    binned.boosted.clear()
    uncached = histogram_trees.fit_boosted_trees(binned, params, weights)
    binned.blocks.unpersist()
    assert longer[1] is shorter[1] is not uncached[1]
    assert [tree.values.tolist() for tree in longer] == [
        tree.values.tolist() for tree in uncached
    ]


def test_every_row_is_scored_out_of_fold(rows, monkeypatch):
    treat_as_large(monkeypatch)
    with TrainingSet(rows, FEATURES) as training:
        scores = experiments.out_of_fold_scores(
            training, {"tree": learners.decision_tree(2)}
        ).toPandas()
    assert sorted(zip(scores.row_id, scores.fold)) == [
        (row_id, row_id % 3) for row_id in range(3000)
    ]
    assert brute_force.auc(scores.label, scores.score) > 0.65


def test_one_of_two_perfectly_correlated_features_is_pruned(rows, monkeypatch):
    treat_as_large(monkeypatch)
    with TrainingSet(
        rows.selectExpr("*", "2 * signal AS twice"), [*FEATURES, "twice"]
    ) as training:
        status = selection.prune_correlated(
            training, learners.random_forest(20, 2)
        ).status
    assert {status["signal"], status["twice"]} == {"kept", "correlated"} and status[
        "constant"
    ] == "weak"


def test_informative_features_rank_above_noise(rows, monkeypatch):
    treat_as_large(monkeypatch)
    with TrainingSet(rows, ["signal", "level", "constant"]) as training:
        assert selection.select_beating_noise(
            training, learners.random_forest(20, 2)
        ).selected == ["signal", "level"]


def test_randomised_trees_select_informative_features(rows, monkeypatch):
    treat_as_large(monkeypatch)
    with TrainingSet(rows, FEATURES) as training:
        result = selection.select_important(
            training, learners.randomised_trees(20, 2), "median"
        )
    assert result.selected == ["signal", "level"] and sum(
        result.importances.values()
    ) == pytest.approx(1)


def test_fits_on_feature_subsets_reuse_binned_rows(rows, monkeypatch):
    binned, bin_rows = [], BinnedRows.of
    treat_as_large(monkeypatch)
    monkeypatch.setattr(
        BinnedRows, "of", lambda *args: binned.append(bin_rows(*args)) or binned[-1]
    )
    with TrainingSet(rows, FEATURES) as training:
        trials = [
            Trial(learners.random_forest(3, 1), features, held_out=0)
            for features in (FEATURES, ["level"])
        ]
        assert training.run(trials)[1].model.importances() == {"level": 1}
    assert len(binned) == 1


def record_calls(monkeypatch, target, name) -> list[tuple]:
    """Spy on a function and return a list that collects the positional arguments of each call."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def shapes_of(trees) -> list[list]:
    return [
        [array.tolist() for array in (*tree.routes[:3], tree.sums[:2], tree.gains)]
        for tree in trees
    ]


def test_folds_share_binned_rows_with_per_fold_thresholds(rows, monkeypatch):
    forest = learners.random_forest(3, 3)
    treat_as_large(monkeypatch)
    monkeypatch.setattr("riskloom.models.binned_rows.THRESHOLD_ROWS", 500)
    rows = rows.withColumn("fold", rows.row_id % 12)
    with TrainingSet(rows.where("fold != 1").drop("fold"), FEATURES) as training:
        standalone = training.fit(forest)
    binning_calls = record_calls(monkeypatch, BinnedRows, "of")
    with TrainingSet(rows, FEATURES) as training:
        results = training.run([Trial(forest, FEATURES, fold) for fold in (0, 1)])
    assert len(binning_calls) == 1
    assert (
        collect_scores(results[0].model, rows)
        != collect_scores(results[1].model, rows)
        == collect_scores(standalone, rows)
    )


def test_joint_histograms_match_per_feature_histograms_with_fewer_aggregations(
    rows, monkeypatch
):
    binned = BinnedRows.of(rows, FEATURES, 3000)
    blocks = binned.blocks.collect()
    binned.release()
    aggregations = record_calls(monkeypatch, histogram_trees, "_add_cells")
    for targets, bootstrap in [
        (None, True),
        (None, False),
        (histogram_trees._to_signed_labels, False),
    ]:
        tree = histogram_trees.Tree(
            histogram_trees.Growth(range(4), 3, 5, 150, "variance", bootstrap, 42), 0
        )
        builder = histogram_trees._HistogramBuilder(
            blocks, range(4), binned.bin_counts, targets
        )
        while len(tree.open):
            level = tree.next_level(range(4))
            aggregations.clear()
            histogram = builder.histogram(level)
            assert len(aggregations) <= 2 * len(blocks) and np.array_equal(
                histogram, builder._by_feature(level)
            )
            tree.split(
                histogram_trees._find_best_splits(
                    histogram.astype(float), level, binned.bin_counts, tree.growth
                )
            )
        assert tree.routes.depth > 3


def test_trees_with_different_limits_reuse_cached_levels(rows, monkeypatch):
    binned = BinnedRows.of(rows, FEATURES, 3000)
    passes = record_calls(monkeypatch, histogram_trees, "_find_splits")

    def fit_tree_shapes(trees, depth, min_leaf_rows, criterion="gini"):
        params = histogram_trees.Growth(
            [0, 1, 2], 2, depth, min_leaf_rows, criterion, True, 42
        )
        return shapes_of(histogram_trees.grow_trees(binned, params, range(trees)))

    settings = [
        (6, 5, 20),
        (3, 3, 20),
        (6, 1, 30),
        (6, 5, 1),
        (6, 5, 90),
        (6, 5, 20, "entropy"),
    ]
    cached = [fit_tree_shapes(*args) for args in settings[:3]]
    assert len(passes) == 5
    cached += [fit_tree_shapes(*args) for args in settings[3:]]
    uncached = [binned.known.clear() or fit_tree_shapes(*args) for args in settings]
    binned.release()
    assert cached == uncached


@pytest.mark.parametrize("bootstrap", [True, False])
def test_forests_on_few_features_merge_duplicate_binned_rows(
    spark, rows, monkeypatch, bootstrap
):
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    monkeypatch.setattr("riskloom.models.binned_rows.MIN_TASK_ROWS", 1000)
    monkeypatch.setattr("riskloom.models.binned_rows.MERGED_TASK_ROWS", 128)
    binned = BinnedRows.of(
        rows, ["signal", "level", "constant"], 3000, "fold", [(1, 1000)]
    )
    params = histogram_trees.Growth([0, 1], 1, 7, 5, "variance", bootstrap, 42)
    merged = histogram_trees.grow_trees(binned.without[1], params, range(4))
    rows_read = (
        binned.without[1]
        .merged(tree.salt for tree in merged)
        .blocks.map(lambda block: len(block.labels))
        .sum()
    )
    binned.without[1].known.clear()
    monkeypatch.setattr("riskloom.models.binned_rows.MAX_MERGED_COUNTS", 0)
    unmerged = histogram_trees.grow_trees(binned.without[1], params, range(4))
    binned.release()
    assert rows_read <= 2 * 32 * 4 and shapes_of(merged) == shapes_of(unmerged)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_batched_boosted_fits_share_passes_and_match_standalone_fits(rows, monkeypatch):
    trials = [
        Trial(learners.boosted_trees(*size), FEATURES, fold)
        for size in ((5, 2), (3, 1))
        for fold in (0, 1)
    ]
    treat_as_large(monkeypatch)
    with TrainingSet(rows, FEATURES) as training:
        standalone = [
            large_trees.fit_trees(*training._tree_inputs(trial)).trees
            for trial in trials
        ]
    monkeypatch.setattr(histogram_trees, "TREES_PER_CACHE", 2)
    passes = record_calls(monkeypatch, histogram_trees, "_find_splits")
    with TrainingSet(rows, FEATURES) as training:
        training.run(trials, "f1", keep_trees=False)
        batched = [
            large_trees.fit_trees(*training._tree_inputs(trial)).trees
            for trial in trials
        ]
    assert len(passes) == 5 * 2 and list(map(shapes_of, batched)) == list(
        map(shapes_of, standalone)
    )


def test_tuning_candidates_bin_shared_dataset_once(rows, monkeypatch):
    dataset = experiments.Dataset(rows.drop("fold"), features=FEATURES)
    candidates = {
        "forest": experiments.TuningCandidate(
            dataset, learners.random_forest(2), {"maxDepth": [1, 2]}, "recall"
        ),
        "boosted": experiments.TuningCandidate(
            dataset, learners.boosted_trees(2), {"maxDepth": [1, 2]}, "auc"
        ),
    }
    treat_as_large(monkeypatch)
    binning_calls = record_calls(monkeypatch, BinnedRows, "of")
    searches = experiments.tune_all(candidates, folds=2)
    assert len(binning_calls) == 1
    for name, candidate in candidates.items():
        assert searches[name].validations == candidate.tune(folds=2).validations


def test_adding_a_feature_does_not_cache_the_table_again(spark, rows, monkeypatch):
    treat_as_large(monkeypatch)
    with TrainingSet(rows, FEATURES) as training:
        cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
        with training.extended(twice="2 * signal") as extended:
            assert (
                extended.row_count == 3000
                and set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
            )
        assert training._cache.is_cached


def test_trees_without_bootstrap_compute_root_histogram_once(rows, monkeypatch):
    binned = BinnedRows.of(rows, FEATURES, 3000)
    params = histogram_trees.Growth([0, 1, 2], 2, 1, 1, "gini", False, 42)
    blocks = binned.blocks.collect()
    binned.release()
    builder = histogram_trees._HistogramBuilder(
        blocks, params.features, binned.bin_counts, None
    )
    aggregations = record_calls(monkeypatch, histogram_trees, "_add_cells")
    roots = [
        histogram_trees.Tree(params, i).next_level(params.features) for i in range(50)
    ]
    histograms = list(map(builder.histogram, roots))
    assert len(aggregations) == 2 * len(blocks)
    assert all(map(np.array_equal, histograms, map(builder._by_feature, roots)))
