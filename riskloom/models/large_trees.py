"""Fitting Spark ML's tree estimators by ``histogram_trees``.

The result is an ordinary Spark ML model, which scores, ranks its features and is saved like any other.
Trees that are only wanted for their score on a fold get it from the binned rows, and never become such a model.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession

from riskloom.execution import create_literal_df
from riskloom.functions.sql import with_columns
from riskloom.models.binned_rows import BinnedRows, Block
from riskloom.models.histogram_trees import (
    Growth,
    Routes,
    Tree,
    fit_boosted_trees,
    fit_boosted_ensembles,
    grow_trees,
    impurity,
)
from riskloom.models.learners import SparkLearner
from riskloom.schema import LABEL
from riskloom.sources.workspace import Workspace, escape_glob

_MODELS = {
    DecisionTreeRegressor: DecisionTreeRegressionModel,
    RandomForestRegressor: RandomForestRegressionModel,
    RandomForestClassifier: RandomForestClassificationModel,
    GBTClassifier: GBTClassificationModel,
}
_SUPPORTED_PARAMS = {
    "numTrees",
    "maxDepth",
    "minInstancesPerNode",
    "impurity",
    "bootstrap",
    "maxIter",
    "stepSize",
    "seed",
}
_NODE_SCHEMA = """
    treeID int, id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double,
    leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>"""


def can_fit(learner: SparkLearner) -> bool:
    """Whether ``fit_trees`` knows the learner and every one of its settings."""
    settings = dict(learner.settings)
    is_forest = issubclass(
        learner.estimator_class, (RandomForestRegressor, RandomForestClassifier)
    )
    return (
        issubclass(learner.estimator_class, tuple(_MODELS))
        and settings.pop("featureSubsetStrategy", "auto" if is_forest else "all")
        in ("sqrt", "all")
        and settings.keys() <= _SUPPORTED_PARAMS
        and learner.default_weight == 1
        and not learner.scaled
    )


class GrownTrees(NamedTuple):
    """The trees of an estimator's fit on binned rows."""

    estimator: Estimator
    rows: BinnedRows
    trees: Sequence[Tree]
    weights: Sequence[float]

    def as_model(self, spark: SparkSession) -> Model:
        nodes = [
            (number, *node)
            for number, tree in enumerate(self.trees)
            for node in _serialize_nodes(tree, self.rows)
        ]
        return _to_spark_model(
            spark,
            self.estimator,
            nodes,
            self.weights,
            len(self.trees[0].growth.features),
        )

    def importances(self) -> list[float]:
        """Each feature's share of the impurity decrease. As in Spark ML, all trees of a forest count alike."""
        totals = np.zeros(len(self.rows.thresholds))
        for tree in self.trees:
            splits = ~np.array(_prune_tree(tree)[0])
            decrease = np.bincount(
                tree.routes.feature, splits * tree.gains * tree.sums[0], len(totals)
            )
            totals += decrease / (
                1 if isinstance(self.estimator, GBTClassifier) else decrease.sum() or 1
            )
        return (totals[self.trees[0].growth.features] / (totals.sum() or 1)).tolist()

    def scored(self, spark: SparkSession) -> DataFrame:
        """The ``label`` of each held-out row, or without those of every row, with the model's score and prediction."""
        view = self.rows.view
        is_boosted = isinstance(self.estimator, GBTClassifier)
        trees = [
            (tree.routes, weight * _get_node_predictions(tree))
            for tree, weight in zip(self.trees, self.weights)
        ]

        def score(blocks: Iterator[Block]) -> Iterator[tuple[bytes, bytes]]:
            for block in blocks:
                if view.held_out in (None, block.fold):
                    yield block.labels.tobytes(), _predict_scores(
                        trees, view.rebinned(block).bins, is_boosted
                    ).tobytes()

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packed in zip(*batch.to_pydict().values()):
                    yield pa.record_batch(
                        list(map(np.frombuffer, packed, (np.int8, float))),
                        [LABEL, "score"],
                    )

        packed = spark.createDataFrame(
            self.rows.blocks.mapPartitions(score), "labels binary, scores binary"
        )
        return with_columns(
            packed.mapInArrow(unpack, f"{LABEL} tinyint, score double"),
            prediction="int(score > 0.5D)",
        )


def fit_trees(
    estimator: Estimator, rows: BinnedRows, features: Sequence[int]
) -> GrownTrees:
    """The estimator's trees for all ``rows``, on those of their features that have the given numbers."""
    growth, weights = _get_tree_params_and_weights(estimator, features)
    if isinstance(estimator, GBTClassifier):
        return GrownTrees(
            estimator, rows, fit_boosted_trees(rows, growth, weights), weights
        )
    return GrownTrees(
        estimator, rows, grow_trees(rows, growth, range(len(weights))), weights
    )


def prefit_boosted_trees(
    fits: Iterable[tuple[Estimator, BinnedRows, Sequence[int]]],
) -> None:
    """Grow the boosted ones of these fits in the same passes. ``fit_trees`` then finds their trees with the rows."""
    boosted = [
        (rows, *_get_tree_params_and_weights(own, used))
        for own, rows, used in fits
        if isinstance(own, GBTClassifier)
    ]
    if len(boosted) > 1:
        fit_boosted_ensembles(boosted)


def _get_tree_params_and_weights(
    estimator: Estimator, features: Sequence[int]
) -> tuple[Growth, list[float]]:
    settings = {
        parameter.name: value
        for parameter, value in estimator.extractParamMap().items()
    }
    tries_all = settings.get("featureSubsetStrategy", "all") == "all"
    growth = Growth(
        features=features,
        tried=len(features) if tries_all else math.ceil(math.sqrt(len(features))),
        depth=settings["maxDepth"],
        min_leaf_rows=settings["minInstancesPerNode"],
        criterion=settings["impurity"].lower(),
        bootstrap=settings.get("bootstrap", False),
        seed=settings["seed"],
    )
    # Spark ML rejects invalid settings here.
    estimator._transfer_params_to_java()
    if isinstance(estimator, GBTClassifier):
        return growth, [1.0, *[settings["stepSize"]] * (settings["maxIter"] - 1)]
    return growth, [1.0] * settings.get("numTrees", 1)


def _prune_tree(tree: Tree) -> tuple[list[bool], list[float]]:
    """Which nodes are leaves, and what each predicts. As in Spark ML, two leaves that predict the same become one."""
    left, (counts, totals, _) = tree.routes.left.tolist(), tree.sums
    predictions = (
        tree.values
        if tree.growth.criterion == "variance"
        else 1.0 * (2 * totals > counts)
    ).tolist()
    is_leaf = [child == node for node, child in enumerate(left)]
    for node, child in reversed(list(enumerate(left))):
        if (
            not is_leaf[node]
            and is_leaf[child]
            and is_leaf[child + 1]
            and predictions[child] == predictions[child + 1]
        ):
            is_leaf[node], predictions[node] = True, predictions[child]
    return is_leaf, predictions


def _get_node_predictions(tree: Tree) -> np.ndarray:
    """What a row gets at each node: a line of values or, from a classification tree, of either label's share."""
    if tree.growth.criterion == "variance":
        return tree.values[None]
    owners = list(range(len(tree.gains)))
    for node, (child, is_leaf) in enumerate(
        zip(tree.routes.left.tolist(), _prune_tree(tree)[0])
    ):
        if is_leaf and child != node:
            owners[child] = owners[child + 1] = owners[node]
    counts, totals, _ = tree.sums[:, owners]
    return np.array([counts - totals, totals]) / np.maximum(counts, 1)


def _predict_scores(
    trees: Sequence[tuple[Routes, np.ndarray]], bins: np.ndarray, is_boosted: bool
) -> np.ndarray:
    """Spark ML's own steps from the trees' votes to a score."""
    totals = np.zeros((len(trees[0][1]), bins.shape[1]))
    for routes, votes in trees:
        totals += votes.take(routes.reached(bins), axis=1)
    if is_boosted:
        return 1 - 1 / (1 + np.exp(np.minimum(2 * totals[0], 700)))
    return (
        totals[1] / totals.sum(axis=0) if len(totals) == 2 else totals[0] / len(trees)
    )


def _serialize_nodes(tree: Tree, rows: BinnedRows) -> Iterator[tuple]:
    """A tree's nodes as Spark ML saves them."""
    feature, cut, left = (part.tolist() for part in tree.routes[:3])
    (counts, totals, _), (is_leaf, predictions) = tree.sums, _prune_tree(tree)
    statistics = (
        tree.sums.T.tolist()
        if tree.growth.criterion == "variance"
        else list(zip(counts - totals, totals))
    )
    kept = [0]
    impurities = impurity(tree.sums, tree.growth.criterion).tolist()
    for number, node in enumerate(kept):
        summary = (
            number,
            predictions[node],
            impurities[node],
            statistics[node],
            int(counts[node]),
        )
        if is_leaf[node]:
            yield *summary, -1.0, -1, -1, (-1, [], -1)
        else:
            split = (
                tree.growth.features.index(feature[node]),
                [rows.thresholds[feature[node]][cut[node]]],
                -1,
            )
            yield *summary, tree.gains[node], len(kept), len(kept) + 1, split
            kept += [left[node], left[node] + 1]


def _to_spark_model(
    spark: SparkSession,
    estimator: Estimator,
    nodes: Sequence[tuple],
    weights: Sequence[float],
    feature_count: int,
) -> Model:
    """Spark ML takes trees only in saved form."""
    kind = next(
        model for known, model in _MODELS.items() if isinstance(estimator, known)
    )

    def metadata(model: type[Model], **sizes: int) -> str:
        name = f"{model.__module__.replace('pyspark', 'org.apache.spark')}.{model.__name__}"
        header = {
            "class": name,
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
        }
        return json.dumps(
            {
                **header,
                "paramMap": {"impurity": estimator.getImpurity()},
                "defaultParamMap": {},
                **sizes,
            }
        )

    summary = metadata(
        kind, numFeatures=feature_count, numClasses=2, numTrees=len(weights)
    )
    folder = Workspace.for_job(spark, "tree_import")
    table = create_literal_df(spark, nodes, _NODE_SCHEMA).coalesce(1)
    create_literal_df(spark, [(summary,)], "value string").write.text(
        folder.path("metadata")
    )
    if kind is DecisionTreeRegressionModel:
        folder.write("data", table.drop("treeID"))
    else:
        classifies = kind is RandomForestClassificationModel
        member = metadata(
            DecisionTreeClassificationModel
            if classifies
            else DecisionTreeRegressionModel
        )
        trees = [(number, member, weight) for number, weight in enumerate(weights)]
        folder.write_all(
            data=table.selectExpr("treeID", "struct(* EXCEPT (treeID)) AS nodeData"),
            treesMetadata=create_literal_df(
                spark, trees, "treeID int, metadata string, weights double"
            ).coalesce(1),
        )
    # The same last steps as in ``fit``, so that the estimator chooses the model's class and hands on its columns.
    return estimator._copyValues(
        estimator._create_model(kind.read()._jread.load(escape_glob(folder.root)))
    )
