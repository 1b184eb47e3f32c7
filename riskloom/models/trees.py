"""Tree ensembles as plain data structures, loaded from a table or extracted from a Spark ML model."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import ClassificationModel, GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.execution import collect_bounded
from riskloom.functions.scalars import sigmoid
from riskloom.functions.sql import literal_array, named, quote, with_columns
from riskloom.models.classifiers import Classifier, SparkModel
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import Workspace
from riskloom.stage import Stage

# The ensemble is serialised with every task. Use ``LeafTable`` to score and explain larger ones.
MAX_NODES = 1_000_000

# A split condition: an attribute and either a numeric threshold or a category code.
SplitCondition = tuple[str, float | None, str | None]


class Node(NamedTuple):
    """A tree node: either a leaf, or a split on an attribute by threshold or category code.

    A row goes to ``yes_node`` if its value is at most the threshold or equals the code. All other rows,
    including those with missing values, go to ``no_node``. ``cover`` is the node's training row count.
    """

    attribute_name: str | None
    threshold: float | None
    code: str | None
    yes_node: int | None
    no_node: int | None
    cover: float
    leaf_value: float | None

    @property
    def is_leaf(self) -> bool:
        return self.attribute_name is None

    @property
    def question(self) -> SplitCondition:
        return self.attribute_name, self.threshold, self.code


class SplitEvaluator:
    """Evaluates many split conditions over an Arrow batch.

    Category codes are encoded as integers in Spark first, so no strings are sent to Python.
    """

    def __init__(self, splits: Iterable[Node]) -> None:
        self._questions = list(dict.fromkeys(node.question for node in splits))
        self._codes: dict[tuple[str, bool], list[str]] = {}
        for name, _, code in self._questions:
            self._codes.setdefault((name, code is not None), []).append(code)

    def columns(self) -> list[Column]:
        """Return the input columns for ``answers``. A trailing constant ensures a model without splits has one."""
        expressions = [
            (
                f"coalesce(int(array_position({literal_array(codes)}, {quote(name)})), 0)"
                if is_categorical
                else f"double({quote(name)})"
            )
            for (name, is_categorical), codes in self._codes.items()
        ]
        return named(
            **{f"_input{index}": expr for index, expr in enumerate([*expressions, "0"])}
        )

    def answers(self, columns: Sequence[pa.Array]) -> dict[SplitCondition, np.ndarray]:
        """Return a boolean mask per split condition, true for the rows that go to ``yes_node``."""
        values = {
            key: column.to_numpy(zero_copy_only=False)
            for key, column in zip(self._codes, columns)
        }
        return {
            (name, threshold, code): (
                values[name, False] <= threshold
                if code is None
                else values[name, True] == self._codes[name, True].index(code) + 1
            )
            for name, threshold, code in self._questions
        }


@dataclass(eq=False)
class TreeEnsemble(Stage, Model):
    """Adds ``margin`` (the sum of a row's leaf values), ``score`` and ``prediction`` columns.

    The margin is in log-odds if ``logistic`` is true; otherwise it is the probability of default. A score
    of at least 0.5 predicts default. Each tree is a list of nodes with the root first.
    """

    trees: Sequence[Sequence[Node]]
    logistic: bool = True

    def __post_init__(self) -> None:
        self.trees = [[Node(*node) for node in tree] for tree in self.trees]
        super().__post_init__()

    @classmethod
    def from_frame(cls, trees_df: DataFrame) -> TreeEnsemble:
        """Load a boosted model stored as one row (``tree_id``, array of ``nodes``) per tree."""
        nodes_df = trees_df.selectExpr("tree_id", "inline(nodes)").select(
            "tree_id", "node_no", *Node._fields
        )
        return cls(_assemble_trees(collect_bounded(nodes_df, MAX_NODES, "tree nodes")))

    @classmethod
    def from_classifier(
        cls, spark: SparkSession, classifier: Classifier
    ) -> TreeEnsemble:
        """Convert a fitted Spark ML decision tree, random forest or boosted model to an equivalent ensemble."""
        model = classifier.model if isinstance(classifier, SparkModel) else classifier
        if not hasattr(type(model), "toDebugString"):
            raise TypeError(f"A {type(model).__name__} is not made of trees")
        # Spark ML only exposes tree nodes through the saved model.
        workspace = Workspace.for_job(spark, "tree_export")
        model.save(workspace.path("model"))
        saved_df = workspace.read("model/data")
        weights = list(model.treeWeights) if "treeID" in saved_df.columns else [1.0]
        is_boosted = isinstance(model, (GBTClassificationModel, GBTRegressionModel))
        nodes_df = parse_saved_nodes(
            saved_df,
            classifier.features,
            weights,
            is_boosted,
            isinstance(model, ClassificationModel),
        )
        trees = _assemble_trees(collect_bounded(nodes_df, MAX_NODES, "tree nodes"))
        return cls(trees, logistic=isinstance(model, GBTClassificationModel))

    def split_inputs(self, df: DataFrame) -> SplitEvaluator:
        """Build an evaluator for the ensemble's splits. Raise ``ValueError`` if ``df`` lacks a required column."""
        splits = [node for tree in self.trees for node in tree if not node.is_leaf]
        if missing := sorted(
            {node.attribute_name for node in splits}.difference(df.columns)
        ):
            raise ValueError(
                f"The table lacks attributes that the model uses: {', '.join(missing)}"
            )
        return SplitEvaluator(splits)

    def _transform(self, df: DataFrame) -> DataFrame:
        # Use a UDF: a single SQL expression with a few hundred splits exceeds the JVM's JIT compilation limit.
        evaluator = self.split_inputs(df)
        trees = self.trees

        @F.arrow_udf("double")
        def predict_margin(*columns: pa.Array) -> pa.Array:
            split_masks = evaluator.answers(columns)
            return pa.array(
                sum(
                    (predict_leaf_values(tree, split_masks) for tree in trees),
                    np.zeros(len(columns[0])),
                )
            )

        scored_df = df.withColumn("margin", predict_margin(*evaluator.columns()))
        scored_df = with_columns(
            scored_df, score=sigmoid("margin") if self.logistic else "margin"
        )
        return with_columns(scored_df, prediction="int(score >= 0.5D)")


def predict_leaf_values(
    tree: Sequence[Node],
    split_masks: Mapping[SplitCondition, np.ndarray],
    node_index: int = 0,
) -> np.ndarray | float:
    """Traverse the tree from ``node_index`` and return each row's leaf value."""
    node = tree[node_index]
    if node.is_leaf:
        return node.leaf_value
    yes_values, no_values = (
        predict_leaf_values(tree, split_masks, child)
        for child in (node.yes_node, node.no_node)
    )
    return np.where(split_masks[node.question], yes_values, no_values)


def parse_saved_nodes(
    saved_df: DataFrame,
    features: Sequence[str],
    weights: Sequence[float],
    is_boosted: bool,
    is_classifier: bool,
) -> DataFrame:
    """Convert Spark ML's saved tree data to rows of ``tree_id``, ``node_no`` and the ``Node`` fields.

    Leaf values are scaled by the tree ``weights`` so that they sum to the margin.
    """
    # Spark's GBT classifiers output half the log-odds, and its random forests average their trees.
    factor = (2 if is_classifier else 1) if is_boosted else 1 / sum(weights)
    cover_expr = "impurityStats[0]"
    value_expr = "prediction"
    if is_classifier and not is_boosted:
        cover_expr = "aggregate(impurityStats, 0D, (total, rows) -> total + rows)"
        value_expr = f"({cover_expr} - impurityStats[0]) / {cover_expr}"
    split_exprs = {
        "attribute_name": f"{literal_array(features)}[split.featureIndex]",
        "threshold": "split.leftCategoriesOrThreshold[0]",
        "code": "string(NULL)",
        "yes_node": "leftChild",
        "no_node": "rightChild",
    }
    weight_expr = (
        f"{literal_array(float(factor * weight) for weight in weights)}[treeID]"
    )
    nodes_df = saved_df.selectExpr(
        *(
            ["treeID", "nodeData.*"]
            if "treeID" in saved_df.columns
            else ["0 AS treeID", "*"]
        )
    )
    return nodes_df.select(
        *named(tree_id="treeID", node_no="id"),
        *named(
            **{
                name: f"IF(leftChild < 0, NULL, {expr})"
                for name, expr in split_exprs.items()
            }
        ),
        *named(
            cover=cover_expr,
            leaf_value=f"IF(leftChild < 0, {weight_expr} * {value_expr}, NULL)",
        ),
    )


def read_saved_trees(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Load the production boosted model from the ``model_trees`` table."""
    return TreeEnsemble.from_frame(read_table(spark, data_dir, "model_trees"))


def _assemble_trees(node_rows: Iterable[Sequence]) -> list[list[Node]]:
    """Build trees from rows of tree id, node number and ``Node`` fields."""
    trees = {}
    for tree_id, _, *fields in sorted(node_rows, key=lambda row: row[:2]):
        trees.setdefault(tree_id, []).append(Node(*fields))
    return list(trees.values())
