"""Learner definitions: a model family and its hyperparameters.

``scaled`` lists the features to min-max scale. Their bounds are computed from the training rows
of each fit, so no information leaks from the validation fold during cross-validation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)

from riskloom.functions.draws import DEFAULT_SEED

# Maps hyperparameter aliases to the parameter names of Spark ML's tree models.
SPARK_PARAM_NAMES = {
    "trees": "numTrees",
    "max_depth": "maxDepth",
    "min_leaf_rows": "minInstancesPerNode",
    "criterion": "impurity",
}


@dataclass(frozen=True)
class Logit:
    """Logistic regression that minimises ``c`` times the log loss plus half the coefficients' squared L2 norm.

    The intercept is not penalised, and ``c = inf`` disables regularisation. ``default_weight`` is
    the class weight of defaulted loans.
    """

    c: float = 1.0
    default_weight: float = 1.0
    scaled: Sequence[str] = ()

    def with_settings(self, **settings: object) -> Logit:
        return replace(self, **settings)


@dataclass(frozen=True)
class SparkLearner:
    """A Spark ML classifier, or a regressor on the 0/1 label, together with its parameters.

    ``default_weight`` is the class weight of defaulted loans; using it requires weight column support.
    """

    estimator_class: type[Estimator]
    settings: Mapping[str, object] = field(default_factory=dict)
    scaled: Sequence[str] = ()
    default_weight: float = 1.0

    def with_settings(self, **settings: object) -> SparkLearner:
        """Return a copy overriding ``default_weight`` or parameters (Spark ML names or ``SPARK_PARAM_NAMES`` keys)."""
        weight = settings.pop("default_weight", self.default_weight)
        params = {
            SPARK_PARAM_NAMES.get(name, name): value for name, value in settings.items()
        }
        return replace(
            self, settings={**self.settings, **params}, default_weight=weight
        )

    def estimator(self, feature_count: int, total_weight: float) -> Estimator:
        return self.estimator_class(**self.settings)

    def reached_cap(self, model: Model) -> bool:
        """Return whether a fit that is expected to converge reached its iteration limit."""
        return False


class BoostedLearner(SparkLearner):
    """Gradient boosting where ``trees`` maps to ``maxIter``. Searches reuse trees across fits differing only in it."""

    @property
    def trees(self) -> int:
        return self.settings["maxIter"]

    def with_settings(self, **settings: object) -> BoostedLearner:
        return super().with_settings(
            **{
                "maxIter" if key == "trees" else key: value
                for key, value in settings.items()
            }
        )


class _IterativeLearner(SparkLearner):
    def reached_cap(self, model: Model) -> bool:
        return model.summary().totalIterations >= model.getMaxIter()


class _Perceptron(_IterativeLearner):
    """Multilayer perceptron whose ``layers`` setting lists only hidden layers, so it supports any feature count."""

    def estimator(self, feature_count: int, total_weight: float) -> Estimator:
        return self.estimator_class(**self.settings).setLayers(
            [feature_count, *self.settings["layers"], 2]
        )


class SupportVectorMachine(_IterativeLearner):
    """SVM that converts ``c`` to ``regParam``: ``c`` scales the summed loss, while Spark ML uses the mean loss."""

    def estimator(self, feature_count: int, total_weight: float) -> Estimator:
        settings = dict(self.settings)
        return self.estimator_class(
            regParam=1 / (settings.pop("c") * total_weight), **settings
        )


# PySpark eagerly builds a Python wrapper for every tree in an ensemble, which takes over a second per
# hundred trees and runs one thread at a time. These subclasses build the wrappers lazily instead.
class _RandomForestRegressionModel(RandomForestRegressionModel):
    @property
    def trees(self) -> list:
        return super().trees


class _RandomForestClassificationModel(RandomForestClassificationModel):
    @property
    def trees(self) -> list:
        return super().trees


class _GBTModel(GBTClassificationModel):
    @property
    def trees(self) -> list:
        return super().trees


class _RandomForestRegressor(RandomForestRegressor):
    _create_model = _RandomForestRegressionModel


class _RandomForestClassifier(RandomForestClassifier):
    _create_model = _RandomForestClassificationModel


class _GBTEstimator(GBTClassifier):
    _create_model = _GBTModel


def decision_tree(depth: int = 6, seed: int = DEFAULT_SEED) -> SparkLearner:
    """Create a Gini decision tree whose leaves predict their default rate.

    On a 0/1 label the Gini impurity is twice the variance, so Spark's regression tree makes the same
    splits as its classification tree. Unlike the classifier, it does not merge leaves that predict
    the same class, which would discard the differences in risk that credit scoring depends on.
    """
    return SparkLearner(DecisionTreeRegressor, {"maxDepth": depth, "seed": seed})


def random_forest(
    trees: int = 100, depth: int = 6, seed: int = DEFAULT_SEED
) -> SparkLearner:
    """Create a forest that averages bootstrapped ``decision_tree``s, sampling ``sqrt(features)`` features per split."""
    settings = {
        "numTrees": trees,
        "maxDepth": depth,
        "featureSubsetStrategy": "sqrt",
        "seed": seed,
    }
    return SparkLearner(_RandomForestRegressor, settings)


def random_forest_classifier(
    trees: int = 100, depth: int = 6, seed: int = DEFAULT_SEED
) -> SparkLearner:
    """Create a random forest of Spark classification trees, whose ``criterion`` may be ``gini`` or ``entropy``."""
    return SparkLearner(
        _RandomForestClassifier, random_forest(trees, depth, seed).settings
    )


def randomised_trees(
    trees: int = 100, depth: int = 6, seed: int = DEFAULT_SEED
) -> SparkLearner:
    """Create a forest without bootstrapping, so trees differ only in the features sampled at each split."""
    return random_forest(trees, depth, seed).with_settings(bootstrap=False)


def boosted_trees(
    trees: int = 50, depth: int = 3, step_size: float = 0.2, seed: int = DEFAULT_SEED
) -> BoostedLearner:
    """Create a gradient-boosted trees learner that minimises the log loss."""
    settings = {
        "maxIter": trees,
        "maxDepth": depth,
        "stepSize": step_size,
        "seed": seed,
    }
    return BoostedLearner(_GBTEstimator, settings)


def neural_net(
    hidden_layer_sizes: Sequence[int] = (8,),
    tolerance: float = 5e-4,
    iterations: int = 2000,
    scaled: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> SparkLearner:
    """Create a multilayer perceptron that trains until the relative loss improvement falls below ``tolerance``.

    A fit that reaches ``iterations`` before converging emits a ``MaxIterationsReached`` warning.
    """
    settings = {
        "layers": list(hidden_layer_sizes),
        "tol": tolerance,
        "maxIter": iterations,
        "seed": seed,
    }
    return _Perceptron(MultilayerPerceptronClassifier, settings, scaled)


def linear_svm(scaled: Sequence[str] = (), c: float = 1.0) -> SparkLearner:
    """Create a linear SVM that minimises ``c`` times the hinge loss plus half the coefficients' squared L2 norm.

    It predicts a class but no probability, so its ``score`` is null.
    """
    return SupportVectorMachine(LinearSVC, {"c": c, "standardization": False}, scaled)


Learner = Logit | SparkLearner
