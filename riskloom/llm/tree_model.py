"""A conditional random field (CRF) over DOM trees, with exact inference by sum-product message passing.

A node is boilerplate, a wrapper around the article, or part of the article. A transition potential links its
state to its parent's, and a unary potential scores its own features. Transitions are normalized over the child's
states, and unary scores are scaled by the node's fraction of the page, so no number of children can outweigh
their parent's markup.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskloom.execution import create_literal_df
from riskloom.llm.batches import mark_run_starts
from riskloom.llm.fitting import minimize_rprop
from riskloom.sources.workspace import Workspace

BOILERPLATE, WRAPPER, ARTICLE = STATES = range(3)

# Indexed by [parent state, child state]. Boilerplate contains only boilerplate, and the article contains no wrappers.
_ALLOWED_TRANSITIONS = np.array(
    [[True, False, False], [True, True, True], [True, False, True]]
)


class Forest:
    """Trees stored as an array of parent indices (-1 for a root). Operations are vectorized per depth level."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        order = np.argsort(depths, kind="stable")
        self.levels = np.split(
            order, np.flatnonzero(mark_run_starts(depths[order]))[1:]
        )

    def subtree_sums(
        self, values: np.ndarray, is_excluded: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum ``values`` over each subtree. Nodes marked ``is_excluded`` do not contribute to their parent's sum."""
        sums = values.astype(np.int64)
        for level in self.levels[:0:-1]:
            included_nodes = (
                level if is_excluded is None else level[~is_excluded[level]]
            )
            np.add.at(sums, self.parents[included_nodes], sums[included_nodes])
        return sums

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is flagged."""
        flags = flags.copy()
        for level in self.levels[1:]:
            flags[level] |= flags[self.parents[level]]
        return flags

    def pair_marginals(self, potentials: np.ndarray) -> np.ndarray:
        """Return pairwise marginals indexed by [parent state, child state, node]. Roots have a virtual wrapper parent.

        In the upward pass, each node sends its parent the likelihood of its subtree under each parent state. In the
        downward pass, the parent's marginal times the child's conditional distribution gives their joint marginal.
        """
        log_incoming = np.zeros(potentials.shape[1:])
        joint = np.empty_like(potentials)
        for depth, level in reversed(list(enumerate(self.levels))):
            beliefs = potentials[:, :, level] * np.exp(
                log_incoming[:, level] - log_incoming[:, level].max(axis=0)
            ).clip(1e-100)
            messages = beliefs.sum(axis=1)
            joint[:, :, level] = beliefs / messages[:, None]
            for state in STATES if depth else ():
                np.add.at(
                    log_incoming[state], self.parents[level], np.log(messages[state])
                )

        joint[:, :, self.levels[0]] *= (np.array(STATES) == WRAPPER)[:, None, None]
        for level in self.levels[1:]:
            joint[:, :, level] *= joint[:, :, self.parents[level]].sum(axis=0)[:, None]
        return joint


@dataclass(frozen=True)
class TreeModel:
    """CRF weights indexed by [parent state, child state, feature]. A fourth parent slot holds the unary weights."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        forest: Forest,
        features: np.ndarray,
        page_fraction: np.ndarray,
        states: np.ndarray,
        l2_penalty: float,
        steps: int,
    ) -> TreeModel:
        """Maximize the log-likelihood of ``states`` minus ``l2_penalty`` times half the sum of squared weights."""
        shape = (len(STATES) + 1, len(STATES), features.shape[1])
        observed = np.zeros((len(STATES), len(STATES), len(states)))
        observed[
            np.where(forest.parents < 0, WRAPPER, states[forest.parents]),
            states,
            np.arange(len(states)),
        ] = 1

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            transitions, unary = cls(weights.reshape(shape)).potentials(
                features, page_fraction
            )
            residuals = forest.pair_marginals(transitions * unary) - observed
            score_grads = [
                *(residuals - transitions * residuals.sum(axis=1, keepdims=True)),
                residuals.sum(axis=0) * page_fraction,
            ]
            return (
                np.concatenate(score_grads).astype(features.dtype) @ features
            ).ravel() + l2_penalty * weights

        return cls(
            minimize_rprop(compute_gradient, np.zeros(np.prod(shape)), steps).reshape(
                shape
            )
        )

    def save(self, workspace: Workspace, name: str) -> None:
        workspace.write(
            name,
            create_literal_df(
                workspace.spark, [[self.weights.ravel()]], "weights array<double>"
            ),
        )

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> TreeModel:
        return cls(
            np.reshape(
                workspace.read(name).first().weights, (len(STATES) + 1, len(STATES), -1)
            )
        )

    def potentials(
        self, features: np.ndarray, page_fraction: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent-child transition potentials and the unary potentials."""
        flat_weights = self.weights.reshape(-1, features.shape[1]).astype(
            features.dtype
        )
        scores = (
            (flat_weights @ features.T)
            .astype(float)
            .clip(-100, 100)
            .reshape(*self.weights.shape[:2], -1)
        )
        transitions = np.exp(scores[:-1]) * _ALLOWED_TRANSITIONS[:, :, None]
        return transitions / transitions.sum(axis=1, keepdims=True), np.exp(
            scores[-1] * page_fraction
        )

    def article_probabilities(
        self, forest: Forest, features: np.ndarray, page_fraction: np.ndarray
    ) -> np.ndarray:
        transitions, unary = self.potentials(features, page_fraction)
        return forest.pair_marginals(transitions * unary)[:, ARTICLE].sum(axis=0)
