"""A weighted automaton with failure arcs, the standard representation of a backoff n-gram model.

See Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language Models" (2003).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

# Labels per lane (a contiguous chunk of the input). Each step is vectorized across all lanes.
_LANE_LENGTH = 128


@dataclass(frozen=True)
class BackoffAutomaton:
    """A backoff automaton whose states are contexts of at most ``memory`` labels.

    State 0 is the empty context and has an arc for every label.
    ``arcs`` maps ``state * alphabet + label`` to an arc index. Weights are log-probabilities.
    """

    alphabet: int
    memory: int
    start: int
    arcs: pd.Index
    arc_target: np.ndarray
    arc_weight: np.ndarray
    failure_target: np.ndarray
    failure_weight: np.ndarray

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state, backing off until an arc matches. Return the next states and weights."""
        weights = np.zeros(len(states))
        arc_indices = self.arcs.get_indexer(states * self.alphabet + labels)
        unmatched = np.flatnonzero(arc_indices < 0)
        states = states[unmatched]
        while len(unmatched):
            weights[unmatched] += self.failure_weight[states]
            states = self.failure_target[states]
            arc_indices[unmatched] = self.arcs.get_indexer(
                states * self.alphabet + labels[unmatched]
            )
            still_unmatched = arc_indices[unmatched] < 0
            unmatched = unmatched[still_unmatched]
            states = states[still_unmatched]
        return self.arc_target[arc_indices], weights + self.arc_weight[arc_indices]

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Consume the sequence from the start state and return the weight of each label.

        The sequence is split into lanes that are processed together. Each lane recovers its initial state by
        replaying the preceding ``memory`` labels, since earlier labels cannot affect the state.
        """
        lane_starts = np.arange(0, len(labels), max(_LANE_LENGTH, self.memory))
        states = np.zeros(len(lane_starts), np.int64)
        states[:1] = self.start
        for lookback in range(self.memory, 0, -1):
            states[1:], _ = self.step(states[1:], labels[lane_starts[1:] - lookback])

        weights = np.empty(len(labels))
        for offset in range(min(max(_LANE_LENGTH, self.memory), len(labels))):
            positions = lane_starts[lane_starts + offset < len(labels)] + offset
            states, weights[positions] = self.step(
                states[: len(positions)], labels[positions]
            )
        return weights
