"""A lightweight optimiser for models fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize_rprop(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise a smooth function using resilient propagation (Rprop), which has no learning rate to tune.

    Each weight's step size grows while its gradient keeps the same sign and halves when the sign flips.
    See Igel and Huesken, "Improving the Rprop Learning Algorithm" (2000).
    """
    weights = np.array(initial_weights, float)
    step_sizes = np.full(len(weights), 0.1)
    prev_sign = np.zeros(len(weights))
    for _ in range(steps):
        grad_sign = np.sign(gradient_fn(weights))
        sign_product = grad_sign * prev_sign
        step_sizes = np.clip(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1e-6,
            1,
        )
        prev_sign = np.where(sign_product < 0, 0, grad_sign)
        weights = np.maximum(weights - prev_sign * step_sizes, lowest)
    return weights
