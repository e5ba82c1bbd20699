"""Shared training utilities for the small models: logistic loss, quantile binning and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed to be finite for single-class input and 0 for empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def compute_newton_terms(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's residual (negative gradient) and Hessian under the logistic loss."""
    probabilities = sigmoid(logits)
    return labels - probabilities, probabilities * (1 - probabilities)


@dataclass(frozen=True)
class Bins:
    """Thresholds that divide each feature into at most 256 bins of roughly equal frequency."""

    thresholds: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, features: np.ndarray, max_bins: int) -> "Bins":
        """Fit thresholds at midpoints between observed values. Low-cardinality features get one bin per value."""
        thresholds = []
        for column in features.T:
            values, counts = np.unique(column, return_counts=True)
            split_indices = np.arange(len(values) - 1)
            if len(values) > max_bins:
                quantile_indices = np.cumsum(counts).searchsorted(
                    np.arange(1, max_bins) / max_bins * len(column)
                )
                split_indices = np.unique(np.minimum(quantile_indices, len(values) - 2))
            thresholds.append(
                (values[split_indices].astype(float) + values[split_indices + 1]) / 2
            )
        return cls(tuple(thresholds))

    def of(self, features: np.ndarray) -> np.ndarray:
        """Return the bin indices, with one row per feature."""
        return np.array(
            [
                edges.searchsorted(column)
                for edges, column in zip(self.thresholds, features.T)
            ],
            np.uint8,
        )


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a convex ``objective``, which returns its value and gradient, using L-BFGS with backtracking."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(steps):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        while (trial := objective(x + step_size * direction))[
            0
        ] > value + 1e-4 * step_size * (gradient @ direction):
            step_size /= 2
            if step_size < 1e-10:
                return x
        delta_x = step_size * direction
        delta_grad = trial[1] - gradient
        improvement = value - trial[0]
        x, (value, gradient) = x + delta_x, trial
        if improvement <= 1e-6 * abs(value) or delta_x @ delta_grad <= 0:
            break
        history.append((delta_x, delta_grad))
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ result / (delta_x @ delta_grad))
        result -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    result *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        result += (alpha - delta_grad @ result / (delta_x @ delta_grad)) * delta_x
    return result
