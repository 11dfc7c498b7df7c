"""Multinomial logistic regression with FTRL-Proximal (McMahan et al., 2013) and calibration."""

from dataclasses import dataclass

import numpy as np

from flagfall.llm.ngrams import SparseRows


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader with per-coordinate learning rates and an elastic net penalty.

    The state has shape (2, features, classes) and holds the adjusted sum of gradients and the sum
    of squared gradients. A weight is exactly zero unless the former exceeds ``l1`` in magnitude.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights that minimize the cumulative regularized loss."""
        grad_sum, grad_sq_sum = state
        thresholded = np.sign(grad_sum) * np.maximum(np.abs(grad_sum) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, rows: SparseRows, labels: np.ndarray) -> None:
        """Update the state in place, one example at a time."""
        for start, end, label in zip(rows.bounds, rows.bounds[1:], labels):
            features = rows.features[start:end]
            values = rows.values[start:end]
            active_state = state.take(features, axis=1)
            weights = self.weights(active_state)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            grad_sq_sum = active_state[1] + gradient * gradient
            active_state[0] += (
                gradient
                - (np.sqrt(grad_sq_sum) - np.sqrt(active_state[1]))
                / self.alpha
                * weights
            )
            active_state[1] = grad_sq_sum
            state[:, features] = active_state


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit the softmax temperature that minimizes held-out log loss (Guo et al., 2017).

    Label smoothing adds a pseudo-count of one error, so that perfect accuracy does not drive the
    temperature to zero. The loss is convex in the inverse temperature, and bisection finds where
    its derivative changes sign.
    """
    smoothing = 1 / (len(labels) + 2)
    target_logits = (1 - smoothing) * logits[
        np.arange(len(labels)), labels
    ] + smoothing * logits.mean(axis=1)
    low, high = 0.01, 100.0
    for _ in range(40):
        mid = (low * high) ** 0.5
        overconfident = (softmax(logits / mid) * logits).sum() > target_logits.sum()
        low, high = (mid, high) if overconfident else (low, mid)
    return high
