"""Cumulative-link ordinal regression on sparse features.

A single weight vector scores each example, and ordered thresholds map the score to a grade:
the probability that the grade is above threshold ``t`` is ``logistic(score - t)``.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_TOLERANCE = 1e-6

# The loss is flat near the optimum, where a small first step would trigger convergence too early.
_INITIAL_STEP_SIZE = 1024.0


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per example."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], n_rows)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability that the grade is above each threshold."""
    return (1 + np.tanh((scores - thresholds) / 2)) / 2


def log_loss(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``labels`` and its score and threshold gradients."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    p_lower = exceedance_probabilities(scores, cutpoints[labels])
    p_upper = exceedance_probabilities(scores, cutpoints[labels + 1])
    likelihood = p_lower - p_upper
    # Unordered thresholds give a grade non-positive probability. Infinite loss enforces the order.
    if likelihood.min() <= 0:
        return np.inf, np.zeros_like(scores), np.zeros_like(thresholds)
    grad_lower = p_lower * (1 - p_lower) / likelihood
    grad_upper = -p_upper * (1 - p_upper) / likelihood
    grad_cutpoints = np.bincount(labels, grad_lower, len(cutpoints)) + np.bincount(
        labels + 1, grad_upper, len(cutpoints)
    )
    return -np.log(likelihood).sum(), -(grad_lower + grad_upper), grad_cutpoints[1:-1]


def fit_ordinal(
    features: SparseFeatures,
    n_features: int,
    labels: np.ndarray,
    l1_penalty: float,
    initial_params: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L1 penalty on the weights.

    ``labels`` encodes the grades as consecutive integers from 0. Optimization starts from
    ``initial_params`` (weights followed by thresholds), or by default from the best threshold-only
    model.
    """
    cumulative_counts = np.cumsum(np.bincount(labels))[:-1]
    if not len(cumulative_counts):
        return np.zeros(n_features), np.zeros(0)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = features.scores(params[:n_features], len(labels))
        loss, grad_scores, grad_thresholds = log_loss(
            scores, params[n_features:], labels
        )
        grad_entries = grad_scores[features.rows] * features.values
        grad_weights = np.bincount(features.columns, grad_entries, n_features)
        return loss, np.concatenate([grad_weights, grad_thresholds])

    if initial_params is None:
        initial_params = np.concatenate(
            [
                np.zeros(n_features),
                np.log(cumulative_counts / (len(labels) - cumulative_counts)),
            ]
        )
    squared_norms = np.bincount(features.columns, features.values**2, n_features)
    scales = (
        np.concatenate(
            [
                squared_norms,
                np.minimum(cumulative_counts, len(labels) - cumulative_counts),
            ]
        )
        + 1
    )
    penalties = np.concatenate(
        [np.full(n_features, l1_penalty), np.zeros(len(cumulative_counts))]
    )
    best_params = _minimize(objective, initial_params, scales, penalties)
    return best_params[:n_features], best_params[n_features:]


def _minimize(
    objective: Objective,
    initial_params: np.ndarray,
    scales: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Run accelerated proximal gradient descent until a step without momentum stops improving."""
    best_params = initial_params
    lookahead = initial_params
    momentum_steps = 0
    step_size = _INITIAL_STEP_SIZE
    best_loss = objective(initial_params)[0] + penalties @ np.abs(initial_params)
    while True:
        loss, grad = objective(lookahead)
        candidate_loss = np.inf
        step_size = step_size * 1.2
        while np.isfinite(loss):
            updated = lookahead - step_size * grad / scales
            candidate = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * penalties / scales, 0
            )
            delta = candidate - lookahead
            candidate_loss = objective(candidate)[0]
            if (
                candidate_loss
                <= loss
                + grad @ delta
                + (scales * delta) @ delta / (2 * step_size)
                + 1e-9
            ):
                candidate_loss += penalties @ np.abs(candidate)
                break
            step_size /= 2
        if candidate_loss < best_loss * (1 - _TOLERANCE):
            momentum_steps += 1
            best_params, lookahead, best_loss = (
                candidate,
                candidate
                + momentum_steps / (momentum_steps + 3) * (candidate - best_params),
                candidate_loss,
            )
        elif momentum_steps:
            lookahead, momentum_steps = best_params, 0
        else:
            return best_params
