"""Cumulative-link (proportional odds) regression on sparse features.

All grades share one score: P(grade >= g) = sigmoid(score - threshold[g - 1]), with increasing thresholds.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# A feature has relevance 0.5 when its z-score against the grade is this value times log10(number of examples).
# Larger samples have more features that look significant by chance, while small ones cannot yield high z-scores.
_RELEVANCE_Z_PER_DECADE = 2.0
_MAX_ITERATIONS = 60
_LBFGS_HISTORY_SIZE = 10
_BLOCK_ENTRIES = 1 << 19


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        partial_sums = (
            np.bincount(rows, values * weights[columns], self.count)
            for rows, columns, values in self._blocks()
        )
        return sum(partial_sums, np.zeros(self.count))

    def column_sums(
        self, row_weights: np.ndarray, width: int, power: int = 1
    ) -> np.ndarray:
        terms = (
            (columns, values**power * row_weights[rows])
            for rows, columns, values in self._blocks()
        )
        return sum((np.bincount(*term, width) for term in terms), np.zeros(width))

    def _blocks(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the entries in blocks to keep temporary arrays small."""
        for start in range(0, len(self.rows), _BLOCK_ENTRIES):
            yield tuple(
                array[start : start + _BLOCK_ENTRIES]
                for array in (self.rows, self.columns, self.values)
            )


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights, the observed ``grades`` in ascending order, and a threshold between each adjacent pair."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(
        self, features: SparseRows, min_grade: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's expected grade and the probability that its grade is at least ``min_grade``."""
        tail_probs = _sigmoid(
            features.times(self.weights)[:, None]
            - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        )
        return (
            -np.diff(tail_probs) @ self.grades,
            tail_probs[:, np.searchsorted(self.grades, min_grade)],
        )


def fit_ordinal(
    features: SparseRows, ratings: np.ndarray, width: int, ridge: float = 0.03
) -> OrdinalModel:
    """Fit the model by maximum likelihood with a ridge penalty. Requires at least one rating.

    Nearly all hashed features are noise, so features weakly associated with every split of the grades are
    penalised more heavily. This lets the model learn the few informative features from a few dozen examples.
    """
    grades, labels = np.unique(ratings, return_inverse=True)
    if len(grades) == 1:
        return OrdinalModel(np.zeros(width), grades, np.zeros(0))
    relevance = _score_feature_relevance(features, labels, width)
    selected = np.flatnonzero(relevance > 0.01)
    column_map = np.full(width, -1, np.int32)
    column_map[selected] = np.arange(len(selected))
    keep_mask = column_map[features.columns] >= 0
    columns = features.columns[keep_mask]
    scaled = SparseRows(
        features.count,
        features.rows[keep_mask],
        column_map[columns],
        features.values[keep_mask] * relevance[columns],
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights, and the first threshold followed by the gaps, which are positive by construction."""
        weights, raw_gaps = np.split(params, [len(selected)])
        return weights, np.concatenate(
            [raw_gaps[:1], np.exp(np.minimum(raw_gaps[1:], 10))]
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = unpack_params(params)
        thresholds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        scores = scaled.times(weights)
        p_at_least = _sigmoid(scores - thresholds[labels])
        p_above = _sigmoid(scores - thresholds[labels + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        lower = p_at_least * (1 - p_at_least) / likelihood
        upper = p_above * (1 - p_above) / likelihood
        grad_thresholds = (
            np.bincount(labels, lower)[1:] - np.bincount(labels, upper)[:-1]
        )
        grad_raw_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
            [[1.0], gaps[1:]]
        )
        grad_weights = (
            scaled.column_sums(upper - lower, len(selected)) + ridge * weights
        )
        return ridge / 2 * weights @ weights - np.log(likelihood).sum(), np.concatenate(
            [grad_weights, grad_raw_gaps]
        )

    weights, gaps = unpack_params(
        _minimise_lbfgs(loss_and_gradient, np.zeros(len(selected) + len(grades) - 1))
    )
    all_weights = np.zeros(width)
    all_weights[selected] = weights * relevance[selected]
    return OrdinalModel(all_weights, grades, np.cumsum(gaps))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _score_feature_relevance(
    features: SparseRows, labels: np.ndarray, width: int
) -> np.ndarray:
    """Return a relevance from 0 to 1 per feature, from its strongest score test of one grade against all higher ones.

    Lower grades are excluded from each test, as they are low for other reasons and would only dilute the signal.
    """
    max_chi2 = np.zeros(width)
    for label in range(labels.max()):
        in_test, is_higher = (labels >= label).astype(np.float64), (
            labels > label
        ).astype(np.float64)
        positive_rate = is_higher.sum() / in_test.sum()
        sums, sum_squares = (
            features.column_sums(in_test, width, power) for power in (1, 2)
        )
        centred_sum_squares = np.maximum(sum_squares - sums**2 / in_test.sum(), 1e-6)
        covariance = features.column_sums(is_higher - positive_rate * in_test, width)
        max_chi2 = np.maximum(
            max_chi2,
            covariance**2 / (positive_rate * (1 - positive_rate) * centred_sum_squares),
        )
    z_midpoint = _RELEVANCE_Z_PER_DECADE * np.log10(features.count)
    return max_chi2**3 / (max_chi2**3 + z_midpoint**6)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction *= (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / max(np.linalg.norm(gradient), 1)
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        for _ in range(30):
            new_loss, new_gradient = objective(params + direction)
            if new_loss <= loss + 1e-4 * (gradient @ direction):
                break
            direction /= 2
        else:
            break
        if direction @ (new_gradient - gradient) > 1e-12:
            history.append((direction, new_gradient - gradient))
        params = params + direction
        loss = new_loss
        gradient = new_gradient
    return params
