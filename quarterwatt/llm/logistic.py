"""Logistic regression on a sample of sparse examples that fits in memory."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 22
_MAX_SELECTED_FEATURES = 2048
_PENALTY = 1.0
_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class SparseExamples:
    """CSR matrix: row ``i`` has its distinct features and values at ``bounds[i] : bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def entries(
        self, selected: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return COO rows, columns and values, with columns indexing the sorted ``selected`` features."""
        is_selected = np.zeros(2**FEATURE_BITS, bool)
        is_selected[selected] = True
        indices = np.flatnonzero(is_selected[self.features])
        rows = np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(indices, self.bounds))
        )
        return (
            rows,
            np.searchsorted(selected, self.features[indices]),
            self.values[indices],
        )

    def frequencies(self, row_mask: np.ndarray) -> np.ndarray:
        """Return each feature's document frequency among the examples selected by ``row_mask``."""
        counts = np.zeros(2**FEATURE_BITS, np.int32)
        np.add.at(
            counts,
            self.features[np.repeat(row_mask, np.diff(self.bounds))],
            np.int32(1),
        )
        return counts


@dataclass(frozen=True)
class LinearModel:
    """Weights for the selected sparse features and for the columns of a small dense matrix."""

    features: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray
    intercept: float

    def predict(self, examples: SparseExamples, dense: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each example."""
        rows, cols, values = examples.entries(self.features)
        sparse_margins = np.bincount(rows, values * self.weights[cols], len(examples))
        return _sigmoid(sparse_margins + dense @ self.dense_weights + self.intercept)


def fit_logistic(
    examples: SparseExamples, dense: np.ndarray, target: np.ndarray
) -> LinearModel:
    """Fit an L2-regularized logistic regression on the examples whose ``target`` is not NaN.

    Only the most discriminative features are used. Each is scaled by its log-count ratio, so a
    rare but informative word is regularized less than a common one (Wang and Manning,
    "Baselines and bigrams", 2012).
    """
    is_positive = target >= 0.5
    is_negative = target < 0.5
    if not is_positive.any():
        return LinearModel(
            np.empty(0, int), np.empty(0), np.zeros(dense.shape[1]), -np.inf
        )
    features, scales = _select_features(examples, is_positive, is_negative)
    rows, cols, values = examples.entries(features)
    values = values * scales[cols]
    dense, is_labelled = (
        np.column_stack([dense, np.ones(len(dense))]),
        is_positive | is_negative,
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = np.bincount(rows, values * weights[cols], len(dense))
        margins = margins + dense @ weights[len(features) :]
        errors = (_sigmoid(margins) - is_positive) * is_labelled
        loss = np.logaddexp(0, np.where(is_positive, -margins, margins)) @ is_labelled
        sparse_gradient = np.bincount(cols, values * errors[rows], len(features))
        gradient = np.append(sparse_gradient, errors @ dense)
        return loss + _PENALTY / 2 * weights @ weights, gradient + _PENALTY * weights

    coefficients = minimize(loss_and_gradient, np.zeros(len(features) + dense.shape[1]))
    weights, dense_weights, (intercept,) = np.split(coefficients, [len(features), -1])
    return LinearModel(features, weights * scales, dense_weights, intercept)


def minimize(objective: Callable, x: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """Run L-BFGS from ``x`` on a strictly convex ``objective`` that returns its value and gradient."""
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        if -gradient @ direction <= tolerance * max(value, 1):
            break
        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x


def _select_features(
    examples: SparseExamples, is_positive: np.ndarray, is_negative: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by chi-squared statistic and their absolute log-count ratios."""
    all_pos_counts = examples.frequencies(is_positive)
    all_neg_counts = examples.frequencies(is_negative)
    candidates = np.flatnonzero(all_pos_counts + all_neg_counts > 1)
    pos_counts = all_pos_counts[candidates]
    neg_counts = all_neg_counts[candidates]
    pos_rate = (is_positive.sum() + 1) / (is_positive.sum() + is_negative.sum() + 2)
    chi2_scores = (pos_counts - pos_rate * (pos_counts + neg_counts)) ** 2 / (
        pos_counts + neg_counts
    )
    top_indices = np.sort(
        np.argsort(-chi2_scores, kind="stable")[:_MAX_SELECTED_FEATURES]
    )
    # Smooth with ten pseudo-examples at the class prior so noise does not inflate rare features.
    ratios = (pos_counts[top_indices] / pos_rate + 10) / (
        neg_counts[top_indices] / (1 - pos_rate) + 10
    )
    return candidates[top_indices], np.abs(np.log(ratios))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
