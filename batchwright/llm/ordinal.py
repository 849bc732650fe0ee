"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse binary features.

The probability of grade `k` or higher is `sigmoid(score - threshold[k - 1])`, where the score is
the sum of the weights of the active features. All thresholds share the same weights. To keep them
ordered, they are parameterized as the first threshold and the logarithms of the gaps.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_STEPS = 400
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class SparseRows:
    """A sparse binary matrix with `n_rows` rows, in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(self.rows, weights[self.columns], self.n_rows)


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model with one weight per feature and an ascending threshold per grade above 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        n_features: int,
        grades: np.ndarray,
        sample_weights: np.ndarray,
        l1_penalty: float,
    ) -> "OrdinalModel":
        """Fit the model to `grades` by weighted maximum likelihood with L1 regularization.

        Feature weights are non-negative, so no amount of benign text can offset offensive content.
        """
        return cls.descend(
            lambda model: model.slopes(features, grades, sample_weights),
            n_features,
            grades.max(),
            l1_penalty,
        )

    @classmethod
    def descend(
        cls,
        gradient_fn: Callable[["OrdinalModel"], np.ndarray],
        n_features: int,
        max_grade: int,
        l1_penalty: float,
    ) -> "OrdinalModel":
        """Fit the model by gradient descent, like `fit`, on rows that may be distributed.

        `gradient_fn` must return the given model's `slopes`, summed over all training rows.
        """
        parameters = np.zeros(n_features + max_grade)
        weights = parameters[:n_features]
        raw_thresholds = parameters[n_features:]
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for step in range(1, _STEPS + 1):
            weight_grad, threshold_grad = np.split(
                gradient_fn(cls(weights, _to_ordered_thresholds(raw_thresholds))),
                [n_features],
            )
            raw_grad = threshold_grad[::-1].cumsum()[::-1] * np.concatenate(
                [[1], np.exp(raw_thresholds[1:])]
            )
            gradient = np.concatenate([weight_grad + l1_penalty, raw_grad])
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / _STEPS)
            parameters -= (
                learning_rate
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-9)
            )
            np.maximum(weights, 0, out=weights)
            np.clip(raw_thresholds[1:], -10, 5, out=raw_thresholds[1:])
        return cls(weights, _to_ordered_thresholds(raw_thresholds))

    def slopes(
        self, features: SparseRows, grades: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Return the negative log-likelihood gradient w.r.t. the weights, then the thresholds."""
        scores = features.dot(self.weights)
        score_grad, threshold_grad = _compute_gradients(
            scores, self.thresholds, grades, sample_weights
        )
        weight_grad = np.bincount(
            features.columns, score_grad[features.rows], len(self.weights)
        )
        return np.concatenate([weight_grad, threshold_grad])

    def reach_probabilities(self, features: SparseRows) -> np.ndarray:
        """Return each row's P(grade >= k) for k = 1, 2, ..., which is non-increasing in k."""
        return _sigmoid(features.dot(self.weights)[:, None] - self.thresholds)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([raw_thresholds[:1], np.exp(raw_thresholds[1:])]).cumsum()


def _compute_gradients(
    scores: np.ndarray,
    thresholds: np.ndarray,
    grades: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients w.r.t. each row's score and each threshold."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    p_below = _sigmoid(cutpoints[grades] - scores)
    p_above = _sigmoid(scores - cutpoints[grades + 1])
    gap_term = (1 / np.expm1(np.diff(cutpoints)))[grades]
    lower_terms = np.bincount(
        grades, sample_weights * (p_below + gap_term), len(cutpoints)
    )
    upper_terms = np.bincount(
        grades + 1, sample_weights * (p_above + gap_term), len(cutpoints)
    )
    return sample_weights * (p_above - p_below), (lower_terms - upper_terms)[1:-1]
