"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

A single weight vector scores each example, and ordered thresholds map the score to a grade:
P(grade > k) = sigmoid(score - thresholds[k]).
"""

from typing import NamedTuple

import numpy as np

# Minimum gap between zero and the first threshold, and between consecutive thresholds.
MIN_THRESHOLD_GAP = 0.5


class TrainingExamples(NamedTuple):
    """A sparse feature matrix in COO format (`rows`, `columns`, `values`), with a grade and sample weight per row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    grades: np.ndarray
    weights: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    examples: TrainingExamples, n_features: int, *, penalty: float, steps: int = 400
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with a ridge `penalty`, using projected Adam.

    Weights are constrained to be non-negative and thresholds to be positive. An example without features therefore
    gets grade 0, and surrounding toxic content with benign text cannot mask it.
    """
    rows, columns, values, grades, sample_weights = examples
    n_thresholds = max(1, grades.max(initial=0))
    lower_bounds = np.concatenate(
        [np.zeros(n_features), np.full(n_thresholds, MIN_THRESHOLD_GAP)]
    )
    parameters = np.concatenate([np.zeros(n_features), np.full(n_thresholds, 4.0)])
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, steps + 1):
        weights, gaps = np.split(parameters, [n_features])
        scores = np.bincount(rows, weights[columns] * values, len(grades))
        score_grad, gap_grad = _loss_gradients(scores, gaps, grades, sample_weights)
        weight_grad = (
            np.bincount(columns, score_grad[rows] * values, n_features)
            + penalty * weights
        )
        gradient = np.concatenate([weight_grad, gap_grad])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
        )
        parameters = np.maximum(
            parameters - 0.3 * (1 - step / steps) * direction, lower_bounds
        )
    return parameters[:n_features], np.cumsum(parameters[n_features:])


def _loss_gradients(
    scores: np.ndarray, gaps: np.ndarray, grades: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the scores and the threshold gaps.

    A grade between thresholds a and b has probability sigmoid(score - a) * sigmoid(b - score) * (1 - exp(a - b)).
    """
    bounds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
    lower_error = sample_weights * sigmoid(bounds[grades] - scores)
    upper_error = sample_weights * sigmoid(scores - bounds[grades + 1])
    bound_grad = np.bincount(grades, lower_error, len(bounds)) - np.bincount(
        grades + 1, upper_error, len(bounds)
    )
    gap_weights = np.bincount(grades, sample_weights * (grades > 0), len(gaps) + 1)[:-1]
    return upper_error - lower_error, np.cumsum(bound_grad[-2:0:-1])[
        ::-1
    ] - gap_weights / np.expm1(gaps)
