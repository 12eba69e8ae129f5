"""Logistic regression on a bounded table of sparse binary features, with a logit pairing penalty."""

import numpy as np
import pyarrow as pa

from tinetrack.llm.ragged import lengths_to_bounds, segment_ids, segment_sums

_ITERATIONS = 600
_INITIAL_LEARNING_RATE = 0.3


class SparseBinaryMatrix:
    """A sparse binary matrix, built from the non-zero column indices of each row."""

    def __init__(self, rows: pa.ListArray):
        self._columns = rows.flatten().to_numpy().astype(np.int64)
        self._bounds = lengths_to_bounds(rows.value_lengths().to_numpy())
        self._rows = segment_ids(self._bounds)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one value per column."""
        return segment_sums(weights[self._columns], self._bounds)

    def transposed_times(self, values: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per row."""
        return np.bincount(self._columns, values[self._rows], n_columns)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_paired_logistic(
    examples: SparseBinaryMatrix,
    labels: np.ndarray,
    example_weights: np.ndarray,
    pairs: tuple[SparseBinaryMatrix, SparseBinaryMatrix],
    pair_weights: np.ndarray,
    n_features: int,
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit ``n_features`` non-negative weights and a bias using full-batch projected Adam.

    The objective is the weighted log loss, plus the weighted squared logit difference of each
    pair, plus ``l1_penalty`` times the sum of the weights.
    """

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        errors = example_weights * (sigmoid(examples.times(weights) + bias) - labels)
        pair_errors = (
            2 * pair_weights * (pairs[0].times(weights) - pairs[1].times(weights))
        )
        pair_gradient = pairs[0].transposed_times(pair_errors, n_features) - pairs[
            1
        ].transposed_times(pair_errors, n_features)
        return np.append(
            examples.transposed_times(errors, n_features) + pair_gradient + l1_penalty,
            errors.sum(),
        )

    params, first_moment, second_moment = np.zeros((3, n_features + 1))
    for iteration in range(1, _ITERATIONS + 1):
        gradient = compute_gradient(params[:-1], params[-1])
        first_moment += (gradient - first_moment) * 0.1
        second_moment += (gradient**2 - second_moment) * 0.05
        scale = np.sqrt(second_moment / (1 - 0.95**iteration)) + 1e-9
        learning_rate = _INITIAL_LEARNING_RATE * (1 - iteration / _ITERATIONS)
        params -= learning_rate * first_moment / (1 - 0.9**iteration) / scale
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])
