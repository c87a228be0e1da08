"""A second-order factorization machine over sparse rows, with logistic loss."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

_BATCH_ROWS, _MIN_STEPS = 64, 400
_LEARNING_RATE = 0.3
_INITIAL_SPREAD = 0.01
_INITIAL_ENERGY = 1e-3


class SparseRows(NamedTuple):
    """Non-empty rows in CSR format. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            self.features[entries], self.values[entries], lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with one row of ``weights`` per feature: a linear weight, then latent factors for interactions."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        features: int,
        rank: int,
        epochs: int,
        l2_penalty: float,
    ) -> "FactorizationMachine":
        """Train on 0/1 labels using AdaGrad with L2 regularization. With no training rows, every prediction is 0.5."""
        model = cls(np.zeros((features, 1 + rank)))
        rng = np.random.default_rng(0)
        seen_features = np.unique(rows.features)
        model.weights[seen_features, 1:] = rng.normal(
            0, _INITIAL_SPREAD, (len(seen_features), rank)
        )
        grad_sq_sum = np.full_like(model.weights, _INITIAL_ENERGY)
        n_batches = -(-len(labels) // _BATCH_ROWS)
        for _ in range(max(epochs, _MIN_STEPS // n_batches) if n_batches else 0):
            for batch in np.array_split(rng.permutation(len(labels)), n_batches):
                active_features, gradient = model._gradient(
                    rows.take(batch), labels[batch]
                )
                gradient += l2_penalty * model.weights[active_features]
                grad_sq_sum[active_features] += gradient**2
                model.weights[active_features] -= (
                    _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[active_features])
                )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass. Pairwise interactions take linear time as (squared sum - sum of squares) / 2."""
        terms = self.weights[rows.features] * rows.values[:, None]
        row_sums = np.add.reduceat(terms, rows.offsets[:-1])
        sum_of_squares = np.add.reduceat(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.offsets[:-1]
        )
        logits = (
            row_sums[:, 0] + ((row_sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, terms, row_sums

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features present in ``rows`` and the gradient of the mean loss with respect to their weights."""
        probabilities, terms, row_sums = self._forward(rows)
        row_indices = parent_indices(rows.offsets)
        entry_grads = row_sums[row_indices] - terms
        entry_grads[:, 0] = 1
        entry_grads *= (
            (probabilities - labels)[row_indices] * rows.values / len(labels)
        )[:, None]
        active_features, codes = np.unique(rows.features, return_inverse=True)
        return active_features, np.stack(
            [np.bincount(codes, column) for column in entry_grads.T], axis=1
        )
