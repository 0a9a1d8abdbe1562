"""Sparse multinomial logistic regression with FTRL-Proximal (McMahan et al., 2013), and temperature scaling."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from playtally.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

_TEMPERATURES = np.geomspace(0.02, 50, 400)


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format, holding the distinct ``features`` of each row and their ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Select the rows at ``indices``, in the given order."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            self.features[entries], self.values[entries], lengths_to_offsets(lengths)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row with each row of the dense ``weights`` matrix."""
        row_idx = parent_indices(np.diff(self.offsets))
        num_rows = len(self.offsets) - 1
        return np.column_stack(
            [
                np.bincount(row_idx, self.values * row[self.features], num_rows)
                for row in weights
            ]
        )


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-Regularised-Leader optimiser with per-weight learning rates and elastic net penalties ``l1`` and ``l2``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 3
    batch_rows: int = 32

    def fit(
        self, rows: SparseRows, labels: np.ndarray, num_classes: int, num_features: int
    ) -> np.ndarray:
        """Fit one row of weights per class. The L1 penalty keeps weights of uninformative features at exactly zero."""
        z, grad_sq_sum = np.zeros((2, num_features, num_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for batch in np.array_split(
                rng.permutation(len(labels)), len(labels) // self.batch_rows + 1
            ):
                sparse = rows.take(batch)
                active, columns = np.unique(sparse.features, return_inverse=True)
                dense = np.zeros((len(batch), len(active)), np.float32)
                dense[parent_indices(np.diff(sparse.offsets)), columns] = sparse.values

                weights = self._weights(z[active], grad_sq_sum[active])
                errors = softmax(dense @ weights)
                errors[np.arange(len(batch)), labels[batch]] -= 1
                gradient = dense.T @ errors
                sigma = (
                    np.sqrt(grad_sq_sum[active] + gradient**2)
                    - np.sqrt(grad_sq_sum[active])
                ) / self.alpha
                z[active] += gradient - sigma * weights
                grad_sq_sum[active] += gradient**2
        return np.ascontiguousarray(self._weights(z, grad_sq_sum).T)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of ``logits`` to log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of ``logits`` to probabilities."""
    return np.exp(log_softmax(logits))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximises the likelihood of ``labels`` for holdout ``logits``, or 1 if there are none.

    As in Platt scaling, the targets are smoothed to allow for one error, so a perfect sample does not cause overconfidence.
    """
    num_samples, num_classes = logits.shape
    if not num_samples:
        return 1.0
    smoothing = 1 / (num_samples + 2)
    targets = np.eye(num_classes)[labels] * (1 - smoothing) + smoothing / num_classes
    return float(
        max(
            _TEMPERATURES,
            key=lambda temperature: (targets * log_softmax(logits / temperature)).sum(),
        )
    )
