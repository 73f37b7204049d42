"""A second-order factorisation machine for binary classification.

See Rendle, "Factorization Machines" (ICDM 2010). Each feature i has a linear weight and a latent vector v_i, and each
pairwise interaction is weighted by the inner product of the two vectors. All interactions are summed in linear time using

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i|^2 x_i^2) / 2.
"""

from __future__ import annotations

import math

import numpy as np

from carestrata.llm.arrays import (
    SparseRows,
    sum_lists,
    offsets_to_list_indices,
    sum_by_key,
)

_BATCH_ROWS = 64
_MIN_STEPS = 600
_LEARNING_RATE = 0.1
_PENALTY = 1e-4
_DROPOUT = 0.3
"""Fraction of features dropped per step. Prevents overfitting to spurious interactions, e.g. with a length feature."""


class FactorizationMachine:
    """Binary classifier whose ``table`` has one row per feature: the linear weight followed by the latent vector."""

    def __init__(self, num_features: int, rank: int, seed: int = 0):
        self.bias = 0.0
        self.table = np.zeros((num_features, 1 + rank), np.float32)
        self.seed = seed

    def logits(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.logits(rows))

    def fit(
        self, rows: SparseRows, labels: np.ndarray, epochs: int
    ) -> FactorizationMachine:
        """Minimise the L2-regularised log loss with Adagrad. Parameters of unseen features stay at zero.

        Rows are reshuffled every epoch. Small datasets get extra epochs, to reach ``_MIN_STEPS`` updates and converge.
        """
        if not len(labels):
            return self
        rng = np.random.default_rng(self.seed)
        seen_features = np.flatnonzero(np.bincount(rows.columns))
        self.table[seen_features, 1:] = rng.normal(
            0, 0.01, self.table[seen_features, 1:].shape
        )
        self.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        grad_sq_sums = np.ones_like(self.table)
        bias_grad_sq_sum = 1.0
        num_batches = math.ceil(len(labels) / _BATCH_ROWS)
        permutations = (
            rng.permutation(len(labels))
            for _ in range(max(epochs, math.ceil(_MIN_STEPS / num_batches)))
        )
        for batch_indices in (
            indices
            for permutation in permutations
            for indices in np.array_split(permutation, num_batches)
        ):
            batch = rows.take(batch_indices)
            masked_values = (
                batch.values
                * (rng.random(len(batch.values)) >= _DROPOUT)
                / (1 - _DROPOUT)
            )
            feature_ids, gradients, bias_gradient = self.gradients(
                batch._replace(values=masked_values), labels[batch_indices]
            )
            gradients += _PENALTY * len(batch_indices) * self.table[feature_ids]
            grad_sq_sums[feature_ids] += gradients * gradients
            self.table[feature_ids] -= (
                _LEARNING_RATE * gradients / np.sqrt(grad_sq_sums[feature_ids])
            )
            bias_grad_sq_sum += bias_gradient**2
            self.bias -= _LEARNING_RATE * bias_gradient / bias_grad_sq_sum**0.5
        return self

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the active feature ids and the gradients of the total log loss for their ``table`` rows and the bias."""
        logits, terms, sums = self._forward(rows)
        errors = (_sigmoid(logits) - labels).astype(terms.dtype)
        row_indices = offsets_to_list_indices(rows.bounds)
        entry_gradients = sums.take(row_indices, axis=0) - terms
        entry_gradients[:, 0] = 1
        entry_gradients *= (errors[row_indices] * rows.values)[:, None]
        return *sum_by_key(rows.columns, entry_gradients), float(errors.sum())

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.table.take(rows.columns, axis=0) * rows.values[:, None]
        sums = sum_lists(terms, rows.bounds)
        interactions = (
            _squared_norms(sums[:, 1:])
            - sum_lists(_squared_norms(terms[:, 1:]), rows.bounds)
        ) / 2
        return self.bias + (sums[:, 0] + interactions).astype(np.float64), terms, sums


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
