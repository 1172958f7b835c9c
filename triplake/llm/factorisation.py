"""A factorisation machine for binary classification of sparse rows (Rendle, 2010)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from triplake.llm.arrays import run_start_mask

_BATCH_SIZE = 32
_MIN_STEPS = 400


class SparseRow(NamedTuple):
    """Distinct feature indices and their values. A row must have at least one feature."""

    features: np.ndarray
    values: np.ndarray


@dataclass
class FactorisationMachine:
    """A second-order factorisation machine.

    Row `i` of `weights` holds the linear weight of feature `i`, followed by its latent factors
    `v[i]`. The interaction weight of features `i` and `j` is `dot(v[i], v[j])`. The sum of all
    pairwise interactions equals half of `sum(v[i] x[i])^2 - sum((v[i] x[i])^2)`, so it can be
    computed in time linear in the number of features in a row.
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: Sequence[SparseRow],
        labels: np.ndarray,
        l2_penalties: np.ndarray,
        rank: int,
        epochs: int = 3,
        learning_rate: float = 0.1,
    ) -> Self:
        """Minimise log loss with AdaGrad and per-feature L2 regularisation.

        If `rows` is empty, all weights are zero.
        """
        rng = np.random.default_rng(0)
        model = cls(np.zeros((len(l2_penalties), 1 + rank), np.float32))
        if not len(rows):
            return model
        seen_mask = np.zeros(len(l2_penalties), bool)
        for row in rows:
            seen_mask[row.features] = True
        model.weights[seen_mask, 1:] = rng.normal(0, 0.02, (seen_mask.sum(), rank))
        squared_grad_sums = np.full_like(model.weights, 1e-3)
        for _ in range(max(_MIN_STEPS, epochs * len(rows) // _BATCH_SIZE)):
            batch = rng.integers(len(rows), size=_BATCH_SIZE)
            features, grads = model.gradient(
                [rows[row] for row in batch], labels[batch]
            )
            grads += l2_penalties[features, None] * model.weights[features]
            squared_grad_sums[features] += grads**2
            model.weights[features] -= (
                learning_rate * grads / np.sqrt(squared_grad_sums[features])
            )
        return model

    def logit(self, row: SparseRow) -> float:
        return self._forward(row)[0]

    def probability(self, row: SparseRow) -> float:
        return _sigmoid(self.logit(row))

    def gradient(
        self, rows: Sequence[SparseRow], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features in `rows` and the gradient of the mean log loss for their weights."""
        grads = []
        for row, label in zip(rows, labels):
            logit, terms, sums = self._forward(row)
            coefficients = sums - terms
            coefficients[:, 0] = 1
            grads.append(
                coefficients * (row.values * (_sigmoid(logit) - label))[:, None]
            )
        features = np.concatenate([row.features for row in rows])
        order = np.argsort(features)
        starts = np.flatnonzero(run_start_mask(features[order]))
        return features[order[starts]], np.add.reduceat(
            np.vstack(grads)[order], starts
        ) / len(rows)

    def _forward(self, row: SparseRow) -> tuple[float, np.ndarray, np.ndarray]:
        terms = (
            self.weights.take(row.features, axis=0)
            * row.values.astype(np.float64)[:, None]
        )
        sums = np.einsum("ij->j", terms)
        sums_of_squares = np.einsum("ij,ij->j", terms, terms)
        return (
            float(sums[0] + (sums[1:] ** 2 - sums_of_squares[1:]).sum() / 2),
            terms,
            sums,
        )


def _sigmoid(logit: float) -> float:
    return float(0.5 + 0.5 * np.tanh(logit / 2))
