"""A factorisation machine (Rendle, 2010) for binary classification on sparse features."""

from dataclasses import dataclass

import numpy as np

from paddock.llm.arrays import lengths_to_offsets, concat_ranges, sum_runs

_BATCH_ROWS = 64
_MIN_STEPS = 300
_LEARNING_RATE = 0.1
_FACTOR_LEARNING_RATE = 0.01
_DECAY = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows stored contiguously: row i has ``counts[i]`` distinct ``features`` and their ``values``."""

    features: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        entries = concat_ranges(
            lengths_to_offsets(self.counts)[indices], self.counts[indices]
        )
        return SparseRows(
            self.features[entries], self.values[entries], self.counts[indices]
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """Models log-odds as a linear term plus pairwise feature interactions weighted by their factors' dot product."""

    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        *,
        rank: int,
        epochs: int,
        seed: int
    ) -> "FactorisationMachine":
        """Minimise the logistic loss with mini-batch AdaGrad. With no training rows, the model always predicts 0.5."""
        rng = np.random.default_rng(seed)
        model = cls(
            np.zeros(n_features),
            rng.normal(0, 0.01 if len(labels) else 0, (rank, n_features)),
        )
        if not len(labels):
            return model
        weight_accumulator = np.full_like(model.weights, 1e-4)
        factor_accumulator = np.full_like(model.factors, 1e-4)
        for _ in range(max(_MIN_STEPS, epochs * len(labels) // _BATCH_ROWS)):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            active_features, weight_grad, factor_grad = model.gradients(
                rows.take(batch_indices), labels[batch_indices]
            )
            for parameters, accumulator, gradient, rate in (
                (model.weights, weight_accumulator, weight_grad, _LEARNING_RATE),
                (model.factors, factor_accumulator, factor_grad, _FACTOR_LEARNING_RATE),
            ):
                gradient += _DECAY * parameters[..., active_features]
                accumulator[..., active_features] += gradient**2
                parameters[..., active_features] -= (
                    rate * gradient / np.sqrt(accumulator[..., active_features])
                )
        return model

    def log_odds(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and its per-factor sums.

        The pairwise term is computed in linear time as (square of the sum - sum of the squares) / 2.
        """
        log_odds = sum_runs(self.weights[rows.features] * rows.values, rows.counts)
        factor_sums = np.empty((len(self.factors), len(rows.counts)))
        for factor, total in zip(self.factors, factor_sums):
            terms = factor[rows.features] * rows.values
            total[:] = sum_runs(terms, rows.counts)
            log_odds += (total**2 - sum_runs(terms**2, rows.counts)) / 2
        return log_odds, factor_sums

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.log_odds(rows)[0])

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the features present in ``rows`` and the gradients of the mean loss for their weights and factors."""
        log_odds, factor_sums = self.log_odds(rows)
        entry_grads = (
            np.repeat((_sigmoid(log_odds) - labels) / len(labels), rows.counts)
            * rows.values
        )
        active_features, inverse = np.unique(rows.features, return_inverse=True)
        cross_terms = (
            np.repeat(factor_sums, rows.counts, axis=1)
            - self.factors[:, rows.features] * rows.values
        )
        return (
            active_features,
            np.bincount(inverse, entry_grads),
            np.array(
                [np.bincount(inverse, entry_grads * term) for term in cross_terms]
            ),
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
