"""A second-order factorisation machine (Rendle, ICDM 2010) on sparse rows."""

from dataclasses import dataclass

import numpy as np

from forecourt.llm.arrays import Ragged


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix: `numbers` holds each row's feature indices and `amounts` their values."""

    numbers: Ragged
    amounts: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        values = self.numbers.with_values(self.amounts).take(indices).values
        return SparseRows(self.numbers.take(indices), values)

    def with_dense(self, matrix: np.ndarray, start_index: int) -> "SparseRows":
        """Append the columns of a dense matrix as features, indexed from `start_index`."""
        row_ends = np.repeat(self.numbers.offsets[1:], matrix.shape[1])
        dense_indices = np.tile(start_index + np.arange(matrix.shape[1]), len(matrix))
        feature_indices = np.insert(self.numbers.values, row_ends, dense_indices)
        return SparseRows(
            Ragged.from_counts(feature_indices, self.numbers.counts + matrix.shape[1]),
            np.insert(self.amounts, row_ends, matrix.ravel()),
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A factorisation machine for binary classification.

    Row 0 of `parameters` holds the linear weights, and the remaining rows hold the latent factors.
    The interaction weight of two features is the inner product of their factors.
    """

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        penalties: np.ndarray,
        rank: int,
        seed: int,
        steps: int = 800,
        batch_size: int = 48,
        learning_rate: float = 0.1,
    ) -> "FactorizationMachine":
        """Fit with AdaGrad, minimising log loss with per-feature L2 `penalties`.

        With no training rows, the model always predicts 0.5.
        """
        model = cls(np.zeros((1 + rank, len(penalties)), np.float32))
        if not len(labels):
            return model
        rng = np.random.default_rng(seed)
        model.parameters[1:] = rng.normal(0, 0.01, (rank, len(penalties)))
        grad_sq_sum = np.full_like(model.parameters, 1e-3)
        minibatches = np.resize(rng.permutation(len(labels)), (steps, batch_size))
        for batch_indices in minibatches:
            batch = rows.take(batch_indices)
            probabilities, terms, sums = model._forward(batch)
            term_grads = np.repeat(sums, batch.numbers.counts, axis=1) - terms
            term_grads[0] = 1
            errors = (probabilities - labels[batch_indices]).astype(
                np.float32
            ) / batch_size
            term_grads *= batch.amounts * np.repeat(errors, batch.numbers.counts)
            active_features, inverse = np.unique(
                batch.numbers.values, return_inverse=True
            )
            gradient = np.stack(
                [np.bincount(inverse, term_grad) for term_grad in term_grads]
            )
            gradient += (
                penalties[active_features] * model.parameters[:, active_features]
            )
            grad_sq_sum[:, active_features] += gradient**2
            model.parameters[:, active_features] -= (
                learning_rate * gradient / np.sqrt(grad_sq_sum[:, active_features])
            )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, returning the probabilities, the terms and their per-row sums.

        Pairwise interactions are computed in linear time as `(sum(terms)**2 - sum(terms**2)) / 2`.
        """
        terms = self.parameters.take(rows.numbers.values, axis=1) * rows.amounts
        sums = rows.numbers.with_values(terms.T).reduce().T
        squares = rows.numbers.with_values(
            sum(factor**2 for factor in terms[1:])
        ).reduce()
        logits = (
            sums[0]
            + (sum(factor.astype(float) ** 2 for factor in sums[1:]) - squares) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, terms, sums
