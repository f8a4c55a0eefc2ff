"""A hashed maximum-entropy model of symbol sequences, with a class-factored softmax.

Based on Mikolov, Deoras, Povey, Burget and Černocký, "Strategies for training large scale neural
network language models" (2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from forecourt.llm.arrays import GOLDEN, Ragged, mix64

# Each feature template lists the distances from the predicted symbol back to its context symbols:
# a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_TOKEN_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class MaxEnt:
    """P(symbol | context) = P(class | context) * P(symbol | class, context).

    There are `width` classes of `width` symbols, so each token needs two softmaxes of that width.
    Both take their priors from the symbols' `masses`. Each context feature, hashed with the class
    for the second softmax, selects a row of `weights` to add to the logits. Each feature template
    has its own range of rows.
    """

    masses: np.ndarray
    weights: np.ndarray

    @property
    def width(self) -> int:
        """The number of classes, which is also the number of symbols per class."""
        return self.weights.shape[1]

    def log_probabilities(self, symbols: Ragged) -> np.ndarray:
        """Return each symbol's natural log probability given the preceding symbols in its row."""
        log_probs = np.zeros(len(symbols.values))
        for batch, _, labels, exp_logits in self._softmaxes(symbols):
            label_scores = np.take_along_axis(exp_logits, labels[:, None], axis=1)[:, 0]
            log_probs[batch] += np.log(
                label_scores / np.einsum("ij->i", exp_logits), dtype=float
            )
        return log_probs

    def count(self, symbols: Ragged, seeds: np.ndarray, counts: np.ndarray) -> None:
        """Accumulate each weight's observed count in `counts[0]` and expected count in `counts[1]`.

        Their difference is the gradient of the log likelihood. The expectation is estimated from
        one model sample per token, using that token's 64 random bits in `seeds`. The estimate is
        unbiased, touches two weights per feature instead of a whole row, and produces integers
        whose sum does not depend on aggregation order.
        """
        cumsum_matrix = np.triu(np.ones((self.width, self.width), np.float32))
        one = counts.dtype.type(1)
        for batch, rows, labels, exp_logits in self._softmaxes(symbols):
            cdf = exp_logits @ cumsum_matrix
            uniforms = (
                mix64(seeds[batch] + rows[0].view(np.uint64)) >> 40
            ) / np.float32(1 << 24)
            sampled = (
                cdf >= uniforms.astype(np.float32)[:, None] * cdf[:, -1:]
            ).argmax(axis=1)
            np.add.at(counts[0], (rows * self.width + labels).ravel(), one)
            np.add.at(counts[1], (rows * self.width + sampled).ravel(), one)

    def _softmaxes(self, symbols: Ragged) -> Iterator[tuple]:
        """Yield (token slice, weight rows, labels, exp(logits)) per batch and softmax level."""
        classes, members = np.divmod(symbols.values, self.width)
        contexts = _hash_contexts(symbols)
        masses = self.masses.reshape(self.width, self.width)
        totals = masses.sum(axis=1)
        log_priors = np.log(
            np.vstack((masses / totals[:, None], totals / totals.sum()))
        )
        log_priors = log_priors.astype(np.float32)
        rows_per_feature = len(self.weights) // len(FEATURES)
        for start in range(0, len(classes), _TOKEN_BATCH_SIZE):
            batch = slice(start, start + _TOKEN_BATCH_SIZE)
            root = np.full_like(classes[batch], self.width)
            for parents, labels in (
                (root, classes[batch]),
                (classes[batch], members[batch]),
            ):
                hashes = contexts[:, batch] + parents.astype(np.uint64) * GOLDEN
                rows = ((hashes >> 32) * np.uint64(rows_per_feature) >> 32).view(
                    np.int64
                )
                rows += rows_per_feature * np.arange(len(FEATURES))[:, None]
                logits = log_priors.take(parents, axis=0)
                for row in rows:
                    logits += self.weights.take(row, axis=0)
                yield batch, rows, labels, np.exp(logits, out=logits)


def _hash_contexts(symbols: Ragged) -> np.ndarray:
    """Hash each token's context for each of the `FEATURES`, left-padding rows with symbol -1."""
    positions = symbols.places()
    contexts = np.zeros((len(FEATURES), len(positions)), np.uint64)
    for hashes, distances in zip(contexts, FEATURES):
        for distance in distances:
            lagged = np.where(
                positions >= distance, np.roll(symbols.values, distance), -1
            )
            hashes[:] = mix64(hashes + lagged.astype(np.uint64))
    return contexts


def gradient_step(counts: np.ndarray, lr: float, damping: float) -> np.ndarray:
    """Return each weight's update: its gradient divided by the curvature estimated from `counts`.

    `damping` keeps weights with few observations near zero. No update exceeds twice the learning
    rate `lr`.
    """
    observed, expected = counts
    return (lr * (observed - expected) / ((observed + expected) / 2 + damping)).astype(
        np.float32
    )
