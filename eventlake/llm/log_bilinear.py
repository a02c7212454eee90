"""A log-bilinear language model (Mnih and Hinton, 2007) over at most 256 token classes.

The context embeddings are projected by position-specific matrices and summed into a predicted
vector. A class's score is the dot product of its output embedding with that vector. Training uses
noise-contrastive estimation (Mnih and Teh, 2012), which avoids the softmax normaliser; scoring
computes it exactly.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import imul

import numpy as np

START = 0
NOISE_SAMPLES = 8
ROWS_PER_NOISE_DRAW = 32
MINIBATCH_SIZE = 1024
LEARNING_RATE = 0.1
SCORING_BATCH_SIZE = 128


def build_contexts(classes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the ``width`` classes preceding each token within its text, most recent first."""
    token_positions = np.arange(len(classes)) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    lagged_classes = [
        np.where(token_positions >= lag, np.roll(classes, lag), START)
        for lag in range(1, width + 1)
    ]
    return np.column_stack(lagged_classes)


class LogBilinearModel:
    """Weights and Adagrad accumulators share one flat ``state`` vector so replicas can be averaged."""

    def __init__(self, prior: np.ndarray, width: int, dimensions: int, seed: int):
        self.prior = prior
        self.width = width
        self.dimensions = dimensions
        n_weights = sum(math.prod(shape) for shape in self._shapes())
        self.state = np.zeros(2 * n_weights, np.float32)
        input_emb, position_matrices, output_emb, _ = self._weights()
        rng = np.random.default_rng(seed)
        input_emb[:] = rng.normal(0, 0.1, input_emb.shape)
        output_emb[:] = rng.normal(0, 0.01, output_emb.shape)
        position_matrices[:] = np.eye(dimensions)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, normalised over all classes.

        A score is a sum with one term per position, so its exponential is a product. All terms are
        precomputed with one matrix product, so the normaliser needs no per-token exponentials.
        """
        input_emb, position_matrices, output_emb, biases = self._weights()
        terms = input_emb.astype(np.float64) @ position_matrices @ output_emb.T
        terms[0] += biases + np.log(self.prior)
        terms -= terms.max(axis=2, keepdims=True)
        factors = np.exp(terms)
        normalisers = np.empty(len(targets))
        for start in range(0, len(targets), SCORING_BATCH_SIZE):
            rows = slice(start, start + SCORING_BATCH_SIZE)
            first, *rest = self._rows_of(factors, contexts[rows])
            normalisers[rows] = (
                np.vecdot(first, reduce(imul, rest)) if rest else first.sum(axis=1)
            )
        scores = sum(table[column, targets] for table, column in zip(terms, contexts.T))
        return scores - np.log(normalisers)

    def train(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one epoch in shuffled order, repeating examples to pad the last minibatch."""
        if not len(targets):
            return
        padded_size = -(-len(targets) // ROWS_PER_NOISE_DRAW) * ROWS_PER_NOISE_DRAW
        order = np.resize(rng.permutation(len(targets)), padded_size)
        noise = rng.choice(
            len(self.prior),
            (padded_size // ROWS_PER_NOISE_DRAW, NOISE_SAMPLES),
            p=self.prior,
        )
        weights, squared_grad_sums = np.split(self.state, 2)
        for start in range(0, padded_size, MINIBATCH_SIZE):
            rows = order[start : start + MINIBATCH_SIZE]
            batch_noise = noise[
                start
                // ROWS_PER_NOISE_DRAW : (start + MINIBATCH_SIZE)
                // ROWS_PER_NOISE_DRAW
            ]
            gradient = self._gradient(contexts[rows], targets[rows], batch_noise)
            squared_grad_sums += gradient * gradient
            weights += LEARNING_RATE * gradient / np.sqrt(squared_grad_sums + 1)

    def _gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the NCE log-likelihood gradient. Each group of rows shares its ``noise`` samples.

        Scores are relative to the prior, which is also the noise distribution, so the two cancel.
        """
        input_emb, position_matrices, output_emb, biases = self._weights()
        predicted = sum(self._rows_of(input_emb @ position_matrices, contexts))
        grouped = predicted.reshape(len(noise), ROWS_PER_NOISE_DRAW, -1)
        target_emb = output_emb.take(targets, axis=0)
        noise_emb = output_emb.take(noise, axis=0)
        logit_offsets = biases - np.float32(np.log(NOISE_SAMPLES))

        grad_pos = 1 - _sigmoid(
            np.einsum("ij,ij->i", predicted, target_emb) + logit_offsets[targets]
        )
        grad_neg = -_sigmoid(
            grouped @ noise_emb.transpose(0, 2, 1) + logit_offsets[noise][:, None, :]
        )
        grad_predicted = grad_pos[:, None] * target_emb + (
            grad_neg @ noise_emb
        ).reshape(predicted.shape)
        grad_projected = np.stack(
            [self._by_class(column, grad_predicted) for column in contexts.T]
        )

        scored_classes = np.concatenate([targets, noise.ravel()])
        grad_noise_emb = (grad_neg.transpose(0, 2, 1) @ grouped).reshape(
            -1, self.dimensions
        )
        gradients = [
            (grad_projected @ position_matrices.transpose(0, 2, 1)).sum(axis=0),
            input_emb.T @ grad_projected,
            self._by_class(
                scored_classes,
                np.concatenate([grad_pos[:, None] * predicted, grad_noise_emb]),
            ),
            np.bincount(
                scored_classes,
                np.concatenate([grad_pos, grad_neg.sum(axis=1).ravel()]),
                len(biases),
            ),
        ]
        return np.concatenate([grad.ravel() for grad in gradients], dtype=np.float32)

    def _by_class(self, classes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        flat_indices = classes.astype(np.intp)[:, None] * self.dimensions + np.arange(
            self.dimensions
        )
        totals = np.zeros(len(self.prior) * self.dimensions, np.float32)
        np.add.at(totals, flat_indices.ravel(), vectors.ravel())
        return totals.reshape(-1, self.dimensions)

    @staticmethod
    def _rows_of(tables: np.ndarray, contexts: np.ndarray) -> list[np.ndarray]:
        """Gather the rows of each position's table, indexed by the context classes at that position."""
        return [table.take(column, axis=0) for table, column in zip(tables, contexts.T)]

    def _shapes(self) -> list[tuple[int, ...]]:
        embedding_shape = (len(self.prior), self.dimensions)
        position_shape = (self.width, self.dimensions, self.dimensions)
        return [embedding_shape, position_shape, embedding_shape, (len(self.prior),)]

    def _weights(self) -> list[np.ndarray]:
        """Return views of the input embeddings, position matrices, output embeddings and biases."""
        views, remaining = [], self.state
        for shape in self._shapes():
            size = math.prod(shape)
            views.append(remaining[:size].reshape(shape))
            remaining = remaining[size:]
        return views


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
