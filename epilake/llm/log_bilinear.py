"""A log-bilinear language model over integer token ids, implemented in NumPy.

The input embeddings of the context tokens are multiplied by position-specific matrices and summed
into a predicted embedding. Its dot product with a token's output embedding, plus a bias, is the
token's log-probability gain over its unigram frequency. Training uses noise-contrastive estimation
(NCE) with unigram noise, which avoids normalising over the vocabulary (Mnih and Teh, "A Fast
and Simple Algorithm for Training Neural Probabilistic Language Models", 2012).
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from epilake.llm.batches import concatenated_ranges
from epilake.llm.vectors import centre_proximity_scores, fit_centres

# End-of-text token, also used to left-pad the context at the start of a text.
BOUNDARY = 0
_BATCH, _GROUP = 1024, 8


@dataclass(frozen=True)
class Contexts:
    """Sliding windows that pair each target token with the ``width`` tokens preceding it."""

    windows: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, token_ids: np.ndarray, offsets: np.ndarray, width: int) -> "Contexts":
        """Build context windows that never cross the text boundaries given by ``offsets``."""
        padded = np.insert(token_ids, np.repeat(offsets[:-1], width), BOUNDARY)
        starts = offsets[:-1] + width * np.arange(len(offsets) - 1)
        rows = concatenated_ranges(starts, np.diff(offsets))
        return cls(sliding_window_view(padded, width + 1), rows)

    def batch(self, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the context ids and target ids of the mini-batch beginning at ``start``."""
        windows = self.windows[self.rows[start : start + _BATCH]].astype(np.intp)
        return windows[:, :-1], windows[:, -1]


@dataclass(frozen=True)
class Network:
    """Model weights, stored in one flat array so they are easy to average across tasks."""

    weights: np.ndarray
    symbols: int
    width: int
    dimensions: int

    @classmethod
    def untrained(
        cls, vocab_size: int, width: int, dimensions: int, seed: int
    ) -> "Network":
        """Initialise a network with zero output embeddings, so it initially ignores the context."""
        size = vocab_size * (2 * dimensions + 1) + width * dimensions**2
        network = cls(np.zeros(size, np.float32), vocab_size, width, dimensions)
        input_emb, projection, _ = network.parts(network.weights)
        input_emb[:] = np.random.default_rng(seed).normal(0, 0.1, input_emb.shape)
        projection[:] = np.tile(np.eye(dimensions), (width, 1)) / np.sqrt(width)
        return network

    def parts(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of input embeddings, stacked projections and output embeddings with bias."""
        splits = np.cumsum(
            [self.symbols * self.dimensions, self.width * self.dimensions**2]
        )
        input_emb, projection, output_emb = np.split(weights, splits)
        emb_shape = (self.symbols, -1)
        projection = projection.reshape(-1, self.dimensions)
        return input_emb.reshape(emb_shape), projection, output_emb.reshape(emb_shape)

    def trained(
        self, contexts: Contexts, learning_rate: float, seed: int
    ) -> np.ndarray:
        """Run one shuffled epoch of Adagrad on the NCE loss and return the updated weights.

        Uses in-batch negatives: rows form small groups, and each row's negatives are the other
        rows' targets. After shuffling these follow the unigram distribution, and each token gets
        its positive and negative updates in the same step.
        """
        weights = self.weights.copy()
        input_emb, projection, output_emb = self.parts(weights)
        input_opt, proj_opt, output_opt = (
            _Adagrad(p, learning_rate) for p in self.parts(weights)
        )
        rows = np.random.default_rng(seed).permutation(contexts.rows)
        shuffled = Contexts(
            contexts.windows, np.resize(rows, len(rows) + -len(rows) % _GROUP)
        )
        labels = np.eye(_GROUP, dtype=np.float32)
        group_shape = (-1, _GROUP, output_emb.shape[1])
        for start in range(0, len(rows), _BATCH):
            context_ids, targets = shuffled.batch(start)
            context = input_emb.take(context_ids, axis=0).reshape(len(targets), -1)
            predicted = _append_bias_term(context @ projection).reshape(group_shape)
            candidates = output_emb.take(targets, axis=0).reshape(group_shape)
            errors = labels - _true_sample_probability(predicted @ candidates.mT)

            grad = (errors @ candidates).reshape(len(targets), -1)[:, :-1]
            input_opt.ascend(
                context_ids.ravel(), (grad @ projection.T).reshape(context_ids.size, -1)
            )
            proj_opt.ascend(np.arange(len(projection)), context.T @ grad)
            output_opt.ascend(
                targets, (errors.mT @ predicted).reshape(len(targets), -1)
            )
        return weights


class NormalisedNetwork:
    """A trained network with output embeddings quantised to ``classes`` k-means centroids.

    The softmax normaliser then has one term per class, so it can be computed exactly.
    """

    def __init__(self, network: Network, frequencies: np.ndarray, classes: int):
        self.width = network.width
        self._inputs, self._mixing, output_emb = network.parts(network.weights)
        self._centres = fit_centres(output_emb, classes, frequencies)
        self._class_of = centre_proximity_scores(output_emb, self._centres).argmax(
            axis=1
        )
        self._shares = np.bincount(
            self._class_of, frequencies, len(self._centres)
        ).astype("f4")

    def gains(self, contexts: Contexts) -> np.ndarray:
        """Return ``ln(P(token | context) / P(token))`` for each target token."""
        gains = np.empty(len(contexts.rows))
        for start in range(0, len(gains), _BATCH):
            context_ids, targets = contexts.batch(start)
            context = self._inputs.take(context_ids, axis=0).reshape(len(targets), -1)
            logits = _append_bias_term(context @ self._mixing) @ self._centres.T
            logits -= logits.max(axis=1, keepdims=True)
            target_logits = logits[np.arange(len(targets)), self._class_of[targets]]
            gains[start : start + _BATCH] = target_logits - np.log(
                np.exp(logits, logits) @ self._shares
            )
        return gains


class _Adagrad:
    """Row-wise Adagrad optimiser that applies sparse updates to a matrix in place."""

    def __init__(self, matrix: np.ndarray, learning_rate: float):
        self._matrix = matrix
        self._rate = np.float32(learning_rate)
        self._squares = np.ones(len(matrix), np.float32)
        self._slots = np.empty(len(matrix), np.intp)

    def ascend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Apply one gradient ascent step, summing the gradients of duplicate row indices."""
        unique_rows = np.flatnonzero(np.bincount(rows))
        num_cols = gradients.shape[1]
        self._slots[unique_rows] = np.arange(len(unique_rows)) * num_cols
        sums = np.zeros((len(unique_rows), num_cols), np.float32)
        flat_indices = self._slots[rows][:, None] + np.arange(num_cols)
        np.add.at(sums.ravel(), flat_indices.ravel(), gradients.ravel())
        self._squares[unique_rows] += np.einsum("ij,ij->i", sums, sums)
        self._matrix[unique_rows] += (
            sums * (self._rate / np.sqrt(self._squares[unique_rows]))[:, None]
        )


def _append_bias_term(vectors: np.ndarray) -> np.ndarray:
    """Append a column of ones so that dot products include the bias."""
    return np.column_stack([vectors, np.ones(len(vectors), np.float32)])


def _true_sample_probability(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + (_GROUP - 1) * np.exp(-np.maximum(scores, -30)))
