"""Binary quantisation of unit vectors and an inverted multi-index for nearest-neighbour search.

Each vector is centred, randomly rotated and encoded as one sign bit per dimension. Dividing by the
alignment between the code and the vector makes the code's inner product with any other vector an
unbiased estimate of the true one, with an error bound that needs only that stored factor (Gao and
Long, "RaBitQ", 2024). A cell is a pair of centroids, one for each half of the dimensions, so small
codebooks give millions of cells (Babenko and Lempitsky, "The Inverted Multi-Index", 2012).
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from epilake.llm.vectors import centre_proximity_scores, fit_centres

_CODE_WORD_BITS = 64
_SAMPLE_ROWS_PER_CENTRE, _TRIAL_ROWS = 16, 2000


@dataclass(frozen=True)
class Quantiser:
    """Binary quantiser that subtracts ``mean`` and rotates into a multiple of 64 dimensions."""

    mean: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> "Quantiser":
        """Fit a quantiser centred on the mean of a sample of unit vectors."""
        num_bits = math.ceil(sample.shape[1] / _CODE_WORD_BITS) * _CODE_WORD_BITS
        gaussian_matrix = np.random.default_rng(seed).normal(
            size=(num_bits, sample.shape[1])
        )
        q, r = np.linalg.qr(gaussian_matrix)
        rotation = (q * np.sign(np.diag(r))).T
        return cls(sample.mean(axis=0), rotation.astype(np.float32))

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Centre and rotate the vectors."""
        return (unit_vectors - self.mean) @ self.rotation

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bit-packed code and estimator factors (scale, offset, error)."""
        rotated = self.rotate(unit_vectors)
        squared_norms = (rotated**2).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norms, l1_norms, out=np.zeros_like(l1_norms), where=l1_norms > 0
        )
        num_bits = rotated.shape[1]
        error = np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
        )
        factors = np.column_stack([scale, self._offset(unit_vectors), error])
        return np.packbits(rotated > 0, axis=1), factors

    def estimate(
        self,
        codes: np.ndarray,
        factors: np.ndarray,
        unit_vectors: np.ndarray,
        confidence: float = 0,
    ) -> np.ndarray:
        """Estimate each code-vector cosine similarity, plus ``confidence`` times the error term."""
        scale, offset, error = factors.T
        signs = 2 * np.unpackbits(codes, axis=1).astype(np.float32) - 1
        code_terms = [
            signs * scale[:, None],
            confidence * error,
            offset,
            np.ones_like(offset),
        ]
        rotated = self.rotate(unit_vectors)
        query_offset = self._offset(unit_vectors)
        query_terms = [
            rotated,
            np.linalg.norm(rotated, axis=1),
            np.ones_like(query_offset),
            query_offset,
        ]
        return np.column_stack(code_terms) @ np.column_stack(query_terms).T

    def _offset(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's term of the inner product correction for mean centring."""
        return unit_vectors @ self.mean - self.mean @ self.mean / 2


@dataclass(frozen=True)
class CellIndex:
    """Inverted multi-index with centroids for each half of the rotated space and a probe count."""

    halves: tuple[np.ndarray, np.ndarray]
    probes: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        quantiser: Quantiser,
        num_cells: float,
        threshold: float,
        recall: float,
    ) -> "CellIndex":
        """Fit an index of about ``num_cells`` cells and tune the probe count to reach ``recall``.

        Recall is measured on worst-case pairs: sample vectors and synthetic neighbours in a random
        direction, with a cosine similarity of exactly ``threshold``.
        """
        num_centroids = max(
            min(round(math.sqrt(num_cells)), len(sample) // _SAMPLE_ROWS_PER_CENTRE), 1
        )
        subspaces = np.hsplit(quantiser.rotate(sample), 2)
        index = cls(
            tuple(fit_centres(subspace, num_centroids) for subspace in subspaces),
            probes=1,
        )

        queries = np.resize(sample, (_TRIAL_ROWS, sample.shape[1]))
        orthogonal = np.random.default_rng(0).normal(size=queries.shape)
        orthogonal -= queries * (orthogonal * queries).sum(axis=1, keepdims=True)
        neighbours = threshold * queries + math.sqrt(
            1 - threshold**2
        ) * normalise_rows(orthogonal)
        while index.probes < num_centroids**2:
            left, right = (
                index.cells(quantiser.rotate(vectors))
                for vectors in (queries, neighbours)
            )
            if (
                np.mean(((left == right[:, :1]) | (right == left[:, :1])).any(axis=1))
                >= recall
            ):
                break
            index = replace(
                index,
                probes=min(index.probes + index.probes // 4 + 1, num_centroids**2),
            )
        return index

    def cells(self, rotated: np.ndarray) -> np.ndarray:
        """Return each vector's cells to probe, nearest first. The first is its assigned cell."""
        scores = [
            centre_proximity_scores(*pair)
            for pair in zip(np.hsplit(rotated, 2), self.halves)
        ]
        top_centroids = [
            np.argsort(-score, axis=1, kind="stable")[:, : self.probes]
            for score in scores
        ]
        # The pair of the i-th and j-th nearest centroids is at best the (i * j)-th nearest cell.
        ranks = np.arange(1, top_centroids[0].shape[1] + 1)
        rank_pairs = np.nonzero(np.outer(ranks, ranks) <= self.probes)
        left, right = (
            ids[:, columns] for ids, columns in zip(top_centroids, rank_pairs)
        )
        cell_scores = np.take_along_axis(scores[0], left, 1) + np.take_along_axis(
            scores[1], right, 1
        )
        nearest = np.argsort(-cell_scores, axis=1, kind="stable")[:, : self.probes]
        return np.take_along_axis(left * len(self.halves[1]) + right, nearest, 1)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to float64 and scale by powers of two to avoid overflow or underflow on squaring."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    return np.ldexp(vectors.astype(np.float64), -exponents)


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Return L2-normalised rows as float32. Zero rows stay zero."""
    scaled = rescale_rows(vectors)
    return (
        scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)
    ).astype("f4")
