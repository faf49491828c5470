"""Helpers for embedding columns and their NumPy matrix representations."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

from epilake.llm.batches import value_lengths


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and has no null, NaN or infinite components."""
    finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(finite, lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to ``width`` (default: the largest dimension)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = value_lengths(vectors)
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), width or lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def centre_proximity_scores(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Score each point against each centre. For a given point, nearer centres score higher."""
    return points @ centres.T - (centres**2).sum(axis=1) / 2


def fit_centres(
    points: np.ndarray, k: int, weights: np.ndarray | None = None, iterations: int = 12
) -> np.ndarray:
    """Fit up to ``k`` k-means centres to a bounded set of ``points``, using a fixed seed."""
    weights = np.ones(len(points)) if weights is None else weights
    probabilities = weights / weights.sum()
    initial_idx = np.random.default_rng(0).choice(
        len(points), min(k, len(points)), False, probabilities
    )
    centres = points[initial_idx]
    for _ in range(iterations):
        chunks = np.array_split(points, len(points) * len(centres) // (1 << 22) + 1)
        labels = np.concatenate(
            [centre_proximity_scores(chunk, centres).argmax(axis=1) for chunk in chunks]
        )
        total_weights = np.bincount(labels, weights, len(centres))
        sums = np.array(
            [np.bincount(labels, weights * axis, len(centres)) for axis in points.T]
        ).T
        centres[total_weights > 0] = (
            sums[total_weights > 0] / total_weights[total_weights > 0, None]
        )
    return centres
