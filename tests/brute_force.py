"""Brute-force, single-machine reference implementations of the numerical operators."""

import numpy as np
import pandas as pd

from epilake.queries.shared_sql import WITH_TABLES
from tests.comparison import run_sql

FEATURE_LABELS = ["hdi", "gdp", "density"]


def table(name: str, data_dir: str) -> pd.DataFrame:
    """Load a cleaned table defined in the shared SQL, such as ``joined`` or ``valid``."""
    return run_sql(f"{WITH_TABLES} SELECT * FROM {name}", data_dir).to_pandas()


def scale_factors(points: np.ndarray) -> np.ndarray:
    """Return each column's inverse sample standard deviation, or 0 for a constant column."""
    return np.array([1 / x.std(ddof=1) if x.min() < x.max() else 0.0 for x in points.T])


def scaled(valid_df: pd.DataFrame) -> np.ndarray:
    """Return the scaled feature matrix for a DataFrame of valid rows."""
    points = valid_df[FEATURE_LABELS].to_numpy()
    return points * scale_factors(points)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between two sets of points."""
    return ((points[:, None, :] - other_points[None, :, :]) ** 2).sum(axis=2)


def lloyd(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, int]:
    """Run Lloyd's k-means from ``centroids``; return the final centroids and iteration count."""
    for iteration in range(1, 21):
        labels = squared_distances(points, centroids).argmin(axis=1)
        updated = np.array(
            [
                points[labels == n].mean(axis=0) if n in labels else c
                for n, c in enumerate(centroids)
            ]
        )
        max_shift, centroids = (
            np.linalg.norm(updated - centroids, axis=1).max(),
            updated,
        )
        if max_shift <= 1e-4:
            break
    return centroids, iteration


def assert_converged(points: np.ndarray, labels: np.ndarray, k: int) -> None:
    """Assert that all possible clusters are used and another iteration cuts cost by at most 2%."""
    num_clusters = min(k, len(np.unique(points, axis=0)))
    assert sorted(set(labels)) == list(range(num_clusters))
    centroids = np.array(
        [points[labels == n].mean(axis=0) for n in range(num_clusters)]
    )
    cost = ((points - centroids[labels]) ** 2).sum()
    assert squared_distances(points, centroids).min(axis=1).sum() >= 0.98 * cost - 1e-12


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each point's silhouette score, using squared Euclidean distance."""
    scores = []
    for distances, label in zip(squared_distances(points, points), labels):
        num_peers = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(num_peers, 1)
        inter_dist = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if num_peers
            else 0.0
        )
    return np.array(scores)


def least_squares(features: np.ndarray, target: np.ndarray) -> list[float | None]:
    """Return the OLS intercept, coefficients and R squared; all None without a unique solution."""
    design = np.column_stack([np.ones(len(target)), features])
    scales = np.abs(design).max(axis=0)
    solution, _, rank, _ = np.linalg.lstsq(design / scales, target, rcond=1e-9)
    if rank < design.shape[1]:
        return [None] * (design.shape[1] + 1)
    ss_residual = ((design / scales @ solution - target) ** 2).sum()
    ss_total = ((target - target.mean()) ** 2).sum()
    return [
        *(solution / scales),
        1 - ss_residual / ss_total if target.min() < target.max() else None,
    ]
