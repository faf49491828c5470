"""k-means (Lloyd's algorithm) as Spark aggregations, for features MLlib's ``KMeans`` lacks.

Supports weighted, partition-independent initialisation, user-supplied initial centres, and
fitting multiple models per pass over the data. Points stay on the executors. Centres are embedded
in the query plan as a literal, and one row per model and cluster is collected to the driver.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, get, lit, xxhash64

from epilake.functions.literals import lookup_literal, quoted
from epilake.operators.scaling import MODEL, WEIGHT, Point

# Array column containing a row's scaled features.
SCALED = "scaled"

# Initial centres are chosen from at most _SAMPLING_PASSES * _SAMPLES_PER_PASS candidate clusters.
_SAMPLING_PASSES = 3
_SAMPLES_PER_PASS = 12
_START_ATTEMPTS, _START_ROUNDS = 20, 5

Centres = tuple[Point, ...]


def with_nearest_centre(df: DataFrame, centres: Column, dimensions: int) -> DataFrame:
    """Add the ``cluster``, ``centre`` and ``squared_distance`` of the centre nearest to ``scaled``.

    ``centres`` is an array. Ties go to the lowest index; with no centres, all three are null.
    """
    distance_sql = " + ".join(
        f"pow({SCALED}[{d}] - c[{d}], 2)" for d in range(dimensions)
    )
    nearest_cols = {
        "squared_distance": expr("array_min(_distances)"),
        "cluster": expr("int(array_position(_distances, array_min(_distances))) - 1"),
    }
    return (
        df.withColumn("_centres", centres)
        .withColumn("_distances", expr(f"transform(_centres, c -> {distance_sql})"))
        .withColumns(nearest_cols)
        .withColumn("centre", get(centres, "cluster"))
        .drop("_centres", "_distances")
    )


@dataclass(frozen=True)
class AssignmentStats:
    """One model's assignment result: ``rows``, ``mean`` and ``cost`` per non-empty cluster."""

    centres: Centres
    clusters: Mapping[int, Row]

    @property
    def cost(self) -> float:
        """The sum of squared distances from each row to its assigned centre."""
        return sum(cluster.cost for cluster in self.clusters.values())

    @property
    def occupied(self) -> Centres:
        """The centres of the non-empty clusters."""
        return tuple(self.centres[cluster_id] for cluster_id in self.clusters)

    @property
    def moved(self) -> Centres:
        """The centres updated to their cluster means; empty clusters keep their centre."""
        means = {index: tuple(cluster.mean) for index, cluster in self.clusters.items()}
        return tuple(
            means.get(index, centre) for index, centre in enumerate(self.centres)
        )

    def best_start(self, k: int, seed: int) -> Centres:
        """Return up to ``k`` centres from the best weighted k-means++ run on the cluster means."""
        means = np.array([cluster.mean for cluster in self.clusters.values()])
        weights = np.array([cluster.rows for cluster in self.clusters.values()])
        costs = weights * ((means[:, None] - means) ** 2).sum(axis=2)
        rng = np.random.default_rng(seed)

        def sample_centre_indices() -> list[int]:
            indices, scores = [], weights
            while len(indices) < k and scores.sum() > 0:
                indices.append(rng.choice(len(scores), p=scores / scores.sum()))
                scores = costs[indices].min(axis=0)
            return indices

        def run_lloyd(centres: np.ndarray) -> tuple[float, np.ndarray]:
            for _ in range(_START_ROUNDS):
                distances = ((means[:, None] - centres) ** 2).sum(axis=2)
                members = weights * (
                    distances.argmin(axis=1) == np.arange(len(centres))[:, None]
                )
                used = members.any(axis=1)
                centres[used] = (
                    members[used] @ means / members[used].sum(axis=1, keepdims=True)
                )
            # Use single precision so Spark's summation order can't break ties between equal costs.
            return np.float32(weights @ distances.min(axis=1)), centres

        runs = [
            run_lloyd(means[sample_centre_indices()]) for _ in range(_START_ATTEMPTS)
        ]
        return tuple(map(tuple, min(runs, key=lambda run: run[0])[1].tolist()))


@dataclass(frozen=True)
class PointSets:
    """Training points for multiple models: features, ``model``, ``scaled`` and ``weight``."""

    df: DataFrame
    features: Sequence[str]

    def label(self, centres: Mapping[int, Centres]) -> DataFrame:
        """Return the given models' points, each labelled with its model's nearest centre."""
        centres_col = lookup_literal(centres, "array<array<double>>", MODEL)
        return with_nearest_centre(
            self.df.filter(centres_col.isNotNull()), centres_col, len(self.features)
        )

    def assign(self, centres: Mapping[int, Centres]) -> dict[int, AssignmentStats]:
        """Assign each point to its nearest centre and compute cluster statistics in one pass."""
        mean_sql = ", ".join(
            f"sum({WEIGHT} * {SCALED}[{d}]) / sum({WEIGHT})"
            for d in range(len(self.features))
        )
        stats_df = (
            self.label(centres)
            .groupBy(MODEL, "cluster")
            .agg(
                expr(f"sum({WEIGHT}) AS rows"),
                expr(f"array({mean_sql}) AS mean"),
                expr(f"sum({WEIGHT} * squared_distance) AS cost"),
            )
        )
        clusters = {model: {} for model in centres}
        for row in sorted(stats_df.collect()):
            clusters[row[MODEL]][row.cluster] = row
        return {
            model: AssignmentStats(centres[model], clusters[model]) for model in centres
        }

    def outline(self, models: Iterable[int], seed: int) -> dict[int, AssignmentStats]:
        """Summarise each model's points as a few dozen candidate clusters for initialisation.

        Follows scalable k-means++ (Bahmani et al., 2012): the number of passes is independent of k.
        """
        centres = dict.fromkeys(models, ())
        for _ in range(_SAMPLING_PASSES):
            centres = self._draw(centres, _SAMPLES_PER_PASS, seed)
        return self.assign(centres)

    def converge(
        self,
        initial_centres: Mapping[int, Centres],
        k_by_model: Mapping[int, int],
        seed: int,
        tolerance: float,
        max_iterations: float,
    ) -> dict[int, Centres]:
        """Iterate each model until a step's relative cost reduction is at most ``tolerance``.

        Returns the centres from before that step, since the bound was measured for them. Missing
        centres and those of empty clusters are resampled, so each model ends with the number of
        non-empty clusters given in ``k_by_model``, or with one per distinct point.
        """
        pending = self._top_up(initial_centres, k_by_model, seed)
        previous_by_model = {}
        final_centres = {}
        iterations = Counter()
        while pending:
            updated, to_reseed = {}, {}
            for model, current in self.assign(pending).items():
                previous = previous_by_model.pop(model, None)
                if (
                    previous
                    and previous.cost - current.cost <= tolerance * previous.cost
                ):
                    final_centres[model] = previous.centres
                elif len(current.occupied) < len(current.centres):
                    to_reseed[model] = current.occupied
                elif iterations[model] >= max_iterations or not math.isfinite(
                    current.cost
                ):
                    final_centres[model] = current.centres
                else:
                    previous_by_model[model], updated[model] = current, current.moved
                    iterations[model] += 1
            pending = updated | self._top_up(to_reseed, k_by_model, seed)
        return {
            model: tuple(sorted(centres)) for model, centres in final_centres.items()
        }

    def _top_up(
        self, centres: Mapping[int, Centres], k_by_model: Mapping[int, int], seed: int
    ) -> dict[int, Centres]:
        """Add centres one at a time until each model has k centres or one per distinct point."""
        centres = dict(centres)
        while incomplete := {
            m: existing
            for m, existing in centres.items()
            if len(existing) < k_by_model[m]
        }:
            extended = self._draw(incomplete, 1, seed)
            if extended == incomplete:
                break
            centres |= extended
        return centres

    def _draw(
        self, centres: Mapping[int, Centres], count: int, seed: int
    ) -> dict[int, Centres]:
        """Sample up to ``count`` points per model in one pass and append them to its centres.

        Points are hashed into ``count`` buckets. Taking the smallest exponential key in each bucket
        samples a point with probability proportional to weight times squared distance. The random
        numbers are hashes of the unscaled features, so the sample is independent of row order and
        partitioning.
        """
        num_centres = lookup_literal(
            {model: len(existing) for model, existing in centres.items()}, "int", MODEL
        )
        point_hash = xxhash64(*map(quoted, self.features), lit(seed), num_centres)
        uniform_sql = f"(shiftrightunsigned(_ticket, 12) + 0.5D) / {2**52}"
        sampling_key = expr(
            f"try_divide(-ln({uniform_sql}), {WEIGHT} * coalesce(squared_distance, 1))"
        )
        sample_sql = ", ".join(
            f"min_by({SCALED}[{d}], _time)" for d in range(len(self.features))
        )
        samples_df = (
            self.label(centres)
            .withColumn("_ticket", point_hash)
            .withColumn("_time", sampling_key)
            .groupBy(MODEL, expr(f"pmod(_ticket, {count})"))
            .agg(expr(f"array({sample_sql}) AS point"))
            .filter("point[0] IS NOT NULL")
        )
        extended = dict(centres)
        for model, _, point in sorted(samples_df.collect()):
            extended[model] += (tuple(point),)
        return extended
