"""Euclidean k-means on scaled features: fit models and assign rows to clusters.

Training uses weighted points (see ``scaling``), so even a location with a third of all rows is a
single point. Fitted cluster ids follow the sort order of the centres, making reruns comparable.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, explode, lit

from epilake.functions.literals import nested_literal
from epilake.operators.lloyd import SCALED, Centres, PointSets, with_nearest_centre
from epilake.operators.scaling import (
    MODEL,
    WEIGHT,
    Scaling,
    fit_scaling,
    fit_scalings,
    scale_by_model,
)
from epilake.runtime import cached, checkpoint_dataframe

# Maximum number of groups whose centres are embedded in one query plan; the rest run in batches.
MODELS_PER_PASS = 1_000


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters and stopping criteria.

    Fitting stops once an iteration's relative cost reduction is at most ``min_gain``. Refinement
    from given centres stops once no centre moves further than ``tolerance``. Data with fewer than
    ``min_rows`` rows is not clustered.
    """

    k: int = 4
    seed: int = 42
    max_iterations: int = 20
    tolerance: float = 1e-4
    min_gain: float = 0.005
    min_rows: int = 11


DEFAULT_SETTINGS = KMeansSettings()


@dataclass(frozen=True)
class ClusterModel:
    """Feature scaling parameters and cluster centres in scaled units.

    A model fitted on too few rows has no centres, and its ``assign`` returns no rows.
    """

    scaling: Scaling
    centres: Centres

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``scaled``, ``cluster``, ``centre`` and ``squared_distance``. Supports streaming."""
        scaled = df.withColumn(SCALED, array(*self.scaling.columns()))
        centres = nested_literal(self.centres, "array<array<double>>")
        assigned = with_nearest_centre(scaled, centres, len(self.scaling.features))
        return assigned if self.centres else assigned.filter(col("cluster").isNotNull())


def model_from_centres(
    points: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]]
) -> ClusterModel:
    """Build a model from centres in unscaled feature units. Only the scaling is fitted."""
    scaling = fit_scaling(points, features)
    return ClusterModel(
        scaling, tuple(map(scaling.scale, centres)) if scaling.rows else ()
    )


def fit_clusters(
    points: DataFrame,
    features: Sequence[str],
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> ClusterModel:
    """Fit the scaling and ``k`` non-empty clusters, or one per distinct point if there are fewer.

    Initialisation uses weighted, hash-based sampling of the points, so the steps and the result
    are independent of data size, partitioning and row order.
    """
    distinct_points = checkpoint_dataframe(
        points.groupBy(*features).agg(F.sum(WEIGHT).alias(WEIGHT))
    )
    scaling = fit_scaling(distinct_points, features)
    if scaling.rows < settings.min_rows:
        return ClusterModel(scaling, ())
    point_sets = _build_shared_point_sets(
        _as_single_model(distinct_points, features), scaling
    )
    return ClusterModel(scaling, _fit_each_model(point_sets, [0], settings)[0])


def refit_clusters(
    points: DataFrame,
    previous: ClusterModel,
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> ClusterModel:
    """Fit new points, warm-starting from the ``previous`` model's centres if it has any."""
    features = previous.scaling.features
    if not previous.centres:
        return fit_clusters(points, features, settings)
    initial_model = model_from_centres(
        points, features, list(map(previous.scaling.unscale, previous.centres))
    )
    return refine_centres(points, initial_model, settings)[0]


def refine_centres(
    points: DataFrame,
    initial_model: ClusterModel,
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> tuple[ClusterModel, int]:
    """Run k-means from a model's centres and return the refined model and the iteration count.

    Cluster ids are preserved, and the centre of an empty cluster is left unchanged.
    """
    if initial_model.scaling.rows < settings.min_rows:
        return ClusterModel(initial_model.scaling, ()), 0
    centres = initial_model.centres
    iterations = 0
    max_shift = math.inf
    with cached(
        _as_single_model(points, initial_model.scaling.features)
    ) as cached_points:
        point_sets = _build_shared_point_sets(cached_points, initial_model.scaling)
        while max_shift > settings.tolerance and iterations < settings.max_iterations:
            new_centres = point_sets.assign({0: centres})[0].moved
            max_shift = max(map(math.dist, centres, new_centres))
            centres, iterations = new_centres, iterations + 1
    return ClusterModel(initial_model.scaling, centres), iterations


def cluster_costs(assigned: DataFrame, *by: str) -> DataFrame:
    """Return each cluster's ``centre``, ``row_count`` and weighted squared-distance ``cost``."""
    return assigned.groupBy(*by, "cluster", "centre").agg(
        F.sum(WEIGHT).alias("row_count"),
        F.sum(col(WEIGHT) * col("squared_distance")).alias("cost"),
    )


def costs_for_each_k(
    points: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return ``cluster_costs`` for each ``k`` in ``k_values``, fitting all models in shared passes.

    There is no iteration limit, since costs are only comparable after convergence.
    """
    with cached(_as_single_model(points, features)) as cached_points:
        scaling = fit_scaling(cached_points, features)
        base_sets = _build_shared_point_sets(cached_points, scaling)
        sets_per_k = PointSets(
            base_sets.df.withColumn(MODEL, explode(lit(list(k_values)))), features
        )
        centres = {}
        if scaling.rows >= settings.min_rows:
            outline = base_sets.outline([0], settings.seed)[0]
            initial_centres = {
                k: outline.best_start(k, settings.seed) for k in k_values
            }
            k_by_model = {k: k for k in k_values}
            centres = sets_per_k.converge(
                initial_centres, k_by_model, settings.seed, settings.min_gain, math.inf
            )
    return cluster_costs(sets_per_k.label(centres), MODEL).withColumnRenamed(MODEL, "k")


def cluster_per_group(
    points: DataFrame,
    by: str,
    features: Sequence[str],
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Scale and cluster each group independently, adding ``scaled`` and ``cluster`` columns.

    Groups with a null key or too few rows are dropped. All groups share the same distributed
    passes over the points, so no group is collected into a single task.
    """
    eligible_groups = (
        points.groupBy(by)
        .agg(F.sum(WEIGHT).alias("rows"))
        .filter(col(by).isNotNull() & (col("rows") >= settings.min_rows))
    )
    empty_df = points.limit(0).withColumns({SCALED: array(lit(0.0)), "cluster": lit(0)})
    batch_results = [empty_df]
    for groups in batched(
        (row[by] for row in eligible_groups.toLocalIterator()), MODELS_PER_PASS
    ):
        model_id = (array_position(lit(list(groups)), col(by)) - 1).cast("int")
        with cached(
            points.withColumn(MODEL, model_id).filter(col(MODEL) >= 0)
        ) as cached_points:
            labelled = _cluster_each_model(cached_points, features, settings)
            batch_results.append(
                checkpoint_dataframe(labelled.select(*empty_df.columns))
            )
    return reduce(DataFrame.unionByName, batch_results)


def _as_single_model(points: DataFrame, features: Sequence[str]) -> DataFrame:
    return points.select(*features, WEIGHT, lit(0).alias(MODEL))


def _build_shared_point_sets(points: DataFrame, scaling: Scaling) -> PointSets:
    """Build training data that uses the same scaling for all models."""
    return PointSets(
        points.withColumn(SCALED, array(*scaling.columns())), scaling.features
    )


def _cluster_each_model(
    points: DataFrame, features: Sequence[str], settings: KMeansSettings
) -> DataFrame:
    scalings = fit_scalings(points, features)
    scaled = points.withColumn(SCALED, array(*scale_by_model(scalings, features)))
    point_sets = PointSets(scaled, features)
    return point_sets.label(_fit_each_model(point_sets, scalings, settings))


def _fit_each_model(
    point_sets: PointSets, model_ids: Iterable[int], settings: KMeansSettings
) -> dict[int, Centres]:
    k, seed = settings.k, settings.seed
    initial_centres = {
        model_id: outline.best_start(k, seed)
        for model_id, outline in point_sets.outline(model_ids, seed).items()
    }
    k_by_model = dict.fromkeys(initial_centres, k)
    return point_sets.converge(
        initial_centres, k_by_model, seed, settings.min_gain, settings.max_iterations
    )
