"""Cluster locations by development index, GDP and density.

Clusters are defined over case report rows, so each location is weighted by its row count. All rows
of a location have the same features, so most operations can run on one weighted row per location.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    sqrt,
    struct,
    when,
)

from epilake.functions.measures import rate
from epilake.operators import kmeans
from epilake.operators.columns import (
    drop_incomplete_rows,
    first_existing_column,
    filter_valid_features,
)
from epilake.operators.joins import skew_join
from epilake.operators.kmeans import ClusterModel
from epilake.operators.lloyd import SCALED
from epilake.operators.neighbours import nearest_neighbours
from epilake.operators.scaling import WEIGHT, as_weighted_points, fit_scaling
from epilake.operators.summaries import ROW_COUNT
from epilake.plans.history import latest_reports
from epilake.plans.trusted import RATE_COUNT, join_location_summaries, prepare_cases
from epilake.runtime import checkpoint_dataframe
from epilake.schemas import DEATH_RATE, FEATURE_BY_LABEL, FEATURES, RATE

# Fixed centroids (development index, GDP, density) that keep clusters comparable across runs.
REFERENCE_CENTROIDS = (
    (0.5, 2_500, 80),
    (0.7, 12_000, 100),
    (0.8, 25_000, 2_500),
    (0.9, 45_000, 120),
)

CANDIDATE_K_VALUES = range(2, 9)


def valid_rows(joined: DataFrame) -> DataFrame:
    """Filter to rows that can be clustered: those with a case rate and all features above 0."""
    return filter_valid_features(joined, required=[RATE], positive=FEATURES)


def summarize_by_features(joined: DataFrame) -> DataFrame:
    """Group valid rows by feature values and return each group's row count and mean case rate."""
    row_count = count("*")
    by_features = valid_rows(joined).groupBy(*FEATURES)
    return by_features.agg(
        row_count.alias(ROW_COUNT), (F.sum(RATE) / row_count).alias(RATE)
    )


def build_location_points(cases: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate valid rows to one point per location, with its mean rate and row count as weight.

    The result is checkpointed because every caller reads it more than once.
    """
    locations = valid_rows(
        join_location_summaries(cases, countries, having=[RATE, *FEATURES])
    )
    columns = ["location", "continent", "population", *FEATURES, RATE]
    return checkpoint_dataframe(
        locations.select(*columns, col(RATE_COUNT).alias(WEIGHT))
    )


def expand_location_points(locations: DataFrame, cases: DataFrame) -> DataFrame:
    """Join ``build_location_points`` output back to its valid rows and compute per-row rates."""
    reports = prepare_cases(drop_incomplete_rows(cases, ["location", "total_cases"]))
    joined = skew_join(reports, locations.drop(RATE, WEIGHT), ["location"])
    return joined.withColumn(RATE, rate("total_cases", "population"))


def fit_cluster_model(points: DataFrame) -> ClusterModel:
    """Fit k-means on weighted points. The model has no centroids if there are too few rows."""
    return kmeans.fit_clusters(points, FEATURES)


def build_reference_model(points: DataFrame) -> ClusterModel:
    """Build a model from the reference centroids, with scaling fitted on ``points``."""
    return kmeans.model_from_centres(points, FEATURES, REFERENCE_CENTROIDS)


def fit_on_rows(joined: DataFrame) -> ClusterModel:
    """Run ``fit_cluster_model`` on the valid joined rows or on ``summarize_by_features`` output."""
    return fit_cluster_model(as_weighted_points(valid_rows(joined)))


def assign_row_clusters(joined: DataFrame, model: ClusterModel) -> DataFrame:
    """Return valid rows with their ``cluster`` and the scaled ``distance`` to its centroid."""
    return model.assign(valid_rows(joined)).withColumn(
        "distance", sqrt("squared_distance")
    )


def scale_features(cases: DataFrame, countries: DataFrame) -> DataFrame:
    """Return valid rows with their scaled features, case rate and ``deaths_measure``.

    ``deaths_measure`` is deaths per million, falling back to total deaths if that column is absent.
    """
    locations = build_location_points(cases, countries)
    scaled = locations.withColumn(
        SCALED, array(*fit_scaling(locations, FEATURES).columns())
    )
    deaths = col(first_existing_column(cases, [DEATH_RATE, "total_deaths"])).alias(
        "deaths_measure"
    )
    return expand_location_points(scaled, cases).select(
        "location", "continent", *_scaled(), RATE, deaths
    )


def score_rows(joined: DataFrame, model: ClusterModel) -> DataFrame:
    """Return valid rows with their scaled features, cluster and centroid, without refitting."""
    labelled = assign_row_clusters(joined, model)
    return labelled.select(
        "location", "total_cases", *_scaled(), "cluster", *_centroid_columns()
    )


def assign_location_clusters(locations: DataFrame, model: ClusterModel) -> DataFrame:
    """Return each location's valid row count, cluster and distance to the centroid."""
    return assign_row_clusters(locations, model).select(
        "location", col(WEIGHT).alias("valid_rows"), "cluster", "distance"
    )


def fit_from_reference_centroids(locations: DataFrame) -> DataFrame:
    """Run k-means from the reference centroids, avoiding random initialisation."""
    model, iterations = kmeans.refine_centres(
        locations, build_reference_model(locations)
    )
    return kmeans.cluster_costs(model.assign(locations)).select(
        "cluster",
        *_centroid_columns(),
        "row_count",
        "cost",
        lit(iterations).alias("rounds"),
    )


def compare_k_values(
    locations: DataFrame, k_values: Sequence[int] = CANDIDATE_K_VALUES
) -> DataFrame:
    """Return centroids, row counts and costs for each k, for use with the elbow method."""
    costs = kmeans.costs_for_each_k(locations, FEATURES, k_values)
    return costs.select("k", "cluster", *_centroid_columns(), "row_count", "cost")


def cluster_by_continent(locations: DataFrame) -> DataFrame:
    """Cluster locations using a separately scaled and fitted model for each continent."""
    return kmeans.cluster_per_group(locations, "continent", FEATURES).select(
        "location", "continent", col(WEIGHT).alias("valid_rows"), *_scaled(), "cluster"
    )


def compare_with_peers(
    cases: DataFrame, countries: DataFrame, num_peers: int = 5
) -> DataFrame:
    """Compare each valid location's latest case rate with its nearest neighbours by features."""
    locations = build_location_points(cases, countries)
    latest = latest_reports(drop_incomplete_rows(cases, ["total_cases"]))
    scaled = locations.withColumns(
        dict(zip(FEATURES, fit_scaling(locations, FEATURES).columns()))
    )
    current = scaled.join(latest, "location").withColumn(
        RATE, rate("total_cases", "population")
    )
    points = checkpoint_dataframe(current.select("location", RATE, *FEATURES))
    return nearest_neighbours(points, FEATURES, "location", num_peers).selectExpr(
        "location",
        "rank AS peer_rank",
        "neighbour.location AS peer",
        "distance",
        RATE,
        f"neighbour.{RATE} AS peer_{RATE}",
    )


def detect_cluster_drift(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Fit on ``previous``, refit on ``current``, and return the locations whose cluster changed.

    ``change`` is "moved", or "entered" or "left" for a location clustered in only one dataset. The
    refit is warm-started from the previous centroids, so cluster IDs stay stable and reassignments
    reflect changes in the data rather than a new initialisation reaching another local optimum.
    """
    model = fit_cluster_model(previous)
    old = _cluster_assignments(previous, model, "old")
    new = _cluster_assignments(current, kmeans.refit_clusters(current, model), "new")

    before = col("previous_cluster")
    after = col("current_cluster")
    change = (
        when(before.isNull(), "entered").when(after.isNull(), "left").otherwise("moved")
    )
    return (
        old.join(new, "location", "full")
        .select(
            "location",
            coalesce("new.continent", "old.continent").alias("continent"),
            col("old.cluster").alias("previous_cluster"),
            col("new.cluster").alias("current_cluster"),
        )
        .filter(~before.eqNullSafe(after))
        .withColumn("change", change)
    )


def _cluster_assignments(
    locations: DataFrame, model: ClusterModel, alias: str
) -> DataFrame:
    """Return each location with its continent and cluster in a struct named ``alias``."""
    return model.assign(locations).select(
        "location", struct("continent", "cluster").alias(alias)
    )


def _scaled() -> list[Column]:
    return [
        expr(f"{SCALED}[{i}] AS {label}_scaled")
        for i, label in enumerate(FEATURE_BY_LABEL)
    ]


def _centroid_columns() -> list[Column]:
    return [
        expr(f"centre[{i}] AS centre_{label}")
        for i, label in enumerate(FEATURE_BY_LABEL)
    ]
