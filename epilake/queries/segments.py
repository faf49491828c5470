"""Location clustering: reference centroids, fitted and per-continent models, and cluster drift."""

from pyspark.sql import DataFrame, SparkSession

from epilake.operators.silhouette import cluster_silhouettes
from epilake.plans import segments
from epilake.plans.reports import cluster_summary
from epilake.plans.trusted import joined_rows
from epilake.queries.inputs import Inputs
from epilake.queries.shared_sql import WITH_TABLES
from epilake.runtime import new_work_folder
from epilake.sources.models import load_model, save_model

# CTEs for the feature scaling factors and the nearest reference centroid of each location that is
# eligible for clustering.
WITH_NEAREST_CENTROID = f"""{WITH_TABLES},
scaling AS (
    SELECT [CASE WHEN count(DISTINCT hdi) > 1 THEN 1 / stddev_samp(hdi) ELSE 0 END,
            CASE WHEN count(DISTINCT gdp) > 1 THEN 1 / stddev_samp(gdp) ELSE 0 END,
            CASE WHEN count(DISTINCT density) > 1 THEN 1 / stddev_samp(density) ELSE 0 END]
    FROM valid),
measured AS (
    SELECT location,
           [sqrt(((human_development_index - c[1]) * f[1]) ^ 2
                 + ((gdp_per_capita - c[2]) * f[2]) ^ 2 + ((population_density - c[3]) * f[3]) ^ 2)
            FOR c IN [[0.5, 2500, 80], [0.7, 12000, 100], [0.8, 25000, 2500], [0.9, 45000, 120]]]
           AS distances
    FROM (SELECT *, (FROM scaling) AS f FROM countries)
    WHERE population <> 0 AND human_development_index > 0 AND gdp_per_capita > 0
      AND population_density > 0),
nearest AS (
    SELECT location, list_min(distances) AS distance,
           (list_position(distances, distance) - 1)::INT AS cluster
    FROM measured)"""


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid row with its three features scaled for clustering."""
    inputs = Inputs(spark, data_dir)
    return segments.scale_features(inputs.cases, inputs.countries)


SCALED_FEATURES_SQL = f"""{WITH_NEAREST_CENTROID}
SELECT location, continent, hdi * f[1] AS hdi_scaled, gdp * f[2] AS gdp_scaled,
       density * f[3] AS density_scaled, cases_per_thousand,
       total_deaths_per_million AS deaths_measure
FROM (SELECT *, (FROM scaling) AS f FROM valid)"""


def assign_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid location to its nearest reference centroid."""
    points_df = _load_location_points(spark, data_dir)
    return segments.assign_location_clusters(
        points_df, segments.build_reference_model(points_df)
    )


ASSIGN_GIVEN_CENTRES_SQL = f"""{WITH_NEAREST_CENTROID}
SELECT location, count(*) AS valid_rows, cluster, distance
FROM valid JOIN nearest USING (location) GROUP BY ALL"""


def profile_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, mean indicators and mean case rate of each reference cluster."""
    points_df = _load_location_points(spark, data_dir)
    return cluster_summary(segments.build_reference_model(points_df).assign(points_df))


PROFILE_GIVEN_CENTRES_SQL = f"""{WITH_NEAREST_CENTROID}
SELECT cluster, count(*) AS countries, avg(hdi) AS avg_hdi, avg(gdp) AS avg_gdp,
       avg(density) AS avg_density, avg(cases_per_thousand) AS avg_cases_per_thousand
FROM valid JOIN nearest USING (location) GROUP BY cluster"""


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the reference clusters over all valid rows."""
    points_df = _load_location_points(spark, data_dir)
    return cluster_silhouettes(points_df, segments.build_reference_model(points_df))


def kmeans_from_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means from the reference centroids and return the final centroids, sizes and costs."""
    return segments.fit_from_reference_centroids(_load_location_points(spark, data_dir))


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means centroids, cluster sizes and costs for k from 2 to 8."""
    return segments.compare_k_values(_load_location_points(spark, data_dir))


def clusters_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per continent and return each valid location's cluster."""
    return segments.cluster_by_continent(_load_location_points(spark, data_dir))


def cluster_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the existing reports, save and reload it, then score the next download."""
    inputs = Inputs(spark, data_dir)
    model_path = new_work_folder(spark, "model")
    save_model(
        spark,
        segments.fit_cluster_model(_load_location_points(spark, data_dir)),
        model_path,
    )
    download_df = joined_rows(inputs.download, inputs.countries)
    return segments.score_rows(download_df, load_model(spark, model_path))


def cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations that change cluster when the model is refitted on the next download."""
    inputs = Inputs(spark, data_dir)
    return segments.detect_cluster_drift(
        segments.build_location_points(inputs.cases, inputs.countries),
        segments.build_location_points(inputs.download, inputs.countries),
    )


def cluster_drift_after_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations that change cluster with the next download and the revised indicators."""
    inputs = Inputs(spark, data_dir)
    return segments.detect_cluster_drift(
        segments.build_location_points(inputs.cases, inputs.countries),
        segments.build_location_points(inputs.download, inputs.revised_countries),
    )


def peer_rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid location's case rate with those of its five nearest neighbours."""
    inputs = Inputs(spark, data_dir)
    return segments.compare_with_peers(inputs.cases, inputs.countries)


def _load_location_points(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return segments.build_location_points(inputs.cases, inputs.countries)
