"""Exact silhouette scores on squared distances, in two passes and without pairwise comparisons.

A point's mean squared distance to a cluster's rows is its squared distance to their mean plus
their variance. MLlib's ``ClusteringEvaluator`` uses the same identity, but returns only the overall
mean, not per-cluster scores.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from epilake.functions.literals import nested_literal
from epilake.operators.aggregates import weighted_mean
from epilake.operators.kmeans import ClusterModel
from epilake.operators.lloyd import SCALED
from epilake.operators.scaling import WEIGHT


def cluster_silhouettes(points_df: DataFrame, model: ClusterModel) -> DataFrame:
    """Compute ``row_count`` and ``avg_silhouette`` for each non-empty cluster.

    The score is null if there is only one such cluster.
    """
    assigned_df = model.assign(points_df)
    dimensions = range(len(model.scaling.features))
    centroid_distance_sql = " + ".join(
        f"pow({SCALED}[{d}] - c.mean[{d}], 2)" for d in dimensions
    )
    mean_distance_sql = f"({centroid_distance_sql} + c.variance)"
    intra_cluster_sql = f"try_divide({mean_distance_sql} * c.rows, c.rows - 1)"
    distances_df = assigned_df.withColumn(
        "_shapes", _cluster_stats_literal(assigned_df, model)
    ).selectExpr(
        "cluster",
        WEIGHT,
        f"array_min(transform(_shapes, c -> if(c.id = cluster, {intra_cluster_sql}, NULL))) AS own",
        f"array_min(transform(_shapes, c -> if(c.id <> cluster, {mean_distance_sql}, NULL))) AS other",
    )
    # A row in a singleton cluster has no intra-cluster distance and scores 0.
    score = expr(
        "nvl2(other, coalesce(try_divide(other - own, greatest(own, other)), 0), NULL)"
    )
    return distances_df.groupBy("cluster").agg(
        F.sum(WEIGHT).alias("row_count"),
        weighted_mean(score, WEIGHT).alias("avg_silhouette"),
    )


def _cluster_stats_literal(assigned_df: DataFrame, model: ClusterModel) -> Column:
    """Build an array literal with the row count, mean and variance of each non-empty cluster."""
    dimensions = range(len(model.scaling.features))
    stats_df = assigned_df.groupBy("cluster").agg(
        F.sum(WEIGHT),
        array(*[weighted_mean(col(SCALED)[d], WEIGHT) for d in dimensions]),
        weighted_mean("squared_distance", WEIGHT),
    )
    cluster_stats = []
    for cluster, row_count, mean, mean_sq_distance in stats_df.collect():
        variance = max(
            mean_sq_distance - math.dist(mean, model.centres[cluster]) ** 2, 0.0
        )
        cluster_stats.append(
            {"id": cluster, "rows": row_count, "mean": mean, "variance": variance}
        )
    stats_schema = (
        "struct<id: int, rows: bigint, mean: array<double>, variance: double>"
    )
    return nested_literal(cluster_stats, f"array<{stats_schema}>")
