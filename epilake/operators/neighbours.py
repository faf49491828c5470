"""Exact k-nearest-neighbour search for low-dimensional data, without a cross join.

Nearby points on a Z-order curve give each point a search radius that contains enough neighbours.
Only grid cells overlapping that radius are searched. The cell size roughly matches the radius,
so the grid resolution adapts to the local density.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
)

from epilake.operators.joins import skew_join
from epilake.operators.ordering import top_k_per_group
from epilake.runtime import checkpoint_dataframe


def nearest_neighbours(
    df: DataFrame, axes: Sequence[str], key: str, k: int
) -> DataFrame:
    """Pair each row with its ``k`` nearest others, adding ``rank``, ``distance`` and ``neighbour``.

    Distance is Euclidean over ``axes``, which must be finite. Ties go to the lowest ``key``, which
    must be unique. ``neighbour`` is a struct of the other row's non-coordinate columns. ``df`` is
    scanned several times.
    """
    # Rows with equal coordinates are searched as one site; only the first k + 1 can be neighbours.
    member = struct(key, *(name for name in df.columns if name not in (key, *axes)))
    eligible_df = top_k_per_group(df, axes, [key], k + 1)
    sites_df = checkpoint_dataframe(
        eligible_df.groupBy(*axes).agg(collect_list(member).alias("_members"))
    )

    candidates_df = _find_candidate_sites(sites_df, axes, k).withColumn(
        "neighbour", explode("_members")
    )
    nearest_df = (
        top_k_per_group(candidates_df, axes, ["distance", f"neighbour.{key}"], k + 1)
        .groupBy(*axes)
        .agg(
            sort_array(collect_list(struct("distance", "neighbour"))).alias("_nearest")
        )
    )
    neighbours = F.slice(
        F.filter("_nearest", lambda x: x["neighbour"][key] != col(key)), 1, k
    )
    pairs_df = skew_join(df, nearest_df, axes).select(
        "*", posexplode(neighbours).alias("_at", "_hit")
    )
    return pairs_df.select(*df.columns, (col("_at") + 1).alias("rank"), "_hit.*")


def _find_candidate_sites(
    sites_df: DataFrame, axes: Sequence[str], k: int
) -> DataFrame:
    """Return ``distance`` and ``_members`` for each site itself and at least its ``k`` nearest."""
    queries_df = checkpoint_dataframe(
        _with_search_radius(sites_df.select(*axes), axes, k)
    )
    # Cell sizes are powers of two, so this collects at most about 2,000 values.
    cell_sizes = [size for (size,) in queries_df.select("_side").distinct().collect()]
    cell_cols = [f"_cell_{i}" for i in range(len(axes))]
    grid_df = sites_df.withColumn(
        "_side", explode(lit(cell_sizes).cast("array<double>"))
    )
    for axis, cell_col in zip(axes, cell_cols):
        bounds = [
            floor((col(axis) + sign * col("_radius")) / col("_side"))
            for sign in (-1, 1)
        ]
        queries_df = queries_df.withColumn(cell_col, explode(sequence(*bounds)))
        grid_df = grid_df.withColumn(cell_col, floor(col(axis) / col("_side")))
    candidates_df = grid_df.select(
        "_side", *cell_cols, "_members", struct(*axes).alias("_other")
    )
    joined_df = skew_join(candidates_df, queries_df, ["_side", *cell_cols])
    distances_df = joined_df.withColumn(
        "distance", _euclidean_distance(col("_other"), axes)
    )
    return distances_df.filter(col("distance") <= col("_radius"))


def _with_search_radius(sites_df: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Add a ``_radius`` covering ``k`` other sites (all, if fewer) and its cell size ``_side``."""
    extent = sites_df.agg(F.max(array_max(array(*map(F.abs, axes))))).first()[0] or 1.0
    bits = 62 // len(axes)
    quantised = array(
        *(floor((col(axis) / extent + 1) / 2 * (2**bits - 1)) for axis in axes)
    )
    interleave_sql = " + ".join(
        f"bit_get(_steps[{axis}], bit) * {1 << axis}" for axis in range(len(axes))
    )
    z_order_sql = f"aggregate(sequence({bits - 1}, 0), 0L, (z, bit) -> z * {1 << len(axes)} + {interleave_sql})"
    indexed_df = sites_df.withColumn("_steps", quantised).withColumn(
        "_z", expr(z_order_sql)
    )

    window = (
        Window.partitionBy("_slice").orderBy("_z", *axes).rowsBetween(-2 * k, 2 * k)
    )
    distances = sort_array(
        transform("_around", lambda other: _euclidean_distance(other, axes))
    )
    radius = coalesce(get(distances, k), lit(2 * extent * math.sqrt(len(axes))))
    return (
        indexed_df.repartitionByRange("_z", *axes)
        .withColumn("_slice", spark_partition_id())
        .withColumn("_around", collect_list(struct(*axes)).over(window))
        # Pad the radius by far more than any floating-point error in the distance.
        .select(
            *axes, greatest(radius * (1 + 1e-9), lit(extent * 1e-15)).alias("_radius")
        )
        .withColumn("_side", F.pow(2, ceil(log2("_radius"))))
    )


def _euclidean_distance(other: Column, axes: Sequence[str]) -> Column:
    deltas = [col(axis) - other[axis] for axis in axes]
    return sqrt(sum(delta * delta for delta in deltas))
