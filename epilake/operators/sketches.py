"""Single-pass approximate aggregates using mergeable sketches of bounded size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

# Per-task sketches are first merged in this many buckets, so no single task has to merge them all.
_MERGE_BUCKETS = 64

# 2**14 registers: a standard error of 0.8%, and nearly exact counts for small sets.
_HLL_PRECISION = 14


def frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return a column's most frequent non-null values, with ``approx_rows`` and ``total_rows``.

    Includes every value whose fraction of the non-null rows is at least ``support``, and none below
    half of that. The error in ``approx_rows`` is at most ``support / 4`` of ``total_rows``.
    """
    k = math.ceil(8 / support)
    max_tracked = math.ceil(24 / support)
    buckets_df = (
        df.filter(col(column).isNotNull())
        .select(
            col(column).alias("item"),
            (spark_partition_id() % _MERGE_BUCKETS).alias("lane"),
        )
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k(item, {k}, {max_tracked}) AS top"),
            expr("count(*) AS n"),
        )
    )
    # The list holds at most _MERGE_BUCKETS * k entries.
    candidates_df = buckets_df.agg(
        expr("flatten(collect_list(top)) AS top"), expr("sum(n) AS n")
    )
    return (
        candidates_df.selectExpr("inline(top)", "n")
        .groupBy(col("item").alias(column))
        .agg(F.sum("count").alias("approx_rows"), F.max("n").alias("total_rows"))
        .filter(col("approx_rows") >= col("total_rows") * (0.75 * support))
    )


def distinct_estimates(
    df: DataFrame, by: Sequence[str], period_col: str, column: str, output_col: str
) -> DataFrame:
    """Compute ``row_count`` and approximate distinct counts per group and period, plus totals.

    Each group's total row has a null period and is computed by merging the per-period sketches.
    """
    sketches_df = df.groupBy(*by, period_col).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(column, _HLL_PRECISION).alias("sketch"),
    )
    merged_df = (
        sketches_df.withColumn(period_col, explode(array(period_col, lit(None))))
        .groupBy(*by, period_col)
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    # An unmerged sketch's estimate depends on insertion order. Union it with itself so the
    # estimate depends only on the set of values.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return merged_df.select(*by, period_col, "row_count", estimate.alias(output_col))


def quantile_estimates(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute ``row_count`` and the named approximate quantiles of each group's non-null values.

    Each estimate is an observed value, with a relative rank error of about ``1 / accuracy``.
    """
    estimates = percentile_approx(column, list(quantiles.values()), accuracy)
    quantile_cols = [estimates[i].alias(name) for i, name in enumerate(quantiles)]
    non_null_df = df.filter(col(column).isNotNull())
    return non_null_df.groupBy(*by).agg(count("*").alias("row_count"), *quantile_cols)
