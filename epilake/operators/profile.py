"""Descriptive statistics for multiple numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from epilake.operators.ranks import group_medians


def describe_columns(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute completeness, range, mean, exact median and stddev per group and ``column_name``."""
    unpivoted_df = df.unpivot(
        [struct(*by).alias("_by")], list(columns), "column_name", "_value"
    )
    values_df = unpivoted_df.withColumn("_value", col("_value").cast("double"))
    keys = ["_by", "column_name"]
    stats_df = values_df.groupBy(*keys).agg(
        expr("count(_value) AS present"),
        expr("count_if(_value IS NULL) AS missing"),
        expr("min(_value) AS min_value"),
        expr("max(_value) AS max_value"),
        expr("avg(_value) AS mean_value"),
        expr("stddev_samp(_value) AS stddev_value"),
    )
    return stats_df.join(
        group_medians(values_df, keys, "_value", "median_value"), keys, "left"
    ).select(
        "_by.*",
        "column_name",
        "present",
        "missing",
        "min_value",
        "max_value",
        "mean_value",
        "median_value",
        "stddev_value",
    )
