"""Exact ranks and medians within groups of any size.

A window or ``median`` over a group processes the whole group in one task. This module instead
range-partitions the group's distinct values evenly, ranks each partition independently, and
offsets the ranks by the sizes of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from epilake.runtime import checkpoint_dataframe

_SLICE_KEY = ["_group", "_slice"]
_UNBOUNDED = (Window.unboundedPreceding, Window.unboundedFollowing)


def centred_ranks(
    df: DataFrame, by: Sequence[str], value_col: str, weight_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank by ``value_col`` within its group, minus the group's mean rank.

    ``weight_col`` holds frequency weights, and tied rows get their average rank. The result is a
    multiple of 0.5, and exactly 0 in a constant group.

    A frequent value can span several partitions and then lies on their boundaries. Each partition
    is therefore counted in segments: its minimum, its maximum, and the interior values.
    """
    partitioned_df = _range_partition(df, by, [col(value_col), xxhash64(*df.columns)])
    partition_window = (
        Window.partitionBy(*_SLICE_KEY).orderBy(value_col).rowsBetween(*_UNBOUNDED)
    )
    bounds = [agg_fn(value_col).over(partition_window) for agg_fn in (F.min, F.max)]
    is_boundary = col(value_col).isin(bounds)
    # Equal boundary values form one segment, regardless of how many partitions they span.
    segment_key = struct(
        when(is_boundary, col(value_col)).otherwise(bounds[0]), ~is_boundary
    )
    segmented_df = partitioned_df.withColumn("_piece", segment_key)
    offsets_df = _compute_offsets(segmented_df, "_piece", weight_col)

    interior_count = F.sum(when(col("_piece.col2"), col(weight_col)))
    running_window = Window.partitionBy(*_SLICE_KEY).orderBy(value_col)
    ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    twice_midpoint = 2 * interior_count.over(running_window) - interior_count.over(
        ties_window
    )
    ranked_df = segmented_df.withColumn(
        "_twice_middle", when(col("_piece.col2"), twice_midpoint)
    )
    rank_sql = "_rows_before + (coalesce(_twice_middle, _own_rows) - _group_rows) / 2"
    joined_df = ranked_df.join(offsets_df, ["_group", "_piece"])
    return joined_df.select(*df.columns, expr(rank_sql).alias(output_col))


def group_medians(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group that has at least one non-null value."""
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("_n"))
    )
    middle_df = (
        _with_slice_offsets(counts_df, by, value_col, "_n")
        .filter(
            _contains_median(col("_rows_before") + col("_own_rows"), col("_own_rows"))
        )
        .withColumn("_last", _last_position(value_col, "_n"))
        .filter(_contains_median(col("_last"), col("_n")))
    )
    return middle_df.groupBy(*by).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col)
    )


def _with_slice_offsets(
    counts_df: DataFrame, by: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add the partition ID and the group's row counts before it, within it and in total."""
    partitioned_df = _range_partition(counts_df, by, [value_col])
    return partitioned_df.join(
        _compute_offsets(partitioned_df, "_slice", weight_col), _SLICE_KEY
    )


def _range_partition(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries vary between evaluations, so checkpoint before the partitions are reused.
    # The group keys are packed in a struct to make joins on them null-safe.
    return checkpoint_dataframe(
        df.repartitionByRange(*by, *order_by).withColumns(
            {"_group": struct(*by), "_slice": spark_partition_id()}
        )
    )


def _compute_offsets(df: DataFrame, segment_col: str, weight_col: str) -> DataFrame:
    """Count the rows within and before each segment of a group, and in the whole group."""
    group_window = Window.partitionBy("_group")
    running_total = F.sum("_own_rows").over(group_window.orderBy(segment_col))
    return (
        df.groupBy("_group", segment_col)
        .agg(F.sum(weight_col).alias("_own_rows"))
        .withColumn("_rows_before", running_total - col("_own_rows"))
        .withColumn("_group_rows", F.sum("_own_rows").over(group_window))
    )


def _last_position(value_col: str, weight_col: str) -> Column:
    """Return the 1-based position of each value's last occurrence within its group."""
    partition_window = Window.partitionBy(*_SLICE_KEY).orderBy(value_col)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return col("_rows_before") + F.sum(weight_col).over(running_window)


def _contains_median(end: Column, length: Column) -> Column:
    """Check whether the ``length`` positions ending at ``end`` include a median position."""
    group_size = col("_group_rows")
    return (2 * end >= group_size) & (2 * (end - length) <= group_size)
