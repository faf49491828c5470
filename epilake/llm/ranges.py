"""Range partitioning and running totals for tables and groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from epilake.runtime import materialize


def assign_range_slices(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition by ``order_by`` into similarly sized slices, and add the id as ``slice``.

    There is at most one slice per shuffle partition. Spark samples the bounds, reading ``df``
    twice, so they can vary between runs. The result is materialized to keep slice ids stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())
    )


def repartition_by_slice(df: DataFrame) -> DataFrame:
    """Put each slice in its own partition, so windows within a slice need no further shuffle."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(n_partitions, "slice")


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    value_cols: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_before``, the exclusive prefix sum within each group, for all ``value_cols``.

    Each slice is summed independently, starting from an offset row that holds the total of the
    preceding slices. Only these offset rows, one per slice, are combined in a single task.
    """
    sliced = assign_range_slices(df, [*group, *order_by])
    frame = (Window.unboundedPreceding, -1)
    slice_window = Window.partitionBy(*group).orderBy("slice").rowsBetween(*frame)
    slice_offsets = (
        sliced.groupBy("slice", *group)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .withColumns({name: F.sum(name).over(slice_window) for name in value_cols})
        .withColumn("opening", lit(True))
    )
    with_offsets = sliced.withColumn("opening", lit(False)).unionByName(
        slice_offsets, True
    )
    row_window = (
        Window.partitionBy("slice", *group)
        .orderBy(desc("opening"), *order_by)
        .rowsBetween(*frame)
    )
    totals = {
        f"{name}_before": zeroifnull(F.sum(name).over(row_window))
        for name in value_cols
    }
    with_totals = repartition_by_slice(with_offsets).withColumns(totals)
    return with_totals.filter(~col("opening")).drop("slice", "opening")


def running_totals_within_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute `running_totals` of ``value_col`` per ``key`` when row order doesn't matter.

    Range partitioning never splits ties, so a unique row id is first materialized as a tiebreaker.
    """
    numbered = materialize(df.withColumn("number", monotonically_increasing_id()))
    return running_totals(numbered, [value_col, "number"], [value_col], [key]).drop(
        "number"
    )
