"""Deterministic ordering, and top-k selection in which each task emits only its local top rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last


def descending_sort_keys(by: str, tie_break: str) -> list[Column]:
    """Return sort keys for ``by`` descending, then ``tie_break`` ascending, both nulls last."""
    return [desc_nulls_last(by), asc_nulls_last(tie_break)]


def top_k(df: DataFrame, by: str, tie_break: str, k: int = 10) -> DataFrame:
    """Return the ``k`` rows with the largest non-null ``by``, in descending order."""
    return (
        df.filter(col(by).isNotNull())
        .orderBy(*descending_sort_keys(by, tie_break))
        .limit(k)
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group shuffles only ``k`` rows
    per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)
