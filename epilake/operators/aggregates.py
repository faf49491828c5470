"""Grouped aggregates. Each runs as one aggregation, with a map-side combine before the shuffle.

The input may be raw rows or pre-aggregated ``summaries``. Mapping arguments map output column
names to the input columns being aggregated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from epilake.operators.summaries import Summaries


def mean_aggregates(df: DataFrame, means: Mapping[str, str] | None) -> list[Column]:
    """Build aliased mean expressions over the rows that ``df`` represents, ignoring nulls."""
    summaries = Summaries(df)
    return [
        summaries.mean(column).alias(name) for name, column in (means or {}).items()
    ]


def group_totals(
    df: DataFrame,
    by: Sequence[str],
    sums: Sequence[str],
    means: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute sums and means per group, including null keys. Sums keep their input column names."""
    totals = [Summaries(df).total(column).alias(column) for column in sums]
    return df.groupBy(*by).agg(*totals, *mean_aggregates(df, means))


def group_profile(
    df: DataFrame,
    by: Sequence[Column | str],
    count_as: str,
    means: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the row count and means per group, including null keys."""
    return df.groupBy(*by).agg(
        Summaries(df).row_count().alias(count_as), *mean_aggregates(df, means)
    )


def mean_and_max(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with ``total_records`` and the ``avg_`` and ``max_`` of each column."""
    summaries = Summaries(df)
    agg_exprs = [summaries.row_count().alias("total_records")]
    for column in columns:
        agg_exprs.append(summaries.mean(column).alias(f"avg_{column}"))
        agg_exprs.append(summaries.maximum(column).alias(f"max_{column}"))
    return df.agg(*agg_exprs)


def weighted_mean(value: Column | str, weight: str) -> Column:
    """Build a frequency-weighted mean aggregate, which is null if there are no non-null values."""
    value = col(value) if isinstance(value, str) else value
    effective_weight = when(value.isNotNull(), col(weight))
    return try_divide(F.sum(value * col(weight)), F.sum(effective_weight))
