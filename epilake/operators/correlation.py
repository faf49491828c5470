"""Pearson and Spearman correlations per group. The result is null if either column is constant."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when

from epilake.functions.literals import nested_literal, quoted
from epilake.operators.columns import drop_incomplete_rows, present
from epilake.operators.ranks import centred_ranks
from epilake.operators.summaries import (
    ROW_COUNT,
    Summaries,
    group_moments,
    statistic_column_name,
)


def group_correlations(
    df: DataFrame,
    by: Sequence[str],
    target: str,
    features: Mapping[str, str],
    count_as: str,
    means: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute each feature's correlation with ``target``, the row count and means per group.

    ``features`` and ``means`` map output names to input columns; ``means`` may only reference
    feature columns. Rows with a null target or feature are dropped (listwise deletion), so all
    statistics cover the same rows. ``df`` may be pre-aggregated, provided only the target varies
    within each summary row.
    """
    variables = [*features.values(), target]
    return group_moments(drop_incomplete_rows(df, variables), by, variables).select(
        *by,
        *(
            _correlation(i, len(features)).alias(name)
            for i, name in enumerate(features)
        ),
        col("row_count").alias(count_as),
        *(
            col(f"_mean_{variables.index(x)}").alias(name)
            for name, x in (means or {}).items()
        ),
    )


def column_correlations(
    df: DataFrame,
    by: Sequence[str],
    column_pairs: Sequence[tuple[str, str]],
    names_as: tuple[str, str],
) -> DataFrame:
    """Return the column names, ``pairs`` and ``correlation`` for each group and column pair.

    Each pair uses the rows where both columns are non-null (pairwise deletion); ``pairs`` counts
    those rows. ``df`` may be pre-aggregated, provided only each pair's second column varies within
    a summary row. The pairs are stacked and partially aggregated before the shuffle, which keeps
    the aggregation small enough for code generation.
    """
    summaries = Summaries(df)
    statistics = ("count", "min", "max", "var_pop")
    stack_args = []
    for pair_index, (x, y) in enumerate(column_pairs):
        count, *spread_stats = (summaries.each(stat, y) for stat in statistics)
        values = [f"double({value})" for value in (*spread_stats, quoted(x), quoted(y))]
        stack_args += [str(pair_index), f"bigint({count})", *values]
    columns = [
        "_pair",
        *(statistic_column_name(stat, "_y") for stat in statistics),
        "_x",
        "_y",
    ]
    if not by:
        # An all-null row affects no statistics, but ensures empty input yields a row per pair.
        df = df.unionByName(
            df.sparkSession.sql("SELECT 1").select(), allowMissingColumns=True
        )
    stacked = F.expr(f"stack({len(column_pairs)}, {', '.join(stack_args)})").alias(
        *columns
    )
    pairs_df = df.select(*by, *present(df, [ROW_COUNT]), stacked)
    moments_df = group_moments(pairs_df, [*by, "_pair"], ["_x", "_y"])

    pair = nested_literal(column_pairs, "array<array<string>>")[col("_pair")]
    names = [pair[side].alias(name) for side, name in enumerate(names_as)]
    results = [col("row_count").alias("pairs"), _correlation(0, 1).alias("correlation")]
    return moments_df.select(*by, *names, *results)


def rank_correlations(
    df: DataFrame,
    by: Sequence[str],
    target: str,
    features: Mapping[str, str],
    count_as: str,
) -> DataFrame:
    """Compute ``group_correlations`` on exact ranks (Spearman), using the average rank for ties.

    The target is ranked over the distinct rows. Its ranks are then summed per combination of
    feature values, so ranking the features needs far fewer rows and no join back to the input.
    """
    columns = list(features.values())
    observations = (
        drop_incomplete_rows(df, [target, *columns])
        .groupBy(*by, target, *columns)
        .agg(Summaries(df).row_count().alias("_n"))
    )
    combinations = (
        centred_ranks(observations, by, target, "_n", "_y")
        .groupBy(*by, *columns)
        .agg(
            *map(
                F.expr,
                ["sum(_n) AS _n", "sum(_n * _y) AS _ys", "sum(_n * _y * _y) AS _yy"],
            )
        )
    )
    unpivoted = combinations.unpivot(
        [*by, "_n", "_ys", "_yy"], columns, "_feature", "_value"
    )
    ranked = centred_ranks(unpivoted, [*by, "_feature"], "_value", "_n", "_x")

    def feature_sum(expr: str, column: str) -> Column:
        return F.sum(when(col("_feature") == column, F.expr(expr)))

    correlations = [
        try_divide(
            feature_sum("_x * _ys", x),
            sqrt(feature_sum("_n * _x * _x", x) * feature_sum("_yy", x)),
        )
        for x in columns
    ]
    result_df = ranked.groupBy(*by).agg(*correlations, feature_sum("_n", columns[0]))
    return result_df.toDF(*by, *features, count_as)


def _correlation(i: int, j: int) -> Column:
    """Compute the Pearson correlation of variables ``i`` and ``j`` from ``group_moments``."""
    stddev_product = f"sqrt(_variance_{i}) * sqrt(_variance_{j})"
    return F.expr(f"nanvl(try_divide(_cell_{i}_{j}, {stddev_product}), NULL)")
