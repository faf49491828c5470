"""Aggregations that accept pre-aggregated rows, so tables can be reduced before a join.

A *summary* stores its row count and, for each measure, the mean under the measure's original name,
plus count, sum, minimum, maximum and variance columns. Other columns are treated as constant within
the summary. A raw row is a summary of size one, so the same aggregations work for both.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from epilake.functions.literals import quoted

ROW_COUNT = "_rows"
_STATISTICS = ("count", "sum", "min", "max", "var_pop")


def summarise(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Aggregate each group into one summary row. Spark prunes statistics unused downstream."""
    agg_exprs = [f"count(*) AS {ROW_COUNT}"]
    for name in measures:
        agg_exprs.append(f"avg({quoted(name)}) AS {quoted(name)}")
        agg_exprs += [
            f"{stat}({quoted(name)}) AS {statistic_column_name(stat, name)}"
            for stat in _STATISTICS
        ]
    return df.groupBy(*by).agg(*map(expr, agg_exprs))


def statistic_column_name(stat: str, measure: str) -> str:
    """Return the summary column name for a measure's count, sum, min, max or var_pop."""
    return f"_{stat}_{measure}"


def with_rate(
    summaries_df: DataFrame,
    output_col: str,
    measure: str,
    denominator: str,
    scale: int = 1000,
) -> DataFrame:
    """Add the measure ``measure / denominator * scale``.

    ``denominator`` must be constant within each summary.
    """

    def to_rate(value: str) -> str:
        return f"try_divide({value}, {denominator}) * {scale}"

    bounds_sql = ", ".join(
        to_rate(statistic_column_name(stat, measure)) for stat in ("min", "max")
    )
    rate_exprs = {
        output_col: to_rate(measure),
        statistic_column_name(
            "count", output_col
        ): f"if({denominator} <> 0, {statistic_column_name('count', measure)}, 0)",
        statistic_column_name("sum", output_col): to_rate(
            statistic_column_name("sum", measure)
        ),
        statistic_column_name("min", output_col): f"least({bounds_sql})",
        statistic_column_name("max", output_col): f"greatest({bounds_sql})",
        statistic_column_name("var_pop", output_col): to_rate(
            to_rate(statistic_column_name("var_pop", measure))
        ),
    }
    return summaries_df.withColumns(
        {column: expr(sql) for column, sql in rate_exprs.items()}
    )


class Summaries:
    """Aggregate expressions over the rows underlying ``df``, whether summarised or raw."""

    def __init__(self, df: DataFrame):
        self._columns = set(df.columns)
        self._rows = ROW_COUNT if ROW_COUNT in self._columns else "1"

    def row_count(self) -> Column:
        """Return the number of underlying rows."""
        return expr(f"coalesce(sum({self._rows}), 0)")

    def total(self, column: str) -> Column:
        """Return the sum of a column, or null if it has no values."""
        return expr(f"sum({self.each('sum', column)})")

    def maximum(self, column: str) -> Column:
        """Return the maximum of a column."""
        return expr(f"max({self.each('max', column)})")

    def mean(self, column: str) -> Column:
        """Return the mean of a column, or null if it has no values."""
        count_sql = self.each("count", column)
        return expr(
            f"try_divide(sum(double({quoted(column)}) * {count_sql}), sum({count_sql}))"
        )

    def each(self, stat: str, column: str) -> str:
        """Return the SQL expression for a column's per-summary statistic."""
        if statistic_column_name(stat, column) in self._columns:
            return statistic_column_name(stat, column)
        value = quoted(column)
        constant_exprs = {
            "count": f"nvl2({value}, {self._rows}, 0)",
            "sum": f"{value} * {self._rows}",
        }
        return "0D" if stat == "var_pop" else constant_exprs.get(stat, value)


def group_moments(
    df: DataFrame, by: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Compute each group's row count, means and covariances over rows with no null ``variables``.

    Only the last variable may vary within a summary. For variables ``i <= j`` the columns are
    ``row_count``, ``_mean_i``, ``_cell_i_j`` and ``_variance_i``, which is null for a constant
    variable. Constants are detected by min and max, since rounding can leave a tiny variance.

    Spark's covariance is numerically stable but unweighted, so it is computed separately for each
    summary size. A group of n rows has at most sqrt(2n) distinct summary sizes.
    """
    indices = range(len(variables))
    window_sql = (
        f"OVER (PARTITION BY {', '.join(map(quoted, by))})" if by else "OVER ()"
    )
    mean_exprs = [
        f"sum(_n * _own_{i}) {window_sql} / sum(_n) {window_sql} AS _centre_{i}"
        for i in indices
    ]
    moment_exprs = ["coalesce(sum(_n), 0) AS row_count"]
    for i, j in combinations_with_replacement(indices, 2):
        between_sql = f"(_own_{i} - _centre_{i}) * (_own_{j} - _centre_{j})"
        covariance_sql = f"sum(_n * (_within_{i}_{j} + {between_sql})) / sum(_n)"
        moment_exprs.append(f"{covariance_sql} AS _cell_{i}_{j}")
        if i == j:
            moment_exprs.append(f"max(_centre_{i}) AS _mean_{i}")
            moment_exprs.append(
                f"if(min(_min_{i}) < max(_max_{i}), {covariance_sql}, NULL) AS _variance_{i}"
            )
    partial_moments_df = _moments_by_summary_size(df, by, variables).selectExpr(
        "*", *mean_exprs
    )
    return partial_moments_df.groupBy(*by).agg(*map(expr, moment_exprs))


def _moments_by_summary_size(
    df: DataFrame, by: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Compute row counts, means, minima, maxima and covariances per group and summary size."""
    get_stat_sql = Summaries(df).each
    last_index = len(variables) - 1
    not_null_sql = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in variables)
    summary_size = expr(
        f"if({not_null_sql}, {get_stat_sql('count', variables[last_index])}, NULL)"
    )
    values = [f"nvl2(_size, {quoted(name)}, NULL)" for name in variables]

    moment_exprs = ["sum(_size) AS _n"]
    for i, name in enumerate(variables):
        moment_exprs.append(f"avg({values[i]}) AS _own_{i}")
        moment_exprs.append(
            f"min(nvl2(_size, {get_stat_sql('min', name)}, NULL)) AS _min_{i}"
        )
        moment_exprs.append(
            f"max(nvl2(_size, {get_stat_sql('max', name)}, NULL)) AS _max_{i}"
        )
    for i, j in combinations_with_replacement(range(last_index + 1), 2):
        within_sql = (
            f"avg({get_stat_sql('var_pop', variables[last_index])})"
            if i == last_index
            else "0"
        )
        moment_exprs.append(
            f"covar_pop({values[i]}, {values[j]}) + {within_sql} AS _within_{i}_{j}"
        )
    keys = [*by, "_size"] if ROW_COUNT in df.columns else by
    return (
        df.withColumn("_size", summary_size)
        .groupBy(*keys)
        .agg(*map(expr, moment_exprs))
    )
