"""Single-pass ordinary least squares per group, over raw rows or ``summaries``."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from epilake.operators.columns import drop_incomplete_rows
from epilake.operators.summaries import group_moments

# A feature is treated as collinear if the others leave less than this fraction of its variance
# unexplained, since a residual that small is indistinguishable from rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def group_regression(
    df: DataFrame,
    by: Sequence[str],
    target: str,
    features: Mapping[str, str],
    min_rows: int = 1,
) -> DataFrame:
    """Fit OLS per group, returning ``row_count``, ``intercept``, coefficients and ``r_squared``.

    ``features`` maps each coefficient's name to its column. The fit is null for a group with fewer
    than ``min_rows`` complete rows or without a unique solution; ``r_squared`` is also null for a
    constant target. The rows are reduced to one covariance matrix per group, which is solved in
    column expressions with the sweep operator (Goodnight, 1979).
    """
    variables = [*features.values(), target]
    feature_indices = range(len(features))
    target_index = len(features)
    moments_df = group_moments(drop_incomplete_rows(df, variables), by, variables)
    for pivot in feature_indices:
        moments_df = moments_df.withColumns(_sweep(pivot, len(variables)))

    # After the sweeps, the feature diagonal holds the negated inverse covariance, the target
    # column holds the coefficients, and its diagonal entry is the residual variance.
    collinearity_checks = [
        f"try_divide(-1, {_cell_column_name(i, i)} * _variance_{i}) > {_COLLINEARITY_TOLERANCE}"
        for i in feature_indices
    ]
    is_valid_fit = expr(
        " AND ".join([f"row_count >= {min_rows}", *collinearity_checks])
    )
    mean_terms_sql = " + ".join(
        f"{_cell_column_name(i, target_index)} * _mean_{i}" for i in feature_indices
    )
    result_exprs = {
        "intercept": f"_mean_{target_index} - ({mean_terms_sql})",
        **{name: _cell_column_name(i, target_index) for i, name in enumerate(features)},
        "r_squared": f"1 - try_divide({_cell_column_name(target_index, target_index)}, _variance_{target_index})",
    }
    result_cols = [
        when(is_valid_fit, expr(sql)).alias(name) for name, sql in result_exprs.items()
    ]
    return moments_df.select(*by, "row_count", *result_cols)


def _cell_column_name(i: int, j: int) -> str:
    """Return the column name for entry ``(i, j)`` of the symmetric matrix."""
    return f"_cell_{min(i, j)}_{max(i, j)}"


def _sweep(pivot: int, size: int) -> dict[str, Column]:
    """Return the matrix entries after sweeping variable ``pivot`` into the model."""
    pivot_col = _cell_column_name(pivot, pivot)
    swept_cols = {}
    for i, j in combinations_with_replacement(range(size), 2):
        if i == j == pivot:
            sql = f"try_divide(-1, {pivot_col})"
        elif pivot in (i, j):
            sql = f"try_divide({_cell_column_name(i, j)}, {pivot_col})"
        else:
            sql = f"{_cell_column_name(i, j)} - {_cell_column_name(i, pivot)} * try_divide({_cell_column_name(pivot, j)}, {pivot_col})"
        swept_cols[_cell_column_name(i, j)] = expr(sql)
    return swept_cols
