"""Scale features to unit sample standard deviation, without centring them.

The input consists of *points*: rows with a frequency weight in the ``weight`` column.
MLlib's ``StandardScaler`` doesn't support weights and would need one row per observation.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from epilake.functions.literals import lookup_literal, quoted
from epilake.operators.summaries import ROW_COUNT

WEIGHT = "weight"

# Zero-based model ID column, used when fitting multiple models in one pass.
MODEL = "model"

# A variance below this fraction of the mean square has lost too much precision to cancellation.
_MIN_RELATIVE_VARIANCE = 1e-4

Point = tuple[float, ...]


@dataclass(frozen=True)
class Scaling:
    """Per-feature standard deviations (0 if constant), with the input's row and point counts."""

    features: tuple[str, ...]
    deviations: Point
    rows: int
    points: int

    def columns(self) -> list[Column]:
        """Return the scaled feature columns; constant features become 0."""
        return [
            col(feature) / stddev if stddev else lit(0.0)
            for feature, stddev in zip(self.features, self.deviations)
        ]

    def scale(self, point: Sequence[float]) -> Point:
        """Scale a point given in the original feature units."""
        return tuple(
            value / stddev if stddev else 0.0
            for value, stddev in zip(point, self.deviations, strict=True)
        )

    def unscale(self, point: Sequence[float]) -> Point:
        """A scaled point in the features' own units; a constant feature stays 0."""
        return tuple(map(math.prod, zip(point, self.deviations, strict=True)))


def as_weighted_points(df: DataFrame) -> DataFrame:
    """Add a ``weight`` column: 1 for raw rows, or the row count for summaries."""
    return df.withColumn(WEIGHT, col(ROW_COUNT) if ROW_COUNT in df.columns else lit(1))


def fit_scaling(points_df: DataFrame, features: Sequence[str]) -> Scaling:
    """Fit one scaling to all points. For empty input, every feature is treated as constant."""
    scalings = fit_scalings(points_df.withColumn(MODEL, lit(0)), features)
    return scalings.get(
        0, Scaling(tuple(features), (0.0,) * len(features), rows=0, points=0)
    )


def fit_scalings(points_df: DataFrame, features: Sequence[str]) -> dict[int, Scaling]:
    """Fit one scaling per ``model`` ID. The caller must keep the number of models bounded.

    Takes one pass, plus a second centred on the means if a feature's relative variance is too low.
    """
    moments = _moments(points_df, features, origin=lit([0.0] * len(features)))
    if any(_is_imprecise(stats) for row in moments.values() for stats in row.features):
        means = {
            model: [stats.mean for stats in row.features]
            for model, row in moments.items()
        }
        moments = _moments(
            points_df, features, lookup_literal(means, "array<double>", MODEL)
        )
    return {
        model: Scaling(
            tuple(features),
            tuple(_sample_deviation(stats, row.rows) for stats in row.features),
            row.rows,
            row.points,
        )
        for model, row in moments.items()
    }


def scale_by_model(
    scalings: Mapping[int, Scaling], features: Sequence[str]
) -> list[Column]:
    """Return the feature columns, scaled according to each row's ``model``."""
    stddevs_by_model = {
        model: scaling.deviations for model, scaling in scalings.items()
    }
    stddevs = lookup_literal(stddevs_by_model, "array<double>", MODEL)
    return [
        coalesce(try_divide(feature, stddevs[i]), lit(0.0))
        for i, feature in enumerate(features)
    ]


def _moments(
    points_df: DataFrame, features: Sequence[str], origin: Column
) -> dict[int, Row]:
    """Compute ``varies`` and the mean and mean square about ``origin`` per model and feature."""
    moment_exprs = [
        f"""struct(
            min({name}) < max({name}) AS varies,
            sum({WEIGHT} * ({name} - _origin[{i}])) / sum({WEIGHT}) AS mean,
            sum({WEIGHT} * pow({name} - _origin[{i}], 2)) / sum({WEIGHT}) AS mean_square)"""
        for i, name in enumerate(map(quoted, features))
    ]
    moments_df = (
        points_df.withColumn("_origin", origin)
        .groupBy(MODEL)
        .agg(
            expr(f"sum({WEIGHT}) AS rows"),
            expr("count(*) AS points"),
            expr(f"array({', '.join(moment_exprs)}) AS features"),
        )
    )
    return {row[MODEL]: row for row in moments_df.collect()}


def _variance(stats: Row) -> float:
    return max(stats.mean_square - stats.mean**2, 0.0)


def _is_imprecise(stats: Row) -> bool:
    return (
        stats.varies and _variance(stats) < _MIN_RELATIVE_VARIANCE * stats.mean_square
    )


def _sample_deviation(stats: Row, row_count: int) -> float:
    return (
        math.sqrt(_variance(stats) * row_count / (row_count - 1))
        if stats.varies
        else 0.0
    )
