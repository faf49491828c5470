"""Test nearest-neighbour search against brute-force pairwise distances."""

import numpy as np
import pytest

from epilake.operators.neighbours import nearest_neighbours
from epilake.queries.segments import peer_rate_comparison
from epilake.queries.shared_sql import latest_sql
from tests import brute_force
from tests.brute_force import FEATURE_LABELS
from tests.comparison import assert_same_rows
from tests.rows import make_df, collect_tuples


def brute_force_neighbours(names, points, k):
    distance_matrix = np.sqrt(brute_force.squared_distances(points, points)).tolist()
    for name, distances in zip(names, distance_matrix):
        candidates = sorted(pair for pair in zip(distances, names) if pair[1] != name)
        for rank, (distance, neighbour) in enumerate(candidates[:k], start=1):
            yield name, rank, neighbour, distance


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("count", [0, 1, 3, 900])
def test_nearest_neighbours_handles_ties_duplicates_and_skewed_density(
    spark, configure, count
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(0)
    points = rng.normal(size=(count, 2)) * rng.lognormal(0, 5, (count, 1))
    points[1::3], points[2::3] = 0, rng.integers(-9, 9, points[2::3].shape)
    names = [f"point {n}" for n in range(count)]
    points_df = make_df(
        spark,
        "name string, x double, y double",
        [(n, *p) for n, p in zip(names, points)],
    )
    neighbours_df = nearest_neighbours(points_df, ["x", "y"], "name", k=4)
    actual_df = neighbours_df.select("name", "rank", "neighbour.name", "distance")
    assert_same_rows(
        collect_tuples(actual_df), list(brute_force_neighbours(names, points, 4))
    )


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_peer_comparison_returns_nearest_locations_with_latest_rates(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    factors = brute_force.scale_factors(
        brute_force.table("valid", data_dir)[FEATURE_LABELS].to_numpy()
    )
    subquery = "(SELECT *, last_updated_date AS report_date FROM valid)"
    latest = brute_force.table(f"({latest_sql(subquery)})", data_dir)
    rates = dict(zip(latest.location, latest.cases_per_thousand))
    expected = list(
        brute_force_neighbours(
            list(rates), latest[FEATURE_LABELS].to_numpy() * factors, 5
        )
    )

    actual = peer_rate_comparison(spark, data_dir).collect()
    assert_same_rows(
        [(*row[:2], row[3]) for row in actual], [(*e[:2], e[3]) for e in expected]
    )
    points = dict(zip(rates, latest[FEATURE_LABELS].to_numpy() * factors))
    for location, _, peer, *metrics in actual:
        distance = np.linalg.norm(points[location] - points[peer])
        assert metrics == pytest.approx([distance, rates[location], rates[peer]])
