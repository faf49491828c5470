"""Test that sketch estimates stay within their documented error bounds."""

import numpy as np
import pytest

from epilake.operators.sketches import distinct_estimates, frequent_values
from epilake.queries import statistics
from epilake.queries.shared_sql import FETCHED_UTC, WITH_TABLES
from tests import brute_force
from tests.comparison import run_sql

parametrize_datasets = pytest.mark.parametrize(
    "data", ["large_dir", "odd_dir", "empty_dir"]
)


@parametrize_datasets
def test_approx_distinct_locations_is_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = run_sql(
        f"""{WITH_TABLES}
        SELECT continent, date_trunc('month', {FETCHED_UTC})::DATE AS month, count(*) AS n,
               count(DISTINCT location) AS locations
        FROM joined GROUP BY GROUPING SETS ((continent, month), (continent))""",
        data_dir,
    ).to_pylist()
    rows = statistics.approx_distinct_locations(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    assert {row[:2]: row[2:] for row in rows} == {
        (continent, month): (n, pytest.approx(location_count, rel=0.05, abs=2))
        for continent, month, n, location_count in (
            row.values() for row in exact_counts
        )
    }


def test_distinct_estimate_ignores_duplicates_order_and_partitioning(spark):
    def collect_estimates(num_rows, num_partitions):
        df = spark.range(0, num_rows, numPartitions=num_partitions)
        df = df.selectExpr("1 AS period", "string(id % 50000) AS value")
        return {
            row.n
            for row in distinct_estimates(df, [], "period", "value", "n").collect()
        }

    (estimate,) = (
        collect_estimates(50_000, 1)
        | collect_estimates(150_000, 7)
        | collect_estimates(50_000, 64)
    )
    assert estimate == pytest.approx(50_000, rel=0.03)


@parametrize_datasets
def test_approx_rate_quantiles_are_observed_values_within_rank_error(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    rates_pdf = brute_force.table("joined", data_dir).dropna(
        subset="cases_per_thousand"
    )
    rates_by_continent = dict(
        list(
            rates_pdf.fillna({"continent": ""}).groupby("continent").cases_per_thousand
        )
    )
    rows = statistics.approx_rate_quantiles(spark, data_dir).collect()
    assert sorted(row.continent or "" for row in rows) == sorted(rates_by_continent)
    for row in rows:
        sorted_rates = np.sort(rates_by_continent[row.continent or ""])
        assert row.row_count == len(sorted_rates)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(sorted_rates == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_rates)).min()
                <= 0.001 * len(sorted_rates) + 1
            )


@parametrize_datasets
def test_approx_frequent_locations_finds_all_heavy_hitters_within_error_bounds(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    counts = brute_force.table("cases", data_dir).location.value_counts()
    total = counts.sum()
    rows = statistics.approx_frequent_locations(spark, data_dir).collect()
    assert set(counts.index[counts >= 0.01 * total]) <= {row.location for row in rows}
    for row in rows:
        assert counts[row.location] >= 0.005 * total
        assert abs(row.approx_rows - counts[row.location]) <= 0.0025 * total
        assert row.total_rows == total


def test_frequent_values_respects_support_thresholds_at_high_cardinality(spark):
    value_expr = """CASE WHEN id % 100 = 0 THEN 'spread at the limit'
                    WHEN id < 10102 THEN 'bunched at the limit'
                    WHEN id % 204 = 1 THEN 'just under half' ELSE string(id) END AS value"""
    df = spark.range(0, 1_000_000, numPartitions=70).selectExpr(value_expr)
    approx_counts = {
        row.value: row.approx_rows
        for row in frequent_values(df, "value", 0.01).collect()
    }
    expected_count = pytest.approx(10_000, abs=2_500)
    assert approx_counts == {
        "spread at the limit": expected_count,
        "bunched at the limit": expected_count,
    }
