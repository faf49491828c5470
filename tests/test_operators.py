"""Test schema casting, keys, ordering, exact ranks and regression on synthetic rows."""

import math
import random
import statistics

import numpy as np
import pandas as pd
import pytest

from epilake.operators.columns import (
    normalise_missing_values,
    cast_to_schema,
    first_existing_column,
    filter_valid_features,
)
from epilake.operators.correlation import group_correlations, rank_correlations
from epilake.operators.ordering import top_k
from epilake.operators.ranks import group_medians
from epilake.operators.regression import group_regression
from epilake.queries.statistics import rate_regression
from epilake.schemas import BIGINT, DOUBLE, INT, TEXT, schema_of
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.rows import make_df, collect_tuples


@pytest.fixture
def many_slices(configure):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_normalise_missing_values_nulls_only_empty_strings_and_non_finite_numbers(
    spark,
):
    df = make_df(
        spark, "`a.b` string, x double", [("", math.nan), (" ", -math.inf), ("0", 0.0)]
    )
    assert collect_tuples(normalise_missing_values(df)) == [
        (None, None),
        (" ", None),
        ("0", 0.0),
    ]


def test_cast_to_schema_casts_declared_columns_and_counts_failures(spark):
    rows = [(" A ", "120.0", "n/a", "3000000000", ""), ("", " ", "1e2", None, "x")]
    df = make_df(
        spark, "name string, n string, x string, small string, extra string", rows
    )
    schema = schema_of(name=TEXT, n=BIGINT, x=DOUBLE, small=INT, absent=DOUBLE)
    assert collect_tuples(cast_to_schema(df, schema, count_bad_as="bad")) == [
        (" A ", 120, None, None, "", 2),
        (None, None, 100.0, None, "x", 0),
    ]


def test_first_existing_column_checks_schema_not_values(spark):
    df = make_df(spark, "b int, c int", [(None, 1)])
    assert first_existing_column(df, ["a", "b", "c"]) == "b"
    with pytest.raises(ValueError, match="x, y"):
        first_existing_column(df, ["x", "y"])


def test_features_must_be_positive_and_required_columns_non_null(spark):
    df = make_df(
        spark, "feature int, rate int", [(1, 0), (1, -1), (0, 1), (None, 1), (1, None)]
    )
    assert collect_tuples(filter_valid_features(df, ["rate"], ["feature"])) == [
        (1, 0),
        (1, -1),
    ]


def test_top_k_breaks_ties_by_code_point_with_nulls_last(spark):
    rows = [("a", 9), (None, 9), ("Z", 9), ("é", 9), ("top", 100), ("none", None)]
    top_df = top_k(make_df(spark, "name string, n int", rows), "n", "name", k=4)
    assert [row.name for row in top_df.collect()] == ["top", "Z", "a", "é"]


def test_row_with_null_feature_is_excluded_from_all_correlations(spark):
    rows = [("g", 1, 1, 3), ("g", 2, 2, 1), ("g", 3, -50, None), (None, 1, 1, 1)]
    df = make_df(spark, "g string, y double, a double, b double", rows)
    result = group_correlations(df, ["g"], "y", {"with_a": "a", "with_b": "b"}, "n")
    assert_same_rows(
        collect_tuples(result), [("g", 1.0, -1.0, 2), (None, None, None, 1)]
    )


@pytest.mark.usefixtures("many_slices", "no_broadcast")
def test_medians_are_exact_for_groups_spanning_partitions(spark):
    rng = random.Random(1)
    groups = {
        f"size {n}": [rng.randint(-9, 9) / 4 for _ in range(n)] for n in range(1, 9)
    }
    groups["large"] = [rng.gauss(0, 1) for _ in range(3000)]
    groups[None] = [5.0] * 1000 + [rng.random() for _ in range(1000)]
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    result = group_medians(
        make_df(spark, "g string, x double", rows), ["g"], "x", "median"
    )
    assert dict(collect_tuples(result)) == {
        name: statistics.median(v) for name, v in groups.items()
    }


@pytest.mark.usefixtures("many_slices", "no_broadcast")
def test_rank_correlation_is_exact_with_many_ties_across_partitions(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(3000):
        x = rng.gauss(0, 1)
        y = 0.0 if rng.random() < 0.35 else x + rng.gauss(0, 1)
        rows.append(
            (rng.choice(["a", "a", "a", None]), y, math.exp(5 * x), float(round(x)))
        )
    df = make_df(
        spark, "g string, y double, steep double, coarse double", rows
    ).repartition(5)
    result = rank_correlations(df, ["g"], "y", {"r1": "steep", "r2": "coarse"}, "n")

    expected = []
    for group in ("a", None):
        ranks = pd.DataFrame([row[1:] for row in rows if row[0] == group]).rank()
        expected.append(
            (group, ranks[0].corr(ranks[1]), ranks[0].corr(ranks[2]), len(ranks))
        )
    assert_same_rows(collect_tuples(result), expected)


def test_regression_is_null_only_for_rank_deficient_or_undersized_groups(spark):
    rng = random.Random(3)
    points = [(rng.random(), rng.uniform(1e3, 1e5), rng.random()) for _ in range(30)]
    groups = {
        "exact": [(a, b, c, 2 + 3 * a - b / 1000 + c) for a, b, c in points],
        "flat target": [(a, b, c, 0.1) for a, b, c in points],
        "constant feature": [(0.1, b, c, a) for a, b, c in points],
        "dependent feature": [(a, b, 3 * a + b / 7, c) for a, b, c in points],
        "three points": [(*points[n % 3], float(n)) for n in range(30)],
        "too few rows": [(a, b, c, a) for a, b, c in points[:10]],
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    df = make_df(
        spark, "g string, a double, b double, c double, y double", rows
    ).repartition(7)
    result = group_regression(
        df, ["g"], "y", {"wa": "a", "wb": "b", "wc": "c"}, min_rows=11
    )
    fits = {row.g: tuple(row)[2:] for row in result.collect()}

    assert fits.pop("exact") == pytest.approx((2, 3, -0.001, 1, 1))
    assert fits.pop("flat target") == pytest.approx((0.1, 0, 0, 0, None))
    assert set(fits.values()) == {(None,) * 5}


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir", "empty_dir"])
def test_rate_regression_equals_least_squares_on_all_rows(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = {}
    valid_pdf = brute_force.table("valid", data_dir).fillna({"continent": ""})
    for continent, rows in valid_pdf.groupby("continent"):
        features = np.array(rows[brute_force.FEATURE_LABELS])
        rates = np.array(rows.cases_per_thousand)
        fit = (
            brute_force.least_squares(features, rates) if len(rows) > 10 else [None] * 5
        )
        expected[continent or None] = pytest.approx((len(rows), *fit))
    assert {
        row[0]: row[1:] for row in collect_tuples(rate_regression(spark, data_dir))
    } == expected
