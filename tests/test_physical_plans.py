"""Test the physical plan properties that determine whether a query scales to large datasets."""

import re

import pytest

from epilake.plans import reports, trusted
from epilake.plans.statistics import (
    band_subtotals,
    outcome_correlations,
    rate_regression,
)
from epilake.queries import (
    archive,
    countries,
    history,
    publishing,
    quality,
    raw,
    segments,
    statistics,
)
from epilake.queries import reports as published
from epilake.queries.inputs import Inputs
from epilake.queries.trusted import trusted_adhoc_sql, trusted_continent_rollup
from epilake.schemas import FEATURES, HDI, RATE
from tests.comparison import assert_same_rows
from tests.rows import collect_tuples

pytestmark = pytest.mark.usefixtures("no_broadcast")

AGGREGATING_QUERIES = [
    trusted_continent_rollup,
    published.continent_stats,
    published.numeric_summary,
    published.correlation_analysis,
    published.hdi_analysis,
    publishing.report_serve_json,
    statistics.continent_hdi_subtotals,
    statistics.indicator_outcome_correlations,
    statistics.rate_regression,
]


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"Exchange (?:hash|range|Single)", plan))


@pytest.mark.parametrize(
    "query",
    [
        archive.csv_faulty_lines,
        archive.csv_schema_inference,
        countries.country_import_outcomes,
        countries.country_import_conflicts,
        history.latest_continent_rates,
        history.monthly_continent_totals,
        quality.continent_coverage,
        quality.unmatched_locations,
        raw.raw_duplicate_keys,
        segments.cluster_silhouette,
        segments.scaled_features,
        statistics.indicator_correlation_matrix,
        statistics.indicator_outcome_correlations,
        statistics.indicator_profile,
        statistics.rank_correlation_analysis,
        statistics.rate_regression,
    ],
)
def test_no_python_evaluation_cross_join_or_forced_broadcast(
    spark, plan_of, small_dir, query
):
    plan = plan_of(query(spark, small_dir))
    assert "Physical Plan" in plan
    assert not re.search("Python|Pandas|CartesianProduct|Broadcast", plan)


def test_rollup_prunes_unused_columns(spark, plan_of, small_dir):
    plan = plan_of(trusted.continent_rollup(Inputs(spark, small_dir).joined))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "location:string,total_cases:bigint,total_deaths:bigint",
        "location:string,continent:string,population:bigint",
    ]


@pytest.mark.parametrize(
    ("build", "having", "pushed"),
    [
        (trusted.continent_rollup, [], []),
        (reports.numeric_summary, [], []),
        (reports.continent_stats, ["continent"], ["continent"]),
        (reports.hdi_analysis, [HDI], [HDI]),
        (
            reports.correlation_analysis,
            [RATE, *FEATURES],
            ["total_cases", "population", *FEATURES],
        ),
        (band_subtotals, [HDI], [HDI]),
        (outcome_correlations, [], []),
        (rate_regression, [RATE, *FEATURES], ["total_cases", "population", *FEATURES]),
    ],
)
def test_pre_aggregates_and_pushes_down_filters_before_join(
    spark, plan_of, odd_dir, build, having, pushed
):
    inputs = Inputs(spark, odd_dir)
    aggregated_df = build(inputs.places(*having))
    _, join_subplan = re.split("SortMergeJoin|ShuffledHashJoin", plan_of(aggregated_df))
    assert (
        "HashAggregate(keys=[location" in join_subplan and "_salt" not in join_subplan
    )
    assert all(f"IsNotNull({name})" in join_subplan for name in pushed)
    assert_same_rows(
        collect_tuples(aggregated_df), collect_tuples(build(inputs.joined))
    )


@pytest.mark.parametrize(
    ("query", "joins"),
    [
        *((query, 0) for query in AGGREGATING_QUERIES),
        (published.clusters, 1),
        (publishing.report_fetch_capped, 1),
        (segments.scaled_features, 1),
        (statistics.rank_correlation_analysis, 1),
        (trusted_adhoc_sql, 1),
    ],
)
def test_case_rows_are_joined_at_most_once(spark, monkeypatch, small_dir, query, joins):
    hot_key_calls = []
    monkeypatch.setattr(
        "epilake.operators.joins.hot_keys", lambda *_: hot_key_calls.append(query) or ()
    )
    query(spark, small_dir)
    assert len(hot_key_calls) == joins


def test_top_countries_avoids_global_sort(spark, plan_of, small_dir):
    plan = plan_of(reports.top_countries(Inputs(spark, small_dir).joined))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_top_countries_per_continent_applies_group_limit_before_shuffle(
    spark, plan_of, small_dir
):
    plan = plan_of(history.top_countries_per_continent(spark, small_dir))
    assert re.search(
        r"Exchange hashpartitioning\(continent.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (archive.csv_faulty_lines, 0),
        (countries.country_import_conform, 0),
        (quality.indicator_range_violations, 0),
        (history.snapshot_changes, 1),
        (statistics.indicator_correlation_matrix, 1),
        (history.latest_snapshot, 2),
        (quality.hdi_repair_impact, 3),
    ],
)
def test_query_has_expected_shuffle_count(spark, plan_of, small_dir, query, expected):
    assert count_shuffles(plan_of(query(spark, small_dir))) == expected


def test_archive_line_is_split_only_once(spark, plan_of, small_dir):
    assert (
        plan_of(archive.csv_faulty_lines(spark, small_dir)).count("regexp_extract_all")
        == 1
    )


def test_date_is_parsed_once_and_other_filters_are_pushed_down(
    spark, plan_of, small_dir
):
    plan = plan_of(history.falling_totals(spark, small_dir))
    assert plan.count("try_to_date") == 1
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert (
        "IsNotNull(total_cases)" in pushed_filters
        and "Not(EqualTo(location,))" in pushed_filters
    )
