"""Query edge-case tests using small inputs and hand-calculated expected results."""

import math
from datetime import date, timedelta

import pytest

from epilake.queries import archive, countries, history, quality, raw, statistics
from epilake.schemas import ARCHIVE_FIELDS, DEATH_RATE, GDP, HDI, RATE
from tests.comparison import assert_same_rows
from tests.rows import (
    FIRST_FETCH,
    case_row,
    country,
    line,
    collect_tuples,
    write_tables,
)

VERY_HIGH = "Very High HDI (≥0.8)"
HIGH = "High HDI (0.7-0.8)"
MEDIUM = "Medium HDI (0.55-0.7)"
LOW = "Low HDI (<0.55)"


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def make_archive_lines(**files):
    file_lines = [(name, text) for name, lines in files.items() for text in lines]
    return [
        dict(line_id=n, file_name=name, line_text=text)
        for n, (name, text) in enumerate(file_lines)
    ]


def country_with_hdi(location, hdi, continent="Velmora"):
    return country(location, continent, features=(hdi, 9000, 50))


def test_import_outcomes(run):
    locations_by_line = {
        9: "New",
        2: "New",
        3: "New ",
        4: "Held",
        5: "Held",
        6: "held",
        7: "",
        8: None,
    }
    lines = [line(line_no, location) for line_no, location in locations_by_line.items()]
    existing_rows = [country("Held")]
    result = run(
        countries.country_import_outcomes,
        country_import=lines,
        country_data=existing_rows,
    )
    assert sorted(collect_tuples(result)) == [
        (2, "New", "new", 2),
        (3, "New ", "new", 3),
        (4, "Held", "already_stored", 4),
        (5, "Held", "already_stored", 4),
        (6, "held", "new", 6),
        (7, None, "no_location", None),
        (8, None, "no_location", None),
        (9, "New", "repeated", 2),
    ]


def test_import_conflicts(run):
    existing_rows = [
        country("A", features=(), median_age=12.5, life_expectancy=math.nan)
    ]
    lines = [
        line(1, "A", population=" 1e3 ", median_age="1.25E1", life_expectancy="NaN"),
        line(2, "A", population="1000.5", median_age="12.51", life_expectancy="70"),
        line(3, "Unlisted", median_age="1"),
    ]
    result = run(
        countries.country_import_conflicts,
        country_import=lines,
        country_data=existing_rows,
    )
    assert sorted(collect_tuples(result)) == [
        (2, "life_expectancy", "A", None, 70.0, "fills"),
        (2, "median_age", "A", 12.5, 12.51, "differs"),
        (2, "population", "A", 1000.0, None, "clears"),
    ]


def test_inferred_types(run):
    lines = [
        ",".join(ARCHIVE_FIELDS.names),
        "2147483647,2147483648,9223372036854775808,2024-02-29,2023-02-29,NaN,",
        '-2147483648," 1 ",1,,2024-01-01,7, ',
        "too,short",
    ]
    result = run(
        archive.csv_schema_inference,
        covid_csv_lines=make_archive_lines(a=lines, broken=["x"]),
    )
    types = [
        ("int", 2),
        ("bigint", 2),
        ("double", 2),
        ("date", 1),
        ("string", 2),
        ("double", 2),
    ]
    expected = [
        ("a", name, *t)
        for name, t in zip(ARCHIVE_FIELDS.names, [*types, ("string", 0)])
    ]
    assert_same_rows(collect_tuples(result), expected)


def test_detects_malformed_csv_lines(run):
    # These malformed lines are synthetic test data.
    errors_by_line = {
        'a"b,,,,1,2,3': ("bad_quotes", None),
        "a,,,,x,2,3,4": ("field_count", 8),
        'a,,,,"1,204",2,3': ("bad_number", 7),
        "a,,,,1,2.5,3": ("bad_number", 7),
        "a,,,,1,2,NaN": ("bad_number", 7),
        "a,,,,9223372036854775808,2,3": ("bad_number", 7),
    }
    valid_lines = [
        '"a,""b""",,,junk,120.0, ,2.5',
        "a,,,,9223372036854775807,,",
        "",
        None,
    ]
    result = run(
        archive.csv_faulty_lines,
        covid_csv_lines=make_archive_lines(a=[*errors_by_line, *valid_lines]),
    )
    assert {
        row.line_text: (row.reason, row.field_count) for row in result.collect()
    } == errors_by_line


def test_deduplication_keeps_earliest_fetch_and_counts_occurrences(run):
    rows = [
        case_row("A", hours=5, remarks=""),
        case_row("A", hours=2, total_deaths_per_million=math.nan),
        case_row("A", date="2024/03/01"),
        case_row(None, hours=1),
        case_row("", hours=3),
    ]
    result = run(raw.raw_deduplicate, covid_data=rows).toArrow().to_pylist()
    actual = {
        (row["location"], row["fetched_at"] - FIRST_FETCH, row["copies"])
        for row in result
    }
    hour = timedelta(hours=1)
    assert actual == {("A", 2 * hour, 2), ("A", 0 * hour, 1), (None, hour, 2)}


def test_report_is_late_when_lag_exceeds_seven_days(run):
    dates = ["2024/03/1", "2024/02/23", "2024/02/22", "2024/03/2"]
    dates += ["2024/3/1", "2023/02/29", "", None]
    rows = [case_row("A", date=text) for text in dates] + [
        case_row("A", date="2024/03/1", hours=-12.001)
    ]
    march = date(2024, 3, 1)
    assert sorted(collect_tuples(run(quality.report_date_audit, covid_data=rows))) == [
        (date(2024, 2, 1), "ahead", 1, -1, -1),
        (march, "ahead", 1, -1, -1),
        (march, "late", 1, 8, 8),
        (march, "missing", 2, None, None),
        (march, "on_time", 2, 0, 7),
        (march, "unreadable", 2, None, None),
    ]


def test_row_funnel_counts(run):
    country_rows = [
        country("Valid"),
        country("Empty", population=0),
        country("Zero GDP", continent="", features=(0.5, 0, 1)),
        country("No index", features=(math.nan, 1, 1)),
    ]
    rows = [
        case_row("Valid", -1),
        case_row("Valid", None),
        case_row("Unlisted"),
        case_row(None, None),
    ]
    rows += [case_row(name) for name in ("Empty", "Zero GDP", "Zero GDP", "No index")]
    funnel_df = run(
        quality.report_row_funnel, covid_data=rows, country_data=country_rows
    )
    assert funnel_df.first().asDict() == {
        "total_rows": 8,
        "matched_rows": 6,
        "with_continent": 4,
        "with_cases": 6,
        "with_rate": 4,
        "with_hdi": 5,
        "complete_rows": 3,
        "valid_rows": 1,
        "can_cluster": False,
    }


def test_range_violations(run):
    country_rows = [
        country(
            "At limits", features=(1, 0, 1e9), male_smokers=100, median_age=-math.inf
        ),
        country("A", features=(1000, -1, 1), male_smokers=100.5),
        country("B", features=(1001, 1, 1), extreme_poverty=100_000),
    ]
    assert sorted(
        collect_tuples(
            run(quality.indicator_range_violations, country_data=country_rows)
        )
    ) == [
        ("A", GDP, -1.0, "negative", None),
        ("A", HDI, 1000.0, "too_large", 1.0),
        ("A", "male_smokers", 100.5, "too_large", None),
        ("B", "extreme_poverty", 100_000.0, "too_large", 100.0),
        ("B", HDI, 1001.0, "too_large", None),
    ]


def test_hdi_above_1_and_up_to_1000_is_rescaled(run):
    country_rows = [
        country_with_hdi(str(hdi), hdi)
        for hdi in (1, 2, 550, 549.5, 700, 1000, 1001, 0.55)
    ]
    rows = [case_row(row["location"]) for row in country_rows] + [
        case_row("550", 30),
        case_row("550", None),
    ]
    assert_same_rows(
        collect_tuples(
            run(quality.hdi_repair_impact, covid_data=rows, country_data=country_rows)
        ),
        [
            (VERY_HIGH, VERY_HIGH, 4, 4, 10.0),
            (VERY_HIGH, HIGH, 1, 1, 10.0),
            (VERY_HIGH, MEDIUM, 3, 1, 20.0),
            (VERY_HIGH, LOW, 1, 1, 10.0),
            (MEDIUM, MEDIUM, 1, 1, 10.0),
        ],
    )


def test_continent_comparison_is_null_safe(run):
    country_rows = [country("A"), country("B"), country("World", "")]
    reported = [("A", "Velmora"), ("A", "velmora"), ("A", ""), ("A", None), ("B", None)]
    reported += [("World", None), ("World", "Velmora"), ("Unlisted", "Velmora")]
    rows = [case_row(name, continent=continent) for name, continent in reported]
    assert_same_rows(
        collect_tuples(
            run(
                quality.continent_disagreements,
                covid_data=rows,
                country_data=country_rows,
            )
        ),
        [
            ("velmora", "Velmora", 1, 1),
            (None, "Velmora", 3, 2),
            ("Velmora", None, 1, 1),
        ],
    )


def test_subtotals_distinguish_null_continent_from_all_continents(run):
    country_rows = [
        country_with_hdi("A", 0.8),
        country_with_hdi("B", 0.7),
        country_with_hdi("World", 0.7, None),
        country_with_hdi("C", None),
    ]
    rows = [
        case_row("A", 10),
        case_row("A", None, total_deaths_per_million=4.0),
        case_row("B", 20),
    ]
    rows += [case_row("World", 60, total_deaths_per_million=8.0), case_row("C", 99)]
    assert_same_rows(
        collect_tuples(
            run(
                statistics.continent_hdi_subtotals,
                covid_data=rows,
                country_data=country_rows,
            )
        ),
        [
            ("both", "Velmora", VERY_HIGH, 2, 10.0, 4.0),
            ("both", "Velmora", HIGH, 1, 20.0, None),
            ("both", None, HIGH, 1, 60.0, 8.0),
            ("continent", "Velmora", None, 3, 15.0, 4.0),
            ("continent", None, None, 1, 60.0, 8.0),
            ("band", None, VERY_HIGH, 2, 10.0, 4.0),
            ("band", None, HIGH, 2, 40.0, 8.0),
            ("total", None, None, 4, 30.0, 6.0),
        ],
    )


def test_decreasing_totals_compare_against_previous_date_maximum(run):
    totals = [
        ("2023/01/1", 2**31),
        ("2024/01/9", 5),
        ("2024/01/9", 7),
        ("2024/01/10", 7),
    ]
    totals += [("2024/01/11", None), ("junk", 0), ("2024/01/12", -1)]
    rows = [case_row(name, total, day) for day, total in totals for name in ("A", "")]
    assert sorted(collect_tuples(run(history.falling_totals, covid_data=rows))) == [
        ("A", date(2024, 1, 9), 7, date(2023, 1, 1), 2**31, 2**31 - 7),
        ("A", date(2024, 1, 12), -1, date(2024, 1, 10), 7, 8),
    ]


def test_snapshot_diff_ignores_fetch_time_and_is_null_safe(run):
    existing_rows = [
        case_row("Same", None),
        case_row("Same", 9, "junk", 1),
        case_row("Cleared"),
        case_row("Gone"),
    ]
    refresh_rows = [
        case_row("Same", None, hours=5),
        case_row("Cleared", None),
        case_row("New", 3),
        case_row(""),
    ]
    result = run(
        history.snapshot_changes, covid_data=existing_rows, covid_refresh=refresh_rows
    )
    assert sorted(
        collect_tuples(result.select("location", "change", "old_cases", "new_cases"))
    ) == [
        ("Cleared", "changed", 10, None),
        ("Gone", "dropped", 10, None),
        ("New", "added", None, 3),
    ]


def test_continent_rates_use_only_latest_row_per_location(run):
    country_rows = [
        country("A"),
        country("B", population=9000),
        country("C"),
        country("D", population=0),
    ]
    rows = [case_row("A", 100)] * 3 + [
        case_row("B", 180),
        case_row("C"),
        case_row("C", None, hours=1),
        case_row("D"),
    ]
    result = run(
        history.latest_continent_rates, covid_data=rows, country_data=country_rows
    )
    assert_same_rows(collect_tuples(result), [("Velmora", 2, 280, 10_000, 28.0, 60.0)])


def test_top_ten_per_continent_breaks_ties_by_code_point(run):
    names = [*"abcdefgh", "Z", "é", "most", "fallen"]
    country_rows = [
        *map(country, names),
        country("Alone", "Ombrasia"),
        country("World", None),
    ]
    rows = [
        case_row(row["location"], 50 if row["location"] == "most" else 5)
        for row in country_rows
    ]
    rows.append(case_row("fallen", 1, hours=1))
    result = run(
        history.top_countries_per_continent, covid_data=rows, country_data=country_rows
    )
    expected = [
        ("Velmora", rank, name)
        for rank, name in enumerate(["most", *"Zabcdefgh"], start=1)
    ]
    assert sorted(row[:3] for row in collect_tuples(result)) == [
        ("Ombrasia", 1, "Alone"),
        *expected,
    ]


def test_outcome_correlations_use_pairwise_complete_rows(run):
    country_rows = [
        country(name, median_age=age) for name, age in (("A", 1), ("B", 3), ("C", None))
    ]
    rows = [
        case_row("A", 0),
        case_row("A", 2),
        case_row("B", 2),
        case_row("B", 4),
        case_row("C", 9),
        case_row("B", None),
    ]
    for row, death_rate in zip(rows, (5.0, None, None, None, 7.0, 1.0)):
        row[DEATH_RATE] = death_rate
    result = run(
        statistics.indicator_outcome_correlations,
        covid_data=rows,
        country_data=country_rows,
    )
    stats_by_pair = {row[1:3]: row[3:] for row in collect_tuples(result)}
    assert len(stats_by_pair) == 28
    assert stats_by_pair["median_age", RATE] == (4, pytest.approx(math.sqrt(0.5)))
    assert stats_by_pair["median_age", DEATH_RATE] == (2, pytest.approx(-1))
    assert stats_by_pair[GDP, RATE] == (5, None)
    assert stats_by_pair["male_smokers", RATE] == (0, None)


def test_correlation_matrix_uses_pairwise_complete_rows(run):
    values = [(1, 1, 5), (2, 3, None), (3, 2, math.inf), (math.nan, 9, 1)]
    country_rows = [
        country(str(n), median_age=age, male_smokers=male, female_smokers=female)
        for n, (age, male, female) in enumerate(values)
    ]
    result = run(statistics.indicator_correlation_matrix, country_data=country_rows)
    stats_by_pair = {row[:2]: row[2:] for row in collect_tuples(result)}
    assert len(stats_by_pair) == 91
    assert stats_by_pair["male_smokers", "median_age"] == (3, pytest.approx(0.5))
    assert stats_by_pair["female_smokers", "male_smokers"] == (2, pytest.approx(-1))
    assert stats_by_pair["female_smokers", "median_age"] == (1, None)
    assert stats_by_pair[GDP, "median_age"] == (3, None)
