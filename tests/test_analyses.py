"""Test the analyses on small inputs whose results can be verified by hand."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from epilake.plans import archive, history, incremental, quality, serving
from epilake.plans.trusted import joined_rows
from epilake.schemas import ARCHIVE_FIELDS, ARCHIVE_LINES, CASES, COUNTRIES
from epilake.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows
from tests.rows import case_row, country, make_df, collect_tuples


@pytest.fixture
def countries(spark):
    return make_df(
        spark, COUNTRIES, [country("A"), country("B"), country("Ébène", "Ombrasia")]
    )


def test_month_end_totals_forward_fill_locations_across_observed_months(
    spark, countries
):
    rows = [
        case_row("A", 50, "2024/01/5"),
        case_row("A", 10, "2024/01/20"),
        case_row("A", 12, "2024/01/20"),
        case_row("B", 5, "2024/01/1"),
        case_row("Ébène", 7, "2024/02/1"),
        case_row("B", 1, "2024/04/1"),
        case_row("Unlisted", 99, "2024/03/1"),
    ]
    assert sorted(
        collect_tuples(history.month_end_totals(make_df(spark, CASES, rows), countries))
    ) == [
        ("Ombrasia", date(2024, 2, 1), 1, 7, None),
        ("Ombrasia", date(2024, 4, 1), 1, 7, 0),
        ("Velmora", date(2024, 1, 1), 2, 17, None),
        ("Velmora", date(2024, 2, 1), 2, 17, 0),
        ("Velmora", date(2024, 4, 1), 2, 13, -4),
    ]


def test_merge_keeps_latest_report_and_replay_preserves_values(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    existing = [case_row("Newer", 1), case_row("Older", 1), case_row("Gone", 1)]
    incoming = [
        case_row("Newer", None, hours=1),
        case_row("Older", 9, "2024/02/1", 1),
        case_row("New", 3),
    ]
    incremental.merge_snapshot(table, make_df(spark, CASES, existing), "held")
    incremental.merge_snapshot(table, make_df(spark, CASES, incoming), "download")
    assert sorted(
        collect_tuples(table.read().select("location", "total_cases", "action"))
    ) == [
        ("Gone", 1, "kept"),
        ("New", 3, "inserted"),
        ("Newer", None, "updated"),
        ("Older", 1, "kept"),
    ]

    rows_before_replay = collect_tuples(table.read().drop("action"))
    incremental.merge_snapshot(
        table, make_df(spark, CASES, incoming), "the same under a new name"
    )
    assert_same_rows(collect_tuples(table.read().drop("action")), rows_before_replay)


def test_incremental_rollup_is_exact_without_rereading_earlier_batches(
    spark, tmp_path, countries
):
    table = VersionedTable(spark, str(tmp_path / "rollup"))
    first_batch_dir = tmp_path / "first"
    make_df(
        spark, CASES, [case_row("A", 10)] * 3 + [case_row("A", None)]
    ).write.parquet(str(first_batch_dir))
    incremental.add_to_rollup(
        table, spark.read.parquet(str(first_batch_dir)), countries, "first"
    )
    for file in first_batch_dir.glob("*.parquet"):
        file.write_text("no longer Parquet")
    incremental.add_to_rollup(
        table, make_df(spark, CASES, [case_row("B", 50)]), countries, "second"
    )
    assert_same_rows(
        collect_tuples(incremental.read_running_rollup(table)),
        [("Velmora", 80, 5, 20.0, 5)],
    )


def test_suggestions_ignore_only_case_and_surrounding_spaces(spark, countries):
    names = ["A", " ÉBÈNE ", "Ebene", "Ébène\N{NO-BREAK SPACE}", "", None]
    cases_df = make_df(spark, CASES, [case_row(name) for name in names])
    unmatched_df = quality.unmatched_locations(cases_df, countries).select(
        "location", "suggestion"
    )
    assert dict(collect_tuples(unmatched_df)) == {
        names[1]: "Ébène",
        names[2]: None,
        names[3]: None,
    }


def test_location_is_stale_only_after_thirty_days(spark, countries):
    rows = [
        case_row("A", hours=0),
        case_row("B", hours=-1e-6),
        case_row("Unlisted", hours=720),
    ]
    coverage_df = quality.continent_coverage(make_df(spark, CASES, rows), countries)
    assert sorted(collect_tuples(coverage_df)) == [
        ("Ombrasia", 1, 0, 1, 0, 1000, 0),
        ("Velmora", 2, 2, 0, 1, 2000, 2000),
    ]


def test_flags_death_rate_inconsistent_with_population(spark, countries):
    rows = [
        case_row("A", total_deaths_per_million=1020.0),
        case_row("B", total_deaths_per_million=500.0),
    ]
    mismatches_df = quality.death_rate_mismatches(
        make_df(spark, CASES, rows), countries
    )
    assert_same_rows(collect_tuples(mismatches_df), [("B", "Velmora", 1, 1000, 2000.0)])


def test_every_data_line_is_parsed_or_quarantined(spark, tmp_path):
    # The malformed lines are synthetic test data.
    raw_lines = [
        ",".join(ARCHIVE_FIELDS.names),
        "A,,,,120.0,n/a,",
        '"open,,,,1,2,3',
        "a;b",
        "",
        None,
    ]
    lines_df = make_df(
        spark, ARCHIVE_LINES, [(n, "old.csv", text) for n, text in enumerate(raw_lines)]
    )
    parsed_df = archive.read_archive(lines_df, str(tmp_path / "quarantine"))
    assert collect_tuples(parsed_df) == [
        (1, "old.csv", "A", None, None, None, 120, None, None)
    ]
    assert sorted(collect_tuples(spark.read.parquet(str(tmp_path / "quarantine")))) == [
        (2, "old.csv", raw_lines[2], "bad_quotes", None),
        (3, "old.csv", raw_lines[3], "field_count", 1),
    ]


def test_export_does_not_overwrite_existing_directory(spark, tmp_path, countries):
    (tmp_path / "notes.txt").write_text("keep")
    joined_df = joined_rows(make_df(spark, CASES, [case_row("A")]), countries)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        serving.export_records(joined_df, str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"
