"""Tests for batch jobs from raw zone to catalog, covering missing inputs, failures and reruns."""

import csv
import gzip
import math
import uuid
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import broadcast, coalesce, col, lit, udf
from epilake.operators.scaling import as_weighted_points
from epilake.plans import backfill, refined, reports, segments, serving, trusted
from epilake.plans.refined import build_refined, publish_report, read_report
from epilake.plans.refresh import Lake, build_inventory, run_refresh
from epilake.queries.inputs import Inputs
from epilake.queries.publishing import write_trusted_and_build_reports
from epilake.queries.raw import raw_inferred_types
from epilake.runtime import checkpoint_dataframe, staged
from epilake.schemas import CASES, COUNTRIES
from epilake.sources import files
from epilake.sources.parquet import null_partition_folder
from tests.comparison import assert_same_rows
from tests.rows import (
    case_row,
    country,
    make_df,
    collect_tuples,
    make_distinct_locations,
)


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def cases(spark):
    rows = [
        *make_distinct_locations(12)[0],
        *make_distinct_locations(5, "Ombrasia")[0],
        case_row("Unlisted"),
    ]
    return make_df(spark, CASES, rows)


@pytest.fixture
def countries(spark):
    return make_df(
        spark,
        COUNTRIES,
        [*make_distinct_locations(12)[1], *make_distinct_locations(5, "Ombrasia")[1]],
    )


@pytest.fixture
def joined(cases, countries):
    return trusted.joined_rows(cases, countries)


def read_folder_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def skipped(outcomes):
    return {o.report.name: o.skipped_because for o in outcomes if not o.written}


def test_staged_data_is_compressed_and_joined_data_is_compressed_and_sorted(
    spark, lake, countries
):
    def get_codecs(df):
        footers = (pq.read_metadata(file) for file in df.inputFiles())
        return {footer.row_group(0).column(0).compression for footer in footers}

    history_df = make_df(
        spark, CASES, [case_row(f"Velmora {n % 12}", n) for n in range(5000)]
    )
    with staged(history_df) as (staged_df,):
        assert get_codecs(staged_df) == {"ZSTD"}
    joined_df = trusted.joined_rows(history_df, broadcast(countries))
    stored_df = trusted.write_joined(joined_df, lake.trusted)
    assert get_codecs(stored_df) == {"ZSTD"}
    for file in stored_df.inputFiles():
        locations = pq.read_table(file, columns=["location"])["location"].to_pylist()
        assert locations == sorted(locations)


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_unchanged_source_conforms_to_schema_and_all_values_are_counted(
    spark, request, data
):
    inputs = Inputs(spark, request.getfixturevalue(data))
    expected = []
    for dataset, df in (
        ("covid_data", inputs.cases),
        ("country_data", inputs.countries),
    ):
        rows = df.collect()
        for name, declared_type in df.dtypes:
            non_empty_count = sum(row[name] not in (None, "") for row in rows)
            expected.append((dataset, name, declared_type, non_empty_count, True))
    result = raw_inferred_types(spark, inputs.data_dir)
    assert_same_rows(collect_tuples(result.drop("inferred_type")), expected)


@pytest.mark.parametrize("cache", [False, True])
def test_each_small_report_is_a_single_sorted_csv_with_header(
    spark, lake, small_dir, cache
):
    trusted.write_joined(Inputs(spark, small_dir).joined, lake.trusted)
    assert (
        skipped(build_refined(spark, f"{lake.trusted}/joined", lake.refined, cache))
        == {}
    )

    def read_column(report, name):
        (file,) = Path(lake.refined, report.folder).glob("*.csv")
        reader = csv.DictReader(file.read_text(encoding="utf-8").splitlines())
        assert reader.fieldnames == report.schema.names
        return [float(row[name] or "-inf") for row in reader]

    descending_columns = [
        read_column(reports.CONTINENT_STATS, "countries"),
        read_column(reports.TOP_COUNTRIES, "total_cases"),
        read_column(reports.CORRELATION_ANALYSIS, "hdi_cases_correlation"),
        read_column(reports.HDI_ANALYSIS, "avg_cases_per_thousand"),
    ]
    assert descending_columns == [
        sorted(values, reverse=True) for values in descending_columns
    ]
    assert read_column(reports.CLUSTER_SUMMARY, "cluster") == [0, 1, 2, 3]
    assert len(read_column(reports.NUMERIC_SUMMARY, "total_records")) == 1


def test_building_all_reports_scans_input_five_times(
    spark, monkeypatch, lake, countries
):
    history_df = make_df(
        spark, CASES, [case_row(f"Velmora {n % 12}", n) for n in range(600)]
    )
    stored_df = trusted.write_joined(
        trusted.joined_rows(history_df, countries, hot=()), lake.trusted
    )
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        refined, "read_joined_dataset", lambda *_: stored_df.filter(count_row_udf())
    )
    assert skipped(build_refined(spark, f"{lake.trusted}/joined", lake.refined)) == {}
    assert rows_read.value // 600 == 5


def test_reports_from_shared_aggregates_match_row_level_reports(spark, lake, odd_dir):
    assert (
        skipped(write_trusted_and_build_reports(Inputs(spark, odd_dir).joined, lake))
        == {}
    )
    joined_df = trusted.read_joined(spark, lake.trusted)
    clustered_df = as_weighted_points(
        segments.assign_row_clusters(joined_df, segments.fit_on_rows(joined_df))
    )
    for report in reports.REPORTS:
        expected_df = report.build(clustered_df if report.clustered else joined_df)
        assert_same_rows(
            collect_tuples(read_report(spark, report, lake.refined)),
            collect_tuples(expected_df),
        )


@pytest.mark.parametrize(
    "absent", [[], ["continent"], ["continent", "human_development_index"]]
)
def test_hdi_summaries_handle_boundaries_nulls_duplicates_and_large_totals(
    spark, absent
):
    hdi_values = [0.8, 0.7, 0.55, 0.549, -1.0, None]
    country_rows = [
        country(f"Velmora {hdi}", features=(hdi, 9000, 50)) for hdi in hdi_values
    ]
    duplicate_rows = [
        case_row(row["location"], total) for row in country_rows for total in (7, None)
    ] * 9
    history_df = make_df(
        spark,
        CASES,
        [
            *duplicate_rows,
            case_row(None, 2**62),
            case_row("", 2**62),
            case_row("Unlisted"),
        ],
    )
    joined_df = trusted.joined_rows(
        history_df, make_df(spark, COUNTRIES, country_rows), hot=()
    )
    input_df = checkpoint_dataframe(joined_df.drop(*absent).coalesce(1))
    summary_df = checkpoint_dataframe(reports.summarize_by_hdi_category(input_df))
    assert summary_df.count() <= 6
    for report in reports.REPORTS:
        if report.banded and not report.missing_inputs(input_df.columns):
            assert_same_rows(
                collect_tuples(report.build(summary_df)),
                collect_tuples(report.build(input_df)),
            )


def test_reports_omit_columns_or_are_skipped_when_input_columns_are_missing(
    spark, lake, joined
):
    outcomes = write_trusted_and_build_reports(
        joined.drop("total_deaths", "gdp_per_capita"), lake
    )
    skipped_names = ["correlation_analysis", "clusters", "cluster_summary"]
    assert skipped(outcomes) == dict.fromkeys(
        skipped_names, "missing columns: gdp_per_capita"
    )
    assert {directory.name for directory in Path(lake.refined).glob("*/*")}.isdisjoint(
        skipped_names
    )

    serving.register_reports(spark, lake.refined, lake.database)
    summary_df = serving.fetch_report(spark, lake.database, "numeric_summary")
    assert "max_total_deaths" not in summary_df.columns
    assert summary_df.first().max_population == 1000
    assert serving.fetch_report(spark, lake.database, "clusters").count() == 0


@pytest.mark.parametrize("report", reports.REPORTS, ids=lambda report: report.name)
def test_report_built_from_declared_inputs_matches_declared_schema(joined, report):
    input_df = joined.selectExpr(*report.inputs, "0 AS cluster", "1 AS weight")
    assert report.build(input_df).schema.simpleString() == report.schema.simpleString()


def test_dataset_with_inferred_types_produces_same_reports(
    spark, tmp_path, lake, joined
):
    input_df = joined.withColumn("total_cases", col("total_cases") - 91)
    retyped_df = input_df.withColumns(
        {
            "total_cases": col("total_cases").cast("string"),
            "population": col("population").cast("double"),
            "gdp_per_capita": coalesce("gdp_per_capita", lit(math.nan)),
        }
    )
    retyped_lake = Lake(str(tmp_path / "other"))
    write_trusted_and_build_reports(input_df, lake)
    write_trusted_and_build_reports(retyped_df, retyped_lake)
    for report in reports.REPORTS:
        expected_df = read_report(spark, report, lake.refined)
        assert_same_rows(
            collect_tuples(read_report(spark, report, retyped_lake.refined)),
            collect_tuples(expected_df),
        )


def test_no_reports_are_written_for_empty_input(lake, joined):
    assert set(
        skipped(write_trusted_and_build_reports(joined.limit(0), lake)).values()
    ) == {"no input rows"}
    assert not Path(lake.refined).exists()


def test_fetch_report_requires_exact_report_name(spark, lake):
    for name in ("Clusters", "clusters ", "joined", "clusters; DROP TABLE clusters"):
        with pytest.raises(reports.UnknownReportError) as exc_info:
            serving.fetch_report(spark, lake.database, name)
    assert str(exc_info.value).endswith(
        "cluster_summary, clusters, continent_stats, correlation_analysis, hdi_analysis, "
        "numeric_summary, top_countries"
    )


def test_overwritten_report_is_served_without_reregistering(spark, lake, joined):
    serving.register_reports(spark, lake.refined, lake.database)
    for continent, row_count in (("Velmora", 12), ("Ombrasia", 5)):
        continent_df = joined.filter(joined.continent == continent)
        publish_report(reports.CONTINENT_STATS, continent_df, lake.refined)
        json_df = serving.to_json_records(
            serving.fetch_report(spark, lake.database, "continent_stats")
        )
        assert collect_tuples(json_df) == [
            (f'{{"continent":"{continent}","countries":"{row_count}"}}',)
        ]


def test_rebuilt_reports_are_visible_in_spark_sql(spark, lake, joined):
    query = f"SELECT * FROM {lake.database}.continent_stats"
    write_trusted_and_build_reports(joined, lake)
    serving.register_reports(spark, lake.refined, lake.database)
    assert collect_tuples(spark.sql(query)) == [("Velmora", 12), ("Ombrasia", 5)]
    write_trusted_and_build_reports(joined.filter("continent = 'Ombrasia'"), lake)
    assert collect_tuples(spark.sql(query)) == [("Ombrasia", 5)]


def test_refresh_with_smaller_input_removes_stale_data(spark, lake, cases, countries):
    assert skipped(run_refresh(cases, countries, lake)) == {}
    outcomes = run_refresh(cases.filter("location LIKE 'Ombrasia%'"), countries, lake)
    assert skipped(outcomes) == dict.fromkeys(
        ["clusters", "cluster_summary"], "too few valid rows"
    )
    assert [f.name for f in Path(lake.trusted).glob("joined/continent=*")] == [
        "continent=Ombrasia"
    ]
    assert not any(
        b"Velmora" in content for content in read_folder_contents(lake.refined).values()
    )
    assert spark.table(f"{lake.database}.cluster_summary").count() == 0
    assert collect_tuples(spark.table(f"{lake.database}.continent_stats")) == [
        ("Ombrasia", 5)
    ]
    removed_reports_df = (
        build_inventory(spark, lake).filter("dataset LIKE 'cluster%'").drop("dataset")
    )
    assert collect_tuples(removed_reports_df) == [("refined", False, None, None)] * 2


def test_rerun_recovers_from_report_write_failure(
    spark, tmp_path, lake, cases, countries
):
    blocking_file = Path(lake.refined, "advanced")
    blocking_file.parent.mkdir(parents=True)
    blocking_file.write_text("a file where a folder belongs")
    with pytest.raises(Py4JJavaError):
        run_refresh(cases, countries, lake)
    assert not spark.catalog.databaseExists(lake.database)
    incomplete_df = build_inventory(spark, lake).filter("NOT complete")
    assert {row.dataset for row in incomplete_df.collect()} == {
        "clusters",
        "cluster_summary",
    }

    blocking_file.unlink()
    baseline_lake = Lake(str(tmp_path / "undisturbed"), f"{lake.database}_undisturbed")
    run_refresh(cases, countries, lake, partial(build_refined, cache=True))
    run_refresh(cases, countries, baseline_lake)
    assert_same_rows(
        collect_tuples(build_inventory(spark, lake)),
        collect_tuples(build_inventory(spark, baseline_lake)),
    )
    for report in reports.REPORTS:
        recovered_df = read_report(spark, report, lake.refined)
        assert_same_rows(
            collect_tuples(recovered_df),
            collect_tuples(read_report(spark, report, baseline_lake.refined)),
        )


class TestRestart:
    @staticmethod
    def stop(*_):
        raise InterruptedError

    def run_until_stopped(self, cases, countries, lake, run_id):
        with pytest.raises(InterruptedError):
            run_refresh(cases, countries, lake, self.stop, run_id)

    @staticmethod
    def assert_holds(spark, lake, cases, countries):
        stored_df = trusted.read_joined(spark, lake.trusted)
        expected_df = trusted.joined_rows(cases, countries, hot=()).select(
            stored_df.columns
        )
        assert_same_rows(collect_tuples(stored_df), collect_tuples(expected_df))

    @pytest.mark.parametrize(
        "names", [[], [None, "", "Velmora 0", "Velmora 0", "Unlisted"]]
    )
    def test_completed_zones_are_not_rewritten(self, spark, lake, countries, names):
        cases = make_df(spark, CASES, [case_row(name) for name in names])
        self.run_until_stopped(cases, countries, lake, "noon")
        completed_files = read_folder_contents(lake.root)
        outcomes = run_refresh(cases, countries, lake, run_id="noon")
        assert (
            read_folder_contents(lake.raw) | read_folder_contents(lake.trusted)
            == completed_files
        )
        self.assert_holds(spark, lake, cases, countries)
        assert len(skipped(outcomes)) == (2 if names else 7)
        report_rows = collect_tuples(spark.table(f"{lake.database}.continent_stats"))
        assert report_rows == ([("Velmora", 2)] if names else [])

    @pytest.mark.parametrize(
        ("first", "second"), [("noon", "one"), ("noon", None), ("", "")]
    )
    def test_new_or_missing_run_id_rebuilds_zones(
        self, spark, lake, cases, countries, first, second
    ):
        refresh_df = cases.filter("location LIKE 'Ombrasia%'")
        self.run_until_stopped(cases, countries, lake, first)
        self.run_until_stopped(refresh_df, countries, lake, second)
        self.assert_holds(spark, lake, refresh_df, countries)

    @pytest.mark.parametrize("step", ["write_joined", "write_rollup"])
    def test_incomplete_zone_is_rebuilt(
        self, spark, monkeypatch, lake, cases, countries, step
    ):
        refresh_df = cases.filter("location LIKE 'Ombrasia%'")
        self.run_until_stopped(cases, countries, lake, "noon")
        with monkeypatch.context() as patched:
            patched.setattr(trusted, step, self.stop)
            self.run_until_stopped(refresh_df, countries, lake, "one")
        raw_files = read_folder_contents(lake.raw)
        self.run_until_stopped(refresh_df, countries, lake, "one")
        assert read_folder_contents(lake.raw) == raw_files
        self.assert_holds(spark, lake, refresh_df, countries)
        rollup_df = trusted.read_rollup(spark, lake.trusted)
        assert collect_tuples(rollup_df.select("continent")) == [("Ombrasia",)]


class TestBackfill:
    @pytest.fixture(
        params=[[], ["Unlisted", None, "Aggregate"]], ids=["all match", "some stay"]
    )
    def cases(self, spark, request):
        names = ["Velmora 0", "Joins", "Joins", "Founds", *request.param]
        return make_df(spark, CASES, [case_row(name) for name in names])

    @pytest.fixture
    def enlarged(self, spark, countries):
        new_rows = [
            country("Joins"),
            country("Founds", "New / continent"),
            country("Aggregate", None),
        ]
        return countries.union(make_df(spark, COUNTRIES, new_rows))

    @staticmethod
    def assert_equals_rebuild(spark, lake, cases, updated_countries):
        stored_df = trusted.read_joined(spark, lake.trusted)
        rebuilt_df = trusted.joined_rows(cases, updated_countries).select(
            stored_df.columns
        )
        assert_same_rows(collect_tuples(stored_df), collect_tuples(rebuilt_df))

    def test_matches_full_rebuild_and_preserves_existing_files(
        self, spark, lake, cases, countries, enlarged
    ):
        trusted.write_joined(trusted.joined_rows(cases, countries), lake.trusted)
        matched_files = read_folder_contents(f"{lake.trusted}/joined/continent=Velmora")
        backfilled_count = backfill.backfill_countries(spark, lake.trusted, enlarged)
        assert (
            backfilled_count
            == cases.filter("location IN ('Joins', 'Founds', 'Aggregate')").count()
        )
        self.assert_equals_rebuild(spark, lake, cases, enlarged)

        files_after_backfill = read_folder_contents(lake.trusted)
        assert matched_files.items() <= files_after_backfill.items()
        assert backfill.backfill_countries(spark, lake.trusted, enlarged) == 0
        assert read_folder_contents(lake.trusted) == files_after_backfill

    def test_reads_fail_while_backfill_is_incomplete(
        self, spark, monkeypatch, lake, cases, countries, enlarged
    ):
        trusted.write_joined(trusted.joined_rows(cases, countries), lake.trusted)
        read_during_backfill = partial(trusted.read_joined, spark, lake.trusted)
        monkeypatch.setattr(
            backfill, "write_parquet", lambda *_: read_during_backfill()
        )
        with pytest.raises(RuntimeError, match="backfill"):
            backfill.backfill_countries(spark, lake.trusted, enlarged)
        with pytest.raises(RuntimeError, match="backfill"):
            build_refined(spark, f"{lake.trusted}/joined", lake.refined)

    @pytest.mark.parametrize(
        "sign", ["_spark_metadata", f"{null_partition_folder('continent')}/batch=0"]
    )
    def test_rejects_streaming_sink_directory(self, spark, lake, countries, sign):
        Path(lake.trusted, "joined", sign).mkdir(parents=True)
        with pytest.raises(ValueError, match="written by a stream"):
            backfill.backfill_countries(spark, lake.trusted, countries)

    @pytest.mark.parametrize(
        ("module", "step"),
        [(backfill, "write_partitioned"), (files, "move"), (backfill, "write_parquet")],
    )
    def test_rerun_completes_interrupted_backfill(
        self, spark, monkeypatch, lake, cases, countries, enlarged, module, step
    ):
        trusted.write_joined(trusted.joined_rows(cases, countries), lake.trusted)
        original_step = getattr(module, step)

        def crash_after_step(*args):
            original_step(*args)
            raise InterruptedError

        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(module, step, crash_after_step)
            backfill.backfill_countries(spark, lake.trusted, enlarged)
        for _ in range(2):
            backfill.backfill_countries(spark, lake.trusted, enlarged)
            self.assert_equals_rebuild(spark, lake, cases, enlarged)
