"""End-to-end tests that run the CLI commands in typical workflow order."""

import csv
import json
import uuid

import pytest

from epilake.cli import main
from epilake.schemas import CASES, COUNTRIES, COUNTRY_LINES
from epilake.sources.versioned import VersionedTable
from tests.rows import case_row, country, make_df, line, make_distinct_locations


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns captured stdout."""

    def run_command(command, *extra_args):
        main([*command.replace("~", str(tmp_path)).split(), *extra_args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture(autouse=True)
def source_files(tmp_path):
    cases, countries = make_distinct_locations(12)
    write_csv_file(
        tmp_path / "cases.csv", CASES.names, [*cases, case_row("Newland", 5)]
    )
    write_csv_file(tmp_path / "countries.csv", COUNTRIES.names, countries)
    write_csv_file(
        tmp_path / "more.csv", COUNTRIES.names, [country("Newland", "Ilunesia", "50.0")]
    )


def write_csv_file(path, columns, rows):
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, columns)
        writer.writeheader()
        writer.writerows(rows)


def test_refresh_publishes_report_that_can_be_fetched(run):
    database_args = f"--database test_{uuid.uuid4().hex}"
    source_args = "--cases ~/cases.csv --countries ~/countries.csv"
    stdout = run(f"refresh {source_args} --root ~/lake {database_args}")
    assert stdout.count(": written") == 7
    report_json = run(f"fetch continent_stats {database_args}")
    assert json.loads(report_json) == [{"continent": "Velmora", "countries": "12"}]


def test_stages_run_individually_with_country_load_and_backfill(spark, tmp_path, run):
    assert "added=12" in run(
        "load_countries --file ~/countries.csv --countries ~/table"
    )
    run("land --cases ~/cases.csv --countries ~/table --raw ~/raw")
    run("etl --raw ~/raw --trusted ~/trusted --rebalance")
    assert "added=1," in run("load_countries --file ~/more.csv --countries ~/table")
    assert (
        run("backfill --trusted ~/trusted --countries ~/table") == "1 rows enriched\n"
    )

    run("reports --data_source ~/trusted/joined --output_uri ~/refined --cache")
    report_json = run(
        f"fetch continent_stats --output_uri ~/refined --database test_{uuid.uuid4().hex}"
    )
    assert {"continent": "Ilunesia", "countries": "1"} in json.loads(report_json)
    query = "SELECT avg_cases_per_thousand FROM analytics WHERE continent = 'Ilunesia'"
    assert "100.0" in run("sql --trusted ~/trusted", query)
    run("export --trusted ~/trusted --output ~/records")
    assert spark.read.json(str(tmp_path / "records")).count() == 13

    run("fit --trusted ~/trusted --model ~/model")
    make_df(spark, CASES, [case_row("Newland"), case_row("Unlisted")]).write.parquet(
        str(tmp_path / "inbox")
    )
    path_args = "--inbox ~/inbox --target ~/labels --checkpoint ~/checkpoint"
    run(f"stream segments {path_args} --countries ~/table --model ~/model")
    labels_df = spark.read.parquet(str(tmp_path / "labels"))
    assert [row.location for row in labels_df.collect()] == ["Newland"]


def test_countries_load_over_jdbc_and_extract_to_raw_zone(spark, tmp_path, run):
    # Dummy credentials for an in-memory database visible only to this process.
    (tmp_path / "login.json").write_text('{"user": "loader", "password": "none"}')
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    jdbc_args = f"--countries {url} --jdbc_properties ~/login.json"
    assert "added=12" in run(f"load_countries --file ~/countries.csv {jdbc_args}")
    run(f"extract {jdbc_args} --raw ~/raw")
    assert spark.read.csv(str(tmp_path / "raw/country_data"), header=True).count() == 12


def test_merge_retry_is_idempotent(spark, tmp_path, run):
    source_args = "--cases ~/cases.csv --countries ~/countries.csv"
    for _ in range(2):
        run(
            f"merge {source_args} --download_id noon --snapshot ~/snapshot --rollup ~/rollup"
        )
    assert VersionedTable(spark, str(tmp_path / "snapshot")).read().count() == 13
    rollup_df = VersionedTable(spark, str(tmp_path / "rollup")).read()
    assert sorted(row.row_count for row in rollup_df.collect()) == [1, 12]

    run(
        f"merge {source_args} --download_id evening --snapshot ~/snapshot --rollup ~/rollup"
    )
    assert run("superseded --table ~/rollup").split() == [
        str(min((tmp_path / "rollup").iterdir()))
    ]


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        ("trusted --countries ~/countries.csv --split_csv", 3),
        ("rollup --countries ~/countries.csv", 2),
        ("intake --countries ~/countries.csv", 1),
        ("snapshot", 2),
        ("deduplicate --max_batch_bytes 1", 2),
        ("countries --rejects ~/rejects", 2),
    ],
)
def test_each_stream_processes_available_data_and_stops(
    spark, tmp_path, run, job, rows
):
    names = ["Velmora 0", "Velmora 0", "Unlisted"]
    if job.startswith("countries"):
        input_df = make_df(
            spark, COUNTRY_LINES, [line(n, name) for n, name in enumerate(names)]
        )
    else:
        input_df = make_df(spark, CASES, [case_row(name) for name in names])
    input_df.write.parquet(str(tmp_path / "inbox"))
    run(f"stream {job} --inbox ~/inbox --target ~/target --checkpoint ~/checkpoint")
    output_files = [str(file) for file in (tmp_path / "target").rglob("*.parquet")]
    assert spark.read.parquet(*output_files).count() == rows


def test_named_query_writes_its_result(spark, tmp_path, run, small_dir):
    run(f"query quality.report_row_funnel --data_dir {small_dir} --output ~/funnel")
    assert spark.read.parquet(str(tmp_path / "funnel")).first().can_cluster


@pytest.mark.parametrize("command", ["reports --data_source ~/joined", "fetch secrets"])
def test_rejects_missing_argument_or_unknown_report(run, command):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code == 2
