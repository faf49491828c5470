"""The command line: one command per job. Any error ends the process with a non-zero status."""

import importlib
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from epilake.operators.columns import cast_to_schema
from epilake.plans import countries, incremental, raw, serving, trusted
from epilake.plans.backfill import backfill_countries
from epilake.plans.refined import Outcome, build_refined
from epilake.plans.refresh import Lake, run_refresh
from epilake.plans.reports import REPORTS, get_report
from epilake.plans.segments import fit_on_rows
from epilake.schemas import CASES, COUNTRIES, COUNTRY_LINES
from epilake.session import build_session
from epilake.sources.csv import read_csv, read_csv_with_row_ids
from epilake.sources.jdbc import KEY_LENGTH, DatabaseTable
from epilake.sources.models import load_model, save_model
from epilake.sources.parquet import read_parquet
from epilake.sources.versioned import VersionedTable
from epilake.streaming import jobs
from epilake.streaming.inbox import catch_up, read_inbox

_SOURCE_HELP = "Parquet dataset, or CSV if the path ends in .csv"
_COUNTRIES_HELP = f"{_SOURCE_HELP}, or a jdbc: URL"
_SPLIT_HELP = "read each CSV file in many tasks; its values must not hold line breaks"


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv`` names."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("epilake").setLevel(logging.INFO)
    args.run(build_session(f"epilake {args.command}"), args)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Replace all three zones from a download and register the reports."""
    sources = _read_raw_sources(spark, args)
    lake = Lake(args.root, args.database)
    _print_outcomes(run_refresh(*sources, lake, run_id=args.run_id))


def land(spark: SparkSession, args: Namespace) -> None:
    """Replace the raw zone with snapshots of the sources."""
    raw.land_raw(*_read_raw_sources(spark, args), args.raw)


def extract(spark: SparkSession, args: Namespace) -> None:
    """Replace only the raw country dataset, from the database."""
    raw.extract_countries(spark, _build_database_table(args), args.raw)


def etl(spark: SparkSession, args: Namespace) -> None:
    """Replace the trusted zone with the enriched rows of the raw zone."""
    trusted.build_trusted(
        spark, args.raw, args.trusted, args.rebalance, args.infer_types
    )


def reports(spark: SparkSession, args: Namespace) -> None:
    """Write the seven reports from a joined dataset."""
    _print_outcomes(build_refined(spark, args.data_source, args.output_uri, args.cache))


def register(spark: SparkSession, args: Namespace) -> None:
    """Register the reports as catalog tables."""
    serving.register_reports(spark, args.output_uri, args.database)


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Print up to 1,000 rows of a report as a JSON array."""
    if args.output_uri:
        serving.register_reports(
            spark, args.output_uri, args.database, [get_report(args.report)]
        )
    records = serving.to_json_records(
        serving.fetch_report(spark, args.database, args.report)
    )
    print("[" + ",".join(row.record for row in records.collect()) + "]")


def sql(spark: SparkSession, args: Namespace) -> None:
    """Answer an SQL query over the tables joined and analytics."""
    joined = trusted.read_joined(spark, args.trusted)
    rollup = trusted.read_rollup(spark, args.trusted)
    _write_or_show(serving.run_adhoc_query(args.question, joined, rollup), args.output)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write all joined rows as JSON records, one per line."""
    serving.export_records(trusted.read_joined(spark, args.trusted), args.output)


def load_countries(spark: SparkSession, args: Namespace) -> None:
    """Add the new locations of an indicator CSV file to the country table."""
    lines = read_csv_with_row_ids(spark, args.file, "line_no")
    if args.countries.startswith("jdbc:"):
        print(
            countries.load_countries_into_database(
                lines, _build_database_table(args), args.key_length
            )
        )
    else:
        print(countries.load_countries(lines, args.countries))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Enrich the trusted rows that match a country only since the last load."""
    print(
        backfill_countries(spark, args.trusted, _read_countries(spark, args)),
        "rows enriched",
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Apply one download to the stored current rows and the stored continent roll-up."""
    download = _read(spark, args, args.cases, CASES)
    snapshot = VersionedTable(spark, args.snapshot)
    rollup = VersionedTable(spark, args.rollup)
    incremental.merge_snapshot(snapshot, download, args.download_id)
    incremental.add_to_rollup(
        rollup, download, _read_countries(spark, args), args.download_id
    )


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a merged or streamed table that are safe to expire."""
    for folder in VersionedTable(spark, args.table).superseded():
        print(folder)


def fit(spark: SparkSession, args: Namespace) -> None:
    """Fit the segment model on the trusted rows and save it."""
    model = fit_on_rows(trusted.read_joined(spark, args.trusted))
    if not model.centres:
        raise SystemExit(f"{model.scaling.rows} valid rows are too few to fit a model")
    save_model(spark, model, args.model)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    job = _build_streaming_job(spark, args)
    if args.every:
        job.trigger(processingTime=args.every).start().awaitTermination()
    else:
        catch_up(job)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a function of epilake.queries on a folder of input tables."""
    module, _, name = args.name.partition(".")
    function = getattr(importlib.import_module(f"epilake.queries.{module}"), name)
    _write_or_show(function(spark, args.data_dir), args.output)


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(prog="epilake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, **required: str) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return _add_required_options(added, **required)

    zones = {"raw": "folder of the raw zone", "trusted": "folder of the trusted zone"}
    sources = {"cases": _SOURCE_HELP, "countries": _COUNTRIES_HELP}
    refined_help = "folder of the refined zone"

    refreshing = command(refresh, **sources, root="folder that holds the three zones")
    refreshing.add_argument(
        "--run_id", help="new for each download; repeat it to resume that run"
    )
    command(land, **sources, raw=zones["raw"])
    command(extract, countries="jdbc: URL", raw=zones["raw"])
    enriching = command(etl, **zones)
    enriching.add_argument(
        "--rebalance", action="store_true", help="shuffle to even out the files"
    )
    enriching.add_argument(
        "--infer_types", action="store_true", help="ignore the declared types"
    )
    command(
        reports, data_source="the joined dataset", output_uri=refined_help
    ).add_argument(
        "--cache", action="store_true", help="read the input once for all reports"
    )
    registering = command(register, output_uri=refined_help)
    fetching = command(fetch)
    fetching.add_argument("report", choices=sorted(report.name for report in REPORTS))
    fetching.add_argument(
        "--output_uri", help=f"{refined_help}, if the catalog doesn't persist"
    )
    for uses_catalog in (refreshing, registering, fetching):
        uses_catalog.add_argument("--database", default=serving.DEFAULT_DATABASE)

    asking = command(sql, trusted=zones["trusted"])
    asking.add_argument("question", help="one query in Spark SQL")
    querying = command(query, data_dir="folder of the input tables")
    querying.add_argument(
        "name", help="module and function, such as quality.report_date_audit"
    )
    for gives_rows in (asking, querying):
        gives_rows.add_argument(
            "--output", help="new Parquet folder; without it, show some rows"
        )

    command(export, trusted=zones["trusted"], output="new folder for the records")
    loading = command(
        load_countries, file="indicator CSV file", countries="Parquet or jdbc: URL"
    )
    loading.add_argument(
        "--key_length", type=int, default=KEY_LENGTH, help="for a new JDBC table"
    )
    command(backfill, trusted=zones["trusted"], countries=_COUNTRIES_HELP)
    command(
        merge,
        **sources,
        download_id="name of the download; each is applied only once",
        snapshot="folder of the table of current rows",
        rollup="folder of the running roll-up",
    )
    command(superseded, table="folder of the table")
    command(fit, trusted=zones["trusted"], model="new folder for the model")
    _add_streaming_subcommands(command(stream))
    return parser


def _add_streaming_subcommands(parser: ArgumentParser) -> None:
    joins = {"countries": _COUNTRIES_HELP}
    needs = {
        "trusted": joins,
        "rollup": joins,
        "intake": joins,
        "segments": {**joins, "model": "folder of a saved model"},
        "snapshot": {},
        "deduplicate": {},
        "countries": {"rejects": "folder for lines without a location"},
    }
    names = parser.add_subparsers(dest="job", required=True)
    for name, own in needs.items():
        job = _add_required_options(
            names.add_parser(name),
            inbox="folder in which files arrive",
            target="folder that the job keeps up to date",
            checkpoint="shared folder for the job's progress",
            **own,
        )
        job.add_argument(
            "--every", help="such as '5 minutes'; without it, catch up and stop"
        )
        # Cutting a delivery of indicator lines in two could let a later line win.
        if name != "countries":
            job.add_argument(
                "--max_batch_bytes", type=int, help="cut a backlog into batches"
            )


def _build_streaming_job(spark: SparkSession, args: Namespace) -> DataStreamWriter:
    if args.job == "countries":
        lines = read_inbox(spark, args.inbox, COUNTRY_LINES)
        return jobs.load_arriving_countries(
            lines, args.target, args.rejects, args.checkpoint
        )

    cases = read_inbox(spark, args.inbox, CASES, args.max_batch_bytes)
    table = VersionedTable(spark, args.target)
    if args.job == "snapshot":
        return jobs.maintain_snapshot(cases, table, args.checkpoint)
    if args.job == "deduplicate":
        return jobs.append_first_arrivals(cases, args.target, args.checkpoint)

    listed = _read_countries(spark, args)
    if args.job == "trusted":
        return jobs.append_trusted(cases, listed, args.target, args.checkpoint)
    if args.job == "rollup":
        return jobs.maintain_rollup(cases, listed, table, args.checkpoint)
    if args.job == "intake":
        return jobs.maintain_intake(cases, listed, table, args.checkpoint)
    model = load_model(spark, args.model)
    return jobs.append_segments(cases, listed, model, args.target, args.checkpoint)


def _add_required_options(parser: ArgumentParser, **required: str) -> ArgumentParser:
    for name, description in required.items():
        parser.add_argument(f"--{name}", required=True, help=description)
    if "countries" in required:
        parser.add_argument(
            "--jdbc_table", default="country_data", help="table in the database"
        )
        parser.add_argument(
            "--jdbc_properties", type=Path, help="JSON file with user and password"
        )
        parser.add_argument("--split_csv", action="store_true", help=_SPLIT_HELP)
    return parser


def _read(
    spark: SparkSession, args: Namespace, path: str, schema: StructType
) -> DataFrame:
    if path.endswith(".csv"):
        return read_csv(spark, path, schema, line_breaks=not args.split_csv)
    return read_parquet(spark, path)


def _read_raw_sources(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    """Cases and countries, with the cells of CSV sources left as text."""
    untyped = StructType()
    return _read(spark, args, args.cases, untyped), _read_countries(
        spark, args, untyped
    )


def _read_countries(
    spark: SparkSession, args: Namespace, schema: StructType = COUNTRIES
) -> DataFrame:
    if args.countries.startswith("jdbc:"):
        return cast_to_schema(_build_database_table(args).read(spark), schema)
    return _read(spark, args, args.countries, schema).drop("line_no")


def _build_database_table(args: Namespace) -> DatabaseTable:
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return DatabaseTable(args.countries, args.jdbc_table, "location", properties)


def _print_outcomes(outcomes: Sequence[Outcome]) -> None:
    for outcome in outcomes:
        status = (
            "written" if outcome.written else f"skipped ({outcome.skipped_because})"
        )
        print(f"{outcome.report.name}: {status}")


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
