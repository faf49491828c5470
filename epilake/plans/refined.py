"""Refined zone: build the reports from the trusted data and write each as CSV."""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from epilake.operators.columns import (
    normalise_missing_values,
    cast_to_schema,
    empty_frame,
    present,
)
from epilake.operators.scaling import as_weighted_points
from epilake.plans.reports import REPORTS, Report, summarize_by_hdi_category
from epilake.plans.segments import (
    summarize_by_features,
    fit_on_rows,
    assign_row_clusters,
)
from epilake.plans.trusted import read_joined_dataset
from epilake.runtime import cached, checkpoint_dataframe, run_concurrently
from epilake.schemas import REPORT_INPUTS
from epilake.sources import files
from epilake.sources.catalog import refresh_tables_by_name
from epilake.sources.csv import csv_header, read_csv_strict, write_csv

log = logging.getLogger(__name__)

_WITHDRAWN_MARKER = "_withdrawn.json"


@dataclass(frozen=True)
class Outcome:
    """The result of a run for one report: written, or skipped with a reason."""

    report: Report
    skipped_because: str | None = None
    missing_columns: Sequence[str] = ()

    @property
    def written(self) -> bool:
        """Whether the report's output folder was overwritten."""
        return self.skipped_because is None


def build_refined(
    spark: SparkSession, data_source: str, output_uri: str, cache: bool = False
) -> list[Outcome]:
    """Run the analytics job: write every report the joined dataset at ``data_source`` supports.

    A report is skipped if its input columns are missing, if the input is empty, or, for the two
    cluster reports, if too few rows are valid. Any error fails the job.

    Reports that use the same summaries share a scan, and each scan reads only the Parquet columns
    it needs. ``cache`` reads the columns once for all reports instead, which helps when storage is
    slow and the columns fit on the executors.
    """
    joined = read_joined_dataset(spark, data_source)
    skipped = {}
    for report in REPORTS:
        if missing_columns := report.missing_inputs(joined.columns):
            reason = f"missing columns: {', '.join(missing_columns)}"
            skipped[report.name] = Outcome(report, reason, missing_columns)
    buildable = [report for report in REPORTS if report.name not in skipped]

    if joined.isEmpty():
        skipped |= {
            report.name: Outcome(report, "no input rows") for report in buildable
        }
    else:
        # Other producers may store totals as strings or doubles, and use NaN for null.
        typed = normalise_missing_values(
            cast_to_schema(
                joined.select(present(joined, REPORT_INPUTS.names)), REPORT_INPUTS
            )
        )
        with cached(typed) if cache else nullcontext(typed) as rows:
            skipped_cluster_reports = _publish_all(buildable, rows, output_uri)
        skipped |= {
            report.name: Outcome(report, "too few valid rows")
            for report in skipped_cluster_reports
        }

    for name, outcome in skipped.items():
        log.warning("Skipped report %s: %s", name, outcome.skipped_because)
    return [skipped.get(report.name, Outcome(report)) for report in REPORTS]


def publish_report(report: Report, rows: DataFrame, output_uri: str) -> DataFrame:
    """Build a report from its input rows, overwrite its folder, and read the result back.

    Catalog tables registered on the folder are refreshed to show the new rows immediately.
    """
    report_df = report.build(rows)
    path = f"{output_uri}/{report.folder}"
    write_csv(report_df, path, single_file=not report.grows)
    refresh_tables_by_name(rows.sparkSession, report.name)
    return read_csv_strict(rows.sparkSession, path, report_df.schema)


def withdraw_report(spark: SparkSession, report: Report, output_uri: str) -> None:
    """Overwrite a stored report with a header-only CSV so that stale rows are no longer served."""
    path = f"{output_uri}/{report.folder}"
    if files.exists(spark, path):
        write_csv(empty_frame(spark, report.schema), path, single_file=True)
        files.create_json(spark, f"{path}/{_WITHDRAWN_MARKER}", report.name)
        refresh_tables_by_name(spark, report.name)


def is_withdrawn(spark: SparkSession, folder: str) -> bool:
    """Check ``folder`` for the marker that distinguishes a withdrawn report from an empty one."""
    return files.exists(spark, f"{folder}/{_WITHDRAWN_MARKER}")


def stored_schema(spark: SparkSession, report: Report, output_uri: str) -> StructType:
    """Return the report's schema, excluding any columns its stored version was built without."""
    path = f"{output_uri}/{report.folder}"
    if report.narrows and files.is_complete(spark, path):
        return StructType([report.schema[name] for name in csv_header(spark, path)])
    return report.schema


def read_report(spark: SparkSession, report: Report, output_uri: str) -> DataFrame:
    """Read a stored report using its declared column types."""
    schema = stored_schema(spark, report, output_uri)
    return read_csv_strict(spark, f"{output_uri}/{report.folder}", schema)


def describe_outcomes(
    spark: SparkSession, outcomes: Sequence[Outcome], output_uri: str
) -> DataFrame:
    """Return one row per report outcome, with ``row_count`` read back from the output files."""
    outcome_dfs = []
    for outcome in outcomes:
        if outcome.written:
            report_df = read_report(spark, outcome.report, output_uri)
            count_df = report_df.selectExpr("count(*) AS row_count")
        else:
            count_df = spark.sql("SELECT bigint(NULL) AS row_count")
        missing_columns = lit(",".join(outcome.missing_columns) or None).cast("string")
        outcome_dfs.append(
            count_df.select(
                lit(outcome.report.name).alias("report"),
                lit(outcome.report.folder).alias("folder"),
                lit(outcome.written).alias("written"),
                missing_columns.alias("missing_columns"),
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, outcome_dfs)


def _publish_all(
    reports: Sequence[Report], joined: DataFrame, output_uri: str
) -> list[Report]:
    """Write the reports concurrently. Return the cluster reports if no model could be fitted."""
    cluster_reports = [report for report in reports if report.clustered]
    band_reports = [report for report in reports if report.banded]
    other_reports = [
        report for report in reports if not (report.clustered or report.banded)
    ]
    skipped_cluster_reports, *_ = run_concurrently(
        joined.sparkSession,
        [
            partial(_publish_cluster_reports, cluster_reports, joined, output_uri),
            partial(_publish_band_reports, band_reports, joined, output_uri),
            partial(_publish_concurrently, other_reports, joined, output_uri),
        ],
    )
    return skipped_cluster_reports


def _publish_cluster_reports(
    reports: list[Report], joined: DataFrame, output_uri: str
) -> list[Report]:
    if reports:
        summaries = checkpoint_dataframe(summarize_by_features(joined))
        model = fit_on_rows(summaries)
        if not model.centres:
            return reports
        write_tasks = []
        for report in reports:
            labelled = as_weighted_points(
                assign_row_clusters(joined if report.grows else summaries, model)
            )
            write_tasks.append(partial(publish_report, report, labelled, output_uri))
        run_concurrently(joined.sparkSession, write_tasks)
    return []


def _publish_band_reports(
    reports: Sequence[Report], joined: DataFrame, output_uri: str
) -> None:
    if reports:
        # Coalesce the few summary rows to one partition to group and sort without a shuffle.
        _publish_concurrently(
            reports,
            checkpoint_dataframe(summarize_by_hdi_category(joined)).coalesce(1),
            output_uri,
        )


def _publish_concurrently(
    reports: Sequence[Report], rows: DataFrame, output_uri: str
) -> None:
    write_tasks = [
        partial(publish_report, report, rows, output_uri) for report in reports
    ]
    run_concurrently(rows.sparkSession, write_tasks)
