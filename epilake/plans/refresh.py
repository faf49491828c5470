"""Run a full refresh from the sources to the catalog, and validate its outputs."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from epilake.plans.raw import CASES_FOLDER, COUNTRIES_FOLDER, land_raw
from epilake.plans.refined import (
    Outcome,
    build_refined,
    is_withdrawn,
    read_report,
    withdraw_report,
)
from epilake.plans.reports import CONTINENT_STATS, REPORTS
from epilake.plans.serving import DEFAULT_DATABASE, register_reports
from epilake.plans.trusted import (
    JOINED_FOLDER,
    ROLLUP_FOLDER,
    build_trusted,
    read_joined,
    read_rollup,
    list_pending_backfills,
)
from epilake.sources import files
from epilake.sources.catalog import table_name

log = logging.getLogger(__name__)

# Identifies the run that wrote a dataset. Stored in its folder, so an overwrite also removes it.
_RUN_MARKER = "_run.json"

# For each dataset, an aggregate that changes if a row is dropped or duplicated.
_CONTROL_TOTALS = {
    "joined": "sum(total_cases)",
    "analytics": "sum(total_cases)",
    "continent_stats": "sum(countries)",
    "numeric_summary": "sum(total_records)",
    "top_countries": "sum(total_cases)",
    "correlation_analysis": "sum(country_count)",
    "hdi_analysis": "sum(countries)",
    "clusters": "count(DISTINCT location)",
    "cluster_summary": "sum(countries)",
}


@dataclass(frozen=True)
class Lake:
    """Paths of the three data lake zones under one root, and the database serving the reports."""

    root: str
    database: str = DEFAULT_DATABASE

    @property
    def raw(self) -> str:
        """Path of the raw zone, which stores the source data as received."""
        return f"{self.root}/raw"

    @property
    def trusted(self) -> str:
        """Path of the trusted zone, which stores the typed and enriched rows."""
        return f"{self.root}/trusted"

    @property
    def refined(self) -> str:
        """Path of the refined zone, which stores the reports."""
        return f"{self.root}/refined"


def run_refresh(
    cases: DataFrame,
    countries: DataFrame,
    lake: Lake,
    report_stage: Callable[[SparkSession, str, str], Sequence[Outcome]] = build_refined,
    run_id: str | None = None,
) -> Sequence[Outcome]:
    """Rebuild all three zones from a download and register the reports.

    Each stage reads the previous stage's output and fully overwrites its own. The first error
    aborts the run and propagates to the caller; rerunning requires no cleanup. ``report_stage`` is
    ``build_refined`` or a configured variant of it.

    Restarting with the same ``run_id`` skips any completed raw and trusted stages and does not
    reread landed sources, so each download needs a unique id. Without an id, every stage runs.
    """
    spark = cases.sparkSession
    raw_paths = [f"{lake.raw}/{folder}" for folder in (CASES_FOLDER, COUNTRIES_FOLDER)]
    joined_path = f"{lake.trusted}/{JOINED_FOLDER}"
    trusted_paths = [joined_path, f"{lake.trusted}/{ROLLUP_FOLDER}"]

    if is_resumed := _is_written_by_run(spark, run_id, raw_paths):
        log.info("Run %s has already landed its sources in %s", run_id, lake.raw)
    else:
        log.info("Landing the sources in %s", lake.raw)
        land_raw(cases, countries, lake.raw)
        _write_run_markers(spark, run_id, raw_paths)

    if (
        is_resumed
        and _is_written_by_run(spark, run_id, trusted_paths)
        and not list_pending_backfills(spark, joined_path)
    ):
        log.info("Run %s has already built %s", run_id, lake.trusted)
    else:
        log.info("Building %s", lake.trusted)
        build_trusted(spark, lake.raw, lake.trusted)
        _write_run_markers(spark, run_id, trusted_paths)

    log.info("Building %s", lake.refined)
    outcomes = report_stage(spark, joined_path, lake.refined)
    for outcome in outcomes:
        if not outcome.written:
            withdraw_report(spark, outcome.report, lake.refined)
    log.info("Registering the reports in the database %s", lake.database)
    register_reports(spark, lake.refined, lake.database)
    return outcomes


def build_inventory(spark: SparkSession, lake: Lake) -> DataFrame:
    """List each trusted and refined dataset with a ``complete`` flag, row count and control total.

    Completeness is evaluated eagerly, at call time. Both metrics are null for an incomplete
    dataset, including any report that the last run skipped.
    """
    datasets = [
        (
            JOINED_FOLDER,
            "trusted",
            JOINED_FOLDER,
            partial(read_joined, spark, lake.trusted),
        ),
        (
            ROLLUP_FOLDER,
            "trusted",
            ROLLUP_FOLDER,
            partial(read_rollup, spark, lake.trusted),
        ),
    ]
    for report in REPORTS:
        read_dataset = partial(read_report, spark, report, lake.refined)
        datasets.append((report.name, "refined", report.folder, read_dataset))

    inventory_dfs = []
    for name, zone, folder, read_dataset in datasets:
        path = f"{lake.root}/{zone}/{folder}"
        is_complete = files.is_complete(spark, path) and not is_withdrawn(spark, path)
        if is_complete:
            totals = read_dataset().selectExpr(
                "count(*)", f"coalesce({_CONTROL_TOTALS[name]}, 0)"
            )
        else:
            totals = spark.sql("SELECT bigint(NULL), bigint(NULL)")
        inventory_dfs.append(totals.select(lit(name), lit(zone), lit(is_complete), "*"))
    columns = ["dataset", "zone", "complete", "row_count", "control_total"]
    return reduce(DataFrame.union, inventory_dfs).toDF(*columns)


def reconcile_continents(spark: SparkSession, lake: Lake) -> DataFrame:
    """Compare per-continent metrics across the joined dataset, rollup and continent report.

    A continent present in any of the three gets a row, which exposes stale data from earlier runs.
    """
    joined = read_joined(spark, lake.trusted)
    joined_counts = joined.groupBy("continent").agg(count("*").alias("joined_rows"))
    report_df = spark.table(table_name(lake.database, CONTINENT_STATS.name))
    combined = joined_counts
    for df in (read_rollup(spark, lake.trusted), report_df):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy("continent").agg(
        *[F.max(c).alias(c) for c in combined.columns[1:]]
    )


def _is_written_by_run(
    spark: SparkSession, run_id: str | None, folders: Sequence[str]
) -> bool:
    """Check whether all the datasets are complete and were last written by this run."""
    return bool(run_id) and all(
        files.is_complete(spark, folder)
        and files.exists(spark, f"{folder}/{_RUN_MARKER}")
        and files.read_json(spark, f"{folder}/{_RUN_MARKER}") == run_id
        for folder in folders
    )


def _write_run_markers(
    spark: SparkSession, run_id: str | None, folders: Sequence[str]
) -> None:
    if run_id:
        for folder in folders:
            files.create_json(spark, f"{folder}/{_RUN_MARKER}", run_id)
