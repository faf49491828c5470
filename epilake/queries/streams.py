"""Queries that run each streaming job over a full input table.

The table is replayed in several batches. The job stops after each batch and resumes from its
checkpoint. Each query returns the job's stored output after the final batch is processed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from epilake.operators.joins import NO_HOT_KEYS
from epilake.plans.countries import create_country_table, read_loaded_countries
from epilake.plans.incremental import read_running_rollup
from epilake.plans.segments import build_reference_model, build_location_points
from epilake.plans.trusted import joined_rows
from epilake.queries.inputs import Inputs, create_temp_table
from epilake.queries.segments import WITH_NEAREST_CENTROID
from epilake.queries.shared_sql import (
    FETCHED_UTC,
    ROLLUP_MEASURES,
    WITH_IMPORT,
    WITH_TABLES,
    latest_sql,
)
from epilake.queries.trusted import MAIN_COLUMNS
from epilake.runtime import new_work_folder
from epilake.sources.parquet import read_parquet
from epilake.streaming import jobs
from epilake.streaming.inbox import replay


def stream_trusted_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming case reports and append them to the trusted zone exactly once."""
    inputs = Inputs(spark, data_dir)
    output_path = new_work_folder(spark, "trusted/joined")
    _run(
        jobs.append_trusted,
        inputs.cases,
        countries=inputs.countries,
        target=output_path,
    )
    schema = joined_rows(inputs.cases, inputs.countries, NO_HOT_KEYS).schema
    return read_parquet(spark, output_path, schema).select(*MAIN_COLUMNS, "fetched_at")


STREAM_TRUSTED_JOINED_SQL = f"""{WITH_TABLES}
SELECT {", ".join(MAIN_COLUMNS)}, fetched_at FROM joined"""


def stream_continent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the continent rollup as case reports arrive."""
    inputs = Inputs(spark, data_dir)
    table = create_temp_table(spark, "rollup")
    _run(jobs.maintain_rollup, inputs.cases, countries=inputs.countries, table=table)
    return read_running_rollup(table)


STREAM_CONTINENT_ROLLUP_SQL = f"""{WITH_TABLES}
SELECT continent, {ROLLUP_MEASURES}, count(*) AS row_count FROM joined GROUP BY continent"""


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest row per location, handling late, duplicate and out-of-order reports."""
    table = create_temp_table(spark, "snapshot")
    _run(jobs.maintain_snapshot, Inputs(spark, data_dir).cases, table=table)
    return jobs.read_snapshot(table)


STREAM_LATEST_SNAPSHOT_SQL = f"""{WITH_TABLES},
counted AS (SELECT *, count(*) OVER (PARTITION BY location) AS rows_seen FROM cases)
SELECT location, report_date AS last_updated_date, total_cases, total_deaths, fetched_at, rows_seen
FROM ({latest_sql("counted")})"""


def stream_raw_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming case reports, regardless of how late the duplicates arrive."""
    output_path = new_work_folder(spark, "deduplicated")
    _run(jobs.append_first_arrivals, Inputs(spark, data_dir).cases, target=output_path)
    return jobs.read_deduplicated_reports(spark, output_path)


STREAM_RAW_DEDUPLICATE_SQL = f"""{WITH_TABLES}
SELECT DISTINCT location, last_updated_date, total_cases, total_deaths FROM cases"""


def stream_country_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream indicator file rows into the country table and return the inserted locations."""
    inputs = Inputs(spark, data_dir)
    table_path = new_work_folder(spark, "country_table")
    create_country_table(spark, table_path, inputs.countries)
    lines_df = inputs.country_lines
    rejects_path = new_work_folder(spark, "rejects")
    _run(
        jobs.load_arriving_countries,
        lines_df,
        "line_no",
        table=table_path,
        rejects=rejects_path,
    )
    return read_loaded_countries(spark, table_path)


STREAM_COUNTRY_LOAD_SQL = f"{WITH_IMPORT} SELECT * FROM added"


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, unmatched, undated and null-``total_cases`` rows per download hour."""
    inputs = Inputs(spark, data_dir)
    table = create_temp_table(spark, "hourly_intake")
    _run(jobs.maintain_intake, inputs.cases, countries=inputs.countries, table=table)
    return table.read()


STREAM_HOURLY_INTAKE_SQL = f"""{WITH_TABLES}
SELECT to_timestamp(epoch(date_trunc('hour', {FETCHED_UTC}))) AS hour_start, count(*) AS row_count,
       count(*) - count(d.location) AS unmatched_rows,
       count(*) - count(report_date) AS undated_rows,
       count(*) - count(total_cases) AS rows_without_cases
FROM cases c LEFT JOIN countries d ON c.location = d.location GROUP BY ALL"""


def stream_cluster_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the next download and assign clusters, using scaling fitted on existing reports."""
    inputs = Inputs(spark, data_dir)
    output_path = new_work_folder(spark, "segments")
    _run(
        jobs.append_segments,
        inputs.download,
        # All rows in a download have the same fetched_at, so batch by location hash instead.
        position="hash(location)",
        countries=inputs.countries,
        model=build_reference_model(
            build_location_points(inputs.cases, inputs.countries)
        ),
        target=output_path,
    )
    return read_parquet(spark, output_path, jobs.CLUSTER_LABELS_SCHEMA).drop("batch")


STREAM_CLUSTER_SCORING_SQL = f"""{WITH_NEAREST_CENTROID}
SELECT location, total_cases, cluster, distance FROM download JOIN nearest USING (location)
WHERE total_cases IS NOT NULL AND EXISTS (FROM valid)"""


def _run(
    job: Callable[..., DataStreamWriter],
    df: DataFrame,
    position: str = "unix_seconds(fetched_at)",
    **job_kwargs: object,
) -> None:
    """Replay ``df`` through ``job`` using a new checkpoint location."""
    checkpoint_path = new_work_folder(df.sparkSession, "checkpoint")
    replay(df, expr(position), partial(job, checkpoint=checkpoint_path, **job_kwargs))
