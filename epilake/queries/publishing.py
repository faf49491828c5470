"""End-to-end queries that build, register and serve reports and run the hourly refresh."""

from pyspark.sql import DataFrame, SparkSession

from epilake.plans import serving
from epilake.plans.refined import (
    Outcome,
    build_refined,
    describe_outcomes,
    publish_report,
)
from epilake.plans.refresh import (
    Lake,
    build_inventory,
    reconcile_continents,
    run_refresh,
)
from epilake.plans.reports import CLUSTERS, CONTINENT_STATS
from epilake.plans.segments import (
    fit_cluster_model,
    expand_location_points,
    build_location_points,
)
from epilake.plans.trusted import JOINED_FOLDER, write_joined
from epilake.queries.inputs import Inputs, create_temp_lake
from epilake.queries.shared_sql import ROLLUP_MEASURES, WITH_TABLES, joined_sql
from epilake.runtime import new_work_folder

# Row count and control total for each dataset in a full run. Both are null for skipped datasets.
WITH_DATASETS = f"""{WITH_TABLES},
top_rows AS (
    SELECT total_cases FROM joined WHERE total_cases IS NOT NULL ORDER BY 1 DESC LIMIT 10),
sizes(dataset, section, n, total) AS (
    SELECT 'joined', NULL, count(*), sum(total_cases) FROM joined
    UNION ALL SELECT 'analytics', NULL, count(DISTINCT [continent]), sum(total_cases) FROM joined
    UNION ALL SELECT 'continent_stats', 'descriptive', count(DISTINCT continent), count(continent)
              FROM joined
    UNION ALL SELECT 'numeric_summary', 'descriptive', 1, count(*) FROM joined
    UNION ALL SELECT 'top_countries', 'exploratory', count(*), sum(total_cases) FROM top_rows
    UNION ALL SELECT 'correlation_analysis', 'exploratory', count(DISTINCT [continent]), count(*)
              FROM complete
    UNION ALL SELECT 'hdi_analysis', 'exploratory', count(DISTINCT hdi_category), count(*)
              FROM banded
    UNION ALL SELECT 'clusters', 'advanced', count(*), count(DISTINCT location) FROM valid
    UNION ALL SELECT 'cluster_summary', 'advanced', least(4, count(DISTINCT [hdi, gdp, density])),
                     count(*) FROM valid),
gated AS (
    SELECT *, CASE WHEN section IS NULL THEN true
                   WHEN section = 'advanced' THEN (SELECT count(*) > 10 FROM valid)
                   ELSE (SELECT count(*) > 0 FROM joined) END AS written
    FROM sizes),
datasets AS (
    SELECT dataset, section, written, CASE WHEN written THEN n::BIGINT END AS row_count,
           CASE WHEN written THEN coalesce(total, 0)::BIGINT END AS control_total
    FROM gated)"""


def refined_reports_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analytics job and return each report's write status and row count."""
    lake = Lake(new_work_folder(spark, "lake"))
    outcomes = write_trusted_and_build_reports(Inputs(spark, data_dir).joined, lake)
    summary = describe_outcomes(spark, outcomes, lake.refined)
    return summary.select("report", "folder", "written", "row_count")


REFINED_REPORTS_BUILD_SQL = f"""{WITH_DATASETS}
SELECT dataset AS report, section || '/' || dataset AS folder, written, row_count
FROM datasets WHERE section IS NOT NULL"""


def report_catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register all reports, and return their schemas and row counts from the catalog."""
    lake = create_temp_lake(spark)
    write_trusted_and_build_reports(Inputs(spark, data_dir).joined, lake)
    serving.register_reports(spark, lake.refined, lake.database)
    return serving.describe_reports(spark, lake.database)


REPORT_CATALOG_REGISTER_SQL = f"""{WITH_DATASETS},
declared(dataset, fields) AS (VALUES
    ('continent_stats', 'continent string, countries bigint'),
    ('numeric_summary', 'total_records bigint, avg_total_cases double, max_total_cases bigint,
        avg_total_deaths double, max_total_deaths bigint, avg_population double,
        max_population bigint, avg_cases_per_thousand double, max_cases_per_thousand double'),
    ('top_countries', 'location string, continent string, total_cases bigint, population bigint,
        cases_per_thousand double'),
    ('correlation_analysis', 'continent string, hdi_cases_correlation double,
        gdp_cases_correlation double, density_cases_correlation double, country_count bigint,
        avg_hdi double, avg_gdp double'),
    ('hdi_analysis', 'hdi_category string, countries bigint, avg_cases_per_thousand double,
        avg_deaths_per_million double'),
    ('clusters', 'location string, continent string, cluster int, human_development_index double,
        gdp_per_capita double, cases_per_thousand double'),
    ('cluster_summary', 'cluster int, countries bigint, avg_hdi double, avg_gdp double,
        avg_density double, avg_cases_per_thousand double')),
listed AS (SELECT dataset, regexp_split_to_array(fields, ',\\s+') AS field FROM declared),
numbered AS (
    SELECT dataset, generate_subscripts(field, 1) AS n, unnest(field) AS field FROM listed)
SELECT dataset AS table_name, n::INT AS position, split_part(field, ' ', 1) AS column_name,
       split_part(field, ' ', 2) AS data_type, coalesce(row_count, 0) AS row_count
FROM numbered JOIN datasets USING (dataset)"""


def report_serve_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the continent report, fetch it by name, and return it as JSON records."""
    lake = create_temp_lake(spark)
    publish_report(
        CONTINENT_STATS, Inputs(spark, data_dir).places("continent"), lake.refined
    )
    serving.register_reports(spark, lake.refined, lake.database, [CONTINENT_STATS])
    report = serving.fetch_report(spark, lake.database, "continent_stats")
    return serving.to_json_records(report, keep=["continent"])


REPORT_SERVE_JSON_SQL = f"""{WITH_TABLES}
SELECT continent,
       json_object('continent', continent, 'countries', count(*)::VARCHAR)::VARCHAR AS record
FROM joined WHERE continent IS NOT NULL GROUP BY continent"""


def report_fetch_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full clusters report and fetch it by name, up to the serving row limit."""
    inputs = Inputs(spark, data_dir)
    lake = create_temp_lake(spark)
    locations = build_location_points(inputs.cases, inputs.countries)
    labelled = expand_location_points(
        fit_cluster_model(locations).assign(locations), inputs.cases
    )
    publish_report(CLUSTERS, labelled, lake.refined)
    serving.register_reports(spark, lake.refined, lake.database, [CLUSTERS])
    return serving.fetch_report(spark, lake.database, "clusters")


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages in one lake and return row counts and control totals for the nine datasets."""
    inputs = Inputs(spark, data_dir)
    lake = create_temp_lake(spark)
    run_refresh(inputs.cases, inputs.countries, lake)
    return build_inventory(spark, lake).drop("complete")


FULL_REFRESH_RUN_SQL = f"""{WITH_DATASETS}
SELECT dataset, CASE WHEN section IS NULL THEN 'trusted' ELSE 'refined' END AS zone,
       row_count, control_total
FROM datasets"""


def hourly_refresh_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a lake from existing reports, then the next download, and reconcile by continent."""
    inputs = Inputs(spark, data_dir)
    lake = create_temp_lake(spark)
    run_refresh(inputs.cases, inputs.countries, lake)
    run_refresh(inputs.download, inputs.countries, lake)
    return reconcile_continents(spark, lake)


HOURLY_REFRESH_REPLACE_SQL = f"""{WITH_TABLES}
SELECT continent, count(*) AS joined_rows, {ROLLUP_MEASURES},
       nullif(count(continent), 0) AS countries
FROM ({joined_sql("download")}) GROUP BY continent"""


def write_trusted_and_build_reports(joined: DataFrame, lake: Lake) -> list[Outcome]:
    """Write joined rows to the lake's trusted zone and run the analytics job on them."""
    write_joined(joined, lake.trusted)
    return build_refined(
        joined.sparkSession, f"{lake.trusted}/{JOINED_FOLDER}", lake.refined
    )
