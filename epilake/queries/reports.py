"""Standalone queries that each build one of the seven reports, write it as CSV and read it back."""

from pyspark.sql import DataFrame, SparkSession

from epilake.operators.columns import empty_frame
from epilake.operators.joins import NO_HOT_KEYS
from epilake.operators.kmeans import ClusterModel
from epilake.plans import reports
from epilake.plans.refined import publish_report
from epilake.plans.segments import (
    fit_cluster_model,
    expand_location_points,
    build_location_points,
)
from epilake.plans.trusted import prepare_cases, join_countries
from epilake.queries.inputs import Inputs
from epilake.queries.shared_sql import (
    HDI_CATEGORY_MEASURES,
    WITH_TABLES,
    correlation_sql,
)
from epilake.runtime import new_work_folder
from epilake.schemas import FEATURES, HDI, RATE


def continent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the joined rows per continent."""
    return _published(
        reports.CONTINENT_STATS, Inputs(spark, data_dir).places("continent")
    )


CONTINENT_STATS_SQL = f"""{WITH_TABLES}
SELECT continent, count(*) AS countries
FROM joined WHERE continent IS NOT NULL GROUP BY continent"""


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the mean and maximum of cases, deaths, population and case rate."""
    return _published(reports.NUMERIC_SUMMARY, Inputs(spark, data_dir).places())


NUMERIC_SUMMARY_SQL = f"""{WITH_TABLES}
SELECT count(*) AS total_records,
       avg(total_cases) AS avg_total_cases, max(total_cases) AS max_total_cases,
       avg(total_deaths) AS avg_total_deaths, max(total_deaths) AS max_total_deaths,
       avg(population) AS avg_population, max(population) AS max_population,
       avg(cases_per_thousand) AS avg_cases_per_thousand,
       max(cases_per_thousand) AS max_cases_per_thousand
FROM joined"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten joined rows by total cases."""
    inputs = Inputs(spark, data_dir)
    # Ranking needs no country attributes, so only the top ten rows are joined.
    top_cases_df = reports.top_rows_by_cases(
        prepare_cases(inputs.cases.select("location", "total_cases"))
    )
    return _published(
        reports.TOP_COUNTRIES,
        join_countries(top_cases_df, inputs.countries, NO_HOT_KEYS),
    )


TOP_COUNTRIES_SQL = f"""{WITH_TABLES}
SELECT location, continent, total_cases, population, cases_per_thousand
FROM joined WHERE total_cases IS NOT NULL ORDER BY total_cases DESC, location NULLS LAST LIMIT 10"""


def correlation_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate HDI, GDP and population density with the case rate per continent."""
    return _published(
        reports.CORRELATION_ANALYSIS, Inputs(spark, data_dir).places(RATE, *FEATURES)
    )


CORRELATION_ANALYSIS_SQL = f"""{WITH_TABLES}
SELECT continent,
       {correlation_sql("hdi", "cases_per_thousand")} AS hdi_cases_correlation,
       {correlation_sql("gdp", "cases_per_thousand")} AS gdp_cases_correlation,
       {correlation_sql("density", "cases_per_thousand")} AS density_cases_correlation,
       count(*) AS country_count, avg(hdi) AS avg_hdi, avg(gdp) AS avg_gdp
FROM complete GROUP BY continent"""


def hdi_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, mean case rate and mean deaths per million for each HDI category."""
    return _published(reports.HDI_ANALYSIS, Inputs(spark, data_dir).places(HDI))


HDI_ANALYSIS_SQL = f"""{WITH_TABLES}
SELECT hdi_category, {HDI_CATEGORY_MEASURES} FROM banded GROUP BY hdi_category"""


def clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid row with its k-means cluster, or no rows if too few are valid."""
    inputs = Inputs(spark, data_dir)
    points_df = build_location_points(inputs.cases, inputs.countries)
    model = fit_cluster_model(points_df)
    clustered_df = expand_location_points(model.assign(points_df), inputs.cases)
    return _build_clustered_report(reports.CLUSTERS, clustered_df, model)


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean indicators of each cluster produced by ``clusters``."""
    inputs = Inputs(spark, data_dir)
    points_df = build_location_points(inputs.cases, inputs.countries)
    model = fit_cluster_model(points_df)
    return _build_clustered_report(
        reports.CLUSTER_SUMMARY, model.assign(points_df), model
    )


def _published(report: reports.Report, df: DataFrame) -> DataFrame:
    return publish_report(report, df, new_work_folder(df.sparkSession, "refined"))


def _build_clustered_report(
    report: reports.Report, df: DataFrame, model: ClusterModel
) -> DataFrame:
    if not model.centres:
        return empty_frame(df.sparkSession, report.schema)
    return _published(report, df)
