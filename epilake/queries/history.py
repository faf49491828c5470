"""Queries for location snapshots, trends and incremental updates from the next download."""

from pyspark.sql import DataFrame, SparkSession

from epilake.plans import history, incremental
from epilake.queries.inputs import Inputs, create_temp_table
from epilake.queries.shared_sql import (
    ROLLUP_MEASURES,
    WITH_TABLES,
    joined_sql,
    latest_sql,
)

_WITH_LATEST = f"""{WITH_TABLES},
held AS ({latest_sql("cases")}),
incoming AS ({latest_sql("download")}),
latest AS ({joined_sql("held")})"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report for each location, enriched with country attributes."""
    inputs = Inputs(spark, data_dir)
    return history.latest_snapshot(inputs.cases, inputs.countries)


LATEST_SNAPSHOT_SQL = f"""{_WITH_LATEST}
SELECT location, continent, last_updated_date, total_cases, total_deaths, population,
       cases_per_thousand, fetched_at
FROM latest"""


def latest_continent_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted and unweighted case rates per continent, counting each location once."""
    return history.continent_rates(latest_snapshot(spark, data_dir))


LATEST_CONTINENT_RATES_SQL = f"""{_WITH_LATEST}
SELECT continent, count(*) AS locations, sum(total_cases)::BIGINT AS total_cases,
       sum(population)::BIGINT AS population,
       sum(total_cases) / sum(population) * 1000 AS weighted_cases_per_thousand,
       avg(cases_per_thousand) AS avg_cases_per_thousand
FROM latest WHERE continent IS NOT NULL AND total_cases IS NOT NULL AND population > 0
GROUP BY continent"""


def top_countries_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten locations per continent by latest case total."""
    return history.top_per_continent(latest_snapshot(spark, data_dir))


TOP_COUNTRIES_PER_CONTINENT_SQL = f"""{_WITH_LATEST}
SELECT continent,
       row_number() OVER (PARTITION BY continent ORDER BY total_cases DESC, location)::INT
           AS "position",
       location, total_cases, population, cases_per_thousand
FROM latest WHERE continent IS NOT NULL AND total_cases IS NOT NULL QUALIFY "position" <= 10"""


def falling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which a location's case total decreased from its previous report date."""
    return history.find_decreasing_totals(Inputs(spark, data_dir).cases)


FALLING_TOTALS_SQL = f"""{WITH_TABLES},
daily AS (
    SELECT location, report_date, max(total_cases) AS total_cases FROM cases
    WHERE location IS NOT NULL AND report_date IS NOT NULL AND total_cases IS NOT NULL GROUP BY ALL)
SELECT d.*, p.report_date AS previous_date, p.total_cases AS previous_total,
       p.total_cases - d.total_cases AS decrease
FROM daily d ASOF JOIN daily p ON d.location = p.location AND d.report_date > p.report_date
WHERE decrease > 0"""


def monthly_continent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end case totals per continent, forward-filling locations with no new report."""
    inputs = Inputs(spark, data_dir)
    return history.month_end_totals(inputs.cases, inputs.countries)


MONTHLY_CONTINENT_TOTALS_SQL = f"""{WITH_TABLES},
used AS (
    SELECT *, date_trunc('month', last_updated_date)::DATE AS dated FROM joined
    WHERE last_updated_date IS NOT NULL AND continent IS NOT NULL AND total_cases IS NOT NULL),
standing AS (
    SELECT continent, month_start, total_cases
    FROM used JOIN (SELECT DISTINCT dated AS month_start FROM used) ON dated <= month_start
    QUALIFY row_number() OVER (PARTITION BY location, month_start
        ORDER BY last_updated_date DESC, total_cases DESC) = 1),
totals AS (
    SELECT continent, month_start, count(*) AS locations, sum(total_cases)::BIGINT AS total_cases
    FROM standing GROUP BY ALL)
SELECT *,
       total_cases - lag(total_cases) OVER (PARTITION BY continent ORDER BY month_start) AS change
FROM totals"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations added, dropped or changed in the next download."""
    inputs = Inputs(spark, data_dir)
    return history.diff_download(inputs.cases, inputs.download)


SNAPSHOT_CHANGES_SQL = f"""{_WITH_LATEST}
SELECT location,
       CASE WHEN o.location IS NULL THEN 'added' WHEN n.location IS NULL THEN 'dropped'
            ELSE 'changed' END AS change,
       o.report_date AS old_date, n.report_date AS new_date,
       o.total_cases AS old_cases, n.total_cases AS new_cases,
       o.total_deaths AS old_deaths, n.total_deaths AS new_deaths
FROM held o FULL JOIN incoming n USING (location)
WHERE change <> 'changed' OR old_date IS DISTINCT FROM new_date
   OR old_cases IS DISTINCT FROM new_cases OR old_deaths IS DISTINCT FROM new_deaths"""


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next download twice to simulate redelivery, and return the stored snapshot."""
    inputs = Inputs(spark, data_dir)
    table = create_temp_table(spark, "snapshot")
    incremental.merge_snapshot(table, inputs.cases, "held reports")
    for _ in range(2):
        incremental.merge_snapshot(table, inputs.download, "next download")
    return table.read()


SNAPSHOT_UPSERT_SQL = f"""{_WITH_LATEST}
SELECT location, m.report_date AS last_updated_date, m.total_cases, m.total_deaths, m.fetched_at,
       CASE WHEN h.location IS NULL THEN 'inserted'
            WHEN (m.report_date, m.fetched_at, m.total_cases, m.total_deaths) IS DISTINCT FROM
                 (h.report_date, h.fetched_at, h.total_cases, h.total_deaths) THEN 'updated'
            ELSE 'kept' END AS action
FROM ({latest_sql("(FROM cases UNION ALL FROM download)")}) m LEFT JOIN held h USING (location)"""


def rollup_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the next download twice to simulate redelivery, and return the continent roll-up."""
    inputs = Inputs(spark, data_dir)
    table = create_temp_table(spark, "rollup")
    incremental.add_to_rollup(table, inputs.cases, inputs.countries, "held reports")
    for _ in range(2):
        incremental.add_to_rollup(
            table, inputs.download, inputs.countries, "next download"
        )
    return incremental.read_running_rollup(table)


ROLLUP_INCREMENTAL_UPDATE_SQL = f"""{WITH_TABLES}
SELECT continent, {ROLLUP_MEASURES}, count(*) AS row_count
FROM ({joined_sql("(FROM cases UNION ALL FROM download)")}) GROUP BY continent"""
