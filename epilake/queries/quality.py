"""Data quality checks for the case reports and the country table."""

from pyspark.sql import DataFrame, SparkSession

from epilake.plans import quality
from epilake.queries.inputs import Inputs
from epilake.queries.shared_sql import FETCHED_UTC, WITH_TABLES, hdi_category_sql
from epilake.schemas import INDICATORS


def report_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the joined rows that pass each report filter and flag if enough remain to cluster."""
    inputs = Inputs(spark, data_dir)
    return quality.row_funnel(inputs.cases, inputs.countries)


REPORT_ROW_FUNNEL_SQL = f"""{WITH_TABLES}
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM cases JOIN countries USING (location)) AS matched_rows,
       count(continent) AS with_continent, count(total_cases) AS with_cases,
       count(cases_per_thousand) AS with_rate, count(human_development_index) AS with_hdi,
       (SELECT count(*) FROM complete) AS complete_rows, (SELECT count(*) FROM valid) AS valid_rows,
       (SELECT count(*) > 10 FROM valid) AS can_cluster
FROM joined"""


def report_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, future, late and on-time report dates per download month."""
    return quality.audit_report_dates(Inputs(spark, data_dir).cases)


REPORT_DATE_AUDIT_SQL = f"""{WITH_TABLES},
lagged AS (SELECT *, ({FETCHED_UTC}::DATE - report_date)::INT AS days FROM cases)
SELECT date_trunc('month', {FETCHED_UTC})::DATE AS fetch_month,
       CASE WHEN last_updated_date IS NULL THEN 'missing' WHEN report_date IS NULL THEN 'unreadable'
            WHEN days < 0 THEN 'ahead' WHEN days > 7 THEN 'late' ELSE 'on_time' END AS status,
       count(*) AS row_count, min(days) AS min_lag_days, max(days) AS max_lag_days
FROM lagged GROUP BY ALL"""


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case locations missing from the country table, with a suggested spelling."""
    inputs = Inputs(spark, data_dir)
    return quality.unmatched_locations(inputs.cases, inputs.countries)


UNMATCHED_LOCATIONS_SQL = f"""{WITH_TABLES},
unmatched AS (
    SELECT location, count(*) AS row_count, max(total_cases) AS max_total_cases
    FROM cases ANTI JOIN countries USING (location) WHERE location IS NOT NULL GROUP BY location)
SELECT u.*, count(c.location) AS candidates, min(c.location) AS suggestion
FROM unmatched u
LEFT JOIN countries c ON lower(trim(u.location, ' ')) = lower(trim(c.location, ' '))
GROUP BY ALL"""


def continent_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location coverage, population coverage and stale location counts per continent."""
    inputs = Inputs(spark, data_dir)
    return quality.continent_coverage(inputs.cases, inputs.countries)


CONTINENT_COVERAGE_SQL = f"""{WITH_TABLES},
seen AS (
    SELECT location,
           (SELECT max(epoch_us(fetched_at)) FROM cases) - max(epoch_us(fetched_at)) AS age
    FROM cases GROUP BY location)
SELECT continent, count(*) AS locations, count(age) AS reporting, count(*) - count(age) AS silent,
       count(*) FILTER (age > 720 * 3600000000) AS stale,
       coalesce(sum(population), 0)::BIGINT AS population,
       coalesce(sum(population) FILTER (age IS NOT NULL), 0)::BIGINT AS reporting_population
FROM countries LEFT JOIN seen USING (location) GROUP BY continent"""


def continent_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count continent mismatches between the case reports and the country table."""
    inputs = Inputs(spark, data_dir)
    return quality.continent_mismatches(inputs.cases, inputs.countries)


CONTINENT_DISAGREEMENTS_SQL = f"""{WITH_TABLES}
SELECT c.continent AS reported_continent, d.continent AS listed_continent, count(*) AS row_count,
       count(DISTINCT location) AS locations
FROM cases c JOIN countries d USING (location)
WHERE c.continent IS DISTINCT FROM d.continent GROUP BY ALL"""


def death_rate_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations whose reported death rate conflicts with the country table's population."""
    inputs = Inputs(spark, data_dir)
    return quality.death_rate_mismatches(inputs.cases, inputs.countries)


DEATH_RATE_MISMATCHES_SQL = f"""{WITH_TABLES}
SELECT location, continent, count(*) AS compared_rows, population,
       sum(total_deaths) / sum(total_deaths_per_million) * 1e6 AS implied_population
FROM joined
WHERE total_deaths > 0 AND total_deaths_per_million > 0
  AND location IN (SELECT location FROM country_data)
GROUP BY ALL
HAVING population IS NULL OR abs(implied_population - population) > 0.05 * implied_population"""


def indicator_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range indicator values, with suggested fixes for missing decimal points."""
    return quality.range_violations(Inputs(spark, data_dir).countries)


INDICATOR_RANGE_VIOLATIONS_SQL = f"""
WITH limited AS (
    SELECT location, indicator, stored_value,
           CASE WHEN indicator = 'human_development_index' THEN 1
                WHEN indicator IN ('aged_65_older', 'aged_70_older', 'extreme_poverty',
                    'diabetes_prevalence', 'female_smokers', 'male_smokers',
                    'handwashing_facilities') THEN 100 END AS highest
    FROM (UNPIVOT country_data ON {", ".join(INDICATORS)} INTO NAME indicator VALUE stored_value)
    WHERE isfinite(stored_value))
SELECT location, indicator, stored_value,
       CASE WHEN stored_value < 0 THEN 'negative' ELSE 'too_large' END AS problem,
       CASE WHEN stored_value = floor(stored_value) AND stored_value / 1000 BETWEEN 0 AND highest
            THEN stored_value / 1000 END AS suggested_value
FROM limited WHERE stored_value < 0 OR stored_value > highest"""


def hdi_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare HDI categories before and after restoring missing decimal points."""
    inputs = Inputs(spark, data_dir)
    return quality.hdi_repair_impact(inputs.cases, inputs.countries)


HDI_REPAIR_IMPACT_SQL = f"""{WITH_TABLES},
repaired AS (
    SELECT *, CASE WHEN hdi = floor(hdi) AND hdi BETWEEN 2 AND 1000 THEN hdi / 1000 ELSE hdi END
              AS restored
    FROM banded)
SELECT hdi_category AS band_as_given, {hdi_category_sql("restored")} AS band_repaired,
       count(*) AS row_count, count(DISTINCT location) AS locations,
       avg(rate) AS avg_cases_per_thousand
FROM repaired GROUP BY ALL"""
