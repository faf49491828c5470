"""Data profiling, correlations, regression and single-pass approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from epilake.plans import statistics
from epilake.queries.inputs import Inputs
from epilake.queries.shared_sql import (
    HDI_CATEGORY_MEASURES,
    WITH_TABLES,
    correlation_sql,
)
from epilake.schemas import COUNTRY_NUMERIC_COLUMNS, FEATURES, HDI, INDICATORS, RATE

_UNPIVOT_INDICATORS = f"""unnest({list(INDICATORS)}) AS indicator,
    unnest([{", ".join(INDICATORS)}]) AS x"""


def indicator_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completeness and summary statistics for the numeric country columns per continent."""
    return statistics.indicator_profile(Inputs(spark, data_dir).countries)


INDICATOR_PROFILE_SQL = f"""{WITH_TABLES}
SELECT continent, column_name, count(x) AS present, count(*) - count(x) AS missing,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, median(x) AS median_value,
       stddev_samp(x) AS stddev_value
FROM (SELECT continent, unnest({list(COUNTRY_NUMERIC_COLUMNS)}) AS column_name,
             unnest([{", ".join(COUNTRY_NUMERIC_COLUMNS)}]) AS x
      FROM countries)
GROUP BY ALL"""


def continent_hdi_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by continent and HDI category, with subtotals and a grand total."""
    return statistics.band_subtotals(Inputs(spark, data_dir).places(HDI))


CONTINENT_HDI_SUBTOTALS_SQL = f"""{WITH_TABLES}
SELECT 'both' AS level, continent, hdi_category, {HDI_CATEGORY_MEASURES} FROM banded GROUP BY ALL
UNION ALL SELECT 'continent', continent, NULL, {HDI_CATEGORY_MEASURES} FROM banded GROUP BY ALL
UNION ALL SELECT 'band', NULL, hdi_category, {HDI_CATEGORY_MEASURES} FROM banded GROUP BY ALL
UNION ALL SELECT 'total', NULL, NULL, {HDI_CATEGORY_MEASURES} FROM banded HAVING count(*) > 0"""


def indicator_outcome_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each indicator with the case rate and the death rate per continent."""
    return statistics.outcome_correlations(Inputs(spark, data_dir).places())


INDICATOR_OUTCOME_CORRELATIONS_SQL = f"""{WITH_TABLES}
SELECT continent, indicator, outcome, count(x + y) AS pairs,
       {correlation_sql("x", "y")} AS correlation
FROM (SELECT continent, indicator, x,
             unnest(['cases_per_thousand', 'total_deaths_per_million']) AS outcome,
             unnest([cases_per_thousand, total_deaths_per_million]) AS y
      FROM (SELECT *, {_UNPIVOT_INDICATORS} FROM joined))
GROUP BY ALL"""


def indicator_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the country indicators."""
    return statistics.indicator_correlations(Inputs(spark, data_dir).countries)


INDICATOR_CORRELATION_MATRIX_SQL = f"""{WITH_TABLES},
stacked AS (
    SELECT place, {_UNPIVOT_INDICATORS}
    FROM (SELECT 'row ' || coalesce(location, '') AS place, * FROM countries
          UNION ALL BY NAME SELECT 'no row' AS place))
SELECT a.indicator AS indicator_a, b.indicator AS indicator_b, count(a.x + b.x) AS pairs,
       {correlation_sql("a.x", "b.x")} AS correlation
FROM stacked a JOIN stacked b ON a.place = b.place AND a.indicator < b.indicator GROUP BY ALL"""


def rank_correlation_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations of HDI, GDP and density with the case rate per continent."""
    return statistics.rate_rank_correlations(Inputs(spark, data_dir).joined)


_MEAN_RANKS = ", ".join(
    f"""rank() OVER (PARTITION BY continent ORDER BY {name})
        + (count(*) OVER (PARTITION BY continent, {name}) - 1) / 2 AS {name}_rank"""
    for name in ("hdi", "gdp", "density", "cases_per_thousand")
)
RANK_CORRELATION_ANALYSIS_SQL = f"""{WITH_TABLES}
SELECT continent,
       {correlation_sql("hdi_rank", "cases_per_thousand_rank")} AS hdi_rank_correlation,
       {correlation_sql("gdp_rank", "cases_per_thousand_rank")} AS gdp_rank_correlation,
       {correlation_sql("density_rank", "cases_per_thousand_rank")} AS density_rank_correlation,
       count(*) AS country_count
FROM (SELECT continent, {_MEAN_RANKS} FROM complete) GROUP BY continent"""


def rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least squares regression of the case rate on HDI, GDP and density per continent."""
    return statistics.rate_regression(Inputs(spark, data_dir).places(RATE, *FEATURES))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct location count per continent, by download month and overall."""
    return statistics.estimate_distinct_locations(Inputs(spark, data_dir).joined)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the case rate per continent."""
    return statistics.estimate_rate_quantiles(Inputs(spark, data_dir).joined)


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations that account for approximately 1% or more of the case rows."""
    return statistics.find_frequent_locations(Inputs(spark, data_dir).cases)
