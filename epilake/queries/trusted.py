"""Queries that build, update, read and export the trusted zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from epilake.operators.joins import skew_join
from epilake.plans import trusted
from epilake.plans.backfill import backfill_countries
from epilake.plans.countries import (
    create_country_table,
    load_countries,
    read_country_table,
    read_loaded_countries,
)
from epilake.plans.raw import land_raw
from epilake.plans.refresh import Lake
from epilake.plans.serving import EXPORTED_COLUMNS, run_adhoc_query, export_records
from epilake.queries.inputs import Inputs
from epilake.queries.shared_sql import (
    ROLLUP_MEASURES,
    WITH_IMPORT,
    WITH_TABLES,
    joined_sql,
)
from epilake.runtime import new_work_folder
from epilake.schemas import HDI, RATE

# The joined columns that most downstream consumers need.
MAIN_COLUMNS = (*EXPORTED_COLUMNS, RATE)


def trusted_joined_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both inputs as CSV, run the ETL job and read the joined rows back."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(new_work_folder(spark, "lake"))
    land_raw(inputs.cases, inputs.countries, lake.raw)
    trusted.build_trusted(spark, lake.raw, lake.trusted)
    return trusted.read_joined(spark, lake.trusted)


TRUSTED_JOINED_BUILD_SQL = f"{WITH_TABLES} SELECT * FROM joined"


def trusted_continent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write total cases, total deaths and mean case rate per continent and read them back."""
    return trusted.write_rollup(
        Inputs(spark, data_dir).places(), new_work_folder(spark, "trusted")
    )


TRUSTED_CONTINENT_ROLLUP_SQL = f"""{WITH_TABLES}
SELECT continent, {ROLLUP_MEASURES} FROM joined GROUP BY continent"""


def trusted_continent_read(
    spark: SparkSession,
    data_dir: str,
    continents: Sequence[str | None] = ("Velmora", None),
) -> DataFrame:
    """Write joined rows partitioned by continent and read only the ``continents`` partitions."""
    trusted_path = new_work_folder(spark, "trusted")
    stored_df = trusted.write_joined(Inputs(spark, data_dir).joined, trusted_path)
    return trusted.read_joined(
        spark, trusted_path, continents, stored_df.schema
    ).select(*MAIN_COLUMNS)


TRUSTED_CONTINENT_READ_SQL = f"""{WITH_TABLES}
SELECT {", ".join(MAIN_COLUMNS)} FROM joined WHERE continent = 'Velmora' OR continent IS NULL"""

# Spark SQL query for each location's share of its continent's cases and deaths.
LOCATION_SHARES_QUERY = """
SELECT place.location, place.continent, place.report_rows,
       try_divide(place.cases, analytics.total_cases) AS case_share,
       try_divide(place.deaths, analytics.total_deaths) AS death_share
FROM (SELECT location, continent, count(*) AS report_rows,
             sum(total_cases) AS cases, sum(total_deaths) AS deaths
      FROM joined WHERE location IS NOT NULL GROUP BY location, continent) place
JOIN analytics ON place.continent <=> analytics.continent"""


def trusted_adhoc_sql(
    spark: SparkSession, data_dir: str, question: str = LOCATION_SHARES_QUERY
) -> DataFrame:
    """Run the ad hoc SQL query in ``question`` against the joined rows and the stored rollup."""
    inputs = Inputs(spark, data_dir)
    rollup_df = trusted.write_rollup(inputs.places(), new_work_folder(spark, "trusted"))
    return run_adhoc_query(question, inputs.joined, rollup_df)


TRUSTED_ADHOC_SQL = f"""{WITH_TABLES}
SELECT location, continent, count(*) AS report_rows,
       sum(total_cases) / nullif(sum(sum(total_cases)) OVER own, 0) AS case_share,
       sum(total_deaths) / nullif(sum(sum(total_deaths)) OVER own, 0) AS death_share
FROM joined GROUP BY location, continent
WINDOW own AS (PARTITION BY continent) QUALIFY location IS NOT NULL"""


def trusted_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each joined row as a JSON record and read the records back."""
    return export_records(
        Inputs(spark, data_dir).joined, new_work_folder(spark, "records")
    )


TRUSTED_JSON_EXPORT_SQL = f"""{WITH_TABLES}
SELECT json_object('location', location, 'continent', continent,
                   'last_updated_date', last_updated_date::VARCHAR,
                   'total_cases', total_cases::VARCHAR, 'total_deaths', total_deaths::VARCHAR,
                   'population', population::VARCHAR)::VARCHAR AS record
FROM joined"""


def trusted_backfill_new_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the indicator file, backfill the trusted zone, and return the newly matched rows."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(new_work_folder(spark, "lake"))
    table_path = f"{lake.root}/country_table"
    stored_df = trusted.write_joined(inputs.joined, lake.trusted)
    create_country_table(spark, table_path, inputs.countries)
    load_countries(inputs.country_lines, table_path)
    # The second backfill simulates a job retry and is a no-op.
    for _ in range(2):
        backfill_countries(spark, lake.trusted, read_country_table(spark, table_path))
    backfilled_df = trusted.read_joined(spark, lake.trusted, schema=stored_df.schema)
    inserted_df = read_loaded_countries(spark, table_path).select("location")
    return skew_join(
        backfilled_df.select(*MAIN_COLUMNS, HDI), inserted_df, ["location"], "left_semi"
    )


TRUSTED_BACKFILL_NEW_COUNTRIES_SQL = f"""{WITH_IMPORT}
SELECT {", ".join(MAIN_COLUMNS)}, human_development_index
FROM ({joined_sql("cases", "added")}) WHERE line_no IS NOT NULL"""
