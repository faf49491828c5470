"""Queries that load the indicator file into the country table or preview the load."""

from pyspark.sql import DataFrame, SparkSession

from epilake.plans import countries
from epilake.queries.inputs import Inputs
from epilake.queries.shared_sql import WITH_IMPORT
from epilake.runtime import new_work_folder
from epilake.schemas import COUNTRY_NUMERIC_COLUMNS


def country_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the indicator file twice to simulate redelivery, and return the country table."""
    inputs = Inputs(spark, data_dir)
    table_path = new_work_folder(spark, "country_table")
    countries.create_country_table(spark, table_path, inputs.countries)
    for _ in range(2):
        countries.load_countries(inputs.country_lines, table_path)
    return countries.read_country_table(spark, table_path)


COUNTRY_TABLE_LOAD_SQL = f"""{WITH_IMPORT}
SELECT * FROM countries UNION ALL SELECT * EXCLUDE (line_no) FROM added"""


def country_import_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the indicator file into typed columns and count its unparseable values."""
    return countries.conform_lines(Inputs(spark, data_dir).country_lines)


_BAD_CELL_COUNT = " + ".join(
    f"(coalesce(trim(t.{name}, ' '), '') <> '' AND i.{name} IS NULL)::INT"
    for name in COUNTRY_NUMERIC_COLUMNS
)
COUNTRY_IMPORT_CONFORM_SQL = f"""{WITH_IMPORT}
SELECT i.*, {_BAD_CELL_COUNT} AS bad_cells FROM imported i JOIN country_import t USING (line_no)"""


def country_import_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line of the indicator file as a new location or with the reason it is skipped."""
    inputs = Inputs(spark, data_dir)
    return countries.load_outcomes(inputs.country_lines, inputs.countries)


COUNTRY_IMPORT_OUTCOMES_SQL = f"""{WITH_IMPORT},
firsts AS (SELECT location, min(line_no) AS first_line_no FROM imported GROUP BY location)
SELECT line_no, location,
       CASE WHEN location IS NULL THEN 'no_location'
            WHEN location IN (SELECT location FROM country_data) THEN 'already_stored'
            WHEN line_no > first_line_no THEN 'repeated' ELSE 'new' END AS outcome,
       first_line_no
FROM imported LEFT JOIN firsts USING (location)"""


def country_import_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric values in the indicator file that differ from the location's stored values."""
    inputs = Inputs(spark, data_dir)
    return countries.load_conflicts(inputs.country_lines, inputs.countries)


_COMPARED_CELLS = " UNION ALL ".join(
    f"""SELECT line_no, '{name}' AS column_name, location,
               c.{name}::DOUBLE AS stored_value, i.{name}::DOUBLE AS imported_value
        FROM imported i JOIN countries c USING (location)"""
    for name in COUNTRY_NUMERIC_COLUMNS
)
COUNTRY_IMPORT_CONFLICTS_SQL = f"""{WITH_IMPORT}
SELECT *, CASE WHEN stored_value IS NULL THEN 'fills'
               WHEN imported_value IS NULL THEN 'clears' ELSE 'differs' END AS change
FROM ({_COMPARED_CELLS}) WHERE stored_value IS DISTINCT FROM imported_value"""
