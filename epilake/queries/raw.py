"""Raw zone ingestion and duplicate checks."""

from pyspark.sql import DataFrame, SparkSession

from epilake.plans import raw
from epilake.queries.inputs import Inputs
from epilake.queries.shared_sql import WITH_IMPORT, WITH_TABLES
from epilake.runtime import new_work_folder


def raw_zone_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land cases and countries in the raw zone as CSV and read the case reports back."""
    inputs = Inputs(spark, data_dir)
    raw_path = new_work_folder(spark, "raw")
    raw.land_raw(inputs.cases, inputs.countries, raw_path)
    return raw.read_raw_cases(spark, raw_path)


RAW_ZONE_LANDING_SQL = f"{WITH_TABLES} SELECT * EXCLUDE (report_date) FROM cases"


def raw_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the sources and compare Spark's inferred types with the declared schemas."""
    inputs = Inputs(spark, data_dir)
    raw_path = new_work_folder(spark, "raw")
    raw.land_raw(inputs.cases, inputs.countries, raw_path)
    return raw.inferred_types(spark, raw_path)


def raw_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate or null keys in each of the four inputs."""
    inputs = Inputs(spark, data_dir)
    snapshots = {
        "covid_refresh": inputs.download,
        "country_import": inputs.country_lines,
        "country_data": inputs.countries,
    }
    return raw.key_problems({"covid_data": inputs.cases}, snapshots)


RAW_DUPLICATE_KEYS_SQL = f"""{WITH_IMPORT},
all_keys AS (
    SELECT 'covid_data' AS dataset, location, report_date FROM cases
    UNION ALL SELECT 'covid_refresh', location, NULL FROM download
    UNION ALL SELECT 'country_import', location, NULL FROM imported
    UNION ALL SELECT 'country_data', location, NULL FROM countries)
SELECT dataset, location, report_date,
       CASE WHEN location IS NULL OR (dataset = 'covid_data' AND report_date IS NULL)
            THEN 'null_key' ELSE 'repeated' END AS problem,
       count(*) AS row_count
FROM all_keys GROUP BY dataset, location, report_date
HAVING problem = 'null_key' OR row_count > 1"""


def raw_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated case reports with their earliest fetch time and read them back."""
    output_path = new_work_folder(spark, "deduplicated")
    return raw.deduplicate_reports(Inputs(spark, data_dir).cases, output_path)


RAW_DEDUPLICATE_SQL = f"""{WITH_TABLES}
SELECT * EXCLUDE (report_date, fetched_at), min(fetched_at) AS fetched_at, count(*) AS copies
FROM cases GROUP BY ALL"""
