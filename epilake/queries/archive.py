"""Queries that parse and validate the archived case files."""

from pyspark.sql import DataFrame, SparkSession

from epilake.plans import archive
from epilake.queries.inputs import Inputs
from epilake.queries.shared_sql import (
    DECIMAL_PATTERN,
    parse_double_sql,
    parse_bigint_sql,
)
from epilake.runtime import new_work_folder
from epilake.schemas import ARCHIVE_FIELDS

_WITH_PARSED_FIELDS = f"""
WITH pieces AS (
    SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),') AS piece
    FROM covid_csv_lines WHERE line_text NOT IN ('', '{",".join(ARCHIVE_FIELDS.names)}')),
cells AS (
    SELECT line_id, file_name, line_text,
           CASE WHEN array_to_string(piece, '') = line_text || ',' THEN [
               CASE WHEN p[1] = '"' THEN replace(p[2:-3], '""', '"') ELSE p[:-2] END FOR p IN piece
           ] END AS cell
    FROM pieces),
typed AS (
    SELECT *, {parse_bigint_sql("cell[5]")} AS total_cases, {parse_bigint_sql("cell[6]")} AS total_deaths,
           {parse_double_sql("cell[7]")} AS total_deaths_per_million
    FROM cells)"""


def csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed archive lines into typed columns and quarantine malformed lines."""
    quarantine_dir = new_work_folder(spark, "quarantine")
    return archive.read_archive(Inputs(spark, data_dir).archive_lines, quarantine_dir)


CSV_TYPED_READ_SQL = f"""{_WITH_PARSED_FIELDS}
SELECT line_id, file_name, nullif(cell[1], '') AS location, nullif(cell[2], '') AS iso_code,
       nullif(cell[3], '') AS continent, nullif(cell[4], '') AS last_updated_date,
       total_cases, total_deaths, total_deaths_per_million
FROM typed WHERE len(cell) = 7"""


def csv_faulty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive lines that cannot be fully parsed, with the failure reason."""
    return archive.find_invalid_lines(Inputs(spark, data_dir).archive_lines)


CSV_FAULTY_LINES_SQL = f"""{_WITH_PARSED_FIELDS}
SELECT line_id, file_name, line_text,
       CASE WHEN cell IS NULL THEN 'bad_quotes'
            WHEN len(cell) <> 7 THEN 'field_count'
            WHEN (trim(cell[5], ' ') <> '' AND total_cases IS NULL)
              OR (trim(cell[6], ' ') <> '' AND total_deaths IS NULL)
              OR (trim(cell[7], ' ') <> '' AND total_deaths_per_million IS NULL) THEN 'bad_number'
       END AS reason,
       len(cell)::INT AS field_count
FROM typed WHERE reason IS NOT NULL"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each archived file from its values."""
    return archive.infer_file_column_types(Inputs(spark, data_dir).archive_lines)


CSV_SCHEMA_INFERENCE_SQL = f"""{_WITH_PARSED_FIELDS},
stacked AS (
    SELECT file_name, unnest({ARCHIVE_FIELDS.names}) AS column_name, unnest(cell) AS written
    FROM cells WHERE len(cell) = 7),
classified AS (
    SELECT file_name, column_name, nullif(trim(written, ' '), '') AS v,
           regexp_full_match(v, '[+-]?[0-9]+') AS is_integer,
           regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND v NOT LIKE '0000%' AS is_iso
    FROM stacked)
SELECT file_name, column_name,
       CASE count(v)
            WHEN 0 THEN 'string'
            WHEN count(try_cast(v AS INT)) FILTER (is_integer) THEN 'int'
            WHEN count(try_cast(v AS BIGINT)) FILTER (is_integer) THEN 'bigint'
            WHEN count(v) FILTER (regexp_full_match(v, 'NaN|{DECIMAL_PATTERN}')) THEN 'double'
            WHEN count(try_cast(v AS DATE)) FILTER (is_iso) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(v) AS value_count
FROM classified GROUP BY file_name, column_name"""
