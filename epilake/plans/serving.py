"""Serve results through catalog tables, JSON records and ad hoc SQL queries."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from epilake.functions.literals import nested_literal
from epilake.functions.text import to_json_record
from epilake.plans.refined import stored_schema
from epilake.plans.reports import REPORTS, Report, get_report
from epilake.schemas import REPORT_DATE
from epilake.sources.catalog import (
    ensure_database,
    query_dataframes,
    register_csv_table,
    table_name,
)

DEFAULT_DATABASE = "case_reports"

# Maximum number of rows returned per report request.
MAX_SERVED_ROWS = 1_000

EXPORTED_COLUMNS = (
    "location",
    "continent",
    REPORT_DATE,
    "total_cases",
    "total_deaths",
    "population",
)


def register_reports(
    spark: SparkSession,
    output_uri: str,
    database: str,
    reports: Sequence[Report] = REPORTS,
) -> None:
    """Idempotently create the database and an external table for each report's folder.

    A report that has not been written is registered as an empty table.
    """
    ensure_database(spark, database)
    for report in reports:
        schema = stored_schema(spark, report, output_uri)
        register_csv_table(
            spark, database, report.name, schema, f"{output_uri}/{report.folder}"
        )


def describe_reports(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per column of each registered report, with the table's row count."""
    descriptions = []
    for report in REPORTS:
        table = spark.table(table_name(database, report.name))
        columns = [
            {"position": position, "column_name": name, "data_type": data_type}
            for position, (name, data_type) in enumerate(table.dtypes, start=1)
        ]
        column_type = "struct<position: int, column_name: string, data_type: string>"
        descriptions.append(
            table.selectExpr("count(*) AS row_count").select(
                lit(report.name).alias("table_name"),
                inline(nested_literal(columns, f"array<{column_type}>")),
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, descriptions)


def fetch_report(
    spark: SparkSession, database: str, name: str, limit: int = MAX_SERVED_ROWS
) -> DataFrame:
    """Return up to ``limit`` current report rows. Unknown names raise ``UnknownReportError``."""
    table = table_name(database, get_report(name).name)
    # The session caches file listings, and another application may have rewritten the report.
    spark.catalog.refreshTable(table)
    return spark.table(table).limit(limit)


def to_json_records(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns plus each full row as a JSON ``record`` of strings and nulls."""
    return df.select(*keep, to_json_record(df.columns).alias("record"))


def export_records(
    joined: DataFrame, path: str, columns: Sequence[str] = EXPORTED_COLUMNS
) -> DataFrame:
    """Write rows as JSON Lines to ``path``, which must not exist, and read them back."""
    to_json_records(joined.select(*columns)).write.text(path)
    return joined.sparkSession.read.text(path).toDF("record")


def run_adhoc_query(query: str, joined: DataFrame, rollup: DataFrame) -> DataFrame:
    """Run an SQL query with the trusted datasets exposed as ``joined`` and ``analytics``."""
    return query_dataframes(joined.sparkSession, query, joined=joined, analytics=rollup)
