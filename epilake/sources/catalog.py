"""Register external tables in the Spark catalog and run SQL over named DataFrames."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epilake.functions.literals import quoted
from epilake.sources import files
from epilake.sources.csv import READ_OPTIONS


def table_name(database: str, table: str) -> str:
    """Return the quoted, database-qualified table name."""
    return f"{quoted(database)}.{quoted(table)}"


def ensure_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it doesn't exist. The location defaults to the Spark warehouse."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quoted(database)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(f"{statement} LOCATION :location", args={"location": location})


def register_csv_table(
    spark: SparkSession, database: str, table: str, schema: StructType, path: str
) -> None:
    """Register a folder written by ``write_csv`` as an external table, without copying data.

    A folder that doesn't exist yet reads as an empty table. An existing table is refreshed, and
    recreated if the schema has changed. Raises ValueError if the existing table is not an
    external table over ``path``.
    """
    name = table_name(database, table)
    location = files.qualify_path(spark, path)
    if spark.catalog.tableExists(name):
        details = json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
        )
        if (
            details["type"] != "EXTERNAL"
            or files.qualify_path(spark, details["location"]) != location
        ):
            raise ValueError(
                f"{database}.{table} exists and is not an external table over {path}"
            )
        spark.catalog.refreshTable(name)
        if spark.table(name).schema == schema.toNullable():
            return
        # Dropping an external table removes only its metadata, not the data.
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, location, "csv", schema, **READ_OPTIONS)


def refresh_tables_by_name(spark: SparkSession, table: str) -> None:
    """Invalidate the session's cached file listings for tables with this name in any database."""
    for (database,) in spark.sql("SHOW DATABASES").collect():
        if spark.catalog.tableExists(name := f"{database}.{quoted(table)}"):
            spark.catalog.refreshTable(name)


def query_dataframes(
    spark: SparkSession, sql_query: str, **tables: DataFrame
) -> DataFrame:
    """Run a SQL query with each DataFrame exposed as a table named after its keyword argument.

    The tables are CTEs scoped to this query, so existing session views are never replaced. Any
    statement other than a query raises a syntax error.
    """
    ctes = ", ".join(f"{quoted(name)} AS (SELECT * FROM {{{name}}})" for name in tables)
    body = sql_query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{body}\n)", **tables)
