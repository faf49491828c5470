"""Helpers for building small test inputs. All locations and values in the tests are synthetic."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epilake.schemas import ARCHIVE_LINES, CASES, COUNTRIES, COUNTRY_LINES, FEATURES

FIRST_FETCH = datetime(2024, 3, 1, 12, tzinfo=UTC)

_SCHEMAS = {
    "covid_data": CASES,
    "covid_refresh": CASES,
    "covid_csv_lines": ARCHIVE_LINES,
    "country_data": COUNTRIES,
    "country_refresh": COUNTRIES,
    "country_import": COUNTRY_LINES,
}


def case_row(location, cases=10, date="2024/03/1", hours=0, **others) -> dict:
    """Build a case report row fetched ``hours`` after ``FIRST_FETCH``."""
    fetched_at = FIRST_FETCH + timedelta(hours=hours)
    row = {"location": location, "last_updated_date": date, "total_cases": cases}
    return {**row, "total_deaths": 1, "fetched_at": fetched_at, **others}


def country(
    location, continent="Velmora", population=1000, features=(0.7, 9000, 50), **others
):
    """Build a country table row."""
    row = {"location": location, "continent": continent, "population": population}
    return {**row, **dict(zip(FEATURES, features)), **others}


def line(
    line_no, location, continent="Velmora", population="1000.0", **field_values
) -> dict:
    """Build a row representing one line of an indicator file."""
    row = {"line_no": line_no, "location": location, "continent": continent}
    return {**row, "population": population, **field_values}


def make_distinct_locations(
    count: int, continent: str = "Velmora"
) -> tuple[list[dict], list[dict]]:
    """Build case and country rows for ``count`` distinct locations suitable for clustering."""
    names = [f"{continent} {index}" for index in range(count)]
    cases = [case_row(name, 100 + 7 * index) for index, name in enumerate(names)]
    countries = [
        country(
            name,
            continent,
            features=(0.4 + n % 11 / 20, 800 + n * n * 90, 5 + n * 37 % 400),
        )
        for n, name in enumerate(names)
    ]
    return cases, countries


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in df.collect()]


def write_tables(data_dir: Path, **rows: Sequence[dict]) -> str:
    """Write all six input tables as multi-file Parquet. Tables not in ``rows`` are empty."""
    for name, schema in _SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            table = _to_arrow_table(schema, rows.get(name, [])[part::3])
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def _to_arrow_table(schema: StructType, rows: Sequence[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
