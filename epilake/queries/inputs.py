"""Input table readers and temporary output storage for queries."""

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epilake.plans.refresh import Lake
from epilake.plans.trusted import join_location_summaries, joined_rows
from epilake.runtime import new_work_folder
from epilake.schemas import ARCHIVE_LINES, CASES, COUNTRIES, COUNTRY_LINES
from epilake.sources.catalog import ensure_database
from epilake.sources.parquet import read_parquet
from epilake.sources.versioned import VersionedTable


@dataclass
class Inputs:
    """The Parquet tables in ``data_dir``, read with their declared schemas."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def cases(self) -> DataFrame:
        """All case reports received so far."""
        return self._read("covid_data", CASES)

    @cached_property
    def download(self) -> DataFrame:
        """The next hourly download of case reports."""
        return self._read("covid_refresh", CASES)

    @cached_property
    def countries(self) -> DataFrame:
        """The country table."""
        return self._read("country_data", COUNTRIES)

    @cached_property
    def revised_countries(self) -> DataFrame:
        """A full snapshot of the country table after the next statistics release."""
        return self._read("country_refresh", COUNTRIES)

    @cached_property
    def country_lines(self) -> DataFrame:
        """The lines of an indicator file pending import."""
        return self._read("country_import", COUNTRY_LINES)

    @cached_property
    def archive_lines(self) -> DataFrame:
        """The lines of the archived case files."""
        return self._read("covid_csv_lines", ARCHIVE_LINES)

    @cached_property
    def joined(self) -> DataFrame:
        """All case reports, enriched with country attributes and the case rate."""
        return joined_rows(self.cases, self.countries)

    def places(self, *required_cols: str) -> DataFrame:
        """Summarise joined rows per location, excluding rows missing any of ``required_cols``."""
        return join_location_summaries(self.cases, self.countries, required_cols)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, f"{self.data_dir}/{table}.parquet", schema)


def create_temp_lake(spark: SparkSession) -> Lake:
    """Create an empty lake and a dedicated database in a new work folder."""
    lake = Lake(new_work_folder(spark, "lake"), database=f"epilake_{uuid.uuid4().hex}")
    ensure_database(spark, lake.database, f"{lake.root}/catalog")
    return lake


def create_temp_table(spark: SparkSession, name: str) -> VersionedTable:
    """Create a versioned table with no commits in a new work folder."""
    return VersionedTable(spark, new_work_folder(spark, name))
