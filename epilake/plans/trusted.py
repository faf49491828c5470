"""Trusted zone: case reports enriched with country attributes, and totals per continent.

Values are typed, but are not deduplicated or corrected at this stage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epilake.functions.dates import parse_date
from epilake.functions.measures import rate
from epilake.operators.aggregates import group_totals
from epilake.operators.columns import (
    normalise_missing_values,
    drop_incomplete_rows,
    present,
)
from epilake.operators.joins import NO_HOT_KEYS, enrich
from epilake.operators.summaries import statistic_column_name, summarise, with_rate
from epilake.plans.raw import landed_hot_locations, read_raw_cases, read_raw_countries
from epilake.schemas import DEATH_RATE, RATE, REPORT_DATE
from epilake.sources import files
from epilake.sources.parquet import (
    read_parquet,
    read_partitioned,
    write_parquet,
    write_partitioned,
)

JOINED_FOLDER = "joined"
ROLLUP_FOLDER = "analytics"

# Column in ``join_location_summaries`` output that counts a location's rows with a non-null rate.
RATE_COUNT = statistic_column_name("count", RATE)

# Backfills are staged inside the joined dataset, where readers skip them and a rebuild overwrites
# them. A marker file is written once all staged rows have been published.
BACKFILL_PREFIX = "_backfill"
BACKFILL_PUBLISHED = "_published.json"


def prepare_cases(cases: DataFrame) -> DataFrame:
    """Parse the report date and normalise missing values to null.

    The source's continent and ISO code are unreliable and are dropped. The date, continent and
    ISO code columns are all optional.
    """
    prepared = normalise_missing_values(cases.drop("continent", "iso_code"))
    if (REPORT_DATE, "string") in cases.dtypes:
        prepared = prepared.withColumn(REPORT_DATE, parse_date(REPORT_DATE))
    return prepared


def join_countries(
    prepared: DataFrame, countries: DataFrame, hot: Sequence[int] | None = None
) -> DataFrame:
    """Join country attributes on an exact location match and add cases per thousand."""
    joined = enrich(prepared, normalise_missing_values(countries), ["location"], hot)
    return joined.withColumn(RATE, rate("total_cases", "population"))


def joined_rows(
    cases: DataFrame, countries: DataFrame, hot: Sequence[int] | None = None
) -> DataFrame:
    """Build the joined dataset by preparing and enriching every case report."""
    return join_countries(prepare_cases(cases), countries, hot)


def join_location_summaries(
    cases: DataFrame, countries: DataFrame, having: Sequence[str] = ()
) -> DataFrame:
    """Return ``joined_rows`` summarised per location, aggregating before the join to avoid skew.

    Aggregate reports accept these summaries in place of row-level data. Rows missing a value in
    any ``having`` column are excluded, and the filter is pushed down to both scans.
    """
    required_cols = [
        *having,
        *(["total_cases", "population"] if RATE in having else []),
    ]
    country_cols = present(countries, required_cols)
    case_cols = [
        name for name in present(cases, required_cols) if name not in country_cols
    ]
    cases = drop_incomplete_rows(
        cases, [*case_cols, "location"] if country_cols else case_cols
    )

    measures = present(cases, ["total_cases", "total_deaths", DEATH_RATE])
    prepared = drop_incomplete_rows(
        normalise_missing_values(cases.select("location", *measures)), case_cols
    )
    lookup = normalise_missing_values(drop_incomplete_rows(countries, country_cols))
    summaries = enrich(
        summarise(prepared, ["location"], measures), lookup, ["location"], NO_HOT_KEYS
    )
    return drop_incomplete_rows(
        with_rate(summaries, RATE, "total_cases", "population"), having
    )


def continent_rollup(joined: DataFrame) -> DataFrame:
    """Compute total cases, total deaths and unweighted mean rate per continent, including null."""
    sums = ["total_cases", "total_deaths"]
    means = {f"avg_{RATE}": RATE}
    return group_totals(joined, ["continent"], sums, means)


def write_joined(joined: DataFrame, trusted: str, rebalance: bool = False) -> DataFrame:
    """Overwrite the joined dataset, partitioned by continent, and read it back.

    Each file is sorted by location so that country attributes benefit from run-length encoding.
    """
    path = f"{trusted}/{JOINED_FOLDER}"
    order_by = present(joined, ["location"])
    write_partitioned(joined, path, "continent", rebalance, order_by)
    return read_joined(joined.sparkSession, trusted, schema=joined.schema)


def write_rollup(joined: DataFrame, trusted: str) -> DataFrame:
    """Overwrite the roll-up using joined rows or location summaries, and read it back."""
    rollup = continent_rollup(joined)
    path = f"{trusted}/{ROLLUP_FOLDER}"
    write_parquet(rollup, path)
    return read_parquet(joined.sparkSession, path, rollup.schema)


def read_joined(
    spark: SparkSession,
    trusted: str,
    continents: Sequence[str | None] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the joined dataset, optionally pruned to ``continents`` (a None entry selects null)."""
    return read_joined_dataset(spark, f"{trusted}/{JOINED_FOLDER}", continents, schema)


def read_joined_dataset(
    spark: SparkSession,
    path: str,
    continents: Sequence[str | None] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the joined dataset at ``path``. Raise if a pending backfill could cause duplicates."""
    if list_pending_backfills(spark, path):
        raise RuntimeError(
            f"A backfill of {path} is under way or was interrupted; let one finish"
        )
    return read_partitioned(spark, path, "continent", continents, schema)


def list_pending_backfills(spark: SparkSession, path: str) -> list[str]:
    """List a joined dataset's backfill folders that are fully staged but not fully published."""
    names = [
        name
        for name in files.list_names(spark, path)
        if name.startswith(BACKFILL_PREFIX)
    ]
    staged = [
        f"{path}/{name}" for name in names if files.is_complete(spark, f"{path}/{name}")
    ]
    return [
        folder
        for folder in staged
        if not files.exists(spark, f"{folder}/{BACKFILL_PUBLISHED}")
    ]


def read_rollup(spark: SparkSession, trusted: str) -> DataFrame:
    """Read the continent roll-up from the trusted zone."""
    return read_parquet(spark, f"{trusted}/{ROLLUP_FOLDER}")


def build_trusted(
    spark: SparkSession,
    raw: str,
    trusted: str,
    rebalance: bool = False,
    infer_types: bool = False,
) -> None:
    """Run the ETL job that rebuilds both trusted datasets from the raw zone.

    ``infer_types`` adds a pass to infer types for undeclared columns and detect ISO date columns.
    Otherwise the CSV is parsed only once: hot join keys were recorded at ingestion, and the roll-up
    reads four columns from the newly written Parquet.
    """
    cases = read_raw_cases(spark, raw, infer_types)
    hot_keys = landed_hot_locations(spark, raw)
    joined = joined_rows(cases, read_raw_countries(spark, raw, infer_types), hot_keys)
    write_rollup(write_joined(joined, trusted, rebalance), trusted)
