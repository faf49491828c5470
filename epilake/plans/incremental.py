"""Update stored results incrementally from one download, without recomputing the full history.

Updates are idempotent: a table applies each download id only once, so jobs are safe to retry.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, try_divide, when

from epilake.operators.aggregates import group_totals
from epilake.operators.keys import greatest_on_each_side
from epilake.operators.summaries import ROW_COUNT, statistic_column_name
from epilake.plans.history import (
    CURRENT_COLUMNS,
    RECENCY_COLUMNS,
    reports_with_location,
)
from epilake.plans.trusted import RATE_COUNT, join_location_summaries
from epilake.schemas import RATE
from epilake.sources.versioned import VersionedTable


def merge_snapshot(
    table: VersionedTable, download: DataFrame, download_id: str
) -> bool:
    """Upsert a download into the snapshot table. Return False if it was already applied.

    Only a strictly later report replaces an existing one. ``action`` records what this merge did to
    each row: inserted, updated or kept.
    """
    incoming = reports_with_location(download)

    def upsert(stored: DataFrame | None) -> DataFrame:
        existing = incoming.limit(0) if stored is None else stored
        action = (
            when(col("old").isNull(), "inserted")
            .when(col("new") > col("old"), "updated")
            .otherwise("kept")
        )
        return (
            greatest_on_each_side(existing, incoming, ["location"], RECENCY_COLUMNS)
            .select(
                "location",
                greatest("old", "new").alias("latest"),
                action.alias("action"),
            )
            .select("location", "latest.*", "action")
            .select(*CURRENT_COLUMNS, "action")
        )

    return table.update(download_id, upsert)


def add_to_rollup(
    table: VersionedTable,
    download: DataFrame,
    countries: DataFrame,
    download_id: str,
    sequence: int = 0,
) -> bool:
    """Add a download or micro-batch ``sequence`` to the rollup. Return False if already applied.

    The table stores the sum and count of the rates instead of their mean, so all measures are
    additive.
    """

    def merge_totals(stored: DataFrame | None) -> DataFrame:
        incoming = join_location_summaries(download, countries).selectExpr(
            "continent",
            f"{statistic_column_name('sum', 'total_cases')} AS total_cases",
            f"{statistic_column_name('sum', 'total_deaths')} AS total_deaths",
            f"{statistic_column_name('sum', RATE)} AS rate_sum",
            f"{RATE_COUNT} AS rated_rows",
            f"{ROW_COUNT} AS row_count",
        )
        combined = incoming if stored is None else incoming.unionByName(stored)
        return group_totals(combined, ["continent"], sums=incoming.columns[1:])

    return table.update(download_id, merge_totals, sequence)


def read_running_rollup(table: VersionedTable) -> DataFrame:
    """Read cases, deaths, mean rate and row count per continent across all applied downloads."""
    mean_rate = try_divide("rate_sum", "rated_rows").alias(f"avg_{RATE}")
    return table.read().select(
        "continent", "total_cases", "total_deaths", mean_rate, "row_count"
    )
