"""Structured Streaming jobs. Each returns an unstarted writer, so the caller sets the trigger.

Reports can arrive months late and must still be processed, so no job uses a watermark. After a
failure Spark replays the uncommitted micro-batch; every sink here is idempotent.

Data skew can't be known in advance, so joins run per micro-batch: aggregating jobs pre-aggregate
the batch by location, and row-level jobs detect its hot location keys and salt them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from epilake.functions.dates import utc_hour
from epilake.operators.aggregates import group_totals
from epilake.operators.columns import normalise_missing_values
from epilake.operators.keys import greatest_per_key
from epilake.operators.kmeans import ClusterModel
from epilake.plans.countries import load_countries, rejected_lines
from epilake.plans.history import (
    CURRENT_COLUMNS,
    RECENCY_COLUMNS,
    reports_with_location,
)
from epilake.plans.incremental import add_to_rollup
from epilake.plans.segments import assign_row_clusters
from epilake.plans.trusted import joined_rows, prepare_cases
from epilake.schemas import BIGINT, CASES, DOUBLE, INT, REPORT_DATE, TEXT, schema_of
from epilake.sources.parquet import read_parquet, write_parquet
from epilake.sources.versioned import VersionedTable

# Rows with the same values in these columns are duplicates of one report.
REPORT_DEDUP_KEYS = ("location", REPORT_DATE, "total_cases", "total_deaths")

CLUSTER_LABELS_SCHEMA = schema_of(
    location=TEXT, total_cases=BIGINT, cluster=INT, distance=DOUBLE
)


def append_trusted(
    cases: DataFrame, countries: DataFrame, target: str, checkpoint: str
) -> DataStreamWriter:
    """Enrich incoming reports and append them to ``target``, partitioned by continent and batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = joined_rows(batch_df, countries).withColumn(
            "batch", lit(batch_id)
        )
        writer = enriched_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(target, mode="overwrite", partitionBy=["continent", "batch"])

    return _for_each_batch(cases, checkpoint, write_batch)


def append_segments(
    cases: DataFrame,
    countries: DataFrame,
    model: ClusterModel,
    target: str,
    checkpoint: str,
) -> DataStreamWriter:
    """Assign each valid incoming report to a cluster and append it to ``target``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = assign_row_clusters(joined_rows(batch_df, countries), model)
        write_parquet(
            labelled_df.select(CLUSTER_LABELS_SCHEMA.names),
            f"{target}/batch={batch_id}",
        )

    return _for_each_batch(cases, checkpoint, write_batch)


def append_first_arrivals(
    cases: DataFrame, target: str, checkpoint: str
) -> DataStreamWriter:
    """Append each distinct report to ``target`` once, no matter how late its duplicates arrive.

    Deduplicate within each input partition first, so no task receives all of a report's duplicates.
    """
    deduplicated_df = (
        normalise_missing_values(cases.select(*REPORT_DEDUP_KEYS))
        .withColumn("partition", spark_partition_id())
        .dropDuplicates()
        .drop("partition")
        .dropDuplicates()
    )
    writer = deduplicated_df.writeStream.format("parquet")
    return writer.options(path=target, checkpointLocation=checkpoint)


def read_deduplicated_reports(spark: SparkSession, target: str) -> DataFrame:
    """Read all reports written by ``append_first_arrivals``."""
    return read_parquet(
        spark, target, StructType([CASES[name] for name in REPORT_DEDUP_KEYS])
    )


def maintain_rollup(
    cases: DataFrame, countries: DataFrame, table: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Merge each micro-batch into the continent rollup read by ``read_running_rollup``."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_to_rollup(table, batch_df, countries, checkpoint, batch_id)

    return _for_each_batch(cases, checkpoint, merge_batch)


def maintain_snapshot(
    cases: DataFrame, table: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert each location's latest report and ``rows_seen`` count, for ``read_snapshot``.

    State is stored in the table itself. Each micro-batch writes only the locations it contains.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = reports_with_location(batch_df).withColumn("rows_seen", lit(1))
        table.append(checkpoint, updates_df, _latest_with_count, batch_id)

    return _for_each_batch(cases, checkpoint, upsert_batch)


def read_snapshot(table: VersionedTable) -> DataFrame:
    """Return the latest row per location from the table written by ``maintain_snapshot``."""
    return _latest_with_count(table.read())


def maintain_intake(
    cases: DataFrame, countries: DataFrame, table: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain row counts per download hour: total, unmatched, undated and null ``total_cases``."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_counts(existing_df: DataFrame | None) -> DataFrame:
            counts_df = _intake_counts(batch_df, countries)
            combined_df = (
                counts_df if existing_df is None else counts_df.unionByName(existing_df)
            )
            return group_totals(combined_df, ["hour_start"], sums=counts_df.columns[1:])

        table.update(checkpoint, merge_counts, batch_id)

    return _for_each_batch(cases, checkpoint, merge_batch)


def load_arriving_countries(
    lines: DataFrame, table: str, rejects: str, checkpoint: str
) -> DataStreamWriter:
    """Insert new locations into the country table and write lines without a name to ``rejects``.

    The line with the lowest ``line_no`` is kept for each location if batches arrive in that order.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if load_countries(batch_df, table).rejected:
            write_parquet(rejected_lines(batch_df), f"{rejects}/batch={batch_id}")

    return _for_each_batch(lines, checkpoint, load_batch)


def _latest_with_count(reports: DataFrame) -> DataFrame:
    rows_seen = F.sum("rows_seen").alias("rows_seen")
    latest_df = greatest_per_key(reports, ["location"], RECENCY_COLUMNS, rows_seen)
    return latest_df.select(*CURRENT_COLUMNS, "rows_seen")


def _intake_counts(batch_df: DataFrame, countries: DataFrame) -> DataFrame:
    """Count rows by hour and location. Joining one row per location per hour limits skew."""
    hour_start = utc_hour("fetched_at").alias("hour_start")
    counts_df = (
        prepare_cases(batch_df)
        .groupBy(hour_start, "location")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"count_if({REPORT_DATE} IS NULL) AS undated_rows"),
            expr("count_if(total_cases IS NULL) AS rows_without_cases"),
        )
    )
    lookup_df = countries.select("location", lit(True).alias("matched"))
    unmatched_count = expr("if(matched, 0, row_count) AS unmatched_rows")
    return counts_df.join(lookup_df, "location", "left").select(
        "hour_start", "row_count", unmatched_count, "undated_rows", "rows_without_cases"
    )


def _for_each_batch(
    stream_df: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        batch_fn
    )
