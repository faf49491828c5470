"""Backfill the trusted zone after a country load, without a full rebuild.

Unmatched rows are all in the null-continent partition, so only that partition is joined and
rewritten; the roll-up is then recomputed. New rows are fully staged before the dataset is modified.
Some rows are temporarily duplicated during publishing, so ``read_joined`` rejects the dataset until
it completes. Publishing is idempotent, and the next backfill resumes an interrupted one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull

from epilake.functions.literals import quoted
from epilake.operators.columns import normalise_missing_values, empty_frame
from epilake.plans.trusted import (
    BACKFILL_PREFIX,
    BACKFILL_PUBLISHED,
    JOINED_FOLDER,
    ROLLUP_FOLDER,
    read_joined,
    list_pending_backfills,
    join_countries,
    write_rollup,
)
from epilake.sources import files
from epilake.sources.parquet import (
    null_partition_folder,
    partition_folders,
    read_parquet,
    read_partitioned,
    write_parquet,
    write_partitioned,
)

_NULL_CONTINENT_PARTITION = null_partition_folder("continent")


def backfill_countries(spark: SparkSession, trusted: str, countries: DataFrame) -> int:
    """Enrich unmatched rows from the updated country table and return the number enriched."""
    if _is_streaming_output(spark, f"{trusted}/{JOINED_FOLDER}"):
        raise ValueError(
            f"{trusted} is written by a stream and can't be backfilled in place"
        )
    for pending_path in list_pending_backfills(spark, f"{trusted}/{JOINED_FOLDER}"):
        _publish(spark, pending_path, trusted)
    existing_df = read_joined(spark, trusted, continents=[None])
    attribute_cols = [quoted(name) for name in countries.columns if name != "location"]
    all_attributes_null = expr(
        " AND ".join(f"{name} IS NULL" for name in attribute_cols)
    )
    unmatched_counts_df = (
        existing_df.filter(all_attributes_null).groupBy("location").count()
    )
    backfill_counts_df = unmatched_counts_df.join(
        normalise_missing_values(countries).filter(~all_attributes_null),
        "location",
        "semi",
    )

    if enriched_count := backfill_counts_df.agg(zeroifnull(F.sum("count"))).first()[0]:
        enriched_df = join_countries(existing_df, countries)
        staging = files.ManagedFolder(
            spark, f"{trusted}/{JOINED_FOLDER}/{BACKFILL_PREFIX}"
        )
        write_partitioned(enriched_df.to(existing_df.schema), staging.path, "continent")
        _publish(spark, staging.path, trusted)
        staging.discard()
    return enriched_count


def _is_streaming_output(spark: SparkSession, dataset: str) -> bool:
    """Check whether the dataset has a streaming metadata log or per-batch partitions."""
    names = files.list_names(spark, dataset) + files.list_names(
        spark, f"{dataset}/{_NULL_CONTINENT_PARTITION}"
    )
    return any(name.startswith(("_spark_metadata", "batch=")) for name in names)


def _publish(spark: SparkSession, staged: str, trusted: str) -> None:
    """Move staged files to continent partitions, then overwrite the null partition and roll-up."""
    dataset = f"{trusted}/{JOINED_FOLDER}"
    partitions = partition_folders(spark, staged, "continent")
    for partition in partitions:
        if partition != _NULL_CONTINENT_PARTITION:
            for name in files.list_names(spark, f"{staged}/{partition}"):
                files.move(
                    spark,
                    f"{staged}/{partition}/{name}",
                    f"{dataset}/{partition}/{name}",
                )

    if _NULL_CONTINENT_PARTITION in partitions:
        remaining_df = read_parquet(spark, f"{staged}/{_NULL_CONTINENT_PARTITION}")
    else:
        remaining_df = empty_frame(
            spark, read_parquet(spark, dataset).drop("continent").schema
        )
    write_parquet(remaining_df, f"{dataset}/{_NULL_CONTINENT_PARTITION}")
    if files.exists(spark, f"{trusted}/{ROLLUP_FOLDER}"):
        write_rollup(read_partitioned(spark, dataset, "continent"), trusted)
    files.create_json(spark, f"{staged}/{BACKFILL_PUBLISHED}", partitions)
