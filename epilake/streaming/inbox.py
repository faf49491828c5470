"""Stream Parquet files from an inbox folder, and replay static data through streaming jobs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, lpad, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from epilake.runtime import new_work_folder
from epilake.sources import files
from epilake.sources.parquet import partition_folders, write_partitioned


def read_inbox(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``inbox``. Batch size is unlimited by default."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # By default Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(inbox)


def catch_up(job: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    job.trigger(availableNow=True).start().awaitTermination()


def replay(
    rows: DataFrame,
    position: Column,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay ``rows`` through a streaming job, in ascending ranges of the numeric ``position``.

    The job is restarted for each batch, simulating scheduled rather than continuous execution.
    """
    spark = rows.sparkSession
    work_dir = new_work_folder(spark, "replay")
    staging_dir = f"{work_dir}/pending"
    inbox = f"{work_dir}/inbox"
    bucketed_df = rows.withColumn(
        "delivery", _range_bucket(rows, position, num_batches)
    )
    write_partitioned(bucketed_df, staging_dir, "delivery")
    for name in partition_folders(spark, staging_dir, "delivery"):
        files.move(spark, f"{staging_dir}/{name}", f"{inbox}/{name}")
        catch_up(job(read_inbox(spark, inbox, rows.schema)))


def _range_bucket(rows: DataFrame, position: Column, num_buckets: int) -> Column:
    """Return the approximate quantile bucket of ``position``, zero-padded to sort as a string."""
    position = position.cast("double")
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    bounds = rows.select(position.alias("position")).approxQuantile(
        "position", quantiles, 0.01
    )
    bucket_index = sum(
        (when(position > bound, 1).otherwise(0) for bound in bounds), lit(0)
    )
    return lpad(bucket_index.cast("string"), len(str(num_buckets)), "0")
