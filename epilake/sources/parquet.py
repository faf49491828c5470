"""Parquet I/O for plain datasets, string-partitioned datasets and keyed append-only tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructType

from epilake.operators.keys import new_keys
from epilake.runtime import COMPACT_CODEC, checkpoint_dataframe
from epilake.sources import files

# Spark's placeholder for null in partition folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet dataset. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite the dataset at ``path``."""
    files.check_replaceable(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")


def null_partition_folder(by: str) -> str:
    """Return the partition folder name for rows where ``by`` is null."""
    return f"{by}={_NULL_PARTITION}"


def partition_folders(spark: SparkSession, path: str, by: str) -> list[str]:
    """Return the sorted names of the dataset's partition folders."""
    return [name for name in files.list_names(spark, path) if name.startswith(f"{by}=")]


def write_partitioned(
    df: DataFrame,
    path: str,
    by: str,
    rebalance: bool = False,
    order_by: Sequence[str] = (),
) -> None:
    """Overwrite the entire dataset at ``path``, partitioned by the column ``by``.

    By default each task writes its own rows, which avoids a shuffle and suits low-cardinality
    columns. ``rebalance`` adds a shuffle to produce fewer, evenly sized files and split skewed
    partitions. Each file is sorted by ``order_by``; similar rows compress better when adjacent.
    """
    files.check_replaceable(df.sparkSession, path)
    output_df = df.hint("rebalance", by) if rebalance else df
    sorted_df = output_df.sortWithinPartitions(by, *order_by)
    # Dynamic overwrite would leave stale partitions that are absent from the new data.
    writer = sorted_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=by, compression=COMPACT_CODEC)
    if not partition_folders(df.sparkSession, path, by):
        # Spark writes no data files for empty input. Write an empty one to preserve the schema.
        df.drop(by).limit(0).write.parquet(f"{path}/{null_partition_folder(by)}")


def read_partitioned(
    spark: SparkSession,
    path: str,
    by: str,
    values: Sequence[str | None] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a partitioned dataset, optionally pruned to ``values`` (a None entry matches null)."""
    df = read_parquet(spark, path, schema)
    if by in df.columns and df.schema[by].dataType != StringType():
        # Spark infers the type from folder names: void if all are null, numeric for digits.
        df = read_parquet(
            spark, path, df.withColumn(by, lit(None).cast("string")).schema
        )
    if values is None:
        return df
    predicate = col(by).isin([value for value in values if value is not None])
    return df.filter(predicate | col(by).isNull() if None in values else predicate)


def ensure_table(initial_df: DataFrame, path: str) -> None:
    """Create a table from the schema and rows of ``initial_df`` if none exists at ``path``."""
    names = files.list_names(initial_df.sparkSession, path)
    # A failed initial write leaves only hidden files.
    if all(name.startswith(("_", ".")) for name in names):
        initial_df.write.parquet(path, mode="append")


def insert_if_absent(
    df: DataFrame, path: str, keys: Sequence[str], order_by: Sequence[str]
) -> int:
    """Append the first row for each key not yet in the table, and return the inserted row count.

    Existing rows are never modified, so the insert is idempotent and safe to retry. The table is
    not locked: only one writer may run at a time.
    """
    existing_keys_df = read_parquet(df.sparkSession, path, df.select(*keys).schema)
    inserts_df = checkpoint_dataframe(new_keys(df, existing_keys_df, keys, order_by))
    insert_count = inserts_df.count()
    if insert_count:
        inserts_df.write.parquet(path, mode="append")
    return insert_count
