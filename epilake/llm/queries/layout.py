"""Queries for source mixing and sharding of the training corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, lit

from epilake.llm import mixing, sharding
from epilake.llm.columns import text_or_empty
from epilake.llm.queries.inputs import documents
from epilake.runtime import new_work_folder

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
SHARDS = 40


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with source weights cycling 3, 1, 2, a 150% word budget and at most two epochs."""
    weights = mixing.rotating_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, MIX_SHARE, MAX_EPOCHS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the standard mix, with its source's target."""
    docs = documents(spark, data_dir)
    allocations = plan_standard_mix(docs).allot(docs)
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 40 shards balanced by byte size, and return each document's location in them."""
    path = new_work_folder(spark, "shards")
    sharding.write_shards(documents(spark, data_dir), path, SHARD_DIMENSIONS, SHARDS)
    return sharding.read_shards(spark, path).select(
        "doc_id",
        sharding.stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_position",
    )
