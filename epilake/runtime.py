"""Runtime utilities for shared scratch space, checkpoints and concurrent Spark actions."""

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from epilake.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet compression codec for datasets that contain every row of a source.
COMPACT_CODEC = "zstd"

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which must be accessible to all executors.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="epilake-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in shared storage that ends in ``name`` and is deleted on exit."""
    folder = ManagedFolder(spark, f"{get_shared_folder(spark)}/epilake")
    folder.discard_on_exit()
    return f"{folder.path}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in shared storage so it survives executor loss.

    Unlike a checkpoint, the table is compressed, supports column pruning, and has size statistics
    that Spark can use to decide whether to broadcast it.
    """
    return _write_and_read_parquet(df, new_work_folder(df.sparkSession, "table"))


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


@contextmanager
def staged(*sources: DataFrame) -> Iterator[list[DataFrame]]:
    """Yield temporary Parquet copies of ``sources``; the block runs only if all copies succeed."""
    spark = sources[0].sparkSession
    folder = ManagedFolder(spark, f"{get_shared_folder(spark)}/epilake")
    copy_actions = [
        partial(_write_and_read_parquet, df, f"{folder.path}/{index}", COMPACT_CODEC)
        for index, df in enumerate(sources)
    ]
    try:
        yield run_concurrently(spark, copy_actions)
    finally:
        folder.discard()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Wait for all actions to finish before returning their results or raising the first error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _write_and_read_parquet(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
