"""Bounded sampling for fitting models whose size doesn't grow with the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod


def hash_sample(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Return at most ``max_rows`` rows, sampled and sorted by ``hash_col``.

    The input is prefiltered to a small multiple of ``max_rows``. Otherwise, every task would send
    ``max_rows`` rows to a single task for the global limit.
    """
    stride = max(df.count() // (2 * max_rows), 1)
    return df.filter(pmod(hash_col, stride) == 0).orderBy(hash_col).limit(max_rows)
