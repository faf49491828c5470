"""Join helpers that keep per-task memory bounded regardless of input size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from epilake.runtime import materialize

BLOCK_COLUMNS = ["left_block", "right_block"]
MAX_BROADCAST_ROWS = 500_000


def lookup_side(lookup: DataFrame) -> DataFrame:
    """Hint a narrow, materialized table as the build side of a hash join.

    The table is broadcast if it has at most `MAX_BROADCAST_ROWS` rows, which avoids shuffling the
    other side. Otherwise both sides are shuffled.
    """
    return lookup.hint(
        "broadcast" if lookup.count() <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )


def build_join_tiles(
    rows: DataFrame, key: Sequence[str], hash_col: Column, row_weight: Column
) -> DataFrame:
    """Replicate rows into bounded tiles so each left/right pair with the same key occurs once.

    The ``is_left`` column of ``rows`` gives each row's join side. Each side of a key is
    hash-partitioned on ``hash_col`` into ``ceil(sum(row_weight))`` blocks. A tile pairs one left
    block with one right block and is identified by ``key`` and the added `BLOCK_COLUMNS`. Keys
    present on only one side produce no tiles.
    """
    return replicate_to_tiles(assign_blocks(rows, key, hash_col, row_weight)).select(
        *rows.columns, *BLOCK_COLUMNS
    )


def assign_blocks(
    rows: DataFrame, key: Sequence[str], hash_col: Column, row_weight: Column
) -> DataFrame:
    """Assign rows to blocks as in `build_join_tiles`, without replicating them.

    Adds ``own``, the row's block index, and ``others``, the number of blocks on the opposite side.
    """
    is_left = col("is_left")
    block_counts = rows.groupBy(*key).agg(
        ceil(F.sum(when(is_left, row_weight))).alias("left_blocks"),
        ceil(F.sum(when(~is_left, row_weight))).alias("right_blocks"),
    )
    joined = rows.join(lookup_side(materialize(block_counts.dropna())), list(key))
    return joined.select(
        *rows.columns,
        pmod(xxhash64(hash_col), _select_by_side("left_blocks", "right_blocks")).alias(
            "own"
        ),
        _select_by_side("right_blocks", "left_blocks").alias("others"),
    )


def replicate_to_tiles(blocks: DataFrame) -> DataFrame:
    """Replicate rows or whole blocks from `assign_blocks` into tiles keyed by `BLOCK_COLUMNS`."""
    replicated = blocks.withColumn(
        "other", explode(sequence(lit(0), col("others") - 1))
    )
    block_cols = dict(
        zip(
            BLOCK_COLUMNS,
            (_select_by_side("own", "other"), _select_by_side("other", "own")),
        )
    )
    return replicated.withColumns(block_cols).drop("own", "other", "others")


def _select_by_side(if_left: str, if_right: str) -> Column:
    return when(col("is_left"), col(if_left)).otherwise(col(if_right))
