"""Join a large, skewed table to a lookup table that may be too large to broadcast.

No broadcast hints are used, and the same logic runs at every data size. Hot keys are salted across
all shuffle partitions, and adaptive query execution handles any remaining skew. Spark still
broadcasts the lookup table when it is below the auto-broadcast threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from epilake.operators.sketches import frequent_values

# Keys with at least this share of rows are salted. At most 2 / HOT_KEY_MIN_SHARE are reported hot.
HOT_KEY_MIN_SHARE = 0.002
# A key with fewer rows than this can't overload a task, regardless of its share.
_HOT_KEY_ROW_THRESHOLD = 1_000

# Skips hot key detection when the left side is known not to be skewed, e.g. one row per key.
NO_HOT_KEYS: Sequence[int] = ()

_SALT = "_salt"
_SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")


def hot_keys(df: DataFrame, on: Sequence[str]) -> Sequence[int]:
    """Scan the join keys and return hashes of those that would overload a task, including null."""
    frequent_keys = frequent_values(
        df.select(xxhash64(*on).alias("key")), "key", HOT_KEY_MIN_SHARE
    )
    return sorted(
        row.key
        for row in frequent_keys.collect()
        if row.approx_rows >= _HOT_KEY_ROW_THRESHOLD
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_key_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Run ``left.join(right, on, how)``, salting hot keys in ``left`` to spread them across tasks.

    ``hot_key_hashes`` is the output of ``hot_keys`` and is computed if omitted. It only affects
    load balancing, never the result.
    """
    if how not in _SALTABLE_JOINS:
        raise ValueError(
            f"how must be one of {', '.join(_SALTABLE_JOINS)}, not {how!r}"
        )
    left_schema = left.schema
    right_schema = right.schema
    if any(left_schema[key].dataType != right_schema[key].dataType for key in on):
        raise ValueError(
            f"The join keys {', '.join(on)} must have the same types on both sides"
        )
    if hot_key_hashes is None:
        hot_key_hashes = hot_keys(left, on)
    if not hot_key_hashes:
        return left.join(right, list(on), how)

    num_salts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = xxhash64(*on).isin(list(hot_key_hashes))
    # Salt by input partition id: unlike a row hash, it also spreads duplicate rows, and unlike a
    # random salt, it assigns each row the same value when a failed task is retried.
    left_salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    right_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    replicated = right.withColumn(_SALT, right_salts)
    return (
        left.withColumn(_SALT, left_salt)
        .join(replicated, [*on, _SALT], how)
        .drop(_SALT)
    )


def enrich(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    hot_key_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Left join ``facts`` to a dimension table with unique keys.

    Unmatched fact rows get null dimension columns. Non-key dimension columns replace fact columns
    of the same name.
    """
    attribute_cols = [name for name in dimension.columns if name not in on]
    return skew_join(facts.drop(*attribute_cols), dimension, on, "left", hot_key_hashes)
