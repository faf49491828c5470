"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from epilake.functions.literals import nested_literal

# Word delimiters. These are exactly the characters ``\s`` matches in Spark's regular expressions.
WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build a composite key of id and text hash to distinguish documents with null or duplicate ids.

    Keys are never null, and sort by id with null ids first.
    """
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("text_hash")
    )


def fold_id(num_folds: int) -> Column:
    """Assign a held-out evaluation fold: the CRC-32 of the id as a string, modulo ``num_folds``.

    A null id maps to fold 0, the same as an empty string.
    """
    return coalesce(crc32(col("doc_id").cast("string")), lit(0)) % num_folds


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return regexp_count(text, lit(r"\S+")).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that doesn't collide with any in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise recompute it for each element of an array function that references it.
    """
    return transform(array(value), lambda x: func(x))[0]


def step_function(steps: Sequence[tuple[object, int]], value: Column) -> Column:
    """Return the level of the last ``(start, level)`` step with ``start <= value``.

    Uses binary search, so ``steps`` must be ascending. Nulls and values below the first step get 0.
    """
    if not steps:
        return lit(0)
    starts = _constant_array([start for start, _ in steps])
    levels = nested_literal([0, *(level for _, level in steps)], "array<int>")
    strides = lit([1 << bit for bit in reversed(range(len(steps).bit_length()))])

    def find_step_index(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            candidate = index + stride
            return when(
                try_element_at(starts, candidate) <= target, candidate
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    return get(levels, evaluate_once(value, find_step_index))


def _constant_array(values: list) -> Column:
    """Build an array literal. Integer lists can be very large, so they are sent as one value."""
    all_integers = all(type(value) is int for value in values)
    return nested_literal(values, "array<long>") if all_integers else lit(values)
