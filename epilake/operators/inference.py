"""Infer column types from string values, for many files or other groups in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_and, coalesce, col, count, expr, lit, when

from epilake.functions.cleaning import DECIMAL_PATTERN, INTEGER_PATTERN
from epilake.functions.dates import parse_date

# Bit flags for the types that a value can be parsed as.
_INT, _BIGINT, _DOUBLE, _DATE = 1, 2, 4, 8
_PREFERRED_TYPES = {"int": _INT, "bigint": _BIGINT, "double": _DOUBLE, "date": _DATE}


def infer_types(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return the ``inferred_type`` and ``value_count`` for each group and ``column_name``.

    The type is the first of int, bigint, double, date (yyyy-MM-dd) and string that fits all
    values. Values are trimmed and empty ones ignored. A column with no values defaults to string.
    """
    unpivoted = df.unpivot(list(by), list(columns), "column_name", "_value").withColumn(
        "_value", expr("nullif(trim(_value), '')")
    )
    type_masks = unpivoted.groupBy(*by, "column_name").agg(
        bit_and(_compatible_types("_value")).alias("_types"),
        count("_value").alias("value_count"),
    )
    candidate_types = [
        when(col("_types").bitwiseAND(bit) > 0, name)
        for name, bit in _PREFERRED_TYPES.items()
    ]
    inferred = coalesce(*candidate_types, lit("string"))
    return type_masks.select(
        *by, "column_name", inferred.alias("inferred_type"), "value_count"
    )


def _compatible_types(name: str) -> Column:
    text = col(name)
    integer_mask = (
        when(text.try_cast("int").isNotNull(), _INT | _BIGINT | _DOUBLE)
        .when(text.try_cast("bigint").isNotNull(), _BIGINT | _DOUBLE)
        .otherwise(_DOUBLE)
    )
    return (
        when(text.rlike(INTEGER_PATTERN), integer_mask)
        .when(text.rlike(DECIMAL_PATTERN) | (text == "NaN"), _DOUBLE)
        .when(parse_date(name, "yyyy-MM-dd").isNotNull(), _DATE)
        .when(text.isNotNull(), 0)
    )
