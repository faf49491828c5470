"""Select columns by schema, filter incomplete rows, and cast columns to their declared types."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, struct
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
)

from epilake.functions.cleaning import (
    empty_to_null,
    parse_double,
    non_finite_to_null,
    parse_bigint,
)
from epilake.functions.literals import quoted

_FLOATING_POINT_TYPES = (DoubleType, FloatType)


def present(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``, in the order given."""
    columns = df.columns
    return [name for name in names if name in columns]


def first_existing_column(df: DataFrame, candidates: Sequence[str]) -> str:
    """Return the first candidate column that exists in the schema, regardless of row values."""
    existing = present(df, candidates)
    if not existing:
        raise ValueError(f"Expected one of the columns {', '.join(candidates)}")
    return existing[0]


def all_not_null(names: Iterable[str]) -> Column:
    """Build a predicate that checks all the given columns are non-null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true")


def all_positive(names: Iterable[str]) -> Column:
    """Build a predicate that checks all the given columns are greater than 0."""
    return expr(" AND ".join(f"{quoted(name)} > 0" for name in names) or "true")


def drop_incomplete_rows(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(all_not_null(names))


def filter_valid_features(
    df: DataFrame, required: Iterable[str], positive: Iterable[str]
) -> DataFrame:
    """Keep rows where all ``required`` columns are non-null and all ``positive`` ones exceed 0."""
    return df.filter(all_not_null(required) & all_positive(positive))


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and block predicate pushdown, so later filters don't recompute them.

    Spark pushes a filter through a projection by inlining the expressions, once per reference. It
    can't push a filter through a generator, so this uses one that emits one row per input row.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(values)))


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    # The limit tells Spark that there is nothing to read, so it starts no Python workers.
    return spark.createDataFrame([], schema).limit(0)


def normalise_missing_values(df: DataFrame) -> DataFrame:
    """Replace empty strings, NaN and infinities with null."""
    cleaned = {}
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            cleaned[field.name] = empty_to_null(field.name)
        elif isinstance(field.dataType, _FLOATING_POINT_TYPES):
            cleaned[field.name] = non_finite_to_null(field.name)
    return df.withColumns(cleaned)


def cast_to_schema(
    df: DataFrame, schema: StructType, count_bad_as: str | None = None
) -> DataFrame:
    """Cast the columns in ``schema`` to their declared types; other columns pass through.

    Empty and unparseable values become null. If set, ``count_bad_as`` names an added column that
    counts the non-blank values in each row that failed to parse.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    declared = [field for field in schema if field.name in source_types]
    # Cast mismatched types to string before parsing, so that 12.5 is never truncated to 12.
    mismatched = [
        f for f in declared if source_types[f.name] not in (f.dataType, StringType())
    ]
    fields = [f for f in declared if source_types[f.name] == StringType()] + mismatched
    df = df.withColumns(
        {f.name: F.col(quoted(f.name)).cast("string") for f in mismatched}
    )
    cast_exprs = {
        field.name: _parse_string_column(field.name, field.dataType) for field in fields
    }
    if count_bad_as is None:
        return df.withColumns(cast_exprs)

    non_string_cols = [
        quoted(field.name)
        for field in fields
        if not isinstance(field.dataType, StringType)
    ]
    non_blank_count = (
        " + ".join(f"if(trim({col}) <> '', 1, 0)" for col in non_string_cols) or "0"
    )
    parsed_count = (
        " + ".join(f"int({col} IS NOT NULL)" for col in non_string_cols) or "0"
    )
    return (
        df.withColumn(count_bad_as, expr(non_blank_count))
        .withColumns(cast_exprs)
        .withColumn(count_bad_as, F.col(count_bad_as) - expr(parsed_count))
    )


def _parse_string_column(name: str, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return empty_to_null(name)
    if isinstance(data_type, DoubleType):
        return parse_double(name)
    if isinstance(data_type, IntegralType):
        return parse_bigint(name).try_cast(data_type)
    return empty_to_null(name).try_cast(data_type)
