"""Parse archived case files line by line, so a malformed line doesn't affect any other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, when

from epilake.functions.text import get_csv_field, split_csv_line
from epilake.operators.columns import with_pushdown_barrier, cast_to_schema
from epilake.operators.inference import infer_types
from epilake.schemas import ARCHIVE_FIELDS

_HEADER = ",".join(ARCHIVE_FIELDS.names)
_EXPECTED_FIELD_COUNT = len(ARCHIVE_FIELDS)
_INVALID_LINE_COLUMNS = ("line_id", "file_name", "line_text", "reason", "field_count")


def read_archive(lines_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse well-formed lines into typed rows and write the rest to ``quarantine_path``.

    The path must not already exist. Unparseable numbers become null and their rows are kept.
    """
    split_df = _split_lines(lines_df)
    malformed_df = split_df.withColumn("reason", _malformed_reason()).filter(
        "reason IS NOT NULL"
    )
    malformed_df.select(*_INVALID_LINE_COLUMNS).write.parquet(quarantine_path)
    typed_df = cast_to_schema(
        _with_field_columns(_filter_well_formed(split_df)), ARCHIVE_FIELDS
    )
    return typed_df.select("line_id", "file_name", *ARCHIVE_FIELDS.names)


def find_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return lines that don't fully parse; ``reason`` is bad_quotes, field_count or bad_number."""
    typed_df = cast_to_schema(
        _with_field_columns(_split_lines(lines_df)),
        ARCHIVE_FIELDS,
        count_bad_as="bad_cells",
    )
    reason = _malformed_reason().when(col("bad_cells") > 0, "bad_number")
    return (
        with_pushdown_barrier(typed_df, reason=reason)
        .filter("reason IS NOT NULL")
        .select(*_INVALID_LINE_COLUMNS)
    )


def infer_file_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the type of each column in each file from its values.

    A total inferred as a string would sort lexicographically in a reader using schema inference.
    """
    fields_df = _with_field_columns(_filter_well_formed(_split_lines(lines_df)))
    return infer_types(fields_df, ["file_name"], ARCHIVE_FIELDS.names)


def _split_lines(lines_df: DataFrame) -> DataFrame:
    """Split data lines, adding ``fields`` and ``field_count``; both null for invalid quoting."""
    data_df = lines_df.filter(~col("line_text").isin("", _HEADER))
    split_df = with_pushdown_barrier(data_df, fields=split_csv_line("line_text"))
    return split_df.withColumn("field_count", array_size("fields"))


def _filter_well_formed(split_df: DataFrame) -> DataFrame:
    return split_df.filter(col("field_count") == _EXPECTED_FIELD_COUNT)


def _malformed_reason() -> Column:
    count = col("field_count")
    return when(count.isNull(), "bad_quotes").when(
        count != _EXPECTED_FIELD_COUNT, "field_count"
    )


def _with_field_columns(split_df: DataFrame) -> DataFrame:
    names = ARCHIVE_FIELDS.names
    return split_df.withColumns(
        {name: get_csv_field("fields", i) for i, name in enumerate(names)}
    )
