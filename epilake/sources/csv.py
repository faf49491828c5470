"""Read and write CSV datasets with headers, using a dialect that round-trips any string."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from epilake.operators.columns import cast_to_schema
from epilake.sources import files

# RFC 4180 quoting; Spark's defaults would trim whitespace and escape quotes with a backslash.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Allow multiline values, and fail if a file's header doesn't match the schema.
READ_OPTIONS = {**_DIALECT, "multiLine": "true", "enforceSchema": "false"}

# Multiline CSV files are not splittable, so keep them small.
_MAX_ROWS_PER_FILE = 1_000_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    sep: str = ",",
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV from any producer, taking column names and order from the header.

    Columns declared in ``schema`` are cast with ``cast_to_schema``, so ``120.0`` is a valid count
    and unparseable values become null; other columns remain strings. Without a schema, Spark
    infers the types, which costs an extra pass over the data.

    With ``line_breaks``, values may span lines and each file is read by a single task. Set it to
    False when there are no multiline values, so that large files can be split across tasks.
    """
    reader = _reader(spark).options(sep=sep, multiLine=line_breaks)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return cast_to_schema(reader.csv(path), schema)


def read_csv_with_row_ids(spark: SparkSession, path: str, id_col: str) -> DataFrame:
    """Read a single CSV file as strings and prepend a row ID that increases in file order.

    The file is split across tasks, so it must not contain multiline values.
    """
    df = _reader(spark).csv(path, multiLine=False)
    if len(df.inputFiles()) != 1:
        raise ValueError(
            f"{path} must be a single file, since several files have no line order"
        )
    return df.select(monotonically_increasing_id().alias(id_col), "*")


def read_csv_strict(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output with exactly this schema, failing on malformed records."""
    return _reader(spark).csv(path, schema=schema, mode="FAILFAST")


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the dataset's header."""
    return _reader(spark).csv(path).columns


def rows_per_file(df: DataFrame, row_count: int | None = None) -> int:
    """Return a per-file row limit that gives every core in the cluster a file to read.

    Triggers a count of ``df`` unless ``row_count`` is provided.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_rows = df.count() if row_count is None else row_count
    return min(num_rows // num_cores + 1, _MAX_ROWS_PER_FILE)


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    max_rows: int = _MAX_ROWS_PER_FILE,
    compression: str | None = None,
) -> None:
    """Overwrite the dataset at ``path`` with files of at most ``max_rows`` rows.

    ``single_file`` preserves row order and writes from a single task, so use it only for results
    that don't grow with the input. Readers detect ``compression`` from the file extension.
    """
    files.check_replaceable(df.sparkSession, path)
    output_df, row_limit = (df.coalesce(1), 0) if single_file else (df, max_rows)
    writer = output_df.write.options(**_DIALECT, maxRecordsPerFile=row_limit)
    writer.csv(path, mode="overwrite", compression=compression)


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**READ_OPTIONS)
