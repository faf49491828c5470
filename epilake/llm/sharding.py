"""Shard a corpus along a Hilbert curve over its metadata columns to enable file skipping.

Each dimension is quantised by rank, the cells are ordered along the curve, and the curve is split
into ranges of equal weight. Planning reads a few small columns and produces only cell and shard
boundaries, so the text is shuffled once. Each shard is split into enough equally sized files to use
every shuffle partition, so no task has to write a whole shard. Everything runs in the JVM.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    grouping,
    least,
    lit,
    map_from_arrays,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from epilake.functions.literals import nested_literal
from epilake.llm.columns import unique_column_name, step_function, text_or_empty
from epilake.llm.hilbert import hilbert_index
from epilake.llm.ranges import running_totals, running_totals_within_key
from epilake.runtime import materialize

# Storage overhead per row, excluding the text.
ROW_OVERHEAD_BYTES = 16
# A position is 63 bits: the cell's Hilbert index, followed by a hash to spread out skewed cells.
_POSITION_BITS, _MAX_CURVE_BITS = 63, 40

Steps = list[tuple[object, int]]


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve over a grid. ``cells`` holds each cell's lower bound, per dimension."""

    cells: list[Steps]
    bits: int

    def position(self, dimensions: Sequence[str], tie_break: Column) -> Column:
        """Return the row's position on the curve, computed from the ``dimensions`` columns."""
        point = [
            step_function(steps, col(name))
            for steps, name in zip(self.cells, dimensions)
        ]
        tie_break_bits = _POSITION_BITS - self.bits * len(point)
        index = shiftleft(hilbert_index(point, self.bits), tie_break_bits)
        return index.bitwiseOR(shiftrightunsigned(tie_break, 64 - tie_break_bits))


def stored_size() -> Column:
    """Return a document's size: the UTF-8 byte length of its text (0 if null) plus row overhead."""
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    bits: int = 8,
    weight: Column | None = None,
) -> DataFrame:
    """Add ``curve_position`` and ``shard`` columns, replacing them if they already exist.

    ``dimensions`` are columns of any sortable type, each binned into at most ``2 ** bits`` cells. A
    shard's total ``weight`` (default `stored_size`) differs from the mean by at most the largest
    row weight; with ``lit(1)``, row counts differ by at most one. Shards can be empty if there are
    too few rows or one text exceeds the weight of several shards. The result is deterministic and
    independent of input partitioning.

    Nulls go in a dimension's first cell. Rows within a cell are ordered by a hash of id and text,
    either of which may be null. Rows that tie on all of these are interchangeable: they share a
    position and span as many consecutive shards as their total weight requires.
    """
    if shards < 1 or bits * len(dimensions) > _MAX_CURVE_BITS:
        raise ValueError(
            f"Give at least one shard, and at most {_MAX_CURVE_BITS} bits in all"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    tie_break = xxhash64("doc_id", "text")
    weight = stored_size() if weight is None else zeroifnull(weight)
    projected = docs.select(*dimensions, tie_break, weight)
    points = materialize(projected.toDF(*axes, "tie_break", "weight"))
    n_rows, total_weight = points.agg(count("*"), F.sum("weight")).first()

    curve = HilbertCurve(
        _compute_quantile_boundaries(points, axes, n_rows, 1 << bits), bits
    )
    positions = points.select(
        curve.position(axes, col("tie_break")).alias("position"), "weight"
    )
    boundaries, tie_offsets = _compute_shard_boundaries(positions, total_weight, shards)
    with_position = docs.withColumn(
        "curve_position", curve.position(dimensions, tie_break)
    )
    assigned = with_position.withColumn(
        "shard", step_function(boundaries, col("curve_position"))
    )
    if not tie_offsets:
        return assigned
    return _split_ties_across_shards(
        assigned, tie_offsets, weight, total_weight, shards
    )


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    shards: int,
    bits: int = 8,
    weight: Column | None = None,
) -> None:
    """Write the output of `assign_shards`, in curve order, to the new directory ``path``.

    ``data/shard=N`` holds a shard's Parquet files. ``manifest`` is written last and has a row per
    file: its ``shard``, ``file``, ``rows`` and ``first_slot``, and the ``lowest`` and ``highest``
    value of each dimension. Empty input produces a readable, empty dataset.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files_per_shard = math.ceil(n_partitions / max(shards, 1))
    file_assignments = assign_shards(
        docs, dimensions, shards * files_per_shard, bits, weight
    )
    assigned = file_assignments.repartitionById(
        shards * files_per_shard, "shard"
    ).withColumn("shard", floor(col("shard") / files_per_shard).cast("int"))
    assigned.sortWithinPartitions("shard", "curve_position").write.parquet(
        f"{path}/data", partitionBy="shard"
    )
    # Spark writes no files for empty input, so write an empty file to preserve the schema.
    assigned.drop("shard").limit(0).write.parquet(f"{path}/data/shard=0", mode="ignore")

    stored = docs.sparkSession.read.parquet(f"{path}/data")
    file_name = stored.metadataColumn("_metadata")["file_name"].alias("file")
    file_stats = stored.groupBy("shard", file_name).agg(
        count("*").alias("rows"),
        F.min("curve_position").alias("start"),
        struct(*(F.min(name).alias(name) for name in dimensions)).alias("lowest"),
        struct(*(F.max(name).alias(name) for name in dimensions)).alias("highest"),
    )
    shard_window = Window.partitionBy("shard").orderBy("start", "file")
    manifest = file_stats.withColumn(
        "first_slot", F.sum("rows").over(shard_window) - col("rows")
    )
    manifest.write.parquet(f"{path}/manifest")


def find_matching_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[object, object]]
) -> list[int]:
    """Return the shards that may contain rows within ``ranges`` (inclusive bounds by dimension)."""
    files = spark.read.parquet(f"{path}/manifest")
    for name, (low, high) in ranges.items():
        files = files.filter(
            (col("highest")[name] >= low) & (col("lowest")[name] <= high)
        )
    return sorted(row.shard for row in files.select("shard").distinct().collect())


def read_shards(
    spark: SparkSession,
    path: str,
    ranges: Mapping[str, tuple[object, object]] | None = None,
) -> DataFrame:
    """Read the output of `write_shards`, pruning shards and filtering rows by ``ranges`` if given.

    Adds ``slot``, the zero-based row index within each shard, in curve order.
    """
    stored = spark.read.parquet(f"{path}/data")
    metadata_col = unique_column_name(stored, "place")
    manifest_col = unique_column_name(stored, "entry")
    df = stored.withColumn(metadata_col, stored.metadataColumn("_metadata"))
    if ranges:
        df = df.filter(col("shard").isin(find_matching_shards(spark, path, ranges)))
        for name, (low, high) in ranges.items():
            df = df.filter(col(name).between(low, high))

    manifest = spark.read.parquet(f"{path}/manifest")
    files = manifest.select(struct("shard", "file", "first_slot").alias(manifest_col))
    join_condition = [
        col("shard") == col(manifest_col)["shard"],
        col(metadata_col)["file_name"] == col(manifest_col)["file"],
    ]
    slot = col(manifest_col)["first_slot"] + col(metadata_col)["row_index"]
    return (
        df.join(files, join_condition)
        .withColumn("slot", slot)
        .drop(metadata_col, manifest_col)
    )


def _compute_quantile_boundaries(
    points: DataFrame, axes: list[str], n_rows: int, n_cells: int
) -> list[Steps]:
    """Return each cell's lower bound, per axis. Values are assigned to cells by their mid-rank."""
    axis = sum(i * (1 - grouping(name)) for i, name in enumerate(axes))
    counts = points.groupingSets([[name] for name in axes], *axes).agg(
        axis.alias("axis"), count("*").alias("rows")
    )
    ranked = running_totals(counts, axes, ["rows"], group=["axis"])
    cell = _bucket_index("rows", n_rows, n_cells).alias("cell")
    lower_bounds = ranked.groupBy("axis", cell).agg(
        *(F.min(name).alias(name) for name in axes)
    )
    boundaries = sorted(lower_bounds.collect(), key=lambda row: row.cell)
    return [
        [(row[name], row.cell) for row in boundaries if row[name] is not None]
        for name in axes
    ]


def _compute_shard_boundaries(
    positions: DataFrame, total_weight: float | None, shards: int
) -> tuple[Steps, dict[int, float]]:
    """Return the start position of each non-empty shard, and the ties that span a shard boundary.

    Each tied position (at most one per boundary) maps to the cumulative weight before it.
    """
    weights = positions.groupBy("position").agg(
        F.sum("weight").alias("weight"), count("*").alias("rows")
    )
    cumulative_weights = running_totals(weights, ["position"], ["weight"])
    first_shard, mid_shard, last_shard = (
        _bucket_index("weight", total_weight, shards, fraction)
        for fraction in (0.0, 0.5, 1.0)
    )
    boundary_tie = when(
        (col("rows") > 1) & (first_shard != last_shard),
        struct("position", "weight_before"),
    )
    shard_stats = (
        cumulative_weights.groupBy(mid_shard.alias("shard"))
        .agg(
            F.min("position").alias("start"), collect_list(boundary_tie).alias("parted")
        )
        .collect()
    )
    tie_offsets = {
        position: float(offset)
        for row in shard_stats
        for position, offset in row.parted
    }
    return sorted((row.start, row.shard) for row in shard_stats), tie_offsets


def _split_ties_across_shards(
    assigned: DataFrame,
    tie_offsets: dict[int, float],
    weight: Column,
    total_weight: float,
    shards: int,
) -> DataFrame:
    """Reassign rows at the positions in ``tie_offsets`` to shards by per-row cumulative weight."""
    position = col("curve_position")
    spans_boundary = position.isin(list(tie_offsets))
    tied_rows = assigned.filter(spans_boundary).select(struct("*"), position, weight)
    local_totals = running_totals_within_key(
        tied_rows.toDF("row", "position", "weight"), "position", "weight"
    )
    offset_map = map_from_arrays(
        nested_literal(list(tie_offsets), "array<long>"),
        nested_literal(list(tie_offsets.values()), "array<double>"),
    )
    global_totals = local_totals.withColumn(
        "weight_before", offset_map[col("position")] + col("weight_before")
    )
    row = col("row").withField("shard", _bucket_index("weight", total_weight, shards))
    return assigned.filter(~spans_boundary).union(
        global_totals.select(row.alias("row")).select("row.*")
    )


def _bucket_index(
    value_col: str, total: float | None, n_buckets: int, fraction: float = 0.5
) -> Column:
    """Map a row's running total to one of ``n_buckets`` equal-width buckets of ``total``.

    The running total includes ``fraction`` of the row's own ``value_col``.
    """
    cumulative = col(f"{value_col}_before") + col(value_col) * fraction
    return least(
        floor(cumulative * n_buckets / (total or 1)).cast("int"), lit(n_buckets - 1)
    )
