"""Arrow helpers for Spark tasks: size-bounded batch slicing and flat arrays with offsets."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Intermediate arrays use about 30x the text size, so cap slices regardless of Spark's batch size.
SLICE_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a limit is already configured.

    By default a text batch is tens of megabytes, and each task holds several copies outside the
    JVM heap, where Spark can't spill them.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_size: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``func`` to strings or lists, one slice at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in bounded_slices(value_lengths(values), max_size):
                yield func(values[row_slice])

    limit_arrow_batch_size(SparkSession.active())
    # Marked nondeterministic only to stop Spark duplicating the costly call in filters and join keys.
    return arrow_udf(apply, return_type).asNondeterministic()


def slice_batches(
    batches: Iterable[pa.RecordBatch], col_name: str, max_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that ``col_name`` has at most ``max_size`` bytes or elements per slice.

    An oversized row gets its own slice.
    """
    for batch in batches:
        for row_slice in bounded_slices(value_lengths(batch[col_name]), max_size):
            yield batch[row_slice]


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices whose ``sizes`` sum to at most ``max_size``, or one oversized row."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array without nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``data``, split at element ``offsets``."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def map_distinct_fragments(
    data: np.ndarray,
    offsets: np.ndarray,
    split_mask: np.ndarray,
    encode: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Apply ``encode`` to text fragments and concatenate the resulting lists for each text.

    ``data`` and ``offsets`` come from `get_bytes_and_offsets`, and ``split_mask[i]`` is true if a
    fragment ends with byte ``i``. Words repeat, so each distinct fragment is encoded only once.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : 1 + len(split_mask)] = split_mask
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    fragments = binary_array(data, boundaries).dictionary_encode()
    encoded = encode(fragments.dictionary).take(fragments.indices)
    return list_array(
        encoded.values, encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
    )
