"""Compute the Hilbert curve index as a column expression.

The curve visits the corners of a hypercube in Gray code order and recursively fills each corner
with a rotated and reflected copy of itself. These orientations are precomputed as a state
transition table, which the expression applies from the coordinates' most significant bit to their
least significant (Hamilton, "Compact Hilbert Indices", 2006).
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, bit_get, get, lit, struct

from epilake.llm.columns import evaluate_once

# The transition table has 4 ** dimensions * dimensions entries.
MAX_DIMENSIONS = 5


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of the point at ``coordinates``, each ``bits`` bits wide."""
    dimensions = len(coordinates)
    if not 1 <= dimensions <= MAX_DIMENSIONS or not 1 <= dimensions * bits <= 63:
        raise ValueError(
            f"Give 1 to {MAX_DIMENSIONS} dimensions with at most 63 bits in all"
        )
    num_corners = 1 << dimensions
    transitions = [
        _state_transition(dimensions, *divmod(state, dimensions), corner)
        for state in range(num_corners * dimensions)
        for corner in range(num_corners)
    ]
    corner_ranks, next_states = (lit(list(values)) for values in zip(*transitions))

    def encode_point(point: Column) -> Column:
        def apply_transition(acc: Column, bit: Column) -> Column:
            corner = sum(
                bit_get(point[axis], bit) * (1 << axis) for axis in range(dimensions)
            )
            table_offset = acc["pose"] * num_corners + corner
            index = acc["index"] * num_corners + get(corner_ranks, table_offset)
            return struct(
                index.alias("index"), get(next_states, table_offset).alias("pose")
            )

        initial = struct(lit(0).cast("long").alias("index"), lit(0).alias("pose"))
        return aggregate(lit(list(reversed(range(bits)))), initial, apply_transition)[
            "index"
        ]

    return evaluate_once(array(*coordinates), encode_point)


def _state_transition(
    dimensions: int, entry: int, axis: int, corner: int
) -> tuple[int, int]:
    """Return the traversal rank of ``corner`` in state (``entry``, ``axis``) and the next state."""
    rotation = (axis + 1) % dimensions
    order = [
        entry ^ _rotate_left(_gray_code(i), rotation, dimensions)
        for i in range(1 << dimensions)
    ]
    rank = order.index(corner)
    if rank == 0:
        return rank, entry * dimensions + rotation
    odd_rank = (rank - 1) | 1
    changed_axis = (_gray_code(odd_rank) ^ _gray_code(odd_rank + 1)).bit_length() - 1
    return (
        rank,
        order[odd_rank - 1] * dimensions + (rotation + changed_axis) % dimensions,
    )


def _gray_code(number: int) -> int:
    return number ^ (number >> 1)


def _rotate_left(value: int, shift: int, width: int) -> int:
    return ((value << shift) | (value >> (width - shift))) & ((1 << width) - 1)
