"""Tokenize batches of text into 64-bit word hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epilake.llm.batches import (
    concatenated_ranges,
    lengths_to_offsets,
    get_bytes_and_offsets,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BLOCK_BYTES = 8


@dataclass(frozen=True)
class HashedWords:
    """The hash and byte length of every word. The words of text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> HashedWords:
    """Lowercase ASCII letters, split on whitespace and hash each word. Texts must be non-null."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()), " " * _BLOCK_BYTES, ""
    )
    data, text_offsets = get_bytes_and_offsets(pc.ascii_lower(padded))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return HashedWords(
        _hash_spans(data, starts, ends),
        ends - starts,
        np.searchsorted(starts, text_offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing its eight-byte blocks, each mixed with the remaining byte count."""
    if not len(starts):
        return np.empty(0, np.uint64)
    block_counts = -((starts - ends) // _BLOCK_BYTES)
    block_starts = np.repeat(starts, block_counts) + _BLOCK_BYTES * concatenated_ranges(
        0, block_counts
    )
    remaining_bytes = (np.repeat(ends, block_counts) - block_starts).view(np.uint64)
    windows = np.ndarray(len(data) - _BLOCK_BYTES + 1, "<u8", data, strides=(1,))
    bits_past_end = 8 * (_BLOCK_BYTES - np.minimum(remaining_bytes, _BLOCK_BYTES))
    block_hashes = mix64(
        (windows[block_starts] << bits_past_end) ^ (remaining_bytes * GOLDEN_GAMMA)
    )
    return np.add.reduceat(block_hashes, lengths_to_offsets(block_counts)[:-1])
