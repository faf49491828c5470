"""Shingling and segment signatures for exact set similarity joins.

Similar sets differ in a bounded number of shingles. If the hash space is partitioned into more
segments than that bound, at least one segment is identical in both sets (pigeonhole principle).
More precisely, a segment guarantees one difference if no other set matches it exactly, and two if
no other set matches it within one shingle insertion or deletion. A set with more guaranteed
differences than the bound has no matches. Otherwise, probing enough segments to cover the remaining
differences finds all of its matches (Deng, Li, Wen and Feng, "An Efficient Partition Based Method
for Exact Set Similarity Joins", 2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from epilake.llm.batches import run_start_mask
from epilake.llm.words import GOLDEN_GAMMA, mix64, split_words


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles as sorted hashes.

    A text shorter than ``width`` words has a single shingle, or none if it has no words.
    """
    words = split_words(texts)
    multipliers = mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    shingle_hashes = mix64(sliding_window_view(padded, width) @ multipliers)
    for start, stop in pairwise(words.offsets.tolist()):
        if start == stop:
            yield shingle_hashes[:0]
        elif stop - start < width:
            yield mix64(padded[None, start:stop] @ multipliers[: stop - start])
        else:
            sorted_hashes = np.sort(shingle_hashes[start : stop - width + 1])
            yield sorted_hashes[run_start_mask(sorted_hashes)]


@dataclass(frozen=True)
class Partitioning:
    """Segment partitioning scheme for a Jaccard threshold of ``common / union``.

    Band ``b`` covers set sizes in ``(2 ** (b - 1), 2 ** b]`` and has its own segment count. Two
    sets are compared in the band of the smaller one.
    """

    common: int
    union: int

    @classmethod
    def for_threshold(cls, threshold: float) -> "Partitioning":
        """Create the partitioning for a threshold in ``(0, 1]``."""
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {threshold}"
            )
        return cls(*Fraction(threshold).limit_denominator().as_integer_ratio())

    def are_similar(self, intersections: np.ndarray, unions: np.ndarray) -> np.ndarray:
        """Return whether each pair of intersection and union sizes meets the Jaccard threshold."""
        return intersections * self.union >= unions * self.common

    def bands(self, size: int) -> range:
        """Return the bands to search for a set of ``size``: its own and any smaller match's."""
        min_match_size = -(-size * self.common // self.union)
        return range(
            (min_match_size - 1).bit_length(),
            (size - 1).bit_length() + 1 if size else 0,
        )

    def max_differences(self, size: int, band: int) -> int:
        """Return the maximum symmetric difference size between a set and a match in ``band``."""
        max_match_size = (
            size * self.union // self.common if size <= 1 << band else 1 << band
        )
        return (
            (size + max_match_size)
            * (self.union - self.common)
            // (self.union + self.common)
        )

    def segment_count(self, band: int) -> int:
        """Return the band's segment count, with headroom to skip a set's most frequent segments."""
        min_segments = self.max_differences(1 << band, band) + 1
        return min_segments + max(min_segments // 4 + 2, 16)

    def segments(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return each shingle's segment. Segments are hash ranges, so sort order is preserved."""
        return ((shingles >> 32) * self.segment_count(band) >> 32).view(np.int64)

    def signatures(
        self, shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signature of every segment, including empty ones, and each shingle's segment.

        A signature is a sum of hashes, so a shingle can be deleted by subtracting its hash.
        """
        segments = self.segments(shingles, band)
        seeds = np.arange(1, self.segment_count(band) + 1, dtype=np.uint64) + (
            band << 32
        )
        signatures = seeds * GOLDEN_GAMMA
        np.add.at(signatures, segments, shingles)
        return signatures, segments

    def occupied_signatures(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the signatures of the non-empty segments, in segment order."""
        signatures, segments = self.signatures(shingles, band)
        return signatures[segments[run_start_mask(segments)]]
