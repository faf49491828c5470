"""Segment text into vocabulary pieces using suffix-array matching.

The text is indexed once, and a binary search finds the range of suffixes starting with each piece.
Each match is a lattice edge from its start position to its exclusive end. Edges are sorted by
position and relaxed, giving every position a backpointer to the piece that ends there. Positions
that no edge crosses split the text into independent runs, which are processed in lockstep.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from epilake.llm.batches import concatenated_ranges, run_start_mask


@dataclass(frozen=True)
class Lattice:
    """A vocabulary and a rule for choosing among edges that end at the same position.

    ``letters`` holds one padded row of code points per piece, and ``lengths`` the unpadded lengths;
    pieces that never match text have length 0. If ``may_follow`` is set, the edge compatible with
    its preceding piece is selected (exactly one is). Otherwise the path with the highest sum of
    ``scores`` is selected (Viterbi).
    """

    letters: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    unknown: int
    may_follow: Callable[[np.ndarray, np.ndarray], np.ndarray] | None

    def segment(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment an array of code points, returning piece ids and their exclusive end positions.

        A code point with no single-character piece may map to ``unknown``.
        """
        starts, pieces = self._edges(text)
        spans = np.maximum(self.lengths, 1)
        ends, size = starts + spans[pieces], len(text) + 1
        crossings = np.bincount(starts + 1, minlength=size) - np.bincount(
            ends, minlength=size
        )
        is_interior = np.cumsum(crossings) > 0
        last_piece = self._relax(starts, ends, pieces, is_interior)

        is_end = np.zeros(size, bool)
        positions = np.flatnonzero(~is_interior)[1:]
        while len(positions):
            is_end[positions] = True
            positions = positions - spans[last_piece[positions]]
            positions = positions[is_interior[positions]]
        return last_piece[is_end], np.flatnonzero(is_end)

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of every edge."""
        suffixes = build_suffix_array(text, self.letters.shape[1])
        low, high = self._occurrence_ranges(text, suffixes)
        starts = suffixes[concatenated_ranges(low, high - low)]
        pieces = np.repeat(np.arange(len(low)), high - low)
        is_unknown = np.ones(len(text), bool)
        is_unknown[starts[self.lengths[pieces] == 1]] = False
        unk_pos = np.flatnonzero(is_unknown)
        return np.append(starts, unk_pos), np.append(
            pieces, np.full(len(unk_pos), self.unknown)
        )

    def _occurrence_ranges(self, text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Binary search for the suffix range matching each piece, one character at a time."""
        padded = np.append(text, np.full(self.letters.shape[1], -1))
        ranges = np.stack(
            [np.zeros_like(self.lengths), np.where(self.lengths, len(text), 0)]
        )
        for depth, code_points in enumerate(self.letters.T):
            active = np.flatnonzero((self.lengths > depth) & (ranges[0] < ranges[1]))
            low, high = ranges[:, active]
            targets = np.stack([code_points[active], code_points[active] + 1])
            bounds = np.stack([low, low])
            for bit in reversed(range(int((high - low).max(initial=0)).bit_length())):
                probe = np.minimum(bounds + (1 << bit), high)
                bounds = np.where(
                    padded[suffixes[probe - 1] + depth] < targets, probe, bounds
                )
            ranges[:, active] = bounds
        return ranges

    def _relax(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        is_interior: np.ndarray,
    ) -> np.ndarray:
        """Relax the edges of each run and return the selected piece ending at each position."""
        run_start = np.maximum.accumulate(
            np.where(is_interior, 0, np.arange(len(is_interior)))
        )
        end_offsets = ends - run_start[starts]
        end_offsets = end_offsets.astype(np.min_scalar_type(end_offsets.max()))
        order = np.argsort(end_offsets, kind="stable")
        level_bounds = np.append(
            np.flatnonzero(run_start_mask(end_offsets[order])), len(order)
        )
        # No edge ends at position 0, so it serves as the start node of every run.
        sources = np.where(is_interior[starts], starts, 0)

        last_piece = np.full(len(is_interior), self.unknown)
        best_score = np.zeros(len(is_interior))
        for level_start, level_end in pairwise(level_bounds):
            edges = order[level_start:level_end]
            start = sources[edges]
            end = ends[edges]
            piece = pieces[edges]
            if self.may_follow:
                selected = self.may_follow(last_piece[start], piece)
            else:
                path_score = best_score[start] + self.scores[piece]
                ranked = np.lexsort((start, -path_score, end))
                selected = ranked[run_start_mask(end[ranked])]
                best_score[end[selected]] = path_score[selected]
            last_piece[end[selected]] = piece[selected]
        return last_piece


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` symbols."""
    ranks = np.cumsum(np.bincount(text) > 0)[text]
    span = 1
    while span < depth:
        # Recompute dense ranks only when combining a pair of ranks would overflow.
        if ranks.max() >= 1 << 31:
            order = np.argsort(ranks)
            ranks[order] = np.cumsum(run_start_mask(ranks[order]))
        pair_ranks = ranks * (ranks.max() + 1)
        pair_ranks[:-span] += ranks[span:]
        ranks, span = pair_ranks, 2 * span
    return np.argsort(ranks)
