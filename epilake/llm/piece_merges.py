"""Determine which pieces can be adjacent under byte-pair encoding (BPE).

A piece sequence is the BPE encoding of its text if and only if no merge crosses the boundary of any
adjacent pair encoded in isolation (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). This turns greedy merging into an edge selection rule for lattice relaxation.
"""

from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np

from epilake.llm.words import GOLDEN_GAMMA

_MEMO_BITS = 20


class Merges:
    """Merge history of each piece: its first symbol, last symbol and next merge score per step."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        shape = (len(scores), max(map(len, ids)))
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        self._due = np.full(shape, -np.inf, np.float32)
        # A piece never appears in an encoding unless merging its own characters produces it.
        self.is_reachable = np.zeros(len(scores), bool)
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        for piece in ids:
            if all(char in ids for char in piece):
                self._record(piece, ids, piece_scores)

        merges = sorted(
            (ids[piece[:split]] * len(scores) + ids[piece[split:]], score)
            for piece, score in piece_scores.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._pairs, self._pair_scores = map(
            np.array, zip(*merges, (len(scores) ** 2, -np.inf))
        )

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` piece can follow its ``left`` piece in a valid encoding."""
        pairs = left * len(self._due) + right
        slots = (pairs.view(np.uint64) * GOLDEN_GAMMA >> 64 - _MEMO_BITS).view(np.int64)
        cached = self._memo[slots]
        if len(misses := np.flatnonzero(cached >> 1 != pairs)):
            keys, inverse = np.unique(pairs[misses], return_inverse=True)
            cached[misses] = (
                2 * keys + self._stay_apart(*np.divmod(keys, len(self._due)))
            )[inverse]
            self._memo[slots[misses]] = cached[misses]
        return (cached & 1).astype(bool)

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache indexed by pair hash. Each entry is ``(pair << 1) | result``."""
        return np.full(1 << _MEMO_BITS, -1)

    def _record(
        self, piece: str, ids: Mapping[str, int], scores: Mapping[str, float]
    ) -> None:
        piece_id, symbols = ids[piece], list(piece)
        for step in range(len(piece)):
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            pair_scores = [
                scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
            ]
            if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                break
            self._due[piece_id, step], pos = best_score, pair_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        self.is_reachable[piece_id] = len(symbols) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return True for each pair where no merge crosses the boundary between the pieces.

        Replays both pieces' merges in priority order: highest score first, then leftmost.
        """
        vocab_size, max_steps = self._due.shape
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left, right = left * max_steps, right * max_steps
        while len(pending):
            pair_key = self._last.take(left).astype(
                np.int64
            ) * vocab_size + self._first.take(right)
            idx = np.searchsorted(self._pairs, pair_key)
            boundary_score = np.where(
                self._pairs[idx] == pair_key, self._pair_scores[idx], -np.inf
            )
            left_score = self._due.take(left)
            right_score = self._due.take(right)
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_compatible
