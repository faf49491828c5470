"""Best-fit-decreasing packing (Ding et al., "Fewer Truncations Improve Language Modeling")."""

import numpy as np


class _OpenBins:
    """Open bins indexed by remaining capacity, backed by a range-maximum segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, bin_id: int, free_space: int) -> None:
        """Add a bin with ``free_space`` remaining."""
        self._bins[free_space].append(bin_id)
        self._update(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as ``(bin_id, free_space)``, or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._update(free_space)
        return bin_id, free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free_space = free_space if self._bins[free_space] else 0
        while node and self._largest[node] != max_free_space:
            self._largest[node] = max_free_space
            node, max_free_space = node // 2, max(
                max_free_space, self._largest[node ^ 1]
            )


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's 0-based bin id, packing the largest first into the best-fitting bin.

    Sizes must be between 1 and ``capacity``. Items of equal size are placed in input order.
    """
    assignments = np.empty(len(sizes), np.int64)
    open_bins = _OpenBins(capacity)
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item_index, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(size) or (num_bins, capacity)
        open_bins.add(bin_id, free_space - size)
        assignments[item_index], num_bins = bin_id, max(num_bins, bin_id + 1)
    return assignments
