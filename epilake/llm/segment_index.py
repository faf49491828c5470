"""Partition-based similarity join over one bounded tile of shingle sets (see `segments`)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from epilake.llm.batches import concatenated_ranges, lengths_to_offsets
from epilake.llm.segments import Partitioning


class _InvertedIndex:
    """Maps each signature to the ids of the sets that contain it."""

    def __init__(self, entries: Sequence[tuple[int, np.ndarray]]):
        set_ids, signatures = zip(*entries)
        order = np.argsort(flat_signatures := np.concatenate(signatures))
        self._signatures = flat_signatures[order]
        self._sets = np.repeat(set_ids, list(map(len, signatures)))[order]

    def locate(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each signature's posting list."""
        starts = self._signatures.searchsorted(signatures)
        return starts, self._signatures.searchsorted(signatures, "right") - starts

    def read(
        self, starts: np.ndarray, lengths: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the set ids in the posting lists selected by ``mask``."""
        return self._sets[concatenated_ranges(starts[mask], lengths[mask])]


class SegmentIndex:
    """Indexes sets by their segments and by each segment's 1-deletion neighbourhood."""

    def __init__(self, sets: Sequence[np.ndarray], partitioning: Partitioning):
        self._partitioning = partitioning
        self._count = len(sets)
        exact_entries, deletion_entries = [], []
        for set_id, shingles in enumerate(sets):
            for band in partitioning.bands(len(shingles)):
                signatures, segments = partitioning.signatures(shingles, band)
                exact_entries.append((set_id, signatures))
                deletion_entries.append((set_id, signatures[segments] - shingles))
        self._whole = _InvertedIndex(exact_entries)
        self._reduced = _InvertedIndex(deletion_entries)

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """Return a mask of indexed sets that may match ``shingles``, with no false negatives."""
        is_candidate = np.zeros(self._count, bool)
        for band in self._partitioning.bands(len(shingles)):
            signatures, segments = self._partitioning.signatures(shingles, band)
            exact_hits = self._whole.locate(signatures)
            insertion_hits = self._reduced.locate(signatures)
            deletion_hits = self._whole.locate(signatures[segments] - shingles)
            one_edit_costs = insertion_hits[1] + np.bincount(
                segments, deletion_hits[1], len(signatures)
            )
            needed = self._partitioning.max_differences(len(shingles), band) + 1
            probe_counts = allocate_probes(exact_hits[1], one_edit_costs, needed)
            is_candidate[self._whole.read(*exact_hits, probe_counts > 0)] = True
            is_candidate[self._reduced.read(*insertion_hits, probe_counts > 1)] = True
            is_candidate[
                self._whole.read(*deletion_hits, probe_counts[segments] > 1)
            ] = True
        return is_candidate


def allocate_probes(
    exact_costs: np.ndarray, one_edit_costs: np.ndarray, needed: int
) -> np.ndarray:
    """Greedily allocate ``needed`` probes by cost, and return the count (0 to 2) per segment.

    Each probe covers one difference. A segment's one-edit probe requires its exact-match probe, so
    when the one-edit probe is cheaper, both are assigned their mean cost.
    """
    mean = (exact_costs + one_edit_costs) / 2
    costs = np.append(np.minimum(exact_costs, mean), np.maximum(one_edit_costs, mean))
    return np.bincount(
        np.argsort(costs, kind="stable")[:needed] % len(mean), minlength=len(mean)
    )


def merge_similar(
    shingles: np.ndarray,
    offsets: np.ndarray,
    is_left: np.ndarray,
    groups: np.ndarray,
    partitioning: Partitioning,
) -> np.ndarray:
    """Return ``groups`` after merging each left set's group with those of similar right sets.

    Set ``i`` starts at ``offsets[i]`` in ``shingles``. Candidate pairs are verified by their exact
    intersection, unless they are already in the same group.
    """
    sets = np.split(shingles, offsets[1:-1])
    sizes = np.diff(offsets)
    right_rows = np.flatnonzero(~is_left)
    index = SegmentIndex([sets[row] for row in right_rows], partitioning)
    encoded_sets = np.split(
        pa.array(shingles).dictionary_encode().indices.to_numpy(), offsets[1:-1]
    )
    groups = groups.copy()
    in_left_set = np.zeros(len(shingles), bool)
    for row in np.flatnonzero(is_left):
        candidates = right_rows[
            index.candidates(sets[row]) & (groups[right_rows] != groups[row])
        ]
        if len(candidates):
            in_left_set[encoded_sets[row]] = True
            hits = in_left_set.take(
                np.concatenate([encoded_sets[i] for i in candidates.tolist()])
            )
            in_left_set[encoded_sets[row]] = False
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                partitioning.are_similar(
                    overlap, sizes[row] + sizes[candidates] - overlap
                )
            ]
            groups[np.isin(groups, groups[matches])] = groups[row]
    return groups
