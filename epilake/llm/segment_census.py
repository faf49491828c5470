"""Count the segments that each shingle set shares with other sets.

Most documents have enough unique segments to skip probing. They are identified with one compact
shuffle: tasks send packed arrays of truncated signatures and their slot ids to buckets of bounded
size. A *slot* identifies a set within one band. Hash collisions can only inflate a count, which
adds work downstream but never causes a missed match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode

from epilake.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    run_start_mask,
    slice_batches,
    sliced_udf,
)
from epilake.llm.columns import text_or_empty
from epilake.llm.segments import Partitioning, shingle_sets
from epilake.llm.words import mix64

_SLICE_BYTES = 4 << 20
_SHINGLES_PER_BUCKET = 1 << 21
_SUMMARY_SCHEMA = (
    "fingerprint binary, n_shingles long, "
    "slots array<struct<slot: long, band: int, may_share: int>>"
)
_ARROW_SLOT_TYPE = pa.struct(
    {"slot": pa.int64(), "band": pa.int32(), "may_share": pa.int32()}
)
_ARROW_SUMMARY_TYPE = pa.struct(
    {
        "fingerprint": pa.binary(),
        "n_shingles": pa.int64(),
        "slots": pa.list_(_ARROW_SLOT_TYPE),
    }
)


def summarise_shingle_set(partitioning: Partitioning, width: int) -> Column:
    """Return the 128-bit ``fingerprint``, ``n_shingles`` and ``slots`` of the document's set.

    A slot that shares at most ``may_share`` segments has no match in its ``band``.
    """

    def summarise_set(shingles: np.ndarray) -> tuple:
        fingerprint = xxhash.xxh3_128_digest(shingles)
        slots = []
        for band in partitioning.bands(len(shingles)):
            n_occupied = np.count_nonzero(
                run_start_mask(partitioning.segments(shingles, band))
            )
            max_shared = (
                n_occupied - partitioning.max_differences(len(shingles), band) - 1
            )
            slots.append((_slot_id(fingerprint, band), band, max_shared))
        return fingerprint, len(shingles), slots

    def summarise_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(summarise_set, shingle_sets(texts, width))), _ARROW_SUMMARY_TYPE
        )

    return sliced_udf(summarise_batch, _SUMMARY_SCHEMA)(text_or_empty())


def count_shared_segments(
    docs: DataFrame, partitioning: Partitioning, width: int, total_shingles: int
) -> DataFrame:
    """Return each ``slot`` that shares segments, with an upper bound on the count as ``shared``."""
    n_buckets = total_shingles // _SHINGLES_PER_BUCKET + 1

    def bucket_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            sets = {
                xxhash.xxh3_128_digest(shingles): shingles
                for shingles in shingle_sets(batch[0], width)
            }
            signatures_by_slot = {
                _slot_id(fingerprint, band): partitioning.occupied_signatures(
                    shingles, band
                )
                for fingerprint, shingles in sets.items()
                for band in partitioning.bands(len(shingles))
            }
            if signatures_by_slot:
                slots = np.repeat(
                    list(signatures_by_slot),
                    list(map(len, signatures_by_slot.values())),
                )
                signatures = np.concatenate(list(signatures_by_slot.values()))
                yield _pack_buckets(
                    *_salt_repeated_signatures(signatures, slots), n_buckets
                )

    packed = docs.select(text_or_empty().alias("text")).mapInArrow(
        bucket_signatures, "bucket long, signatures binary, slots binary"
    )
    matched_slots = packed.groupBy("bucket").applyInArrow(
        _find_slots_sharing_signatures, "slots array<long>"
    )
    return (
        matched_slots.select(explode("slots").alias("slot"))
        .groupBy("slot")
        .agg(count("*").alias("shared"))
    )


def _slot_id(fingerprint: bytes, band: int) -> int:
    return int.from_bytes(fingerprint[:8], signed=True) ^ band


def _salt_repeated_signatures(
    signatures: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Salt signatures that repeat within this batch, so hot keys don't skew a single bucket.

    Duplicates get the same salt, so they still match each other. One unsalted sentinel entry with
    slot 0 is added per repeated signature, so that other batches can still match it.
    """
    order = np.argsort(signatures)
    signatures = signatures[order]
    slots = slots[order]
    is_first = run_start_mask(signatures)
    is_repeated = ~(is_first & np.append(is_first[1:], True))
    sentinels = signatures[is_first & is_repeated]
    signatures[is_repeated] = mix64(
        signatures[is_repeated] ^ np.bitwise_xor.reduce(signatures)
    )
    return np.append(signatures, sentinels), np.append(
        slots, np.zeros(len(sentinels), np.int64)
    )


def _pack_buckets(
    signatures: np.ndarray, slots: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack one row per bucket, bucketing signatures by their high 32 bits and storing the rest."""
    bucket = ((signatures >> 32) * n_buckets >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket[order]))
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "bucket": bucket[order[starts]].astype(np.int64),
            "signatures": binary_array(signatures[order].astype("<u4"), offsets),
            "slots": binary_array(slots[order].astype("<i8"), offsets),
        }
    )


def _find_slots_sharing_signatures(bucket: pa.Table) -> pa.Table:
    """Return the slot of every entry whose signature appears in more than one distinct slot."""
    signatures = get_bytes_and_offsets(bucket["signatures"].combine_chunks())[0].view(
        "<u4"
    )
    order = np.argsort(signatures)
    slots = get_bytes_and_offsets(bucket["slots"].combine_chunks())[0].view("<i8")[
        order
    ]
    starts = np.flatnonzero(run_start_mask(signatures[order]))
    is_shared = np.minimum.reduceat(slots, starts) != np.maximum.reduceat(slots, starts)
    matched_slots = slots[np.repeat(is_shared, np.diff(starts, append=len(slots)))]
    return pa.table({"slots": [matched_slots]})
