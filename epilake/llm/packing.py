"""Pack tokenized documents into fixed-length sequences for training without truncation.

Only documents longer than the sequence length are split, into full rows plus a remainder. Each task
packs its documents in size-bounded batches (*pools*) using `best_fit_decreasing`, with no shuffle.

A packed table has one row per sequence in each pool:

- ``input_ids``: token ids as unsigned little-endian integers, padded with the end-of-text id.
- ``position_ids``: token positions in the same format, restarting at 0 for each segment.
- ``cu_seqlens``: cumulative segment lengths, starting at 0. Tokens past the last one are padding.
- ``segments``: each segment's ``doc_id``, ``document`` index within the pool, and ``part`` index.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
    substr,
)

from epilake.llm.batches import (
    binary_array,
    concatenated_ranges,
    list_array,
    lengths_to_offsets,
    limit_arrow_batch_size,
    get_bytes_and_offsets,
    value_lengths,
    slice_batches,
    sliced_udf,
)
from epilake.llm.best_fit import best_fit_decreasing
from epilake.llm.byte_bpe import ByteBpe
from epilake.llm.columns import text_or_empty

PACKED_SCHEMA = (
    "pool long, row long, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "segments array<struct<doc_id: long, document: long, part: long>>"
)


@dataclass(frozen=True)
class Packer:
    """Packs rows of ``length`` tokens. A pool is an Arrow batch or a ``pool_bytes`` slice of it."""

    tokenizer: ByteBpe
    length: int = 2048
    pool_bytes: int = 6 << 20

    @property
    def dtype(self) -> np.dtype:
        """The dtype of token and position ids: uint16 if all values fit, otherwise uint32."""
        return np.dtype(
            "<u2" if max(self.tokenizer.end_id, self.length - 1) < 1 << 16 else "<u4"
        )

    def pack(self, docs: DataFrame) -> DataFrame:
        """Tokenize each document in full, append the end-of-text id and return the packed table.

        Null or empty text yields only the end-of-text id. Every input row is packed, including null
        ids, duplicate ids and duplicate rows. Other columns are ignored, and empty input produces
        no rows. Which documents share a sequence depends on the partitioning of ``docs``.
        """
        limit_arrow_batch_size(docs.sparkSession)
        texts = docs.select(
            col("doc_id").cast("long"), make_valid_utf8(text_or_empty())
        )
        return texts.toDF("doc_id", "text").mapInArrow(
            self._pack_partition, PACKED_SCHEMA
        )

    def write(self, docs: DataFrame, path: str) -> DataFrame:
        """Write the packed table as Parquet to ``path``, which must not exist, and read it back."""
        self.pack(docs).write.option("parquet.enable.dictionary", False).parquet(path)
        return docs.sparkSession.read.schema(PACKED_SCHEMA).parquet(path)

    def matrix(self, column: pa.Array) -> np.ndarray:
        """Return a zero-copy matrix view of a batch of ``input_ids`` or ``position_ids``."""
        return (
            get_bytes_and_offsets(column)[0].view(self.dtype).reshape(-1, self.length)
        )

    def unpack(self, packed_df: DataFrame) -> DataFrame:
        """Reconstruct the ``doc_id`` and ``text`` of each document in a packed table."""
        segments_df = packed_df.select(
            "*", posexplode("segments").alias("place", "segment")
        )
        start, end = (
            get("cu_seqlens", col("place") + n) * self.dtype.itemsize for n in (0, 1)
        )
        part = struct(
            "segment.part", substr("input_ids", start + 1, end - start).alias("ids")
        )
        by_document = segments_df.groupBy("pool", "segment.document", "segment.doc_id")
        parts_df = by_document.agg(sort_array(collect_list(part))["ids"].alias("parts"))

        def decode(batch: pa.Array) -> pa.Array:
            tokens = (
                np.frombuffer(b"".join(parts), self.dtype)[:-1]
                for parts in batch.to_pylist()
            )
            return pa.array(
                [self.tokenizer.decode(ids.tolist()) for ids in tokens], pa.string()
            )

        text = sliced_udf(decode, "string", self.pool_bytes // self.length)(
            col("parts")
        )
        return parts_df.select("doc_id", text.alias("text"))

    def _pack_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        for pool_id, docs in enumerate(
            slice_batches(batches, "text", self.pool_bytes), base_id
        ):
            yield self._pack_pool(pool_id, docs)

    def _pack_pool(self, pool_id: int, docs: pa.RecordBatch) -> pa.RecordBatch:
        encoded = self.tokenizer.encode(docs["text"])
        counts = value_lengths(encoded)
        ids = encoded.flatten().to_numpy().astype(self.dtype)
        ids = np.insert(ids, np.cumsum(counts), self.tokenizer.end_id)
        counts = counts + 1

        num_parts = -(-counts // self.length)
        doc_idx = np.repeat(np.arange(len(docs)), num_parts)
        part_idx = concatenated_ranges(0, num_parts)
        sizes = np.minimum(counts[doc_idx] - part_idx * self.length, self.length)
        rows = best_fit_decreasing(sizes, self.length)
        order = np.lexsort((-sizes, rows))

        shape = (rows.max() + 1, self.length)
        input_ids = np.full(shape, self.tokenizer.end_id, self.dtype)
        positions = np.zeros(shape, self.dtype)
        indices = np.arange(self.length, dtype=self.dtype)
        cu_seqlens = [[0] for _ in input_ids]
        for row, offset, size in (
            np.stack([rows, lengths_to_offsets(sizes)[:-1], sizes]).T[order].tolist()
        ):
            span = slice(cu_seqlens[row][-1], cu_seqlens[row][-1] + size)
            input_ids[row, span], positions[row, span] = (
                ids[offset : offset + size],
                indices[:size],
            )
            cu_seqlens[row].append(span.stop)

        segments = pa.StructArray.from_arrays(
            [docs["doc_id"].take(doc_idx[order]), doc_idx[order], part_idx[order]],
            ["doc_id", "document", "part"],
        )
        row_offsets = np.arange(len(input_ids) + 1) * self.length
        return pa.record_batch(
            {
                "pool": np.full(len(input_ids), pool_id),
                "row": np.arange(len(input_ids)),
                "input_ids": binary_array(input_ids.ravel(), row_offsets),
                "position_ids": binary_array(positions.ravel(), row_offsets),
                "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
                "segments": list_array(segments, lengths_to_offsets(np.bincount(rows))),
            }
        )
