"""Encode and decode documents with a SentencePiece model, of the BPE or the unigram kind.

The ``sentencepiece`` library only reads the model and normalises text. The pieces are found by
`piece_lattice`, over the concatenation of each batch's distinct words, and are those that the
library gives. User-defined symbols count as ordinary pieces.
"""

import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from epilake.llm.batches import (
    binary_array,
    bounded_slices,
    concatenated_ranges,
    list_array,
    map_distinct_fragments,
    lengths_to_offsets,
    get_bytes_and_offsets,
    value_lengths,
    sliced_udf,
)
from epilake.llm.columns import unique_column_name, text_or_empty
from epilake.llm.piece_lattice import Lattice
from epilake.llm.piece_merges import Merges
from epilake.llm.tokenizer_files import read_tokenizer_file

DEFAULT_MODEL = "piece_bpe_32k.model"
# How SentencePiece writes a space, and how far below the worst piece it scores an unknown letter.
_SPACE, _UNKNOWN_PENALTY = "\u2581", 10
# A surrogate stands between concatenated words, since no text and no piece holds one.
_SEPARATOR = 0xD800
# A larger slice repeats more of its words. The lattice then takes the distinct ones in parts.
_SLICE_BYTES, _LATTICE_BYTES = 4 << 20, 1 << 18


class PieceCodec:
    """A SentencePiece model that encodes and decodes Arrow arrays. It travels with the tasks."""

    def __init__(self, model: bytes):
        self._model = model
        reader = SentencePieceProcessor(model_proto=model)
        numbers = range(reader.vocab_size())
        names = [reader.id_to_piece(number) for number in numbers]
        special = (
            reader.is_control,
            reader.is_unknown,
            reader.is_byte,
            reader.is_unused,
        )
        ids = {
            names[n]: n
            for n in numbers
            if not any(is_special(n) for is_special in special)
        }
        self._lattice = _lattice(reader, ids)
        self._may_cut = _splittable_byte_pairs(ids)

        byte_of = {n: int(names[n][1:-1], 16) for n in numbers if reader.is_byte(n)}
        self._byte_ids = np.array(sorted(byte_of, key=byte_of.get), np.int32)
        self._is_control = np.array([reader.is_control(number) for number in numbers])
        spelled = {n: bytes([byte]) for n, byte in byte_of.items()}
        spelled[reader.unk_id()] = reader.decode([reader.unk_id()]).encode()
        # A text's first piece has a second spelling, without the space that encoding put before it.
        inner = [
            spelled.get(n) or names[n].replace(_SPACE, " ").encode() for n in numbers
        ]
        initial = [spelled.get(n) or reader.decode([n]).encode() for n in numbers]
        self._spellings = pa.array(inner + initial, pa.binary())

    @classmethod
    def load(cls, path: str | None = None) -> "PieceCodec":
        """Read a local model file, by default `DEFAULT_MODEL` in the folder ``TOKENIZER_DIR``."""
        return cls(read_tokenizer_file(path, DEFAULT_MODEL))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The list of piece ids of each text, none of which is null."""
        normal = list(
            map(self._normaliser.normalize, texts.cast(pa.binary()).to_pylist())
        )
        data, bounds = get_bytes_and_offsets(pa.array(normal, pa.binary()))
        cuts = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        ids = map_distinct_fragments(data, bounds, cuts, self._encode_words)
        return (
            ids
            if len(self._byte_ids)
            else _collapse_unknown_runs(ids, self._lattice.unknown)
        )

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids; a null list is an empty one.

        Control pieces vanish, ids that are null or out of range read as the unknown piece, and each
        byte that is not part of a UTF-8 character becomes U+FFFD.
        """
        size = len(self._is_control)
        unknown = self._lattice.unknown
        ids = lists.flatten().fill_null(unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < size), ids, unknown)
        offsets = lengths_to_offsets(value_lengths(lists))
        controls = np.flatnonzero(self._is_control[ids])
        ids = np.delete(ids, controls)
        offsets = offsets - np.searchsorted(controls, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += size
        data, bounds = get_bytes_and_offsets(self._spellings.take(ids))
        return _decode_utf8(binary_array(data, bounds[offsets]))

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_normaliser"
        }

    @cached_property
    def _normaliser(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        parts = (
            words[rows] for rows in bounded_slices(value_lengths(words), _LATTICE_BYTES)
        )
        lists = pa.chunked_array(
            map(self._encode_concatenated, parts), pa.list_(pa.int32())
        )
        return lists.combine_chunks()

    def _encode_concatenated(self, words: pa.Array) -> pa.Array:
        data, bounds = get_bytes_and_offsets(words)
        letter_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        word_ends = np.searchsorted(letter_offsets, bounds[1:])
        letters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        text = np.insert(letters, word_ends, _SEPARATOR)
        ids, ends = self._lattice.segment(text)

        is_piece = text[ends - 1] != _SEPARATOR
        letter_ends = np.insert(letter_offsets[1:], word_ends, 0)
        ids = ids[is_piece]
        byte_ends = letter_ends[ends[is_piece] - 1]
        if len(self._byte_ids):
            is_unknown = ids == self._lattice.unknown
            counts = np.where(is_unknown, np.diff(byte_ends, prepend=0), 1)
            byte_ends = concatenated_ranges(byte_ends - counts + 1, counts)
            as_bytes = self._byte_ids[data[byte_ends - 1]]
            ids = np.where(
                np.repeat(is_unknown, counts), as_bytes, np.repeat(ids, counts)
            )
        return list_array(
            ids.astype(np.int32), np.searchsorted(byte_ends, bounds, "right")
        )


def encode_documents(
    docs: DataFrame, codec: PieceCodec, verify: bool = False
) -> DataFrame:
    """Add the piece ``ids`` of each row's whole text, without a shuffle.

    With ``verify``, the ids are decoded again and ``round_trip`` says whether that gave the text.
    It doesn't where the model's normalisation changes it, or where it holds the model's own sign
    for a space, U+2581. Null and empty texts have no ids. Every row stays, repeated or not, and
    columns that already have the new names are replaced.
    """
    if not verify:
        encode = sliced_udf(codec.encode, "array<int>", _SLICE_BYTES)
        return docs.withColumn("ids", encode(text_or_empty()))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        intact = pc.equal(codec.decode(ids), texts)
        return pa.StructArray.from_arrays([ids, intact], ["ids", "round_trip"])

    both = sliced_udf(
        encode_and_decode, "ids array<int>, round_trip boolean", _SLICE_BYTES
    )
    result = unique_column_name(docs, "encoded")
    fields = {name: col(result)[name] for name in ("ids", "round_trip")}
    return (
        docs.withColumn(result, both(text_or_empty())).withColumns(fields).drop(result)
    )


def decode_documents(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """Set each row's ``text`` to what its ``ids`` spell, as `PieceCodec.decode` reads them."""
    decode = sliced_udf(codec.decode, "string")
    return encoded.withColumn("text", decode(col("ids").cast("array<long>")))


def _lattice(reader: SentencePieceProcessor, ids: dict[str, int]) -> Lattice:
    size = reader.vocab_size()
    letters = np.zeros((size, max(map(len, ids))), np.int32)
    lengths = np.zeros(size, np.int64)
    for piece, number in ids.items():
        letters[number, : len(piece)], lengths[number] = list(map(ord, piece)), len(
            piece
        )
    scores = np.array([reader.get_score(number) for number in range(size)])
    scores[reader.unk_id()] = scores[lengths > 0].min() - _UNKNOWN_PENALTY
    if _is_unigram(reader):
        return Lattice(letters, lengths, scores, reader.unk_id(), None)
    merges = Merges(ids, scores)
    lengths[~merges.is_reachable] = 0
    return Lattice(letters, lengths, scores, reader.unk_id(), merges.may_follow)


def _is_unigram(reader: SentencePieceProcessor) -> bool:
    """The library doesn't name a model's kind, but only a unigram model ranks alternatives."""
    try:
        reader.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def _splittable_byte_pairs(ids: dict[str, int]) -> np.ndarray:
    """For each pair of bytes, whether neither a piece nor a letter can hold both in a row."""
    free = np.ones((256, 256), bool)
    free[:, 0x80:0xC0] = False
    for pair in {pair for piece in ids for pair in pairwise(piece.encode())}:
        free[pair] = False
    return free.ravel()


def _collapse_unknown_runs(lists: pa.Array, unknown: int) -> pa.Array:
    """The lists with one ``unknown`` for each run of them."""
    ids = lists.values.to_numpy()
    offsets = lists.offsets.to_numpy()
    after_unknown = np.flatnonzero((ids[1:] == unknown) & (ids[:-1] == unknown)) + 1
    repeats = np.setdiff1d(after_unknown, offsets)
    return list_array(
        np.delete(ids, repeats), offsets - np.searchsorted(repeats, offsets)
    )


def _decode_utf8(values: pa.Array) -> pa.Array:
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in values.to_pylist()
        )
        return pa.array([re.sub("[\udc80-\udcff]", "\ufffd", text) for text in escaped])
