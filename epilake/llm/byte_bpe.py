"""A byte-level BPE tokenizer for Arrow arrays, loaded from a ``tiktoken`` rank file."""

import base64
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken

from epilake.llm.batches import (
    list_array,
    map_distinct_fragments,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from epilake.llm.tokenizer_files import read_tokenizer_file

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# The published pre-tokenization pattern that splits text before BPE merges are applied.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The regex engine overflows its stack on a million spaces, so match long runs in bounded chunks.
_BOUNDED_PATTERN = PATTERN.replace(r"\s+(?!\S)", r"\s{1,65536}(?!\S)")
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class ByteBpe:
    """Lossless tokenizer. ``end_id``, the first id after the ranks, is the end-of-document token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.end_id = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "byte_bpe",
            pat_str=_BOUNDED_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(self.end_id, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    @classmethod
    def load(cls, path: str | None = None) -> "ByteBpe":
        """Load a local rank file, by default `DEFAULT_RANKS` in the ``TOKENIZER_DIR`` directory."""
        entries = map(
            bytes.split, read_tokenizer_file(path, DEFAULT_RANKS).splitlines()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. ``texts`` must not contain nulls."""
        data, offsets = get_bytes_and_offsets(texts)
        split_mask = _word_start_mask(data, offsets)[1:]
        return map_distinct_fragments(data, offsets, split_mask, self._encode_words)

    def decode(self, ids: list[int]) -> str:
        """Decode token ids to text. ``ids`` must not contain ``end_id``."""
        return self._encoding.decode(ids)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in a few large chunks, then recover word boundaries from byte lengths."""
        data, offsets = get_bytes_and_offsets(words)
        chunk_ends = np.append(
            offsets[:-1][~_word_start_mask(data, offsets)[offsets[:-1]]], len(data)
        )
        chunks = (
            data[start:stop].tobytes().decode()
            for start, stop in pairwise([0, *chunk_ends])
        )
        ids = np.concatenate(list(map(self._encoding.encode_to_numpy, chunks)))
        return list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that precede a visible character, where the pattern always splits."""
    is_visible = np.arange(256) > ord(" ")
    is_visible[list(_WHITESPACE_LEAD_BYTES)] = False
    visible_mask = np.append(is_visible[data], False)
    visible_mask[offsets] = False
    return (data == ord(" ")) & visible_mask[1:]
