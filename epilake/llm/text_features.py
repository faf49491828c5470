"""Language-independent text features for quality scoring."""

import string

import numpy as np
import pyarrow as pa

from epilake.llm.batches import get_bytes_and_offsets, run_start_mask
from epilake.llm.words import HashedWords, split_words

# ASCII character classes used for ratio features. Each punctuation mark is a separate class.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
# Smoothing terms added to the denominators, so very short texts don't produce extreme ratios.
_EXTRA_BYTES, _EXTRA_WORDS = 50, 8
_SHORT_WORD, _LONG_WORD = 3, 20
# Number of preceding words checked for a repeat, regardless of text length.
_REPETITION_WINDOW = 8


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per full text. Texts must be non-null; empty texts yield zeros."""
    features = np.hstack(
        [_character_class_ratios(texts), _word_statistics(split_words(texts))]
    )
    return features.astype(np.float32)


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    """Compute the ratio of each character class and the overall punctuation ratio."""
    num_classes = len(_CHARACTER_CLASSES) + 1
    byte_to_class = np.zeros(256, np.int32)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, start=1):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = get_bytes_and_offsets(texts)
    lengths = np.diff(offsets)
    bins = (
        np.repeat(np.arange(len(texts), dtype=np.int32) * num_classes, lengths)
        + byte_to_class[data]
    )
    counts = np.bincount(bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    ratios = counts[:, 1:] / (lengths[:, None] + _EXTRA_BYTES)
    return np.column_stack([ratios, ratios[:, -len(string.punctuation) :].sum(axis=1)])


def _word_statistics(words: HashedWords) -> np.ndarray:
    """Compute word count, word length and repetition features for each text."""
    counts = np.diff(words.offsets)
    text_indices = np.repeat(np.arange(len(counts)), counts)

    def smoothed_mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(counts)) / (counts + _EXTRA_WORDS)

    # Pack the text index into the high bits, so keys match only within a text and sort by text.
    word_keys = (text_indices.view(np.uint64) << 40) | (words.hashes >> 24)
    repeats = np.zeros((_REPETITION_WINDOW, len(word_keys)), bool)
    for lag, is_repeat in enumerate(repeats, start=1):
        is_repeat[lag:] = word_keys[lag:] == word_keys[:-lag]
    return np.column_stack(
        [
            np.log1p(counts),
            smoothed_mean(np.minimum(words.lengths, _LONG_WORD)),
            smoothed_mean(words.lengths <= _SHORT_WORD),
            smoothed_mean(words.lengths >= _LONG_WORD),
            smoothed_mean(repeats[0]),
            smoothed_mean(repeats.any(axis=0)),
            smoothed_mean(~run_start_mask(np.sort(word_keys))),
        ]
    )
