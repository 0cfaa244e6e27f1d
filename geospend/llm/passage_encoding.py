"""Split texts into passages and encode each passage as a compact uint8 feature vector."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from geospend.llm.batches import (
    to_binary_array,
    factorize,
    flatten_bytes,
    mix64,
    concat_ranges,
)
from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

# Classes for the byte histogram. All other bytes, such as control characters, share an extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
    *(char.encode() for char in string.punctuation),
)
_BYTE_TO_CLASS = np.zeros(256, np.int32)
for _number, _members in enumerate(_BYTE_CLASSES, start=1):
    _BYTE_TO_CLASS[list(_members)] = _number
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(string.whitespace.encode()))

# Inclusive upper bounds of the word length bins, in bytes. Longer words go in an overflow bin.
_WORD_LENGTHS = np.array([1, 2, 3, 4, 6, 8, 12, 20, 40])
_PHRASE_WORDS = 4
_NUM_SCALAR_FEATURES = 5


@dataclass(frozen=True)
class Passages:
    """Encoded passages for a batch of texts, concatenated in input order."""

    features: np.ndarray
    per_text: np.ndarray
    first_bytes: np.ndarray


@dataclass(frozen=True)
class PassageEncoder:
    """Encoder for passages of up to ``passage_words`` words, hashed into ``word_buckets`` buckets.

    Each text is split into passages of equal length, so only short texts produce short passages.
    A text with no words produces a single passage.
    """

    passage_words: int = 64
    word_buckets: int = 64

    @property
    def width(self) -> int:
        """The number of features."""
        n_histogram_bins = (
            len(_BYTE_CLASSES) + 1 + len(_WORD_LENGTHS) + 1 + self.word_buckets
        )
        return n_histogram_bins + _NUM_SCALAR_FEATURES

    def encode(self, texts: pa.Array) -> Passages:
        """Compute byte class, word length, hashed word, repetition and size features per passage.

        Each feature is a proportion, square-rooted to preserve resolution for small values and
        then quantized to one byte.
        """
        data, offsets = flatten_bytes(texts)
        starts, lengths, word_hashes = _words(data, offsets)
        word_offsets = np.searchsorted(starts, offsets)
        words_per_text = np.diff(word_offsets)
        n_passages = np.maximum(-(-words_per_text // self.passage_words), 1)

        text_idx = np.repeat(np.arange(len(texts)), n_passages)
        passage_idx = concat_ranges(np.zeros(len(texts), np.int64), n_passages)
        first_words = (
            word_offsets[text_idx]
            + passage_idx * words_per_text[text_idx] // n_passages[text_idx]
        )
        first_bytes = np.where(
            passage_idx == 0, offsets[text_idx], np.append(starts, 0)[first_words]
        )
        n_words = np.diff(first_words, append=len(word_hashes))
        n_bytes = np.diff(first_bytes, append=len(data))

        buckets = (word_hashes % np.uint64(self.word_buckets)).astype(np.int64)
        repetition_flags = _repetition_flags(word_hashes, words_per_text, n_words)
        proportions = np.column_stack(
            [
                _category_proportions(
                    _BYTE_TO_CLASS[data], n_bytes, len(_BYTE_CLASSES) + 1
                ),
                _category_proportions(
                    np.searchsorted(_WORD_LENGTHS, lengths),
                    n_words,
                    len(_WORD_LENGTHS) + 1,
                ),
                _category_proportions(buckets, n_words, self.word_buckets),
                *(
                    _category_proportions(flags, n_words, 2)[:, 1]
                    for flags in repetition_flags
                ),
                n_words / self.passage_words,
                1 / (1 + n_words),
            ]
        )
        features = np.rint(255 * np.sqrt(proportions)).astype(np.uint8)
        return Passages(features, n_passages, first_bytes - offsets[text_idx])


def _words(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, length and hash of every word."""
    is_word_byte = _IS_WORD_BYTE[data]
    after_boundary = np.append(True, ~is_word_byte)
    after_boundary[text_offsets] = True
    is_word_start = is_word_byte & after_boundary[:-1]
    word_bytes = data[is_word_byte]
    offsets = np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes))
    encoded = to_binary_array(word_bytes, offsets).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        np.flatnonzero(is_word_start),
        np.diff(offsets),
        hashes[encoded.indices.to_numpy()],
    )


def _repetition_flags(
    word_hashes: np.ndarray, words_per_text: np.ndarray, words_per_passage: np.ndarray
) -> list[np.ndarray]:
    """Flag repeats of the previous word, of a word in the passage, and of an n-gram in the text."""

    def hash_with_group(sizes: np.ndarray) -> np.ndarray:
        return mix64(
            word_hashes + np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        )

    def is_duplicate(keys: np.ndarray) -> np.ndarray:
        running_max = np.maximum.accumulate(factorize(keys)[1])
        return np.diff(running_max, prepend=-1) == 0

    positions = concat_ranges(np.zeros(len(words_per_text), np.int64), words_per_text)
    ngram_hashes = hash_with_group(words_per_text)
    for lag in range(1, _PHRASE_WORDS):
        ngram_hashes = mix64(
            ngram_hashes + np.roll(word_hashes, lag) * (positions >= lag)
        )
    repeats_previous = (word_hashes == np.roll(word_hashes, 1)) & (positions > 0)
    return [
        repeats_previous,
        is_duplicate(hash_with_group(words_per_passage)),
        is_duplicate(ngram_hashes),
    ]


def _category_proportions(
    categories: np.ndarray, sizes: np.ndarray, n_categories: int
) -> np.ndarray:
    """Return the proportion of each category within consecutive groups of the given sizes."""
    bins = np.repeat(np.arange(len(sizes)) * n_categories, sizes) + categories
    counts = np.bincount(bins, minlength=len(sizes) * n_categories).reshape(
        -1, n_categories
    )
    return counts / np.maximum(sizes, 1)[:, None]
