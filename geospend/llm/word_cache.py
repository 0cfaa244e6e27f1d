"""Word-level tokenization cache, so that a task encodes each distinct word only once."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geospend.llm.batches import to_binary_array, flatten_bytes, to_list_array
from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

# Per-task size limit for cached words and token IDs.
_CACHE_BYTES = 32 << 20
_WINDOW_BYTES = 3 << 20
_CONTEXT_BYTES = 8


class WordCache:
    """A caching text encoder built from a word boundary detector and a word encoder.

    ``word_starts`` maps UTF-8 bytes to a boolean mask. It must mark only boundaries that no token
    can span and across which the text does not affect tokenization. It may inspect a few bytes of
    context on either side.
    """

    def __init__(
        self,
        word_starts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], pa.ListArray],
    ):
        self._word_starts = word_starts
        self._encode_words = encode_words
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token IDs. Very long texts are processed in windows."""
        data, text_offsets = flatten_bytes(texts)
        ids = [np.zeros(0, np.int32)]
        offsets = np.zeros(len(text_offsets), np.int64)
        for word_offsets in self._windows(data, text_offsets):
            ids_by_word = self._ids_of(to_binary_array(data, word_offsets))
            words_before = np.searchsorted(word_offsets[:-1], text_offsets)
            offsets += ids_by_word.offsets.to_numpy()[words_before]
            ids.append(ids_by_word.values.to_numpy())
        return to_list_array(np.concatenate(ids), offsets)

    def _windows(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each window's word offsets, starting with the previous window's last offset."""
        last_offset = 0
        for start in range(0, len(data), _WINDOW_BYTES):
            end = min(start + _WINDOW_BYTES, len(data))
            context_start = max(start - _CONTEXT_BYTES, 0)
            is_boundary = np.append(
                self._word_starts(data[context_start : end + _CONTEXT_BYTES]), False
            )
            is_boundary[
                text_offsets[(text_offsets > start) & (text_offsets <= end)]
                - context_start
            ] = True
            word_ends = (
                start
                + 1
                + np.flatnonzero(
                    is_boundary[start + 1 - context_start : end + 1 - context_start]
                )
            )
            if len(word_ends):
                yield np.append(last_offset, word_ends)
                last_offset = word_ends[-1]

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        cache_indices = self._learn(words)
        return self._ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every word."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        # Build the hash table on the batch, which is the smaller side, and probe it with the cache.
        batch_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = dict_encoded.dictionary.take(misses)
            word_strings = (
                new_words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, self._encode_words(word_strings)])
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
