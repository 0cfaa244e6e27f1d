"""A minimal perfect hash function using about 3.3 bits per key (BBHash; Limasset et al., SEA 2017).

Each level hashes keys into a bit array with two bits per key. Collision-free keys set their bit,
and colliding keys move to the next, smaller level. A key's slot is the rank of its bit, i.e. the
number of set bits before it.
"""

from typing import BinaryIO, Self

import numpy as np

from geospend.llm.batches import mix64, sizes_to_offsets
from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

_KEYS_PER_WORD = 32
# A distinct key avoids collision with probability 3/5 per level, so only duplicates hit this limit.
_MAX_LEVELS = 128


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1. A key is a row of two well-mixed unsigned ints."""

    def __init__(self, level_words: np.ndarray, bits: np.ndarray):
        self._level_words, self._bits = level_words, bits
        self._bits_before = sizes_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a perfect hash for ``keys``. Raises ``ValueError`` on duplicate keys."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("a perfect hash needs distinct keys")
            n_words = len(keys) // _KEYS_PER_WORD + 1
            positions = _bit_positions(keys, len(levels), n_words)
            collision_free = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(collision_free, bitorder="little").view("<u8"))
            keys = keys[~collision_free[positions]]
        sizes = np.array([len(level) for level in levels], "<i8")
        return cls(sizes, np.concatenate([np.empty(0, "<u8"), *levels]))

    @classmethod
    def read(cls, file: BinaryIO) -> Self:
        """Deserialize :meth:`to_bytes` output, leaving the file positioned just after it."""
        n_levels = int.from_bytes(file.read(8), "little")
        level_words = np.frombuffer(file.read(8 * n_levels), "<i8")
        return cls(
            level_words, np.frombuffer(file.read(8 * int(level_words.sum())), "<u8")
        )

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes in words, and bits as little-endian words."""
        header = len(self._level_words).to_bytes(8, "little")
        return header + self._level_words.tobytes() + self._bits.tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot, using 1.6 probes on average.

        A key outside the original key set returns -1 or an arbitrary slot.
        """
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offsets = sizes_to_offsets(self._level_words)
        for level, n_words in enumerate(self._level_words.tolist()):
            positions = _bit_positions(keys[pending], level, n_words)
            word_idx = level_offsets[level] + (positions >> 6)
            mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = self._bits[word_idx] & mask != 0
            rank = self._bits_before[word_idx] + np.bitwise_count(
                self._bits[word_idx] & (mask - 1)
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (mix64(keys[:, 0] + mix64(keys[:, 1] + level)) % (64 * n_words)).astype(
        np.int64
    )
