"""Executor-side near-duplicate detection: MinHash sketches, pair filtering and verification."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from geospend.llm.batches import (
    to_binary_array,
    factorize,
    flatten_bytes,
    to_list_array,
    mix64,
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    find_runs,
)
from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_HALF_KEYS = 60

_BITS_PER_SHINGLE = 3
_WORDS_PER_COMPARISON = 1 << 20
_VERIFICATION_BATCH_BYTES = 1 << 20
_SHINGLES_PER_SLICE = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle Jaccard similarity is at least ``min_percent``.

    Shingles are n-grams of ``shingle_words`` ASCII-lowercased words; a text with fewer words is a
    single shingle. ``max_miss`` bounds the LSH false negative probability for a pair exactly at
    the threshold. More similar pairs are far less likely to be missed.
    """

    shingle_words: int = 5
    min_percent: int = 80
    max_miss: float = 1e-6
    seed: int = 0

    def layout(self) -> tuple[int, int]:
        """Return the number of half keys and the number of minhashes per half key.

        Each pair of half keys forms the key of one LSH table, so two texts collide if any two of
        their half keys match. At 80 percent, 72 minhashes yield 276 tables, whereas independent
        tables would need 1,656 minhashes.
        """
        for n_minhashes, n_halves in itertools.product(
            (3, 2, 1), range(2, MAX_HALF_KEYS + 1)
        ):
            p_match = (self.min_percent / 100) ** n_minhashes
            if (1 - p_match) ** (n_halves - 1) * (
                1 - p_match + n_halves * p_match
            ) <= self.max_miss:
                return n_halves, n_minhashes
        raise ValueError(
            f"{self.min_percent} percent is too low a threshold for hashing"
        )

    def confirm(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether each pair meets the threshold, using exact shingle sets, not hashes."""
        sizes = pc.binary_length(left).to_numpy() + pc.binary_length(right).to_numpy()
        chunks = slice_by_size(sizes, _VERIFICATION_BATCH_BYTES)
        intersection, union = np.hstack(
            [
                _intersection_and_union_sizes(left[x], right[x], self.shingle_words)
                for x in chunks
            ]
        )
        return pa.array(100 * intersection >= self.min_percent * union)

    def hashes(self, texts: pa.Array) -> pa.Array:
        """Return a list of distinct 64-bit shingle hashes for each text."""
        hashes, sizes = _shingle_hashes(texts, self.shingle_words)
        return to_list_array(hashes.view(np.int64), sizes_to_offsets(sizes))

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute ``n_shingles``, half keys (``halves``) and a ``parity`` bitmap for each text."""
        hashes, sizes = _shingle_hashes(texts, self.shingle_words)
        n_halves, n_minhashes = self.layout()
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        hashes32 = (hashes >> 32).astype(np.uint32)
        rng = np.random.default_rng(self.seed)
        half_keys = np.zeros((len(texts), n_halves), np.uint64)
        for half_idx in range(n_halves if len(starts) else 0):
            key = np.full(len(starts), half_idx << 32, np.uint64)
            for multiplier in rng.integers(0, 1 << 32, n_minhashes, np.uint32) | 1:
                key = mix64(key + np.minimum.reduceat(hashes32 * multiplier, starts))
            half_keys[sizes > 0, half_idx] = key
        offsets = np.arange(len(texts) + 1) * n_halves
        return {
            "n_shingles": pa.array(sizes),
            "halves": to_list_array(half_keys.ravel().view(np.int64), offsets),
            "parity": _parity_bitmaps(hashes, sizes),
        }

    def plausible_pairs(
        self, tiles: pa.RecordBatch, top_k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each probe's nearest candidates in the same tile but a different component.

        Rows must be sorted by ``tile`` and ``seeks``, which flags the probe rows. A pair is pruned
        only if it cannot meet the threshold or the probe has ``top_k`` closer candidates: each bit
        that differs between two parity bitmaps implies a shingle present in only one of the sets
        (Sandes, Teodoro and Melo, Inf. Syst. 2020).
        """
        nodes = tiles["node"].to_numpy()
        components = tiles["component"].to_numpy()
        sizes = tiles["n_shingles"].to_numpy()
        data, offsets = flatten_bytes(tiles["parity"])
        words = data.view(np.uint64)
        offsets = offsets // 8
        is_probe, (starts, tile_sizes) = np.asarray(tiles["seeks"]), find_runs(
            tiles["tile"].to_numpy()
        )
        probes = np.flatnonzero(is_probe)
        candidate_starts = np.repeat(starts, tile_sizes)[is_probe]
        n_candidates = np.repeat(np.add.reduceat(~is_probe, starts), tile_sizes)[
            is_probe
        ]

        for chunk in slice_by_size(
            n_candidates * np.diff(offsets)[probes], _WORDS_PER_COMPARISON
        ):
            a = np.repeat(probes[chunk], n_candidates[chunk])
            b = concat_ranges(candidate_starts[chunk], n_candidates[chunk])
            max_dist = (
                (sizes[a] + sizes[b])
                * (100 - self.min_percent)
                // (100 + self.min_percent)
            )
            eligible = (components[a] != components[b]) & (
                abs(sizes[a] - sizes[b]) <= max_dist
            )
            a = a[eligible]
            b = b[eligible]
            max_dist = max_dist[eligible]
            distances = _hamming_distances(words, offsets, a, b)
            in_range = np.flatnonzero(distances <= max_dist)
            in_range = in_range[
                np.lexsort((nodes[b[in_range]], distances[in_range], a[in_range]))
            ]
            run_starts, run_lengths = find_runs(a[in_range])
            nearest = in_range[
                concat_ranges(run_starts, np.minimum(run_lengths, top_k))
            ]
            pairs = {
                "a": nodes[a[nearest]],
                "b": nodes[b[nearest]],
                "gap": distances[nearest],
            }
            yield pa.record_batch(pairs)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded words and per-text offsets. A blank text yields one empty word."""
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    return (
        tokens.flatten().view(pa.binary()).dictionary_encode(),
        tokens.offsets.to_numpy().copy(),
    )


def _intersection_and_union_sizes(
    left: pa.Array, right: pa.Array, width: int
) -> np.ndarray:
    """Return shingle intersection sizes (row 0) and union sizes (row 1) for non-blank text pairs.

    Shingle IDs are built by factorizing the pair index with each word in turn, so they cannot
    collide. Very long texts are partitioned into slices, with equal shingles in the same slice.
    """
    encoded, offsets = _words(pa.concat_arrays([left, right]))
    padded = np.insert(encoded.indices.to_numpy() + 1, np.repeat(offsets[1:], width), 0)
    padded_offsets = offsets + width * np.arange(len(offsets))
    is_shingle_start = (padded != 0) & (np.roll(padded, 1 - width) != 0)
    is_shingle_start[padded_offsets[:-1]] = True
    n_slices = len(padded) // _SHINGLES_PER_SLICE + 1
    slice_ids = sum(np.roll(padded, -shift) for shift in range(width)) % n_slices

    sizes = np.zeros((2, len(left)), np.int64)
    for slice_id in range(n_slices):
        starts = np.flatnonzero(is_shingle_start & (slice_ids == slice_id))
        side, pair_ids = np.divmod(
            np.searchsorted(padded_offsets, starts, "right") - 1, len(left)
        )
        shingle_ids = pair_ids
        for shift in range(width):
            distinct, shingle_ids = factorize(
                shingle_ids.astype(np.int64) << 32 | padded[starts + shift]
            )
        present, shingle_to_pair = np.zeros((2, len(distinct)), bool), np.zeros(
            len(distinct), np.int64
        )
        present[side, shingle_ids], shingle_to_pair[shingle_ids] = True, pair_ids
        sizes += [
            np.bincount(x, minlength=len(left))
            for x in (shingle_to_pair[present.all(0)], shingle_to_pair)
        ]
    return sizes


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array, plus per-text counts."""
    encoded, word_offsets = _words(texts)
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes = word_hashes[encoded.indices.to_numpy()]
    n_words = np.diff(word_offsets) * (
        word_hashes[word_offsets[:-1]] != xxhash.xxh3_64_intdigest(b"")
    )

    counts = np.maximum(n_words - width + 1, n_words > 0)
    starts = concat_ranges(word_offsets[:-1], counts)
    ends = np.repeat(word_offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(width):
        hashes = mix64(
            hashes
            + word_hashes.take(starts + shift, mode="clip") * (starts + shift < ends)
        )

    offsets = sizes_to_offsets(counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_idx = find_runs(hashes, ends)[0]
    return hashes[distinct_idx], np.diff(np.searchsorted(distinct_idx, offsets))


def _parity_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a power-of-two-sized bitmap per set, where each shingle flips the bit it hashes to."""
    widths = 1 << np.ceil(np.log2(np.maximum(sizes * _BITS_PER_SHINGLE, 64))).astype(
        np.int64
    )
    offsets = sizes_to_offsets(widths)
    bits = np.repeat(offsets[:-1], sizes) + (
        hashes.view(np.int64) & np.repeat(widths - 1, sizes)
    )
    parity = np.bincount(bits, minlength=offsets[-1]).astype(np.uint8) & 1
    return to_binary_array(np.packbits(parity), offsets // 8)


def _hamming_distances(
    words: np.ndarray, offsets: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute each bitmap pair's Hamming distance, XOR-folding the longer to the shorter width."""

    def xor_fold(rows: np.ndarray, width: int) -> np.ndarray:
        bitmaps = sliding_window_view(words, widths[rows[0]])[offsets[rows]]
        while bitmaps.shape[1] > width:
            bitmaps = np.bitwise_xor(*np.hsplit(bitmaps, 2))
        return bitmaps

    widths = np.diff(offsets)
    distances = np.zeros(len(a), np.int64)
    width_keys = widths[a] << 32 | widths[b]
    for width_key in np.unique(width_keys):
        pairs = np.flatnonzero(width_keys == width_key)
        width = min(widths[a[pairs[0]]], widths[b[pairs[0]]])
        diff_bits = xor_fold(a[pairs], width) ^ xor_fold(b[pairs], width)
        distances[pairs] = np.bitwise_count(diff_bits).sum(axis=1)
    return distances
