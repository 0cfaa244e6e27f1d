"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, JDA 2004).

Suffixes with a common prefix form an interval of the suffix array, and these intervals nest like
the nodes of a suffix tree. One stack-based scan of the longest common prefix (LCP) array visits all
of them. An interval's prefix is right-maximal. It is a maximal repeat if it is also left-diverse
(its suffixes are not all preceded by the same byte), and the interval then lists every occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from geospend.llm.batches import (
    factorize,
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    find_runs,
)
from geospend.llm.fragments import window_hashes
from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

_SORT_BUFFER_BYTES = 16 << 20


@dataclass(frozen=True)
class Repeats:
    """Repeats as byte ``lengths``, occurrence counts (``sizes``) and flattened ``positions``."""

    lengths: np.ndarray
    sizes: np.ndarray
    positions: np.ndarray

    def each(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per repeat to one value per position."""
        return np.repeat(values, self.sizes)

    def first_positions(self) -> np.ndarray:
        """Return the smallest position of each repeat."""
        return np.minimum.reduceat(self.positions, sizes_to_offsets(self.sizes)[:-1])

    def own_parts(self, counts: np.ndarray, window_size: int) -> "Repeats":
        """Return the exclusive parts: maximal runs of windows that occur only in their repeat.

        ``counts`` comes from :func:`window_counts`. Every repeated window belongs to exactly one
        such part, and positions are deduplicated.
        """
        unique_pairs = np.unique(
            self.each(np.arange(len(self.sizes))) * len(counts) + self.positions
        )
        sizes = np.bincount(unique_pairs // len(counts))
        positions = unique_pairs % len(counts)
        first_indices = sizes_to_offsets(sizes)[:-1]
        n_windows = self.lengths - window_size + 1
        repeat_ids = np.repeat(np.arange(len(sizes)), n_windows)
        offsets = concat_ranges(np.zeros_like(n_windows), n_windows)
        is_exclusive = (
            counts[positions[first_indices[repeat_ids]] + offsets] == sizes[repeat_ids]
        )
        starts, run_lengths = find_runs(repeat_ids, is_exclusive)
        starts, run_lengths = (
            starts[is_exclusive[starts]],
            run_lengths[is_exclusive[starts]],
        )
        first_indices = first_indices[repeat_ids[starts]]
        sizes = sizes[repeat_ids[starts]]
        part_positions = positions[concat_ranges(first_indices, sizes)] + np.repeat(
            offsets[starts], sizes
        )
        return Repeats(run_lengths + window_size - 1, sizes, part_positions)


def window_counts(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Count how often the window starting at each position occurs within the strings."""
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - window_size + 1)
    _, window_ids = factorize(window_hashes(data, window_size)[starts])
    counts = np.zeros(len(data), np.int64)
    counts[starts] = np.bincount(window_ids)[window_ids]
    return counts


def find_maximal_repeats(
    data: np.ndarray, offsets: np.ndarray, is_duplicated: np.ndarray, min_length: int
) -> Iterator[Repeats]:
    """Yield maximal repeats of at least ``min_length`` bytes in strings delimited by ``offsets``.

    Every string must be at least that long. A string flagged in ``is_duplicated`` represents
    several identical copies, so the whole string is a repeat and its start is listed twice.
    """
    n_suffixes = np.diff(offsets) - min_length + 1
    suffixes = np.append(
        concat_ranges(offsets[:-1], n_suffixes), offsets[:-1][is_duplicated]
    )
    # Use a unique sentinel as the symbol preceding each string.
    prev_symbols = data[suffixes - 1].astype(np.int64)
    start_indices = np.append(
        sizes_to_offsets(n_suffixes)[:-1], np.arange(n_suffixes.sum(), len(suffixes))
    )
    prev_symbols[start_indices] = 256 + start_indices

    # Bucket by prefix hash first. If all suffixes in a bucket share the same preceding byte, no
    # interval inside it is left-diverse, so the bucket does not need to be sorted.
    hashes, buckets = factorize(window_hashes(data, min_length)[suffixes])
    bucket_symbols = np.empty(len(hashes), np.int64)
    is_diverse = np.zeros(len(hashes), bool)
    bucket_symbols[buckets] = prev_symbols
    is_diverse[buckets[bucket_symbols[buckets] != prev_symbols]] = True
    candidates = np.flatnonzero(is_diverse[buckets])
    candidates = candidates[np.argsort(buckets[candidates])]

    max_length = int(np.diff(offsets).max())
    suffix_view = sliding_window_view(np.pad(data, (0, max_length)), max_length)
    starts, sizes = find_runs(buckets[candidates])
    for chunk in slice_by_size(sizes * max_length, _SORT_BUFFER_BYTES):
        rows = candidates[concat_ranges(starts[chunk], sizes[chunk])]
        lengths = (
            offsets[np.searchsorted(offsets, suffixes[rows], "right")] - suffixes[rows]
        )
        order, lcp = _sort_with_lcp(suffix_view[suffixes[rows]], lengths)
        lcp[lcp < min_length] = 0
        intervals = list(
            left_diverse_intervals(lcp.tolist(), prev_symbols[rows[order]].tolist())
        )
        if intervals:
            depths, lefts, rights = np.array(intervals).T
            members = rows[order][concat_ranges(lefts, rights - lefts)]
            yield Repeats(depths, rights - lefts, suffixes[members])


def left_diverse_intervals(
    lcp: list[int], prev_symbols: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the depth and half-open bounds of each LCP interval whose preceding symbols differ.

    ``lcp[i]`` is the length of the longest common prefix of suffixes i and i + 1.
    """
    stack = [(0, 0)]
    # Index of the latest suffix whose preceding symbol differs from that of the previous suffix.
    last_change = 0
    for i, prefix_length in enumerate([*lcp, 0]):
        if i and prev_symbols[i] != prev_symbols[i - 1]:
            last_change = i
        left = i
        while prefix_length < stack[-1][0]:
            depth, left = stack.pop()
            if last_change > left:
                yield depth, left, i + 1
        if prefix_length > stack[-1][0]:
            stack.append((prefix_length, left))


def _sort_with_lcp(
    rows: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and LCP array of ``rows``, truncated to ``lengths`` bytes."""
    width = rows.shape[1]
    rows = rows * (np.arange(width) < lengths[:, None])
    # Break ties by length to distinguish padding from real zero bytes.
    order = np.lexsort((lengths, rows.view(f"S{width}").ravel()))
    rows, lengths = rows[order], lengths[order]
    mismatches = rows[1:] != rows[:-1]
    padded_lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    return order, np.minimum(padded_lcp, np.minimum(lengths[1:], lengths[:-1]))
