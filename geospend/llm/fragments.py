"""Split texts into overlapping fragments so that identical passages share an anchor.

The anchor of a text window is its minimizer: the smallest hash of the k-grams inside it
(Roberts et al., Bioinformatics 2004). It depends only on the window, and adjacent windows usually
share it. A fragment is the text covered by such a run of windows. Every window belongs to exactly
one fragment, and a fragment whose anchor occurs nowhere else contains no duplicate window.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    struct,
    substring,
    transform,
    xxhash64,
)

from geospend.frames import let, force_sort_merge_join, get_shuffle_partitions
from geospend.llm.batches import (
    Batches,
    split_batches,
    to_binary_array,
    flatten_bytes,
    mix64,
    concat_ranges,
    find_runs,
    rebatch_by_group,
)
from geospend.workspace import pickle_module_by_value, store

pickle_module_by_value(__name__)

_HASH_BASE = 0x9E3779B97F4A7C15
# Small blocks keep the hashes in the CPU cache across the many passes over them.
_BLOCK_BYTES = 64 << 10
_RECORDS_PER_SHARD = 1 << 20
# A piece is identified by two hashes, since a single one would collide among billions of pieces.
_RECORD_DTYPE = np.dtype(
    {
        "names": ("anchor", "piece", "check", "offset", "size", "repeats"),
        "formats": ("<i8", "<i8", "<i8", "<i4", "<i4", "?"),
    }
)
_PIECE_ID_EXPRS = {
    "piece": "xxhash64(key, start)",
    "check": "xxhash64(start, key.version, key.doc_id)",
}


def find_repeated_fragments(
    pieces: DataFrame, total_bytes: int, window: int, anchor_bytes: int
) -> DataFrame:
    """Return a stored table of the fragments of ``pieces`` whose anchor occurs more than once.

    A piece holds the ``data`` at offset ``start`` of the document with ``key``, and is at least one
    window long. Fragments have the same columns, plus ``anchor`` and a ``digest`` of the data.
    Anchors are counted first, so the bytes of all other fragments are never extracted.
    """
    pieces_with_ids = pieces.withColumns(
        {name: F.expr(expr) for name, expr in _PIECE_ID_EXPRS.items()}
    )
    expected_records = 2 * total_bytes / (window - anchor_bytes + 2)
    # Use several shards per partition to reduce skew from hash partitioning.
    min_shards = 4 * get_shuffle_partitions(pieces.sparkSession)
    num_shards = max(math.ceil(expected_records / _RECORDS_PER_SHARD), min_shards)

    def shard_fragments(batches: Batches) -> Batches:
        for batch in batches:
            blocks = split_batches([batch], "data", _BLOCK_BYTES)
            yield _pack_by_shard(
                np.concatenate(
                    [_extract_fragments(x, window, anchor_bytes) for x in blocks]
                ),
                num_shards,
            )

    sharded = pieces_with_ids.select(*_PIECE_ID_EXPRS, "data").mapInArrow(
        shard_fragments, "shard long, records binary"
    )
    repeated_anchors = (
        sharded.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            _filter_repeated_anchors,
            "anchor long, piece long, check long, offset int, size int",
        )
        .groupBy(*_PIECE_ID_EXPRS)
        .agg(collect_set(struct("offset", "size", "anchor")).alias("places"))
    )

    def slice_fragments(data: Column) -> Column:
        return transform(
            "places",
            lambda span: struct(
                (col("start") + span.offset).alias("start"),
                substring(data, span.offset + 1, span.size).alias("data"),
                span.anchor.alias("anchor"),
            ),
        )

    joined = pieces_with_ids.join(
        force_sort_merge_join(store(repeated_anchors, "anchors")), list(_PIECE_ID_EXPRS)
    )
    fragments = joined.select("key", inline(let(col("data"), slice_fragments)))
    return store(fragments.withColumn("digest", xxhash64("data")), "fragments")


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` bytes."""

    def combine_hashes(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        return left * np.uint64(pow(_HASH_BASE, step, 1 << 64)) + right

    return _reduce_windows(data.astype(np.uint64), width, combine_hashes)


def _reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining windows that double in length."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], step)
        covered = covered + step
    return values


def _extract_fragments(
    pieces: pa.RecordBatch, window: int, anchor_bytes: int
) -> np.ndarray:
    """Return one record per fragment in a batch of pieces."""
    data, offsets = flatten_bytes(pieces["data"])
    span = window - anchor_bytes + 1
    hashes = window_hashes(data, anchor_bytes)
    anchors = _reduce_windows(
        hashes, span, lambda left, right, _: np.minimum(left, right)
    )

    # Runs end where the anchor changes, and around the windows that straddle two pieces.
    is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - window + 1] = True
    starts, ends = (boundaries := np.flatnonzero(is_boundary))[:-1], boundaries[1:]
    piece_indices = np.searchsorted(offsets, starts, "right") - 1
    # Only periodic text has runs longer than one span; split those further.
    part_counts = np.where(
        starts + window <= offsets[piece_indices + 1], -((starts - ends) // span), 0
    )
    starts = np.repeat(starts, part_counts) + span * concat_ranges(
        np.zeros_like(part_counts), part_counts
    )
    ends = np.minimum(np.repeat(ends, part_counts), starts + span)
    piece_indices = np.repeat(piece_indices, part_counts)

    fragment_hashes = sliding_window_view(np.pad(hashes, (0, span)), 2 * span - 1)[
        starts
    ]
    records = np.empty(len(starts), _RECORD_DTYPE)
    records["anchor"] = mix64(anchors[starts]).view(np.int64)
    for name in _PIECE_ID_EXPRS:
        records[name] = pieces[name].to_numpy()[piece_indices]
    records["offset"], records["size"] = (
        starts - offsets[piece_indices],
        ends - starts + window - 1,
    )
    records["repeats"] = (
        np.count_nonzero(fragment_hashes == anchors[starts, None], axis=1) > 1
    )
    return records


def _pack_by_shard(records: np.ndarray, num_shards: int) -> pa.RecordBatch:
    """Pack records into one binary value per shard.

    A shard needs only two records of an anchor to detect that it repeats. Any others in this batch
    are flagged as repeats and sharded by piece instead, so that a hot anchor causes no skew.
    """
    order = np.argsort(records["anchor"])
    sorted_anchors = records["anchor"][order]
    excess_indices = order[2:][sorted_anchors[2:] == sorted_anchors[:-2]]
    shard_ids = records["anchor"] % num_shards
    records["repeats"][excess_indices], shard_ids[excess_indices] = (
        True,
        records["piece"][excess_indices] % num_shards,
    )

    order = np.argsort(shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable")
    starts, _ = find_runs(shard_ids[order])
    offsets = np.append(starts, len(order)) * _RECORD_DTYPE.itemsize
    packed = to_binary_array(records.take(order).view(np.uint8), offsets)
    return pa.record_batch({"shard": shard_ids[order[starts]], "records": packed})


def _filter_repeated_anchors(batches: Batches) -> Batches:
    """Yield the records that are flagged as repeats or share an anchor within their shard."""
    for batch in rebatch_by_group(batches, "shard"):
        for start, size in zip(*find_runs(batch["shard"].to_numpy())):
            records = flatten_bytes(batch["records"].slice(start, size))[0].view(
                _RECORD_DTYPE
            )
            order = np.argsort(records["anchor"])
            counts = find_runs(records["anchor"][order])[1]
            repeated = records.take(
                order[np.repeat(counts > 1, counts) | records["repeats"][order]]
            )
            yield pa.record_batch(
                {name: repeated[name].copy() for name in _RECORD_DTYPE.names[:-1]}
            )
