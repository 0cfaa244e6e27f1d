"""Represent documents as sequences of *segments*: runs of repeated windows that always co-occur.

A set of occurrences is identified by its *signature*, the sum of ``hash(document) * base ** start``
modulo each of three primes (93 bits in total). Signatures are additive over disjoint sets, and
shifting every position by the same offset is a multiplication. A repeat's signature can therefore
be derived from the distinct fragments that contain it, without grouping all its occurrences.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from geospend.llm.batches import (
    Batches,
    to_binary_array,
    factorize,
    flatten_bytes,
    coalesce_batches,
    to_list_array,
    sizes_to_offsets,
    find_runs,
    rebatch_by_group,
)
from geospend.llm.suffix_array import Repeats
from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

PARTS_SCHEMA = "anchor long, digest long, parts binary"

_PRIMES = np.array([2147483647, 2147483629, 2147483587])
_BASES = np.array([1583458089, 784588716, 1132489760])
_SUM_COLUMNS = ("sum_0", "sum_1", "sum_2")
_COMBINE_BUFFER_BYTES = 32 << 20
# ``leftward`` / ``rightward`` is the first byte added when a passage extends that way into a part.
_PART_DTYPE = np.dtype(
    {
        "names": ("signature", "start", "windows", "leftward", "rightward"),
        "formats": (("<i4", len(_PRIMES)), "<i4", "<i4", "u1", "u1"),
    }
)
_SEGMENT_SCHEMA = (
    "signature binary, start int, windows int, leftward short, rightward short"
)


def compute_fragment_signatures(occurrences_df: DataFrame) -> DataFrame:
    """Return each distinct fragment with its signature, partitioned and sorted by ``anchor``.

    Occurrences are combined map-side, so a single shuffle covers both the aggregation and the
    partitioning by anchor.
    """

    def pre_aggregate(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, _COMBINE_BUFFER_BYTES):
            anchors = batch["anchor"].to_numpy()
            digests = batch["digest"].to_numpy()
            order = np.lexsort((digests, anchors))
            run_starts, sizes = find_runs(anchors[order], digests[order])
            signatures = _shift_signatures(
                batch["document"].to_numpy()[:, None], batch["start"].to_numpy()
            )
            sums = np.add.reduceat(signatures[order], run_starts) % _PRIMES
            combined = batch.select(group_cols).take(order[run_starts])
            yield pa.record_batch(
                [*combined.columns, sizes, *sums.T.copy()], [*group_cols, *agg_cols]
            )

    group_cols = ["anchor", "digest", "data"]
    agg_cols = ["copies", *_SUM_COLUMNS]
    schema = ", ".join(
        ["anchor long, digest long, data binary", *(f"{x} long" for x in agg_cols)]
    )
    hashed_df = occurrences_df.select(
        *group_cols, xxhash64("key").alias("document"), "start"
    )
    grouped = (
        hashed_df.mapInArrow(pre_aggregate, schema)
        .repartition("anchor")
        .groupBy(*group_cols)
    )
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return grouped.agg(expr("sum(copies) > 1 AS doubled"), *sums).sortWithinPartitions(
        "anchor"
    )


def pack_fragment_parts(
    fragments: pa.RecordBatch, exclusive_parts: Repeats, window_size: int
) -> pa.RecordBatch:
    """Pack the exclusive parts of each fragment's repeats into one binary value.

    ``fragments`` is a batch of rows from :func:`compute_fragment_signatures`.
    """
    data, offsets = flatten_bytes(fragments["data"])
    rows = np.searchsorted(offsets, exclusive_parts.positions, "right") - 1
    parts = np.empty(len(rows), _PART_DTYPE)
    parts["start"] = exclusive_parts.positions - offsets[rows]
    parts["windows"] = exclusive_parts.each(exclusive_parts.lengths) - window_size + 1
    parts["leftward"] = data[exclusive_parts.positions + parts["windows"] - 1]
    parts["rightward"] = data[exclusive_parts.positions + window_size - 1]
    signatures = np.column_stack([fragments[name].to_numpy() for name in _SUM_COLUMNS])
    sums = np.add.reduceat(
        _shift_signatures(signatures[rows], parts["start"]),
        sizes_to_offsets(exclusive_parts.sizes)[:-1],
    )
    parts["signature"] = np.repeat(sums % _PRIMES, exclusive_parts.sizes, axis=0)

    order = np.argsort(exclusive_parts.positions)
    run_starts, sizes = find_runs(rows[order])
    packed = to_binary_array(
        parts.take(order).view(np.uint8), sizes_to_offsets(sizes) * _PART_DTYPE.itemsize
    )
    fragment_keys = fragments.select(["anchor", "digest"]).take(rows[order[run_starts]])
    return fragment_keys.append_column("parts", packed)


def build_document_segments(occurrences_df: DataFrame) -> DataFrame:
    """Merge the fragment ``parts`` of each ``key`` into an ordered segment array, ``stretches``.

    A segment is identical wherever it occurs and takes the signature of its first window.
    """

    def merge_parts(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "document"):
            run_starts, sizes = find_runs(
                batch["document"].to_numpy(), batch["version"].to_numpy()
            )
            base_positions = (np.repeat(np.arange(len(sizes)), sizes) << 32) + batch[
                "start"
            ].to_numpy()
            data, offsets = flatten_bytes(batch["parts"])
            parts = data.view(_PART_DTYPE)
            counts = np.diff(offsets) // _PART_DTYPE.itemsize
            positions, order = np.unique(
                np.repeat(base_positions, counts) + parts["start"], return_index=True
            )
            parts = parts.take(order)

            signatures = parts["signature"]
            n_windows = parts["windows"]
            is_boundary = (
                _shift_signatures(signatures, n_windows)[:-1] != signatures[1:]
            ).any(axis=1)
            is_boundary |= (positions + n_windows)[:-1] != positions[1:]
            is_start = np.append(True, is_boundary)
            is_end = np.append(is_boundary, True)
            fields = {
                "signature": _pack_signatures(signatures[is_start]),
                "start": positions[is_start].astype(np.int32),
                "windows": (
                    (positions + n_windows)[is_end] - positions[is_start]
                ).astype(np.int32),
                "leftward": parts["leftward"][is_end].astype(np.int16),
                "rightward": parts["rightward"][is_start].astype(np.int16),
            }
            doc_offsets = sizes_to_offsets(np.bincount(positions[is_start] >> 32))
            segments = to_list_array(
                pa.record_batch(fields).to_struct_array(), doc_offsets
            )
            yield pa.record_batch(
                {"key": batch["key"].take(run_starts), "stretches": segments}
            )

    sort_cols = {"document": xxhash64("key"), "version": col("key.version")}
    partitioned_df = (
        occurrences_df.select("key", "start", "parts")
        .repartition("key")
        .withColumns(sort_cols)
    )
    key_type = occurrences_df.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, stretches array<struct<{_SEGMENT_SCHEMA}>>"
    return partitioned_df.sortWithinPartitions(*sort_cols).mapInArrow(
        merge_parts, schema
    )


def with_relative_signature(segments_df: DataFrame, start_col: str) -> DataFrame:
    """Add ``shape``: each segment's ``signature`` with positions relative to ``start_col``."""

    def append_relative_signature(batches: Batches) -> Batches:
        for batch in batches:
            signatures = (
                flatten_bytes(batch["signature"])[0]
                .view("<i4")
                .reshape(-1, len(_PRIMES))
            )
            relative_signatures = _shift_signatures(
                signatures, -batch[start_col].to_numpy()
            )
            yield batch.append_column("shape", _pack_signatures(relative_signatures))

    return segments_df.mapInArrow(
        append_relative_signature,
        segments_df.withColumn("shape", col("signature")).schema,
    )


def _shift_signatures(signatures: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Return the signatures after shifting each set of occurrences by its signed offset."""
    unique_shifts, codes = factorize(shifts.astype(np.int64))
    exponents = unique_shifts[:, None] % (_PRIMES - 1)
    bases = _BASES
    powers = np.ones_like(exponents)
    while exponents.any():
        powers = np.where(exponents & 1, powers * bases % _PRIMES, powers)
        exponents = exponents >> 1
        bases = bases * bases % _PRIMES
    return signatures % _PRIMES * powers[codes] % _PRIMES


def _pack_signatures(signatures: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(signatures, "<i4").view(np.uint8)
    return to_binary_array(data.ravel(), np.arange(len(data) + 1) * data.shape[1])
