"""Extend segments of repeated windows into the maximal repeated passages that contain them.

Every window of a passage is repeated, so a passage is a sequence of whole segments and can be found
without reading the text. A segment is extended by one *step* for each neighbour that all its
occurrences share; the first byte a neighbour adds is enough to identify it. Each task emits only
the steps common to its own occurrences. The common prefix of all these partial results equals the
common prefix of their minimum and maximum, so a plain aggregation handles even a passage that
appears in a third of the corpus.

Segments that extend to the same passage have the same *shape*: the same documents, at the same
offsets from the first occurrence. They are merged once they touch, and only one is extended further.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    arrays_zip,
    col,
    count_if,
    every,
    expr,
    inline,
    min_by,
    posexplode,
    zip_with,
)

from geospend.frames import broadcast_if_small, force_sort_merge_join, union_all
from geospend.llm.batches import (
    Batches,
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    find_runs,
)
from geospend.llm.stretches import with_relative_signature
from geospend.workspace import materialize, pickle_module_by_value, store

pickle_module_by_value(__name__)

_SHAPE_KEYS = ["origin", "shape"]
# Maximum steps per side in the first pass, and the multiplier applied for each later pass.
_FIRST_REACH, _FURTHER = 32, 16
_STEPS_PER_COMPARISON = 1 << 19


def find_maximal_passages(docs: DataFrame, width: int) -> DataFrame:
    """Extend segments both ways while all their occurrences match, and deduplicate the passages.

    ``docs`` holds the segments (``stretches``) of each ``key``, built from ``width``-byte windows.
    Each output row is one occurrence: bytes ``start`` to ``end`` of document ``origin`` appear in
    document ``doc_id``, offset by ``shift`` bytes.
    """
    docs = store(docs, "stretches")
    max_steps = _FIRST_REACH
    passes = [_merge_spans(_extend_segments(docs, width, max_steps))]
    while not (open_spans := passes[-1].filter("open")).isEmpty():
        max_steps *= _FURTHER
        extended = _extend_segments(
            _select_seed_documents(docs, open_spans), width, max_steps
        )
        passes.append(_merge_spans(open_spans.unionByName(extended)))

    spans = union_all(passes).filter("NOT open")
    occurrences = _collect_occurrences(docs).join(
        force_sort_merge_join(spans), "signature"
    )
    occurrences = occurrences.select(
        *spans.columns, inline(arrays_zip("doc_id", "place"))
    )
    return occurrences.selectExpr(
        "origin", "start", "end", "doc_id", "place - seed AS shift"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans of the same shape, which all lie in a single document."""
    window = Window.partitionBy(*_SHAPE_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn("after_gap", col("start") > prev_max_end)
    numbered = flagged.withColumn("passage", count_if("after_gap").over(window))
    merged = numbered.groupBy(*_SHAPE_KEYS, "passage").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        every("open").alias("open"),
        F.min("seed").alias("seed"),
        min_by("signature", "seed").alias("signature"),
    )
    return store(merged.drop("passage"), "spans")


def _select_seed_documents(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Select documents with a seed segment of ``spans``, adding the seed indices as ``wanted``."""
    segments = docs.select(
        "key", posexplode("stretches.signature").alias("n", "signature")
    )
    seeds = segments.join(
        broadcast_if_small(spans.select("signature")), "signature", "left_semi"
    )
    seed_indices = materialize(
        seeds.groupBy("key").agg(expr("sort_array(collect_list(n)) AS wanted"))
    )
    return docs.join(broadcast_if_small(seed_indices, "size(wanted)"), "key")


def _extend_segments(docs: DataFrame, width: int, max_steps: int) -> DataFrame:
    """Extend each segment by up to ``max_steps`` per side, marking it ``open`` at that limit.

    ``seed`` is the start offset of the segment's first occurrence. If ``docs`` has a ``wanted``
    column, only the segments it lists are extended.
    """
    key_type = docs.schema["key"].dataType.simpleString()
    partials = docs.mapInArrow(
        lambda batches: (_summarize_segments(batch, max_steps) for batch in batches),
        f"signature binary, key {key_type}, start long, windows long, occurrences long, "
        "leftward array<long>, rightward array<long>",
    )
    sides = ("leftward", "rightward")
    aggregated = partials.repartition("signature").groupBy("signature", "windows")
    aggregated = aggregated.agg(
        expr("min(struct(key, start)) AS first"),
        expr("sum(occurrences) AS occurrences"),
        *(_common_prefix(F.min(side), F.max(side)).alias(side) for side in sides),
    )
    left, right = (
        f"aggregate({x}, 0L, (bytes, step) -> bytes + (step >> 8))" for x in sides
    )
    # A segment shared only between duplicates of the same row has a single occurrence.
    spans = aggregated.filter("occurrences > 1").selectExpr(
        "signature",
        "first.key AS origin",
        "first.start AS seed",
        f"first.start - {left} AS start",
        f"first.start + windows + {width - 1} + {right} AS end",
        f"greatest(size(leftward), size(rightward)) = {max_steps} AS open",
    )
    return with_relative_signature(spans, "seed")


def _summarize_segments(batch: pa.RecordBatch, max_steps: int) -> pa.RecordBatch:
    """Return each distinct segment's first occurrence and the steps all its occurrences share.

    A step packs a neighbour's window count into the high bits and the first byte it adds into the
    low 8 bits.
    """
    ids, versions = batch["key"].flatten()
    keys = pa.record_batch({"has_id": ids.is_valid(), "id": ids, "version": versions})
    batch = batch.take(
        pc.sort_indices(keys, [(x, "ascending") for x in keys.schema.names])
    )
    segments, rows = _flatten_lists(batch["stretches"])
    starts, windows = (
        segments.field(x).to_numpy().astype(np.int64) for x in ("start", "windows")
    )
    seed_indices = np.arange(len(rows))
    if "wanted" in batch.schema.names:
        local_indices, seed_rows = _flatten_lists(batch["wanted"])
        seed_indices = np.searchsorted(rows, seed_rows) + local_indices.to_numpy()
    signatures, order, sizes = _group_values(
        segments.field("signature").take(seed_indices)
    )
    members = seed_indices[order]
    first_idx = members[sizes_to_offsets(sizes)[:-1]]

    summary = {"signature": signatures, "key": batch["key"].take(rows[first_idx])}
    summary |= {
        "start": starts[first_idx],
        "windows": windows[first_idx],
        "occurrences": sizes,
    }
    _, run_lengths = find_runs(rows, starts - sizes_to_offsets(windows)[:-1])
    n_before = concat_ranges(np.zeros_like(run_lengths), run_lengths)
    n_after = np.repeat(run_lengths, run_lengths) - n_before - 1
    for side, direction, limits in (
        ("leftward", -1, n_before),
        ("rightward", 1, n_after),
    ):
        steps = windows << 8 | segments.field(side).to_numpy()
        summary[side] = _shared_steps(
            steps, direction, np.minimum(limits, max_steps), members, sizes
        )
    return pa.record_batch(summary)


def _shared_steps(
    steps: np.ndarray,
    direction: int,
    limits: np.ndarray,
    members: np.ndarray,
    sizes: np.ndarray,
) -> pa.ListArray:
    """Return the common step prefix of ``members`` grouped by ``sizes``, bounded by ``limits``."""
    offsets = sizes_to_offsets(sizes)[:-1]
    first_idx = members[offsets]
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    n_shared = np.minimum.reduceat(limits[members], offsets)
    n_comparisons = n_shared[group_ids]
    for chunk in slice_by_size(n_comparisons, _STEPS_PER_COMPARISON):
        group, member = (
            np.repeat(x[chunk], n_comparisons[chunk]) for x in (group_ids, members)
        )
        distance = concat_ranges(
            np.ones_like(n_comparisons[chunk]), n_comparisons[chunk]
        )
        mismatch = (
            steps[member + direction * distance]
            != steps[first_idx[group] + direction * distance]
        )
        np.minimum.at(n_shared, group[mismatch], distance[mismatch] - 1)
    step_idx = np.repeat(first_idx, n_shared) + direction * concat_ranges(
        np.ones_like(n_shared), n_shared
    )
    return to_list_array(steps[step_idx], sizes_to_offsets(n_shared))


def _collect_occurrences(docs: DataFrame) -> DataFrame:
    """Collect ``doc_id`` and start offset (``place``) arrays per ``signature`` in each batch."""

    def group_by_signature(batches: Batches) -> Batches:
        for batch in batches:
            signatures, rows = _flatten_lists(batch["signature"])
            distinct, order, sizes = _group_values(signatures)
            columns = batch["doc_id"].take(rows[order]), batch["start"].flatten().take(
                order
            )
            lists = (
                to_list_array(values, sizes_to_offsets(sizes)) for values in columns
            )
            yield pa.record_batch([distinct, *lists], ["signature", "doc_id", "place"])

    segments = docs.select("key.doc_id", "stretches.signature", "stretches.start")
    id_type = segments.schema["doc_id"].dataType.simpleString()
    return segments.mapInArrow(
        group_by_signature,
        f"signature binary, doc_id array<{id_type}>, place array<int>",
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list elements and the parent row index of each."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), lists.value_lengths().to_numpy()
    )


def _group_values(values: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct values, stable sort indices that group equal values, and value counts."""
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    return encoded.dictionary, np.argsort(codes, kind="stable"), np.bincount(codes)


def _common_prefix(left: Column, right: Column) -> Column:
    """Return the longest common prefix of two array columns."""
    matches = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return F.slice(
        left, 1, array_position(array_append(matches, False), False).cast("int") - 1
    )
