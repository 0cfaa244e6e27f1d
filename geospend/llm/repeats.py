"""Exact substring deduplication with a partitioned, enhanced suffix array.

Texts are split into fragments and partitioned by anchor to co-locate equal passages. Identical
fragments are counted and deduplicated, so even a passage shared by a third of the corpus adds only
one row to its task. Each task then builds a suffix array over its anchors' fragments and scans it
for maximal repeats.

Fragments are shorter than ``2 * min_bytes``, so a longer passage is found as a chain of
overlapping repeats. Removal uses the chain directly; reporting merges it into the full passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    get,
    inline,
    length,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from geospend.frames import broadcast_if_small, let, force_sort_merge_join
from geospend.llm.batches import (
    Batches,
    flatten_bytes,
    slice_by_size,
    find_runs,
    rebatch_by_group,
)
from geospend.llm.documents import corpus_bytes, select_keyed_texts
from geospend.llm.fragments import find_repeated_fragments
from geospend.llm.passages import find_maximal_passages
from geospend.llm.stretches import (
    PARTS_SCHEMA,
    build_document_segments,
    pack_fragment_parts,
    compute_fragment_signatures,
)
from geospend.llm.suffix_array import Repeats, find_maximal_repeats, window_counts
from geospend.workspace import materialize, pickle_module_by_value, store

pickle_module_by_value(__name__)

MIN_BYTES = 100
FRAGMENTS_PER_ANCHOR = 20_000

_WINDOWS_PER_PIECE = 64 << 10
_FRAGMENTS_PER_ARRAY = 2_000


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    fragments_per_anchor: int = FRAGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove repeated passages, keeping the first occurrence.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is in a substring of ``min_bytes`` that also starts
    earlier, either in a document with a smaller id or in the same document. Matches may overlap,
    never cross documents, and are computed on the original input. Spans are maximal, with ``start``
    and an exclusive ``end``; they may split a multibyte character, so ``kept`` is binary.

    Null text is treated as empty, and long texts are searched in overlapping chunks. Null ids sort
    first, different texts with the same id are ordered by hash, and duplicate rows count as one
    document and all get its result. Empty input returns no rows, and other columns are ignored.
    ``fragments_per_anchor`` bounds per-task memory and does not affect the result.
    """

    def find_removal_spans(batches: Batches) -> Batches:
        for fragments, offsets, repeat_batches in _scan_repeats(batches, min_bytes):
            all_ends, later_ends = np.zeros((2, offsets[-1]), np.int64)
            for repeats in repeat_batches:
                ends = repeats.positions + repeats.each(repeats.lengths)
                is_later = repeats.positions > repeats.each(repeats.first_positions())
                np.maximum.at(all_ends, repeats.positions, ends)
                np.maximum.at(later_ends, repeats.positions[is_later], ends[is_later])
            # Only the earliest copy of a fragment can contain a repeat's first occurrence.
            for in_first, max_ends in ((True, later_ends), (False, all_ends)):
                spans = _build_fragment_spans(
                    fragments, offsets, *_merge_overlaps(max_ends)
                )
                yield spans.append_column("in_first", pa.repeat(in_first, len(spans)))

    candidates = _find_candidate_fragments(docs, min_bytes, fragments_per_anchor)
    matches = _map_distinct_fragments(
        candidates, find_removal_spans, "in_first boolean"
    )
    matches = matches.filter(
        col("in_first") == (struct("key", "start") == col("first"))
    )
    doc_spans = matches.groupBy("key").agg(
        expr("sort_array(collect_set(struct(start + offset AS at, length))) AS covers")
    )
    removed = store(
        doc_spans.select("key", _union_spans(col("covers")).alias("removed")), "removed"
    )

    texts = select_keyed_texts(docs).join(force_sort_merge_join(removed), "key", "left")
    texts = texts.withColumn("removed", coalesce("removed", array()))
    return texts.select(
        "key.doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "removed",
        _remove_spans(col("text").cast("binary"), col("removed")).alias("kept"),
    )


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    fragments_per_anchor: int = FRAGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return all occurrences of maximal repeats: ``group``, ``doc_id``, ``start`` and ``length``.

    Every substring of ``min_bytes`` that occurs at least twice has one group: the longest enclosing
    passage shared by all its occurrences, with no length limit. Other maximal repeats are only
    combinations of these, and omitting them keeps the output linear in the corpus size.

    ``group`` is a struct identifying the passage's first occurrence by ``doc_id``, ``version`` (a
    hash of that text), ``start`` and ``length``. :func:`remove_repeats` removes exactly the other
    occurrences and handles edge cases the same way. Duplicate input rows are reported once.
    """

    def extract_parts(batches: Batches) -> Batches:
        for fragments, _, repeat_batches in _scan_repeats(batches, min_bytes):
            counts = window_counts(*flatten_bytes(fragments["data"]), min_bytes)
            for repeats in repeat_batches:
                if len((own_parts := repeats.own_parts(counts, min_bytes)).sizes):
                    yield pack_fragment_parts(fragments, own_parts, min_bytes)

    candidates = _find_candidate_fragments(docs, min_bytes, fragments_per_anchor)
    fragment_parts = store(
        compute_fragment_signatures(candidates).mapInArrow(extract_parts, PARTS_SCHEMA),
        "parts",
    )
    parts = candidates.drop("data").join(
        force_sort_merge_join(fragment_parts), ["anchor", "digest"]
    )
    return find_maximal_passages(build_document_segments(parts), min_bytes).selectExpr(
        "struct(origin.*, start, end - start AS length) AS group",
        "doc_id",
        "start + shift AS start",
        "end - start AS length",
    )


def _find_candidate_fragments(
    docs: DataFrame, min_bytes: int, fragments_per_anchor: int
) -> DataFrame:
    """Return all occurrences of fragments that may contain a repeat, splitting skewed anchors.

    A frequent line anchors one distinct fragment for each context it appears in. To limit distinct
    fragments per anchor, these are split again into single windows, each its own anchor.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")

    def split_into_chunks(data: Column) -> Column:
        size = _WINDOWS_PER_PIECE + min_bytes - 1
        starts = sequence(lit(0), length(data) - min_bytes, lit(_WINDOWS_PER_PIECE))
        return transform(
            starts,
            lambda i: struct(
                i.alias("start"), substring(data, i + 1, size).alias("data")
            ),
        )

    texts = select_keyed_texts(docs).filter(octet_length("text") >= min_bytes)
    chunks = texts.select(
        "key", inline(let(col("text").cast("binary"), split_into_chunks))
    )
    fragments = find_repeated_fragments(
        chunks, corpus_bytes(docs), min_bytes, max(min_bytes // 3, 1)
    )

    anchor_counts = fragments.groupBy("anchor").agg(
        count_distinct("digest").alias("different"), count("*").alias("copies")
    )
    skewed_anchors = materialize(
        anchor_counts.filter(col("different") > fragments_per_anchor)
    )
    n_skewed = skewed_anchors.select(F.sum("copies")).first()[0]
    if not n_skewed:
        return fragments
    skewed_anchors = broadcast_if_small(skewed_anchors)
    skewed = fragments.join(skewed_anchors, "anchor", "left_semi").select(
        "key", "start", "data"
    )
    windows = find_repeated_fragments(
        skewed, n_skewed * min_bytes, min_bytes, anchor_bytes=min_bytes
    )
    return fragments.join(skewed_anchors, "anchor", "left_anti").unionByName(windows)


def _map_distinct_fragments(
    fragments: DataFrame, map_fn, extra_schema: str
) -> DataFrame:
    """Apply ``map_fn`` to the distinct fragments and join its output back to every occurrence."""
    location = struct("key", "start")
    distinct = fragments.groupBy("anchor", "digest", "data").agg(
        F.min(location).alias("first"),
        (F.min(location) != F.max(location)).alias("doubled"),
    )
    schema = f"anchor long, digest long, first {_location_type(fragments)}, offset long, length long"
    # Store the result to release the largest shuffle (all occurrences) before later shuffles start.
    distinct = store(distinct, "distinct-fragments")
    partitioned = distinct.repartition("anchor").sortWithinPartitions("anchor", "first")
    mapped = partitioned.mapInArrow(map_fn, f"{schema}, {extra_schema}")
    return fragments.drop("data").join(
        force_sort_merge_join(mapped), ["anchor", "digest"]
    )


def _scan_repeats(
    batches: Batches, min_bytes: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Iterator[Repeats]]]:
    """Yield fragments, their byte offsets and their repeats in batches that never split an anchor.

    Each anchor's fragments and their positions keep the input order.
    """
    for batch in rebatch_by_group(batches, "anchor"):
        starts, sizes = find_runs(batch["anchor"].to_numpy())
        for anchor_slice in slice_by_size(sizes, _FRAGMENTS_PER_ARRAY):
            fragments = batch.slice(
                starts[anchor_slice.start], sizes[anchor_slice].sum()
            )
            data, offsets = flatten_bytes(fragments["data"])
            is_duplicated = np.asarray(fragments["doubled"])
            yield fragments, offsets, find_maximal_repeats(
                data, offsets, is_duplicated, min_bytes
            )


def _merge_overlaps(max_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans ``[i, max_ends[i])`` and return their starts and lengths."""
    starts = np.flatnonzero(max_ends)
    ends = np.maximum.accumulate(max_ends[starts])
    is_new_span = starts >= np.append(0, ends[:-1])[: len(starts)]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)] - starts[is_new_span]


def _build_fragment_spans(
    fragments: pa.RecordBatch,
    offsets: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    spans = fragments.select(["anchor", "digest", "first"]).take(row_indices)
    spans = spans.append_column("offset", pa.array(positions - offsets[row_indices]))
    return spans.append_column("length", pa.array(lengths))


def _location_type(fragments: DataFrame) -> str:
    return fragments.select("key", "start").schema.simpleString()


def _union_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent.

    With starts and ends sorted separately, a new span begins when a start exceeds the previous end.
    """

    def merge(starts: Column, ends: Column) -> Column:
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        last_index = F.size(ends) - 1
        new_ends = F.filter(
            ends, lambda end, i: (i == last_index) | (get(starts, i + 1) > end)
        )
        return zip_with(
            new_starts, new_ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
        )

    ends = sort_array(transform(spans, lambda span: span["at"] + span["length"]))
    return let(
        spans["at"],
        lambda starts: let(ends, lambda sorted_ends: merge(starts, sorted_ends)),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``. String/binary casts do not validate or alter bytes."""

    def concat_gaps(content: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = array_append(spans["start"], length(content).cast("long"))
        gaps = zip_with(starts, ends, lambda a, b: substring(content, a + 1, b - a))
        gaps = gaps.cast("array<string>")
        return array_join(gaps, "").cast("binary")

    return let(data, concat_gaps)
