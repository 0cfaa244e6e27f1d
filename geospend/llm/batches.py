"""Arrow and NumPy helpers for processing batches inside Spark tasks."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

# Bytes of text a task processes at a time. Intermediate arrays take about 30x as much memory.
_MAX_BATCH_BYTES = 1 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Match up to the end of the last word, falling back to the last UTF-8 character boundary.
_TEXT_CHUNK_PATTERN = re.compile(rb".*\S(?=\s)|.+(?=[^\x80-\xbf])|.+", re.DOTALL)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures it.

    By default a task holds several copies of a 64 MB batch, all outside the executor's heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(sizes):
        max_end = cumulative_sizes[start] - sizes[start] + limit
        stop = max(int(np.searchsorted(cumulative_sizes, max_end, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = _MAX_BATCH_BYTES
) -> Batches:
    """Split batches so that each holds at most ``max_bytes`` of a text column, or a single row.

    Python workers are reused across tasks, so Arrow's unused pool memory is released at the end.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for rows in slice_by_size(sizes, max_bytes):
            yield batch[rows]
    pa.default_memory_pool().release_unused()


def coalesce_batches(batches: Iterable[pa.RecordBatch], min_bytes: int) -> Batches:
    """Concatenate batches so that each, except the last, holds at least ``min_bytes``."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered = [*buffered, batch]
        buffered_bytes = buffered_bytes + batch.nbytes
        if buffered_bytes >= min_bytes:
            merged = pa.concat_batches(buffered)
            buffered = []
            buffered_bytes = 0
            yield merged
    if buffered:
        yield pa.concat_batches(buffered)


def chunk_texts(
    texts: pa.Array, max_bytes: int = _MAX_BATCH_BYTES
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Split non-null texts into chunks of at most ``max_bytes``, yielded with their row indices.

    A longer text is yielded on its own, as consecutive chunks that share its row index. These end
    at a word boundary, unless a single word is too long. Split points never depend on other texts.
    """
    data, offsets = flatten_bytes(texts)
    for rows in slice_by_size(np.diff(offsets), max_bytes):
        start = offsets[rows.start]
        end = offsets[rows.stop]
        if end - start <= max_bytes:
            yield np.arange(rows.start, rows.stop), texts[rows]
            continue
        while start < end:
            chunk = data[start:end]
            if len(chunk) > max_bytes:
                chunk = chunk[
                    : _TEXT_CHUNK_PATTERN.match(chunk[: max_bytes + 1].tobytes()).end()
                ]
            text = to_binary_array(chunk, np.array([0, len(chunk)])).view(pa.string())
            yield np.array([rows.start]), text
            start += len(chunk)
    pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str, min_rows: int = 1
) -> Batches:
    """Rebatch rows sorted by an integer key column so that no group spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[column].to_numpy()
        last_group_start = int(np.argmax(keys == keys[-1]))
        at_boundary = last_group_start > 0 or (
            buffered and buffered[-1][column][-1].as_py() != keys[0]
        )
        if at_boundary and last_group_start + sum(map(len, buffered)) >= min_rows:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = [batch[last_group_start:]]
        else:
            buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each value's index into them. Uses hashing, not sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
