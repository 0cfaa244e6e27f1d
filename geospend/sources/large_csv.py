"""Parallel reader for CSV files whose fields may contain line breaks.

Spark reads a multiline CSV file in a single task, because a newline may fall inside quotes. But a
line can only start in one of two states: inside or outside quotes. Each task computes its split's
final quote state for both cases, and whether the split would validly close an earlier quote.
Combining the results in order identifies stray quotes, and thus which splits start on a record
boundary.
"""

import codecs
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from geospend.schemas import text_schema
from geospend.sources.csv_blocks import CsvBlockReader, QuotePatterns
from geospend.sources.files import resolve_read_path
from geospend.sources.folders import list_files, stage_inaccessible_files
from geospend.sources.task_files import is_accessible, open_file
from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

SPLIT_BYTES = 32 << 20

_LINE_SEARCH_BYTES = 64 << 10
_DATA_FILE_FILTER = "bytes > 0 AND path NOT RLIKE '(^|/)[_.]'"


def read_large_csv(
    spark: SparkSession, path: str, separator: str = ",", split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read uncompressed UTF-8 CSV files with a header into string columns.

    Empty and missing fields become null. The first file defines the columns, and every file must
    contain all of them, in any order.
    """
    listing = spark.read.format("binaryFile").load(resolve_read_path(spark, path))
    files = sorted(listing.select("path", "length").collect())
    if files and not is_accessible(files[0].path):
        listing = stage_inaccessible_files(
            list_files(spark, resolve_read_path(spark, path)).filter(_DATA_FILE_FILTER)
        )
        files = [
            file[1:]
            for file in sorted(listing.select("path", "uri", "bytes").collect())
        ]
    columns = list(dict.fromkeys(_read_header(files[0][0], separator))) if files else []
    if not columns:
        raise ValueError(f"{path} holds no CSV file with a header")

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, start, end in _iter_rows(batches):
            with open_file(uri) as file:
                file.seek(start)
                reader = CsvBlockReader(file, separator, size=end - start)
                header = _read_header(uri, separator) if start else reader.header()
                if not set(columns) <= set(header):
                    raise ValueError(
                        f"{uri} has the columns {header} instead of {columns}"
                    )
                for block in reader.records(header, columns, null_values=[""]):
                    yield block.rows.rename_columns(positional_names)

    positional_names = [f"field_{i}" for i in range(len(columns))]
    splits_df = _tasks(spark, _compute_splits(spark, files, separator, split_bytes))
    return splits_df.mapInArrow(read_splits, text_schema(positional_names)).toDF(
        *columns
    )


def _compute_splits(
    spark: SparkSession, files: list[tuple[str, int]], separator: str, split_bytes: int
) -> list[tuple[str, int, int]]:
    """Split files into record-aligned byte ranges. Collects one small row per range."""

    def scan_quote_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uri, start, end in _iter_rows(batches):
            with open_file(uri) as file:
                start, end = _find_next_line_start(file, start), _find_next_line_start(
                    file, end
                )
                lines = file.read_at(end - start, start)
            lines = lines if start else lines.removeprefix(codecs.BOM_UTF8)
            patterns = QuotePatterns(separator)
            ends_in_quotes = [
                patterns.leaves_open(prefix + lines) for prefix in (b"", b'"\n')
            ]
            quote_states = [[patterns.would_close(lines), *ends_in_quotes]]
            yield pa.record_batch(
                {"uri": [uri], "span": [[start, end]], "answers": quote_states}
            )

    boundaries = {uri: {0, size} for uri, size in files}
    splits = [
        (uri, start, end)
        for uri, size in files
        if size > split_bytes
        for start, end in itertools.pairwise([*range(0, size, split_bytes), size])
    ]
    schema = "uri string, span array<long>, answers array<boolean>"
    scanned = (
        sorted(_tasks(spark, splits).mapInArrow(scan_quote_states, schema).collect())
        if splits
        else []
    )
    for uri, file_splits in itertools.groupby(scanned, lambda split: split.uri):
        pending: list[int] = []
        for _, (_, end), (closes_quote, *ends_in_quotes) in file_splits:
            if pending and closes_quote is None:
                pending.append(end)
                continue
            in_quotes = bool(pending and closes_quote)
            boundaries[uri].update(
                () if in_quotes else pending, () if ends_in_quotes[in_quotes] else [end]
            )
            pending = [end] if ends_in_quotes[in_quotes] else []
        boundaries[uri].update(pending)
    return [
        (uri, *span)
        for uri in boundaries
        for span in itertools.pairwise(sorted(boundaries[uri]))
    ]


def _tasks(spark: SparkSession, ranges: list[tuple[str, int, int]]) -> DataFrame:
    table = pa.table(
        [*zip(*ranges), range(len(ranges))], names=["uri", "start", "end", "task"]
    )
    ranges_df = spark.createDataFrame(
        table, "uri string, start long, end long, task int"
    )
    return ranges_df.repartitionById(len(ranges), "task").drop("task")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (tuple(row.values()) for batch in batches for row in batch.to_pylist())


def _read_header(uri: str, separator: str) -> list[str]:
    with open_file(uri) as file:
        return CsvBlockReader(file, separator, block_bytes=_LINE_SEARCH_BYTES).header()


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the start of the first line after ``offset``. Offset 0 is returned unchanged."""
    while offset and (chunk := file.read_at(_LINE_SEARCH_BYTES, offset)):
        if b"\n" in chunk:
            return offset + chunk.index(b"\n") + 1
        offset += len(chunk)
    return offset
