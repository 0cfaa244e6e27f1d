"""Read ZIP archives inside Spark tasks. Large members are streamed, not held in memory."""

import contextlib
import io
import lzma
import struct
import zipfile
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

from geospend.sources.csv_blocks import BLOCK_BYTES, RecordBlock, CsvBlockReader
from geospend.sources.task_files import open_file
from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

_SMALL_ARCHIVE_BYTES = 1 << 20
_SMALL_MEMBER_BYTES = 32 << 20

# Errors that zipfile and its decompressors raise for corrupt, encrypted or unsupported archives.
_DECOMPRESSION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class CorruptArchiveError(Exception):
    """Raised when an archive or member cannot be decompressed. Not retryable."""


class StorageError(Exception):
    """Raised when an archive cannot be read from storage. Fails the task so Spark retries it."""


@dataclass(frozen=True)
class MemberLayout:
    """Specifies which archive members contain records and which columns to read.

    With ``trust_width``, the field count of each line is also used to detect stray quotes.
    """

    columns: tuple[str, ...]
    suffix: str = ".csv"
    separator: str = ","
    null_values: tuple[str, ...] = ("",)
    trust_width: bool = False

    def wants(self, member: zipfile.ZipInfo) -> bool:
        """Return whether the member's lowercased file name ends with ``suffix``."""
        return member.filename.lower().endswith(self.suffix)


class _ErrorTranslatingFile:
    """File wrapper that re-raises read errors of the types in ``kinds`` as ``label``."""

    def __init__(
        self, file, kinds: tuple[type[Exception], ...], label: type[Exception]
    ):
        self._file = file
        self._kinds = kinds
        self._label = label
        self.tell = file.tell
        self.seekable = file.seekable

    def read(self, size: int | None = None) -> bytes:
        with _translate_errors(self._kinds, self._label):
            return self._file.read(size)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)


@contextlib.contextmanager
def open_archive(uri: str) -> Iterator[zipfile.ZipFile]:
    """Open a local or remote archive, using one request if it is small and range reads if not."""
    with open_file(uri) as file:
        wrapped_file = _ErrorTranslatingFile(file, (OSError,), StorageError)
        source = (
            io.BytesIO(wrapped_file.read())
            if file.size() <= _SMALL_ARCHIVE_BYTES
            else wrapped_file
        )
        with _translate_errors(_DECOMPRESSION_ERRORS, CorruptArchiveError):
            archive = zipfile.ZipFile(source)
        with archive:
            yield archive


class MemberReader:
    """Single-pass reader for a member. ``counts`` is complete once :meth:`records` is exhausted."""

    def __init__(
        self, archive: zipfile.ZipFile, member: zipfile.ZipInfo, layout: MemberLayout
    ):
        self._archive = archive
        self._member = member
        self._layout = layout
        self.counts: dict[str, int] = {}

    def records(self) -> Iterator[RecordBlock]:
        """Yield record blocks. If no requested column is present, produce no blocks or counts.

        Raises :class:`CorruptArchiveError` before the first block if decompression or checksum
        verification fails.
        """
        layout = self._layout
        with self._verified() as (stream, lookahead):
            reader = CsvBlockReader(stream, layout.separator, scout=lookahead)
            header = reader.header()
            missing_count = len(set(layout.columns) - set(header))
            if missing_count == len(layout.columns):
                return
            record_count, null_count, error_counts = 0, 0, Counter()
            blocks = reader.records(
                header, layout.columns, layout.null_values, layout.trust_width
            )
            for block in blocks:
                record_count += len(block.rows)
                null_count += sum(column.null_count for column in block.rows.columns)
                error_counts.update(error.fault for error in block.faults)
                yield block
        self.counts = {
            "records": record_count,
            "missing_columns": missing_count,
            "null_values": null_count,
            "stray_quotes": error_counts["stray_quote"],
            "short_records": error_counts["short"],
            "long_records": error_counts["long"],
        }

    @contextlib.contextmanager
    def _verified(self) -> Iterator[tuple[BinaryIO, BinaryIO | None]]:
        """Verify the member's checksum, then yield a data stream and an optional lookahead stream.

        The checksum is only verified at the end, so a large member is decompressed twice. That is
        cheap relative to parsing, and far cheaper than writing its records and rolling them back.
        """
        with self._unpacked(CorruptArchiveError) as stream:
            content = stream.read(_SMALL_MEMBER_BYTES)
            while stream.read(BLOCK_BYTES):
                content = None
        if content is not None:
            yield io.BytesIO(content), None
            return
        with self._unpacked(StorageError) as stream, self._unpacked(
            StorageError
        ) as lookahead:
            yield stream, lookahead

    @contextlib.contextmanager
    def _unpacked(self, error_type: type[Exception]) -> Iterator[_ErrorTranslatingFile]:
        with _translate_errors(_DECOMPRESSION_ERRORS, error_type):
            stream = self._archive.open(self._member)
        with stream:
            yield _ErrorTranslatingFile(stream, _DECOMPRESSION_ERRORS, error_type)


@contextlib.contextmanager
def _translate_errors(
    kinds: tuple[type[Exception], ...], label: type[Exception]
) -> Iterator[None]:
    try:
        yield
    except kinds as error:
        raise label(str(error)) from error
