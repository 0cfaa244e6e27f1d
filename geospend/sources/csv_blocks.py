"""Parse a stream of delimited text block by block within a task, with no record length limit.

A quote can only open at the start of a field, and the next unescaped (undoubled) quote closes it.
An opening quote is *stray* if it is never closed, or if the closing quote is on a later line and
does not end its field, as when it actually opens a field in another record. The record then ends
on the stray quote's line, and parsing resumes on the next line.

Every record is returned, truncated or padded to the requested columns. Records with a stray quote
or the wrong number of fields are also reported. Malformed input never raises: invalid UTF-8 bytes
become the replacement character.
"""

import codecs
import csv
import re
import sys
from collections.abc import Collection, Iterator, Sequence
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.csv

from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_BYTES = 4 << 20

_LINE_END = re.compile(rb"[\r\n]")
_UP_TO_UNESCAPED_QUOTE = re.compile(rb'(?:[^"]++|"")*+')


class MalformedRecord(NamedTuple):
    """A record that has a ``stray_quote`` or is too ``short`` or ``long``, with its raw text.

    Records are numbered from 1, excluding the header and blank lines.
    """

    record_no: int
    fault: str
    fields: int
    header_fields: int
    raw: str


class RecordBlock(NamedTuple):
    """A batch of consecutive records and their parse errors."""

    rows: pa.RecordBatch
    faults: list[MalformedRecord]


class QuotePatterns:
    """Regular expressions that implement the quoting rules for a given separator."""

    def __init__(self, separator: str):
        self._separator = re.escape(separator.encode())
        self._field_ends = (separator.encode(), b"\r", b"\n", b"")
        single_line = (
            rb'[^"\r\n]++|(?<=[^%s\r\n])"|"(?:[^"\r\n]++|"")*+"' % self._separator
        )
        multiline = rb'"%s"(?=[%s\r\n])' % (
            _UP_TO_UNESCAPED_QUOTE.pattern,
            self._separator,
        )
        self._line = rb"(?:%s)*+" % single_line
        # Matches a record up to its line ending, or up to a quote that is not properly closed.
        self.fields = re.compile(rb"(?:%s|%s)*+" % (single_line, multiline))
        self.one_record = re.compile(rb"(?:%s[\r\n])?" % self.fields.pattern)

    def records(self, exclude: re.Pattern | None = None) -> re.Pattern:
        """Build a pattern for complete, properly quoted records.

        Matching stops at a multiline record that matches ``exclude``.
        """
        record_pattern = self.fields.pattern
        if exclude:
            record_pattern = rb"(?:%s|(?!%s)%s)" % (
                self._line,
                exclude.pattern,
                record_pattern,
            )
        return re.compile(rb"(?:%s[\r\n])*+" % record_pattern)

    def two_full_lines(self, num_fields: int) -> re.Pattern:
        """Build a pattern for two lines that each have enough separators for ``num_fields``."""
        field_pattern = rb"[^%s\r\n]*+%s" % (self._separator, self._separator)
        return re.compile(
            rb"(?:(?:%s){%d}[^\r\n]*+[\r\n]++){2}" % (field_pattern, num_fields - 1)
        )

    def ends_field(self, next_byte: bytes) -> bool:
        """Return whether the byte after a closing quote (empty at end of input) ends a field."""
        return next_byte in self._field_ends

    def would_close(self, lines: bytes) -> bool | None:
        """Return whether complete ``lines`` properly close an earlier quote; None if still open."""
        quote_pos = _UP_TO_UNESCAPED_QUOTE.match(lines).end()
        return (
            None
            if quote_pos == len(lines)
            else self.ends_field(lines[quote_pos + 1 : quote_pos + 2])
        )

    def leaves_open(self, lines: bytes) -> bool:
        """Return whether complete ``lines``, starting at a record boundary, end inside a quote."""
        valid_pattern = self.records()
        start = 0
        lines = lines + b"\n"
        while True:
            quote_pos = self.fields.match(
                lines, valid_pattern.match(lines, start).end()
            ).end()
            if quote_pos == len(lines):
                return False
            if _UP_TO_UNESCAPED_QUOTE.match(lines, quote_pos + 1).end() == len(lines):
                return True
            start = _LINE_END.search(lines, quote_pos).end()


class CsvBlockReader:
    """Reads records from a seekable ``stream``, for the next ``size`` bytes or until EOF.

    If a quote stays open for a whole block, the reader looks ahead without buffering the text.
    Where seeking backward is expensive, as in a compressed stream, pass a second stream over the
    same data as ``scout`` for the lookahead.
    """

    def __init__(
        self,
        stream: BinaryIO,
        separator: str = ",",
        size: int = sys.maxsize,
        block_bytes: int = BLOCK_BYTES,
        scout: BinaryIO | None = None,
    ):
        self._stream = stream
        self._scout = stream if scout is None else scout
        self._separator = separator
        self._syntax = QuotePatterns(separator)
        self._block_bytes = block_bytes
        self._end = stream.tell() + size
        self._text = b""
        self._start = 0
        self._is_complete = False
        self._lone_quote_ahead = -1
        self._it_ends_a_field = False
        if stream.tell() == 0:
            self._text = self._read(stream, len(codecs.BOM_UTF8)).removeprefix(
                codecs.BOM_UTF8
            )

    def header(self) -> list[str]:
        """Consume the first non-blank record and return its fields."""
        for record, has_stray_quote in self._pieces(self._syntax.one_record):
            if record.strip(b" \t\r\n"):
                return self._split(
                    (record + b'"' if has_stray_quote else record[:-1]).decode()
                )
        return []

    def records(
        self,
        header: Sequence[str],
        columns: Sequence[str],
        null_values: Sequence[str],
        use_field_count: bool = False,
    ) -> Iterator[RecordBlock]:
        """Yield ``columns`` for all remaining records. Missing columns and fields are null.

        A stray quote can pair with an unescaped quote that happens to end a field, such as an inch
        mark. ``use_field_count`` detects this too: a quote left open on a record's first line is
        stray if that line and the next each have at least as many separators as the header. This
        heuristic suits wide files, where free text does not contain that many.
        """
        check_field_count = use_field_count and len(header) > 1
        full_lines_pattern = (
            self._syntax.two_full_lines(len(header)) if check_field_count else None
        )
        record_offset = 0
        for block, repaired_ends in self._repaired(
            self._syntax.records(full_lines_pattern), full_lines_pattern
        ):
            table, ragged_records = self._parse(block, header, columns, null_values)
            errors = self._faults(
                block, repaired_ends, ragged_records, record_offset, len(header)
            )
            record_offset += len(table)
            if len(table):
                yield RecordBlock(table.combine_chunks().to_batches()[0], errors)

    def _repaired(
        self, valid_pattern: re.Pattern, full_lines_pattern: re.Pattern | None
    ) -> Iterator[tuple[bytes, set[int]]]:
        """Yield record blocks with stray quotes closed, and the end offsets of repaired records."""
        block, repaired_ends = bytearray(), set()
        for chunk, has_stray_quote in self._pieces(valid_pattern, full_lines_pattern):
            block += chunk
            if has_stray_quote:
                block += b'"\n'
                repaired_ends.add(len(block) - 1)
            if 2 * len(block) > self._block_bytes:
                yield bytes(block), repaired_ends
                block, repaired_ends = bytearray(), set()
        if block:
            yield bytes(block), repaired_ends

    def _pieces(
        self, valid_pattern: re.Pattern, full_lines_pattern: re.Pattern | None = None
    ) -> Iterator[tuple[bytes, bool]]:
        """Yield ``(chunk, has_stray_quote)`` pairs.

        A chunk is a run of properly quoted records, or one stray-quote record with no line ending.
        """
        while True:
            start = self._start
            if (end := valid_pattern.match(self._text, start).end()) > start:
                self._start = end
                yield _as_utf8(self._text[start:end]), False
            elif end := self._end_of_stray_line(full_lines_pattern):
                self._start = end + 1
                yield _as_utf8(self._text[start:end]), True
            elif self._is_complete:
                return
            else:
                # Doubling the buffer keeps the total scan time for a long record linear.
                data = self._read(
                    self._stream, max(self._block_bytes, len(self._text) - start)
                )
                self._text, self._start = self._text[start:] + (data or b"\n"), 0
                self._is_complete = not data

    def _end_of_stray_line(self, full_lines_pattern: re.Pattern | None) -> int | None:
        """Return where the next record ends if it has a stray quote, or None if it needs more data."""
        text = self._text
        if full_lines_pattern and full_lines_pattern.match(text, self._start):
            return _LINE_END.search(text, self._start).start()
        quote_pos = self._syntax.fields.match(text, self._start).end()
        if not (line_end := _LINE_END.search(text, quote_pos)):
            return None
        unread_bytes = (
            len(text) - _UP_TO_UNESCAPED_QUOTE.match(text, quote_pos + 1).end()
        )
        spans_block = len(text) - quote_pos >= self._block_bytes
        if (
            unread_bytes > 1
            or self._is_complete
            or (spans_block and not self._closes_later(unread_bytes))
        ):
            return line_end.start()
        return None

    def _closes_later(self, unread_bytes: int) -> bool:
        """Return whether the next unescaped quote ends a field.

        The lookahead starts ``unread_bytes`` before the end of the buffer.
        """
        resume_pos = self._stream.tell()
        if self._lone_quote_ahead < resume_pos - unread_bytes:
            self._scout.seek(resume_pos - unread_bytes)
            tail = b""
            while len(tail) < 2 and (
                data := self._read(self._scout, self._block_bytes)
            ):
                tail += data
                tail = tail[_UP_TO_UNESCAPED_QUOTE.match(tail).end() :]
            self._lone_quote_ahead = self._scout.tell() - len(tail)
            self._it_ends_a_field = bool(tail) and self._syntax.ends_field(tail[1:2])
            self._stream.seek(resume_pos)
        return self._it_ends_a_field

    def _read(self, stream: BinaryIO, size: int) -> bytes:
        return stream.read(min(size, self._end - stream.tell()))

    def _parse(
        self,
        block: bytes,
        header: Sequence[str],
        columns: Sequence[str],
        null_values: Sequence[str],
    ) -> tuple[pa.Table, set[bytes]]:
        """Return a block's parsed rows and the raw text of those with the wrong field count."""
        padded_rows: list[dict] = []
        ragged_records: set[bytes] = set()

        def handle_invalid_row(row: pa.csv.InvalidRow) -> str:
            if row.text.strip(" \t"):
                # Reverse so that the first of any duplicate column names is used, as in Arrow.
                fields = reversed(list(zip(header, self._split(row.text))))
                padded_rows.append(
                    {
                        name: None if value in null_values else value
                        for name, value in fields
                    }
                )
                ragged_records.add(row.text.encode())
            return "skip"

        if len(header) == 1:
            block = b"".join(
                record[0] + b"\n" for record in self._without_blanks(block)
            )
        # Prepend a blank line so Arrow does not treat the leading bytes as a byte order mark.
        table = pa.csv.read_csv(
            pa.BufferReader(b"\n" + block),
            pa.csv.ReadOptions(
                column_names=header, block_size=len(block) + 2, use_threads=False
            ),
            pa.csv.ParseOptions(
                delimiter=self._separator,
                newlines_in_values=True,
                invalid_row_handler=handle_invalid_row,
            ),
            pa.csv.ConvertOptions(
                column_types=dict.fromkeys(columns, pa.string()),
                include_columns=columns,
                include_missing_columns=True,
                null_values=null_values,
                strings_can_be_null=True,
            ),
        )
        if padded_rows:
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(padded_rows, table.schema)]
            )
        return table, ragged_records

    def _faults(
        self,
        block: bytes,
        repaired_ends: Collection[int],
        ragged_records: set[bytes],
        record_offset: int,
        expected_fields: int,
    ) -> list[MalformedRecord]:
        errors = []
        candidates = (
            self._without_blanks(block) if repaired_ends or ragged_records else ()
        )
        for record_no, record in enumerate(candidates, start=record_offset + 1):
            if (has_stray_quote := record.end() in repaired_ends) or record[
                0
            ] in ragged_records:
                text = record[0].decode()
                num_fields = len(self._split(text))
                error_type = (
                    "stray_quote"
                    if has_stray_quote
                    else "short" if num_fields < expected_fields else "long"
                )
                errors.append(
                    MalformedRecord(
                        record_no,
                        error_type,
                        num_fields,
                        expected_fields,
                        text[:-1] if has_stray_quote else text,
                    )
                )
        return errors

    def _without_blanks(self, block: bytes) -> Iterator[re.Match]:
        return (
            record
            for record in self._syntax.fields.finditer(block)
            if record[0].strip(b" \t")
        )

    def _split(self, record: str) -> list[str]:
        csv.field_size_limit(sys.maxsize)
        return next(csv.reader([record], delimiter=self._separator))


def _as_utf8(text: bytes) -> bytes:
    return text if text.isascii() else text.decode(errors="replace").encode()
