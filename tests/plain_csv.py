"""Character-by-character reference CSV parser used to verify the production parser."""

from typing import NamedTuple


class Record(NamedTuple):
    fields: list[str]
    raw: str
    is_stray: bool


def parse_records(text: str) -> list[Record]:
    """Return all non-blank records, including the header."""
    text = text.removeprefix("﻿") + "\n"
    pos = 0
    records = []
    while pos < len(text):
        start, fields, has_stray_quote = pos, [], False
        while True:
            value = ""
            if text[pos] == '"':
                value, pos, has_stray_quote = _parse_quoted_field(text, pos)
            while text[pos] not in ",\r\n":
                value, pos = value + text[pos], pos + 1
            fields.append(value)
            pos += 1
            if text[pos - 1] != ",":
                break
        if text[start : pos - 1].strip(" \t"):
            records.append(Record(fields, text[start : pos - 1], has_stray_quote))
    return records


def find_malformed_records(text: str) -> list[tuple]:
    """Return (number, error type, field count, header width, raw text) per malformed record."""
    header, *records = parse_records(text)
    errors, header_width = [], len(header.fields)
    for number, (fields, raw, has_stray_quote) in enumerate(records, start=1):
        if has_stray_quote or len(fields) != header_width:
            error_type = (
                "stray_quote"
                if has_stray_quote
                else "short" if len(fields) < header_width else "long"
            )
            errors.append((number, error_type, len(fields), header_width, raw))
    return errors


def _parse_quoted_field(text: str, open_pos: int) -> tuple[str, int, bool]:
    close_pos = line_end = open_pos + 1
    while text[line_end] not in "\r\n":
        line_end += 1
    while close_pos < len(text) and (
        text[close_pos] != '"' or text[close_pos + 1] == '"'
    ):
        close_pos += 2 if text[close_pos] == '"' else 1
    if close_pos == len(text) or (
        close_pos > line_end and text[close_pos + 1] not in ",\r\n"
    ):
        return text[open_pos + 1 : line_end].replace('""', '"'), line_end, True
    return text[open_pos + 1 : close_pos].replace('""', '"'), close_pos + 1, False
