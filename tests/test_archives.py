"""Tests for zipped CSV parsing and the archive jobs. All corrupt files are synthetic."""

import csv
import io
import json
import random
import re
import zipfile
from datetime import date

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, length, spark_partition_id

from geospend.jobs.downloads import plan_downloads
from geospend.jobs.intake import quarantine_records, read_parse_metadata
from geospend.jobs.master import build_master, cast_transactions
from geospend.schemas import MASTER_COLUMNS, TRANSACTION_KEY
from geospend.sources import archives, zip_members
from geospend.sources.csv_blocks import BLOCK_BYTES, CsvBlockReader
from geospend.sources.delimited import read_delimited
from geospend.sources.folders import list_files
from geospend.sources.large_csv import read_large_csv
from geospend.sources.listings import parse_listing_entries, read_listings
from geospend.sources.tables import read_table, table_last_modified
from geospend.sources.zip_members import MemberLayout, MemberReader
from tests.builders import (
    action,
    actions,
    csv_text,
    simulate_uncommitted_write,
    table,
    collect_sorted,
    write_zip,
)
from tests.comparison import executed_plan
from tests.plain_csv import find_malformed_records, parse_records

LAYOUT = MemberLayout(("a", "b"), null_values=archives.NULL_TOKENS)


def parse_text(
    content: str | bytes, block_bytes: int = BLOCK_BYTES, trust_width: bool = False
) -> tuple[list[tuple], list[tuple]]:
    """Parse CSV content and return the sorted rows and any parse errors."""
    stream = io.BytesIO(content.encode() if isinstance(content, str) else content)
    reader = CsvBlockReader(stream, block_bytes=block_bytes)
    blocks = list(
        reader.records(reader.header(), LAYOUT.columns, LAYOUT.null_values, trust_width)
    )
    rows = [row for block in blocks for row in zip(*block.rows.to_pydict().values())]
    return sorted(rows, key=repr), [error for block in blocks for error in block.faults]


def reference_rows(text: str) -> list[tuple]:
    padded = ([*record.fields, ""][:2] for record in parse_records(text)[1:])
    return sorted((tuple(field or None for field in row) for row in padded), key=repr)


def parse_rows(content: str | bytes, block_bytes: int = BLOCK_BYTES) -> list[tuple]:
    return parse_text(content, block_bytes)[0]


def parse_folder(spark, folder) -> archives.ParsedMembers:
    members = archives.list_members(archives.list_archives(spark, str(folder)), LAYOUT)
    return archives.parse_members(members, LAYOUT)


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ("b,x,a\r\n1,2,03\r\n", [("03", "1")]),
        ('\ufeff"a",b\n"x\r\ny","q""\\"\n', [("x\r\ny", 'q"\\')]),
        ('a,b\nN/A,"NULL"\n n/a,""\n', [(" n/a", None), (None, None)]),
        ("\n\na,b\n\n1\n  \n2,3,4\n5,6", [("1", None), ("2", "3"), ("5", "6")]),
        ("a,b\r1,2\r3,4\r", [("1", "2"), ("3", "4")]),
        ('a,b\n12" pipe,2\n', [('12" pipe', "2")]),
        ("a,a\n1,2\n3\n", [("1", None), ("3", None)]),
        (b"a,b\ncaf\xe9,2\n\xff\n", [("caf\ufffd", "2"), ("\ufffd", None)]),
        ("a,b\n", []),
        ("a,b\n\n\n", []),
    ],
)
def test_parses_csv_edge_cases(content, expected):
    assert parse_rows(content) == parse_rows(content, block_bytes=1) == expected


@settings(deadline=None, derandomize=True)
@given(st.lists(st.lists(st.text('x,"\n\r\\ é', max_size=4), min_size=1, max_size=4)))
def test_csv_round_trip(rows):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows([["a", "b", "c"], *rows])
    expected = [tuple(field or None for field in (row + [""])[:2]) for row in rows]
    assert parse_rows(buffer.getvalue()) == sorted(expected, key=repr)


@settings(deadline=None, derandomize=True, max_examples=1500)
@given(st.text('x,""\n\r ', max_size=30), st.integers(1, 9))
def test_matches_reference_parser_for_any_block_size(body, block_bytes):
    text = f"a,b\n{body}"
    assert (
        parse_text(text)
        == parse_text(text, block_bytes)
        == (reference_rows(text), find_malformed_records(text))
    )
    if not any(record.is_stray for record in parse_records(text)) and " " not in text:
        stdlib_rows = filter(None, csv.reader(io.StringIO(text, newline="")))
        assert [record.fields for record in parse_records(text)] == list(stdlib_rows)


def test_parses_50_mib_field_without_dropping_records(spark, tmp_path):
    field = 'a line, with ""quotes""\n' * ((50 << 20) // 24 + 1)
    text = "a,b\n" + "1,2\n" * 1000 + f'3,"{field}"\n' + "4,5\n" * 1000
    write_zip(tmp_path / "a.zip", {"d.csv": text})
    parsed = parse_folder(spark, tmp_path)
    assert collect_sorted(parsed.members, "status", "records") == [("read", 2001)]
    lengths = parsed.records.groupBy("a", length("b")).count()
    assert collect_sorted(lengths) == [
        ("1", 1, 1000),
        ("3", len(field) * 22 // 24, 1),
        ("4", 1, 1000),
    ]


@pytest.mark.parametrize("size", [10_000, 50_000_000])
def test_unclosed_quote_terminates_at_line_end_for_any_file_size(size):
    line, count = "y" * 997, size // 1000
    rows, errors = parse_text(
        'a,b\n0,before\n1,"never closed\n' + f"2,{line}\n" * count
    )
    assert rows == [("0", "before"), ("1", "never closed"), *[("2", line)] * count]
    assert errors == [(2, "stray_quote", 2, 2, '1,"never closed')]


@pytest.mark.parametrize("block_bytes", [1, 100, BLOCK_BYTES])
def test_stray_quote_before_quoted_fields_does_not_affect_other_records(block_bytes):
    text = (
        'a,b\nUSA,"BROKEN\n'
        + "USA,PLAIN\n" * 1000
        + 'USA,"ACME, INC"\nUSA,"TWO\nLINES"'
    )
    rows, errors = parse_text(text, block_bytes)
    assert [name for _, name in rows] == [
        "ACME, INC",
        "BROKEN",
        *["PLAIN"] * 1000,
        "TWO\nLINES",
    ]
    assert errors == [(1, "stray_quote", 2, 2, 'USA,"BROKEN')]


@pytest.mark.parametrize("block_bytes", [1, 7, BLOCK_BYTES])
def test_trust_width_detects_stray_quote_closed_by_inch_mark(block_bytes):
    text = 'a,b,c\r\n1,"open,x\r\n2,plain,x\r\n3,12",x\r\n4,"two, real\r\nlines",x\r\n'
    assert [key for key, _ in parse_text(text, block_bytes)[0]] == ["1", "4"]
    rows, errors = parse_text(text, block_bytes, trust_width=True)
    assert rows == [
        ("1", "open,x"),
        ("2", "plain"),
        ("3", '12"'),
        ("4", "two, real\r\nlines"),
    ]
    assert errors == [(1, "stray_quote", 2, 3, '1,"open,x')]


def test_stray_quotes_never_cause_backward_seeks_in_compressed_stream():
    class ForwardOnlyStream(io.BytesIO):
        def seek(self, position):
            assert position >= self.tell()
            return super().seek(position)

    content = b"a,b\n" + (b'1,"stray\n' + b"2,plain\n" * 500) * 20
    reader = CsvBlockReader(
        ForwardOnlyStream(content), block_bytes=300, scout=ForwardOnlyStream(content)
    )
    blocks = list(reader.records(reader.header(), LAYOUT.columns, LAYOUT.null_values))
    assert [sum(map(len, parts)) for parts in zip(*blocks)] == [20 * 501, 20]


def test_multi_block_member_preserves_all_records():
    long_text = "é\n" * 2000
    lines = (
        f'{number},"{long_text}"' if number % 7 else str(number)
        for number in range(3000)
    )
    rows = parse_rows("a,b\n" + "\n".join(lines))
    assert dict(rows) == {
        str(number): long_text if number % 7 else None for number in range(3000)
    }


def test_report_includes_every_member(spark, tmp_path):
    members = {"DATA.CSV": "b\n1\nNA\n", "none.csv": "a,b\n", "x.txt": "a"}
    members |= {"e.csv": "", "c.csv": "A", "._x.csv": b"\x00\xff\r\x80"}
    write_zip(tmp_path / "_old" / "50% off [1].zip", members)
    write_zip(tmp_path / "upper.ZIP", members)
    write_zip(
        tmp_path / "runaway.zip",
        {"q.csv": 'a,b\n1,"never closed' + "1,2\n" * 2_000_000},
    )
    (tmp_path / "empty.zip").touch()
    corrupt_zip = tmp_path / "flawed.zip"
    write_zip(
        corrupt_zip,
        {"d.csv": "a,b\n" + "1,2\n" * 9999, "e.csv": "x\n1,2\n"},
        zipfile.ZIP_STORED,
    )
    corrupt_zip.write_bytes(corrupt_zip.read_bytes().replace(b"1,2\nPK", b"1,3\nPK"))

    report = archives.build_member_report(
        archives.list_archives(spark, str(tmp_path)), LAYOUT
    )
    assert collect_sorted(report.filter("stray_quotes = 1"), "path") == [
        ("runaway.zip",)
    ]
    special_chars_path = "_old/50% off [1].zip"
    assert collect_sorted(report.drop(*archives.PARSE_ERROR_COUNT_COLUMNS)) == [
        (special_chars_path, "._x.csv", "no_columns", None, None, None),
        (special_chars_path, "DATA.CSV", "read", 2, 1, 3),
        (special_chars_path, "c.csv", "no_columns", None, None, None),
        (special_chars_path, "e.csv", "no_columns", None, None, None),
        (special_chars_path, "none.csv", "read", 0, 0, 0),
        (special_chars_path, "x.txt", "not_csv", None, None, None),
        ("empty.zip", None, "bad_archive", None, None, None),
        ("flawed.zip", "d.csv", "bad_member", None, None, None),
        ("flawed.zip", "e.csv", "bad_member", None, None, None),
        ("runaway.zip", "q.csv", "read", 2_000_000, 0, 0),
    ]


def test_corruption_at_any_offset_never_fails_job_or_alters_records(spark, tmp_path):
    rng = random.Random(0)
    for method in (zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA):
        original = write_zip(
            tmp_path / f"{method}.zip", {"d.csv": "a,b\n1,2\n"}, method
        ).read_bytes()
        for pos in range(len(original)):
            flipped = (
                original[:pos]
                + bytes([original[pos] ^ rng.randrange(1, 256)])
                + original[pos + 1 :]
            )
            (tmp_path / f"{method}-flipped{pos}.zip").write_bytes(flipped)
            (tmp_path / f"{method}-cut{pos}.zip").write_bytes(original[:pos])
    parsed = parse_folder(spark, tmp_path)
    status_counts = dict(parsed.members.groupBy("status").count().collect())
    assert status_counts["bad_member"] > 50
    assert (
        collect_sorted(parsed.records, "a", "b") == [("1", "2")] * status_counts["read"]
    )


def test_checksum_failure_discards_all_blocks_of_member(spark, tmp_path):
    members = {"large.csv": "a,b\n" + f"1,{'x' * 9999}\n" * 4000, "small.csv": "a\n2\n"}
    corrupt_zip = write_zip(tmp_path / "a.zip", members, zipfile.ZIP_STORED)
    corrupt_zip.write_bytes(corrupt_zip.read_bytes().replace(b"x\nPK", b"y\nPK"))
    assert collect_sorted(parse_folder(spark, tmp_path).records, "a") == [("2",)]


def test_storage_outage_is_not_treated_as_corruption(tmp_path, monkeypatch):
    class FailingStream(io.BytesIO):
        def size(self):
            return 1 << 30

        def read(self, size=None):
            if size and size > 1000:
                raise OSError("connection reset")
            return super().read(size)

    valid_zip = write_zip(
        tmp_path / "a.zip", {"d.csv": "a,b\n" * 9999}, zipfile.ZIP_STORED
    )
    monkeypatch.setattr(
        zip_members, "open_file", lambda uri: FailingStream(valid_zip.read_bytes())
    )
    with pytest.raises(zip_members.StorageError), zip_members.open_archive(
        ""
    ) as archive:
        list(MemberReader(archive, archive.infolist()[0], LAYOUT).records())


def test_each_member_is_decompressed_and_parsed_once(spark, tmp_path, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)

    class CountingReader(MemberReader):
        def records(self):
            read_count.add(1)
            return super().records()

    monkeypatch.setattr(archives, "MemberReader", CountingReader)
    write_zip(
        tmp_path / "in" / "a.zip", {f"{name}.csv": csv_text(action()) for name in "abc"}
    )
    assert (
        build_master(spark, f"{tmp_path}/in", f"{tmp_path}/master").count()
        == read_count.value
        == 3
    )


def test_large_archive_uses_range_reads(spark, tmp_path):
    padding = random.Random(0).randbytes(2 << 20)
    valid_zip = write_zip(
        tmp_path / "whole.zip", {"padding.bin": padding, "d.csv": "a,b\n1,2\n"}
    )
    (tmp_path / "headless.zip").write_bytes(
        valid_zip.read_bytes().replace(b"PK\x03\x04", b"????")
    )
    (tmp_path / "cut.zip").write_bytes(valid_zip.read_bytes()[:-9])
    assert collect_sorted(parse_folder(spark, tmp_path).records) == [
        ("whole.zip", "1", "2")
    ]


def test_oversized_member_is_split_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "MAX_TASK_BYTES", 1 << 20)
    rng = random.Random(0)
    large_csv = "a,b\n" + "".join(
        f"{n},{rng.randbytes(14_000).hex()}\n" for n in range(1000)
    )
    write_zip(
        tmp_path / "a.zip",
        {"large.csv": large_csv, "small.csv": "a\n-1\n"},
        zipfile.ZIP_STORED,
    )
    members = archives.list_members(
        archives.list_archives(spark, str(tmp_path)), LAYOUT
    )
    records = archives.ParsedMembers(archives.scan_members(members, LAYOUT)).records
    rows = records.selectExpr("int(a)", "spark_partition_id()").collect()
    assert sorted(number for number, _ in rows) == list(range(-1, 1000))
    assert len({partition_id for _, partition_id in rows}) > 5


def test_large_csv_parallel_read_preserves_quoted_newlines(spark, tmp_path):
    rng = random.Random(0)
    rows = [(str(n), "".join(rng.choices('x,"\n\r é', k=9)), "y") for n in range(300)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("a", "b `x`", "c"), *rows])
    buffer.write('300,12" pipe\n301,"z')
    (tmp_path / "the list.csv").write_bytes(buffer.getvalue().encode("utf-8-sig"))
    actual = read_large_csv(spark, str(tmp_path), split_bytes=500)
    assert actual.columns == ["a", "b `x`", "c"]
    assert collect_sorted(actual) == sorted(
        [*rows, ("300", '12" pipe', None), ("301", "z", None)]
    )
    assert actual.select(spark_partition_id()).distinct().count() > 3


def test_large_csv_with_stray_quotes_matches_reference_across_splits(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["x", "y,", '"', '""', "\n", "\r\n", "plain,line\n" * 9]
    texts = ["a,b\n" + "".join(rng.choices(fragments, k=25)) for _ in range(12)]
    for number, text in enumerate(texts):
        (tmp_path / f"{number}.csv").write_bytes(text.encode())
    actual = map(tuple, read_large_csv(spark, str(tmp_path), split_bytes=70).collect())
    expected = [row for text in texts for row in reference_rows(text)]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_scan_transfers_records_from_python_to_jvm_once(spark, tmp_path):
    write_zip(tmp_path / "a.zip", {"d.csv": "a,b\n1,2\n"})
    members = archives.list_members(
        archives.list_archives(spark, str(tmp_path)), LAYOUT
    )
    plan = executed_plan(archives.scan_members(members, LAYOUT)).partition(
        "== Initial Plan"
    )[0]
    assert re.findall("MapInArrow|Exchange|Scan parquet", plan)[:2] == [
        "MapInArrow",
        "Exchange",
    ]
    assert plan.count("MapInArrow") == 1


def test_malformed_records_are_quarantined_verbatim_and_retained_in_master(
    spark, tmp_path
):
    header = "recipient_country_code,recipient_name\r\n"
    malformed = (
        header + 'USA,"BROKEN\r\n\r\nUSA\r\nUSA,"A\r\nB",extra\r\nUSA,"ACME, INC"'
    )
    write_zip(
        tmp_path / "in" / "a.zip",
        {"faulty.csv": malformed, "sound.csv": header + "USA,C"},
    )
    (tmp_path / "in" / "cut.zip").write_bytes(b"PK")
    expected = [
        ("a.zip", "faulty.csv", 1, "stray_quote", 2, 2, 'USA,"BROKEN'),
        ("a.zip", "faulty.csv", 2, "short", 1, 2, "USA"),
        ("a.zip", "faulty.csv", 3, "long", 3, 2, 'USA,"A\r\nB",extra'),
    ]
    assert (
        collect_sorted(quarantine_records(spark, f"{tmp_path}/in", f"{tmp_path}/out"))
        == expected
    )
    report = read_delimited(spark, f"{tmp_path}/out/members")
    assert collect_sorted(
        report, "status", "records", *archives.PARSE_ERROR_COUNT_COLUMNS
    ) == [
        ("bad_archive", None, None, None, None),
        ("read", "1", "0", "0", "0"),
        ("read", "4", "1", "1", "1"),
    ]

    assert build_master(spark, f"{tmp_path}/in", f"{tmp_path}/master").count() == 5
    assert (
        collect_sorted(read_parse_metadata(spark, f"{tmp_path}/master").faults)
        == expected
    )
    skipped = read_delimited(spark, f"{tmp_path}/master/skipped")
    assert collect_sorted(skipped, "status") == [
        ("bad_archive",),
        ("read_with_stray_quote",),
    ]


def test_writes_empty_quarantine_table_when_all_records_are_valid(spark, tmp_path):
    write_zip(tmp_path / "in" / "a.zip", {"d.csv": csv_text(action())})
    quarantine_records(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    quarantined = read_table(spark, f"{tmp_path}/out/records")
    assert (quarantined.count(), quarantined.columns[-1]) == (0, "raw")


def test_master_is_reused_if_committed_and_rebuilt_if_uncommitted(spark, tmp_path):
    source = tmp_path / "in"
    target = tmp_path / "master"
    content = csv_text(action(), action(), action(key="T2", country="CAN"))
    write_zip(source / "a" / "b_20260106.zip", {"one.csv": content, "notes.txt": ""})
    (source / "cut_20260706.zip").write_bytes(b"PK")

    master = build_master(spark, str(source), str(target))
    assert master.columns == [*MASTER_COLUMNS, "fiscal_year"]
    assert (
        collect_sorted(master, "clean_address", "clean_zip")
        == [("1 MAIN ST", "01234")] * 2
    )
    skipped = read_delimited(spark, f"{target}/skipped")
    assert collect_sorted(skipped, "status") == [("bad_archive",), ("not_csv",)]
    metadata = pq.read_metadata(next(target.glob("v*/fiscal_year=2024/*.parquet")))
    assert metadata.row_group(0).column(0).compression == "SNAPPY"

    write_zip(source / "later.zip", {"two.csv": csv_text(action(key="T3"))})
    unchanged = build_master(spark, str(source), str(target))
    assert (unchanged.count(), table_last_modified(unchanged)) == (2, date(2026, 7, 6))
    simulate_uncommitted_write(target)
    assert build_master(spark, str(source), str(target)).count() == 3


def test_empty_master_has_full_schema_and_no_last_modified_date(spark, tmp_path):
    write_zip(tmp_path / "in" / "undated.zip", {"notes.txt": ""})
    build_master(spark, f"{tmp_path}/in", f"{tmp_path}/master")
    master = read_table(spark, f"{tmp_path}/master")
    assert master.columns == [*MASTER_COLUMNS, "fiscal_year"]
    assert (master.count(), table_last_modified(master)) == (0, None)


def test_master_can_be_rebuilt_from_latest_snapshots_only(spark, tmp_path):
    for month in (1, 4):
        name = f"FY2024_097_Contracts_Full_20260{month}06.zip"
        write_zip(
            tmp_path / "in" / name, {"data.csv": csv_text(action(key=f"T{month}"))}
        )
    folders = f"{tmp_path}/in", f"{tmp_path}/master"
    assert build_master(spark, *folders).count() == 2
    rebuilt = build_master(spark, *folders, rebuild=True, current_only=True)
    assert collect_sorted(rebuilt, TRANSACTION_KEY) == [("T4",)]


def test_build_master_raises_without_archives(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        build_master(spark, f"{tmp_path}/missing", f"{tmp_path}/master")
    with pytest.raises(FileNotFoundError, match="no .zip file"):
        build_master(spark, str(tmp_path), f"{tmp_path}/master")


def test_rows_with_cast_failures_are_retained_and_quarantined(spark, tmp_path):
    df = actions(
        spark, action(), action(key="T2", amount="TBD", day="soon"), action(amount=None)
    )
    assert collect_sorted(cast_transactions(df, str(tmp_path)), "bad_values") == [
        (0,),
        (0,),
        (2,),
    ]
    quarantined = read_table(spark, str(tmp_path))
    assert collect_sorted(
        quarantined, TRANSACTION_KEY, "federal_action_obligation"
    ) == [("T2", "TBD")]


def test_listing_must_be_valid_json_object_with_file_list(spark):
    expected_counts = {
        '{"monthly_files": []}': 0,
        ' {"monthly_files": [7, null, {"file_name": "a"}]}\n': 3,
        '{"monthly_files": []} trailing': None,
        '{"monthly_files": []}]': None,
        '{"monthly_files": []': None,
        '[{"monthly_files": []}]': None,
        "{'monthly_files': []}": None,
        '{"monthly_files": null}': None,
        "<html>": None,
    }
    listings = table(spark, "body string", [(body,) for body in expected_counts])
    entry_counts = listings.select("body", array_size(parse_listing_entries("body")))
    assert dict(entry_counts.collect()) == expected_counts


def test_download_plan_skips_downloaded_files(spark, tmp_path):
    def write_listing(name: str, *files: str) -> None:
        entries = [
            {"file_name": file, "url": f"https://example.invalid/{file}"}
            for file in files
        ]
        (tmp_path / name).write_text(json.dumps({"monthly_files": entries}))

    def build_plan() -> list[tuple]:
        downloaded = list_files(spark, f"{tmp_path}/downloads")
        listings = read_listings(spark, str(tmp_path))
        plan = plan_downloads(
            listings, downloaded, date(2009, 10, 1), f"{tmp_path}/_plan"
        )
        return collect_sorted(plan, "fiscal_year", "status")

    write_listing(
        "FY2008_097.json", "Delta.zip", "Contracts_Full_1.zip", "Contracts_Full_2.zip"
    )
    write_listing("FY2009_097_again.json", "contracts_full.zip")
    assert build_plan() == [
        (2008, "pending"),
        (2009, "no_full_file"),
        (2010, "no_listing"),
    ]
    pending = read_delimited(spark, f"{tmp_path}/_plan/pending")
    assert collect_sorted(pending, "feed_code", "file_name") == [
        ("097", "Contracts_Full_1.zip")
    ]

    write_zip(tmp_path / "downloads" / "2008" / "Contracts_Full_1.zip", {})
    assert build_plan()[0] == (2008, "present")
    assert read_delimited(spark, f"{tmp_path}/_plan/pending").isEmpty()
    assert read_delimited(spark, f"{tmp_path}/_plan/gaps").count() == 2
