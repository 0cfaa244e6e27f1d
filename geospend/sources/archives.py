"""Read folders of ZIP archives whose members are delimited text files.

Archives can be many gigabytes, so tasks open them by path instead of loading their bytes into a
column. The unit of work is the member. Each is parsed once, using its own header, and emits records
only after its checksum is verified, so they can be filtered and written directly. Member statistics
and parse errors are emitted alongside the records as separate *diagnostic* rows.
"""

import itertools
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter
from zipfile import ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, expr, from_json, inline, isnull
from pyspark.sql.pandas.types import from_arrow_schema

from geospend.schemas import PUBLISHED_COLUMNS, text_schema
from geospend.sources.csv_blocks import BLOCK_BYTES
from geospend.sources.folders import Batches, list_files, stage_inaccessible_files
from geospend.sources.tables import DIAGNOSTIC_COLUMN
from geospend.sources.zip_members import (
    CorruptArchiveError,
    MemberLayout,
    MemberReader,
    open_archive,
)
from geospend.workspace import materialize, pickle_module_by_value, store

pickle_module_by_value(__name__)

ARCHIVE_SUFFIX = ".zip"

# Field values that represent null in the published files.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
CONTRACT_MEMBERS = MemberLayout(PUBLISHED_COLUMNS, null_values=NULL_TOKENS)

DIAGNOSTIC_SCHEMA = f"{DIAGNOSTIC_COLUMN} struct<facts string, raw string>"
PARSE_ERROR_COUNT_COLUMNS = ("stray_quotes", "short_records", "long_records")

# Bounds on the target uncompressed size per task.
MIN_TASK_BYTES = 1 << 20
MAX_TASK_BYTES = 256 << 20
# Opening a member costs about as much as parsing this many bytes.
_OPEN_COST_BYTES = 64 << 10

_MEMBER_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "uri": pa.string(),
        "member": pa.string(),
        "member_no": pa.int32(),
        "bytes": pa.int64(),
        "status": pa.string(),
    }
)
_DIAGNOSTIC_TYPE = pa.struct({"facts": pa.string(), "raw": pa.string()})
_MEMBER_STATS_SCHEMA = (
    "path string, member string, member_no int, status string, records long, missing_columns int, "
    "null_values long, stray_quotes long, short_records long, long_records long"
)
_PARSE_ERROR_SCHEMA = "path string, member string, record_no long, fault string, fields int, header_fields int"


@dataclass(frozen=True)
class ParsedMembers:
    """Views over the persisted output of :func:`scan_members`, or over its diagnostics alone."""

    scanned: DataFrame

    @property
    def records(self) -> DataFrame:
        """The records of all parsed members, including malformed records, with their ``path``."""
        return self.scanned.where(isnull(DIAGNOSTIC_COLUMN)).drop(DIAGNOSTIC_COLUMN)

    @property
    def members(self) -> DataFrame:
        """One row per member with its final ``status``, plus counts if the status is ``read``."""
        diagnostics_df = self.scanned.where(
            f"{DIAGNOSTIC_COLUMN}.facts IS NOT NULL AND {DIAGNOSTIC_COLUMN}.raw IS NULL"
        )
        return diagnostics_df.select(
            inline(array(from_json(f"{DIAGNOSTIC_COLUMN}.facts", _MEMBER_STATS_SCHEMA)))
        )

    @property
    def faults(self) -> DataFrame:
        """Every record with a stray quote or the wrong number of fields, with its ``raw`` text."""
        diagnostics_df = self.scanned.where(f"{DIAGNOSTIC_COLUMN}.raw IS NOT NULL")
        error_fields = inline(
            array(from_json(f"{DIAGNOSTIC_COLUMN}.facts", _PARSE_ERROR_SCHEMA))
        )
        return diagnostics_df.select(error_fields, f"{DIAGNOSTIC_COLUMN}.raw")


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the ``.zip`` files under ``root``. Raises if there are none."""
    return list_files(spark, root, ARCHIVE_SUFFIX, required=True)


def list_members(
    archives: DataFrame, layout: MemberLayout = CONTRACT_MEMBERS
) -> DataFrame:
    """List each member with its uncompressed ``bytes``, reading only the ZIP central directories.

    ``status`` is ``not_csv`` if the suffix does not match, and null for a member yet to be parsed.
    An unreadable or empty archive produces a single ``bad_archive`` or ``no_members`` row.
    """

    def read_central_directories(batches: Batches) -> Batches:
        for batch in batches:
            members = [
                member
                for row in batch.to_pylist()
                for member in _list_archive_members(row, layout)
            ]
            yield pa.RecordBatch.from_pylist(members, _MEMBER_SCHEMA)

    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = (
        stage_inaccessible_files(archives)
        .select("path", "uri")
        .repartition(parallelism)
    )
    return materialize(
        repartitioned_df.mapInArrow(
            read_central_directories, from_arrow_schema(_MEMBER_SCHEMA)
        )
    )


def scan_members(
    members: DataFrame,
    layout: MemberLayout = CONTRACT_MEMBERS,
    keep_records: bool = True,
) -> DataFrame:
    """Parse ``members`` into records with their source ``path``, plus diagnostic rows.

    Every member and every malformed record gets a diagnostic row. Members without a status become
    ``read``, ``no_columns`` (no header containing a requested column) or ``bad_member``
    (decompression or checksum failure). The result is not persisted, so write it once and pass the
    persisted copy to :class:`ParsedMembers`. Only records from members too large for one task are
    shuffled, to parallelize downstream work.
    """
    columns = layout.columns if keep_records else ()
    schema = pa.schema(
        {
            "path": pa.string(),
            **dict.fromkeys(columns, pa.string()),
            DIAGNOSTIC_COLUMN: _DIAGNOSTIC_TYPE,
        }
    )

    def to_data_batch(path: str, records: pa.RecordBatch) -> pa.RecordBatch:
        paths = pa.repeat(path, len(records))
        null_diagnostics = pa.nulls(len(records), _DIAGNOSTIC_TYPE)
        return pa.record_batch(
            [paths, *records.columns, null_diagnostics], schema=schema
        )

    def to_diagnostic_batch(diagnostics: list[dict]) -> pa.RecordBatch:
        serialized = [
            (json.dumps(entry | {"raw": None}), entry.get("raw"))
            for entry in diagnostics
        ]
        null_columns = [pa.nulls(len(diagnostics), pa.string())] * (len(schema) - 1)
        return pa.record_batch(
            [*null_columns, pa.array(serialized, _DIAGNOSTIC_TYPE)], schema=schema
        )

    def parse_member_rows(rows: list[dict]) -> Batches:
        for row, archive, member in _iter_members_with_archive(
            [row for row in rows if row["status"] is None]
        ):
            reader = MemberReader(archive, member, layout)
            source = {"path": row["path"], "member": row["member"]}
            try:
                for records, errors in reader.records():
                    if keep_records:
                        yield to_data_batch(row["path"], records)
                    if errors:
                        yield to_diagnostic_batch(
                            [source | error._asdict() for error in errors]
                        )
                row.update(
                    reader.counts, status="read" if reader.counts else "no_columns"
                )
            except CorruptArchiveError:
                row.update(status="bad_member")
        yield to_diagnostic_batch(rows)

    def scan(df: DataFrame) -> DataFrame:
        def scan_partition(batches: Batches) -> Batches:
            return _coalesce_batches(
                parsed
                for batch in batches
                for parsed in parse_member_rows(batch.to_pylist())
            )

        return df.mapInArrow(scan_partition, from_arrow_schema(schema))

    regular_df, oversized_df, num_oversized_partitions = _partition_by_size(
        members, set_apart=keep_records
    )
    if not num_oversized_partitions:
        return scan(regular_df)
    return scan(regular_df).union(
        scan(oversized_df).repartition(num_oversized_partitions)
    )


def parse_members(
    members: DataFrame,
    layout: MemberLayout = CONTRACT_MEMBERS,
    keep_records: bool = True,
) -> ParsedMembers:
    """Scan ``members`` and persist the result to the shared folder for reuse across queries."""
    return ParsedMembers(store(scan_members(members, layout, keep_records), "members"))


def build_member_report(
    archives: DataFrame, layout: MemberLayout = CONTRACT_MEMBERS
) -> DataFrame:
    """Report the read status and data quality counts for each member of ``archives``."""
    diagnostics_df = scan_members(
        list_members(archives, layout), layout, keep_records=False
    )
    return (
        ParsedMembers(diagnostics_df)
        .members.where("status != 'no_members'")
        .drop("member_no")
    )


def read_zipped_text(spark: SparkSession, root: str, layout: MemberLayout) -> DataFrame:
    """Read zipped lookup files, failing on corrupt archives or missing members or columns."""

    def read_archives(batches: Batches) -> Batches:
        for uri in itertools.chain.from_iterable(
            batch["uri"].to_pylist() for batch in batches
        ):
            with open_archive(uri) as archive:
                members = filter(layout.wants, archive.infolist())
                readers = [MemberReader(archive, member, layout) for member in members]
                for reader in readers:
                    yield from (block.rows for block in reader.records())
            if {reader.counts.get("missing_columns") for reader in readers} != {0}:
                raise ValueError(
                    f"{uri} must hold {layout.suffix} files with {layout.columns}"
                )

    return stage_inaccessible_files(list_archives(spark, root)).mapInArrow(
        read_archives, text_schema(layout.columns)
    )


def _list_archive_members(row: dict, layout: MemberLayout) -> list[dict]:
    try:
        with open_archive(row["uri"]) as archive:
            members = archive.infolist()
    except CorruptArchiveError:
        return [row | {"status": "bad_archive"}]
    member_rows = [
        {
            "member": member.filename,
            "member_no": index,
            # Cap the size, since a corrupt central directory can report any value.
            "bytes": min(member.file_size, 1 << 48),
            "status": None if layout.wants(member) else "not_csv",
        }
        for index, member in enumerate(members)
    ]
    return [row | member for member in member_rows or [{"status": "no_members"}]]


def _partition_by_size(
    members: DataFrame, set_apart: bool
) -> tuple[DataFrame, DataFrame, int]:
    """Pack regular members into similarly sized partitions and give oversized ones one each.

    The third return value is the target partition count for the oversized members' records. Running
    totals are computed per hash bucket (``shelf``), so no single task has to sort all members.
    Archives with the same name prefix, such as a fiscal year, are colocated so that each task
    writes to few output partitions.
    """
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    size_expr = f"if(status IS NULL, bytes + {_OPEN_COST_BYTES}, 0)"
    sized_df = members.selectExpr(
        "*",
        "substring_index(substring_index(path, '/', -1), '_', 1) AS series",
        f"int(pmod(xxhash64(series), {parallelism})) AS shelf",
        f"{set_apart} AND {size_expr} > {MAX_TASK_BYTES} AS oversized",
        f"if(oversized, 0, least({size_expr}, {MAX_TASK_BYTES})) AS cost",
        f"if(oversized, least(ceil({size_expr} / {MAX_TASK_BYTES}), {parallelism}), 0) AS worth",
    )
    bucket_totals_df = sized_df.groupBy("shelf").agg(
        F.sum("cost"), count_if("oversized"), F.sum("worth")
    )
    totals_by_bucket = {
        bucket: totals for bucket, *totals in bucket_totals_df.collect()
    }
    costs, oversized_counts, partition_counts = zip(
        *(totals_by_bucket.get(bucket, (0, 0, 0)) for bucket in range(parallelism))
    )

    task_bytes = min(max(sum(costs) // parallelism + 1, MIN_TASK_BYTES), MAX_TASK_BYTES)
    bucket_offsets = ", ".join(
        f"{offset}L" for offset in itertools.accumulate(costs, initial=0)
    )
    offset_in_bucket = (
        "sum(cost) OVER (PARTITION BY shelf ORDER BY series, uri, member_no) - cost"
    )
    partition_id = expr(
        f"int((array({bucket_offsets})[shelf] + {offset_in_bucket}) DIV {task_bytes})"
    )
    regular_df = sized_df.where("NOT oversized").withColumn("task", partition_id)
    regular_df = regular_df.repartitionById(sum(costs) // task_bytes + 1, "task")
    oversized_df = sized_df.where("oversized").repartition(
        max(sum(oversized_counts), 1)
    )
    return (
        regular_df.select(*members.columns),
        oversized_df.select(*members.columns),
        sum(partition_counts),
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Concatenate small batches, since each one sent to Spark has a fixed per-column overhead."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (
            buffered_bytes := buffered_bytes + batch.get_total_buffer_size()
        ) >= BLOCK_BYTES // 2:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_members_with_archive(
    members: list[dict],
) -> Iterator[tuple[dict, ZipFile, ZipInfo]]:
    """Yield each member row with its archive and ZIP entry, opening each archive only once."""
    for uri, rows in itertools.groupby(
        sorted(members, key=itemgetter("uri")), itemgetter("uri")
    ):
        with open_archive(uri) as archive:
            for row in rows:
                yield row, archive, archive.infolist()[row["member_no"]]
