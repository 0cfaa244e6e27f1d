"""Ingest archive members as transactions in a single stage, and report parse diagnostics."""

import dataclasses
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, when

from geospend.operators.cleaning import clean_recipient, has_domestic_recipient
from geospend.sinks.exports import write_csv
from geospend.sinks.tables import ensure_schema_file, write_files, write_table
from geospend.sinks.yearly import (
    side_table_folder,
    read_side_table,
    year_partition_name,
)
from geospend.sources.archives import (
    CONTRACT_MEMBERS,
    DIAGNOSTIC_SCHEMA,
    ParsedMembers,
    list_archives,
    list_members,
    parse_members,
    scan_members,
)
from geospend.sources.files import exists, move
from geospend.sources.tables import DIAGNOSTIC_COLUMN, empty_table
from geospend.workspace import run_concurrently, run_with_metrics

log = logging.getLogger(__name__)

# Sentinel year that no date maps to, so diagnostics get their own partition in the same write.
_PARSE_METADATA_YEAR = -1


def write_transactions(
    members: DataFrame,
    folder: str,
    add_partition_columns: Callable[[DataFrame], DataFrame],
    *partition_by: str,
    trust_width: bool = False,
) -> ParsedMembers:
    """Parse, filter, clean and write the listed members' records, and return parse diagnostics.

    ``add_partition_columns`` receives the cleaned rows with their ``path`` and adds ``fiscal_year``
    and any other partition columns. Records are transferred from Python once and written once, to
    the ``folder`` of an uncommitted version. Diagnostics are stored as a side table of that version.
    """
    spark = members.sparkSession
    is_diagnostic = isnotnull(DIAGNOSTIC_COLUMN)
    scanned = scan_members(
        members, dataclasses.replace(CONTRACT_MEMBERS, trust_width=trust_width)
    )
    records = add_partition_columns(
        clean_recipient(scanned.filter(is_diagnostic | has_domestic_recipient()))
    )
    partition_year = when(is_diagnostic, _PARSE_METADATA_YEAR).otherwise(
        col("fiscal_year")
    )
    write_files(
        records.withColumn("fiscal_year", partition_year),
        folder,
        "fiscal_year",
        *partition_by,
    )

    diagnostics = empty_table(spark, DIAGNOSTIC_SCHEMA)
    partition_path = f"{folder}/{year_partition_name(_PARSE_METADATA_YEAR)}"
    if exists(spark, partition_path):
        move(
            spark, partition_path, side_table_path := side_table_folder(folder, "notes")
        )
        diagnostics = spark.read.schema(DIAGNOSTIC_SCHEMA).parquet(side_table_path)
    ensure_schema_file(records, folder)
    return ParsedMembers(diagnostics)


def read_parse_metadata(spark: SparkSession, master_path: str) -> ParsedMembers:
    """Read the ``members`` and ``faults`` diagnostics for a master table's source archives."""
    if (diagnostics := read_side_table(spark, master_path, "notes")) is None:
        raise FileNotFoundError(f"{master_path} was not built from archives")
    return ParsedMembers(diagnostics)


def report_skipped(members: DataFrame, target: str) -> None:
    """Write a CSV of any archives and members that were skipped or had a stray quote repaired."""
    status_expr = "if(stray_quotes > 0, 'read_with_stray_quote', status) AS status"
    skipped = members.selectExpr("path", "member", status_expr).filter(
        "status != 'read'"
    )
    if not skipped.isEmpty():
        folder = write_csv(skipped, target)
        log.warning("not all members were read as they stand; see %s", folder)


def quarantine_records(
    spark: SparkSession, source: str, target: str, trust_width: bool = False
) -> DataFrame:
    """Validate every record in the ZIP archives under ``source`` and quarantine malformed ones.

    Records with a stray quote, or a field count that differs from the header, are written verbatim
    to the table ``<target>/records`` and returned. ``<target>/members`` is a CSV of each member's
    status, record count and error counts, and includes corrupt archives. With ``trust_width``, a
    quote also counts as stray if it joins two lines that each have all the header's fields.
    """
    layout = dataclasses.replace(CONTRACT_MEMBERS, trust_width=trust_width)
    parsed = parse_members(
        list_members(list_archives(spark, source)), layout, keep_records=False
    )
    metric_exprs = (
        expr("coalesce(sum(records), 0) AS records"),
        expr("coalesce(sum(stray_quotes + short_records + long_records), 0) AS faulty"),
        expr("count_if(status LIKE 'bad%') AS damaged"),
    )
    members = parsed.members.drop("member_no")
    quarantined, (_, metrics) = run_concurrently(
        spark,
        lambda: write_table(parsed.faults, f"{target}/records"),
        lambda: run_with_metrics(
            members, lambda df: write_csv(df, f"{target}/members"), *metric_exprs
        ),
    )
    log.info(
        "%(records)d records, %(faulty)d faulty; %(damaged)d files are damaged", metrics
    )
    return quarantined
