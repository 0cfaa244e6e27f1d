"""Build the master table, the source of truth for all contract transactions."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from geospend.jobs.intake import report_skipped, write_transactions
from geospend.operators.archives import latest_snapshot, mark_current
from geospend.operators.cleaning import with_fiscal_year, with_typed_values
from geospend.sinks.tables import (
    new_version,
    with_properties,
    write_table,
    write_version,
)
from geospend.sources.archives import list_archives, list_members
from geospend.sources.tables import (
    LAST_MODIFIED_PROPERTY,
    read_table,
    read_table_if_committed,
    table_last_modified,
)
from geospend.workspace import run_concurrently

log = logging.getLogger(__name__)


def build_master(
    spark: SparkSession,
    source: str,
    target: str,
    rebuild: bool = False,
    current_only: bool = False,
    trust_width: bool = False,
) -> DataFrame:
    """Build the cleaned table of domestic transactions from the ZIP archives under ``source``.

    Reads all archives, or with ``current_only`` just the latest per feed and fiscal year. The latest
    date in their file names is saved as a table property. A committed ``target`` is reused unless
    ``rebuild`` is set. Skipped archives and members are listed in ``<target>/skipped``.

    Malformed records are parsed on a best-effort basis, and their raw text is stored with the table.
    With ``trust_width``, a quote is also stray if it joins two lines that each have all fields.
    """
    committed_table = None if rebuild else read_table_if_committed(spark, target)
    if committed_table is not None:
        log.info(
            "%s exists; last modified date: %s",
            target,
            table_last_modified(committed_table),
        )
        return committed_table

    archives = list_archives(spark, source)
    if current_only:
        archives = mark_current(archives, "path").filter("is_current")
    members, snapshot_date = run_concurrently(
        spark, lambda: list_members(archives), lambda: latest_snapshot(archives)
    )

    def prepare_for_write(df: DataFrame) -> DataFrame:
        properties = (
            {LAST_MODIFIED_PROPERTY: str(snapshot_date)} if snapshot_date else {}
        )
        return with_properties(with_fiscal_year(df.drop("path")), properties)

    with new_version(spark, target) as folder:
        diagnostics = write_transactions(
            members, folder, prepare_for_write, trust_width=trust_width
        )
        report_skipped(diagnostics.members, f"{target}/skipped")
    log.info("wrote %s; last modified date: %s", target, snapshot_date)
    return read_table(spark, target)


def write_master(
    transactions: DataFrame, target: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """Overwrite a transaction table, partitioned by a ``fiscal_year`` derived from its dates."""
    return write_table(
        with_fiscal_year(transactions), target, properties, "fiscal_year"
    )


def cast_transactions(transactions: DataFrame, quarantine_path: str) -> DataFrame:
    """Add typed amounts and dates. Rows with unparseable values are kept and also quarantined."""
    typed_df = with_typed_values(transactions)
    invalid_df = typed_df.filter("bad_values > 0").selectExpr(
        *transactions.columns, "bad_values"
    )
    write_version(invalid_df, quarantine_path)
    return typed_df
