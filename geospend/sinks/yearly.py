"""Incremental writes for tables partitioned by fiscal year: only changed years are rewritten.

The caller supplies a *signature* for each year: any string that changes whenever the year's rows
would. Years with an unchanged signature keep their files, which the new version's manifest refers
to. Signatures propagate to derived tables, so a change recomputes only the affected partitions, and
a restart recomputes only the missing ones.

If signatures can miss changes, the caller also passes the *source* of the rows, and a digest of it
is appended to each signature. Digests are computed during the write, so a year's source needs a
separate scan for comparison only when the rest of its signature is unchanged.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from geospend.functions.dates import in_years
from geospend.functions.keys import wide_row_hash
from geospend.sinks.tables import new_version, with_properties, write_files
from geospend.sources.files import exists, latest_version, write_text
from geospend.sources.tables import YEAR_MANIFEST_FILE, Year, YearList
from geospend.workspace import run_with_metrics, concurrent_writers

log = logging.getLogger(__name__)

Signatures = Mapping[Year, str]

# Transactions arrive grouped by year, so a task rarely spans this many years.
YEARS_PER_TASK = 16
# One new exact match can change fallback coordinates in every year, so rewrites are frequent.
_COMPRESSION = "zstd"


def year_partition_name(year: Year) -> str:
    """Return Spark's partition directory name for a fiscal year."""
    return f"fiscal_year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"


def read_year_manifest(spark: SparkSession, table: str) -> YearList | None:
    """Read the year manifest of the table's latest committed version, if any."""
    return YearList.of(spark, latest_version(spark, table))


def write_changed_years(
    df: DataFrame,
    folder: str,
    signatures: Signatures,
    properties: Mapping[str, str] | None = None,
    hidden_columns: Sequence[str] = (),
    source: DataFrame | None = None,
    in_parts: Callable[[Collection[Year]], Iterable[DataFrame]] | None = None,
) -> YearList:
    """Write the years whose signature has changed to an uncommitted version folder.

    ``df`` covers all years, but only changed years are computed. Years without a signature are
    dropped, and a schema change rewrites every year. Readers do not see ``hidden_columns``.
    If the signatures can miss a change, pass the table to which ``df`` adds columns as ``source``.
    Without a source, ``in_parts`` may supply the changed years' rows in batches, written in order.
    """

    def write_partitions(batch: DataFrame) -> None:
        with concurrent_writers(spark, YEARS_PER_TASK):
            write_files(batch, folder, "fiscal_year", compression=_COMPRESSION)

    spark, (table, _, version) = df.sparkSession, folder.rpartition("/")
    schema = with_properties(df.drop(*hidden_columns), properties).schema.toNullable()
    previous_manifest = read_year_manifest(spark, table)
    if source is not None:
        row_hash = wide_row_hash(
            [field for field in source.schema if field.name in df.columns]
        )
        signatures = _with_verification_digests(
            signatures, previous_manifest, source, row_hash
        )
    unchanged_years = _unchanged_years(previous_manifest, schema, signatures)
    folders = {
        year: previous_manifest.folders[year]
        for year in unchanged_years
        if year in previous_manifest.folders
    }

    if stale_years := signatures.keys() - unchanged_years:
        changed_rows = df.filter(in_years(stale_years)) if unchanged_years else df
        if source is None:
            for batch in in_parts(stale_years) if in_parts else [changed_rows]:
                write_partitions(batch)
        else:
            signatures = _with_digests(
                signatures,
                _write_and_collect_digests(
                    changed_rows, write_partitions, stale_years, row_hash
                ),
            )
    for year in stale_years:
        if exists(spark, f"{folder}/{year_partition_name(year)}"):
            folders[year] = f"{version}/{year_partition_name(year)}"
    manifest = YearList(table, schema, dict(signatures), folders)
    write_text(spark, f"{folder}/{YEAR_MANIFEST_FILE}", manifest.to_json())
    log.info(
        "%s: wrote %d fiscal years and kept %d",
        table,
        len(stale_years),
        len(unchanged_years),
    )
    return manifest


def refresh_derived_years(
    spark: SparkSession,
    source: YearList,
    derive: Callable[[DataFrame], DataFrame],
    table: str,
    depends_on: str = "",
) -> YearList:
    """Incrementally refresh a table in which each year derives from the same year of ``source``.

    ``derive`` receives only the rows of the changed years. ``depends_on`` is a signature of its
    other dependencies. No version is created if nothing has changed.
    """
    signatures = {
        year: f"{signature}/{depends_on}"
        for year, signature in source.signatures.items()
    }
    previous_manifest = read_year_manifest(spark, table)
    if previous_manifest and previous_manifest.signatures == signatures:
        return previous_manifest
    unchanged_years = _unchanged_years(
        previous_manifest, derive(source.read(spark, ())).schema, signatures
    )
    with new_version(spark, table) as folder:
        return write_changed_years(
            derive(source.read(spark, signatures.keys() - unchanged_years)),
            folder,
            signatures,
        )


def side_table_folder(version: str, name: str) -> str:
    """Return the path of a side table, which is committed and expired together with its version."""
    return f"{version}/_{name}/rows"


def write_side_table(df: DataFrame, version: str, name: str) -> DataFrame:
    """Write a side table to an uncommitted version and read it back."""
    write_files(
        df, folder := side_table_folder(version, name), compression=_COMPRESSION
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_side_table(spark: SparkSession, table: str, name: str) -> DataFrame | None:
    """Read a side table from the latest committed version, or return ``None`` if it is missing."""
    latest = latest_version(spark, table)
    if latest is None or not exists(spark, folder := side_table_folder(latest, name)):
        return None
    return spark.read.parquet(folder)


def _unchanged_years(
    earlier: YearList | None, schema: StructType, signatures: Signatures
) -> set[Year]:
    if earlier is None or earlier.schema.simpleString() != schema.simpleString():
        return set()
    return {year for year, _ in earlier.signatures.items() & signatures.items()}


def _with_verification_digests(
    signatures: Signatures,
    earlier: YearList | None,
    source: DataFrame,
    row_hash: Column,
) -> Signatures:
    """Append a separator to every signature, plus a source digest for years that appear unchanged."""
    prefixes = {year: f"{signature}#" for year, signature in signatures.items()}
    previous_signatures = earlier.signatures if earlier else {}
    years_to_verify = [
        year
        for year, prefix in prefixes.items()
        if previous_signatures.get(year, "").startswith(prefix)
    ]
    if not years_to_verify:
        return prefixes
    year_digests = (
        source.filter(in_years(years_to_verify))
        .groupBy("fiscal_year")
        .agg(_digest(row_hash))
    )
    return _with_digests(prefixes, dict(year_digests.collect()))


def _write_and_collect_digests(
    df: DataFrame,
    write: Callable[[DataFrame], None],
    years: Collection[Year],
    row_hash: Column,
) -> dict[Year, str]:
    """Write ``df`` and compute each year's digest in the same pass."""
    digest_exprs = (
        _digest(when(in_years([y]), col("_content"))).alias(str(y)) for y in years
    )
    hashed = df.withColumn("_content", row_hash)
    _, digests = run_with_metrics(
        hashed, lambda observed: write(observed.drop("_content")), *digest_exprs
    )
    return {year: digests[str(year)] for year in years}


def _with_digests(signatures: Signatures, digests: Mapping[Year, str]) -> Signatures:
    return {
        year: (
            f"{signature.rpartition('#')[0]}#{digests[year]}"
            if year in digests
            else signature
        )
        for year, signature in signatures.items()
    }


def _digest(row_hash: Column) -> Column:
    return F.sum(row_hash.cast("decimal(20)")).cast("string")
