"""Versioned Parquet tables that can be replaced while they are being read.

Every write goes to a new folder, ``<target>/v00000001`` and so on, and readers use the latest
committed version. A job can therefore derive a table from its own previous version, and an
interrupted write leaves the table intact. Each target supports one writer at a time. Superseded
versions are retained until :mod:`geospend.jobs.expiry` deletes them.
"""

import contextlib
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from geospend.schemas import NAD83
from geospend.sources.files import (
    has_partitions,
    make_folder_exclusive,
    mark_committed,
    next_version,
    write_text,
)
from geospend.sources.tables import PROPERTIES_KEY

# Marks a version as a full snapshot of the table rather than an append to earlier versions.
REPLACES_MARKER = "_REPLACES"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker, even on clusters that disable it."""
    return df.write.option(_SUCCESS_MARKER_OPTION, "true")


def with_properties(df: DataFrame, properties: Mapping[str, str] | None) -> DataFrame:
    """Attach table properties as schema metadata, stored in every file even if the table is empty."""
    if properties is None:
        return df
    return df.withMetadata(df.columns[0], {PROPERTIES_KEY: dict(properties)})


@contextlib.contextmanager
def new_version(
    spark: SparkSession, target: str, replaces: bool = True
) -> Iterator[str]:
    """Yield the folder for a table's next version, and commit it if the block exits without error."""
    folder = next_version(spark, target)
    make_folder_exclusive(spark, folder)
    yield folder
    if replaces:
        write_text(spark, f"{folder}/{REPLACES_MARKER}")
    mark_committed(spark, folder)


def write_files(
    df: DataFrame,
    folder: str,
    *partition_by: str,
    options: Mapping[str, object] | None = None,
    compression: str = "snappy",
) -> None:
    """Write Parquet into an uncommitted version."""
    writer = df.write.options(**options or {}).option(_SUCCESS_MARKER_OPTION, "false")
    writer.parquet(folder, "append", list(partition_by), compression=compression)


def ensure_schema_file(df: DataFrame, folder: str) -> None:
    """Write an empty file to preserve the schema if a partitioned write produced no files."""
    if not has_partitions(df.sparkSession, folder):
        write_files(df.limit(0), folder)


def write_version(
    df: DataFrame,
    target: str,
    partition_by: str | None = None,
    replaces: bool = False,
    options: Mapping[str, object] | None = None,
) -> str:
    """Write the next version of a table, and return its folder."""
    with new_version(df.sparkSession, target, replaces) as folder:
        write_files(df, folder, *filter(None, [partition_by]), options=options)
        if partition_by:
            ensure_schema_file(df, folder)
    return folder


def write_table(
    df: DataFrame,
    target: str,
    properties: Mapping[str, str] | None = None,
    partition_by: str | None = None,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Replace a table with ``df`` and read it back. ``partition_by`` must be an integer column."""
    df = with_properties(df, properties)
    folder = write_version(df, target, partition_by, replaces=True, options=options)
    stored = df.sparkSession.read.schema(df.schema).parquet(folder)
    return (
        stored.select(*(f"`{name}`" for name in df.columns)) if partition_by else stored
    )


def write_layer(df: DataFrame, target: str, crs: str = NAD83) -> DataFrame:
    """Replace a map layer, storing the CRS code of its geometries as a table property."""
    return write_table(df, target, {"crs": crs})
