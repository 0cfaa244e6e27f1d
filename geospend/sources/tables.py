"""Readers for Parquet tables: inputs in the data directory and outputs of upstream jobs."""

import itertools
import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geospend.frames import union_all
from geospend.schemas import INPUT_SCHEMAS
from geospend.sources.files import (
    exists,
    list_committed_versions,
    latest_version,
    read_parquet_counts,
    read_text,
    resolve_read_path,
    version_folder,
)

PROPERTIES_KEY = "table_properties"
LAST_MODIFIED_PROPERTY = "last_modified_date"
# Internal column that carries writer diagnostics. It is null in data rows and hidden from readers.
DIAGNOSTIC_COLUMN = "_note"
YEAR_MANIFEST_FILE = "_years.json"
# Table subfolder with one empty marker file per expired version, named after the version folder.
EXPIRED_MARKER = "_expired"

Year = int | None


class ExpiredVersion(FileNotFoundError):
    """Raised when a table version has expired and its data may have been deleted."""


@dataclass(frozen=True)
class YearList:
    """Manifest of a table version partitioned by fiscal year; see :mod:`geospend.sinks.yearly`.

    Each year has a signature of its inputs and, if it has rows, a partition folder under
    ``table``, which may belong to an earlier version.
    """

    table: str
    schema: StructType
    signatures: dict[Year, str]
    folders: dict[Year, str]

    @classmethod
    def of(cls, spark: SparkSession, version_path: str | None) -> "YearList | None":
        """Load the manifest from a version folder, or return None if there is none."""
        if version_path is None or not exists(
            spark, f"{version_path}/{YEAR_MANIFEST_FILE}"
        ):
            return None
        manifest = json.loads(read_text(spark, f"{version_path}/{YEAR_MANIFEST_FILE}"))
        table_path = version_path.rpartition("/")[0]
        schema = StructType.fromJson(manifest["schema"])
        return cls(
            table_path, schema, dict(manifest["signatures"]), dict(manifest["folders"])
        )

    def to_json(self) -> str:
        """Serialize the manifest to the JSON format that :meth:`of` reads."""
        years = {
            "signatures": [*self.signatures.items()],
            "folders": [*self.folders.items()],
        }
        return json.dumps({"schema": self.schema.jsonValue(), **years})

    def paths(self, years: Iterable[Year] | None = None) -> list[str]:
        """Return the partition paths for the given years (all years by default)."""
        selected_years = (
            self.folders.keys() if years is None else self.folders.keys() & years
        )
        return [f"{self.table}/{self.folders[year]}" for year in selected_years]

    def read(
        self, spark: SparkSession, years: Iterable[Year] | None = None
    ) -> DataFrame:
        """Read the partitions for the given years (all years by default)."""
        return read_partitions(spark, self.schema, self.paths(years))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table's latest committed version, a specific version folder, or plain Parquet."""
    if version_match := re.fullmatch(r"(.+)/v([0-9]{8})/?", path):
        path = resolve_retained_version(spark, version_match[1], int(version_match[2]))
    return _read_folder(spark, resolve_read_path(spark, path), schema)


def resolve_retained_version(spark: SparkSession, table_path: str, version: int) -> str:
    """Return a committed version's folder, or raise :class:`ExpiredVersion` if it expired."""
    if exists(spark, version_folder(f"{table_path}/{EXPIRED_MARKER}", version)):
        raise ExpiredVersion(f"version {version} of {table_path} has expired")
    if (folder := version_folder(table_path, version)) not in list_committed_versions(
        spark, table_path
    ):
        raise FileNotFoundError(f"{table_path} has no finished version {version}")
    return folder


def read_partitions(
    spark: SparkSession, schema: StructType, folders: Iterable[str]
) -> DataFrame:
    """Read ``column=value`` partition folders from multiple writes, failing on any missing file."""

    def get_base_path(folder: str) -> str:
        return re.sub(r"(/[^/=]+=[^/]+)+$", "", folder)

    dfs = [
        spark.read.schema(schema)
        .options(basePath=base_path, ignoreMissingFiles=False)
        .parquet(*paths)
        for base_path, paths in itertools.groupby(sorted(folders), get_base_path)
    ]
    return (
        union_all(dfs).to(schema) if dfs else spark.createDataFrame([], schema).limit(0)
    )


def read_table_if_committed(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a table's latest committed version, or return None if nothing is committed yet."""
    latest = latest_version(spark, path)
    return None if latest is None else _read_folder(spark, latest)


def read_append_only_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the union of all committed versions of an append-only table."""
    folders = list_committed_versions(spark, path)
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*folders) if folders else empty_table(spark, schema)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.sql(
        f"SELECT r.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS r) WHERE false"
    )


def repartition_scan(df: DataFrame, *keys: str, min_rows: int = 10_000) -> DataFrame:
    """Repartition a Parquet scan across all cores if it has too few row groups to use them.

    Each row group is read by a single task. Use this for inputs of at least ``min_rows`` rows with
    expensive per-row work; large tables already have enough row groups and are returned unchanged.
    Rows with equal ``keys`` go to the same partition.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if (
        not files
        or 2 * len(files) > cores
        or not all(f.endswith(".parquet") for f in files)
    ):
        return df
    row_groups, row_count = map(
        sum, zip(*(read_parquet_counts(spark, unquote(file)) for file in files))
    )
    return (
        df
        if 2 * row_groups > cores or row_count < min_rows
        else df.repartition(cores, *keys)
    )


def table_properties(df: DataFrame) -> dict[str, str]:
    """Return the properties that a table was written with."""
    return df.schema[0].metadata.get(PROPERTIES_KEY, {})


def read_latest_properties(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the properties of a table's latest committed version, or ``{}`` if there is none."""
    df = read_table_if_committed(spark, path)
    return {} if df is None else table_properties(df)


def fingerprint_inputs(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """Hash the names, sizes and modification times of the input tables' files to detect changes."""
    paths = [f"{data_dir}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    file_hash_sql = "xxhash64(substring_index(path, '/', -1), length, modificationTime)"
    return str(
        files.selectExpr(f"sum(CAST({file_hash_sql} AS decimal(20)))").first()[0]
    )


def table_last_modified(df: DataFrame) -> date | None:
    """Return the date of a table's latest source archive, or None if the property is not set."""
    last_modified = table_properties(df).get(LAST_MODIFIED_PROPERTY)
    return date.fromisoformat(last_modified) if last_modified else None


def _read_folder(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if manifest := YearList.of(spark, folder):
        return read_partitions(spark, schema or manifest.schema, manifest.paths())
    reader = spark.read.option("ignoreMissingFiles", False)
    if schema:
        return reader.schema(schema).parquet(folder)
    df = reader.parquet(folder).drop(DIAGNOSTIC_COLUMN)
    # Spark infers an all-null partition column as void.
    void_casts = {
        name: df[name].cast("int") for name, dtype in df.dtypes if dtype == "void"
    }
    return df.withColumns(void_casts) if void_casts else df
