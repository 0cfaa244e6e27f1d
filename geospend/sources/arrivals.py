"""Streaming source for files arriving under a folder, including hidden and empty files.

An offset is the latest file modification time plus a digest of all files up to that time, so its
size does not grow with the file count. A micro-batch contains the files between two such times.
A copied file can arrive with an old timestamp, however. The digest detects this and the micro-batch
replays the older files, so delivery is at-least-once and consumers skip files they have seen.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from geospend.sources.folders import (
    FILE_LISTING_SCHEMA,
    to_listing_batches,
    resolve_executor_uri,
    walk,
)
from geospend.sources.task_files import FileEntry
from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

_MIN_TIMESTAMP = -(1 << 62)


@dataclass
class _FolderPartition(InputPartition):
    """Folders to list, as (relative path, URI) pairs, and the modification time range to select."""

    folders: list[tuple[str, str]]
    since: int
    until: int


class FileArrivalStreamReader(DataSourceStreamReader):
    """Scans one folder at a time without retaining file names; executors list the new files."""

    def __init__(self, root: str, suffix: str, tasks: int):
        self._root = root
        self._suffix = suffix
        self._tasks = tasks

    def initialOffset(self) -> dict:
        return {"until": _MIN_TIMESTAMP, "digest": 0}

    def latestOffset(self) -> dict:
        until, digest = _MIN_TIMESTAMP, 0
        for path, file in walk("", self._root, self._suffix):
            until = max(until, file.modified_at)
            digest = digest ^ _file_fingerprint(path, file)
        return {"until": until, "digest": digest}

    def partitions(self, start: dict, end: dict) -> list[_FolderPartition]:
        max_mtime_by_folder, digest = {}, 0
        for path, file in walk("", self._root, self._suffix):
            folder = path.rpartition("/")[0], file.uri.rpartition("/")[0]
            max_mtime_by_folder[folder] = max(
                max_mtime_by_folder.get(folder, _MIN_TIMESTAMP), file.modified_at
            )
            if file.modified_at <= start["until"]:
                digest ^= _file_fingerprint(path, file)
        since = start["until"] if digest == start["digest"] else _MIN_TIMESTAMP
        folders = sorted(
            folder for folder, mtime in max_mtime_by_folder.items() if mtime > since
        )
        num_partitions = max(min(len(folders), self._tasks), 1)
        return [
            _FolderPartition(folders[i::num_partitions], since, end["until"])
            for i in range(num_partitions)
        ]

    def read(self, partition: _FolderPartition) -> Iterator[pa.RecordBatch]:
        return to_listing_batches(
            (path, entry)
            for folder in partition.folders
            for path, entry in walk(*folder, self._suffix, limit=1)
            if not entry.is_folder
            and partition.since < entry.modified_at <= partition.until
        )


class FileArrivalDataSource(DataSource):
    """Spark data source backed by :class:`FileArrivalStreamReader`."""

    @classmethod
    def name(cls) -> str:
        return "file_arrivals"

    def schema(self) -> StructType:
        return from_arrow_schema(FILE_LISTING_SCHEMA)

    def streamReader(self, schema: StructType) -> FileArrivalStreamReader:
        options = self.options
        return FileArrivalStreamReader(
            options["root"], options["suffix"], int(options["tasks"])
        )


def watch_folder(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Return a streaming DataFrame of ``list_files`` rows. The folder need not exist yet.

    Fails fast if executors cannot access its storage directly.
    """
    options = {
        "root": resolve_executor_uri(spark, root),
        "tasks": spark.sparkContext.defaultParallelism,
    }
    spark.dataSource.register(FileArrivalDataSource)
    return (
        spark.readStream.format(FileArrivalDataSource.name())
        .options(**options, suffix=suffix)
        .load()
    )


def _file_fingerprint(path: str, file: FileEntry) -> int:
    metadata = f"{file.modified_at} {file.bytes} {path}".encode()
    return int.from_bytes(hashlib.blake2b(metadata, digest_size=7).digest())
