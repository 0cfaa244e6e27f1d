"""Hadoop FileSystem helpers that work on any storage Spark can read and write."""

import contextlib
import re
import uuid
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Valid as both a glob and a regular expression.
_VERSION_GLOB = "v" + "[0-9]" * 8
_SUCCESS_MARKER = "/_SUCCESS"

# Folders created by this run. Nothing outside them is ever deleted.
_made_in_this_run: set[str] = set()


def qualified(spark: SparkSession, path: str) -> str:
    """Return the path qualified with the scheme and authority Spark would use."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolved(spark: SparkSession, path: str) -> str:
    """Resolve an existing path to its physical location, applying mount tables like ``viewfs``."""
    fs, hadoop_path = _locate(spark, path)
    try:
        return fs.resolvePath(hadoop_path).toString()
    except Py4JJavaError:
        return qualified(spark, path)


def entries(spark: SparkSession, path: str) -> Iterator[tuple[str, bool, int, int]]:
    """Page through a folder, yielding (path, is_folder, size in bytes, mtime in microseconds)."""
    fs, hadoop_path = _locate(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        modified_at = status.getModificationTime() * 1000
        yield status.getPath().toString(), not status.isFile(), status.getLen(), modified_at


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def read_parquet_counts(spark: SparkSession, file: str) -> tuple[int, int]:
    """Read the row group count and row count from a Parquet file's footer."""
    _, hadoop_path = _locate(spark, file)
    reader_class = _jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    with contextlib.closing(
        reader_class.open(_hadoop_conf(spark), hadoop_path)
    ) as reader:
        return reader.getRowGroups().size(), reader.getRecordCount()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def make_folder_exclusive(spark: SparkSession, path: str) -> None:
    """Create a folder that does not exist yet, and that this run may therefore remove again."""
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    _made_in_this_run.add(fs.makeQualified(hadoop_path).toString())


def remove_own_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder and return True if this run created it or an ancestor; else return False."""
    fs, hadoop_path = _locate(spark, path)
    segments = fs.makeQualified(hadoop_path).toString().split("/")
    if _made_in_this_run.isdisjoint(
        "/".join(segments[:end]) for end in range(len(segments) + 1)
    ):
        return False
    if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
        raise OSError(f"could not remove {path}")
    return True


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder within a file system, creating the destination's parent if needed."""
    (fs, src), (_, dst) = _locate(spark, path), _locate(spark, new_path)
    if not (fs.mkdirs(dst.getParent()) and fs.rename(src, dst)):
        raise OSError(f"could not move {path} to {new_path}")


def copy_file(spark: SparkSession, path: str, new_path: str) -> None:
    """Copy a file as a stream, within or across file systems."""
    copy_args = *_locate(spark, path), *_locate(spark, new_path)
    _jvm_class(spark, "org.apache.hadoop.fs.FileUtil").copy(
        *copy_args, False, _hadoop_conf(spark)
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    with contextlib.closing(fs.create(hadoop_path)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    with contextlib.closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def has_partitions(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains Hive-style ``column=value`` partitions."""
    fs, pattern = _locate(spark, f"{folder}/*=*")
    return bool(fs.globStatus(pattern))


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Write the ``_SUCCESS`` marker that tells readers a version is complete."""
    write_text(spark, folder + _SUCCESS_MARKER)


def make_session_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named temporary folder that is deleted when the application exits."""
    folder = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def version_folder(target: str, version: int) -> str:
    """Return the folder path for a given version of a target."""
    return f"{target}/v{version:08d}"


def version_number(folder: str) -> int:
    """Parse the version number from a path built by :func:`version_folder`."""
    return int(folder.rpartition("v")[2])


def list_versions(spark: SparkSession, target: str) -> list[str]:
    """List a target's version folders, oldest first, including aborted and in-progress writes."""
    return _glob_versions(spark, target)


def list_committed_versions(spark: SparkSession, target: str) -> list[str]:
    """List a target's committed version folders, oldest first."""
    return _glob_versions(spark, target, holding=_SUCCESS_MARKER)


def latest_version(spark: SparkSession, target: str) -> str | None:
    """Return a target's latest committed version folder, or None if there is none."""
    newest_first = reversed(_glob_versions(spark, target))
    return next(
        (folder for folder in newest_first if exists(spark, folder + _SUCCESS_MARKER)),
        None,
    )


def next_version(spark: SparkSession, target: str) -> str:
    """Return the folder for a target's next write, skipping folders left by aborted writes."""
    versions = _glob_versions(spark, target)
    return version_folder(target, version_number(versions[-1]) + 1 if versions else 1)


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return the latest committed version under ``path``, or ``path`` itself if unversioned."""
    latest = latest_version(spark, path)
    if latest is None and _glob_versions(spark, path):
        raise FileNotFoundError(f"{path} has no finished version")
    return latest or path


def _glob_versions(spark: SparkSession, target: str, holding: str = "") -> list[str]:
    fs, pattern = _locate(spark, f"{target}/{_VERSION_GLOB}{holding}")
    statuses = fs.globStatus(pattern)
    paths = _jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Streaming queries create thousands of versions, so fetch the paths from the JVM as one string.
    listing = _jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    names = re.findall(f"/({_VERSION_GLOB}){holding}[,}}]", listing)
    return sorted(f"{target}/{name}" for name in names)


def _locate(spark: SparkSession, path: str):
    hadoop_path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_hadoop_conf(spark)), hadoop_path


def _hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration the session's readers use, including runtime overrides."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
