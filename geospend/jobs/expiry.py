"""Expire superseded table versions and reclaim storage that no retained version references.

Versions share files, so this uses mark and sweep. Expired versions are marked first; after that,
reading them fails even if their data files still exist. The sweep is stateless: it compares stored
folders with those the retained versions reference, so it can be interrupted and rerun at any time.
"""

import logging
from collections.abc import Collection, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from geospend.jobs.loads import YearlyMaster
from geospend.sinks.tables import REPLACES_MARKER
from geospend.sources import files
from geospend.sources.tables import EXPIRED_MARKER, YearList, resolve_retained_version

log = logging.getLogger(__name__)

REPORT_SCHEMA = "folder string, bytes long, removed boolean"


def expire_versions(
    spark: SparkSession, table: str, keep: int = 1, held: Sequence[int] = ()
) -> DataFrame:
    """Expire all table versions except the latest ``keep`` and those pinned by readers (``held``).

    Returns each ``folder`` that no retained version references, with its size in ``bytes`` and
    whether it was ``removed``. Only folders written by the current run are removed. Folders from
    earlier runs are reported for as long as they exist; nothing reads them any more, so they can
    be deleted with external storage tools at any time.

    Supports snapshot-based master tables, tables partitioned by fiscal year such as the geocoded
    table, and any other table that is fully overwritten. In-progress writes are not affected.
    """
    if keep < 1:
        raise ValueError("at least the newest version must be kept")
    table = files.qualified(spark, table)
    master = YearlyMaster(spark, table)
    versions_root = master.catalog if master.version() else table
    retained_folders = _mark_expired(spark, versions_root, keep, held)

    referenced_paths = {
        *retained_folders,
        *(
            path
            for folder in retained_folders
            for path in _get_shared_year_paths(spark, folder)
        ),
    }
    sweep_roots = [
        folder
        for folder in files.list_versions(spark, versions_root)
        if folder < max(retained_folders)
    ]
    if versions_root != table:
        retained_versions = list(map(files.version_number, retained_folders))
        referenced_paths.update(
            path for version in retained_versions for path in master.folders(version)
        )
        sweep_roots += master.settled_writes(max(retained_versions))

    report = [
        (
            folder,
            files.folder_bytes(spark, folder),
            files.remove_own_folder(spark, folder),
        )
        for folder in _find_unreferenced_folders(spark, sweep_roots, referenced_paths)
    ]
    freed_bytes, remaining_bytes = (
        sum(size for _, size, removed in report if removed is status)
        for status in (True, False)
    )
    log.info(
        "%s: freed %d bytes; %d unneeded bytes of earlier runs remain",
        table,
        freed_bytes,
        remaining_bytes,
    )
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _mark_expired(
    spark: SparkSession, table: str, keep: int, held: Iterable[int]
) -> set[str]:
    """Write expiry markers and return the folders of the retained versions."""
    markers_root = f"{table}/{EXPIRED_MARKER}"
    expired_versions = set(
        map(files.version_number, files.list_versions(spark, markers_root))
    )
    committed_folders = files.list_committed_versions(spark, table)
    live_folders = [
        folder
        for folder in committed_folders
        if files.version_number(folder) not in expired_versions
    ]
    if not live_folders:
        raise FileNotFoundError(f"{table} has no finished version")
    if not files.exists(spark, f"{live_folders[-1]}/{REPLACES_MARKER}"):
        raise ValueError(
            f"the versions of {table} add to one another, so none can expire"
        )
    retained_folders = {
        *live_folders[-keep:],
        *(resolve_retained_version(spark, table, version) for version in held),
    }
    for folder in set(live_folders) - retained_folders:
        files.write_text(
            spark, files.version_folder(markers_root, files.version_number(folder))
        )
    return retained_folders


def _get_shared_year_paths(spark: SparkSession, version_folder: str) -> list[str]:
    manifest = YearList.of(spark, version_folder)
    return manifest.paths() if manifest else []


def _find_unreferenced_folders(
    spark: SparkSession, roots: Iterable[str], referenced_paths: Collection[str]
) -> list[str]:
    """Return the topmost folders at or below ``roots`` that contain no ``referenced_paths``."""
    ancestor_paths = {
        path[:i]
        for path in referenced_paths
        for i, char in enumerate(path)
        if char == "/"
    }

    def iter_unreferenced(folders: Iterable[str]) -> Iterator[str]:
        for folder in folders:
            if folder in referenced_paths:
                continue
            if folder in ancestor_paths:
                entries = files.entries(spark, folder)
                names = (
                    path.rpartition("/")[2]
                    for path, is_folder, *_ in entries
                    if is_folder
                )
                yield from iter_unreferenced(
                    [f"{folder}/{name}" for name in sorted(names)]
                )
            else:
                yield folder

    return list(iter_unreferenced(roots))
