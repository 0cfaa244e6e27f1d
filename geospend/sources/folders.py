"""Distributed file listing for any storage the session can read.

Spark's built-in file sources hold the entire listing on the driver and skip empty and hidden files
(``_x``, ``.x``). Here the listing is a DataFrame that executors build level by level.

Python workers have no JVM, so they open files through Arrow after Hadoop has resolved any mount
tables. Storage that only Hadoop can access is listed through Hadoop, one page at a time, and its
files are staged in the shared folder on demand.
"""

import hashlib
import itertools
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from geospend.frames import union_all
from geospend.sources import files
from geospend.sources.task_files import (
    FileEntry,
    is_accessible,
    create_file,
    list_entries,
)
from geospend.workspace import (
    materialize,
    run_with_metrics,
    make_scratch_folder,
    pickle_module_by_value,
)

pickle_module_by_value(__name__)

# ``uri`` is the file's physical location; ``direct`` is whether executors can open it there.
FILE_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "uri": pa.string(),
        "is_folder": pa.bool_(),
        "bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "direct": pa.bool_(),
    }
)
# After this many entries under one folder, a task defers unvisited subfolders to the next level.
ENTRIES_PER_STEP = 2000

_LISTING_PAGE_SIZE = 10_000
_MAX_STAGED_FILE_BYTES = (2 << 30) - 64

Batches = Iterator[pa.RecordBatch]


def resolve_executor_uri(spark: SparkSession, path: str) -> str:
    """Return the URI at which executors can open or create a path. Raises if it is inaccessible."""
    existing_path = files.qualified(spark, path)
    subpath = ""
    while "/" in existing_path and not files.exists(spark, f"{existing_path}/"):
        existing_path, _, name = existing_path.rpartition("/")
        subpath = f"/{name}{subpath}"
    uri = files.resolved(spark, f"{existing_path}/")
    if not is_accessible(uri):
        raise ValueError(
            f"tasks cannot open {uri}: pyarrow.fs has no access to that storage"
        )
    return uri.rstrip("/") + subpath


def list_files(
    spark: SparkSession,
    root: str,
    suffix: str = "",
    required: bool = False,
    entries_per_step: int = ENTRIES_PER_STEP,
) -> DataFrame:
    """Recursively list the files under ``root`` that end with ``suffix``.

    Rows follow :data:`FILE_LISTING_SCHEMA`, with ``path`` relative to ``root``. If ``required`` is
    set, raises when the folder is missing or contains no matching files.
    """
    root_exists = files.exists(spark, root)
    if required and not root_exists:
        raise FileNotFoundError(f"folder {root} does not exist")

    def expand_folders(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"])).cast(FILE_LISTING_SCHEMA)
            for folder in (
                batch.filter(batch["is_folder"]).select(["path", "uri"]).to_pylist()
            ):
                yield from to_listing_batches(
                    walk(folder["path"], folder["uri"], suffix, entries_per_step)
                )

    metric_exprs = expr("count_if(is_folder) AS folders"), expr(
        "count_if(NOT is_folder) AS files"
    )
    pending_df = _find_listing_roots(spark, root if root_exists else None, suffix)
    file_dfs, file_count = [], 0
    while True:
        level_df, metrics = run_with_metrics(
            pending_df.mapInArrow(expand_folders, pending_df.schema),
            materialize,
            *metric_exprs,
        )
        file_dfs.append(level_df.where("NOT is_folder"))
        file_count += metrics["files"]
        if not metrics["folders"]:
            break
        num_partitions = min(
            metrics["folders"], 4 * spark.sparkContext.defaultParallelism
        )
        pending_df = level_df.where("is_folder").repartition(num_partitions)
    if required and not file_count:
        raise FileNotFoundError(f"no {suffix} file under {root}")
    return union_all(file_dfs)


def stage_inaccessible_files(listing: DataFrame) -> DataFrame:
    """Stage files that executors cannot open, and return the listing with ``uri`` updated.

    Files that are not ``direct`` are copied to the shared folder with Spark's ``binaryFile``
    reader, which is limited to 2 GB per file. The few files it skips are copied through Hadoop.
    """
    spark = listing.sparkSession
    inaccessible_df = listing.where("NOT direct").select("uri", "bytes")
    if inaccessible_df.isEmpty():
        return listing
    if oversized_file := inaccessible_df.where(
        col("bytes") > _MAX_STAGED_FILE_BYTES
    ).first():
        raise ValueError(
            f"{oversized_file.uri} is too large to relay; give pyarrow.fs access to it"
        )
    staging_folder = resolve_executor_uri(spark, make_scratch_folder(spark, "relayed"))

    def get_staged_uri(uri: str) -> str:
        return f"{staging_folder}/{hashlib.sha256(uri.encode()).hexdigest()}"

    def write_staged_files(batches: Batches) -> Batches:
        for batch in batches:
            for uri, content in zip(*batch.columns):
                with create_file(get_staged_uri(uri.as_py())) as staged_file:
                    staged_file.write(content.as_buffer())
            yield batch.select(["path"])

    for page in itertools.batched(
        inaccessible_df.toLocalIterator(), _LISTING_PAGE_SIZE
    ):
        escaped_uris = []
        for uri, size in page:
            if not size or re.search(r"/[_.][^/]*$|\._COPYING_$", uri):
                files.copy_file(spark, uri, get_staged_uri(uri))
            else:
                escaped_uris.append(re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", uri))
        if escaped_uris:
            binary_df = spark.read.format("binaryFile").load(
                escaped_uris, recursiveFileLookup=True
            )
            staged_df = binary_df.select("path", "content").mapInArrow(
                write_staged_files, "path string"
            )
            staged_df.write.format("noop").mode("append").save()
    staged_uri = concat(lit(f"{staging_folder}/"), sha2("uri", 256))
    uri = when(col("direct"), col("uri")).otherwise(staged_uri)
    return listing.withColumns({"uri": uri, "direct": lit(True)})


def walk(
    path: str, uri: str, suffix: str, limit: int | None = None
) -> Iterator[tuple[str, FileEntry]]:
    """Walk the folder at ``uri`` breadth-first, yielding files that end with ``suffix``.

    ``path`` is the folder's own relative path. Once ``limit`` entries have been listed, unvisited
    folders are yielded instead of traversed.
    """
    queue = deque([(path, FileEntry(uri, True, 0, 0))])
    entry_count = 0
    while queue and (limit is None or entry_count < limit):
        parent, folder = queue.popleft()
        for entry in list_entries(folder.uri):
            entry_count += 1
            if entry.is_folder:
                queue.append((_child_path(parent, entry.uri), entry))
            elif entry.uri.endswith(suffix):
                yield _child_path(parent, entry.uri), entry
    yield from queue


def to_listing_batches(entries: Iterable[tuple[str, FileEntry]]) -> Batches:
    """Convert executor-accessible (path, entry) pairs to :data:`FILE_LISTING_SCHEMA` batches."""
    return map(
        _to_record_batch,
        itertools.batched(
            ((path, *entry, True) for path, entry in entries), _LISTING_PAGE_SIZE
        ),
    )


def _find_listing_roots(
    spark: SparkSession, root: str | None, suffix: str
) -> DataFrame:
    """Find the topmost executor-accessible folders under ``root``, plus any files outside them."""

    def iter_roots(path: str, location: str) -> Iterator[tuple]:
        if is_accessible(uri := files.resolved(spark, location)):
            yield path, uri.rstrip("/"), True, 0, 0, True
            return
        for entry in map(FileEntry._make, files.entries(spark, location)):
            if entry.is_folder:
                yield from iter_roots(_child_path(path, entry.uri), entry.uri)
            elif entry.uri.endswith(suffix):
                yield _child_path(path, entry.uri), *entry, False

    def to_dataframe(page: tuple[tuple, ...]) -> DataFrame:
        df = spark.createDataFrame(
            pa.table(_to_record_batch(page)), from_arrow_schema(FILE_LISTING_SCHEMA)
        )
        return materialize(df) if len(page) == _LISTING_PAGE_SIZE else df

    pages = itertools.batched(iter_roots("", root) if root else (), _LISTING_PAGE_SIZE)
    return union_all(list(map(to_dataframe, pages)) or [to_dataframe(())])


def _to_record_batch(rows: tuple[tuple, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(FILE_LISTING_SCHEMA))
    )


def _child_path(parent: str, uri: str) -> str:
    return f"{parent}/{uri.rpartition('/')[2]}".lstrip("/")
