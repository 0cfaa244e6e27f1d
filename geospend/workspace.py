"""Cluster utilities for fault-tolerant intermediate results and shipping code to executors."""

import contextlib
import sys
import threading
import uuid
import weakref
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from geospend.sources.files import (
    make_folder_exclusive,
    make_session_folder,
    remove_own_folder,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

_stored_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
# Maps (session, config key) to (reference count, original value for the last thread to restore).
_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_overrides_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A session without that setting uses its warehouse, provided that all executors can reach it.
    """
    sc = spark.sparkContext
    current_folder = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_folder
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
        if folder.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
    if not current_folder or urlparse(folder).path not in current_folder:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that plans that reuse it or extend it in a loop compute it only once."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def run_with_metrics[T](
    df: DataFrame, action: Callable[[DataFrame], T], *metrics: Column
) -> tuple[T, dict]:
    """Run an ``action`` that writes ``df``, collecting named aggregate metrics in the same pass."""
    observation = Observation()
    return action(df.observe(observation, *metrics)), observation.get


def materialize_in_buckets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`materialize`, but later joins on ``keys`` neither shuffle nor sort these rows."""
    # Disable AQE, as an adaptive plan does not expose its output partitioning to the checkpoint.
    no_aqe_session = _clone_session(
        df.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    )
    bucketed = materialize(
        _bind_to_session(
            df.repartition(*keys).sortWithinPartitions(*keys), no_aqe_session
        )
    )
    return _bind_to_session(bucketed, df.sparkSession)


def store(
    df: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Like :func:`materialize`, but for results that are wide or required a large shuffle.

    The result is written as compressed Parquet, so readers benefit from column pruning, and its
    shuffle files are deleted immediately.
    """
    spark = df.sparkSession
    folder = f"{make_scratch_folder(spark, label)}/rows"
    make_folder_exclusive(spark, folder)
    with _shuffle_cleanup(spark):
        df.write.options(**options or {}).parquet(folder, "append", compression="zstd")
    stored = spark.read.schema(df.schema).parquet(folder)
    _stored_paths[stored] = folder
    return stored


def release(*dfs: DataFrame) -> None:
    """Delete :func:`store` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _stored_paths.pop(df, None):
            remove_own_folder(df.sparkSession, folder)


def concurrent_writers(
    spark: SparkSession, open_files: int
) -> contextlib.AbstractContextManager:
    """Let tasks write to several table partitions concurrently instead of sorting their rows.

    Sorting wide rows takes ten times their Parquet size and spills to disk. A task falls back to
    sorting its remaining rows once it reaches ``open_files`` partitions, which bounds its memory.
    """
    configured_limit = int(spark.conf.get(_MAX_CONCURRENT_WRITERS))
    return _override_conf(
        spark, _MAX_CONCURRENT_WRITERS, str(configured_limit or open_files)
    )


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that small ones do not leave the cluster idle."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(with_session(action)) for action in actions]
    return [future.result() for future in futures]


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage for the lifetime of the application."""
    return make_session_folder(spark, shared_folder(spark), label)


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so its code ships with the tasks that call it.

    Executors then do not need this package installed, as long as the shipped functions call only
    other shipped functions.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides that do not affect jobs in the original session."""
    clone = spark.newSession()
    for name, value in (
        spark.conf.getAll | dict(settings)
    ).items() - clone.conf.getAll.items():
        clone.conf.set(name, value)
    return clone


def _bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return a DataFrame with the same plan that runs under the config of ``session``."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _shuffle_cleanup(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Enable shuffle file cleanup for actions run within this context."""
    return _override_conf(spark, _SHUFFLE_CLEANUP, "true")


@contextlib.contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a config value and restore it when the last concurrent thread exits.

    This modifies the session itself because a cloned session may start its own Python workers.
    """
    with _overrides_lock:
        ref_count, original_value = _overrides.get((spark, name)) or (
            0,
            spark.conf.get(name),
        )
        spark.conf.set(name, value)
        _overrides[spark, name] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _overrides_lock:
            if remaining_refs := _overrides.pop((spark, name))[0] - 1:
                _overrides[spark, name] = remaining_refs, original_value
            else:
                spark.conf.set(name, original_value)
