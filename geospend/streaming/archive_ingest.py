"""Watch the download folder and ingest each new archive once."""

import itertools
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import now, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from geospend.frames import union_all
from geospend.jobs.expiry import expire_versions
from geospend.jobs.intake import report_skipped, write_transactions
from geospend.jobs.loads import YearlyMaster
from geospend.sources.archives import ARCHIVE_SUFFIX, list_members
from geospend.sources.arrivals import watch_folder
from geospend.streaming.runner import start
from geospend.workspace import materialize


def ingest_archives(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> StreamingQuery:
    """Incrementally load the archives under ``source`` into the :class:`YearlyMaster` at ``target``.

    A newer, readable snapshot overwrites its fiscal year. The latest snapshot of each year is tried
    first, so duplicates and older snapshots are parsed only if it is corrupt. Unreadable archives
    are logged to ``<target>/skipped``. Partial downloads have a different suffix and are ignored.

    A backlog is processed in arrival order and published in batches of about ``files_per_batch``
    archives. If ``keep_versions`` is set, older versions are expired after each batch. Without an
    ``interval``, this blocks until all available input is processed and returns the stopped query.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        master = YearlyMaster(batch_df.sparkSession, target)
        for archives in _iter_new_archive_batches(
            materialize(batch_df), master, files_per_batch
        ):
            _ingest_batch(archives, master, f"{target}/skipped")
            if keep_versions:
                expire_versions(batch_df.sparkSession, target, keep_versions)

    writer = watch_folder(spark, source, ARCHIVE_SUFFIX).writeStream.foreachBatch(
        process_batch
    )
    # With a Python data source, availableNow would stop right after replaying an interrupted batch.
    query = start(writer, checkpoint, interval or "0 seconds")
    if not interval:
        query.processAllAvailable()
        query.stop()
    return query


def _iter_new_archive_batches(
    archives: DataFrame, master: YearlyMaster, files_per_batch: int | None
) -> Iterator[DataFrame]:
    """Yield batches of archives not yet in the master, as the source may redeliver loaded ones."""
    loaded_paths = master.archives().selectExpr("archive_name AS path")
    new_archives = materialize(archives.join(loaded_paths, "path", "left_anti"))
    if not (num_files := new_archives.count()):
        return
    num_batches = math.ceil(num_files / (files_per_batch or num_files))
    mtime = unix_micros("modified_at")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds, max_mtime = new_archives.select(
        percentile_approx(mtime, quantiles), F.max(mtime)
    ).first()
    for lower, upper in itertools.pairwise([-math.inf, *sorted({*bounds, max_mtime})]):
        yield new_archives.filter((mtime > lower) & (mtime <= upper))


def _ingest_batch(archives: DataFrame, master: YearlyMaster, skipped_path: str) -> None:
    """Write the latest snapshots' rows once and publish the archives with no corrupt members."""

    def prepare_rows(df: DataFrame) -> DataFrame:
        with_metadata = df.withColumnRenamed("path", "archive_name").withColumn(
            "loaded_at", now()
        )
        return master.arrange(with_metadata)

    members = list_members(archives)
    write_folders = []
    while True:
        corrupt_members = members.filter("status LIKE 'bad%'")
        valid_archives = archives.join(corrupt_members, "path", "left_anti").selectExpr(
            "path AS archive_name"
        )
        latest_archives = master.would_be_current(valid_archives).selectExpr(
            "archive_name AS path"
        )
        pending = materialize(
            members.filter("status IS NULL").join(latest_archives, "path", "left_semi")
        )
        with master.new_write() as folder:
            processed = write_transactions(
                pending, folder, prepare_rows, "archive"
            ).members
        write_folders.append(folder)
        other_members = members.join(pending, ["path", "member_no"], "left_anti")
        members = materialize(union_all([other_members, processed]))
        if processed.filter("status = 'bad_member'").isEmpty():
            break

    report_skipped(members, skipped_path)
    load_timestamps = {"first_loaded_at": now(), "last_loaded_at": now()}
    master.publish(valid_archives.withColumns(load_timestamps), write_folders)
