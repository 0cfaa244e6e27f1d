"""Shared helpers for reading file streams and starting streaming queries."""

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from geospend.schemas import INPUT_SCHEMAS

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that picks up new files recursively, in modification time order."""
    # By default Spark ignores files over a week older than the latest, which can skip copied files.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_input_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of an input table."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(INPUT_SCHEMAS[table_name])
        .parquet(folder)
    )


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that triggers every ``interval``, such as ``10 minutes``.

    Without an interval, it processes all available input and stops, which suits scheduled jobs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@contextlib.contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Use ``count`` state store partitions for queries first started within this context.

    A streaming query inherits the session's shuffle partition count and is never coalesced at
    runtime.
    """
    original_count = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, count)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_count)
