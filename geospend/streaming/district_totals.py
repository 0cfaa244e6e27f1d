"""Incrementally aggregate obligations by district and fiscal year from a stream of actions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from geospend.frames import broadcast_if_small
from geospend.functions.keys import fingerprint
from geospend.functions.numbers import total
from geospend.operators.addresses import with_location_id
from geospend.operators.cleaning import filter_domestic, with_amount, with_calendar
from geospend.schemas import PUBLISHED_COLUMNS
from geospend.sinks.tables import write_table
from geospend.sources.tables import read_table_if_committed, table_properties
from geospend.streaming.runner import start

_BATCH_PROPERTY = "last_batch_id"


def maintain_district_totals(
    actions: DataFrame,
    location_districts: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the totals table at ``target`` after each micro-batch of ``actions``.

    Exact duplicates are counted once, no matter how late they arrive; the state store holds a
    16-byte digest of each row. Each table version records its batch ID, which makes replays
    idempotent. A target must always be used with the same checkpoint.
    """
    districts = broadcast_if_small(location_districts.select("location_id", "geoid"))
    cleaned = with_location_id(with_calendar(with_amount(filter_domestic(actions))))
    digest = fingerprint(PUBLISHED_COLUMNS).alias("digest")
    rows = cleaned.select(digest, "location_id", "fiscal_year", "amount")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        _merge_batch_into_totals(batch_df, batch_id, districts, target)

    writer = (
        _deduplicate_stream(rows)
        .writeStream.outputMode("update")
        .foreachBatch(merge_batch)
    )
    return start(writer, checkpoint, interval)


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side before the shuffle, so a
    heavily duplicated row does not overload a single task.
    """
    timestamped = df.withColumn("batch_time", current_timestamp())
    is_new = expr("min(batch_time) = max(batch_time) AS is_new")
    return timestamped.groupBy(*df.columns).agg(is_new).filter("is_new").drop("is_new")


def _merge_batch_into_totals(
    batch_df: DataFrame, batch_id: int, districts: DataFrame, target: str
) -> None:
    """Add a batch to the totals and write a new version, unless the batch is already committed."""
    existing = read_table_if_committed(batch_df.sparkSession, target)
    if (
        existing is not None
        and int(table_properties(existing)[_BATCH_PROPERTY]) >= batch_id
    ):
        # A replayed batch must still be executed so that its digests reach the state store.
        batch_df.write.format("noop").mode("append").save()
        return

    # Pre-aggregate by location so that a high-volume vendor does not skew the join.
    location_totals = batch_df.groupBy("location_id", "fiscal_year").agg(
        expr("count(*) AS transactions"), total().alias("obligation")
    )
    rows = location_totals.join(districts, "location_id", "left").drop("location_id")
    rows = rows if existing is None else rows.unionByName(existing)
    totals = rows.groupBy("geoid", "fiscal_year").agg(
        expr("sum(transactions) AS transactions"),
        total("obligation").alias("obligation"),
    )
    write_table(totals, target, {_BATCH_PROPERTY: str(batch_id)})
