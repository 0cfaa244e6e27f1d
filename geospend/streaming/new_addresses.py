"""Geocode each address the first time it appears in a stream of actions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from geospend.operators.cleaning import clean_address_fields, filter_domestic
from geospend.operators.geocoding import (
    INDEX_KEY,
    build_address_index,
    look_up_distinct,
    clean_address_points,
)
from geospend.schemas import ADDRESS_FIELDS, RECIPIENT_ADDRESS, text_schema
from geospend.sinks.tables import write_table
from geospend.sources.files import exists, latest_version
from geospend.sources.tables import read_latest_properties
from geospend.streaming.runner import start
from geospend.workspace import materialize_in_buckets

RESULT_SCHEMA = f"{text_schema(ADDRESS_FIELDS)}, match string, lat double, lon double"

_SALT_BUCKETS = 16


def geocode_new_addresses(
    actions: DataFrame,
    address_points: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one geocoded row to ``target`` for each distinct address in the ``actions`` stream.

    The deduplication state retains every address indefinitely, so the table must always be used
    with the same checkpoint. The address points are bucketed once, so a micro-batch shuffles only
    its new addresses. Each table version records its batch ID, which makes replays idempotent.
    """
    spark = actions.sparkSession
    if latest_version(spark, target) and not exists(spark, checkpoint):
        raise ValueError(
            f"{target} was filled under another checkpoint than {checkpoint}"
        )
    index = materialize_in_buckets(
        build_address_index(clean_address_points(address_points)), INDEX_KEY
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if read_latest_properties(spark, target).get("batch") == str(batch_id):
            # A replayed batch must still be executed so that its addresses reach the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            geocoded = look_up_distinct(batch_df, index).select(
                *ADDRESS_FIELDS, "match", "lat", "lon"
            )
            write_table(geocoded, target, {"batch": str(batch_id)})

    # Deduplicate raw addresses first, as text normalization is expensive. Stateful deduplication has
    # no map-side combine, so salt the key to spread a high-volume vendor across tasks.
    salt = f"spark_partition_id() % {_SALT_BUCKETS} AS salt"
    raw_addresses = (
        filter_domestic(actions).selectExpr(*RECIPIENT_ADDRESS, salt).dropDuplicates()
    )
    addresses = raw_addresses.withColumns(
        clean_address_fields(*RECIPIENT_ADDRESS)
    ).select(*ADDRESS_FIELDS)
    return start(
        addresses.dropDuplicates().writeStream.foreachBatch(append_batch),
        checkpoint,
        interval,
    )
