"""Address and location dimensions derived from transactions.

Geocoding runs on these dimensions, which are far smaller than the transaction table. They all
derive from the distinct *raw* recipient locations, so expensive text cleaning runs once per raw
location instead of once per transaction. Map-side partial aggregation means that even a vendor
with a third of all rows shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from geospend.frames import (
    broadcast_if_small,
    is_broadcastable,
    force_sort_merge_join,
    split_hot_keys,
    with_columns_once,
)
from geospend.functions.keys import fingerprint, public_id
from geospend.functions.numbers import total
from geospend.operators.cleaning import clean_vendor, clean_address_fields, with_amount
from geospend.schemas import (
    ADDRESS_FIELDS,
    LOCATION_SOURCES,
    RECIPIENT_ADDRESS,
    TRANSACTION_KEY,
)

# The source columns from which a location is derived.
RAW_LOCATION_COLUMNS = (
    "recipient_uei",
    "recipient_name",
    *RECIPIENT_ADDRESS,
    LOCATION_SOURCES["cd"],
    LOCATION_SOURCES["county"],
)


def with_location_fields(transactions: DataFrame) -> DataFrame:
    """Rename the eight location columns of the master table to their short names."""
    short_names = {column: field for field, column in LOCATION_SOURCES.items()}
    return transactions.withColumnsRenamed(short_names)


def with_location_id(transactions: DataFrame) -> DataFrame:
    """Add ``location_id``, a 16-byte hash key of the raw location columns."""
    return transactions.withColumn("location_id", fingerprint(RAW_LOCATION_COLUMNS))


def aggregate_raw_locations(
    transactions: DataFrame, *aggregations: Column
) -> DataFrame:
    """Return one row per raw location with ``location_id``, cleaned fields and ``transactions``.

    Several raw locations can normalize to the same location. ``aggregations`` are additional
    aggregate expressions to compute.
    """
    aggregated = transactions.groupBy(*RAW_LOCATION_COLUMNS).agg(
        expr("count(*) AS transactions"), *aggregations
    )
    return clean_raw_locations(aggregated)


def clean_raw_locations(raw_locations: DataFrame) -> DataFrame:
    """Add ``location_id`` and the cleaned location fields to distinct raw locations."""
    renamed = with_location_fields(clean_vendor(with_location_id(raw_locations)))
    return with_columns_once(renamed, clean_address_fields(*RECIPIENT_ADDRESS))


def aggregate_activity(transactions: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Sum ``transactions`` and ``obligation`` per address or location, treating nulls as equal."""
    raw_locations = aggregate_raw_locations(
        with_amount(transactions), expr("sum(amount) AS amount")
    )
    return raw_locations.groupBy(*fields).agg(
        expr("sum(transactions) AS transactions"), total().alias("obligation")
    )


def build_address_dimension(transactions: DataFrame) -> DataFrame:
    """Return each address with its counts of transactions, vendors and raw street variants.

    ``address_id`` depends only on the address, so it is stable across runs.
    """
    addresses = aggregate_raw_locations(transactions).groupBy(*ADDRESS_FIELDS)
    return addresses.agg(
        public_id(ADDRESS_FIELDS).alias("address_id"),
        expr("sum(transactions) AS transactions"),
        expr("count(DISTINCT uei) AS ueis"),
        expr("count(DISTINCT recipient_address_line_1) AS spellings"),
    )


def get_address_first_seen(transactions: DataFrame) -> DataFrame:
    """Return each address with its ``transactions`` count and earliest load timestamp."""
    raw_locations = aggregate_raw_locations(
        transactions, expr("min(loaded_at) AS loaded_at")
    )
    return raw_locations.groupBy(*ADDRESS_FIELDS).agg(
        expr("sum(transactions) AS transactions"),
        expr("min(loaded_at) AS first_loaded_at"),
    )


def with_location_columns(
    transactions: DataFrame,
    locations: DataFrame,
    rows_per_salt: int = 250_000,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Left-join transactions to the materialized ``locations`` table on ``location_id``.

    This is the only join over all transactions. If ``locations`` is small, it is broadcast and the
    transactions are not shuffled. Otherwise only the hot keys are broadcast, and the remaining
    transactions go through a salted shuffle join in a second scan. Each remaining location is
    replicated once per ``rows_per_salt`` of its ``transactions``, which are distributed across the
    replicas, so that a skewed vendor is spread over as many tasks as it needs.

    ``also_on`` lists additional join keys, which are compared with null-safe equality.
    """
    keyed = with_location_id(transactions)
    if also_on:
        composite_key = fingerprint(["location_id", *also_on])
        keyed = keyed.withColumn("location_id", composite_key)
        locations = locations.withColumn("location_id", composite_key).drop(*also_on)
    if is_broadcastable(locations):
        lookup = broadcast(locations.drop("transactions"))
        return keyed.join(lookup, "location_id", "left").drop("location_id")

    hot_locations, cold_locations = split_hot_keys(
        locations, "location_id", "transactions"
    )
    hot_joined = keyed.join(
        broadcast(hot_locations.drop("transactions")), "location_id"
    )
    cold_transactions = keyed.join(
        broadcast(hot_locations.select("location_id")), "location_id", "left_anti"
    )

    with_salt_counts = cold_locations.withColumn(
        "salts", expr(f"ceil(transactions / {rows_per_salt:d})")
    )
    skewed_keys = broadcast_if_small(
        with_salt_counts.filter("salts > 1").select("location_id", "salts")
    )
    # Hash the partition ID too, so that exact duplicates can also be spread across salts.
    salt = expr(
        f"pmod(xxhash64({TRANSACTION_KEY}, spark_partition_id()), coalesce(salts, 1))"
    )
    salted = cold_transactions.join(skewed_keys, "location_id", "left").withColumn(
        "salt", salt
    )
    replicated = with_salt_counts.withColumn(
        "salt", expr("explode(sequence(0, salts - 1))")
    )
    cold_joined = salted.join(
        force_sort_merge_join(replicated), ["location_id", "salt"], "left"
    )
    return hot_joined.unionByName(
        cold_joined.drop("salt", "salts", "transactions")
    ).drop("location_id")
