"""Queries that geocode addresses and transactions and check the quality of the results."""

import functools
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from geospend.frames import prepare_for_skew_join
from geospend.functions.addresses import clean_zip
from geospend.functions.geometry import is_valid_lat_lon
from geospend.jobs.address_batches import (
    DEFAULT_COLUMN_MAPPING,
    ingest_responses,
    write_pending_requests,
)
from geospend.jobs.geocoded import geocode_by_exchange, update_geocoded
from geospend.operators import addresses, fallback, geocoding, inexact_matching
from geospend.operators.attribution import ATTRIBUTED_COLUMNS
from geospend.operators.cleaning import clean_recipient, map_columns
from geospend.plans.inputs import RUN_TIMES, Inputs
from geospend.reports import geocoding_quality
from geospend.schemas import (
    ADDRESS_FIELDS,
    CLEAN_COLUMNS,
    LOCATION_FIELDS,
    REQUEST_FIELDS,
    TRANSACTION_KEY,
)
from geospend.sinks.exports import write_csv
from geospend.sources.tables import read_table, repartition_scan
from geospend.spatial.nearest import find_nearest_within
from geospend.workspace import materialize, make_scratch_folder

GEOCODED_COLUMNS = (
    TRANSACTION_KEY,
    "archive_name",
    "federal_action_obligation",
    *CLEAN_COLUMNS,
    "lat",
    "lon",
    "match",
)


def address_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return distinct cleaned addresses with IDs that are stable across runs, and write a CSV."""
    dimension = materialize(
        addresses.build_address_dimension(Inputs(spark, data_dir).domestic)
    )
    write_csv(dimension, target or make_scratch_folder(spark, "addresses"))
    return dimension


def new_addresses(
    spark: SparkSession, data_dir: str, previous_run: datetime = RUN_TIMES[0]
) -> DataFrame:
    """Return addresses first loaded since the previous run; only these need geocoding."""
    first_seen = addresses.get_address_first_seen(Inputs(spark, data_dir).domestic)
    return first_seen.filter(col("first_loaded_at") >= previous_run)


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each distinct address against the reference address points."""
    return Inputs(spark, data_dir).geocoded_addresses.drop("transactions", "obligation")


def parse_geocoder_responses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse batch geocoder response lines into columns, writing rejected lines to ``target``."""
    responses = Inputs(spark, data_dir).table("geocoder_responses")
    return ingest_responses(
        responses, target or make_scratch_folder(spark, "rejected")
    ).selectExpr(
        "response_id",
        "accepted",
        "id",
        "input_address",
        "match",
        "match_type",
        "matched_address",
        "lon",
        "lat",
        "tiger_line_id",
        "side",
    )


def pending_geocode_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write request batches for addresses that still have no result after an interrupted run."""
    inputs = Inputs(spark, data_dir)
    requests = map_columns(
        inputs.table("address_list"), DEFAULT_COLUMN_MAPPING, REQUEST_FIELDS
    )
    responses = geocoding.parse_responses(inputs.table("geocoder_responses"))
    latest_results = geocoding.get_latest_results(responses)
    return write_pending_requests(
        requests, latest_results, target or make_scratch_folder(spark, "requests")
    )


def fallback_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the donor lookups used to impute unmatched locations' coordinates from exact matches."""
    lookups = fallback.build_donor_lookups(Inputs(spark, data_dir).matched_locations())
    return lookups.select(fallback.tier_label().alias("match"), "*").drop("tier", "key")


def fill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each vendor location by exact match, or else by the first matching fallback tier."""
    filled = Inputs(spark, data_dir).filled_locations()
    return filled.selectExpr(*LOCATION_FIELDS, "lat", "lon", "match", "tier")


def geocode_transactions(
    spark: SparkSession,
    data_dir: str,
    null_safe: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Write the geocoded table, with coordinates and a match method for each transaction."""
    inputs = Inputs(spark, data_dir)
    target = target or make_scratch_folder(spark, "geocoded")
    geocoded = _run_geocoding(inputs, _master(inputs), target, null_safe=null_safe)
    return geocoded.selectExpr(*GEOCODED_COLUMNS)


def geocode_transactions_from_responses(
    spark: SparkSession,
    data_dir: str,
    earlier: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the geocoded table from external geocoder responses and request missing addresses."""
    inputs = Inputs(spark, data_dir)
    geocoded = geocode_by_exchange(
        _master(inputs),
        inputs.sent_requests,
        inputs.table("master_responses"),
        inputs.centroids,
        target or make_scratch_folder(spark, "geocoded"),
        read_table(spark, earlier) if earlier else None,
    )
    return geocoded.selectExpr(*GEOCODED_COLUMNS)


def geocoder_agreement(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compare the external geocoder with the reference address points and write a CSV summary."""
    inputs = Inputs(spark, data_dir)
    responses = inputs.table("master_responses")
    comparison = geocoding_quality.compare_geocoders(
        addresses.aggregate_activity(inputs.domestic, ADDRESS_FIELDS),
        lambda df: geocoding.geocode_from_log(df, inputs.sent_requests, responses),
        lambda df: geocoding.geocode(df, inputs.address_points),
        inputs.districts,
    )
    comparison = materialize(comparison)
    summary = geocoding_quality.summarize_geocoder_comparison(comparison)
    write_csv(summary, target or make_scratch_folder(spark, "agreement"))
    return comparison.drop("outside_located")


def refresh_geocodes(
    spark: SparkSession,
    data_dir: str,
    previous_run: datetime = RUN_TIMES[0],
    target: str | None = None,
) -> DataFrame:
    """Geocode the data as of the previous run, then refresh that table with the full dataset."""
    inputs = Inputs(spark, data_dir)
    target = target or make_scratch_folder(spark, "geocoded")
    master = _master(inputs)
    _run_geocoding(inputs, master, target, previous_run)
    return _run_geocoding(inputs, master, target).selectExpr(*GEOCODED_COLUMNS)


def geocode_run_changes(
    spark: SparkSession, data_dir: str, previous_run: datetime = RUN_TIMES[0]
) -> DataFrame:
    """Report match method transitions in a refresh and how far the coordinates moved."""
    inputs = Inputs(spark, data_dir)
    target = make_scratch_folder(spark, "geocoded")
    master = inputs.transactions.selectExpr(
        *ATTRIBUTED_COLUMNS, *CLEAN_COLUMNS, "loaded_at"
    )
    previous = _run_geocoding(inputs, master, target, previous_run)
    return geocoding_quality.compare_runs(
        previous, _run_geocoding(inputs, master, target)
    )


def match_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report locations, transactions and dollars matched exactly, by each tier, or not at all."""
    filled = Inputs(spark, data_dir).filled_locations()
    return geocoding_quality.match_rates(filled)


def null_key_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on geocoded table rows that lack coordinates only because a location field is null."""
    filled = Inputs(spark, data_dir).filled_locations()
    return geocoding_quality.null_key_losses(filled)


def fallback_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each fallback tier's distance error by leave-one-out validation on exact matches."""
    inputs = Inputs(spark, data_dir)
    return geocoding_quality.fallback_accuracy(
        inputs.matched_locations(), inputs.centroids
    )


def geocode_outliers(
    spark: SparkSession, data_dir: str, limit_km: float = 50.0
) -> DataFrame:
    """Find exact matches that are implausibly far from their own ZCTA centroid."""
    inputs = Inputs(spark, data_dir)
    zctas = fallback.zcta_centroids(inputs.table("zcta_gazetteer"))
    outliers = geocoding_quality.find_zip_distance_outliers(
        inputs.exact_addresses, zctas, limit_km
    )
    return outliers.selectExpr(
        *ADDRESS_FIELDS, "lat", "lon", "distance_km", "transactions", "obligation"
    )


def geocode_review_sample(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a random sample of locations for manual review, stratified by match method."""
    return geocoding_quality.sample_for_review(
        Inputs(spark, data_dir).filled_locations(), size, seed
    )


def fuzzy_address_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched addresses whose street name is a misspelling of a known street."""
    return inexact_matching.find_fuzzy_matches(
        *_load_unmatched_and_points(Inputs(spark, data_dir))
    )


def interpolate_house_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate unmatched addresses between known neighbours on the same side of the street."""
    return inexact_matching.interpolate_houses(
        *_load_unmatched_and_points(Inputs(spark, data_dir))
    )


def nearest_zcta(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Find each address point's nearest ZCTA centroid and flag whether its stated ZIP matches."""
    inputs = Inputs(spark, data_dir)
    points = inputs.address_points.filter(is_valid_lat_lon("lat", "lon"))
    centroids = fallback.zcta_centroids(inputs.table("zcta_gazetteer"))
    centroids = centroids.withColumnRenamed("lookup_key", "nearest_zip")
    nearest = find_nearest_within(points, centroids, "nearest_zip", radius_km)
    zip_matches = (clean_zip("zip") == col("nearest_zip")).alias("agrees")
    with_nearest = points.join(prepare_for_skew_join(nearest), ["lat", "lon"], "left")
    return with_nearest.select("point_id", "nearest_zip", "distance_km", zip_matches)


def _master(inputs: Inputs) -> DataFrame:
    # Repartition by archive so that each task writes to only a few year partitions.
    return clean_recipient(repartition_scan(inputs.domestic, "archive_name"))


def _run_geocoding(
    inputs: Inputs,
    master: DataFrame,
    target: str,
    run_time: datetime | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Update the geocoded table with data loaded before ``run_time``, or all data if omitted."""
    points = inputs.address_points
    if run_time:
        master = master.filter(col("loaded_at") < run_time)
        points = points.filter(col("added_at") < run_time)
    geocoder = functools.partial(
        geocoding.geocode, address_points=points, distinct=True
    )
    return update_geocoded(master, geocoder, inputs.centroids, target, null_safe)


def _load_unmatched_and_points(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    points = materialize(geocoding.clean_address_points(inputs.address_points))
    address_activity = addresses.aggregate_activity(inputs.domestic, ADDRESS_FIELDS)
    results = geocoding.look_up(address_activity, geocoding.build_address_index(points))
    return results.filter(col("match") == geocoding.NO_MATCH), points
