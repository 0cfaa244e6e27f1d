"""Build and refresh the geocoded table: the master table plus ``lat``, ``lon`` and ``match``.

The table is partitioned by fiscal year, and a refresh rewrites only the years whose rows or points
have changed. Each version stores the points of its distinct raw locations in a side table, so the
next refresh can load the previous state without scanning that version's transactions.
"""

import functools
import logging
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame, SparkSession

from geospend.frames import get_broadcastable_groups
from geospend.functions.dates import in_years
from geospend.functions.keys import fingerprint, wide_row_hash
from geospend.operators import refresh
from geospend.operators.addresses import aggregate_raw_locations, with_location_columns
from geospend.operators.cleaning import with_fiscal_year
from geospend.operators.fallback import fill_coordinates
from geospend.operators.geocoding import build_requests, geocode_from_log, match_rate
from geospend.operators.year_changes import (
    merge_yearly_locations,
    compute_year_digests,
    compute_year_signatures,
    yearly_location_ids,
    enrich_yearly_locations,
    aggregate_raw_locations_by_year,
)
from geospend.schemas import CLEAN_COLUMNS, LOCATION_FIELDS
from geospend.sinks.exports import write_request_batches
from geospend.sinks.tables import new_version
from geospend.sinks.yearly import (
    Signatures,
    read_side_table,
    write_side_table,
    write_changed_years,
)
from geospend.sources.tables import Year, read_table_if_committed, table_properties
from geospend.workspace import run_concurrently, materialize, release, store

log = logging.getLogger(__name__)


def update_geocoded(
    master: DataFrame,
    geocoder: refresh.Geocoder,
    centroids: DataFrame,
    target: str,
    null_safe: bool = False,
    seed: DataFrame | None = None,
    signatures: Signatures | None = None,
) -> DataFrame:
    """Create or incrementally refresh the geocoded table at ``target``, and return it.

    The table at ``target`` is the only state. Only new addresses are sent to the geocoder, exact
    matches are kept, and fallback points are recomputed. The table stays readable until the new
    version is committed. Unless ``null_safe`` is set, transactions with a null location field get
    no new point. On the first run, an external geocoded table can ``seed`` the state.

    Years come from the master's ``fiscal_year`` column, or from its dates if that is absent.
    Without per-year ``signatures`` for the master, years with unchanged recipients and points are
    scanned once to detect any other changes.
    """
    stored_points = _read_geocoded_points(master.sparkSession, target)
    previous = seed if stored_points is None else stored_points
    return _write_geocoded(
        master, previous, geocoder, centroids, target, null_safe, signatures
    )


def geocode_by_exchange(
    master: DataFrame,
    requests: DataFrame,
    responses: DataFrame,
    centroids: DataFrame,
    target: str,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Geocode the master table into ``target`` using an external geocoder's responses to date.

    Addresses without a response use the fallback and are written as request files to a new folder
    under ``<target>/requests``. Every run reprocesses all ``responses`` to the sent ``requests``,
    so it picks up late-arriving responses and never resubmits an address that already has one.
    Addresses in a ``previous`` geocoded table keep their state, as in :func:`update_geocoded`.
    """

    def geocode_from_responses(new_addresses: DataFrame) -> DataFrame:
        results = materialize(geocode_from_log(new_addresses, requests, responses))
        pending_requests = build_requests(results.filter("match IS NULL"))
        folder = write_request_batches(pending_requests, f"{target}/requests")
        log.info(
            "%d addresses are still unanswered; see %s",
            pending_requests.count(),
            folder,
        )
        return results

    return _write_geocoded(
        master, previous, geocode_from_responses, centroids, target, null_safe=False
    )


def request_new_addresses(master: DataFrame, geocoded_path: str, target: str) -> str:
    """Write request files for addresses not yet in the table at ``geocoded_path`` (if any).

    An external geocoder's responses can then be used with :func:`update_geocoded`. Returns the
    folder containing the request files.
    """
    previous = _read_geocoded_points(master.sparkSession, geocoded_path)
    new_addresses = refresh.get_unseen_addresses(
        refresh.with_history(aggregate_raw_locations(master), previous)
    )
    folder = write_request_batches(build_requests(new_addresses), target)
    log.info("wrote the requests to %s", folder)
    return folder


def _read_geocoded_points(spark: SparkSession, table: str) -> DataFrame | None:
    """Read the addresses and points of a geocoded table, or return None if it does not exist."""
    points = read_side_table(spark, table, "points")
    return read_table_if_committed(spark, table) if points is None else points


def _write_geocoded(
    master: DataFrame,
    previous: DataFrame | None,
    geocoder: refresh.Geocoder,
    centroids: DataFrame,
    target: str,
    null_safe: bool,
    signatures: Signatures | None = None,
) -> DataFrame:
    spark = master.sparkSession
    hidden_columns = [] if "fiscal_year" in master.columns else ["fiscal_year"]
    master_with_year = with_fiscal_year(master) if hidden_columns else master

    def aggregate_locations(version_folder: str) -> tuple[DataFrame, DataFrame]:
        if signatures is None:
            return yearly_location_ids(master_with_year), aggregate_raw_locations(
                master_with_year
            )
        previous_yearly = read_side_table(spark, target, "spellings")
        current_yearly = aggregate_raw_locations_by_year(
            master_with_year, signatures, previous_yearly
        )
        current_yearly = write_side_table(current_yearly, version_folder, "spellings")
        return current_yearly, merge_yearly_locations(current_yearly)

    with new_version(spark, target) as folder:
        (yearly_locations, locations), fallback_centroids = run_concurrently(
            spark, lambda: aggregate_locations(folder), lambda: materialize(centroids)
        )
        locations = refresh.with_history(locations, previous)
        geocoded_locations = fill_coordinates(
            refresh.match_incrementally(locations, geocoder), fallback_centroids
        )
        points = write_side_table(
            refresh.coalesce_with_previous_points(geocoded_locations, null_safe),
            folder,
            "points",
        )
        match_results = points.select(
            fingerprint(LOCATION_FIELDS), points.fresh_lat.alias("lat")
        ).distinct()
        geocoded_df, metrics = run_concurrently(
            spark,
            lambda: with_location_columns(
                master_with_year, points.drop(*LOCATION_FIELDS, "fresh_lat")
            ),
            match_rate(match_results, "located").first,
        )
        table_metadata = table_properties(master), hidden_columns
        if signatures is None:
            digests = compute_year_signatures(
                yearly_locations, points.drop("fresh_lat")
            )
            manifest = write_changed_years(
                geocoded_df,
                folder,
                digests,
                *table_metadata,
                source=master_with_year.drop(*CLEAN_COLUMNS),
            )
        else:
            by_year = _build_yearly_points(yearly_locations, points)
            iter_batches = functools.partial(
                _iter_year_batches, master_with_year, by_year
            )
            manifest = write_changed_years(
                geocoded_df,
                folder,
                compute_year_digests(by_year),
                *table_metadata,
                in_parts=iter_batches,
            )
            release(by_year)
    log.info(
        "%d locations, %d located (%.1f%%)",
        metrics.rows,
        metrics.matched,
        100 * (metrics.share or 0),
    )
    return manifest.read(spark)


def _build_yearly_points(yearly_locations: DataFrame, points: DataFrame) -> DataFrame:
    """Store each year's locations with their points and a hash of the location columns (``fields``)."""
    hashed_points = points.withColumn(
        "fields", wide_row_hash([points.schema[name] for name in LOCATION_FIELDS])
    )
    return store(
        enrich_yearly_locations(
            yearly_locations, hashed_points.drop(*LOCATION_FIELDS, "fresh_lat")
        ),
        "yearly-points",
    )


def _iter_year_batches(
    master: DataFrame, by_year: DataFrame, years: Collection[Year]
) -> Iterator[DataFrame]:
    """Yield ``years`` of a year-partitioned master in batches, joined to their points.

    ``by_year`` comes from :func:`_build_yearly_points`. A year has far fewer locations than the
    full history, so they can usually be broadcast, which avoids shuffling the wide transactions.
    """
    points = by_year.filter(in_years(years)).drop("content", "fields")
    for year_filter in map(in_years, get_broadcastable_groups(points, "fiscal_year")):
        yield with_location_columns(
            master.filter(year_filter),
            points.filter(year_filter),
            also_on=["fiscal_year"],
        )
