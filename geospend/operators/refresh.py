"""Incremental geocoding that uses the previous geocoded table as its only state."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geospend.frames import join_null_safe, force_sort_merge_join, prepare_for_skew_join
from geospend.operators.addresses import with_location_fields
from geospend.operators.fallback import matched_locations, tier_number
from geospend.operators.geocoding import MATCH, filter_by_match_kind
from geospend.schemas import ADDRESS_FIELDS, LOCATION_FIELDS
from geospend.workspace import materialize

# Takes distinct addresses and adds ``match``, ``lat`` and ``lon``.
Geocoder = Callable[[DataFrame], DataFrame]

_POINT_SQL = "struct(tier, lat, lon, match)"
_NULL_POINT_SQL = "CAST(NULL AS struct<tier int, lat double, lon double, match string>)"


def get_known_addresses(geocoded: DataFrame) -> DataFrame:
    """Return each address in a geocoded table with its best point, if any, as ``earlier``."""
    distinct_results = (
        with_location_fields(geocoded)
        .selectExpr(*ADDRESS_FIELDS, "lat", "lon", "match")
        .distinct()
    )
    best_point_expr = expr(
        f"min({_POINT_SQL}) FILTER (WHERE lat IS NOT NULL) AS earlier"
    )
    return (
        distinct_results.withColumn("tier", tier_number())
        .groupBy(*ADDRESS_FIELDS)
        .agg(best_point_expr)
    )


def with_history(locations: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Add ``seen`` (whether the address is in ``previous``) and ``earlier`` (its previous point)."""
    if previous is None:
        return locations.selectExpr(
            "*", f"{_NULL_POINT_SQL} AS earlier", "false AS seen"
        )
    known_addresses = force_sort_merge_join(
        prepare_for_skew_join(get_known_addresses(previous))
    ).selectExpr("*", "true AS seen")
    return join_null_safe(locations, known_addresses, ADDRESS_FIELDS, "left").fillna(
        {"seen": False}
    )


def get_unseen_addresses(locations: DataFrame) -> DataFrame:
    """Return the distinct addresses in :func:`with_history` output that still need geocoding."""
    return locations.filter("NOT seen").selectExpr(*ADDRESS_FIELDS).distinct()


def match_incrementally(locations: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Add exact coordinates to :func:`with_history` output, geocoding each unseen address once.

    Previously seen addresses reuse their exact match. Those without one are not retried.
    """
    required_columns = (
        "location_id",
        "transactions",
        *LOCATION_FIELDS,
        "earlier",
        "seen",
    )
    locations = materialize(locations.selectExpr(*required_columns))
    results = geocoder(get_unseen_addresses(locations))
    exact_matches = filter_by_match_kind(results, "exact").selectExpr(
        *ADDRESS_FIELDS, "lat", "lon"
    )
    previous_coordinates = {
        axis: expr(f"if(earlier.match = '{MATCH}', earlier.{axis}, NULL)")
        for axis in ("lat", "lon")
    }
    seen = locations.filter("seen").withColumns(previous_coordinates)
    unseen = locations.filter("NOT seen")
    newly_geocoded = join_null_safe(
        unseen,
        force_sort_merge_join(prepare_for_skew_join(exact_matches)),
        ADDRESS_FIELDS,
        "left",
    )
    return matched_locations(newly_geocoded.unionByName(seen), "earlier")


def coalesce_with_previous_points(
    filled_locations: DataFrame, null_safe: bool
) -> DataFrame:
    """Select the final ``lat``, ``lon`` and ``match`` for the transactions of each ``location_id``.

    Uses the point from the current run, falling back to a previous approximate point for the same
    address. Unless ``null_safe`` is set, a null location field excludes the current point and a
    null address field excludes the previous one. All locations are returned with their fields and
    with ``fresh_lat``, the latitude from the current run, whether or not it was selected.
    """

    def build_not_null_predicate(fields: tuple[str, ...]) -> str:
        return (
            "true"
            if null_safe
            else " AND ".join(f"{field} IS NOT NULL" for field in fields)
        )

    final_point_sql = f"""
        CASE WHEN lat IS NOT NULL AND {build_not_null_predicate(LOCATION_FIELDS)} THEN {_POINT_SQL}
             WHEN earlier.match != '{MATCH}' AND {build_not_null_predicate(ADDRESS_FIELDS)} THEN earlier END
    """
    output_columns = (
        "location_id",
        "transactions",
        *LOCATION_FIELDS,
        "lat AS fresh_lat",
    )
    return (
        filled_locations.withColumn("point", expr(final_point_sql))
        .selectExpr(*output_columns, "point.*")
        .drop("tier")
    )
