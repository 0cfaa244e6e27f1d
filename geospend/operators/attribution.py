"""The fact table for all district reports: transactions with their coordinates and district."""

from pyspark.sql import DataFrame

from geospend.operators.addresses import (
    RAW_LOCATION_COLUMNS,
    aggregate_raw_locations,
    with_location_columns,
)
from geospend.operators.cleaning import clean_vendor, with_amount, with_calendar
from geospend.operators.fallback import resolve_points, matched_locations
from geospend.operators.geocoding import geocode
from geospend.schemas import AWARD_KEY, LOCATION_SOURCES, TRANSACTION_KEY
from geospend.spatial.containment import (
    build_district_cells,
    look_up_district,
    choose_quadtree,
)
from geospend.spatial.quadtree import Quadtree
from geospend.workspace import run_concurrently, materialize

# The source columns that :func:`attribute_transactions` reads.
ATTRIBUTED_COLUMNS = (
    TRANSACTION_KEY,
    AWARD_KEY,
    "awarding_agency_name",
    "naics_code",
    "federal_action_obligation",
    "action_date",
    *RAW_LOCATION_COLUMNS,
)


def geocode_and_assign_districts(
    transactions: DataFrame,
    address_points: DataFrame,
    centroids: DataFrame,
    districts: DataFrame,
) -> DataFrame:
    """Materialize ``lat``, ``lon``, ``match`` and ``geoid`` for each geocoded ``location_id``."""
    return geocode_and_assign_cleaned_locations(
        aggregate_raw_locations(transactions), address_points, centroids, districts
    )


def geocode_and_assign_cleaned_locations(
    locations: DataFrame,
    address_points: DataFrame,
    centroids: DataFrame,
    districts: DataFrame,
) -> DataFrame:
    """Like :func:`geocode_and_assign_districts`, but for deduplicated, cleaned locations."""

    def build_spatial_index() -> tuple[DataFrame, Quadtree]:
        # The location count is not known yet, so use the address point count as an estimate.
        tree = choose_quadtree(address_points.count())
        return materialize(build_district_cells(districts, tree)), tree

    matched, fallback_centroids, (cells, tree) = run_concurrently(
        locations.sparkSession,
        lambda: matched_locations(geocode(locations, address_points)),
        lambda: materialize(centroids),
        build_spatial_index,
    )
    geocoded_locations = look_up_district(
        resolve_points(matched, fallback_centroids), cells, tree
    )
    return materialize(geocoded_locations.drop("tier", "candidates"))


def attribute_transactions(
    transactions: DataFrame, geocoded_locations: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return one typed fact row per transaction, with its location's coordinates and district.

    Locations with null fields are joined like any other, so that every geocoded address appears
    on the map. ``cd`` is the vendor-reported district; ``geoid`` is never derived from it.
    ``passthrough_columns`` are included unchanged.
    """
    typed = with_calendar(with_amount(clean_vendor(transactions)))
    return with_location_columns(typed, geocoded_locations).selectExpr(
        f"{TRANSACTION_KEY} AS transaction_key",
        f"{AWARD_KEY} AS award",
        "awarding_agency_name AS agency",
        "clean_uei AS uei",
        "clean_name AS vendor",
        f"{LOCATION_SOURCES['cd']} AS cd",
        "naics_code",
        "amount",
        "action_day",
        "fiscal_year",
        "congress",
        "lat",
        "lon",
        "match",
        "geoid",
        *passthrough_columns,
    )
