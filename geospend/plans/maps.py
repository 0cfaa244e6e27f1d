"""Queries that build the layers of the spending map."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or

from geospend.jobs.map_store import MapStore
from geospend.models.hubs import cluster_hubs
from geospend.operators.addresses import aggregate_raw_locations
from geospend.operators.cleaning import is_in_congress
from geospend.operators.districts import district_layer
from geospend.operators.fallback import fill_coordinates, matched_locations
from geospend.operators.geocoding import geocode
from geospend.plans.inputs import CONGRESS, DEFENSE_AGENCY, Inputs
from geospend.reports import map_layers
from geospend.reports.representation import agency_totals
from geospend.schemas import ADDRESS_FIELDS
from geospend.sinks.exports import write_csv
from geospend.sinks.tables import write_layer
from geospend.workspace import materialize, make_scratch_folder


def district_map_view(
    spark: SparkSession,
    data_dir: str,
    agency: str = DEFENSE_AGENCY,
    committee: str = "armed_services",
    congress: int = CONGRESS,
    target: str | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Write the district map layer with one committee's flag and one agency's obligation."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts(congress, fact_table)
    layer = district_layer(
        inputs.table("district_features"), inputs.table("state_codes")
    )
    view = map_layers.district_view(layer, facts, agency, committee)
    return write_layer(view, target or make_scratch_folder(spark, "map-view")).drop(
        "rings", "bbox"
    )


def agency_legend_classes(
    spark: SparkSession,
    data_dir: str,
    congress: int = CONGRESS,
    classes: int = 5,
    fact_table: str | None = None,
) -> DataFrame:
    """Assign each district a colour class and legend label for every agency's map layer."""
    facts = Inputs(spark, data_dir).facts(congress, fact_table)
    totals = agency_totals(facts)
    return map_layers.assign_legend_classes(totals, classes)


def address_pins(
    spark: SparkSession,
    data_dir: str,
    congress: int = CONGRESS,
    target: str | None = None,
) -> DataFrame:
    """Return one pin per geocoded recipient address for a Congress, and write the pins as CSV."""
    pins = materialize(_build_pins(Inputs(spark, data_dir), congress))
    write_csv(pins, target or make_scratch_folder(spark, "pins"))
    return pins


def map_window_features(
    spark: SparkSession,
    data_dir: str,
    congress: int = CONGRESS,
    target: str | None = None,
) -> DataFrame:
    """Publish map layers for viewport queries and fetch the features in each district's viewport."""
    inputs = Inputs(spark, data_dir)
    store = MapStore(spark, target or make_scratch_folder(spark, "map-layers"))
    store.publish(_build_pins(inputs, congress), inputs.sites, inputs.features)
    visible_features = store.fetch(store.district_windows())
    return visible_features.select(
        "geoid", "layer", "shape_id", *ADDRESS_FIELDS, "inside"
    )


def pin_density_grid(
    spark: SparkSession,
    data_dir: str,
    congress: int = CONGRESS,
    cells_per_degree: Sequence[int] = (1, 8, 64),
) -> DataFrame:
    """Count pins per grid cell at several zoom levels, to avoid rendering every pin."""
    return map_layers.pin_density(
        _build_pins(Inputs(spark, data_dir), congress), cells_per_degree
    )


def pin_hot_spots(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 16, dense_from: int = 2
) -> DataFrame:
    """Find contiguous areas with a high density of exactly matched vendor addresses."""
    addresses = Inputs(spark, data_dir).exact_addresses
    return map_layers.find_hot_spots(addresses, cells_per_degree, dense_from)


def vendor_hubs(spark: SparkSession, data_dir: str, hubs: int = 20) -> DataFrame:
    """Cluster vendor locations into regional hubs, for an overview independent of districts."""
    return cluster_hubs(Inputs(spark, data_dir).exact_addresses, hubs)


def _build_pins(inputs: Inputs, congress: int) -> DataFrame:
    # Donors span all years, so aggregate all locations in one pass and flag those in this Congress.
    is_active = bool_or(is_in_congress(congress)).alias("is_active")
    geocoded = geocode(
        aggregate_raw_locations(inputs.domestic, is_active), inputs.address_points
    )
    filled = fill_coordinates(
        matched_locations(geocoded, "is_active"), inputs.centroids
    )
    return map_layers.address_pins(filled.filter("is_active"))
