"""Queries on district and installation geometries."""

from pyspark.sql import DataFrame, SparkSession

from geospend.jobs.district_layer import district_geojson
from geospend.operators import districts
from geospend.plans.inputs import Inputs
from geospend.schemas import WEB_MERCATOR, WGS84
from geospend.sinks.exports import write_geojson
from geospend.sinks.tables import write_layer, write_table
from geospend.sources.tables import repartition_scan
from geospend.spatial import intersection, overlay, rings
from geospend.spatial.containment import assign_district, covering_with_counts
from geospend.spatial.simplify import simplify_layer
from geospend.workspace import materialize, make_scratch_folder

_SHAPE_KEY = ("layer", "shape_id")


def committee_flags(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a wide district table with one 0/1 column per committee, and return it unpivoted."""
    assigned_districts = districts.drop_unassigned(Inputs(spark, data_dir).features)
    wide = districts.with_committee_flags(
        assigned_districts, keep=["objectid", "geoid"]
    )
    return districts.unpivot_committee_flags(
        write_table(wide, target or make_scratch_folder(spark, "flags"))
    )


def normalize_rings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write normalized district and installation geometries, and return a summary of each ring."""
    shapes = _load_shapes(Inputs(spark, data_dir))
    write_layer(
        rings.clean_layer(shapes), target or make_scratch_folder(spark, "tidy-layers")
    )
    return rings.describe_rings(shapes, _SHAPE_KEY)


def audit_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check district and installation geometries for missing, unclosed and intersecting rings."""
    return rings.audit_layer(_load_shapes(Inputs(spark, data_dir)), _SHAPE_KEY)


def repair_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each geometry as valid polygons that GIS tools accept."""
    return overlay.repair_layer(_load_shapes(Inputs(spark, data_dir)), _SHAPE_KEY)


def reproject_prior_districts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the prior district layer reprojected to WGS84, and return its vertices."""
    reprojected = rings.to_lonlat(
        Inputs(spark, data_dir).table("prior_districts"), WEB_MERCATOR
    )
    layer = write_layer(
        reprojected, target or make_scratch_folder(spark, "prior-districts"), WGS84
    )
    return rings.explode_vertices(layer, ["shape_id"])


def export_district_geojson(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the district layer as GeoJSON features, with islands and holes nested properly."""
    inputs = Inputs(spark, data_dir)
    layer = districts.district_layer(
        inputs.table("district_features"), inputs.table("state_codes")
    )
    features = materialize(district_geojson(layer))
    write_geojson(features, target or make_scratch_folder(spark, "geojson"))
    return features


def simplify_district_outlines(
    spark: SparkSession, data_dir: str, tolerance: float = 0.02
) -> DataFrame:
    """Simplify district boundaries to ``tolerance`` degrees without adding gaps or overlaps."""
    features = Inputs(spark, data_dir).features.select("objectid", "geoid", "rings")
    return simplify_layer(
        repartition_scan(features, min_rows=100), "objectid", tolerance
    )


def assign_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each address point to its congressional district."""
    inputs = Inputs(spark, data_dir)
    assigned = assign_district(inputs.address_points, inputs.districts)
    return assigned.select("point_id", "geoid", "candidates")


def district_covering(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each district's interior and boundary cells, with address point counts per cell."""
    inputs = Inputs(spark, data_dir)
    cells = covering_with_counts(inputs.address_points, inputs.districts)
    return write_layer(cells, target or make_scratch_folder(spark, "covering"))


def installations_in_districts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join installations to the districts they intersect, and write the result as a map layer."""
    inputs = Inputs(spark, data_dir)
    pairs = intersection.join_sites_to_districts(inputs.sites, inputs.districts)
    layer = write_layer(
        rings.clean_layer(pairs), target or make_scratch_folder(spark, "installations")
    )
    return layer.select("site_id", "geoid", "site_name", "districts")


def clip_installations_to_districts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clip installations to district boundaries and write a map layer with each piece's share."""
    inputs = Inputs(spark, data_dir)
    clipped = overlay.clip_to_districts(inputs.sites, inputs.districts)
    return write_layer(
        clipped, target or make_scratch_folder(spark, "clipped-installations")
    )


def _load_shapes(inputs: Inputs) -> DataFrame:
    features = inputs.features.selectExpr(
        "'district' AS layer", "objectid AS shape_id", "rings"
    )
    sites = inputs.table("installations").selectExpr(
        "'installation'", "site_id", "rings"
    )
    return repartition_scan(features.union(sites), min_rows=100)
