"""Build the authoritative district layer and export it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from geospend.functions import geometry as geo
from geospend.operators.districts import (
    LAYER_ATTRIBUTES,
    get_committee_columns,
    district_layer,
    district_metric_exprs,
    flatten_features,
)
from geospend.schemas import NAD83
from geospend.sinks.exports import write_csv, write_geojson
from geospend.sinks.tables import write_layer
from geospend.sources.geography import read_district_features, read_states
from geospend.sources.tables import repartition_scan
from geospend.spatial.geojson import (
    geometries_to_features,
    to_geojson_features,
    geojson_geometry_sql,
)
from geospend.spatial.overlay import make_valid_polygons
from geospend.spatial.rings import audit_layer
from geospend.workspace import run_concurrently, materialize, run_with_metrics

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 5


def build_district_layer(
    spark: SparkSession, features: str, states: str, target: str, repair: bool = False
) -> DataFrame:
    """Publish the district layer from saved feature JSON and a pipe-delimited state file.

    With ``repair``, every geometry is rebuilt as valid polygons.
    """
    parsed = materialize(read_district_features(spark, features))
    return publish_districts(parsed, read_states(spark, states), target, repair)


def publish_districts(
    features: DataFrame, states: DataFrame, target: str, repair: bool = False
) -> DataFrame:
    """Write the district layer under ``target`` as ``geojson``, ``csv`` and ``layer``; return it.

    ``layer`` is the Parquet table for spatial joins. It is written last, so its commit implies
    that all three outputs are complete. A repaired layer also includes ``was_valid`` (validity
    before repair), ``geometry`` (GeoJSON text) and ``area`` (square degrees).
    """
    layer = materialize(
        district_layer(repartition_scan(features, min_rows=100), states)
    )
    if repair:
        layer = materialize(_repaired(layer, flatten_features(features)))
        geojson_features = geometries_to_features(layer, _property_columns(layer))
    else:
        geojson_features = district_geojson(layer)
    invalid_count, preview, *_ = run_concurrently(
        layer.sparkSession,
        lambda: audit_layer(layer, ["objectid"])
        .filter("rings > 0 AND NOT valid")
        .count(),
        lambda: layer.orderBy("objectid")
        .selectExpr(*LAYER_ATTRIBUTES)
        .take(_PREVIEW_ROWS),
        lambda: write_geojson(geojson_features, f"{target}/geojson"),
        lambda: write_csv(layer.hint("rebalance"), f"{target}/csv"),
    )
    published_layer, metrics = run_with_metrics(
        layer,
        lambda df: write_layer(df, f"{target}/layer", NAD83),
        *district_metric_exprs(),
    )

    log.info("outlines that remain invalid: %d", invalid_count)
    for row in preview:
        log.info("%r", row.asDict())
    log.info("%(districts)d districts, %(geoids)d geoids, %(members)d members", metrics)
    return published_layer


def district_geojson(layer: DataFrame) -> DataFrame:
    """Convert the layer to GeoJSON features, with attributes and committee flags as properties."""
    return to_geojson_features(layer, "objectid", _property_columns(layer))


def _property_columns(layer: DataFrame) -> list[str]:
    return [*LAYER_ATTRIBUTES, *get_committee_columns(layer).values()]


def _repaired(layer: DataFrame, source_features: DataFrame) -> DataFrame:
    """Repair the layer's geometries. Shells in ``rings`` are wound clockwise, as in every layer."""
    validity = audit_layer(source_features, ["objectid"]).selectExpr(
        "objectid", "valid AS was_valid"
    )
    geometries = validity.join(
        make_valid_polygons(layer, ["objectid"]), "objectid", "left"
    ).selectExpr(
        "objectid",
        "coalesce(transform(flatten(polygons), ring -> reverse(ring)), array()) AS rings",
        "was_valid",
        f"{geojson_geometry_sql('polygons')} AS geometry",
        "coalesce(area, 0) AS area",
    )
    geometries = geometries.withColumn("bbox", expr(geo.bounds("flatten(rings)")))
    return layer.drop("rings", "bbox").join(geometries, "objectid")
