"""Build GeoJSON features (RFC 7946) from a layer of cleaned rings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geospend.functions import geometry as geo


def to_geojson_features(
    layer: DataFrame, key: str, properties: Sequence[str]
) -> DataFrame:
    """Serialize each row as a GeoJSON ``feature``, with its ``geometry_type`` and part counts.

    Each clockwise ring is a polygon shell. Any other ring becomes a hole in the smallest shell that
    contains all its vertices, or a separate polygon if there is none. In the output, exterior rings
    are counter-clockwise and holes are clockwise.
    """
    part_sql = f"""named_struct(
        'no', i, 'ring', r, 'area', {geo.signed_area("r")}, 'box', {geo.bounds("r")},
        'edges', if(size(rings) > 1, {geo.build_edges("r")}, NULL))
    """
    shell_contains_part = f"""
        shell.area < 0
        AND shell.box.min_x <= part.box.min_x AND part.box.max_x <= shell.box.max_x
        AND shell.box.min_y <= part.box.min_y AND part.box.max_y <= shell.box.max_y
        AND forall(part.ring, v -> {geo.covers("shell.edges", "v[0]", "v[1]")}
            OR exists(shell.edges, e -> {geo.on_edge("e", "v[0]", "v[1]")}))
    """
    smallest_shell_sql = f"""array_min(transform(filter(parts, shell -> {shell_contains_part}),
        shell -> named_struct('size', -shell.area, 'no', shell.no))).no
    """
    classified_parts_sql = f"""transform(parts, part -> named_struct(
        'no', part.no,
        'counter_clockwise', if(part.area < 0, reverse(part.ring), part.ring),
        'hole_of', if(part.area < 0, NULL, {smallest_shell_sql})))
    """
    polygons_sql = """transform(filter(parts, part -> part.hole_of IS NULL), shell -> concat(
        array(shell.counter_clockwise),
        transform(filter(parts, part -> part.hole_of = shell.no),
            hole -> reverse(hole.counter_clockwise))))
    """
    return (
        layer.selectExpr(
            key,
            _properties_sql(properties),
            f"transform(rings, (r, i) -> {part_sql}) parts",
        )
        .selectExpr(key, "properties", f"{classified_parts_sql} AS parts")
        .selectExpr(key, "properties", f"{polygons_sql} AS shapes")
        .selectExpr(
            key,
            "CASE size(shapes) WHEN 0 THEN NULL WHEN 1 THEN 'Polygon' ELSE 'MultiPolygon' END"
            " AS geometry_type",
            "size(shapes) AS polygons",
            "size(flatten(shapes)) - size(shapes) AS holes",
            "bigint(size(flatten(flatten(shapes)))) AS vertices",
            _feature_sql(geojson_geometry_sql("shapes")),
        )
    )


def geometries_to_features(layer: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Serialize each row as a ``feature``, given a ``geometry`` column that is already GeoJSON."""
    return layer.selectExpr(_properties_sql(properties), "geometry").selectExpr(
        _feature_sql("geometry")
    )


def geojson_geometry_sql(polygons: str) -> str:
    """Return SQL for a GeoJSON Polygon or MultiPolygon string, null if there are no polygons."""
    return f"""CASE
        WHEN size({polygons}) = 1 THEN to_json(struct('Polygon' type, {polygons}[0] coordinates))
        WHEN size({polygons}) > 1 THEN to_json(struct('MultiPolygon' type, {polygons} coordinates))
    END"""


def _properties_sql(names: Sequence[str]) -> str:
    return f"struct({', '.join(f'`{name}`' for name in names)}) AS properties"


def _feature_sql(geometry: str) -> str:
    return f"""concat(
        '{{"type":"Feature","properties":', to_json(properties, map('ignoreNullFields', 'false')),
        ',"geometry":', coalesce({geometry}, 'null'), '}}') AS feature
    """
