"""Cleaning, validation and reprojection of a layer's ``rings``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geospend.functions import geometry as geo
from geospend.schemas import NAD83, WEB_MERCATOR, WGS84
from geospend.spatial.grid import find_candidate_edge_pairs


def clean_layer(shapes: DataFrame) -> DataFrame:
    """Clean each shape's ``rings``, dropping degenerate ones, and add their bounds as ``bbox``."""
    cleaned = shapes.withColumn("rings", expr(geo.clean_rings("rings")))
    return cleaned.withColumn("bbox", expr(geo.bounds("flatten(rings)")))


def explode_rings(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per cleaned ``ring``, with its index in the input as ``ring_no``."""
    rings = f"posexplode({geo.close_rings('rings')}) AS (ring_no, ring)"
    return shapes.selectExpr(*keys, rings).filter(geo.has_min_vertices("ring"))


def explode_edges(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per ``edge`` of each cleaned ring."""
    return explode_rings(shapes, keys).selectExpr(
        *keys, f"explode({geo.build_edges('ring')}) AS edge"
    )


def explode_edges_with_cell_size(rings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per ``edge`` of each ``ring``, with the ``cell_size`` for pairing edges."""
    sum_of_squares = geo.sum_over_edges(
        "ring", "pow(q[0] - p[0], 2) + pow(q[1] - p[1], 2)"
    )
    with_cell_size = rings.withColumn(
        "cell_size", expr(f"sqrt({sum_of_squares} / size(ring))")
    )
    return with_cell_size.selectExpr(
        *keys, "cell_size", f"explode({geo.build_edges('ring')}) AS edge"
    )


def describe_rings(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each cleaned ring's size, orientation, perimeter and bounds. Shells are clockwise."""
    ring_stats = explode_rings(shapes, keys).selectExpr(
        *keys,
        "ring_no",
        "size(ring) AS vertices",
        f"{geo.signed_area('ring')} < 0 AS is_shell",
        f"{geo.perimeter('ring')} AS perimeter",
        f"{geo.bounds('ring')} AS bbox",
    )
    return ring_stats.select("*", "bbox.*").drop("bbox")


def audit_layer(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count open rings, short rings and self-intersections per shape, and add a ``valid`` flag."""
    raw = shapes.selectExpr(
        *keys, f"coalesce({geo.force_2d('rings')}, array()) AS raw_rings"
    )
    n_repeated = f"size(r) - size({geo.remove_repeated_vertices('r')})"
    issue_counts = raw.selectExpr(
        *keys,
        "size(raw_rings) AS rings",
        "size(filter(raw_rings, r -> NOT get(r, 0) <=> try_element_at(r, -1))) AS open_rings",
        f"size(raw_rings) - size({geo.clean_rings('raw_rings')}) AS short_rings",
        f"aggregate(raw_rings, 0L, (so_far, r) -> so_far + {n_repeated}) AS repeated_vertices",
    )
    audited = issue_counts.join(
        _count_self_intersections(shapes, keys), list(keys), "left"
    ).fillna({"crossings": 0})
    is_valid = expr("rings > 0 AND open_rings + short_rings + crossings = 0")
    return audited.withColumn("valid", is_valid)


def to_lonlat(shapes: DataFrame, crs: str) -> DataFrame:
    """Reproject ``rings`` from the coordinate system ``crs`` to longitude and latitude.

    NAD83 and WGS84 differ by about a metre and are treated as equivalent.
    """
    if crs in (NAD83, WGS84):
        return shapes
    if crs != WEB_MERCATOR:
        raise ValueError(
            f"cannot convert from {crs}; known are {NAD83}, {WGS84}, {WEB_MERCATOR}"
        )
    reprojected = (
        f"transform(rings, ring -> transform(ring, v -> {geo.from_web_mercator('v')}))"
    )
    return shapes.withColumn("rings", expr(reprojected))


def explode_vertices(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per raw vertex, with ``ring_no``, ``vertex_no``, ``lon`` and ``lat``."""
    return (
        shapes.selectExpr(*keys, "posexplode(rings) AS (ring_no, ring)")
        .selectExpr(*keys, "ring_no", "posexplode(ring) AS (vertex_no, vertex)")
        .selectExpr(
            *keys,
            "ring_no",
            "vertex_no",
            "get(vertex, 0) AS lon",
            "get(vertex, 1) AS lat",
        )
    )


def _count_self_intersections(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    ring_key = [*keys, "ring_no"]
    edges = explode_edges_with_cell_size(explode_rings(shapes, keys), ring_key)
    crossing_pairs = find_candidate_edge_pairs(edges, ring_key).filter(
        geo.edges_cross("a", "b")
    )
    return crossing_pairs.groupBy(*keys).agg(expr("count(*) AS crossings"))
