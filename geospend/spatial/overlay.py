"""Polygon repair and clipping.

Both use the same overlay algorithm, implemented as joins on edges:

1. split edges at every intersection (noding), so that segments meet only at their endpoints;
2. drop the segments that an outline traverses an even number of times (even-odd rule);
3. cast a ray from each segment's midpoint to determine which side the region lies on;
4. link the segments that have the region on exactly one side into rings.

Only the last step runs in Python, on the boundary of one outline at a time. Nearly all outlines
have no intersections, so they skip the overlay and stay in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geospend.frames import broadcast_if_small, force_sort_merge_join
from geospend.functions import geometry as geo
from geospend.spatial.grid import DISTRICT_GRID, find_candidate_edge_pairs
from geospend.spatial.intersection import find_intersecting_pairs
from geospend.spatial.rings import explode_edges, clean_layer
from geospend.spatial.tracing import boundary_to_polygons
from geospend.workspace import materialize

# Vertices are snapped to this many steps per degree (about a micrometre), so that intersection
# points computed from different edges coincide exactly.
_STEPS_PER_DEGREE = 1e11
_TOUCH_TOLERANCE = 1 / _STEPS_PER_DEGREE

_SEGMENT_COLUMNS = ["x1", "y1", "x2", "y2"]


def repair_layer(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repair shapes with :func:`make_valid_polygons` and return WKT ``outline`` and ``area``."""
    outline = f"{geo.to_wkt('polygons')} AS outline"
    return make_valid_polygons(shapes, keys).selectExpr(*keys, outline, "area")


def make_valid_polygons(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each shape to valid ``polygons`` covering the same region, and compute its ``area``.

    Shapes with no rings after cleaning are dropped. A bow-tie becomes two triangles, and an island
    becomes a separate polygon. Rings without intersections are just classified as shells or holes.
    """
    keys = list(keys)
    cleaned = materialize(clean_layer(shapes).select(*keys, "rings")).filter(
        "size(rings) > 0"
    )
    n_edges = "(size(flatten(rings)) - size(rings))"
    sum_of_squares = geo.sum_over_edges(
        "r", "pow(q[0] - p[0], 2) + pow(q[1] - p[1], 2)"
    )
    cell_size = f"sqrt(aggregate(rings, 0D, (sum, r) -> sum + {sum_of_squares}) / {n_edges}) AS cell_size"
    edges = cleaned.selectExpr("*", cell_size).selectExpr(
        *keys,
        "cell_size",
        f"explode(flatten(transform(rings, r -> {geo.build_edges('r')}))) AS edge",
    )
    self_intersecting = (
        _find_edge_intersections(edges, keys)
        .selectExpr(*keys, "true AS is_cut")
        .distinct()
    )
    n_vertices = "size(array_distinct(transform(flatten(rings), v -> xxhash64(v))))"
    is_simple = expr(f"{n_vertices} = {n_edges} AND is_cut IS NULL")
    cleaned = materialize(
        cleaned.join(self_intersecting, keys, "left").withColumn("is_plain", is_simple)
    )

    simple = cleaned.filter("is_plain").selectExpr(
        *keys, f"{geo.build_polygons('rings')} AS polygons"
    )
    non_simple = cleaned.filter("NOT is_plain")
    regions = _overlay(_subject_edges(non_simple, keys), keys, masked=False)
    repaired = non_simple.join(regions, keys, "left").selectExpr(
        *keys, "coalesce(polygons, array())", "coalesce(area, 0)"
    )
    return simple.selectExpr("*", f"{geo.polygons_area('polygons')} AS area").union(
        repaired
    )


def clip_to_districts(sites: DataFrame, districts: DataFrame) -> DataFrame:
    """Clip each site to the districts it intersects; return the WKT ``outline`` and area ``share``.

    The share is 0 where they only touch, and null for a site with zero area. A site that is fully
    contained in a district is not clipped.
    """
    keys = ["site_id", "geoid"]
    pairs = materialize(
        clean_layer(sites).join(find_intersecting_pairs(sites, districts), "site_id")
    )
    is_inside = expr("NOT is_cut AND rings_inside = size(rings)")
    contained = make_valid_polygons(pairs.filter(is_inside), keys)
    contained = contained.selectExpr(
        *keys, "if(area > 0, 1D, NULL) AS share", "polygons"
    )
    intersections = contained.union(
        _clip_pairs(pairs.filter(~is_inside), districts, keys)
    )
    return intersections.selectExpr(
        *keys, "share", f"{geo.to_wkt('polygons')} AS outline"
    )


def _clip_pairs(
    pairs: DataFrame, districts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Only district edges that a ray cast from within the site's bounding box can hit are needed.
    grid = DISTRICT_GRID
    site_bounds = pairs.selectExpr(
        *keys, "bbox", grid.rows_between("bbox.min_y", "bbox.max_y")
    )
    district_edges = explode_edges(districts, ["objectid", "geoid"])
    district_edges = district_edges.selectExpr(
        "*", grid.rows_between("edge.y1", "edge.y2")
    )
    margin = f"{10 * _TOUCH_TOLERANCE}D"
    mask_edges = (
        site_bounds.join(
            broadcast_if_small(materialize(district_edges)), ["geoid", "grid_row"]
        )
        .filter(
            f"grid_row = {grid.row('greatest(edge.y1, bbox.min_y)')}"
            " AND edge.y1 <= bbox.max_y AND edge.y2 >= bbox.min_y"
            f" AND {geo.east('edge')} >= bbox.min_x - {margin}"
        )
        .selectExpr(
            *keys,
            "edge",
            "objectid AS mask",
            f"{geo.west('edge')} <= bbox.max_x AS in_view",
        )
    )
    regions = _overlay(
        _subject_edges(pairs, keys).unionByName(mask_edges), keys, masked=True
    )
    return (
        pairs.select(*keys)
        .join(regions, keys, "left")
        .selectExpr(
            *keys,
            "if(whole_area > 0, least(area / whole_area, 1), NULL) AS share",
            "coalesce(polygons, array()) AS polygons",
        )
    )


def _subject_edges(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return explode_edges(shapes, keys).selectExpr(
        "*", "bigint(NULL) AS mask", "true AS in_view"
    )


def _overlay(edges: DataFrame, keys: Sequence[str], masked: bool) -> DataFrame:
    """Compute the subject's region per ``keys``, clipped to the union of the masks if ``masked``.

    The subject's edges have a null ``mask``. Edges that are not ``in_view`` lie outside the
    subject's bounds and are only used for ray casting. ``whole_area`` is the area before clipping.
    """
    snapped_fields = ", ".join(
        f"'{name}', {_snap(f'edge.{name}')}" for name in _SEGMENT_COLUMNS
    )
    squared_length = "pow(edge.x2 - edge.x1, 2) + pow(edge.y2 - edge.y1, 2)"
    snapped_edges = edges.selectExpr(
        *keys,
        "mask",
        "in_view",
        f"named_struct({snapped_fields}) AS edge",
        f"greatest(sqrt(avg({squared_length}) OVER (PARTITION BY {', '.join(keys)})), 1e-9)"
        " AS cell_size",
    )
    labelled_segments = _label_segment_sides(
        materialize(_split_edges(materialize(snapped_edges), keys)), keys
    )
    left, right = (
        f"int(subject_{side} AND masked_{side})" if masked else f"int(subject_{side})"
        for side in ("left", "right")
    )
    # Direction is 1 if the region lies only on the left, and -1 if it lies only on the right.
    oriented_segments = labelled_segments.selectExpr(
        "*",
        f"{left} - {right} AS direction",
        "int(subject_left) - int(subject_right) AS subject_direction",
        f"(x1 + x2 - 2 * min(x1) OVER (PARTITION BY {', '.join(keys)})) * (y2 - y1) / 2 AS swept",
    )
    endpoints = "if(direction = 1, array(x1, y1, x2, y2), array(x2, y2, x1, y1))"
    regions = oriented_segments.groupBy(*keys).agg(
        expr(
            f"flatten(collect_list({endpoints}) FILTER (WHERE direction != 0)) AS boundary"
        ),
        expr("greatest(sum(direction * swept), 0) AS area"),
        expr("greatest(sum(subject_direction * swept), 0) AS whole_area"),
    )
    return regions.withColumn("polygons", boundary_to_polygons("boundary")).drop(
        "boundary"
    )


def _find_edge_intersections(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the interior points ``x``, ``y`` where another edge crosses or touches an ``edge``."""
    pairs = find_candidate_edge_pairs(edges, keys, _TOUCH_TOLERANCE)
    touches = [
        (edge, f"{other}.x{end}", f"{other}.y{end}")
        for edge, other in (("a", "b"), ("b", "a"))
        for end in (1, 2)
    ]
    touch_flags = [
        geo.on_edge(*touch, _TOUCH_TOLERANCE) + f" AS touch_{n}"
        for n, touch in enumerate(touches)
    ]
    start = geo.orientation("b", "a.x1", "a.y1")
    end = geo.orientation("b", "a.x2", "a.y2")
    intersection = [
        _snap(f"a.{axis}1 + along * (a.{axis}2 - a.{axis}1)") for axis in "xy"
    ]
    crosses = f"NOT (touch_0 OR touch_1 OR touch_2 OR touch_3) AND {geo.edges_cross('a', 'b')}"
    struct_template = "named_struct('applies', {}, 'edge', {}, 'x', {}, 'y', {})"
    candidates = [
        struct_template.format(f"touch_{n}", *touch) for n, touch in enumerate(touches)
    ]
    candidates += [
        struct_template.format("crosses", edge, *intersection) for edge in "ab"
    ]
    return (
        pairs.selectExpr(
            "*", *touch_flags, f"try_divide({start}, {start} - {end}) AS along"
        )
        .selectExpr("*", f"{crosses} AS crosses")
        .selectExpr(*keys, f"inline(array({', '.join(candidates)}))")
        .filter(
            "applies AND (x != edge.x1 OR y != edge.y1) AND (x != edge.x2 OR y != edge.y2)"
        )
    )


def _split_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split edges at their intersections and drop segments that occur an even number of times."""
    sorted_points = expr(
        "sort_array(collect_set((hypot(x - edge.x1, y - edge.y1), x, y))) AS cuts"
    )
    split_points = (
        _find_edge_intersections(edges.filter("in_view"), keys)
        .groupBy(*keys, "edge")
        .agg(sorted_points)
    )
    vertices = """concat(
        array(array(edge.x1, edge.y1)),
        transform(coalesce(cuts, array()), cut -> array(cut.x, cut.y)),
        array(array(edge.x2, edge.y2)))
    """
    group_keys = [*keys, "cell_size", "mask"]
    return (
        edges.join(split_points, [*keys, "edge"], "left")
        .selectExpr(*group_keys, "in_view", f"{vertices} AS stops")
        .selectExpr(*group_keys, "in_view", f"inline({geo.build_edges('stops')})")
        .filter("x1 != x2 OR y1 != y2")
        .groupBy(*group_keys, *_SEGMENT_COLUMNS)
        .agg(expr("count(*) AS runs"), expr("any(in_view) AS in_view"))
        .filter("runs % 2 = 1")
    )


def _label_segment_sides(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag whether the subject and any mask cover the left and right of each in-view segment."""
    segment = f"struct({', '.join(_SEGMENT_COLUMNS)})"
    probes = (
        segments.filter("in_view")
        .selectExpr(
            *keys, "floor((y1 + y2) / 2 / cell_size) AS band", *_SEGMENT_COLUMNS
        )
        .distinct()
    )
    segments_by_band = segments.selectExpr(
        *keys,
        "mask",
        f"{segment} AS obstacle",
        "explode(sequence(floor(y1 / cell_size), floor(y2 / cell_size))) AS band",
    )
    is_same_segment = f"obstacle = {segment}"
    crosses_ray = geo.crosses_ray("obstacle", "((x1 + x2) / 2)", "((y1 + y2) / 2)")
    rays = (
        probes.join(force_sort_merge_join(segments_by_band), ["band", *keys])
        .filter(f"{is_same_segment} OR {crosses_ray}")
        .groupBy("band", *keys, *_SEGMENT_COLUMNS, "mask")
        .agg(
            expr(f"count_if(NOT {is_same_segment}) % 2 = 1 AS ray_side"),
            expr("count(*) % 2 = 1 AS far_side"),
        )
    )
    # Segments point upwards, so the ray exits on the right, or on the left for horizontal segments.
    coverage_by_side = {
        "left": "if(y1 = y2, ray_side, far_side)",
        "right": "if(y1 = y2, far_side, ray_side)",
    }
    operands = {"subject": "mask IS NULL", "masked": "mask IS NOT NULL"}
    return rays.groupBy("band", *keys, *_SEGMENT_COLUMNS).agg(
        *(
            expr(f"any({is_operand} AND {is_covered}) AS {operand}_{side}")
            for operand, is_operand in operands.items()
            for side, is_covered in coverage_by_side.items()
        )
    )


def _snap(coordinate: str) -> str:
    return f"(rint(({coordinate}) * {_STEPS_PER_DEGREE}D) / {_STEPS_PER_DEGREE}D + 0D)"
