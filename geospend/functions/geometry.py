"""Planar and spherical geometry as Spark SQL expressions.

A geometry is an array of rings, a ring is an array of vertices, and a vertex is ``[x, y]``. A
geometry covers the points inside an odd number of its rings (the even-odd rule). An edge is a
struct of ``x1, y1, x2, y2`` with its lower endpoint first, so that adjacent geometries compute
identical values for a shared boundary.

These functions take and return SQL strings for ``selectExpr``, ``where`` and ``expr``, because
formulas and nested lambdas are more readable in SQL than as chained ``Column`` calls. An argument
may be evaluated more than once, so pass column names or lambda variables.
"""

EARTH_RADIUS_KM = 6371.0088
WEB_MERCATOR_RADIUS_M = 6378137


def force_2d(rings: str) -> str:
    """Truncate every vertex to ``[x, y]`` and replace null rings with empty arrays."""
    return f"transform({rings}, raw -> transform(coalesce(raw, array()), v -> slice(v, 1, 2)))"


def remove_repeated_vertices(ring: str) -> str:
    """Remove consecutive duplicate vertices from a ring."""
    return f"filter({ring}, (v, i) -> i = 0 OR NOT v <=> {ring}[i - 1])"


def close_rings(rings: str) -> str:
    """Drop non-finite and repeated vertices and close each ring, preserving ring positions."""
    is_finite = "abs(get(v, 0)) < double('inf') AND abs(get(v, 1)) < double('inf')"
    finite_rings = f"transform({force_2d(rings)}, r -> filter(r, v -> {is_finite}))"
    deduped_rings = f"transform({finite_rings}, r -> {remove_repeated_vertices('r')})"
    is_open = "get(r, 0) != try_element_at(r, -1)"
    return (
        f"transform({deduped_rings}, r -> if({is_open}, concat(r, slice(r, 1, 1)), r))"
    )


def has_min_vertices(ring: str) -> str:
    """Check whether a closed ring has enough vertices to enclose an area."""
    return f"size({ring}) >= 4"


def clean_rings(rings: str) -> str:
    """Close rings and drop those with too few vertices. Returns an empty array for null input."""
    return (
        f"coalesce(filter({close_rings(rings)}, r -> {has_min_vertices('r')}), array())"
    )


def sum_over_edges(ring: str, term: str) -> str:
    """Sum ``term`` over a ring's edges, with each edge's endpoints bound to ``p`` and ``q``."""
    return f"aggregate({_map_edges(ring, term)}, 0D, (so_far, term) -> so_far + term)"


def signed_area(ring: str) -> str:
    """Compute the signed area of a closed ring, positive if it is counter-clockwise."""
    # Offset by the first vertex to avoid losing precision on small rings far from the origin.
    x, y = f"{ring}[0][0]", f"{ring}[0][1]"
    return sum_over_edges(
        ring, f"((p[0] - {x}) * (q[1] - {y}) - (q[0] - {x}) * (p[1] - {y})) / 2"
    )


def perimeter(ring: str) -> str:
    """Compute the planar length of a closed ring."""
    return sum_over_edges(ring, "hypot(q[0] - p[0], q[1] - p[1])")


def bounds(vertices: str) -> str:
    """Return the bounding box of a vertex array as a struct of ``min_x, min_y, max_x, max_y``."""
    xs, ys = (f"transform({vertices}, v -> v[{axis}])" for axis in (0, 1))
    return (
        f"named_struct('min_x', array_min({xs}), 'min_y', array_min({ys}),"
        f" 'max_x', array_max({xs}), 'max_y', array_max({ys}))"
    )


def build_edges(vertices: str) -> str:
    """Build the edges between consecutive vertices of a non-empty array."""
    forward = "named_struct('x1', p[0], 'y1', p[1], 'x2', q[0], 'y2', q[1])"
    backward = "named_struct('x1', q[0], 'y1', q[1], 'x2', p[0], 'y2', p[1])"
    is_ascending = "p[1] < q[1] OR (p[1] = q[1] AND p[0] < q[0])"
    return _map_edges(vertices, f"if({is_ascending}, {forward}, {backward})")


def build_polygons(rings: str) -> str:
    """Build polygons from simple, non-intersecting rings. Rings at odd nesting depth are holes."""
    contains_ring = covers("every[j]", "r[0][0]", "r[0][1]")
    enclosing_ids = (
        f"filter(sequence(0, size(every) - 1), j -> j != i AND {contains_ring})"
    )
    ccw_ring = f"if({signed_area('r')} > 0, r, reverse(r))"
    part = f"named_struct('no', i, 'ring', {ccw_ring}, 'holders', {enclosing_ids})"
    is_hole_of_shell = (
        "size(h.holders) = size(s.holders) + 1 AND array_contains(h.holders, s.no)"
    )
    holes = f"transform(filter(parts, h -> {is_hole_of_shell}), h -> reverse(h.ring))"
    polygon = f"concat(array(s.ring), {holes})"
    edge_lists = (
        f"transform({rings}, r -> if(size({rings}) > 1, {build_edges('r')}, NULL))"
    )
    parts = (
        f"transform(array({edge_lists}), every -> transform({rings}, (r, i) -> {part}))"
    )
    shells = "filter(parts, s -> size(s.holders) % 2 = 0)"
    return f"transform({parts}, parts -> transform({shells}, s -> {polygon}))[0]"


def polygons_area(polygons: str) -> str:
    """Compute the total area of polygons with counter-clockwise shells and clockwise holes."""
    return f"aggregate(flatten({polygons}), 0D, (area, r) -> area + {signed_area('r')})"


def to_wkt(polygons: str) -> str:
    """Serialize polygons as a WKT POLYGON (possibly empty) or MULTIPOLYGON."""

    def wkt_list(items: str, item_var: str, item_expr: str) -> str:
        return f"concat('(', array_join(transform({items}, {item_var} -> {item_expr}), ', '), ')')"

    def wkt_polygon(rings: str) -> str:
        return wkt_list(
            rings, "r", wkt_list("r", "v", "concat_ws(' ', string(v[0]), string(v[1]))")
        )

    return f"""CASE size({polygons})
        WHEN 0 THEN 'POLYGON EMPTY'
        WHEN 1 THEN 'POLYGON ' || {wkt_polygon(f"{polygons}[0]")}
        ELSE 'MULTIPOLYGON ' || {wkt_list(polygons, "one", wkt_polygon("one"))} END"""


def orientation(edge: str, x: str, y: str) -> str:
    """Return the cross product: positive left of the edge's line, negative right, zero on it."""
    return (
        f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1)"
        f" - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"
    )


def crosses_ray(edge: str, x: str, y: str) -> str:
    """Check whether an edge crosses the ray cast east from a point (Shimrat, CACM 1962).

    A point on an edge or vertex is treated as if perturbed slightly east and, by far less, north.
    This assigns every point on a shared boundary to exactly one geometry.
    """
    return f"({edge}.y1 <= {y} AND {y} < {edge}.y2 AND {orientation(edge, x, y)} > 0)"


def covers(edges: str, x: str, y: str) -> str:
    """Test point-in-polygon by ray casting. ``edges`` must include every edge the ray crosses."""
    return f"(size(filter({edges}, e -> {crosses_ray('e', x, y)})) % 2 = 1)"


def on_edge(edge: str, x: str, y: str, tolerance: float = 0.0) -> str:
    """Check whether a point lies on an edge, endpoints included, or within ``tolerance`` of it."""
    tol = f"{tolerance}D"
    length = f"hypot({edge}.x2 - {edge}.x1, {edge}.y2 - {edge}.y1)"
    return (
        f"({y} >= {edge}.y1 - {tol} AND {y} <= {edge}.y2 + {tol}"
        f" AND {x} >= {west(edge)} - {tol} AND {x} <= {east(edge)} + {tol}"
        f" AND abs({orientation(edge, x, y)}) <= {tol} * {length})"
    )


def edges_cross(a: str, b: str) -> str:
    """Check whether two edges cross at a single point interior to both."""
    return f"({_straddle_sign(a, b)} < 0 AND {_straddle_sign(b, a)} < 0)"


def edges_intersect(a: str, b: str) -> str:
    """Check whether two edges share any point by crossing, touching or overlapping."""
    return f"({bounding_boxes_intersect(a, b)} AND {_straddle_sign(a, b)} <= 0 AND {_straddle_sign(b, a)} <= 0)"


def bounding_boxes_intersect(a: str, b: str, tolerance: float = 0.0) -> str:
    """Check whether the bounding boxes of two edges are within ``tolerance`` of each other."""
    tol = f"{tolerance}D"
    return (
        f"({a}.y1 <= {b}.y2 + {tol} AND {b}.y1 <= {a}.y2 + {tol}"
        f" AND {west(a)} <= {east(b)} + {tol} AND {west(b)} <= {east(a)} + {tol})"
    )


def west(edge: str) -> str:
    """Return the minimum x coordinate of an edge."""
    return f"least({edge}.x1, {edge}.x2)"


def east(edge: str) -> str:
    """Return the maximum x coordinate of an edge."""
    return f"greatest({edge}.x1, {edge}.x2)"


def from_web_mercator(vertex: str) -> str:
    """Convert a vertex from spherical Web Mercator metres to ``[lon, lat]`` in degrees."""
    x, y = (f"get({vertex}, {axis}) / {WEB_MERCATOR_RADIUS_M}" for axis in (0, 1))
    return f"array(degrees({x}), degrees(atan(sinh({y}))))"


def is_valid_lat_lon(lat: str, lon: str) -> str:
    """Check whether a latitude and longitude are within their valid ranges."""
    return f"({lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180)"


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Compute the great-circle distance between two points; null if any coordinate is null."""
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * {lon_term}"
    distance = f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(least({haversine}, 1)))"
    return f"if(isnull({lat1} + {lon1} + {lat2} + {lon2}), NULL, {distance})"


def _map_edges(vertices: str, edge_expr: str) -> str:
    edge_count = f"size({vertices}) - 1"
    starts = f"slice({vertices}, 1, {edge_count})"
    ends = f"slice({vertices}, 2, {edge_count})"
    return f"zip_with({starts}, {ends}, (p, q) -> {edge_expr})"


def _straddle_sign(a: str, b: str) -> str:
    """Return -1 if the endpoints of ``b`` straddle ``a``'s line, 0 if either is on it, else 1."""
    return f"sign({orientation(a, f'{b}.x1', f'{b}.y1')}) * sign({orientation(a, f'{b}.x2', f'{b}.y2')})"
