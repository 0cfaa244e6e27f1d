"""Point-in-polygon joins."""

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, lit

from geospend.frames import (
    broadcast_if_small,
    force_sort_merge_join,
    prepare_for_skew_join,
)
from geospend.functions import geometry as geo
from geospend.spatial.grid import CELL_KEYS, DISTRICT_GRID, Grid, build_grid_index
from geospend.spatial.quadtree import (
    BOUNDS,
    NODE_KEYS,
    Quadtree,
    covering_shapes_sql,
    is_interior,
)
from geospend.spatial.rings import explode_edges, clean_layer
from geospend.workspace import materialize

_FEATURE_KEYS = ("objectid", "geoid")
# Approximate point count at which subdividing cells saves more time than it costs.
_MIN_POINTS_TO_SUBDIVIDE = 400_000
_MAX_CELLS_PER_SHAPE = 1024
# At the coarsest scale, the whole globe has fewer than _MAX_CELLS_PER_SHAPE cells.
_SCALES = tuple(4**level for level in range(7))


def build_district_index(districts: DataFrame, grid: Grid = DISTRICT_GRID) -> DataFrame:
    """Apply :func:`build_grid_index` to features with ``objectid``, ``geoid`` and ``rings``."""
    return build_grid_index(
        explode_edges(districts, _FEATURE_KEYS), _FEATURE_KEYS, grid
    )


def choose_quadtree(point_count: int) -> Quadtree:
    """Choose the quadtree that minimizes build plus lookup time for an estimated point count."""
    return (
        Quadtree()
        if point_count >= _MIN_POINTS_TO_SUBDIVIDE
        else Quadtree(DISTRICT_GRID, depth=0)
    )


def build_district_leaves(
    districts: DataFrame, tree: Quadtree = Quadtree()
) -> DataFrame:
    """Build the leaf cells covering the districts, with each part identified by its ``geoid``."""
    return tree.leaves(explode_edges(districts, _FEATURE_KEYS), _FEATURE_KEYS, "geoid")


def build_district_cells(
    districts: DataFrame, tree: Quadtree = Quadtree()
) -> DataFrame:
    """Build the districts' quadtree index, with one row per root cell.

    Districts tile the land, so each root cell contains only a few of them.
    """
    return tree.index(build_district_leaves(districts, tree))


def assign_district(
    points: DataFrame, districts: DataFrame, tree: Quadtree = Quadtree()
) -> DataFrame:
    """Add the district ``geoid`` and the number of ``candidates`` to each ``lon``, ``lat`` point.

    Where districts overlap, the smallest geoid is used. Points outside all districts get null.
    """
    return look_up_district(points, build_district_cells(districts, tree), tree)


def look_up_district(
    points: DataFrame, cells: DataFrame, tree: Quadtree = Quadtree()
) -> DataFrame:
    """Assign districts as in :func:`assign_district`, reusing :func:`build_district_cells` output.

    Points in interior cells need no edge tests; others are tested only against their cell's edges.
    """
    return (
        tree.find_leaf(points, cells)
        .selectExpr(
            "*", f"{covering_shapes_sql('leaf.parts', 'lon', 'lat')} AS holders"
        )
        .selectExpr(
            "*",
            "array_min(holders) AS geoid",
            "nvl(array_size(holders), 0) AS candidates",
        )
        .drop("leaf", "holders")
    )


def covering_with_counts(
    points: DataFrame, districts: DataFrame, tree: Quadtree = Quadtree()
) -> DataFrame:
    """Return each district's cells with ``geoid``, node, bounds, ``interior`` and ``points`` count.

    A district fully covers its interior cells and covers no point outside its cells, so tools that
    support only bounding boxes can count or filter by district. A point in two districts is
    counted in both.
    """
    leaves = materialize(build_district_leaves(districts, tree))
    located_points = tree.find_leaf(points.select("lon", "lat"), tree.index(leaves))
    matches = located_points.selectExpr(
        "leaf.*", f"explode({covering_shapes_sql('leaf.parts', 'lon', 'lat')}) AS geoid"
    )
    counts = matches.groupBy("geoid", *NODE_KEYS).agg(expr("count(*) AS points"))
    parts = leaves.selectExpr(*NODE_KEYS, *BOUNDS, "explode(parts) AS part")
    cells = parts.groupBy(col("part.name").alias("geoid"), *NODE_KEYS, *BOUNDS).agg(
        expr(f"bool_or({is_interior('part')}) AS interior")
    )
    return cells.join(counts, ["geoid", *NODE_KEYS], "left").fillna({"points": 0})


def assign_by_distinct_point(df: DataFrame, districts: DataFrame) -> DataFrame:
    """Add ``geoid`` to materialized rows with many duplicate points, testing each point once."""
    points = df.select("lat", "lon").filter("lat IS NOT NULL").distinct()
    assigned = materialize(assign_district(points, districts).drop("candidates"))
    return df.join(broadcast_if_small(assigned), ["lat", "lon"], "left")


def build_multiscale_index(shapes: DataFrame, key: str, grid: Grid) -> DataFrame:
    """Apply :func:`build_grid_index` at each shape's finest ``scale`` within the cell limit."""

    def build_when_clause(scale: int) -> str:
        scaled = dataclasses.replace(grid, scale=str(scale))
        column_count = (
            f"{scaled.column('bbox.max_x')} - {scaled.column('bbox.min_x')} + 1L"
        )
        row_count = f"{scaled.row('bbox.max_y')} - {scaled.row('bbox.min_y')} + 1L"
        return f"WHEN ({column_count}) * ({row_count}) <= {_MAX_CELLS_PER_SHAPE} THEN {scale}"

    scale_sql = f"CASE {' '.join(map(build_when_clause, _SCALES[:-1]))} ELSE {_SCALES[-1]} END AS scale"
    rings = clean_layer(shapes).selectExpr(
        key, scale_sql, "explode_outer(rings) AS ring"
    )
    edges = rings.selectExpr(
        key, "scale", f"explode({geo.build_edges('ring')}) AS edge"
    )
    return build_grid_index(
        edges, [key, "scale"], dataclasses.replace(grid, scale="scale")
    )


def join_points_to_shapes(
    points: DataFrame, shapes: DataFrame, key: str, grid: Grid
) -> DataFrame:
    """Return one row per point and covering shape, with that shape's ``key``.

    Suitable for growing layers or heavily overlapping shapes: each row holds at most one shape,
    and neither side is broadcast. Each point probes its cell at every scale in the index.
    """
    index = materialize(build_multiscale_index(shapes, key, grid))
    scales = index.select(collect_set("scale")).first()[0]
    probes = points.withColumn("scale", explode(lit(scales).cast("array<int>")))
    pairs = join_points_to_index(
        probes, index, dataclasses.replace(grid, scale="scale"), "scale"
    )
    return pairs.select(*points.columns, key)


def join_points_to_index(
    points: DataFrame, index: DataFrame, grid: Grid, *extra_keys: str
) -> DataFrame:
    """Join points to the :func:`build_grid_index` rows whose shape covers them.

    ``extra_keys`` are used as join keys in addition to the grid cell.
    """
    covers_point = (
        f"min_x <= lon AND lon < max_x AND {geo.covers('edges', 'lon', 'lat')}"
    )
    return (
        grid.locate(points)
        .join(force_sort_merge_join(index), [*extra_keys, *CELL_KEYS])
        .filter(covers_point)
    )
