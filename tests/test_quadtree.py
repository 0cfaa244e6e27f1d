"""Tests for quadtree coverings: cell contents and equivalence with unindexed district lookup."""

import math
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from geospend.functions import geometry as geo
from geospend.plans.geography import district_covering
from geospend.plans.sql import SqlCatalog
from geospend.spatial.containment import (
    assign_district,
    covering_with_counts,
    build_district_cells,
)
from geospend.spatial.grid import Grid
from geospend.spatial.quadtree import Quadtree
from tests.builders import box, districts, table, collect_sorted

POINT_SCHEMA = "lon double, lat double"
FINE_QUADTREE = Quadtree(Grid(width=4, height=4), depth=5, max_edges=4)


def circle(x: float, y: float, radius: float, num_vertices: int) -> list:
    angles = [2 * math.pi * n / num_vertices for n in range(num_vertices)]
    ring = [
        [x + radius * math.sin(angle), y + radius * math.cos(angle)] for angle in angles
    ]
    return [*ring, ring[0]]


def test_edge_checks_are_zero_in_interior_and_bounded_on_boundary(spark):
    shell = circle(2, 2, 1.9, 400)
    cells = build_district_cells(
        districts(spark, ("A", [shell, circle(2, 2, 0.5, 100)])), FINE_QUADTREE
    )
    interior = [(True, *point) for point in circle(2, 2, 1.2, 50)]
    points = table(
        spark,
        f"inland boolean, {POINT_SCHEMA}",
        interior + [(False, *p) for p in shell],
    )
    num_checks = expr(
        "size(flatten(leaf.parts.edges)) + size(flatten(leaf.parts.steps))"
    )
    max_checks = dict(
        FINE_QUADTREE.find_leaf(points, cells)
        .groupBy("inland")
        .agg(F.max(num_checks))
        .collect()
    )
    assert max_checks[True] == 0
    assert 0 < max_checks[False] <= 10


def test_assignment_on_and_near_border_matches_brute_force(spark):
    rng = random.Random(3)
    border = [[2 + rng.uniform(-0.3, 0.3), n / 10] for n in range(41)]
    outlines = [
        (name, [[*border, [x, 4], [x, 0], border[0]]])
        for name, x in (("E", 4), ("W", 0))
    ]
    coords = [
        (math.nextafter(x, x + direction), y)
        for (x1, y1), (x2, y2) in zip(border, border[1:])
        for x, y in ((x1 + t * (x2 - x1), y1 + t * (y2 - y1)) for t in (0, 0.25, 0.7))
        for direction in (-1, 0, 1)
    ]
    points = table(spark, POINT_SCHEMA, coords)
    layer = districts(spark, *outlines)
    all_edges = layer.selectExpr("geoid", f"{geo.build_edges('rings[0]')} AS edges")
    brute_force = points.join(all_edges, expr(geo.covers("edges", "lon", "lat")))
    expected = collect_sorted(
        brute_force.selectExpr("lon", "lat", "geoid", "1 AS candidates")
    )
    assert len(expected) == len(coords)
    assert collect_sorted(assign_district(points, layer, FINE_QUADTREE)) == expected


def test_interior_and_full_coverings_bound_polygon_area(spark):
    layer = districts(
        spark, ("A", [circle(2, 2, 1.9, 2000)]), ("B", [box(-1, -1, 9, 9)])
    )
    points = table(
        spark,
        POINT_SCHEMA,
        [(2.0, 2.0), (2.0, 2.0), (0.1, 0.1), (None, 2.0), (20.0, 2.0)],
    )
    cells = covering_with_counts(
        points, layer, replace(FINE_QUADTREE, max_edges=0)
    ).collect()
    circle_cells = [cell for cell in cells if cell.geoid == "A"]
    interior = [cell for cell in circle_cells if cell.interior]

    def sum_area(covering: list) -> float:
        return sum(
            (cell.east - cell.west) * (cell.north - cell.south) for cell in covering
        )

    exact = math.pi * 1.9**2
    assert (
        0.9 * exact < sum_area(interior) < exact < sum_area(circle_cells) < 1.1 * exact
    )
    assert len({cell.level for cell in interior}) > 2
    corners = (
        (x, y) for c in interior for x in (c.west, c.east) for y in (c.south, c.north)
    )
    assert all(math.dist(corner, (2, 2)) < 1.9 for corner in corners)
    assert Counter(cell.geoid for cell in cells for _ in range(cell.points)) == {
        "A": 2,
        "B": 3,
    }


def test_covering_is_empty_without_district_geometry(spark):
    points = table(spark, POINT_SCHEMA, [(1.0, 1.0)])
    layer = districts(spark, ("A", None))
    assert covering_with_counts(points, layer).collect() == []
    assert collect_sorted(assign_district(points, layer)) == [(1, 1, None, 0)]


def test_rejects_depth_above_limit():
    with pytest.raises(ValueError, match="depth"):
        Quadtree(depth=16)


def test_district_covering_contains_all_assigned_points(spark, data_dir, duck):
    assigned = duck.sql(SqlCatalog().statement("assign_districts")).fetchall()
    point_counts = dict(
        district_covering(spark, data_dir).groupBy("geoid").sum("points").collect()
    )
    assert (
        sum(point_counts.values()) == sum(candidates for *_, candidates in assigned) > 0
    )
    assert Counter(geoid for _, geoid, _ in assigned if geoid) <= Counter(point_counts)
