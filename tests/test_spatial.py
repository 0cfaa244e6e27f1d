"""Tests for rings, containment, intersection, nearest neighbours and GeoJSON."""

import itertools
import json
import math
import random
from fractions import Fraction

import pytest

from geospend.jobs.district_layer import publish_districts
from geospend.operators.districts import summarize_layer
from geospend.plans.geography import export_district_geojson
from geospend.schemas import NAD83, RINGS_TYPE, WEB_MERCATOR
from geospend.sources.delimited import read_delimited
from geospend.sources.tables import read_table, table_properties
from geospend.spatial import intersection, rings
from geospend.spatial.containment import assign_district
from geospend.spatial.geojson import to_geojson_features
from geospend.spatial.grid import DISTRICT_GRID, Grid
from geospend.spatial.nearest import find_nearest_within
from geospend.spatial.quadtree import Quadtree
from tests.builders import box, districts, features, table, collect_sorted

SHAPE_SCHEMA = f"id long, rings {RINGS_TYPE}"
BOW_TIE = [[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]]


def reference_covers(outline: list, x: Fraction, y: Fraction) -> bool:
    edges = [edge for ring in outline for edge in itertools.pairwise(ring)]
    crossings = sum(
        (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        for (x1, y1), (x2, y2) in edges
    )
    return crossings % 2 == 1


def signed_area(ring: list) -> float:
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in itertools.pairwise(ring)) / 2


def test_malformed_rings_are_cleaned_and_audited(spark):
    malformed = [
        [0, 0, 9],
        None,
        [0, 1],
        [0, 1],
        [math.nan, 5],
        [1],
        [None, 2],
        [math.inf, 0],
        [1, 1],
    ]
    outlines = [
        None,
        [],
        [[], None, [[0, 0], [1, 1]], malformed],
        [BOW_TIE],
        [box(0, 0, 1, 1)] * 2,
    ]
    shapes = table(spark, SHAPE_SCHEMA, list(enumerate(outlines)))

    cleaned = rings.clean_layer(shapes)
    triangle = [[0, 0], [0, 1], [1, 1], [0, 0]]
    assert collect_sorted(cleaned, "id", "rings")[:3] == [
        (0, []),
        (1, []),
        (2, [triangle]),
    ]
    assert collect_sorted(rings.clean_layer(cleaned)) == collect_sorted(cleaned)
    ring_stats = collect_sorted(rings.describe_rings(shapes, ["id"]))
    assert ring_stats[0] == (2, 3, 4, True, 2 + 2**0.5, 0, 0, 1, 1)
    assert collect_sorted(rings.audit_layer(shapes, ["id"])) == [
        (0, 0, 0, 0, 0, 0, False),
        (1, 0, 0, 0, 0, 0, False),
        (2, 4, 2, 3, 1, 0, False),
        (3, 1, 0, 0, 0, 1, False),
        (4, 2, 0, 0, 0, 0, True),
    ]


def test_reprojects_only_supported_crs(spark):
    shapes = table(
        spark,
        SHAPE_SCHEMA,
        [(1, [[[20037508.342789244, 20037508.342789244], [0], None]])],
    )
    vertices = rings.explode_vertices(rings.to_lonlat(shapes, WEB_MERCATOR), ["id"])
    corner = pytest.approx((180, 85.051129))
    assert collect_sorted(vertices, "lon", "lat") == [(None, None), (0, None), corner]
    assert rings.to_lonlat(shapes, NAD83) is shapes
    with pytest.raises(ValueError, match="EPSG:27700"):
        rings.to_lonlat(shapes, "EPSG:27700")


@pytest.mark.parametrize(
    "tree",
    [
        Quadtree(),
        Quadtree(DISTRICT_GRID, depth=0),
        Quadtree(Grid(width=0.5, height=3), depth=2, max_edges=1),
        Quadtree(Grid(width=8, height=8), depth=5, max_edges=0),
    ],
)
def test_boundary_points_are_assigned_as_if_perturbed_east_and_north(spark, tree):
    rng = random.Random(5)

    def random_ring() -> list:
        ring = [[rng.randint(-5, 5), rng.randint(-5, 5)] for _ in range(6)]
        return [*ring, ring[0]]

    outlines = [(geoid, [random_ring(), random_ring()]) for geoid in "ABBC"]
    lattice = list(
        itertools.product([Fraction(n, 2) for n in range(-11, 12)], repeat=2)
    )
    expected = []
    for x, y in lattice:
        perturbed = x + Fraction(1, 10**6), y + Fraction(1, 10**12)
        matches = {
            geoid
            for geoid, outline in outlines
            if reference_covers(outline, *perturbed)
        }
        expected.append((x, y, min(matches, default=None), len(matches)))

    points = table(
        spark, "lon double, lat double", [(float(x), float(y)) for x, y in lattice]
    )
    assert (
        collect_sorted(assign_district(points, districts(spark, *outlines), tree))
        == expected
    )


def test_assignment_handles_edge_case_points_and_districts(spark):
    layer = districts(
        spark,
        ("01", [box(179, 50, 180, 51), box(-180, 50, -179, 51)]),
        ("02", [box(500, 500, 1e300, 1000)]),
        ("00ZZ", [box(0, 0, 1, 1)]),
        (None, [box(0, 0, 1, 1)]),
        ("03", None),
    )
    coords = [
        (179.5, 50.5),
        (-179.5, 50.5),
        (999, 999),
        (0, 50.5),
        (0.5, 0.5),
        (None, 50.5),
    ]
    coords += [(math.nan, 50.5), (179.5, math.nan), (-math.inf, 50.5)]
    points = table(
        spark, "n int, lon double, lat double", [(n, *p) for n, p in enumerate(coords)]
    )
    assigned = collect_sorted(
        assign_district(points, layer), "n", "geoid", "candidates"
    )
    assert [row[1:] for row in assigned] == [("01", 1), ("01", 1), ("02", 1)] + [
        (None, 0)
    ] * 6


def test_sites_join_to_intersecting_districts(spark):
    layer = districts(
        spark,
        ("A", [box(0, 0, 4, 4), box(1, 1, 3, 3)]),
        ("B", [box(4, 0, 8, 4)]),
        ("C", [[[8, 4], [8, 5], [9, 5], [8, 4]]]),
    )
    sites = {
        "straddles": ([box(3.5, 1, 4.5, 2)], "AB"),
        "inside": ([box(5, 1, 6, 2)], "B"),
        "touches a corner": ([box(-1, -1, 0, 0)], "A"),
        "touches a level edge": ([box(5, 4, 6, 5)], "B"),
        "in the hole": ([box(1.5, 1.5, 2.5, 2.5)], ""),
        "in the bounding box only": ([box(8.7, 4.1, 8.9, 4.3)], ""),
        "encloses all": ([box(-1, -1, 10, 6)], "ABC"),
        "has all in its hole": ([box(-2, -2, 11, 7), box(-1, -1, 10, 6)], ""),
        "no outline": (None, ""),
    }
    rows = [(n, name, outline) for n, (name, (outline, _)) in enumerate(sites.items())]
    pairs = intersection.join_sites_to_districts(
        table(spark, "installations", rows), layer
    )
    assert set(collect_sorted(pairs, "site_name", "geoid", "districts")) == {
        (name, geoid, len(geoids))
        for name, (_, geoids) in sites.items()
        for geoid in geoids or [None]
    }
    assert collect_sorted(intersection.find_adjacent_districts(layer)) == [
        ("A", "B"),
        ("B", "A"),
    ]


def test_nearest_neighbour_matches_brute_force_worldwide(spark):
    rng = random.Random(6)

    def random_points(count: int) -> list[tuple[float, float]]:
        areas = [
            (40, -100, 1.5, 1.5),
            (40, -100, 0.02, 0.02),
            (0, 180, 1, 1),
            (89.5, 0, 0.5, 180),
        ]
        return [
            (
                lat + rng.uniform(-dlat, dlat),
                (lon + rng.uniform(-dlon, dlon) + 180) % 360 - 180,
            )
            for lat, lon, dlat, dlon in areas
            for _ in range(count)
        ]

    def distance_km(a: tuple, b: tuple) -> float:
        def to_unit_vector(lat: float, lon: float) -> tuple:
            return (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            )

        chord = math.dist(
            to_unit_vector(*map(math.radians, a)), to_unit_vector(*map(math.radians, b))
        )
        return 2 * 6371.0088 * math.asin(chord / 2)

    points = random_points(150)
    targets = random_points(12) * 2
    expected = {
        p: min((distance_km(p, t), n) for n, t in enumerate(targets)) for p in points
    }
    rows = find_nearest_within(
        table(spark, "lat double, lon double", points + points[:9]),
        table(
            spark,
            "n int, lat double, lon double",
            [(n, *t) for n, t in enumerate(targets)],
        ),
        "n",
        radius_km=50,
    ).collect()
    assert 0 < len(rows) < len(points)
    assert {(row.lat, row.lon): (row.distance_km, row.n) for row in rows} == {
        point: pytest.approx(nearest)
        for point, nearest in expected.items()
        if nearest[0] <= 50
    }


def test_holes_are_assigned_to_smallest_containing_shell(spark):
    shell = box(0, 0, 9, 9)
    hole = box(1, 1, 9, 8)
    inner_shell = box(2, 2, 6, 6)
    inner_hole = box(3, 3, 4, 4)
    orphan_hole = box(20, 0, 21, 1)
    outlines = [
        [inner_hole[::-1], shell, hole[::-1], inner_shell, orphan_hole[::-1]],
        [shell],
        [],
    ]
    rows = collect_sorted(
        to_geojson_features(
            table(spark, SHAPE_SCHEMA, list(enumerate(outlines))), "id", ["id"]
        )
    )
    counts = [row[1:5] for row in rows]
    assert counts == [("MultiPolygon", 3, 2, 25), ("Polygon", 1, 0, 5), (None, 0, 0, 0)]
    expected_polygons = [
        [shell[::-1], hole],
        [inner_shell[::-1], inner_hole],
        [orphan_hole[::-1]],
    ]
    assert [json.loads(row[5])["geometry"] for row in rows] == [
        {"type": "MultiPolygon", "coordinates": expected_polygons},
        {"type": "Polygon", "coordinates": [shell[::-1]]},
        None,
    ]


def test_exported_features_follow_the_right_hand_rule(spark, tiny_dir, tmp_path):
    rows = export_district_geojson(spark, tiny_dir, str(tmp_path)).collect()
    lines = "".join(
        file.read_text("utf-8") for file in tmp_path.glob("v*/part*")
    ).splitlines()
    assert sorted(lines) == sorted(row.feature for row in rows)
    for row in rows:
        geometry = json.loads(row.feature)["geometry"] or {"coordinates": []}
        polygons = (
            [geometry["coordinates"]] if row.polygons == 1 else geometry["coordinates"]
        )
        assert (
            sum(len(ring) for polygon in polygons for ring in polygon) == row.vertices
        )
        for shell, *holes in polygons:
            assert signed_area(shell) >= 0 and all(
                signed_area(hole) < 0 for hole in holes
            )


def test_district_layer_is_published_as_table_csv_and_geojson(spark, tmp_path):
    attributes = {
        "geoid": "0101",
        "statefp": "01",
        "office_id": "XA01",
        "lastname": "Lee",
    }
    district_features = features(
        spark,
        attributes
        | {"committee_assignments": "Rules; rules;;Party;2040", "rings": [BOW_TIE]},
        {"geoid": "01ZZ", "committee_assignments": "Water"},
        {"statefp": "99", "office_id": "XB00"},
    )
    states = table(spark, "state_codes", [("01", "XA", "Xanadu")])
    layer = publish_districts(district_features, states, str(tmp_path))
    overview = summarize_layer(layer)
    assert collect_sorted(
        overview, "rep_name", "district_pretty", "committees", "has_geometry"
    ) == [
        ("", None, "", False),
        ("Lee", "Xanadu 1st", "2040;party;rules", True),
    ]
    assert table_properties(read_table(spark, f"{tmp_path}/layer")) == {"crs": NAD83}
    header = read_delimited(spark, f"{tmp_path}/csv").columns
    assert header[-4:] == ["bioguide_id", "2040", "party_", "rules"]
    assert collect_sorted(
        spark.read.json(f"{tmp_path}/geojson/v*"), "properties.rules"
    ) == [(0,), (1,)]
