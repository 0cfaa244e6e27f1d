"""Tests for geometry repair, clipping and simplification, using Spark's bundled JTS library."""

import functools
import itertools
import json
import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, raise_error

from geospend.functions.geometry import polygons_area
from geospend.jobs.district_layer import publish_districts
from geospend.plans import geography
from geospend.schemas import POLYGONS_TYPE, RINGS_TYPE
from geospend.sources.delimited import read_delimited
from geospend.sources.tables import read_input
from geospend.spatial import overlay
from geospend.spatial.overlay import clip_to_districts, repair_layer
from geospend.spatial.simplify import simplify_layer
from tests.builders import box, districts, table

SHAPE_SCHEMA = f"id long, rings {RINGS_TYPE}"


class Jts:
    """JTS wrapper that parses WKT and builds reference geometries using the even-odd rule."""

    def __init__(self, spark):
        self._package = spark._jvm.org.locationtech.jts
        self.parse = self._package.io.WKTReader().read
        self._overlay = self._package.operation.overlayng.OverlayNGRobust.overlay
        self.both, self.either, self.one_only = (
            functools.partial(self._combine, op_code) for op_code in (1, 2, 4)
        )

    def polygon(self, ring: list):
        return self.parse(
            f"POLYGON (({', '.join(f'{x!r} {y!r}' for x, y in [*ring, ring[0]])}))"
        )

    def region(self, outline: list | None):
        """Return the even-odd region of an outline, fan-triangulating any invalid rings."""
        parts = []
        for ring in (ring for ring in outline or [] if len(ring) >= 3):
            polygon = self.polygon(ring)
            triangles = (
                self.polygon([ring[0], p, q]) for p, q in itertools.pairwise(ring)
            )
            parts += (
                [polygon]
                if polygon.isValid()
                else [part for part in triangles if part.getArea()]
            )
        return functools.reduce(self.one_only, parts, self.parse("POLYGON EMPTY"))

    def _combine(self, op_code: int, a, b):
        result = self._overlay(a, b, op_code)
        polygons = self._package.geom.util.PolygonExtracter.getPolygons(result)
        return a.getFactory().buildGeometry(polygons)


@pytest.fixture(scope="module")
def jts(spark):
    return Jts(spark)


def random_outlines(seed: int, count: int, scale: float, origin: float) -> list:
    """Generate outlines on a coarse grid, so edges often touch, overlap and cross at one point."""
    rng = random.Random(seed)

    def random_vertex() -> list[float]:
        return [round(origin + scale * rng.randint(0, 5), 6) for _ in "xy"]

    return [
        [
            [random_vertex() for _ in range(rng.randint(4, 7))]
            for _ in range(rng.randint(1, 2))
        ]
        for _ in range(count)
    ]


def assert_repaired(jts, outline: list, row) -> None:
    repaired = jts.parse(row.outline)
    expected = jts.region(outline)
    assert repaired.isValid(), row.outline
    assert jts.one_only(repaired, expected).getArea() < 1e-9, row.outline
    assert row.area == pytest.approx(expected.getArea(), abs=1e-9)


def assert_clipped(jts, site: list, masks: list, row) -> None:
    site_region = jts.region(site)
    intersection = jts.both(
        site_region, functools.reduce(jts.either, map(jts.region, masks))
    )
    clipped = jts.parse(row.outline)
    assert clipped.isValid(), row.outline
    assert jts.one_only(clipped, intersection).getArea() < 1e-9, row.outline
    share = (
        intersection.getArea() / site_region.getArea()
        if site_region.getArea() > 1e-12
        else None
    )
    assert row.share == pytest.approx(share, abs=1e-6)


def test_repairs_known_shapes(spark, jts):
    cases = [
        ([box(0, 0, 1, 1)], 1),
        ([[[0, 0], [2, 2], [2, 0], [0, 2]]], 2),
        ([box(0, 0, 9, 9), box(1, 1, 8, 8), box(2, 2, 7, 7), box(3, 3, 4, 4)], 2),
        ([box(0, 0, 4, 4), [[0, 2], [2, 1], [2, 3]]], 1),
        ([box(0, 0, 4, 4), [[0, 2], [2, 1], [4, 2], [2, 3]]], 2),
        ([box(0, 0, 1, 1), box(1, 0, 2, 1)], 1),
        ([[[0, 0], [0, 1], [0, 3], [0, 1], [1, 1]]], 1),
        ([box(0, 0, 1, 1), box(0, 0, 1, 1)], 0),
        ([[[0, 0], [1, 1], [3, 3]]], 0),
    ]
    outlines = [outline for outline, _ in cases] + [None, [[[0, 0], [1, 1]]]]
    rows = sorted(
        repair_layer(
            table(spark, SHAPE_SCHEMA, list(enumerate(outlines))), ["id"]
        ).collect()
    )
    assert [row.outline.count("((") for row in rows] == [
        num_polygons for _, num_polygons in cases
    ]
    for row in rows:
        assert_repaired(jts, outlines[row.id], row)


def test_repairs_random_degenerate_outlines(spark, jts):
    outlines = random_outlines(7, 25, 1, 0) + random_outlines(8, 25, 0.013, -77.7)
    rows = repair_layer(
        table(spark, SHAPE_SCHEMA, list(enumerate(outlines))), ["id"]
    ).collect()
    assert len(rows) == len(outlines)
    for row in rows:
        assert_repaired(jts, outlines[row.id], row)


def test_clips_random_degenerate_outlines(spark, jts):
    sites = random_outlines(9, 12, 0.1, 40.3) + [
        [[[40.3, 40.3], [40.5, 40.5], [40.8, 40.8]]]
    ]
    outlines = list(zip("ABB", random_outlines(10, 3, 0.1, 40.4)))
    installations = table(
        spark, "installations", [(n, None, site) for n, site in enumerate(sites)]
    )
    rows = clip_to_districts(installations, districts(spark, *outlines)).collect()
    assert len(rows) > len(sites)
    for row in rows:
        masks = [outline for geoid, outline in outlines if geoid == row.geoid]
        assert_clipped(jts, sites[row.site_id], masks, row)


def test_shapes_without_edge_crossings_skip_python_tracing(spark, jts, monkeypatch):
    error_expr = raise_error(lit("traced")).cast(POLYGONS_TYPE)
    monkeypatch.setattr(overlay, "boundary_to_polygons", lambda boundary: error_expr)
    nested = [
        box(0, 0, 9, 9),
        box(1, 1, 8, 8),
        box(2, 2, 7, 7),
        box(3, 3, 4, 4),
        box(20, 0, 21, 1),
    ]
    assert_repaired(
        jts,
        nested,
        repair_layer(table(spark, SHAPE_SCHEMA, [(1, nested)]), ["id"]).first(),
    )

    mask = [[[-1, -1], [-1, 10], [10, 10], [10, 2], [22, 2], [22, -1]]]
    site = table(spark, "installations", [(1, None, nested)])
    (row,) = clip_to_districts(site, districts(spark, ("A", mask))).collect()
    assert_clipped(jts, nested, [mask], row)


def test_multipart_site_is_apportioned_between_districts(spark, jts):
    site = [box(1, 1, 2, 2), box(5, 1, 8, 2)]
    west = [box(0, 0, 4, 4)]
    east = [box(4, 0, 9, 4)]
    layer = districts(spark, ("A", west), ("B", east))
    rows = clip_to_districts(
        table(spark, "installations", [(1, None, site)]), layer
    ).collect()
    assert sorted(row.share for row in rows) == [0.25, 0.75]


def test_published_layer_has_only_valid_geometries(spark, jts, tiny_dir, tmp_path):
    def to_wkt(geometry: dict) -> str:
        coords = re.sub(
            r"\[([^][,]+),([^][,]+)\]", r"\1\2", json.dumps(geometry["coordinates"])
        )
        return geometry["type"].upper() + coords.replace("[", "(").replace("]", ")")

    inputs = (
        read_input(spark, tiny_dir, name)
        for name in ("district_features", "state_codes")
    )
    layer = publish_districts(*inputs, str(tmp_path), repair=True)
    source_rings = {
        d["objectid"]: d["geometry.rings"] for d in load_sample_outlines(tiny_dir)[1]
    }
    rows = layer.select("objectid", "geometry", "area", "was_valid").collect()
    assert any(row.geometry and not row.was_valid for row in rows)
    assert all(row.area == 0 for row in rows if row.geometry is None)
    for row in (row for row in rows if row.geometry):
        published = jts.parse(to_wkt(json.loads(row.geometry)))
        assert published.isValid() and row.area == pytest.approx(published.getArea())
        if not row.was_valid or len(source_rings[row.objectid]) > 1:
            assert (
                jts.one_only(
                    published, jts.region(source_rings[row.objectid])
                ).getArea()
                < 1e-9
            )

    shells_first = expr(f"abs({polygons_area('array(rings)')} + area) < 1e-9")
    assert layer.filter(~shells_first).isEmpty()
    lines = (line for file in tmp_path.glob("geojson/v*/*.txt") for line in file.open())
    exported = Counter(json.dumps(json.loads(line)["geometry"]) for line in lines)
    assert exported == Counter(
        json.dumps(json.loads(row.geometry or "null")) for row in rows
    )
    assert "geometry" not in read_delimited(spark, f"{tmp_path}/csv").columns


def load_sample_outlines(data_dir: str) -> tuple[dict, list]:
    sites = pq.read_table(f"{data_dir}/installations.parquet").to_pylist()
    district_rows = (
        pq.read_table(f"{data_dir}/district_features.parquet").flatten().to_pylist()
    )
    return {site["site_id"]: site["rings"] for site in sites}, district_rows


def test_repairs_sample_layers(spark, jts, tiny_dir):
    sites, district_rows = load_sample_outlines(tiny_dir)
    district_rings = {d["objectid"]: d["geometry.rings"] for d in district_rows}
    outlines = {"installation": sites, "district": district_rings}
    for row in geography.repair_geometry(spark, tiny_dir).collect():
        assert_repaired(jts, outlines[row.layer][row.shape_id], row)


def test_clips_sample_layers(spark, jts, data_dir):
    sites, district_rows = load_sample_outlines(data_dir)
    rows = geography.clip_installations_to_districts(spark, data_dir).collect()
    assert any(0 < row.share < 1 for row in rows)
    for row in rows:
        masks = [
            d["geometry.rings"]
            for d in district_rows
            if d["attributes.geoid"] == row.geoid
        ]
        assert_clipped(jts, sites[row.site_id], masks, row)


def test_simplification_preserves_enclave_topology(spark, jts):
    border = [[0.05 * math.sin(n / 3), n / 10] for n in range(101)]
    enclave = [
        [0.04 + 0.005 * math.cos(n), 2.35 + 0.005 * math.sin(n)] for n in range(6)
    ]
    west = [*border, [-5, 10], [-5, 0]]
    east = [[5, 0], [5, 10], *border[::-1]]
    outlines = [[west, enclave], [east], [enclave[::-1]], None]
    shapes = table(spark, SHAPE_SCHEMA, list(enumerate(outlines)))
    rows = sorted(simplify_layer(shapes, "id", tolerance=0.2).collect())

    assert rows[1].kept_vertices < rows[1].vertices / 4 and rows[3].rings == []
    regions = [jts.region(row.rings) for row in rows]
    union = functools.reduce(jts.either, regions)
    assert union.getNumInteriorRing() == 0
    areas = [region.getArea() for region in regions]
    assert union.getArea() == pytest.approx(sum(areas), abs=1e-9)
    assert (
        jts.polygon(rows[0].rings[0]).contains(regions[2]) and regions[2].getArea() > 0
    )


def test_simplification_preserves_shared_district_borders(spark, jts, tiny_dir):
    def count_edges(outlines) -> Counter:
        edges = (
            edge
            for rings in outlines
            for ring in rings
            for edge in itertools.pairwise(ring)
        )
        return Counter(frozenset(map(tuple, edge)) for edge in edges)

    _, district_rows = load_sample_outlines(tiny_dir)
    original = {d["objectid"]: d["geometry.rings"] or [] for d in district_rows}
    rows = geography.simplify_district_outlines(
        spark, tiny_dir, tolerance=0.02
    ).collect()
    assert (
        sum(row.kept_vertices for row in rows) < sum(row.vertices for row in rows) / 3
    )

    # An unshared edge must have both endpoints on the original outer boundary, or there is a gap.
    boundary = {
        v for edge, n in count_edges(original.values()).items() if n == 1 for v in edge
    }
    assert all(
        n > 1 or edge <= boundary
        for edge, n in count_edges(r.rings for r in rows).items()
    )
    for row in (row for row in rows if len(row.rings) == len(original[row.objectid])):
        for old, new in zip(
            map(jts.polygon, original[row.objectid]), map(jts.polygon, row.rings)
        ):
            assert new.isValid() or not old.isValid()
            assert new.getBoundary().buffer(0.0203).covers(old.getBoundary())
