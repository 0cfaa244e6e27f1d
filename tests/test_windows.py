"""Tests for spatial window (bounding box) queries on map layers."""

import itertools
import math
import random

import pyarrow.parquet as pq

from geospend import frames
from geospend.jobs.map_store import MapStore
from geospend.sources.tables import table_properties
from geospend.spatial import windows
from geospend.spatial.windows import BOUNDS, Window
from tests.builders import box, districts, make_df, table, collect_sorted
from tests.comparison import executed_plan

WINDOW_SCHEMA = "name int, min_x double, min_y double, max_x double, max_y double"


def boxes_intersect(a: Window, b: Window) -> bool:
    return all(a[axis] <= b[axis + 2] and b[axis] <= a[axis + 2] for axis in (0, 1))


def test_hilbert_curve_visits_every_cell_in_adjacent_steps(spark):
    cells = spark.range(256).selectExpr("id % 16 AS x", "id DIV 16 AS y")
    hilbert_index = windows.hilbert_index(
        "(x - 7.5) * 22.5", "(y - 7.5) * 11.25", levels=4
    )
    path = collect_sorted(cells.select(hilbert_index, "x", "y"))
    assert [step[0] for step in path] == list(range(256))
    assert {math.dist(a[1:], b[1:]) for a, b in itertools.pairwise(path)} == {1}


def test_small_window_prunes_most_row_groups_and_matches_full_scan(spark, tmp_path):
    points = spark.range(40_000).selectExpr(
        "id", "rand(1) * 50 - 120 lon", "rand(2) * 20 + 25 lat"
    )
    layer = windows.write_window_layer(
        windows.points_to_features(points), str(tmp_path), "crs", 200
    )
    window = Window(-100, 30, -98, 32)
    actual_df = windows.read_window(layer, window)
    expected_df = points.filter("lon BETWEEN -100 AND -98 AND lat BETWEEN 30 AND 32")
    assert collect_sorted(actual_df, "id") == collect_sorted(expected_df, "id") != []
    assert "GreaterThanOrEqual(max_y,30.0)" in executed_plan(actual_df)

    def get_bounds(row_group) -> Window:
        columns = map(row_group.column, range(row_group.num_columns))
        statistics = {column.path_in_schema: column.statistics for column in columns}
        return Window(*(getattr(statistics[name], name[:3]) for name in BOUNDS))

    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) >= 200
    assert (
        sum(boxes_intersect(get_bounds(row_group), window) for row_group in row_groups)
        <= 8
    )


def test_spatial_join_matches_brute_force_across_window_and_shape_sizes(
    spark, monkeypatch
):
    def make_random_box() -> Window:
        size = 4.0 ** rng.randint(-4, 4)
        west, south = (rng.randint(-4, 2) * size / 2 for _ in "xy")
        return Window(west, south, west + size, south + size * rng.choice([0.25, 1]))

    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rng = random.Random(0)
    shapes = [[make_random_box() for _ in range(rng.randint(1, 2))] for _ in range(150)]
    query_windows = [make_random_box() for _ in range(80)] + [
        Window(0.0, 0.0, 0.0, 0.0)
    ]
    invalid_windows = [
        (-1, 1.0, 0.0, 0.0, 1.0),
        (-2, None, 0.0, 1.0, 1.0),
        (-3, 0.0, 0.0, math.nan, 1.0),
    ]
    rings = [
        (shape_id, [box(*part) for part in parts])
        for shape_id, parts in enumerate(shapes)
    ]
    layer = windows.shape_features(
        table(spark, "id int, rings array<array<array<double>>>", rings)
    )
    windows_df = table(
        spark,
        WINDOW_SCHEMA,
        [(i, *window) for i, window in enumerate(query_windows)] + invalid_windows,
    )

    def contains(window: Window, part: Window) -> bool:
        return boxes_intersect(window, Window(*part[:2] * 2)) and boxes_intersect(
            window, Window(*part[2:] * 2)
        )

    assert collect_sorted(
        windows.read_windows(layer, windows_df), "name", "id", "inside"
    ) == [
        (window_id, shape_id, all(contains(window, part) for part in parts))
        for window_id, window in enumerate(query_windows)
        for shape_id, parts in enumerate(shapes)
        if any(boxes_intersect(window, part) for part in parts)
    ]


def test_window_between_multipolygon_parts_returns_no_features(spark, tmp_path):
    schema = "address string, city string, state string, zip string, match string, lon double"
    pins = make_df(
        spark, f"{schema}, lat double", [{"lon": 0.5, "lat": 1.0}, {"lon": 0.5}]
    )
    districts_df = districts(
        spark, ("01", [box(0, 0, 1, 1), box(5, 0, 6, 1)]), ("02", None)
    )
    store = MapStore(spark, str(tmp_path))
    store.publish(pins, make_df(spark, "installations", []), districts_df)

    assert table_properties(store.layer("installation")) == {"crs": "EPSG:4269"}
    assert collect_sorted(store.district_windows()) == [("01", 0, 0, 6, 1)]
    assert store.fetch(Window(2, 0, 3, 1)).isEmpty()
    touching_df = store.fetch(Window(0, 1, 1, 2))
    assert collect_sorted(touching_df, "layer", "inside") == [
        ("district", False),
        ("pin", True),
    ]
