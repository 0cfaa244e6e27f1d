"""Map layer storage for window (bounding-box) queries, and spatial joins of windows to features.

Features are sorted along a Hilbert curve, so each row group covers a compact area. Their bounds are
top-level columns, so Parquet's min/max statistics allow row group pruning. A small window therefore
skips most of a large layer without an index. Windows are planar rectangles with the same bounds
columns; they never wrap at the antimeridian.
"""

import functools
import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
)

from geospend.frames import broadcast_if_small
from geospend.functions import geometry as geo
from geospend.schemas import NAD83
from geospend.sinks.tables import write_table
from geospend.spatial.grid import CELL_KEYS, Grid
from geospend.spatial.rings import clean_layer
from geospend.workspace import materialize, release, store

ROWS_PER_GROUP = 20_000

# The curve's finest cells are about 40 metres wide.
_HILBERT_LEVELS = 20
_ROW_GROUP_BYTES = 8 << 20
# Above this many windows, push down a single predicate for their combined envelope.
_MAX_PUSHDOWN_WINDOWS = 32
_GRID = Grid(width=1 / 64, height=1 / 64, scale="scale")
# At the coarsest scale, three cells span the globe.
_SCALES = tuple(4**level for level in range(8))


class Window(NamedTuple):
    """A query rectangle in degrees, with inclusive bounds."""

    min_x: float
    min_y: float
    max_x: float
    max_y: float


BOUNDS = Window._fields
# Aggregate expressions for the envelope of several bounding boxes.
ENVELOPE_AGGREGATES = tuple(f"{name[:3]}({name}) AS {name}" for name in BOUNDS)
_BBOX_SQL = f"struct({', '.join(BOUNDS)})"


def points_to_features(points: DataFrame) -> DataFrame:
    """Convert ``lon``, ``lat`` rows to features whose bounds are also their only part."""
    with_bounds = points.withColumns(
        dict(zip(BOUNDS, map(col, ("lon", "lat", "lon", "lat"))))
    )
    return with_bounds.dropna(subset=["lon", "lat"]).selectExpr(
        "*", f"array({_BBOX_SQL}) AS parts"
    )


def shape_features(shapes: DataFrame) -> DataFrame:
    """Clean ``rings`` and convert non-empty shapes to features, with ring bounds as ``parts``."""
    cleaned = clean_layer(shapes).filter("size(rings) > 0")
    parts = f"transform(rings, part -> {geo.bounds('part')}) AS parts"
    return cleaned.selectExpr(
        "* EXCEPT (bbox)", *(f"bbox.{name}" for name in BOUNDS), parts
    )


def hilbert_index(x: str, y: str, levels: int = _HILBERT_LEVELS) -> Column:
    """Return a point's index on a global Hilbert curve; ``x`` and ``y`` are SQL expressions."""
    max_cell = (1 << levels) - 1
    x_bit = "getbit(turn.x, level)"
    y_bit = "getbit(turn.y, level)"

    def quantize(degrees: str, span: int) -> str:
        fraction = f"(double({degrees}) / {span} + 0.5)"
        return f"greatest(0L, least({max_cell}L, floor({fraction} * {max_cell + 1})))"

    def rotate(coord: str, other_coord: str) -> str:
        return f"CASE WHEN {y_bit} = 1 THEN {coord} WHEN {x_bit} = 1 THEN ~{other_coord} ELSE {other_coord} END"

    return expr(f"""aggregate(
        sequence({levels - 1}, 0, -1),
        struct({quantize(x, 360)} AS x, {quantize(y, 180)} AS y, 0L AS position),
        (turn, level) -> struct(
            {rotate("turn.x", "turn.y")} AS x,
            {rotate("turn.y", "turn.x")} AS y,
            4 * turn.position + ((3 * {x_bit}) ^ int({y_bit})) AS position),
        turn -> turn.position)""")


def write_window_layer(
    features: DataFrame,
    target: str,
    crs: str = NAD83,
    rows_per_group: int = ROWS_PER_GROUP,
) -> DataFrame:
    """Overwrite a layer with features sorted for :func:`read_window`; return the stored layer."""
    position = hilbert_index("min_x / 2 + max_x / 2", "min_y / 2 + max_y / 2")
    # Break ties by row ID so that features at the same point can be spread across files.
    sort_key = struct(
        position.alias("position"), monotonically_increasing_id().alias("row")
    )
    staged = store(features.withColumn("_order", sort_key), "map-features")
    ordered = (
        staged.repartitionByRange("_order")
        .sortWithinPartitions("_order")
        .drop("_order")
    )
    parquet_options = {
        "parquet.block.row.count.limit": rows_per_group,
        "parquet.block.size": _ROW_GROUP_BYTES,
    }
    layer = write_table(ordered, target, {"crs": crs}, options=parquet_options)
    release(staged)
    return layer


def read_window(layer: DataFrame, window: Window) -> DataFrame:
    """Return features with a part intersecting the window; ``inside`` flags full containment."""
    bounds = (lit(float(value)).alias(name) for name, value in zip(BOUNDS, window))
    return _filter_visible_features(
        layer.filter(_intersects_window(window)).withColumn("_window", struct(*bounds))
    )


def read_windows(layer: DataFrame, windows: DataFrame) -> DataFrame:
    """Like :func:`read_window`, but query each row of a stored table and add its other columns.

    Windows and features vary in size from a house to the globe. Each is assigned a grid scale at
    which it covers a few cells, and a pair is matched in one cell at the coarser of its two scales.
    """
    windows = windows.dropna(subset=BOUNDS).filter("min_x <= max_x AND min_y <= max_y")
    pushdown_windows = windows.select(*BOUNDS).take(_MAX_PUSHDOWN_WINDOWS + 1)
    if len(pushdown_windows) > _MAX_PUSHDOWN_WINDOWS:
        pushdown_windows = windows.selectExpr(*ENVELOPE_AGGREGATES).collect()
    predicate = functools.reduce(
        operator.or_,
        (_intersects_window(Window(*row)) for row in pushdown_windows),
        lit(False),
    )
    features, windows = (
        _with_native_scale(df) for df in (layer.filter(predicate), windows)
    )

    window_cells = _explode_cells(windows, features).selectExpr(
        f"* EXCEPT (own_scale, {', '.join(BOUNDS)})",
        "own_scale AS its_scale",
        f"{_BBOX_SQL} AS _window",
    )
    pairs = _explode_cells(features, windows).join(
        broadcast_if_small(materialize(window_cells)), ["scale", *CELL_KEYS]
    )
    # Deduplicate pairs by keeping only the cell containing the lower-left corner of their overlap.
    unique_pairs = pairs.filter(
        "scale = greatest(own_scale, its_scale)"
        f" AND grid_column = {_GRID.column('greatest(min_x, _window.min_x)')}"
        f" AND grid_row = {_GRID.row('greatest(min_y, _window.min_y)')}"
    )
    return _filter_visible_features(
        unique_pairs.drop("scale", "own_scale", "its_scale", *CELL_KEYS)
    )


def _intersects_window(window: Window) -> Column:
    overlaps_x = (col("min_x") <= window.max_x) & (col("max_x") >= window.min_x)
    return overlaps_x & (col("min_y") <= window.max_y) & (col("max_y") >= window.min_y)


def _filter_visible_features(pairs: DataFrame) -> DataFrame:
    def on_both_axes(condition: str) -> str:
        return " AND ".join(condition.format(axis) for axis in "xy")

    low = "greatest(part.min_{0}, _window.min_{0})"
    high = "least(part.max_{0}, _window.max_{0})"
    is_inside = on_both_axes(
        "_window.min_{0} <= min_{0} AND max_{0} <= _window.max_{0}"
    )
    visible = pairs.filter(f"exists(parts, part -> {on_both_axes(f'{low} <= {high}')})")
    return visible.withColumn("inside", expr(is_inside)).drop("_window")


def _with_native_scale(boxes: DataFrame) -> DataFrame:
    extent = "greatest(max_x - min_x, max_y - min_y)"
    when_clauses = (
        f"WHEN {extent} <= {2 * _GRID.width * scale}D THEN {scale}"
        for scale in _SCALES[:-1]
    )
    return boxes.selectExpr(
        "*", f"CASE {' '.join(when_clauses)} ELSE {_SCALES[-1]} END AS own_scale"
    )


def _explode_cells(boxes: DataFrame, other_boxes: DataFrame) -> DataFrame:
    """Explode each box into cells at its native scale and any coarser scale in ``other_boxes``."""
    other_scales = lit(other_boxes.select(collect_set("own_scale")).first()[0]).cast(
        "array<int>"
    )
    scales = array_distinct(
        transform(other_scales, lambda scale: greatest(scale, "own_scale"))
    )
    return (
        boxes.withColumn("scale", explode(scales))
        .selectExpr("*", _GRID.rows_between("min_y", "max_y"))
        .selectExpr("*", _GRID.columns_between("min_x", "max_x"))
    )
