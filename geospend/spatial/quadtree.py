"""Quadtree coverings, in which a point meets only the edges that pass through its own small cell.

A cell lists one *part* for each shape that covers any of it. The shape covers a point if a ray
running east from it crosses an odd number of edges, and seen from one cell an edge is of three
kinds. No ray reaches it, so it is dropped. Or every ray at its height crosses it, so only the
heights of its ends matter; along a chain of such edges these cancel, and leave the flag ``inside``
and at most a few ``steps`` at which it flips. Or it depends on the point, and stays in ``edges``.

A part without steps and edges is *interior*: it covers its whole cell. The kinds are decided by the
ray test itself, just outside the cell's corners, so every point gets the answer that a test against
all edges would give, also on a border.
"""

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from geospend.frames import (
    get_shuffle_partitions,
    prepare_for_skew_join,
    with_columns_once,
)
from geospend.functions import geometry as geo
from geospend.spatial.grid import CELL_KEYS, Grid, build_grid_index

BOUNDS = ("west", "south", "east", "north")
NODE_KEYS = ("level", "node_row", "node_column")

_INFINITY = "double('inf')"
# Cells are judged a little larger than they are, since finding a point's cell may round.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Quadtree:
    """Each cell of ``roots`` is quartered up to ``depth`` times, while it has over ``max_edges``.

    The settings affect speed and size, never which shapes cover a point.
    """

    roots: Grid = Grid(width=0.5, height=0.5)
    depth: int = 3
    max_edges: int = 8

    def __post_init__(self):
        if not 0 <= self.depth <= 15:
            raise ValueError("the depth must be from 0 to 15")

    def leaves(self, edges: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        """The disjoint cells that any shape reaches: their root, node, bounds and ``parts``.

        Each ``edge`` belongs to the shape with its ``keys``, and a part carries the key ``name``.
        Roots are quartered where they lie, so the depth adds no shuffle.
        """
        whole = (
            f"named_struct('name', {name}, 'inside', false,"
            " 'steps', CAST(array() AS array<double>), 'edges', edges)"
        )
        as_node = "0 AS level", "grid_row AS node_row", "grid_column AS node_column"
        # Edges are few bytes but much work, and adaptive execution would merge them into one task.
        tasks = get_shuffle_partitions(edges.sparkSession)
        bands = build_grid_index(edges.repartition(tasks, *keys), keys, self.roots)
        own = self._narrowed(
            bands.selectExpr(*CELL_KEYS, *as_node, f"array({whole}) AS parts"), 0
        )
        parts = own.selectExpr(*CELL_KEYS, "explode_outer(parts) AS part").filter(
            "part IS NOT NULL"
        )
        roots = parts.repartition(tasks, *CELL_KEYS).groupBy(*CELL_KEYS)
        cells = roots.agg(expr("collect_list(part) AS parts")).selectExpr("*", *as_node)
        for level in range(1, self.depth + 1):
            cells = self._narrowed(self._quartered(cells), level)
        # Otherwise the filter would get a copy of the last level's expression.
        reached = with_columns_once(cells, {"parts": col("parts")}).filter(
            "size(parts) > 0"
        )
        return reached.selectExpr("*", *map("{} AS {}".format, self._bounds(), BOUNDS))

    def index(self, leaves: DataFrame) -> DataFrame:
        """One row per root, with a map of its ``leaves``."""
        entries = f"collect_list(struct({_node_id(*NODE_KEYS)}, struct({', '.join(NODE_KEYS)}, parts)))"
        return leaves.groupBy(*CELL_KEYS).agg(
            expr(f"map_from_entries({entries}) AS leaves")
        )

    def find_leaf(self, points: DataFrame, index: DataFrame) -> DataFrame:
        """Add the ``leaf`` of each ``lon`` and ``lat``; null away from all shapes or if not finite.

        This is a single left join that keeps one row per point, so nothing has to be regrouped.
        """

        def leaf_at(level: int) -> str:
            grid = dataclasses.replace(self.roots, scale=f"{0.5**level}D")
            number = _node_id(str(level), grid.row("lat"), grid.column("lon"))
            return f"try_element_at(leaves, {number})"

        finite = f"abs(lon) < {_INFINITY} AND abs(lat) < {_INFINITY}"
        leaf = f"if({finite}, coalesce({', '.join(map(leaf_at, range(self.depth + 1)))}), NULL)"
        rooted = self.roots.locate(points).join(
            prepare_for_skew_join(index), CELL_KEYS, "left"
        )
        # Taking the leaf out in the join's own stage spares each point a copy of its whole root.
        return with_columns_once(rooted, {"leaf": expr(leaf)}).drop(
            *CELL_KEYS, "leaves"
        )

    def _bounds(self) -> tuple[str, str, str, str]:
        width, height = (
            f"{size}D * {self.roots.scale} / shiftleft(1, level)"
            for size in (self.roots.width, self.roots.height)
        )
        return (
            f"node_column * {width}",
            f"node_row * {height}",
            f"(node_column + 1) * {width}",
            f"(node_row + 1) * {height}",
        )

    def _quartered(self, cells: DataFrame) -> DataFrame:
        """Replace each crowded cell by its four children, which start with all its parts."""
        node = "named_struct('level', {}, 'node_row', {}, 'node_column', {})".format
        children = ", ".join(
            node("level + 1", f"2 * node_row + {up}", f"2 * node_column + {right}")
            for up in (0, 1)
            for right in (0, 1)
        )
        crowded = f"aggregate(parts, 0, (n, p) -> n + size(p.edges)) > {self.max_edges}"
        nodes = f"if({crowded}, array({children}), array({node(*NODE_KEYS)}))"
        return cells.selectExpr(*CELL_KEYS, f"inline_outer({nodes})", "parts")

    def _narrowed(self, cells: DataFrame, level: int) -> DataFrame:
        """Cut the parts of one level's cells down to what their own points need."""
        west, south, east, north = self._bounds()
        # The outermost cells also take all points beyond the globe.
        bounded = cells.selectExpr(
            "*",
            f"if({west} < -180, -{_INFINITY}, {west} - {_MARGIN}) AS west",
            f"if({south} < -90, -{_INFINITY}, {south} - {_MARGIN}) AS south",
            f"if({east} > 180, {_INFINITY}, {east} + {_MARGIN}) AS east",
            f"if({north} > 90, {_INFINITY}, {north} + {_MARGIN}) AS north",
        )
        narrowed = f"transform(parts, p -> {_clip_part('p')})"
        present = f"filter({narrowed}, p -> p.inside OR NOT {is_interior('p')})"
        return bounded.selectExpr(
            *CELL_KEYS, *NODE_KEYS, f"if(level = {level}, {present}, parts) AS parts"
        )


def is_interior(part: str) -> str:
    """SQL for whether a leaf's part covers all its points, so that none needs a test."""
    return f"(size({part}.edges) + size({part}.steps) = 0)"


def covering_shapes_sql(parts: str, x: str, y: str) -> str:
    """SQL for the distinct names of the shapes that cover a point, given the parts of its leaf."""
    stepped = f"(size(filter(p.steps, step -> step <= {y})) % 2 = 1)"
    tested = f"(p.inside != ({stepped} != {geo.covers('p.edges', x, y)}))"
    return f"array_distinct(filter({parts}, p -> {is_interior('p')} OR {tested}).name)"


def _node_id(level: str, row: str, column: str) -> str:
    """A node's number, which no other node of its root has."""
    side = f"shiftleft(1, {level})"
    return f"({side} + pmod({row}, {side})) * {side} + pmod({column}, {side})"


def _clip_part(part: str) -> str:
    def rays_cross(x: str, combined: str) -> str:
        heights = "greatest(south, e.y1)", "least(north, e.y2)"
        tested = f" {combined} ".join(
            f"{geo.orientation('e', x, y)} > 0" for y in heights
        )
        return f"if((e.x1 > {x}) = (e.x2 > {x}), e.x1 > {x}, {tested})"

    some_do = (
        f"e.y1 < north AND south < e.y2 AND {rays_cross('west', 'OR')} AND e.y1 < e.y2"
    )
    all_do = rays_cross("east", "AND")
    flipped = "size(filter(ends, y -> y <= south)) % 2 = 1"
    result = f"""named_struct(
        'name', {part}.name,
        'inside', {part}.inside != ({flipped}),
        'steps', {_values_with_odd_count("filter(ends, y -> south < y AND y < north)")},
        'edges', filter(reached, e -> NOT {all_do}))"""
    bindings = {
        "reached": f"filter({part}.edges, e -> {some_do})",
        "beyond": f"filter(reached, e -> {all_do})",
        "ends": f"concat({part}.steps, beyond.y1, beyond.y2)",
    }
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def _values_with_odd_count(values: str) -> str:
    """The values that occur an odd number of times."""
    toggled = "if(get(odd, 0) <=> y, slice(odd, 2, size(odd)), concat(array(y), odd))"
    return f"aggregate(sort_array({values}), CAST(array() AS array<double>), (odd, y) -> {toggled})"
