"""Grids that turn spatial predicates into equi-joins. Cell size affects speed, never results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geospend.frames import force_sort_merge_join
from geospend.functions import geometry as geo

CELL_KEYS = ["grid_row", "grid_column"]


@dataclass(frozen=True)
class Grid:
    """A grid of ``width`` by ``height`` degree cells, scaled by the SQL expression ``scale``.

    Out-of-range coordinates are clamped to the outermost cells, so that one outlier vertex cannot
    make an edge span an unbounded number of cells.
    """

    width: float
    height: float
    scale: str = "1"

    def column(self, x: str) -> str:
        """Return SQL for the index of the grid column containing ``x``."""
        return f"int(floor(greatest(least({x}, 181D), -181D) / ({self.width}D * {self.scale})))"

    def row(self, y: str) -> str:
        """Return SQL for the index of the grid row containing ``y``."""
        return f"int(floor(greatest(least({y}, 91D), -91D) / ({self.height}D * {self.scale})))"

    def columns_between(self, west: str, east: str) -> str:
        """Return SQL that generates each ``grid_column`` from ``west`` to ``east``."""
        return f"explode(sequence({self.column(west)}, {self.column(east)})) AS grid_column"

    def rows_between(self, south: str, north: str) -> str:
        """Return SQL that generates each ``grid_row`` from ``south`` to ``north``."""
        return f"explode(sequence({self.row(south)}, {self.row(north)})) AS grid_row"

    def locate(self, points: DataFrame) -> DataFrame:
        """Add the ``grid_row`` and ``grid_column`` of each ``lon``, ``lat`` point."""
        return points.selectExpr(
            "*",
            f"{self.row('lat')} AS grid_row",
            f"{self.column('lon')} AS grid_column",
        )

    def cut_into_rows(self, edges: DataFrame) -> DataFrame:
        """Explode each ``edge`` by ``grid_row``, with its ``west`` and ``east`` bounds in that row.

        A long diagonal edge then occupies only the cells along it, not its whole bounding box.
        """

        def interpolate_x(endpoint: int, boundary: str) -> str:
            rise = f"{boundary} * {self.height}D * {self.scale} - edge.y1"
            interpolated = (
                f"edge.x1 + (edge.x2 - edge.x1) * try_divide({rise}, edge.y2 - edge.y1)"
            )
            return f"if(grid_row = {self.row(f'edge.y{endpoint}')}, edge.x{endpoint}, {interpolated})"

        tolerance_sql = "1e-9 * (1 + abs(edge.x1) + abs(edge.x2))"
        west, east = geo.west("edge"), geo.east("edge")
        return (
            edges.selectExpr("*", self.rows_between("edge.y1", "edge.y2"))
            .selectExpr(
                "*",
                f"{interpolate_x(1, 'grid_row')} low",
                f"{interpolate_x(2, '(grid_row + 1)')} high",
            )
            .selectExpr(
                "* EXCEPT (low, high)",
                f"greatest({west}, nanvl(least(low, high) - {tolerance_sql}, {west})) AS west",
                f"least({east}, greatest(low, high) + {tolerance_sql}) AS east",
            )
        )


# A small row height limits the edges tested per point. Columns are about as wide as a shape, so
# those edges are duplicated across few cells.
DISTRICT_GRID = Grid(width=4.0, height=1 / 8)
SITE_GRID = Grid(width=1 / 16, height=1 / 64)


def build_grid_index(edges: DataFrame, keys: Sequence[str], grid: Grid) -> DataFrame:
    """Build one index row per shape and candidate cell, with the shape's ``edges`` in that grid row.

    A ray cast from a point in the cell can cross only those edges, so a point is never tested
    against the entire boundary. ``min_x`` and ``max_x`` bound the edge segments within the row.
    """
    bands = (
        grid.cut_into_rows(edges)
        .groupBy(*keys, "grid_row")
        .agg(
            expr("collect_list(edge) AS edges"),
            expr("min(west) AS min_x"),
            expr("max(east) AS max_x"),
        )
    )
    return bands.selectExpr("*", grid.columns_between("min_x", "max_x"))


def find_candidate_edge_pairs(
    edges: DataFrame, keys: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Find unique edge pairs ``a < b`` with equal ``keys`` and intersecting bounding boxes.

    Each group supplies its own ``cell_size``. Using the root mean square of its edge lengths keeps
    the number of occupied cells proportional to the edge count, however skewed the lengths are.
    """
    tolerance_sql = f"{tolerance}D"

    def to_cell_index(coordinate: str) -> str:
        return f"floor(({coordinate}) / greatest(2 * cell_size, 1e-9))"

    cell_ranges = edges.selectExpr(
        *keys,
        "edge",
        f"{to_cell_index(geo.west('edge') + ' - ' + tolerance_sql)} AS first_column",
        f"{to_cell_index(geo.east('edge') + ' + ' + tolerance_sql)} AS last_column",
        f"{to_cell_index('edge.y1 - ' + tolerance_sql)} AS first_row",
        f"{to_cell_index('edge.y2 + ' + tolerance_sql)} AS last_row",
    )
    cells = cell_ranges.selectExpr(
        "*", "explode(sequence(first_row, last_row)) AS grid_row"
    )
    cells = cells.selectExpr(
        "*", "explode(sequence(first_column, last_column)) AS grid_column"
    )

    def build_join_side(alias: str) -> DataFrame:
        return cells.selectExpr(
            *keys,
            *CELL_KEYS,
            f"edge AS {alias}",
            f"grid_row = first_row AS {alias}_bottom",
            f"grid_column = first_column AS {alias}_left",
        )

    # Avoid duplicates by emitting each pair only from the lower-left cell that its boxes share.
    return (
        build_join_side("a")
        .join(force_sort_merge_join(build_join_side("b")), [*CELL_KEYS, *keys])
        .filter("(a_bottom OR b_bottom) AND (a_left OR b_left)")
        .filter(f"a < b AND {geo.bounding_boxes_intersect('a', 'b', tolerance)}")
        .selectExpr(*keys, "a", "b")
    )
