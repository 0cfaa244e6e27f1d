"""Polygon assembly from the boundary segments of a single region."""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from geospend.schemas import POLYGONS_TYPE
from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

Point = tuple[float, float]
Ring = list[Point]


def boundary_to_polygons(boundary: Column | str) -> Column:
    """Build polygons from an ``x1, y1, x2, y2, ...`` segment array with the region on the left."""

    def convert_batch(boundaries: pa.Array) -> pa.Array:
        polygons = [_build_polygons(row.values.to_pylist()) for row in boundaries]
        return pa.array(polygons, pa.list_(pa.list_(pa.list_(pa.list_(pa.float64())))))

    return arrow_udf(convert_batch, POLYGONS_TYPE)(boundary)


def _build_polygons(boundary: Sequence[float]) -> list[list[Ring]]:
    rings = list(_trace_rings(boundary))
    polygons = [
        [ring] for ring in sorted(rings, key=_signed_area) if _signed_area(ring) > 0
    ]
    for hole in (ring for ring in rings if _signed_area(ring) < 0):
        # Test an edge midpoint: a hole may touch its shell at a vertex, but never mid-edge.
        x, y = ((start + end) / 2 for start, end in zip(*hole[:2]))
        if smallest := next(
            (polygon for polygon in polygons if _contains_point(polygon[0], x, y)), None
        ):
            smallest.append(hole)
    return polygons[::-1]


def _trace_rings(boundary: Sequence[float]) -> Iterator[Ring]:
    """Yield simple closed rings, with shells counter-clockwise and holes clockwise.

    Taking the leftmost turn keeps the traversal on one connected component of the region. Closing
    a ring at each revisited vertex separates a shell from the holes that touch it.
    """
    segments = sorted(
        ((x1, y1), (x2, y2)) for x1, y1, x2, y2 in itertools.batched(boundary, 4)
    )
    successors = defaultdict(list)
    for start, end in segments:
        successors[start].append(end)

    unvisited = set(segments)
    for start, end in segments:
        path = dict.fromkeys([start])
        while (start, end) in unvisited:
            unvisited.remove((start, end))
            if end in path:
                cycle = [end]
                while (vertex := path.popitem()[0]) != end:
                    cycle.append(vertex)
                yield [end, *reversed(cycle)]
            path[end] = None
            start, end = end, _leftmost(start, end, successors[end])


def _leftmost(previous: Point, current: Point, successors: list[Point]) -> Point | None:
    def angle_to(point: Point) -> float:
        return math.atan2(point[1] - current[1], point[0] - current[0])

    if len(successors) == 1:
        return successors[0]
    return min(
        successors,
        key=lambda point: (angle_to(previous) - angle_to(point)) % math.tau,
        default=None,
    )


def _signed_area(ring: Ring) -> float:
    origin = ring[0][0]
    edges = itertools.pairwise(ring)
    return (
        sum((x1 - origin + x2 - origin) * (y2 - y1) for (x1, y1), (x2, y2) in edges) / 2
    )


def _contains_point(ring: Ring, x: float, y: float) -> bool:
    crossings = sum(
        (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        for (x1, y1), (x2, y2) in itertools.pairwise(ring)
    )
    return crossings % 2 == 1
