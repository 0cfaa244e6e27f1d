"""Topology-preserving polygon simplification that keeps shared borders aligned."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from geospend.frames import with_columns_once
from geospend.functions import geometry as geo
from geospend.spatial.containment import join_points_to_index
from geospend.spatial.grid import Grid, build_grid_index
from geospend.spatial.rings import explode_rings
from geospend.workspace import materialize, pickle_module_by_value

pickle_module_by_value(__name__)


def simplify_layer(shapes: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Simplify ``rings`` and add the ``vertices`` and ``kept_vertices`` counts.

    Every original vertex stays within ``tolerance`` of its simplified ring. To prevent gaps,
    borders are split into arcs at junctions, and each arc is simplified identically from both sides
    (Douglas and Peucker, 1973). To prevent overlaps, an arc is refined until no retained vertex of
    any outline lies between the original and the simplified arc (Saalfeld, 1999).
    """
    ring_key = [key, "ring_no"]
    rings = materialize(explode_rings(shapes, [key]))
    rings = _simplify_arcs(
        rings.join(_find_junctions(rings, ring_key), ring_key), tolerance, min_splits=1
    )
    while not (
        conflicts := materialize(_find_topology_conflicts(rings, ring_key, tolerance))
    ).isEmpty():
        rings = _simplify_arcs(
            _restore_vertices(rings.join(conflicts, ring_key, "left")),
            tolerance,
            min_splits=0,
        )

    simplified_ring = "struct(ring_no, transform(kept, at -> ring[at]) AS ring)"
    outlines = rings.groupBy(key).agg(
        expr(f"sort_array(collect_list({simplified_ring})).ring AS rings"),
        expr("sum(size(ring)) AS vertices"),
        expr("sum(size(kept)) AS kept_vertices"),
    )
    return (
        shapes.drop("rings", "bbox")
        .join(outlines, key, "left")
        .withColumn("rings", expr("coalesce(rings, array())"))
        .fillna({"vertices": 0, "kept_vertices": 0})
    )


def _find_junctions(rings: DataFrame, ring_key: list[str]) -> DataFrame:
    """Return each ring's junction indices as ``kept``: where any ring starts or borders diverge."""
    neighbours = "if(i IN (0, size(ring) - 1), NULL, sort_array(array(ring[i - 1], ring[i + 1])))"
    vertex = f"named_struct('x', v[0], 'y', v[1], 'at', i, 'beside', {neighbours})"
    window = "OVER (PARTITION BY x, y)"
    is_junction = (
        f"any(beside IS NULL) {window} OR min(beside) {window} != max(beside) {window}"
    )
    return (
        rings.selectExpr(*ring_key, f"inline(transform(ring, (v, i) -> {vertex}))")
        .withColumn("is_junction", expr(is_junction))
        .filter("is_junction")
        .groupBy(*ring_key)
        .agg(expr("sort_array(collect_list(at)) AS kept"))
    )


def _find_topology_conflicts(
    rings: DataFrame, ring_key: list[str], tolerance: float
) -> DataFrame:
    """For each ring, find retained vertices lying between one of its arcs and that arc's chord."""
    arcs = "transform(slice(kept, 2, size(kept)), (at, i) -> struct(kept[i] AS first, at AS last))"
    arc_key = [*ring_key, "first", "last", "ends"]
    sliver_edges = (
        rings.selectExpr(*ring_key, "ring", f"inline({arcs})")
        .filter("last > first + 1")
        .selectExpr(
            "*",
            "array(ring[first], ring[last]) AS ends",
            "array_append(slice(ring, first + 1, last - first + 1), ring[first]) AS sliver",
        )
        .selectExpr(*arc_key, f"explode({geo.build_edges('sliver')}) AS edge")
    )
    retained_vertices = rings.selectExpr(
        "inline(transform(kept, at -> (ring[at][0] lon, ring[at][1] lat)))"
    )
    cell_height = max(8 * tolerance, 1 / 64)
    grid = Grid(width=2 * cell_height, height=cell_height)
    return (
        join_points_to_index(
            retained_vertices, build_grid_index(sliver_edges, arc_key, grid), grid
        )
        .filter("NOT array_contains(ends, array(lon, lat))")
        .groupBy(*ring_key)
        .agg(expr("collect_set(struct(first, last, lon, lat)) AS conflicts"))
    )


def _restore_vertices(rings: DataFrame) -> DataFrame:
    """Restore the two dropped vertices nearest to each of the ``conflicts``."""
    sort_key = (
        "struct(hypot(ring[at][0] - c.lon, ring[at][1] - c.lat), ring[at], at AS at)"
    )
    dropped_indices = (
        f"sort_array(transform(sequence(c.first + 1, c.last - 1), at -> {sort_key})).at"
    )
    restored_indices = f"flatten(transform(coalesce(conflicts, array()), c -> slice({dropped_indices}, 1, 2)))"
    retained_indices = expr(f"sort_array(array_union(kept, {restored_indices}))")
    # Spark cannot evaluate these lambdas if they are inlined into the Python UDF that follows.
    return with_columns_once(rings, {"kept": retained_indices}).drop("conflicts")


def _simplify_arcs(rings: DataFrame, tolerance: float, min_splits: int) -> DataFrame:
    """Extend ``kept`` with the vertex indices needed to keep each arc within tolerance."""

    def simplify_batch(ring_column: pa.Array, indices_column: pa.Array) -> pa.Array:
        results = []
        for ring, indices in zip(ring_column, indices_column.to_pylist()):
            points = ring.values.flatten().to_numpy().reshape(-1, 2)
            arcs = (
                np.arange(first, last + 1)
                for first, last in itertools.pairwise(indices)
            )
            split_indices = [
                i
                for arc in arcs
                for i in _find_split_indices(points, arc, tolerance, min_splits)
            ]
            results.append(sorted(indices + split_indices))
        return pa.array(results, pa.list_(pa.int32()))

    retained_indices = arrow_udf(simplify_batch, "array<int>")("ring", "kept")
    return materialize(rings.withColumn("kept", retained_indices))


def _find_split_indices(
    points: np.ndarray, arc: np.ndarray, tolerance: float, min_depth: int
) -> list[int]:
    """Return an arc's Douglas-Peucker split indices, independent of traversal direction."""
    if points[arc[::-1][:2]].tolist() < points[arc[:2]].tolist():
        arc = arc[::-1]
    # Split closed arcs one level deeper so that no ring collapses.
    stack = [(arc, min_depth + np.array_equal(points[arc[0]], points[arc[-1]]))]
    split_indices = []
    while stack:
        arc, forced_splits = stack.pop()
        distances = _distances_to_chord(points[arc])[1:-1]
        if len(distances) and (forced_splits > 0 or distances.max() > tolerance):
            farthest = distances.argmax() + 1
            split_indices.append(int(arc[farthest]))
            stack += [
                (arc[: farthest + 1], forced_splits - 1),
                (arc[farthest:], forced_splits - 1),
            ]
    return split_indices


def _distances_to_chord(points: np.ndarray) -> np.ndarray:
    offsets = points - points[0]
    chord = points[-1] - points[0]
    projection = np.clip(
        (offsets * chord).sum(axis=1) / ((chord * chord).sum() or 1.0), 0, 1
    )
    return np.hypot(*(offsets - projection[:, None] * chord).T)
