"""Exact nearest-neighbour search within a radius, anywhere on the globe.

Coordinates are converted to 3D Cartesian, so the poles and the antimeridian need no special cases.
Points are grouped into *boxes*, and each box keeps only the *candidates*: targets that are closer
than its most central target somewhere in its points' bounding box (the filtering algorithm of
Kanungo et al., PAMI 2002). A box with many points and many candidates is split, and its children
prune the candidates further. This avoids a cross join of points and targets in dense cities.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from geospend.frames import force_sort_merge_join, prepare_for_skew_join, union_all
from geospend.functions.geometry import EARTH_RADIUS_KM, distance_km
from geospend.workspace import run_concurrently, materialize

# Split a box by _SPLIT_FACTOR per axis while its point and candidate counts exceed the threshold.
_CANDIDATE_THRESHOLD = 8
_SPLIT_FACTOR = 8
# At this depth boxes are far smaller than a millimetre, so only ties can exceed the threshold.
_MAX_SPLITS = 9
# Rounding tolerance: in kilometres for positions, and square kilometres for squared distances.
_DISTANCE_TOLERANCE = 1e-7


def find_nearest_within(
    points: DataFrame, targets: DataFrame, key: str, radius_km: float
) -> DataFrame:
    """Return the nearest target's ``key`` and ``distance_km`` for each distinct ``lat``, ``lon``.

    Points with no target within the radius are dropped. Ties are broken by the smallest key.
    """
    distance = distance_km("lat", "lon", "target.lat", "target.lon")
    return (
        find_nearest_candidates(points, targets, key, radius_km)
        .groupBy("lat", "lon")
        .agg(expr(f"min(struct({distance} AS distance_km, target.{key})) AS nearest"))
        .select("lat", "lon", f"nearest.{key}", "nearest.distance_km")
        .filter(col("distance_km") <= radius_km)
    )


def find_nearest_candidates(
    points: DataFrame, targets: DataFrame, key: str, radius_km: float
) -> DataFrame:
    """Pair each distinct point with a few ``target`` candidates, including its nearest in range."""
    target_positions = _with_cartesian_coordinates(
        targets.groupBy("lat", "lon").agg(F.min(key).alias(key))
    )
    positions, target_positions = run_concurrently(
        points.sparkSession,
        lambda: materialize(
            _with_cartesian_coordinates(points.select("lat", "lon").distinct())
        ),
        lambda: materialize(target_positions.select(struct("*").alias("target"))),
    )
    # Root boxes are twice the search radius wide, so eight of them cover a target's range.
    search_radius = radius_km + _DISTANCE_TOLERANCE
    box_size = 2 * search_radius
    min_cell = [
        f"floor((target.{axis} - {search_radius}D) / {box_size}D)" for axis in "xyz"
    ]
    box_keys = ", ".join(
        f"xxhash64({', '.join(f'{index} + {offset}' for index, offset in zip(min_cell, offsets))})"
        for offsets in itertools.product((0, 1), repeat=3)
    )
    parent_candidates = target_positions.selectExpr(
        "target", f"explode(array({box_keys})) AS parent"
    )
    positions = positions.withColumn("parent", expr(_box_key_sql(box_size)))
    pairs = []

    for depth in range(_MAX_SPLITS + 1):
        positions = positions.withColumn(
            "box", expr(_box_key_sql(box_size / _SPLIT_FACTOR**depth))
        )
        candidates = materialize(
            _prune_candidates(positions, parent_candidates, search_radius)
        )
        counts = (
            candidates.filter(col("points") > _CANDIDATE_THRESHOLD)
            .groupBy("box")
            .count()
        )
        dense_boxes = prepare_for_skew_join(
            counts.filter(col("count") > _CANDIDATE_THRESHOLD).select("box")
        )
        if depth == _MAX_SPLITS or dense_boxes.isEmpty():
            break
        leaf_candidates = candidates.join(dense_boxes, "box", "left_anti")
        pairs.append(positions.join(force_sort_merge_join(leaf_candidates), "box"))
        positions = positions.join(dense_boxes, "box", "left_semi").withColumn(
            "parent", col("box")
        )
        positions = materialize(positions)
        parent_candidates = candidates.join(dense_boxes, "box", "left_semi").selectExpr(
            "target", "box AS parent"
        )
    pairs.append(positions.join(force_sort_merge_join(candidates), "box"))
    return union_all(pairs).select("lat", "lon", "target")


def _prune_candidates(
    positions: DataFrame, parent_candidates: DataFrame, radius: float
) -> DataFrame:
    """Return each ``box``, its ``points`` count and the parent's candidates that can be nearest."""
    boxes = positions.groupBy("parent", "box").agg(
        expr("count(*) AS points"),
        *(expr(f"(min({axis}) + max({axis})) / 2 AS mid_{axis}") for axis in "xyz"),
        *(expr(f"(max({axis}) - min({axis})) / 2 AS half_{axis}") for axis in "xyz"),
    )

    def sum_over_axes(term: str) -> str:
        return f"({' + '.join(term.format(axis) for axis in 'xyz')})"

    def join_candidates(df: DataFrame) -> DataFrame:
        min_dist_sq = sum_over_axes(
            "pow(greatest(abs(target.{0} - mid_{0}) - half_{0}, 0), 2)"
        )
        in_range = df.join(force_sort_merge_join(parent_candidates), "parent").filter(
            f"{min_dist_sq} <= {radius**2}D"
        )
        return in_range.withColumn(
            "square", expr(sum_over_axes("pow(target.{0} - mid_{0}, 2)"))
        )

    central_target = expr(
        "min(struct(square, target.x, target.y, target.z)) AS central"
    )
    # Maximum squared-distance gain over the central target when moving from centre to corner.
    max_gain = sum_over_axes("2 * half_{0} * abs(target.{0} - central.{0})")
    candidates = join_candidates(
        join_candidates(boxes).groupBy(*boxes.columns).agg(central_target)
    )
    can_be_nearest = f"square - central.square <= {max_gain} + {_DISTANCE_TOLERANCE}D"
    return candidates.filter(can_be_nearest).select("box", "points", "target")


def _box_key_sql(size: float) -> str:
    return f"xxhash64({', '.join(f'floor({axis} / {size}D)' for axis in 'xyz')})"


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z`` in kilometres from the centre of the Earth."""
    return df.selectExpr(
        "*",
        f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * cos(radians(lon)) AS x",
        f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * sin(radians(lon)) AS y",
        f"{EARTH_RADIUS_KM}D * sin(radians(lat)) AS z",
    )
