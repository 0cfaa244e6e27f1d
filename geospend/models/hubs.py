"""Regional hubs: k-means clusters of vendor positions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from geospend.workspace import materialize

# K-means has converged once no centroid moves more than this many degrees in an iteration.
_TOLERANCE_DEGREES = 1e-3
_MAX_STEPS = 100


def cluster_hubs(positions: DataFrame, hubs: int, seed: int = 0) -> DataFrame:
    """Assign each distinct ``lat``, ``lon`` to its nearest ``hub`` and add the hub's coordinates.

    Distances are Euclidean, in degrees. With at most ``hubs`` points, each becomes its own hub.
    """
    points = materialize(positions.select("lat", "lon").distinct())
    centroids = [tuple(row) for row in points.take(hubs + 1)]
    if len(centroids) > hubs:
        features = points.select(array_to_vector(array("lat", "lon")).alias("features"))
        kmeans = KMeans(k=hubs, seed=seed, maxIter=_MAX_STEPS, tol=_TOLERANCE_DEGREES)
        centroids = [
            tuple(centroid.tolist())
            for centroid in kmeans.fit(features).clusterCenters()
        ]

    candidates_sql = ", ".join(
        f"(hypot(lat - {lat!r}D, lon - {lon!r}D), {hub}, {lat!r}D, {lon!r}D)"
        for hub, (lat, lon) in enumerate(sorted(centroids))
    )
    candidate_type = "struct<distance double, hub int, hub_lat double, hub_lon double>"
    nearest = expr(
        f"array_min(CAST(array({candidates_sql}) AS array<{candidate_type}>))"
    )
    return (
        points.withColumn("nearest", nearest)
        .select("lat", "lon", "nearest.*")
        .drop("distance")
    )
