"""Store the map's pin, installation and district layers for viewport queries."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from geospend.frames import union_all
from geospend.operators.districts import drop_unassigned
from geospend.schemas import ADDRESS_FIELDS
from geospend.sources.tables import read_table
from geospend.spatial import windows
from geospend.spatial.windows import ENVELOPE_AGGREGATES, Window
from geospend.workspace import run_concurrently, materialize

LAYERS = ("pin", "installation", "district")


class MapStore:
    """One table per layer under ``path``, each with points or polygons, bounds and its ``crs``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def publish(self, pins: DataFrame, sites: DataFrame, districts: DataFrame) -> None:
        """Overwrite the layers, dropping shapes with no usable ring and areas with no House seat."""
        sites = sites.selectExpr("site_id AS shape_id", "site_name AS label", "rings")
        district_shapes = drop_unassigned(districts).selectExpr(
            "objectid shape_id", "geoid label", "rings"
        )
        points = windows.points_to_features(
            pins.select(*ADDRESS_FIELDS, "match", "lon", "lat")
        )
        features = dict(
            zip(
                LAYERS, (points, *map(windows.shape_features, (sites, district_shapes)))
            )
        )
        self._for_each_layer(
            lambda name: windows.write_window_layer(
                features[name], f"{self._path}/{name}"
            )
        )

    def layer(self, name: str) -> DataFrame:
        """Read all features of one layer."""
        return read_table(self._spark, f"{self._path}/{name}")

    def district_windows(self) -> DataFrame:
        """Return the bounding box of all geometries for each ``geoid``."""
        mapped_districts = self.layer("district").filter("label IS NOT NULL")
        return mapped_districts.groupBy(col("label").alias("geoid")).agg(
            *map(expr, ENVELOPE_AGGREGATES)
        )

    def fetch(self, viewport: Window | DataFrame) -> DataFrame:
        """Return the features in a window or table of windows, tagged by ``layer``. May be empty."""
        is_dataframe = isinstance(viewport, DataFrame)
        read_features = windows.read_windows if is_dataframe else windows.read_window
        viewport = materialize(viewport) if is_dataframe else viewport
        layer_dfs = self._for_each_layer(
            lambda name: read_features(self.layer(name), viewport)
        )
        return union_all(
            df.withColumn("layer", lit(name)) for name, df in zip(LAYERS, layer_dfs)
        )

    def _for_each_layer(self, action: Callable[[str], DataFrame]) -> list[DataFrame]:
        return run_concurrently(
            self._spark, *(functools.partial(action, name) for name in LAYERS)
        )
