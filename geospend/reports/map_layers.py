"""Map layer tables: district choropleths, address pins and pin density."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from geospend.functions.numbers import amount_bucket, amount_label, millions, total
from geospend.operators.districts import get_committee_columns
from geospend.operators.fallback import tier_label
from geospend.operators.geocoding import MATCH, filter_by_match_kind
from geospend.operators.graphs import connected_components
from geospend.schemas import ADDRESS_FIELDS
from geospend.workspace import materialize

# Offsets to a cell itself and its forward neighbours; backward neighbours add their own edges to it.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def district_view(
    layer: DataFrame, facts: DataFrame, agency: str, committee: str
) -> DataFrame:
    """Return every district feature with the given committee's flag and agency's obligation."""
    committee_column = get_committee_columns(layer).get(committee)
    districts = layer.selectExpr(
        "objectid",
        "geoid",
        "district_pretty",
        "rep_name",
        "party",
        (
            f"`{committee_column}` AS on_committee"
            if committee_column
            else "0 AS on_committee"
        ),
        "rings",
        "bbox",
    )
    totals = (
        facts.filter(col("agency") == agency)
        .groupBy("geoid")
        .agg(total().alias("spent"))
    )
    obligation = coalesce("spent", lit(0))
    return districts.join(totals, "geoid", "left").select(
        *districts.columns,
        obligation.alias("obligation"),
        millions(obligation).alias("millions"),
        amount_label(obligation).alias("label"),
    )


def assign_legend_classes(agency_totals: DataFrame, num_classes: int) -> DataFrame:
    """Bucket each agency's positive district totals into quantile classes."""
    positive_totals = (
        "collect_list(if(obligation > 0, obligation, NULL)) OVER (PARTITION BY agency)"
    )
    break_position = (
        f"int((k * size(sorted) + {num_classes - 1:d}) DIV {num_classes:d})"
    )
    breaks = expr(
        f"transform(sequence(1, {num_classes:d}), k -> get(sorted, {break_position} - 1))"
    )
    return (
        agency_totals.withColumn("sorted", expr(f"sort_array({positive_totals})"))
        .withColumn("breaks", breaks)
        .withColumn("legend_class", amount_bucket(col("obligation"), col("breaks")))
        .withColumn("class_limit", expr("get(breaks, legend_class - 1)"))
        .withColumn("class_label", amount_label(col("class_limit")))
        .drop("sorted", "breaks")
    )


def address_pins(locations: DataFrame) -> DataFrame:
    """Return one pin per geocoded address, using the coordinates from its lowest-numbered tier."""
    located = filter_by_match_kind(locations, "located")
    best_matches = located.groupBy(*ADDRESS_FIELDS).agg(
        expr("min(struct(tier, lat, lon)) AS pin")
    )
    return (
        best_matches.selectExpr(*ADDRESS_FIELDS, "pin.*")
        .withColumn("match", tier_label())
        .drop("tier")
    )


def pin_density(pins: DataFrame, cells_per_degree: Sequence[int]) -> DataFrame:
    """Compute the pin count and mean position per grid cell at each zoom level."""
    pins_by_level = pins.withColumn(
        "cells_per_degree", explode(lit(list(cells_per_degree)))
    )
    return pins_by_level.groupBy(
        "cells_per_degree",
        expr("floor(lon * cells_per_degree) AS cell_x"),
        expr("floor(lat * cells_per_degree) AS cell_y"),
    ).agg(
        expr("count(*) AS pins"),
        expr(f"count_if(match = '{MATCH}') AS exact_pins"),
        expr("avg(lat) AS lat"),
        expr("avg(lon) AS lon"),
    )


def find_hot_spots(
    addresses: DataFrame, cells_per_degree: int, min_addresses: int
) -> DataFrame:
    """Find clusters of adjacent grid cells that each contain at least ``min_addresses`` addresses.

    Cells are adjacent if they share a side or a corner. Each cluster is identified by its first cell.
    """
    cells = addresses.groupBy(
        expr(f"floor(lon * {cells_per_degree:d}) AS cell_x"),
        expr(f"floor(lat * {cells_per_degree:d}) AS cell_y"),
    ).agg(
        expr("count(*) AS addresses"),
        expr("sum(lat) AS lats"),
        expr("sum(lon) AS lons"),
    )
    dense_cells = cells.filter(col("addresses") >= min_addresses)
    dense_cells = materialize(
        dense_cells.withColumn("node", expr("shiftleft(cell_x, 32) + cell_y"))
    )

    neighbour_exprs = ", ".join(
        f"node + {(dx << 32) + dy}" for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS
    )
    edges = dense_cells.selectExpr(
        "node AS a", f"explode(array({neighbour_exprs})) AS b"
    )
    components = connected_components(
        edges.join(dense_cells.selectExpr("node AS b"), "b")
    )
    return (
        dense_cells.join(components, "node")
        .groupBy("component")
        .agg(
            expr("min_by(cell_x, node) AS cell_x"),
            expr("min_by(cell_y, node) AS cell_y"),
            expr("count(*) AS cells"),
            expr("sum(addresses) AS addresses"),
            expr("sum(lats) / sum(addresses) AS lat"),
            expr("sum(lons) / sum(addresses) AS lon"),
        )
        .drop("component")
    )
