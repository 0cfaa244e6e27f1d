"""Build the district layer, with members and committees, from downloaded district features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    collect_set,
    count,
    expr,
    lit,
    size,
    sort_array,
    split,
    transform,
)

from geospend.frames import get_pivot_values
from geospend.functions.text import district_label, full_name, slug
from geospend.spatial.rings import clean_layer

# Geoid suffix for water and other areas that have no representative.
UNASSIGNED_SUFFIX = "ZZ"

LAYER_ATTRIBUTES = (
    "geoid",
    "cdsessn",
    "rep_name",
    "district_pretty",
    "party",
    "bioguide_id",
)
_LAYER_COLUMNS = ("objectid", *LAYER_ATTRIBUTES, "rings", "bbox")
# Includes the columns added by geometry repair.
_RESERVED_COLUMNS = (*_LAYER_COLUMNS, "was_valid", "geometry", "area")


def flatten_features(features: DataFrame) -> DataFrame:
    """Flatten feature attributes into top-level columns and extract the geometry's ``rings``."""
    return features.selectExpr("objectid", "attributes.*", "geometry.rings AS rings")


def drop_unassigned(districts: DataFrame) -> DataFrame:
    """Drop areas not assigned to a district. Features with a null geoid are kept."""
    return districts.filter(f"endswith(geoid, '{UNASSIGNED_SUFFIX}') IS NOT TRUE")


def filter_mapped_districts(districts: DataFrame) -> DataFrame:
    """Return the features eligible for spending attribution: assigned districts with a geoid."""
    return drop_unassigned(districts).filter("geoid IS NOT NULL")


def with_committees(districts: DataFrame) -> DataFrame:
    """Add ``committees``: the sorted, distinct slugs of the member's assignments."""
    slugs = transform(split(expr("coalesce(committee_assignments, '')"), ";"), slug)
    return districts.withColumn(
        "committees", sort_array(array_except(slugs, lit([""])))
    )


def with_committee_flags(districts: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select the ``keep`` columns, then one 0/1 flag per committee in the data, in order.

    Each flag is named after its committee slug, with ``_`` appended if that name is reserved.
    """
    districts_with_committees = with_committees(districts)
    committees = get_pivot_values(
        districts_with_committees.selectExpr("explode(committees) AS committee"),
        "committee",
    )
    flag_exprs = (
        f"int(array_contains(committees, '{name}')) AS `{name}{'_' * (name in _RESERVED_COLUMNS)}`"
        for name in committees
    )
    return districts_with_committees.selectExpr(*keep, *flag_exprs)


def get_committee_columns(layer: DataFrame) -> dict[str, str]:
    """Map each committee slug to its flag column name, preserving column order."""
    return {
        name.rstrip("_"): name
        for name in layer.columns
        if name not in _RESERVED_COLUMNS
    }


def unpivot_committee_flags(layer: DataFrame) -> DataFrame:
    """Unpivot the flag columns to one row per feature and ``committee``."""
    struct_exprs = [
        f"('{name}', `{flag}` AS flag)"
        for name, flag in get_committee_columns(layer).items()
    ]
    array_sql = f"CAST(array({', '.join(struct_exprs)}) AS array<struct<committee string, flag int>>)"
    return layer.selectExpr(
        "objectid", "geoid", f"posexplode({array_sql}) AS (at, cell)"
    ).selectExpr(
        "objectid", "cell.committee", "geoid", "at + 1 AS position", "cell.flag"
    )


def district_layer(features: DataFrame, states: DataFrame) -> DataFrame:
    """Build the district layer with members, labels, cleaned geometry and committee flags."""
    state_names = states.groupBy("statefp").agg(F.min("state_name").alias("state_name"))
    districts = drop_unassigned(flatten_features(features)).join(
        state_names, "statefp", "left"
    )
    enriched_districts = clean_layer(districts).withColumns(
        {
            "rep_name": full_name("firstname", "middlename", "lastname"),
            "district_pretty": district_label("state_name", "office_id"),
        }
    )
    return with_committee_flags(enriched_districts, keep=_LAYER_COLUMNS)


def summarize_layer(
    layer: DataFrame,
    geometry_exprs: Sequence[str] = ("size(rings) > 0 AS has_geometry",),
) -> DataFrame:
    """Select the layer attributes, a semicolon-delimited committee list and ``geometry_exprs``."""
    committee_exprs = [
        f"if(`{flag}` = 1, '{name}', NULL)"
        for name, flag in get_committee_columns(layer).items()
    ]
    return layer.selectExpr(
        "objectid",
        *LAYER_ATTRIBUTES,
        f"array_join(array({', '.join(committee_exprs)}), ';') AS committees",
        *geometry_exprs,
    )


def district_metric_exprs() -> list[Column]:
    """Return aggregates that count ``districts``, distinct ``geoids`` and distinct ``members``.

    These can be used as observed metrics during a write. Observed metrics do not support distinct
    aggregates, so ``collect_set`` is used instead; the number of districts bounds the set size.
    """
    return [
        count("*").alias("districts"),
        size(collect_set("geoid")).alias("geoids"),
        size(collect_set("rep_name")).alias("members"),
    ]
