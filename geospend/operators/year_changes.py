"""Detect which fiscal years a load changed, without scanning the other years' transactions.

A load replaces some years, but adding or removing a donor can change coordinates in any year. Both
are detected from a small table of *raw* recipient locations per year. Joining it to the coordinates
gives one digest per year, which changes with the year's source signature, recipients or coordinates.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from geospend.frames import force_sort_merge_join
from geospend.functions.dates import in_years
from geospend.functions.keys import content_digest, wide_row_hash
from geospend.operators.addresses import (
    RAW_LOCATION_COLUMNS,
    clean_raw_locations,
    with_location_id,
)

Signatures = Mapping[int | None, str]


def yearly_location_ids(transactions: DataFrame) -> DataFrame:
    """Count ``transactions`` per ``location_id`` and ``fiscal_year``."""
    by_year = with_location_id(transactions).groupBy("location_id", "fiscal_year")
    return by_year.agg(F.count("*").alias("transactions"))


def aggregate_raw_locations_by_year(
    transactions: DataFrame, signatures: Signatures, previous: DataFrame | None = None
) -> DataFrame:
    """Count ``transactions`` per raw location and ``fiscal_year``, and add a ``content`` tag.

    The tag is derived from the source's per-year ``signatures``. Years whose tag is unchanged
    are reused from the ``previous`` result instead of being rescanned.
    """
    count = F.count("*").alias("transactions")
    content_tags = {
        year: f"{year}:{signature}" for year, signature in signatures.items()
    }
    reused = (
        None
        if previous is None
        else previous.filter(col("content").isin([*content_tags.values()]))
    )
    reused_years = (
        () if reused is None else reused.select("fiscal_year").distinct().collect()
    )
    changed_years = content_tags.keys() - {year for (year,) in reused_years}
    content_tag = coalesce(
        *(when(in_years([y]), content_tags[y]) for y in changed_years), lit("")
    )
    recomputed = (
        transactions.filter(in_years(changed_years))
        .groupBy(*RAW_LOCATION_COLUMNS, "fiscal_year")
        .agg(count)
    )
    recomputed = recomputed.withColumn("content", content_tag)
    return recomputed if reused is None else recomputed.unionByName(reused)


def merge_yearly_locations(yearly_locations: DataFrame) -> DataFrame:
    """Aggregate locations across all years, matching the output of ``aggregate_raw_locations``."""
    total = F.sum("transactions").alias("transactions")
    return clean_raw_locations(
        yearly_locations.groupBy(*RAW_LOCATION_COLUMNS).agg(total)
    )


def enrich_yearly_locations(
    yearly_locations: DataFrame, location_attributes: DataFrame
) -> DataFrame:
    """Drop the raw location columns and left join ``location_attributes`` on ``location_id``."""
    keyed = (
        yearly_locations
        if "location_id" in yearly_locations.columns
        else with_location_id(yearly_locations)
    )
    pruned = keyed.drop(*RAW_LOCATION_COLUMNS)
    return pruned.join(
        force_sort_merge_join(location_attributes.drop("transactions")),
        "location_id",
        "left",
    )


def compute_year_digests(df: DataFrame) -> Signatures:
    """Compute a digest of the rows in each ``fiscal_year``."""
    return dict(df.groupBy("fiscal_year").agg(content_digest(df.columns)).collect())


def compute_year_signatures(
    yearly_locations: DataFrame, location_attributes: DataFrame
) -> Signatures:
    """Compute a digest of each year's raw locations and their ``location_attributes``."""
    attributes_hash = wide_row_hash(
        location_attributes.drop("transactions").schema.fields
    ).alias("said")
    return compute_year_digests(
        enrich_yearly_locations(
            yearly_locations, location_attributes.select("location_id", attributes_hash)
        )
    )
