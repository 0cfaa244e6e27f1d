"""Summarise spending for each Congress using the district boundaries in effect at the time."""

import functools
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from geospend.frames import get_pivot_values, union_all
from geospend.operators.districts import filter_mapped_districts
from geospend.reports import agency_pivot
from geospend.reports.district_spending import district_summary
from geospend.sinks.exports import write_csv
from geospend.spatial.containment import assign_by_distinct_point
from geospend.spatial.rings import to_lonlat
from geospend.workspace import run_concurrently, materialize, store


@dataclass(frozen=True)
class DistrictBoundaries:
    """District ``features`` (``objectid``, ``geoid``, ``rings``) and their coordinate system ``crs``."""

    features: DataFrame
    crs: str


def publish_congress_summaries(
    facts: DataFrame, boundaries: Mapping[int, DistrictBoundaries], target: str
) -> DataFrame:
    """Write ``<target>/<congress>/summary`` and ``agencies`` as CSV, and return all summaries.

    Each fact is reassigned to a district using the ``boundaries`` of its Congress. A geoid may
    cover a different area in another Congress, so rows are never aggregated across Congresses.
    """
    required_columns = ("congress", "lat", "lon", "agency", "vendor", "award", "amount")
    facts = store(
        facts.filter(col("congress").isin(*boundaries)).select(*required_columns),
        "congresses",
    )

    def publish_congress(congress: int) -> DataFrame:
        districts = filter_mapped_districts(
            to_lonlat(boundaries[congress].features, boundaries[congress].crs)
        )
        assigned_facts = assign_by_distinct_point(
            facts.filter(facts.congress == congress), districts
        )
        summary = materialize(district_summary(assigned_facts, districts))
        write_csv(summary, f"{target}/{congress}/summary")
        agency_totals = materialize(
            agency_pivot.aggregate_by_district_agency(assigned_facts)
        )
        pivoted = agency_pivot.pivot(
            agency_totals, districts, get_pivot_values(agency_totals, "agency")
        )
        write_csv(pivoted, f"{target}/{congress}/agencies")
        return summary.select(lit(congress).alias("congress"), "*")

    jobs = (functools.partial(publish_congress, congress) for congress in boundaries)
    return union_all(run_concurrently(facts.sparkSession, *jobs))
