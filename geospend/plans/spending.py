"""Queries on spending by congressional district, using current boundaries unless noted.

Most queries either geocode the transactions from scratch or read a ``fact_table`` written by
:func:`transaction_districts` from the same data.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from geospend.frames import get_pivot_values
from geospend.functions.dates import fiscal_years_until
from geospend.jobs.congress_summaries import (
    DistrictBoundaries,
    publish_congress_summaries,
)
from geospend.jobs.recurring_update import run_update
from geospend.jobs.summary_feed import SummaryFeed
from geospend.models.forecast import forecast_obligations
from geospend.operators import vendors
from geospend.operators.attribution import ATTRIBUTED_COLUMNS, attribute_transactions
from geospend.operators.cleaning import filter_by_congress, filter_domestic
from geospend.operators.districts import filter_mapped_districts
from geospend.operators.snapshots import (
    current_actions,
    distinct_actions,
    split_into_loads,
)
from geospend.plans.inputs import (
    AS_OF,
    CONGRESS,
    DEFENSE_AGENCY,
    LAST_ACTION_DAY,
    RUN_TIMES,
    Inputs,
)
from geospend.reports import (
    agency_pivot,
    awards,
    data_quality,
    district_spending,
    geocoding_quality,
    installations,
    representation,
)
from geospend.schemas import NAD83, WEB_MERCATOR
from geospend.sinks.exports import write_csv
from geospend.sources.delimited import read_csv_export
from geospend.spatial.intersection import (
    find_adjacent_districts,
    join_sites_to_districts,
)
from geospend.spatial.rings import to_lonlat
from geospend.workspace import run_concurrently, materialize, make_scratch_folder


def transaction_districts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the fact table of transactions with their coordinates and districts."""
    return Inputs(spark, data_dir).publish_facts(
        target or make_scratch_folder(spark, "facts")
    )


def district_summary(
    spark: SparkSession,
    data_dir: str,
    congress: int = CONGRESS,
    target: str | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Return district totals, counts, top agency and top vendor for a Congress; also write CSV."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts(congress, fact_table)
    summary = district_spending.district_summary(facts, inputs.districts)
    summary = materialize(summary)
    write_csv(summary, target or make_scratch_folder(spark, "district-summary"))
    return summary


def current_district_summary(
    spark: SparkSession, data_dir: str, congress: int = CONGRESS
) -> DataFrame:
    """Summarize districts from deduplicated current snapshots to avoid double counting."""
    inputs = Inputs(spark, data_dir)
    locations, current = run_concurrently(
        spark, inputs.placed_locations, lambda: current_actions(inputs.actions)
    )
    deduped = distinct_actions(
        filter_by_congress(filter_domestic(current), congress), ATTRIBUTED_COLUMNS
    )
    return district_spending.district_summary(
        attribute_transactions(deduped, locations), inputs.districts
    )


def summaries_on_own_borders(
    spark: SparkSession,
    data_dir: str,
    prior_congress: int = CONGRESS,
    target: str | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Summarize the Congresses before and after redistricting, and write the results as CSV.

    Each Congress uses its own district boundaries.
    """
    inputs = Inputs(spark, data_dir)
    boundaries = {
        prior_congress: DistrictBoundaries(inputs.prior_features, WEB_MERCATOR),
        prior_congress + 1: DistrictBoundaries(inputs.features, NAD83),
    }
    target = target or make_scratch_folder(spark, "congress-summaries")
    return publish_congress_summaries(
        inputs.facts(table=fact_table), boundaries, target
    )


def update_district_totals(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = RUN_TIMES,
    target: str | None = None,
) -> DataFrame:
    """Replay the recurring update for each load and return the history of restated totals."""
    inputs = Inputs(spark, data_dir)
    target = target or make_scratch_folder(spark, "update")
    loads = zip(split_into_loads(inputs.actions, run_times), [*sorted(run_times), None])
    for run_no, (load, run_time) in enumerate(loads, start=1):
        points = inputs.address_points
        points = points.filter(col("added_at") < run_time) if run_time else points
        history = run_update(
            load, points, inputs.centroids, inputs.districts, target, run_no
        )
    return history


def summary_change_feed(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = RUN_TIMES,
    target: str | None = None,
) -> DataFrame:
    """Update the summaries incrementally and return the cells changed by each run."""
    inputs = Inputs(spark, data_dir)
    feed = SummaryFeed(spark, target or make_scratch_folder(spark, "summary-feed"))
    for run_no, load in enumerate(split_into_loads(inputs.actions, run_times), start=1):
        feed.apply_load(
            load, inputs.address_points, inputs.centroids, inputs.districts, run_no
        )
    return feed.changes()


def district_award_backlog(
    spark: SparkSession, data_dir: str, as_of: date = LAST_ACTION_DAY
) -> DataFrame:
    """Summarize active awards, ceiling headroom and expirations within a year per district."""
    inputs = Inputs(spark, data_dir)
    locations, current = run_concurrently(
        spark, inputs.placed_locations, lambda: current_actions(inputs.actions)
    )
    return awards.award_backlog(filter_domestic(current), locations, as_of)


def district_geocode_confidence(
    spark: SparkSession,
    data_dir: str,
    congress: int = CONGRESS,
    fact_table: str | None = None,
) -> DataFrame:
    """Break down each district's spending by exact versus approximate geocoding."""
    facts = Inputs(spark, data_dir).facts(congress, fact_table)
    return geocoding_quality.district_confidence(facts)


def district_agency_pivot(
    spark: SparkSession,
    data_dir: str,
    congress: int = CONGRESS,
    target: str | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Write the district-by-agency pivot as CSV, then read it back and return it unpivoted."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts(congress, fact_table)
    cells = materialize(agency_pivot.aggregate_by_district_agency(facts))
    agencies = get_pivot_values(cells, "agency")
    wide_df = agency_pivot.pivot(cells, inputs.districts, agencies)
    folder = write_csv(wide_df, target or make_scratch_folder(spark, "agency-pivot"))
    return agency_pivot.unpivot(
        read_csv_export(spark, folder, wide_df.schema), agencies
    )


def reconcile_totals(
    spark: SparkSession, data_dir: str, fact_table: str | None = None
) -> DataFrame:
    """Reconcile raw action counts and amounts by fiscal year and outcome.

    Each action is filtered out, unlocated, outside all districts, or mapped to a district.
    """
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts(table=fact_table)
    return data_quality.reconcile_actions(inputs.actions, facts)


def reported_district_crosswalk(
    spark: SparkSession, data_dir: str, fact_table: str | None = None
) -> DataFrame:
    """Build a crosswalk between the transactions' reported and geocoded districts."""
    facts = Inputs(spark, data_dir).facts(table=fact_table)
    return geocoding_quality.district_crosswalk(facts)


def district_totals_by_congress(
    spark: SparkSession, data_dir: str, fact_table: str | None = None
) -> DataFrame:
    """Return district obligations and ranks for every Congress in the data."""
    facts = Inputs(spark, data_dir).facts(table=fact_table)
    return district_spending.totals_by_congress(facts)


def district_fiscal_year_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    fact_table: str | None = None,
) -> DataFrame:
    """Return district obligations by fiscal year, with year-over-year change and running total."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts(table=fact_table)
    years = fiscal_years_until(as_of)
    return district_spending.fiscal_year_trend(facts, inputs.districts, years)


def district_vendor_turnover(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    fact_table: str | None = None,
) -> DataFrame:
    """Count retained, lost, incoming and first-time vendors per district and fiscal year."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts(table=fact_table)
    return district_spending.vendor_turnover(
        facts, inputs.districts, fiscal_years_until(as_of)
    )


def forecast_district_obligations(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    fact_table: str | None = None,
) -> DataFrame:
    """Forecast district obligations for the last complete fiscal year from earlier years."""
    trend = district_fiscal_year_trend(spark, data_dir, as_of, fact_table)
    return forecast_obligations(trend, year=fiscal_years_until(as_of)[-1] - 1)


def top_vendors_by_district(
    spark: SparkSession,
    data_dir: str,
    congress: int = CONGRESS,
    count: int = 10,
    fact_table: str | None = None,
) -> DataFrame:
    """Return the top ``count`` vendors by obligation in each district."""
    facts = Inputs(spark, data_dir).facts(congress, fact_table)
    return district_spending.top_vendors(facts, count)


def district_top_parents(
    spark: SparkSession,
    data_dir: str,
    congress: int = CONGRESS,
    count: int = 3,
    fact_table: str | None = None,
) -> DataFrame:
    """Return the top ``count`` ultimate parent companies by obligation in each district."""
    inputs = Inputs(spark, data_dir)
    facts, parents = run_concurrently(
        spark,
        lambda: inputs.facts(congress, fact_table),
        lambda: vendors.resolve_ultimate_parents(inputs.transactions),
    )
    return district_spending.top_families(facts, parents, count)


def district_vendor_concentration(
    spark: SparkSession,
    data_dir: str,
    congress: int = CONGRESS,
    fact_table: str | None = None,
) -> DataFrame:
    """Compute vendor concentration metrics for each district's contract spending."""
    facts = Inputs(spark, data_dir).facts(congress, fact_table)
    return district_spending.vendor_concentration(facts)


def spending_rollup(
    spark: SparkSession,
    data_dir: str,
    congress: int = CONGRESS,
    fact_table: str | None = None,
) -> DataFrame:
    """Roll up spending to district, state and national levels, overall and per agency."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts(congress, fact_table)
    return district_spending.spending_rollup(facts, inputs.table("state_codes"))


def district_industry_mix(
    spark: SparkSession,
    data_dir: str,
    congress: int = CONGRESS,
    fact_table: str | None = None,
) -> DataFrame:
    """Return each district's spending by industry sector, with location quotients."""
    facts = Inputs(spark, data_dir).facts(congress, fact_table)
    return district_spending.industry_mix(facts)


def district_neighbor_spending(
    spark: SparkSession,
    data_dir: str,
    congress: int = CONGRESS,
    fact_table: str | None = None,
) -> DataFrame:
    """Compare each district's obligations with those of adjacent districts."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts(congress, fact_table)
    totals = district_spending.district_totals(facts, inputs.districts)
    return district_spending.neighbour_spending(
        totals, find_adjacent_districts(inputs.districts)
    )


def committee_spending(
    spark: SparkSession,
    data_dir: str,
    congress: int = CONGRESS,
    fact_table: str | None = None,
) -> DataFrame:
    """Compare spending in member and non-member districts per committee and agency."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts(congress, fact_table)
    return representation.committee_spending(facts, inputs.features)


def party_spending(
    spark: SparkSession,
    data_dir: str,
    congress: int = CONGRESS,
    fact_table: str | None = None,
) -> DataFrame:
    """Aggregate each agency's obligations by the party that holds the district."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts(congress, fact_table)
    return representation.party_spending(facts, inputs.features)


def redistricting_shift(
    spark: SparkSession,
    data_dir: str,
    congress: int = CONGRESS,
    fact_table: str | None = None,
) -> DataFrame:
    """Measure the spending that changes district between the prior and current boundaries."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts(congress, fact_table)
    prior_districts = filter_mapped_districts(
        to_lonlat(inputs.prior_features, WEB_MERCATOR)
    )
    return representation.redistricting_shift(facts, prior_districts)


def spending_near_installations(
    spark: SparkSession, data_dir: str, radius_km: float = 10.0
) -> DataFrame:
    """Aggregate spending for exactly geocoded vendors on or near each military installation."""
    inputs = Inputs(spark, data_dir)
    sites = inputs.table("installations")
    return installations.spending_near_sites(inputs.exact_addresses, sites, radius_km)


def installation_district_spending(
    spark: SparkSession,
    data_dir: str,
    congress: int = CONGRESS,
    agency: str = DEFENSE_AGENCY,
    fact_table: str | None = None,
) -> DataFrame:
    """Return each district's defense obligations and military installation count."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts(congress, fact_table)
    sites = join_sites_to_districts(inputs.sites, inputs.districts)
    return installations.sites_and_spending(facts, sites, inputs.districts, agency)
