"""Queries on awards, agencies and vendors that do not require geocoding."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from geospend.functions.dates import congress_start, fiscal_years_until
from geospend.models.industry import predict_sectors
from geospend.models.unusual_amounts import detect_amount_outliers
from geospend.operators import vendors
from geospend.operators.cleaning import filter_domestic
from geospend.operators.similar_names import find_similar_names
from geospend.operators.snapshots import current_actions
from geospend.plans.inputs import AS_OF, CONGRESS, Inputs
from geospend.reports import awards, estimates


def award_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current actions by award and reconcile each award against its reported total."""
    return awards.award_totals(
        filter_domestic(current_actions(Inputs(spark, data_dir).actions))
    )


def active_awards_by_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report active awards per agency and month, based on their periods of performance."""
    domestic = Inputs(spark, data_dir).domestic
    return awards.active_awards(domestic, fiscal_years_until(as_of))


def funding_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agency's funding per fiscal year, via its own and other agencies' contracts."""
    return awards.funding_flows(Inputs(spark, data_dir).domestic)


def vendor_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's addresses with validity periods, showing when the vendor moved."""
    return vendors.build_address_history(Inputs(spark, data_dir).transactions)


def vendor_ultimate_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each vendor to its ultimate parent company."""
    return vendors.resolve_ultimate_parents(Inputs(spark, data_dir).transactions)


def vendor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendor UEIs that belong to the same business, based on shared legacy DUNS numbers."""
    return vendors.resolve_vendor_identities(Inputs(spark, data_dir).transactions)


def similar_vendor_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find near-duplicate vendor names within a state, which split a vendor's total in rankings."""
    return find_similar_names(Inputs(spark, data_dir).transactions, threshold)


def approx_district_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct award and vendor counts per reported district, by year and overall."""
    return estimates.estimate_distinct_counts(Inputs(spark, data_dir).transactions)


def approx_obligation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of action amounts per agency and year."""
    return estimates.estimate_amount_quantiles(Inputs(spark, data_dir).domestic)


def approx_frequent_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendors that account for a large share of each fiscal year's actions."""
    return estimates.find_frequent_vendors(Inputs(spark, data_dir).transactions)


def predict_industry_sector(
    spark: SparkSession, data_dir: str, congress: int = CONGRESS
) -> DataFrame:
    """Predict sectors from descriptions for uncoded awards and awards from ``congress`` onward."""
    domestic = Inputs(spark, data_dir).domestic
    return predict_sectors(domestic, trained_before=congress_start(congress))


def unusual_transactions(
    spark: SparkSession, data_dir: str, min_score: float = 3.5
) -> DataFrame:
    """Find actions with amounts far above their peer group, which may be data entry errors."""
    return detect_amount_outliers(Inputs(spark, data_dir).transactions, min_score)
