"""Determine which yearly archives still need to be downloaded."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from geospend.operators.archives import download_plan
from geospend.sinks.exports import write_csv
from geospend.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)


def plan_downloads(
    listings: DataFrame, downloaded_files: DataFrame, as_of: date, target: str
) -> DataFrame:
    """Write ``pending`` downloads and ``gaps`` (years without a full archive) under ``target``.

    ``downloaded_files`` lists the ``path`` of every file fetched so far, so a rerun skips
    completed downloads. This function does not download anything. Returns the full plan.
    """
    plan = materialize(download_plan(listings, downloaded_files, as_of))
    pending = plan.filter("status = 'pending'").drop("status")
    gaps = plan.filter("file_name IS NULL").drop("file_name", "url")
    status_counts, *_ = run_concurrently(
        plan.sparkSession,
        plan.groupBy("status").count().collect,
        lambda: write_csv(pending, f"{target}/pending"),
        lambda: write_csv(gaps, f"{target}/gaps"),
    )
    log.info("fiscal years by status as of %s: %s", as_of, dict(status_counts))
    return plan
