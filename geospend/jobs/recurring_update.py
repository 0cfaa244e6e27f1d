"""Run the recurring update: load new snapshots and restate the district totals."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from geospend.frames import union_all
from geospend.functions.keys import content_digest
from geospend.functions.numbers import total
from geospend.jobs.expiry import expire_versions
from geospend.jobs.geocoded import update_geocoded
from geospend.jobs.loads import YearlyMaster
from geospend.operators.cleaning import with_amount, with_calendar
from geospend.operators.geocoding import geocode
from geospend.schemas import TOTAL_TYPE
from geospend.sinks.tables import with_properties, write_table
from geospend.sinks.yearly import read_year_manifest, refresh_derived_years
from geospend.sources.tables import empty_table, read_latest_properties, read_table
from geospend.spatial.containment import assign_district

HISTORY_SCHEMA = (
    "run_no int, congress int, geoid string, transactions bigint, "
    f"obligation {TOTAL_TYPE}, change {TOTAL_TYPE}"
)


def run_update(
    load: DataFrame,
    address_points: DataFrame,
    centroids: DataFrame,
    districts: DataFrame,
    target: str,
    run_no: int | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Apply a load incrementally to the tables under ``target`` and return the ``totals`` table.

    ``totals`` holds each run's obligation per Congress and district, with the ``change`` from the
    previous run. The intermediate tables are ``master``, ``geocoded`` and ``subtotals``. A fiscal
    year's transactions are read and written only if its rows, its points or the districts changed.

    Table properties record the run number and master version, so a restart runs only the missing
    steps and repeating a load is a no-op. A load with no changes creates no run, unless a scheduler
    passes a ``run_no`` greater than the last one. With ``keep_versions``, older versions of all
    four tables are expired at the end.
    """
    spark = load.sparkSession
    geocoded_path = f"{target}/geocoded"
    totals_path = f"{target}/totals"
    master = YearlyMaster(spark, f"{target}/master")
    master.apply_load(load, always_publish=not master.version())
    last_properties = read_latest_properties(spark, totals_path)
    master_version = str(master.version())
    last_run_no = int(last_properties.get("run_no", 0))
    history = (
        read_table(spark, totals_path)
        if last_run_no
        else empty_table(spark, HISTORY_SCHEMA)
    )

    if last_properties.get("master") != master_version or (run_no or 0) > last_run_no:
        run_no = max(run_no or 0, last_run_no + 1)
        run_properties = {"master": master_version, "run_no": str(run_no)}
        if read_latest_properties(spark, geocoded_path) != run_properties:
            geocoder = functools.partial(
                geocode, address_points=address_points, distinct=True
            )
            master_df = with_properties(master.read(), run_properties)
            update_geocoded(
                master_df,
                geocoder,
                centroids,
                geocoded_path,
                signatures=master.signatures(),
            )
        subtotals = _update_subtotals(geocoded_path, districts, f"{target}/subtotals")
        restated_totals = _restate_totals(
            subtotals, history.filter(history.run_no == last_run_no)
        )
        history = history.unionByName(restated_totals.withColumn("run_no", lit(run_no)))
        history = write_table(history, totals_path, run_properties)
    if keep_versions:
        for name in ("master", "geocoded", "subtotals", "totals"):
            expire_versions(spark, f"{target}/{name}", keep_versions)
    return history


def _update_subtotals(
    geocoded_path: str, districts: DataFrame, target: str
) -> DataFrame:
    """Aggregate the geocoded table's changed years by Congress and district; return all years."""

    def aggregate_by_district(df: DataFrame) -> DataFrame:
        typed_df = with_calendar(
            with_amount(df.withColumnRenamed("fiscal_year", "stored"))
        )
        points = typed_df.groupBy(
            col("stored").alias("fiscal_year"), "congress", "lat", "lon"
        )
        points = points.agg(expr("count(*) AS transactions"), total().alias("amount"))
        by_district = assign_district(points, districts).groupBy(
            "fiscal_year", "congress", "geoid"
        )
        return by_district.agg(
            expr("sum(transactions) AS transactions"), total().alias("amount")
        )

    spark = districts.sparkSession
    boundaries_digest = str(
        districts.select(content_digest(["geoid", "rings"])).first()[0]
    )
    return refresh_derived_years(
        spark,
        read_year_manifest(spark, geocoded_path),
        aggregate_by_district,
        target,
        boundaries_digest,
    ).read(spark)


def _restate_totals(subtotals: DataFrame, previous_totals: DataFrame) -> DataFrame:
    """Compute all-year totals and their change from ``previous_totals``; removed groups become 0."""
    previous_obligations = previous_totals.filter("transactions > 0").selectExpr(
        "congress", "geoid", "obligation AS was"
    )
    combined_df = union_all([subtotals, previous_obligations])
    return combined_df.groupBy("congress", "geoid").agg(
        expr("coalesce(sum(transactions), 0) AS transactions"),
        total().alias("obligation"),
        (total() - total("was")).cast(TOTAL_TYPE).alias("change"),
    )
