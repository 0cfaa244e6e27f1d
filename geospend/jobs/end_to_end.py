"""Run the pipeline from ZIP archives to the labelled district summary in resumable stages."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from geospend.jobs.district_layer import publish_districts
from geospend.jobs.master import build_master
from geospend.operators.attribution import (
    attribute_transactions,
    geocode_and_assign_districts,
)
from geospend.operators.districts import filter_mapped_districts
from geospend.operators.fallback import gazetteer_centroids
from geospend.reports.district_spending import district_summary
from geospend.sinks.exports import write_csv
from geospend.sinks.tables import write_table
from geospend.sources.tables import read_input, read_table_if_committed
from geospend.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)


def summarize_archives(
    spark: SparkSession, archives: str, data_dir: str, target: str, congress: int
) -> DataFrame:
    """Run the full pipeline on the ``archives`` folder and return the summary for one Congress.

    ``data_dir`` holds the address points, gazetteers, district features and state codes. Stage
    outputs are written under ``target`` as ``master``, ``districts``, ``transactions`` and
    ``summary``. A restart reuses committed tables, so use a new target when the inputs change.
    """

    def load_input(name: str) -> DataFrame:
        return read_input(spark, data_dir, name)

    def read_or_build_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        committed_table = read_table_if_committed(spark, f"{target}/{name}")
        log.info("%s %s", "building" if committed_table is None else "reusing", name)
        return build() if committed_table is None else committed_table

    def build_layer() -> DataFrame:
        features = load_input("district_features")
        states = load_input("state_codes")
        return publish_districts(features, states, f"{target}/districts")

    def build_facts() -> DataFrame:
        centroids = gazetteer_centroids(
            load_input("county_gazetteer"), load_input("zcta_gazetteer")
        )
        assignments = geocode_and_assign_districts(
            master,
            load_input("address_points"),
            centroids,
            filter_mapped_districts(layer),
        )
        facts = attribute_transactions(master, assignments)
        return write_table(facts, f"{target}/transactions", partition_by="congress")

    master, layer = run_concurrently(
        spark,
        lambda: build_master(spark, archives, f"{target}/master"),
        lambda: read_or_build_stage("districts/layer", build_layer),
    )
    facts = read_or_build_stage("transactions", build_facts).filter(
        col("congress") == congress
    )

    labels = (
        filter_mapped_districts(layer)
        .groupBy("geoid")
        .agg(
            expr("min_by(district_pretty, objectid) AS district_pretty"),
            expr("min_by(rep_name, objectid) AS rep_name"),
        )
    )
    summary = materialize(
        labels.join(
            district_summary(facts, filter_mapped_districts(layer)), "geoid", "right"
        )
    )
    write_csv(summary, f"{target}/summary")
    return summary
