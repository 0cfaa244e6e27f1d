"""Tests for aggregate metrics collected during writes."""

import logging

import pytest

from geospend.jobs.district_layer import publish_districts
from geospend.operators.geocoding import match_rate, match_metric_exprs
from geospend.plans.inputs import Inputs
from geospend.sinks.exports import write_csv
from geospend.workspace import run_with_metrics
from tests.builders import table, collect_sorted

GEOCODER_RESPONSES = [("Match", 1.0), ("Tie", 2.0), ("No_Match", None), (None, None)]


@pytest.mark.parametrize(
    ("rows", "kind", "expected"),
    [
        (GEOCODER_RESPONSES, "exact", (4, 1, 0.25)),
        (GEOCODER_RESPONSES, "located", (4, 2, 0.5)),
        ([], "exact", (0, 0, None)),
    ],
)
def test_match_rate_is_collected_during_write_without_an_extra_job(
    spark, tmp_path, rows, kind, expected
):
    responses_df = table(spark, "match string, lat double", rows)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        _, metrics = run_with_metrics(
            responses_df,
            lambda df: write_csv(df, str(tmp_path)),
            *match_metric_exprs(kind)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(str(tmp_path))) == 1
    assert [(metrics["rows"], metrics["matched"], metrics["share"])] == [expected]
    assert collect_sorted(match_rate(responses_df, kind)) == [expected]


def test_logged_counts_match_the_published_layer(spark, tiny_dir, tmp_path, caplog):
    inputs = Inputs(spark, tiny_dir)
    features = inputs.table("district_features")
    states = inputs.table("state_codes")
    with caplog.at_level(logging.INFO, "geospend"):
        layer = publish_districts(features, states, str(tmp_path))
    counts = layer.selectExpr(
        "count(*)", "count(DISTINCT geoid)", "count(DISTINCT rep_name)"
    )
    assert (
        "{} districts, {} geoids, {} members".format(*counts.first()) in caplog.messages
    )
