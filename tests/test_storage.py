"""Tests for versioned tables, text exports, published geography files and the shared workspace."""

import json
from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from geospend import workspace
from geospend.schemas import REQUEST_FIELDS, WGS84, text_schema
from geospend.sinks.exports import write_csv, write_request_batches
from geospend.sinks.tables import write_layer, write_table
from geospend.sources import geography
from geospend.sources.delimited import read_csv_export, read_delimited
from geospend.sources.geocoder_files import read_requests
from geospend.sources.tables import (
    read_table,
    read_table_if_committed,
    repartition_scan,
    table_properties,
)
from tests.builders import (
    box,
    simulate_uncommitted_write,
    table,
    collect_sorted,
    write_zip,
)

EDGE_CASE_STRINGS = [
    *(" a, b ", "#1", "é", "007"),
    *('say "x"', '"', "back\\", '\\"'),
    *("a\nb", "a\r\nb", "a\rb"),
]


def test_table_supports_self_overwrite_and_ignores_uncommitted_writes(spark, tmp_path):
    target = str(tmp_path)
    assert read_table_if_committed(spark, target) is None
    initial_df = write_layer(spark.range(2), target, WGS84)
    assert table_properties(read_table(spark, target)) == {"crs": WGS84}

    write_table(initial_df.selectExpr("id + 10 AS id"), target)
    assert collect_sorted(read_table(spark, target)) == [(10,), (11,)]
    simulate_uncommitted_write(tmp_path)
    assert collect_sorted(read_table(spark, target)) == [(0,), (1,)]
    assert collect_sorted(write_table(spark.range(1), target)) == collect_sorted(
        read_table(spark, target)
    )


def test_read_table_raises_without_a_committed_version(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path))
    simulate_uncommitted_write(tmp_path)
    with pytest.raises(FileNotFoundError, match="no finished version"):
        read_table(spark, str(tmp_path))


def test_csv_exports_round_trip(spark, tmp_path):
    df = table(
        spark, "n int, text string", list(enumerate([*EDGE_CASE_STRINGS, "", None]))
    )
    write_csv(df, str(tmp_path))
    assert collect_sorted(
        read_csv_export(spark, str(tmp_path), df.schema)
    ) == collect_sorted(df)


def test_request_files_respect_batch_size_and_round_trip(spark, tmp_path):
    rows = [(text, text, None, "XA", text) for text in EDGE_CASE_STRINGS]
    requests = table(spark, text_schema(REQUEST_FIELDS), rows).coalesce(1)
    actual_df = read_requests(
        spark, write_request_batches(requests, str(tmp_path), batch_rows=4)
    )
    assert collect_sorted(actual_df, *REQUEST_FIELDS) == collect_sorted(requests)
    assert collect_sorted(actual_df.groupBy("batch_file").count(), "count") == [
        (3,),
        (4,),
        (4,),
    ]


def test_read_delimited_preserves_codes_as_strings(spark, tmp_path):
    (tmp_path / "codes.txt").write_bytes(b"\xef\xbb\xbfcode|name\r\n01|N/A\r\n")
    df = read_delimited(spark, f"{tmp_path}/codes.txt", "|", null_values=["N/A"])
    assert collect_sorted(df, "code", "name") == [("01", None)]


def test_reads_published_geography_files(spark, tmp_path):
    feature = {"attributes": {"OBJECTID": 7, "GEOID": "0101", "ALAND": 5}}
    page = {"features": [feature | {"geometry": {"rings": [box(0, 0, 1, 1)]}}, feature]}
    (tmp_path / "page.json").write_text(json.dumps(page, indent=1))
    features = geography.read_district_features(spark, f"{tmp_path}/page.json")
    assert collect_sorted(
        features, "objectid", "attributes.geoid", "geometry.rings"
    ) == [
        (7, "0101", None),
        (7, "0101", [box(0, 0, 1, 1)]),
    ]

    (tmp_path / "states.txt").write_text(
        "STATE|STATEFP|STATENS|STATE_NAME\nXA|01|9|Xanadu\n"
    )
    states = geography.read_states(spark, f"{tmp_path}/states.txt")
    assert collect_sorted(states) == [("01", "XA", "Xanadu")]

    gazetteer = "GEOID|ALAND|INTPTLAT|INTPTLONG\n00601|1|2|-3 "
    zip_path = write_zip(tmp_path / "zcta.zip", {"z.txt": gazetteer})
    assert collect_sorted(geography.read_zcta_gazetteer(spark, str(zip_path))) == [
        ("00601", "2", "-3 ")
    ]
    with pytest.raises(PySparkException, match="must hold .txt files"):
        geography.read_county_gazetteer(spark, str(zip_path)).collect()


def test_error_response_raises_instead_of_returning_an_empty_layer(spark, tmp_path):
    (tmp_path / "page.json").write_text('{"error": {"code": 500}}')
    with pytest.raises(PySparkException, match="has no features"):
        geography.read_district_features(spark, str(tmp_path)).collect()


def test_only_scans_with_too_few_row_groups_are_repartitioned(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    single_file_df = write_table(
        spark.range(100, numPartitions=1), f"{tmp_path}/single"
    )
    multi_file_df = write_table(
        spark.range(100, numPartitions=cores), f"{tmp_path}/split"
    )
    assert (
        repartition_scan(single_file_df, min_rows=100).rdd.getNumPartitions() == cores
    )
    assert repartition_scan(single_file_df, min_rows=101) is single_file_df
    assert repartition_scan(multi_file_df, min_rows=1) is multi_file_df


def test_cluster_requires_a_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    settings = {"spark.sql.warehouse.dir": "file:/one/machine"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf=settings, sparkContext=context))


def test_scratch_folders_are_unique_and_under_the_shared_folder(spark):
    first, second = (workspace.make_scratch_folder(spark, "test") for _ in range(2))
    assert first != second
    assert first.startswith(workspace.shared_folder(spark))


def test_bucketing_uses_session_config_without_modifying_it(
    spark, with_settings, monkeypatch
):
    with_settings({"spark.sql.shuffle.partitions": "3"})
    input_df = spark.range(30).selectExpr("id % 10 AS key")
    original_materialize = workspace.materialize
    aqe_settings = []

    def materialize_spy(df):
        aqe_settings.append(spark.conf.get("spark.sql.adaptive.enabled"))
        return original_materialize(df)

    monkeypatch.setattr(workspace, "materialize", materialize_spy)
    bucketed_df = workspace.materialize_in_buckets(input_df, ["key"])
    assert aqe_settings == ["true"] and bucketed_df.sparkSession is spark
    assert bucketed_df.rdd.getNumPartitions() == 3 and collect_sorted(
        bucketed_df
    ) == collect_sorted(input_df)


def test_shuffle_cleanup_stays_enabled_until_all_overlapping_writes_finish(spark):
    config_key = workspace._SHUFFLE_CLEANUP
    with ExitStack() as first_write:
        first_write.enter_context(workspace._shuffle_cleanup(spark))
        with workspace._shuffle_cleanup(spark):
            first_write.close()
            assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == "false"
