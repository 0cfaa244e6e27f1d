"""Tests that streaming queries resume correctly after replaying their last micro-batch."""

import time
import zipfile
from datetime import UTC, datetime
from pathlib import Path

import pytest
from geospend.operators.attribution import geocode_and_assign_districts
from geospend.sources.tables import read_append_only_table, read_table
from geospend.streaming.archive_ingest import ingest_archives
from geospend.streaming.district_totals import maintain_district_totals
from geospend.streaming.geocoder_progress import monitor_geocoder
from geospend.streaming.new_addresses import RESULT_SCHEMA, geocode_new_addresses
from geospend.streaming.runner import read_input_stream
from tests.builders import (
    action,
    actions,
    box,
    centroids,
    districts,
    address_point,
    address_points_df,
    table,
    collect_sorted,
)


def folders(tmp_path: Path) -> tuple[str, str, str]:
    return f"{tmp_path}/in box", f"{tmp_path}/table", f"{tmp_path}/checkpoint"


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after writing a batch's output."""
    last_commit = max(
        Path(checkpoint).glob("commits/[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_each_address_is_geocoded_once(spark, tmp_path):
    source, target, checkpoint = folders(tmp_path)
    points = address_points_df(
        spark, address_point("1 Main St", 1, 1), address_point("2 Main St", 2, 2)
    )

    def run_stream(*streets: str | None) -> list[tuple]:
        actions(spark, *(action(street=s) for s in streets)).write.parquet(
            source, "append"
        )
        stream = read_input_stream(spark, source, "contract_actions")
        geocode_new_addresses(stream, points, target, checkpoint).awaitTermination()
        return collect_sorted(
            read_append_only_table(spark, target, RESULT_SCHEMA),
            "address",
            "match",
            "lat",
        )

    initial_rows = run_stream("1 Main Street", None, None)
    assert initial_rows == [(None, "No_Match", None), ("1 MAIN ST", "Match", 1)]
    delete_last_commit(checkpoint)
    assert run_stream("1 Main St.", None, "2 Main St") == [
        *initial_rows,
        ("2 MAIN ST", "Match", 2),
    ]
    with pytest.raises(ValueError, match="another checkpoint"):
        stream = read_input_stream(spark, source, "contract_actions")
        geocode_new_addresses(stream, points, target, f"{tmp_path}/fresh")


def test_totals_count_each_distinct_row_once(spark, tmp_path):
    source, target, checkpoint = folders(tmp_path)
    district_assignments = geocode_and_assign_districts(
        actions(spark, action()),
        address_points_df(spark, address_point("1 Main St", 1, 1)),
        centroids(spark),
        districts(spark, ("01", [box(0, 0, 2, 2)])),
    )

    def run_stream(*rows: dict) -> list[tuple]:
        actions(spark, *rows).write.parquet(source, "append")
        stream = read_input_stream(spark, source, "contract_actions")
        maintain_district_totals(
            stream, district_assignments, target, checkpoint
        ).awaitTermination()
        return collect_sorted(read_table(spark, target))

    assert run_stream(action(), action(), action(country="CAN")) == [
        ("01", 2024, 1, 10)
    ]
    delete_last_commit(checkpoint)
    next_batch = [
        action(archive_name="again.zip"),
        action(amount="5"),
        action(street=None, day=None),
    ]
    assert run_stream(*next_batch) == [(None, None, 1, 10), ("01", 2024, 2, 15)]


def test_geocoder_progress_counts_late_arriving_responses(spark, tmp_path):
    source, target, checkpoint = folders(tmp_path)

    def run_stream(*responses: tuple[int, int, str | None]) -> list[tuple]:
        rows = [
            (0, "results.csv", datetime(2026, 1, day, 0, minute, tzinfo=UTC), text)
            for day, minute, text in responses
        ]
        table(spark, "geocoder_responses", rows).write.parquet(source, "append")
        stream = read_input_stream(spark, source, "geocoder_responses")
        monitor_geocoder(stream, target, checkpoint).awaitTermination()
        start_expr = "date_format(window_start, 'd HH:mm')"
        return collect_sorted(
            read_table(spark, target).selectExpr(start_expr, "* EXCEPT (window_start)")
        )

    run_stream((1, 14, '"1","a","Match"'), (9, 15, None))
    delete_last_commit(checkpoint)
    assert run_stream((1, 0, '"2","a","Tie"')) == [
        ("1 00:00", 2, 0, 1, 1, 0, 0.5),
        ("9 00:15", 1, 1, 0, 0, 0, None),
    ]
