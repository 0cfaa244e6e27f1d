"""Tests that incremental updates process only changed data and match a full recomputation."""

import functools
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from geospend import frames
from geospend.functions.keys import wide_row_hash
from geospend.jobs.geocoded import update_geocoded
from geospend.jobs.recurring_update import run_update
from geospend.jobs.summary_feed import SummaryFeed
from geospend.operators.cleaning import clean_transactions
from geospend.operators.geocoding import geocode
from geospend.plans.inputs import RUN_TIMES
from geospend.plans.spending import summary_change_feed
from geospend.plans.sql import SqlCatalog
from geospend.reports.summary_cells import CELL_KEY, VALUE_COLUMNS
from geospend.schemas import TRANSACTION_KEY
from geospend.sinks import yearly
from geospend.sinks.tables import new_version
from geospend.sinks.yearly import read_year_manifest, write_changed_years
from geospend.workspace import materialize
from tests.builders import (
    action,
    actions,
    box,
    centroids,
    districts,
    address_point,
    address_points_df,
    simulate_uncommitted_write,
    snapshot_action,
    table,
    collect_sorted,
)
from tests.comparison import assert_same_rows, connect_duckdb, executed_plan


@pytest.fixture
def geography(spark) -> tuple:
    """Return address points, centroids and districts, with one address in each of two districts."""
    points = address_points_df(
        spark,
        address_point("1 Main St", 0.5, 0.5),
        address_point("2 Main St", 0.5, 1.5),
    )
    layer = districts(spark, ("01", [box(0, 0, 1, 1)]), ("02", [box(1, 0, 2, 1)]))
    return points, centroids(spark), layer


def versions_by_year(spark, table_path: Path) -> dict:
    """Map each fiscal year to the table version that last wrote its partition."""
    return {
        year: int(folder[1:9])
        for year, folder in read_year_manifest(spark, str(table_path)).folders.items()
    }


def corrupt_year_files(table_path: Path, year: int) -> None:
    """Overwrite a fiscal year's Parquet files with invalid bytes so any job reading them fails."""
    partition_files = [
        path
        for path in table_path.rglob("*.parquet")
        if f"fiscal_year={year}" in path.parts
    ]
    assert partition_files
    for file in partition_files:
        file.write_bytes(b"not Parquet")


def test_refresh_rewrites_only_years_with_changed_rows_or_coordinates(
    spark, geography, tmp_path
):
    def refresh(*rows: dict) -> list[tuple]:
        geocoder = functools.partial(geocode, address_points=geography[0])
        master_df = clean_transactions(actions(spark, *unchanged_rows, *rows))
        geocoded_df = update_geocoded(master_df, geocoder, geography[1], str(tmp_path))
        return collect_sorted(
            geocoded_df, TRANSACTION_KEY, "federal_action_obligation", "lon"
        )

    unchanged_rows = [
        action(key="exact", day="2020-01-01", street="2 Main St", uei="U2"),
        action(key="borrows", day="2021-01-01", street="9 Far Rd"),
        action(key="undated", day=None, street="2 Main St", uei="U2"),
    ]
    make_u2_action = functools.partial(action, street="2 Main St", uei="U2")
    initial_result = refresh(
        make_u2_action(key="corrected", day="2022-01-01"),
        make_u2_action(key="gone", day="2023-01-01"),
    )
    assert {lon for *_, lon in initial_result} == {1.5}
    assert refresh(
        make_u2_action(key="corrected", day="2022-01-01", amount="7"),
        action(key="donor"),
    ) == [
        ("borrows", "10", 0.5),
        ("corrected", "7", 1.5),
        ("donor", "10", 0.5),
        ("exact", "10", 1.5),
        ("undated", "10", 1.5),
    ]
    assert versions_by_year(spark, tmp_path) == {
        None: 1,
        2020: 1,
        2021: 2,
        2022: 2,
        2024: 2,
    }


def test_years_with_few_locations_are_written_without_shuffle_or_sort(
    spark, geography, tmp_path, monkeypatch
):
    def write_files_spy(df, folder, *partition_by, **options):
        if partition_by:
            writes.append(
                ("SortMergeJoin" in executed_plan(df), spark.conf.get(max_writers_key))
            )
        original_write_files(df, folder, *partition_by, **options)

    writes = []
    original_write_files = yearly.write_files
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    monkeypatch.setattr(yearly, "write_files", write_files_spy)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 4)
    dates_by_year = {
        None: None,
        2020: "2020-01-01",
        2021: "2021-01-01",
        2022: "2022-01-01",
    }
    shared_location_rows = [action(day=day) for day in dates_by_year.values()]
    unique_location_rows = [
        action(day=day, street="2 Main St", uei=f"U{day}")
        for day in dates_by_year.values()
    ]
    master_df = clean_transactions(
        actions(spark, *shared_location_rows, *unique_location_rows)
    )
    geocoder = functools.partial(geocode, address_points=geography[0])
    signatures = dict.fromkeys(dates_by_year, "")
    geocoded_df = update_geocoded(
        master_df, geocoder, geography[1], str(tmp_path), signatures=signatures
    )
    expected = [(day, lon) for day in dates_by_year.values() for lon in (0.5, 1.5)]
    assert collect_sorted(geocoded_df, "action_date", "lon") == expected
    assert writes == [(False, "16")] * 2 and spark.conf.get(max_writers_key) == "0"


def test_refresh_with_many_locations_shuffles_raw_locations_once(
    spark, geography, tmp_path, monkeypatch, with_settings
):
    def checkpoint_spy(df):
        plan = executed_plan(df.selectExpr("hash(*)"))
        shuffle_counts.append(plan.count("Arguments: hashpartitioning(recipient_uei"))
        return original_checkpoint(df)

    def refresh(*rows: dict) -> list[tuple]:
        geocoder = functools.partial(geocode, address_points=geography[0])
        master_df = clean_transactions(actions(spark, *rows))
        geocoded_df = update_geocoded(master_df, geocoder, geography[1], str(tmp_path))
        return collect_sorted(geocoded_df, TRANSACTION_KEY, "lon", "match")

    monkeypatch.setattr(frames, "BROADCAST_ROWS", 1)
    with_settings({"spark.sql.adaptive.enabled": "false"})
    existing_rows = [
        action(key="busy"),
        action(key="busy"),
        action(key="far", street="9 Far Rd", day=None),
    ]
    initial_result = refresh(*existing_rows)
    assert initial_result == [
        ("busy", 0.5, "Match"),
        ("busy", 0.5, "Match"),
        ("far", 0.5, "UEI + Zip"),
    ]

    shuffle_counts = []
    original_checkpoint = type(geography[0]).checkpoint
    monkeypatch.setattr(type(geography[0]), "checkpoint", checkpoint_spy)
    assert refresh(*existing_rows, action(key="new", street="2 Main St")) == [
        *initial_result,
        ("new", 1.5, "Match"),
    ]
    assert sum(shuffle_counts) == 1


def test_source_rows_are_compared_only_for_years_with_unchanged_signatures(
    spark, tmp_path
):
    def write_version(
        signatures: dict, rows: list[tuple], compare_predicate: str
    ) -> dict:
        input_df = materialize(table(spark, "fiscal_year int, text string", rows))
        guarded_text = expr(
            f"if({compare_predicate}, text, raise_error('a changed year was compared'))"
        )
        with new_version(spark, str(tmp_path)) as folder:
            source_df = input_df.withColumn("text", guarded_text)
            manifest = write_changed_years(
                input_df, folder, signatures, source=source_df
            )
        assert collect_sorted(
            manifest.read(spark), *input_df.columns
        ) == collect_sorted(input_df)
        return versions_by_year(spark, tmp_path)

    initial_signatures = dict.fromkeys([None, 1, 2, 3], "s")
    unchanged_rows = [(None, "a"), (1, "b"), (1, "b"), (1, None)]
    assert set(
        write_version(
            initial_signatures, [*unchanged_rows, (2, None), (3, "c")], "false"
        ).values()
    ) == {1}
    rows = [(3, "d"), (2, ""), *reversed(unchanged_rows)]
    updated_signatures = initial_signatures | {3: "t"}
    assert write_version(updated_signatures, rows, "NOT fiscal_year <=> 3") == {
        None: 1,
        1: 1,
        2: 2,
        3: 2,
    }
    assert write_version(updated_signatures, rows, "true") == {
        None: 1,
        1: 1,
        2: 2,
        3: 2,
    }


def test_wide_row_hash_is_sensitive_to_value_position(spark):
    string_pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", ""),
        ("a", "b"),
        (None, None),
    ]
    rows = [
        (left, number, right) for left, right in string_pairs for number in (None, 0, 1)
    ]
    df = spark.createDataFrame(rows, "a string, n int, b string").toDF(
        "a.b", "n", "c`d"
    )
    assert df.select(wide_row_hash(df.schema.fields)).distinct().count() == len(rows)


def test_update_skips_unchanged_years_and_refreshes_after_an_empty_load(
    spark, geography, tmp_path
):
    def update(run_no: int, *rows: dict) -> list[tuple]:
        load_df = actions(spark, *rows)
        history = run_update(
            load_df, *geography, str(tmp_path), run_no, keep_versions=1
        )
        return collect_sorted(
            history.filter(history.run_no == run_no), "geoid", "transactions", "change"
        )

    unmatched_fields = {"street": "9 Far Rd", "day": "2024-01-01"}
    rows = snapshot_action("b", 2024, 1, 1, **unmatched_fields), snapshot_action(
        "c", 2024, 1, 1, county=None, **unmatched_fields
    )
    assert update(1, snapshot_action("a", 2023, 1, 1), *rows) == [
        (None, 1, 10),
        ("01", 2, 20),
    ]
    for table_name in ("master", "geocoded"):
        corrupt_year_files(tmp_path / table_name, 2023)
    # The row with a null county now reuses the coordinates previously stored for its address.
    assert update(2) == update(2) == [(None, 0, -10), ("01", 3, 10)]
    assert versions_by_year(spark, tmp_path / "geocoded") == {2023: 1, 2024: 2}
    assert not (tmp_path / "geocoded/v00000001/fiscal_year=2024").exists()


def test_deleted_top_recipient_is_replaced_without_reading_unchanged_years(
    spark, geography, tmp_path
):
    feed = SummaryFeed(spark, str(tmp_path))
    initial_rows = [
        snapshot_action("a", 2023, 1, 1, name="Steady", amount="30"),
        snapshot_action(
            "b", 2024, 1, 1, name="Leader", amount="50", award="A2", agency="Army"
        ),
        snapshot_action("c", 2024, 1, 1, name="Small", amount="20"),
        snapshot_action("d", 2024, 1, 1, name="Elsewhere", street="2 Main St"),
    ]
    feed.apply_load(actions(spark, *initial_rows), *geography)
    initial_summaries = collect_sorted(feed.summaries())
    assert initial_summaries[0] == (118, "01", None, 100, 3, 2, 3, "Army", "Leader")
    for table_name in ("master", "transactions"):
        corrupt_year_files(tmp_path / table_name, 2023)

    template_row = snapshot_action("", 2024, 4, 2)
    load_metadata = {
        column: template_row[column] for column in ("archive_name", "loaded_at")
    }
    second_load_df = actions(spark, *(row | load_metadata for row in initial_rows[2:]))
    feed.apply_load(second_load_df, *geography)
    simulate_uncommitted_write(tmp_path / "summaries")
    assert collect_sorted(feed.summaries()) == initial_summaries
    feed.apply_load(second_load_df, *geography)
    assert collect_sorted(feed.changes().filter("run_no > 1")) == [
        (2, 118, "01", None, "changed", 50, 2, 1, 2, "Navy", "Steady"),
        (2, 118, "01", "Army", "removed", *[None] * 6),
    ]
    updated_summary = (118, "01", None, 50, 2, 1, 2, "Navy", "Steady")
    assert collect_sorted(feed.summaries()) == [updated_summary, *initial_summaries[2:]]


def test_change_feed_matches_diff_of_recomputed_summaries(spark, data_dir):
    def compute_cells_as_of(run_time) -> dict:
        with connect_duckdb(data_dir) as conn:
            load_filter = (
                f"epoch(loaded_at) < {run_time.timestamp()}" if run_time else "true"
            )
            actions_sql = (
                f"FROM '{data_dir}/contract_actions.parquet' WHERE {load_filter}"
            )
            conn.sql(actions_sql).create_view("contract_actions")
            conn.sql(catalog.statement("archive_standing")).to_table("standing")
            current_archives_sql = (
                "SELECT path FROM standing WHERE origin = 'load' AND is_current"
            )
            conn.sql(
                f"{actions_sql} AND archive_name IN ({current_archives_sql})"
            ).create_view("contract_actions")
            return {
                row[:3]: row[3:]
                for row in conn.sql(catalog.statement("summary_cells")).fetchall()
            }

    catalog, old_cells, expected = SqlCatalog(), {}, []
    for run_no, new_cells in enumerate(
        map(compute_cells_as_of, [*RUN_TIMES, None]), start=1
    ):
        for key in {key for key, _ in old_cells.items() ^ new_cells.items()}:
            change_type = (
                "added"
                if key not in old_cells
                else "changed" if key in new_cells else "removed"
            )
            expected.append(
                (
                    run_no,
                    *key,
                    change_type,
                    *new_cells.get(key, [None] * len(VALUE_COLUMNS)),
                )
            )
        old_cells = new_cells
    assert {row[4] for row in expected} == {"added", "changed", "removed"}
    expected_table = pa.table(
        list(zip(*expected)), names=["run_no", *CELL_KEY, "change", *VALUE_COLUMNS]
    )
    assert_same_rows(summary_change_feed(spark, data_dir).toArrow(), expected_table)
