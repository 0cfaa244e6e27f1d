"""Test snapshot loads that overwrite years or upsert by key."""

import pytest
from geospend.jobs.recurring_update import run_update
from geospend.sources.tables import read_table
from tests.builders import (
    actions,
    box,
    centroids,
    districts,
    address_point,
    address_points_df,
    simulate_uncommitted_write,
    snapshot_action,
    collect_sorted,
)


def test_update_resumes_after_restart_and_is_idempotent(spark, tmp_path):
    points_df = address_points_df(
        spark, address_point("1 Main St", 1, 1), address_point("2 Main St", 1, 3)
    )
    district_layer = districts(
        spark, ("01", [box(0, 0, 2, 2)]), ("02", [box(2, 0, 4, 2)])
    )

    def load_snapshot(*rows: dict) -> list[tuple]:
        snapshot_df = actions(spark, *rows)
        return collect_sorted(
            run_update(
                snapshot_df, points_df, centroids(spark), district_layer, str(tmp_path)
            )
        )

    initial_totals = load_snapshot(snapshot_action("a", 2024, 1, 1))
    relocated_row = snapshot_action("a", 2024, 4, 2, street="2 Main St")
    restated_totals = [
        *initial_totals,
        (2, 118, "01", 0, 0, -10),
        (2, 118, "02", 1, 10, 10),
    ]
    assert load_snapshot(relocated_row) == restated_totals
    simulate_uncommitted_write(tmp_path / "totals")
    assert (
        collect_sorted(read_table(spark, f"{tmp_path}/totals"))
        == initial_totals
        == [(1, 118, "01", 1, 10, 10)]
    )
    assert (
        load_snapshot(relocated_row) == load_snapshot(relocated_row) == restated_totals
    )
    assert [
        len(list(tmp_path.glob(f"{name}/v*"))) for name in ("geocoded", "totals")
    ] == [2, 3]
