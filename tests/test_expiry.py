"""Test that version expiry deletes only data that no retained version references."""

from pathlib import Path

import pytest

from geospend.jobs.expiry import expire_versions
from geospend.sinks.tables import new_version, write_files, write_table, write_version
from geospend.sinks.yearly import write_changed_years
from geospend.sources import files
from geospend.sources.tables import ExpiredVersion, read_table
from tests.builders import actions, table, collect_sorted


def publish_years(spark, target: Path, values_by_year: dict) -> None:
    df = table(spark, "fiscal_year int, value string", list(values_by_year.items()))
    with new_version(spark, str(target)) as version_dir:
        write_changed_years(df, version_dir, values_by_year)


def stored_folders(target: Path) -> list[str]:
    return sorted(
        {str(file.parent.relative_to(target)) for file in target.rglob("*.parquet")}
    )


def test_retains_latest_two_versions_after_ten_overwrites(spark, tmp_path):
    for row_count in range(10):
        write_table(spark.range(row_count, numPartitions=1), str(tmp_path))
        report_df = expire_versions(spark, str(tmp_path), keep=2)
    assert stored_folders(tmp_path) == ["v00000009", "v00000010"]
    assert collect_sorted(
        report_df.selectExpr("right(folder, 2)", "bytes > 0", "removed")
    ) == [("08", 1, 1)]
    assert read_table(spark, f"{tmp_path}/v00000009").count() == 8
    with pytest.raises(ExpiredVersion, match="version 8"):
        read_table(spark, f"{tmp_path}/v00000008")
    with pytest.raises(ExpiredVersion):
        expire_versions(spark, str(tmp_path), held=[3])
    assert expire_versions(spark, str(tmp_path), keep=2).isEmpty()


def test_interrupted_expiry_preserves_retained_versions_and_active_write(
    spark, tmp_path, monkeypatch
):
    versions = [
        {None: "a", 2020: "a", 2021: "a"},
        {None: "a", 2020: "b", 2021: "a"},
        {None: "a", 2020: "c", 2021: "c"},
        {None: "a", 2020: "d"},
    ]
    for values_by_year in versions:
        publish_years(spark, tmp_path, values_by_year)
    original_remove = files.remove_own_folder

    def remove_then_interrupt(*args):
        original_remove(*args)
        raise KeyboardInterrupt

    with new_version(spark, str(tmp_path)) as uncommitted_dir:
        write_files(spark.range(1), uncommitted_dir)
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(files, "remove_own_folder", remove_then_interrupt)
            expire_versions(spark, str(tmp_path), held=[2])
        for version in (1, 3):
            with pytest.raises(ExpiredVersion):
                read_table(spark, f"{tmp_path}/v0000000{version}")
        assert expire_versions(spark, str(tmp_path), held=[2]).count() == 1
        assert dict(read_table(spark, f"{tmp_path}/v00000002").collect()) == versions[1]
        assert dict(read_table(spark, str(tmp_path)).collect()) == versions[3]
    assert stored_folders(tmp_path) == [
        "v00000001/fiscal_year=2021",
        "v00000001/fiscal_year=__HIVE_DEFAULT_PARTITION__",
        "v00000002/fiscal_year=2020",
        "v00000004/fiscal_year=2020",
        "v00000005",
    ]


def test_data_from_previous_run_is_reported_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    write_table(spark.range(1), str(tmp_path))
    monkeypatch.setattr(files, "_made_in_this_run", set())
    for _ in range(2):
        write_table(spark.range(1), str(tmp_path))
    report_df = expire_versions(spark, str(tmp_path)).selectExpr(
        "right(folder, 1)", "removed"
    )
    assert collect_sorted(report_df) == [("1", False), ("2", True)]
    assert stored_folders(tmp_path) == ["v00000001", "v00000003"]
    assert not files.remove_own_folder(spark, str(tmp_path))
    assert not files.remove_own_folder(spark, f"{tmp_path}/v00000003/../v00000001")


def test_incremental_versions_cannot_be_expired(spark, tmp_path):
    for _ in range(2):
        write_version(spark.range(1), str(tmp_path))
    with pytest.raises(ValueError, match="add to one another"):
        expire_versions(spark, str(tmp_path))
    with pytest.raises(ValueError, match="newest"):
        expire_versions(spark, str(tmp_path), keep=0)
